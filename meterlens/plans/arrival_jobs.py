"""Jobs about how readings arrive: re-deliveries and the latest-arrival table."""

from __future__ import annotations



from pyspark.sql import DataFrame, SparkSession

from meterlens.operators import dedup
from meterlens.plans.common import LOADED_READINGS_SQL, output_dir, table
from meterlens.sources.readings import measures_nan_to_null, parsed_readings


def redelivered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings delivered again under a new id, with their original and the delay in hours."""
    return dedup.redeliveries(table(spark, folder, "readings"))


def upsert_readings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge the readings into the current table (one row per building and time), latest arrival winning.

    The current table lives under the output folder; each merge writes a new
    version beside it, so a rerun or restart merges into the last complete one.
    """
    out = output_dir(spark, "upsert_readings", out_dir, folder)
    incoming = measures_nan_to_null(parsed_readings(table(spark, folder, "readings")))
    current = _latest_version(spark, out)
    merged = dedup.upsert(spark.read.parquet(current) if current else None, incoming)
    version = 0 if current is None else int(current.rsplit("v", 1)[1]) + 1
    path = f"{out}/v{version:06d}"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _latest_version(spark: SparkSession, out: str) -> str | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(out)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    done = [s.getPath().getName() for s in fs.listStatus(p)
            if s.getPath().getName().startswith("v")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{out}/{s.getPath().getName()}/_SUCCESS"))]
    return f"{out}/{max(done)}" if done else None


_KEY = "building_id, timestamp, electricity, chilled_water, steam, hot_water, gas, water, temperature, humidity"

REDELIVERED_READINGS_SQL = f"""
WITH g AS (
  SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY received_at, reading_id) AS k,
         first_value(reading_id) OVER (PARTITION BY {_KEY} ORDER BY received_at, reading_id) AS original_id,
         first_value(received_at) OVER (PARTITION BY {_KEY} ORDER BY received_at, reading_id) AS first_at
  FROM readings)
SELECT reading_id, original_id, epoch_us(received_at - first_at) / 3.6e9 AS delay_hours FROM g WHERE k > 1
"""

UPSERT_READINGS_SQL = f"""
SELECT building_id, t, reading_id, electricity, chilled_water, steam, hot_water, gas, water, temperature,
  humidity, received_at
FROM ({LOADED_READINGS_SQL}) WHERE building_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY building_id, t ORDER BY received_at DESC, reading_id DESC) = 1
"""


