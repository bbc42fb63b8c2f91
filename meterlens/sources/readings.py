"""Reading tables: loading, time parsing and the rejected-row side output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.config import METERS, WEATHER
from meterlens.functions.timeparse import parse_reading_time

MEASURES = METERS + WEATHER


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_time(df: DataFrame, text_col: str = "timestamp", out: str = "t") -> DataFrame:
    """Add the parsed reading time ``out`` next to the raw text."""
    return df.withColumn(out, parse_reading_time(text_col))


def measures_nan_to_null(df: DataFrame, cols=MEASURES) -> DataFrame:
    """Read NaN as missing in every measurement column present."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in present})


@dataclass
class LoadedReadings:
    """Readings with a valid time, and the rows set aside because theirs did not parse."""

    kept: DataFrame
    rejected: DataFrame


def load_readings(raw: DataFrame) -> LoadedReadings:
    """Parse day-first reading times, read NaN as missing, split off unparsed rows.

    Re-delivered rows and building ids are kept exactly as they arrive.
    """
    parsed = measures_nan_to_null(with_time(raw))
    cols = ["reading_id", "building_id", "t", *[c for c in MEASURES if c in raw.columns]]
    cols += [c for c in ("meter_note", "received_at") if c in raw.columns]
    kept = parsed.where(F.col("t").isNotNull()).select(*cols)
    rejected = parsed.where(F.col("t").isNull()).select(
        "reading_id", "building_id", F.col("timestamp").alias("timestamp_text"),
        *[c for c in ("received_at",) if c in raw.columns])
    return LoadedReadings(kept, rejected)


def parsed_readings(raw: DataFrame) -> DataFrame:
    """Readings with non-null parsed time ``t``, NaN measurements as null."""
    return load_readings(raw).kept
