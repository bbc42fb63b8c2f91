"""Jobs over the raw ``readings`` table: loading, profiling, cleaning, features.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL over
the tables registered as views; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.config import METERS, NOT_MEASURED, WEATHER
from meterlens.functions import columns as C
from meterlens.operators import cleaning, features, profiling, series
from meterlens.operators.dedup import latest_per_key
from meterlens.operators.resample import hourly_series
from meterlens.plans.common import LOADED_READINGS_SQL, PARSE_T_SQL, output_dir, table
from meterlens.session import cut_lineage
from meterlens.sources.readings import load_readings as split_readings
from meterlens.sources.readings import parsed_readings, with_time

KEYS = ("building_id",)
MEASURES = METERS + WEATHER


def _loaded(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_readings(table(spark, folder, "readings"))


# ---------------------------------------------------------------- loading

def load_readings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Readings with a parsed time; rows whose time does not parse are written aside.

    The rejected rows and their count go to ``<out>/rejected`` and
    ``<out>/rejected_count``; the kept rows are returned.
    """
    loaded = split_readings(table(spark, folder, "readings"))
    out = output_dir(spark, "load_readings", out_dir)
    loaded.rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    spark.read.parquet(f"{out}/rejected").agg(F.count(F.lit(1)).alias("rejected_rows")) \
        .write.mode("overwrite").parquet(f"{out}/rejected_count")
    return loaded.kept


LOAD_READINGS_SQL = LOADED_READINGS_SQL


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading's raw time text, its parsed time and a 0/1 parse flag."""
    df = with_time(table(spark, folder, "readings"))
    return df.select("reading_id", "timestamp", "t", F.col("t").isNotNull().cast("int").alias("ok"))


PARSE_TIMESTAMPS_SQL = f"""
SELECT reading_id, timestamp, t, CAST(t IS NOT NULL AS INTEGER) AS ok
FROM (SELECT *, {PARSE_T_SQL} AS t FROM readings)
"""


def order_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading's 1-based position in (t, reading_id) order, unparsed times last."""
    return profiling.order_by_time(with_time(table(spark, folder, "readings")))


ORDER_BY_TIME_SQL = f"""
SELECT reading_id, t, row_number() OVER (ORDER BY t ASC NULLS LAST, reading_id) AS position
FROM (SELECT *, {PARSE_T_SQL} AS t FROM readings)
"""


def profile_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row: rows, columns, first and last valid time, distinct buildings."""
    return profiling.profile(with_time(table(spark, folder, "readings")), n_columns=None)


PROFILE_READINGS_SQL = f"""
SELECT count(*) AS row_count, 13 AS column_count, min(t) AS first_time, max(t) AS last_time,
       count(DISTINCT building_id) AS buildings
FROM (SELECT *, {PARSE_T_SQL} AS t FROM readings)
"""


def missing_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of missing values per readings column (NaN counts as missing)."""
    return profiling.missing_percent(table(spark, folder, "readings"))


_READINGS_COLUMNS = ("reading_id", "building_id", "timestamp", *MEASURES, "meter_note", "received_at")


def _missing(c: str) -> str:
    cond = f"{c} IS NULL OR isnan({c})" if c in MEASURES else f"{c} IS NULL"
    return (f"SELECT '{c}' AS column_name, "
            f"round_even(100.0 * count(*) FILTER (WHERE {cond}) / count(*) * 100, 0) / 100 AS missing_pct "
            f"FROM readings")


MISSING_PERCENT_SQL = " UNION ALL ".join(_missing(c) for c in _READINGS_COLUMNS)


def electricity_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Usable electricity readings per building, before any filling."""
    return profiling.coverage(_loaded(spark, folder))


ELECTRICITY_COVERAGE_SQL = f"""
SELECT building_id, count(electricity) AS n
FROM ({LOADED_READINGS_SQL}) WHERE building_id IS NOT NULL GROUP BY building_id
"""


def top_covered_buildings(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k buildings with the most usable electricity readings."""
    return profiling.top_entities(profiling.coverage(_loaded(spark, folder)), k)


TOP_COVERED_BUILDINGS_SQL = f"""
SELECT building_id, n, CAST(row_number() OVER (ORDER BY n DESC, building_id) AS INTEGER) AS rank
FROM ({ELECTRICITY_COVERAGE_SQL}) QUALIFY rank <= 5
"""


def keep_top_buildings(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """All readings rows (any time) of the k best-covered buildings."""
    raw = table(spark, folder, "readings")
    chosen = profiling.top_entities(profiling.coverage(parsed_readings(raw)), k)
    return profiling.keep_entities(raw, chosen).select("reading_id", "building_id", "timestamp")


KEEP_TOP_BUILDINGS_SQL = f"""
SELECT reading_id, building_id, timestamp FROM readings
WHERE building_id IN (SELECT building_id FROM ({TOP_COVERED_BUILDINGS_SQL}))
"""


def approx_distinct_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct building ids, in bounded memory (HyperLogLog++)."""
    raw = table(spark, folder, "readings")
    return raw.agg(F.approx_count_distinct("building_id", rsd=0.005).cast("long").alias("buildings"))


# ---------------------------------------------------------------- cleaning

def _filled(spark, folder, forward=True, backward=True, zero=True):
    return cleaning.fill_readings(_loaded(spark, folder).drop(*NOT_MEASURED), KEYS, forward=forward,
                                  backward=backward, zero=zero)


def forward_fill_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Meters and weather carried forward within each building series, without limit."""
    return _filled(spark, folder, backward=False, zero=False).select("reading_id", *MEASURES)


def backward_fill_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Forward fill, then leading gaps from the next known value of the series."""
    return _filled(spark, folder, zero=False).select("reading_id", *MEASURES)


def fill_remaining_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Forward fill, backward fill, then 0 for what is still missing."""
    return _filled(spark, folder).select("reading_id", *MEASURES)


_W_F = "(PARTITION BY building_id ORDER BY t, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_W_B = "(PARTITION BY building_id ORDER BY t, reading_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"

FORWARD_FILL_METERS_SQL = "SELECT reading_id, " + ", ".join(
    f"last_value({c} IGNORE NULLS) OVER {_W_F} AS {c}" for c in MEASURES) + f" FROM ({LOADED_READINGS_SQL})"

BACKWARD_FILL_METERS_SQL = "SELECT reading_id, " + ", ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER {_W_F}, first_value({c} IGNORE NULLS) OVER {_W_B}) AS {c}"
    for c in MEASURES) + f" FROM ({LOADED_READINGS_SQL})"

FILL_REMAINING_ZERO_SQL = "SELECT reading_id, " + ", ".join(
    f"coalesce({c}, 0.0) AS {c}" for c in MEASURES) + f" FROM ({BACKWARD_FILL_METERS_SQL})"

# Filled rows with their series keys, for the SQL statements below.
FILLED_READINGS_SQL = "SELECT reading_id, building_id, t, " + ", ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER {_W_F}, first_value({c} IGNORE NULLS) OVER {_W_B}, 0.0) AS {c}"
    for c in MEASURES) + f" FROM ({LOADED_READINGS_SQL})"


def flag_all_zero(spark: SparkSession, folder: str) -> DataFrame:
    """1 where the six filled meters sum to exactly 0."""
    return cleaning.flag_all_zero(_filled(spark, folder)).select("reading_id", "all_zero")


FLAG_ALL_ZERO_SQL = ("SELECT reading_id, CAST((" + " + ".join(METERS) + ") = 0 AS INTEGER) AS all_zero "
                     f"FROM ({FILL_REMAINING_ZERO_SQL})")


def all_zero_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percent of readings flagged all-zero."""
    return cleaning.all_zero_rate(cleaning.flag_all_zero(_filled(spark, folder)))


ALL_ZERO_RATE_SQL = f"""
SELECT CAST(sum(all_zero) AS BIGINT) AS all_zero_rows, 100.0 * avg(all_zero) AS all_zero_pct
FROM ({FLAG_ALL_ZERO_SQL})
"""


def meter_clip_bounds(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Exact 1st and 99th percentiles of each filled meter, all buildings pooled; saved as a table."""
    filled = cut_lineage(_filled(spark, folder).select("reading_id", *METERS), "filled")
    bounds = cleaning.clip_bounds(filled, METERS)
    frame = cleaning.bounds_frame(spark, bounds)
    frame.write.mode("overwrite").parquet(f"{output_dir(spark, 'clip_bounds', out_dir)}")
    return frame


METER_CLIP_BOUNDS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS \"column\", quantile_cont({m}, 0.01) AS lo, quantile_cont({m}, 0.99) AS hi "
    f"FROM ({FILL_REMAINING_ZERO_SQL})" for m in METERS)


def approx_clip_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1st and 99th percentiles per filled meter in one bounded-memory pass."""
    filled = _filled(spark, folder)
    return cleaning.approx_bounds(filled, METERS)


def winsorize_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Filled meters capped into their percentile bounds."""
    filled = cut_lineage(_filled(spark, folder).select("reading_id", *METERS), "filled")
    bounds = cleaning.clip_bounds(filled, METERS)
    return cleaning.winsorize(filled, bounds).select("reading_id", *METERS)


def _capped(m: str) -> str:
    return (f"least(greatest({m}, (SELECT lo FROM b WHERE \"column\" = '{m}')), "
            f"(SELECT hi FROM b WHERE \"column\" = '{m}')) AS {m}")


WINSORIZE_METERS_SQL = (f"WITH b AS ({METER_CLIP_BOUNDS_SQL}) SELECT reading_id, "
                        + ", ".join(_capped(m) for m in METERS) + f" FROM ({FILL_REMAINING_ZERO_SQL})")


def _clean(spark, folder, keys=KEYS, segment_rows=series.DEFAULT_SEGMENT_ROWS):
    return cleaning.clean_readings(_loaded(spark, folder).drop(*NOT_MEASURED), keys, segment_rows=segment_rows)


CLEAN_COLUMNS = ["reading_id", "building_id", "t", *METERS, *WEATHER, "all_zero"]


def clean_readings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Filled per building series, flagged all-zero, meters capped; bounds saved as a table."""
    cleaned = _clean(spark, folder)
    cleaning.bounds_frame(spark, cleaned.bounds).write.mode("overwrite").parquet(
        f"{output_dir(spark, 'clean_readings', out_dir)}/clip_bounds")
    return cleaned.rows.select(*CLEAN_COLUMNS)


CLEAN_READINGS_SQL = (f"WITH b AS ({METER_CLIP_BOUNDS_SQL}) SELECT reading_id, building_id, t, "
                      + ", ".join(_capped(m) for m in METERS)
                      + ", temperature, humidity, CAST((" + " + ".join(METERS) + ") = 0 AS INTEGER) AS all_zero"
                      + f" FROM ({FILLED_READINGS_SQL})")


# ---------------------------------------------------------------- features

def _features(spark, folder, keys=KEYS, segment_rows=series.DEFAULT_SEGMENT_ROWS):
    cleaned = _clean(spark, folder, keys, segment_rows)
    return features.engineer_features(cleaned.rows, keys)


def engineer_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The engineered feature table per building series; written once to the output folder."""
    feats = features.feature_table(_features(spark, folder))
    path = f"{output_dir(spark, 'engineer_features', out_dir)}/features"
    feats.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def keyless_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features with the whole table as one time-ordered series, buildings ignored.

    Still parallel: the single series is cut into segments like any other.
    """
    return features.feature_table(_features(spark, folder, keys=()))


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 168-row mean of each capped meter per building series."""
    return _features(spark, folder).select("reading_id", *[f"{m}_rmean" for m in METERS])


def rolling_std(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 168-row sample standard deviation of each capped meter (0 for one row)."""
    return _features(spark, folder).select("reading_id", *[f"{m}_rstd" for m in METERS])


def rolling_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Deviation of each meter from its trailing baseline, in standard deviations."""
    return _features(spark, folder).select("reading_id", *[f"{m}_dev" for m in METERS])


def meter_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Each capped meter 1, 24 and 168 rows earlier in its series, 0 where none."""
    return _features(spark, folder).select(
        "reading_id", *[f"{m}_lag{k}" for m in METERS for k in (1, 24, 168)])


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hour, weekday, month, weekend and business-hour flags of each valid reading time."""
    return features.calendar_parts(_loaded(spark, folder)).select(
        "reading_id", "hour", "day_of_week", "month", "is_weekend", "is_business_hour")


CALENDAR_FEATURES_SQL = f"""
SELECT reading_id, CAST(hour(t) AS INTEGER) AS hour, CAST(isodow(t) - 1 AS INTEGER) AS day_of_week,
  CAST(month(t) AS INTEGER) AS month, CAST(isodow(t) >= 6 AS INTEGER) AS is_weekend,
  CAST(hour(t) BETWEEN 8 AND 18 AS INTEGER) AS is_business_hour
FROM ({LOADED_READINGS_SQL})
"""


def temperature_electricity_interaction(spark: SparkSession, folder: str) -> DataFrame:
    """Filled temperature times filled, capped electricity per reading."""
    cleaned = _clean(spark, folder)
    return features.interaction(cleaned.rows).select("reading_id", "temp_x_elec")


TEMPERATURE_ELECTRICITY_INTERACTION_SQL = (
    f"SELECT reading_id, temperature * electricity AS temp_x_elec FROM ({CLEAN_READINGS_SQL})")

_W_R = "(PARTITION BY building_id ORDER BY t, reading_id ROWS BETWEEN 167 PRECEDING AND CURRENT ROW)"
_W_O = "(PARTITION BY building_id ORDER BY t, reading_id)"

ROLLING_MEAN_SQL = "SELECT reading_id, " + ", ".join(
    f"avg({m}) OVER {_W_R} AS {m}_rmean" for m in METERS) + f" FROM ({CLEAN_READINGS_SQL})"

ROLLING_STD_SQL = "SELECT reading_id, " + ", ".join(
    f"coalesce(stddev_samp({m}) OVER {_W_R}, 0.0) AS {m}_rstd" for m in METERS) + f" FROM ({CLEAN_READINGS_SQL})"

ROLLING_ZSCORE_SQL = "SELECT reading_id, " + ", ".join(
    f"({m} - avg({m}) OVER {_W_R}) / (coalesce(stddev_samp({m}) OVER {_W_R}, 0.0) + 0.00001) AS {m}_dev"
    for m in METERS) + f" FROM ({CLEAN_READINGS_SQL})"

METER_LAGS_SQL = "SELECT reading_id, " + ", ".join(
    f"coalesce(lag({m}, {k}) OVER {_W_O}, 0.0) AS {m}_lag{k}" for m in METERS for k in (1, 24, 168)
) + f" FROM ({CLEAN_READINGS_SQL})"


def select_model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's 25 model inputs as one array, in the fixed order."""
    return features.select_features(_features(spark, folder)).select("reading_id", "features")


# ---------------------------------------------------------------- slice

def unusual_electricity_top_buildings(spark: SparkSession, folder: str, k: int = 5,
                                      threshold: float = 1.5) -> DataFrame:
    """Among the k best-covered buildings: how often capped electricity leaves its weekly baseline.

    The buildings are chosen first (semi-join), so cleaning, bounds and
    windows only touch their rows.
    """
    loaded = _loaded(spark, folder)
    chosen = profiling.top_entities(profiling.coverage(loaded), k)
    rows = profiling.keep_entities(loaded, chosen).drop(*NOT_MEASURED)
    cleaned = cleaning.clean_readings(rows, KEYS)
    feats = series.rolling_features(cleaned.rows, KEYS, ["electricity"], lags=(),
                                    passthrough=["reading_id"])
    flagged = feats.withColumn("flag", ((F.col("electricity_dev") > threshold)
                                        | (F.col("electricity_dev") <= -threshold)).cast("int"))
    return flagged.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.sum("flag").cast("long").alias("anomaly_count"),
        C.round_half_even(F.avg("electricity")).alias("avg_electricity"),
        C.round_half_even(F.lit(100.0) * F.sum("flag") / F.count(F.lit(1))).alias("anomaly_rate"))


def _top5_clean_sql() -> str:
    top = f"SELECT building_id FROM ({TOP_COVERED_BUILDINGS_SQL})"
    loaded = f"SELECT * FROM ({LOADED_READINGS_SQL}) WHERE building_id IN ({top})"
    filled = "SELECT reading_id, building_id, t, " + ", ".join(
        f"coalesce(last_value({c} IGNORE NULLS) OVER {_W_F}, first_value({c} IGNORE NULLS) OVER {_W_B}, 0.0) AS {c}"
        for c in MEASURES) + f" FROM ({loaded})"
    return (f"WITH f AS ({filled}), b AS (SELECT quantile_cont(electricity, 0.01) AS lo, "
            f"quantile_cont(electricity, 0.99) AS hi FROM f), "
            f"c AS (SELECT reading_id, building_id, t, least(greatest(electricity, (SELECT lo FROM b)), "
            f"(SELECT hi FROM b)) AS electricity FROM f), "
            f"d AS (SELECT *, (electricity - avg(electricity) OVER {_W_R}) / "
            f"(coalesce(stddev_samp(electricity) OVER {_W_R}, 0.0) + 0.00001) AS dev FROM c) ")


UNUSUAL_ELECTRICITY_TOP_BUILDINGS_SQL = _top5_clean_sql() + """
SELECT building_id, count(*) AS total_records,
  CAST(sum(CASE WHEN dev > 1.5 OR dev <= -1.5 THEN 1 ELSE 0 END) AS BIGINT) AS anomaly_count,
  round_even(avg(electricity) * 100, 0) / 100 AS avg_electricity,
  round_even(100.0 * sum(CASE WHEN dev > 1.5 OR dev <= -1.5 THEN 1 ELSE 0 END) / count(*) * 100, 0) / 100
    AS anomaly_rate
FROM d GROUP BY building_id
"""




def hourly_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every building as a gapless hourly series, so that 168 rows are one week."""
    return hourly_series(latest_per_key(_loaded(spark, folder)))


HOURLY_READINGS_SQL = f"""
WITH r AS (
  SELECT *, date_trunc('hour', t) AS hour_start FROM ({LOADED_READINGS_SQL}) WHERE building_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY building_id, t ORDER BY received_at DESC, reading_id DESC) = 1),
grid AS (SELECT building_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM r GROUP BY building_id)
SELECT building_id, hour_start, count(reading_id) AS readings, sum(electricity) AS electricity, sum(chilled_water) AS chilled_water,
  sum(steam) AS steam, sum(hot_water) AS hot_water, sum(gas) AS gas, sum(water) AS water, avg(temperature) AS temperature,
  avg(humidity) AS humidity
FROM grid LEFT JOIN r USING (building_id, hour_start) GROUP BY building_id, hour_start
"""
