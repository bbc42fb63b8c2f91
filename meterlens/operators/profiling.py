"""Profiles, coverage, building choice and global ordering of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from meterlens.functions.columns import round_half_even
from meterlens.operators import series


def profile(df: DataFrame, time: str = "t", key: str = "building_id",
            n_columns: int | None = None) -> DataFrame:
    """One row: row count, column count, first and last valid time, distinct keys."""
    cols = n_columns if n_columns is not None else len([c for c in df.columns if c != time])
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(cols).cast("int").alias("column_count"),
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        F.count_distinct(F.col(key)).alias("buildings"))


def missing_percent(df: DataFrame) -> DataFrame:
    """Percent of missing values per column, 2 decimals, halves to even.

    NaN counts as missing in floating columns; empty text does not.
    """
    exprs = []
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            miss = miss | F.isnan(F.col(f.name))
        exprs.append((100.0 * F.count_if(miss) / F.count(F.lit(1))).alias(f.name))
    wide = df.agg(*exprs)
    names = [f.name for f in df.schema.fields]
    long = wide.unpivot([], names, "column_name", "share")
    return long.select("column_name", round_half_even(F.col("share")).alias("missing_pct"))


def coverage(loaded: DataFrame, key: str = "building_id", col: str = "electricity") -> DataFrame:
    """Non-missing ``col`` readings per non-null key; keys with none appear with 0."""
    return (loaded.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(col).alias("n")))


def top_entities(cov: DataFrame, k: int | None = 5, key: str = "building_id") -> DataFrame:
    """The k keys with the largest ``n``, ties to the smaller key, ranked 1..k.

    ``k=None`` keeps every key.
    """
    ordered = cov.orderBy(F.desc("n"), F.asc(key))
    if k is not None:
        ordered = ordered.limit(k)
    # the ranked set is at most k rows, so one ordered window over it is cheap
    return ordered.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("n"), F.asc(key))).cast("int"))


def keep_entities(df: DataFrame, chosen: DataFrame, key: str = "building_id",
                  small: bool = True) -> DataFrame:
    """Rows whose key equals a chosen key exactly; null keys never match.

    ``chosen`` is a top-k list (k rows), so it is broadcast to a semi-join.
    """
    keys = chosen.select(key).distinct()
    return df.join(F.broadcast(keys) if small else keys, key, "left_semi")


def order_by_time(df: DataFrame, time: str = "t", row_id: str = "reading_id",
                  segment_rows: int = series.DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Global 1-based ``position`` in (time, row_id) order, null times last.

    Computed without a single-task window: valid rows are numbered by the
    segmenter over their days, unparsed rows by one over equal-width buckets of
    ``row_id``, and shifted after the valid ones.
    """
    df = df.select(row_id, time)
    timed = series.segment_series(df.where(F.col(time).isNotNull()), [], time, row_id,
                                  segment_rows=segment_rows)
    untimed_rows = df.where(F.col(time).isNull())
    stats = df.agg(F.count(time).alias("n_timed"),
                   F.min(F.when(F.col(time).isNull(), F.col(row_id))).alias("lo"),
                   F.max(F.when(F.col(time).isNull(), F.col(row_id))).alias("hi")).first()
    n_timed = stats["n_timed"]
    lo, hi = stats["lo"], stats["hi"]
    width = max(1, ((hi - lo) // 1024 + 1)) if lo is not None else 1
    untimed = series.segment_series(
        untimed_rows, [], row_id, row_id, segment_rows=segment_rows,
        bucket=F.floor((F.col(row_id) - F.lit(lo if lo is not None else 0)) / F.lit(width)))
    out = timed.select(row_id, time, (F.col(series.POS) + 1).alias("position")).unionByName(
        untimed.select(row_id, time, (F.col(series.POS) + 1 + F.lit(n_timed)).alias("position")))
    return out.withColumn("position", F.col("position").cast("long"))
