"""Gap filling, all-zero flags and percentile capping of meter readings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.config import METERS, WEATHER
from meterlens.operators import series
from meterlens.operators.quantiles import exact_percentiles
from meterlens.session import cut_lineage


def flag_all_zero(df: DataFrame, meters=METERS, out: str = "all_zero") -> DataFrame:
    """``all_zero`` = 1 when the meters sum to exactly 0 (nulls as 0), else 0.

    A sum, not a check of each meter: +1 and -1 also qualify.  Nothing is dropped.
    """
    total = F.lit(0.0)
    for m in meters:
        total = total + F.coalesce(F.col(m), F.lit(0.0))
    return df.withColumn(out, (total == 0).cast("int"))


def all_zero_rate(flagged: DataFrame, flag: str = "all_zero") -> DataFrame:
    """Count and percent of rows flagged all-zero."""
    return flagged.agg(
        F.coalesce(F.sum(F.col(flag).cast("long")), F.lit(0)).cast("long").alias("all_zero_rows"),
        (F.lit(100.0) * F.avg(F.col(flag).cast("double"))).alias("all_zero_pct"))


def clip_bounds(df: DataFrame, cols=METERS, lo: float = 0.01, hi: float = 0.99) -> dict[str, tuple]:
    """Exact interpolated ``lo`` and ``hi`` percentiles of each column, pooled over all rows."""
    q = exact_percentiles(df, cols, [lo, hi])
    return {c: (q[(c, lo)], q[(c, hi)]) for c in cols}


def bounds_frame(spark: SparkSession, bounds: dict[str, tuple]) -> DataFrame:
    """The capping bounds as a small table (column, lo, hi), for saving and reports."""
    return spark.createDataFrame([(c, lo, hi) for c, (lo, hi) in bounds.items()],
                                 "column string, lo double, hi double")


def bounds_from_frame(frame: DataFrame) -> dict[str, tuple]:
    return {r["column"]: (r["lo"], r["hi"]) for r in frame.collect()}


def winsorize(df: DataFrame, bounds: dict[str, tuple]) -> DataFrame:
    """Cap each column into its (lo, hi) bounds; nulls stay null.

    The bounds are a handful of constants, so they enter the plan as literals
    and no join is needed.
    """
    exprs = {}
    for c, (lo, hi) in bounds.items():
        if c not in df.columns or lo is None:
            continue
        x = F.col(c)
        exprs[c] = F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(float(lo))), F.lit(float(hi))))
    return df.withColumns(exprs)


@dataclass
class Cleaned:
    """Filled, flagged and capped readings, with the bounds used for capping."""

    rows: DataFrame
    bounds: dict


def fill_readings(readings: DataFrame, keys=("building_id",), cols=METERS + WEATHER,
                  segment_rows: int = series.DEFAULT_SEGMENT_ROWS, forward=True,
                  backward=True, zero=True) -> DataFrame:
    """Segment the series and fill gaps in ``cols``; keeps the segment columns."""
    cols = [c for c in cols if c in readings.columns]
    seg = series.segment_series(readings, keys, segment_rows=segment_rows)
    return series.fill_gaps(seg, keys, cols, forward=forward, backward=backward, zero=zero)


def clean_readings(readings: DataFrame, keys=("building_id",), lo: float = 0.01, hi: float = 0.99,
                   segment_rows: int = series.DEFAULT_SEGMENT_ROWS, bounds: dict | None = None) -> Cleaned:
    """Fill every series forward, backward, then with 0; flag all-zero rows; cap meters.

    Capping bounds are the exact 1st and 99th percentiles of the filled meters
    over all rows (all buildings pooled), unless saved ``bounds`` are given.
    The filled table is written to the shared folder once, since the percentile
    passes and the capping all read it.
    """
    filled = flag_all_zero(fill_readings(readings, keys, segment_rows=segment_rows))
    filled = cut_lineage(filled, "filled")
    meters = [m for m in METERS if m in filled.columns]
    if bounds is None:
        bounds = clip_bounds(filled, meters, lo, hi)
    return Cleaned(winsorize(filled, bounds), bounds)


def approx_bounds(df: DataFrame, cols=METERS, lo: float = 0.01, hi: float = 0.99,
                  accuracy: int = 10_000) -> DataFrame:
    """Approximate percentile bounds per column in one pass of bounded memory.

    ``percentile_approx`` keeps a sketch of about ``accuracy`` entries per
    column, so its rank error is at most n / accuracy, well inside 0.1% of n.
    """
    wide = df.agg(*[F.percentile_approx(F.col(c).cast("double"), [lo, hi], accuracy).alias(c)
                    for c in cols])
    return (wide.unpivot([], list(cols), "column", "b")
            .select("column", F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi")))
