"""Min-max scaling of feature arrays and seeded, partition-independent sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_minmax(df: DataFrame, names, col: str = "features") -> list[tuple[int, str, float, float]]:
    """Per-position min and max of an array column: one aggregate, p pairs to the driver."""
    names = list(names)
    row = df.agg(*[F.min(F.col(col)[i]).alias(f"lo{i}") for i in range(len(names))],
                 *[F.max(F.col(col)[i]).alias(f"hi{i}") for i in range(len(names))]).first()
    return [(i, n, row[f"lo{i}"], row[f"hi{i}"]) for i, n in enumerate(names)]


def scaler_frame(spark: SparkSession, scaler) -> DataFrame:
    return spark.createDataFrame(scaler, "position int, feature string, min double, max double")


def scaler_from_frame(frame: DataFrame) -> list[tuple[int, str, float, float]]:
    return sorted((r["position"], r["feature"], r["min"], r["max"]) for r in frame.collect())


def apply_minmax(df: DataFrame, scaler, col: str = "features", out: str = "scaled") -> DataFrame:
    """(x - min) / (max - min) per position; a constant feature becomes 0.

    The scaler is p constants, so it enters the plan as literals.
    """
    parts = []
    for i, _, lo, hi in scaler:
        x = F.col(col)[i]
        if lo is None or hi is None or hi == lo:
            parts.append(F.when(x.isNotNull(), F.lit(0.0)))
        else:
            parts.append((x - F.lit(float(lo))) / F.lit(float(hi - lo)))
    return df.withColumn(out, F.array(*parts))


def lowest_keys(df: DataFrame, key: Column, n: int) -> DataFrame:
    """Rows of ``df`` that include the ``n`` with the lowest hash ``key``, and about twice as many at most.

    One pass counts how many rows lie in the lowest half of all hashes, in the lowest quarter and so on.
    """
    limits = [-(1 << 63) + (1 << (64 - halvings)) for halvings in range(1, 41)]
    held = df.agg(*[F.count_if(key < F.lit(limit)) for limit in limits]).first()
    enough = [limit for limit, rows in zip(limits, held, strict=True) if rows >= n]
    return df.where(key < F.lit(enough[-1])) if enough else df


def sample_rows(df: DataFrame, n: int = 50_000, seed: int = 42, row_id: str = "reading_id") -> DataFrame:
    """Exactly min(n, rows) rows, uniformly without replacement, repeatable by seed.

    Rows are ranked by a seeded 64-bit hash of their id, so the sample does
    not depend on partitioning or row order.  Only rows below a limit that about
    n of them pass are ordered, so the last task doesn't grow with the table.
    """
    key = F.xxhash64(F.lit(seed), F.col(row_id))
    near = lowest_keys(df, key, n)
    return near.withColumn("_sample_key", key).orderBy("_sample_key", row_id).limit(n).drop("_sample_key")
