"""Bringing irregular series to a gapless hourly grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.config import METERS, WEATHER


def hourly_series(rows: DataFrame, key: str = "building_id", time: str = "t", sums=METERS, means=WEATHER) -> DataFrame:
    """One row per ``key`` and clock hour, from the hour of its first row to that of its last.

    Amounts (``sums``) add up within an hour and states (``means``) are averaged; hours without a value are
    null, and ``readings`` counts the rows.  Nothing is filled in.  Rows group by key and hour, so one
    busy key spreads over many tasks.
    """
    hour = F.date_trunc("hour", F.col(time)).cast("timestamp_ntz")
    hours = rows.withColumn("hour_start", hour).groupBy(key, "hour_start").agg(
        F.count("*").alias("readings"), *[F.sum(c).alias(c) for c in sums], *[F.avg(c).alias(c) for c in means])
    span = rows.groupBy(key).agg(F.min(hour).alias("_first"), F.max(hour).alias("_last"))
    grid = span.select(key, F.explode(F.sequence("_first", "_last", F.expr("interval 1 hour"))).alias("hour_start"))
    return grid.join(hours, [key, "hour_start"], "left").na.fill(0, ["readings"])
