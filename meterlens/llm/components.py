"""Connected components of a graph of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.session import cut_lineage


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(id, component): the smallest id that each linked id reaches.  Ids without a link are absent.

    Each step joins links with a minimum per id, so no id's links meet in one row; the number of steps
    grows with the logarithm of the longest chain, not with the size of a component.
    """
    links = cut_lineage(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, F.col("u") == F.col("w")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), "m")
        small = (large.join(low, F.col("u") == F.col("w")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low.select("w", "m")).where("u > v").distinct())
        links = cut_lineage(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select("u", "v").union(links.select("v", "v").distinct()).toDF("id", "component")
