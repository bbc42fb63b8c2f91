"""Weighted rendezvous sharding of records by a stable key, with a gapless slot in each shard."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.llm.common import read


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard whose draw for ``key`` is highest: -weight / ln(u), with u hashed from key and shard.

    Each shard's draw depends on the key and that shard alone, so a new shard takes records only into
    itself and a removed one gives up only its own.  A null key draws like any other single key.
    """
    draws = [F.struct((-F.lit(float(w)) / F.log(
        (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"shard {s}")), 12) + 0.5) / F.lit(2.0**52))).alias("draw"),
        F.lit(int(s)).alias("shard")) for s, w in sorted(weights.items())]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_within(df: DataFrame, group: str, key: str, order: list[str], slot: str = "slot",
                  parts: int = 256) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, no group passing through one task.

    Groups are cut into ``parts`` by a hash of ``key``; the counts of the parts (groups x parts rows,
    bounded) give each part its first number.  Rows equal in ``order`` are numbered in any order.
    """
    df = df.withColumn("_part", F.pmod(F.xxhash64(F.lit("part"), F.col(key)), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (df.groupBy(group, "_part").agg(F.count("*").alias("_n"))
             .select(F.col(group).alias("_g"), F.col("_part").alias("_p"),
                     F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    rank = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return (df.withColumn("_rank", rank)
            .join(F.broadcast(first), (F.col(group) == F.col("_g")) & (F.col("_part") == F.col("_p")))
            .withColumn(slot, F.col("_first") + F.col("_rank") - 1)
            .drop("_part", "_g", "_p", "_first", "_rank"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's shard by its id, its slot there, and its shard if there were one more.

    Size is the text's UTF-8 bytes plus 8.  A null text counts as empty.
    """
    even = {s: 1.0 for s in range(shards)}
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(F.col("doc_id"), even).alias("shard"),
        rendezvous_shard(F.col("doc_id"), even | {shards: 1.0}).alias("grown_shard"))
    return number_within(placed, "shard", "doc_id", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
