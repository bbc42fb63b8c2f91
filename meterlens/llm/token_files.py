"""Token ids of documents as ORC files in key order, and their reading back.

ORC packs the ids by integer run-length encoding and keeps row indexes and a Bloom filter of the keys
for each stripe, so readers skip stripes that can't hold a key and read the others in parallel.
"""

from __future__ import annotations

import json
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.llm.common import lists, map_batches, only_model, read, tokenizer_json
from meterlens.session import scratch_path

END_ID = 0
# How byte-level tokenizers split a text before merging: contractions, then letters, digits or marks with the
# space before them, then white space.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


class ByteEncoder:
    """Encodes texts with the vocabulary of a byte-level tokenizer file.

    Such files write each byte as one printable character: printable ones of Latin-1 as they are, the
    others from code point 256 on.  Merges have the order of the ids, so ids serve as ranks.
    """

    def __init__(self, content: str):
        whole = json.loads(content)
        special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in whole["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; strings of special tokens become those tokens."""
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


def encode_ids(df: DataFrame, key: str, text: str, tokenizer: str, end_id: int | None = END_ID) -> DataFrame:
    """``key`` and ``ids``: the token ids of each whole text (null: empty), with ``end_id`` appended.

    ``tokenizer`` is the content of a byte-level tokenizer file.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)
    end = b"" if end_id is None else np.array([end_id], dtype="<u4").tobytes()

    def work(batch: pa.RecordBatch) -> dict:
        encoder = only_model(shared.value, ByteEncoder)
        ids = [encoder.encode(t or "") + end for t in batch.column(1).to_pylist()]
        return {key: batch.column(0), "ids": lists(np.frombuffer(b"".join(ids), dtype="<i4"), [len(x) // 4 for x in ids])}

    return map_batches(df.select(key, text), work, f"{key} {dict(df.dtypes)[key]}, ids array<int>")


def write_token_files(df: DataFrame, path: str, key: str, text: str, tokenizer: str) -> None:
    """Write the ids of all documents in ascending ``key`` order, one range of keys for each file.

    Column ``part`` numbers the files in that order.  Documents with equal keys are ordered by text.
    """
    ranged = (df.select(key, text).repartitionByRange(F.col(key).asc_nulls_first(), F.crc32(F.col(text)))
              .sortWithinPartitions(F.col(key).asc_nulls_first(), F.crc32(F.col(text)), text))
    (encode_ids(ranged, key, text, tokenizer)
     .select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"), key, "ids")
     .write.option("compression", "zstd").option("orc.create.index", "true").option("orc.bloom.filter.columns", key)
     .option("orc.row.index.stride", "10000").orc(path))


def read_token_files(spark: SparkSession, path: str, key: str) -> DataFrame:
    """``key``, ``start`` (ids of all documents before it), ``n_tokens`` and the crc32 of its ids.

    Starts add up within each file; the files' totals (one row for each file) give where each begins.
    """
    stored = spark.read.orc(path)

    def work(batch: pa.RecordBatch) -> dict:
        ids = batch.column(3)
        ends = ids.offsets.to_numpy().astype(np.int64)
        raw = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        return {"part": batch.column(0), "place": batch.column(1), key: batch.column(2), "n_tokens": np.diff(ends),
                "ids_crc32": [zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]}

    rows = map_batches(stored.select("part", "place", key, "ids"), work,
                       f"part int, place long, {key} {dict(stored.dtypes)[key]}, n_tokens long, ids_crc32 long")
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (stored.groupBy(F.col("part").alias("_file")).agg(F.sum(F.size("ids")).alias("_n"))
             .select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("_through", F.sum("n_tokens").over(within))
            .join(files, F.col("part") == F.col("_file"))
            .select(key, (F.col("_first") + F.col("_through") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"))


def token_file_index(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the byte-level token ids of all documents as ORC and index them from the files."""
    path = scratch_path(spark, "tokens")
    write_token_files(read(spark, folder, "documents"), path, "doc_id", "text",
                      tokenizer_json("byte_bpe_50k.json", tokenizer_dir))
    return read_token_files(spark, path, "doc_id")
