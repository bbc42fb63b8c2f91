"""Prepares a document table for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents that stay; its result is written and
read again before the next stage starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.bpe import encode
from meterlens.llm.common import broadcast_if_small, map_batches, read, tokenizer_json
from meterlens.llm.decontaminate import find_passages
from meterlens.llm.jaccard import similar_groups
from meterlens.llm.language import UNDETERMINED, identify_language, sample_languages
from meterlens.llm.repeats import remove_repeats
from meterlens.session import cut_lineage


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any language: no text, or no letter in it."""
    samples = sample_languages(docs, "doc_id", "text", "lang")
    # Other names keep any column of the documents apart from what is added.
    inner = docs.toDF(*(f"doc_{c}" for c in docs.columns))
    named = identify_language(inner, "doc_doc_id", "doc_text", samples, [c for c in inner.columns if c != "doc_doc_id"])
    return named.where(F.col("lang_pred") != UNDETERMINED).select(inner.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = similar_groups(docs, "doc_id", "text")
    gone = cut_lineage(groups.where("doc_id != component_id").select("doc_id").distinct(), "gone")
    return docs.join(broadcast_if_small(gone), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; drop documents of which nothing is left."""
    kept = remove_repeats(docs, "doc_id", "text").where("n_removed < n_bytes or n_bytes = 0").select("doc_id", "kept")
    # A cut may split a character; its remaining bytes go too.
    texts = map_batches(kept, lambda b: {"doc_id": b.column(0), "text": [x.decode(errors="ignore") for x in b.column(1).to_pylist()]},
                        f"doc_id {dict(docs.dtypes)['doc_id']}, text string")
    rest = docs.drop("text", "n_chars")
    return rest.join(texts, "doc_id").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    found = find_passages(docs, "doc_id", "text", read(spark, folder, "benchmark"), "item_id", "text")
    gone = cut_lineage(found.select("doc_id").distinct(), "gone")
    return docs.join(broadcast_if_small(gone), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document that is left."""
    return encode(docs, "doc_id", "text", tokenizer_json("word_bpe_49k.json")).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("contamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
