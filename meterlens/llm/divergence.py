"""How far the words of each source differ from those of the other sources of its language.

The documents with each white-space chunk are counted first, and each distinct chunk of the corpus is cut
into terms once.  A document with a term in several chunks ("word", "Word,") counts up to once for each
of them, so the sums can only be too high: terms that stay below the limit go, and the chunks of the
others are joined back to the documents, which gives exact documents and occurrences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.llm.common import broadcast_if_small, map_batches, read
from meterlens.session import cut_lineage

#: A term: letters A-Z and whatever lies outside ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Distinct chunks that a task holds before it passes their counts on.
CHUNKS_HELD = 500_000
#: Shares are whole billionths.
UNIT = 1_000_000_000


def count_chunks(docs: DataFrame) -> DataFrame:
    """(lang, chunk, docs) of documents (text, lang); a chunk may have several rows, which add up.

    Chunks lie between ASCII white space, which no term contains.
    """
    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, held in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang, pa.string()), len(held)), pa.array(held.keys(), pa.binary(), size=len(held)).cast(pa.string()),
                 pa.array(held.values(), pa.int64(), size=len(held))], names=["lang", "chunk", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts.setdefault(lang, Counter()).update(set(text.split()))
            if sum(map(len, counts.values())) > CHUNKS_HELD:
                yield from rows(counts)
                counts = {}
        yield from rows(counts)

    return docs.select("text", "lang").mapInArrow(run, "lang string, chunk string, docs long")


def count_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """(lang, source, term, n): occurrences of the terms that ``least_docs`` documents of a language hold."""
    # By the second grouping, a chunk has one row for each language, however common it is.
    langs = (count_chunks(docs).groupBy("chunk", "lang").agg(F.sum("docs").alias("docs"))
             .groupBy("chunk").agg(F.collect_list(F.struct("lang", "docs")).alias("langs")))
    terms = F.regexp_extract_all(F.translate("chunk", _UPPER, _LOWER), F.lit(TERM), F.lit(0))
    chunks = cut_lineage(langs.withColumn("terms", terms).where(F.size("terms") > 0), "chunks")
    cut = chunks.select("chunk", "langs", F.explode("terms").alias("term")).select("chunk", "term", F.inline("langs"))
    likely = (cut.groupBy("lang", "term").agg(F.sum("docs").alias("most"), F.max("docs").alias("least"))
              .where(F.col("most") >= least_docs).select("lang", "term", (F.col("least") < least_docs).alias("open")))
    likely = cut_lineage(likely, "likely")
    forms = cut_lineage(cut.join(broadcast_if_small(likely), ["lang", "term"])
                        .groupBy("lang", "chunk").agg(F.collect_list(F.struct("term", "open")).alias("terms")), "forms")
    # Documents need telling apart only where a term's number of documents is still open.
    words = (docs.withColumn("doc", F.monotonically_increasing_id())
             .select("lang", "source", "doc", F.explode(F.split("text", r"[ \t-\r]+")).alias("chunk"))
             .join(broadcast_if_small(forms), ["lang", "chunk"]).select("lang", "source", "doc", F.inline("terms")))
    counts = (words.groupBy("lang", "source", "term", F.when(F.col("open"), F.col("doc")).alias("doc"))
              .agg(F.count("*").alias("n"))
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.count("doc").alias("docs"), F.count(F.when(F.col("doc").isNull(), 1)).alias("sure")))
    counts = cut_lineage(counts, "counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("sure").alias("sure"))
    return counts.drop("docs", "sure").join(kept.where((F.col("sure") > 0) | (F.col("docs") >= least_docs)).select("lang", "term"), ["lang", "term"])


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences, in whole billionths, from 1."""
    weighted = (n + 2).cast("decimal(28,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", weighted, (total + 2 * terms).cast("decimal(28,0)")) + 1


def _distances(batch: pa.RecordBatch) -> dict:
    """Summed distances between all sources of a language over a batch of its terms."""
    out: dict[str, list] = {"lang": [], "i": [], "distances": []}
    langs = np.array(batch.column(0).to_pylist(), dtype=object)
    places, shares, absent = (batch.column(c).to_pylist() for c in (1, 2, 3))
    for lang in dict.fromkeys(langs):
        rows = np.flatnonzero(langs == lang)
        p = np.array([absent[r] for r in rows], dtype=np.int64)
        for i, r in enumerate(rows):
            p[i, places[r]] = shares[r]
        for i in range(p.shape[1]):
            own = p[:, i : i + 1]
            out["lang"].append(lang)
            out["i"].append(i)
            out["distances"].append(((own - p) ** 2 // (own + p)).sum(axis=0))
    return out


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      least_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of a language differs from the others.

    The terms of a language are those in at least ``least_docs`` of its documents.  With p and q as smoothed
    shares of a term, its distance is ``(p - q)^2 / (p + q)``, rounded down.

    * Part ``pair``: every other source of the language with the distance summed over all terms.
    * Part ``term``: the ``top`` terms that the source uses more than its whole language does.

    Ranks go by falling value, ties by item.  A source without any term has pairs too; a language without
    terms gives distances of 0.  Null texts, languages and sources count as empty; repeated rows are
    documents of their own; other columns don't matter.  An empty table gives no rows.  The number of
    sources of one language must be moderate, since the result holds all their pairs.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))))
    counted = cut_lineage(count_terms(docs, least_docs), "counts")
    whole = counted.groupBy("lang", "term").agg(F.sum("n").alias("all_n"))
    kept = counted.join(whole, ["lang", "term"])
    langs = whole.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_n").alias("all_total"))
    totals = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct()
    groups = (groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["total", "terms", "all_total"])
              .withColumn("i", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1))
    groups = cut_lineage(groups, "groups")

    shares = kept.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    absent = groups.where("terms > 0").withColumn("p", share(F.lit(0), F.col("total"), F.col("terms")))
    absent = absent.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("i", "p")))["p"].alias("absent"))
    by_term = shares.groupBy("lang", "term").agg(F.collect_list("i").alias("places"), F.collect_list("p").alias("shares"))
    sums = (map_batches(by_term.join(absent, "lang").select("lang", "places", "shares", "absent"), _distances, "lang string, i int, distances array<long>")
            .select("lang", "i", F.posexplode("distances").alias("j", "value")).groupBy("lang", "i", "j").agg(F.sum("value").alias("value")))
    other = groups.select("lang", F.col("source").alias("item"), F.col("i").alias("j"))
    pairs = (groups.select("lang", "source", "i").join(other, "lang").where("i != j").join(sums, ["lang", "i", "j"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    q = share(F.col("all_n"), F.col("all_total"), F.col("terms"))
    typical = (shares.withColumn("q", q).where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of all documents, language by language."""
    return source_divergence(read(spark, folder, "documents"))
