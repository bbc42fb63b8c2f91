"""Document quality by weak supervision.

Simple rules each call a document good, bad, or abstain.  Expectation-maximisation over the votes of the
whole corpus estimates how accurate each rule is, without labels; a document stays if its probability of
being good, given all votes, is at least one half.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.common import map_batches, read, steps
from meterlens.llm.words import mix, shingles, word_hashes
from meterlens.session import cut_lineage

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_stops")


def measure(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and the counts of ``MEASURES`` for each whole text; all are 0 if it is null.

    n_repeat_words counts the words in runs of three that occur twice or more in the text; n_dup_lines
    the lines with a word that equal an earlier line; n_stops the marks that end sentences.
    """

    def work(batch: pa.RecordBatch) -> dict:
        rows = []
        for _, held in steps(batch.column(1).to_pylist()):
            words, ends = word_hashes(held, lower=False)
            sizes = np.diff(ends)
            owner = np.repeat(np.arange(len(held)), sizes)
            covered = np.zeros(len(words) + 2, dtype=bool)
            if len(words) >= 3:
                at = np.flatnonzero(owner[2:] == owner[:-2])
                runs = mix(shingles(words, 3)[at] + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                order = np.argsort(runs)
                same = runs[order][1:] == runs[order][:-1]
                twice = np.zeros(len(runs), dtype=bool)
                twice[order[1:][same]] = twice[order[:-1][same]] = True
                for shift in range(3):
                    covered[at[twice] + shift] = True
            repeated = np.bincount(owner[covered[: len(words)]], minlength=len(held))
            for data, n, r in zip(held, sizes, repeated, strict=True):
                t = data.decode()
                lines = [x for x in t.split("\n") if x.strip(BLANKS)]
                rows.append((n, len(t) - sum(map(t.count, BLANKS)), sum(map(t.count, SYMBOLS)), len(lines) - len(set(lines)), r,
                             len(lines), len(data.translate(None, _NOT_LETTERS)), sum(map(t.count, ".!?"))))
        return {key: batch.column(0)} | dict(zip(MEASURES, np.array(rows, dtype=np.int64).T, strict=True))

    return map_batches(df.select(key, text), work,
                       f"{key} {dict(df.dtypes)[key]}, " + ", ".join(f"{m} long" for m in MEASURES))


# Bytes that aren't part of a letter: ASCII without a-z and A-Z (later bytes of UTF-8 count as letters).
_NOT_LETTERS = bytes(i for i in range(128) if not chr(i).isalpha())


@dataclass(frozen=True)
class Rule:
    """Votes good (1) where ``value`` lies in ``good``, bad (-1) where it lies outside ``fair``, else abstains."""

    name: str
    value: Column
    good: tuple[float, float]
    fair: tuple[float, float]

    def vote(self) -> Column:
        return (F.when(self.value.between(*self.good), 1).when(~self.value.between(*self.fair), -1)
                .otherwise(0).cast("int").alias(self.name))


def default_rules() -> list[Rule]:
    """Rules on shares that don't depend on the language or length of a text."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return [
        Rule("symbols", F.col("n_symbols") / words, (0, 0.02), (0, 0.1)),
        Rule("repeated_words", F.col("n_repeat_words") / words, (0, 0.1), (0, 0.3)),
        Rule("repeated_lines", F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), (0, 0.05), (0, 0.3)),
        Rule("word_length", chars / words, (3, 9), (2, 14)),
        Rule("letters", F.col("n_letters") / chars, (0.95, 2.0), (0.93, 2.0)),
        Rule("sentences", F.col("n_stops") / words, (0.01, 0.25), (0.003, 0.5)),
    ]


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and how much each rule's good and bad votes weigh (log odds)."""

    prior: float
    weights: dict[str, tuple[float, float]]

    def posterior(self) -> Column:
        """Probability that a row with these votes is good; rules are taken as independent."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for name, (good, bad) in self.weights.items():
            odds = odds + F.when(F.col(name) == 1, good).when(F.col(name) == -1, bad).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(votes: DataFrame, names: list[str], rounds: int = 200) -> VoteModel:
    """Estimate how often each rule is right about good and about bad documents, from all votes.

    Only the counts of the vote patterns are gathered, at most 3 to the power of the rules.  The first
    guess doubts every document with a bad vote.  No vote may speak against what it says, which tells
    the good class from the bad; abstaining says nothing.
    """
    counted = votes.groupBy(*names).count().collect()
    cast = np.array([r[:-1] for r in counted], dtype=float).reshape(-1, len(names))
    n = np.array([r[-1] for r in counted], dtype=float)
    good = np.where((cast < 0).any(axis=1), 0.01, 0.99)
    weights, prior = np.tile([1.0, -1.0], (len(names), 1)), 0.8
    for _ in range(rounds):
        sure = {v: [(n * side) @ (cast == v) + 1 for side in (good, 1 - good)] for v in (1, -1)}  # one vote more of each
        right = sure[1][0] / (sure[1][0] + sure[-1][0])  # of good documents, called good
        caught = sure[-1][1] / (sure[1][1] + sure[-1][1])  # of bad documents, called bad
        new = np.stack([np.maximum(0, np.log(right / (1 - caught))), np.minimum(0, np.log((1 - right) / caught))], axis=1)
        prior = float(np.clip((n @ good + 8) / (n.sum() + 10), 0.05, 0.95))
        odds = math.log(prior / (1 - prior)) + (cast > 0) @ new[:, 0] + (cast < 0) @ new[:, 1]
        good = 1 / (1 + np.exp(-odds))
        if np.abs(new - weights).max() < 1e-9:
            break
        weights = new
    return VoteModel(prior, {x: (float(g), float(b)) for x, (g, b) in zip(names, weights, strict=True)})


def judge_quality(measured: DataFrame, rules: list[Rule] | None = None, doubtful: Column | None = None) -> DataFrame:
    """``measured`` with each rule's vote and ``quality``, the probability that the document is good.

    Documents for which ``doubtful`` holds are judged too, but the rules' accuracies are estimated
    without them: one plain kind of junk would else pass for all that is bad.
    """
    rules = rules or default_rules()
    voted = measured.select("*", *[r.vote() for r in rules])
    fitted = voted if doubtful is None else voted.where(~doubtful)
    return voted.withColumn("quality", fit_votes(fitted, [r.name for r in rules]).posterior())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base check, quality and verdict for every document.

    The base check fails texts of under 50 words and those of which more than half the words are in
    repeated runs of three; the rest is kept by quality.
    """
    measured = cut_lineage(measure(read(spark, folder, "documents"), "doc_id", "text"), "measures")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge_quality(measured, doubtful=failed).select(
        "doc_id", *MEASURES[:5], failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
