"""Passages of benchmark items in training texts, found by spaced seeds.

A seed is a window of words of which a fixed mask ignores some, so a changed word doesn't hide a passage
from every mask.  Where a seed of a text equals one of an item, the two are laid over each other at that
place, and the best-matching stretch decides.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.common import map_batches, read, steps
from meterlens.llm.words import mix, word_hashes

#: Masks over successive words: 1 compares a word, 0 ignores it.
MASKS = ("11111111", "1101101111", "1111011011", "10111011101")
#: Words that must agree, or all of a shorter item's; items under the shortest mask are never found.
LEAST_WORDS = 13
#: Characters of benchmark text that are laid over the corpus at a time; a larger benchmark takes more passes.
BLOCK_CHARS = 16_000_000
_WEIGHTS = np.random.default_rng(11).integers(0, 2**63, size=max(map(len, MASKS)), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_PUNCTUATION = bytes(i for i in range(33, 127) if not chr(i).isalnum())


def plain(text: bytes) -> bytes:
    """Lower-cased text without ASCII punctuation, so that neither hides a passage."""
    return text.decode().lower().encode().translate(None, _PUNCTUATION)


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash under ``mask`` of the window that starts at each word."""
    n = max(0, len(words) - len(mask) + 1)
    total = np.full(n, len(mask), dtype=np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            total += words[i : i + n] * _WEIGHTS[i]
    return mix(total)


class Items:
    """Seeds of benchmark items, sorted for joining."""

    def __init__(self, texts: list[str]):
        self.words, self.ends = word_hashes([plain(t.encode()) for t in texts])
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.ends))
        self.tables = []
        for mask in MASKS:
            s = seeds(self.words, mask)
            whole = np.flatnonzero(self.owner[: len(s)] == self.owner[len(self.words) - len(s) :])
            order = whole[np.argsort(s[whole], kind="stable")]
            near = np.zeros(1 << 20, dtype=bool)
            near[(s[whole] >> np.uint64(44)).astype(np.int64)] = True
            self.tables.append((mask, s[order], order, near))

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Pairs (place in ``words``, place in the items) with an equal seed."""
        out = [np.zeros((0, 2), dtype=np.int64)]
        for mask, keys, places, near in self.tables:
            s = seeds(words, mask)
            at = np.flatnonzero(near[(s >> np.uint64(44)).astype(np.int64)])
            low, high = np.searchsorted(keys, s[at], "left"), np.searchsorted(keys, s[at], "right")
            n = high - low
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            out.append(np.stack([np.repeat(at, n), places[np.repeat(low, n) + within]], axis=1))
        return np.concatenate(out)


def best_stretch(same: np.ndarray) -> tuple[int, int, int]:
    """Start, end and agreeing words of the stretch with the most agreement, a differing word costing two."""
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -2))])
    low = np.minimum.accumulate(total)
    end = int((total - low).argmax())
    start = int(total[: end + 1].argmin())
    return start, end, int(same[start:end].sum())


def find_passages(df: DataFrame, key: str, text: str, items: DataFrame, item: str, item_text: str) -> DataFrame:
    """A row for each text and item that share a passage: the agreeing words and where they lie.

    ``start`` and ``n_words`` give the stretch in words of the text, ``item_start`` its place in the item;
    words of punctuation alone don't count.
    Null and empty texts share nothing.
    """
    items = items.where(F.col(item_text).isNotNull()).select(item, item_text).distinct()
    chars = items.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    schema = (f"{key} {dict(df.dtypes)[key]}, {item} {dict(items.dtypes)[item]}, "
              "matched_words long, start long, n_words long, item_start long")
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == block).collect()
        found.append(_search(df.select(key, text), key, item, [r[0] for r in rows], [r[1] for r in rows], schema))
    return reduce(DataFrame.union, found)


def _search(df: DataFrame, key: str, item: str, ids: list, texts: list[str], schema: str) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(Items(texts))

    def work(batch: pa.RecordBatch) -> dict:
        known, rows, keys = shared.value, [], batch.column(0).to_pylist()
        for first, held in steps(batch.column(1).to_pylist()):
            words, ends = word_hashes([plain(t) for t in held])
            hits = known.hits(words)
            if not len(hits):
                continue
            text = np.searchsorted(ends, hits[:, 0], "right") - 1
            which = known.owner[hits[:, 1]]
            best: dict[tuple[int, int], tuple[int, ...]] = {}
            for t, i, shift in np.unique(np.stack([text, which, hits[:, 0] - hits[:, 1]], axis=1), axis=0).tolist():
                a = max(int(ends[t]), int(known.ends[i]) + shift)
                b = min(int(ends[t + 1]), int(known.ends[i + 1]) + shift)
                if b <= a:
                    continue
                start, end, n = best_stretch(words[a:b] == known.words[a - shift : b - shift])
                if n >= min(LEAST_WORDS, int(known.ends[i + 1] - known.ends[i])):
                    row = (n, a + start - int(ends[t]), end - start, a + start - shift - int(known.ends[i]))
                    best[t, i] = max(best.get((t, i), row), row)
            rows += [(keys[first + t], ids[i], *row) for (t, i), row in best.items()]
        names = [key, item, "matched_words", "start", "n_words", "item_start"]
        return dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)) if rows else {n: [] for n in names}

    return map_batches(df, work, schema)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item that share a passage."""
    return find_passages(read(spark, folder, "documents"), "doc_id", "text", read(spark, folder, "benchmark"), "item_id", "text")
