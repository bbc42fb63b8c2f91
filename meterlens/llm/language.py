"""Language identification by cross-parsing against labelled text of each language.

A suffix automaton of each language's text finds, from any place of a document, the longest match in
that text.  Cutting the document into such matches one after another gives its phrases; the language
that needs the fewest, normalised by the size of its text, wins.
"""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.llm.common import map_batches, only_model, read, steps

UNDETERMINED = "und"
#: Labelled rows per language, and characters of them, that an automaton is built from.
SAMPLE_ROWS, SAMPLE_CHARS = 400, 40_000
#: Long texts are cut into blocks of so many characters that are parsed side by side.
BLOCK = 512
_OTHER, _SPACE, _PAD = 1, 0, 2  # letters of no language's text; all that isn't a letter; past the end
#: The most frequent letters are one symbol each.  Where there are others, they are three digits each.
FREQUENT, _BASE, _LONG = 100, 104, 255
#: Symbols of a language's text that its automaton is built from.
SAMPLE_SYMBOLS = 60_000


class Automaton:
    """Suffix automaton of one text as a table: state x letter -> state, or -1."""

    def __init__(self, text: np.ndarray, letters: int):
        most = 2 * len(text) + 2
        step = np.full((most, letters), -1, dtype=np.int32)
        link, length = [-1], [0]
        edges: list[dict[int, int]] = [{}]
        last = 0
        for c in text.tolist():
            new = len(link)
            link.append(0)
            length.append(length[last] + 1)
            edges.append({})
            p = last
            while p != -1 and c not in edges[p]:
                edges[p][c] = new
                p = link[p]
            if p != -1:
                q = edges[p][c]
                if length[p] + 1 == length[q]:
                    link[new] = q
                else:
                    copy = len(link)
                    link.append(link[q])
                    length.append(length[p] + 1)
                    edges.append(edges[q].copy())
                    while p != -1 and edges[p].get(c) == q:
                        edges[p][c] = copy
                        p = link[p]
                    link[q] = link[new] = copy
            last = new
        for state, out in enumerate(edges):
            for c, to in out.items():
                step[state, c] = to
        self.step = np.ascontiguousarray(step[: len(link)])
        self.step[:, _PAD] = np.arange(len(link))
        self.bits = np.log2(max(2, len(text)))


class Parser:
    """Counts the phrases of texts against each language's automaton."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters = Counter(c for s in samples.values() for c in s.lower() if c.isalpha())
        known = sorted(sorted(letters, key=lambda c: (-letters[c], c))[:FREQUENT])
        long = len(letters) > len(known)
        code = np.fromiter(((_LONG if long else _OTHER) if chr(i).isalpha() else _SPACE for i in range(0x110000)), np.uint8, 0x110000)
        for k, c in enumerate(known):
            code[ord(c)] = k + 3
            if len(c.upper()) == 1:
                code[ord(c.upper())] = k + 3
        self.code, self.digits = code, len(known) + 3
        self.letters = self.digits + _BASE * long
        self.automata = [Automaton(self.read([samples[x]])[0][0][:SAMPLE_SYMBOLS], self.letters) for x in self.languages]

    @classmethod
    def of_samples(cls, samples: str) -> Parser:
        """From the samples of all languages as a JSON object."""
        return cls(json.loads(samples))

    def read(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Letter codes of each text, a run of other characters being one; whether it has a letter."""
        out = []
        for t in texts:
            points = np.frombuffer(t.encode("utf-32-le", "surrogatepass"), dtype="<u4")
            c = self.code[points]
            keep = c != _SPACE
            keep[1:] |= c[:-1] != _SPACE
            c, points = c[keep], points[keep]
            if len(at := np.flatnonzero(c == _LONG)):
                size = np.where(c == _LONG, 3, 1)
                first = (np.cumsum(size) - size)[at]
                c = np.repeat(c, size)
                for place, digit in enumerate((points[at] // _BASE**2, points[at] // _BASE % _BASE, points[at] % _BASE)):
                    c[first + place] = self.digits + digit
            out.append(c)
        return out, [bool((c != _SPACE).any()) for c in out]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns), by blocks in step."""
        blocks = [-(-len(t) // BLOCK) for t in texts]
        lanes = np.full((sum(blocks), BLOCK), _PAD, dtype=np.int64)
        at = 0
        for t, n in zip(texts, blocks, strict=True):
            lanes[at : at + n].reshape(-1)[: len(t)] = t
            at += n
        used = (lanes != _PAD).sum(axis=1)
        order = np.argsort(-used, kind="stable")
        columns = np.ascontiguousarray(lanes[order].T)
        alive = np.searchsorted(-used[order], -np.arange(BLOCK), side="left")  # lanes longer than each place
        owner = np.repeat(np.arange(len(texts)), blocks)[order]
        found = np.zeros((len(texts), len(self.automata)))
        for k, a in enumerate(self.automata):
            step, width = a.step.ravel(), a.step.shape[1]
            state = np.zeros(len(lanes), dtype=np.int64)
            count = np.ones(len(lanes))
            for i in range(BLOCK):
                n = alive[i]
                if not n:
                    break
                c = columns[i, :n]
                to = step[state[:n] * width + c]
                ended = np.flatnonzero(to < 0)
                if len(ended):
                    count[ended] += 1
                    to[ended] = np.maximum(step[c[ended]], 0)  # a letter unknown here is a phrase of its own
                state[:n] = to
            found[:, k] = np.bincount(owner, weights=count, minlength=len(texts)) * a.bits
        return found

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1: how far the next best falls behind."""
        codes, lettered = self.read(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cost = self.phrases(codes) + 1e-9
        best = cost.argmin(axis=1)
        low = cost[np.arange(len(texts)), best]
        if len(self.languages) > 1:
            score = 1 - low / np.partition(cost, 1, axis=1)[:, 1]
        else:
            score = np.ones(len(texts))
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
        return names, np.where(lettered, np.clip(score, 0, 1), 0.0)


def sample_languages(df: DataFrame, key: str, text: str, lang: str, rows: int = SAMPLE_ROWS,
                     chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """Up to ``chars`` characters of text for each language, from ``rows`` rows in order of a hash of their key."""
    order = Window.partitionBy(lang).orderBy(F.xxhash64(F.col(key).cast("string")), key)
    taken = (df.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
             .select(lang, key, F.substring(text, 1, chars // 40).alias("_text"))
             .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= rows)
             .groupBy(lang).agg(F.array_sort(F.collect_list(F.struct("_rank", "_text"))).alias("_rows")))
    joined = F.substring(F.array_join(F.col("_rows._text"), " "), 1, chars)
    return {r[0]: r[1] for r in taken.select(lang, joined).collect() if any(c.isalpha() for c in r[1])}


def identify_language(df: DataFrame, key: str, text: str, samples: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """``key``, the columns ``keep``, ``lang_pred`` and ``score`` of every whole text.

    A text that is null or has no letter gets ``und`` and 0; so does every text without samples.
    """
    shared = df.sparkSession.sparkContext.broadcast(json.dumps(samples))
    columns = [key, *(keep or [])]
    kinds = dict(df.dtypes)

    def work(batch: pa.RecordBatch) -> dict:
        parser = only_model(shared.value, Parser.of_samples)
        names, scores = [], []
        for _, held in steps(batch.column(len(columns)).to_pylist()):
            a, b = parser.predict([x.decode() for x in held])
            names += a
            scores.append(b)
        return {c: batch.column(i) for i, c in enumerate(columns)} | {"lang_pred": names, "score": np.concatenate(scores)}

    return map_batches(df.select(*columns, F.col(text).alias("_parsed")), work,
                       ", ".join(f"`{c}` {kinds[c]}" for c in columns) + ", lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones.

    The fifth whose crc32 of the id divides by 5 is held out, for measuring accuracy.
    """
    docs = read(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    samples = sample_languages(docs.where(~F.col("held_out")), "doc_id", "text", "lang")
    return identify_language(docs, "doc_id", "text", samples, ["held_out"])
