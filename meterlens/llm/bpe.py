"""Byte-pair encoding by a segment tree over the ranks of adjacent pairs, and decoding.

The tree's leaves hold the merge rank of each symbol and its right neighbour.  Its root names the
leftmost pair of the lowest rank; a merge changes three leaves, each in logarithmic time, so even a
word of a million letters is encoded in n log n steps.  Short words merge side by side, a tree for each
row of an array.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterlens.llm.common import WHITE, lists, map_batches, only_model, read, steps, tokenizer_json

_NONE = 1 << 62
_SHIFT = 32
# Pieces that the tokenizer never merges across: runs of ASCII letters or marks, single digits, and else
# whatever lies between white space.  Before a character outside ASCII, which may join the last one, none ends.
_CHUNKS = re.compile(rf"[A-Za-z]++(?![^\x00-\x7f])|[0-9](?![^\x00-\x7f])|[!-&(-/:-@\[-`{{-~]++(?=[A-Za-z])|[^{WHITE}]+")
#: Bytes that a Python worker spends on remembering chunks of text and their ids from one batch to the next.
REMEMBERED = 96 << 20
#: Symbols of the longest words that are merged side by side.
SIDE_BY_SIDE = 32


def merge(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Merge the leftmost adjacent pair of the lowest rank until no pair has a rank."""
    n = len(symbols)
    if n < 2:
        return symbols
    size = 1 << (n - 1).bit_length()
    tree = [_NONE] * (2 * size)
    for i in range(n - 1):
        if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None:
            tree[size + i] = rank << _SHIFT | i
    for i in range(size - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])
    if tree[1] == _NONE:
        return symbols
    parts: list[str | None] = list(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def put(i: int, value: int) -> None:
        i += size
        tree[i] = value
        while i > 1:
            i >>= 1
            low = tree[2 * i]
            other = tree[2 * i + 1]
            low = low if low < other else other
            if tree[i] == low:
                break
            tree[i] = low

    def rank_at(i: int) -> int:
        if i < 0 or after[i] >= n:
            return _NONE
        rank = ranks.get((parts[i], parts[after[i]]))
        return _NONE if rank is None else rank << _SHIFT | i

    while (best := tree[1]) != _NONE:
        i = best & ((1 << _SHIFT) - 1)
        gone = after[i]
        parts[i] += parts[gone]
        parts[gone] = None
        after[i] = after[gone]
        if after[i] < n:
            before[after[i]] = i
        put(gone, _NONE)
        put(i, rank_at(i))
        if before[i] >= 0:
            put(before[i], rank_at(before[i]))
    return [p for p in parts if p is not None]


class PairTable:
    """Ranks of pairs of token ids, and the token that each pair becomes, for many pairs at a time."""

    def __init__(self, ranks: dict[tuple[str, str], int], ids: dict[str, int]):
        pairs = [(ids[a] << _SHIFT | ids[b], rank, ids[a + b]) for (a, b), rank in ranks.items()]
        keys, rank, merged = np.array(pairs or [(-1, 0, 0)], dtype=np.int64).T
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], rank[order]
        self.merged = np.zeros(rank.max() + 1, dtype=np.int64)
        self.merged[rank] = merged

    def leaves(self, a: np.ndarray, b: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of each pair as one number; a negative id is no symbol."""
        key = a << _SHIFT | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((a >= 0) & (b >= 0) & (self.keys[at] == key), self.ranks[at] << _SHIFT | place, _NONE)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge each row of ids, padded by -1 to a power of two, like ``merge``; gaps are -1."""
        n, size = symbols.shape
        # One column more on the right stands for the end, and, as place -1, for the start.
        symbols = np.pad(symbols, ((0, 0), (0, 1)), constant_values=-1)
        place = np.arange(size + 1)
        after, before = np.tile(np.minimum(place + 1, size), (n, 1)), np.tile(np.where(place, place - 1, size), (n, 1))
        tree = np.full((n, 2 * size), _NONE, dtype=np.int64)
        tree[:, size:] = self.leaves(symbols[:, :-1], symbols[:, 1:], place[:-1])
        for i in range(size - 1, 0, -1):
            tree[:, i] = np.minimum(tree[:, 2 * i], tree[:, 2 * i + 1])
        rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(rows):
            best = tree[rows, 1]
            i = best & ((1 << _SHIFT) - 1)
            gone = after[rows, i]
            right, left = after[rows, gone], before[rows, i]
            symbols[rows, i] = self.merged[best >> _SHIFT]
            symbols[rows, gone] = -1
            after[rows, i] = right
            before[rows, right] = i
            now = symbols[rows, i]
            tree[rows, size + gone] = _NONE
            tree[rows, size + i] = self.leaves(now, symbols[rows, right], i)
            known = left < size
            tree[rows[known], size + left[known]] = self.leaves(symbols[rows, left], now, left)[known]
            for leaf in (gone, i, np.where(known, left, i)):
                node = (size + leaf) >> 1
                while node[0]:  # all leaves are equally deep
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                    node >>= 1
            rows = rows[tree[rows, 1] != _NONE]
        return symbols[:, :-1]


class PairEncoder:
    """Encodes whole texts with the vocabulary and merge ranks of a word-end BPE tokenizer file.

    The file's own normaliser and splitter prepare each chunk; merging is done here.
    """

    def __init__(self, content: str):
        model = json.loads(content)["model"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.ids = model["vocab"]
        self.table = PairTable(self.ranks, self.ids)
        self.suffix = model.get("end_of_word_suffix") or ""
        tokenizer = Tokenizer.from_str(content)
        self.normalise = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.between = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        self.chunks: dict[str, bytes] = {}
        self.held = 0

    def words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word, as little-endian 32-bit integers."""
        out, groups = {}, {}
        for w in words:
            if len(w) > SIDE_BY_SIDE:
                out[w] = np.array([self.ids[s] for s in merge([*w[:-1], w[-1] + self.suffix], self.ranks)], dtype="<i4").tobytes()
            else:
                groups.setdefault(max(2, 1 << (len(w) - 1).bit_length()), []).append(w)
        for size, group in groups.items():
            symbols = np.full((len(group), size), -1, dtype=np.int64)
            lengths = np.array([len(w) for w in group])
            symbols[np.arange(size) < lengths[:, None] - 1] = [self.ids[c] for w in group for c in w[:-1]]
            symbols[np.arange(len(group)), lengths - 1] = [self.ids[w[-1] + self.suffix] for w in group]
            merged = self.table.merge(symbols)
            ends = (4 * np.cumsum((merged >= 0).sum(axis=1))).tolist()
            raw = merged[merged >= 0].astype("<i4").tobytes()
            out.update((w, raw[a:b]) for w, a, b in zip(group, [0, *ends], ends, strict=False))
        return out

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks that aren't known yet; those known before may go."""
        new = [c for c in chunks if c not in self.chunks]
        if self.held > REMEMBERED:
            self.chunks, self.held, new = {}, 0, list(chunks)
        # What normalising and splitting make of ASCII letters is plain.
        parts = {c: [c.lower()] if c.isascii() and c.isalpha() else [w for w, _ in self.split(self.normalise(c))] for c in new}
        known = self.words(list({w for ws in parts.values() for w in ws}))
        self.chunks.update((c, b"".join(map(known.__getitem__, ws))) for c, ws in parts.items())
        # A string, its ids and their place in the table take about 200 bytes beside their content.
        self.held += sum(map(len, new)) + 200 * len(new)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts; strings of special tokens in them become those tokens."""
        cut = [self.between.split(t) if any(s in t for s in self.special) else [t] for t in texts] if self.special else [[t] for t in texts]
        # Every second part is a special token.
        pieces = [[_CHUNKS.findall(p) if i % 2 == 0 else p for i, p in enumerate(parts)] for parts in cut]
        self.learn({c for parts in pieces for p in parts[::2] for c in p})
        return [b"".join(b"".join(map(self.chunks.__getitem__, p)) if i % 2 == 0 else self.special[p].to_bytes(4, "little")
                         for i, p in enumerate(parts)) for parts in pieces]

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by spaces, as a tokenizer file without a decoder does."""
        return " ".join(map(self.tokens.__getitem__, ids))


def encode(df: DataFrame, key: str, text: str, tokenizer: str, decode: bool = False) -> DataFrame:
    """``key`` and ``ids``, the token ids of each whole text (null: empty); with ``decode`` also ``decoded``, their text.

    ``tokenizer`` is the content of a tokenizer file.  Repeated rows give repeated results; other columns
    don't matter.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def work(batch: pa.RecordBatch) -> dict:
        encoder = only_model(shared.value, PairEncoder)
        ids = [np.frombuffer(x, dtype="<i4") for _, held in steps(batch.column(1).to_pylist())
               for x in encoder.encode([t.decode() for t in held])]
        out = {key: batch.column(0), "ids": lists(np.concatenate(ids), [len(x) for x in ids])}
        return out | {"decoded": [encoder.decode(x.tolist()) for x in ids]} if decode else out

    return map_batches(df.select(key, text), work,
                       f"{key} {dict(df.dtypes)[key]}, ids array<int>" + ", decoded string" * decode)


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the word-end vocabulary; count and digest the results."""
    coded = encode(read(spark, folder, "documents"), "doc_id", "text", tokenizer_json("word_bpe_49k.json", tokenizer_dir), decode=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
