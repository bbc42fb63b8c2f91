"""Removal of byte strings that repeat anywhere in a corpus, by prefix-free parsing.

Every string of LENGTH bytes belongs to one trigger: the window within it whose rolling hash is lowest.
Successive strings of one trigger form a phrase, so equal strings lie in phrases of equal triggers, at
equal distances, wherever they are.  Only triggers that occur twice can hold a repeat; their phrases meet
by trigger.  There, the sorted left sides of the phrases (the suffix array of the dictionary) and the
sorted right sides (that of the parse) together put all strings in corpus order, in which equal ones are
neighbours: two strings are equal if they agree to the left of the trigger and to the right of it.

The phrases of a trigger that very many texts share don't meet in one task.  They are compared where they
are read, and strings that have no earlier equal there go on alone, each under a hash of all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.llm.common import broadcast_if_small, map_batches, read
from meterlens.llm.words import mix
from meterlens.session import cut_lineage

#: Bytes of a string that counts as a repeat, and of a trigger (a power of two).
LENGTH, WINDOW = 100, 32
SPAN = LENGTH - WINDOW + 1
#: Phrases that are put in order at a time.
PHRASES_PER_STEP = 20_000
#: Phrases of one trigger that meet in one task; those of a more common one are split into their strings.
PHRASES_PER_TRIGGER = 5_000
_BYTES = np.random.default_rng(3).integers(0, 2**64, size=256, dtype=np.uint64)
_PLACES = np.random.default_rng(5).integers(0, 2**63, size=LENGTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def phrases(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigger hash, place of the trigger, and first and last string start of each phrase of a text."""
    n = len(data) - LENGTH + 1
    if n < 1:
        none = np.zeros(0, dtype=np.int64)
        return none.view(np.uint64), none, none, none
    h = _BYTES[np.frombuffer(data, dtype=np.uint8)]
    step, factor = 1, 0x9E3779B97F4A7C15
    while step < WINDOW:  # doubles the bytes that each hash covers
        h = h[:-step] * np.uint64(factor) + h[step:]
        step, factor = 2 * step, factor * factor % 2**64
    h = mix(h)
    low = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)  # ties: the leftmost
    width = 1
    while 2 * width <= SPAN:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:n], low[SPAN - width : SPAN - width + n])
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return h[at[first]], at[first], first, np.append(first[1:], n) - 1


def continued(data: bytes, trigger: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which phrases of a text equal the one just before them, as in a run of one character or short pattern."""
    out = np.zeros(len(first), dtype=bool)
    like = 1 + np.flatnonzero((trigger[1:] == trigger[:-1]) & (np.diff(at - first) == 0) & (np.diff(last - first) == 0))
    if len(like):
        raw = np.frombuffer(data, dtype=np.uint8)
        step = first[like] - first[like - 1]
        for d in np.unique(step).tolist():
            j = like[step == d]
            differ = np.flatnonzero(raw[d:] != raw[:-d])
            out[j] = np.searchsorted(differ, first[j - 1]) == np.searchsorted(differ, last[j - 1] + LENGTH)
    return out


def _classes(texts: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of fixed-width byte rows within their groups, and what neighbours share: -1 across groups."""
    width = texts.shape[1]
    order = np.lexsort((np.ascontiguousarray(texts).view(f"S{width}").ravel() if width else group, group))
    a, b = texts[order[:-1]], texts[order[1:]]
    differ = a != b
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    shared[group[order[1:]] != group[order[:-1]]] = -1
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    return order, place, shared


def repeated_strings(trigger: np.ndarray, before: np.ndarray, count: np.ndarray, data: list[bytes]) -> np.ndarray:
    """Which string starts of some phrases have an equal one in an earlier phrase (rows x SPAN, from the first start).

    Phrases come in order of document and place.  ``before`` has the bytes from the first start to the
    trigger, ``count`` the starts, ``data`` the text from the first start to the end of the last string.
    """
    rows, side = len(data), SPAN - 1
    size = np.array([len(d) for d in data])
    joined = np.frombuffer(b"".join(data), dtype=np.uint8)
    begin = np.cumsum(size) - size
    offset = np.arange(side)
    left, right = before[:, None] - 1 - offset, before[:, None] + WINDOW + offset  # away from the trigger
    sides = []
    for at in (left, right):
        inside = (at >= 0) & (at < size[:, None])
        # One is added so that no byte is null, which numpy's strings drop at their end; 255 isn't in UTF-8.
        sides.append(np.where(inside, joined[np.where(inside, begin[:, None] + at, 0)] + np.uint8(1), 0).astype(np.uint8))
    _, group = np.unique(trigger, return_inverse=True)
    (_, left_place, left_shared), (_, right_place, right_shared) = (_classes(s, group) for s in sides)
    out = np.zeros((rows, SPAN), dtype=bool)
    for back in range(SPAN):  # strings that start so many bytes before their trigger
        start = before - back
        used = np.flatnonzero((start >= 0) & (start < count))
        if len(used) < 2:
            continue
        a = np.concatenate([[0], np.cumsum(left_shared < back)])[left_place[used]]
        b = np.concatenate([[0], np.cumsum(right_shared < side - back)])[right_place[used]]
        _, earliest = np.unique(a * rows + b, return_index=True)
        later = np.ones(len(used), dtype=bool)
        later[earliest] = False
        out[used[later], start[used[later]]] = True
    return out


def _compare(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Phrases sorted by trigger, document and place, each once, and which of their strings are repeats."""
    same = pa.StructArray.from_arrays([table[c].combine_chunks() for c in ("trigger", "id", "first")], ["t", "i", "f"])
    table = table.filter(pa.array([True, *(a != b for a, b in pairwise(same.to_pylist()))])).combine_chunks()  # rows given twice
    return table, repeated_strings(table["trigger"].to_numpy(), table["before"].to_numpy().astype(np.int64),
                                   table["count"].to_numpy().astype(np.int64), table["data"].to_pylist())


def _ranges(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of each run of marked strings."""
    edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, start = np.nonzero(edge == 1)
    return row, start, np.nonzero(edge == -1)[1]


def split_phrases(table: pa.Table) -> pa.Table:
    """Phrases as their single strings, each a phrase of its own under a hash of all its bytes.

    Strings with an earlier equal one in ``table`` are given as ranges without data: they are repeats.
    """
    table, found = _compare(table.sort_by([(c, "ascending") for c in ("trigger", "id", "first")]))
    first, count, data = table["first"].to_numpy(), table["count"].to_numpy(), table["data"].to_pylist()
    row, start, end = _ranges(found)
    left, at = np.nonzero(~found & (np.arange(SPAN) < count[:, None]))
    begin = np.cumsum([0, *map(len, data)])[left] + at
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(data), dtype=np.uint8), LENGTH)[begin]
    total = np.zeros(len(left), dtype=np.uint64)
    for i, factor in enumerate(_PLACES):
        total += _BYTES[strings[:, i]] * factor
    alone = pa.FixedSizeBinaryArray.from_buffers(pa.binary(LENGTH), len(left), [None, pa.py_buffer(np.ascontiguousarray(strings))])
    known = _known(table["id"].combine_chunks().take(pa.array(row)), first[row] + start, end - start)
    return pa.concat_tables([known, pa.table({
        "id": table["id"].combine_chunks().take(pa.array(left)), "trigger": mix(total).view(np.int64), "first": first[left] + at,
        "before": np.zeros(len(left), dtype=np.int32), "count": np.ones(len(left), dtype=np.int32), "data": alone.cast(pa.binary())})])


def _known(ids: pa.Array, first: np.ndarray, count: np.ndarray) -> pa.Table:
    """Ranges of strings that are repeats for certain, as phrases without data that go to any task."""
    return pa.table({"id": ids, "trigger": mix(first.astype(np.uint64) + np.arange(len(first), dtype=np.uint64)).view(np.int64),
                     "first": first.astype(np.int64), "before": np.zeros(len(first), dtype=np.int32), "count": count.astype(np.int32),
                     "data": pa.nulls(len(first), pa.binary())})


def _order_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated string starts, from phrases that are sorted by trigger, document and place.

    Works on whole triggers, as many at a time as make up a step.  Of a trigger that goes on for longer,
    only phrases with a string of their own are kept for comparison with what follows.
    """
    held: list[pa.RecordBatch] = []
    waiting = 0

    def result(ids: pa.Array, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([ids, pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["id", "start", "end"])

    def solve(table: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
        table, found = _compare(table)
        row, start, end = _ranges(found)
        first = table["first"].to_numpy()
        own = found.sum(axis=1) < table["count"].to_numpy()
        return result(table["id"].combine_chunks().take(pa.array(row)), first[row] + start, first[row] + end), table.filter(pa.array(own))

    for batch in batches:
        known = batch.filter(pc.is_null(batch["data"]))
        if known.num_rows:
            first = known["first"].to_numpy()
            yield result(known["id"], first, first + known["count"].to_numpy())
            batch = batch.filter(pc.is_valid(batch["data"]))
        held.append(batch)
        waiting += batch.num_rows
        if waiting >= PHRASES_PER_STEP:
            table = pa.Table.from_batches(held)
            trigger = table["trigger"].to_numpy()
            cut = int(np.searchsorted(trigger, trigger[-1]))  # the last trigger may go on
            out, rest = solve(table.slice(0, cut) if cut else table)
            yield out
            held, waiting = (table.slice(cut) if cut else rest).combine_chunks().to_batches(), 0
    if sum(b.num_rows for b in held) > 1:
        yield solve(pa.Table.from_batches(held))[0]


def remove_repeats(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that remain of each text.

    A byte goes if a string of LENGTH bytes covers it that also starts earlier, in a text of a smaller key
    or before it in the same text; strings are judged on the texts as they are.  Of equal texts, all but
    the one with the smallest key go whole.  A null text is empty; texts under LENGTH bytes stay.  A row
    given twice is no repeat of itself.
    """
    kind = dict(df.dtypes)[key]
    texts = df.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    prints = texts.select("id", F.sha2("text", 256).alias("print"))
    equal = prints.groupBy("print").agg(F.min("id").alias("original"), F.count("*").alias("n")).where("n > 1")
    copies = cut_lineage(prints.join(equal, "print").where("id > original").select("id", F.lit(True).alias("copy")), "copies")
    marked = texts.join(broadcast_if_small(copies), "id", "left")

    def trigger_rows(batch: pa.RecordBatch) -> dict:
        found = []
        for t in batch.column(1).to_pylist():
            raw = t.encode()
            parse = phrases(raw)
            again = continued(raw, *parse)
            again[1:] &= again[:-1].copy()  # two phrases of a run show that its trigger occurs twice
            found.append((parse[0][~again], parse[1][~again]))
        sizes = [len(h) for h, _ in found]
        return {"id": batch.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                "trigger": np.concatenate([h for h, _ in found]).view(np.int64), "place": np.concatenate([p for _, p in found])}

    triggers = map_batches(marked.where("copy is null").select("id", "text"), trigger_rows, f"id {kind}, trigger long, place int")
    seen = F.count("*").over(Window.partitionBy("trigger"))
    crowded = F.when(F.col("n") > PHRASES_PER_TRIGGER, F.col("place"))
    shared = (triggers.withColumn("n", seen).where("n > 1").groupBy("id")
              .agg(F.collect_list("place").alias("places"), F.collect_list(crowded).alias("crowded")))

    def phrase_rows(batch: pa.RecordBatch) -> dict:
        ids, out, split = batch.column(0), [], []

        def rows(owner: int, raw: bytes, parse: tuple[np.ndarray, ...]) -> pa.Table:
            h, at, first, last = parse
            return pa.table({"id": ids.take(pa.array(np.full(len(h), owner))), "trigger": h.view(np.int64), "first": first,
                             "before": (at - first).astype(np.int32), "count": (last - first + 1).astype(np.int32),
                             "data": pa.array([raw[a : b + LENGTH] for a, b in zip(first.tolist(), last.tolist(), strict=True)], pa.binary())})

        for i, (t, places, crowd) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3), strict=True)):
            if not len(places):
                continue
            raw = t.encode()
            parse = phrases(raw)
            again = continued(raw, *parse)
            if again.any():
                _, start, end = _ranges(again[None])  # of phrases, which follow each other without a gap
                first, last = parse[2][start], parse[3][end - 1]
                out.append(_known(ids.take(pa.array(np.full(len(first), i))), first, last - first + 1))
            common = np.isin(parse[1], crowd.values.to_numpy())
            out.append(rows(i, raw, tuple(x[np.isin(parse[1], places.values.to_numpy()) & ~again & ~common] for x in parse)))
            wanted = np.flatnonzero(common & ~again)
            for a in range(0, len(wanted), PHRASES_PER_TRIGGER):
                split.append(rows(i, raw, tuple(x[wanted[a : a + PHRASES_PER_TRIGGER]] for x in parse)))
                if sum(s.num_rows for s in split) >= PHRASES_PER_TRIGGER:
                    out.append(split_phrases(pa.concat_tables(split)))
                    split = []
        if split:
            out.append(split_phrases(pa.concat_tables(split)))
        none = rows(0, b"", phrases(b""))
        table = pa.concat_tables([none, *out]).combine_chunks()
        return {c: table[c].combine_chunks() for c in table.column_names}

    # Joined as below, with the same columns, so that both joins take the texts from one shuffle.
    wanted = F.when(F.col("copy").isNull() & F.col("places").isNotNull(), F.col("text")).otherwise("")
    none = F.array().cast("array<int>")
    held = map_batches(marked.join(shared, "id", "left").select("id", wanted, F.coalesce("places", none), F.coalesce("crowded", none)), phrase_rows,
                       f"id {kind}, trigger long, first long, before int, count int, data binary")
    repeats = (held.repartition("trigger").sortWithinPartitions("trigger", "id", "first")
               .mapInArrow(_order_phrases, f"id {kind}, start long, end long"))
    ranges = repeats.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batch: pa.RecordBatch) -> dict:
        out = []
        for t, copy, starts, ends in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3), batch.column(4), strict=True):
            raw = t.encode()
            if len(raw) >= LENGTH and copy:
                out.append((len(raw), len(raw), 1, b""))
            elif starts.is_valid:
                change = np.zeros(len(raw) + 1, dtype=np.int32)
                np.add.at(change, starts.values.to_numpy(), 1)
                np.add.at(change, ends.values.to_numpy() + LENGTH - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                out.append((len(raw), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()),
                            np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes()))
            else:
                out.append((len(raw), 0, 0, raw))
        return {"id": batch.column(0)} | dict(zip(("n_bytes", "n_removed", "n_spans", "kept"), zip(*out, strict=True), strict=True))

    return map_batches(marked.join(ranges, "id", "left").select("id", "text", "copy", "starts", "ends"), cut,
                       f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", key)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 100 bytes that occur before."""
    return remove_repeats(read(spark, folder, "documents"), "doc_id", "text").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
