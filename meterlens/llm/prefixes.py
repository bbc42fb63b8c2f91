"""The tree of shared beginnings of conversations, from their sorted order.

Every conversation becomes a string of fixed-size digests, one for each turn.  In sorted order, all
conversations with a common beginning are neighbours, and the length that neighbours share (their LCP)
says how far it reaches.  Each beginning finds the interval of its members by two binary searches over a
sparse table of range minima.  Intervals are found within parts of the sorted order; the few that go over
the border of a part are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.llm.common import broadcast_if_small
from meterlens.session import cut_lineage

#: Bytes of a turn's digest.
WIDTH = 16
#: Different conversations in one part of the sorted order.
PART_ROWS = 50_000


class RangeMinimum:
    """Minima of ranges of an array, from the minima of all runs of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 * (step := 1 << len(self.rows) - 1) <= len(values):
            self.rows.append(np.minimum(self.rows[-1][:-step], self.rows[-1][step:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.rows[k][first[at]], self.rows[k][last[at] - (1 << int(k)) + 1])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, forward: bool) -> np.ndarray:
        """How many values from ``start`` on (or back from it) are at least ``least``, by binary search."""
        done = np.zeros(len(start), dtype=np.int64)
        for k in range(len(self.rows) - 1, -1, -1):
            row, step = self.rows[k], 1 << k
            at = start + done if forward else start - done - step + 1
            inside = (at >= 0) & (at < len(row))
            done += np.where(inside & (row[np.where(inside, at, 0)] >= least), step, 0)
        return done


def _shared(a: bytes, b: bytes) -> int:
    """Turns that two conversations share at their start."""
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * WIDTH] == b[: middle * WIDTH] else (low, middle - 1)
    return low


def _name(beginning: bytes) -> bytes:
    return hashlib.sha256(beginning).digest()[:WIDTH]


def beginnings(part: pa.Table) -> pa.Table:
    """All beginnings of the conversations of one part, with sums over their members.

    ``name`` and ``parent`` are set where members may lie in other parts, too.
    """
    part = part.sort_by("turns")
    keys, sizes = part["turns"].to_pylist(), part["sizes"].to_pylist()
    before, after = part["before"][0].as_py(), part["after"][0].as_py()
    convs, least_id = part["convs"].to_numpy(), RangeMinimum(part["id"].to_numpy())
    n = len(keys)
    depth = np.array([len(k) // WIDTH for k in keys])
    # lcp[i] is what conversation i shares with the one before it, -1 at the ends of the whole order.
    lcp = np.array([-1 if before is None else _shared(before, keys[0]), *map(_shared, keys, keys[1:]),
                    -1 if after is None else _shared(keys[-1], after)])
    table = RangeMinimum(lcp[1:n]) if n > 1 else None

    row = np.repeat(np.arange(n), depth + 1)
    d = np.arange(len(row)) - np.repeat(np.cumsum(depth + 1) - depth - 1, depth + 1)
    first = row - (table.reach(row - 1, d, forward=False) if table else 0)
    once = first == row
    row, d = row[once], d[once]
    last = row + (table.reach(row, d, forward=True) if table else 0)

    chars = np.concatenate([[0, *np.cumsum(s)] for s in sizes]).astype(np.int64)
    start = np.cumsum(depth + 1) - depth - 1
    whole, known = chars[start + depth], chars[start + np.maximum(lcp[:n], 0)]

    def total(values: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[last + 1] - sums[first]

    opens = lcp[row] < d  # no earlier conversation begins like this
    above = chars[start[row] + np.maximum(d - 1, 0)]
    members = total(convs, row)
    # Each beginning in the subtree is new in one conversation; its own text counts for all members but one.
    new = total(whole - known, row + 1) + np.where(opens, whole[row] - above, (whole - known)[row])
    order = np.sort(lcp[:n] * np.int64(n + 1) + np.arange(n))
    splits = np.searchsorted(order, d * np.int64(n + 1) + last, "right") - np.searchsorted(order, d * np.int64(n + 1) + row)
    open_part = ((row == 0) & ~opens) | ((last == n - 1) & (lcp[n] >= d))

    # The parent's members are found like any other's.
    up = np.maximum(d - 1, 0)
    left = row - (table.reach(row - 1, up, forward=False) if table else 0)
    right = row + (table.reach(row, up, forward=True) if table else 0)
    parent_open = ((left == 0) & (lcp[0] >= up)) | ((right == n - 1) & (lcp[n] >= up))
    ends = part["ends_sha256"].to_pylist()
    return pa.table({
        "name": pa.array([_name(keys[r][: k * WIDTH]) if o else None for r, k, o in zip(row, d, open_part, strict=True)], pa.binary()),
        "parent": pa.array([_name(keys[r][: (k - 1) * WIDTH]) if o and k else None for r, k, o in zip(row, d, parent_open, strict=True)], pa.binary()),
        "id": least_id.least(row, last), "depth": d, "parent_id": pa.array(least_id.least(left, right), mask=parent_open | (d == 0)),
        "n_convs": members, "n_children": splits + (opens & (depth[row] > d)), "n_leaves": total(lcp[1:] < depth, row),
        "saved_tokens": total(convs * whole, row) - members * above - new,
        "ends_sha256": pa.array([ends[r] if e else None for r, e in zip(row, depth[row] == d, strict=True)], pa.string())})


def distinct_conversations(turns: DataFrame) -> DataFrame:
    """(turns, sizes, convs, id, ends_sha256): each different sequence of turns, with its conversations.

    The ids of a sequence stream through one task in order, without being held there.
    """
    schema = pa.schema([("turns", pa.binary()), ("sizes", pa.list_(pa.int64())), ("convs", pa.int64()), ("id", pa.int64()), ("ends_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None

        def out(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"turns": t, "sizes": s, "convs": n, "id": i, "ends_sha256": h.hexdigest()} for t, s, n, i, h in rows], schema)

        for batch in batches:
            done = []
            for turns, sizes, i in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or turns != now[0]:
                    if now is not None:
                        done.append(now)
                    now = [turns, sizes, 1, i, hashlib.sha256(str(i).encode())]
                else:
                    now[2] += 1
                    now[4].update(b",%d" % i)
            yield out(done)
        if now is not None:
            yield out([now])

    return (turns.select("turns", "sizes", "id").repartition("turns").sortWithinPartitions("turns", "id")
            .mapInArrow(run, "turns binary, sizes array<long>, convs long, id long, ends_sha256 string"))


def conversation_prefixes(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                          text: str = "text", part_rows: int = PART_ROWS) -> DataFrame:
    """One row for each distinct beginning of conversations: the first d turns, from none at the root.

    ``conversation`` is the smallest conversation that begins so and ``parent_<conversation>`` that of the
    beginning one turn shorter.  Further columns count the conversations (``n_convs``), the beginnings
    one turn longer (``n_children``) and those in the subtree that nothing continues (``n_leaves``).
    ``saved_tokens`` is what the subtree saves if shared turns are kept once, in code points, and
    ``ends_sha256`` the digest of the ids of conversations that end here.

    Turns go in order of ``turn``, null first, ties by role and text; repeated rows are repeated turns.  A
    null role or text is empty.  A row whose ``turn``, ``role`` and ``text`` are all null is no turn, but its
    conversation counts, perhaps without turns.  Rows without a conversation are left out; an empty table
    gives no rows.  The turns of one conversation meet in one row, 24 bytes each.
    """
    r, t = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(r), F.lit(":"), r, t), 256), 1, 2 * WIDTH)
    none = F.col(turn).isNull() & F.col(role).isNull() & F.col(text).isNull()
    one = F.struct(F.col(turn).alias("turn"), r.alias("role"), digest.alias("digest"), F.length(t).cast("long").alias("size"))
    turns = (df.where(F.col(conversation).isNotNull()).select(F.col(conversation).cast("long").alias("id"), F.when(~none, one).alias("turn"))
             .groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("all"))
             .select("id", F.unhex(F.array_join("all.digest", "")).alias("turns"), F.col("all.size").alias("sizes")))
    distinct = cut_lineage(distinct_conversations(turns), "conversations")
    parts = distinct.repartitionByRange(distinct.count() // part_rows + 1, "turns").withColumn("part", F.spark_partition_id())
    parts = cut_lineage(parts, "parts")
    by_part = Window.orderBy("part")
    borders = (parts.groupBy("part").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
               .select("part", F.lag("last").over(by_part).alias("before"), F.lead("first").over(by_part).alias("after")))
    counted = "n_convs long, n_children long, n_leaves long, saved_tokens long"
    found = cut_lineage(parts.join(F.broadcast(borders), "part").groupBy("part").applyInArrow(
        beginnings, f"name binary, parent binary, id long, depth long, parent_id long, {counted}, ends_sha256 string"), "beginnings")
    sums = [F.sum(c.split()[0]).alias(c.split()[0]) for c in counted.split(", ")]
    over = found.where("name is not null").groupBy("name").agg(
        F.max("parent").alias("parent"), F.min("id").alias("id"), F.max("depth").alias("depth"), F.max("parent_id").alias("parent_id"),
        *sums, F.max("ends_sha256").alias("ends_sha256"))
    # At most the beginnings of two conversations for each part.
    over = cut_lineage(over, "over")
    parents = broadcast_if_small(over.select(F.col("name").alias("parent"), F.col("id").alias("_id")))
    return (found.where("name is null").unionByName(over).join(parents, "parent", "left").select(
        F.col("id").alias(conversation), "depth", F.coalesce("parent_id", "_id").alias(f"parent_{conversation}"),
        *[c.split()[0] for c in counted.split(", ")], F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
