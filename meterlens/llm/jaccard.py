"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents that may be similar are first brought together by bands of minimum hashes: of two sets at the
threshold, no band agrees with a probability of about 1e-11, and less above it.  Within such a group
every link is decided on whole sets.  Each member is compared with the group's first document; those it
isn't linked to search the whole group for sets that share enough shingles with theirs (a T-occurrence
search by DivideSkip).  Members linked to the first one are in one component already, so the comparison
loses nothing.  The search goes in rounds that each settle one set and all that are linked to it, and
gives only links that join something new, so many copies cost neither all pairs of work nor of links.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.common import broadcast_if_small, lists, map_batches, read, steps
from meterlens.llm.components import connected_components
from meterlens.llm.words import mix, shingles, word_hashes
from meterlens.session import cut_lineage

#: Bands, and minimum hashes in each: brings sets of similarity 0.8 together but for one pair in 1e11.
BANDS, ROWS = 48, 4
_FACTORS = np.random.default_rng(7).integers(0, 2**63, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Shingles of a group that one task searches, and that one task searches for; larger groups take more tasks.
BLOCK_SHINGLES = 1_000_000
#: Entries of a list that are counted in the time that it takes to begin a binary search in it.
SEARCH_COST = 5000
#: Queries linked to one query from which on they are settled together with it.
COPIES = 4


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each whole text; A-Z count as a-z."""
    for _, held in steps(texts):
        h, ends = word_hashes(held)
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            yield np.unique(shingles(h[a:b], words))


def band_keys(tokens: np.ndarray) -> np.ndarray:
    """A key for each band of minimum hashes of a set."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(tokens), 512):
        np.minimum(low, (tokens[None, i : i + 512] * _FACTORS[:, None]).min(axis=1), out=low)
    low = low.reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for r in range(ROWS):
        key = mix(key + low[:, r])
    return key


def sketch(df: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``id``, the size of its shingle set, two sums that tell equal sets, and its bands."""

    def work(batch: pa.RecordBatch) -> dict:
        sizes, one, two, bands = [], [], [], []
        for s in shingle_sets(batch.column(1).to_pylist(), words):
            sizes.append(len(s))
            one.append(s.sum(dtype=np.uint64))
            two.append(mix(s).sum(dtype=np.uint64))
            bands.append(band_keys(s) if len(s) else s)
        return {"id": batch.column(0), "n": sizes, "one": pa.array(np.array(one, dtype=np.uint64).view(np.int64)),
                "two": pa.array(np.array(two, dtype=np.uint64).view(np.int64)),
                "bands": lists(np.concatenate(bands).view(np.int64), [len(b) for b in bands])}

    return map_batches(df.select(key, text), work, f"id {dict(df.dtypes)[key]}, n long, one long, two long, bands array<long>")


def occurring(query: Iterable[int], inverted: Mapping[int, Sequence[int]], least: int) -> dict[int, int]:
    """Sets that share at least ``least`` tokens with ``query``, and how many (DivideSkip).

    The longest lists are left out of the merge: a set can reach ``least`` only if it occurs often enough
    in the short ones.  What the merge finds is then looked up in the long lists: by binary search if they are
    so long that it takes less time than to count all they hold.
    """
    found = sorted((inverted[t] for t in query if t in inverted), key=len)
    if len(found) < least:
        return {}
    skipped = min(least - 1, int(least / (0.01 * math.log2(len(found[-1]) + 1) + 1)))
    short, long = found[: len(found) - skipped], found[len(found) - skipped :]
    counts = np.bincount(np.concatenate(short))
    sets = np.flatnonzero(counts >= least - skipped)
    counts = counts[sets]
    if len(sets) and long:
        if sum(map(len, long)) < len(long) * (SEARCH_COST + 16 * len(sets)):
            counts += np.bincount(np.concatenate(long), minlength=sets[-1] + 1)[sets]
        else:
            for part in long:
                at = np.searchsorted(part, sets)
                counts += np.take(part, at, mode="clip") == sets
    enough = counts >= least
    return dict(zip(sets[enough].tolist(), counts[enough].tolist(), strict=True))


def search_group(members: pa.Table, queries: pa.Table, percent: int) -> pa.Table:
    """Links that join each query's set with all sets it is similar to, at most one fewer than there are sets.

    The search goes in rounds.  One query looks for all sets it is similar to, and leaves the search.  If many
    other queries are among them, it also looks for all sets within twice the allowed distance: by the
    triangle inequality, those queries can only be similar to these.  They search the ones that aren't linked
    yet, and leave the search with it.
    """
    both = pa.concat_tables([members, queries]).combine_chunks()
    ids = both["id"].to_pylist()
    place: dict = {}
    for i, own in enumerate(ids):
        place.setdefault(own, i)
    kept = np.fromiter(place.values(), dtype=np.int64, count=len(place))
    both = both.take(pa.array(kept))
    place = {ids[i]: n for n, i in enumerate(kept.tolist())}
    asking = dict.fromkeys(place[own] for own in queries["id"].to_pylist())
    tokens = both["tokens"].combine_chunks()
    values, ends = tokens.values.to_numpy(), tokens.offsets.to_numpy()
    sizes = np.diff(ends).tolist()
    owners = np.repeat(np.arange(len(sizes)), sizes)
    values = values[ends[0] : ends[-1]]
    ends = ends - ends[0]
    # Only tokens that several sets hold can be shared; their holders stay in order, token by token.
    order = np.argsort(values, kind="stable")
    same = np.diff(values[order]) == 0
    order = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    shared, holders = values[order], owners[order]
    part = list(range(len(sizes)))
    a, b = [], []

    def top(s: int) -> int:
        while part[s] != s:
            part[s] = s = part[part[s]]
        return s

    def join(s: int, t: int) -> None:
        if (u := top(s)) != (v := top(t)):
            part[u] = v
            a.append(s)
            b.append(t)

    def index(used: np.ndarray) -> dict[int, np.ndarray]:
        chosen = used[holders]
        held, by = shared[chosen], holders[chosen]
        starts = np.flatnonzero(np.diff(held, prepend=held[:1] - 1))
        return {t: by[i:j] for t, i, j in zip(held[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(by)], strict=True)} if len(by) else {}

    def near(s: int, inverted: dict[int, np.ndarray], least: int) -> dict[int, float]:
        """Sets of at least ``least`` hundredths similarity to ``s``, with their similarity in hundredths."""
        found = occurring(values[ends[s] : ends[s + 1]].tolist(), inverted, max(1, -(-least * sizes[s] // 100)))
        return {t: 100 * n / union for t, n in found.items() if t != s and 100 * n >= least * (union := sizes[s] + sizes[t] - n)}

    left = np.ones(len(sizes), dtype=bool)
    inverted, indexed = index(left), len(sizes)
    wide = 2 * percent - 100
    while asking:
        first = next(iter(asking))
        linked = {t: j for t, j in near(first, inverted, percent).items() if left[t]}
        for t in linked:
            join(first, t)
        done = [first]
        if wide > 0 and sum(t in asking for t in linked) >= COPIES:
            done += [t for t in linked if t in asking]
            ring = {t: j for t, j in near(first, inverted, wide).items() if left[t] and t not in linked and top(t) != top(first)}
            # Similar to a set of similarity j to the first: at least j + percent - 100 to the first itself.
            reach = max(ring.values(), default=-1.0) + 1e-6
            searching = [t for t in done[1:] if linked[t] + percent - 100 <= reach]
            if searching:
                used = np.zeros(len(sizes), dtype=bool)
                used[list(ring)] = True
                outer, size, joins = index(used), len(ring), 0
                for t in searching:
                    before = len(a)
                    for other in near(t, outer, percent):
                        join(t, other)
                    joins += len(a) > before
                    if len(a) > before and joins & (joins - 1) == 0:  # seldom enough to cost little
                        apart = [o for o in ring if top(o) != top(first)]
                        if 2 * len(apart) < size:
                            used[:] = False
                            used[apart] = True
                            outer, size = index(used), len(apart)
        for t in done:
            del asking[t]
        left[done] = False
        if 2 * (now := int(left.sum())) < indexed:
            inverted, indexed = index(left), now
    own = both["id"].combine_chunks()
    return pa.table({"a": own.take(pa.array(a, pa.int64())), "b": own.take(pa.array(b, pa.int64()))})


def similar_groups(df: DataFrame, key: str, text: str, words: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``: the smallest key that a document's links lead to.

    Two documents link if their sets' intersection is at least ``percent`` hundredths of their union.
    A text of fewer than ``words`` words is one shingle; a null or blank one has none and no links.
    """
    sketches = cut_lineage(sketch(df, key, text, words), "sketches")
    same = ["n", "one", "two"]
    equal = sketches.where("n > 0").groupBy(*same).agg(F.min("id").alias("first"))
    firsts = equal.select(F.col("first").alias("id"))
    bands = (sketches.join(firsts.distinct(), "id", "left_semi")
             .select("id", F.explode("bands").alias("band")))
    shared = bands.groupBy("band").agg(F.min("id").alias("root"), F.count("*").alias("_n")).where("_n > 1")
    near = bands.join(shared, "band").where("id > root").select("id", "root").distinct()
    groups = cut_lineage(connected_components(near, "id", "root").withColumnRenamed("component", "leader"), "groups")

    def work(batch: pa.RecordBatch) -> dict:
        sets = list(shingle_sets(batch.column(2).to_pylist(), words))
        return {"id": batch.column(0), "leader": batch.column(1),
                "tokens": lists(np.concatenate(sets).view(np.int64), [len(s) for s in sets])}

    kind = dict(df.dtypes)[key]
    grouped = df.select(F.col(key).alias("id"), F.col(text).alias("_text")).join(broadcast_if_small(groups), "id").select("id", "leader", "_text")
    sets = cut_lineage(map_batches(grouped, work, f"id {kind}, leader {kind}, tokens array<long>"), "sets")
    leaders = sets.where("id = leader").select(F.col("leader").alias("_leader"), F.col("tokens").alias("_tokens"))
    common = F.size(F.array_intersect("tokens", "_tokens"))
    linked = 100 * common >= percent * (F.size("tokens") + F.size("_tokens") - common)
    compared = cut_lineage(sets.where("id != leader").join(leaders, F.col("leader") == F.col("_leader"))
                           .select("id", "leader", linked.alias("linked")), "compared")

    # The rest search their groups, whose sets are dealt over as many blocks as their size asks for.
    asking = compared.where("not linked").select("id")
    size = F.size("tokens")
    total = (sets.join(asking.withColumn("_asks", F.lit(1)), "id", "left")
             .groupBy("leader").agg(F.sum(size).alias("_all"), F.sum(size * F.col("_asks")).alias("_asked"), F.count("*").alias("_n"))
             .where("_asked > 0 and _n > 2")
             .select("leader", F.ceil(F.col("_all") / BLOCK_SHINGLES).cast("int").alias("blocks"),
                     F.ceil(F.col("_asked") / BLOCK_SHINGLES).cast("int").alias("turns")))
    dealt = sets.join(total, "leader")

    def own(n: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    members = dealt.select("leader", own("blocks").alias("block"), every("turns").alias("turn"), F.lit(False).alias("asks"), "id", "tokens")
    queries = (dealt.join(asking, "id", "left_semi")
               .select("leader", every("blocks").alias("block"), own("turns").alias("turn"), F.lit(True).alias("asks"), "id", "tokens"))
    # Dealt by all three, since rows that come dealt by group alone would leave a large group to one task.
    found = (members.union(queries).repartition("leader", "block", "turn").groupBy("leader", "block", "turn")
             .applyInArrow(lambda cell: search_group(cell.filter(pc.invert(cell["asks"])), cell.filter(cell["asks"]), percent),
                           f"a {kind}, b {kind}"))
    links = compared.where("linked").select(F.col("id").alias("a"), F.col("leader").alias("b")).union(found)
    parts = connected_components(links, "a", "b").toDF("first", "component")
    component = equal.join(parts, "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    return (sketches.select("id", *same).join(component, same, "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by five-word shingles at a similarity of 0.8."""
    return similar_groups(read(spark, folder, "documents"), "doc_id", "text")
