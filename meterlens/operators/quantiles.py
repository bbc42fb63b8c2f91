"""Exact, linearly interpolated percentiles that scale past one aggregation buffer.

Spark's ``percentile`` keeps every distinct value of a column in one buffer,
which does not survive billions of rows.  Here each wanted order statistic is
bracketed by ``percentile_approx`` (bounded memory), the bracket is verified
with exact counts, narrowed again while it holds too many rows, and finally the
few values inside it are counted per distinct value and ranked exactly.  Only
those bounded value counts reach the driver.

Percentile p of n values is ``v[k] + (p(n-1) - k) * (v[k+1] - v[k])`` with
``k = floor(p(n-1))`` over the 0-based sorted values, repeats counted, as in
NumPy's default and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
# Largest bracket (in rows) whose distinct values are ranked on the driver.
BRACKET_ROWS = 20_000
# Approximate passes per statistic before its bracket is ranked as it is.
MAX_PASSES = 12


def _finish(value_counts: list[tuple[float, int]], rank: int) -> float:
    """Value at 0-based ``rank`` among sorted (value, count) pairs."""
    seen = 0
    for v, c in sorted(value_counts):
        seen += c
        if rank < seen:
            return v
    raise ValueError("rank outside bracket")


def exact_percentiles(df: DataFrame, cols, probs) -> dict[tuple[str, float], float | None]:
    """Exact percentiles of every column in ``cols`` at every p in ``probs``.

    Nulls are ignored.  Returns ``{(col, p): value}``; value is None for a
    column with no values.
    """
    cols, probs = list(cols), list(probs)
    counts = df.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    # targets: (col, 0-based rank) of each needed order statistic
    ranks: dict[tuple[str, float], tuple[int, int, float]] = {}
    needed: set[tuple[str, int]] = set()
    for i, c in enumerate(cols):
        n = counts[f"n{i}"]
        if not n:
            continue
        for p in probs:
            pos = p * (n - 1)
            k = min(int(math.floor(pos)), n - 1)
            frac = pos - k
            k2 = min(k + 1, n - 1)
            ranks[(c, p)] = (k, k2, frac)
            needed.add((c, k))
            needed.add((c, k2))
    values = order_statistics(df, sorted(needed), {c: counts[f"n{i}"] for i, c in enumerate(cols)})
    out: dict[tuple[str, float], float | None] = {}
    for i, c in enumerate(cols):
        for p in probs:
            if (c, p) not in ranks:
                out[(c, p)] = None
                continue
            k, k2, frac = ranks[(c, p)]
            lo, hi = values[(c, k)], values[(c, k2)]
            out[(c, p)] = lo if frac == 0 or lo == hi else lo + frac * (hi - lo)
    return out


def order_statistics(df: DataFrame, targets, totals: dict[str, int]) -> dict[tuple[str, int], float]:
    """Exact values at the given (column, 0-based rank) targets."""
    # per target: bracket [lo, hi] (None = open), rows below it, rows in it,
    # margin of the next approximate pass, passes so far
    state = {t: {"lo": None, "hi": None, "below": 0, "size": totals[t[0]],
                 "margin": 4.0 / ACCURACY, "passes": 0} for t in targets}
    result: dict[tuple[str, int], float] = {}
    while state:
        ready = {t: s for t, s in state.items()
                 if s["size"] <= BRACKET_ROWS or s["passes"] >= MAX_PASSES}
        if ready:
            _rank_small_brackets(df, ready, result)
            for t in ready:
                del state[t]
        if state:
            _narrow(df, state, result)
    return result


def _in_bracket(c: str, lo, hi):
    cond = F.col(c).isNotNull()
    if lo is not None:
        cond = cond & (F.col(c) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(c) <= F.lit(hi))
    return cond


def _rank_small_brackets(df: DataFrame, ready: dict, result: dict) -> None:
    """Count rows per distinct value inside every ready bracket, in one scan."""
    items = list(ready.items())
    entries = F.array(*[
        F.when(_in_bracket(c, s["lo"], s["hi"]),
               F.struct(F.lit(j).alias("target"), F.col(c).cast("double").alias("v")))
        for j, ((c, rank), s) in enumerate(items)])
    frame = (df.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
             .groupBy(F.col("e.target").alias("target"), F.col("e.v").alias("v")).count())
    grouped: dict[int, list[tuple[float, int]]] = {}
    for row in frame.collect():
        grouped.setdefault(row["target"], []).append((row["v"], row["count"]))
    for j, ((c, rank), s) in enumerate(items):
        result[(c, rank)] = _finish(grouped.get(j, []), rank - s["below"])


def _narrow(df: DataFrame, state: dict, result: dict) -> None:
    """One approximate pass and one counting pass over all open brackets.

    A new bracket is kept only when exact counts prove it still holds the
    rank; otherwise the margin grows (missed) or shrinks (no progress).
    """
    keys = list(state)
    # Ranks of one column in one bracket share a sketch.
    shared: dict[tuple, list[float]] = {}
    places = []
    for c, rank in keys:
        s = state[(c, rank)]
        rel = (rank - s["below"]) / max(s["size"] - 1, 1)
        wanted = shared.setdefault((c, s["lo"], s["hi"]), [])
        places.append((list(shared).index((c, s["lo"], s["hi"])), len(wanted)))
        wanted += [max(0.0, rel - s["margin"]), min(1.0, rel + s["margin"])]
    sketches = df.agg(*[F.percentile_approx(F.when(_in_bracket(c, lo, hi), F.col(c).cast("double")), q, ACCURACY)
                        for (c, lo, hi), q in shared.items()]).first()
    brackets = [sketches[i][at : at + 2] for i, at in places]
    checks = []
    for j, (c, rank) in enumerate(keys):
        a, b = brackets[j]
        checks.append(F.count_if(F.col(c) < F.lit(a)).alias(f"lt{j}"))
        checks.append(F.count_if(F.col(c) <= F.lit(b)).alias(f"le{j}"))
    counted = df.agg(*checks).first()
    for j, (c, rank) in enumerate(keys):
        s = state[(c, rank)]
        s["passes"] += 1
        a, b = brackets[j]
        lt, le = counted[f"lt{j}"], counted[f"le{j}"]
        if lt <= rank < le:
            if a == b:
                result[(c, rank)] = float(a)
                del state[(c, rank)]
            elif le - lt < s["size"]:
                s.update(lo=a, hi=b, below=lt, size=le - lt, margin=4.0 / ACCURACY)
            else:
                s["margin"] /= 4.0
        else:
            s["margin"] = min(1.0, s["margin"] * 4.0)
