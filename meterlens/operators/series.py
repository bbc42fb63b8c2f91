"""Row-ordered windows over keyed series that stay parallel inside one series.

A series is all rows of one key (null is its own key; ``keys=[]`` makes the whole
table one series), ordered by ``(time, row_id)``.  Partitioning a window only by
the key puts one whole series into one task, so a building holding a third of
all rows would run on one core.  Instead every series is cut into contiguous
segments of about ``segment_rows`` rows:

1. Rows are counted per (key, day): a small table, about rows / 24.  Days with more rows than a segment
   are divided further, at sampled borders on (time, row_id).
2. A window over that table gives each day its segment and each segment the
   global position of its first row.
3. Rows join their day's segment, and a window per (key, segment) numbers them,
   giving every row its 0-based position in its series.

Fills carry values across segment borders through a per-segment summary table.
Rolling frames and lags copy the ``reach`` rows before each segment into it (a
halo) and drop them afterwards.  All work is divided by (key, segment), so no
task holds more than one segment plus its halo.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from meterlens.session import cut_lineage

# Worker functions travel by value, so executors need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEG = "_seg"
POS = "_pos"
SEG_START = "_seg_start"
SEG_ROWS = "_seg_rows"
HALO = "_halo"
DEFAULT_SEGMENT_ROWS = 50_000



def _join_on(left: DataFrame, right: DataFrame, keys, extra: list[str], how: str = "inner") -> DataFrame:
    """Join on null-safe key equality plus plain equality of ``extra`` columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[F.col(c).alias(f"_r_{c}") for c in extra],
                     *[c for c in right.columns if c not in keys and c not in extra])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(r[f"_r_{k}"])
    for c in extra:
        cond = cond & (left[c] == r[f"_r_{c}"])
    out = left.join(r, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys], *[f"_r_{c}" for c in extra])


def segment_series(df: DataFrame, keys, time: str = "t", row_id: str = "reading_id",
                   segment_rows: int = DEFAULT_SEGMENT_ROWS, bucket: Column | None = None) -> DataFrame:
    """Add segment id, segment start, segment size and 0-based series position.

    ``bucket`` is a coarse expression that never decreases along the order
    (default: the day of ``time``); segments are runs of whole buckets, or of
    parts of those with more than ``segment_rows`` rows.  Rows
    with a null ``time`` are not allowed; filter them first.  The rows are
    written once to the shared folder, since counting and numbering them both
    read them and parsing their times is costly: select needed columns first.
    """
    keys = list(keys)
    bucket = F.to_date(F.col(time)) if bucket is None else bucket
    df = cut_lineage(df, "series").withColumns({"_day": bucket, "_part": F.lit(0)})
    per_day = cut_lineage(df.groupBy(*keys, "_day", "_part").agg(F.count(F.lit(1)).alias("_n")), "days")
    full = per_day.where(F.col("_n") > segment_rows)
    crowded = full.agg(F.sum("_n")).first()[0]
    if crowded:
        # Spark samples borders on (time, id) for these days, so even one instant is divided.
        full = full.select(*keys, "_day")
        parts = _join_on(df.drop("_part"), full, keys, ["_day"]).repartitionByRange(
            2 * crowded // segment_rows + 1, *keys, "_day", time, row_id).withColumn("_part", F.spark_partition_id())
        parts = cut_lineage(parts, "crowded")
        df = _join_on(df, full, keys, ["_day"], "left_anti").unionByName(parts)
        per_day = (per_day.where(F.col("_n") <= segment_rows)
                   .unionByName(parts.groupBy(*keys, "_day", "_part").agg(F.count(F.lit(1)).alias("_n"))))
    by_key = Window.partitionBy(*keys).orderBy("_day", "_part")
    days = (per_day
            .withColumn("_before", F.coalesce(
                F.sum("_n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn(SEG, F.floor(F.col("_before") / F.lit(segment_rows)).cast("long")))
    seg_key = Window.partitionBy(*keys, SEG)
    days = (days.withColumn(SEG_START, F.min("_before").over(seg_key))
            .withColumn(SEG_ROWS, F.sum("_n").over(seg_key))
            .select(*keys, "_day", "_part", SEG, SEG_START, SEG_ROWS))
    rows = _join_on(df, days, keys, ["_day", "_part"]).drop("_day", "_part")
    local = Window.partitionBy(*keys, SEG).orderBy(F.col(time), F.col(row_id))
    return rows.withColumn(POS, F.col(SEG_START) + F.row_number().over(local) - 1)


def segments_of(seg_rows: DataFrame, keys) -> DataFrame:
    """One row per (key, segment) with its start position and size."""
    return seg_rows.select(*keys, SEG, SEG_START, SEG_ROWS).dropDuplicates([*keys, SEG])


def fill_gaps(seg_rows: DataFrame, keys, cols, forward: bool = True, backward: bool = True,
              zero: bool = False) -> DataFrame:
    """Forward fill, then backward fill, then zero, per series, without limit.

    Within a segment a running ``last(ignorenulls)`` fills forward.  Values that
    cross segment borders come from a per-segment summary: the last non-null
    value of every earlier segment (forward) and the first non-null value of
    this or any later segment (backward, which only rows before a series' first
    value need).
    """
    keys, cols = list(keys), list(cols)
    local = (Window.partitionBy(*keys, SEG).orderBy(POS)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = seg_rows
    if forward:
        out = out.withColumns({c: F.last(F.col(c), ignorenulls=True).over(local) for c in cols})
    if forward or backward:
        summary = seg_rows.groupBy(*keys, SEG).agg(
            *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(POS))).alias(f"_last_{c}") for c in cols],
            *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(POS))).alias(f"_first_{c}") for c in cols])
        by_seg = Window.partitionBy(*keys).orderBy(SEG)
        carry = {}
        for c in cols:
            if forward:
                carry[f"_in_{c}"] = F.last(F.col(f"_last_{c}"), ignorenulls=True).over(
                    by_seg.rowsBetween(Window.unboundedPreceding, -1))
            if backward:
                carry[f"_next_{c}"] = F.first(F.col(f"_first_{c}"), ignorenulls=True).over(
                    by_seg.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        summary = summary.withColumns(carry).select(*keys, SEG, *carry.keys())
        out = _join_on(out, summary, keys, [SEG], "left")
        fills = {}
        for c in cols:
            parts = [F.col(c)]
            if forward:
                parts.append(F.col(f"_in_{c}"))
            if backward:
                parts.append(F.col(f"_next_{c}"))
            fills[c] = F.coalesce(*parts)
        out = out.withColumns(fills).drop(*carry.keys())
    if zero:
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in cols})
    return out


def with_halo(seg_rows: DataFrame, keys, reach: int, carry_cols) -> DataFrame:
    """Core rows plus copies of the ``reach`` rows before each segment.

    A row at position g belongs to the halo of every segment whose start lies
    in (g, g + reach].  Only rows within ``reach`` of their own segment's end
    can qualify, and they find their target segments by an equi-join on the
    start's bucket ``floor(start / reach)``, so no range join is needed.
    """
    keys, carry_cols = list(keys), list(carry_cols)
    base_cols = [*keys, SEG, POS, *carry_cols]
    core = seg_rows.select(*base_cols, F.lit(False).alias(HALO))
    tail = (seg_rows.where(F.col(POS) >= F.col(SEG_START) + F.col(SEG_ROWS) - reach)
            .select(*keys, POS, *carry_cols)
            .withColumn("_bucket", F.explode(F.array(
                F.floor(F.col(POS) / reach).cast("long"), (F.floor(F.col(POS) / reach) + 1).cast("long")))))
    starts = (segments_of(seg_rows, keys)
              .select(*keys, F.col(SEG).alias("_target"), F.col(SEG_START).alias("_tstart"))
              .withColumn("_bucket", F.floor(F.col("_tstart") / reach).cast("long")))
    halo = (_join_on(tail, starts, keys, ["_bucket"])
            .where((F.col(POS) < F.col("_tstart")) & (F.col(POS) >= F.col("_tstart") - reach))
            .select(*keys, F.col("_target").alias(SEG), POS, *carry_cols, F.lit(True).alias(HALO)))
    return core.unionByName(halo)


def _running(x: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count, sum, mean and summed squared deviations of the known values from the first of each row on.

    Deviations are taken from the first known value, so that those of equal values are exactly 0 and large ones lose
    nothing.
    """
    origin = np.where(known.any(axis=1), x[np.arange(len(x)), known.argmax(axis=1)], 0.0)[:, None]
    d = np.where(known, x - origin, 0.0)
    n, total = known.cumsum(axis=1), d.cumsum(axis=1)
    mean = total / np.maximum(n, 1)
    return n, np.where(known, x, 0.0).cumsum(axis=1), origin + mean, np.maximum((d * d).cumsum(axis=1) - total * mean, 0.0)


def trailing_stats(x: np.ndarray, known: np.ndarray, window: int, start: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, mean and sample standard deviation (0 for one value) of the known values in each row's frame.

    A frame is the row and up to ``window - 1`` rows before it.  Positions, of which the first is ``start``, are cut
    into blocks of ``window`` rows: a frame is the beginning of its row's block and the end of the block before, so
    the time doesn't depend on the window.
    """
    before = start % window
    shape = (-(-(before + len(x)) // window), window)
    blocks, held = np.zeros(shape), np.zeros(shape, dtype=bool)
    blocks.ravel()[before : before + len(x)] = x
    held.ravel()[before : before + len(x)] = known
    n, total, mean, squares = _running(blocks, held)
    m, total_before, mean_before, squares_before = (np.zeros(shape) for _ in range(4))
    for to, ended in zip((m, total_before, mean_before, squares_before), _running(blocks[:, ::-1], held[:, ::-1]), strict=True):
        to[1:, :-1] = ended[:-1, -2::-1]
    count = n + m
    apart = np.where((n > 0) & (m > 0), mean_before - mean, 0.0)
    squares += squares_before + apart * apart * n * m / np.maximum(count, 1)
    std = np.sqrt(squares / np.maximum(count - 1, 1))
    return tuple(v.ravel()[before : before + len(x)] for v in (count, (total + total_before) / np.maximum(count, 1), std))


def _roll(cols: list[str], window: int, lags: tuple[int, ...], eps: float, stats: bool):
    def run(t: pa.Table) -> pa.Table:
        t = t.take(pc.sort_indices(t[POS]))
        first, start = pc.sum(t[HALO]).as_py(), t[POS][0].as_py()  # copied rows come before the segment's own
        out = t.drop_columns([HALO]).slice(first)
        means, lagged, devs = {}, {}, {}
        for c in cols:
            known = t[c].is_valid().to_numpy()
            x = pc.fill_null(t[c].cast(pa.float64()), 0.0).to_numpy()
            for k in lags:
                lagged[f"{c}_lag{k}"] = np.concatenate([np.zeros(min(k, len(x))), x[: max(len(x) - k, 0)]])[first:]
            if stats:
                n, mean, std = (v[first:] for v in trailing_stats(x, known, window, start))
                means |= {f"{c}_rmean": pa.array(mean, mask=n == 0), f"{c}_rstd": std}
                devs[f"{c}_dev"] = pa.array((x[first:] - mean) / (std + eps), mask=~known[first:])
        for name, values in (means | lagged | devs).items():
            out = out.append_column(name, values if isinstance(values, pa.Array) else pa.array(values))
        return out
    return run


def rolling_features(seg_rows: DataFrame, keys, cols, window: int = 168, lags=(1, 24, 168),
                     eps: float = 1e-5, stats: bool = True, passthrough=()) -> DataFrame:
    """Trailing-row mean, sample std, deviation and lags of ``cols`` per series.

    ``<c>_rmean`` and ``<c>_rstd`` cover the current row and up to
    ``window - 1`` rows before it (std 0 for one row); ``<c>_dev`` is
    ``(c - rmean) / (rstd + eps)``; ``<c>_lag<k>`` is c k rows back, 0 if none.
    Frames count rows, not hours.
    """
    keys, cols, lags = list(keys), list(cols), tuple(lags)
    reach = max([window - 1, *lags, 1])
    carry = [*cols, *[p for p in passthrough if p not in cols]]
    rows = with_halo(seg_rows, keys, reach, carry)
    names = [f"{c}_{s}" for c in cols for s in ("rmean", "rstd")] if stats else []
    names += [f"{c}_lag{k}" for c in cols for k in lags]
    names += [f"{c}_dev" for c in cols] if stats else []
    schema = StructType([f for f in rows.schema if f.name != HALO] + [StructField(n, DoubleType()) for n in names])
    return rows.groupBy(*keys, SEG).applyInArrow(_roll(cols, window, lags, eps, stats), schema)
