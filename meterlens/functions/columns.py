"""Column expressions shared by the jobs: votes, calendar parts, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlens.config import DROP_LABEL, NORMAL_LABEL, SPIKE_LABEL

# Three-letter English month names, January first.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def nan_to_null(col: str) -> Column:
    """A double column with NaN read as missing."""
    c = F.col(col)
    return F.when(~F.isnan(c), c).alias(col)


def vote_count(votes=("vote_iso", "vote_lof", "vote_robust")) -> Column:
    total = F.lit(0)
    for v in votes:
        total = total + F.col(v)
    return total.cast("int")


def is_anomaly(min_votes: int = 2, votes=("vote_iso", "vote_lof", "vote_robust")) -> Column:
    """1 when at least ``min_votes`` detectors flag the row, else 0."""
    return (vote_count(votes) >= min_votes).cast("int")


def hour_of(t: str | Column) -> Column:
    return F.hour(t).cast("int")


def day_of_week(t: str | Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(t).cast("int")


def month_of(t: str | Column) -> Column:
    return F.month(t).cast("int")


def is_weekend(t: str | Column) -> Column:
    return F.weekday(t).isin(5, 6).cast("int")


def is_business_hour(t: str | Column, start: int = 8, end: int = 18) -> Column:
    """1 from ``start``:00 to ``end``:59, every day of the week."""
    return F.hour(t).between(start, end).cast("int")


def month_label(month: str | Column) -> Column:
    """Three-letter English name of a month number; null outside 1-12."""
    m = F.col(month) if isinstance(month, str) else month
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(m.between(1, 12), F.element_at(names, m.cast("int")))


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals on the binary value, halves to even.

    ``rint(x * 100) / 100`` reproduces NumPy's rounding, which differs from
    Spark's ``round`` and ``bround`` on values like 0.125 and 1.015.
    """
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def anomaly_type(dev: str | Column, threshold: float = 1.5) -> Column:
    """Drop at or below -threshold, spike above +threshold, else normal range."""
    d = F.col(dev) if isinstance(dev, str) else dev
    return (F.when(d <= -threshold, F.lit(DROP_LABEL))
            .when(d > threshold, F.lit(SPIKE_LABEL))
            .otherwise(F.lit(NORMAL_LABEL)))
