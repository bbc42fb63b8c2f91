"""Evaluation and business reports over scored readings.

Every report reads a scored table with ``vote_iso``, ``vote_lof``,
``vote_robust`` and, where needed, ``timestamp``, ``electricity``,
``electricity_dev``, ``anomaly_score`` and ``building_id``.  Results are small
tables; all work is grouped aggregation with partial (map-side) combining, and
the only driver-side values are scalars of one-row aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.config import ANOMALY_TYPES
from meterlens.functions import columns as C
from meterlens.operators.series import DEFAULT_SEGMENT_ROWS, POS, SEG, segment_series

VOTES = ("vote_iso", "vote_lof", "vote_robust")


def with_votes(df: DataFrame, min_votes: int = 2, time: str = "timestamp") -> DataFrame:
    """Add ``anomaly_votes``, ``is_anomaly`` and, from the time, ``hour`` and ``month``."""
    out = df.withColumns({"anomaly_votes": C.vote_count(VOTES), "is_anomaly": C.is_anomaly(min_votes, VOTES)})
    if time in df.columns:
        out = out.withColumns({"hour": C.hour_of(time), "month": C.month_of(time)})
    return out


def majority_vote(scored: DataFrame, min_votes: int = 2) -> DataFrame:
    return with_votes(scored, min_votes).select("reading_id", "anomaly_votes", "is_anomaly")


def anomaly_totals(scored: DataFrame) -> DataFrame:
    s = with_votes(scored)
    return s.agg(F.sum("is_anomaly").cast("long").alias("anomalies"),
                 (F.lit(100.0) * F.sum("is_anomaly") / F.count(F.lit(1))).alias("anomaly_pct"))


def model_agreement(scored: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of the votes and the ensemble flag.

    Sums of the 0/1 variables and their products are exact integers, so one
    aggregate gives every correlation; a constant variable gives null.
    """
    names = [*VOTES, "is_anomaly"]
    s = with_votes(scored)
    dec = "decimal(38,0)"
    aggs = [F.count(F.lit(1)).cast(dec).alias("n")]
    for a in names:
        aggs.append(F.sum(F.col(a)).cast(dec).alias(f"s_{a}"))
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append(F.sum(F.col(a).cast("long") * F.col(b)).cast(dec).alias(f"p_{a}_{b}"))
    wide = s.agg(*aggs)
    pairs = []
    for a in names:
        for b in names:
            x, y = sorted([a, b], key=names.index)
            n = F.col("n")
            cov = n * F.col(f"p_{x}_{y}") - F.col(f"s_{x}") * F.col(f"s_{y}")
            vx = n * F.col(f"p_{x}_{x}") - F.col(f"s_{x}") * F.col(f"s_{x}")
            vy = n * F.col(f"p_{y}_{y}") - F.col(f"s_{y}") * F.col(f"s_{y}")
            corr = F.when((vx > 0) & (vy > 0),
                          F.lit(1.0) if a == b else
                          cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double")))
            pairs.append(F.struct(F.lit(a).alias("row_var"), F.lit(b).alias("col_var"),
                                  corr.cast("double").alias("corr")))
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def anomaly_timeline(scored: DataFrame, n: int = 2000) -> DataFrame:
    """The earliest ``n`` rows with a time, ordered by (timestamp, reading_id)."""
    s = with_votes(scored).where(F.col("timestamp").isNotNull())
    first = s.orderBy("timestamp", "reading_id").limit(n)
    ranked = first.withColumn("position", F.row_number().over(
        Window.orderBy("timestamp", "reading_id")).cast("int"))
    return ranked.select("position", "reading_id", "timestamp", "electricity", "is_anomaly")


def vote_distribution(scored: DataFrame) -> DataFrame:
    """Rows per vote count 0..3, zero for empty counts."""
    spark = scored.sparkSession
    counts = with_votes(scored).groupBy(F.col("anomaly_votes").alias("votes")).agg(
        F.count(F.lit(1)).alias("rows"))
    domain = spark.range(4).select(F.col("id").cast("int").alias("votes"))
    return (domain.join(F.broadcast(counts), "votes", "left")
            .select("votes", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def _rate_by(scored: DataFrame, part: str) -> DataFrame:
    s = with_votes(scored).where(F.col("timestamp").isNotNull())
    return s.groupBy(part).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_anomaly").cast("long").alias("anomalies")).withColumn(
        "anomaly_rate", F.lit(100.0) * F.col("anomalies") / F.col("rows"))


def rate_by_hour(scored: DataFrame) -> DataFrame:
    return _rate_by(scored, "hour")


def rate_by_month(scored: DataFrame) -> DataFrame:
    return _rate_by(scored, "month")


def approx_rate_by_hour(scored: DataFrame, fraction: float = 0.9, seed: int = 42) -> DataFrame:
    """Hourly anomaly rate from a Bernoulli sample of the rows.

    With fraction f and n rows in an hour the rate's standard error is
    sqrt(p(1 - p)(1 - f) / (f n)).  At f = 0.9 one point is six standard errors for
    10,000 rows and any rate, and more for larger hours.
    """
    sample = scored.sample(withReplacement=False, fraction=fraction, seed=seed)
    return _rate_by(sample, "hour").select("hour", "anomaly_rate")


def excess_cost(scored: DataFrame, price: float = 0.12) -> DataFrame:
    """Excess electricity of anomalous rows over the mean of normal rows, and its cost.

    The baseline is a scalar subquery, so Spark computes it once and feeds it
    to the second aggregate without a join.
    """
    s = with_votes(scored)
    baseline = s.where(F.col("is_anomaly") == 0).select(F.avg("electricity")).scalar()
    excess = F.coalesce(F.sum(F.when(F.col("is_anomaly") == 1,
                                     F.greatest(F.col("electricity") - baseline, F.lit(0.0)))),
                        F.lit(0.0))
    return s.agg(F.first(baseline).alias("baseline"), excess.alias("excess_kwh")).select(
        "baseline", "excess_kwh", (F.col("excess_kwh") * F.lit(price)).alias("cost"))


def _with_excess(scored: DataFrame) -> DataFrame:
    """Scored rows with ``excess_kwh``: an anomalous row's electricity above the mean of all normal rows."""
    s = with_votes(scored)
    baseline = s.where(F.col("is_anomaly") == 0).select(F.avg("electricity")).scalar()
    above = F.when(F.col("is_anomaly") == 1, F.greatest(F.col("electricity") - baseline, F.lit(0.0)))
    # Without any normal row there is no baseline.
    return s.withColumn("excess_kwh", F.when(baseline.isNotNull(), above))


def building_day_profile(scored: DataFrame) -> DataFrame:
    """Readings, anomalies and excess electricity of each building and day; rows without a time are left out."""
    days = _with_excess(scored).where(F.col("timestamp").isNotNull()).groupBy("building_id", F.to_date("timestamp").alias("day"))
    return days.agg(F.count("*").alias("readings"), F.sum("is_anomaly").cast("long").alias("anomalies"),
                    F.coalesce(F.sum("excess_kwh"), F.lit(0.0)).alias("excess_kwh"))


def anomaly_episodes(scored: DataFrame, price: float = 0.12, segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Unbroken runs of anomalous rows in each building's series, with duration, peak score and cost.

    All rows of a run have the same number of normal rows before them.  That number is counted within
    segments of the series and carried over their borders, so a long series spreads over many tasks and a
    run over a border stays one episode.
    """
    rows = _with_excess(scored).where(F.col("timestamp").isNotNull()).select(
        "building_id", "timestamp", "reading_id", "is_anomaly", "anomaly_score", "excess_kwh")
    rows = segment_series(rows, ["building_id"], time="timestamp", segment_rows=segment_rows)
    normal = F.sum(1 - F.col("is_anomaly"))
    earlier = Window.partitionBy("building_id").orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("building_id", SEG).agg(normal.alias("_normal")).select(
        "building_id", SEG, F.coalesce(F.sum("_normal").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("building_id", SEG).orderBy(POS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = rows.withColumn("_run", normal.over(within)).join(before, ["building_id", SEG]).where("is_anomaly = 1")
    return (runs.groupBy("building_id", (F.col("_before") + F.col("_run")).alias("_run")).agg(
        F.min_by("reading_id", POS).alias("first_reading_id"), F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"),
        F.count("*").alias("readings"), F.max("anomaly_score").alias("peak_score"), F.coalesce(F.sum("excess_kwh"), F.lit(0.0)).alias("excess_kwh"))
        .drop("_run").withColumn("cost", F.col("excess_kwh") * price))


def anomalies_by_month(scored: DataFrame) -> DataFrame:
    s = with_votes(scored).where(F.col("timestamp").isNotNull() & (F.col("is_anomaly") == 1))
    return s.groupBy("month").agg(F.count(F.lit(1)).alias("anomalies"))


def peak_month(scored: DataFrame) -> DataFrame:
    """The month with most anomalies, the earlier month on a tie; empty if none."""
    top = anomalies_by_month(scored).orderBy(F.desc("anomalies"), "month").limit(1)
    return top.select("month", C.month_label("month").alias("month_name"), "anomalies")


def peak_hours(scored: DataFrame, k: int = 5) -> DataFrame:
    """The k hours with most anomalous rows (counts, not rates), ties to the smaller hour."""
    s = with_votes(scored).where(F.col("timestamp").isNotNull() & (F.col("is_anomaly") == 1))
    counts = s.groupBy("hour").agg(F.count(F.lit(1)).alias("anomalies"))
    top = counts.orderBy(F.desc("anomalies"), "hour").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("anomalies"), "hour")).cast("int").alias("rank"),
                      "hour", "anomalies")


def classify_anomalies(scored: DataFrame, threshold: float = 1.5) -> DataFrame:
    s = with_votes(scored).where(F.col("is_anomaly") == 1)
    return s.select("reading_id", "electricity_dev",
                    C.anomaly_type("electricity_dev", threshold).alias("anomaly_type"))


def anomaly_type_breakdown(scored: DataFrame, threshold: float = 1.5) -> DataFrame:
    spark = scored.sparkSession
    counts = classify_anomalies(scored, threshold).groupBy("anomaly_type").agg(
        F.count(F.lit(1)).alias("anomalies"))
    labels = spark.createDataFrame([(t,) for t in ANOMALY_TYPES], "anomaly_type string")
    return (labels.join(F.broadcast(counts), "anomaly_type", "left")
            .select("anomaly_type", F.coalesce("anomalies", F.lit(0)).cast("long").alias("anomalies")))


def _building_counts(scored: DataFrame, key: str = "building_id") -> DataFrame:
    s = with_votes(scored)
    return s.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.sum("is_anomaly").cast("long").alias("anomaly_count"),
        F.avg("electricity").alias("_avg"),
    ).withColumn("_rate", F.lit(100.0) * F.col("anomaly_count") / F.col("total_records"))


def building_summary(scored: DataFrame, key: str = "building_id") -> DataFrame:
    """Per building: rows, anomalies, mean electricity and rate, rounded half-even.

    Rows come ordered by the unrounded rate, highest first, then key.
    """
    b = _building_counts(scored, key)
    return (b.orderBy(F.desc("_rate"), F.asc(key))
            .select(key, "total_records", "anomaly_count",
                    C.round_half_even(F.col("_avg")).alias("avg_electricity"),
                    C.round_half_even(F.col("_rate")).alias("anomaly_rate")))


def inspection_list(scored: DataFrame, rate_pct: float = 10.0, key: str = "building_id") -> DataFrame:
    b = _building_counts(scored, key)
    return b.where(F.col("_rate") > rate_pct).select(key, F.col("_rate").alias("anomaly_rate"))


def recommendations(scored: DataFrame, price: float = 0.12, recoverable: float = 0.4) -> DataFrame:
    """One row: peak hour, peak month name, cost and its recoverable share.

    The three inputs are one-row (or empty) tables; scalar subqueries combine
    them, so an empty peak gives null rather than an error.
    """
    hour = peak_hours(scored, 1).select("hour").scalar()
    month = peak_month(scored).select("month_name").scalar()
    cost = excess_cost(scored, price).select("cost").scalar()
    spark = scored.sparkSession
    return spark.range(1).select(hour.cast("int").alias("peak_hour"), month.alias("peak_month_name"),
                                 cost.alias("cost"), (cost * F.lit(recoverable)).alias("recoverable"))


def score_alerts(scored: DataFrame, threshold: float = 0.6, score: str = "anomaly_score") -> DataFrame:
    return scored.where(F.col(score) > threshold).select("reading_id", "building_id", "timestamp", score)


def score_separation(scored: DataFrame, score: str = "anomaly_score") -> DataFrame:
    s = with_votes(scored)
    out = s.agg(F.avg(F.when(F.col("is_anomaly") == 0, F.col(score))).alias("normal_mean"),
                F.avg(F.when(F.col("is_anomaly") == 1, F.col(score))).alias("anomalous_mean"))
    return out.withColumn("gap", F.col("anomalous_mean") - F.col("normal_mean"))


def detector_rates(scored: DataFrame) -> DataFrame:
    s = with_votes(scored)
    names = {"iso": "vote_iso", "lof": "vote_lof", "robust": "vote_robust", "ensemble": "is_anomaly"}
    wide = s.agg(*[(F.lit(100.0) * F.avg(F.col(c))).alias(k) for k, c in names.items()])
    return wide.unpivot([], list(names), "detector", "rate")


def temporal_dispersion(scored: DataFrame) -> DataFrame:
    """Sample std of the monthly rates and of the hourly rates (null under two values)."""
    m = rate_by_month(scored).agg(F.stddev_samp("anomaly_rate").alias("v")).select("v").scalar()
    h = rate_by_hour(scored).agg(F.stddev_samp("anomaly_rate").alias("v")).select("v").scalar()
    return scored.sparkSession.range(1).select(m.alias("monthly_rate_std"), h.alias("hourly_rate_std"))


def magnitude_ratio(scored: DataFrame, key: str = "building_id") -> DataFrame:
    s = with_votes(scored)
    out = s.groupBy(key).agg(
        F.avg(F.when(F.col("is_anomaly") == 1, F.col("electricity"))).alias("anomalous_mean"),
        F.avg(F.when(F.col("is_anomaly") == 0, F.col("electricity"))).alias("normal_mean"))
    return out.withColumn("ratio", F.when(F.col("normal_mean") != 0,
                                          F.col("anomalous_mean") / F.col("normal_mean")))


def timestamp_quality(scored: DataFrame) -> DataFrame:
    s = with_votes(scored)
    no_time = F.col("timestamp").isNull()
    return s.agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(no_time).alias("rows_no_time"),
                 (F.lit(100.0) * F.count_if(no_time) / F.count(F.lit(1))).alias("pct_no_time"),
                 F.count_if(no_time & (F.col("is_anomaly") == 1)).alias("anomalies_no_time"))


def month_labels(scored: DataFrame) -> DataFrame:
    months = with_votes(scored).where(F.col("month").isNotNull()).select("month").distinct()
    return months.select("month", C.month_label("month").alias("month_name"))


def split_by_flag(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(anomalous rows, normal rows)."""
    s = with_votes(scored)
    return s.where(F.col("is_anomaly") == 1), s.where(F.col("is_anomaly") == 0)


def flag_sides(scored: DataFrame) -> DataFrame:
    s = with_votes(scored)
    return s.select("reading_id", "is_anomaly",
                    F.when(F.col("is_anomaly") == 1, F.lit("anomalous")).otherwise(F.lit("normal")).alias("side"))


def export_columns(scored: DataFrame) -> DataFrame:
    """The predictions export: votes, vote count and flag beside the scored values."""
    s = with_votes(scored)
    cols = ["reading_id", "timestamp", "building_id", "electricity", "temperature", "is_anomaly",
            "anomaly_votes", "anomaly_score", *VOTES]
    if "building_id" not in scored.columns:
        cols = ["reading_id", "timestamp", "electricity", "temperature", "is_anomaly",
                "anomaly_votes", "anomaly_score"]
    return s.select(*[c for c in cols if c in s.columns])


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write with a header, replacing any earlier output at ``path``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def all_reports(scored: DataFrame, spark: SparkSession | None = None) -> dict[str, DataFrame]:
    """Every evaluation and business report of one scored table."""
    return {
        "anomaly_totals": anomaly_totals(scored),
        "model_agreement": model_agreement(scored),
        "anomaly_timeline": anomaly_timeline(scored),
        "vote_distribution": vote_distribution(scored),
        "rate_by_hour": rate_by_hour(scored),
        "rate_by_month": rate_by_month(scored),
        "excess_cost": excess_cost(scored),
        "anomalies_by_month": anomalies_by_month(scored),
        "peak_month": peak_month(scored),
        "peak_hours": peak_hours(scored),
        "anomaly_type_breakdown": anomaly_type_breakdown(scored),
        "building_summary": building_summary(scored),
        "recommendations": recommendations(scored),
        "inspection_list": inspection_list(scored),
        "score_separation": score_separation(scored),
        "detector_rates": detector_rates(scored),
        "temporal_dispersion": temporal_dispersion(scored),
        "magnitude_ratio": magnitude_ratio(scored),
        "timestamp_quality": timestamp_quality(scored),
        "month_labels": month_labels(scored),
    }
