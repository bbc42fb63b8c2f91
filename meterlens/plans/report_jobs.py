"""Report jobs over the scored ``predictions`` table.

Each job takes a session and the folder holding the tables.  The ``*_SQL``
constants state the same results in DuckDB SQL over the tables as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import reports as R
from meterlens.operators.thresholds import contamination_vote
from meterlens.plans.common import output_dir, table


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "predictions")


# Predictions with the vote count, ensemble flag, hour and month.
SCORED_SQL = """
SELECT *, vote_iso + vote_lof + vote_robust AS anomaly_votes,
  CAST(vote_iso + vote_lof + vote_robust >= 2 AS INTEGER) AS is_anomaly,
  CAST(hour(timestamp) AS INTEGER) AS hour, CAST(month(timestamp) AS INTEGER) AS month
FROM predictions
"""


def majority_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Vote count per reading and the flag at two or more votes."""
    return R.majority_vote(_scored(spark, folder))


MAJORITY_VOTE_SQL = f"SELECT reading_id, anomaly_votes, is_anomaly FROM ({SCORED_SQL})"


def contamination_votes(spark: SparkSession, folder: str, contamination: float = 0.05,
                        out_dir: str | None = None) -> DataFrame:
    """0/1 vote above the exact 95th percentile of the anomaly score; the threshold is saved."""
    scored = _scored(spark, folder)
    voted, threshold = contamination_vote(scored, "anomaly_score", contamination)
    spark.createDataFrame([("anomaly_score", contamination, threshold)],
                          "detector string, contamination double, threshold double") \
        .write.mode("overwrite").parquet(output_dir(spark, "contamination_votes", out_dir))
    return voted.select("reading_id", F.lit(threshold).cast("double").alias("threshold"), "vote")


CONTAMINATION_VOTES_SQL = """
WITH q AS (SELECT quantile_cont(anomaly_score, 0.95) AS th FROM predictions)
SELECT reading_id, (SELECT th FROM q) AS threshold,
       CAST(anomaly_score > (SELECT th FROM q) AS INTEGER) AS vote
FROM predictions
"""


def anomaly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percent of scored readings flagged anomalous."""
    return R.anomaly_totals(_scored(spark, folder))


ANOMALY_TOTALS_SQL = f"""
SELECT CAST(sum(is_anomaly) AS BIGINT) AS anomalies, 100.0 * sum(is_anomaly) / count(*) AS anomaly_pct
FROM ({SCORED_SQL})
"""


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations of the three votes and the ensemble flag, 16 rows."""
    return R.model_agreement(_scored(spark, folder))


_VARS = ("vote_iso", "vote_lof", "vote_robust", "is_anomaly")
MODEL_AGREEMENT_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS row_var, '{b}' AS col_var, "
    f"CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 THEN "
    + ("1.0" if a == b else f"corr({a}, {b})") + f" END AS corr FROM ({SCORED_SQL})"
    for a in _VARS for b in _VARS)


def anomaly_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest 2000 scored readings with a time, in time order."""
    return R.anomaly_timeline(_scored(spark, folder))


ANOMALY_TIMELINE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY timestamp, reading_id) AS INTEGER) AS position,
  reading_id, timestamp, electricity, is_anomaly
FROM ({SCORED_SQL}) WHERE timestamp IS NOT NULL
QUALIFY position <= 2000
"""


def vote_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per vote count 0..3."""
    return R.vote_distribution(_scored(spark, folder))


VOTE_DISTRIBUTION_SQL = f"""
SELECT CAST(v.votes AS INTEGER) AS votes, CAST(count(s.reading_id) AS BIGINT) AS rows
FROM range(4) v(votes) LEFT JOIN ({SCORED_SQL}) s ON s.anomaly_votes = v.votes
GROUP BY v.votes
"""


def rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, anomalies and anomaly percent per hour of day."""
    return R.rate_by_hour(_scored(spark, folder))


RATE_BY_HOUR_SQL = f"""
SELECT hour, count(*) AS rows, CAST(sum(is_anomaly) AS BIGINT) AS anomalies,
  100.0 * sum(is_anomaly) / count(*) AS anomaly_rate
FROM ({SCORED_SQL}) WHERE timestamp IS NOT NULL GROUP BY hour
"""


def rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, anomalies and anomaly percent per calendar month, years pooled."""
    return R.rate_by_month(_scored(spark, folder))


RATE_BY_MONTH_SQL = RATE_BY_HOUR_SQL.replace("hour", "month")


def approx_rate_by_hour(spark: SparkSession, folder: str, fraction: float = 0.9) -> DataFrame:
    """Hourly anomaly rate estimated from a uniform sample, within one point for hours of 10,000 rows or more."""
    return R.approx_rate_by_hour(_scored(spark, folder), fraction)


def excess_cost(spark: SparkSession, folder: str, price: float = 0.12) -> DataFrame:
    """Excess electricity of anomalies above the normal mean, and its cost."""
    return R.excess_cost(_scored(spark, folder), price)


EXCESS_COST_SQL = f"""
WITH s AS ({SCORED_SQL}), b AS (SELECT avg(electricity) AS baseline FROM s WHERE is_anomaly = 0)
SELECT (SELECT baseline FROM b) AS baseline,
  coalesce(sum(CASE WHEN is_anomaly = 1 THEN greatest(electricity - (SELECT baseline FROM b), 0.0) END), 0.0)
    AS excess_kwh,
  coalesce(sum(CASE WHEN is_anomaly = 1 THEN greatest(electricity - (SELECT baseline FROM b), 0.0) END), 0.0)
    * 0.12 AS cost
FROM s
"""


def anomalies_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalous readings per month; months without any are absent."""
    return R.anomalies_by_month(_scored(spark, folder))


ANOMALIES_BY_MONTH_SQL = f"""
SELECT month, count(*) AS anomalies FROM ({SCORED_SQL})
WHERE timestamp IS NOT NULL AND is_anomaly = 1 GROUP BY month
"""


def peak_month(spark: SparkSession, folder: str) -> DataFrame:
    """The month with the most anomalies and its three-letter name."""
    return R.peak_month(_scored(spark, folder))


PEAK_MONTH_SQL = f"""
SELECT month, strftime(make_date(2000, month, 1), '%b') AS month_name, anomalies
FROM ({ANOMALIES_BY_MONTH_SQL}) ORDER BY anomalies DESC, month LIMIT 1
"""


def peak_hours(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five hours with the highest count of anomalous readings."""
    return R.peak_hours(_scored(spark, folder), k)


PEAK_HOURS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY anomalies DESC, hour) AS INTEGER) AS rank, hour, anomalies
FROM (SELECT hour, count(*) AS anomalies FROM ({SCORED_SQL})
      WHERE timestamp IS NOT NULL AND is_anomaly = 1 GROUP BY hour)
QUALIFY rank <= 5
"""


def classify_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Drop, spike or normal-range label of each anomalous reading."""
    return R.classify_anomalies(_scored(spark, folder))


_TYPE_SQL = """CASE WHEN electricity_dev <= -1.5 THEN 'Drop (Under-consumption)'
  WHEN electricity_dev > 1.5 THEN 'Spike (Over-consumption)' ELSE 'Normal Range' END"""

CLASSIFY_ANOMALIES_SQL = f"""
SELECT reading_id, electricity_dev, {_TYPE_SQL} AS anomaly_type FROM ({SCORED_SQL}) WHERE is_anomaly = 1
"""


def anomaly_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalous readings per anomaly type, all three types listed."""
    return R.anomaly_type_breakdown(_scored(spark, folder))


ANOMALY_TYPE_BREAKDOWN_SQL = f"""
SELECT l.anomaly_type, CAST(count(c.reading_id) AS BIGINT) AS anomalies
FROM (VALUES ('Drop (Under-consumption)'), ('Normal Range'), ('Spike (Over-consumption)')) l(anomaly_type)
LEFT JOIN ({CLASSIFY_ANOMALIES_SQL}) c ON c.anomaly_type = l.anomaly_type
GROUP BY l.anomaly_type
"""


def building_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per building: readings, anomalies, mean electricity and anomaly rate."""
    return R.building_summary(_scored(spark, folder))


BUILDING_SUMMARY_SQL = f"""
SELECT building_id, count(*) AS total_records, CAST(sum(is_anomaly) AS BIGINT) AS anomaly_count,
  round_even(avg(electricity) * 100, 0) / 100 AS avg_electricity,
  round_even(100.0 * sum(is_anomaly) / count(*) * 100, 0) / 100 AS anomaly_rate
FROM ({SCORED_SQL}) GROUP BY building_id
"""


def building_summary_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The building summary written as one CSV file, highest unrounded rate first."""
    summary = R.building_summary(_scored(spark, folder))
    R.write_csv(summary, f"{output_dir(spark, 'building_summary', out_dir)}", single_file=True)
    return summary


BUILDING_SUMMARY_REPORT_SQL = BUILDING_SUMMARY_SQL


def recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Peak hour, peak month, cost impact and the 40% recoverable part, one row."""
    return R.recommendations(_scored(spark, folder))


RECOMMENDATIONS_SQL = f"""
SELECT (SELECT hour FROM ({PEAK_HOURS_SQL}) WHERE rank = 1) AS peak_hour,
  (SELECT month_name FROM ({PEAK_MONTH_SQL})) AS peak_month_name,
  (SELECT cost FROM ({EXCESS_COST_SQL})) AS cost,
  (SELECT cost FROM ({EXCESS_COST_SQL})) * 0.4 AS recoverable
"""


def inspection_list(spark: SparkSession, folder: str, rate_pct: float = 10.0) -> DataFrame:
    """Buildings whose unrounded anomaly rate exceeds 10 percent."""
    return R.inspection_list(_scored(spark, folder), rate_pct)


INSPECTION_LIST_SQL = f"""
SELECT building_id, 100.0 * sum(is_anomaly) / count(*) AS anomaly_rate
FROM ({SCORED_SQL}) GROUP BY building_id HAVING 100.0 * sum(is_anomaly) / count(*) > 10
"""


def score_alerts(spark: SparkSession, folder: str, threshold: float = 0.6) -> DataFrame:
    """Scored readings whose anomaly score is above the alert threshold."""
    return R.score_alerts(_scored(spark, folder), threshold)


SCORE_ALERTS_SQL = """
SELECT reading_id, building_id, timestamp, anomaly_score FROM predictions WHERE anomaly_score > 0.6
"""


def score_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean anomaly score of normal and anomalous readings, and the gap."""
    return R.score_separation(_scored(spark, folder))


SCORE_SEPARATION_SQL = f"""
SELECT avg(CASE WHEN is_anomaly = 0 THEN anomaly_score END) AS normal_mean,
  avg(CASE WHEN is_anomaly = 1 THEN anomaly_score END) AS anomalous_mean,
  avg(CASE WHEN is_anomaly = 1 THEN anomaly_score END) - avg(CASE WHEN is_anomaly = 0 THEN anomaly_score END)
    AS gap
FROM ({SCORED_SQL})
"""


def detector_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of readings flagged by each detector and by the ensemble."""
    return R.detector_rates(_scored(spark, folder))


DETECTOR_RATES_SQL = f"""
SELECT 'iso' AS detector, 100.0 * avg(vote_iso) AS rate FROM ({SCORED_SQL})
UNION ALL SELECT 'lof', 100.0 * avg(vote_lof) FROM ({SCORED_SQL})
UNION ALL SELECT 'robust', 100.0 * avg(vote_robust) FROM ({SCORED_SQL})
UNION ALL SELECT 'ensemble', 100.0 * avg(is_anomaly) FROM ({SCORED_SQL})
"""


def temporal_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Sample std of the monthly and of the hourly anomaly rates."""
    return R.temporal_dispersion(_scored(spark, folder))


TEMPORAL_DISPERSION_SQL = f"""
SELECT (SELECT stddev_samp(anomaly_rate) FROM ({RATE_BY_MONTH_SQL})) AS monthly_rate_std,
       (SELECT stddev_samp(anomaly_rate) FROM ({RATE_BY_HOUR_SQL})) AS hourly_rate_std
"""


def magnitude_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Per building: mean anomalous and normal electricity and their ratio."""
    return R.magnitude_ratio(_scored(spark, folder))


MAGNITUDE_RATIO_SQL = f"""
SELECT building_id, a AS anomalous_mean, n AS normal_mean, CASE WHEN n <> 0 THEN a / n END AS ratio
FROM (SELECT building_id, avg(CASE WHEN is_anomaly = 1 THEN electricity END) AS a,
             avg(CASE WHEN is_anomaly = 0 THEN electricity END) AS n
      FROM ({SCORED_SQL}) GROUP BY building_id)
"""


def timestamp_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows without a valid time, their percent, and the anomalies among them."""
    return R.timestamp_quality(_scored(spark, folder))


TIMESTAMP_QUALITY_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE timestamp IS NULL) AS rows_no_time,
  100.0 * count(*) FILTER (WHERE timestamp IS NULL) / count(*) AS pct_no_time,
  count(*) FILTER (WHERE timestamp IS NULL AND is_anomaly = 1) AS anomalies_no_time
FROM ({SCORED_SQL})
"""


def month_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Three-letter names of the months present in the scored readings."""
    return R.month_labels(_scored(spark, folder))


MONTH_LABELS_SQL = """
SELECT DISTINCT CAST(month(timestamp) AS INTEGER) AS month, strftime(timestamp, '%b') AS month_name
FROM predictions WHERE timestamp IS NOT NULL
"""


def split_by_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each scored reading's side: anomalous or normal."""
    return R.flag_sides(_scored(spark, folder))


SPLIT_BY_FLAG_SQL = f"""
SELECT reading_id, is_anomaly, CASE WHEN is_anomaly = 1 THEN 'anomalous' ELSE 'normal' END AS side
FROM ({SCORED_SQL})
"""


def export_predictions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The predictions export, written as CSV with a header, replacing earlier output."""
    export = R.export_columns(_scored(spark, folder))
    R.write_csv(export, output_dir(spark, "anomaly_predictions", out_dir))
    return export


EXPORT_PREDICTIONS_SQL = f"""
SELECT reading_id, timestamp, building_id, electricity, temperature, is_anomaly, anomaly_votes,
  anomaly_score, vote_iso, vote_lof, vote_robust FROM ({SCORED_SQL})
"""


def anomaly_reports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every report table of the predictions, written under one folder; returns the index.

    The scored table is written once to the output folder and every report
    reads that copy.
    """
    out = output_dir(spark, "anomaly_reports", out_dir)
    scored = _scored(spark, folder)
    rows = []
    for name, frame in R.all_reports(scored).items():
        frame.write.mode("overwrite").parquet(f"{out}/{name}")
        rows.append((name, f"{out}/{name}"))
    index = spark.createDataFrame(rows, "report string, path string")
    counts = [spark.read.parquet(p).select(F.lit(n).alias("report"), F.count(F.lit(1)).alias("rows"))
              .groupBy("report").agg(F.sum("rows").alias("rows")) for n, p in rows]
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return index.join(total, "report", "left")


def building_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, anomalies and excess electricity per building and day, for daily monitoring."""
    return R.building_day_profile(_scored(spark, folder))


_EXCESS_SQL = f"""
SELECT *, CASE WHEN is_anomaly = 1 THEN greatest(electricity - (SELECT avg(electricity) FROM ({SCORED_SQL}) WHERE is_anomaly = 0), 0.0) END AS excess
FROM ({SCORED_SQL})
"""

BUILDING_DAY_PROFILE_SQL = f"""
SELECT building_id, CAST(timestamp AS DATE) AS day, count(*) AS readings, CAST(sum(is_anomaly) AS BIGINT) AS anomalies,
  coalesce(sum(excess), 0.0) AS excess_kwh
FROM ({_EXCESS_SQL}) WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""


def anomaly_episodes(spark: SparkSession, folder: str, price: float = 0.12) -> DataFrame:
    """Successive anomalous readings of a building as episodes, for engineers to inspect."""
    return R.anomaly_episodes(_scored(spark, folder), price)


ANOMALY_EPISODES_SQL = f"""
WITH p AS (
  SELECT *, row_number() OVER s - row_number() OVER (PARTITION BY building_id, is_anomaly ORDER BY timestamp, reading_id) AS run
  FROM ({_EXCESS_SQL}) WHERE timestamp IS NOT NULL WINDOW s AS (PARTITION BY building_id ORDER BY timestamp, reading_id))
SELECT building_id, arg_min(reading_id, (timestamp, reading_id)) AS first_reading_id, min(timestamp) AS start_time, max(timestamp) AS end_time,
  count(*) AS readings, max(anomaly_score) AS peak_score, coalesce(sum(excess), 0.0) AS excess_kwh, coalesce(sum(excess), 0.0) * 0.12 AS cost
FROM p WHERE is_anomaly = 1 GROUP BY building_id, run
"""
