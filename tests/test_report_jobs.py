import math

import pytest

from meterlens.operators import reports as R
from meterlens.plans import report_jobs as J
from tests.conftest import assert_same, duck, sf_dir

CASES = [
    ("majority_vote", J.majority_vote, J.MAJORITY_VOTE_SQL, 1),
    ("contamination_votes", J.contamination_votes, J.CONTAMINATION_VOTES_SQL, 1),
    ("anomaly_totals", J.anomaly_totals, J.ANOMALY_TOTALS_SQL, 0),
    ("model_agreement", J.model_agreement, J.MODEL_AGREEMENT_SQL, 2),
    ("anomaly_timeline", J.anomaly_timeline, J.ANOMALY_TIMELINE_SQL, 1),
    ("vote_distribution", J.vote_distribution, J.VOTE_DISTRIBUTION_SQL, 1),
    ("rate_by_hour", J.rate_by_hour, J.RATE_BY_HOUR_SQL, 1),
    ("rate_by_month", J.rate_by_month, J.RATE_BY_MONTH_SQL, 1),
    ("excess_cost", J.excess_cost, J.EXCESS_COST_SQL, 0),
    ("building_day_profile", J.building_day_profile, J.BUILDING_DAY_PROFILE_SQL, 2),
    ("anomaly_episodes", J.anomaly_episodes, J.ANOMALY_EPISODES_SQL, 2),
    ("anomalies_by_month", J.anomalies_by_month, J.ANOMALIES_BY_MONTH_SQL, 1),
    ("peak_month", J.peak_month, J.PEAK_MONTH_SQL, 1),
    ("peak_hours", J.peak_hours, J.PEAK_HOURS_SQL, 1),
    ("classify_anomalies", J.classify_anomalies, J.CLASSIFY_ANOMALIES_SQL, 1),
    ("anomaly_type_breakdown", J.anomaly_type_breakdown, J.ANOMALY_TYPE_BREAKDOWN_SQL, 1),
    ("building_summary", J.building_summary, J.BUILDING_SUMMARY_SQL, 1),
    ("building_summary_report", J.building_summary_report, J.BUILDING_SUMMARY_REPORT_SQL, 1),
    ("recommendations", J.recommendations, J.RECOMMENDATIONS_SQL, 0),
    ("inspection_list", J.inspection_list, J.INSPECTION_LIST_SQL, 1),
    ("score_alerts", J.score_alerts, J.SCORE_ALERTS_SQL, 1),
    ("score_separation", J.score_separation, J.SCORE_SEPARATION_SQL, 0),
    ("detector_rates", J.detector_rates, J.DETECTOR_RATES_SQL, 1),
    ("temporal_dispersion", J.temporal_dispersion, J.TEMPORAL_DISPERSION_SQL, 0),
    ("magnitude_ratio", J.magnitude_ratio, J.MAGNITUDE_RATIO_SQL, 1),
    ("timestamp_quality", J.timestamp_quality, J.TIMESTAMP_QUALITY_SQL, 0),
    ("month_labels", J.month_labels, J.MONTH_LABELS_SQL, 1),
    ("split_by_flag", J.split_by_flag, J.SPLIT_BY_FLAG_SQL, 1),
    ("export_predictions", J.export_predictions, J.EXPORT_PREDICTIONS_SQL, 1),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf, name, job, sql, key):
    folder = sf_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql, key=key, rel=1e-9)


def test_building_summary_order(spark):
    rows = J.building_summary(spark, sf_dir("sf0.01")).collect()
    rates = [r["anomaly_rate"] for r in rows]
    assert rates == sorted(rates, reverse=True)


def test_approx_rate_by_hour_close(spark):
    folder = sf_dir("sf0.1")
    exact = {r["hour"]: (r["anomaly_rate"], r["rows"]) for r in J.rate_by_hour(spark, folder).collect()}
    approx = {r["hour"]: r["anomaly_rate"] for r in J.approx_rate_by_hour(spark, folder).collect()}
    f = 0.9
    for h, (rate, n) in exact.items():
        p = max(rate / 100.0, 0.01)
        bound = 5 * 100 * math.sqrt(p * (1 - p) * (1 - f) / (f * n))
        assert abs(approx[h] - rate) <= bound


def test_anomaly_reports_index(spark):
    idx = J.anomaly_reports(spark, sf_dir("sf0.001")).collect()
    assert len(idx) == 20 and all(r["rows"] is not None for r in idx)


def test_episodes_join_over_segment_borders(spark):
    scored = spark.read.parquet(sf_dir("sf0.001") + "/predictions.parquet")
    whole, cut = (sorted(map(str, R.anomaly_episodes(scored, segment_rows=n).drop("excess_kwh", "cost").collect())) for n in (10**9, 7))
    assert whole == cut
