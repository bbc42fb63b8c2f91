import pytest

from meterlens.plans import readings_jobs as J
from tests.conftest import assert_same, duck, sf_dir

CASES = [
    ("parse_timestamps", J.parse_timestamps, J.PARSE_TIMESTAMPS_SQL, 1),
    ("order_by_time", J.order_by_time, J.ORDER_BY_TIME_SQL, 1),
    ("profile_readings", J.profile_readings, J.PROFILE_READINGS_SQL, 0),
    ("missing_percent", J.missing_percent, J.MISSING_PERCENT_SQL, 1),
    ("electricity_coverage", J.electricity_coverage, J.ELECTRICITY_COVERAGE_SQL, 1),
    ("top_covered_buildings", J.top_covered_buildings, J.TOP_COVERED_BUILDINGS_SQL, 1),
    ("keep_top_buildings", J.keep_top_buildings, J.KEEP_TOP_BUILDINGS_SQL, 1),
    ("forward_fill_meters", J.forward_fill_meters, J.FORWARD_FILL_METERS_SQL, 1),
    ("backward_fill_meters", J.backward_fill_meters, J.BACKWARD_FILL_METERS_SQL, 1),
    ("fill_remaining_zero", J.fill_remaining_zero, J.FILL_REMAINING_ZERO_SQL, 1),
    ("flag_all_zero", J.flag_all_zero, J.FLAG_ALL_ZERO_SQL, 1),
    ("all_zero_rate", J.all_zero_rate, J.ALL_ZERO_RATE_SQL, 0),
    ("meter_clip_bounds", J.meter_clip_bounds, J.METER_CLIP_BOUNDS_SQL, 1),
    ("winsorize_meters", J.winsorize_meters, J.WINSORIZE_METERS_SQL, 1),
    ("clean_readings", J.clean_readings, J.CLEAN_READINGS_SQL, 1),
    ("calendar_features", J.calendar_features, J.CALENDAR_FEATURES_SQL, 1),
    ("temperature_electricity_interaction", J.temperature_electricity_interaction,
     J.TEMPERATURE_ELECTRICITY_INTERACTION_SQL, 1),
    ("rolling_mean", J.rolling_mean, J.ROLLING_MEAN_SQL, 1),
    ("rolling_std", J.rolling_std, J.ROLLING_STD_SQL, 1),
    ("rolling_zscore", J.rolling_zscore, J.ROLLING_ZSCORE_SQL, 1),
    ("meter_lags", J.meter_lags, J.METER_LAGS_SQL, 1),
    ("unusual_electricity_top_buildings", J.unusual_electricity_top_buildings,
     J.UNUSUAL_ELECTRICITY_TOP_BUILDINGS_SQL, 1),
    ("hourly_readings", J.hourly_readings, J.HOURLY_READINGS_SQL, 2),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf, name, job, sql, key):
    folder = sf_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql, key=key, rel=1e-6)
