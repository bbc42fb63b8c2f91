import statistics

import pytest

from meterlens.config import Config
from meterlens.operators import cleaning, features, pipeline, profiling, quantiles, series
from meterlens.sources.readings import parsed_readings, with_time
from tests.conftest import sf_dir


def _features(spark, keys, segment_rows):
    raw = spark.read.parquet(sf_dir("odd") + "/readings.parquet")
    cleaned = cleaning.clean_readings(parsed_readings(raw), keys, segment_rows=segment_rows)
    return features.feature_table(features.engineer_features(cleaned.rows, keys), keys)


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_small_segments_give_same_features(spark):
    whole = _rows(_features(spark, ("building_id",), 10**9))
    cut = _rows(_features(spark, ("building_id",), 37))
    assert whole == cut


def test_small_segments_keyless(spark):
    whole = _rows(_features(spark, (), 10**9))
    cut = _rows(_features(spark, (), 53))
    assert whole == cut


def test_small_segments_order_by_time(spark):
    raw = with_time(spark.read.parquet(sf_dir("odd") + "/readings.parquet"))
    a = sorted(profiling.order_by_time(raw).collect())
    b = sorted(profiling.order_by_time(raw, segment_rows=41).collect())
    assert a == b
    assert sorted(r["position"] for r in a) == list(range(1, len(a) + 1))


def test_one_full_hour_gives_bounded_segments(spark):
    # Made up: nearly all rows of one series lie in one hour, and half of them in one instant.
    rows = spark.range(20_000).selectExpr(
        "id as reading_id", "if(id % 50 = 0, null, 'a') as building_id",
        "timestamp_ntz'2016-05-01 10:00:00' + make_dt_interval(0, 0, 0, if(id % 2 = 0, 0, id % 3600)) + make_dt_interval(int(id % 97 = 0) * 3) as t",
        "double(id % 13) as electricity").repartition(6)
    cut = series.segment_series(rows, ["building_id"], segment_rows=1000).cache()
    assert cut.groupBy("building_id", series.SEG).count().agg({"count": "max"}).first()[0] <= 3000
    whole = series.segment_series(rows, ["building_id"], segment_rows=10**9)
    columns = ["reading_id", series.POS]
    assert sorted(cut.select(columns).collect()) == sorted(whole.select(columns).collect())
    means = [{r.reading_id: round(r.electricity_rmean, 9) for r in series.rolling_features(
        x, ["building_id"], ["electricity"], passthrough=["reading_id"]).collect()} for x in (cut, whole)]
    assert means[0] == means[1] and len(means[0]) == 20_000


def test_trailing_stats_equal_each_frame(spark):
    # Made up: gaps, a constant stretch after a spike, and two series; windows of 7 rows over segments of 40.
    rows = spark.range(600).selectExpr(
        "id as reading_id", "if(id % 3 = 0, 'a', 'b') as building_id", "timestamp_ntz'2016-05-01 00:00:00' + make_dt_interval(0, int(id)) as t",
        "case when id % 11 = 0 then null when id = 300 then 1e9 when id > 300 then 0.1 else double(id * id % 101) end as x")
    seg = series.segment_series(rows, ["building_id"], segment_rows=40)
    rolled = series.rolling_features(seg, ["building_id"], ["x"], window=7, lags=(1,), passthrough=["reading_id"])
    assert "RowFrame, -6, currentrow" not in rolled._jdf.queryExecution().optimizedPlan().toString()
    got = {r.reading_id: (r.x_rmean, r.x_rstd) for r in rolled.collect()}
    held = {}
    for r in rows.orderBy("t").collect():
        frame = [v for v in held.setdefault(r.building_id, []) + [r.x]][-7:]
        held[r.building_id].append(r.x)
        known = [v for v in frame if v is not None]
        assert got[r.reading_id][0] == (pytest.approx(statistics.fmean(known), rel=1e-12) if known else None)
        assert got[r.reading_id][1] == pytest.approx(statistics.stdev(known) if len(known) > 1 else 0.0, rel=1e-9, abs=1e-12)
        assert len(set(known)) != 1 or got[r.reading_id][1] == 0.0
    assert len(got) == 600


def test_times_are_parsed_once(spark):
    raw = spark.createDataFrame([(i, "a", f"{1 + i % 28}/05/2016 10:00", float(i)) for i in range(50)],
                                "reading_id long, building_id string, timestamp string, electricity double")
    filled = cleaning.fill_readings(parsed_readings(raw))
    assert "gettimestamp" not in filled._jdf.queryExecution().optimizedPlan().toString().lower()
    assert filled.count() == 50


def test_ranks_of_one_column_share_a_sketch(spark, monkeypatch):
    sketched = []
    approx = quantiles.F.percentile_approx
    monkeypatch.setattr(quantiles.F, "percentile_approx", lambda *a: sketched.append(1) or approx(*a))
    rows = spark.range(50_001).selectExpr("double(id) as x", "double(-2 * id) as y")
    found = quantiles.exact_percentiles(rows, ["x", "y"], [0.01, 0.5])
    assert found == {("x", 0.01): 500.0, ("x", 0.5): 25_000.0, ("y", 0.01): -99_000.0, ("y", 0.5): -50_000.0}
    assert len(sketched) == 2


def test_scaler_names_the_features_present(spark):
    rows = spark.createDataFrame([(1, 2.0, 5.0), (2, 4.0, 5.0)], "reading_id long, electricity double, gas double")
    scaled, scaler = pipeline.scale(features.select_features(rows), Config())
    assert [s[1:] for s in scaler] == [("electricity", 2.0, 4.0), ("gas", 5.0, 5.0)]
    assert sorted(r.scaled for r in scaled.collect()) == [[0.0, 0.0], [1.0, 0.0]]
