import pytest
from pyspark.sql import functions as F
from meterlens.plans import arrival_jobs as J
from tests.conftest import assert_same, duck, sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_redelivered_matches_sql(spark, sf):
    folder = sf_dir(sf)
    assert_same(J.redelivered_readings(spark, folder), duck(folder), J.REDELIVERED_READINGS_SQL, key=1)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_upsert_matches_sql(spark, sf, tmp_path):
    folder = sf_dir(sf)
    got = J.upsert_readings(spark, folder, out_dir=str(tmp_path / "cur"))
    assert_same(got, duck(folder), J.UPSERT_READINGS_SQL, key=2)
    again = J.upsert_readings(spark, folder, out_dir=str(tmp_path / "cur"))
    assert sorted(again.collect()) == sorted(got.collect())
