import math

from meterlens.plans import detection_jobs as D
from tests.conftest import sf_dir


def test_saved_models_score_the_same(spark, tmp_path):
    rows = D.save_load_models(spark, sf_dir("sf0.001"), out_dir=str(tmp_path / "models")).collect()
    assert rows
    for r in rows:
        assert math.isclose(r["anomaly_score"], r["loaded_anomaly_score"], rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(r["robust_distance"], r["loaded_robust_distance"], rel_tol=1e-9, abs_tol=1e-9)
        assert r["vote_iso"] == r["loaded_vote_iso"] and r["vote_robust"] == r["loaded_vote_robust"]
