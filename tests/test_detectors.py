import math
import time

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from meterlens.operators import scaling
from meterlens.plans import detection_jobs as D
from tests.conftest import sf_dir


def _embeddings(folder):
    rows = duckdb.sql(f"SELECT vec_id, embedding FROM read_parquet('{folder}/embeddings.parquet')").fetchall()
    keep = [(i, np.array(e, dtype=np.float32).astype(float)) for i, e in rows
            if e is not None and len(e) == 64 and all(v is not None and not math.isnan(v) for v in e)]
    ids = np.array([i for i, _ in keep])
    x = np.stack([v for _, v in keep])
    return ids, x


def brute_knn(ids, x, k):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = {}
    for r in range(len(ids)):
        order = sorted((d[r, j], ids[j]) for j in range(len(ids)) if j != r)[:k]
        out[ids[r]] = order
    return out


def brute_lof(ids, x, k):
    nn = brute_knn(ids, x, k)
    kdist = {i: nn[i][-1][0] for i in ids}
    lrd = {i: 1.0 / (np.mean([max(d, kdist[o]) for d, o in nn[i]]) + 1e-10) for i in ids}
    return {i: np.mean([lrd[o] for _, o in nn[i]]) / lrd[i] for i in ids}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_knn_join_matches_brute_force(spark, sf):
    folder = sf_dir(sf)
    ids, x = _embeddings(folder)
    expected = brute_knn(ids, x, min(20, len(ids) - 1))
    got = {}
    for r in D.knn_join(spark, folder).collect():
        got.setdefault(r["vec_id"], []).append((r["rank"], r["distance"], r["neighbour_id"]))
    assert set(got) == set(expected)
    for i, rows in got.items():
        rows.sort()
        assert [n for _, _, n in rows] == [n for _, n in expected[i]]
        assert np.allclose([d for _, d, _ in rows], [d for d, _ in expected[i]], rtol=1e-9, atol=1e-12)


def test_lof_matches_brute_force(spark):
    folder = sf_dir("sf0.01")
    ids, x = _embeddings(folder)
    expected = brute_lof(ids, x, 20)
    got = {r["vec_id"]: (r["lof"], r["vote_lof"]) for r in D.local_outlier_factor(spark, folder).collect()}
    assert set(got) == set(expected)
    for i, (lof, _) in got.items():
        assert math.isclose(lof, expected[i], rel_tol=1e-7)
    lofs = np.array([expected[i] for i in ids])
    thr = np.percentile(lofs, 95)
    assert sum(v for _, v in got.values()) == int((lofs > thr).sum())


def test_approx_knn_recall(spark):
    folder = sf_dir("sf0.1")
    ids, x = _embeddings(folder)
    expected = brute_knn(ids, x, 20)
    got = {}
    for r in D.approx_knn_join(spark, folder).collect():
        got.setdefault(r["vec_id"], []).append(r)
    recall = np.mean([len({r["neighbour_id"] for r in got.get(i, [])} & {n for _, n in expected[i]}) / 20
                      for i in ids])
    assert recall >= 0.9
    for i, rows in list(got.items())[:50]:
        for r in rows:
            j = int(np.flatnonzero(ids == r["neighbour_id"])[0])
            me = int(np.flatnonzero(ids == i)[0])
            assert math.isclose(r["distance"], float(np.linalg.norm(x[me] - x[j])), rel_tol=1e-9)


def test_sample_rows_exact_and_stable(spark):
    df = spark.range(1000).withColumnRenamed("id", "reading_id")
    a = sorted(r[0] for r in scaling.sample_rows(df, 100, 42).collect())
    b = sorted(r[0] for r in scaling.sample_rows(df.repartition(13).orderBy("reading_id"), 100, 42).collect())
    assert a == b and len(set(a)) == 100
    assert scaling.sample_rows(df, 5000, 42).count() == 1000


def test_about_n_rows_reach_the_last_step_of_sampling(spark):
    df = spark.range(200_000)
    key = F.xxhash64(F.lit(42), F.col("id"))
    near = scaling.lowest_keys(df, key, 500)
    assert 500 <= near.count() <= 1300
    lowest = [r[0] for r in df.orderBy(key, "id").limit(500).collect()]
    assert sorted(r[0] for r in scaling.sample_rows(df, 500, 42, "id").collect()) == sorted(lowest)


def test_minmax_constant_feature(spark):
    df = spark.createDataFrame([(1, [3.0, 1.0]), (2, [3.0, 2.0])], "reading_id long, features array<double>")
    sc = scaling.fit_minmax(df, ["a", "b"])
    rows = sorted(scaling.apply_minmax(df, sc).select("reading_id", "scaled").collect())
    assert [r["scaled"] for r in rows] == [[0.0, 0.0], [0.0, 1.0]]


def test_detect_anomalies_end_to_end(spark):
    folder = sf_dir("sf0.01")
    out = D.detect_anomalies(spark, folder).collect()
    assert out
    votes = np.array([(r["vote_iso"], r["vote_lof"], r["vote_robust"]) for r in out])
    assert ((votes.sum(1) >= 2).astype(int) == np.array([r["is_anomaly"] for r in out])).all()
    rate = votes.mean(0)
    assert 0.03 <= rate[0] <= 0.07 and 0.03 <= rate[1] <= 0.07
    assert len({r["building_id"] for r in out}) == 5
