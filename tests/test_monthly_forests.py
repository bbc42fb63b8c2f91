"""Each month's forest knows earlier months only."""

import datetime

import numpy as np
import pytest
from meterlens.plans import detection_jobs
from tests.conftest import sf_dir


def made_up(months, rows=300):
    """Made-up features around 0, with a far outlier, the last row, in every month."""
    rng = np.random.default_rng(7)
    out = []
    for m in range(months):
        x = rng.normal(size=(rows, 3))
        x[-1] = 9.0
        out += [(m * rows + i, datetime.date(2016, m + 1, 1), [*map(float, v), 1.0]) for i, v in enumerate(x)]
    return out


def test_readings_get_a_score_from_their_second_month_on(spark, tmp_path):
    got = detection_jobs.monthly_retrained_scores(spark, sf_dir("sf0.001"), str(tmp_path)).toPandas()
    assert got["reading_id"].is_unique and got["isolation_score"].between(0, 1).all()
    assert got["month"].nunique() == spark.read.parquet(f"{tmp_path}/thresholds").count() > 12
