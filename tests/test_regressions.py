"""Cases that once went wrong: flat values, halves, lost state and tables of several files."""

import os

import numpy as np
import pytest
from meterlens.operators.profiling import missing_percent


def test_missing_percent_rounds_halves_to_even(spark):
    df = spark.range(2400).selectExpr("IF(id < 327, NULL, id) AS a")
    assert missing_percent(df).first()["missing_pct"] == 13.62
