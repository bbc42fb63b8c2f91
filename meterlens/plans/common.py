"""Helpers shared by the runnable jobs: table access and output folders."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from meterlens.session import apply_settings, shared_dir
from meterlens.sources.readings import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_settings(spark)
    return read_table(spark, folder, name)


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None, source: str | None = None) -> str:
    """Where a job writes its files: ``out_dir`` if given, else under the shared folder.

    Jobs that keep state between runs (stream checkpoints, merged tables) pass
    their input folder as ``source``, so each input gets its own state.
    """
    if out_dir:
        return out_dir.rstrip("/")
    base = f"{shared_dir(spark).rstrip('/')}/meterlens-output/{job}"
    if source:
        base += "/" + hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return base


# Reading time parsed as in meterlens.functions.timeparse, for DuckDB.
PARSE_T_SQL = r"""CASE
  WHEN regexp_full_match(trim(timestamp), '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(:(\d{2}))?')
    THEN try_strptime(trim(timestamp), ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S'])
  WHEN regexp_full_match(trim(timestamp), '(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})')
    THEN try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S')
END"""

# Readings with a parsed time, NaN measurements as null, for DuckDB.
LOADED_READINGS_SQL = f"""
SELECT reading_id, building_id, t,
  CASE WHEN isnan(electricity) THEN NULL ELSE electricity END AS electricity,
  CASE WHEN isnan(chilled_water) THEN NULL ELSE chilled_water END AS chilled_water,
  CASE WHEN isnan(steam) THEN NULL ELSE steam END AS steam,
  CASE WHEN isnan(hot_water) THEN NULL ELSE hot_water END AS hot_water,
  CASE WHEN isnan(gas) THEN NULL ELSE gas END AS gas,
  CASE WHEN isnan(water) THEN NULL ELSE water END AS water,
  CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
  CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
  meter_note, received_at
FROM (SELECT *, {PARSE_T_SQL} AS t FROM readings)
WHERE t IS NOT NULL
"""
