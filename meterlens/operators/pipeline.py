"""The full scoring job: choose buildings, clean, derive features, scale, detect, vote.

Intermediate tables that several steps read (filled readings, features,
scaled features, detector outputs) are written once to the shared folder, so a
lost executor costs a re-read rather than a recomputation of the lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.config import DEFAULT_CONFIG, NOT_MEASURED, Config
from meterlens.operators import (cleaning, features, isolation_forest, neighbours, profiling,
                                 reports, robust_covariance, scaling)
from meterlens.operators.quantiles import exact_percentiles
from meterlens.session import cut_lineage
from meterlens.sources.readings import parsed_readings


@dataclass
class Models:
    """Everything needed to score new readings without refitting (LOF always refits)."""

    bounds: dict
    scaler: list
    forest: DataFrame
    psi: int
    trees: int
    iso_threshold: float
    covariance: robust_covariance.RobustCovariance
    features: tuple


def choose_rows(loaded: DataFrame, cfg: Config) -> DataFrame:
    if cfg.top_buildings is None:
        return loaded
    chosen = profiling.top_entities(profiling.coverage(loaded), cfg.top_buildings)
    return profiling.keep_entities(loaded, chosen)


def feature_rows(rows: DataFrame, cfg: Config, bounds: dict | None = None) -> tuple[DataFrame, dict]:
    """Model inputs and export columns of each reading (written once) and the capping bounds used."""
    cleaned = cleaning.clean_readings(rows.drop(*NOT_MEASURED), (cfg.key,), cfg.clip_low, cfg.clip_high, bounds=bounds)
    lags = [k for k in cfg.lags if any(f.endswith(f"_lag{k}") for f in cfg.features)]
    feats = features.engineer_features(cleaned.rows, (cfg.key,), cfg.window, lags, cfg.eps)
    feats = features.select_features(feats, cfg.features).select(
        "reading_id", cfg.key, "t", "electricity", "electricity_dev", "temperature", "features")
    return cut_lineage(feats, "features"), cleaned.bounds


def scale(feats: DataFrame, cfg: Config, scaler=None) -> tuple[DataFrame, list]:
    """Scaled features, computed from the written ones whenever they are read, and the scaler."""
    if scaler is None:
        scaler = scaling.fit_minmax(feats, feats.schema["features"].metadata["names"])
    return scaling.apply_minmax(feats.select("reading_id", "features"), scaler).select("reading_id", "scaled"), scaler


def iso_scores(scaled: DataFrame, forest: DataFrame, psi: int, trees: int,
               threshold: float | None = None) -> tuple[DataFrame, float]:
    raw = cut_lineage(isolation_forest.score_forest(scaled, forest, psi, trees), "iso")
    if threshold is None:
        threshold = exact_percentiles(raw, ["isolation_score"], [0.95])[("isolation_score", 0.95)]
    out = raw.withColumn("anomaly_score", F.col("isolation_score") - F.lit(float(threshold)))
    return out.withColumn("vote_iso", (F.col("anomaly_score") > 0).cast("int")), threshold


def fit_models(scaled: DataFrame, bounds: dict, scaler: list, cfg: Config) -> Models:
    forest, psi = isolation_forest.fit_forest(scaled, cfg.trees, cfg.max_samples, cfg.seed)
    forest = cut_lineage(forest, "forest")
    p = len(scaler)
    sample = scaling.sample_rows(scaled, cfg.covariance_sample, cfg.seed).select(
        F.col("reading_id").alias("id"), F.col("scaled").alias("vec"))
    cov = robust_covariance.fit_mcd(sample, p, cfg.seed)
    return Models(bounds, scaler, forest, psi, cfg.trees, None, cov, tuple(n for _, n, _, _ in scaler))


def score(scaled: DataFrame, feats: DataFrame, models: Models, cfg: Config) -> DataFrame:
    """Scored readings: three votes, the shifted isolation score and the export columns."""
    iso, threshold = iso_scores(scaled, models.forest, models.psi, models.trees, models.iso_threshold)
    models.iso_threshold = threshold
    pts = scaled.select(F.col("reading_id").alias("id"), F.col("scaled").alias("vec"))
    lof, _ = neighbours.lof_votes(pts, cfg.neighbours, cfg.contamination)
    p = len(models.scaler)
    robust = robust_covariance.mahalanobis(scaled, models.covariance, p, id_col="reading_id", vec_col="scaled")
    robust = robust.withColumn("vote_robust",
                               (F.col("robust_distance") > F.lit(float(models.covariance.threshold))).cast("int"))
    base = feats.select("reading_id", cfg.key, F.col("t").alias("timestamp"), "electricity",
                        "electricity_dev", "temperature")
    scored = (base.join(iso, "reading_id")
              .join(lof.select(F.col("id").alias("reading_id"), "lof", "vote_lof"), "reading_id")
              .join(robust, "reading_id"))
    return reports.with_votes(scored)


def detect(raw: DataFrame, cfg: Config = DEFAULT_CONFIG) -> tuple[DataFrame, Models]:
    """Run the whole job on raw readings; returns the scored table and the fitted models."""
    rows = choose_rows(parsed_readings(raw), cfg)
    feats, bounds = feature_rows(rows, cfg)
    scaled, scaler = scale(feats, cfg)
    models = fit_models(scaled, bounds, scaler, cfg)
    scored = cut_lineage(score(scaled, feats, models, cfg), "scored")
    return scored, models


def score_new(raw: DataFrame, models: Models, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Score readings with saved bounds, scaler, forest, covariance and thresholds; LOF refits."""
    rows = choose_rows(parsed_readings(raw), cfg)
    feats, _ = feature_rows(rows, cfg, bounds=models.bounds)
    scaled, _ = scale(feats, cfg, models.scaler)
    return score(scaled, feats, models, cfg)


# ---------------------------------------------------------------- model tables

def save_models(spark: SparkSession, models: Models, path: str, cfg: Config = DEFAULT_CONFIG) -> None:
    """Write every model part as a small table under ``path``, replacing earlier ones."""
    cleaning.bounds_frame(spark, models.bounds).write.mode("overwrite").parquet(f"{path}/clip_bounds")
    scaling.scaler_frame(spark, models.scaler).write.mode("overwrite").parquet(f"{path}/scaler")
    models.forest.write.mode("overwrite").parquet(f"{path}/forest")
    spark.createDataFrame(models.covariance.to_rows(),
                          "position int, location double, precision array<double>") \
        .write.mode("overwrite").parquet(f"{path}/covariance")
    spark.createDataFrame(
        [("iso", cfg.contamination, float(models.iso_threshold)),
         ("robust", cfg.contamination, float(models.covariance.threshold))],
        "detector string, contamination double, threshold double").write.mode("overwrite").parquet(
        f"{path}/thresholds")
    spark.createDataFrame([(models.psi, models.trees, models.covariance.rank)],
                          "psi int, trees int, covariance_rank int").write.mode("overwrite").parquet(
        f"{path}/meta")


def load_models(spark: SparkSession, path: str) -> Models:
    bounds = cleaning.bounds_from_frame(spark.read.parquet(f"{path}/clip_bounds"))
    scaler = scaling.scaler_from_frame(spark.read.parquet(f"{path}/scaler"))
    forest = spark.read.parquet(f"{path}/forest")
    cov_rows = sorted(spark.read.parquet(f"{path}/covariance").collect(), key=lambda r: r["position"])
    location = np.array([r["location"] for r in cov_rows])
    precision = np.array([r["precision"] for r in cov_rows])
    thresholds = {r["detector"]: r["threshold"] for r in spark.read.parquet(f"{path}/thresholds").collect()}
    meta = spark.read.parquet(f"{path}/meta").first()
    cov = robust_covariance.RobustCovariance(location, np.linalg.pinv(precision),
                                             thresholds["robust"], meta["covariance_rank"])
    cov.precision = precision
    return Models(bounds, scaler, forest, meta["psi"], meta["trees"], thresholds["iso"], cov,
                  tuple(n for _, n, _, _ in scaler))

