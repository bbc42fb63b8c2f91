"""Detector jobs: scaling, sampling, isolation forest, neighbours, robust covariance, full runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.config import DEFAULT_CONFIG, Config
from meterlens.operators import isolation_forest, neighbours, pipeline, reports, robust_covariance, scaling
from meterlens.operators import approximate_neighbours, monthly_forests
from meterlens.plans.common import output_dir, table
from meterlens.sources.readings import parsed_readings

ALL_ROWS = Config(top_buildings=None)


def _features(spark: SparkSession, folder: str, cfg: Config = ALL_ROWS):
    rows = pipeline.choose_rows(parsed_readings(table(spark, folder, "readings")), cfg)
    return pipeline.feature_rows(rows, cfg)


def _scaled(spark: SparkSession, folder: str, cfg: Config = ALL_ROWS):
    feats, bounds = _features(spark, folder, cfg)
    scaled, scaler = pipeline.scale(feats, cfg)
    return scaled, scaler, feats, bounds


def minmax_scale_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every reading's 25 features scaled to [0, 1] over all rows; min and max are saved."""
    scaled, scaler, _, _ = _scaled(spark, folder)
    scaling.scaler_frame(spark, scaler).write.mode("overwrite").parquet(
        output_dir(spark, "minmax_scale_features", out_dir))
    return scaled


def sample_rows(spark: SparkSession, folder: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of min(n, rows) engineered readings, by id."""
    feats, _ = _features(spark, folder)
    return scaling.sample_rows(feats.select("reading_id"), n, seed)


def _forest(spark, folder, cfg=ALL_ROWS):
    scaled, scaler, feats, bounds = _scaled(spark, folder, cfg)
    forest, psi = isolation_forest.fit_forest(scaled, cfg.trees, cfg.max_samples, cfg.seed)
    return scaled, scaler, pipeline.cut_lineage(forest, "forest"), psi


def isolation_forest_fit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """200 isolation trees grown on 256-row samples of the scaled features; saved as a table."""
    _, _, forest, _ = _forest(spark, folder)
    forest.write.mode("overwrite").parquet(output_dir(spark, "isolation_forest", out_dir))
    return forest


def isolation_forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Isolation score, score minus its 95th percentile, and the forest's vote, per reading."""
    scaled, _, forest, psi = _forest(spark, folder)
    scores, _ = pipeline.iso_scores(scaled, forest, psi, ALL_ROWS.trees)
    return scores.select("reading_id", "isolation_score", "anomaly_score", "vote_iso")


def monthly_retrained_scores(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each month's readings scored by a forest trained on all earlier months; the models of all months are saved."""
    feats, _ = _features(spark, folder)
    rows = feats.select("reading_id", F.trunc("t", "month").alias("month"), "features")
    scores, models = monthly_forests.monthly_scores(rows, ALL_ROWS.trees, ALL_ROWS.max_samples, ALL_ROWS.contamination, ALL_ROWS.seed)
    if models:
        out = output_dir(spark, "monthly_retrained_scores", out_dir)
        for name, frame in vars(models).items():
            frame.write.mode("overwrite").parquet(f"{out}/{name}")
    return scores


def feature_importance(spark: SparkSession, folder: str, top: int = 15) -> DataFrame:
    """The 15 features the forest splits on most, by node-size share of split nodes."""
    _, scaler, forest, _ = _forest(spark, folder)
    return isolation_forest.split_importance(forest, [n for _, n, _, _ in scaler], ALL_ROWS.trees, top)


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return neighbours.valid_embeddings(table(spark, folder, "embeddings"))


def knn_join(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Each valid embedding's 20 nearest other embeddings, exactly."""
    edges = neighbours.knn_join(_embeddings(spark, folder), k)
    return edges.select(F.col("id").alias("vec_id"), "rank", "neighbour_id", "distance")


def approx_knn_join(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Approximate 20 nearest neighbours per embedding by pivot cells, for large inputs."""
    edges = approximate_neighbours.approx_knn_join(_embeddings(spark, folder), k)
    return edges.select(F.col("id").alias("vec_id"), "rank", "neighbour_id", "distance")


def local_outlier_factor(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """LOF of every valid embedding with 20 neighbours, and its 5% contamination vote."""
    voted, _ = neighbours.lof_votes(_embeddings(spark, folder), k)
    return voted.select(F.col("id").alias("vec_id"), "lof", "vote_lof")


def lof_readings(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """LOF vote of every reading over its scaled features, all buildings fitted together."""
    scaled, _, _, _ = _scaled(spark, folder)
    pts = scaled.select(F.col("reading_id").alias("id"), F.col("scaled").alias("vec"))
    voted, _ = neighbours.lof_votes(pts, k)
    return voted.select(F.col("id").alias("reading_id"), "lof", "vote_lof")


def _mcd(spark, folder, cfg=ALL_ROWS):
    scaled, scaler, _, _ = _scaled(spark, folder, cfg)
    sample = scaling.sample_rows(scaled, cfg.covariance_sample, cfg.seed).select(
        F.col("reading_id").alias("id"), F.col("scaled").alias("vec"))
    return scaled, scaler, robust_covariance.fit_mcd(sample, len(scaler), cfg.seed)


def robust_covariance_fit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """MCD centre and precision of a 50,000-row sample of the scaled features; saved as a table."""
    _, scaler, model = _mcd(spark, folder)
    rows = [(i, name, float(model.location[i]), [float(v) for v in model.precision[i]],
             float(model.threshold), model.rank) for i, (_, name, _, _) in enumerate(scaler)]
    frame = spark.createDataFrame(rows, "position int, feature string, location double, "
                                        "precision array<double>, threshold double, rank int")
    frame.write.mode("overwrite").parquet(output_dir(spark, "robust_covariance", out_dir))
    return frame


def robust_distance_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Squared robust distance of every reading and its vote above the sample's 95th percentile."""
    scaled, scaler, model = _mcd(spark, folder)
    d = robust_covariance.mahalanobis(scaled, model, len(scaler), id_col="reading_id", vec_col="scaled")
    return d.withColumn("vote_robust", (F.col("robust_distance") > F.lit(float(model.threshold))).cast("int"))


# ---------------------------------------------------------------- full runs

def _run(spark: SparkSession, folder: str, cfg: Config, job: str, out_dir: str | None) -> DataFrame:
    out = output_dir(spark, job, out_dir)
    scored, models = pipeline.detect(table(spark, folder, "readings"), cfg)
    pipeline.save_models(spark, models, f"{out}/models", cfg)
    export = reports.export_columns(scored)
    reports.write_csv(export, f"{out}/anomaly_predictions")
    reports.write_csv(reports.building_summary(scored), f"{out}/building_summary", single_file=True)
    return export


def detect_anomalies(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The scoring job on the five best-covered buildings: predictions export and saved models."""
    return _run(spark, folder, DEFAULT_CONFIG, "detect_anomalies", out_dir)


def detect_anomalies_all_buildings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The scoring job over every building."""
    return _run(spark, folder, ALL_ROWS, "detect_anomalies_all_buildings", out_dir)


def save_load_models(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit on all buildings, save every model table, load them back, rescore.

    Returns per reading the scores from the fitted and from the loaded models,
    which agree exactly.
    """
    out = output_dir(spark, "save_load_models", out_dir)
    scored, models = pipeline.detect(table(spark, folder, "readings"), ALL_ROWS)
    pipeline.save_models(spark, models, f"{out}/models", ALL_ROWS)
    loaded = pipeline.load_models(spark, f"{out}/models")
    again = pipeline.score_new(table(spark, folder, "readings"), loaded, ALL_ROWS)
    a = scored.select("reading_id", "anomaly_score", "robust_distance", "vote_iso", "vote_robust")
    b = again.select("reading_id", F.col("anomaly_score").alias("loaded_anomaly_score"),
                     F.col("robust_distance").alias("loaded_robust_distance"),
                     F.col("vote_iso").alias("loaded_vote_iso"), F.col("vote_robust").alias("loaded_vote_robust"))
    return a.join(b, "reading_id")


def score_with_saved_models(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Score every building's readings with models saved by a run on the top buildings.

    Saved bounds, scaler, forest, covariance and thresholds are reused; only
    the neighbour detector is refitted, since LOF cannot score new rows.
    """
    out = output_dir(spark, "score_with_saved_models", out_dir)
    _, models = pipeline.detect(table(spark, folder, "readings"), DEFAULT_CONFIG)
    pipeline.save_models(spark, models, f"{out}/models")
    loaded = pipeline.load_models(spark, f"{out}/models")
    scored = pipeline.score_new(table(spark, folder, "readings"), loaded, ALL_ROWS)
    return reports.export_columns(scored)


def refresh_reports_on_new_data(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rerun scoring and reporting on a new input folder, replacing the outputs of an earlier run.

    The new folder is the folder of exported CSV files (``reading_files``),
    ingested by header name.  Predictions, building summary, models and every
    report table are overwritten in place; the refreshed summary is returned.
    """
    from meterlens.sources import csv_lines

    out = output_dir(spark, "refresh_reports_on_new_data", out_dir)
    raw = pipeline.cut_lineage(csv_lines.typed_readings(table(spark, folder, "reading_files")), "ingested")
    scored, models = pipeline.detect(raw, ALL_ROWS)
    pipeline.save_models(spark, models, f"{out}/models", ALL_ROWS)
    reports.write_csv(reports.export_columns(scored), f"{out}/anomaly_predictions")
    for name, frame in reports.all_reports(scored).items():
        frame.write.mode("overwrite").parquet(f"{out}/reports/{name}")
    reports.write_csv(reports.building_summary(scored), f"{out}/building_summary", single_file=True)
    return spark.read.parquet(f"{out}/reports/building_summary")
