"""Model queries over a folder of input tables (``data_dir``).

Fitting both models takes most of the time of these queries, so fitted
models are shared between the queries of one Spark application: the first
query trains on the data folder and later ones reuse the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.operators import cleaning, evaluation, modeling
from churnwise.operators.features import FeatureBuild, build_customer_features
from churnwise.plans import model_registry, training
from churnwise.plans import sql_parts as q
from churnwise.session import new_work_dir, storage_root
from churnwise.sources import csv_io, feature_store
from churnwise.sources.schemas import MODEL_FEATURES, SCORES
from churnwise.sources.tables import read_current_customers, read_table

DEFAULT_MAX_DEPTH = 10
# customer_id, churn_probability, prediction
SCORE_COLUMNS = T.StructType(SCORES.fields[:3])
_fitted: dict[tuple, tuple[FeatureBuild, training.TrainedModels]] = {}


def feature_build(spark: SparkSession, data_dir: str, as_of: str | None = None) -> FeatureBuild:
    return build_customer_features(
        read_current_customers(spark, data_dir),
        read_table(spark, data_dir, "account_transactions"),
        read_table(spark, data_dir, "support_tickets"),
        as_of,
    )


def fitted(spark: SparkSession, data_dir: str, max_depth: int = DEFAULT_MAX_DEPTH):
    """(FeatureBuild, TrainedModels) for ``data_dir``, trained once per application and state of its tables."""
    key = (*model_registry.data_state(spark, data_dir), max_depth)
    if key not in _fitted:
        storage_root(spark)
        build = feature_build(spark, data_dir)
        features = build.features.checkpoint(eager=True)
        build.features = features
        _fitted[key] = (build, training.train_models(features, max_depth=max_depth))
    return _fitted[key]


def select_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.select_model_features(feature_build(spark, data_dir).features)


SELECT_MODEL_FEATURES_SQL = (
    f"WITH {q.FEATURES} SELECT customer_id, churn, "
    + ", ".join(f"coalesce({c}::DOUBLE, 0) AS {c}" for c in MODEL_FEATURES)
    + " FROM features"
)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.standardized(feature_build(spark, data_dir).features)


STANDARDIZE_SQL = (
    f"WITH {q.FEATURES},\nm AS (SELECT customer_id, churn, "
    + ", ".join(f"coalesce({c}::DOUBLE, 0) AS {c}" for c in MODEL_FEATURES)
    + " FROM features),\ns AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in MODEL_FEATURES)
    + " FROM m)\nSELECT customer_id, churn, "
    + ", ".join(
        f"CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
        for c in MODEL_FEATURES
    )
    + " FROM m, s"
)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.clean_customers(read_current_customers(spark, data_dir)).customers
    return modeling.stratified_split(clean)


STRATIFIED_SPLIT_SQL = f"""
WITH {q.CLEAN_CUSTOMERS},
r AS (
  SELECT customer_id, churn,
         row_number() OVER (PARTITION BY churn ORDER BY md5('42:' || customer_id), customer_id) AS rn,
         count(*) OVER (PARTITION BY churn) AS n
  FROM clean
)
SELECT customer_id, churn, CASE WHEN rn <= floor(0.2 * n + 0.5) THEN 'test' ELSE 'train' END AS split FROM r"""


def _save_model(spark: SparkSession, trained: training.TrainedModels, name: str) -> str:
    path = f"{new_work_dir(spark, 'models')}/{name}"
    trained.models[name].write().overwrite().save(path)
    return path


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, coefficient): the intercept, then one per model input. The
    fitted pipeline is saved first."""
    _, trained = fitted(spark, data_dir)
    _save_model(spark, trained, "logistic_regression")
    rows = modeling.logistic_coefficients(trained.models["logistic_regression"])
    return spark.createDataFrame(rows, "term string, coefficient double")


def train_random_forest(spark: SparkSession, data_dir: str, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    _, trained = fitted(spark, data_dir, max_depth)
    _save_model(spark, trained, "random_forest")
    scored = modeling.positive_probability(trained.models["random_forest"], trained.test)
    auc = evaluation.roc_auc(scored)
    return spark.createDataFrame(
        [(trained.num_trees, trained.max_depth, trained.train_rows, trained.test_rows, auc)],
        "num_trees int, max_depth int, train_rows long, test_rows long, test_auc double",
    )


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    _, trained = fitted(spark, data_dir)
    return training.holdout_predictions(trained)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models on one split; the report is written and read back."""
    _, trained = fitted(spark, data_dir)
    report = f"{new_work_dir(spark, 'reports')}/model_performance"
    training.comparison_frame(spark, trained).coalesce(1).write.mode("overwrite").parquet(report)
    return spark.read.parquet(report)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.best_model(model_comparison(spark, data_dir))


def _saved_root(spark: SparkSession, data_dir: str) -> str:
    build, trained = fitted(spark, data_dir)
    rows = training.comparison_rows(trained)
    best = training.pick_best(rows)[0]
    root = new_work_dir(spark, "models")
    training.save_artifacts(
        spark, root, trained, best, build.dictionary, build.medians, build.spend_cutoff
    )
    return root


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of every test customer before and after a save/load."""
    _, trained = fitted(spark, data_dir)
    root = _saved_root(spark, data_dir)
    fresh = spark.newSession()
    saved = training.load_artifacts(fresh, root)
    frames = []
    for name in modeling.MODEL_NAMES:
        before = modeling.positive_probability(trained.models[name], trained.test).select(
            "customer_id", F.col("probability").alias("probability_before")
        )
        after = modeling.positive_probability(saved.models[name], trained.test).select(
            "customer_id", F.col("probability").alias("probability_after")
        )
        frames.append(before.join(after, "customer_id").select(F.lit(name).alias("model"), "*"))
    return frames[0].unionByName(frames[1])


def batch_score(spark: SparkSession, data_dir: str, keys=None) -> DataFrame:
    """Every stored customer (or ``keys``) scored with the saved best model,
    written as a headed CSV and read back. Uses the models a training job
    saved for this input folder; trains and saves them only if none are."""
    run = model_registry.recall(spark, data_dir)
    if run is None:
        build, _ = fitted(spark, data_dir)
        root = _saved_root(spark, data_dir)
        store = f"{root}/feature_store"
        feature_store.write_feature_table(build.features, store)
        run = model_registry.SavedRun(root, store)
        model_registry.remember(spark, data_dir, run.models, run.feature_store)
    saved = training.load_artifacts(spark, run.models)
    stored = feature_store.read_feature_table(spark, run.feature_store)
    folder = csv_io.export_csv(training.score(stored, saved, keys), f"{run.models}/exports", "scores")
    return csv_io.read_csv(spark, folder, SCORE_COLUMNS)
