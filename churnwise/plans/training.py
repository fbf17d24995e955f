"""Training, evaluation, model storage and scoring.

``train_models`` fits the scaler on every feature row, splits customers by
class with the seeded digest ranking, and fits both classifiers on the same
training rows. The standardised matrix is checkpointed to the session's
shared checkpoint folder before fitting: both estimators pass over it many
times, and an executor lost mid-fit then re-reads it from storage rather
than recomputing the whole feature pipeline.

Everything scoring needs -- both pipeline models, the scaler statistics, the
code dictionaries, the imputation medians and the spend cutoff -- is saved
under one folder, and ``score`` only ever loads it.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import evaluation, modeling
from churnwise.session import storage_root
from churnwise.sources.feature_store import lookup
from churnwise.sources.schemas import MODEL_FEATURES


LR_ROWS_PER_TASK = 500_000
# Every forest task sends histograms of all open nodes at each level, so the
# shuffled data follow the number of tasks.
FOREST_TASKS, FOREST_ROWS_PER_TASK = 24, 500_000


def forest_tasks(rows: int) -> int:
    """Tasks for growing a forest: FOREST_TASKS at most, unless each would get more than FOREST_ROWS_PER_TASK."""
    return math.ceil(max(min(math.sqrt(rows + 1) / 10, FOREST_TASKS), rows / FOREST_ROWS_PER_TASK))


def dealt(df: DataFrame, partitions: int) -> DataFrame:
    """``df`` in ``partitions`` partitions whose rows and their order follow
    from the rows alone, so that a seed draws the same rows on any cluster."""
    others = [c for c in df.columns if c != "customer_id"]
    return df.repartition(partitions, "customer_id").sortWithinPartitions("customer_id", *others)


@dataclass
class TrainedModels:
    models: dict[str, PipelineModel]
    scaler: modeling.ScalerStats
    split: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int
    max_depth: int
    num_trees: int


def model_matrix(features: DataFrame) -> tuple[DataFrame, modeling.ScalerStats]:
    matrix = modeling.select_model_features(features)
    stats = modeling.fit_scaler(matrix)
    return modeling.apply_scaler(matrix, stats), stats


def train_models(
    features: DataFrame,
    max_depth: int = 10,
    num_trees: int = 100,
    seed: int = modeling.SPLIT_SEED,
    c: float = 1.0,
    fit_scaler_on: str = "all",
) -> TrainedModels:
    """Split, scale and fit both models.

    ``fit_scaler_on`` is "all" (scaler statistics over every customer, the
    default) or "train" (over training customers only, so no statistic of
    the test rows reaches the models).
    """
    storage_root(features.sparkSession)
    split = modeling.stratified_split(features.select("customer_id", modeling.LABEL), seed=seed)
    matrix = modeling.select_model_features(features)
    if fit_scaler_on == "train":
        stats = modeling.fit_scaler(matrix.join(split.where(F.col("split") == "train"), "customer_id", "left_semi"))
    elif fit_scaler_on == "all":
        stats = modeling.fit_scaler(matrix)
    else:
        raise ValueError(f"fit_scaler_on must be 'all' or 'train', not {fit_scaler_on!r}")
    scaled = modeling.apply_scaler(matrix, stats)
    data = scaled.join(split.select("customer_id", "split"), "customer_id").checkpoint(eager=True)
    train = data.where(F.col("split") == "train").drop("split")
    test = data.where(F.col("split") == "test").drop("split").cache()
    n_train, n_test = train.count(), test.count()
    models = fit_models(train, n_train, max_depth, num_trees, seed, c)
    return TrainedModels(models, stats, split, test, n_train, n_test, max_depth, num_trees)


def fit_models(
    train: DataFrame,
    n_train: int,
    max_depth: int = 10,
    num_trees: int = 100,
    seed: int = modeling.SPLIT_SEED,
    c: float = 1.0,
) -> dict[str, PipelineModel]:
    """Both classifiers on ``n_train`` scaled rows."""
    # One gradient pass per iteration: few large tasks keep the per-iteration
    # overhead low. Forest levels aggregate histograms for many trees per
    # row: their tasks grow in number and in size with the rows, then in size.
    lr_rows = dealt(train, math.ceil((n_train + 1) / LR_ROWS_PER_TASK)).cache()
    rf_rows = dealt(train, forest_tasks(n_train)).cache()
    models = {
        "logistic_regression": modeling.fit_pipeline(lr_rows, modeling.logistic_estimator(n_train, c)),
        "random_forest": modeling.fit_pipeline(
            rf_rows, modeling.forest_estimator(num_trees, max_depth, seed)
        ),
    }
    lr_rows.unpersist()
    rf_rows.unpersist()
    return models


def holdout_predictions(trained: TrainedModels) -> DataFrame:
    """(model, customer_id, churn, probability, prediction) for every test row."""
    frames = [
        modeling.positive_probability(model, trained.test).select(
            F.lit(name).alias("model"), "customer_id", modeling.LABEL, "probability", "prediction"
        )
        for name, model in trained.models.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def comparison_rows(trained: TrainedModels) -> list[tuple]:
    """(model, model_order, accuracy, precision, recall, f1, auc) per model."""
    rows = []
    for order, name in enumerate(modeling.MODEL_NAMES, start=1):
        scored = modeling.positive_probability(trained.models[name], trained.test).cache()
        m = evaluation.class_one_metrics(scored).first()
        auc = evaluation.roc_auc(scored)
        rows.append((name, order, m["accuracy"], m["precision"], m["recall"], m["f1"], auc))
        scored.unpersist()
    return rows


COMPARISON_SCHEMA = (
    "model string, model_order int, accuracy double, precision double, recall double, "
    "f1 double, auc double"
)


def comparison_frame(spark: SparkSession, trained: TrainedModels) -> DataFrame:
    return spark.createDataFrame(comparison_rows(trained), COMPARISON_SCHEMA)


def pick_best(rows: list[tuple]) -> tuple:
    """Highest auc; the lowest model_order wins a tie."""
    return sorted(rows, key=lambda r: (-(r[6] if r[6] is not None else float("-inf")), r[1]))[0]


# --- storage ------------------------------------------------------------------------

def save_artifacts(
    spark: SparkSession,
    root: str,
    trained: TrainedModels,
    best: str,
    dictionary: DataFrame | None = None,
    medians: dict | None = None,
    spend_cutoff: float | None = None,
) -> str:
    root = root.rstrip("/")
    for name, model in trained.models.items():
        model.write().overwrite().save(f"{root}/models/{name}")
    trained.scaler.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{root}/scaler")
    if dictionary is not None:
        dictionary.coalesce(1).write.mode("overwrite").parquet(f"{root}/dictionary")
    state = {"best_model": best, "medians": medians or {}, "spend_cutoff": spend_cutoff}
    spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{root}/state")
    return root


@dataclass
class SavedModels:
    models: dict[str, PipelineModel]
    scaler: modeling.ScalerStats
    best_model: str
    state: dict


def load_artifacts(spark: SparkSession, root: str) -> SavedModels:
    root = root.rstrip("/")
    models = {name: PipelineModel.load(f"{root}/models/{name}") for name in modeling.MODEL_NAMES}
    scaler = modeling.ScalerStats.from_frame(spark.read.parquet(f"{root}/scaler"))
    state = json.loads(spark.read.text(f"{root}/state").first()[0])
    return SavedModels(models, scaler, state["best_model"], state)


def score(
    features: DataFrame,
    saved: SavedModels,
    keys=None,
    model_name: str | None = None,
) -> DataFrame:
    """(customer_id, churn_probability, prediction) with the saved model.

    Features are scaled with the saved statistics, so scoring a subset of
    customers gives exactly the values of the full run.
    """
    rows = lookup(features, keys)
    matrix = modeling.apply_scaler(modeling.select_model_features(rows), saved.scaler)
    model = saved.models[model_name or saved.best_model]
    return modeling.positive_probability(model, matrix).select(
        "customer_id",
        F.col("probability").alias("churn_probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def standardized(features: DataFrame) -> DataFrame:
    scaled, _ = model_matrix(features)
    return scaled.select("customer_id", modeling.LABEL, *MODEL_FEATURES)
