"""Queries over all customer snapshots: how the base, its features and the models fare over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.operators import cleaning, drift, evaluation, history, modeling
from churnwise.plans import sql_parts as q
from churnwise.plans import training
from churnwise.session import new_work_dir
from churnwise.sources.schemas import CUSTOMER_FEATURES, MODEL_FEATURES
from churnwise.sources.tables import read_table

HISTORY = T.StructType([
    T.StructField("snapshot_id", T.StringType()), *CUSTOMER_FEATURES.fields, T.StructField("churned_next", T.LongType()),
])
TEXT_INPUTS = list(cleaning.ENCODED_COLUMNS)
NUMERIC_INPUTS = [c for c in MODEL_FEATURES if not c.endswith("_encoded")]


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.customer_periods(read_table(spark, data_dir, "customer_accounts"))


CUSTOMER_HISTORY_SQL = """
WITH snaps AS (
  SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) AS slot, lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_id
  FROM (SELECT DISTINCT snapshot_id FROM customer_accounts)
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id, customer_id ORDER BY line_no) AS rn FROM customer_accounts)
  JOIN snaps USING (snapshot_id) WHERE rn = 1
),
islands AS (
  SELECT *, slot - row_number() OVER (
    PARTITION BY customer_id, age, income, account_type, location, has_credit_card, num_products, is_active_member, churn ORDER BY slot
  ) AS island FROM firsts
)
SELECT customer_id, min(snapshot_id) AS valid_from, arg_max_null(next_id, slot) AS valid_to,
       age, income, account_type, location, has_credit_card, num_products, is_active_member, churn
FROM islands
GROUP BY customer_id, island, age, income, account_type, location, has_credit_card, num_products, is_active_member, churn"""


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of every snapshot as it would have looked then, stored by snapshot."""
    build = history.point_in_time_features(*[read_table(spark, data_dir, t) for t in ("customer_accounts", "account_transactions", "support_tickets")])
    path = new_work_dir(spark, "feature_history")
    build.rows.write.partitionBy("snapshot_id").parquet(path)
    build.release()
    return spark.read.schema(HISTORY).parquet(path).select(*HISTORY.names)


def _rollup_of(table: str, key: str, columns: str) -> str:
    """Rows known at each snapshot: the earliest-loaded delivery of every record."""
    return f"""(SELECT * FROM (
    SELECT s.snapshot_id, s.as_of, {columns}, row_number() OVER (PARTITION BY s.snapshot_id, {key} ORDER BY loaded_at) AS rn
    FROM {table} JOIN snaps s ON loaded_at <= s.as_of WHERE customer_id IS NOT NULL
  ) WHERE rn = 1)"""


FEATURE_HISTORY_PARTS = f"""
snaps AS (
  SELECT snapshot_id, strptime(snapshot_id, '%Y%m%d_%H%M%S') AS as_of, lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_id
  FROM (SELECT DISTINCT snapshot_id FROM customer_accounts)
),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id, customer_id ORDER BY line_no) AS rn FROM customer_accounts
  ) WHERE rn = 1
),
med AS (SELECT snapshot_id, quantile_cont(age, 0.5) AS m_age, quantile_cont(income, 0.5) AS m_income FROM customer_accounts GROUP BY 1),
tx AS {_rollup_of('account_transactions', 'transaction_id', 'customer_id, amount, transaction_type, merchant_category, ' + q.strict_ts('transaction_date') + ' AS ts')},
tk AS {_rollup_of('support_tickets', 'ticket_id', 'customer_id, resolution_time_hours, satisfaction_score, ' + q.strict_ts('ticket_date') + ' AS ts')},
types AS (
  SELECT snapshot_id, customer_id, arg_min(transaction_type, (-n, transaction_type)) AS commonest FROM (
    SELECT snapshot_id, customer_id, transaction_type, count(*) AS n FROM tx WHERE transaction_type IS NOT NULL GROUP BY ALL
  ) GROUP BY ALL
),
txr AS (
  SELECT snapshot_id, customer_id, coalesce(sum(amount), 0) AS total_amount, coalesce(avg(amount), 0) AS avg_amount,
         count(amount) AS transaction_count, coalesce(stddev_samp(amount), 0) AS amount_std,
         CAST(floor(date_diff('microsecond', max(ts), as_of) / 86400000000.0) AS BIGINT) AS days_since_last_transaction,
         count(DISTINCT merchant_category) AS unique_merchants
  FROM tx GROUP BY snapshot_id, customer_id, as_of
),
tkr AS (
  SELECT snapshot_id, customer_id, count(ts) AS total_tickets, avg(resolution_time_hours) AS avg_resolution_time,
         avg(satisfaction_score) AS avg_satisfaction
  FROM tk GROUP BY ALL
),
filled AS (
  SELECT f.snapshot_id, f.customer_id,
         least(greatest(coalesce(f.age::DOUBLE, m_age), 18), 80) AS age, coalesce(f.income::DOUBLE, m_income) AS income,
         f.account_type, f.tenure_months, f.location, f.has_credit_card, f.num_products, f.is_active_member, f.churn,
         CASE WHEN f.account_type IS NOT NULL THEN dense_rank() OVER (PARTITION BY f.snapshot_id ORDER BY f.account_type NULLS LAST) - 1 END AS account_type_encoded,
         CASE WHEN f.location IS NOT NULL THEN dense_rank() OVER (PARTITION BY f.snapshot_id ORDER BY f.location NULLS LAST) - 1 END AS location_encoded,
         coalesce(total_amount, 0) AS total_amount, coalesce(avg_amount, 0) AS avg_amount,
         coalesce(transaction_count, 0) AS transaction_count, coalesce(amount_std, 0) AS amount_std,
         coalesce(days_since_last_transaction, 0) AS days_since_last_transaction,
         CASE WHEN txr.customer_id IS NOT NULL THEN coalesce(commonest, 'Purchase') END AS most_frequent_type,
         coalesce(unique_merchants, 0) AS unique_merchants, coalesce(total_tickets, 0) AS total_tickets,
         coalesce(avg_resolution_time, 0) AS avg_resolution_time, coalesce(avg_satisfaction, 0) AS avg_satisfaction,
         n.churn AS churned_next
  FROM firsts f JOIN med USING (snapshot_id) JOIN snaps s USING (snapshot_id)
  LEFT JOIN txr ON txr.snapshot_id = f.snapshot_id AND txr.customer_id = f.customer_id
  LEFT JOIN types ON types.snapshot_id = f.snapshot_id AND types.customer_id = f.customer_id
  LEFT JOIN tkr ON tkr.snapshot_id = f.snapshot_id AND tkr.customer_id = f.customer_id
  LEFT JOIN firsts n ON n.snapshot_id = s.next_id AND n.customer_id = f.customer_id
),
cutoffs AS (SELECT snapshot_id, quantile_cont(total_amount, 0.8) AS p80 FROM filled GROUP BY 1),
history AS (
  SELECT f.* EXCLUDE (churned_next),
         CASE WHEN num_products + 1 <> 0 THEN income / (num_products + 1) END AS income_per_product,
         total_amount / (transaction_count + 1) AS amount_per_transaction,
         CASE WHEN tenure_months + 1 <> 0 THEN total_tickets / (tenure_months + 1) END AS tickets_per_tenure,
         (total_amount > p80)::INTEGER AS is_high_value,
         coalesce(tenure_months < 12, false)::INTEGER AS is_recent_customer,
         (total_tickets > 0)::INTEGER AS has_complaints, churned_next
  FROM filled f JOIN cutoffs USING (snapshot_id)
)"""
FEATURE_HISTORY_SQL = f"WITH {FEATURE_HISTORY_PARTS} SELECT * FROM history"


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model input moved from every snapshot to the next."""
    rows = feature_history(spark, data_dir)
    ids = history.snapshot_ids(rows)
    places = spark.createDataFrame(list(zip(ids, range(len(ids)))), "snapshot_id string, slot int")
    moved = drift.distribution_drift(rows.join(F.broadcast(places), "snapshot_id"), NUMERIC_INPUTS, TEXT_INPUTS)
    pairs = spark.createDataFrame(list(zip(range(len(ids)), ids, ids[1:])), "slot int, from_snapshot string, to_snapshot string")
    return moved.join(F.broadcast(pairs), "slot").select("from_snapshot", "to_snapshot", "column_name", "from_mean", "to_mean", "distance")


_NUMBERS = " UNION ALL ".join(f"SELECT snapshot_id, '{c}' AS column_name, round(coalesce({c}::DOUBLE, 0), 9) AS v FROM history" for c in NUMERIC_INPUTS)
_TEXTS = " UNION ALL ".join(f"SELECT snapshot_id, '{c}' AS column_name, {c} AS v FROM history" for c in TEXT_INPUTS)
FEATURE_DRIFT_SQL = f"""
WITH {FEATURE_HISTORY_PARTS},
pairs AS (SELECT snapshot_id AS a, next_id AS b FROM snaps WHERE next_id IS NOT NULL),
numbers AS MATERIALIZED ({_NUMBERS}),
texts AS MATERIALIZED ({_TEXTS}),
steps AS (
  SELECT a, b, column_name, v, count(*) FILTER (snapshot_id = a) AS n, count(*) FILTER (snapshot_id = b) AS m
  FROM numbers JOIN pairs ON snapshot_id IN (a, b) GROUP BY ALL
),
shares AS (
  SELECT *, sum(n) OVER w / sum(n) OVER p AS x, sum(m) OVER w / sum(m) OVER p AS y FROM steps
  WINDOW w AS (PARTITION BY a, b, column_name ORDER BY v), p AS (PARTITION BY a, b, column_name)
),
words AS (
  SELECT a, b, column_name, v, count(*) FILTER (snapshot_id = a) AS n, count(*) FILTER (snapshot_id = b) AS m
  FROM texts JOIN pairs ON snapshot_id IN (a, b) GROUP BY ALL
),
word_shares AS (SELECT *, n / sum(n) OVER p AS x, m / sum(m) OVER p AS y FROM words WINDOW p AS (PARTITION BY a, b, column_name))
SELECT a AS from_snapshot, b AS to_snapshot, column_name, sum(v * n) / sum(n) AS from_mean, sum(v * m) / sum(m) AS to_mean, max(abs(x - y)) AS distance
FROM shares GROUP BY ALL
UNION ALL
SELECT a, b, column_name, NULL, NULL, sum(abs(x - y)) / 2 FROM word_shares GROUP BY ALL"""

PREDICTIONS = "model string, snapshot_id string, customer_id string, churn long, probability double, prediction int"
BACKTEST = (
    "model string, train_rows long, train_positives long, test_rows long, test_positives long, "
    "accuracy double, precision double, recall double, f1 double, auc double"
)


def backtest(rows: DataFrame, predictions_path: str) -> DataFrame:
    """Train on all but the latest labelled snapshot of a feature history, and judge both models on that one.

    Only customers who were still there take part, labelled by whether the next
    snapshot finds them gone. Scaling and category codes are learned from the
    training rows. The test predictions are written to ``predictions_path``
    first, and the metrics are taken from there; without both classes to learn
    from, or without test rows, there are none.
    """
    spark = rows.sparkSession
    labelled = rows.where((F.col("churn") == 0) & F.col("churned_next").isNotNull()).withColumn("churn", F.col("churned_next"))
    latest = F.col("snapshot_id") == F.lit(labelled.agg(F.max("snapshot_id")).first()[0])
    positive = F.col("churn") == 1
    sizes = labelled.agg(F.count_if(~latest), F.count_if(~latest & positive), F.count_if(latest), F.count_if(latest & positive)).first()
    n_train, train_positives, n_test, _ = sizes
    if not 0 < train_positives < n_train or not n_test:
        return spark.createDataFrame([(name, *sizes, *[None] * 5) for name in modeling.MODEL_NAMES], BACKTEST)
    dictionary = cleaning.label_encode_dictionary(labelled.where(~latest)).cache()
    encoded = cleaning.apply_label_codes(labelled.drop(*[f"{c}_encoded" for c in TEXT_INPUTS]), dictionary)
    train, test = (modeling.select_model_features(encoded.where(part)) for part in (~latest, latest))
    scaler = modeling.fit_scaler(train)
    models = training.fit_models(modeling.apply_scaler(train, scaler), n_train)
    scaled = modeling.apply_scaler(test, scaler)
    snapshot_id = F.lit(labelled.where(latest).select("snapshot_id").first()[0]).alias("snapshot_id")
    for name, model in models.items():
        scored = modeling.positive_probability(model, scaled).select(F.lit(name).alias("model"), snapshot_id, "customer_id", "churn", "probability", "prediction")
        scored.write.mode("append").parquet(predictions_path)
    dictionary.unpersist()
    stored = spark.read.schema(PREDICTIONS).parquet(predictions_path)
    out = []
    for name in modeling.MODEL_NAMES:
        scored = stored.where(F.col("model") == name)
        out.append((name, *sizes, *evaluation.class_one_metrics(scored).first(), evaluation.roc_auc(scored)))
    return spark.createDataFrame(out, BACKTEST)


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether models trained on earlier snapshots foresee who leaves after the latest one."""
    return backtest(feature_history(spark, data_dir), f"{new_work_dir(spark, 'backtest')}/predictions")
