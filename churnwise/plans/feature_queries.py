"""Feature-engineering queries over a folder of input tables.

Each function takes ``(spark, data_dir)`` -- ``data_dir`` holds the input
tables as ``<name>.parquet`` -- and returns a lazy DataFrame. Global values
(medians, the spend cutoff) are resolved with small distributed passes
first, so the returned plans hold them as literals. The ``*_SQL`` constants
state the same results in plain SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import days_between, parse_strict_timestamp
from churnwise.operators import cleaning, features, rollups
from churnwise.plans import sql_parts as q
from churnwise.session import storage_root
from churnwise.sources.schemas import (
    CUSTOMER_SOURCE_COLUMNS,
    SUPPORT_MEASURES,
    TRANSACTION_MEASURES,
)
from churnwise.sources.tables import read_current_customers, read_table


def _inputs(spark: SparkSession, data_dir: str):
    return (
        read_current_customers(spark, data_dir),
        read_table(spark, data_dir, "account_transactions"),
        read_table(spark, data_dir, "support_tickets"),
    )


def _filled(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    snapshot, tx, tk = _inputs(spark, data_dir)
    clean = cleaning.clean_customers(snapshot).customers
    return features.joined_measures(clean, rollups.transaction_rollup(tx, as_of), rollups.support_rollup(tk))


# --- snapshot reads and cleaning -------------------------------------------------

def latest_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the current customer snapshot, all 12 declared columns."""
    return read_current_customers(spark, data_dir)


LATEST_SNAPSHOT_SCAN_SQL = f"WITH {q.CURRENT_SNAPSHOT} SELECT * FROM cur"


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = read_current_customers(spark, data_dir)
    medians = cleaning.column_medians(snapshot)
    return cleaning.impute_median(snapshot, medians).select("line_no", "customer_id", "age", "income")


IMPUTE_MEDIAN_SQL = f"""
WITH {q.CURRENT_SNAPSHOT},
med AS (SELECT quantile_cont(age, 0.5) AS m_age, quantile_cont(income, 0.5) AS m_income FROM cur)
SELECT line_no, customer_id, coalesce(age::DOUBLE, m_age) AS age,
       coalesce(income::DOUBLE, m_income) AS income
FROM cur, med"""


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based medians of age and income, for very large snapshots."""
    snapshot = read_current_customers(spark, data_dir)
    medians = cleaning.column_medians(snapshot, approximate=True)
    rows = [(c, medians[c]) for c in cleaning.IMPUTED_COLUMNS]
    return spark.createDataFrame(rows, "column_name string, median_approx double")


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = read_current_customers(spark, data_dir)
    return cleaning.dedupe_keep_first(snapshot.select(*CUSTOMER_SOURCE_COLUMNS, "line_no"))


DEDUPE_KEEP_FIRST_SQL = f"""
WITH {q.CURRENT_SNAPSHOT}
SELECT {', '.join(CUSTOMER_SOURCE_COLUMNS)}, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY line_no) AS rn FROM cur
) WHERE rn = 1"""


def clip_range(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = read_current_customers(spark, data_dir)
    return cleaning.clip_range(snapshot.select("line_no", "age"), "age", cleaning.AGE_BOUNDS)


CLIP_RANGE_SQL = f"""
WITH {q.CURRENT_SNAPSHOT}
SELECT line_no, CASE WHEN age < 18 THEN 18 WHEN age > 80 THEN 80 ELSE age END AS age FROM cur"""


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = read_current_customers(spark, data_dir)
    first = cleaning.dedupe_keep_first(snapshot.select(*CUSTOMER_SOURCE_COLUMNS, "line_no"))
    return cleaning.label_encode_dictionary(first)


LABEL_ENCODE_SQL = f"WITH {q.CLEAN_CUSTOMERS} SELECT column_name, value, code FROM dict"


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_customers(read_current_customers(spark, data_dir)).customers


CLEAN_CUSTOMERS_SQL = f"WITH {q.CLEAN_CUSTOMERS} SELECT * FROM clean"


# --- timestamps -------------------------------------------------------------------

def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed dates of every distinct transaction and ticket record (the
    earliest-loaded delivery of each)."""
    tx = rollups.first_delivery(
        read_table(spark, data_dir, "account_transactions"),
        "transaction_id", ["transaction_id", "transaction_date"],
    ).select(
        F.lit("transactions").alias("table_name"),
        F.col("transaction_id").alias("record_id"),
        parse_strict_timestamp("transaction_date").alias("parsed_at"),
    )
    tk = rollups.first_delivery(
        read_table(spark, data_dir, "support_tickets"), "ticket_id", ["ticket_id", "ticket_date"]
    ).select(
        F.lit("tickets").alias("table_name"),
        F.col("ticket_id").alias("record_id"),
        parse_strict_timestamp("ticket_date").alias("parsed_at"),
    )
    return tx.unionByName(tk)


def _first_sql(table: str, key: str) -> str:
    return f"""(SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY loaded_at) AS rn FROM {table}
  ) WHERE rn = 1)"""


PARSE_TIMESTAMPS_SQL = f"""
SELECT 'transactions' AS table_name, transaction_id AS record_id,
       {q.strict_ts('transaction_date')} AS parsed_at
FROM {_first_sql('account_transactions', 'transaction_id')}
UNION ALL
SELECT 'tickets', ticket_id, {q.strict_ts('ticket_date')}
FROM {_first_sql('support_tickets', 'ticket_id')}"""


def days_since(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    tx = rollups.first_delivery(
        read_table(spark, data_dir, "account_transactions"),
        "transaction_id", ["transaction_id", "transaction_date"],
    )
    return tx.select(
        "transaction_id",
        days_between(parse_strict_timestamp("transaction_date"), as_of).alias("days_since"),
    )


DAYS_SINCE_SQL = f"""
SELECT transaction_id, {q.days_to_as_of(q.strict_ts('transaction_date'))} AS days_since
FROM {_first_sql('account_transactions', 'transaction_id')}"""


# --- rollups ----------------------------------------------------------------------

def _measure(name: str):
    def run(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
        tx = read_table(spark, data_dir, "account_transactions")
        return rollups.rollup_measure(tx, name, as_of)

    run.__name__ = f"agg_{name}"
    run.__doc__ = f"Per customer: {name} of distinct transactions."
    return run


agg_total_amount = _measure("total_amount")
agg_avg_amount = _measure("avg_amount")
agg_transaction_count = _measure("transaction_count")
agg_amount_std = _measure("amount_std")
agg_recency = _measure("days_since_last_transaction")
agg_mode = _measure("most_frequent_type")
agg_distinct_merchants = _measure("unique_merchants")


def _rollup_sql(column: str) -> str:
    return f"WITH {q.TRANSACTION_ROLLUP} SELECT customer_id, {column} FROM tx_rollup"


AGG_TOTAL_AMOUNT_SQL = _rollup_sql("total_amount")
AGG_AVG_AMOUNT_SQL = _rollup_sql("avg_amount")
AGG_TRANSACTION_COUNT_SQL = _rollup_sql("transaction_count")
AGG_AMOUNT_STD_SQL = _rollup_sql("amount_std")
AGG_RECENCY_SQL = _rollup_sql("days_since_last_transaction")
AGG_MODE_SQL = _rollup_sql("most_frequent_type")
AGG_DISTINCT_MERCHANTS_SQL = _rollup_sql("unique_merchants")


def transaction_rollup(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return rollups.transaction_rollup(read_table(spark, data_dir, "account_transactions"), as_of)


TRANSACTION_ROLLUP_SQL = f"WITH {q.TRANSACTION_ROLLUP} SELECT * FROM tx_rollup"


def agg_ticket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.ticket_counts(read_table(spark, data_dir, "support_tickets"))


AGG_TICKET_COUNT_SQL = f"WITH {q.SUPPORT_ROLLUP} SELECT customer_id, total_tickets FROM sup_rollup"


def support_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.support_rollup(read_table(spark, data_dir, "support_tickets"))


SUPPORT_ROLLUP_SQL = f"WITH {q.SUPPORT_ROLLUP} SELECT * FROM sup_rollup"


# --- joins, fill and derived features --------------------------------------------

def join_transactions(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    snapshot, tx, _ = _inputs(spark, data_dir)
    clean = cleaning.clean_customers(snapshot).customers
    return features.join_transactions(clean, rollups.transaction_rollup(tx, as_of))


JOIN_TRANSACTIONS_SQL = f"""
WITH {q.CLEAN_CUSTOMERS}, {q.TRANSACTION_ROLLUP}
SELECT c.*, t.* EXCLUDE (customer_id) FROM clean c LEFT JOIN tx_rollup t USING (customer_id)"""


def join_support(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot, _, tk = _inputs(spark, data_dir)
    clean = cleaning.clean_customers(snapshot).customers
    return features.join_support(clean.select("customer_id"), rollups.support_rollup(tk))


JOIN_SUPPORT_SQL = f"""
WITH {q.CLEAN_CUSTOMERS}, {q.SUPPORT_ROLLUP}
SELECT c.customer_id, s.total_tickets, s.avg_resolution_time, s.avg_satisfaction
FROM clean c LEFT JOIN sup_rollup s USING (customer_id)"""


def fill_defaults(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return _filled(spark, data_dir, as_of).select(
        "customer_id", *TRANSACTION_MEASURES, *SUPPORT_MEASURES
    )


FILL_DEFAULTS_SQL = f"""
WITH {q.FILLED}
SELECT customer_id, total_amount, avg_amount, transaction_count, amount_std,
       days_since_last_transaction, most_frequent_type, unique_merchants,
       total_tickets, avg_resolution_time, avg_satisfaction
FROM filled"""


def income_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.clean_customers(read_current_customers(spark, data_dir)).customers
    return clean.select("customer_id", features.income_per_product())


INCOME_PER_PRODUCT_SQL = f"""
WITH {q.CLEAN_CUSTOMERS}
SELECT customer_id, CASE WHEN num_products + 1 <> 0 THEN income / (num_products + 1) END AS income_per_product
FROM clean"""


def amount_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return _filled(spark, data_dir).select("customer_id", features.amount_per_transaction())


AMOUNT_PER_TRANSACTION_SQL = f"""
WITH {q.FILLED}
SELECT customer_id, total_amount / (transaction_count + 1) AS amount_per_transaction FROM filled"""


def tickets_per_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot, _, tk = _inputs(spark, data_dir)
    clean = cleaning.clean_customers(snapshot).customers.select("customer_id", "tenure_months")
    joined = features.fill_support_count(clean, rollups.ticket_counts(tk))
    return joined.select("customer_id", features.tickets_per_tenure())


TICKETS_PER_TENURE_SQL = f"""
WITH {q.FILLED}
SELECT customer_id, CASE WHEN tenure_months + 1 <> 0 THEN total_tickets / (tenure_months + 1) END AS tickets_per_tenure
FROM filled"""


def _total_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer_id, total_amount), computed once: sums of doubles differ in
    their last digits between runs, which could move a customer across the cutoff."""
    storage_root(spark)
    return _filled(spark, data_dir).select("customer_id", "total_amount").checkpoint()


def global_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    cutoff = features.spend_cutoff(_total_amounts(spark, data_dir))
    return spark.createDataFrame([(cutoff,)], "p80 double")


GLOBAL_QUANTILE_SQL = f"WITH {q.FILLED} SELECT quantile_cont(total_amount, 0.8) AS p80 FROM filled"


def approx_global_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    cutoff = features.spend_cutoff(_filled(spark, data_dir), approximate=True)
    return spark.createDataFrame([(cutoff,)], "p80_approx double")


def is_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = _total_amounts(spark, data_dir)
    cutoff = features.spend_cutoff(filled)
    return filled.select("customer_id", features.is_high_value(cutoff))


IS_HIGH_VALUE_SQL = f"WITH {q.FEATURES} SELECT customer_id, is_high_value FROM features"


def is_recent_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.clean_customers(read_current_customers(spark, data_dir)).customers
    return clean.select("customer_id", features.is_recent_customer())


IS_RECENT_CUSTOMER_SQL = f"""
WITH {q.CLEAN_CUSTOMERS}
SELECT customer_id, CASE WHEN tenure_months < 12 THEN 1 ELSE 0 END::INTEGER AS is_recent_customer FROM clean"""


def has_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot, _, tk = _inputs(spark, data_dir)
    clean = cleaning.clean_customers(snapshot).customers.select("customer_id")
    joined = features.fill_support_count(clean, rollups.ticket_counts(tk))
    return joined.select("customer_id", features.has_complaints())


HAS_COMPLAINTS_SQL = f"WITH {q.FEATURES} SELECT customer_id, has_complaints FROM features"


def customer_features(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The 28-column feature row of every current customer."""
    snapshot, tx, tk = _inputs(spark, data_dir)
    return features.build_customer_features(snapshot, tx, tk, as_of).features


CUSTOMER_FEATURES_SQL = f"WITH {q.FEATURES} SELECT * FROM features"


FEATURE_LOOKUP_SQL = (
    f"WITH {q.FEATURES} SELECT * FROM features "
    "WHERE customer_id IN (SELECT customer_id FROM scoring_requests)"
)
