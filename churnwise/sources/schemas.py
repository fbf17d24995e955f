"""Declared schemas of the raw inputs and of the tables the jobs produce.

Every read goes through one of these, so a file with a drifted type fails at
the scan instead of producing silently different numbers downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
I = T.IntegerType()
TS = T.TimestampNTZType()
B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FILE_ENTRY = _schema(("type", S), ("path", S), ("size", L))

CUSTOMER_SOURCE_COLUMNS = [
    "customer_id", "age", "income", "account_type", "tenure_months", "location",
    "has_credit_card", "num_products", "is_active_member", "churn",
]

CUSTOMER_ACCOUNTS = _schema(
    ("customer_id", S), ("age", L), ("income", L), ("account_type", S),
    ("tenure_months", L), ("location", S), ("has_credit_card", L),
    ("num_products", L), ("is_active_member", L), ("churn", L),
    ("snapshot_id", S), ("line_no", L),
)

ACCOUNT_TRANSACTIONS = _schema(
    ("transaction_id", S), ("customer_id", S), ("transaction_date", S),
    ("amount", D), ("transaction_type", S), ("merchant_category", S),
    ("loaded_at", TS),
)

SUPPORT_TICKETS = _schema(
    ("ticket_id", S), ("customer_id", S), ("ticket_date", S),
    ("resolution_time_hours", D), ("satisfaction_score", L), ("channel", S),
    ("subject", S), ("loaded_at", TS),
)

STAGE_RUNS = _schema(
    ("seq", L), ("job_name", S), ("run_id", S), ("logged_at", TS), ("stage", S),
    ("duration_seconds", D), ("status", S),
    ("additional_info", T.MapType(S, S, True)),
)

DATA_VERSIONS = _schema(
    ("version_seq", L), ("job_name", S), ("version_id", S), ("created_at", TS),
    ("description", S), ("files", T.ArrayType(FILE_ENTRY, True)),
)

LANDED_FILES = _schema(
    ("path", S), ("job_name", S), ("dataset", S), ("size_bytes", L),
    ("modified_at", TS),
)

SCORING_REQUESTS = _schema(
    ("request_id", L), ("batch_id", S), ("customer_id", S), ("requested_at", TS),
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "account_transactions": ACCOUNT_TRANSACTIONS,
    "support_tickets": SUPPORT_TICKETS,
    "stage_runs": STAGE_RUNS,
    "data_versions": DATA_VERSIONS,
    "landed_files": LANDED_FILES,
    "scoring_requests": SCORING_REQUESTS,
}

CLEAN_CUSTOMERS = _schema(
    ("customer_id", S), ("age", D), ("income", D), ("account_type", S),
    ("tenure_months", L), ("location", S), ("has_credit_card", L),
    ("num_products", L), ("is_active_member", L), ("churn", L),
    ("account_type_encoded", L), ("location_encoded", L),
)

TRANSACTION_MEASURES = [
    "total_amount", "avg_amount", "transaction_count", "amount_std",
    "days_since_last_transaction", "most_frequent_type", "unique_merchants",
]
SUPPORT_MEASURES = ["total_tickets", "avg_resolution_time", "avg_satisfaction"]
DERIVED_FEATURES = [
    "income_per_product", "amount_per_transaction", "tickets_per_tenure",
    "is_high_value", "is_recent_customer", "has_complaints",
]

CUSTOMER_FEATURES = _schema(
    *[(f.name, f.dataType) for f in CLEAN_CUSTOMERS.fields],
    ("total_amount", D), ("avg_amount", D), ("transaction_count", L),
    ("amount_std", D), ("days_since_last_transaction", L),
    ("most_frequent_type", S), ("unique_merchants", L),
    ("total_tickets", L), ("avg_resolution_time", D), ("avg_satisfaction", D),
    ("income_per_product", D), ("amount_per_transaction", D),
    ("tickets_per_tenure", D), ("is_high_value", I), ("is_recent_customer", I),
    ("has_complaints", I),
)
FEATURE_COLUMNS = [f.name for f in CUSTOMER_FEATURES.fields]

# The 23 model inputs, in the order the models see them.
MODEL_FEATURES = [
    "age", "income", "tenure_months", "account_type_encoded", "location_encoded",
    "has_credit_card", "num_products", "is_active_member", "total_amount",
    "avg_amount", "transaction_count", "amount_std", "days_since_last_transaction",
    "unique_merchants", "total_tickets", "avg_resolution_time", "avg_satisfaction",
    "income_per_product", "amount_per_transaction", "tickets_per_tenure",
    "is_high_value", "is_recent_customer", "has_complaints",
]

QUALITY_REPORT = _schema(
    ("check_name", S), ("column_name", S), ("value", L), ("passed", B), ("blocking", B),
)

SCORES = _schema(
    ("customer_id", S), ("churn_probability", D), ("prediction", I), ("risk_level", S),
)
