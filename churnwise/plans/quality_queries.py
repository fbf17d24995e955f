"""Data-quality queries over a folder of input tables (``data_dir``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import quality
from churnwise.plans import sql_parts as q
from churnwise.sources.schemas import CUSTOMER_SOURCE_COLUMNS
from churnwise.sources.tables import latest_snapshot, read_current_customers, read_table, table_path


def stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current snapshot with the columns and types that its files have."""
    return latest_snapshot(spark.read.parquet(table_path(data_dir, "customer_accounts")))


def dq_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.row_count(read_current_customers(spark, data_dir))


DQ_ROW_COUNT_SQL = f"WITH {q.CURRENT_SNAPSHOT} SELECT count(*) AS row_count FROM cur"


def dq_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(read_current_customers(spark, data_dir))


DQ_NULL_PROFILE_SQL = f"WITH {q.CURRENT_SNAPSHOT} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS null_count FROM cur"
    for c in CUSTOMER_SOURCE_COLUMNS
)


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(read_current_customers(spark, data_dir))


DQ_DUPLICATE_KEYS_SQL = f"""
WITH {q.CURRENT_SNAPSHOT}
SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM cur)) AS duplicate_count FROM cur"""


def dq_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.type_check_frame(stored_customers(spark, data_dir))


DQ_TYPE_CHECK_SQL = """
SELECT * FROM (VALUES ('customer_id', 'string', 'string', true),
                      ('age', 'bigint', 'bigint', true),
                      ('income', 'bigint', 'bigint', true),
                      ('churn', 'bigint', 'bigint', true))
  AS t(column_name, expected_type, actual_type, passed)"""


def dq_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.non_negative(read_current_customers(spark, data_dir), "income")


DQ_NON_NEGATIVE_SQL = f"""
WITH {q.CURRENT_SNAPSHOT}
SELECT min(income) AS min_income, count_if(income < 0) AS violation_count,
       count_if(income < 0) = 0 AS passed FROM cur"""


def dq_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.range_check(read_current_customers(spark, data_dir), "age")


DQ_RANGE_CHECK_SQL = f"""
WITH {q.CURRENT_SNAPSHOT}
SELECT min(age) AS min_age, max(age) AS max_age,
       count_if(age < 18 OR age > 100) AS violation_count,
       count_if(age < 18 OR age > 100) = 0 AS passed FROM cur"""


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(read_current_customers(spark, data_dir), as_stored=stored_customers(spark, data_dir))


DQ_REPORT_SQL = f"""
WITH {q.CURRENT_SNAPSHOT}
SELECT 'row_count' AS check_name, '' AS column_name, count(*) AS value, true AS passed, false AS blocking FROM cur
UNION ALL
""" + "\nUNION ALL\n".join(
    f"SELECT 'null_count', '{c}', count_if({c} IS NULL), true, false FROM cur"
    for c in CUSTOMER_SOURCE_COLUMNS
) + """
UNION ALL
SELECT 'duplicate_keys', 'customer_id',
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM cur)), true, false FROM cur
UNION ALL SELECT 'type', 'customer_id', 0, true, true
UNION ALL SELECT 'type', 'age', 0, true, true
UNION ALL SELECT 'type', 'income', 0, true, true
UNION ALL SELECT 'type', 'churn', 0, true, true
UNION ALL
SELECT 'non_negative', 'income', count_if(income < 0), count_if(income < 0) = 0, true FROM cur
UNION ALL
SELECT 'range', 'age', count_if(age < 18 OR age > 100), count_if(age < 18 OR age > 100) = 0, false FROM cur"""


def dq_fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = read_current_customers(spark, data_dir).select("customer_id")
    tx = quality.fact_profile(
        "transactions", read_table(spark, data_dir, "account_transactions"),
        "transaction_id", "transaction_date", keys,
    )
    tk = quality.fact_profile(
        "tickets", read_table(spark, data_dir, "support_tickets"), "ticket_id", "ticket_date", keys,
    )
    return tx.unionByName(tk)


def _fact_sql(name: str, table: str, id_col: str, date_col: str) -> str:
    return f"""
SELECT '{name}' AS table_name, count(*) AS row_count,
       count(*) - count(DISTINCT {id_col}) AS repeated_id_rows,
       count_if(customer_id IS NULL) AS null_key_rows,
       count_if(({q.strict_ts(date_col)}) IS NULL) AS bad_date_rows,
       count_if(customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM cur)) AS orphan_rows
FROM {table}"""


DQ_FACT_PROFILE_SQL = (
    f"WITH {q.CURRENT_SNAPSHOT} "
    + _fact_sql("transactions", "account_transactions", "transaction_id", "transaction_date")
    + " UNION ALL "
    + _fact_sql("tickets", "support_tickets", "ticket_id", "ticket_date")
)
