"""Shared pieces of the SQL that states, in plain SQL over the input
tables, what several queries return. The tests run it on DuckDB and compare.
"""

# Rows of the snapshot whose id sorts last.
CURRENT_SNAPSHOT = """
cur AS (
  SELECT * FROM customer_accounts
  WHERE snapshot_id = (SELECT max(snapshot_id) FROM customer_accounts)
)"""


def strict_ts(col: str) -> str:
    """SQL for parsing 'YYYY-MM-DD HH:MM:SS' strictly, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"
    )


AS_OF = "TIMESTAMP '2026-05-01 00:00:00'"


def days_to_as_of(ts: str) -> str:
    return f"CAST(floor(date_diff('microsecond', {ts}, {AS_OF}) / 86400000000.0) AS BIGINT)"


# One row per record id: its earliest-loaded delivery.
DISTINCT_TRANSACTIONS = f"""
tx AS (
  SELECT transaction_id, customer_id, transaction_date, amount,
         transaction_type, merchant_category,
         {strict_ts('transaction_date')} AS ts
  FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at) AS rn
    FROM account_transactions WHERE customer_id IS NOT NULL
  ) WHERE rn = 1
)"""

DISTINCT_TICKETS = f"""
tk AS (
  SELECT ticket_id, customer_id, ticket_date, resolution_time_hours,
         satisfaction_score, {strict_ts('ticket_date')} AS ts
  FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at) AS rn
    FROM support_tickets WHERE customer_id IS NOT NULL
  ) WHERE rn = 1
)"""

TRANSACTION_ROLLUP = f"""
{DISTINCT_TRANSACTIONS},
type_counts AS (
  SELECT customer_id, transaction_type, count(*) AS n FROM tx
  WHERE transaction_type IS NOT NULL GROUP BY 1, 2
),
type_mode AS (
  SELECT customer_id, transaction_type FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, transaction_type) AS rn
    FROM type_counts) WHERE rn = 1
),
txr AS (
  SELECT tx.customer_id,
         coalesce(sum(amount), 0)::DOUBLE AS total_amount,
         avg(amount) AS avg_amount,
         count(amount) AS transaction_count,
         coalesce(stddev_samp(amount), 0)::DOUBLE AS amount_std,
         {days_to_as_of('max(ts)')} AS days_since_last_transaction,
         count(DISTINCT merchant_category) AS unique_merchants
  FROM tx GROUP BY tx.customer_id
),
tx_rollup AS (
  SELECT txr.customer_id, total_amount, avg_amount, transaction_count, amount_std,
         days_since_last_transaction,
         coalesce(type_mode.transaction_type, 'Purchase') AS most_frequent_type,
         unique_merchants
  FROM txr LEFT JOIN type_mode USING (customer_id)
)"""

SUPPORT_ROLLUP = f"""
{DISTINCT_TICKETS},
sup_rollup AS (
  SELECT customer_id, count(ts) AS total_tickets,
         avg(resolution_time_hours) AS avg_resolution_time,
         avg(satisfaction_score)::DOUBLE AS avg_satisfaction
  FROM tk GROUP BY customer_id
)"""

CLEAN_CUSTOMERS = f"""
{CURRENT_SNAPSHOT},
med AS (SELECT quantile_cont(age, 0.5) AS m_age, quantile_cont(income, 0.5) AS m_income FROM cur),
imputed AS (
  SELECT cur.* REPLACE (coalesce(age::DOUBLE, m_age) AS age, coalesce(income::DOUBLE, m_income) AS income)
  FROM cur, med
),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY line_no) AS rn FROM imputed
  ) WHERE rn = 1
),
dict AS (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code
  FROM (
    SELECT DISTINCT 'account_type' AS column_name, account_type AS value FROM firsts WHERE account_type IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'location', location FROM firsts WHERE location IS NOT NULL
  )
),
clean AS (
  SELECT f.customer_id,
         CASE WHEN f.age < 18 THEN 18.0 WHEN f.age > 80 THEN 80.0 ELSE f.age END AS age,
         f.income, f.account_type, f.tenure_months, f.location, f.has_credit_card,
         f.num_products, f.is_active_member, f.churn,
         da.code AS account_type_encoded, dl.code AS location_encoded
  FROM firsts f
  LEFT JOIN dict da ON da.column_name = 'account_type' AND da.value = f.account_type
  LEFT JOIN dict dl ON dl.column_name = 'location' AND dl.value = f.location
)"""

FILLED = f"""
{CLEAN_CUSTOMERS},
{TRANSACTION_ROLLUP},
{SUPPORT_ROLLUP},
filled AS (
  SELECT c.*,
         coalesce(t.total_amount, 0) AS total_amount,
         coalesce(t.avg_amount, 0) AS avg_amount,
         coalesce(t.transaction_count, 0) AS transaction_count,
         coalesce(t.amount_std, 0) AS amount_std,
         coalesce(t.days_since_last_transaction, 0) AS days_since_last_transaction,
         t.most_frequent_type,
         coalesce(t.unique_merchants, 0) AS unique_merchants,
         coalesce(s.total_tickets, 0) AS total_tickets,
         coalesce(s.avg_resolution_time, 0) AS avg_resolution_time,
         coalesce(s.avg_satisfaction, 0) AS avg_satisfaction
  FROM clean c
  LEFT JOIN tx_rollup t ON t.customer_id = c.customer_id
  LEFT JOIN sup_rollup s ON s.customer_id = c.customer_id
)"""

FEATURES = f"""
{FILLED},
cutoff AS (SELECT quantile_cont(total_amount, 0.8) AS p80 FROM filled),
features AS (
  SELECT f.*,
         CASE WHEN num_products + 1 <> 0 THEN income / (num_products + 1) END AS income_per_product,
         CASE WHEN transaction_count + 1 <> 0 THEN total_amount / (transaction_count + 1) END AS amount_per_transaction,
         CASE WHEN tenure_months + 1 <> 0 THEN total_tickets / (tenure_months + 1) END AS tickets_per_tenure,
         CASE WHEN total_amount > cutoff.p80 THEN 1 ELSE 0 END::INTEGER AS is_high_value,
         CASE WHEN tenure_months < 12 THEN 1 ELSE 0 END::INTEGER AS is_recent_customer,
         CASE WHEN total_tickets > 0 THEN 1 ELSE 0 END::INTEGER AS has_complaints
  FROM filled f, cutoff
)"""
