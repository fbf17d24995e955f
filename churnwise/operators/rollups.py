"""Per-customer rollups of transactions and support tickets.

Both rollups first reduce the raw deliveries to one row per record id, then
aggregate per customer. A record delivered more than once counts once, with
the values of its earliest-loaded delivery (re-deliveries normally repeat the
values; when one differs, the first arrival is the one that counts, the same
rule the streaming ingest applies). The plan is two shuffles: one on the
record id, which is evenly spread, and one on the customer key *after*
map-side partial aggregation -- so a customer holding a large share of all rows (a corporate
account) sends only one partial row per task through the second shuffle
instead of all its records. All measures come out of one ``groupBy``.

Text measures make Spark aggregate by sorting. Keys often begin alike
("TX000..."), so both groupings put a hash of the key before the key itself:
the sort then settles nearly every comparison on one number.

Keys match exactly: case, surrounding spaces and Unicode form all count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from churnwise.functions.columns import days_between, parse_strict_timestamp

# Most frequent type given to a customer whose transactions all lack a type.
DEFAULT_TRANSACTION_TYPE = "Purchase"

TRANSACTION_FIELDS = [
    "transaction_id", "customer_id", "transaction_date", "amount",
    "transaction_type", "merchant_category",
]
TICKET_FIELDS = [
    "ticket_id", "customer_id", "ticket_date", "resolution_time_hours", "satisfaction_score",
]


def grouped_by_key(rows: DataFrame, key: str) -> GroupedData:
    """Rows grouped by ``key``, with a hash of it first in the sort order."""
    return rows.withColumn(f"{key}_hash", F.xxhash64(key)).groupBy(f"{key}_hash", key)


def first_delivery(rows: DataFrame, key: str, fields: list[str], loaded: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the values of its earliest-loaded delivery.

    A grouped ``min_by``, combined map-side before the shuffle on ``key``:
    however many times one record is delivered (even a group of copies
    holding a large share of all rows), each map task sends at most one row
    for it, so no reduce task receives a hot group.
    """
    others = [c for c in fields if c != key]
    picked = grouped_by_key(rows, key).agg(F.min_by(F.struct(*others), F.col(loaded)).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in others])


def distinct_transactions(transactions: DataFrame, fields: list[str] = TRANSACTION_FIELDS) -> DataFrame:
    """One row per transaction_id among rows with a customer, with the given
    fields; a transaction_date is parsed as ``transaction_ts``."""
    rows = first_delivery(transactions.where(F.col("customer_id").isNotNull()), "transaction_id", fields)
    return rows.withColumn("transaction_ts", parse_strict_timestamp("transaction_date")) if "transaction_date" in fields else rows


def distinct_tickets(tickets: DataFrame, fields: list[str] = TICKET_FIELDS) -> DataFrame:
    """One row per ticket_id among rows with a customer, with ``ticket_ts``."""
    return first_delivery(
        tickets.where(F.col("customer_id").isNotNull()), "ticket_id", fields
    ).withColumn("ticket_ts", parse_strict_timestamp("ticket_date"))


# Single measures. Each takes distinct transactions and is used inside a
# groupBy("customer_id").agg(...).

def total_amount() -> Column:
    """Sum of non-null amounts, refunds included; 0 when all are null."""
    return F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount")


def avg_amount() -> Column:
    return F.avg("amount").alias("avg_amount")


def transaction_count() -> Column:
    """Transactions that have an amount (not rows)."""
    return F.count("amount").alias("transaction_count")


def amount_std() -> Column:
    """Sample deviation (n - 1); 0 with fewer than two amounts."""
    return F.coalesce(F.stddev_samp("amount"), F.lit(0.0)).alias("amount_std")


def last_transaction_ts() -> Column:
    return F.max("transaction_ts").alias("_last_ts")


def most_frequent_type() -> Column:
    """Commonest non-null type; ties to the smallest value by code point;
    'Purchase' when every type is null. ``mode`` combines map-side."""
    return F.coalesce(
        F.mode("transaction_type", deterministic=True), F.lit(DEFAULT_TRANSACTION_TYPE)
    ).alias("most_frequent_type")


def unique_merchants() -> Column:
    """Distinct non-null merchant categories, compared exactly. A set per
    customer (bounded by the number of categories) keeps this to a single
    shuffle, where ``count_distinct`` beside other measures adds an expand
    and a second shuffle."""
    return F.size(F.collect_set("merchant_category")).cast("long").alias("unique_merchants")


def recency_from_last(as_of: str | None) -> Column:
    return days_between("_last_ts", as_of).alias("days_since_last_transaction")


def rollup_measure(transactions: DataFrame, measure: str, as_of: str | None = None) -> DataFrame:
    """One transaction measure per customer: (customer_id, measure)."""
    # only what the measure needs is read and shuffled
    field = {
        "days_since_last_transaction": "transaction_date",
        "most_frequent_type": "transaction_type",
        "unique_merchants": "merchant_category",
    }.get(measure, "amount")
    tx = distinct_transactions(transactions, ["transaction_id", "customer_id", field]).groupBy("customer_id")
    if measure == "days_since_last_transaction":
        return tx.agg(last_transaction_ts()).select("customer_id", recency_from_last(as_of))
    builders = {
        "total_amount": total_amount,
        "avg_amount": avg_amount,
        "transaction_count": transaction_count,
        "amount_std": amount_std,
        "most_frequent_type": most_frequent_type,
        "unique_merchants": unique_merchants,
    }
    return tx.agg(builders[measure]())


def transaction_rollup(transactions: DataFrame, as_of: str | None = None) -> DataFrame:
    """Seven spending and recency measures per customer, in one aggregation."""
    return (
        grouped_by_key(distinct_transactions(transactions), "customer_id")
        .agg(
            total_amount(), avg_amount(), transaction_count(), amount_std(),
            last_transaction_ts(), most_frequent_type(), unique_merchants(),
        )
        .select(
            "customer_id", "total_amount", "avg_amount", "transaction_count", "amount_std",
            recency_from_last(as_of), "most_frequent_type", "unique_merchants",
        )
    )


def ticket_count() -> Column:
    """Tickets with a readable date."""
    return F.count("ticket_ts").alias("total_tickets")


def support_rollup(tickets: DataFrame) -> DataFrame:
    """Ticket count, mean resolution hours and mean satisfaction per customer.

    Always these four columns, with no rows when there are no tickets.
    """
    return (
        distinct_tickets(tickets)
        .groupBy("customer_id")
        .agg(
            ticket_count(),
            F.avg("resolution_time_hours").alias("avg_resolution_time"),
            F.avg(F.col("satisfaction_score").cast("double")).alias("avg_satisfaction"),
        )
    )


def ticket_counts(tickets: DataFrame) -> DataFrame:
    # only what the count needs is read and shuffled
    return distinct_tickets(tickets, ["ticket_id", "customer_id", "ticket_date"]).groupBy("customer_id").agg(ticket_count())
