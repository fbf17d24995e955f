"""The 28-column customer feature table.

clean customers (12) + transaction rollup (7) + support rollup (3), left
joined on the exact customer key, zero-filled, plus six derived features.

The three inputs all come out of aggregations with one row per customer. The
customers and the support rollup are hash-partitioned by ``customer_id`` and
the joins reuse that; of the transactions only the finished rollup is shuffled
once more. The joins are never forced to broadcast: every side grows with the number of customers, and
adaptive execution still switches to a broadcast when a side is small at run
time. The high-value cutoff is one exact global quantile, resolved to a
literal before the final projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import flag, safe_ratio
from churnwise.operators.cleaning import CleanResult, clean_customers
from churnwise.operators.quantiles import approx_quantiles, exact_quantiles
from churnwise.operators.rollups import support_rollup, transaction_rollup
from churnwise.sources.schemas import (
    CLEAN_CUSTOMERS,
    FEATURE_COLUMNS,
    SUPPORT_MEASURES,
    TRANSACTION_MEASURES,
)

# Measures that read as 0 for a customer without facts. most_frequent_type is
# left null on purpose: there is no type to report.
ZERO_FILLED = [m for m in TRANSACTION_MEASURES if m != "most_frequent_type"] + SUPPORT_MEASURES
HIGH_VALUE_QUANTILE = 0.8
RECENT_TENURE_MONTHS = 12
CLEAN_COLUMNS = [f.name for f in CLEAN_CUSTOMERS.fields]


def join_transactions(customers: DataFrame, tx_rollup: DataFrame) -> DataFrame:
    """Left join: every customer once; rollup rows of unknown keys drop out."""
    return customers.join(tx_rollup, "customer_id", "left")


def join_support(customers: DataFrame, support: DataFrame) -> DataFrame:
    return customers.join(support, "customer_id", "left")


def fill_support_count(customers: DataFrame, counts: DataFrame) -> DataFrame:
    """Customers with their ticket count, 0 for those without tickets."""
    return customers.join(counts, "customer_id", "left").withColumn(
        "total_tickets", F.coalesce(F.col("total_tickets"), F.lit(0).cast("long"))
    )


def fill_defaults(joined: DataFrame) -> DataFrame:
    """Zero for missing measures; integer measures stay integers."""
    out = joined
    for c in ZERO_FILLED:
        dtype = dict(joined.dtypes)[c]
        zero = F.lit(0).cast(dtype)
        out = out.withColumn(c, F.coalesce(F.col(c), zero))
    return out


def income_per_product() -> F.Column:
    return safe_ratio("income", F.col("num_products") + 1).alias("income_per_product")


def amount_per_transaction() -> F.Column:
    return safe_ratio("total_amount", F.col("transaction_count") + 1).alias("amount_per_transaction")


def tickets_per_tenure() -> F.Column:
    return safe_ratio("total_tickets", F.col("tenure_months") + 1).alias("tickets_per_tenure")


def is_recent_customer() -> F.Column:
    return flag(F.col("tenure_months") < RECENT_TENURE_MONTHS).alias("is_recent_customer")


def has_complaints() -> F.Column:
    return flag(F.col("total_tickets") > 0).alias("has_complaints")


def is_high_value(cutoff: float | F.Column | None) -> F.Column:
    """1 when total_amount is strictly above ``cutoff``."""
    if cutoff is None:
        return F.lit(0).cast("int").alias("is_high_value")
    return flag(F.col("total_amount") > F.lit(cutoff)).alias("is_high_value")


def spend_cutoff(filled: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> float | None:
    """The 0.8 quantile of zero-filled total_amount over all customers."""
    requests = {"total_amount": [HIGH_VALUE_QUANTILE]}
    if approximate:
        got = approx_quantiles(filled, requests, accuracy)
    else:
        got = exact_quantiles(filled, requests)
    return got[("total_amount", HIGH_VALUE_QUANTILE)]


def joined_measures(
    clean: DataFrame, tx_rollup: DataFrame, support: DataFrame
) -> DataFrame:
    """Clean customers with both rollups joined and zero-filled (22 columns)."""
    joined = join_support(join_transactions(clean, tx_rollup), support)
    return fill_defaults(joined).select(*CLEAN_COLUMNS, *TRANSACTION_MEASURES, *SUPPORT_MEASURES)


def derive_features(filled: DataFrame, cutoff: float | None) -> DataFrame:
    """Add the six derived features to the zero-filled join, in table order."""
    return filled.select(
        *filled.columns,
        income_per_product(),
        amount_per_transaction(),
        tickets_per_tenure(),
        is_high_value(cutoff),
        is_recent_customer(),
        has_complaints(),
    ).select(*FEATURE_COLUMNS)


@dataclass
class FeatureBuild:
    """The feature rows and every value learned while building them."""

    features: DataFrame
    medians: dict[str, float | None]
    dictionary: DataFrame
    spend_cutoff: float | None
    cached: list[DataFrame]

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


def build_customer_features(
    snapshot: DataFrame,
    transactions: DataFrame,
    tickets: DataFrame,
    as_of: str | None = None,
    approximate: bool = False,
) -> FeatureBuild:
    """Clean customers, roll up both fact tables, join, fill, derive.

    The zero-filled join feeds both the cutoff and the final rows, so it is
    persisted once (memory, spilling to disk) instead of being recomputed
    from the raw transactions for each.
    """
    cleaned: CleanResult = clean_customers(snapshot, approximate_medians=approximate)
    filled = joined_measures(
        cleaned.customers, transaction_rollup(transactions, as_of), support_rollup(tickets)
    ).persist(StorageLevel.MEMORY_AND_DISK)
    cutoff = spend_cutoff(filled, approximate=approximate)
    features = derive_features(filled, cutoff)
    return FeatureBuild(features, cleaned.medians, cleaned.dictionary, cutoff, [filled, cleaned.dictionary])
