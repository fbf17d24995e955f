"""The customer base over time: past feature tables and periods without change.

``point_in_time_features`` rebuilds the feature table of every snapshot from
what was known then. A record enters the history at the first snapshot taken
at or after its first delivery and counts for that one and all later ones. So
every record is placed once, customers get one small summary per snapshot that
brought news of them, and running totals over those summaries carry the news
forward. Facts are never joined to the snapshots they count for, and the hot
customers' records are summarised before they are shuffled.

Counts, sums and means run on directly. The deviation runs on centred squares,
so it doesn't cancel out. A merchant counts from the first snapshot that knows
of it. The commonest type is decided among running counts per type.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import as_of_literal, clamp, days_between
from churnwise.operators import features, rollups
from churnwise.operators.cleaning import AGE_BOUNDS, ENCODED_COLUMNS, IMPUTED_COLUMNS
from churnwise.operators.joins import join_small
from churnwise.operators.quantiles import exact_quantiles
from churnwise.sources.schemas import CUSTOMER_SOURCE_COLUMNS, FEATURE_COLUMNS

# What makes two snapshots of a customer differ; the tenure grows by itself.
PERIOD_COLUMNS = [c for c in CUSTOMER_SOURCE_COLUMNS if c not in ("customer_id", "tenure_months")]
# Snapshots whose quantiles are searched in one pass over the rows.
SNAPSHOTS_PER_PASS = 16


def snapshot_ids(accounts: DataFrame) -> list[str]:
    """All snapshot ids in order; their number is that of the deliveries, not of the rows."""
    return sorted(r[0] for r in accounts.select("snapshot_id").distinct().collect())


def snapshot_time(snapshot_id: str) -> dt.datetime:
    """The moment that 'YYYYmmdd_HHMMSS' names."""
    return dt.datetime.strptime(snapshot_id, "%Y%m%d_%H%M%S")


def snapshot_rows(accounts: DataFrame, ids: list[str]) -> DataFrame:
    """The first row in file order of each customer and snapshot, with ``slot``,
    the snapshot's place in the order of ids. Combined before the shuffle."""
    places = accounts.sparkSession.createDataFrame(list(zip(ids, range(len(ids)))), "snapshot_id string, slot int")
    others = [c for c in CUSTOMER_SOURCE_COLUMNS if c != "customer_id"]
    first = accounts.groupBy("customer_id", "snapshot_id").agg(F.min_by(F.struct(*others), "line_no").alias("row"))
    return first.join(F.broadcast(places), "snapshot_id").select("customer_id", "slot", "row.*")


def customer_periods(accounts: DataFrame) -> DataFrame:
    """One row per customer and longest run of successive snapshots without a change.

    ``valid_from`` is the first snapshot of the period, ``valid_to`` the one
    after its last, null while it lasts. Nulls equal each other. A customer who
    was away starts a new period.
    """
    ids = snapshot_ids(accounts)
    by_customer = Window.partitionBy("customer_id").orderBy("slot")
    rows = snapshot_rows(accounts, ids).select("customer_id", "slot", F.struct(*PERIOD_COLUMNS).alias("state"))
    goes_on = (F.lag("slot").over(by_customer) == F.col("slot") - 1) & F.lag("state").over(by_customer).eqNullSafe(F.col("state"))
    numbered = rows.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("period", F.sum("starts").over(by_customer))
    periods = numbered.groupBy("customer_id", "period").agg(F.min("slot").alias("first"), (F.max("slot") + 1).alias("next"), F.min_by("state", "slot").alias("state"))
    names = F.array(*map(F.lit, ids)) if ids else F.array().cast("array<string>")
    return periods.select("customer_id", F.get(names, F.col("first")).alias("valid_from"), F.get(names, F.col("next")).alias("valid_to"), "state.*")


def first_slot_at(moment: Column, times: list[dt.datetime]) -> Column:
    """The place of the first of ``times`` at or after ``moment``, by halving the list."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(moment <= as_of_literal(times[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(times))


def transaction_news(tx: DataFrame, n_slots: int) -> list[DataFrame]:
    """What every slot adds to a customer's transactions, in three tables by (customer_id, slot).

    The last one holds the commonest type of all slots from the customer's
    first typed transaction on.
    """
    centred = F.coalesce(F.var_pop("amount") * F.count("amount"), F.lit(0.0))
    sums = tx.groupBy("customer_id", "slot").agg(
        F.count(F.lit(1)).alias("records"), F.sum("amount").alias("amount"), F.count("amount").alias("amounts"),
        F.avg("amount").alias("mean"), centred.alias("squares"), F.max("transaction_ts").alias("last_ts"))
    merchants = tx.where(F.col("merchant_category").isNotNull()).groupBy("customer_id", "merchant_category").agg(F.min("slot").alias("slot"))
    by_type = Window.partitionBy("customer_id", "transaction_type").orderBy("slot")
    counts = tx.where(F.col("transaction_type").isNotNull()).groupBy("customer_id", "transaction_type", "slot").agg(F.count(F.lit(1)).alias("n"))
    running = counts.withColumn("n", F.sum("n").over(by_type)).withColumn("until", F.lead("slot", 1, n_slots).over(by_type) - 1)
    lasting = running.withColumn("slot", F.explode(F.sequence("slot", "until")))
    types = lasting.groupBy("customer_id", "slot").agg(F.min_by("transaction_type", F.struct(-F.col("n"), "transaction_type")).alias("commonest_type"))
    return [sums, merchants.groupBy("customer_id", "slot").agg(F.count(F.lit(1)).alias("merchants")), types]


def ticket_news(tickets: DataFrame) -> DataFrame:
    """What every slot adds to a customer's tickets."""
    return tickets.groupBy("customer_id", "slot").agg(
        F.count("ticket_ts").alias("tickets"),
        F.sum("resolution_time_hours").alias("hours"), F.count("resolution_time_hours").alias("timed"),
        F.sum("satisfaction_score").alias("stars"), F.count("satisfaction_score").alias("rated"))


RUNNING_SUMS = ["records", "amount", "amounts", "squares", "merchants", "tickets", "hours", "timed", "stars", "rated"]


def carried_forward(members: DataFrame, news: list[DataFrame], times: list[dt.datetime]) -> DataFrame:
    """Every snapshot row with the measures of all its customer's news so far, and ``churned_next``."""
    own = [c for c in members.columns if c not in ("customer_id", "slot")]
    rows = members.select("customer_id", "slot", F.struct(*own).alias("member"))
    for part in news:
        rows = rows.unionByName(part, allowMissingColumns=True)
    known = rows.groupBy("customer_id", "slot").agg(
        *[F.max(c).alias(c) for c in ["member", "mean", "last_ts", "commonest_type", *RUNNING_SUMS]])
    in_order = Window.partitionBy("customer_id").orderBy("slot")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # squares around the customer's first mean, so that large equal amounts leave no noise
    shift = F.col("mean") - F.first("mean", ignorenulls=True).over(so_far)
    moved = known.withColumn("moved", F.coalesce(F.col("amounts") * shift, F.lit(0.0))).withColumn("moved_squares", F.coalesce(F.col("amounts") * shift * shift, F.lit(0.0)))
    totals = moved.select(
        "customer_id", "slot", "member", "commonest_type", F.max("last_ts").over(so_far).alias("_last_ts"),
        *[F.sum(c).over(so_far).alias(c) for c in [*RUNNING_SUMS, "moved", "moved_squares"]],
        F.when(F.lead("slot").over(in_order) == F.col("slot") + 1, F.lead("member").over(in_order)["churn"]).alias("churned_next"),
    ).where(F.col("member").isNotNull())
    moments = members.sparkSession.createDataFrame(list(enumerate(times)), "slot int, as_of timestamp_ntz")
    variance = (F.col("squares") + F.col("moved_squares") - F.col("moved") * F.col("moved") / F.col("amounts")) / (F.col("amounts") - 1)
    return totals.join(F.broadcast(moments), "slot").select(
        "customer_id", "slot", "member.*", "churned_next",
        F.col("amount").alias("total_amount"),
        F.when(F.col("amounts") > 0, F.col("amount") / F.col("amounts")).alias("avg_amount"),
        F.col("amounts").alias("transaction_count"),
        F.when(F.col("amounts") > 1, F.sqrt(F.greatest(variance, F.lit(0.0)))).alias("amount_std"),
        days_between("_last_ts", F.col("as_of")).alias("days_since_last_transaction"),
        F.when(F.col("records") > 0, F.coalesce("commonest_type", F.lit(rollups.DEFAULT_TRANSACTION_TYPE))).alias("most_frequent_type"),
        F.col("merchants").alias("unique_merchants"),
        F.col("tickets").alias("total_tickets"),
        F.when(F.col("timed") > 0, F.col("hours") / F.col("timed")).alias("avg_resolution_time"),
        F.when(F.col("rated") > 0, F.col("stars") / F.col("rated")).alias("avg_satisfaction"),
    )


def slot_quantiles(rows: DataFrame, columns: list[str], p: float, n_slots: int) -> DataFrame:
    """(slot, column...) with the exact quantile of each column in each slot; null without values."""
    found = []
    for start in range(0, n_slots, SNAPSHOTS_PER_PASS):
        slots = range(start, min(n_slots, start + SNAPSHOTS_PER_PASS))
        apart = {f"{c}_{s}": F.when(F.col("slot") == s, F.col(c)) for s in slots for c in columns}
        got = exact_quantiles(rows.where(F.col("slot").between(slots[0], slots[-1])).select(*[v.alias(k) for k, v in apart.items()]), {k: [p] for k in apart})
        found += [(s, *[got[(f"{c}_{s}", p)] for c in columns]) for s in slots]
    return rows.sparkSession.createDataFrame(found, ", ".join(["slot int", *[f"{c}_quantile double" for c in columns]]))


def add_slot_codes(rows: DataFrame) -> DataFrame:
    """Sorted codes of the categories, each snapshot with a dictionary of its own."""
    for c in ENCODED_COLUMNS:
        values = rows.where(F.col(c).isNotNull()).groupBy("slot", c).agg(F.lit(1).alias("one"))
        codes = values.select("slot", c, (F.row_number().over(Window.partitionBy("slot").orderBy(c)) - 1).cast("long").alias(f"{c}_encoded"))
        rows = join_small(rows, codes, ["slot", c], "left")
    return rows


@dataclass
class FeatureHistory:
    """The rows of all snapshots, and what to release once they are written."""

    rows: DataFrame
    cached: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


def point_in_time_features(accounts: DataFrame, transactions: DataFrame, tickets: DataFrame) -> FeatureHistory:
    """(snapshot_id, the 28 feature columns, churned_next) of every customer in every snapshot.

    Medians, codes and the spend cutoff come from each snapshot alone, facts
    from what was delivered until then. ``churned_next`` is the label in the
    next snapshot, null if the customer isn't in it or there is none.
    """
    ids = snapshot_ids(accounts)
    times = [snapshot_time(i) for i in ids]
    n = len(ids)
    latest = as_of_literal(times[-1]) if ids else F.lit(None).cast("timestamp_ntz")
    slot = first_slot_at(F.col("loaded_at"), times).alias("slot")
    seen = transactions.where(F.col("loaded_at") <= latest)
    tx = rollups.distinct_transactions(seen, [*rollups.TRANSACTION_FIELDS, "loaded_at"]).select(
        "customer_id", slot, "amount", "transaction_ts", "transaction_type", "merchant_category").persist(StorageLevel.MEMORY_AND_DISK)
    tk = rollups.distinct_tickets(tickets.where(F.col("loaded_at") <= latest), [*rollups.TICKET_FIELDS, "loaded_at"]).select(
        "customer_id", slot, "ticket_ts", "resolution_time_hours", "satisfaction_score")
    places = accounts.sparkSession.createDataFrame(list(zip(ids, range(n))), "snapshot_id string, slot int")
    medians = slot_quantiles(accounts.join(F.broadcast(places), "snapshot_id").select("slot", *IMPUTED_COLUMNS), list(IMPUTED_COLUMNS), 0.5, n)
    carried = carried_forward(snapshot_rows(accounts, ids), [*transaction_news(tx, n), ticket_news(tk)], times)
    imputed = carried.join(F.broadcast(medians), "slot")
    for c in IMPUTED_COLUMNS:
        imputed = imputed.withColumn(c, F.coalesce(F.col(c).cast("double"), F.col(f"{c}_quantile"))).drop(f"{c}_quantile")
    filled = features.fill_defaults(imputed.withColumn("age", clamp("age", *AGE_BOUNDS))).persist(StorageLevel.MEMORY_AND_DISK)
    cutoffs = slot_quantiles(filled.select("slot", "total_amount"), ["total_amount"], features.HIGH_VALUE_QUANTILE, n)
    derived = add_slot_codes(filled).join(F.broadcast(cutoffs), "slot").join(F.broadcast(places), "slot").select(
        "*", features.income_per_product(), features.amount_per_transaction(), features.tickets_per_tenure(),
        features.is_high_value(F.col("total_amount_quantile")), features.is_recent_customer(), features.has_complaints())
    return FeatureHistory(derived.select("snapshot_id", *FEATURE_COLUMNS, "churned_next"), [tx, filled])
