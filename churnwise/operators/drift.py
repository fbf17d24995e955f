"""How far distributions move from one snapshot to the next.

Rows are first counted per distinct value, which is combined before the
shuffle. Cumulative shares need the values in order, but no global sort: a
value's logarithm names its bucket, buckets are ordered among each other, and
only the values of one bucket are sorted together.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buckets for each time a value grows by a factor of e.
BUCKETS = 256
DECIMALS = 9


def value_counts(rows: DataFrame, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """(slot, column_name, number, text, n): how many rows hold each value; missing numbers are 0."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.round(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), DECIMALS).alias("number"), F.lit(None).cast("string").alias("text")) for c in numbers]
    cells += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in texts]
    return rows.select("slot", F.inline(F.array(*cells))).groupBy("slot", "column_name", "number", "text").agg(F.count(F.lit(1)).alias("n"))


def distribution_drift(rows: DataFrame, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """(slot, column_name, from_mean, to_mean, distance) of every ``slot`` against the next.

    For numbers the distance is the greatest difference between both cumulative
    shares, for texts half the summed difference between the shares of each
    value. Both are 0 for equal distributions and 1 for ones without overlap.
    Slots are numbered without gaps; a missing text is a value like any other.
    """
    counts = value_counts(rows, numbers, texts)
    nothing = F.lit(0).cast("long")
    roles = F.array(
        F.struct(F.col("slot").alias("pair"), F.col("n").alias("before"), nothing.alias("after")),
        F.struct((F.col("slot") - 1).alias("pair"), nothing.alias("before"), F.col("n").alias("after")))
    key = ["pair", "column_name"]
    both = counts.select("column_name", "number", "text", F.inline(roles)).groupBy(*key, "number", "text").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    mean = lambda side: F.sum(F.col("number") * F.col(side)) / F.col(f"all_{side}")
    bucket = F.floor(F.signum("number") * F.log1p(F.abs("number")) * BUCKETS)
    sizes = both.groupBy(*key).agg(F.sum("before").alias("all_before"), F.sum("after").alias("all_after")).where("all_before > 0 AND all_after > 0")
    # one row for each pair of slots and column
    cells = both.join(F.broadcast(sizes), key).withColumn("bucket", bucket)
    totals = cells.groupBy(*key, "bucket").agg(F.sum("before").alias("b"), F.sum("after").alias("a"))
    earlier = Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key, "bucket", *[F.coalesce(F.sum(c).over(earlier), nothing).alias(f"{c}_below") for c in "ba"])
    within = Window.partitionBy(*key, "bucket").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda side, below: (F.col(below) + F.sum(side).over(within)) / F.col(f"all_{side}")
    numeric = cells.where(F.col("number").isNotNull()).join(offsets, [*key, "bucket"])
    gaps = numeric.withColumn("gap", F.abs(share("before", "b_below") - share("after", "a_below")))
    moved = gaps.groupBy(*key, "all_before", "all_after").agg(mean("before").alias("from_mean"), mean("after").alias("to_mean"), F.max("gap").alias("distance"))
    apart = F.abs(F.col("before") / F.col("all_before") - F.col("after") / F.col("all_after"))
    missing = F.lit(None).cast("double")
    texts_moved = cells.where(F.col("column_name").isin(*texts)).groupBy(*key).agg((F.sum(apart) / 2).alias("distance")).select(*key, missing.alias("from_mean"), missing.alias("to_mean"), "distance")
    return moved.select(*key, "from_mean", "to_mean", "distance").unionByName(texts_moved).withColumnRenamed("pair", "slot")
