"""Cleaning of the customer snapshot.

``clean_customers`` runs, in this order: median imputation of age and income
(medians over every snapshot row, repeated customers included), keep the
first row per customer in file order, clamp age to [18, 80], and add sorted
integer codes for account_type and location. Ten columns become twelve.

The learned state -- the two medians and the code dictionaries -- is returned
alongside the cleaned rows so a job can store it with the model and scoring
never re-learns it from a subset.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import clamp
from churnwise.operators.joins import join_small
from churnwise.operators.quantiles import approx_quantiles, exact_quantiles
from churnwise.sources.schemas import CUSTOMER_SOURCE_COLUMNS

IMPUTED_COLUMNS = ("age", "income")
ENCODED_COLUMNS = ("account_type", "location")
AGE_BOUNDS = (18, 80)
# Upper bound on a code dictionary that may be broadcast to every task.
DICTIONARY_BROADCAST_ROWS = 1_000_000


def column_medians(
    snapshot: DataFrame,
    columns: Sequence[str] = IMPUTED_COLUMNS,
    approximate: bool = False,
    accuracy: int = 10_000,
) -> dict[str, float | None]:
    """Median of each column over all rows (nulls ignored).

    Exact by default (distributed rank search); ``approximate=True`` uses the
    quantile sketch instead, for inputs where one extra pass matters.
    """
    requests = {c: [0.5] for c in columns}
    if approximate:
        got = approx_quantiles(snapshot, requests, accuracy)
    else:
        got = exact_quantiles(snapshot, requests)
    return {c: got[(c, 0.5)] for c in columns}


def impute_median(snapshot: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill nulls of each column in ``medians`` with its median; the columns
    become doubles. A column whose median is None stays as it is."""
    out = snapshot
    for c, m in medians.items():
        filled = F.col(c).cast("double")
        if m is not None:
            filled = F.coalesce(filled, F.lit(float(m)))
        out = out.withColumn(c, filled)
    return out


def dedupe_keep_first(rows: DataFrame, key: str = "customer_id", order: str = "line_no") -> DataFrame:
    """Keep the row with the lowest ``order`` value per ``key``.

    An aggregation (``min_by`` over the whole row) rather than a ranking
    window: it combines map-side, so a key repeated many times costs one
    partial row per task in the shuffle instead of landing whole in one
    task, and the result comes out hash-partitioned by ``key`` for the joins
    that follow.
    """
    others = [c for c in rows.columns if c != key]
    picked = rows.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order)).alias("_first"))
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in others]).select(*rows.columns)


def clip_range(rows: DataFrame, column: str = "age", bounds: tuple[int, int] = AGE_BOUNDS) -> DataFrame:
    """Clamp ``column`` into ``bounds``; nulls stay null."""
    low, high = bounds
    return rows.withColumn(column, clamp(column, low, high))


def label_encode_dictionary(rows: DataFrame, columns: Sequence[str] = ENCODED_COLUMNS) -> DataFrame:
    """Sorted code dictionaries: (column_name, value, code).

    Codes run 0..k-1 in ascending order of the stored values, compared by
    code point; case, spaces and Unicode form keep values apart. Nulls get no
    code. Distinct values are found with a distributed aggregation; only the
    small per-column value lists are ranked.
    """
    pairs = rows.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns
        ])).alias("p")
    ).select("p.*").where(F.col("value").isNotNull()).distinct()
    rank = Window.partitionBy("column_name").orderBy("value")
    return pairs.withColumn("code", (F.row_number().over(rank) - 1).cast("long"))


def apply_label_codes(
    rows: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str] = ENCODED_COLUMNS,
    broadcast_rows: int = DICTIONARY_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``<column>_encoded`` for each column; null and unknown values give
    null. Each dictionary is joined with a size check before broadcasting."""
    out = rows
    entries = dictionary.count()
    for c in columns:
        codes = dictionary.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_{c}_value"), F.col("code").alias(f"{c}_encoded")
        )
        out = join_small(
            out, codes, F.col(c) == F.col(f"_{c}_value"), "left",
            max_rows=broadcast_rows, known_rows=entries,
        ).drop(f"_{c}_value")
    return out


@dataclass
class CleanResult:
    """Cleaned customers with the state learned while cleaning them."""

    customers: DataFrame
    medians: dict[str, float | None]
    dictionary: DataFrame


def clean_customers(
    snapshot: DataFrame,
    approximate_medians: bool = False,
    persist_dictionary: bool = True,
) -> CleanResult:
    """Impute -> keep first per key -> clamp age -> encode; 12 columns."""
    source = snapshot.select(*CUSTOMER_SOURCE_COLUMNS, "line_no")
    medians = column_medians(source, IMPUTED_COLUMNS, approximate=approximate_medians)
    first = dedupe_keep_first(impute_median(source, medians))
    dictionary = label_encode_dictionary(first)
    if persist_dictionary:
        dictionary = dictionary.cache()
    clipped = clip_range(first, "age", AGE_BOUNDS)
    encoded = apply_label_codes(clipped, dictionary)
    ordered = encoded.select(
        *CUSTOMER_SOURCE_COLUMNS, *[f"{c}_encoded" for c in ENCODED_COLUMNS]
    )
    return CleanResult(ordered, medians, dictionary)
