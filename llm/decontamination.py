"""Benchmark decontamination: find the documents that hold passages of test items.

The n-grams of a benchmark are few, so a hash set of them is sent to every task
and meets the windows of each training document where it is read. The windows
that it lets through are verified by their words and grouped by document; all
others never leave their task. Everything runs as DataFrame functions.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case. A window is WINDOW words of an item; a shorter item is one window as a
whole, and an item without words has none. Null texts have no words. Every
input row gives one report row, also repeated rows and null ids.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.corpus import read_table

WINDOW = 10
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: With more distinct benchmark windows than this, all windows are joined by
#: shuffling instead of being looked up in a set that travels with the plan.
SET_WINDOWS = 100_000


def words_of(text: Column) -> Column:
    """The normalised words of a text; none for null."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def windows_of(words: Column, size: int | Column) -> Column:
    """(start, size) of each run of ``size`` words."""
    n = F.lit(size) if isinstance(size, int) else size
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), n.alias("size")))


def phrase(words: Column, window: Column) -> Column:
    return F.array_join(F.slice(words, window["start"], window["size"]), " ")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct windows of a benchmark: phrase, size, hash, and the items that hold it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    size = F.least(F.size("words"), F.lit(window))
    spans = items.where(F.size("words") > 0).select("item_id", "words", F.explode(windows_of(F.col("words"), size)).alias("span"))
    phrases = spans.select("item_id", phrase(F.col("words"), F.col("span")).alias("phrase"), F.col("span.size").alias("size"))
    return phrases.groupBy("phrase", "size").agg(F.collect_set("item_id").alias("item_ids")).withColumn("hash", F.xxhash64(F.split("phrase", " ")))


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of (doc_id, text): n_words, n_hit words inside benchmark windows, and the items hit."""
    windows = benchmark_windows(benchmark, window)
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]  # at most ``window`` of them
    known = [r["hash"] for r in windows.select("hash").limit(SET_WINDOWS + 1).collect()]
    words = F.col("words")
    spans = reduce(F.concat, [windows_of(words, n) for n in sorted(sizes)], F.array().cast("array<struct<start int, size int>>"))
    if len(known) <= SET_WINDOWS:
        spans = F.filter(spans, lambda s: F.xxhash64(F.slice(words, s["start"], s["size"])).isin(known))
        windows = F.broadcast(windows)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
    found = rows.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.transform(spans, lambda s: s.withField("phrase", phrase(words, s))).alias("spans"))
    hits = found.select("row", "doc_id", "n_words", F.explode_outer("spans").alias("span")).select("row", "doc_id", "n_words", "span.start", "span.phrase")
    verified = hits.join(windows.select("phrase", "size", "item_ids"), "phrase", "left")
    covered = F.when(F.col("size").isNotNull(), F.sequence(F.col("start"), F.col("start") + F.col("size") - 1))
    return (
        verified.withColumn("covered", covered)
        .groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            F.size(F.array_distinct(F.flatten(F.collect_set("covered")))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("items"),
        )
        .drop("row")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` without any benchmark window."""
    key = F.xxhash64(F.col("doc_id").cast("string"), F.col("text"))
    keyed = docs.select(key.alias("doc_id"), "text")
    dirty = contamination_report(keyed, benchmark, window).where("n_hit > 0").select(F.col("doc_id").alias("key")).distinct()
    return docs.select(F.struct("*").alias("row"), key.alias("key")).join(dirty, "key", "left_anti").select("row.*")


def report_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark items."""
    report = contamination_report(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
