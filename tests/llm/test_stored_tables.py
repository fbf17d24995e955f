"""Settings that the corpus operators use for single jobs."""

from llm.corpus import gathered, small_batches, stored

BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_session_settings_come_back(spark):
    before = spark.conf.get(BATCH), spark.conf.get(CLEANUP)
    try:
        with small_batches(spark):
            assert spark.conf.get(BATCH) == "8m"
            raise ValueError
    except ValueError:
        pass
    counts = spark.range(100).selectExpr("id % 7 AS k").groupBy("k").count()
    assert sorted(stored(counts, "counts").collect()) == sorted(counts.collect())
    assert sorted(gathered(counts)["k"].to_pylist()) == list(range(7))
    assert (spark.conf.get(BATCH), spark.conf.get(CLEANUP)) == before
