"""churnwise: customer-retention analytics on Spark.

The package turns three raw inputs -- customer account snapshots, transaction
records and support tickets -- into a per-customer feature table, trains and
compares churn classifiers with Spark ML, scores customers, and answers the
run-health and data-lineage questions of the daily job as ordinary table
queries.

Layout:

* ``sources``    -- declared schemas, table readers, CSV, snapshot landing, the
  feature store.
* ``functions``  -- column expressions (strict timestamp parsing, elapsed
  days, safe ratios, flags).
* ``operators``  -- DataFrame -> DataFrame operators: quality checks, cleaning,
  rollups, features, quantiles, modelling, evaluation, scoring, lineage and
  run-log analytics.
* ``plans``      -- the jobs that chain operators and write their outputs, and
  the (spark, data_dir) queries over a folder of input tables.
* ``streaming``  -- Structured Streaming ingest and rollup of transactions.
"""

from churnwise.session import build_session, storage_root

__all__ = ["build_session", "storage_root"]
