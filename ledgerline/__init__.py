"""ledgerline: household-finance analytics on Spark.

The package turns a raw banking ledger (users, accounts, transactions, budgets,
balance snapshots, holdings) into monthly marts, a one-row-per-user context for
language-model insights, data-quality reports, balance roll-forwards and
service-telemetry metrics.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own DataFrame API, so Catalyst plans, prunes and
pushes filters down into the Parquet scans.

Layout:

* ``ledgerline.sources``    reading and writing tables (Parquet, JDBC, the insight log)
* ``ledgerline.functions``  column expressions (dates, money rounding, status, text)
* ``ledgerline.operators``  the relational operators (staging, marts, context, ...)
* ``ledgerline.plans``      multi-step jobs (warehouse build, insight runs) and
                            ``(spark, data_dir)`` entry points
* ``ledgerline.streaming``  Structured Streaming service metrics
"""

__version__ = "0.1.0"
