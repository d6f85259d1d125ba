"""The nightly run: load, check, build, check again, publish, then write insights.

Every stage reads only what the one before it stored: the marts see loaded rows, not raw files, and the insights see the
published context.  A failing check stops the marts behind the checked table and nothing else.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerline.models import ClientFactory
from ledgerline.operators import quality
from ledgerline.plans.insight_runs import InsightRun, run_insights
from ledgerline.plans.published import published_context
from ledgerline.plans.warehouse import blocked_marts, build_marts, mart_checks, publish_marts, staging_tables
from ledgerline.schemas import LEDGER_TABLES
from ledgerline.sources import Ledger
from ledgerline.sources.bulk_load import bulk_load
from ledgerline.sources.insight_log import InsightLog
from ledgerline.sources.versioned import VersionedTables, new_version


@dataclass
class NightlyRun:
    """What a run loaded, found and published.  ``insights`` is None when the context was not published."""

    loaded: DataFrame
    checks: DataFrame
    marts: DataFrame
    insights: InsightRun | None


def nightly_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    log: InsightLog,
    client_factory: ClientFactory,
    run_id: str,
    run_time: dt.datetime,
) -> NightlyRun:
    """Runs all stages from the raw files in ``source_dir``.

    A repeated run publishes equal marts, and with the same run id it asks the model nothing and appends no insight.
    """
    raw, store, version = VersionedTables(spark, f"{warehouse_dir}/raw"), VersionedTables(spark, warehouse_dir), new_version()
    loaded = bulk_load(spark, source_dir, raw.root)
    ledger = Ledger(spark, raw.root, raw.read_all(LEDGER_TABLES))
    with ThreadPoolExecutor(max_workers=1) as pool:
        sources = {name: ledger.table(name) for name in LEDGER_TABLES}
        source_report = pool.submit(lambda: spark.read.parquet(store.write("source_checks", quality.quality_report(sources), version, layer="_work")))
        paths = build_marts(store, ledger, version)
        written = {name: spark.read.parquet(path) for name, path in paths.items()}
        built_report = spark.read.parquet(store.write("mart_checks", mart_checks(written, staging_tables(ledger)), version, layer="_work"))
        checks = source_report.result().unionByName(built_report)
    blocked = blocked_marts(quality.failing_tables(checks))
    marts = publish_marts(store, paths, version, blocked)
    insights = None
    if "mart_ai_context" not in blocked:
        insights = run_insights(published_context(store), client_factory, log, run_id, run_time)
    return NightlyRun(loaded, checks, marts, insights)
