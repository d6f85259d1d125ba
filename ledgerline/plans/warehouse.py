"""Full refresh of the finance warehouse.

Sources are read under their declared schemas and exposed as staging views, and
every mart is rebuilt from scratch.  Marts are written in the order in which they
read each other, and later ones read the written ones: the raw transactions are
scanned and deduplicated once, and nothing is computed twice.

A mart is published only when no check fails on anything it reads, directly or
through other marts; otherwise its previous published version stays current.  All
marts of a build that pass become current in one step (see
``ledgerline.sources.versioned``), so a reader never meets half a build.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import dimensions as dims
from ledgerline.operators import quality
from ledgerline.operators import staging as stg
from ledgerline.plans.martset import MartSet
from ledgerline.schemas import LEDGER_TABLES
from ledgerline.sources import Ledger
from ledgerline.sources.versioned import VersionedTables, new_version

USERS_PER_BLOCK = 500_000


@dataclass(frozen=True)
class Mart:
    """A mart, its name in a ``MartSet``, and the staging tables and marts it reads."""

    name: str
    layer: str
    part: str
    reads: tuple[str, ...]


# In the order of their dependencies; the marts of one wave read only earlier waves.
WAVES: tuple[tuple[Mart, ...], ...] = (
    (
        Mart("dim_user", "marts", "dim_user", ("stg_users",)),
        Mart("dim_category", "marts", "dim_category", ("stg_categories",)),
        Mart("fct_monthly_spending", "marts", "spending", ("stg_transactions", "stg_accounts", "stg_categories")),
        Mart("fct_monthly_cashflow", "marts", "cashflow", ("stg_transactions", "stg_accounts", "stg_categories")),
        Mart("fct_net_worth_monthly", "marts", "net_worth", ("stg_account_balances", "stg_accounts")),
    ),
    (
        Mart("fct_budget_variance", "marts", "variance", ("stg_budgets", "fct_monthly_spending")),
        Mart("mart_peer_comparison", "ai_layer", "peers", ("dim_user", "fct_monthly_cashflow")),
    ),
    (
        Mart(
            "mart_ai_context",
            "ai_layer",
            "context",
            (
                "dim_user",
                "dim_category",
                "fct_monthly_spending",
                "fct_monthly_cashflow",
                "fct_budget_variance",
                "fct_net_worth_monthly",
                "mart_peer_comparison",
            ),
        ),
    ),
)
# The same marts in report order.
_ORDER = (
    "dim_user",
    "dim_category",
    "fct_monthly_spending",
    "fct_monthly_cashflow",
    "fct_budget_variance",
    "fct_net_worth_monthly",
    "mart_peer_comparison",
    "mart_ai_context",
)
MARTS: tuple[Mart, ...] = tuple(sorted((m for wave in WAVES for m in wave), key=lambda m: _ORDER.index(m.name)))

BUILD_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("published", T.BooleanType()),
    ]
)

STAGING = {
    "stg_users": (stg.stg_users, "users"),
    "stg_accounts": (stg.stg_accounts, "accounts"),
    "stg_categories": (stg.stg_categories, "categories"),
    "stg_merchants": (stg.stg_merchants, "merchants"),
    "stg_transactions": (stg.stg_transactions, "transactions"),
    "stg_budgets": (stg.stg_budgets, "budgets"),
    "stg_account_balances": (stg.stg_account_balances, "account_balances"),
    "stg_holdings": (stg.stg_holdings, "holdings"),
}


def staging_tables(ledger: Ledger) -> dict[str, DataFrame]:
    return {view: build(ledger.table(table)) for view, (build, table) in STAGING.items()}


def register_staging_views(ledger: Ledger) -> None:
    """Expose the staging models as temporary views of the session."""
    for view, df in staging_tables(ledger).items():
        df.createOrReplaceTempView(view)


def upstream(model: str) -> set[str]:
    """The model and everything it reads, directly or through others: marts, staging tables and source tables."""
    if model in STAGING:
        return {model, STAGING[model][1]}
    reads = next(m.reads for m in MARTS if m.name == model)
    return {model}.union(*(upstream(r) for r in reads))


def blocked_marts(failing: Iterable[str]) -> set[str]:
    """The marts that may not be published when a check fails on one of the tables ``failing``."""
    failing = set(failing)
    return {m.name for m in MARTS if upstream(m.name) & failing}


def _mart_frame(m: MartSet, mart: Mart) -> DataFrame:
    if mart.part in ("dim_user", "dim_category"):
        return dims.dim_user(m.ledger.users) if mart.part == "dim_user" else dims.dim_category(m.ledger.categories)
    return getattr(m, mart.part)


def _in_blocks(context: DataFrame, blocks: int) -> DataFrame:
    """The context dealt into folders by user, so that a reader opens only the folder of the user it asks for."""
    blocked = context.withColumn("blocks", F.lit(blocks)).withColumn("block", F.pmod("user_id", F.lit(blocks)).cast("int"))
    return blocked.repartition(blocks, "block").sortWithinPartitions("block", "user_id")


def in_block_of(user_id: int) -> Column:
    """Rows of a published context that can hold ``user_id``; other folders are not read."""
    return F.pmod(F.lit(user_id), F.col("blocks")) == F.col("block")


def build_marts(store: VersionedTables, ledger: Ledger, version: str, max_parallel_jobs: int = 4) -> dict[str, str]:
    """Writes all marts of ``ledger`` as ``version``, not yet current; returns their paths.

    The marts of a wave are computed as concurrent Spark jobs, at most ``max_parallel_jobs`` at a time.
    """
    spark = store.spark
    marts = MartSet(ledger, materialize=True, work_dir=f"{store.root}/_work/version={version}")
    marts.prepare()

    def write(mart: Mart) -> tuple[Mart, str]:
        df = _mart_frame(marts, mart)
        if mart.part != "context":
            return mart, store.write(mart.name, df, version, layer=mart.layer)
        blocks = math.ceil(max(1, ledger.users.count()) / USERS_PER_BLOCK)
        return mart, store.write(mart.name, _in_blocks(df, blocks), version, layer=mart.layer, partition_by=("blocks", "block"))

    paths = {}
    with ThreadPoolExecutor(max_workers=max(1, max_parallel_jobs)) as pool:
        for wave in WAVES:
            for mart, path in pool.map(write, wave):
                paths[mart.name] = path
                marts.keep(mart.part, spark.read.parquet(path))
    return paths


def publish_marts(store: VersionedTables, paths: Mapping[str, str], version: str, blocked: Iterable[str] = ()) -> DataFrame:
    """Makes the marts at ``paths`` current in one step, except those ``blocked``; one report row per mart."""
    blocked = set(blocked)
    rows = {m.name: store.spark.read.parquet(paths[m.name]).count() for m in MARTS}
    store.publish([(m.name, m.layer, version, paths[m.name], rows[m.name]) for m in MARTS if m.name not in blocked])
    return store.spark.createDataFrame([(m.name, m.layer, rows[m.name], m.name not in blocked) for m in MARTS], BUILD_SCHEMA)


def warehouse_build(spark: SparkSession, source_dir: str, warehouse_dir: str, max_parallel_jobs: int = 4, enforce_checks: bool = True) -> DataFrame:
    """Rebuild every mart from ``source_dir`` into ``warehouse_dir``; one report row per mart.

    The source checks run beside the build.  ``enforce_checks=False`` publishes all marts and runs none.
    """
    ledger = Ledger(spark, source_dir)
    register_staging_views(ledger)
    store, version = VersionedTables(spark, warehouse_dir), new_version()
    with ThreadPoolExecutor(max_workers=1) as pool:
        tables = {name: ledger.table(name) for name in LEDGER_TABLES}
        checks = pool.submit(lambda: quality.failing_tables(quality.quality_report(tables)) if enforce_checks else set())
        paths = build_marts(store, ledger, version, max_parallel_jobs)
        return publish_marts(store, paths, version, blocked_marts(checks.result()))


def mart_checks(marts: Mapping[str, DataFrame], staging: Mapping[str, DataFrame], insights: DataFrame | None = None) -> DataFrame:
    """Keys, references, grain and status values of staging tables and written marts, one row per check.

    ``blocked_marts(failing_tables(report))`` names the marts that a failing check stops.
    """
    checks = quality.STAGING_CHECKS + quality.MART_CHECKS + (quality.INSIGHT_CHECKS if insights is not None else ())
    return quality.quality_report({**staging, **marts} | ({} if insights is None else {"mart_ai_insights": insights}), checks)


def mart_quality_report(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Keys, grain and status values of every mart built from ``source_dir``, one row per check.

    The marts are written once to ``work_dir`` and checked there, whether or not their sources would let them be
    published.
    """
    paths = build_marts(VersionedTables(spark, work_dir), Ledger(spark, source_dir), new_version())
    return quality.quality_report({name: spark.read.parquet(path) for name, path in paths.items()}, quality.MART_CHECKS)
