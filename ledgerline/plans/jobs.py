"""Entry points of the form ``job(spark, data_dir) -> DataFrame``.

Each job opens the source tables of one data folder under their declared
schemas and runs one operator or report over the whole tables.  These are the
functions a scheduler or notebook calls; the operators themselves take
DataFrames and know nothing about paths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import utc_month
from ledgerline.models import ClientFactory, stub_client_factory
from ledgerline.operators import context as ctx
from ledgerline.operators import generation, ledger, prompts, quality, serving, telemetry
from ledgerline.operators import alerts, drivers
from ledgerline.operators import dimensions as dims
from ledgerline.operators import enrich
from ledgerline.operators import marts
from ledgerline.operators import staging as stg
from ledgerline.plans import insight_runs, published, warehouse
from ledgerline.plans.martset import MartSet
from ledgerline.sources import Ledger, insight_log, table_path
from ledgerline.sources.bulk_load import bulk_load
from ledgerline.sources.versioned import VersionedTables, new_version
from ledgerline.sources.workspace import new_work_dir
from ledgerline.streaming.service_metrics import SERVICE_METRICS_SCHEMA, start_service_metrics


# --------------------------------------------------------------------------- staging and dimensions


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.stg_users(Ledger(spark, data_dir).users)


def stg_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.stg_accounts(Ledger(spark, data_dir).accounts)


def stg_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.stg_categories(Ledger(spark, data_dir).categories)


def stg_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.stg_merchants(Ledger(spark, data_dir).merchants)


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.stg_transactions(Ledger(spark, data_dir).transactions)


def stg_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.stg_budgets(Ledger(spark, data_dir).budgets)


def stg_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.stg_account_balances(Ledger(spark, data_dir).account_balances)


def stg_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.stg_holdings(Ledger(spark, data_dir).holdings)


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.dim_user(Ledger(spark, data_dir).users)


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.dim_category(Ledger(spark, data_dir).categories)


def reference_data(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Ledger(spark, data_dir)
    return dims.reference_data(src.categories, src.merchants)


# --------------------------------------------------------------------------- marts


def transactions_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Ledger(spark, data_dir)
    return enrich.transactions_enriched(src.transactions, src.accounts, src.categories)


def monthly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return MartSet(Ledger(spark, data_dir)).spending


def monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return MartSet(Ledger(spark, data_dir)).cashflow


def net_worth_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return MartSet(Ledger(spark, data_dir)).net_worth


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return MartSet(Ledger(spark, data_dir)).variance


def over_budget_report(spark: SparkSession, data_dir: str) -> DataFrame:
    m = MartSet(Ledger(spark, data_dir))
    return marts.over_budget_report(m.variance, m.ledger.categories)


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return MartSet(Ledger(spark, data_dir)).peers


# --------------------------------------------------------------------------- context parts
#
# Each of these reads both the cashflow mart (for the global latest month) and
# another mart, so the shared pre-aggregate is written once and reused.


def _shared(spark: SparkSession, data_dir: str) -> MartSet:
    return MartSet(Ledger(spark, data_dir), materialize=True)


def latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctx.latest_month(MartSet(Ledger(spark, data_dir)).cashflow)


def latest_month_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared(spark, data_dir)
    return ctx.latest_month_slice(m.spending, m.latest, "txn_month")


def user_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctx.user_latest_month(MartSet(Ledger(spark, data_dir)).cashflow)


def over_budget_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared(spark, data_dir)
    return ctx.over_budget_summary(m.variance, m.ledger.categories, m.latest)


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared(spark, data_dir)
    return ctx.category_breakdown(m.spending, m.latest)


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared(spark, data_dir)
    return ctx.top_category(m.spending, m.latest)


def net_worth_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctx.net_worth_change(MartSet(Ledger(spark, data_dir)).net_worth)


def spend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctx.spend_series(MartSet(Ledger(spark, data_dir)).cashflow)


def user_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """The context, written as the ai-layer table of a fresh work folder and read back."""
    m = _shared(spark, data_dir)
    path = f"{m.work_dir}/ai_layer/mart_ai_context"
    m.context.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- serving


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    m = MartSet(Ledger(spark, data_dir))
    return serving.user_summary(m.ledger.users, m.cashflow, m.net_worth)


def cashflow_series(spark: SparkSession, data_dir: str) -> DataFrame:
    m = MartSet(Ledger(spark, data_dir))
    return serving.cashflow_series(m.ledger.users, m.cashflow)


def spending_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared(spark, data_dir)
    return serving.spending_latest(m.ledger.users, m.cashflow, m.spending)


def net_worth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    m = MartSet(Ledger(spark, data_dir))
    return serving.net_worth_series(m.ledger.users, m.net_worth)


def peer_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    m = MartSet(Ledger(spark, data_dir))
    return serving.peer_latest(m.ledger.users, m.peers)


def context_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All context rows in user order (the lookup without an id list)."""
    return serving.context_lookup(user_context(spark, data_dir))


def user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the askers of the chat questions, unknown and invalid ids included."""
    src = Ledger(spark, data_dir)
    return serving.user_lookup(src.users, src.chat_questions)


# --------------------------------------------------------------------------- quality


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insights without a period month."""
    return quality.check_not_null(Ledger(spark, data_dir).insights, "period_month")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated transaction ids."""
    return quality.check_unique(Ledger(spark, data_dir).transactions, "transaction_id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction directions outside debit and credit."""
    return quality.check_accepted_values(Ledger(spark, data_dir).transactions, "direction", schemas.DIRECTIONS)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions naming an account that does not exist."""
    src = Ledger(spark, data_dir)
    return quality.check_relationships(src.transactions, "account_id", src.accounts, "account_id")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (transaction_id, txn_ts) pairs."""
    return quality.check_unique_combination(Ledger(spark, data_dir).transactions, ["transaction_id", "txn_ts"])


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Ledger(spark, data_dir)
    names = {r.table for r in quality.declared_rules()}
    return quality.check_constraints({n: src.table(n) for n in names})


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Ledger(spark, data_dir)
    return quality.quality_report({n: src.table(n) for n in schemas.LEDGER_TABLES})


# --------------------------------------------------------------------------- ledger accounting


def latest_ledger_month(src: Ledger) -> dt.date:
    """The month of the newest transaction (one scalar read on the driver)."""
    row = src.transactions.agg(F.max("txn_ts").alias("ts")).select(utc_month(F.col("ts")).alias("m")).first()
    if row is None or row["m"] is None:
        raise ValueError("the ledger has no transactions")
    return row["m"]


def month_spine(spark: SparkSession, data_dir: str, end_month: dt.date | None = None, n: int = 24) -> DataFrame:
    """Every account crossed with the last ``n`` months up to ``end_month`` (default: the ledger's last month)."""
    src = Ledger(spark, data_dir)
    end = end_month or latest_ledger_month(src)
    return ledger.month_spine(src.accounts.select("account_id"), "account_id", end, n)


def account_monthly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.account_monthly_flow(Ledger(spark, data_dir).transactions)


def balance_rollforward(spark: SparkSession, data_dir: str, end_month: dt.date | None = None) -> DataFrame:
    src = Ledger(spark, data_dir)
    end = end_month or latest_ledger_month(src)
    flows = ledger.account_monthly_flow(src.transactions)
    return ledger.balance_rollforward(src.accounts, src.account_balances, flows, end)


def checking_balance_reconciliation(spark: SparkSession, data_dir: str, end_month: dt.date | None = None) -> DataFrame:
    src = Ledger(spark, data_dir)
    rolled = balance_rollforward(spark, data_dir, end_month)
    return ledger.checking_balance_reconciliation(src.accounts, src.account_balances, rolled)


def portfolio_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.portfolio_balance(Ledger(spark, data_dir).holdings)


def portfolio_balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Ledger(spark, data_dir)
    return ledger.portfolio_balance_reconciliation(src.accounts, src.account_balances, ledger.portfolio_balance(src.holdings))


def budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    m = MartSet(Ledger(spark, data_dir))
    return ledger.budget_allocation(m.cashflow, m.ledger.categories)


def spend_cashflow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared(spark, data_dir)
    return ledger.spend_cashflow_reconciliation(m.cashflow, m.spending)


# --------------------------------------------------------------------------- telemetry


def span_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.span_metrics(Ledger(spark, data_dir).spans)


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.request_rate(Ledger(spark, data_dir).spans)


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.error_rate(Ledger(spark, data_dir).spans)


def latency_p95_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.latency_p95_service(Ledger(spark, data_dir).spans)


def latency_p95_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.latency_p95_endpoint(Ledger(spark, data_dir).spans)


def service_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metrics stream over the span files to completion and read its sink."""
    work = new_work_dir(spark, "service-metrics")
    # As a pattern the path may be one file or a folder of part files; a plain path has to be a folder.
    query = start_service_metrics(spark, table_path(data_dir, "{spans}"), f"{work}/output", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(SERVICE_METRICS_SCHEMA).parquet(f"{work}/output")


# --------------------------------------------------------------------------- prompts and model calls


def prompt_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.prompt_monthly(_shared(spark, data_dir).context)


def prompt_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.prompt_anomaly(_shared(spark, data_dir).context)


def prompt_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.prompt_recommendation(_shared(spark, data_dir).context)


def prompt_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared(spark, data_dir)
    return prompts.prompt_chat(m.ledger.chat_questions, m.context)


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return generation.spend_anomalies(_shared(spark, data_dir).context)


def batch_generate(spark: SparkSession, data_dir: str, client_factory: ClientFactory | None = None) -> DataFrame:
    """Monthly prompts sent to the model (the offline stub by default), written once."""
    m = _shared(spark, data_dir)
    factory = client_factory or stub_client_factory()
    return generation.batch_generate(
        prompts.prompt_monthly(m.context), factory, prompts.INSIGHT_SYSTEM_PROMPT, f"{m.work_dir}/calls"
    )


def chat_answers(spark: SparkSession, data_dir: str, client_factory: ClientFactory | None = None) -> DataFrame:
    """Answers to every valid chat question (the offline stub by default); nothing stored."""
    m = _shared(spark, data_dir)
    factory = client_factory or stub_client_factory()
    return insight_runs.chat_answers(m.ledger.chat_questions, m.context, factory, "chat", m.work_dir).answers


# --------------------------------------------------------------------------- sources and the warehouse


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions under their declared schema, repeats included."""
    return Ledger(spark, data_dir).transactions


def source_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return bulk_load(spark, data_dir, new_work_dir(spark, "bulk-load"))


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.warehouse_build(spark, data_dir, new_work_dir(spark, "warehouse"))


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All checks of staging tables, marts and insights, over marts built for it."""
    src = Ledger(spark, data_dir)
    paths = warehouse.build_marts(VersionedTables(spark, new_work_dir(spark, "mart-checks")), src, new_version())
    written = {name: spark.read.parquet(path) for name, path in paths.items()}
    return warehouse.mart_checks(written, warehouse.staging_tables(src), insights_view(spark, data_dir))


def user_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the marts, whatever the checks say, and answers from them for every user."""
    path = new_work_dir(spark, "dashboard")
    warehouse.warehouse_build(spark, data_dir, path, enforce_checks=False)
    return published.dashboard(VersionedTables(spark, path))


def mart_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.mart_quality_report(spark, data_dir, new_work_dir(spark, "mart-checks"))


def insights_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return insight_log.insights_view(spark, table_path(data_dir, "insights"))


def budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Ledger(spark, data_dir)
    return alerts.budget_alerts(src.budgets, src.transactions, src.accounts, src.categories)


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.trace_summary(Ledger(spark, data_dir).spans)


def portfolio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Ledger(spark, data_dir)
    return ledger.portfolio_performance(src.holdings, src.accounts)


def merchant_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Ledger(spark, data_dir)
    return marts.merchant_spend(src.transactions, src.merchants)


def spend_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups and merchants behind the change of each user's spend."""
    src = Ledger(spark, data_dir)
    return drivers.spend_drivers(src.transactions, src.accounts, src.categories, src.merchants)


def insights_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return insight_log.latest_insights(insight_log.insights_view(spark, table_path(data_dir, "insights")))


def balance_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.balance_snapshot_gaps(Ledger(spark, data_dir).account_balances)
