"""Physical-plan properties that keep the jobs scalable.

No plan evaluates Python per row, none builds a cartesian product, every
window is partitioned, and filters on users reach the Parquet scans.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import serving
from ledgerline.operators.enrich import distinct_transactions
from ledgerline.plans import jobs
from ledgerline.plans.martset import MartSet
from ledgerline.sources import Ledger
from ledgerline.sources.bulk_load import load_table

PLANNED = [
    "transactions_enriched", "monthly_spending", "monthly_cashflow", "net_worth_monthly", "budget_variance",
    "peer_comparison", "over_budget_report", "latest_month_slice", "over_budget_summary", "category_breakdown",
    "top_category", "net_worth_change", "spend_series", "user_summary", "cashflow_series", "spending_latest",
    "net_worth_series", "peer_latest", "prompt_monthly", "prompt_chat", "spend_anomalies", "quality_report",
    "check_constraints", "account_monthly_flow", "portfolio_balance", "portfolio_balance_reconciliation",
    "budget_allocation", "merchant_spend", "spend_drivers", "insights_latest", "balance_snapshot_gaps", "span_metrics", "request_rate", "error_rate", "latency_p95_service", "latency_p95_endpoint",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[-1]


@pytest.mark.parametrize("name", PLANNED)
def test_plan_is_scalable(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    for partition_spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", text):
        assert partition_spec.strip(), "a window without partitionBy runs in one task"


def test_user_filter_reaches_the_scan(spark, sf0001):
    cashflow = MartSet(Ledger(spark, sf0001)).cashflow
    text = plan_text(serving.user_scope(cashflow, [10000001, 10000002]))
    assert re.search(r"PushedFilters: \[[^\]]*In\(user_id", text)


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.net_worth_monthly(spark, sf0001))
    assert "ReadSchema: struct<account_id:bigint,user_id:bigint>" in text
    assert "account_type" not in text


@pytest.mark.parametrize("name", ["net_worth_change", "spend_series"])
def test_ranked_windows_are_partitioned_by_user(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    specs = re.findall(r"Window \[.*?\], \[(.*?)\], \[", text)
    assert specs and all(s.startswith("user_id") for s in specs)


def shuffles_when_loading(spark, path):
    """The columns of each shuffle of a load in which nothing is small enough to be sent to all tasks."""
    src = Ledger(spark, path)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with contextlib.redirect_stdout(io.StringIO()) as out:
            load_table(src.transactions, "transactions", {t: src.table(t) for t in ("accounts", "categories", "merchants")}).checked.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", out.getvalue())


def test_loading_shuffles_whole_rows_at_most_twice(spark, sf0001):
    shuffled = shuffles_when_loading(spark, sf0001)
    assert len(shuffled) > 4
    assert sum("description" in columns for columns in shuffled) <= 2


def test_loading_shuffles_whole_rows_once(spark, sf0001):
    assert sum("description" in columns for columns in shuffles_when_loading(spark, sf0001)) == 1


def test_distinct_transactions_stay_in_all_parts(spark):
    rows = spark.range(2000).select(F.expr("id div 2").alias("transaction_id"), F.lit(1).alias("amount"))
    found = distinct_transactions(rows).groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert len(found) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(r["count"] for r in found) == 1000
