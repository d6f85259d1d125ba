"""Checks of built marts, JDBC key ranges, and join plans when small tables are not broadcast by size."""

from __future__ import annotations

import uuid

import pytest

from ledgerline.operators import quality
from ledgerline.plans import jobs
from tests.test_plans import plan_text


def test_mart_report_passes_on_built_marts(spark, sf0001):
    report = jobs.mart_quality_report(spark, sf0001).collect()
    assert len(report) == len(quality.MART_CHECKS) and all(r["passed"] for r in report)


def test_mart_report_names_damaged_marts(spark):
    # Deliberately damaged marts: an unknown status and a repeated user-month.
    variance = spark.createDataFrame([(1, "over"), (2, "lost")], "budget_id long, status string")
    cashflow = spark.createDataFrame([(1, "2026-01-01"), (1, "2026-01-01"), (1, "2026-02-01")], "user_id long, txn_month string")
    tables = {"fct_budget_variance": variance, "fct_monthly_cashflow": cashflow}
    report = quality.quality_report(tables, [c for c in quality.MART_CHECKS if c.table in tables]).collect()
    failed = {(r["table_name"], r["check_name"]): r["failures"] for r in report if not r["passed"]}
    assert failed == {("fct_budget_variance", "accepted_values"): 1, ("fct_monthly_cashflow", "unique_combination"): 1}


@pytest.mark.parametrize("name", ["peer_comparison", "transactions_enriched", "monthly_spending"])
def test_no_shuffle_on_band_or_category(spark, sf0001, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(getattr(jobs, name)(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in text.splitlines() if "SortMergeJoin" in line or "ShuffledHashJoin" in line]
    assert joins and not any("category_id" in j or "income_band" in j or "group_id" in j for j in joins)


def test_enrichment_deduplicates_by_hash(spark, sf0001):
    text = plan_text(jobs.transactions_enriched(spark, sf0001))
    assert "HashAggregate" in text and "SortAggregate" not in text
