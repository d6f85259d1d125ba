"""Schema checks, JDBC range reads, bulk loads, the warehouse build and the quality suites."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import quality, staging
from ledgerline.plans import jobs
from ledgerline.sources import SchemaMismatchError, read_table
from tests.builders import frame, golden, txn


def test_missing_or_mistyped_column_is_an_error(spark, scratch):
    spark.createDataFrame([(1, "x")], "transaction_id long, account_id string").write.parquet(f"{scratch}/transactions.parquet")
    with pytest.raises(SchemaMismatchError, match="account_id is string"):
        read_table(spark, scratch, "transactions")


def test_source_scan_keeps_every_row(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "transactions.parquet"))
    assert jobs.source_scan(spark, sf001).count() == raw.count()
    assert jobs.source_scan(spark, sf001).schema == schemas.TRANSACTIONS


def test_utc_day_ignores_session_zone(spark):
    t = golden(spark)["transactions"].where(F.col("transaction_id") == 4)
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        (row,) = staging.stg_transactions(t).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row["txn_date"], row["txn_month"]) == (dt.date(2026, 5, 31), dt.date(2026, 5, 1))


def test_checks_on_damaged_rows(spark):
    txns = frame(
        spark,
        "transactions",
        [txn(1, 1, "2026-01-01 00:00:00", "1.00", "debit", 201), txn(1, 1, "2026-01-01 00:00:00", "1.00", "debit", 201),
         txn(2, 99, "2026-01-01 00:00:00", "-1.00", "DEBIT", 201), txn(3, None, "2026-01-01 00:00:00", "1.00", None, 201)],
    )
    accounts = frame(spark, "accounts", [(1, 1, "checking", "B", "USD", dt.date(2024, 1, 1), True)])
    assert [tuple(r) for r in quality.check_unique(txns, "transaction_id").collect()] == [(1, 2)]
    assert [tuple(r) for r in quality.check_accepted_values(txns, "direction", schemas.DIRECTIONS).collect()] == [("DEBIT", 1)]
    assert [r["account_id"] for r in quality.check_relationships(txns, "account_id", accounts, "account_id").collect()] == [99]
    assert quality.check_not_null(txns, "account_id").count() == 1
    combos = quality.check_unique_combination(txns.select("transaction_id", "direction"), ["transaction_id", "direction"]).collect()
    assert [tuple(r) for r in combos] == [(1, "debit", 2)]
    rules = {r["rule_name"]: r["failures"] for r in quality.check_constraints({"transactions": txns}, [
        r for r in quality.declared_rules() if r.table == "transactions"
    ]).collect()}
    assert rules == {"amount": 1, "direction": 1}


def test_quality_report_has_31_checks(spark, sf001):
    report = jobs.quality_report(spark, sf001).collect()
    assert len(report) == 31
    failing = {(r["table_name"], r["check_name"], r["column_name"]) for r in report if not r["passed"]}
    assert ("transactions", "unique", "transaction_id") in failing


def test_bulk_load_counts_add_up_and_rerun_is_stable(spark, odd, scratch):
    from ledgerline.sources.bulk_load import bulk_load

    first = {r["table_name"]: r for r in bulk_load(spark, odd, f"{scratch}/load").collect()}
    again = {r["table_name"]: r for r in bulk_load(spark, odd, f"{scratch}/load").collect()}
    assert first == again and list(first) == list(schemas.LEDGER_TABLES)
    for r in first.values():
        assert r["rows_loaded"] == r["rows_in"] - r["rows_duplicate"] - r["rows_quarantined"]
    assert first["transactions"]["rows_duplicate"] > 0 and first["transactions"]["rows_quarantined"] > 0


def test_warehouse_build_gates_on_checks(spark, scratch):
    t = golden(spark)
    folder = f"{scratch}/src"
    for name, df in t.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    for name in ("merchants", "holdings"):
        frame(spark, name, []).write.parquet(f"{folder}/{name}.parquet")
    from ledgerline.plans.warehouse import warehouse_build

    report = {r["model"]: r for r in warehouse_build(spark, folder, f"{scratch}/wh").collect()}
    assert all(r["published"] for r in report.values())
    assert report["mart_ai_context"]["row_count"] == 4 and report["fct_budget_variance"]["row_count"] == 6
    # Damage the budgets: duplicate ids fail a check, so marts reading budgets are not republished.
    bad = f"{scratch}/bad"
    for name, df in t.items():
        (df.unionByName(df) if name == "budgets" else df).write.parquet(f"{bad}/{name}.parquet")
    for name in ("merchants", "holdings"):
        frame(spark, name, []).write.parquet(f"{bad}/{name}.parquet")
    second = {r["model"]: r for r in warehouse_build(spark, bad, f"{scratch}/wh").collect()}
    assert not second["fct_budget_variance"]["published"] and second["fct_monthly_cashflow"]["published"]
    from ledgerline.sources.versioned import VersionedTables

    store = VersionedTables(spark, f"{scratch}/wh")
    assert store.read("fct_budget_variance").count() == 6  # the earlier version stays current


def test_bulk_load_quarantine_reasons(spark):
    from ledgerline.sources.bulk_load import load_table

    users = frame(spark, "users", [golden(spark)["users"].first()])
    accounts = frame(spark, "accounts", [(1, 1, "checking", "B", "USD", dt.date(2024, 1, 1), True)])
    categories = golden(spark)["categories"]
    merchants = frame(spark, "merchants", [(7, "Shop", 201)])
    parents = {"users": users, "accounts": accounts, "categories": categories, "merchants": merchants}
    rows = [
        txn(1, 1, "2026-01-01 00:00:00", "5.00", "debit", 201, 7),
        txn(1, 1, "2026-01-01 00:00:00", "5.00", "debit", 201, 7),  # exact copy: loads once
        txn(2, 1, "2026-01-01 00:00:00", "5.00", " debit", 201),  # blanks matter
        txn(3, 1, "2026-01-01 00:00:00", "0.00", "debit", 201),
        txn(4, 9, "2026-01-01 00:00:00", "5.00", "debit", 201),
        txn(5, 1, "2026-01-01 00:00:00", "5.00", "debit", 201, 99),
        txn(6, 1, "2026-01-01 00:00:00", "5.00", "credit", 201),
        txn(6, 1, "2026-01-01 00:00:00", "6.00", "credit", 201),  # same key, different row
    ]
    result = load_table(frame(spark, "transactions", rows), "transactions", parents)
    assert sorted(r["transaction_id"] for r in result.loaded.collect()) == [1]
    reasons = {(r["transaction_id"], r["reason"]) for r in result.quarantined.collect()}
    assert reasons == {
        (2, "invalid direction"),
        (3, "non-positive amount"),
        (4, "missing accounts for account_id"),
        (5, "missing merchants for merchant_id"),
        (6, "duplicate key transaction_id"),
    }


def test_replaced_file_is_checked_again(spark, scratch):
    import time

    good = frame(spark, "categories", [(1, "Housing", None, "expense")])
    good.write.parquet(f"{scratch}/categories.parquet")
    assert read_table(spark, scratch, "categories").count() == 1
    time.sleep(0.01)
    bad = spark.createDataFrame([(1, "Housing")], "category_id long, name string")
    bad.write.mode("overwrite").parquet(f"{scratch}/categories.parquet")
    with pytest.raises(SchemaMismatchError, match="missing column kind"):
        read_table(spark, scratch, "categories")


def test_warehouse_counts_match_the_marts(spark, sf001, scratch):
    from ledgerline.plans.warehouse import MARTS, upstream, warehouse_build

    report = {r["model"]: r for r in warehouse_build(spark, sf001, f"{scratch}/wh").collect()}
    expected = {
        "dim_user": jobs.dim_user, "dim_category": jobs.dim_category,
        "fct_monthly_spending": jobs.monthly_spending, "fct_monthly_cashflow": jobs.monthly_cashflow,
        "fct_budget_variance": jobs.budget_variance, "fct_net_worth_monthly": jobs.net_worth_monthly,
        "mart_peer_comparison": jobs.peer_comparison, "mart_ai_context": jobs.user_context,
    }
    failing = {r["table_name"] for r in jobs.quality_report(spark, sf001).collect() if not r["passed"]}
    for mart in MARTS:
        assert report[mart.name]["row_count"] == expected[mart.name](spark, sf001).count(), mart.name
        assert report[mart.name]["published"] == (not upstream(mart.name) & failing), mart.name
        assert report[mart.name]["layer"] == ("ai_layer" if mart.name.startswith("mart_") else "marts")
