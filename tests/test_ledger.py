"""Roll-forwards, valuations, spines and budget shares against plain Python loops."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerline.operators import ledger
from tests.builders import account, d, frame, golden, txn


def test_rollforward_example(spark):
    accounts = frame(spark, "accounts", [account(1, 1, "checking"), account(2, 1, "savings")])
    balances = frame(spark, "account_balances", [(1, d("2026-01-31"), Decimal("100.00")), (2, d("2026-01-31"), Decimal("100.00"))])
    flows = spark.createDataFrame(
        [(a, d(m), Decimal(f)) for a in (1, 2) for m, f in [("2026-02-01", "-80"), ("2026-03-01", "30"), ("2026-04-01", "-100"), ("2026-05-01", "200")]],
        "account_id long, month date, flow decimal(23,2)",
    )
    got = {(r["account_id"], r["as_of_date"]): r["balance"] for r in ledger.balance_rollforward(accounts, balances, flows, d("2026-05-01")).collect()}
    assert [got[(1, d(x))] for x in ["2026-02-28", "2026-03-31", "2026-04-30", "2026-05-31"]] == [
        Decimal("50.00"), Decimal("80.00"), Decimal("50.00"), Decimal("250.00")
    ]
    assert [got[(2, d(x))] for x in ["2026-02-28", "2026-03-31", "2026-04-30", "2026-05-31"]] == [
        Decimal("20.00"), Decimal("50.00"), Decimal("-50.00"), Decimal("150.00")
    ]


def test_rollforward_equals_loop_on_random_flows(spark):
    rnd = random.Random(11)
    months = [dt.date(2025, m, 1) for m in range(1, 13)]
    flows = [(a, m, Decimal(rnd.randrange(-30000, 30000)) / 100) for a in range(1, 6) for m in months if rnd.random() < 0.8]
    accounts = frame(spark, "accounts", [account(a, 1, "checking") for a in range(1, 6)])
    balances = frame(spark, "account_balances", [(a, dt.date(2024, 12, 31), Decimal("75.00")) for a in range(1, 6)])
    fdf = spark.createDataFrame(flows, "account_id long, month date, flow decimal(23,2)")
    got = {(r["account_id"], r["as_of_date"]): r["balance"] for r in ledger.balance_rollforward(accounts, balances, fdf, months[-1]).collect()}
    by = {(a, m): f for a, m, f in flows}
    for a in range(1, 6):
        b = Decimal("75.00")
        for m in months:
            b = max(b + by.get((a, m), Decimal("0")), Decimal("50.00"))
            nxt = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
            assert got[(a, nxt)] == b


def test_month_spine_has_n_months_and_leap_days(spark):
    keys = spark.createDataFrame([(1,), (2,)], "account_id long")
    rows = ledger.month_spine(keys, "account_id", d("2024-06-01"), 24).collect()
    assert len(rows) == 48
    ends = {r["month"]: r["month_end"] for r in rows}
    assert ends[d("2024-02-01")] == d("2024-02-29") and min(ends) == d("2022-07-01")


def test_account_flow_ignores_category_and_counts_once(spark):
    txns = frame(
        spark,
        "transactions",
        [txn(1, 5, "2026-01-03 00:00:00", "10.00", " Credit", 201), txn(1, 5, "2026-01-03 00:00:00", "10.00", " Credit", 201),
         txn(2, 5, "2026-01-04 00:00:00", "4.00", "DEBIT", 5001), txn(3, 5, "2026-01-05 00:00:00", "9.00", "sideways", 201)],
    )
    (row,) = ledger.account_monthly_flow(txns).collect()
    assert row["flow"] == Decimal("6.00")


def test_holdings_valuation_equals_loop(spark):
    holdings = frame(
        spark,
        "holdings",
        [(1, 7, "ABC", "equity", Decimal("0"), Decimal("0.00"), Decimal("0.00"), d("2026-01-31")),
         (2, 7, "ABC", "equity", Decimal("2.5"), Decimal("250.00"), Decimal("250.00"), d("2026-02-28")),
         (3, 7, "ABC", "equity", Decimal("2.5"), Decimal("250.00"), Decimal("260.00"), d("2026-03-31"))],
    )
    growth = spark.createDataFrame(
        [("ABC", d("2026-02-01"), 1.01), ("ABC", d("2026-03-01"), 0.98), ("ABC", d("2026-04-01"), 1.03)],
        "symbol string, month date, growth double",
    )
    rows = ledger.holdings_valuation(ledger.position_starts(holdings), growth, d("2026-04-01")).orderBy("as_of_date").collect()
    price, values = 100.0, []
    for g in (1.01, 0.98, 1.03):
        price *= g
        values.append(2.5 * price)
    assert [r["market_value"] for r in rows] == [pytest.approx(v) for v in values]
    assert {r["cost_basis"] for r in rows} == {250.0}


def test_portfolio_balance_counts_each_holding_once(spark):
    row = (1, 7, "ABC", "equity", Decimal("1"), Decimal("10.00"), Decimal("12.00"), d("2026-01-31"))
    other = (2, 7, "XYZ", "bond", Decimal("1"), Decimal("10.00"), Decimal("3.50"), d("2026-01-31"))
    (r,) = ledger.portfolio_balance(frame(spark, "holdings", [row, row, other])).collect()
    assert r["balance"] == Decimal("15.50")


def test_budget_allocation_shares(spark):
    t = golden(spark)
    cats = frame(spark, "categories", [(2, "Food", None, "expense"), (3, "Transport", None, "expense"), (203, "Shopping", 2, "expense")])
    cashflow = spark.createDataFrame(
        [(1, d("2026-05-01"), Decimal("1000.05")), (2, d("2026-05-01"), Decimal("0.00"))],
        "user_id long, txn_month date, total_income decimal(22,2)",
    )
    got = {(r["user_id"], r["category_id"]): r["limit_amount"] for r in ledger.budget_allocation(cashflow, cats).collect()}
    assert got == {(1, 2): Decimal("140.01"), (1, 3): Decimal("60.00"), (2, 2): Decimal("0.01"), (2, 3): Decimal("0.01")}
    assert t["users"].count() == 4
