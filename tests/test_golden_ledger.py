"""Edge cases of the finance marts on a hand-built ledger with known answers."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerline.operators import context as ctx
from ledgerline.operators import marts, serving
from tests.builders import d, golden


@pytest.fixture(scope="module")
def g(spark):
    t = golden(spark)
    spending = marts.monthly_spending(t["transactions"], t["accounts"], t["categories"])
    cashflow = marts.monthly_cashflow(t["transactions"], t["accounts"], t["categories"])
    net_worth = marts.net_worth_monthly(t["account_balances"], t["accounts"])
    variance = marts.budget_variance(t["budgets"], spending)
    peers = marts.peer_comparison(cashflow, t["users"])
    context = ctx.user_context(t["users"], cashflow, spending, variance, net_worth, peers, t["categories"])
    return dict(t, spending=spending, cashflow=cashflow, net_worth=net_worth, variance=variance, peers=peers, context=context)


def test_budget_variance_statuses(g):
    rows = {r["budget_id"]: r for r in g["variance"].collect()}
    expected = {
        1: ("300.00", "50.00", "120.0", "over"),
        2: ("300.00", "0.00", "100.0", "near"),
        3: ("90.00", "-10.00", "90.0", "near"),
        4: ("0.00", "-50.00", "0.0", "under"),
        5: ("0.00", "-10.00", "0.0", "under"),
        6: ("210.01", "-23.34", "90.0", "under"),
    }
    for bid, (actual, variance, pct, status) in expected.items():
        r = rows[bid]
        assert (r["actual_spend"], r["variance"], r["pct_of_limit"], r["status"]) == (
            Decimal(actual), Decimal(variance), Decimal(pct), status
        ), bid
    assert rows[1]["over_budget"] and not rows[2]["over_budget"]


def test_cashflow_and_peers(g):
    cf = {(r["user_id"], r["txn_month"]): r for r in g["cashflow"].collect()}
    assert (cf[(1, d("2026-05-01"))]["total_income"], cf[(1, d("2026-05-01"))]["total_spend"]) == (
        Decimal("1000.00"), Decimal("600.00")
    )
    assert cf[(3, d("2026-04-01"))]["total_spend"] == Decimal("0.00")  # a refund on an expense counts nowhere
    peers = {(r["user_id"], r["txn_month"]): r for r in g["peers"].collect()}
    may1 = peers[(1, d("2026-05-01"))]
    assert (may1["peer_avg_spend"], may1["spend_vs_peer"], may1["pct_of_peer"]) == (
        Decimal("450.01"), Decimal("150.00"), Decimal("133.3")
    )
    may2 = peers[(2, d("2026-05-01"))]
    assert (may2["spend_vs_peer"], may2["pct_of_peer"]) == (Decimal("-150.00"), Decimal("66.7"))
    assert peers[(3, d("2026-04-01"))]["pct_of_peer"] is None


def test_context_rows(g):
    rows = {r["user_id"]: r for r in g["context"].collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert {r["latest_month"] for r in rows.values()} == {d("2026-05-01")}
    u1 = rows[1]
    assert (u1["top_category"], u1["top_category_spend"]) == ("Housing", Decimal("300.00"))
    assert (u1["over_budget_count"], u1["over_budget_categories"]) == (1, ["Food"])
    assert (u1["net_worth_latest"], u1["net_worth_6m_ago"], u1["net_worth_6m_change"]) == (
        Decimal("550.00"), Decimal("200.00"), Decimal("350.00")
    )
    assert [(p["month"], p["spend"]) for p in u1["monthly_spend_6m"]] == [
        (d("2026-04-01"), Decimal("80.00")), (d("2026-05-01"), Decimal("600.00"))
    ]
    assert [c["category"] for c in u1["category_breakdown"]] == ["Housing", "Food"]  # tie broken by group id
    u2 = rows[2]
    assert (u2["over_budget_count"], u2["over_budget_categories"]) == (0, None)
    assert (u2["net_worth_latest"], u2["net_worth_6m_ago"]) == (Decimal("500.00"), None)
    u3 = rows[3]
    assert u3["last_month_spend"] is None and u3["top_category"] is None and u3["pct_of_peer"] is None
    assert [(p["month"], p["spend"]) for p in u3["monthly_spend_6m"]] == [(d("2026-04-01"), Decimal("0.00"))]
    u4 = rows[4]
    assert u4["over_budget_count"] == 0 and u4["monthly_spend_6m"] is None and u4["net_worth_latest"] is None


def test_summary_uses_own_latest_month(g):
    rows = {r["user_id"]: r for r in serving.user_summary(g["users"], g["cashflow"], g["net_worth"]).collect()}
    assert rows[3]["latest_month"] == d("2026-04-01")
    assert rows[1]["latest_month"] == d("2026-05-01") and rows[1]["net_worth_latest"] == 550.0
    assert rows[4]["latest_month"] is None


def test_spending_adds_up_to_cashflow(g):
    from ledgerline.operators.ledger import spend_cashflow_reconciliation

    diffs = {r["difference"] for r in spend_cashflow_reconciliation(g["cashflow"], g["spending"]).collect()}
    assert diffs == {Decimal("0.00")}


def test_results_do_not_depend_on_partitioning(spark, g):
    one = marts.monthly_cashflow(g["transactions"].coalesce(1), g["accounts"], g["categories"]).collect()
    many = marts.monthly_cashflow(g["transactions"].repartition(7), g["accounts"], g["categories"]).collect()
    assert sorted(one) == sorted(many)
