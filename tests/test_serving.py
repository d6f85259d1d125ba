"""Per-user read models, scoping and lookups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import context as ctx
from ledgerline.operators import dimensions, marts, serving
from tests.builders import d, frame, golden


@pytest.fixture(scope="module")
def g(spark):
    t = golden(spark)
    spending = marts.monthly_spending(t["transactions"], t["accounts"], t["categories"])
    cashflow = marts.monthly_cashflow(t["transactions"], t["accounts"], t["categories"])
    net_worth = marts.net_worth_monthly(t["account_balances"], t["accounts"])
    peers = marts.peer_comparison(cashflow, t["users"])
    return dict(t, spending=spending, cashflow=cashflow, net_worth=net_worth, peers=peers)


def test_series_are_ascending_and_empty_when_missing(g):
    rows = {r["user_id"]: r["points"] for r in serving.cashflow_series(g["users"], g["cashflow"]).collect()}
    assert [p["month"] for p in rows[1]] == [d("2026-04-01"), d("2026-05-01")] and rows[4] == []
    nw = {r["user_id"]: r["points"] for r in serving.net_worth_series(g["users"], g["net_worth"]).collect()}
    assert len(nw[1]) == 7 and nw[4] == []


def test_spending_latest_uses_own_month(g):
    rows = {r["user_id"]: r for r in serving.spending_latest(g["users"], g["cashflow"], g["spending"]).collect()}
    assert rows[1]["month"] == d("2026-05-01")
    assert [(c["category"], c["spend"], c["txn_count"]) for c in rows[1]["categories"]] == [("Housing", 300.0, 1), ("Food", 300.0, 2)]
    assert rows[3]["month"] == d("2026-04-01") and rows[3]["categories"] == []
    assert rows[4]["month"] is None and rows[4]["categories"] == []


def test_peer_latest_all_null_without_rows(g):
    rows = {r["user_id"]: r for r in serving.peer_latest(g["users"], g["peers"]).collect()}
    assert rows[4]["income_band"] is None and rows[4]["month"] is None
    assert rows[1]["month"] == d("2026-05-01") and rows[1]["pct_of_peer"] == 133.3


def test_user_scope_accepts_whole_number_text(g):
    scoped = serving.user_scope(g["cashflow"], ["1", " 1", 1, 999])
    assert {r["user_id"] for r in scoped.collect()} == {1}
    with pytest.raises(ValueError):
        serving.user_scope(g["cashflow"], ["4.5"])
    with pytest.raises(ValueError):
        serving.user_scope(g["cashflow"], ["abc"])
    by_frame = serving.user_scope(g["cashflow"], g["users"].where(F.col("user_id") == 2).select("user_id"))
    assert {r["user_id"] for r in by_frame.collect()} == {2}


def test_lookups(spark, g):
    requested = spark.createDataFrame([(1,), (1,), (0,), (-3,), (77,)], "user_id long")
    rows = {r["user_id"]: r["found"] for r in serving.user_lookup(g["users"], requested).collect()}
    assert rows == {1: True, 0: False, -3: False, 77: False}
    with pytest.raises(serving.UnknownUserError, match="-3"):
        serving.user_lookup(g["users"], requested, strict=True)
    context = g["users"].select("user_id", "income_band")
    assert [r["user_id"] for r in serving.context_lookup(context).collect()] == [1, 2, 3, 4]
    assert serving.context_lookup(context, [2, "2"]).count() == 1
    with pytest.raises(serving.UnknownUserError, match="42"):
        serving.context_lookup(context, [1, 42])


def test_reference_data_lists_leaf_merchants(spark, g):
    merchants = frame(spark, "merchants", [(9, "SHOP ", 201), (3, "Shop", 201), (5, "Group", 2), (7, "Lost", 777)])
    rows = {r["category_id"]: r["merchant_ids"] for r in dimensions.reference_data(g["categories"], merchants).collect()}
    assert rows == {101: [], 201: [3, 9], 5001: []}


def test_latest_slice_is_empty_without_cashflow(spark, g):
    empty = g["cashflow"].limit(0)
    assert ctx.latest_month(empty).collect()[0]["latest_month"] is None
    assert ctx.latest_month_slice(g["spending"], ctx.latest_month_value(empty)).count() == 0


def test_user_scope_rejects_fractional_ids_of_a_table(spark):
    mart = spark.createDataFrame([(4,), (5,)], "user_id long")
    assert [r.user_id for r in serving.user_scope(mart, spark.createDataFrame([(4.0,), (None,)], "user_id double")).collect()] == [4]
    with pytest.raises(Exception, match="not a whole number"):
        serving.user_scope(mart, spark.createDataFrame([(4.5,)], "user_id double")).collect()
