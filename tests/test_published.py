"""Answers from published marts, refreshes and the nightly run."""

from __future__ import annotations

import datetime as dt
import io
import shutil
from contextlib import redirect_stdout
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline.models import stub_client_factory
from ledgerline.operators import marts
from ledgerline.operators.serving import UnknownUserError
from ledgerline.plans import jobs, warehouse
from ledgerline.plans.nightly import nightly_run
from ledgerline.plans.published import dashboard, insight_from_context, published_context
from ledgerline.plans.refresh import refresh_marts
from ledgerline.plans.warehouse import blocked_marts, build_marts, publish_marts, warehouse_build
from ledgerline.schemas import LEDGER_TABLES
from ledgerline.sources import Ledger
from ledgerline.sources.insight_log import InsightLog
from ledgerline.sources.versioned import VersionedTables, new_version
from tests.compare import as_bag

NOW = dt.datetime(2026, 7, 15, tzinfo=dt.timezone.utc)


def copy_ledger(source: str, target: str) -> str:
    Path(target).mkdir()
    for table in [*LEDGER_TABLES, "insights"]:
        shutil.copyfile(f"{source}/{table}.parquet", f"{target}/{table}.parquet")  # the copy is writable, whatever the source is
    return target


def test_dashboard_needs_no_ledger(spark, sf0001, scratch):
    ledger = copy_ledger(sf0001, f"{scratch}/ledger")
    warehouse_build(spark, ledger, f"{scratch}/warehouse", enforce_checks=False)
    shutil.rmtree(ledger)
    store = VersionedTables(spark, f"{scratch}/warehouse")
    found = {r.user_id: r for r in dashboard(store).collect()}
    spending = {r.user_id: r for r in jobs.spending_latest(spark, sf0001).collect()}
    worth = {r.user_id: r for r in jobs.net_worth_series(spark, sf0001).collect()}
    peers = {(r.user_id, r.txn_month): r for r in jobs.peer_comparison(spark, sf0001).collect()}
    over = jobs.over_budget_report(spark, sf0001).collect()
    assert found.keys() == spending.keys()
    for uid, r in found.items():
        assert r.month == spending[uid].month
        assert [(c.category, float(c.spend), c.txn_count) for c in r.categories] == [tuple(c) for c in spending[uid].categories]
        assert [(p.month, float(p.net_worth)) for p in r.net_worth_6m] == [tuple(p) for p in worth[uid].points[-6:]]
        peer = peers.get((uid, r.month))
        assert (r.total_spend, r.peer_avg_spend, r.pct_of_peer) == ((peer.total_spend, peer.peer_avg_spend, peer.pct_of_peer) if peer else (r.total_spend, None, None))
        exceeded = sorted((o.budget_id, o.group_name, o.limit_amount, o.actual_spend) for o in over if o.user_id == uid and o.period_month == r.month)
        assert [tuple(o) for o in r.over_budget] == [o[1:] for o in exceeded]
    some = sorted(found)[:2]
    assert {r.user_id for r in dashboard(store, some).collect()} == set(some)
    with pytest.raises(UnknownUserError):
        dashboard(store, [-1])


def test_an_insight_reads_one_block_of_the_published_context(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(warehouse, "USERS_PER_BLOCK", 10)
    src = Ledger(spark, sf001)
    store, version = VersionedTables(spark, f"{scratch}/warehouse"), new_version()
    publish_marts(store, build_marts(store, src, version), version)
    log = InsightLog(spark, f"{scratch}/insights")
    log.initialize(src.insights)
    before, row = log.read().count(), published_context(store).orderBy("user_id").first()
    with redirect_stdout(io.StringIO()) as plan:
        published_context(store, row.user_id).explain("formatted")
    assert "PartitionFilters: [isnotnull(blocks" in plan.getvalue()
    (first,) = insight_from_context(store, row.user_id, stub_client_factory(), log, "r", NOW).collect()
    assert (first.user_id, first.period_month, log.read().count()) == (row.user_id, row.latest_month, before + 1)

    def refuse():
        raise AssertionError("a repeated run id must not call the model")

    assert insight_from_context(store, row.user_id, refuse, log, "r", NOW).collect() == [first]
    with pytest.raises(UnknownUserError):
        insight_from_context(store, row.user_id + 6 * 10**9, stub_client_factory(), log, "r2", NOW)
    assert log.read().count() == before + 1


def test_refresh_equals_a_full_build(spark, sf001, scratch):
    src = Ledger(spark, sf001)
    old = (F.col("txn_ts") < "2026-05-20") & (F.col("transaction_id") % 40 != 0)
    counted, delivery = src.transactions.where(old), src.transactions.where(~old | (F.col("transaction_id") % 7 == 0))
    store, version = VersionedTables(spark, scratch), new_version()
    names = {"fct_monthly_spending": marts.monthly_spending, "fct_monthly_cashflow": marts.monthly_cashflow}
    paths = {n: store.write(n, build(counted, src.accounts, src.categories), version, layer="marts") for n, build in names.items()}
    store.publish([(n, "marts", version, path, 0) for n, path in paths.items()])
    before = {n: as_bag(store.read(n).collect()) for n in names}

    broken = src.accounts.withColumn("user_id", F.raise_error(F.lit("accounts cannot be read")).cast("bigint"))
    with pytest.raises(Exception, match="accounts cannot be read"):
        refresh_marts(store, counted, delivery, broken, src.categories)
    assert {n: as_bag(store.read(n).collect()) for n in names} == before

    changed = refresh_marts(store, counted, delivery, src.accounts, src.categories).collect()
    full = {n: build(src.transactions, src.accounts, src.categories).collect() for n, build in names.items()}
    assert {n: as_bag(store.read(n).collect()) for n in names} == {n: as_bag(rows) for n, rows in full.items()}
    touched = {(r.user_id, r.txn_month) for r in changed}
    assert len(touched) == len(changed) > 50
    moved = as_bag(full["fct_monthly_cashflow"]) - before["fct_monthly_cashflow"]
    assert {(r[0], r[1]) for r in moved} <= {(float(u), m) for u, m in touched}
    assert refresh_marts(store, counted, delivery, src.accounts, src.categories).count() == 0


def test_a_failing_check_stops_what_depends_on_it():
    assert blocked_marts([]) == set()
    assert blocked_marts(["budgets"]) == {"fct_budget_variance", "mart_ai_context"}
    assert blocked_marts(["stg_account_balances"]) == {"fct_net_worth_monthly", "mart_ai_context"}
    assert blocked_marts(["mart_peer_comparison", "holdings"]) == {"mart_peer_comparison", "mart_ai_context"}
    assert len(blocked_marts(["transactions"])) == 5


def test_nightly_run_and_its_repeat(spark, sf0001, scratch):
    ledger = copy_ledger(sf0001, f"{scratch}/ledger")
    log = InsightLog(spark, f"{scratch}/log")
    log.initialize(Ledger(spark, sf0001).insights)
    before = log.read().count()
    args = (spark, ledger, f"{scratch}/warehouse", log, stub_client_factory())
    first = nightly_run(*args, "night-1", NOW)
    rows = {r.model: r for r in first.marts.collect()}
    assert all(r.published for r in rows.values())
    assert log.read().count() - before == first.insights.generated == rows["mart_ai_context"].row_count
    assert as_bag(nightly_run(*args, "night-1", NOW).marts.collect()) == as_bag(rows.values())
    assert log.read().count() - before == first.insights.generated

    same_mail = spark.read.parquet(f"{ledger}/users.parquet").withColumn("email", F.lit("same@example.test")).toPandas()  # made up for the test
    same_mail.to_parquet(f"{ledger}/users.parquet", coerce_timestamps="us")
    store = VersionedTables(spark, f"{scratch}/warehouse")
    kept = store.current_path("dim_user")
    damaged = nightly_run(*args, "night-2", NOW)
    assert {r.model for r in damaged.marts.collect() if not r.published} == {"dim_user", "mart_peer_comparison", "mart_ai_context"}
    assert (damaged.insights, store.current_path("dim_user")) == (None, kept)
    assert log.read().count() - before == first.insights.generated


def test_forty_checks(spark, odd):
    report = jobs.mart_checks(spark, odd).collect()
    assert len({(r.table_name, r.check_name, r.column_name) for r in report}) == len(report) == 40
    repeated = Ledger(spark, odd).transactions.groupBy("transaction_id").count().where("count > 1").count()
    assert {(r.table_name, r.failures) for r in report if r.check_name == "unique" and r.failures} >= {("stg_transactions", repeated)}
