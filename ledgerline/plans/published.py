"""Answers from the published marts, without reading the ledger.

Rows that arrive in the ledger change nothing here until the marts are built or refreshed again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame

from ledgerline.models import ClientFactory
from ledgerline.operators.serving import parse_user_ids, user_dashboard
from ledgerline.plans.insight_runs import run_user_insight
from ledgerline.plans.warehouse import in_block_of
from ledgerline.sources.insight_log import InsightLog
from ledgerline.sources.versioned import VersionedTables

DASHBOARD_MARTS = (
    "dim_user",
    "dim_category",
    "fct_monthly_spending",
    "fct_monthly_cashflow",
    "fct_budget_variance",
    "fct_net_worth_monthly",
    "mart_peer_comparison",
)


def dashboard(store: VersionedTables, user_ids: Iterable[object] | None = None) -> DataFrame:
    """``user_dashboard`` over the marts that are current now, all of one moment."""
    return user_dashboard(store.read_all(DASHBOARD_MARTS), user_ids)


def published_context(store: VersionedTables, user_id: object | None = None) -> DataFrame:
    """The published context: all rows, or that of one user, for which only one folder is opened."""
    context = store.read("mart_ai_context")
    if user_id is not None:
        (uid,) = parse_user_ids([user_id])
        context = context.where(in_block_of(uid)).where(context["user_id"] == uid)
    return context.drop("blocks", "block")


def insight_from_context(
    store: VersionedTables,
    user_id: object,
    client_factory: ClientFactory,
    log: InsightLog,
    run_id: str,
    run_time: dt.datetime,
    insight_type: str = "monthly",
) -> DataFrame:
    """Generates and stores one insight for one user from the published context row; returns the stored row.

    A user without a published row, a failed call and a rejected reply are errors and append nothing.  Repeating a run id
    asks nothing, appends nothing and returns the row stored before.
    """
    return run_user_insight(published_context(store, user_id), user_id, client_factory, log, run_id, run_time, insight_type)
