"""The per-user context: one model-ready row per user.

Two different "latest months" exist.  The context uses the global latest
month of the cashflow mart for everyone, so a user idle that month gets NULL
cashflow, category and peer fields; net worth and the spend series use each
user's own newest rows.  The global month is a one-row aggregate used as a
scalar subquery, so attaching it to every user needs no join at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerline.operators.dimensions import dim_category

NET_WORTH_LOOKBACK = 6
SERIES_LENGTH = 6


def latest_month(cashflow: DataFrame) -> DataFrame:
    """Exactly one row: the largest ``txn_month`` of the cashflow mart (NULL when empty)."""
    return cashflow.agg(F.max("txn_month").alias("latest_month"))


def latest_month_value(cashflow: DataFrame) -> Column:
    """The global latest month as a scalar column (evaluated once per query)."""
    return latest_month(cashflow).scalar()


def latest_month_slice(mart: DataFrame, latest: Column, month_col: str = "txn_month") -> DataFrame:
    """The mart's rows whose month equals the global latest month; none when it is NULL."""
    return mart.where(F.col(month_col) == latest)


def user_latest_month(cashflow: DataFrame) -> DataFrame:
    """Each user's own largest cashflow month."""
    return cashflow.groupBy("user_id").agg(F.max("txn_month").alias("latest_month"))


def over_budget_summary(variance: DataFrame, categories: DataFrame, latest: Column) -> DataFrame:
    """Per user with a budget in the latest month: how many were exceeded and which groups.

    Names come from ``dim_category`` for each over row's group, sorted by
    code point with NULL names left out; the list is NULL when nothing was
    exceeded.  A user's list is bounded by the number of category groups.
    """
    names = dim_category(categories).select(F.col("category_id").alias("group_id"), "group_name")
    rows = latest_month_slice(variance, latest, "period_month").join(names, "group_id", "left")
    summary = rows.groupBy("user_id").agg(
        F.count_if(F.col("over_budget")).alias("over_budget_count"),
        F.array_sort(F.collect_list(F.when(F.col("over_budget"), F.col("group_name")))).alias("names"),
    )
    return summary.select(
        "user_id",
        "over_budget_count",
        F.when(F.col("over_budget_count") > 0, F.col("names")).alias("over_budget_categories"),
    )


def _by_spend_desc(spend: Column, group_id: Column) -> Column:
    """Sort key: spend descending, then lower group id first."""
    return F.struct((-spend).alias("neg_spend"), group_id.alias("group_id"))


def category_breakdown(spending: DataFrame, latest: Column) -> DataFrame:
    """Per user active in the latest month: (category, spend) by spend descending, ties by group id."""
    rows = latest_month_slice(spending, latest)
    ordered = rows.groupBy("user_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    _by_spend_desc(F.col("total_spend"), F.col("group_id")).alias("k"),
                    F.col("group_name").alias("category"),
                    F.col("total_spend").alias("spend"),
                )
            )
        ).alias("items")
    )
    return ordered.select(
        "user_id",
        F.transform("items", lambda x: F.struct(x["category"].alias("category"), x["spend"].alias("spend"))).alias(
            "category_breakdown"
        ),
    )


def top_category(spending: DataFrame, latest: Column) -> DataFrame:
    """Per user active in the latest month: the group with the highest spend (lower id on ties)."""
    rows = latest_month_slice(spending, latest)
    best = rows.groupBy("user_id").agg(
        F.min_by(
            F.struct("group_name", "total_spend"),
            _by_spend_desc(F.col("total_spend"), F.col("group_id")),
        ).alias("best")
    )
    return best.select(
        "user_id",
        F.col("best.group_name").alias("top_category"),
        F.col("best.total_spend").alias("top_category_spend"),
    )


def net_worth_change(net_worth: DataFrame, n: int = NET_WORTH_LOOKBACK) -> DataFrame:
    """Latest net worth, the n-th newest snapshot month, and the difference.

    Row n is counted in rows, not calendar months: gaps are skipped and fewer
    than n rows give NULL.  The window keeps only the n newest rows per user.
    """
    newest_first = W.partitionBy("user_id").orderBy(F.col("balance_month").desc())
    ranked = net_worth.withColumn("rn", F.row_number().over(newest_first)).where(F.col("rn") <= n)
    picked = ranked.groupBy("user_id").agg(
        F.max(F.when(F.col("rn") == 1, F.col("net_worth"))).alias("net_worth_latest"),
        F.max(F.when(F.col("rn") == n, F.col("net_worth"))).alias("net_worth_6m_ago"),
    )
    return picked.select(
        "user_id",
        "net_worth_latest",
        "net_worth_6m_ago",
        F.round(F.col("net_worth_latest") - F.col("net_worth_6m_ago"), 2)
        .cast("decimal(25,2)")
        .alias("net_worth_6m_change"),
    )


def spend_series(cashflow: DataFrame, n: int = SERIES_LENGTH) -> DataFrame:
    """The user's n newest cashflow months as (month, spend), oldest first."""
    newest_first = W.partitionBy("user_id").orderBy(F.col("txn_month").desc())
    ranked = cashflow.withColumn("rn", F.row_number().over(newest_first)).where(F.col("rn") <= n)
    return ranked.groupBy("user_id").agg(
        F.sort_array(
            F.collect_list(F.struct(F.col("txn_month").alias("month"), F.col("total_spend").alias("spend")))
        ).alias("monthly_spend_6m")
    )


def user_context(
    users: DataFrame,
    cashflow: DataFrame,
    spending: DataFrame,
    variance: DataFrame,
    net_worth: DataFrame,
    peers: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Exactly one row per user with their latest financial state.

    Every missing part is NULL except ``over_budget_count``, which defaults
    to 0.  All parts are keyed by ``user_id`` and joined to the user list with
    left joins, so each user appears once whether or not they have data.
    """
    latest = latest_month_value(cashflow)
    month_totals = latest_month_slice(cashflow, latest).select(
        "user_id",
        F.col("total_income").alias("last_month_income"),
        F.col("total_spend").alias("last_month_spend"),
        F.col("net_cashflow").alias("last_month_net"),
    )
    peer_now = latest_month_slice(peers, latest).select("user_id", "peer_avg_spend", "pct_of_peer")
    base = users.select("user_id", "income_band", latest.alias("latest_month"))
    joined = (
        base.join(month_totals, "user_id", "left")
        .join(top_category(spending, latest), "user_id", "left")
        .join(over_budget_summary(variance, categories, latest), "user_id", "left")
        .join(net_worth_change(net_worth), "user_id", "left")
        .join(peer_now, "user_id", "left")
        .join(spend_series(cashflow), "user_id", "left")
        .join(category_breakdown(spending, latest), "user_id", "left")
    )
    return joined.select(
        "user_id",
        "income_band",
        "latest_month",
        "last_month_income",
        "last_month_spend",
        "last_month_net",
        "top_category",
        "top_category_spend",
        F.coalesce(F.col("over_budget_count"), F.lit(0).cast("bigint")).alias("over_budget_count"),
        "over_budget_categories",
        "net_worth_latest",
        "net_worth_6m_ago",
        "net_worth_6m_change",
        "peer_avg_spend",
        "pct_of_peer",
        "monthly_spend_6m",
        "category_breakdown",
    )
