"""Per-user read models: summaries, series, latest rows and lookups.

These answer, for every user at once, what a per-request service would answer
for one user; ``user_scope`` narrows any of them to a list of users.  Each
starts from the user list, so a known user without data gets an empty answer
rather than no row.  Money is converted to double as the very last step.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import to_double
from ledgerline.operators.context import user_latest_month


class UnknownUserError(LookupError):
    """A requested user id has no row where one is required."""


def user_summary(users: DataFrame, cashflow: DataFrame, net_worth: DataFrame) -> DataFrame:
    """Name, band, own latest cashflow month with its totals, and own latest net worth.

    The two picks are independent: net worth may come from another month.
    """
    latest_cf = cashflow.groupBy("user_id").agg(
        F.max_by(F.struct("txn_month", "total_income", "total_spend", "net_cashflow"), F.col("txn_month")).alias("cf")
    )
    latest_nw = net_worth.groupBy("user_id").agg(
        F.max_by(F.col("net_worth"), F.col("balance_month")).alias("net_worth_latest")
    )
    return (
        users.select("user_id", "full_name", "income_band")
        .join(latest_cf, "user_id", "left")
        .join(latest_nw, "user_id", "left")
        .select(
            "user_id",
            "full_name",
            "income_band",
            F.col("cf.txn_month").alias("latest_month"),
            to_double(F.col("cf.total_income")).alias("last_month_income"),
            to_double(F.col("cf.total_spend")).alias("last_month_spend"),
            to_double(F.col("cf.net_cashflow")).alias("last_month_net"),
            to_double(F.col("net_worth_latest")).alias("net_worth_latest"),
        )
    )


def _history(users: DataFrame, rows: DataFrame, point: F.Column, element_type: str) -> DataFrame:
    per_user = rows.groupBy("user_id").agg(F.sort_array(F.collect_list(point)).alias("points"))
    empty = F.array().cast(f"array<{element_type}>")
    return users.select("user_id").join(per_user, "user_id", "left").select(
        "user_id", F.coalesce("points", empty).alias("points")
    )


def cashflow_series(users: DataFrame, cashflow: DataFrame) -> DataFrame:
    """Every user's full cashflow history, ascending by month; ``[]`` when none."""
    point = F.struct(
        F.col("txn_month").alias("month"),
        to_double(F.col("total_income")).alias("income"),
        to_double(F.col("total_spend")).alias("spend"),
        to_double(F.col("net_cashflow")).alias("net"),
    )
    return _history(users, cashflow, point, "struct<month:date,income:double,spend:double,net:double>")


def net_worth_series(users: DataFrame, net_worth: DataFrame) -> DataFrame:
    """Every user's full net-worth history, ascending by month; ``[]`` when none."""
    point = F.struct(F.col("balance_month").alias("month"), to_double(F.col("net_worth")).alias("net_worth"))
    return _history(users, net_worth, point, "struct<month:date,net_worth:double>")


def spending_latest(users: DataFrame, cashflow: DataFrame, spending: DataFrame) -> DataFrame:
    """Group spend in each user's own latest cashflow month, highest first (ties: lower group id).

    Empty when that month has only income or the user has no cashflow.
    """
    own = user_latest_month(cashflow)
    rows = spending.join(
        own.withColumnRenamed("latest_month", "txn_month"), ["user_id", "txn_month"], "left_semi"
    )
    per_user = rows.groupBy("user_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    (-F.col("total_spend")).alias("neg_spend"),
                    F.col("group_id").alias("group_id"),
                    F.col("group_name").alias("category"),
                    to_double(F.col("total_spend")).alias("spend"),
                    F.col("txn_count").alias("txn_count"),
                )
            )
        ).alias("items")
    )
    element = "struct<category:string,spend:double,txn_count:bigint>"
    listed = F.transform(
        "items", lambda x: F.struct(x["category"].alias("category"), x["spend"].alias("spend"), x["txn_count"].alias("txn_count"))
    )
    return (
        users.select("user_id")
        .join(own, "user_id", "left")
        .join(per_user, "user_id", "left")
        .select(
            "user_id",
            F.col("latest_month").alias("month"),
            F.coalesce(listed, F.array().cast(f"array<{element}>")).alias("categories"),
        )
    )


def peer_latest(users: DataFrame, peers: DataFrame) -> DataFrame:
    """Each user's newest peer-comparison row; every field but ``user_id`` NULL when none."""
    newest = peers.groupBy("user_id").agg(
        F.max_by(
            F.struct("txn_month", "income_band", "total_spend", "peer_avg_spend", "spend_vs_peer", "pct_of_peer"),
            F.col("txn_month"),
        ).alias("p")
    )
    return users.select("user_id").join(newest, "user_id", "left").select(
        "user_id",
        F.col("p.txn_month").alias("month"),
        F.col("p.income_band").alias("income_band"),
        to_double(F.col("p.total_spend")).alias("total_spend"),
        to_double(F.col("p.peer_avg_spend")).alias("peer_avg_spend"),
        to_double(F.col("p.spend_vs_peer")).alias("spend_vs_peer"),
        to_double(F.col("p.pct_of_peer")).alias("pct_of_peer"),
    )


def parse_user_ids(user_ids: Iterable[object]) -> list[int]:
    """Requested ids as distinct integers in first-seen order.

    Integers and whole-number text such as ``"42"`` or ``" 42"`` are
    accepted; anything else (``"4.5"``, ``"abc"``, booleans) is a ``ValueError``.
    """
    seen: dict[int, None] = {}
    for raw in user_ids:
        if isinstance(raw, bool):
            raise ValueError(f"user id {raw!r} is not a whole number")
        if isinstance(raw, int):
            value = raw
        elif isinstance(raw, str) and raw.strip().lstrip("+-").isdigit():
            value = int(raw.strip())
        else:
            raise ValueError(f"user id {raw!r} is not a whole number")
        seen.setdefault(value, None)
    return list(seen)


def user_scope(mart: DataFrame, user_ids: Iterable[object] | DataFrame, column: str = "user_id") -> DataFrame:
    """The mart's rows for the requested users only; a row filter, not access control.

    ``user_ids`` is either a small list (validated by ``parse_user_ids`` and
    applied as an ``IN`` filter that reaches the Parquet scan) or a DataFrame
    with a ``user_id`` column, applied as a semi join.  Repeated ids never
    repeat rows.
    """
    if isinstance(user_ids, DataFrame):
        given = F.col("user_id")
        if isinstance(user_ids.schema["user_id"].dataType, (T.FractionalType, T.DecimalType)):
            not_whole = F.raise_error(F.concat(F.lit("user id is not a whole number: "), given.cast("string")))
            given = F.when(given.isNull() | (given == F.floor(given)), given).otherwise(not_whole)
        wanted = user_ids.select(given.cast("bigint").alias(column)).where(F.col(column).isNotNull())
        return mart.join(wanted, column, "left_semi")
    ids = parse_user_ids(user_ids)
    return mart.where(F.col(column).isin(ids))


def user_lookup(users: DataFrame, requested: DataFrame, strict: bool = False) -> DataFrame:
    """Resolve requested ids (column ``user_id``) to name and band, flagging unknown ones.

    One row per distinct requested id.  ``strict=True`` raises
    ``UnknownUserError`` naming the smallest unknown id instead.
    """
    ids = requested.select("user_id").distinct()
    known = users.select("user_id", "full_name", "income_band", F.lit(True).alias("found"))
    resolved = ids.join(known, "user_id", "left").select(
        "user_id", "full_name", "income_band", F.coalesce("found", F.lit(False)).alias("found")
    )
    if strict:
        missing = resolved.where(~F.col("found")).agg(F.min("user_id").alias("first")).first()
        if missing is not None and missing["first"] is not None:
            raise UnknownUserError(f"unknown user id {missing['first']}")
    return resolved


def context_lookup(context: DataFrame, user_ids: Iterable[object] | None = None) -> DataFrame:
    """Context rows of the listed users, or all of them in ``user_id`` order.

    A listed id without a context row raises ``UnknownUserError`` naming it.
    The check runs one small aggregate over the listed ids only.
    """
    if user_ids is None:
        return context.orderBy("user_id")
    ids = parse_user_ids(user_ids)
    rows = context.where(F.col("user_id").isin(ids))
    present = {r["user_id"] for r in rows.select("user_id").collect()}
    missing = [i for i in ids if i not in present]
    if missing:
        raise UnknownUserError(f"unknown user id {missing[0]}")
    return rows


def user_dashboard(marts: Mapping[str, DataFrame], user_ids: Iterable[object] | None = None) -> DataFrame:
    """What a household's dashboard shows, one row per user, from the published marts alone.

    ``month`` is the user's own latest cashflow month; spend, categories, exceeded budgets and peers are those of that
    month.  ``net_worth_6m`` holds the six newest months with a net worth, oldest first.  Money stays decimal, missing
    values are NULL and missing lists empty.  ``user_ids`` keeps only those users; one that is not in the user dimension is
    an ``UnknownUserError``.
    """
    ids = None if user_ids is None else parse_user_ids(user_ids)
    wanted = F.lit(True) if ids is None else F.col("user_id").isin(ids)
    own = {name: df.where(wanted) for name, df in marts.items() if "user_id" in df.columns}
    users = own["dim_user"].select("user_id", "full_name")
    if ids is not None:
        known = {r["user_id"] for r in users.collect()}
        if missing := [i for i in ids if i not in known]:
            raise UnknownUserError(f"unknown user id {missing[0]}")

    latest = own["fct_monthly_cashflow"].groupBy("user_id").agg(F.max_by(F.struct("txn_month", "total_spend"), "txn_month").alias("own"))
    latest = latest.select("user_id", F.col("own.txn_month").alias("month"), F.col("own.total_spend").alias("total_spend"))

    def of_month(mart: str, column: str) -> DataFrame:
        return own[mart].withColumnRenamed(column, "month").join(latest.select("user_id", "month"), ["user_id", "month"], "left_semi")

    def listed(rows: DataFrame, order: list[Column], item: Column, name: str) -> DataFrame:
        items = F.sort_array(F.collect_list(F.struct(*order, item.alias("item"))))
        return rows.groupBy("user_id").agg(F.transform(items, lambda x: x["item"]).alias(name))

    categories = listed(
        of_month("fct_monthly_spending", "txn_month"),
        [(-F.col("total_spend")).alias("spend"), F.col("group_id")],
        F.struct(F.col("group_name").alias("category"), F.col("total_spend").alias("spend"), "txn_count"),
        "categories",
    )
    names = F.broadcast(marts["dim_category"].select(F.col("category_id").alias("group_id"), "group_name"))  # a fixed taxonomy
    over = listed(
        of_month("fct_budget_variance", "period_month").where("over_budget").join(names, "group_id", "left"),
        [F.col("budget_id")],
        F.struct(F.col("group_name").alias("category"), "limit_amount", "actual_spend"),
        "over_budget",
    )
    newest = Window.partitionBy("user_id").orderBy(F.desc("balance_month"))
    recent = own["fct_net_worth_monthly"].withColumn("_n", F.row_number().over(newest)).where("_n <= 6")
    worth = listed(recent, [F.col("balance_month")], F.struct(F.col("balance_month").alias("month"), "net_worth"), "net_worth_6m")
    peers = of_month("mart_peer_comparison", "txn_month").select("user_id", "peer_avg_spend", "pct_of_peer")

    joined = users
    for part in (latest, categories, over, worth, peers):
        joined = joined.join(part, "user_id", "left")
    empty = {name: F.coalesce(name, F.array().cast(part.schema[name].dataType)).alias(name) for part, name in ((categories, "categories"), (over, "over_budget"), (worth, "net_worth_6m"))}
    return joined.select(
        "user_id", "full_name", "month", "total_spend", empty["categories"], empty["over_budget"], empty["net_worth_6m"], "peer_avg_spend", "pct_of_peer"
    )
