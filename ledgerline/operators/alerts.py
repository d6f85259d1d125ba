"""When budgets came close to their limits, and which transaction pushed them over.

The running total of a budget would need all its transactions in one ordered group, and one account can hold a tenth of all
rows.  So transactions are only ordered within a day.  A day's highest running total, put on top of the days before it, tells
on which day a limit was reached, and only the transactions of those days are looked at one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import budget_status, utc_date
from ledgerline.operators.dimensions import dim_category
from ledgerline.operators.enrich import distinct_transactions
from ledgerline.operators.marts import DEBIT, direction_code


def _spending_rows(transactions: DataFrame, accounts: DataFrame, categories: DataFrame) -> DataFrame:
    """The transactions that count as spend of a user and category group, with the day's running total behind each."""
    columns = ["transaction_id", "account_id", "category_id", "txn_ts", direction_code(F.col("direction")).alias("dir"), "amount"]
    debits = distinct_transactions(transactions.select(*columns)).where(F.col("dir") == DEBIT)
    groups = dim_category(categories).where("kind = 'expense'").select("category_id", "group_id")
    rows = debits.join(accounts.select("account_id", "user_id"), "account_id").join(groups, "category_id")
    in_order = Window.partitionBy("user_id", "group_id", "day").orderBy("txn_ts", "transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("day", utc_date(F.col("txn_ts"))).select(
        "user_id", "group_id", "day", "txn_ts", "transaction_id", "amount", F.sum("amount").over(in_order).alias("running")
    )


def budget_alerts(budgets: DataFrame, transactions: DataFrame, accounts: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per budget that ever came near its limit: when it did, and when and by which transaction it was exceeded.

    Near and over are those of ``budget_status``, applied to the spend so far, in order of time and then of transaction id.
    A later negative amount withdraws nothing, and one large purchase can set both times.
    """
    rows = _spending_rows(transactions, accounts, categories)
    days = rows.groupBy("user_id", "group_id", "day").agg(F.max("running").alias("peak"), F.sum("amount").alias("total"))
    month = F.trunc("day", "month")
    earlier = Window.partitionBy("user_id", "group_id", month).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", "group_id", "day", month.alias("period_month"), "peak", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))

    limits = budgets.select("budget_id", "user_id", F.col("category_id").alias("group_id"), "period_month", "limit_amount")
    status = budget_status(F.col("before") + F.col("peak"), F.col("limit_amount"))
    day = F.struct("day", "before")
    reached = limits.join(days, ["user_id", "group_id", "period_month"]).groupBy(*limits.columns).agg(
        F.min(F.when(status != "under", day)).alias("near"), F.min(F.when(status == "over", day)).alias("over")
    )
    looked_at = reached.select(*limits.columns, F.explode(F.array_distinct(F.array_compact(F.array("near", "over")))).alias("d"))
    crossing = looked_at.select(*limits.columns, "d.day", "d.before").join(rows.drop("amount"), ["user_id", "group_id", "day"])
    status = budget_status(F.col("before") + F.col("running"), F.col("limit_amount"))
    alerts = crossing.groupBy(*limits.columns).agg(
        F.min(F.when(status != "under", F.col("txn_ts"))).alias("near_at"), F.min(F.when(status == "over", F.struct("txn_ts", "transaction_id"))).alias("over")
    )
    return alerts.select(
        "budget_id",
        "user_id",
        "group_id",
        "period_month",
        "limit_amount",
        "near_at",
        F.col("over.txn_ts").alias("over_at"),
        F.col("over.transaction_id").alias("over_transaction_id"),
    )
