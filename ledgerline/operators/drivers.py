"""What stands behind a user's spend: the groups and merchants that changed it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerline.functions import round_ratio, utc_month
from ledgerline.operators.context import SERIES_LENGTH
from ledgerline.operators.dimensions import dim_category
from ledgerline.operators.enrich import distinct_transactions
from ledgerline.operators.marts import DEBIT, SPEND, ZERO, direction_code


def merchant_months(transactions: DataFrame, accounts: DataFrame, categories: DataFrame) -> DataFrame:
    """Spend per (user, month, category group, merchant), with ``spend_count`` 0 where a month has other transactions only.

    Transactions are summed per account before they meet accounts and categories, so a busy account costs a few rows a task.
    """
    txns = distinct_transactions(
        transactions.select(
            "transaction_id", "account_id", "category_id", "merchant_id", utc_month(F.col("txn_ts")).alias("txn_month"),
            direction_code(F.col("direction")).alias("dir"), "amount",
        )
    )
    debit = F.col("dir") == DEBIT
    sums = txns.groupBy("account_id", "txn_month", "category_id", "merchant_id").agg(
        F.sum(F.when(debit, F.col("amount"))).alias("debit_amount"), F.count(F.when(debit, 1)).alias("debit_count")
    )
    cats = dim_category(categories).select("category_id", "kind", "group_id", "group_name")
    owned = sums.join(accounts.select("account_id", "user_id"), "account_id").join(cats, "category_id")
    expense = F.col("kind") == "expense"
    return owned.groupBy("user_id", "txn_month", "group_id", "group_name", "merchant_id").agg(
        F.sum(F.when(expense, F.col("debit_amount"))).alias("spend"), F.coalesce(F.sum(F.when(expense, F.col("debit_count"))), F.lit(0)).alias("spend_count")
    )


def spend_drivers(transactions: DataFrame, accounts: DataFrame, categories: DataFrame, merchants: DataFrame, n: int = SERIES_LENGTH) -> DataFrame:
    """Per user, each (group, merchant) with its spend in the newest month against the mean of up to n - 1 earlier months.

    Months are those with any cashflow; a month without such spend counts as 0.  Users with a single month have nothing to
    compare and give no rows.  Rank 1 is the highest increase; ties go to the smaller group, then merchant, none last.
    """
    spend = merchant_months(transactions, accounts, categories)
    months = spend.groupBy("user_id").agg(F.slice(F.sort_array(F.collect_set("txn_month"), asc=False), 1, n).alias("months")).where(F.size("months") > 1)
    recent = spend.where("spend_count > 0").join(months, "user_id").where(F.array_contains("months", F.col("txn_month")))
    newest = F.col("txn_month") == F.col("months")[0]
    compared = recent.groupBy("user_id", F.col("months")[0].alias("month"), "group_id", "group_name", "merchant_id").agg(
        F.coalesce(F.sum(F.when(newest, F.col("spend"))), F.lit(ZERO)).cast(SPEND).alias("spend"),
        F.coalesce(F.sum(F.when(~newest, F.col("spend"))), F.lit(ZERO)).cast(SPEND).alias("earlier"),
        F.max(F.size("months") - 1).alias("earlier_months"),
    )
    named = compared.join(merchants.select("merchant_id", F.col("name").alias("merchant_name")), "merchant_id", "left")
    changed = named.withColumn("usual_spend", round_ratio(F.col("earlier"), F.col("earlier_months"), 2, 22)).withColumn("change", F.col("spend") - F.col("usual_spend"))
    order = W.partitionBy("user_id").orderBy(F.desc("change"), "group_id", F.asc_nulls_last("merchant_id"))
    return changed.select(
        "user_id", "month", "group_id", "group_name", "merchant_id", "merchant_name", "spend", "usual_spend", "change",
        F.row_number().over(order).cast("long").alias("driver_rank"),
    )
