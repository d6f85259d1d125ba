"""Staging views: one row per source row, renamed and typed, nothing filtered.

Staging never trims, folds case or deduplicates; dirty values reach the marts
as they are and the marts decide how to read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import month_start, utc_date


def stg_users(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id",
        "full_name",
        "email",
        "country",
        "age_band",
        "income_band",
        "employment_status",
        "signup_date",
        "created_at",
    )


def stg_accounts(accounts: DataFrame) -> DataFrame:
    """All accounts, inactive ones and those of unknown users included."""
    return accounts.select("account_id", "user_id", "account_type", "institution", "currency", "opened_at", "is_active")


def stg_categories(categories: DataFrame) -> DataFrame:
    return categories.select(
        "category_id",
        F.col("name").alias("category_name"),
        "parent_category_id",
        "kind",
    )


def stg_merchants(merchants: DataFrame) -> DataFrame:
    return merchants.select("merchant_id", F.col("name").alias("merchant_name"), "default_category_id")


def stg_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions with their UTC calendar day and month; repeats kept."""
    day = utc_date(F.col("txn_ts"))
    return transactions.select(
        "transaction_id",
        "account_id",
        "category_id",
        "merchant_id",
        "txn_ts",
        day.alias("txn_date"),
        month_start(day).alias("txn_month"),
        "direction",
        "amount",
        "currency",
        "description",
    )


def stg_budgets(budgets: DataFrame) -> DataFrame:
    """Budgets as stored; a mid-month ``period_month`` is not moved."""
    return budgets.select("budget_id", "user_id", "category_id", "period_month", "limit_amount", "currency")


def stg_account_balances(balances: DataFrame) -> DataFrame:
    return balances.select(
        "account_id",
        "as_of_date",
        month_start(F.col("as_of_date")).alias("balance_month"),
        "balance",
    )


def stg_holdings(holdings: DataFrame) -> DataFrame:
    return holdings.select(
        "holding_id",
        "account_id",
        "symbol",
        "asset_class",
        "quantity",
        "cost_basis",
        "market_value",
        "as_of_date",
    )
