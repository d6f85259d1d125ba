"""Declared schemas of the ledger's source tables.

Parquet files carry their own schema, but the jobs never trust it blindly:
every source is read under the schema declared here and a file that lacks a
declared column or stores it under an incompatible type is rejected (see
``ledgerline.sources.tables``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_ID = T.LongType()
_STR = T.StringType()
_DATE = T.DateType()
_TS = T.TimestampType()
MONEY = T.DecimalType(12, 2)
BALANCE = T.DecimalType(14, 2)
QUANTITY = T.DecimalType(18, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(
    ("user_id", _ID),
    ("full_name", _STR),
    ("email", _STR),
    ("country", _STR),
    ("age_band", _STR),
    ("income_band", _STR),
    ("employment_status", _STR),
    ("signup_date", _DATE),
    ("created_at", _TS),
)

CATEGORIES = _schema(
    ("category_id", _ID),
    ("name", _STR),
    ("parent_category_id", _ID),
    ("kind", _STR),
)

MERCHANTS = _schema(
    ("merchant_id", _ID),
    ("name", _STR),
    ("default_category_id", _ID),
)

ACCOUNTS = _schema(
    ("account_id", _ID),
    ("user_id", _ID),
    ("account_type", _STR),
    ("institution", _STR),
    ("currency", _STR),
    ("opened_at", _DATE),
    ("is_active", T.BooleanType()),
)

TRANSACTIONS = _schema(
    ("transaction_id", _ID),
    ("account_id", _ID),
    ("txn_ts", _TS),
    ("amount", MONEY),
    ("direction", _STR),
    ("category_id", _ID),
    ("merchant_id", _ID),
    ("description", _STR),
    ("currency", _STR),
)

BUDGETS = _schema(
    ("budget_id", _ID),
    ("user_id", _ID),
    ("category_id", _ID),
    ("period_month", _DATE),
    ("limit_amount", MONEY),
    ("currency", _STR),
)

ACCOUNT_BALANCES = _schema(
    ("account_id", _ID),
    ("as_of_date", _DATE),
    ("balance", BALANCE),
)

HOLDINGS = _schema(
    ("holding_id", _ID),
    ("account_id", _ID),
    ("symbol", _STR),
    ("asset_class", _STR),
    ("quantity", QUANTITY),
    ("cost_basis", BALANCE),
    ("market_value", BALANCE),
    ("as_of_date", _DATE),
)

INSIGHTS = _schema(
    ("insight_id", _ID),
    ("user_id", _ID),
    ("insight_type", _STR),
    ("period_month", _DATE),
    ("title", _STR),
    ("body", _STR),
    ("model", _STR),
    ("created_at", _TS),
)

CHAT_QUESTIONS = _schema(
    ("question_id", _ID),
    ("user_id", _ID),
    ("question", _STR),
    ("asked_at", _TS),
)

SPANS = _schema(
    ("span_id", _STR),
    ("trace_id", _STR),
    ("ts", _TS),
    ("service_name", _STR),
    ("span_name", _STR),
    ("span_kind", _STR),
    ("status_code", _STR),
    ("duration_ms", T.DoubleType()),
)

# Table name -> declared schema.  The eight operational ledger tables come
# first, in the order a loader must respect (parents before children).
LEDGER_TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "categories": CATEGORIES,
    "merchants": MERCHANTS,
    "accounts": ACCOUNTS,
    "transactions": TRANSACTIONS,
    "budgets": BUDGETS,
    "account_balances": ACCOUNT_BALANCES,
    "holdings": HOLDINGS,
}

ALL_TABLES: dict[str, T.StructType] = {
    **LEDGER_TABLES,
    "insights": INSIGHTS,
    "chat_questions": CHAT_QUESTIONS,
    "spans": SPANS,
}

# Enumerated columns and their allowed values, as declared by the ledger's DDL.
AGE_BANDS = ("18-25", "26-35", "36-45", "46-55", "56+")
INCOME_BANDS = ("low", "mid", "high")
CATEGORY_KINDS = ("expense", "income")
ACCOUNT_TYPES = ("checking", "savings", "credit_card", "investment")
DIRECTIONS = ("debit", "credit")
ASSET_CLASSES = ("equity", "etf", "crypto", "bond", "cash")
INSIGHT_TYPES = ("monthly", "anomaly", "recommendation")
