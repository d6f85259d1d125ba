"""Small hand-built ledgers for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.ALL_TABLES[table])


def user(uid: int, band: str = "mid", country: str = "Canada") -> tuple:
    return (uid, f"User {uid}", f"u{uid}@example.test", country, "26-35", band, "employed", d("2024-01-01"), ts("2024-01-01 00:00:00"))


def account(aid: int, uid: int, kind: str = "checking") -> tuple:
    return (aid, uid, kind, "Bank", "USD", d("2024-01-01"), True)


def txn(tid: int, aid: int, when: str, amount: str, direction: str, category: int, merchant: int | None = None) -> tuple:
    return (tid, aid, ts(when), money(amount), direction, category, merchant, None, "USD")


def budget(bid: int, uid: int, category: int, month: str, limit: str) -> tuple:
    return (bid, uid, category, d(month), money(limit), "USD")


def golden(spark: SparkSession) -> dict[str, DataFrame]:
    """A four-user ledger exercising refunds, ties, month ends, idle users and half-cent means."""
    users = [user(1), user(2), user(3, "high"), user(4, "low")]
    categories = [
        (1, "Housing", None, "expense"),
        (2, "Food", None, "expense"),
        (3, "Transport", None, "expense"),
        (50, "Income", None, "income"),
        (101, "Rent", 1, "expense"),
        (201, "Groceries", 2, "expense"),
        (5001, "Salary", 50, "income"),
    ]
    accounts = [account(11, 1), account(12, 1, "credit_card"), account(21, 2), account(31, 3)]
    txns = [
        txn(1, 11, "2026-05-01 00:00:00", "1000.00", "credit", 5001),
        txn(2, 11, "2026-05-02 12:00:00", "300.00", "debit", 101),
        txn(3, 12, "2026-05-03 12:00:00", "200.00", "debit", 201),
        txn(4, 12, "2026-05-31 23:59:59.999999", "100.00", "debit", 2),
        txn(5, 12, "2026-05-10 12:00:00", "50.00", "credit", 201),
        txn(6, 21, "2026-05-05 12:00:00", "90.00", "debit", 201),
        txn(7, 21, "2026-05-06 12:00:00", "210.01", "debit", 101),
        txn(8, 31, "2026-04-30 23:59:59", "40.00", "credit", 201),
        txn(9, 11, "2026-04-15 12:00:00", "80.00", "debit", 201),
    ]
    budgets = [
        budget(1, 1, 2, "2026-05-01", "250.00"),
        budget(2, 1, 1, "2026-05-01", "300.00"),
        budget(3, 2, 2, "2026-05-01", "100.00"),
        budget(4, 2, 3, "2026-05-01", "50.00"),
        budget(5, 2, 201, "2026-05-01", "10.00"),
        budget(6, 2, 1, "2026-05-01", "233.35"),
    ]
    month_ends = ["2025-11-30", "2025-12-31", "2026-01-31", "2026-02-28", "2026-03-31", "2026-04-30", "2026-05-31"]
    balances = [(11, d(m), money(f"{(i + 1) * 100}.00")) for i, m in enumerate(month_ends)]
    balances += [(12, d("2026-05-31"), money("-150.00")), (21, d("2026-05-31"), money("500.00"))]
    return {
        "users": frame(spark, "users", users),
        "categories": frame(spark, "categories", categories),
        "accounts": frame(spark, "accounts", accounts),
        "transactions": frame(spark, "transactions", txns),
        "budgets": frame(spark, "budgets", budgets),
        "account_balances": frame(spark, "account_balances", balances),
    }
