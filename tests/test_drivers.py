"""Changes of spend on small ledgers made up for the tests, and against the cashflow mart."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import drivers
from ledgerline.plans import jobs
from tests.builders import account, frame, txn

CATEGORIES = [(2, "Food", None, "expense"), (201, "Groceries", 2, "expense"), (50, "Income", None, "income"), (5001, "Salary", 50, "income")]


def test_changes_are_measured_against_all_earlier_months(spark):
    rows = [
        txn(1, 10, "2026-03-05 10:00:00", "10.00", "debit", 201, 7),
        txn(2, 10, "2026-04-05 10:00:00", "0.01", "debit", 201, 7),
        txn(3, 10, "2026-05-05 10:00:00", "900.00", "credit", 5001),  # a month without spend still counts
        txn(4, 10, "2026-06-05 10:00:00", "30.00", " DEBIT", 2, 7),
        txn(4, 10, "2026-06-05 10:00:00", "30.00", " DEBIT", 2, 7),
        txn(5, 10, "2026-06-06 10:00:00", "26.66", "debit", 201),
        txn(6, 20, "2026-06-06 10:00:00", "5.00", "debit", 201, 7),  # a user with one month only
    ]
    found = drivers.spend_drivers(
        frame(spark, "transactions", rows), frame(spark, "accounts", [account(10, 1), account(20, 2)]),
        frame(spark, "categories", CATEGORIES), frame(spark, "merchants", [(7, " Shop", 201)]),
    ).orderBy("driver_rank").collect()
    money = [(r.user_id, r.merchant_id, r.merchant_name, r.spend, r.usual_spend, r.change, r.driver_rank) for r in found]
    assert money == [
        (1, 7, " Shop", Decimal("30.00"), Decimal("3.34"), Decimal("26.66"), 1),
        (1, None, None, Decimal("26.66"), Decimal("0.00"), Decimal("26.66"), 2),
    ]


def test_spend_adds_up_to_the_cashflow_of_the_month(spark, sf0001):
    found = jobs.spend_drivers(spark, sf0001).groupBy("user_id", F.col("month").alias("txn_month")).agg(F.sum("spend").alias("spend"))
    both = found.join(jobs.monthly_cashflow(spark, sf0001), ["user_id", "txn_month"], "left")
    assert found.count() > 0
    assert both.where("not (spend <=> total_spend)").count() == 0
