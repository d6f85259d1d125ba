"""Column functions against plain-Python definitions on generated values."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions import budget_status, money_floor, round_ratio, utc_date, utc_month

cents = st.integers(min_value=-10**12, max_value=10**12)


def py_round_ratio(num: Decimal, den: Decimal, scale: int) -> Decimal | None:
    if den == 0:
        return None
    sign = -1 if (num < 0) != (den < 0) else 1
    n, d = abs(num), abs(den)
    unit = Decimal(1).scaleb(-scale)
    # floor((2·n·10^s + d) / (2·d)) in exact integers
    k = (2 * n * 10**scale + d) // (2 * d)
    return (sign * k * unit).quantize(unit)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=200, max_size=200))
def test_round_ratio_is_exact(spark, pairs):
    rows = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs] + [
        (Decimal("0.01"), Decimal("2.00")),  # exactly half a cent
        (Decimal("-0.01"), Decimal("2.00")),
        (Decimal("450.01"), Decimal("1")),
        (Decimal("5.00"), Decimal("0.00")),
    ]
    df = spark.createDataFrame(rows, "a decimal(22,2), b decimal(22,2)")
    got = df.select("a", "b", round_ratio(F.col("a"), F.col("b"), 2).alias("r2"), round_ratio(F.col("a"), F.col("b"), 1).alias("r1")).collect()
    for r in got:
        assert r["r2"] == py_round_ratio(r["a"], r["b"], 2), (r["a"], r["b"])
        assert r["r1"] == py_round_ratio(r["a"], r["b"], 1), (r["a"], r["b"])


def test_half_cent_rounds_away_from_zero(spark):
    (r,) = spark.createDataFrame([(Decimal("0.01"), Decimal("2"))], "a decimal(22,2), b decimal(22,2)").select(
        round_ratio(F.col("a"), F.col("b"), 2).alias("up"), round_ratio(-F.col("a"), F.col("b"), 2).alias("down")
    ).collect()
    assert (r["up"], r["down"]) == (Decimal("0.01"), Decimal("-0.01"))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.integers(min_value=-2_000_000_000_000_000, max_value=4_000_000_000_000_000), min_size=300, max_size=300))
def test_utc_date_matches_python(spark, micros):
    edges = [0, -1, 86_400_000_000 - 1, 86_400_000_000, 1_780_271_999_999_999]
    values = micros + edges
    df = spark.createDataFrame([(m,) for m in values], "m long").select(
        "m", F.timestamp_micros("m").alias("ts")
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = df.select("m", utc_date(F.col("ts")).alias("d"), utc_month(F.col("ts")).alias("mo")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = dt.datetime(1970, 1, 1)
    for r in got:
        day = (epoch + dt.timedelta(microseconds=r["m"])).date()
        assert r["d"] == day and r["mo"] == day.replace(day=1)


def test_budget_status_and_money_floor(spark):
    rows = [("300.00", "300.00", "near"), ("300.01", "300.00", "over"), ("210.01", "233.35", "under"), ("90.00", "100.00", "near"), ("0.00", "50.00", "under")]
    df = spark.createDataFrame([(Decimal(a), Decimal(b), s) for a, b, s in rows], "a decimal(22,2), b decimal(12,2), s string")
    assert all(r["got"] == r["s"] for r in df.select("s", budget_status(F.col("a"), F.col("b")).alias("got")).collect())
    amounts = spark.createDataFrame([(Decimal("0.004"),), (Decimal("0.005"),), (Decimal("12.345"),), (Decimal("-3"),)], "x decimal(10,3)")
    got = [r["m"] for r in amounts.select(money_floor(F.col("x")).alias("m")).collect()]
    assert got == [Decimal("0.01"), Decimal("0.01"), Decimal("12.35"), Decimal("0.01")]
    assert Decimal("12.345").quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) == Decimal("12.35")
