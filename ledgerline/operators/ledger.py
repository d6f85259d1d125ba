"""Ledger accounting: month spines, flows, balance roll-forwards, valuations, budgets.

Running balances use window frames partitioned by account, so each account's
months are processed in one task while accounts spread across the cluster.
A floored running balance ``b_k = max(b_{k-1} + f_k, floor)`` has the closed
form ``b_k = S_k + max(opening, floor - min_{j<=k} S_j)`` over the running
flow sum ``S``, so it needs only a running sum and a running minimum.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerline.functions import month_end, month_start, normalized_direction, utc_month
from ledgerline.functions.money import money_floor, round_ratio
from ledgerline.operators.enrich import distinct_transactions

# Lowest month-end balance a checking account rolls forward to.
CHECKING_FLOOR = Decimal("50.00")

# Monthly budget limits as a share of the month's income, by category group name.
BUDGET_SHARES: dict[str, Decimal] = {
    "Food": Decimal("0.14"),
    "Transport": Decimal("0.06"),
    "Shopping": Decimal("0.08"),
    "Entertainment": Decimal("0.04"),
}


def _months_between(start: F.Column, end: F.Column) -> F.Column:
    """Months from ``start`` to ``end`` inclusive (empty when start is after end)."""
    return F.when(
        start <= end, F.sequence(start, end, F.expr("interval 1 month"))
    ).otherwise(F.array().cast("array<date>"))


def month_spine(keys: DataFrame, key: str, end_month: dt.date, n: int = 24) -> DataFrame:
    """Every key crossed with the ``n`` calendar months ending at ``end_month``.

    The months are a literal array exploded per key, so the spine is a narrow
    transformation of the key table: no join and no shuffle.
    """
    end = F.lit(end_month)
    start = F.add_months(end, -(n - 1))
    return keys.select(key, F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("month")).select(
        key, "month", month_end(F.col("month")).alias("month_end")
    )


def account_monthly_flow(transactions: DataFrame) -> DataFrame:
    """Credits minus debits per (account, UTC month), each transaction once.

    Category kind and currency are ignored; directions other than debit and
    credit add nothing.  Accounts missing from the account table are kept.
    """
    direction = normalized_direction(F.col("direction"))
    signed = (
        F.when(direction == "credit", F.col("amount"))
        .when(direction == "debit", -F.col("amount"))
        .otherwise(F.lit(Decimal("0.00")))
    )
    txns = distinct_transactions(
        transactions.select(
            "transaction_id", "account_id", utc_month(F.col("txn_ts")).alias("month"), signed.alias("signed")
        )
    )
    return txns.groupBy("account_id", "month").agg(F.sum("signed").cast("decimal(23,2)").alias("flow"))


def balance_rollforward(
    accounts: DataFrame,
    balances: DataFrame,
    flows: DataFrame,
    end_month: dt.date,
    floors: dict[str, Decimal | None] | None = None,
) -> DataFrame:
    """Month-end balances rolled forward from each account's earliest snapshot.

    Applies to accounts whose type is a key of ``floors`` (default: checking
    with a floor of 50.00, savings with none).  For every month after the
    opening snapshot's month through ``end_month``:
    ``b = max(previous b + flow, floor)``, the floor applied month by month.
    """
    floors = floors if floors is not None else {"checking": CHECKING_FLOOR, "savings": None}
    floor_col = F.lit(None).cast("decimal(12,2)")
    for account_type, floor in floors.items():
        if floor is not None:
            floor_col = F.when(F.col("account_type") == account_type, F.lit(floor)).otherwise(floor_col)
    chosen = accounts.where(F.col("account_type").isin(list(floors))).select("account_id", floor_col.alias("floor"))
    opening = balances.groupBy("account_id").agg(
        F.min_by(F.struct("as_of_date", "balance"), F.col("as_of_date")).alias("o")
    ).select("account_id", month_start(F.col("o.as_of_date")).alias("m0"), F.col("o.balance").alias("opening"))
    months = (
        opening.join(chosen, "account_id")
        .select(
            "account_id",
            "opening",
            "floor",
            F.explode(_months_between(F.add_months(F.col("m0"), 1), F.lit(end_month))).alias("month"),
        )
        .join(flows.select("account_id", "month", "flow"), ["account_id", "month"], "left")
        .withColumn("flow", F.coalesce("flow", F.lit(Decimal("0.00"))))
    )
    upto_now = W.partitionBy("account_id").orderBy("month").rowsBetween(W.unboundedPreceding, W.currentRow)
    running = months.withColumn("s", F.sum("flow").over(upto_now)).withColumn("min_s", F.min("s").over(upto_now))
    floored = F.col("s") + F.greatest(F.col("opening"), F.col("floor") - F.col("min_s"))
    unfloored = F.col("s") + F.col("opening")
    balance = F.when(F.col("floor").isNull(), unfloored).otherwise(floored)
    return running.select(
        "account_id",
        month_end(F.col("month")).alias("as_of_date"),
        balance.cast("decimal(24,2)").alias("balance"),
    )


def portfolio_balance(holdings: DataFrame) -> DataFrame:
    """Sum of position values per (account, snapshot date), each holding once.

    Both the per-holding deduplication and the sum are combined map-side, so
    an account holding a large share of all positions stays one row per task
    in each shuffle.
    """
    per_holding = holdings.select("holding_id", "account_id", "as_of_date", "market_value").dropDuplicates(
        ["holding_id"]
    )
    return per_holding.groupBy("account_id", "as_of_date").agg(
        F.sum("market_value").cast("decimal(24,2)").alias("balance")
    )


def position_starts(holdings: DataFrame) -> DataFrame:
    """Each (account, symbol) position's quantity, start price and first month.

    Taken from the earliest row with a non-zero quantity; the start price is
    ``cost_basis / quantity`` as a double.
    """
    rows = holdings.where(F.col("quantity") != 0)
    first = rows.groupBy("account_id", "symbol").agg(
        F.min_by(F.struct("as_of_date", "quantity", "cost_basis"), F.col("as_of_date")).alias("f")
    )
    return first.select(
        "account_id",
        "symbol",
        month_start(F.col("f.as_of_date")).alias("first_month"),
        F.col("f.quantity").cast("double").alias("quantity"),
        (F.col("f.cost_basis").cast("double") / F.col("f.quantity").cast("double")).alias("start_price"),
    )


def holdings_valuation(positions: DataFrame, growth: DataFrame, end_month: dt.date) -> DataFrame:
    """Value each position month by month by compounding its start price.

    ``positions`` has account_id, symbol, first_month, quantity, start_price
    (see ``position_starts``); ``growth`` has symbol, month, growth (a
    factor such as 1.02).  From the first month through ``end_month``:
    ``price_k = start_price × growth(first) × … × growth(k)``; cost stays at
    ``quantity × start_price``.  Both values are unrounded doubles.
    """
    months = positions.select(
        "account_id",
        "symbol",
        "quantity",
        "start_price",
        F.explode(_months_between(F.col("first_month"), F.lit(end_month))).alias("month"),
    ).join(growth.select("symbol", "month", "growth"), ["symbol", "month"], "left")
    upto_now = W.partitionBy("account_id", "symbol").orderBy("month").rowsBetween(W.unboundedPreceding, W.currentRow)
    compounded = months.withColumn("factor", F.product(F.coalesce("growth", F.lit(1.0))).over(upto_now))
    return compounded.select(
        "account_id",
        "symbol",
        month_end(F.col("month")).alias("as_of_date"),
        (F.col("quantity") * F.col("start_price")).alias("cost_basis"),
        (F.col("quantity") * F.col("start_price") * F.col("factor")).alias("market_value"),
    )


def budget_allocation(cashflow: DataFrame, categories: DataFrame, shares: dict[str, Decimal] | None = None) -> DataFrame:
    """Monthly group budgets as fixed shares of each user-month's income.

    ``limit_amount = income × share``, at least 0.01, rounded half away from
    zero; shares are matched to group categories by exact name.  Each
    cashflow row is expanded by a literal array of (group name, share) and the
    names are resolved with an equi-join on the taxonomy.
    """
    shares = shares if shares is not None else BUDGET_SHARES
    share_items = F.array(
        *[F.struct(F.lit(name).alias("group_name"), F.lit(share).alias("share")) for name, share in shares.items()]
    )
    groups = categories.where(F.col("parent_category_id").isNull()).select(
        "category_id", F.col("name").alias("group_name")
    )
    expanded = cashflow.select("user_id", "txn_month", "total_income", F.explode(share_items).alias("s")).select(
        "user_id", "txn_month", "total_income", "s.group_name", "s.share"
    )
    return expanded.join(groups, "group_name").select(
        "user_id",
        "category_id",
        F.col("txn_month").alias("period_month"),
        money_floor(F.col("total_income") * F.col("share")).alias("limit_amount"),
    )


def spend_cashflow_reconciliation(cashflow: DataFrame, spending: DataFrame) -> DataFrame:
    """Per cashflow row, total spend against the sum of its group spend; the difference should be 0."""
    by_month = spending.groupBy("user_id", "txn_month").agg(F.sum("total_spend").alias("category_spend"))
    return cashflow.join(by_month, ["user_id", "txn_month"], "left").select(
        "user_id",
        "txn_month",
        F.col("total_spend").alias("cashflow_spend"),
        F.coalesce("category_spend", F.lit(Decimal("0.00"))).cast("decimal(32,2)").alias("category_spend"),
    ).withColumn("difference", F.col("cashflow_spend") - F.col("category_spend"))


def checking_balance_reconciliation(accounts: DataFrame, balances: DataFrame, rolled: DataFrame) -> DataFrame:
    """Reported checking balances against rolled-forward ones, on dates both have."""
    checking = accounts.where(F.col("account_type") == "checking").select("account_id")
    return (
        rolled.join(checking, "account_id", "left_semi")
        .join(balances.select("account_id", "as_of_date", F.col("balance").alias("reported_balance")), ["account_id", "as_of_date"])
        .select(
            "account_id",
            "as_of_date",
            "reported_balance",
            F.col("balance").alias("rolled_balance"),
            (F.col("reported_balance") - F.col("balance")).alias("difference"),
        )
    )


def portfolio_balance_reconciliation(accounts: DataFrame, balances: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Investment balances against the value of their positions, on dates either side has."""
    investment = accounts.where(F.col("account_type") == "investment").select("account_id")
    held = portfolio.join(investment, "account_id", "left_semi").select(
        "account_id", "as_of_date", F.col("balance").alias("holdings_value")
    )
    reported = balances.join(investment, "account_id", "left_semi").select(
        "account_id", "as_of_date", F.col("balance").alias("reported_balance")
    )
    return held.join(reported, ["account_id", "as_of_date"], "full_outer").select(
        "account_id",
        "as_of_date",
        "holdings_value",
        "reported_balance",
        (F.col("reported_balance") - F.col("holdings_value")).alias("difference"),
    )


def balance_snapshot_gaps(balances: DataFrame) -> DataFrame:
    """Month-ends between an account's first and last month-end snapshot that have no snapshot.

    Net worth is never carried forward, so each gap is a month in which the
    account is missing from its owner's net worth.  Mid-month snapshots
    neither open nor fill a month-end.  The spine per account is bounded by
    its history and built with ``sequence``; the anti join is on
    (account, date), which no single account dominates.
    """
    month_ends = balances.where(F.col("as_of_date") == F.last_day("as_of_date")).select("account_id", "as_of_date")
    spans = month_ends.groupBy("account_id").agg(
        F.min("as_of_date").alias("first_end"), F.max("as_of_date").alias("last_end")
    )
    expected = spans.select(
        "account_id",
        F.explode(_months_between(month_start(F.col("first_end")), month_start(F.col("last_end")))).alias("month"),
    ).select("account_id", month_end(F.col("month")).alias("missing_month_end"))
    present = month_ends.select("account_id", F.col("as_of_date").alias("missing_month_end"))
    return expected.join(present, ["account_id", "missing_month_end"], "left_anti")


def portfolio_performance(holdings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cost, value, gain and share of the portfolio per user, date and asset class, over all accounts of a user.

    Positions are summed per account first, so the join to owners sees one row per account, date and class.  Percentages come
    from the exact sums and are NULL where they would divide by zero.
    """
    per_account = holdings.groupBy("account_id", "as_of_date", "asset_class").agg(F.sum("market_value").alias("market_value"), F.sum("cost_basis").alias("cost_basis"))
    grain = ["user_id", "as_of_date", "asset_class"]
    totals = per_account.join(accounts.select("account_id", "user_id"), "account_id").groupBy(*grain).agg(
        F.sum("market_value").cast("decimal(24,2)").alias("market_value"), F.sum("cost_basis").cast("decimal(24,2)").alias("cost_basis")
    )
    whole = F.sum("market_value").over(W.partitionBy("user_id", "as_of_date")).cast("decimal(24,2)")
    gain = (F.col("market_value") - F.col("cost_basis")).cast("decimal(25,2)")
    return totals.withColumn("gain", gain).withColumn("whole", whole).select(
        *grain,
        "market_value",
        "cost_basis",
        "gain",
        round_ratio(F.col("gain") * F.lit(100), F.col("cost_basis"), 1, 22).alias("gain_pct"),
        round_ratio(F.col("market_value") * F.lit(100), F.col("whole"), 1, 22).alias("weight_pct"),
    )
