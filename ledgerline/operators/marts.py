"""Monthly finance marts: spending, cashflow, net worth, budgets and peers.

Spending and cashflow are computed from a per-(account, month, category)
pre-aggregate of the distinct transactions.  The pre-aggregate is combined
map-side, so a very busy account contributes a handful of rows per task to the
shuffle, and the join to accounts then runs on aggregated rows instead of raw
transactions.  Sums of decimals are exact, so summing in two steps gives the
same totals as summing once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import budget_status, month_start, normalized_direction, round_ratio, utc_month
from ledgerline.operators.dimensions import dim_category
from ledgerline.operators.enrich import distinct_transactions

ZERO = Decimal("0.00")
SPEND = "decimal(22,2)"


DEBIT, CREDIT, OTHER = 1, 2, 0


def direction_code(direction: F.Column) -> F.Column:
    """Normalized direction as a small integer: 1 debit, 2 credit, 0 anything else."""
    d = normalized_direction(direction)
    return F.when(d == "debit", F.lit(DEBIT)).when(d == "credit", F.lit(CREDIT)).otherwise(F.lit(OTHER)).cast("tinyint")


def account_category_months(transactions: DataFrame) -> DataFrame:
    """Per (account_id, txn_month, category_id): debit and credit sums and counts.

    Every distinct transaction lands in exactly one row; ``txn_count`` counts
    all of them, including directions that are neither debit nor credit.  The
    month and a direction code are computed before the deduplication shuffle,
    so only fixed-width values move and the deduplication is hash-based.
    """
    txns = distinct_transactions(
        transactions.select(
            "transaction_id",
            "account_id",
            "category_id",
            utc_month(F.col("txn_ts")).alias("txn_month"),
            direction_code(F.col("direction")).alias("dir"),
            "amount",
        )
    )
    is_debit = F.col("dir") == DEBIT
    is_credit = F.col("dir") == CREDIT
    return txns.groupBy("account_id", "txn_month", "category_id").agg(
        F.sum(F.when(is_debit, F.col("amount"))).alias("debit_amount"),
        F.count(F.when(is_debit, F.lit(1))).alias("debit_count"),
        F.sum(F.when(is_credit, F.col("amount"))).alias("credit_amount"),
        F.count(F.lit(1)).alias("txn_count"),
    )


def user_category_months(transactions: DataFrame, accounts: DataFrame, categories: DataFrame) -> DataFrame:
    """The account pre-aggregate joined to owners and category groups.

    Same join semantics as ``transactions_enriched``: unknown accounts and
    categories drop out.
    """
    owners = accounts.select("account_id", "user_id")
    cats = dim_category(categories).select(
        "category_id", F.col("kind").alias("category_kind"), "group_id", "group_name"
    )
    return account_category_months(transactions).join(owners, "account_id").join(cats, "category_id")


def spending_from(user_months: DataFrame) -> DataFrame:
    """``monthly_spending`` from the ``user_category_months`` pre-aggregate."""
    rows = user_months.where((F.col("category_kind") == "expense") & (F.col("debit_count") > 0))
    return rows.groupBy("user_id", "txn_month", "group_id", "group_name").agg(
        F.sum("debit_amount").cast(SPEND).alias("total_spend"),
        F.sum("debit_count").alias("txn_count"),
    ).select("user_id", "txn_month", "group_id", "group_name", "total_spend", "txn_count")


def cashflow_from(user_months: DataFrame) -> DataFrame:
    """``monthly_cashflow`` from the ``user_category_months`` pre-aggregate."""
    income = F.when(F.col("category_kind") == "income", F.col("credit_amount"))
    spend = F.when(F.col("category_kind") == "expense", F.col("debit_amount"))
    totals = user_months.groupBy("user_id", "txn_month").agg(
        F.coalesce(F.sum(income), F.lit(ZERO)).cast(SPEND).alias("total_income"),
        F.coalesce(F.sum(spend), F.lit(ZERO)).cast(SPEND).alias("total_spend"),
    )
    return totals.select(
        "user_id",
        "txn_month",
        "total_income",
        "total_spend",
        (F.col("total_income") - F.col("total_spend")).alias("net_cashflow"),
    )


def monthly_spending(transactions: DataFrame, accounts: DataFrame, categories: DataFrame) -> DataFrame:
    """Spend and count per (user, month, group) from debits on expense categories.

    Credits on expense categories (refunds) never reduce spend and debits on
    income categories are left out.
    """
    return spending_from(user_category_months(transactions, accounts, categories))


def monthly_cashflow(transactions: DataFrame, accounts: DataFrame, categories: DataFrame) -> DataFrame:
    """Income, spend and net per (user, month) with at least one enriched transaction.

    Income is credits on income-kind categories, spend is debits on
    expense-kind categories; a credit on an expense category or a debit on an
    income category counts in neither, but its month still gets a row.
    """
    return cashflow_from(user_category_months(transactions, accounts, categories))


def net_worth_monthly(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Signed sum of each user's balance snapshots per month.

    No carry-forward: a month without snapshots has no row, and two snapshots
    of one account in a month both count.  Snapshots of unknown accounts drop
    out.  Snapshots are summed per (account, month) map-side before the join
    to accounts, so the join sees one row per account-month.
    """
    owners = accounts.select("account_id", "user_id")
    per_account = balances.groupBy("account_id", month_start(F.col("as_of_date")).alias("balance_month")).agg(
        F.sum("balance").alias("balance")
    )
    return (
        per_account.join(owners, "account_id")
        .groupBy("user_id", "balance_month")
        .agg(F.sum("balance").cast("decimal(24,2)").alias("net_worth"))
    )


def budget_variance(budgets: DataFrame, spending: DataFrame) -> DataFrame:
    """Each budget against the spend of its user, group and exact month.

    A budget on a leaf category or dated mid-month matches nothing and shows
    0.00 spend; spend without a budget gives no row.
    """
    spend = spending.select(
        "user_id",
        F.col("group_id").alias("category_id"),
        F.col("txn_month").alias("period_month"),
        "total_spend",
    )
    actual = F.coalesce(F.col("total_spend"), F.lit(ZERO)).cast(SPEND)
    joined = budgets.select("budget_id", "user_id", "category_id", "period_month", "limit_amount").join(
        spend, ["user_id", "category_id", "period_month"], "left"
    ).withColumn("actual_spend", actual)
    return joined.select(
        "budget_id",
        "user_id",
        F.col("category_id").alias("group_id"),
        "period_month",
        "limit_amount",
        "actual_spend",
        (F.col("actual_spend") - F.col("limit_amount")).alias("variance"),
        round_ratio(F.col("actual_spend") * F.lit(100), F.col("limit_amount"), 1, 20).alias("pct_of_limit"),
        budget_status(F.col("actual_spend"), F.col("limit_amount")).alias("status"),
        (F.col("actual_spend") > F.col("limit_amount")).alias("over_budget"),
    )


def over_budget_report(variance: DataFrame, categories: DataFrame) -> DataFrame:
    """Budgets whose spend is strictly above the limit, with the group name.

    The name is the ``dim_category`` group name of the budget's category
    (NULL when that category is missing).
    """
    names = dim_category(categories).select(F.col("category_id").alias("group_id"), "group_name")
    return (
        variance.where(F.col("over_budget"))
        .join(names, "group_id", "left")
        .select(
            "budget_id",
            "user_id",
            "group_id",
            "group_name",
            "period_month",
            "limit_amount",
            "actual_spend",
            "variance",
        )
    )


def peer_comparison(cashflow: DataFrame, users: DataFrame) -> DataFrame:
    """Each user-month's spend against the mean spend of its income band that month.

    The band mean is carried as an exact sum ``S`` and count ``n``; the rounded
    outputs are ``S/n``, ``(spend·n − S)/n`` and ``spend·n·100/S``, each rounded
    once, half away from zero.  Only a handful of bands exist, so the mean is a
    grouped aggregate rather than a window over a few huge partitions.  It has
    one row per band and month, so it is sent to all tasks and the user-months
    stay where they are.
    """
    rows = cashflow.select("user_id", "txn_month", "total_spend").join(
        users.select("user_id", "income_band"), "user_id"
    )
    bands = rows.groupBy("income_band", "txn_month").agg(
        F.sum("total_spend").alias("band_spend"),
        F.count(F.lit(1)).alias("band_users"),
    )
    joined = rows.join(F.broadcast(bands), ["income_band", "txn_month"])
    spend_n = F.col("total_spend") * F.col("band_users")
    return joined.select(
        "user_id",
        "income_band",
        "txn_month",
        "total_spend",
        round_ratio(F.col("band_spend"), F.col("band_users"), 2, 22).alias("peer_avg_spend"),
        round_ratio(spend_n - F.col("band_spend"), F.col("band_users"), 2, 23).alias("spend_vs_peer"),
        round_ratio(spend_n * F.lit(100), F.col("band_spend"), 1, 22).alias("pct_of_peer"),
    )


def merchant_spend(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Debit spend and count per merchant and UTC month, with the merchant's name and default category.

    Each transaction counts once; debits without a merchant, or naming an
    unknown merchant, drop out.  Merchants follow a steep power law, so the
    sum is combined map-side before the shuffle on (merchant, month) and the
    fixed-size merchant list is joined to the aggregate, not to raw rows.
    """
    txns = distinct_transactions(
        transactions.select(
            "transaction_id",
            "merchant_id",
            utc_month(F.col("txn_ts")).alias("txn_month"),
            direction_code(F.col("direction")).alias("dir"),
            "amount",
        )
    ).where((F.col("dir") == DEBIT) & F.col("merchant_id").isNotNull())
    totals = txns.groupBy("merchant_id", "txn_month").agg(
        F.sum("amount").cast(SPEND).alias("total_spend"), F.count(F.lit(1)).alias("txn_count")
    )
    names = merchants.select("merchant_id", F.col("name").alias("merchant_name"), "default_category_id")
    return totals.join(names, "merchant_id").select(
        "merchant_id", "merchant_name", "default_category_id", "txn_month", "total_spend", "txn_count"
    )
