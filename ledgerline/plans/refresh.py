"""Bringing the published spending and cashflow marts up to date with a delivery of transactions.

Only the delivery is aggregated.  The ledger behind the marts is read for one column, to leave out transactions that were
counted before, and of the marts only the user-months that the delivery touches are computed anew; the rest is copied.

What was delivered is published in the same step as the marts it changed.  So a refresh that fails leaves the previous
version current and can be repeated, and one that succeeded finds nothing new in the same delivery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import marts
from ledgerline.operators.enrich import distinct_transactions
from ledgerline.sources.versioned import VersionedTables, new_version

_DELIVERY = "delivery/"
_KEY = ["user_id", "txn_month"]
_COLUMNS = ["transaction_id", "account_id", "category_id", "txn_ts", "direction", "amount"]


def _not_counted(store: VersionedTables, counted: DataFrame, delivery: DataFrame) -> DataFrame:
    """The delivered transactions that neither ``counted`` nor an earlier delivery holds, each once.

    The delivery is small beside the ledger, so Spark sends its ids to the ledger's tasks where their size allows.
    """
    delivered = distinct_transactions(delivery.select(*_COLUMNS))
    ids = delivered.select("transaction_id")
    paths = [r["path"] for r in store.current().where(F.col("table_name").startswith(_DELIVERY)).select("path").collect()]
    earlier = [counted.select("transaction_id")] + ([store.spark.read.parquet(*paths).select("transaction_id")] if paths else [])
    known = reduce(DataFrame.unionByName, earlier).join(ids, "transaction_id", "left_semi")
    return delivered.join(known, "transaction_id", "left_anti")


def _updated(mart: DataFrame, change: DataFrame, touched: DataFrame) -> DataFrame:
    """The mart with the amounts and counts of ``change`` added; months of users that are not ``touched`` pass as they are."""
    keys = [f.name for f in mart.schema if f.name in ("user_id", "txn_month", "group_id", "group_name")]
    sums = [f for f in mart.schema if f.name not in keys]
    before = mart.join(touched, _KEY, "left_semi").select(*mart.columns)
    after = before.unionByName(change).groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in sums])
    return mart.join(touched, _KEY, "left_anti").select(*mart.columns).unionByName(after.select(*mart.columns))


def refresh_marts(store: VersionedTables, counted: DataFrame, delivery: DataFrame, accounts: DataFrame, categories: DataFrame) -> DataFrame:
    """Adds a delivery to the published spending and cashflow marts; returns the user-months it touched, before and after.

    ``counted`` holds the transactions of the last full build.  Late transactions change the month they belong to, and
    re-deliveries change nothing.  A user-month is returned when the delivery brings a new transaction for it, even if no
    total changes.  Afterwards both marts equal a full build over everything delivered, as long as accounts and categories
    are those of that build.
    """
    published = store.read_all(["fct_monthly_spending", "fct_monthly_cashflow"])
    version = new_version()
    fresh = store.write("delivery", _not_counted(store, counted, delivery), version, layer="_deliveries")
    fresh_rows = store.spark.read.parquet(fresh)
    months = store.write("months", marts.user_category_months(fresh_rows, accounts, categories), version, layer="_work")
    change = store.spark.read.parquet(months)
    touched = change.select(*_KEY).distinct()

    spending = _updated(published["fct_monthly_spending"], marts.spending_from(change), touched)
    cashflow = _updated(published["fct_monthly_cashflow"], marts.cashflow_from(change), touched)
    paths = {
        "fct_monthly_spending": store.write("fct_monthly_spending", spending, version, layer="marts"),
        "fct_monthly_cashflow": store.write("fct_monthly_cashflow", cashflow, version, layer="marts"),
    }
    before = published["fct_monthly_cashflow"].select(*_KEY, F.col("total_income").alias("previous_income"), F.col("total_spend").alias("previous_spend"))
    now = store.spark.read.parquet(paths["fct_monthly_cashflow"])
    rows = touched.join(now, _KEY).join(before, _KEY, "left").select(
        *_KEY, "previous_income", "previous_spend", "total_income", "total_spend", "net_cashflow"
    )
    changes = store.spark.read.parquet(store.write("changes", rows, version, layer="_work"))
    delivered = fresh_rows.count()
    if delivered:
        entries = [(name, "marts", version, path, store.spark.read.parquet(path).count()) for name, path in paths.items()]
        store.publish([*entries, (f"{_DELIVERY}{version}", "_deliveries", version, fresh, delivered)])
    return changes
