"""What a new build of the marts would change, before it is published."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.warehouse import MARTS

KEYS = {
    "dim_user": ("user_id",),
    "dim_category": ("category_id",),
    "fct_monthly_spending": ("user_id", "txn_month", "group_id"),
    "fct_monthly_cashflow": ("user_id", "txn_month"),
    "fct_budget_variance": ("budget_id",),
    "fct_net_worth_monthly": ("user_id", "balance_month"),
    "mart_peer_comparison": ("user_id", "txn_month"),
    "mart_ai_context": ("user_id",),
}
_LAYOUT = ("blocks", "block")  # folders of the context, not part of its rows


def table_changes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row of counts: rows in each, added, removed and changed, and the names of the columns that changed.

    ``key`` is unique in both.  Values are compared exactly, lists in their order, and two NULLs are equal.  A column that
    only one side has differs in every row that both have.  Both sides meet in one join, and only counts leave it.
    """
    columns = sorted((set(old.columns) | set(new.columns)) - set(key))
    before = old.select(F.struct(*old.columns).alias("o"))
    after = new.select(F.struct(*new.columns).alias("n"))
    both = before.join(after, reduce(lambda a, b: a & b, (F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in key)), "full")
    has_old, has_new = F.col("o").isNotNull(), F.col("n").isNotNull()

    def differs(name: str) -> F.Column:
        shared = name in old.columns and name in new.columns
        return has_old & has_new & (~F.col("o")[name].eqNullSafe(F.col("n")[name]) if shared else F.lit(True))

    marked = both.select(has_old.alias("old"), has_new.alias("new"), F.array(F.lit(False), *(differs(c) for c in columns)).alias("differs"))
    changed = [F.when(F.max(F.col("differs")[i]), F.lit(c)) for i, c in enumerate(columns, 1)]
    return marked.agg(
        F.count_if("old").alias("rows_old"),
        F.count_if("new").alias("rows_new"),
        F.count_if(~F.col("old")).alias("rows_added"),
        F.count_if(~F.col("new")).alias("rows_removed"),
        F.count_if(F.array_contains("differs", True)).alias("rows_changed"),
        F.array_compact(F.array(F.lit(None).cast("string"), *changed)).alias("changed_columns"),
    )


def mart_changes(spark: SparkSession, old: Mapping[str, str], new: Mapping[str, str]) -> DataFrame:
    """``table_changes`` of every mart between two stored builds, given as their paths; neither is published or altered."""
    parts = []
    for mart in MARTS:
        before, after = (spark.read.parquet(paths[mart.name]).drop(*_LAYOUT) for paths in (old, new))
        parts.append(table_changes(before, after, KEYS[mart.name]).select(F.lit(mart.name).alias("model"), "*"))
    return reduce(DataFrame.unionByName, parts)
