"""Data-quality checks.

A check is a query whose rows are the failures: no rows means it passes.
``quality_report`` and ``check_constraints`` run whole suites and return one
row per check with a failure count, computing every row-level rule of a table
in a single aggregate pass over it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (empty or blank text is not NULL)."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by two or more rows, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match), with their row counts."""
    allowed = list(values)
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(allowed))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def dangling_keys(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` absent from the parent, with their child row counts.

    The child is reduced to (value, rows) with a map-side combined aggregate
    first, so a value that holds a large share of the rows costs one row per
    task in the shuffle and the anti join compares distinct values only.
    """
    per_key = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(column)).agg(
        F.count(F.lit(1)).alias("n_records")
    )
    keys = parent.select(F.col(key).alias(column))
    return per_key.join(keys, column, "left_anti")


def check_relationships(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``key``; one output row per child row.

    The dangling values are found on distinct keys, then the child's column
    is semi-joined against that (usually tiny) set, which Spark broadcasts
    when its measured size allows.
    """
    missing = dangling_keys(child, column, parent, key).select(column)
    return child.select(column).join(missing, column, "left_semi")


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` held by two or more rows; NULLs group together."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


# --------------------------------------------------------------------------- suites


@dataclass(frozen=True)
class Check:
    """One declared check of a table.

    ``kind`` is ``not_null``, ``unique``, ``unique_combination``,
    ``accepted_values`` or ``relationships``; ``values`` is the allowed set
    and ``parent`` the ``(table, key)`` a reference must match.  The column of
    a ``unique_combination`` is a comma-separated list.
    """

    table: str
    kind: str
    column: str
    values: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None


def _nn(table: str, column: str) -> Check:
    return Check(table, "not_null", column)


def _u(table: str, column: str) -> Check:
    return Check(table, "unique", column)


def _av(table: str, column: str, values: tuple[str, ...]) -> Check:
    return Check(table, "accepted_values", column, values=values)


def _r(table: str, column: str, parent: str, key: str) -> Check:
    return Check(table, "relationships", column, parent=(parent, key))


# The 31 declared checks of the source tables.
SOURCE_CHECKS: tuple[Check, ...] = (
    _nn("users", "user_id"),
    _u("users", "user_id"),
    _nn("users", "email"),
    _u("users", "email"),
    _av("users", "income_band", schemas.INCOME_BANDS),
    _nn("accounts", "account_id"),
    _u("accounts", "account_id"),
    _nn("accounts", "user_id"),
    _r("accounts", "user_id", "users", "user_id"),
    _av("accounts", "account_type", schemas.ACCOUNT_TYPES),
    _nn("categories", "category_id"),
    _u("categories", "category_id"),
    _av("categories", "kind", schemas.CATEGORY_KINDS),
    _nn("merchants", "merchant_id"),
    _u("merchants", "merchant_id"),
    _r("merchants", "default_category_id", "categories", "category_id"),
    _nn("transactions", "transaction_id"),
    _u("transactions", "transaction_id"),
    _nn("transactions", "account_id"),
    _r("transactions", "account_id", "accounts", "account_id"),
    _nn("transactions", "category_id"),
    _r("transactions", "category_id", "categories", "category_id"),
    _av("transactions", "direction", schemas.DIRECTIONS),
    _nn("budgets", "budget_id"),
    _u("budgets", "budget_id"),
    _r("budgets", "user_id", "users", "user_id"),
    _nn("account_balances", "account_id"),
    _r("account_balances", "account_id", "accounts", "account_id"),
    _nn("holdings", "holding_id"),
    _u("holdings", "holding_id"),
    _r("holdings", "account_id", "accounts", "account_id"),
)

# Keys, grain and status values of the marts.
MART_CHECKS: tuple[Check, ...] = (
    _nn("dim_user", "user_id"),
    _u("dim_user", "user_id"),
    _nn("dim_category", "category_id"),
    _u("dim_category", "category_id"),
    _nn("fct_monthly_spending", "total_spend"),
    Check("fct_monthly_spending", "unique_combination", "user_id,txn_month,group_id"),
    Check("fct_monthly_cashflow", "unique_combination", "user_id,txn_month"),
    _nn("fct_budget_variance", "budget_id"),
    _u("fct_budget_variance", "budget_id"),
    _av("fct_budget_variance", "status", ("over", "near", "under")),
    Check("fct_net_worth_monthly", "unique_combination", "user_id,balance_month"),
    Check("mart_peer_comparison", "unique_combination", "user_id,txn_month"),
    _nn("mart_ai_context", "user_id"),
    _u("mart_ai_context", "user_id"),
    _nn("mart_ai_context", "latest_month"),
)

# Keys and references of the staging tables.
STAGING_CHECKS: tuple[Check, ...] = (
    _nn("stg_users", "user_id"),
    _u("stg_users", "user_id"),
    _nn("stg_accounts", "account_id"),
    _u("stg_accounts", "account_id"),
    _nn("stg_accounts", "user_id"),
    _r("stg_accounts", "user_id", "stg_users", "user_id"),
    _nn("stg_categories", "category_id"),
    _u("stg_categories", "category_id"),
    _nn("stg_merchants", "merchant_id"),
    _u("stg_merchants", "merchant_id"),
    _nn("stg_transactions", "transaction_id"),
    _u("stg_transactions", "transaction_id"),
    _nn("stg_transactions", "account_id"),
    _r("stg_transactions", "account_id", "stg_accounts", "account_id"),
    _nn("stg_transactions", "category_id"),
    _r("stg_transactions", "category_id", "stg_categories", "category_id"),
    _av("stg_transactions", "direction", schemas.DIRECTIONS),
    _nn("stg_transactions", "amount"),
    _nn("stg_budgets", "budget_id"),
    _u("stg_budgets", "budget_id"),
    _r("stg_account_balances", "account_id", "stg_accounts", "account_id"),
    _nn("stg_holdings", "holding_id"),
    _u("stg_holdings", "holding_id"),
)

INSIGHT_CHECKS: tuple[Check, ...] = (_nn("mart_ai_insights", "insight_id"), _u("mart_ai_insights", "insight_id"))

REPORT_COLUMNS = ["table_name", "check_name", "column_name", "failures", "passed"]


def _count_rows(df: DataFrame, table: str, check: str, column: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(column).alias("column_name"),
        "failures",
    )


def _relationship_failures(child: DataFrame, column: str, parent: DataFrame, key: str, table: str) -> DataFrame:
    """Count child rows with a dangling reference, comparing per-key counts instead of rows.

    The child is first reduced to (key, rows) with a map-side combined
    aggregate, so a key that holds a large share of the rows costs one row per
    task in the shuffle and the anti join sees distinct keys only.
    """
    dangling = dangling_keys(child, column, parent, key)
    return dangling.agg(F.coalesce(F.sum("n_records"), F.lit(0)).alias("failures")).select(
        F.lit(table).alias("table_name"),
        F.lit("relationships").alias("check_name"),
        F.lit(column).alias("column_name"),
        "failures",
    )


def _report_rows(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        by_table.setdefault(check.table, []).append(check)
    for table, table_checks in by_table.items():
        df = tables[table]
        # NULL counts and out-of-set distinct counts of a table in one pass, unpivoted to one row per check.
        row_level = [c for c in table_checks if c.kind in ("not_null", "accepted_values")]
        if row_level:
            measures = []
            for i, c in enumerate(row_level):
                if c.kind == "not_null":
                    measures.append(F.count_if(F.col(c.column).isNull()).alias(f"c{i}"))
                else:
                    outside = F.col(c.column).isNotNull() & ~F.col(c.column).isin(list(c.values))
                    measures.append(F.count_distinct(F.when(outside, F.col(c.column))).alias(f"c{i}"))
            counts = df.agg(*measures)
            stacked = counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(c.kind).alias("check_name"),
                                F.lit(c.column).alias("column_name"),
                                F.col(f"c{i}").cast("bigint").alias("failures"),
                            )
                            for i, c in enumerate(row_level)
                        ]
                    )
                ).alias("r")
            )
            parts.append(stacked.select(F.lit(table).alias("table_name"), "r.check_name", "r.column_name", "r.failures"))
        for c in table_checks:
            if c.kind == "unique":
                parts.append(_count_rows(check_unique(df, c.column), table, "unique", c.column))
            elif c.kind == "unique_combination":
                parts.append(_count_rows(check_unique_combination(df, c.column.split(",")), table, c.kind, c.column))
            elif c.kind == "relationships":
                parent_table, key = c.parent
                parts.append(_relationship_failures(df, c.column, tables[parent_table], key, table))
    return parts


def quality_report(tables: Mapping[str, DataFrame], checks: Sequence[Check] = SOURCE_CHECKS) -> DataFrame:
    """One row per check: table, check, column, failure count and whether it passed.

    Failures count NULL rows (not_null), distinct repeated values (unique) or
    combinations of values (unique_combination),
    distinct values outside the set (accepted_values) and child rows with a
    dangling reference (relationships).
    """
    rows = reduce(DataFrame.unionByName, _report_rows(checks, tables))
    return rows.select(
        "table_name",
        "check_name",
        "column_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def failing_tables(report: DataFrame) -> set[str]:
    """Names of tables with at least one failing check (a small driver-side set)."""
    return {r["table_name"] for r in report.where(~F.col("passed")).select("table_name").distinct().collect()}


# --------------------------------------------------------------------------- table rules


@dataclass(frozen=True)
class Rule:
    """A declared table rule that a file format cannot enforce.

    Either a row rule (``predicate`` true for a good row; NULL passes) or a
    uniqueness rule over ``columns``.
    """

    table: str
    name: str
    predicate: Column | None = None
    columns: tuple[str, ...] = ()


def _in_set(table: str, column: str, values: tuple[str, ...]) -> Rule:
    return Rule(table, column, predicate=F.col(column).isin(list(values)))


def declared_rules() -> list[Rule]:
    """The ledger's declared value and key rules, in report order."""
    return [
        Rule("transactions", "amount", predicate=F.col("amount") > 0),
        _in_set("transactions", "direction", schemas.DIRECTIONS),
        Rule("budgets", "limit_amount", predicate=F.col("limit_amount") > 0),
        _in_set("users", "age_band", schemas.AGE_BANDS),
        _in_set("users", "income_band", schemas.INCOME_BANDS),
        _in_set("categories", "kind", schemas.CATEGORY_KINDS),
        _in_set("accounts", "account_type", schemas.ACCOUNT_TYPES),
        _in_set("holdings", "asset_class", schemas.ASSET_CLASSES),
        _in_set("insights", "insight_type", schemas.INSIGHT_TYPES),
        Rule("budgets", "user_id,category_id,period_month", columns=("user_id", "category_id", "period_month")),
        Rule("account_balances", "account_id,as_of_date", columns=("account_id", "as_of_date")),
    ]


def check_constraints(tables: Mapping[str, DataFrame], rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per rule with the number of rows breaking it.

    Row rules of one table are evaluated together in one aggregate; a NULL
    value passes (``predicate`` is NULL, not false).  For a uniqueness rule
    every row of a repeated combination fails.
    """
    rules = list(rules) if rules is not None else declared_rules()
    parts: list[DataFrame] = []
    order = {(r.table, r.name): i for i, r in enumerate(rules)}
    row_rules: dict[str, list[Rule]] = {}
    for r in rules:
        if r.predicate is not None:
            row_rules.setdefault(r.table, []).append(r)
        else:
            repeated = check_unique_combination(tables[r.table].select(*r.columns), list(r.columns))
            parts.append(
                repeated.agg(F.coalesce(F.sum("n_records"), F.lit(0)).alias("failures")).select(
                    F.lit(r.table).alias("table_name"), F.lit(r.name).alias("rule_name"), "failures"
                )
            )
    for table, table_rules in row_rules.items():
        counts = tables[table].agg(
            *[F.count_if(~F.coalesce(r.predicate, F.lit(True))).alias(f"c{i}") for i, r in enumerate(table_rules)]
        )
        stacked = counts.select(
            F.explode(
                F.array(
                    *[F.struct(F.lit(r.name).alias("rule_name"), F.col(f"c{i}").alias("failures")) for i, r in enumerate(table_rules)]
                )
            ).alias("r")
        )
        parts.append(stacked.select(F.lit(table).alias("table_name"), "r.rule_name", "r.failures"))
    rows = reduce(DataFrame.unionByName, parts)
    ranks = F.create_map(*[x for (t, n), i in order.items() for x in (F.lit(f"{t}|{n}"), F.lit(i))])
    return rows.select(
        "table_name",
        "rule_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
        ranks[F.concat_ws("|", "table_name", "rule_name")].alias("_order"),
    ).orderBy("_order").drop("_order")
