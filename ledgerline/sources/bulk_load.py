"""Repeatable truncate-and-load of raw ledger files into typed source tables.

Tables load parents before children.  Within a table, exact repeated rows
load once; a row is quarantined (written with its reason) when it breaks a
declared rule: a NULL in a required column, an enumerated value outside its
set, a non-positive amount or limit, a key already taken by a different row,
or a reference to a row that did not load.  Each load writes a fresh
version that is published when written (see ``ledgerline.sources.versioned``),
so a rerun replaces the tables and yields the same counts.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.sources.tables import read_table
from ledgerline.sources.versioned import VersionedTables, new_version


@dataclass(frozen=True)
class TableRules:
    key: str
    required: tuple[str, ...]
    enums: dict[str, tuple[str, ...]]
    positive: tuple[str, ...] = ()
    references: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent key)


# Declared constraints of the eight ledger tables, parents first.
LOAD_RULES: dict[str, TableRules] = {
    "users": TableRules(
        "user_id",
        ("user_id", "full_name", "email", "country", "age_band", "income_band", "employment_status", "signup_date", "created_at"),
        {"age_band": schemas.AGE_BANDS, "income_band": schemas.INCOME_BANDS},
    ),
    "categories": TableRules(
        "category_id", ("category_id", "name", "kind"), {"kind": schemas.CATEGORY_KINDS}
    ),
    "merchants": TableRules(
        "merchant_id",
        ("merchant_id", "name", "default_category_id"),
        {},
        references=(("default_category_id", "categories", "category_id"),),
    ),
    "accounts": TableRules(
        "account_id",
        ("account_id", "user_id", "account_type", "institution", "currency", "opened_at", "is_active"),
        {"account_type": schemas.ACCOUNT_TYPES},
        references=(("user_id", "users", "user_id"),),
    ),
    "transactions": TableRules(
        "transaction_id",
        ("transaction_id", "account_id", "txn_ts", "amount", "direction", "category_id", "currency"),
        {"direction": schemas.DIRECTIONS},
        positive=("amount",),
        references=(
            ("account_id", "accounts", "account_id"),
            ("category_id", "categories", "category_id"),
            ("merchant_id", "merchants", "merchant_id"),
        ),
    ),
    "budgets": TableRules(
        "budget_id",
        ("budget_id", "user_id", "category_id", "period_month", "limit_amount", "currency"),
        {},
        positive=("limit_amount",),
        references=(("user_id", "users", "user_id"), ("category_id", "categories", "category_id")),
    ),
    "account_balances": TableRules(
        "account_id,as_of_date",
        ("account_id", "as_of_date", "balance"),
        {},
        references=(("account_id", "accounts", "account_id"),),
    ),
    "holdings": TableRules(
        "holding_id",
        ("holding_id", "account_id", "symbol", "asset_class", "quantity", "cost_basis", "market_value", "as_of_date"),
        {"asset_class": schemas.ASSET_CLASSES},
        references=(("account_id", "accounts", "account_id"),),
    ),
}


def _row_reason(rules: TableRules) -> Column:
    reason = F.lit(None).cast("string")
    checks: list[tuple[Column, str]] = []
    for c in rules.required:
        checks.append((F.col(c).isNull(), f"null {c}"))
    for c, values in rules.enums.items():
        checks.append((F.col(c).isNotNull() & ~F.col(c).isin(list(values)), f"invalid {c}"))
    for c in rules.positive:
        checks.append((F.col(c).isNotNull() & (F.col(c) <= 0), f"non-positive {c}"))
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return reason


@dataclass
class LoadedTable:
    """Rows of one table after the checks: ``_reason`` is NULL for rows that load."""

    checked: DataFrame
    columns: list[str]

    @property
    def loaded(self) -> DataFrame:
        return self.checked.where(F.col("_reason").isNull()).select(*self.columns)

    @property
    def quarantined(self) -> DataFrame:
        return self.checked.where(F.col("_reason").isNotNull()).select(*self.columns, F.col("_reason").alias("reason"))


def _bad_keys(df: DataFrame, rules: TableRules, parents: dict[str, DataFrame]) -> DataFrame:
    """Keys whose rows cannot load, each with one reason: the key is shared by different rows, or a parent is missing.

    Works on keys, a hash of the row and references alone.  References are compared as distinct values first, and only the missing
    ones (usually few) are looked up in the rows.
    """
    keys = rules.key.split(",")
    order = F.struct(F.lit(0).alias("rank"), F.lit(f"duplicate key {rules.key}").alias("reason"))
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    rows = df.select(*keys, row.alias("_row")).groupBy(*keys).agg(F.min("_row").alias("_low"), F.max("_row").alias("_high"))
    found = rows.where("_low < _high").select(*keys, order.alias("_bad"))
    for i, (column, parent, parent_key) in enumerate(rules.references, 1):
        present = parents[parent].select(F.col(parent_key).alias(column))
        missing = df.select(column).where(F.col(column).isNotNull()).distinct().join(present, column, "left_anti")
        order = F.struct(F.lit(i).alias("rank"), F.lit(f"missing {parent} for {column}").alias("reason"))
        rows = df.select(*dict.fromkeys([*keys, column])).join(missing, column, "left_semi")
        found = found.unionByName(rows.select(*keys, order.alias("_bad")))
    return found.groupBy(*keys).agg(F.min("_bad").alias("_bad"))


def load_table(
    df: DataFrame, name: str, parents: dict[str, DataFrame], keep: Callable[[DataFrame], DataFrame] = lambda keys: keys
) -> LoadedTable:
    """Deduplicate, validate and split one table into loaded and quarantined rows.

    Whole rows move once: dealt by key they meet the reasons found for their keys and their own repeats, and where Spark can
    send the reasons to all tasks, they move only to drop repeats.  Different rows that share a key are all quarantined.
    ``keep`` may store the keys that cannot load, for a caller that reads both parts of the result.
    """
    rules = LOAD_RULES[name]
    checked = df.join(keep(_bad_keys(df, rules, parents)), rules.key.split(","), "left")
    reason = F.coalesce(_row_reason(rules), F.col("_bad.reason")).alias("_reason")
    return LoadedTable(checked.select(*df.columns, reason).distinct(), df.columns)


COUNT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_duplicate", T.LongType()),
        T.StructField("rows_quarantined", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
    ]
)


# Tables whose parents are all in earlier waves; the tables of one wave load concurrently.
LOAD_WAVES: tuple[tuple[str, ...], ...] = (
    ("users", "categories"),
    ("merchants", "accounts", "budgets"),
    ("transactions", "account_balances", "holdings"),
)


def bulk_load(spark: SparkSession, source_dir: str, target_dir: str, max_parallel_jobs: int = 3) -> DataFrame:
    """Load the eight ledger tables from ``source_dir`` into versioned tables under ``target_dir``.

    Parents load first, so children are checked against the loaded parents;
    tables of one wave load concurrently.  The keys that cannot load are found
    and stored first, so that each table's loaded rows and its quarantine (rows
    with their reason) are written straight from the source as new versions.
    Both are published together, replacing the previous load.  Returns one row
    of counts per table.
    """
    store = VersionedTables(spark, target_dir)
    version = new_version()
    loaded: dict[str, DataFrame] = {}

    def load(name: str) -> tuple[str, int, int, int, int]:
        source = read_table(spark, source_dir, name)
        result = load_table(source, name, loaded, lambda keys: spark.read.schema(keys.schema).parquet(store.write(name, keys, version, layer="_bad_keys")))
        path = store.write(name, result.loaded, version)
        qpath = store.write(name, result.quarantined, version, layer="_quarantine")
        rows_in = source.count()
        rows_loaded = spark.read.parquet(path).count()
        rows_quarantined = spark.read.parquet(qpath).count()
        store.publish(
            [
                (name, None, version, path, rows_loaded),
                (f"_quarantine/{name}", "_quarantine", version, qpath, rows_quarantined),
            ]
        )
        return (name, rows_in, rows_in - rows_loaded - rows_quarantined, rows_quarantined, rows_loaded)

    counts: dict[str, tuple[str, int, int, int, int]] = {}
    with ThreadPoolExecutor(max_workers=max(1, max_parallel_jobs)) as pool:
        for wave in LOAD_WAVES:
            for name, row in zip(wave, pool.map(load, wave)):
                counts[name] = row
                loaded[name] = spark.read.parquet(store.table_path(name, version))
    return spark.createDataFrame([counts[name] for name in schemas.LEDGER_TABLES], COUNT_SCHEMA)
