"""Every part file of a source table must carry the declared columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.schemas import LEDGER_TABLES
from ledgerline.sources import Ledger
from ledgerline.sources.tables import SchemaMismatchError, read_table


def copied(spark, source: str, target: str, table: str, change=lambda df: df):
    """Two good part files and one changed by ``change``."""
    df = spark.read.parquet(f"{source}/{table}.parquet")
    df.repartition(2).write.parquet(f"{target}/{table}.parquet")
    change(df.limit(50).coalesce(1)).write.mode("append").parquet(f"{target}/{table}.parquet")
    return df.count() + 50


@pytest.mark.parametrize("table", LEDGER_TABLES)
def test_complete_part_files_are_read_whole(spark, sf0001, scratch, table):
    rows = copied(spark, sf0001, scratch, table)
    assert Ledger(spark, scratch).table(table).count() >= rows - 50


@pytest.mark.parametrize(
    ("table", "column"),
    [("transactions", "direction"), ("transactions", "merchant_id"), ("transactions", "amount"), ("transactions", "txn_ts"), ("accounts", "is_active"), ("budgets", "period_month")],
)
def test_a_part_file_without_a_column_is_named(spark, sf0001, scratch, table, column):
    copied(spark, sf0001, scratch, table, lambda df: df.drop(column))
    with pytest.raises(SchemaMismatchError, match=rf"missing column {column}( in 1 files.*part-00000)?"):
        read_table(spark, scratch, table)


def test_a_part_file_with_another_type_is_named(spark, sf0001, scratch):
    copied(spark, sf0001, scratch, "transactions", lambda df: df.withColumn("direction", F.lit(1)))
    with pytest.raises(SchemaMismatchError, match=r"reading file .*part-00000.*\[direction\]"):
        read_table(spark, scratch, "transactions")


def test_columns_that_are_null_throughout_are_not_missing(spark, sf0001, scratch):
    copied(spark, sf0001, scratch, "transactions", lambda df: df.withColumn("merchant_id", F.lit(None).cast("bigint")))
    copied(spark, sf0001, scratch, "accounts", lambda df: df.withColumn("is_active", F.lit(None).cast("boolean")))
    assert read_table(spark, scratch, "transactions").where("merchant_id is null").count() >= 50
    assert read_table(spark, scratch, "accounts").where("is_active is null").count() > 0
