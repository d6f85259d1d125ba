"""Comparing two builds; the small tables are made up for the tests."""

from __future__ import annotations

from ledgerline.plans import compare
from ledgerline.plans.warehouse import MARTS, build_marts
from ledgerline.sources import Ledger
from ledgerline.sources.versioned import VersionedTables, new_version


def test_changes_of_a_table(spark):
    old = spark.createDataFrame([(1, "a", [1, 2], None), (2, "b", None, 1.0), (None, "c", [], 2.0)], "id int, name string, items array<int>, gone double")
    new = spark.createDataFrame([(None, "c", [], 5), (3, "b", None, 5), (1, "a", [2, 1], 5)], "id int, name string, items array<int>, fresh int")
    assert compare.table_changes(old, new, ["id"]).first() == (3, 3, 1, 1, 2, ["fresh", "gone", "items"])
    assert compare.table_changes(old, old.orderBy("name"), ["id"]).first() == (3, 3, 0, 0, 0, [])
    assert compare.table_changes(old.limit(0), old.limit(0), ["id"]).first() == (0, 0, 0, 0, 0, [])


def test_changes_between_builds(spark, sf0001, tmp_path):
    store, source = VersionedTables(spark, str(tmp_path)), Ledger(spark, sf0001)
    fewer = Ledger(spark, sf0001, {"transactions": source.transactions.where("transaction_id % 5 > 0")})
    old, new = build_marts(store, fewer, new_version()), build_marts(store, source, new_version())
    same = compare.mart_changes(spark, new, new).collect()
    assert [r.model for r in same] == [m.name for m in MARTS]
    assert all(r.rows_old == r.rows_new > 0 and r.rows_added == r.rows_removed == r.rows_changed == 0 for r in same)
    found = {r.model: r for r in compare.mart_changes(spark, old, new).collect()}
    assert all(r.rows_new == r.rows_old + r.rows_added - r.rows_removed for r in found.values())
    assert found["fct_monthly_spending"].changed_columns == ["total_spend", "txn_count"]
    assert found["dim_user"].changed_columns == []
    assert not (tmp_path / "_manifest").exists()  # nothing was published
