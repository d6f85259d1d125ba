"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from ledgerline.plans import jobs
from tests.compare import assert_same_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "ledgerline" / "operators" / "reference_sql"
TABLES = [
    "users", "categories", "merchants", "accounts", "transactions", "budgets",
    "account_balances", "holdings", "insights", "chat_questions", "spans",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("sql_file", sorted(SQL_DIR.glob("*.sql")), ids=lambda p: p.stem)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, sql_file, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = getattr(jobs, sql_file.stem)(spark, data_dir)
    want = duck(data_dir).execute(sql_file.read_text()).fetchall()
    names = [d[0] for d in duck(data_dir).execute(sql_file.read_text()).description]
    assert got.columns == names
    assert_same_rows(got.collect(), want, sql_file.stem)
