"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import Row


def norm(value):
    if value is None:
        return None
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, Decimal)):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    left, right = as_bag(spark_rows), as_bag(duck_rows)
    only_spark = left - right
    only_duck = right - left
    assert not only_spark and not only_duck, (
        f"{label}: {sum(only_spark.values())} rows only in Spark, {sum(only_duck.values())} only in DuckDB; "
        f"e.g. spark={list(only_spark)[:3]} duckdb={list(only_duck)[:3]}"
    )
