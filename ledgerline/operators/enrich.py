"""Transaction enrichment: owner, category and one-level group.

Re-delivered transactions (same ``transaction_id``, same values) count once.
Deduplication shuffles on ``transaction_id``, which is spread evenly even when
one account holds a large share of all rows; the joins that follow see only
distinct transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import month_start, normalized_direction, utc_date
from ledgerline.operators.dimensions import dim_category


def distinct_transactions(transactions: DataFrame) -> DataFrame:
    """One row per ``transaction_id``; copies of a re-delivered row are dropped.

    Rows are dealt by id into as many parts as ``spark.sql.shuffle.partitions``
    says.  Nearly all ids differ, so combining rows before that shuffle would
    only fill memory, and so would merging the parts by their compressed size:
    a task holds its distinct ids and what callers group them by.  Callers
    project fixed-width columns first where they can, which keeps the
    deduplication hash-based.
    """
    parts = int(transactions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return transactions.repartition(parts, "transaction_id").dropDuplicates(["transaction_id"])


def transactions_enriched(transactions: DataFrame, accounts: DataFrame, categories: DataFrame) -> DataFrame:
    """Each distinct transaction with its owner and category group.

    Transactions of unknown accounts or categories drop out (inner joins).
    ``direction`` is trimmed and lower-cased; ``category_kind`` is the kind of
    the transaction's own category, not of its group.  Copies of a transaction
    agree in every column, so they are dropped as equal rows, which needs no sort.
    """
    day = utc_date(F.col("txn_ts"))
    txns = transactions.select(
        "transaction_id", "account_id", "merchant_id", "txn_ts", normalized_direction(F.col("direction")).alias("direction"), "amount", "category_id"
    ).distinct()
    owners = accounts.select("account_id", "user_id")
    cats = dim_category(categories).select(
        "category_id", "category_name", F.col("kind").alias("category_kind"), "group_id", "group_name"
    )
    return (
        txns.join(owners, "account_id")
        .join(cats, "category_id")
        .select(
            "transaction_id",
            "user_id",
            "account_id",
            "merchant_id",
            "txn_ts",
            day.alias("txn_date"),
            month_start(day).alias("txn_month"),
            "direction",
            "amount",
            "category_id",
            "category_name",
            "category_kind",
            "group_id",
            "group_name",
        )
    )
