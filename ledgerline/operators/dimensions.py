"""Dimensions: users, the category tree and the merchant taxonomy.

The category table is a fixed-size taxonomy, so the flattened tree carries a
broadcast hint: Spark estimates the size of its self-join far too high and
could otherwise shuffle transactions by category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dim_user(users: DataFrame) -> DataFrame:
    """Every user with identity, band and signup attributes, without the audit time."""
    return users.select(
        "user_id",
        "full_name",
        "email",
        "country",
        "age_band",
        "income_band",
        "employment_status",
        "signup_date",
    )


def dim_category(categories: DataFrame) -> DataFrame:
    """Flatten the category tree by one level.

    ``group_id`` is the parent when there is one, else the category itself;
    ``group_name`` is the name of that id (NULL if it is missing).  A
    third-level category's group is its leaf parent: only one level is climbed.
    Joins to the result broadcast it.
    """
    groups = categories.select(F.col("category_id").alias("group_id"), F.col("name").alias("group_name"))
    flat = (
        categories.select(
            "category_id",
            F.col("name").alias("category_name"),
            "kind",
            F.coalesce("parent_category_id", "category_id").alias("group_id"),
            F.col("parent_category_id").isNull().alias("is_group"),
        )
        .join(F.broadcast(groups), "group_id", "left")
        .select("category_id", "category_name", "kind", "group_id", "group_name", "is_group")
    )
    return F.broadcast(flat)


def reference_data(categories: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each leaf category with the ascending, distinct ids of merchants that default to it.

    Merchants naming a group or a missing category appear in no list; a leaf
    without merchants gets an empty list.
    """
    leaves = categories.where(F.col("parent_category_id").isNotNull()).select(
        "category_id", F.col("name").alias("category_name"), "kind"
    )
    per_category = merchants.groupBy(F.col("default_category_id").alias("category_id")).agg(
        F.array_sort(F.collect_set("merchant_id")).alias("merchant_ids")
    )
    empty = F.array().cast("array<bigint>")
    return leaves.join(per_category, "category_id", "left").select(
        "category_id",
        "category_name",
        "kind",
        F.coalesce("merchant_ids", empty).alias("merchant_ids"),
    )
