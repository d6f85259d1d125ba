"""Classification expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spend at or above this share of a limit is "near" the limit.
NEAR_SHARE = Decimal("0.9")


def budget_status(actual: Column, limit: Column, near: Decimal = NEAR_SHARE) -> Column:
    """``over`` when actual > limit, ``near`` when actual >= near × limit, else ``under``.

    The share is a decimal literal, so the comparison is exact: spend equal to
    the limit is ``near`` and 210.01 against 233.35 (89.997%) is ``under``.
    """
    return (
        F.when(actual > limit, F.lit("over"))
        .when(actual >= limit * F.lit(near), F.lit("near"))
        .otherwise(F.lit("under"))
    )


def normalized_direction(direction: Column) -> Column:
    """Direction with surrounding blanks removed and in lower case.

    Only ``debit`` and ``credit`` carry meaning afterwards; anything else is
    neither.
    """
    return F.lower(F.trim(direction))
