"""Exact decimal arithmetic for money.

Spark's decimal division keeps at most 38 digits, so a quotient that is
rounded to 18 places and then to 2 can round twice.  ``round_ratio`` instead
rounds the exact quotient once, with integral division, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: Column, den: Column, scale: int, precision: int = 38) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    Returns ``decimal(precision, scale)``; NULL when ``den`` is 0 or either
    side is NULL.  The quotient is computed as
    ``floor((2·|num|·10^scale + |den|) / (2·|den|))`` with exact integral
    division, then signed and shifted back.
    """
    factor = 10**scale
    abs_num = F.abs(num)
    abs_den = F.abs(den)
    units = F.call_function("div", abs_num * F.lit(2 * factor) + abs_den, abs_den * F.lit(2))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -units).otherwise(units)
    value = (signed.cast(f"decimal(38,0)") / F.lit(Decimal(factor))).cast(f"decimal({precision},{scale})")
    return F.when(den != 0, value)


def money_floor(amount: Column, floor: Decimal = Decimal("0.01"), scale: int = 2, precision: int = 22) -> Column:
    """At least ``floor``, rounded half away from zero to ``scale`` places."""
    return F.round(F.greatest(amount, F.lit(floor)), scale).cast(f"decimal({precision},{scale})")


def to_double(amount: Column) -> Column:
    """Convert money to a double; always the last step after decimal arithmetic."""
    return amount.cast("double")
