"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them runs Python per row.
"""

from ledgerline.functions.dates import month_end, month_start, utc_date, utc_month
from ledgerline.functions.money import money_floor, round_ratio, to_double
from ledgerline.functions.status import budget_status, normalized_direction
from ledgerline.functions.text import render_value

__all__ = [
    "budget_status",
    "money_floor",
    "month_end",
    "month_start",
    "normalized_direction",
    "render_value",
    "round_ratio",
    "to_double",
    "utc_date",
    "utc_month",
]
