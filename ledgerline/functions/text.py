"""Rendering column values as prompt text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING = "n/a"


def render_value(col: Column, dtype: T.DataType) -> Column:
    """Text form of a value for a prompt.

    Decimals keep their scale (``1234.50``), dates print as ``YYYY-MM-DD``,
    arrays and structs print as JSON with keys in field order (NULL members
    kept as ``null``), and a NULL value prints as ``n/a``.
    """
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        text = F.to_json(col, {"ignoreNullFields": "false"})
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(MISSING))
