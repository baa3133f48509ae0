"""NULL counting expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def num_nulls(*cols: str) -> Column:
    """Number of NULL arguments in a row, as an int (0 for no arguments)."""
    if not cols:
        return F.lit(0)
    return reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in cols])


def share(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as a double: divide first, then scale; NULL on 0 rows."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)
