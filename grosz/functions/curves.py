"""Positions along a space-filling curve, a sort key that keeps rows near each other in several columns at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANK_BITS = 8
MAX_COLUMNS = 5


def _rank(column: str, bounds: list) -> Column:
    """How many of the ascending ``bounds``, one less than a power of two, lie below the value; 0 for NULL."""
    steps = [(len(bounds) + 1) >> k for k in range(1, (len(bounds) + 1).bit_length())]
    ascending = F.array(*map(F.lit, bounds))

    def halve(below: Column, step: Column) -> Column:
        return F.when(F.get(ascending, below + step - 1) < F.col(column), below + step).otherwise(below)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), halve)


def curve_position(df: DataFrame, columns: list[str], bits: int = RANK_BITS) -> Column:
    """The place of each row of ``df`` on a Z-order curve through two to five numeric or date columns.

    Every column is cut at its quantiles first, so a frequent value, a gap or an outlier takes no more of the curve than
    its rows do.  The digits of these ranks are then interleaved.
    """
    if not 2 <= len(columns) <= MAX_COLUMNS:
        raise ValueError(f"a curve takes 2 to {MAX_COLUMNS} columns, not {len(columns)}")
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = df.agg(*[F.percentile_approx(c, shares).alias(c) for c in columns]).first()
    position = F.lit(0).cast("long")
    for k, c in enumerate(columns):
        if bounds[c]:
            # Binary digits, read in base 2 ** n, lie n bits apart and leave room for those of the other columns.
            spread = F.conv(F.bin(_rank(c, bounds[c])), 1 << len(columns), 10).cast("long")
            position = position + spread * (1 << (len(columns) - 1 - k))
    return position
