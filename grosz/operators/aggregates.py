"""Grouped totals, rollups and year-over-year changes.

All sums are exact decimal sums (``decimal(9,2)`` sums to ``decimal(19,2)``),
skip NULLs and give NULL for an all-NULL group.  Every aggregate is computed
with a partial (map-side) aggregate before the shuffle, so a hot key only
ever sends one partial row per task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys: list, value: str, alias: str, count_alias: str | None = None) -> DataFrame:
    """Exact sum of ``value`` per group, optionally with the group's row count."""
    aggs = [F.sum(value).alias(alias)]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*keys).agg(*aggs)


def rollup_sum(
    df: DataFrame,
    levels: list[str],
    value: str,
    alias: str = "sum",
    total_on_empty: bool = False,
) -> DataFrame:
    """Detail rows, one subtotal per level prefix and a grand total.

    Rows are summed at the finest level first, so the copies that a rollup
    makes of its input are copies of those sums, not of the facts.  Spark's
    rollup of no rows returns no rows at all; with ``total_on_empty`` a row
    without a value joins the sums, which leaves the grand total (NULL when
    there is nothing to add) and no other subtotal.
    """
    kind = df.select(F.sum(value)).schema[0].dataType
    sums = df.groupBy(*levels).agg(F.sum(value).alias(alias), F.count(F.lit(1)).alias("_rows"))
    if total_on_empty:
        nothing = df.sparkSession.range(1).select(
            *[F.lit(None).cast(sums.schema[c].dataType).alias(c) for c in [*levels, alias]],
            F.lit(0).cast("bigint").alias("_rows"),
        )
        sums = sums.unionByName(nothing)
    rolled = sums.rollup(*levels).agg(
        F.sum(alias).cast(kind).alias(alias), F.sum("_rows").alias("_rows"), F.grouping_id().alias("_level")
    )
    grand_total = (1 << len(levels)) - 1
    return rolled.where((F.col("_rows") > 0) | (F.col("_level") == grand_total)).select(*levels, alias)


def with_previous(
    yearly: DataFrame,
    order: str,
    value: str,
    previous_alias: str,
    by: list[str] | None = None,
) -> DataFrame:
    """Add the previous row's value in ``order`` (within ``by``), NULL on the first.

    Meant for already-aggregated rows (one per year and group), so a window
    partition holds at most one row per year.
    """
    w = Window.partitionBy(*(by or [])).orderBy(order)
    return yearly.withColumn(previous_alias, F.lag(value).over(w))


def difference(a: str, b: str) -> Column:
    """``a - b`` over sums of amounts, as ``decimal(20,2)``, which holds every such difference."""
    return (F.col(a) - F.col(b)).cast("decimal(20,2)")
