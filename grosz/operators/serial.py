"""Consecutive keys in a stated total order, without a single-task window.

A global ``row_number()`` would pull every row into one task, and
``monotonically_increasing_id`` leaves gaps.  Instead the rows are
range-partitioned and sorted on the order keys, and the result is
checkpointed so the sampled partition boundaries and the row order inside
each partition are fixed.  Each row's position inside its partition comes
from ``monotonically_increasing_id`` (whose low 33 bits count rows within a
partition), and a tiny per-partition count table, one row per partition,
gives each partition its starting offset.  Keys are then
``start + offset + position``: dense, gap-free, and independent of how the
input was split or stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grosz.sources.storage import checkpointed

_LOW_BITS = 1 << 33
RANKED_TOGETHER = 1_000_000


def assign_serial_ids(df: DataFrame, order_by: list[str], start: int | DataFrame = 0, id_col: str = "id") -> DataFrame:
    """Number the rows ``start + 1 .. start + n`` in ``order_by`` order (a total order).

    ``start`` is an int or a one-row, one-column DataFrame holding it (for
    example the largest key already stored), so it never passes through the
    driver.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    fixed = ordered.transform(checkpointed)
    positioned = fixed.withColumns(
        {"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id() % F.lit(_LOW_BITS)}
    )
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    if isinstance(start, DataFrame):
        # An uncorrelated scalar subquery: evaluated once, never shipped per row.
        offsets = offsets.withColumn("_start", start.select(F.col(start.columns[0])).scalar())
    else:
        offsets = offsets.withColumn("_start", F.lit(start))
    # One row per partition: bounded by the partition count, not by the data.
    numbered = positioned.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        id_col, (F.col("_start") + F.col("_before") + F.col("_pos") + F.lit(1)).cast("bigint")
    ).drop("_part", "_pos", "_before", "_start")


def rank_within(
    df: DataFrame,
    group: list[str],
    order_by: list[str],
    rank_col: str = "rank",
    block: int = RANKED_TOGETHER,
    largest: int | None = None,
) -> DataFrame:
    """Number the rows of each group from 1 in ``order_by`` order, which is total within a group.

    A group may be of any size.  All rows are numbered first, and cut into blocks of that order.  Most groups lie
    in one block and are ranked there; the few that go on in the next are ranked from the number of their first row.

    If the ``largest`` group is known to have no more rows than a block, each group is ranked in one task at once.
    The rows then lie by group, so a join on the group's columns need not shuffle them again.
    """
    if largest is not None and largest <= block:
        in_group = Window.partitionBy(*group).orderBy(*order_by)
        return df.withColumn(rank_col, F.row_number().over(in_group).cast("bigint"))
    numbered = assign_serial_ids(df, [*group, *order_by], 0, "_number")
    names = [f"_group_{k}" for k in range(len(group))]
    same = [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(group, names, strict=True)]
    named = [F.col(c).alias(n) for c, n in zip(group, names, strict=True)]
    going_on = numbered.where(F.col("_number") % block == 0).select(*named).distinct()
    firsts = numbered.join(F.broadcast(going_on), same).groupBy(*names).agg(F.min("_number").alias("_first"))
    in_block = Window.partitionBy(F.floor(F.col("_number") / block), *group).orderBy("_number")
    ranked = numbered.withColumn("_rank", F.row_number().over(in_block)).join(F.broadcast(firsts), same, "left")
    rank = F.coalesce(F.col("_number") - F.col("_first") + 1, F.col("_rank"))
    return ranked.withColumn(rank_col, rank).select(*df.columns, rank_col)


def largest_positive_key(df: DataFrame, key: str) -> DataFrame:
    """One row, one column ``start``: the largest positive ``key``, or 0 if none."""
    return df.agg(F.coalesce(F.max(F.when(F.col(key) > 0, F.col(key))), F.lit(0)).cast("bigint").alias("start"))
