"""The next later date within a group, without a window over raw rows.

For each row, the wanted value is the smallest date of its group later than
its own; on the group's latest date it is that same date when another row
shares it, and NULL otherwise.  This is a frame of "the rest of my peer
group plus the next peer group", which SQL writes as a ``GROUPS`` frame with
``EXCLUDE CURRENT ROW``.

A window over the raw rows would put a whole group (a hot account holds a
tenth of all facts) into one task.  Instead the rows are first counted per
(group, date) with a map-side partial aggregate, the next date is found with
``lead`` over that small per-date table (at most one row per day), and the
answer is joined back on (group, date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_date_gap(
    df: DataFrame,
    date_col: str,
    group: list[str] | None = None,
    next_alias: str = "next_transaction_date",
    days_alias: str = "days_until_next",
) -> DataFrame:
    """Add the next later date of the row's group and the days until it.

    Rows whose date (or any group key) is NULL must be removed by the caller.
    """
    group = list(group or [])
    keys = group + [date_col]
    per_date = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_peers"))
    w = Window.partitionBy(*group).orderBy(date_col)
    nxt = per_date.select(
        *keys,
        F.coalesce(
            F.lead(date_col).over(w),
            F.when(F.col("_peers") > 1, F.col(date_col)),
        ).alias(next_alias),
    )
    out = df.join(nxt, on=keys, how="inner")
    return out.withColumn(days_alias, F.datediff(F.col(next_alias), F.col(date_col)).cast("int"))
