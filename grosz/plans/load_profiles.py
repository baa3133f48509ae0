"""Column profiles of the fact, load by load.

The profile of each month's load is stored with a mergeable sketch of every
column's distinct values.  A later run reads only facts loaded since: the newest
stored month, which may have grown, and those after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from grosz.operators.profiling import sketchable
from grosz.schema import TRANSACTIONS
from grosz.sources.storage import file_names

SKETCH_BITS = 14  # at most 16 KB for each column and month; a standard error of 0.8 %
PROFILE_SCHEMA = "column_name string, rows long, nulls long, sketch binary, load_month date"
_FOLDER = "load_month="


def profile_loads(facts: DataFrame) -> DataFrame:
    """For each load month and column: rows, NULLs, and a sketch of the distinct values."""
    columns = TRANSACTIONS.column_names
    month = F.trunc(F.to_date("insert_date"), "month").alias("load_month")
    per_month = facts.select(month, *columns).groupBy("load_month").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in columns],
        *[F.expr(f"hll_sketch_agg({sketchable(facts, c)}, {SKETCH_BITS})").alias(f"{c}_sketch") for c in columns],
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_nulls").alias("nulls"), F.col(f"{c}_sketch").alias("sketch"))
        for c in columns
    ]
    entry = per_month.select("load_month", "rows", F.explode(F.array(*entries)).alias("e"))
    return entry.select("e.column_name", "rows", "e.nulls", "e.sketch", "load_month")


def profile_ledger_loads(facts: DataFrame, store_dir: str) -> DataFrame:
    """Bring the profiles in ``store_dir`` up to date; return them with the distinct values seen up to each month.

    Months are replaced one by one, so a run that fails leaves the others.
    A fact without a load time counts for a month of its own, NULL, the first.
    """
    spark = facts.sparkSession
    months = sorted(n.removeprefix(_FOLDER) for n in file_names(spark, store_dir) if n.startswith(_FOLDER + "2"))
    new = facts.where(F.col("insert_date") >= F.lit(months[-1]).cast("timestamp_ntz")) if months else facts
    write = profile_loads(new).repartition("load_month").write.mode("overwrite")
    write.option("partitionOverwriteMode", "dynamic").partitionBy("load_month").parquet(store_dir)

    stored = spark.read.schema(PROFILE_SCHEMA).parquet(store_dir)
    so_far = W.partitionBy("column_name").orderBy("load_month").rowsBetween(W.unboundedPreceding, W.currentRow)
    seen = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double")
    return stored.select("load_month", "column_name", "rows", "nulls", seen.alias("distinct_so_far"))
