"""Column profiles and NULL shares that work on any DataFrame.

Each profile is a single aggregate per table: every column's counts are
computed in one scan with partial aggregation, so a table of any size
returns one small row per task to the final reducer.  The one-row result
is then unfolded into one row per column by exploding an array of structs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grosz.functions.nulls import num_nulls, share
from grosz.schema import TableSpec


def _null_col(i: int) -> str:
    return f"_n{i}"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_profile(name: str, df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, ordinal_position, column_name, data_type, is_nullable, row_count, null_count).

    One global aggregate counts the rows and every column's NULLs; the single
    result row is unfolded with an array of structs.  Both steps are written
    as SQL expressions, so building the plan costs two calls per table.
    """
    cols = spec.columns
    counts = df.selectExpr(
        "count(1) AS row_count",
        *[f"count_if({_q(c.name)} IS NULL) AS {_null_col(i)}" for i, c in enumerate(cols)],
    )
    entries = ", ".join(
        f"named_struct('ordinal_position', {i + 1}, 'column_name', '{c.name}', "
        f"'data_type', '{c.dtype.simpleString()}', 'is_nullable', {str(not c.required).lower()}, "
        f"'null_count', {_null_col(i)})"
        for i, c in enumerate(cols)
    )
    return counts.selectExpr("row_count", f"explode(array({entries})) AS m").select(
        F.lit(name).alias("table_name"),
        F.col("m.ordinal_position").cast("int").alias("ordinal_position"),
        "m.column_name",
        "m.data_type",
        "m.is_nullable",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("m.null_count").cast("bigint").alias("null_count"),
    )


def null_share_table(df: DataFrame) -> DataFrame:
    """One row: cells (rows times columns), NULL cells and their share in percent.

    An empty table gives ``(0, NULL, NULL)``.
    """
    n = len(df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(num_nulls(*df.columns)).alias("nulls"))
    return agg.select(
        (F.col("rows") * F.lit(n)).cast("bigint").alias("number_of_records"),
        F.col("nulls").cast("bigint").alias("number_of_missing_val"),
        share(F.col("nulls"), F.col("rows") * F.lit(n)).alias("pct_missing_val"),
    )


def null_share_columns(df: DataFrame) -> DataFrame:
    """One wide row: row count and ``pct_of_missing_val_<column>`` per column (0 when empty).

    Shares divide first and then multiply by 100; both steps are SQL
    expressions, so the plan is built in two calls whatever the width.
    """
    counts = df.selectExpr(
        "count(1) AS number_of_records",
        *[f"count_if({_q(c)} IS NULL) AS {_null_col(i)}" for i, c in enumerate(df.columns)],
    )
    return counts.selectExpr(
        "CAST(number_of_records AS BIGINT) AS number_of_records",
        *[
            f"coalesce(try_divide(CAST({_null_col(i)} AS DOUBLE), CAST(number_of_records AS DOUBLE)) * 100.0, 0.0)"
            f" AS {_q('pct_of_missing_val_' + c)}"
            for i, c in enumerate(df.columns)
        ],
    )


def null_share_rows(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row: column count, NULL columns and their share; narrow, no shuffle."""
    n = len(df.columns)
    missing = num_nulls(*df.columns)
    return df.select(
        *keep,
        F.lit(n).cast("bigint").alias("number_of_variable"),
        missing.cast("int").alias("sum_missing_val_in_row"),
        (missing.cast("double") / F.lit(float(n)) * F.lit(100.0)).alias("pct_of_missing_val_in_row"),
    )


def sketchable(df: DataFrame, c: str) -> str:
    """SQL for the column as a type the HLL sketch accepts; the string forms are one-to-one.

    The sketch passes over empty strings, so strings get a character in front.
    """
    dtype = df.schema[c].dataType.simpleString()
    return _q(c) if dtype in ("bigint", "int") else f"concat('=', CAST({_q(c)} AS STRING))"


def distinct_estimates(name: str, df: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """(table_name, column_name, estimated_distinct) from HLL sketches, one scan per table.

    Each column keeps one mergeable DataSketches HLL sketch per task (a
    single binary buffer, ~64 KB at ``lg_config_k=16``, relative standard
    error ~0.4%), and only sketches cross the shuffle.  The aggregate and its
    unfolding into rows are SQL expressions, two calls per table.
    """
    estimates = df.selectExpr(
        *[
            f"CAST(hll_sketch_estimate(hll_sketch_agg({sketchable(df, c)}, {lg_config_k})) AS DOUBLE) AS {_null_col(i)}"
            for i, c in enumerate(df.columns)
        ]
    )
    entries = ", ".join(
        f"named_struct('column_name', '{c}', 'estimated_distinct', {_null_col(i)})" for i, c in enumerate(df.columns)
    )
    return estimates.selectExpr(f"explode(array({entries})) AS m").select(
        F.lit(name).alias("table_name"), "m.column_name", "m.estimated_distinct"
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by name, merged pairwise (see :func:`grosz.operators.constraints.union_all`)."""
    from grosz.operators.constraints import union_all as merged

    return merged(frames)
