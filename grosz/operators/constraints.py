"""Declared constraints as set-based checks.

Parquet enforces no keys, references, lengths or NOT NULL, so each
constraint is a job that returns the offending rows.  Every check is one
pass over its table: per-row conditions are evaluated inside the scan's
code-generated stage and only violations (or, for keys, partial counts) are
shuffled.  Reference checks count each child value first, so the anti-join
with the parent sees one row per distinct key, never the whole child table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grosz.functions.amounts import fits_amount
from grosz.schema import (
    FACT,
    IMPORTS,
    PARTITION_FIRST_YEAR,
    PARTITION_LAST_YEAR,
    TableSpec,
)
from grosz.operators.joins import bounded_broadcast


def _union(frames: list[DataFrame]) -> DataFrame:
    """Union by name, merged pairwise so the plan is analysed O(n log n) times, not O(n^2)."""
    frames = list(frames)
    while len(frames) > 1:
        frames = [
            frames[i].unionByName(frames[i + 1]) if i + 1 < len(frames) else frames[i]
            for i in range(0, len(frames), 2)
        ]
    return frames[0]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _s(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def not_null_violations(name: str, df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(table_name, column_name, id_value, rows) for NULLs in required columns.

    Each row yields the names of its NULL required columns from one array
    expression (written as SQL, so the whole check is built in one call),
    and only those are counted.
    """
    req = spec.required
    if not req:
        return None
    names = ", ".join(f"CASE WHEN {_q(c)} IS NULL THEN {_s(c)} END" for c in req)
    flagged = df.selectExpr(
        f"CAST({_q(spec.first_column)} AS BIGINT) AS id_value",
        f"explode(filter(array({names}), x -> x IS NOT NULL)) AS column_name",
    )
    return (
        flagged.groupBy("column_name", "id_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "column_name", "id_value", "rows")
    )


def trimmed_length(c: str) -> F.Column:
    """Length in code points once trailing spaces are dropped."""
    return F.char_length(F.rtrim(F.col(c)))


def too_long_violations(name: str, df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(table_name, column_name, id_value, max_length, rows) for overlong strings.

    Lengths count code points after trailing spaces are dropped; the
    per-column tests are one SQL array expression per table.
    """
    limits = spec.limits
    if not limits:
        return None
    over = ", ".join(
        f"CASE WHEN char_length(rtrim({_q(c)})) > {n} "
        f"THEN named_struct('column_name', {_s(c)}, 'len', char_length(rtrim({_q(c)}))) END"
        for c, n in limits.items()
    )
    lengths = df.selectExpr(
        f"CAST({_q(spec.first_column)} AS BIGINT) AS id_value",
        f"explode(filter(array({over}), x -> x IS NOT NULL)) AS v",
    ).select("id_value", "v.column_name", "v.len")
    return (
        lengths.groupBy("column_name", "id_value")
        .agg(F.max("len").cast("int").alias("max_length"), F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "column_name", "id_value", "max_length", "rows")
    )


def amount_violations(imports: DataFrame) -> DataFrame:
    """Feed amounts that are not plain decimals fitting decimal(9,2); NULL never violates."""
    bad = imports.where(F.col("transaction_value").isNotNull() & ~fits_amount(F.col("transaction_value")))
    return (
        bad.groupBy(F.col("import_id").cast("bigint").alias("id_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(IMPORTS).alias("table_name"),
            F.lit("transaction_value").alias("column_name"),
            "id_value",
            F.lit(None).cast("int").alias("max_length"),
            "rows",
        )
    )


def key_counts(name: str, df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, id_value, key_date, occurrences) for every key value (NULL parts group)."""
    key_date = F.col("transaction_date") if name == FACT else F.lit(None).cast("date")
    return (
        df.select(F.col(spec.first_column).cast("bigint").alias("id_value"), key_date.alias("key_date"))
        .groupBy("id_value", "key_date")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(name).alias("table_name"), "id_value", "key_date", "occurrences")
    )


def primary_key_violations(name: str, df: DataFrame, spec: TableSpec, include_null: bool = True) -> DataFrame:
    """Keys held by more than one stored row, or (optionally) with a NULL part."""
    counts = key_counts(name, df, spec)
    bad = F.col("occurrences") > 1
    if include_null:
        null_part = F.col("id_value").isNull()
        if name == FACT:
            null_part = null_part | F.col("key_date").isNull()
        bad = bad | null_part
    return counts.where(bad)


def reference_values(child_name: str, child: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(child_table, child_column, parent_table, missing_key, rows) for every non-NULL reference value.

    All of a table's reference columns are read in one pass and counted per
    distinct value (partial aggregation), so only distinct keys go on.
    """
    if not spec.references:
        return None
    pairs = F.array(
        *[
            F.struct(
                F.lit(r.column).alias("child_column"),
                F.lit(r.parent).alias("parent_table"),
                F.col(r.column).cast("bigint").alias("missing_key"),
            )
            for r in spec.references
        ]
    )
    exploded = child.select(F.explode(pairs).alias("r")).select("r.*").where(F.col("missing_key").isNotNull())
    return (
        exploded.groupBy("child_column", "parent_table", "missing_key")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(child_name).alias("child_table"), "child_column", "parent_table", "missing_key", "rows")
    )


def parent_keys(tables: dict, parents: set[tuple[str, str]]) -> DataFrame:
    """(parent_table, missing_key) for every key of every referenced table."""
    frames = [
        tables[t].select(F.lit(t).alias("parent_table"), F.col(k).cast("bigint").alias("missing_key"))
        for t, k in sorted(parents)
    ]
    return _union(frames).distinct()


def missing_references(children: dict[str, tuple[DataFrame, TableSpec]], tables: dict) -> DataFrame | None:
    """Reference values of all ``children`` with no parent row, in one anti-join."""
    frames = [reference_values(n, df, spec) for n, (df, spec) in children.items()]
    frames = [f for f in frames if f is not None]
    if not frames:
        return None
    parents = {(r.parent, r.parent_column) for _, spec in children.values() for r in spec.references}
    keys = bounded_broadcast(parent_keys(tables, parents))
    return _union(frames).join(keys, ["parent_table", "missing_key"], "left_anti").select(
        "child_table", "child_column", "parent_table", "missing_key", "rows"
    )


def foreign_key_violations(child_name: str, child: DataFrame, spec: TableSpec, tables: dict) -> list[DataFrame]:
    """(child_table, child_column, parent_table, missing_key, rows) per declared reference."""
    found = missing_references({child_name: (child, spec)}, tables)
    return [] if found is None else [found]


def outside_partitions(date_col: str = "transaction_date", first: int = PARTITION_FIRST_YEAR, last: int = PARTITION_LAST_YEAR) -> F.Column:
    """True when a date is NULL or falls in no yearly partition ``first..last``."""
    d = F.col(date_col)
    return d.isNull() | (d < F.lit(dt.date(first, 1, 1))) | (d >= F.lit(dt.date(last + 1, 1, 1)))


def partition_bound_violations(fact: DataFrame, first: int = PARTITION_FIRST_YEAR, last: int = PARTITION_LAST_YEAR) -> DataFrame:
    """(id_transaction, transaction_date, rows) for facts in no partition."""
    return (
        fact.where(outside_partitions("transaction_date", first, last))
        .groupBy("id_transaction", "transaction_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return _union([f for f in frames if f is not None])
