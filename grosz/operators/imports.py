"""Validating the raw insert feed and completing its rows.

The application sends inserts that name only some ledger columns.  Lines
are completed with load-time defaults, checked line by line (column
expressions, plus one anti-join of all keys against all dimensions), and judged
batch by batch: a batch, one insert statement, is accepted only if all its
lines pass.  Batch verdicts come from a partial aggregate per batch, so no
batch is ever gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grosz.functions.amounts import fits_amount, is_plain_decimal, to_amount
from grosz.operators.constraints import parent_keys
from grosz.operators.joins import bounded_broadcast
from grosz.schema import FACT, LEDGER_V2, PARTITION_FIRST_YEAR, PARTITION_LAST_YEAR

LEDGER_COLUMNS = LEDGER_V2[FACT].column_names
FEED_VALUE_COLUMNS = (
    "id_trans_ba",
    "id_trans_cat",
    "id_trans_subcat",
    "id_trans_type",
    "id_user",
    "transaction_date",
    "transaction_value",
    "transaction_description",
)
# Dimension each feed key must exist in, as (feed column, table, key column).
FEED_REFERENCES = tuple((r.column, r.parent, r.parent_column) for r in LEDGER_V2[FACT].references)
REASONS = (
    "unknown_column",
    "bad_value",
    "value_overflow",
    "missing_reference",
    "missing_date",
    "date_out_of_range",
)
DEFAULT_AS_OF = dt.datetime(2021, 12, 31, 23, 59, 59)


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per import_id; a redelivered line repeats the whole row."""
    return feed.dropDuplicates(["import_id"])


def _given(c: str) -> Column:
    return F.array_contains(F.col("columns_given"), F.lit(c))


def load_time(as_of=None) -> Column:
    """The load time as ``timestamp_ntz``: a given value or column, else the current local time.

    A Python datetime is passed as its ISO text, so the wall-clock value is
    kept whatever the session's time zone.
    """
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def complete_lines(lines: DataFrame, as_of: Column) -> DataFrame:
    """Apply defaults: a listed column keeps its value (NULL included), others take defaults.

    ``as_of`` is the load time (a literal for a batch load, the line's
    ``received_at`` for the stream, the current local time when ``None``):
    ``transaction_date`` defaults to its date, the audit columns to it,
    everything else to NULL.
    """
    as_of = load_time(as_of)
    out = {}
    for c in FEED_VALUE_COLUMNS:
        default = F.to_date(as_of) if c == "transaction_date" else F.lit(None)
        out[c] = F.when(_given(c), F.col(c)).otherwise(default).cast(lines.schema[c].dataType)
    out["insert_date"] = as_of.cast("timestamp_ntz")
    out["update_date"] = as_of.cast("timestamp_ntz")
    out["_unknown_column"] = F.exists(
        F.col("columns_given"), lambda x: ~x.isin(*LEDGER_COLUMNS)
    )
    return lines.withColumns(out)


def lines_missing_reference(completed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Distinct ``import_id`` of lines with a non-NULL key absent from its dimension.

    Every line's keys are laid out as (table, key) pairs in one pass and
    checked with a single anti-join against all dimension keys.
    """
    pairs = F.array(
        *[F.struct(F.lit(table).alias("parent_table"), F.col(col).alias("missing_key")) for col, table, _ in FEED_REFERENCES]
    )
    keys = completed.select("import_id", F.explode(pairs).alias("r")).select("import_id", "r.*")
    keys = keys.where(F.col("missing_key").isNotNull())
    parents = parent_keys(dims, {(table, key) for _, table, key in FEED_REFERENCES})
    missing = keys.join(bounded_broadcast(parents), ["parent_table", "missing_key"], "left_anti")
    return missing.select("import_id").distinct()


def with_reasons(completed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Add ``reasons``: the array of failed checks of each completed line."""
    flagged = lines_missing_reference(completed, dims).withColumn("_missing_reference", F.lit(True))
    checked = completed.join(flagged, "import_id", "left")
    value = F.col("transaction_value")
    plain = is_plain_decimal(value)
    d = F.col("transaction_date")
    lo, hi = dt.date(PARTITION_FIRST_YEAR, 1, 1), dt.date(PARTITION_LAST_YEAR, 12, 31)
    tests = {
        "unknown_column": F.col("_unknown_column"),
        "bad_value": value.isNotNull() & ~plain,
        "value_overflow": value.isNotNull() & plain & ~fits_amount(value),
        "missing_reference": F.col("_missing_reference"),
        "missing_date": d.isNull(),
        "date_out_of_range": d.isNotNull() & ((d < F.lit(lo)) | (d > F.lit(hi))),
    }
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in tests.items()]),
        lambda x: x.isNotNull(),
    )
    return checked.withColumn("reasons", reasons).drop("_missing_reference")


def judge_batches(lines: DataFrame) -> DataFrame:
    """(batch_id, rejected) per batch: rejected when any line has a reason."""
    return lines.groupBy("batch_id").agg(F.max(F.size("reasons") > 0).alias("rejected"))


def rejections(lines: DataFrame) -> DataFrame:
    """(batch_id, reason, lines): distinct lines per batch and reason."""
    return (
        lines.select("batch_id", "import_id", F.explode("reasons").alias("reason"))
        .groupBy("batch_id", "reason")
        .agg(F.countDistinct("import_id").alias("lines"))
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Lines of batches in which every line passed, with amounts as decimal(9,2)."""
    bad = judge_batches(lines).where("rejected").select("batch_id")
    ok = lines.join(bad, "batch_id", "left_anti")
    return ok.withColumn("transaction_value", to_amount(F.col("transaction_value")))


def validated_lines(feed: DataFrame, dims: dict[str, DataFrame], as_of: Column) -> DataFrame:
    """Distinct, completed feed lines with their ``reasons``."""
    return with_reasons(complete_lines(distinct_lines(feed), as_of), dims)
