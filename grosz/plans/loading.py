"""Loading new rows into the ledger that every report reads.

All functions here take the ``home`` of a ledger with a manifest (see
:mod:`grosz.sources.manifest`).  They write new rows beside the stored ones and
then publish all tables of a change in one step.  What was loaded is logged in
tables of the ledger itself, so the log and the rows always agree: a run that
fails changes nothing, and a run that is repeated loads nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grosz.functions import dates as D
from grosz.operators import imports as I
from grosz.operators.constraints import parent_keys, union_all
from grosz.operators.joins import bounded_broadcast, category_names, join_dimension
from grosz.operators.serial import assign_serial_ids, largest_positive_key
from grosz.plans.tables import LOAD_TRANSACTION_IMPORTS_SQL, feed_dimensions, judged_lines, loaded_schema
from grosz.schema import BRIDGE, FACT, IMPORTS, LEDGER_V2, TRANSACTIONS, TableSpec
from grosz.sources.manifest import Manifest, commit, write_part
from grosz.sources.storage import checkpointed, conform
from grosz.sources.tables import load_ledger

# Tables that loading adds to a ledger.
ACCEPTED = "accepted_imports"
JUDGED = "judged_imports"
REJECTED = "rejected_imports"
MONTH_TOTALS = "category_month_totals"
REGISTERED = "registered_dimension_rows"

JUDGED_SCHEMA = "import_id long, batch_id long"
REJECTED_SCHEMA = "batch_id long, reason string, lines long"
MONTH_TOTALS_SCHEMA = (
    "id_trans_cat long, transaction_year int, transaction_month int, transactions long, value decimal(19,2)"
)


# --- transactions ----------------------------------------------------------------------


def month_totals(facts: DataFrame) -> DataFrame:
    """Number and sum of the facts of each category key and calendar month."""
    dated = facts.where(F.col("id_trans_cat").isNotNull() & F.col("transaction_date").isNotNull())
    month = [F.year("transaction_date").alias("transaction_year"), F.month("transaction_date").alias("transaction_month")]
    return dated.groupBy("id_trans_cat", *month).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("transaction_value").cast("decimal(19,2)").alias("value")
    )


def _summed(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys, "transaction_year", "transaction_month").agg(
        F.sum("transactions").alias("transactions"), F.sum("value").cast("decimal(19,2)").alias("value")
    )


def load_imports(
    spark: SparkSession, home: str, as_of: dt.datetime | None = I.DEFAULT_AS_OF, with_totals: bool = False
) -> Manifest:
    """Judge the feed's new lines, and append those of accepted batches to the ledger.

    Each line is judged once.  A line that arrives after its batch was judged
    is rejected as ``late_line``, for the batch was one insert.  Monthly totals
    per category, once a ledger has them, get the new rows added in the same
    step; only then are stored facts not read for them.
    """
    ledger = load_ledger(spark, home)
    before = ledger.manifest
    judged = before.read(spark, JUDGED, JUDGED_SCHEMA)
    new = I.distinct_lines(ledger[IMPORTS]).join(judged, "import_id", "left_anti")
    closed = judged.select("batch_id").distinct()
    late = checkpointed(new.join(closed, "batch_id", "left_semi").select("import_id", "batch_id"))
    in_time = new.join(closed, "batch_id", "left_anti")
    lines = checkpointed(I.validated_lines(in_time, feed_dimensions(ledger), I.load_time(as_of)))
    if lines.isEmpty() and late.isEmpty():
        return before

    start = largest_positive_key(ledger[FACT], "id_transaction")
    accepted = write_part(judged_lines(ledger, lines, start), home, ACCEPTED)
    rows = spark.read.schema(loaded_schema()).parquet(accepted).select(*TRANSACTIONS.column_names)
    too_late = late.groupBy("batch_id").agg(F.lit("late_line").alias("reason"), F.count(F.lit(1)).alias("lines"))
    append = {
        ACCEPTED: accepted,
        FACT: write_part(rows, home, FACT),
        REJECTED: write_part(I.rejections(lines).unionByName(too_late), home, REJECTED),
        JUDGED: write_part(lines.select("import_id", "batch_id").unionByName(late), home, JUDGED),
    }
    replace = {}
    if with_totals or MONTH_TOTALS in before.tables:
        known = MONTH_TOTALS in before.tables
        old = before.read(spark, MONTH_TOTALS, MONTH_TOTALS_SCHEMA) if known else month_totals(ledger[FACT])
        totals = _summed(old.unionByName(month_totals(rows)), "id_trans_cat")
        replace[MONTH_TOTALS] = [write_part(totals, home, MONTH_TOTALS)]
    return commit(spark, before, append, replace)


def load_transaction_imports(spark: SparkSession, home: str, as_of: dt.datetime | None = I.DEFAULT_AS_OF) -> DataFrame:
    """Load the feed into the ledger at ``home``; return all rows loaded so far, with their import and batch ids."""
    return load_imports(spark, home, as_of).read(spark, ACCEPTED, loaded_schema())


def load_and_refresh_totals(spark: SparkSession, home: str, as_of: dt.datetime | None = I.DEFAULT_AS_OF) -> DataFrame:
    """Load the feed and bring the stored monthly category totals up to date.

    Returns the months that got rows from the feed, by category name: the
    loaded rows' number and sum, and those of all facts of the month.  Totals
    are stored by category key, so a renamed category takes its months along.
    """
    manifest = load_imports(spark, home, as_of, with_totals=True)
    names = category_names(load_ledger(spark, home, ["transaction_category"])).where("category_name IS NOT NULL")
    by_name = lambda totals: _summed(join_dimension(totals, names, "id_trans_cat"), "category_name")
    loaded = by_name(month_totals(manifest.read(spark, ACCEPTED, loaded_schema())))
    every = by_name(manifest.read(spark, MONTH_TOTALS, MONTH_TOTALS_SCHEMA))
    months = ["category_name", "transaction_year", "transaction_month"]
    return loaded.withColumnsRenamed({"transactions": "loaded_transactions", "value": "loaded_value"}).join(
        every.withColumnRenamed("value", "sum_of_transaction_value"), months
    )


# --- dimension rows -----------------------------------------------------------------------

# The seven dimensions, and where an insert holds a column that has another name there.
DIMENSIONS = {n: spec for n, spec in LEDGER_V2.items() if n not in (FACT, BRIDGE)}
NAME_COLUMNS = {
    "transaction_category": "category_name",
    "transaction_subcategory": "subcategory_name",
    "transaction_type": "transaction_type_name",
    "bank_account_owner": "owner_name",
    "users": "user_name",
    "bank_account_types": "ba_type",
    "transaction_bank_accounts": "bank_account_name",
}
INSERTED_VALUES = {(t, name): "label" for t, name in NAME_COLUMNS.items()} | {
    ("transaction_category", "category_description"): "note",
    ("transaction_subcategory", "subcategory_description"): "note",
    ("transaction_type", "transaction_type_desc"): "note",
    ("bank_account_owner", "owner_desc"): "note",
    ("bank_account_types", "ba_desc"): "note",
    ("transaction_bank_accounts", "bank_account_desc"): "note",
    ("bank_account_owner", "user_login"): "owner_login",
}
REGISTERED_SCHEMA = (
    "insert_id long, table_name string, status string, id_value long, name string, active boolean, insert_date timestamp_ntz"
)


def _value(inserts: DataFrame, spec: TableSpec, column: str) -> Column:
    """What an insert stores in a column: the given value, NULL included, or the column's default."""
    source = INSERTED_VALUES.get((spec.name, column), column)
    given = F.col(source) if source in inserts.columns else F.lit(None)
    default = {"now": F.col("received_at"), None: F.lit(None)}.get(spec.defaults.get(column), F.lit(spec.defaults.get(column)))
    dtype = spec.column(column).dtype
    return F.when(F.array_contains("columns_given", column), given.cast(dtype)).otherwise(default.cast(dtype))


def _for_its_table(expressions: dict[str, Column]) -> Column:
    """For each insert, the expression of its own table; NULL for tables without one."""
    return F.coalesce(*[F.when(F.col("table_name") == table, e) for table, e in expressions.items()])


def _missing_parents(inserts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Ids of the inserts that refer to a row absent from the stored dimensions."""
    references = _for_its_table(
        {
            n: F.array(
                *[
                    F.struct(F.lit(r.parent).alias("parent_table"), _value(inserts, spec, r.column).alias("missing_key"))
                    for r in spec.references
                ]
            )
            for n, spec in DIMENSIONS.items()
            if spec.references
        }
    )
    keys = inserts.select("insert_id", F.explode(references).alias("r")).select("insert_id", "r.*")
    parents = parent_keys(dimensions, {(r.parent, r.parent_column) for s in DIMENSIONS.values() for r in s.references})
    missing = keys.where("missing_key IS NOT NULL").join(
        bounded_broadcast(parents), ["parent_table", "missing_key"], "left_anti"
    )
    return missing.select("insert_id").distinct()


def judged_inserts(inserts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Add ``status``: the first rule that an insert breaks, or ``inserted``."""
    unknown, empty, long = {}, {}, {}
    for n, spec in DIMENSIONS.items():
        unknown[n] = F.size(F.array_except("columns_given", F.array(*map(F.lit, spec.column_names)))) > 0
        empty[n] = F.greatest(*[_value(inserts, spec, c).isNull() for c in spec.required if c != spec.first_column], F.lit(False))
        long[n] = F.greatest(
            *[F.coalesce(F.char_length(F.rtrim(_value(inserts, spec, c))) > size, F.lit(False)) for c, size in spec.limits.items()],
            F.lit(False),
        )
    missing = _missing_parents(inserts, dimensions).withColumn("_missing", F.lit(True))
    status = (
        F.when(F.coalesce(_for_its_table(unknown), F.lit(True)), "unknown_column")
        .when(_for_its_table(empty), "null_value")
        .when(_for_its_table(long), "too_long")
        .when(F.col("_missing"), "missing_reference")
        .otherwise("inserted")
    )
    return inserts.join(missing, "insert_id", "left").withColumn("status", status).drop("_missing")


def register_dimension_rows(spark: SparkSession, home: str, inserts: DataFrame) -> DataFrame:
    """Add new dimension rows from partial inserts, all seven tables in one step; return every insert judged so far.

    An insert that was judged before is skipped.  References are checked
    against the rows stored before this run.  New keys of a table continue
    from its largest, in the order of the inserts.
    """
    ledger = load_ledger(spark, home, DIMENSIONS)
    before = ledger.manifest
    done = before.read(spark, REGISTERED, REGISTERED_SCHEMA).select("insert_id")
    new = inserts.dropDuplicates(["insert_id"]).join(done, "insert_id", "left_anti")
    judged = checkpointed(judged_inserts(new, ledger.tables))
    if judged.isEmpty():
        return before.read(spark, REGISTERED, REGISTERED_SCHEMA)

    # Numbered in one run over all tables; each table's first number is then taken off.
    numbered = assign_serial_ids(judged.where("status = 'inserted'"), ["table_name", "insert_id"], 0, "_number")
    largest = union_all(
        [
            largest_positive_key(ledger[n], spec.first_column).select(F.lit(n).alias("table_name"), "start")
            for n, spec in DIMENSIONS.items()
        ]
    )
    first = numbered.groupBy("table_name").agg(F.min("_number").alias("_first")).join(largest, "table_name")
    key = (F.col("start") + F.col("_number") - F.col("_first") + 1).alias("id_value")
    accepted = checkpointed(numbered.join(F.broadcast(first), "table_name").select(*judged.columns, key))

    append = {}
    for n, spec in DIMENSIONS.items():
        values = {c: _value(inserts, spec, c).alias(c) for c in spec.column_names} | {
            spec.first_column: F.col("id_value").alias(spec.first_column)
        }
        append[n] = write_part(conform(accepted.where(F.col("table_name") == n).select(*values.values()), spec), home, n)
    shown = {
        "name": _for_its_table({n: _value(inserts, spec, NAME_COLUMNS[n]) for n, spec in DIMENSIONS.items()}),
        "active": _for_its_table({n: _value(inserts, spec, "active") for n, spec in DIMENSIONS.items()}),
        "insert_date": _for_its_table({n: _value(inserts, spec, "insert_date") for n, spec in DIMENSIONS.items()}),
    }
    registered = ["insert_id", "table_name", "status"]
    log = accepted.select(*registered, "id_value", *[e.alias(c) for c, e in shown.items()]).unionByName(
        judged.where("status != 'inserted'").select(*registered), allowMissingColumns=True
    )
    append[REGISTERED] = write_part(log, home, REGISTERED)
    return commit(spark, before, append).read(spark, REGISTERED, REGISTERED_SCHEMA)


# --- reference SQL (DuckDB dialect, default parameters) ------------------------------------------

LOAD_AND_REFRESH_TOTALS_SQL = (
    "WITH new_rows AS ("
    + LOAD_TRANSACTION_IMPORTS_SQL
    + """),
every AS (SELECT id_trans_cat, transaction_date, transaction_value FROM ledger_transactions
          UNION ALL SELECT id_trans_cat, transaction_date, transaction_value FROM new_rows),
loaded AS (SELECT category_name, year(transaction_date) AS y, month(transaction_date) AS m, count(*) AS n,
                  sum(transaction_value) AS v
           FROM new_rows JOIN transaction_category USING (id_trans_cat) GROUP BY 1, 2, 3),
total AS (SELECT category_name, year(transaction_date) AS y, month(transaction_date) AS m, count(*) AS n,
                 sum(transaction_value) AS v
          FROM every JOIN transaction_category USING (id_trans_cat) GROUP BY 1, 2, 3)
SELECT category_name, y AS transaction_year, m AS transaction_month, loaded.n AS loaded_transactions,
       loaded.v AS loaded_value, total.n AS transactions, total.v AS sum_of_transaction_value
FROM loaded JOIN total USING (category_name, y, m)
"""
)
