"""Statements of all owners, kept up to date from new transactions alone.

The labelled rows of all statements are one table of the ledger, sorted by owner
and year, so a reader of one statement skips most of it.  The ledger's manifest
also says which folders of the fact and the dimensions they were made from.  A
refresh therefore reads only the fact's new folders and adds their rows; it makes
all statements anew only if a dimension changed or facts were replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grosz.plans import reports as R
from grosz.schema import FACT, LEDGER_V2
from grosz.sources.manifest import Manifest, commit
from grosz.sources.storage import fresh_dir
from grosz.sources.tables import load_ledger, read_declared

STATEMENTS = "owner_statements"
TOTALS = "owner_statement_totals"
SOURCES = (
    FACT, "transaction_category", "transaction_subcategory", "transaction_type", "transaction_bank_accounts",
    "bank_account_types", "bank_account_owner",
)
TOTALS_SCHEMA = "owner_name string, transaction_year int, rows long, value decimal(19,2)"
STATEMENT_SCHEMA = (
    "owner_name string, category_name string, subcategory_name string, transaction_type_name string, "
    "transaction_date date, transaction_year int, transaction_value decimal(9,2), ba_type string"
)
ROW_GROUP_BYTES = 16 * 1024 * 1024


def _made_from(table: str) -> str:
    """The manifest's entry for the folders of ``table`` that the stored statements include."""
    return f"{STATEMENTS} from {table}"


def _new_facts(manifest: Manifest) -> tuple[list[str], bool]:
    """The folders of the fact that the statements lack, and whether the stored statements can stay."""
    included = {t: manifest.tables.get(_made_from(t), []) for t in SOURCES}
    same = all(included[t] == manifest.tables[t] for t in SOURCES if t != FACT)
    keep = same and set(included[FACT]) <= set(manifest.tables[FACT])
    return [p for p in manifest.tables[FACT] if not keep or p not in included[FACT]], keep


def _by_statement(rows: DataFrame) -> DataFrame:
    return rows.groupBy("owner_name", "transaction_year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("transaction_value").cast("decimal(19,2)").alias("value")
    )


def refresh_owner_statements(spark: SparkSession, home: str) -> DataFrame:
    """Bring the stored statements of the ledger at ``home`` up to date, and list those that got new rows.

    For each owner name and year: the statement's rows before and after, and
    its sum.  The old statements stay readable until all new rows are stored.
    Without new facts nothing is written, and the list is empty.
    """
    ledger = load_ledger(spark, home)
    before = ledger.manifest
    folders, keep = _new_facts(before)
    old = before.read(spark, TOTALS, TOTALS_SCHEMA).withColumn("new", F.lit(False))
    if not folders:
        return _changes(old)
    facts = read_declared(spark, folders, LEDGER_V2[FACT]).where("transaction_date IS NOT NULL")
    rows = R.labelled_facts(ledger, facts).select(*R.STATEMENT_COLUMNS)
    order = ["owner_name", "transaction_year", "transaction_date", "transaction_value"]
    statements, totals = fresh_dir(spark, STATEMENTS), fresh_dir(spark, TOTALS)
    laid_out = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    laid_out.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(statements)
    _by_statement(spark.read.schema(STATEMENT_SCHEMA).parquet(statements)).write.parquet(totals)

    sources = {_made_from(t): before.tables[t] for t in SOURCES}
    if keep:
        commit(spark, before, {STATEMENTS: statements, TOTALS: totals}, sources)
    else:
        commit(spark, before, replace=sources | {STATEMENTS: [statements], TOTALS: [totals]})
    return _changes(old.unionByName(spark.read.schema(TOTALS_SCHEMA).parquet(totals).withColumn("new", F.lit(True))), keep)


def _changes(totals: DataFrame, keep: bool = True) -> DataFrame:
    """The statements among the new totals; they add to the old ones if these are kept."""
    after = F.lit(keep) | F.col("new")
    return (
        totals.groupBy("owner_name", "transaction_year")
        .agg(
            F.coalesce(F.sum(F.when(~F.col("new"), F.col("rows"))), F.lit(0)).alias("rows_before"),
            F.sum(F.when(after, F.col("rows"))).alias("rows_after"),
            F.sum(F.when(after, F.col("value"))).cast("decimal(19,2)").alias("sum_of_transaction_value"),
            F.max("new").alias("new"),
        )
        .where("new")
        .drop("new")
    )


def read_statement(spark: SparkSession, home: str, owner: str, year: int) -> DataFrame:
    """One owner's stored statement for a year."""
    stored = load_ledger(spark, home, []).manifest.read(spark, STATEMENTS, STATEMENT_SCHEMA)
    return stored.where((F.col("owner_name") == owner) & (F.col("transaction_year") == year))
