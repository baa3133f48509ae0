"""Repairing the fact's references, so that no join drops a transaction.

A reference that is missing or leads nowhere becomes ``-1``, the key of the row
named ``<unknown>``; a category that contradicts its subcategory gives way to it.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grosz.operators import constraints as C
from grosz.operators.joins import join_dimension
from grosz.plans.loading import NAME_COLUMNS
from grosz.schema import FACT, LEDGER_V2, TRANSACTIONS, UNKNOWN_KEY, TableSpec
from grosz.sources.manifest import commit, write_part
from grosz.sources.storage import checkpointed, conform, file_names, write_parquet
from grosz.sources.tables import Ledger, load_ledger

CHANGES = "reference_changes"
UNKNOWN_NAME = "<unknown>"

_COLUMNS = [r.column for r in TRANSACTIONS.references]


def dangling_references(ledger: Ledger) -> DataFrame:
    """The distinct keys of each reference column of the fact that no dimension row has."""
    found = C.missing_references({FACT: (ledger[FACT], TRANSACTIONS)}, ledger.tables)
    return checkpointed(found.select("child_column", "missing_key"))


def with_repaired_references(facts: DataFrame, ledger: Ledger, dangling: DataFrame) -> DataFrame:
    """Add ``new_<reference>`` for each of the five references, and ``repaired``: whether any of them differs.

    Facts meet only dangling keys and subcategories, which are few, so the joins need no shuffle of the facts.
    """
    for column in _COLUMNS:
        keys = dangling.where(F.col("child_column") == column)
        facts = join_dimension(facts, keys.select(F.col("missing_key").alias(column), F.lit(True).alias("_lost")), column, "left")
        lost = F.col(column).isNull() | F.col("_lost").isNotNull()
        facts = facts.withColumn(f"new_{column}", F.when(lost, UNKNOWN_KEY).otherwise(F.col(column))).drop("_lost")

    known = ledger["transaction_category"].where(F.col("id_trans_cat") != UNKNOWN_KEY).select("id_trans_cat")
    parents = ledger["transaction_subcategory"].where(F.col("id_trans_subcat") != UNKNOWN_KEY)
    parents = parents.join(known, "id_trans_cat", "left_semi").groupBy(F.col("id_trans_subcat").alias("new_id_trans_subcat"))
    facts = join_dimension(facts, parents.agg(F.min("id_trans_cat").alias("_category")), "new_id_trans_subcat", "left")
    facts = facts.withColumn("new_id_trans_cat", F.coalesce("_category", "new_id_trans_cat")).drop("_category")
    differs = [~F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in _COLUMNS]
    return facts.withColumn("repaired", reduce(lambda a, b: a | b, differs))


def unknown_row(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """The row that stands for an unknown parent; one that could log in is inactive."""
    values = {c: F.lit(UNKNOWN_NAME) for c in spec.required if isinstance(spec.column(c).dtype, T.StringType)}
    values |= {spec.first_column: F.lit(UNKNOWN_KEY), NAME_COLUMNS[spec.name]: F.lit(UNKNOWN_NAME)}
    values |= {"active": F.lit("user_password" not in spec.column_names), "is_common_account": F.lit(False)}
    values |= {"insert_date": F.localtimestamp(), "update_date": F.localtimestamp()}
    return conform(spark.range(1).select(*[values.get(c, F.lit(None)).alias(c) for c in spec.column_names]), spec)


def repair_ledger_references(spark: SparkSession, home: str) -> DataFrame:
    """Publish a repaired version of the fact of the ledger at ``home``, without exact repeats, and return it.

    ``repaired`` tells which rows changed.  The old and new references of these are added to the ledger's
    ``reference_changes``, and dimensions without an ``<unknown>`` row get one, all in one step.
    """
    ledger = load_ledger(spark, home)
    dangling = dangling_references(ledger)
    columns = TRANSACTIONS.column_names
    distinct = with_repaired_references(ledger[FACT].select(*columns).distinct(), ledger, dangling)
    repaired = distinct.select(*[F.col(f"new_{c}" if c in _COLUMNS else c).alias(c) for c in columns], "repaired")
    # Changed and unchanged rows get folders of their own, whose files hold the fact's columns only.
    version = os.path.join(home, FACT, f"repair-{ledger.manifest.number:09}-{os.urandom(4).hex()}")
    write_parquet(repaired, version, partition_by=["repaired"])

    changed = with_repaired_references(ledger[FACT].select(*columns), ledger, dangling).where("repaired").distinct()
    log = changed.select(
        "id_transaction", "transaction_date", *[F.col(c).alias(f"old_{c}") for c in _COLUMNS], *[f"new_{c}" for c in _COLUMNS]
    )
    append = {CHANGES: write_part(log, home, CHANGES)}
    for table, key in {(r.parent, r.parent_column) for r in TRANSACTIONS.references}:
        if ledger[table].where(F.col(key) == UNKNOWN_KEY).isEmpty():
            append[table] = write_part(unknown_row(spark, LEDGER_V2[table]), home, table)
    parts = [os.path.join(version, name) for name in file_names(spark, version) if name.startswith("repaired=")]
    commit(spark, ledger.manifest, append, {FACT: parts or [version]})
    return spark.read.schema(repaired.schema).parquet(version)


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------------

_PARENTS = {r.column: r.parent for r in TRANSACTIONS.references}
_KNOWN = {c: f"CASE WHEN {c} IN (SELECT {c} FROM {t}) THEN {c} ELSE -1 END" for c, t in _PARENTS.items()}
REPAIR_LEDGER_REFERENCES_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM ledger_transactions),
s AS (SELECT id_trans_subcat AS sub, min(id_trans_cat) AS cat FROM transaction_subcategory
      WHERE id_trans_subcat <> -1 AND id_trans_cat <> -1 AND id_trans_cat IN (SELECT id_trans_cat FROM transaction_category)
      GROUP BY 1),
n AS (SELECT f.*, {", ".join(f"{e} AS n_{c}" for c, e in _KNOWN.items() if c != "id_trans_cat")},
             coalesce(s.cat, {_KNOWN["id_trans_cat"]}) AS n_id_trans_cat
      FROM f LEFT JOIN s ON s.sub = f.id_trans_subcat)
SELECT id_transaction, {", ".join(f"n_{c} AS {c}" for c in _COLUMNS)}, transaction_date, transaction_value,
       transaction_description, insert_date, update_date,
       {" OR ".join(f"{c} IS DISTINCT FROM n_{c}" for c in _COLUMNS)} AS repaired
FROM n
"""
