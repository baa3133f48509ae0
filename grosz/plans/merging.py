"""Merging deliveries of new and edited transactions into the stored ledger.

The fact's folders that hold no edited transaction stay as they are.  The others
are written anew, in folders by calendar year, so that later deliveries, which
mostly edit recent transactions, touch only few of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grosz.plans.tables import PARTITION_COLUMN, with_year
from grosz.schema import FACT, TRANSACTIONS
from grosz.sources.manifest import Manifest, commit
from grosz.sources.storage import checkpointed, file_names, write_parquet
from grosz.sources.tables import load_ledger, read_declared

KEY = list(TRANSACTIONS.primary_key)


def _without_scheme(path: str) -> str:
    return path.split(":", 1)[-1].lstrip("/")


def judged_delivery(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """The latest delivered state of each key (``row``), its ``action``, and the ``files`` that hold the stored one."""
    row = F.struct(*TRANSACTIONS.column_names)
    latest = delivery.groupBy(*KEY).agg(F.max_by(row, F.struct("update_date", F.xxhash64(row))).alias("row"))
    known = stored.select(*KEY, F.col("update_date").alias("_stored"), F.col("_metadata.file_path").alias("_file"))
    met = latest.join(known, KEY, "left").groupBy(*KEY).agg(
        F.first("row").alias("row"), F.max("_stored").alias("_stored"), F.collect_set("_file").alias("files")
    )
    action = (
        F.when(F.size("files") == 0, "inserted")
        .when(F.coalesce(F.col("row.update_date") > F.col("_stored"), F.lit(False)), "updated")
        .otherwise("unchanged")
    )
    return met.select(*KEY, "row", "files", action.alias("action"))


def write_years(rows: DataFrame, manifest: Manifest) -> list[str]:
    """Write facts to new folders of the ledger, one for each calendar year, which no reader sees yet."""
    spark = rows.sparkSession
    version = os.path.join(manifest.home, FACT, f"merge-{manifest.number:09}-{os.urandom(4).hex()}")
    laid_out = with_year(rows).repartitionByRange("transaction_date", "id_transaction")
    write_parquet(laid_out, version, partition_by=[PARTITION_COLUMN])
    return [os.path.join(version, n) for n in sorted(file_names(spark, version)) if n.startswith(PARTITION_COLUMN)]


def store_by_year(spark: SparkSession, home: str) -> None:
    """Store the whole fact of the ledger at ``home`` anew, in a folder for each calendar year."""
    ledger = load_ledger(spark, home, [FACT])
    commit(spark, ledger.manifest, replace={FACT: write_years(ledger[FACT], ledger.manifest)})


def merge_transactions(spark: SparkSession, home: str, delivery: DataFrame) -> DataFrame:
    """Merge ``delivery`` into the fact of the ledger at ``home``; return what became of each delivered key.

    A transaction is known by its id and date.  One that is not stored is ``inserted``; one whose ``update_date`` is
    later than the stored row's replaces it (``updated``); any other leaves the stored row (``unchanged``).  Of several
    states delivered at once, the latest counts.  A delivery without news writes nothing, so merging it again is safe.
    Deliveries need an id and a date; rows that lack one are left out.
    """
    manifest = load_ledger(spark, home, [FACT]).manifest
    delivery = delivery.dropna(subset=KEY)
    judged = checkpointed(judged_delivery(read_declared(spark, manifest.tables[FACT], TRANSACTIONS), delivery))
    news = judged.where("action != 'unchanged'")
    if not news.isEmpty():
        updated = judged.where("action = 'updated'")
        files = [_without_scheme(r.file) for r in updated.select(F.explode("files").alias("file")).distinct().collect()]
        touched = [p for p in manifest.tables[FACT] if any(f.startswith(_without_scheme(p)) for f in files)]
        rows = news.select("row.*")
        if touched:
            old = read_declared(spark, touched, TRANSACTIONS)
            rows = rows.unionByName(old.join(updated.select(*KEY), KEY, "left_anti").select(*rows.columns))
        years = write_years(rows, manifest)
        kept = [p for p in manifest.tables[FACT] if p not in touched]
        commit(spark, manifest, replace={FACT: kept + years})
    return judged.select(*KEY, "action")
