"""Finding ids of new transactions among the stored ones, without reading the whole fact.

Each folder of the fact, usually a calendar year, has a Bloom filter of its
transaction ids.  The filter is an ordinary table: a row is a block of 256 bits,
and an id sets eight bits of one block.  New ids are joined to the blocks they
fall into, and only folders whose filter may hold one of them are read.  A folder
never changes once it is part of a ledger, so its filter is made once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grosz.operators.joins import join_dimension
from grosz.plans.merging import KEY
from grosz.schema import FACT, TRANSACTIONS
from grosz.sources.manifest import Manifest, commit, write_part
from grosz.sources.storage import checkpointed
from grosz.sources.tables import load_ledger, read_declared

FILTERS = "transaction_id_filters"
FILTERED = f"{FILTERS} from {FACT}"  # the folders that have one, in the order of the filters
IDS_PER_BLOCK = 8  # about one id in 50,000 is then taken for a stored one
WORDS = ["bits0", "bits1", "bits2", "bits3"]
FILTER_SCHEMA = "folder string, blocks long, block long, " + ", ".join(f"{w} long" for w in WORDS)
COPIES_SCHEMA = "id_transaction long, transaction_date date, stored_date date, stored_rows long, same_key boolean"


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id_transaction"), blocks)


def _bits() -> dict[str, Column]:
    """The two bits that an id sets in each word of its block."""
    places = F.xxhash64("id_transaction", F.lit("bits"))

    def bit(k: int) -> Column:
        place = F.shiftright(places, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    return {word: bit(2 * k).bitwiseOR(bit(2 * k + 1)) for k, word in enumerate(WORDS)}


def id_filter(facts: DataFrame, folder: str) -> DataFrame:
    """The Bloom filter of the transaction ids in ``facts``, which lie in ``folder``."""
    blocks = F.lit(facts.count() // IDS_PER_BLOCK + 1)
    ids = facts.where("id_transaction IS NOT NULL").select(_block(blocks).alias("block"), *[b.alias(w) for w, b in _bits().items()])
    filled = ids.groupBy("block").agg(*[F.bit_or(w).alias(w) for w in WORDS])
    return filled.select(F.lit(folder).alias("folder"), blocks.cast("long").alias("blocks"), "block", *WORDS)


def refresh_id_filters(spark: SparkSession, home: str) -> Manifest:
    """Give each folder of the fact that lacks a filter its own; filters of folders that are gone go as well."""
    manifest = load_ledger(spark, home, []).manifest
    folders = manifest.tables[FACT]
    known = dict(zip(manifest.tables.get(FILTERED, []), manifest.tables.get(FILTERS, []), strict=True))
    if list(known) == folders:
        return manifest
    for folder in folders:
        if folder not in known:
            known[folder] = write_part(id_filter(read_declared(spark, [folder], TRANSACTIONS), folder), home, FILTERS)
    return commit(spark, manifest, replace={FILTERS: [known[f] for f in folders], FILTERED: folders})


def possible_folders(manifest: Manifest, spark: SparkSession, keys: DataFrame) -> DataFrame:
    """The ``keys``, each with every ``folder`` of the fact that may hold its id."""
    filters = manifest.read(spark, FILTERS, FILTER_SCHEMA)
    sizes = filters.select("folder", "blocks").distinct().collect()  # a row for each folder that the manifest names
    if not sizes:
        return keys.withColumn("folder", F.lit("")).limit(0)
    each = F.explode(F.array(*[F.struct(F.lit(s.folder).alias("folder"), F.lit(s.blocks).alias("blocks")) for s in sizes]))
    asked = keys.withColumn("_in", each).select(
        *keys.columns, "_in.folder", _block(F.col("_in.blocks")).alias("block"), *[b.alias(f"_{w}") for w, b in _bits().items()]
    )
    all_set = [F.col(w).bitwiseAND(F.col(f"_{w}")) == F.col(f"_{w}") for w in WORDS]
    return asked.join(filters, ["folder", "block"]).where(reduce(Column.__and__, all_set)).select(*keys.columns, "folder")


def stored_copies(spark: SparkSession, home: str, rows: DataFrame) -> DataFrame:
    """Which of the new ``rows`` have an id that the ledger at ``home`` holds already.

    For each new key (id and date) and each date under which its id is stored:
    the number of such stored rows, and whether it is the ``same_key``.  Then the
    row was loaded before; otherwise its id was given twice.  Rows without an id
    are left out; a row without a date has the same key as a stored one without.
    """
    manifest = refresh_id_filters(spark, home)
    keys = rows.select(*KEY).where("id_transaction IS NOT NULL").distinct()
    met = checkpointed(possible_folders(manifest, spark, keys))
    folders = [r.folder for r in met.select("folder").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], COPIES_SCHEMA)
    stored = read_declared(spark, folders, TRANSACTIONS).select("id_transaction", F.col("transaction_date").alias("stored_date"))
    # Few keys pass the filters, so stored rows meet them before they are counted.
    wanted = join_dimension(stored, met.select("id_transaction").distinct(), "id_transaction")
    counts = wanted.groupBy("id_transaction", "stored_date").agg(F.count(F.lit(1)).alias("stored_rows"))
    same = F.col("transaction_date").eqNullSafe(F.col("stored_date"))
    return met.select(*KEY).distinct().join(counts, "id_transaction").select(*KEY, "stored_date", "stored_rows", same.alias("same_key"))
