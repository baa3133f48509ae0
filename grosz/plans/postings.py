"""Substring search through posting lists that grow with the ledger.

For each trigram and each range of 65,536 transaction ids, a posting list holds
the ids whose description has the trigram, as places within the range.  New
facts get lists of their own, so stored descriptions are not read again; once a
ledger has many such parts, their lists are merged into one part.

A search intersects the lists of the pattern's trigrams range by range, and
compares only the facts that are left with the pattern.  So lists of facts that
were since edited or replaced cost a comparison at most, never a wrong result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grosz.functions.text import pattern_trigrams, trigrams
from grosz.operators.joins import join_dimension
from grosz.plans.search import SEARCH_COLUMNS, description_pattern_search, descriptions_by
from grosz.schema import FACT, TRANSACTIONS
from grosz.sources.manifest import Manifest, commit
from grosz.sources.storage import checkpointed, fresh_dir
from grosz.sources.tables import load_ledger, read_declared

POSTINGS = "trigram_postings"
INDEXED = f"{POSTINGS} from {FACT}"  # the folders of the fact that the lists cover
POSTINGS_SCHEMA = "trigram string, id_range long, places array<int>"
RANGE_BITS = 16
MAX_PARTS = 8
ROW_GROUP_BYTES = 16 * 1024 * 1024


def posting_lists(facts: DataFrame) -> DataFrame:
    """The posting lists of the facts' descriptions; a list has 65,536 places at most, however common its trigram.

    The facts of a range of ids meet in one task, which makes all lists of that range.
    """
    texts = descriptions_by(facts.where("id_transaction IS NOT NULL"), F.shiftright("id_transaction", RANGE_BITS))
    place = F.col("id_transaction").bitwiseAND(F.lit((1 << RANGE_BITS) - 1)).cast("int").alias("place")
    grams = texts.select(F.explode(trigrams("transaction_description")).alias("trigram"), F.col("key").alias("id_range"), place)
    return grams.groupBy("trigram", "id_range").agg(F.array_sort(F.collect_set("place")).alias("places"))


def merged(lists: DataFrame) -> DataFrame:
    """One list for each trigram and range of ids, out of those of several parts."""
    places = F.array_sort(F.array_distinct(F.flatten(F.collect_list("places"))))
    return lists.groupBy("trigram", "id_range").agg(places.alias("places"))


def _written(lists: DataFrame) -> str:
    """Store each task's lists sorted by trigram, so that a search reads few row groups of each file."""
    path = fresh_dir(lists.sparkSession, POSTINGS)
    laid_out = lists.sortWithinPartitions("trigram", "id_range")
    laid_out.write.option("parquet.block.size", ROW_GROUP_BYTES).option("compression", "zstd").parquet(path)
    return path


def refresh_postings(spark: SparkSession, home: str) -> Manifest:
    """Add posting lists for the folders of the fact that have none yet, and merge the lists of many parts."""
    manifest = load_ledger(spark, home, []).manifest
    folders, known = manifest.tables[FACT], manifest.tables.get(INDEXED, [])
    new = [f for f in folders if f not in known]
    if not new:
        return manifest
    parts = [*manifest.tables.get(POSTINGS, []), _written(posting_lists(read_declared(spark, new, TRANSACTIONS)))]
    if len(parts) > MAX_PARTS:
        parts = [_written(merged(spark.read.schema(POSTINGS_SCHEMA).parquet(*parts)))]
    return commit(spark, manifest, replace={POSTINGS: parts, INDEXED: folders})


def ids_with_all(lists: DataFrame, grams: list[str]) -> DataFrame:
    """The ids that are in the lists of all the given trigrams."""
    of_range = merged(lists.where(F.col("trigram").isin(grams))).groupBy("id_range").agg(F.collect_list("places").alias("lists"))
    common = F.aggregate("lists", F.col("lists")[0], F.array_intersect)
    places = of_range.where(F.size("lists") == len(grams)).select("id_range", F.explode(common).alias("place"))
    return places.select((F.shiftleft("id_range", RANGE_BITS) + F.col("place")).alias("id_transaction"))


def search_postings(spark: SparkSession, home: str, pattern: str = "%Kasztan%") -> DataFrame:
    """The facts whose description fits a case-sensitive wildcard pattern, found through lists that cover all facts.

    Facts without an id are not in the lists and are compared directly, as
    are all facts if the pattern has no three letters or digits in a row.
    """
    manifest = refresh_postings(spark, home)
    ledger = load_ledger(spark, home, [FACT])
    grams = pattern_trigrams(pattern)
    if not grams:
        return description_pattern_search(ledger, pattern)
    found = checkpointed(ids_with_all(manifest.read(spark, POSTINGS, POSTINGS_SCHEMA), grams))
    facts = ledger[FACT].select(*SEARCH_COLUMNS)
    narrowed = join_dimension(facts, found, "id_transaction").select(*SEARCH_COLUMNS)
    return narrowed.unionByName(facts.where("id_transaction IS NULL")).where(F.col("transaction_description").like(pattern))
