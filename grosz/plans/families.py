"""One ledger for each family, out of the ledger that many share.

A family is a household: the account owners whom users link.  Families are far
too many for a folder each.  Every table is stored sorted by family instead, in
files and row groups whose statistics let a reader skip all but the wanted one,
and a family with very many transactions spreads over several files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grosz.operators.constraints import union_all
from grosz.operators.joins import join_dimension
from grosz.plans.households import household_components
from grosz.schema import BRIDGE, FACT, LEDGER_V2
from grosz.sources.storage import checkpointed, fresh_dir, write_parquet
from grosz.sources.tables import Ledger

SHARED = ("transaction_category", "transaction_subcategory", "transaction_type")
# Which key leads each table's rows to their family.
FAMILY_KEYS = {
    "bank_account_owner": "id_ba_own",
    "users": "id_user",
    BRIDGE: "id_ba_own",
    "bank_account_types": "id_ba_own",
    "transaction_bank_accounts": "id_ba_own",
    FACT: "id_trans_ba",
}
ROW_GROUP_BYTES = 16 * 1024 * 1024


def family_keys(ledger: Ledger) -> dict[str, DataFrame]:
    """For owners, users and accounts: the family of each key, for those that have one."""
    members = checkpointed(household_components(ledger).where("household_id IS NOT NULL"))
    of = lambda kind, key: members.where(F.col("node_type") == kind).select(
        F.col("node_id").alias(key), F.col("household_id").alias("family_id")
    )
    owners = of("owner", "id_ba_own")
    accounts = join_dimension(ledger["transaction_bank_accounts"].select("id_trans_ba", "id_ba_own"), owners, "id_ba_own")
    # An account that is stored twice counts for one family, lest its transactions be doubled.
    accounts = accounts.groupBy("id_trans_ba").agg(F.min("family_id").alias("family_id"))
    return {"id_ba_own": owners, "id_user": of("user", "id_user"), "id_trans_ba": checkpointed(accounts)}


def _table(out_dir: str, name: str, part: str) -> str:
    return os.path.join(out_dir, name, f"part={part}")


def split_ledger_by_family(ledger: Ledger, out_dir: str | None = None) -> DataFrame:
    """Store all rows by family, shared tables once, and count the rows of each family and table.

    Rows that lead to no existing owner belong to no family and are stored apart; they count under NULL.
    """
    spark = ledger.spark
    out_dir = out_dir or fresh_dir(spark, "families")
    families = family_keys(ledger)
    for name in SHARED:
        write_parquet(ledger[name], _table(out_dir, name, "shared"))
    counts = []
    for name, key in FAMILY_KEYS.items():
        spec = LEDGER_V2[name]
        rows = join_dimension(ledger[name].select(*spec.column_names), families[key], key, "left")
        part = F.when(F.col("family_id").isNull(), "no_family").otherwise("family")
        order = ["part", "family_id", spec.first_column]
        laid_out = rows.withColumn("part", part).repartitionByRange(*order).sortWithinPartitions(*order)
        path = os.path.join(out_dir, name)
        laid_out.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("part").parquet(path)
        stored = spark.read.schema(laid_out.schema).parquet(path)
        counts.append(stored.groupBy("family_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name)))
    return union_all(counts).select("family_id", "table_name", "rows")


def read_family(spark: SparkSession, out_dir: str, family_id: int) -> Ledger:
    """One family's ledger, for any report."""
    tables = {n: spark.read.schema(LEDGER_V2[n].schema).parquet(_table(out_dir, n, "shared")) for n in SHARED}
    for name in FAMILY_KEYS:
        spec = LEDGER_V2[name]
        rows = spark.read.schema(spec.schema.add("family_id", "long")).parquet(_table(out_dir, name, "family"))
        tables[name] = rows.where(F.col("family_id") == family_id).select(*spec.column_names)
    return Ledger(spark, tables, out_dir)
