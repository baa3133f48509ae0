"""Running totals kept current while ledger rows arrive as a stream.

Both jobs are Structured Streaming aggregations whose state lives in
Spark's checkpointed state store, so a stopped query restarts from its last
committed offsets and neither skips nor repeats a row.  No watermark is set:
late rows (loaded months after their date) still update their month.

Each micro-batch's changed totals are written by ``foreachBatch`` into a
folder named after the batch id, overwriting it, so a batch replayed after a
failure rewrites the same rows.  The current table is the latest row per
key across those folders (:func:`current_totals`), published after each run
as a table of its own (:func:`publish_current`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grosz.functions.dates import calendar_year
from grosz.operators.joins import bounded_broadcast
from grosz.schema import TRANSACTIONS
from grosz.sources.storage import any_written

CHANGES = "changes"
CHECKPOINT = "_checkpoint"


def read_fact_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The fact table's files as a stream, with the declared schema."""
    reader = spark.readStream.schema(TRANSACTIONS.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _write_changes(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, CHANGES, f"batch={batch_id}"))

    return write


def run_update_stream(aggregated: DataFrame, out_dir: str, name: str) -> None:
    """Run an aggregation in update mode until the available input is consumed."""
    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_write_changes(out_dir))
        .option("checkpointLocation", os.path.join(out_dir, CHECKPOINT))
        .queryName(f"{name}_{os.path.basename(out_dir.rstrip('/'))}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_totals(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Latest row per key over all written batches."""
    changes = spark.read.parquet(os.path.join(out_dir, CHANGES))
    values = [c for c in changes.columns if c not in keys and c != "batch"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def publish_current(spark: SparkSession, out_dir: str, keys: list[str], schema=None) -> DataFrame:
    """Write the current totals as a table of their own, ``current/batch=<last>``, and return it.

    Each publication goes to a folder named after the last batch it covers,
    so readers of an earlier one are never disturbed; the newest folder is
    the current table.
    """
    changes_dir = os.path.join(out_dir, CHANGES)
    if schema is not None and not any_written(spark, changes_dir):
        return spark.createDataFrame([], schema)
    last = spark.read.parquet(changes_dir).agg(F.max("batch")).first()[0]
    target = os.path.join(out_dir, "current", f"batch={last}")
    current_totals(spark, out_dir, keys).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def category_totals_stream(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Streaming total per category name: a stream-static inner join, then a grouped sum."""
    cats = bounded_broadcast(categories.select("id_trans_cat", "category_name"))
    joined = facts.select("id_trans_cat", "transaction_value").join(cats, "id_trans_cat")
    return joined.groupBy("category_name").agg(F.sum("transaction_value").alias("sum_of_transaction_value"))


def monthly_account_totals_stream(facts: DataFrame) -> DataFrame:
    """Streaming total and count per account and calendar month of the transaction date."""
    kept = facts.where(F.col("id_trans_ba").isNotNull() & F.col("transaction_date").isNotNull())
    return kept.groupBy(
        "id_trans_ba",
        calendar_year("transaction_date").alias("transaction_year"),
        F.month("transaction_date").cast("int").alias("transaction_month"),
    ).agg(
        F.sum("transaction_value").alias("sum_of_transaction_value"),
        F.count(F.lit(1)).alias("transactions"),
    )


def stream_category_totals(
    spark: SparkSession, fact_source: str, categories: DataFrame, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run (or resume) the category totals stream over ``fact_source`` and return current totals."""
    facts = read_fact_stream(spark, fact_source, max_files_per_trigger)
    totals = category_totals_stream(facts, categories)
    run_update_stream(totals, out_dir, "category_totals")
    return publish_current(spark, out_dir, ["category_name"], totals.schema)


def stream_monthly_account_totals(
    spark: SparkSession, fact_source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run (or resume) the monthly account totals stream and return current totals."""
    facts = read_fact_stream(spark, fact_source, max_files_per_trigger)
    totals = monthly_account_totals_stream(facts)
    run_update_stream(totals, out_dir, "monthly_account_totals")
    return publish_current(spark, out_dir, ["id_trans_ba", "transaction_year", "transaction_month"], totals.schema)


# Reference SQL (DuckDB) for the totals once the whole table has streamed through.
STREAM_CATEGORY_TOTALS_SQL = """
SELECT c.category_name, CAST(SUM(t.transaction_value) AS DECIMAL(19,2)) AS sum_of_transaction_value
FROM ledger_transactions t JOIN transaction_category c ON c.id_trans_cat = t.id_trans_cat
GROUP BY c.category_name
"""

STREAM_MONTHLY_ACCOUNT_TOTALS_SQL = """
SELECT id_trans_ba, CAST(year(transaction_date) AS INTEGER) AS transaction_year,
       CAST(month(transaction_date) AS INTEGER) AS transaction_month,
       CAST(SUM(transaction_value) AS DECIMAL(19,2)) AS sum_of_transaction_value, COUNT(*) AS transactions
FROM ledger_transactions WHERE id_trans_ba IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2, 3
"""
