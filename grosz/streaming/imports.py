"""Loading the insert feed continuously.

The lines of one insert batch may arrive in several files, and a batch is
accepted only if all of its lines pass.  The stream therefore only gathers
arriving lines.  Each run then judges every batch over all of its lines so
far, with each line's ``received_at`` as its load time, and publishes the
result as a new version.  A line that arrives late can thus still complete or
reject its batch, and ids follow the order of arrival times whatever the order
of files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grosz.operators import imports as I
from grosz.operators.serial import largest_positive_key
from grosz.plans.tables import LOAD_TRANSACTION_IMPORTS_SQL, feed_dimensions, judged_lines, loaded_schema
from grosz.schema import FACT, IMPORTS_SPEC, TRANSACTIONS
from grosz.sources.manifest import commit, read_manifest
from grosz.sources.storage import any_written, checkpointed, is_written, latest_version, write_parquet, write_version
from grosz.sources.tables import Ledger

CHECKPOINT = "_checkpoint"


def stream_transaction_imports(
    ledger: Ledger, feed_source: str, target: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run (or resume) the feed stream into ``target`` and return all accepted rows.

    ``target`` holds the gathered lines, the versions of the accepted rows
    (``rows``) and of the rejected batches with their reasons
    (``rejections``), and the starting ledger's largest id, which is read
    once.  A micro-batch that is replayed replaces its own lines.

    If the ledger has a manifest, its fact also gets the accepted rows; those
    of an earlier run give way to the new version of them.
    """
    spark = ledger.spark
    start_dir, lines_dir, rows_dir, rejected_dir = (
        os.path.join(target, name) for name in ("_start", "_lines", "rows", "rejections")
    )
    if not is_written(spark, start_dir):
        write_parquet(largest_positive_key(ledger[FACT], "id_transaction"), start_dir, mode="overwrite")

    def gather(batch: DataFrame, epoch: int) -> None:
        write_parquet(batch, os.path.join(lines_dir, f"epoch={epoch}"), mode="overwrite")

    reader = spark.readStream.schema(IMPORTS_SPEC.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(feed_source)
        .writeStream.foreachBatch(gather)
        .option("checkpointLocation", os.path.join(target, CHECKPOINT))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if not any_written(spark, lines_dir):
        return spark.createDataFrame([], loaded_schema())

    arrived = spark.read.schema(IMPORTS_SPEC.schema).parquet(lines_dir)
    lines = checkpointed(I.validated_lines(arrived, feed_dimensions(ledger), F.col("received_at")))
    write_version(I.rejections(lines), rejected_dir)
    write_version(judged_lines(ledger, lines, spark.read.parquet(start_dir)), rows_dir)
    rows = spark.read.schema(loaded_schema()).parquet(latest_version(spark, rows_dir))
    if ledger.manifest:
        fact_dir = os.path.join(target, FACT)
        version = write_version(rows.select(*TRANSACTIONS.column_names), fact_dir)
        current = read_manifest(spark, ledger.manifest.home)
        others = [path for path in current.tables[FACT] if not path.startswith(fact_dir + "/")]
        commit(spark, current, replace={FACT: [*others, version]})
    return rows


# Reference SQL (DuckDB): the batch load's SQL with each line's received_at as its load time.
STREAM_TRANSACTION_IMPORTS_SQL = LOAD_TRANSACTION_IMPORTS_SQL.replace(
    "ELSE DATE '2021-12-31' END AS transaction_date", "ELSE CAST(received_at AS DATE) END AS transaction_date"
).replace("TIMESTAMP '2021-12-31 23:59:59'", "received_at")
