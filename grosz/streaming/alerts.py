"""Alerts for budgets that are exceeded, while transactions arrive as a stream.

Each micro-batch is stored under its number, and then the months that it touched
are judged anew, over all of their transactions so far.  So the order in which
transactions arrive doesn't matter, and a batch that is replayed after a failure
replaces its own rows and alerts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grosz.operators.joins import join_dimension
from grosz.operators.serial import assign_serial_ids
from grosz.plans.planning import current_plans
from grosz.sources.storage import any_written, checkpointed, write_parquet
from grosz.streaming.totals import CHECKPOINT, read_fact_stream

MONTH = ["id_ba_own", "id_trans_cat", "transaction_year", "transaction_month"]
ORDER = ["insert_date", "id_transaction", "transaction_date"]
ROWS_PER_BLOCK = 100_000
FACTS_SCHEMA = (
    "id_ba_own long, id_trans_cat long, id_transaction long, transaction_date date, insert_date timestamp_ntz, "
    "value decimal(9,2), transaction_year int, transaction_month int"
)
ALERT_SCHEMA = (
    "id_ba_own long, id_trans_cat long, transaction_year int, transaction_month int, planned_value decimal(9,2), "
    "actual_value decimal(19,2), id_transaction long, transaction_date date, insert_date timestamp_ntz"
)


def first_overruns(facts: DataFrame, plans: DataFrame) -> DataFrame:
    """The fact with which each month's sum, in order of loading, first falls below a negative plan.

    Sums run within blocks of rows and then over blocks, as one owner's month can have any number of facts.
    """
    planned = facts.join(plans.where("planned_value < 0"), MONTH)
    numbered = assign_serial_ids(planned, [*MONTH, *ORDER], 0, "_number")
    block = [*MONTH, "_block"]
    rows = numbered.withColumn("_block", F.floor(F.col("_number") / ROWS_PER_BLOCK))
    earlier = Window.partitionBy(*MONTH).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*block).agg(F.sum("value").alias("_sum"))
    blocks = blocks.select(*block, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    so_far = F.sum("value").over(Window.partitionBy(*block).orderBy("_number").rowsBetween(Window.unboundedPreceding, 0))
    summed = rows.withColumn("_so_far", so_far).join(blocks, block)
    summed = summed.withColumn("actual_value", (F.col("_so_far") + F.col("_before")).cast("decimal(19,2)"))
    found = F.struct("planned_value", "actual_value", "id_transaction", "transaction_date", "insert_date")
    over = summed.where("actual_value < planned_value").groupBy(*MONTH).agg(F.min_by(found, "_number").alias("found"))
    return over.select(*MONTH, "found.*")


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts in force: each month counts as it was judged last."""
    path = os.path.join(out_dir, "alerts")
    if not any_written(spark, path):
        return spark.createDataFrame([], ALERT_SCHEMA)
    judged = spark.read.schema(f"{ALERT_SCHEMA}, epoch long").parquet(path)
    values = [c for c in judged.columns if c not in (*MONTH, "epoch")]
    latest = judged.groupBy(*MONTH).agg(F.max_by(F.struct(*values), "epoch").alias("found"))
    return latest.where("found.id_transaction IS NOT NULL").select(*MONTH, "found.*")


def stream_budget_alerts(
    spark: SparkSession,
    fact_source: str,
    accounts: DataFrame,
    budgets: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run (or resume) the alerts over ``fact_source`` and return those in force.

    An alert names the transaction that exceeded an owner's plan for a category
    and month, and the sum with it.  Income that was loaded later withdraws no
    alert.  Transactions without date, category or owner count for no plan.  A
    plan that changes between runs takes effect with the month's next transaction.
    """
    owners = accounts.where("id_ba_own IS NOT NULL").select("id_trans_ba", "id_ba_own")
    month = [F.year("month").alias("transaction_year"), F.month("month").alias("transaction_month")]
    plans = checkpointed(current_plans(budgets).select("id_ba_own", "id_trans_cat", *month, "planned_value"))
    facts_dir = os.path.join(out_dir, "_facts")

    def judge(batch: DataFrame, epoch: int) -> None:
        dated = batch.where("transaction_date IS NOT NULL AND id_trans_cat IS NOT NULL")
        facts = join_dimension(dated, owners, "id_trans_ba").select(
            "id_ba_own",
            "id_trans_cat",
            *ORDER,
            F.coalesce("transaction_value", F.lit(0)).cast("decimal(9,2)").alias("value"),
            F.year("transaction_date").alias("transaction_year"),
            F.month("transaction_date").alias("transaction_month"),
        )
        arrived = os.path.join(facts_dir, f"epoch={epoch}")
        write_parquet(facts, arrived, mode="overwrite", partition_by=MONTH[2:])
        touched = checkpointed(spark.read.schema(FACTS_SCHEMA).parquet(arrived).select(*MONTH).distinct())
        so_far = spark.read.schema(f"{FACTS_SCHEMA}, epoch long").parquet(facts_dir).drop("epoch")
        alerts = first_overruns(so_far.join(touched, MONTH, "left_semi"), plans)
        write_parquet(touched.join(alerts, MONTH, "left"), os.path.join(out_dir, "alerts", f"epoch={epoch}"), mode="overwrite")

    query = (
        read_fact_stream(spark, fact_source, max_files_per_trigger)
        .writeStream.foreachBatch(judge)
        .option("checkpointLocation", os.path.join(out_dir, CHECKPOINT))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_alerts(spark, out_dir)


# Reference SQL (DuckDB) for the alerts once the whole table has streamed through.
STREAM_BUDGET_ALERTS_SQL = """
WITH p AS (
  SELECT id_ba_own, id_trans_cat, date_trunc('month', budget_month) AS m,
         arg_max_null(planned_value, (insert_date, id_budget)) AS planned_value
  FROM budgets GROUP BY ALL
), f AS (
  SELECT id_ba_own, t.id_trans_cat, date_trunc('month', transaction_date) AS m, id_transaction, transaction_date, t.insert_date,
         row_number() OVER w AS n, SUM(coalesce(transaction_value, 0)) OVER w AS actual_value
  FROM ledger_transactions t JOIN transaction_bank_accounts USING (id_trans_ba)
  WHERE transaction_date IS NOT NULL AND t.id_trans_cat IS NOT NULL AND id_ba_own IS NOT NULL
  WINDOW w AS (PARTITION BY id_ba_own, t.id_trans_cat, date_trunc('month', transaction_date)
               ORDER BY t.insert_date, id_transaction, transaction_date ROWS UNBOUNDED PRECEDING)
)
SELECT id_ba_own, id_trans_cat, CAST(year(m) AS INTEGER) AS transaction_year, CAST(month(m) AS INTEGER) AS transaction_month,
       planned_value, CAST(actual_value AS DECIMAL(19,2)) AS actual_value, id_transaction, transaction_date, insert_date
FROM f JOIN p USING (id_ba_own, id_trans_cat, m)
WHERE planned_value < 0 AND actual_value < planned_value
QUALIFY row_number() OVER (PARTITION BY id_ba_own, id_trans_cat, m ORDER BY n) = 1
"""
