"""Streams restarted over growing input neither skip nor repeat rows."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from grosz.plans import loading
from grosz.schema import FACT, IMPORTS, TRANSACTIONS
from grosz.sources.manifest import adopt
from grosz.sources.tables import load_ledger
from grosz.streaming import imports as stream_imports
from grosz.streaming import totals

import edge_ledger
from conftest import same_rows


def _split(df, column, cuts):
    parts, lo = [], None
    for hi in cuts + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(column) >= lo)
        if hi is not None:
            cond = cond & (F.col(column) < hi)
        parts.append(df.where(cond))
        lo = hi
    return parts


def test_monthly_totals_resume_after_stop(spark, small, scratch):
    fact = load_ledger(spark, small)[FACT]
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "totals")
    parts = _split(fact.where(F.col("insert_date").isNotNull()), "insert_date", ["2017-01-01", "2019-06-01"])
    parts[0].write.parquet(os.path.join(landing, "p0"))
    first = totals.stream_monthly_account_totals(spark, landing + "/*", out)
    assert first.count() > 0
    parts[1].write.parquet(os.path.join(landing, "p1"))
    parts[2].write.parquet(os.path.join(landing, "p2"))
    final = totals.stream_monthly_account_totals(spark, landing + "/*", out)
    expected = duckdb.sql(
        f"""SELECT id_trans_ba, CAST(year(transaction_date) AS INTEGER), CAST(month(transaction_date) AS INTEGER),
               CAST(SUM(transaction_value) AS DECIMAL(19,2)), COUNT(*)
            FROM '{small}/ledger_transactions.parquet'
            WHERE id_trans_ba IS NOT NULL AND transaction_date IS NOT NULL AND insert_date IS NOT NULL
            GROUP BY 1, 2, 3"""
    ).fetchall()
    assert same_rows(final.collect(), expected)


def test_category_totals_one_file_at_a_time(spark, small, scratch):
    ledger = load_ledger(spark, small)
    landing = os.path.join(scratch, "landing")
    for i, part in enumerate(_split(ledger[FACT], "id_transaction", [1000, 2000])):
        part.write.parquet(os.path.join(landing, f"p{i}"))
    got = totals.stream_category_totals(
        spark, landing + "/*", ledger["transaction_category"], os.path.join(scratch, "t"), max_files_per_trigger=1
    )
    expected = duckdb.sql(
        f"""SELECT c.category_name, CAST(SUM(t.transaction_value) AS DECIMAL(19,2))
            FROM '{small}/ledger_transactions.parquet' t JOIN '{small}/transaction_category.parquet' c
            ON c.id_trans_cat = t.id_trans_cat GROUP BY 1"""
    ).fetchall()
    assert same_rows(got.collect(), expected)


def test_feed_stream_equals_batch_load_with_arrival_times(spark, small, scratch):
    ledger = load_ledger(spark, small)
    feed = ledger[IMPORTS]
    landing = os.path.join(scratch, "feed")
    target = os.path.join(scratch, "loaded")
    halves = _split(feed, "received_at", ["2021-07-01"])
    halves[0].write.parquet(os.path.join(landing, "a"))
    stream_imports.stream_transaction_imports(ledger, landing + "/*", target)
    halves[1].write.parquet(os.path.join(landing, "b"))
    streamed = stream_imports.stream_transaction_imports(ledger, landing + "/*", target)
    rows = streamed.collect()
    assert len({r.import_id for r in rows}) == len(rows)
    ids = sorted(r.id_transaction for r in rows)
    start = duckdb.sql(f"SELECT max(id_transaction) FROM '{small}/ledger_transactions.parquet'").fetchall()[0][0]
    assert ids == list(range(start + 1, start + 1 + len(rows)))
    assert all(r.insert_date is not None for r in rows)
    assert set(TRANSACTIONS.column_names) <= set(streamed.columns)
    adopt(spark, os.path.join(scratch, "batch"), small)
    batch = loading.load_transaction_imports(spark, os.path.join(scratch, "batch"))
    assert {r.batch_id for r in rows} == {r.batch_id for r in batch.collect()}


def test_a_batch_is_judged_over_all_files_it_arrives_in(spark, scratch):
    t = dt.datetime(2021, 5, 1)

    def line(import_id, batch_id, value, at=t):
        """A made-up feed line."""
        given = ["id_trans_ba", "transaction_value"]
        return (import_id, batch_id, at, given, 1, None, None, None, None, None, value, None)

    first = [line(1, 1, "1.00"), line(2, 1, "2.00"), line(4, 2, "4.00"), line(6, 3, "6", t + dt.timedelta(days=1))]
    late = [line(3, 1, "3.00"), line(5, 2, "no number")]
    landing, target = os.path.join(scratch, "feed"), os.path.join(scratch, "loaded")
    ledger = edge_ledger.build(spark, feed=first + late)
    counts = []
    for k, lines in enumerate((first, late)):
        spark.createDataFrame(lines, ledger[IMPORTS].schema).write.parquet(os.path.join(landing, str(k)))
        streamed = stream_imports.stream_transaction_imports(ledger, landing + "/*", target).collect()
        counts.append(len(streamed))
    assert counts == [4, 4]
    got = sorted((r.id_transaction, r.import_id, str(r.transaction_value), r.insert_date) for r in streamed)
    arrivals = [t, t, t, t + dt.timedelta(days=1)]
    assert got == list(zip([13, 14, 15, 16], [1, 2, 3, 6], ["1.00", "2.00", "3.00", "6.00"], arrivals))
    adopt(spark, os.path.join(scratch, "batch"), edge_ledger.store(ledger, os.path.join(scratch, "base")))
    batch = loading.load_transaction_imports(spark, os.path.join(scratch, "batch")).collect()
    assert sorted((r.id_transaction, r.import_id) for r in batch) == [g[:2] for g in got]


def test_empty_source_gives_empty_totals(spark, scratch):
    landing = os.path.join(scratch, "landing")
    spark.createDataFrame([], TRANSACTIONS.schema).write.parquet(os.path.join(landing, "p0"))
    out = totals.stream_monthly_account_totals(spark, landing + "/*", os.path.join(scratch, "t"))
    assert out.count() == 0
    assert out.columns == ["id_trans_ba", "transaction_year", "transaction_month", "sum_of_transaction_value", "transactions"]
