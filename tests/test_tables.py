"""Writes read back what was written; rejected writes leave targets unchanged; layouts prune."""

import contextlib
import datetime as dt
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from grosz.functions import dates as D
from grosz.operators.serial import assign_serial_ids, rank_within
from grosz.plans import reports, tables
from grosz.schema import ALL_TABLES, LEDGER_V2, TRANSACTIONS
from grosz.sources.tables import SchemaMismatch, load_ledger, scan_catalog_table, scan_table

import edge_ledger


def _plan(df) -> str:
    """The formatted plan, whose scan details are not truncated."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scan_table_rejects_a_file_that_disagrees(spark, scratch):
    df = spark.createDataFrame([(1, "x")], "id_trans_cat int, category_name string")
    df.write.parquet(os.path.join(scratch, "transaction_category.parquet"))
    with pytest.raises(SchemaMismatch):
        scan_table(spark, scratch, "transaction_category")


def test_write_ledger_table_overwrite_ignore_and_failed_write(spark, scratch):
    spec = LEDGER_V2["transaction_category"]
    ledger = edge_ledger.build(spark)
    ns = "test_ns_" + os.path.basename(scratch).replace("-", "_")
    first = tables.write_ledger_table(spark, ledger["transaction_category"], spec, ns, scratch)
    assert first.count() == 5
    bad = edge_ledger.build(spark, categories=edge_ledger.CATEGORIES + [(1, "dup")])["transaction_category"]
    with pytest.raises(tables.ConstraintViolation):
        tables.write_ledger_table(spark, bad, spec, ns, scratch)
    assert spark.table(f"{ns}.transaction_category").count() == 5
    fewer = ledger["transaction_category"].where("id_trans_cat > 0")
    assert tables.write_ledger_table(spark, fewer, spec, ns, scratch, "ignore").count() == 5
    assert tables.write_ledger_table(spark, fewer, spec, ns, scratch, "overwrite").count() == 4
    assert scan_catalog_table(spark, ns, "transaction_category").count() == 4


def test_serial_ids_are_dense_and_independent_of_input_split(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    a = assign_serial_ids(base.repartition(1), ["k"], 10, "sid").select("k", "sid")
    b = assign_serial_ids(base.repartition(17), ["k"], 10, "sid").select("k", "sid")
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert [r[1] for r in rows_a] == list(range(11, 5011))


def test_truncate_reload_empties_referencing_tables(spark, scratch):
    ledger = edge_ledger.build(spark)
    out = tables.truncate_reload(ledger, "transaction_category", ledger["transaction_category"], ["id_trans_cat"], scratch)
    assert {tuple(r) for r in out.collect()} == {
        ("transaction_category", 5), ("transaction_subcategory", 0), ("ledger_transactions", 0)
    }
    reloaded = spark.read.parquet(os.path.join(scratch, "transaction_category")).orderBy("id_trans_cat").collect()
    assert [(r.id_trans_cat, r.category_name) for r in reloaded] == [
        (1, "<unknown>"), (2, "FOOD"), (3, "HOME"), (4, "FOOD"), (5, "UNUSED")
    ]


def test_partitioned_copy_rejects_repeated_key_and_leaves_no_table(spark, scratch):
    conflicting = edge_ledger.FACTS + [(1,) + edge_ledger.FACTS[0][1:7] + ("-99.00", "other")]
    ledger = edge_ledger.build(spark, facts=conflicting)
    target = os.path.join(scratch, "by_year")
    with pytest.raises(tables.ConstraintViolation):
        tables.write_partitioned_transactions(ledger, "2015-01-01", "2019-12-30", 2015, 2019, target)
    assert not os.path.exists(target)


def test_partitioned_copy_rejects_rows_in_no_partition(spark, scratch):
    ledger = edge_ledger.build(spark)
    with pytest.raises(tables.ConstraintViolation):
        tables.write_partitioned_transactions(ledger, "2015-01-01", "2021-12-31", 2015, 2019, scratch + "/t")


def test_partitioned_equals_plain_and_range_read_prunes(spark, small, scratch):
    ledger = load_ledger(spark, small)
    target = os.path.join(scratch, "by_year")
    stored = tables.write_partitioned_transactions(ledger, "2015-01-01", "2019-12-30", 2015, 2019, target)
    plain = ledger["ledger_transactions"].where(D.between_dates("transaction_date", "2015-01-01", "2019-12-30"))
    assert stored.drop("transaction_year").exceptAll(plain.distinct()).count() == 0
    assert plain.distinct().exceptAll(stored.drop("transaction_year")).count() == 0
    ranged = tables.scan_partition_range(spark, target, "2016-01-01", "2016-04-30")
    plan = _plan(ranged)
    assert re.search(r"PartitionFilters: \[isnotnull\(transaction_year#\d+\), \(transaction_year#\d+ >= 2016\), "
                     r"\(transaction_year#\d+ <= 2016\)\]", plan), plan
    assert {r.transaction_year for r in ranged.select("transaction_year").distinct().collect()} == {2016}
    listing = reports.date_range_listing(ledger, "2016-01-01", "2016-04-30", facts=ranged).collect()
    plain_listing = reports.date_range_listing(
        ledger.replace(ledger_transactions=ledger["ledger_transactions"].distinct())
    ).collect()
    assert sorted(map(tuple, listing), key=str) == sorted(map(tuple, plain_listing), key=str)


def test_year_filter_reaches_parquet(spark, small):
    ledger = load_ledger(spark, small)
    plan = _plan(reports.category_year_listing(ledger, "ŻYWNOŚĆ", 2015))
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date,2015-01-01)" in plan


def test_clustered_copy_keeps_rows_and_skips_data(spark, small, scratch):
    ledger = load_ledger(spark, small)
    stored = tables.write_clustered_transactions(ledger, scratch + "/c")
    fact = ledger["ledger_transactions"]
    assert stored.exceptAll(fact).count() == 0 and fact.exceptAll(stored).count() == 0
    assert stored.dtypes == fact.dtypes


def test_snapshot_does_not_follow_source_until_refreshed(spark, scratch):
    ledger = edge_ledger.build(spark)
    snap = tables.materialize_owner_statement(ledger, "Owner A", 2020, scratch + "/s1")
    before = snap.count()
    changed = edge_ledger.build(spark, facts=[r for r in edge_ledger.FACTS if r[0] != 6])
    assert reports.owner_statement(changed, "Owner A", 2020).count() == before - 1
    assert snap.count() == before
    refreshed = tables.materialize_owner_statement(changed, "Owner A", 2020, scratch + "/s2")
    assert refreshed.count() == before - 1


def test_statement_snapshot_filters_to_the_one_owner_statement(spark, small, scratch):
    ledger = load_ledger(spark, small)
    target = scratch + "/all"
    tables.owner_statement_snapshot_all(ledger, target)
    one = tables.read_owner_statement(spark, target, reports.OWNER, 2016)
    live = reports.owner_statement(ledger, reports.OWNER, 2016)
    assert one.exceptAll(live).count() == 0 and live.exceptAll(one).count() == 0


def test_migration_to_v3_accounts_for_every_row(spark, small, scratch):
    ledger = load_ledger(spark, small)
    report = {r.table_name: r for r in tables.migrate_to_v3(ledger, scratch).collect()}
    fact = report["ledger_transactions"]
    repeats = ledger["ledger_transactions"].count() - ledger["ledger_transactions"].distinct().count()
    assert fact.rows_out + fact.rows_quarantined + repeats == fact.rows_in
    users = spark.read.parquet(os.path.join(scratch, "users"))
    assert "password_salt" not in users.columns
    owners = spark.read.parquet(os.path.join(scratch, "bank_account_owner"))
    assert "owner_status" in owners.columns and "user_login" not in owners.columns
    reasons = {r.reason for r in spark.read.parquet(os.path.join(scratch, "quarantine_ledger_transactions")).collect()}
    assert reasons <= {"missing_date", "date_out_of_range", "repeated_key"}


def test_dedupe_keeps_rows_that_differ_only_by_date(spark, scratch):
    facts = edge_ledger.FACTS + [edge_ledger.FACTS[0], (1,) + edge_ledger.FACTS[0][1:6] + ("2015-03-02",) + edge_ledger.FACTS[0][7:]]
    out = tables.dedupe_transactions(edge_ledger.build(spark, facts=facts), scratch + "/d")
    assert out.count() == len(edge_ledger.FACTS) + 1
    assert out.columns == TRANSACTIONS.column_names


def test_insert_with_defaults_keeps_given_nulls(spark):
    t = dt.datetime(2021, 5, 1, 12, 0)
    # Made-up feed lines: batch 1 gives the date as NULL, batch 2 omits it, batch 3 names an unknown column.
    feed = [
        (1, 1, t, ["id_trans_ba", "transaction_date"], 1, None, None, None, None, None, None, None),
        (2, 2, t, ["id_trans_ba"], 1, None, None, None, None, dt.date(2020, 1, 1), None, None),
        (3, 3, t, ["id_trans_ba", "note"], 1, None, None, None, None, None, None, None),
    ]
    rows = {r.import_id: r for r in tables.insert_with_defaults(edge_ledger.build(spark, feed=feed)).collect()}
    assert rows[1].transaction_date is None
    assert rows[2].transaction_date == dt.date(2021, 12, 31)
    assert 3 not in rows


def test_update_and_drop_column_write_new_versions(spark, scratch):
    users = edge_ledger.build(spark)["users"]
    updated = tables.update_column(users, "user_name", F.upper("user_name"), scratch + "/u1")
    assert [r.user_name for r in updated.collect()] == ["USER ONE"]
    assert [r.update_date for r in updated.collect()] == [edge_ledger.T0]
    dropped = tables.drop_column(updated, "password_salt", scratch + "/u2")
    assert "password_salt" not in dropped.columns and "password_salt" in updated.columns


def test_insert_defaults_to_now_without_a_load_time(spark):
    from grosz.operators.imports import complete_lines

    t = dt.datetime(2021, 5, 1)
    # A made-up feed line that omits its date.
    feed = [(1, 1, t, ["id_trans_ba"], 1, None, None, None, None, None, None, None)]
    lines = complete_lines(edge_ledger.build(spark, feed=feed)["transaction_imports"], None).collect()
    assert lines[0].transaction_date >= dt.date(2025, 1, 1) and lines[0].insert_date is not None


def test_snapshot_refresh_rebuilds_in_place(spark, scratch):
    ledger = edge_ledger.build(spark)
    target = scratch + "/snap"
    before = tables.materialize_owner_statement(ledger, "Owner A", 2020, target).count()
    changed = edge_ledger.build(spark, facts=[r for r in edge_ledger.FACTS if r[0] != 6])
    after = tables.materialize_owner_statement(changed, "Owner A", 2020, target, refresh=True).count()
    assert after == before - 1


def test_clustered_year_lookup_touches_few_row_groups(spark, data_root, scratch):
    import glob

    import pyarrow.parquet as pq

    ledger = load_ledger(spark, data_root + "/sf0.01")
    target = scratch + "/c"
    tables.write_clustered_transactions(ledger, target, rows_per_file=2000)
    total = overlapping = 0
    lo, hi = dt.date(2016, 1, 1), dt.date(2016, 12, 31)
    for path in glob.glob(target + "/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        col = meta.schema.to_arrow_schema().get_field_index("transaction_date")
        for g in range(meta.num_row_groups):
            stats = meta.row_group(g).column(col).statistics
            total += 1
            if stats is None or not stats.has_min_max or (stats.min <= hi and stats.max >= lo):
                overlapping += 1
    assert total >= 10 and overlapping / total <= 0.25, (overlapping, total)


@pytest.mark.parametrize("name", sorted(ALL_TABLES))
def test_every_stored_table_matches_its_declaration(spark, small, name):
    df = scan_table(spark, small, name)
    assert df.columns == ALL_TABLES[name].column_names
    assert df.count() > 0


def test_scan_table_rejects_one_disagreeing_file_among_many(spark, scratch):
    ledger = edge_ledger.build(spark)
    folder = os.path.join(scratch, "transaction_category.parquet")
    ledger["transaction_category"].write.parquet(folder)
    spark.createDataFrame([(9, "x", "extra")], "id_trans_cat long, category_name string, surplus string").write.mode(
        "append"
    ).parquet(folder)
    with pytest.raises(Exception):
        scan_table(spark, scratch, "transaction_category").count()


def test_large_dimension_joins_by_broadcasting_the_small_side(spark):
    from grosz.operators import joins

    big = spark.range(0, 3000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    small = spark.createDataFrame([(5, "a"), (7, "b"), (9999, "c")], "k long, tag string")
    joined = joins.join_dimension(small, big, "k", max_rows=1000)
    assert sorted(map(tuple, joined.collect())) == [(5, "a", 10), (7, "b", 14)]
    assert joined.columns == ["k", "tag", "v"]
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan, plan


def test_references_are_checked_by_default(spark, scratch):
    ledger, spec = edge_ledger.build(spark), LEDGER_V2["transaction_subcategory"]
    ns = "test_ns_" + os.path.basename(scratch).replace("-", "_")
    with pytest.raises(ValueError, match="transaction_category"):
        tables.write_ledger_table(spark, ledger["transaction_subcategory"], spec, ns, scratch)
    tables.write_ledger_table(spark, ledger["transaction_category"], LEDGER_V2["transaction_category"], ns, scratch)
    assert tables.write_ledger_table(spark, ledger["transaction_subcategory"], spec, ns, scratch).count() == 4
    orphan = ledger["transaction_subcategory"].withColumn("id_trans_cat", F.lit(77).cast("long"))
    with pytest.raises(tables.ConstraintViolation):
        tables.write_ledger_table(spark, orphan, spec, ns, scratch)
    assert spark.table(f"{ns}.transaction_subcategory").where("id_trans_cat = 77").count() == 0


def test_failed_refresh_leaves_the_snapshot(spark, scratch):
    target = scratch + "/kept"
    tables.materialize(spark.range(5), target)
    with pytest.raises(Exception, match="broken"):
        tables.materialize(spark.range(9).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), target, True)
    assert tables.read_snapshot(spark, target).count() == 5
    assert tables.materialize(spark.range(7), target, refresh=True).count() == 7
    assert tables.read_snapshot(spark, target).count() == 7


def test_groups_of_any_size_are_ranked_with_few_shuffles(spark):
    rows = [(g, k) for g, n in ((None, 25), (1, 3), (2, 47), (3, 1), (4, 10)) for k in range(n)]
    df = spark.createDataFrame(rows[::-1], "g long, k long")
    ranked = rank_within(df, ["g"], ["k"], block=10)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(_w") == 1 and "SortMergeJoin" not in plan
    assert sorted(ranked.collect(), key=str) == sorted([(g, k, k + 1) for g, k in rows], key=str)


def test_rank_within_small_groups_leaves_them_together(spark):
    rows = [(None if k % 5 == 0 else k % 5, k * 7 % 41) for k in range(41)]
    df = spark.createDataFrame(rows, "g int, k int")
    ranked = rank_within(df, ["g"], ["k"], block=9, largest=9)
    assert sorted(ranked.collect(), key=str) == sorted(rank_within(df, ["g"], ["k"], block=9, largest=10).collect(), key=str)
    assert ranked.schema == rank_within(df, ["g"], ["k"]).schema
    plan = ranked.groupBy("g").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
