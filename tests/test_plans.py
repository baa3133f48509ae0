"""The physical plans keep their scale properties: no needless shuffle, pruned scans, partial aggregates."""

import contextlib
import io
import re

from grosz.plans import quality, reports
from grosz.sources.tables import load_ledger


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_owner_statement_needs_no_shuffle(spark, small):
    plan = _plan(reports.owner_statement(load_ledger(spark, small)))
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 6


def test_totals_aggregate_partially_before_the_shuffle(spark, small):
    plan = _plan(reports.category_totals(load_ledger(spark, small)))
    assert "partial_sum" in plan
    assert "transaction_description" not in plan


def test_gap_window_runs_over_per_day_rows(spark, small):
    plan = _plan(reports.next_transaction_gap_all(load_ledger(spark, small)))
    window_at = plan.index("Window")
    assert "HashAggregate" in plan[window_at:], "the window's input must be an aggregate"
    assert "partial_count" in plan


def test_scans_read_only_needed_columns(spark, small):
    ledger = load_ledger(spark, small)
    plan = _plan(reports.category_year_listing(ledger))
    assert "ReadSchema: struct<id_trans_cat:bigint,transaction_date:date,transaction_value:decimal(9,2)>" in plan
    plan = _plan(quality.check_partition_bounds(ledger))
    assert "ReadSchema: struct<id_transaction:bigint,transaction_date:date>" in plan


def test_violations_scan_the_fact_twice(spark, small):
    # Once for the not-null, key and partition rules together, once for its references.
    plan = _plan(quality.violations(load_ledger(spark, small)))
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*ledger_transactions\.parquet\]", plan)
    assert len(scans) == 2


def test_rollups_expand_sums_of_one_scan(spark, small):
    ledger = load_ledger(spark, small)
    for report in (reports.period_rollup, reports.category_period_rollup, reports.period_rollup_all_accounts):
        plan = _plan(report(ledger)).split("\n\n")[0]
        assert plan.count("Expand") == 1
        below = plan[plan.index("Expand") :]
        assert "HashAggregate" in below
        facts = re.findall(r"Location: InMemoryFileIndex \[[^\]]*ledger_transactions\.parquet\]", _plan(report(ledger)))
        assert len(facts) == 1
