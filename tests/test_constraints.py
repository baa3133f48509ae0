"""Each planted violation is found, and nothing else; checks agree with brute force."""

import datetime as dt

import duckdb
import pytest

from grosz.plans import quality
from grosz.schema import LEDGER_V2
from grosz.sources.tables import load_ledger

import edge_ledger


def test_clean_edge_ledger_has_no_key_or_reference_violations(spark):
    ledger = edge_ledger.build(spark)
    assert quality.check_primary_key(ledger).count() == 0
    assert quality.check_foreign_key(ledger).count() == 0
    assert quality.check_not_null(ledger).count() == 0
    assert quality.check_partition_bounds(ledger).count() == 0


def test_null_required_name_is_found(spark):
    cats = edge_ledger.CATEGORIES + [(5, None)]
    rows = quality.check_not_null(edge_ledger.build(spark, categories=cats)).collect()
    assert [tuple(r) for r in rows] == [("transaction_category", "category_name", 5, 1)]


def test_length_limit_counts_characters_after_trailing_spaces(spark):
    cats = edge_ledger.CATEGORIES + [(5, "Ż" * 51), (6, "x" * 50), (7, "y" * 50 + "   ")]
    rows = quality.check_type_bounds(edge_ledger.build(spark, categories=cats)).collect()
    assert [tuple(r) for r in rows] == [("transaction_category", "category_name", 5, 51, 1)]


def _feed_line(import_id, value):
    # A made-up feed line; only the amount matters here.
    return (
        import_id, 1, dt.datetime(2021, 3, 1), ["id_trans_ba", "transaction_value"],
        1, None, None, None, None, None, value, None,
    )


@pytest.mark.parametrize(
    "value,bad",
    [
        ("10000000.00", True),
        ("9999999.99", False),
        ("-9999999.994", False),
        ("-9999999.995", True),
        (" 12.5 ", False),
        ("12,50", True),
        ("abc", True),
        ("", True),
        (None, False),
    ],
)
def test_feed_amount_bounds(spark, value, bad):
    ledger = edge_ledger.build(spark, feed=[_feed_line(1, value)])
    rows = quality.check_type_bounds(ledger).where("table_name = 'transaction_imports'").collect()
    assert bool(rows) == bad


def test_repeated_key_in_v3_needs_the_same_date(spark):
    same_day = edge_ledger.FACTS + [edge_ledger.FACTS[0]]
    rows = quality.check_primary_key(edge_ledger.build(spark, facts=same_day)).collect()
    assert [(r.id_value, r.key_date, r.occurrences) for r in rows] == [(1, dt.date(2015, 3, 1), 2)]
    other_day = edge_ledger.FACTS + [(1,) + edge_ledger.FACTS[0][1:6] + ("2015-03-02",) + edge_ledger.FACTS[0][7:]]
    assert quality.check_primary_key(edge_ledger.build(spark, facts=other_day)).count() == 0


def test_missing_parent_found_null_and_sentinel_pass(spark):
    facts = edge_ledger.FACTS + [(13, 1, 99, None, 2, 1, "2020-05-05", "1.00", "z")]
    rows = quality.check_foreign_key(edge_ledger.build(spark, facts=facts)).collect()
    assert [tuple(r) for r in rows] == [
        ("ledger_transactions", "id_trans_cat", "transaction_category", 99, 1)
    ]


@pytest.mark.parametrize("date", ["2014-12-31", "2022-01-01", None])
def test_dates_outside_partitions_are_found(spark, date):
    facts = edge_ledger.FACTS + [(13, 1, 1, 1, 2, 1, date, "1.00", "z")]
    rows = quality.check_partition_bounds(edge_ledger.build(spark, facts=facts)).collect()
    assert [(r.id_transaction, r.rows) for r in rows] == [(13, 1)]


def test_validate_ledger_lists_each_rule(spark):
    cats = edge_ledger.CATEGORIES + [(5, None)]
    facts = edge_ledger.FACTS + [edge_ledger.FACTS[0], (13, 1, 99, None, 2, 1, "2022-01-01", "1.00", "z")]
    rows = quality.violations(edge_ledger.build(spark, facts=facts, categories=cats)).collect()
    got = sorted((r.table_name, r.rule, r.column_name, r.key_value, r.rows) for r in rows)
    assert got == sorted(
        [
            ("transaction_category", "not_null", "category_name", 5, 1),
            ("ledger_transactions", "primary_key", "id_transaction", 1, 2),
            ("ledger_transactions", "foreign_key", "id_trans_cat", 99, 1),
            ("ledger_transactions", "partition_bounds", "transaction_date", 13, 1),
        ]
    )


def _brute_not_null(base):
    out = set()
    for name, spec in LEDGER_V2.items():
        df = duckdb.sql(f"SELECT * FROM '{base}/{name}.parquet'").df()
        for c in spec.required:
            bad = df[df[c].isna()]
            for key, n in bad.groupby(spec.first_column, dropna=False).size().items():
                out.add((name, c, int(key), int(n)))
    return out


def test_not_null_matches_brute_force(spark, small):
    got = {tuple(r) for r in quality.check_not_null(load_ledger(spark, small)).collect()}
    assert got == _brute_not_null(small)


def _brute_too_long(base):
    out = set()
    for name, spec in LEDGER_V2.items():
        rows = duckdb.sql(f"SELECT * FROM '{base}/{name}.parquet'").fetchall()
        cols = spec.column_names
        found = {}
        for r in rows:
            for c, limit in spec.limits.items():
                v = r[cols.index(c)]
                if v is not None and len(v.rstrip(" ")) > limit:
                    k = (name, c, r[0])
                    n, m = found.get(k, (0, 0))
                    found[k] = (n + 1, max(m, len(v.rstrip(" "))))
        out |= {(k[0], k[1], k[2], m, n) for k, (n, m) in found.items()}
    return out


def test_too_long_matches_brute_force(spark, small):
    got = {tuple(r) for r in quality.check_type_bounds(load_ledger(spark, small)).collect()}
    ledger_only = {r for r in got if r[0] != "transaction_imports"}
    assert ledger_only == _brute_too_long(small)
