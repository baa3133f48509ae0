"""Statements and load profiles that are brought up to date from new facts alone."""

import datetime as dt
import os

import pytest

import edge_ledger
from conftest import duck_over
from grosz.plans import reports
from grosz.plans.load_profiles import profile_ledger_loads
from grosz.plans.statements import STATEMENT_SCHEMA, STATEMENTS, read_statement, refresh_owner_statements
from grosz.schema import ALL_TABLES, FACT, TRANSACTIONS
from grosz.sources.manifest import adopt, commit, read_manifest, write_part
from grosz.sources.tables import load_ledger


@pytest.fixture
def home(spark, scratch):
    base = edge_ledger.store(edge_ledger.build(spark), os.path.join(scratch, "base"))
    adopt(spark, os.path.join(scratch, "home"), base)
    return os.path.join(scratch, "home")


def add(spark, home, table, rows):
    part = write_part(spark.createDataFrame(rows, ALL_TABLES[table].schema), home, table)
    commit(spark, read_manifest(spark, home), append={table: part})


def changes(spark, home):
    return sorted((r[0], r[1], r[2], r[3], r[4] and float(r[4])) for r in refresh_owner_statements(spark, home).collect())


def statements(spark, home):
    stored = read_manifest(spark, home).read(spark, STATEMENTS, STATEMENT_SCHEMA)
    ledger = load_ledger(spark, home)
    anew = reports.labelled_facts(ledger, ledger[FACT].where("transaction_date IS NOT NULL")).select(*stored.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, anew.collect()))
    return read_manifest(spark, home).tables[STATEMENTS]


def with_matching_subcategories(spark, home):
    """The made-up ledger has each subcategory under the category of its own number."""
    rows = [(20, 1, 2, 2, 2, 1, "2020-05-05", "-8.00", None), (21, 1, 2, 2, 2, 1, "2021-05-05", None, None)]
    add(spark, home, FACT, [edge_ledger.fact_row(r) for r in rows])


def test_only_new_facts_are_added_to_statements(spark, home):
    assert changes(spark, home) == [("Owner A", 2015, 0, 1, -10.0), ("Owner A", 2016, 0, 1, -20.0),
                                    ("Owner A", 2019, 0, 1, -40.0), ("Owner A", 2020, 0, 5, -10.0)]
    first = statements(spark, home)
    assert changes(spark, home) == []
    with_matching_subcategories(spark, home)
    assert changes(spark, home) == [("Owner A", 2020, 5, 6, -18.0), ("Owner A", 2021, 0, 1, None)]
    assert statements(spark, home)[:-1] == first  # stored statements keep their files
    assert read_statement(spark, home, "Owner A", 2020).count() == 6


def test_changed_dimension_makes_statements_anew(spark, home):
    changes(spark, home)
    first = statements(spark, home)
    add(spark, home, "transaction_category", [(1, "FOOD AGAIN", None, True, edge_ledger.T0, edge_ledger.T0)])
    assert ("Owner A", 2015, 1, 2, -20.0) in changes(spark, home)
    assert not set(statements(spark, home)) & set(first)


def test_failed_refresh_leaves_statements(spark, home, monkeypatch):
    from grosz.plans import statements as module

    changes(spark, home)
    with_matching_subcategories(spark, home)
    before = read_manifest(spark, home)
    with monkeypatch.context() as m:
        m.setattr(module, "commit", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_owner_statements(spark, home)
    assert read_manifest(spark, home) == before
    assert read_statement(spark, home, "Owner A", 2020).count() == 5


def test_load_profiles_are_close_and_grow_by_month(spark, small, scratch):
    facts = load_ledger(spark, small)[FACT]
    store = os.path.join(scratch, "profiles")
    cut = "insert_date < TIMESTAMP_NTZ '2019-06-15 00:00:00'"
    early = {(r.load_month, r.column_name): r for r in profile_ledger_loads(facts.where(cut), store).collect()}
    files = {f: os.listdir(os.path.join(store, f)) for f in os.listdir(store) if "=2018" in f}
    got = {(r.load_month, r.column_name): r for r in profile_ledger_loads(facts, store).collect()}
    assert all(got[k] == r for k, r in early.items() if k[0] < dt.date(2019, 6, 1))
    assert all(os.listdir(os.path.join(store, f)) == names for f, names in files.items()) and files
    con = duck_over(small)
    con.execute("CREATE TABLE f AS SELECT *, CAST(date_trunc('month', insert_date) AS DATE) AS m FROM ledger_transactions")
    months = [m for (m,) in con.execute("SELECT DISTINCT m FROM f").fetchall()]
    assert set(got) == {(m, c) for m in months for c in TRANSACTIONS.column_names}
    for c in TRANSACTIONS.column_names:
        for m, rows, nulls in con.execute(f"SELECT m, count(*), count(*) - count({c}) FROM f GROUP BY 1").fetchall():
            assert (got[m, c].rows, got[m, c].nulls) == (rows, nulls)
        for m in sorted(months)[::12]:
            exact = con.execute(f"SELECT count(DISTINCT {c}) FROM f WHERE m <= ?", [m]).fetchall()[0][0]
            assert abs(got[m, c].distinct_so_far - exact) <= 0.05 * exact
