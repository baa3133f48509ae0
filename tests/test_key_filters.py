"""Ids of made-up new transactions, looked for in a small ledger stored by year."""

import os

import pytest

import edge_ledger
from grosz.plans import key_filters
from grosz.plans.merging import store_by_year
from grosz.schema import FACT, TRANSACTIONS
from grosz.sources.manifest import adopt, commit, read_manifest, write_part
from grosz.sources.tables import load_ledger


@pytest.fixture
def home(spark, scratch):
    home = os.path.join(scratch, "home")
    adopt(spark, home, edge_ledger.store(edge_ledger.build(spark), os.path.join(scratch, "base")))
    store_by_year(spark, home)
    return home


def fact(key, day):
    return edge_ledger.fact_row((key, 1, 1, 1, 2, 1, day, "-1.00", None))


def facts(spark, *keys):
    return spark.createDataFrame([fact(*k) for k in keys], TRANSACTIONS.schema)


def copies(spark, home, rows):
    return sorted((r[0], str(r[1]), str(r[2]), r[3], r[4]) for r in key_filters.stored_copies(spark, home, rows).collect())


def test_repeated_keys_and_reused_ids_are_found(spark, home):
    new = facts(spark, (5, "2019-12-31"), (5, "2019-12-31"), (6, "2021-01-01"), (500, "2019-12-31"), (None, "2019-12-31"))
    expected = [(5, "2019-12-31", "2019-12-31", 1, True), (6, "2021-01-01", "2020-01-05", 1, False)]
    assert copies(spark, home, new) == expected
    assert copies(spark, home, facts(spark, (500, None))) == []
    assert copies(spark, home, new.limit(0)) == []


def test_only_years_that_may_hold_an_id_are_read(spark, home, monkeypatch):
    key_filters.refresh_id_filters(spark, home)
    read = []
    reader = key_filters.read_declared
    monkeypatch.setattr(key_filters, "read_declared", lambda s, paths, spec: read.extend(paths) or reader(s, paths, spec))
    assert len(copies(spark, home, facts(spark, (2, "2016-04-30"), (501, "2016-04-30")))) == 1
    assert [os.path.basename(p) for p in read] == ["transaction_year=2016"]


def test_only_new_folders_get_filters(spark, home):
    first = key_filters.refresh_id_filters(spark, home)
    assert key_filters.refresh_id_filters(spark, home) == first
    added = write_part(facts(spark, (40, None), (40, None)), home, FACT)
    commit(spark, first, append={FACT: added})
    assert copies(spark, home, facts(spark, (40, None), (40, "2020-01-01"))) == [
        (40, "2020-01-01", "None", 2, False), (40, "None", "None", 2, True),
    ]
    filters = read_manifest(spark, home).tables[key_filters.FILTERS]
    assert filters[:-1] == first.tables[key_filters.FILTERS]
    store_by_year(spark, home)
    assert len(copies(spark, home, facts(spark, (40, None)))) == 1
    assert not set(filters) & set(read_manifest(spark, home).tables[key_filters.FILTERS])


def test_filters_hold_every_stored_id_and_few_others(spark, small, scratch):
    home = os.path.join(scratch, "home")
    adopt(spark, home, small)
    manifest = key_filters.refresh_id_filters(spark, home)
    stored = load_ledger(spark, home)[FACT].select("id_transaction").distinct()
    assert key_filters.possible_folders(manifest, spark, stored).count() == stored.count()
    others = spark.range(10**9, 10**9 + 100_000).withColumnRenamed("id", "id_transaction")
    assert key_filters.possible_folders(manifest, spark, others).count() < 20
