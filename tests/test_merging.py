"""Merging made-up deliveries into a small ledger."""

import datetime as dt
import os

import pytest

import edge_ledger
from grosz.plans import merging
from grosz.schema import FACT, TRANSACTIONS
from grosz.sources.manifest import adopt, read_manifest
from grosz.sources.tables import load_ledger, scan_table

DAY = dt.timedelta(days=1)


def delivered(spark, rows):
    """Ledger rows, each with an edit so many days after the stored ones."""
    edited = [(*edge_ledger.fact_row(fact)[:-1], edge_ledger.T0 + days * DAY) for fact, days in rows]
    return spark.createDataFrame(edited, TRANSACTIONS.schema)


def values(spark, home):
    return {(r.id_transaction, r.transaction_date.year): float(r.transaction_value or 0) for r in load_ledger(spark, home)[FACT].collect()}


def test_latest_state_wins_and_untouched_folders_stay(spark, scratch, monkeypatch):
    home = os.path.join(scratch, "home")
    adopt(spark, home, edge_ledger.store(edge_ledger.build(spark), os.path.join(scratch, "base")))
    before = values(spark, home)
    fact = lambda key, day, value: (key, 1, 1, 1, 2, 1, day, value, None)
    delivery = delivered(spark, [
        (fact(1, "2015-03-01", "-11.00"), 1), (fact(1, "2015-03-01", "-12.00"), 2),  # edited twice
        (fact(5, "2019-12-31", "-99.00"), -1),  # older than what is stored
        (fact(5, "2020-12-31", "-55.00"), 0), (fact(30, "2021-01-01", "-3.00"), 0),  # new keys
        (fact(31, None, "-4.00"), 0),
    ])

    with monkeypatch.context() as m:
        m.setattr(merging, "commit", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merging.merge_transactions(spark, home, delivery)
    assert values(spark, home) == before

    actions = {(r[0], r[1].year): r[2] for r in merging.merge_transactions(spark, home, delivery).collect()}
    assert actions == {(1, 2015): "updated", (5, 2019): "unchanged", (5, 2020): "inserted", (30, 2021): "inserted"}
    expected = before | {(1, 2015): -12.0, (5, 2020): -55.0, (30, 2021): -3.0}
    assert values(spark, home) == expected
    assert scan_table(spark, home, FACT).count() == len(expected) == 14

    first = read_manifest(spark, home)
    again = merging.merge_transactions(spark, home, delivery).collect()
    assert {r.action for r in again} == {"unchanged"} and read_manifest(spark, home) == first

    merging.merge_transactions(spark, home, delivered(spark, [(fact(30, "2021-01-01", "-6.00"), 5)]))
    assert values(spark, home) == expected | {(30, 2021): -6.0}
    gone = set(first.tables[FACT]) - set(read_manifest(spark, home).tables[FACT])
    assert [os.path.basename(p) for p in gone] == ["transaction_year=2021"]
