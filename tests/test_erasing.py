"""Erasing made-up users who left a small ledger of several families."""

import os

import pytest

import edge_ledger
from edge_ledger import T0, fact_row
from grosz.plans import erasing, postings
from grosz.plans.loading import ACCEPTED, MONTH_TOTALS, MONTH_TOTALS_SCHEMA, load_and_refresh_totals, month_totals
from grosz.schema import ALL_TABLES, BRIDGE, FACT, IMPORTS
from grosz.sources.manifest import adopt, read_manifest
from grosz.sources.tables import load_ledger

# User 1 stays.  Users 2 and 3 left, and owner 2 is theirs alone.  Nobody who exists is paired with owner 4.
USERS = [(k, f"login{k}", "Name", "secret", "salt", k == 1, T0, T0) for k in (-1, 1, 2, 3)]
OWNERS = [(k, f"Owner {k}", None, 7, True, T0, T0) for k in (-1, 1, 2, 3, 4)]
PAIRS = [(1, 1, 1), (2, 2, 2), (3, 2, 3), (4, 3, 1), (5, 3, 2), (6, 4, 99), (7, -1, 2), (8, 2, 99), (9, -1, -1)]
TYPES = [(1, "current", None, True, True, 1, T0, T0), (2, "savings", None, True, True, 2, T0, T0)]
ACCOUNTS = [(k, own, kind, "account", None, True, T0, T0) for k, own, kind in [(1, 1, 2), (2, 2, 2), (3, 3, 1), (4, None, None)]]
FACTS = [(k, account, 1, 1, 2, user, "2020-01-05", "-1.00", text) for k, account, user, text in [
    (1, 1, 1, "Bakery"), (2, 1, 2, "Bakery"), (3, 2, 2, "Bakery"), (3, 2, 2, "Bakery"), (4, None, 3, None), (5, 77, None, None)]]
GIVEN = ["id_trans_ba", "id_trans_cat", "id_trans_subcat", "id_trans_type", "id_user", "transaction_date", "transaction_value"]
FEED = [(k, k, T0, GIVEN, account, 1, 1, 2, user, fact_row(FACTS[0])[6], "-1.00", None) for k, account, user in [(1, 1, 2), (2, 2, 1)]]


@pytest.fixture
def home(spark, scratch):
    new = {"users": USERS, "bank_account_owner": OWNERS, BRIDGE: PAIRS, "bank_account_types": TYPES,
           "transaction_bank_accounts": ACCOUNTS, FACT: [fact_row(r) for r in FACTS], IMPORTS: FEED}
    tables = {t: spark.createDataFrame(rows, ALL_TABLES[t].schema) for t, rows in new.items()}
    base = edge_ledger.store(edge_ledger.build(spark).replace(**tables), os.path.join(scratch, "base"))
    spark.createDataFrame([(1, 1), (2, 2), (3, 2)], "id_budget long, id_ba_own long").write.parquet(f"{base}/budgets.parquet")
    inserts = spark.createDataFrame([(1, 1, 2), (2, 2, 1), (3, None, None)], "insert_id long, id_ba_own long, id_ba_type long")
    inserts.write.parquet(f"{base}/dimension_inserts.parquet")
    adopt(spark, os.path.join(scratch, "home"), base)
    return os.path.join(scratch, "home")


def erased(spark, home):
    return {r.table_name: tuple(r)[1:] for r in erasing.erase_departed_users(spark, home).collect()}


def test_only_those_who_left_are_erased(spark, home):
    expected = {
        "users": (4, 2, 0), "bank_account_owner": (5, 1, 0), BRIDGE: (9, 5, 0), "bank_account_types": (2, 1, 0),
        "transaction_bank_accounts": (4, 1, 1), FACT: (6, 2, 2), IMPORTS: (2, 1, 1), "budgets": (3, 2, 0), "dimension_inserts": (3, 1, 1),
    }
    assert erased(spark, home) == expected
    ledger = load_ledger(spark, home)
    facts = {(r.id_transaction, r.id_trans_ba, r.id_user) for r in ledger[FACT].collect()}
    assert facts == {(1, 1, 1), (2, 1, None), (4, None, None), (5, 77, None)}
    assert {(r.id_trans_ba, r.id_ba_type) for r in ledger["transaction_bank_accounts"].collect()} == {(1, -1), (3, 1), (4, None)}
    assert {r.id for r in ledger[BRIDGE].collect()} == {1, 4, 6, 9}
    first = read_manifest(spark, home)
    assert erased(spark, home) == {t: (n - gone, 0, 0) for t, (n, gone, _) in expected.items()}
    assert read_manifest(spark, home) == first


def test_failed_run_erases_nothing(spark, home, monkeypatch):
    before = read_manifest(spark, home)
    monkeypatch.setattr(erasing, "commit", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        erasing.erase_departed_users(spark, home)
    assert read_manifest(spark, home) == before


def test_logs_and_totals_follow(spark, home):
    load_and_refresh_totals(spark, home)
    assert postings.search_postings(spark, home, "%Bakery%").count() == 4
    assert read_manifest(spark, home).read(spark, ACCEPTED, erasing.ALL_TABLES[FACT].schema).count() == 2
    erased(spark, home)
    manifest, facts = read_manifest(spark, home), load_ledger(spark, home)[FACT]
    assert [(r.id_trans_ba, r.id_user) for r in manifest.read(spark, ACCEPTED, facts.schema).collect()] == [(1, None)]
    totals = manifest.read(spark, MONTH_TOTALS, MONTH_TOTALS_SCHEMA)
    assert sorted(totals.collect()) == sorted(month_totals(facts).collect())
    assert postings.POSTINGS not in manifest.tables
    assert postings.search_postings(spark, home, "%Bakery%").count() == 2
