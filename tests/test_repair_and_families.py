"""Repaired references and ledgers of single families, on small made-up ledgers."""

import datetime as dt
import os

import pytest

import edge_ledger
from grosz.plans import reports
from grosz.plans.families import FAMILY_KEYS, read_family, split_ledger_by_family
from grosz.plans.repair import CHANGES, repair_ledger_references
from grosz.schema import ALL_TABLES, FACT, TRANSACTIONS
from grosz.sources.manifest import adopt, read_manifest
from grosz.sources.tables import load_ledger, scan_table

T = dt.datetime(2021, 1, 1)
# id, account, category, subcategory, type, user, date, value, description
FACTS = [
    (1, 1, 1, 1, 2, 1, "2015-03-01", "-1.00", "right"),
    (1, 1, 1, 1, 2, 1, "2015-03-01", "-1.00", "right"),
    (2, None, None, None, None, None, "2015-03-01", "-2.00", "nothing known"),
    (3, 77, 99, 999, 9, 8, None, None, "all lead nowhere"),
    (4, 1, 3, 2, 1, 1, "2015-03-01", "-4.00", "category contradicts subcategory"),
    (5, 1, None, 2, 1, 1, "2015-03-01", "-5.00", "category follows from subcategory"),
    (6, -1, 2, -1, 1, 1, "2015-03-01", "-6.00", "unknown subcategory says nothing"),
]


def test_references_are_repaired_once(spark, scratch):
    home = os.path.join(scratch, "home")
    adopt(spark, home, edge_ledger.store(edge_ledger.build(spark, facts=FACTS), os.path.join(scratch, "base")))
    rows = repair_ledger_references(spark, home).orderBy("id_transaction").collect()
    assert [tuple(r)[:6] + (r.repaired,) for r in rows] == [
        (1, 1, 1, 1, 2, 1, False), (2, -1, -1, -1, -1, -1, True), (3, -1, -1, -1, -1, -1, True),
        (4, 1, 2, 2, 1, 1, True), (5, 1, 2, 2, 1, 1, True), (6, -1, 2, -1, 1, 1, False),
    ]
    assert [r.transaction_description for r in rows] == [f[8] for f in FACTS[1:]]
    ledger = load_ledger(spark, home)
    assert scan_table(spark, home, FACT).count() == 6
    for r in TRANSACTIONS.references:
        assert ledger[FACT].join(ledger[r.parent], r.column).count() == 6
        assert ledger[r.parent].where(f"{r.parent_column} = -1").count() == 1
    log = {r.id_transaction: r for r in spark.read.parquet(*read_manifest(spark, home).tables[CHANGES]).collect()}
    assert set(log) == {2, 3, 4, 5}
    assert (log[3].old_id_trans_ba, log[3].new_id_trans_ba, log[4].old_id_trans_cat, log[4].new_id_trans_cat) == (77, -1, 3, 2)
    assert not any(r.repaired for r in repair_ledger_references(spark, home).collect())
    assert load_ledger(spark, home)[FACT].count() == 6


@pytest.fixture
def families(spark):
    """Users 1 and 2 link owners 1, 2 and 3; owner 4 is alone; user 3 and owner 9 of the bridge lead nowhere."""
    owners = [(k, f"Owner {k}", None, 1, True, T, T) for k in (1, 2, 3, 4, -1)]
    users = [(k, "u", "User", "made up", "made up", True, T, T) for k in (1, 2, 3)]
    accounts = [(k, owner, None, f"account {k}", None, True, T, T) for k, owner in [(1, 3), (2, 4), (3, None), (4, 9), (5, -1)]]
    pairs = [(1, 1), (2, 1), (2, 2), (3, 2), (9, 3), (4, 8), (1, 1)]
    facts = [(k, account, 1, 1, 2, 1, "2015-03-01", "-1.00", None) for k, account in enumerate([1, 1, 1, 2, 3, 4, 5, None, 77, 1])]
    rows = {
        "bank_account_owner": owners,
        "users": users,
        "transaction_bank_accounts": accounts,
        "users_bank_account_owner": [(k, owner, user) for k, (owner, user) in enumerate(pairs)],
        "bank_account_types": [(1, "current", None, True, True, 2, T, T)],
    }
    return edge_ledger.build(spark, facts=facts).replace(
        **{n: spark.createDataFrame(r, ALL_TABLES[n].schema) for n, r in rows.items()}
    )


def test_rows_follow_their_family(spark, families, scratch):
    counts = {(r.family_id, r.table_name): r.rows for r in split_ledger_by_family(families, scratch).collect()}
    assert counts == {
        (1, "bank_account_owner"): 3, (4, "bank_account_owner"): 1, (-1, "bank_account_owner"): 1,
        (1, "users"): 2, (None, "users"): 1,
        (1, "users_bank_account_owner"): 5, (4, "users_bank_account_owner"): 1, (None, "users_bank_account_owner"): 1,
        (1, "bank_account_types"): 1,
        (1, "transaction_bank_accounts"): 1, (4, "transaction_bank_accounts"): 1, (-1, "transaction_bank_accounts"): 1,
        (None, "transaction_bank_accounts"): 2,
        (1, FACT): 4, (4, FACT): 1, (-1, FACT): 1, (None, FACT): 4,
    }
    one = read_family(spark, scratch, 1)
    assert {n: one[n].count() for n in FAMILY_KEYS} == {n: counts[1, n] for n in FAMILY_KEYS}
    assert [tuple(r)[:2] for r in reports.category_totals(one).collect()] == [("FOOD", -4)]


def test_counts_add_up_to_stored_rows(spark, small, scratch):
    ledger = load_ledger(spark, small)
    counts = split_ledger_by_family(ledger, scratch).groupBy("table_name").sum("rows").collect()
    assert {r[0]: r[1] for r in counts} == {n: ledger[n].count() for n in FAMILY_KEYS}
