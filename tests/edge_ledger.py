"""A tiny hand-made ledger whose rows each exercise one edge case.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from grosz.schema import ALL_TABLES
from grosz.sources.tables import Ledger

T0 = dt.datetime(2021, 1, 1)

CATEGORIES = [(-1, "<unknown>"), (1, "FOOD"), (2, "HOME"), (3, "FOOD"), (4, "UNUSED")]
SUBCATEGORIES = [(-1, "<unknown>"), (1, "Jedzenie w domu"), (2, "Technologie"), (3, "jedzenie")]

# id, account, category, subcategory, type, user, date, value, description
FACTS = [
    (1, 1, 1, 1, 2, 1, "2015-03-01", "-10.00", "a"),
    (2, 1, 3, 3, 2, None, "2016-04-30", "-20.00", None),
    (3, 1, 2, 1, 2, 1, "2016-01-01", "-5.00", "b"),
    (4, 1, 1, None, 2, 1, "2019-02-10", "-30.00", None),
    (5, 1, 1, 1, 2, 1, "2019-12-31", "-40.00", "c"),
    (6, 1, 2, 2, 2, 1, "2020-01-05", "-1.00", "d"),
    (7, 1, 2, 2, 2, 1, "2020-01-05", "-2.00", "e"),
    (8, 1, 2, 2, 2, 1, "2020-02-01", "-3.00", "f"),
    (9, 1, 2, 2, 2, 1, "2020-03-31", "-4.00", "g"),
    (10, 1, 2, 2, 2, 1, "2020-03-31", None, "h"),
    (11, -1, -1, -1, 1, None, "2021-06-01", "100.00", None),
    (12, 1, None, None, 1, 1, "2021-07-01", "50.00", "i"),
]


def fact_row(r):
    i, ba, cat, sub, typ, user, d, v, desc = r
    return (
        i, ba, cat, sub, typ, user,
        dt.date.fromisoformat(d) if d else None,
        Decimal(v) if v is not None else None,
        desc, T0, T0,
    )


def build(spark, facts=None, categories=None, feed=None) -> Ledger:
    facts = FACTS if facts is None else facts
    categories = CATEGORIES if categories is None else categories
    rows = {
        "transaction_category": [(k, n, None, True, T0, T0) for k, n in categories],
        "transaction_subcategory": [(k, k, n, None, True, T0, T0) for k, n in SUBCATEGORIES],
        "transaction_type": [(1, "deposit", None, True, T0, T0), (2, "withdrawal", None, True, T0, T0)],
        "bank_account_owner": [(1, "Owner A", None, 7, True, T0, T0)],
        "users": [(1, "user1", "User One", "secret1", "salt1", True, T0, T0)],
        "bank_account_types": [(1, "current", None, True, True, 1, T0, T0)],
        "transaction_bank_accounts": [
            (1, 1, 1, "main", None, True, T0, T0),
            (-1, None, None, "<unknown>", None, True, T0, T0),
        ],
        "users_bank_account_owner": [(1, 1, 1)],
        "ledger_transactions": [fact_row(r) for r in facts],
        "transaction_imports": feed or [],
    }
    tables = {n: spark.createDataFrame(rows[n], ALL_TABLES[n].schema) for n in ALL_TABLES}
    return Ledger(spark, tables)


def store(ledger: Ledger, folder: str) -> str:
    """Write the ledger's tables to ``folder``, as a base that jobs can start from."""
    for name, table in ledger.tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder
