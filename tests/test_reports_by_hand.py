"""Reports over a ledger small enough to work out every row by hand.  All of it is made up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import edge_ledger
from grosz.plans import planning, reports, tables
from grosz.schema import ALL_TABLES, FACT

T = edge_ledger.T0
JAN, FEB, APR = dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2020, 4, 1)

# id, account, category, subcategory, type, user, date, value, description
FACTS = [
    (1, 1, 1, 1, 2, 1, "2020-01-05", "-10.00", None),
    (2, 1, 3, 3, 2, 1, "2020-01-20", "-5.00", None),
    (3, 1, 2, 2, 2, 1, "2020-04-01", "-7.00", None),
    (4, 2, 2, 2, 2, 1, "2021-04-02", "-1.00", None),
    (5, 2, 1, 2, 2, 1, "2021-12-31", "-2.00", "category of another subcategory"),
    (6, 1, 1, 1, 1, 1, "2020-01-31", "100.00", "income"),
    (7, 3, 1, 1, 2, 1, "2020-02-01", "-3.00", "account without owner"),
    (8, 1, 1, None, 2, 1, None, "-4.00", "no date"),
    (9, None, None, 1, 2, 1, "2021-01-01", None, "no account, category or value"),
    (10, 2, None, None, 2, 1, "2020-06-01", "-6.00", "no category"),
]


@pytest.fixture(scope="module")
def ledger(spark):
    rows = {
        "transaction_type": [(1, "wpływ", None, True, T, T), (2, "wydatek", None, True, T, T)],
        "bank_account_owner": [(k, name, None, 1, True, T, T) for k, name in [(1, "Ann"), (2, "Ben"), (3, "Ann")]],
        "bank_account_types": [(k, name, None, True, True, None, T, T) for k, name in [(1, "current"), (2, "savings")]],
        "transaction_bank_accounts": [
            (k, owner, kind, name, None, True, T, T)
            for k, owner, kind, name in [(1, 1, 1, "joint"), (2, 2, 2, "joint"), (3, 9, 1, "lost")]
        ],
        "users_bank_account_owner": [(1, 1, 1), (2, 2, 1), (3, 1, 1), (4, 9, 1), (5, 1, 7)],
    }
    return edge_ledger.build(spark, facts=FACTS).replace(
        **{n: spark.createDataFrame(r, ALL_TABLES[n].schema) for n, r in rows.items()}
    )


def rows(df):
    plain = lambda v: float(v) if isinstance(v, Decimal) else v
    return sorted((tuple(plain(v) for v in r) for r in df.collect()), key=str)


def check(df, expected):
    assert rows(df) == sorted(expected, key=str)


def test_totals(ledger):
    check(reports.subcategory_totals(ledger), [
        ("FOOD", "Jedzenie w domu", 87.0, 3), ("FOOD", "jedzenie", -5.0, 1), ("HOME", "Technologie", -8.0, 2),
    ])
    check(reports.yearly_totals_by_type(ledger), [
        (2020, "wydatek", -31.0, 5), (2021, "wydatek", -3.0, 3), (2020, "wpływ", 100.0, 1), (None, "wydatek", -4.0, 1),
    ])
    check(reports.owner_monthly_category_spend(ledger), [
        (1, "Ann", 2020, 1, "FOOD", 85.0, 3), (1, "Ann", 2020, 4, "HOME", -7.0, 1),
        (2, "Ben", 2021, 4, "HOME", -1.0, 1), (2, "Ben", 2021, 12, "FOOD", -2.0, 1),
    ])
    check(reports.category_spend(ledger, "FOOD", "joint", 2020), [("FOOD", 85.0)])


def test_rollups(ledger):
    check(reports.category_period_rollup(ledger), [
        ("FOOD", 2020, "2020_1", "2020_1", 85.0), ("FOOD", 2020, "2020_1", "2020_2", -3.0),
        ("FOOD", 2020, "2020_1", None, 82.0), ("FOOD", 2020, None, None, 82.0),
        ("FOOD", 2021, "2021_4", "2021_12", -2.0), ("FOOD", 2021, "2021_4", None, -2.0), ("FOOD", 2021, None, None, -2.0),
        ("FOOD", None, None, None, 80.0),
        ("HOME", 2020, "2020_2", "2020_4", -7.0), ("HOME", 2020, "2020_2", None, -7.0), ("HOME", 2020, None, None, -7.0),
        ("HOME", 2021, "2021_2", "2021_4", -1.0), ("HOME", 2021, "2021_2", None, -1.0), ("HOME", 2021, None, None, -1.0),
        ("HOME", None, None, None, -8.0), (None, None, None, None, 72.0),
    ])
    check(reports.period_rollup_all_accounts(ledger).where("year_and_quarter IS NULL"), [
        (1, 2020, None, None, -22.0), (1, None, None, None, -22.0), (2, 2020, None, None, -6.0),
        (2, 2021, None, None, -3.0), (2, None, None, None, -9.0), (3, 2020, None, None, -3.0), (3, None, None, None, -3.0),
        (None, None, None, None, -34.0),
    ])
    check(reports.year_over_year_all_account_types(ledger), [
        (1, "current", 2020, -25.0, None, None), (2, "savings", 2020, -6.0, None, None),
        (2, "savings", 2021, -3.0, -6.0, -3.0),
    ])


def test_listings(ledger):
    check(reports.category_mismatch_rows(ledger), [
        (5, dt.date(2021, 12, 31), 1, 2, 2), (9, dt.date(2021, 1, 1), None, 1, 1),
    ])
    check(reports.user_owner_pairs(ledger), [
        (1, 1, "user1", "User One", 1, "Ann"), (2, 1, "user1", "User One", 2, "Ben"), (3, 1, "user1", "User One", 1, "Ann"),
    ])
    food = ("Ann", "FOOD", "Jedzenie w domu")
    check(reports.owner_statement(ledger, "Ann", 2020), [
        (*food, "wydatek", dt.date(2020, 1, 5), 2020, -10.0, "current"),
        (*food, "wpływ", dt.date(2020, 1, 31), 2020, 100.0, "current"),
        ("Ann", "FOOD", "jedzenie", "wydatek", dt.date(2020, 1, 20), 2020, -5.0, "current"),
        ("Ann", "HOME", "Technologie", "wydatek", dt.date(2020, 4, 1), 2020, -7.0, "current"),
    ])
    wide = reports.join_ledger_wide(ledger)
    assert sorted(r.id_transaction for r in wide.collect()) == [1, 2, 3, 4, 6]
    check(wide.where("id_transaction = 4"), [
        (4, dt.date(2021, 4, 2), 2021, -1.0, None, "HOME", "Technologie", "wydatek", "joint", "savings", "Ben"),
    ])


def test_totals_as_loaded_and_unusual_amounts(ledger):
    late = F.when(F.col("id_transaction") == 2, F.lit("2021-02-03").cast("timestamp_ntz")).otherwise(F.col("insert_date"))
    loads = ledger.replace(**{FACT: ledger[FACT].withColumn("insert_date", late)})
    first, second = dt.date(2021, 1, 1), dt.date(2021, 2, 1)
    check(planning.monthly_totals_as_loaded(loads).where("id_trans_ba != 2"), [
        (1, JAN, first, 2, 90.0, 90.0), (1, JAN, second, 1, -5.0, 85.0), (1, APR, first, 1, -7.0, -7.0),
        (3, FEB, first, 1, -3.0, -3.0),
    ])
    # Account 1, category 1 has -10, -4 and 100: -4 is usual, and 6 the usual distance from it.
    check(planning.unusual_amounts(ledger, factor=5, min_facts=3), [(6, 1, 1, dt.date(2020, 1, 31), 100.0, -4.0, 6.0)])


def test_every_reason_rejects_its_batch(spark):
    day, columns = dt.date(2021, 5, 1), ["id_trans_ba", "transaction_date", "transaction_value"]

    def line(import_id, batch_id, value="1", account=1, date=day, given=columns):
        return (import_id, batch_id, T, given, account, None, None, None, None, date, value, None)

    feed = [
        line(1, 1), line(2, 1, None), line(3, 2, given=["payee"]), line(4, 3, "1,5"), line(5, 4, "9999999.995"),
        line(6, 5, account=77), line(7, 6, date=None), line(8, 7, date=dt.date(2022, 1, 1)),
        line(9, 8, "x"), line(9, 8, "x"), line(10, 8, "y", account=77), line(11, 8), line(12, 9, " -0.5 ", account=-1),
    ]
    check(tables.import_batch_rejections(edge_ledger.build(spark, feed=feed)), [
        (2, "unknown_column", 1), (3, "bad_value", 1), (4, "value_overflow", 1), (5, "missing_reference", 1),
        (6, "missing_date", 1), (7, "date_out_of_range", 1), (8, "bad_value", 2), (8, "missing_reference", 1),
    ])


def test_bad_amounts_are_violations(spark):
    from grosz.plans.quality import violations

    feed = [(k, 1, T, [], None, None, None, None, None, None, v, None) for k, v in enumerate(["1", "1 0", None, "99999999"])]
    found = violations(edge_ledger.build(spark, feed=feed)).where("table_name = 'transaction_imports'")
    check(found, [("transaction_imports", "bad_amount", "transaction_value", k, 1) for k in (1, 3)])
