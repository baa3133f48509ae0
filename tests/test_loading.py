"""Loading into a ledger with a manifest: what every report sees, reruns, failures and late lines."""

import datetime as dt
import os
from decimal import Decimal

import pytest

import edge_ledger
from grosz.plans import loading, reports
from grosz.schema import ALL_TABLES, FACT
from grosz.sources.manifest import LedgerChanged, adopt, commit, read_manifest, write_part
from grosz.sources.tables import SchemaMismatch, load_ledger, scan_table
from grosz.streaming.imports import stream_transaction_imports

T = dt.datetime(2021, 5, 1, 12, 0)
GIVEN = ["id_trans_ba", "id_trans_cat", "id_trans_type", "transaction_date", "transaction_value"]


def line(import_id, batch_id, category, date, value, given=GIVEN):
    """A made-up line of the feed."""
    return (import_id, batch_id, T, given, 1, category, None, 2, None, dt.date.fromisoformat(date), value, None)


FEED = [
    line(1, 1, 1, "2015-03-09", "-1.005"), line(2, 1, 3, "2015-03-10", None), line(2, 1, 3, "2015-03-10", None),
    line(3, 2, 2, "2021-05-01", "-7"), line(4, 2, 2, "2021-05-01", "seven"), line(5, 3, None, "2021-05-01", "5"),
]


@pytest.fixture
def home(spark, scratch):
    base = edge_ledger.store(edge_ledger.build(spark, feed=FEED), os.path.join(scratch, "base"))
    adopt(spark, os.path.join(scratch, "home"), base)
    return os.path.join(scratch, "home")


def add_to_feed(spark, home, lines):
    feed = spark.createDataFrame(lines, ALL_TABLES["transaction_imports"].schema)
    commit(spark, read_manifest(spark, home), append={"transaction_imports": write_part(feed, home, "transaction_imports")})


def contents(spark, home):
    tables = {n: sorted(map(str, t.collect())) for n, t in load_ledger(spark, home).tables.items()}
    return tables, read_manifest(spark, home)


def test_reports_see_loaded_rows_and_totals_follow(spark, home):
    totals = sorted(map(tuple, loading.load_and_refresh_totals(spark, home).collect()))
    # Categories 1 and 3 are both FOOD; the ledger had -10.00 in March 2015.
    assert totals == [("FOOD", 2015, 3, 2, Decimal("-1.01"), 3, Decimal("-11.01"))]
    added = load_ledger(spark, home)[FACT].where("id_transaction > 12").orderBy("id_transaction").collect()
    assert [(r.id_transaction, r.id_trans_cat, r.transaction_value) for r in added] == [
        (13, 1, Decimal("-1.01")), (14, 3, None), (15, None, Decimal("5.00")),
    ]
    food = {r.category_name: r for r in reports.category_totals(load_ledger(spark, home)).collect()}["FOOD"]
    assert food[1] == Decimal("-101.01")
    rejected = read_manifest(spark, home).read(spark, loading.REJECTED, loading.REJECTED_SCHEMA).collect()
    assert [tuple(r) for r in rejected] == [(2, "bad_value", 1)]


def test_rerun_loads_nothing_and_late_lines_are_rejected(spark, home):
    first = sorted(map(str, loading.load_and_refresh_totals(spark, home).collect()))
    number = read_manifest(spark, home).number
    assert sorted(map(str, loading.load_and_refresh_totals(spark, home).collect())) == first
    assert read_manifest(spark, home).number == number
    add_to_feed(spark, home, [line(6, 1, 1, "2015-03-09", "-2"), line(7, 4, 1, "2015-03-09", "-4")])
    for _ in range(2):
        totals = [tuple(r) for r in loading.load_and_refresh_totals(spark, home).collect()]
        assert totals == [("FOOD", 2015, 3, 3, Decimal("-5.01"), 4, Decimal("-15.01"))]
    rejected = read_manifest(spark, home).read(spark, loading.REJECTED, loading.REJECTED_SCHEMA).collect()
    assert sorted(map(tuple, rejected)) == [(1, "late_line", 1), (2, "bad_value", 1)]
    loaded = loading.load_transaction_imports(spark, home).collect()
    assert sorted((r.import_id, r.id_transaction) for r in loaded) == [(1, 13), (2, 14), (5, 15), (7, 16)]


def test_refreshed_totals_equal_totals_of_all_facts(spark, small, scratch):
    home = os.path.join(scratch, "home")
    adopt(spark, home, small)
    loading.load_and_refresh_totals(spark, home)
    stored = read_manifest(spark, home).read(spark, loading.MONTH_TOTALS, loading.MONTH_TOTALS_SCHEMA)
    anew = loading.month_totals(load_ledger(spark, home)[FACT])
    assert sorted(map(str, stored.collect())) == sorted(map(str, anew.collect()))


@pytest.mark.parametrize("failing", ["commit", "_summed"])
def test_failed_load_changes_nothing(spark, home, monkeypatch, failing):
    before = contents(spark, home)

    def fail(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(loading, failing, fail)
        with pytest.raises(RuntimeError):
            loading.load_and_refresh_totals(spark, home)
    assert contents(spark, home) == before
    assert loading.load_and_refresh_totals(spark, home).count() == 1


def test_change_from_an_old_manifest_is_refused(spark, home):
    old = read_manifest(spark, home)
    loading.load_transaction_imports(spark, home)
    with pytest.raises(LedgerChanged):
        commit(spark, old, append={FACT: "elsewhere"})


INSERT_SCHEMA = (
    "insert_id long, received_at timestamp_ntz, table_name string, columns_given array<string>, id_trans_cat long, "
    "id_ba_own long, id_ba_type long, label string, note string, owner_login int, user_login string, "
    "user_password string, password_salt string, active boolean, is_common_account boolean"
)


def insert(insert_id, table, given, **values):
    """A made-up insert of a dimension row."""
    columns = [c.split()[0] for c in INSERT_SCHEMA.split(", ")][4:]
    return (insert_id, T, table, given, *[values.get(c) for c in columns])


def test_dimension_rows_from_partial_inserts(spark, home, monkeypatch):
    account = ["bank_account_name", "id_ba_own"]
    inserts = [
        insert(1, "transaction_category", ["category_name"], label="TRAVEL", note="not listed"),
        insert(2, "transaction_category", ["category_name", "active"], label="x"),
        insert(3, "transaction_category", ["category_name", "category_description"], label="PETS " + " " * 50, note="cats"),
        insert(4, "transaction_category", ["category_name"], label="x" * 51),
        insert(5, "bank_account_owner", ["owner_name", "user_login"], label="Owner B", owner_login=8),
        insert(6, "transaction_bank_accounts", account, label="B", id_ba_own=2),  # owner 2 comes with this very run
        insert(7, "transaction_bank_accounts", [*account, "id_ba_typ"], label="B", id_ba_own=1),
        insert(8, "transaction_bank_accounts", [*account, "active"], label="C", id_ba_own=1, active=False),
        insert(9, "bank_account_owner", ["owner_name"], label="no login"),
        insert(10, "payees", ["name"], label="x"), insert(10, "payees", ["name"], label="x"),
    ]
    expected = {
        1: ("inserted", 5, "TRAVEL", True, T), 2: ("null_value", None, None, None, None),
        3: ("inserted", 6, "PETS " + " " * 50, True, T), 4: ("too_long", None, None, None, None),
        5: ("inserted", 2, "Owner B", True, T), 6: ("missing_reference", None, None, None, None),
        7: ("unknown_column", None, None, None, None), 8: ("inserted", 2, "C", False, T),
        9: ("null_value", None, None, None, None), 10: ("unknown_column", None, None, None, None),
    }
    frame = spark.createDataFrame(inserts, INSERT_SCHEMA)
    before = contents(spark, home)

    written = []

    def write_some(df, home, table):
        if len(written) == 3:
            raise RuntimeError("stopped between tables")
        written.append(write_part(df, home, table))
        return written[-1]

    with monkeypatch.context() as m:
        m.setattr(loading, "write_part", write_some)
        with pytest.raises(RuntimeError):
            loading.register_dimension_rows(spark, home, frame)
    assert contents(spark, home) == before

    for _ in range(2):
        rows = loading.register_dimension_rows(spark, home, frame).collect()
        assert {r.insert_id: tuple(r)[2:] for r in rows} == expected and len(rows) == 10
    categories = {r.id_trans_cat: r for r in load_ledger(spark, home)["transaction_category"].collect()}
    assert len(categories) == 7
    assert (categories[5].category_description, categories[6].category_description, categories[5].update_date) == (None, "cats", T)
    # The account that lacked its owner can be added now.
    again = loading.register_dimension_rows(spark, home, spark.createDataFrame([insert(11, *inserts[5][2:4], label="B", id_ba_own=2)], INSERT_SCHEMA))
    assert {r.insert_id: (r.status, r.id_value) for r in again.collect()}[11] == ("inserted", 3)


def test_scan_checks_each_file(spark, scratch):
    ledger = edge_ledger.build(spark)
    path = os.path.join(scratch, "transaction_type.parquet")
    ledger["transaction_type"].write.parquet(path)
    assert scan_table(spark, scratch, "transaction_type").count() == 2
    ledger["transaction_type"].drop("update_date").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="update_date"):
        scan_table(spark, scratch, "transaction_type")


def test_streamed_rows_join_the_ledger_once(spark, home):
    source = os.path.join(os.path.dirname(home), "base", "transaction_imports.parquet")
    for _ in range(2):
        stream_transaction_imports(load_ledger(spark, home), source, os.path.join(home, "stream"))
        assert load_ledger(spark, home)[FACT].count() == 12 + 3
