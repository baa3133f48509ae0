"""Reports on the hand-made edge ledger, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

from grosz.plans import quality, reports

import edge_ledger

D = Decimal


def d(s):
    return dt.date.fromisoformat(s)


def test_category_totals_merge_names_and_keep_sentinel(spark):
    got = {r[0]: r[1] for r in reports.category_totals(edge_ledger.build(spark)).collect()}
    assert got == {"FOOD": D("-100.00"), "HOME": D("-15.00"), "<unknown>": D("100.00")}


def test_period_rollup_rows_and_order(spark):
    rows = reports.period_rollup(edge_ledger.build(spark), "main", "withdrawal", 2019).collect()
    as_tuples = [tuple(r) for r in rows]
    assert sorted(as_tuples[:4], key=str) == sorted(
        [
            (2019, "2019_1", "2019_2", D("-30.00")),
            (2019, "2019_1", None, D("-30.00")),
            (2019, "2019_4", "2019_12", D("-40.00")),
            (2019, "2019_4", None, D("-40.00")),
        ],
        key=str,
    )
    assert [r[1] for r in as_tuples[:4]] == sorted(r[1] for r in as_tuples[:4])
    assert sorted(as_tuples[4:], key=str) == sorted(
        [(2019, None, None, D("-70.00")), (None, None, None, D("-70.00"))], key=str
    )


def test_period_rollup_of_nothing_is_one_null_total(spark):
    rows = reports.period_rollup(edge_ledger.build(spark, facts=[]), "main", "withdrawal", 2019).collect()
    assert [tuple(r) for r in rows] == [(None, None, None, None)]


def test_year_over_year_lags_rows_not_calendar_years(spark):
    rows = reports.year_over_year(edge_ledger.build(spark), "current", "withdrawal", 2015).collect()
    got = sorted(tuple(r) for r in rows)
    assert got == [
        (2015, D("-10.00"), None, None),
        (2016, D("-25.00"), D("-10.00"), D("15.00")),
        (2019, D("-70.00"), D("-25.00"), D("45.00")),
        (2020, D("-10.00"), D("-70.00"), D("-60.00")),
    ]


def test_next_transaction_gap_ties_and_last_date(spark):
    rows = reports.next_transaction_gap(edge_ledger.build(spark), "main", "Technologie", 2020, 1).collect()
    got = {r.id_transaction: (r.next_tech_transaction, r.days_since_previous_tech_transactions) for r in rows}
    assert got == {
        6: (d("2020-02-01"), 27),
        7: (d("2020-02-01"), 27),
        8: (d("2020-03-31"), 59),
        9: (d("2020-03-31"), 0),
        10: (d("2020-03-31"), 0),
    }


def test_next_transaction_gap_lone_last_date_is_null(spark):
    facts = [r for r in edge_ledger.FACTS if r[0] != 10]
    rows = reports.next_transaction_gap(edge_ledger.build(spark, facts=facts), "main", "Technologie", 2020, 1).collect()
    got = {r.id_transaction: (r.next_tech_transaction, r.days_since_previous_tech_transactions) for r in rows}
    assert got[9] == (None, None)


def _listing_dates(df):
    return sorted(r.transaction_date for r in df.collect())


def test_like_listing_drops_category_mismatch(spark):
    rows = reports.subcategory_like_listing(edge_ledger.build(spark), "%Jedz%")
    assert _listing_dates(rows) == [d("2015-03-01"), d("2019-12-31")]


def test_text_listing_whole_words_any_case(spark):
    ledger = edge_ledger.build(spark)
    assert _listing_dates(reports.subcategory_text_listing(ledger, "JEDZENIE")) == [
        d("2015-03-01"), d("2016-04-30"), d("2019-12-31")
    ]
    assert _listing_dates(reports.subcategory_text_listing(ledger, "domu jedzenie")) == [
        d("2015-03-01"), d("2019-12-31")
    ]
    assert _listing_dates(reports.subcategory_text_listing(ledger, "%Jed%")) == []
    assert _listing_dates(reports.subcategory_text_listing(ledger, "%")) == []


def test_date_range_listing_includes_upper_bound(spark):
    rows = reports.date_range_listing(edge_ledger.build(spark), "2016-01-01", "2016-04-30")
    assert _listing_dates(rows) == [d("2016-04-30")]


def test_null_shares(spark):
    ledger = edge_ledger.build(spark)
    table = quality.null_share_table(ledger).collect()[0]
    assert (table.number_of_records, table.number_of_missing_val) == (132, 9)
    per_row = {r.id_transaction: r.sum_missing_val_in_row for r in quality.null_share_rows(ledger).collect()}
    assert {k: v for k, v in per_row.items() if v} == {2: 2, 4: 2, 11: 2, 12: 2, 10: 1}


def test_profiles_of_empty_fact(spark):
    ledger = edge_ledger.build(spark, facts=[])
    assert tuple(quality.null_share_table(ledger).collect()[0]) == (0, None, None)
    wide = quality.null_share_columns(ledger).collect()[0]
    assert wide[0] == 0 and all(v == 0.0 for v in wide[1:])
    assert reports.category_totals(ledger).count() == 0
    assert reports.category_spend(ledger, "FOOD", "main", 2015).count() == 0


def test_double_entries_group_by_normalised_description(spark):
    # Made-up entries: 13 repeats id 1's account, day and amount with a case and spacing variant.
    facts = edge_ledger.FACTS + [(13, 1, 1, 1, 2, 1, "2015-03-01", "-10.00", " A "), edge_ledger.FACTS[0]]
    rows = reports.suspected_double_entries(edge_ledger.build(spark, facts=facts)).collect()
    assert [(r.id_trans_ba, r.description_key, r.entries, r.distinct_ids, r.first_id, r.last_id) for r in rows] == [
        (1, "a", 3, 2, 1, 13)
    ]


def test_daily_balance_runs_over_days(spark):
    rows = reports.account_daily_balance(edge_ledger.build(spark)).where("id_trans_ba = 1").orderBy("transaction_date").collect()
    balances = [r.running_balance for r in rows]
    assert balances[0] == D("-10.00")
    assert balances[-1] == D("-65.00")
    tie_day = [r for r in rows if r.transaction_date == d("2020-03-31")][0]
    assert (tie_day.day_total, tie_day.transactions) == (D("-4.00"), 2)


def test_trailing_year_counts_only_the_twelve_months_before(spark):
    rows = reports.owner_spend_vs_trailing_year(edge_ledger.build(spark)).where("category_name = 'FOOD'").collect()
    got = {(r.transaction_year, r.transaction_month): (r.trailing_average, r.trailing_months, r.difference) for r in rows}
    assert got[(2015, 3)] == (None, 0, None)
    assert got[(2016, 4)] == (None, 0, None)
    assert got[(2019, 2)] == (None, 0, None)
    assert got[(2019, 12)] == (-2.5, 1, -37.5)


def test_facts_are_summed_by_account_before_they_meet_its_owner(spark):
    monthly = reports.owner_monthly_category_spend(edge_ledger.build(spark))
    plan = monthly._jdf.queryExecution().analyzed().toString()
    assert plan.index("Join") < plan.rindex("Aggregate")


def test_tasks_of_the_trailing_year_follow_the_number_of_facts(spark, monkeypatch):
    monkeypatch.setattr(reports, "FACTS_PER_TASK", 1)
    report = reports.owner_spend_vs_trailing_year(edge_ledger.build(spark))
    assert report.rdd.getNumPartitions() == len(edge_ledger.FACTS) + 1


def test_resent_copies_do_not_change_a_balance(spark):
    facts = [*edge_ledger.FACTS, edge_ledger.FACTS[0], edge_ledger.FACTS[0]]
    once, twice = (reports.account_daily_balance(edge_ledger.build(spark, facts=f)) for f in (edge_ledger.FACTS, facts))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_income_and_transfers_are_no_recurring_payments(spark):
    kinds = [(1, "wpływ"), (2, "wydatek"), (3, "przelew własny")]
    facts = [(10 * k + m, 1, 1, 1, k, 1, f"2020-{m:02}-05", "-9.99", f"{name} {m}") for k, name in kinds for m in range(1, 13)]
    ledger = edge_ledger.build(spark, facts=facts)
    types = ledger["transaction_type"].limit(0)
    types = types.unionByName(
        spark.createDataFrame(kinds, "id_trans_type long, transaction_type_name string"), allowMissingColumns=True
    )
    rows = reports.recurring_payments(ledger.replace(transaction_type=types)).collect()
    assert [(r.payee, r.months_charged, r.total_value) for r in rows] == [("wydatek", 12, D("-119.88"))]


def test_unknown_is_no_category_of_a_payee(spark):
    facts = [
        (1, 1, 1, 1, 2, 1, "2020-01-01", "-1.00", "Shop 1"), (2, 1, -1, -1, 2, 1, "2020-01-02", "-1.00", "shop 22"),
        (3, 1, 1, 1, 2, 1, "2020-01-03", "-1.00", "Kiosk"), (4, 1, 2, 2, 2, 1, "2020-01-04", "-1.00", "kiosk"),
    ]
    rows = reports.payee_category_mix(edge_ledger.build(spark, facts=facts)).collect()
    assert sorted((r.payee, r.category_name, r.share) for r in rows) == [("kiosk", "FOOD", 0.5), ("kiosk", "HOME", 0.5)]


def test_year_over_year_balance_type(spark):
    types = dict(reports.year_over_year(edge_ledger.build(spark)).dtypes)
    assert types["balance"] == "decimal(20,2)"


def test_rollup_of_nothing_is_one_total(spark):
    rows = reports.period_rollup(edge_ledger.build(spark, facts=[])).collect()
    assert [tuple(r) for r in rows] == [(None, None, None, None)]
