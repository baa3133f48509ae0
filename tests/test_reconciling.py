"""Matching made-up statement lines with entries, against a line-by-line matching."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from functools import partial

import pytest

from grosz.operators.serial import rank_within
from grosz.plans import reconciling
from grosz.plans.reconciling import reconcile

DAY0 = dt.date(2020, 2, 27)
LINES = "id_trans_ba long, transaction_value decimal(9,2), line_id long, booking_date date"
ENTRIES = "id_trans_ba long, transaction_value decimal(9,2), id_transaction long, transaction_date date"


def one_by_one(lines, entries):
    free, out = sorted(entries, key=lambda e: (e[3], e[2])), []
    for account, value, line, booked in sorted(lines, key=lambda r: (r[3], r[2])):
        fits = (e for e in free if e[:2] == (account, value) and 0 <= (booked - e[3]).days <= 3)
        entry = next(fits, None)
        if entry:
            free.remove(entry)
        out.append((account, value, line, booked, *(entry[2:] if entry else (None, None)), "matched" if entry else "only_statement"))
    return Counter(out + [(e[0], e[1], None, None, e[2], e[3], "only_ledger") for e in free])


def matched(spark, lines, entries):
    return Counter(map(tuple, reconcile(spark.createDataFrame(lines, LINES), spark.createDataFrame(entries, ENTRIES)).collect()))


@pytest.mark.parametrize("block", [10, 1_000_000])
def test_same_matches_as_line_by_line(spark, monkeypatch, block):
    monkeypatch.setattr(reconciling, "rank_within", partial(rank_within, block=block))  # a day's lines fit in a block or not
    made_up = random.Random(5)
    payment = lambda: (made_up.choice([-1, 1]), Decimal(made_up.choice(["-5.00", "-7.50"])))
    row = lambda key: (*payment(), key, DAY0 + dt.timedelta(days=made_up.randrange(25)))
    lines, entries = [row(k) for k in range(300)], [row(k) for k in range(280)]
    lines += [(1, Decimal("-5.00"), 1000 + k, DAY0 + dt.timedelta(days=9)) for k in range(40)]  # a day with many lines
    expected = one_by_one(lines, entries)
    assert matched(spark, lines, entries) == expected
    assert {key[-1] for key in expected} == {"matched", "only_statement", "only_ledger"}


def test_one_side_can_be_empty(spark):
    row = (1, Decimal("0.00"), 7, DAY0)
    assert matched(spark, [row], []) == Counter([(*row, None, None, "only_statement")])
    assert matched(spark, [], [row]) == Counter([(*row[:2], None, None, *row[2:], "only_ledger")])
    assert matched(spark, [], []) == Counter()


def test_rows_are_shuffled_once_to_rank_them(spark):
    row = (1, Decimal("0.00"), 7, DAY0)
    result = reconcile(spark.createDataFrame([row], LINES), spark.createDataFrame([row], ENTRIES))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 5  # to rank lines and entries, for the days' matches, and to pair lines with entries


def test_matches_of_a_day_are_plain_rows(spark):
    entry = lambda key, day: (1, Decimal("0.00"), key, DAY0 + dt.timedelta(days=day))
    lines, entries = [entry(k, 2) for k in range(5)], [entry(k, k // 2) for k in range(7)]
    days = reconciling.matched_days(spark.createDataFrame(lines, LINES), spark.createDataFrame(entries, ENTRIES))
    got = sorted((r.transaction_date - DAY0).days for r in days.collect() for _ in range(r.n))
    assert got == [0, 0, 1, 1, 2] and days.count() == 3
