"""Plans, late changes, odd amounts and forecasts."""

import datetime as dt
from decimal import Decimal as D

import duckdb
import edge_ledger
import pytest
from conftest import duck_over, same_rows

from grosz import jobs
from grosz.plans import planning


@pytest.mark.parametrize("name", ["spend_against_budget", "monthly_totals_as_loaded", "unusual_amounts"])
def test_reports_equal_their_sql(spark, small, name):
    con = duck_over(small)
    expected = con.execute(getattr(planning, f"{name.upper()}_SQL")).fetchall()
    assert expected and same_rows([tuple(r) for r in getattr(jobs, name)(spark, small).collect()], expected)


def test_revised_withdrawn_and_unused_plans(spark):
    t = [dt.datetime(2019, 1, k) for k in (1, 2)]
    month = lambda m: dt.date(2020, m, 9)
    rows = [
        (1, 1, 2, month(1), D("-9.00"), t[1]), (2, 1, 2, month(1), D("-5.00"), t[1]), (3, 1, 2, month(1), D("-7.00"), t[0]),
        (4, 1, 2, month(2), D("-5.00"), t[0]), (5, 1, 2, month(2), None, t[1]), (6, 1, 1, month(2), D("-8.00"), t[0]),
    ]
    kinds = "id_budget long, id_ba_own long, id_trans_cat long, budget_month date, planned_value decimal(9,2), insert_date timestamp_ntz"
    got = planning.spend_against_budget(edge_ledger.build(spark), spark.createDataFrame(rows, kinds)).where("transaction_year = 2020")
    assert sorted((r[3], r[1], *r[4:]) for r in got.collect()) == [
        (1, 2, D("-5.00"), D("-3.00"), D("2.00")), (2, 1, D("-8.00"), D("0.00"), D("8.00")),
        (2, 2, None, D("-3.00"), None), (3, 2, None, D("-4.00"), None),
    ]


def test_forecasts_beat_the_previous_month(spark, data_root):
    base = data_root + "/sf0.01"
    ledger = jobs._ledger(spark, base)
    forecasts = planning.forecast_owner_spend(ledger).cache()
    owners = duckdb.sql(
        f"""SELECT COUNT(DISTINCT id_ba_own) FROM '{base}/ledger_transactions.parquet'
            JOIN '{base}/transaction_type.parquet' USING (id_trans_type)
            JOIN '{base}/transaction_bank_accounts.parquet' USING (id_trans_ba)
            WHERE transaction_type_name = 'wydatek' AND transaction_date < DATE '2021-01-01'"""
    ).fetchall()[0][0]
    assert forecasts.count() == 13 * owners
    assert forecasts.where("forecast_value IS NULL OR (actual_value IS NULL) != (month = DATE '2022-01-01')").count() == 0
    errors = planning.forecast_errors(forecasts).first()
    assert errors.forecast <= 0.75 * errors.previous_month
