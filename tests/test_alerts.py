"""Budget alerts over made-up transactions that arrive in any order, with a restart in between."""

import datetime as dt
import os
from decimal import Decimal

import edge_ledger
from grosz.schema import TRANSACTIONS
from grosz.streaming import alerts

PLANS = [  # owner, category, month, plan, days after the first revision
    (1, 1, "2020-01-15", "-1.00", 0), (1, 1, "2020-01-01", "-10.00", 1), (1, 2, "2020-01-01", "-5.00", 0), (1, 2, "2020-01-02", None, 1),
    (1, 1, "2020-02-01", "50.00", 0), (1, 3, "2020-01-01", "-10.00", 0),
]


def fact(key, loaded, value, category=1, day="2020-01-05", account=1):
    row = edge_ledger.fact_row((key, account, category, 1, 2, 1, day, value, None))
    return (*row[:-2], edge_ledger.T0 + dt.timedelta(days=loaded), edge_ledger.T0)


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, scratch, monkeypatch):
    monkeypatch.setattr(alerts, "ROWS_PER_BLOCK", 2)
    accounts = edge_ledger.build(spark)["transaction_bank_accounts"]
    plans = [(k, own, cat, dt.date.fromisoformat(m), v and Decimal(v), edge_ledger.T0 + dt.timedelta(days=d))
             for k, (own, cat, m, v, d) in enumerate(PLANS)]
    budgets = spark.createDataFrame(
        plans, "id_budget long, id_ba_own long, id_trans_cat long, budget_month date, planned_value decimal(9,2), insert_date timestamp_ntz"
    )
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "alerts")

    def arrive(name, *rows):
        spark.createDataFrame(rows, TRANSACTIONS.schema).coalesce(1).write.parquet(os.path.join(landing, name))
        found = alerts.stream_budget_alerts(spark, landing + "/*", accounts, budgets, out, max_files_per_trigger=1).collect()
        return sorted((r.id_trans_cat, r.transaction_month, r.id_transaction, float(r.actual_value), float(r.planned_value)) for r in found)

    os.makedirs(landing)
    assert arrive("a", fact(1, 1, None, None), fact(2, 1, "-9.00", account=-1), fact(3, 1, "-9.00", day=None)) == []
    assert arrive("b", fact(9, 9, "-4.00"), fact(8, 8, "-8.00"), fact(20, 1, "-99.00", 2), fact(21, 1, "-9.00", day="2020-02-05")) == [
        (1, 1, 9, -12.0, -10.0)
    ]
    assert arrive("c", fact(7, 7, "3.00"), fact(30, 1, "-11.00", 3)) == [(3, 1, 30, -11.0, -10.0)]  # income that came before
    assert arrive("d", fact(10, 10, "-1.00"), fact(10, 10, "-1.00"), fact(11, 11, "90.00"), fact(6, 6, None)) == [
        (1, 1, 10, -11.0, -10.0), (3, 1, 30, -11.0, -10.0)
    ]
    again = alerts.stream_budget_alerts(spark, landing + "/*", accounts, budgets, out)
    assert again.count() == 2
    assert alerts.current_alerts(spark, os.path.join(scratch, "nothing")).count() == 0
