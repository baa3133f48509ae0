"""Reports for steering a household: plans against spending, forecasts, odd amounts and late changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grosz.operators import joins as J
from grosz.operators.serial import rank_within
from grosz.plans.reports import EXPENSE_TYPE
from grosz.schema import FACT
from grosz.sources.storage import checkpointed

SPEND_AGAINST_BUDGET_SQL = """
WITH p AS (
  SELECT id_ba_own, id_trans_cat, date_trunc('month', budget_month) AS m,
         arg_max_null(planned_value, (insert_date, id_budget)) AS planned_value
  FROM budgets GROUP BY ALL
), a AS (
  SELECT b.id_ba_own, t.id_trans_cat, date_trunc('month', t.transaction_date) AS m,
         CAST(coalesce(SUM(t.transaction_value), 0) AS DECIMAL(19,2)) AS actual_value
  FROM ledger_transactions t JOIN transaction_bank_accounts b ON b.id_trans_ba = t.id_trans_ba
  WHERE t.transaction_date IS NOT NULL AND t.id_trans_cat IS NOT NULL AND b.id_ba_own IS NOT NULL
  GROUP BY ALL
)
SELECT id_ba_own, id_trans_cat, CAST(year(m) AS INTEGER) AS transaction_year, CAST(month(m) AS INTEGER) AS transaction_month,
       planned_value, CAST(coalesce(actual_value, 0) AS DECIMAL(19,2)) AS actual_value,
       CAST(coalesce(actual_value, 0) - planned_value AS DECIMAL(20,2)) AS difference
FROM (SELECT * FROM p WHERE planned_value IS NOT NULL) FULL JOIN a USING (id_ba_own, id_trans_cat, m)
"""


def current_plans(budgets: DataFrame) -> DataFrame:
    """The plan in force for each owner, category and ``month`` (its first day), without withdrawn ones."""
    plans = budgets.groupBy("id_ba_own", "id_trans_cat", F.trunc("budget_month", "month").alias("month"))
    latest = F.max_by(F.struct("planned_value"), F.struct("insert_date", "id_budget"))["planned_value"]
    return plans.agg(latest.alias("planned_value")).where("planned_value IS NOT NULL")


def spend_against_budget(ledger, budgets: DataFrame) -> DataFrame:
    """Each owner's monthly total per category beside the plan for it.

    The latest revision of a plan counts; one without a value withdraws the
    plan.  Months with a plan or a fact are listed: spending without a plan has
    no difference, a plan without spending an actual value of 0.  A negative
    difference means that more was spent than planned.
    """
    keys = ["id_ba_own", "id_trans_cat", "month"]
    month = lambda day: F.trunc(day, "month").alias("month")
    plans = current_plans(budgets)

    accounts = ledger["transaction_bank_accounts"].where("id_ba_own IS NOT NULL").select("id_trans_ba", "id_ba_own")
    facts = ledger[FACT].where("transaction_date IS NOT NULL AND id_trans_cat IS NOT NULL")
    spent = J.join_dimension(facts, accounts, "id_trans_ba").groupBy("id_ba_own", "id_trans_cat", month("transaction_date"))
    spent = spent.agg(F.sum("transaction_value").alias("spent"))
    actual = F.coalesce("spent", F.lit(0)).cast("decimal(19,2)")
    return plans.join(spent, keys, "full").select(
        "id_ba_own",
        "id_trans_cat",
        F.year("month").alias("transaction_year"),
        F.month("month").alias("transaction_month"),
        "planned_value",
        actual.alias("actual_value"),
        (actual - F.col("planned_value")).cast("decimal(20,2)").alias("difference"),
    )


MONTHLY_TOTALS_AS_LOADED_SQL = """
WITH m AS (
  SELECT id_trans_ba, CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month,
         CAST(date_trunc('month', insert_date) AS DATE) AS load_month,
         COUNT(*) AS transactions, CAST(SUM(transaction_value) AS DECIMAL(19,2)) AS loaded_value
  FROM ledger_transactions WHERE id_trans_ba IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(SUM(loaded_value) OVER (PARTITION BY id_trans_ba, transaction_month ORDER BY load_month) AS DECIMAL(19,2))
  AS known_value
FROM m
"""


def monthly_totals_as_loaded(ledger) -> DataFrame:
    """How each account's monthly total grew from load month to load month.

    ``known_value`` is what a report run at the end of ``load_month`` showed, so
    a past month's changed figure can be traced to the facts that came late.
    Facts are summed per load month first; the window holds those sums only.
    """
    month = lambda day: F.trunc(day, "month").cast("date")
    facts = ledger[FACT].where("id_trans_ba IS NOT NULL AND transaction_date IS NOT NULL")
    loaded = facts.groupBy(
        "id_trans_ba", month("transaction_date").alias("transaction_month"), month("insert_date").alias("load_month")
    ).agg(F.count("*").alias("transactions"), F.sum("transaction_value").alias("loaded_value"))
    so_far = Window.partitionBy("id_trans_ba", "transaction_month").orderBy("load_month")
    return loaded.withColumn("known_value", F.sum("loaded_value").over(so_far).cast("decimal(19,2)"))


UNUSUAL_AMOUNTS_SQL = """
WITH f AS (
  SELECT * FROM ledger_transactions
  WHERE id_trans_ba IS NOT NULL AND id_trans_cat IS NOT NULL AND transaction_value IS NOT NULL
), u AS (
  SELECT id_trans_ba, id_trans_cat, quantile_disc(transaction_value, 0.5) AS usual_value FROM f
  GROUP BY ALL HAVING COUNT(*) >= 20
), d AS (
  SELECT f.*, usual_value, abs(CAST(transaction_value AS DECIMAL(10,2)) - usual_value) AS deviation
  FROM f JOIN u USING (id_trans_ba, id_trans_cat)
), s AS (
  SELECT id_trans_ba, id_trans_cat, quantile_disc(deviation, 0.5) AS usual_deviation FROM d GROUP BY ALL
)
SELECT id_transaction, id_trans_ba, id_trans_cat, transaction_date, transaction_value, usual_value,
       CAST(usual_deviation AS DECIMAL(10,2)) AS usual_deviation
FROM d JOIN s USING (id_trans_ba, id_trans_cat) WHERE deviation > 20 * usual_deviation
"""


def unusual_amounts(ledger, factor: int = 20, min_facts: int = 20) -> DataFrame:
    """Facts whose amount is far from what is usual for their account and category.

    The usual amount is the middle one of the group, and the usual deviation
    the middle distance from it; a fact is listed when it is more than
    ``factor`` times as far away.  The middle values are exact: each task
    counts the different amounts, and only these counts are shuffled.
    """
    group = ["id_trans_ba", "id_trans_cat"]
    middle = lambda c, kind: F.expr(f"CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY {c}) AS {kind})")
    facts = ledger[FACT].select("id_transaction", *group, "transaction_date", "transaction_value")
    facts = facts.where("id_trans_ba IS NOT NULL AND id_trans_cat IS NOT NULL AND transaction_value IS NOT NULL")
    usual = facts.groupBy(*group).agg(middle("transaction_value", "decimal(9,2)").alias("usual_value"), F.count("*").alias("n"))
    usual = checkpointed(usual.where(F.col("n") >= min_facts).drop("n"))
    away = facts.join(usual, group).withColumn("deviation", F.abs(F.col("transaction_value") - F.col("usual_value")))
    spread = checkpointed(away.groupBy(*group).agg(middle("deviation", "decimal(10,2)").alias("usual_deviation")))
    far = away.join(spread, group).where(F.col("deviation") > factor * F.col("usual_deviation"))
    return far.select(*facts.columns, "usual_value", "usual_deviation")


def forecast_owner_spend(ledger, first: str = "2021-01-01", months: int = 13, history: int = 24) -> DataFrame:
    """Each owner's spending for ``months`` months from ``first``, forecast from the months before each.

    The forecast is the middle monthly spending of the ``history`` months
    before, which single large payments do not move; months without facts
    count as 0.  ``previous_value`` is the simplest forecast, the month before,
    to measure against (see :func:`forecast_errors`).  The last month is still
    to come and has no actual value.
    """
    accounts = ledger["transaction_bank_accounts"].where("id_ba_own IS NOT NULL").select("id_trans_ba", "id_ba_own")
    expenses = J.type_names(ledger).where(F.col("transaction_type_name") == EXPENSE_TYPE).select("id_trans_type")
    facts = J.join_dimension(ledger[FACT].where("transaction_date IS NOT NULL"), expenses, "id_trans_type")
    month = F.trunc("transaction_date", "month").cast("date").alias("month")
    spent = J.join_dimension(facts, accounts, "id_trans_ba").groupBy("id_ba_own", month)
    spent = checkpointed(spent.agg(F.sum("transaction_value").alias("spent")))

    start = F.lit(first).cast("date")
    owners = spent.where(F.col("month") < start).select("id_ba_own").distinct()
    every = F.sequence(F.add_months(start, -history), F.add_months(start, months - 1), F.expr("INTERVAL 1 MONTH"))
    grid = owners.select("id_ba_own", F.explode(every).alias("month")).join(spent, ["id_ba_own", "month"], "left")
    grid = grid.withColumn("spent", F.coalesce("spent", F.lit(0)).cast("decimal(19,2)"))
    by_owner = Window.partitionBy("id_ba_own").orderBy("month")
    before = F.array_sort(F.collect_list(F.col("spent").cast("double")).over(by_owner.rowsBetween(-history, -1)))
    forecast = (before[history // 2 - 1] + before[history // 2]) / 2
    found = grid.withColumns({"forecast_value": forecast, "previous_value": F.lag("spent").over(by_owner)})
    to_come = F.col("month") == F.add_months(start, months - 1)
    return found.where(F.col("month") >= start).select(
        "id_ba_own", "month", F.when(~to_come, F.col("spent")).alias("actual_value"), "forecast_value", "previous_value"
    )


def forecast_errors(forecasts: DataFrame, largest: int = 10_000) -> DataFrame:
    """Mean absolute difference of the forecast, and of the previous month, from the actual value.

    Each difference counts as at most ``largest``, so that a few huge payments do not decide.
    """
    error = lambda c: F.avg(F.least(F.abs(F.col(c) - F.col("actual_value")).cast("double"), F.lit(float(largest))))
    return forecasts.where("actual_value IS NOT NULL").agg(error("forecast_value").alias("forecast"), error("previous_value").alias("previous_month"))


COMPARE_SPEND_WITH_PEERS_SQL = f"""
WITH s AS (
  SELECT b.id_ba_own, c.category_name, CAST(year(t.transaction_date) AS INTEGER) AS transaction_year,
         CAST(SUM(t.transaction_value) AS DECIMAL(19,2)) AS spent_value
  FROM ledger_transactions t JOIN transaction_category c USING (id_trans_cat)
  JOIN transaction_type y USING (id_trans_type) JOIN transaction_bank_accounts b USING (id_trans_ba)
  WHERE y.transaction_type_name = '{EXPENSE_TYPE}' AND t.transaction_value IS NOT NULL
    AND t.transaction_date IS NOT NULL AND b.id_ba_own IS NOT NULL
  GROUP BY ALL
), g AS (
  SELECT category_name, transaction_year, COUNT(*) AS peers, list(spent_value ORDER BY spent_value) AS sums
  FROM s GROUP BY ALL
)
SELECT id_ba_own, category_name, transaction_year, spent_value, peers, sums[(peers + 1) // 2] AS usual_value,
       100.0::DOUBLE * len(list_filter(sums, lambda x: x > spent_value)) / nullif(peers - 1, 0) AS spent_less_pct
FROM s JOIN g USING (category_name, transaction_year)
"""


def compare_spend_with_peers(ledger) -> DataFrame:
    """Each owner's yearly spending per category beside that of all owners who spent in it that year.

    Spending is signed as stored, so a lower sum means more spent.
    ``usual_value`` is the middle one of the ``peers``' sums, and
    ``spent_less_pct`` the share of the other owners who spent less.  Sums are
    ranked by all tasks together, as one category and year can have any number
    of owners.
    """
    group = ["category_name", "transaction_year"]
    types = J.type_names(ledger).where(F.col("transaction_type_name") == EXPENSE_TYPE)
    accounts = ledger["transaction_bank_accounts"].where("id_ba_own IS NOT NULL").select("id_trans_ba", "id_ba_own")
    facts = ledger[FACT].where("transaction_value IS NOT NULL AND transaction_date IS NOT NULL")
    facts = J.join_dimension(J.join_dimension(facts, types, "id_trans_type"), accounts, "id_trans_ba")
    year = F.year("transaction_date").alias("transaction_year")
    by_key = facts.groupBy("id_ba_own", "id_trans_cat", year).agg(F.sum("transaction_value").alias("value"))
    named = J.join_dimension(by_key, J.category_names(ledger), "id_trans_cat")
    spent = named.groupBy("id_ba_own", *group).agg(F.sum("value").cast("decimal(19,2)").alias("spent_value"))

    ranked = checkpointed(rank_within(spent, group, ["spent_value", "id_ba_own"]))
    peers = ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("peers"))
    middle = ranked.join(F.broadcast(peers), group).where("rank = (peers + 1) div 2")
    usual = middle.select(*group, "peers", F.col("spent_value").alias("usual_value"))  # a row per category and year
    not_above = ranked.groupBy(*group, "spent_value").agg(F.max("rank").alias("not_above"))
    others = F.col("peers") - 1
    return (
        ranked.join(not_above, [*group, "spent_value"])
        .join(F.broadcast(usual), group)
        .select(
            "id_ba_own",
            *group,
            "spent_value",
            "peers",
            "usual_value",
            F.when(others > 0, (F.col("peers") - F.col("not_above")) * F.lit(100.0) / others).alias("spent_less_pct"),
        )
    )
