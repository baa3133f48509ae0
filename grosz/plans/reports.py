"""Ledger reports: totals, rollups, listings and statements.

Each report takes a :class:`~grosz.sources.tables.Ledger` and returns a lazy
DataFrame.  Joins are inner equality joins (a NULL or unmatched key drops the
fact; the -1 sentinel is an ordinary key) and every stored fact counts,
repeats included.  Name parameters match exactly.

Plan shape, for every report: the fact scan receives the date bounds as
pushed Parquet filters and reads only the columns used; name filters run on
the dimension first, and the filtered dimension is broadcast after a size
check, so the fact is never shuffled for a lookup.  Aggregates are partial
before their shuffle.  The ``*_SQL`` constants state the same reports in
DuckDB's dialect over tables registered under their own names, with the
default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grosz.functions import dates as D
from grosz.functions.text import PLAIN_WORD, contains_all_words
from grosz.operators import aggregates as A
from grosz.operators import joins as J
from grosz.operators.windows import next_date_gap
from grosz.schema import FACT, UNKNOWN_KEY

FACTS_PER_TASK = 500_000

# Default parameters: names as they are stored in the ledger.
SHARED_ACCOUNT = "Konto wspólne - Marta i Kuba"
SHARED_ACCOUNT_TYPE = "Konto wspólne"
EXPENSE_TYPE = "wydatek"
OWNER = "Marta Wrzosek"


def _fact(ledger, *cols: str) -> DataFrame:
    return ledger[FACT].select(*cols)


# --- totals -----------------------------------------------------------------

CATEGORY_TOTALS_SQL = """
SELECT c.category_name, CAST(SUM(t.transaction_value) AS DECIMAL(19,2)) AS sum_of_transaction_value
FROM ledger_transactions t JOIN transaction_category c ON c.id_trans_cat = t.id_trans_cat
GROUP BY c.category_name
"""


def category_totals(ledger) -> DataFrame:
    """Total value per category name over all transaction types."""
    facts = _fact(ledger, "id_trans_cat", "transaction_value")
    joined = J.join_dimension(facts, J.category_names(ledger), "id_trans_cat")
    return A.sum_by(joined, ["category_name"], "transaction_value", "sum_of_transaction_value")


CATEGORY_SPEND_SQL = """
SELECT c.category_name, CAST(SUM(t.transaction_value) AS DECIMAL(19,2)) AS sum_of_expenses
FROM ledger_transactions t
JOIN transaction_category c ON c.id_trans_cat = t.id_trans_cat
JOIN transaction_bank_accounts a ON a.id_trans_ba = t.id_trans_ba
WHERE c.category_name = 'ROZRYWKA' AND a.bank_account_name = 'Konto wspólne - Marta i Kuba'
  AND t.transaction_date >= DATE '2020-01-01' AND t.transaction_date < DATE '2021-01-01'
GROUP BY c.category_name
"""


def category_spend(ledger, category: str = "ROZRYWKA", account: str = SHARED_ACCOUNT, year: int = 2020) -> DataFrame:
    """One category's total for one bank account in one calendar year (no type filter)."""
    cats = J.category_names(ledger).where(F.col("category_name") == category)
    accts = ledger["transaction_bank_accounts"].select("id_trans_ba", "bank_account_name")
    accts = accts.where(F.col("bank_account_name") == account).select("id_trans_ba")
    facts = _fact(ledger, "id_trans_cat", "id_trans_ba", "transaction_date", "transaction_value")
    facts = facts.where(D.in_year("transaction_date", year))
    joined = J.join_dimension(J.join_dimension(facts, cats, "id_trans_cat"), accts, "id_trans_ba")
    return A.sum_by(joined, ["category_name"], "transaction_value", "sum_of_expenses")


SUBCATEGORY_TOTALS_SQL = """
SELECT c.category_name, s.subcategory_name,
       CAST(SUM(t.transaction_value) AS DECIMAL(19,2)) AS sum_of_transaction_value,
       COUNT(*) AS transactions
FROM ledger_transactions t
JOIN transaction_category c ON c.id_trans_cat = t.id_trans_cat
JOIN transaction_subcategory s ON s.id_trans_subcat = t.id_trans_subcat AND s.id_trans_cat = t.id_trans_cat
GROUP BY c.category_name, s.subcategory_name
"""


def subcategory_totals(ledger) -> DataFrame:
    """Total value and count per (category name, subcategory name)."""
    facts = _fact(ledger, "id_trans_cat", "id_trans_subcat", "transaction_value")
    joined = J.with_category_pair(facts, ledger)
    return A.sum_by(
        joined, ["category_name", "subcategory_name"], "transaction_value", "sum_of_transaction_value", "transactions"
    )


YEARLY_TOTALS_BY_TYPE_SQL = """
SELECT CAST(year(t.transaction_date) AS INTEGER) AS transaction_year, y.transaction_type_name,
       CAST(SUM(t.transaction_value) AS DECIMAL(19,2)) AS sum_transactions_value, COUNT(*) AS transactions
FROM ledger_transactions t JOIN transaction_type y ON y.id_trans_type = t.id_trans_type
GROUP BY 1, 2
"""


def yearly_totals_by_type(ledger) -> DataFrame:
    """Total value and count per calendar year (NULL dates form the NULL year) and type name."""
    facts = _fact(ledger, "id_trans_type", "transaction_date", "transaction_value")
    joined = J.join_dimension(facts, J.type_names(ledger), "id_trans_type")
    joined = joined.withColumn("transaction_year", D.calendar_year("transaction_date"))
    return A.sum_by(
        joined,
        ["transaction_year", "transaction_type_name"],
        "transaction_value",
        "sum_transactions_value",
        "transactions",
    )


OWNER_MONTHLY_CATEGORY_SPEND_SQL = """
SELECT a.id_ba_own, o.owner_name,
       CAST(year(t.transaction_date) AS INTEGER) AS transaction_year,
       CAST(month(t.transaction_date) AS INTEGER) AS transaction_month,
       c.category_name,
       CAST(SUM(t.transaction_value) AS DECIMAL(19,2)) AS sum_of_transaction_value,
       COUNT(*) AS transactions
FROM ledger_transactions t
JOIN transaction_category c ON c.id_trans_cat = t.id_trans_cat
JOIN transaction_bank_accounts a ON a.id_trans_ba = t.id_trans_ba
JOIN bank_account_owner o ON o.id_ba_own = a.id_ba_own
WHERE t.transaction_date IS NOT NULL
GROUP BY a.id_ba_own, o.owner_name, 3, 4, c.category_name
"""


def _tasks_for_facts(ledger) -> int:
    """A number of tasks that grows with the facts, so that a task's share of their sums does not."""
    return ledger[FACT].count() // FACTS_PER_TASK + 1


def owner_monthly_category_spend(ledger) -> DataFrame:
    """Monthly total and count per owner (by id) and category name, over all the owner's accounts.

    Facts are summed by account first.  So an account meets its owner with one row
    per month and category, however many facts it has.  The number of tasks that
    join and sum these follows that of the facts.
    """
    owners = ledger["bank_account_owner"].select("id_ba_own", "owner_name")
    accts = ledger["transaction_bank_accounts"].select("id_trans_ba", "id_ba_own")
    acct_owner = J.join_dimension(accts, owners, "id_ba_own")
    facts = _fact(ledger, "id_trans_cat", "id_trans_ba", "transaction_date", "transaction_value")
    facts = facts.where(F.col("transaction_date").isNotNull() & F.col("id_trans_ba").isNotNull())
    joined = J.join_dimension(facts, J.category_names(ledger), "id_trans_cat")
    joined = joined.withColumns(
        {
            "transaction_year": D.calendar_year("transaction_date"),
            "transaction_month": F.month("transaction_date").cast("int"),
        }
    )
    month = ["transaction_year", "transaction_month", "category_name"]
    per_account = A.sum_by(joined, ["id_trans_ba", *month], "transaction_value", "account_value", "account_transactions")
    tasks = _tasks_for_facts(ledger)
    owned = J.join_dimension(per_account.repartition(tasks, "id_trans_ba"), acct_owner, "id_trans_ba")
    return owned.repartition(tasks, "id_ba_own", "owner_name", *month).groupBy("id_ba_own", "owner_name", *month).agg(
        F.sum("account_value").cast("decimal(19,2)").alias("sum_of_transaction_value"),
        F.sum("account_transactions").alias("transactions"),
    )


# --- rollups ----------------------------------------------------------------


def _period_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "year": D.calendar_year("transaction_date"),
            "year_and_quarter": D.year_quarter_label("transaction_date"),
            "year_and_month": D.year_month_label("transaction_date"),
        }
    )


PERIOD_ROLLUP_SQL = """
WITH f AS (
  SELECT CAST(year(t.transaction_date) AS INTEGER) AS year,
         CAST(year(t.transaction_date) AS VARCHAR) || '_' || CAST(quarter(t.transaction_date) AS VARCHAR) AS year_and_quarter,
         CAST(year(t.transaction_date) AS VARCHAR) || '_' || CAST(month(t.transaction_date) AS VARCHAR) AS year_and_month,
         t.transaction_value
  FROM ledger_transactions t
  JOIN transaction_type y ON y.id_trans_type = t.id_trans_type
  JOIN transaction_bank_accounts a ON a.id_trans_ba = t.id_trans_ba
  WHERE y.transaction_type_name = 'wydatek' AND a.bank_account_name = 'Konto wspólne - Marta i Kuba'
    AND t.transaction_date >= DATE '2019-01-01' AND t.transaction_date < DATE '2020-01-01'
)
SELECT year, year_and_quarter, year_and_month, CAST(SUM(transaction_value) AS DECIMAL(19,2)) AS sum
FROM f GROUP BY ROLLUP (year, year_and_quarter, year_and_month)
ORDER BY year_and_quarter NULLS LAST
"""


def period_rollup(
    ledger, account: str = SHARED_ACCOUNT, type_name: str = EXPENSE_TYPE, year: int = 2019
) -> DataFrame:
    """Month, quarter, year and grand totals of one account's facts of one type in one year.

    Sorted by the quarter label, NULLs last.  With no facts the result is the
    single grand-total row with a NULL sum.
    """
    types = J.type_names(ledger).where(F.col("transaction_type_name") == type_name).select("id_trans_type")
    accts = ledger["transaction_bank_accounts"].where(F.col("bank_account_name") == account).select("id_trans_ba")
    facts = _fact(ledger, "id_trans_type", "id_trans_ba", "transaction_date", "transaction_value")
    facts = facts.where(D.in_year("transaction_date", year))
    joined = J.join_dimension(J.join_dimension(facts, types, "id_trans_type"), accts, "id_trans_ba")
    rolled = A.rollup_sum(
        _period_columns(joined).select("year", "year_and_quarter", "year_and_month", "transaction_value"),
        ["year", "year_and_quarter", "year_and_month"],
        "transaction_value",
        total_on_empty=True,
    )
    return rolled.orderBy(F.asc_nulls_last("year_and_quarter"))


CATEGORY_PERIOD_ROLLUP_SQL = """
WITH f AS (
  SELECT c.category_name, CAST(year(t.transaction_date) AS INTEGER) AS year,
         CAST(year(t.transaction_date) AS VARCHAR) || '_' || CAST(quarter(t.transaction_date) AS VARCHAR) AS year_and_quarter,
         CAST(year(t.transaction_date) AS VARCHAR) || '_' || CAST(month(t.transaction_date) AS VARCHAR) AS year_and_month,
         t.transaction_value
  FROM ledger_transactions t JOIN transaction_category c ON c.id_trans_cat = t.id_trans_cat
  WHERE t.transaction_date IS NOT NULL
)
SELECT category_name, year, year_and_quarter, year_and_month, CAST(SUM(transaction_value) AS DECIMAL(19,2)) AS sum
FROM f GROUP BY ROLLUP (category_name, year, year_and_quarter, year_and_month)
"""


def category_period_rollup(ledger) -> DataFrame:
    """Monthly, quarterly, yearly, per-category and overall totals per category name."""
    facts = _fact(ledger, "id_trans_cat", "transaction_date", "transaction_value")
    facts = facts.where(F.col("transaction_date").isNotNull())
    joined = J.join_dimension(facts, J.category_names(ledger), "id_trans_cat")
    return A.rollup_sum(
        _period_columns(joined),
        ["category_name", "year", "year_and_quarter", "year_and_month"],
        "transaction_value",
    )


PERIOD_ROLLUP_ALL_ACCOUNTS_SQL = """
WITH f AS (
  SELECT t.id_trans_ba, CAST(year(t.transaction_date) AS INTEGER) AS year,
         CAST(year(t.transaction_date) AS VARCHAR) || '_' || CAST(quarter(t.transaction_date) AS VARCHAR) AS year_and_quarter,
         CAST(year(t.transaction_date) AS VARCHAR) || '_' || CAST(month(t.transaction_date) AS VARCHAR) AS year_and_month,
         t.transaction_value
  FROM ledger_transactions t
  JOIN transaction_type y ON y.id_trans_type = t.id_trans_type
  JOIN transaction_bank_accounts a ON a.id_trans_ba = t.id_trans_ba
  WHERE y.transaction_type_name = 'wydatek' AND t.transaction_date IS NOT NULL
)
SELECT id_trans_ba, year, year_and_quarter, year_and_month, CAST(SUM(transaction_value) AS DECIMAL(19,2)) AS sum
FROM f GROUP BY ROLLUP (id_trans_ba, year, year_and_quarter, year_and_month)
"""


def period_rollup_all_accounts(ledger, type_name: str = EXPENSE_TYPE) -> DataFrame:
    """Month, quarter, year, account and grand totals of one type for every account at once."""
    types = J.type_names(ledger).where(F.col("transaction_type_name") == type_name).select("id_trans_type")
    accts = ledger["transaction_bank_accounts"].select("id_trans_ba")
    facts = _fact(ledger, "id_trans_type", "id_trans_ba", "transaction_date", "transaction_value")
    facts = facts.where(F.col("transaction_date").isNotNull())
    joined = J.join_dimension(J.join_dimension(facts, types, "id_trans_type"), accts, "id_trans_ba")
    return A.rollup_sum(
        _period_columns(joined).select("id_trans_ba", "year", "year_and_quarter", "year_and_month", "transaction_value"),
        ["id_trans_ba", "year", "year_and_quarter", "year_and_month"],
        "transaction_value",
    )


# --- year over year -----------------------------------------------------------

YEAR_OVER_YEAR_SQL = """
WITH y AS (
  SELECT CAST(year(t.transaction_date) AS INTEGER) AS transaction_year,
         CAST(SUM(t.transaction_value) AS DECIMAL(19,2)) AS sum_transactions_value
  FROM ledger_transactions t
  JOIN transaction_type ty ON ty.id_trans_type = t.id_trans_type
  JOIN transaction_bank_accounts a ON a.id_trans_ba = t.id_trans_ba
  JOIN bank_account_types b ON b.id_ba_type = a.id_ba_type
  WHERE ty.transaction_type_name = 'wydatek' AND b.ba_type = 'Konto wspólne'
    AND t.transaction_date >= DATE '2015-01-01'
  GROUP BY 1
), p AS (
  SELECT *, lag(sum_transactions_value) OVER (ORDER BY transaction_year) AS previous_year_expenses FROM y
)
SELECT transaction_year, sum_transactions_value, previous_year_expenses,
       CAST(previous_year_expenses - sum_transactions_value AS DECIMAL(20,2)) AS balance
FROM p
"""


def year_over_year(
    ledger, account_type: str = SHARED_ACCOUNT_TYPE, type_name: str = EXPENSE_TYPE, from_year: int = 2015
) -> DataFrame:
    """Yearly totals of one type on accounts of one account type, with the previous year's.

    "Previous" is the nearest earlier year that has data, and ``balance`` is
    previous minus current.
    """
    types = J.type_names(ledger).where(F.col("transaction_type_name") == type_name).select("id_trans_type")
    acct_types = ledger["bank_account_types"].where(F.col("ba_type") == account_type).select("id_ba_type")
    accts = ledger["transaction_bank_accounts"].select("id_trans_ba", "id_ba_type")
    accts = J.join_dimension(accts, acct_types, "id_ba_type").select("id_trans_ba")
    facts = _fact(ledger, "id_trans_type", "id_trans_ba", "transaction_date", "transaction_value")
    facts = facts.where(D.from_year("transaction_date", from_year))
    joined = J.join_dimension(J.join_dimension(facts, types, "id_trans_type"), accts, "id_trans_ba")
    yearly = A.sum_by(
        joined.withColumn("transaction_year", D.calendar_year("transaction_date")),
        ["transaction_year"],
        "transaction_value",
        "sum_transactions_value",
    )
    out = A.with_previous(yearly, "transaction_year", "sum_transactions_value", "previous_year_expenses")
    return out.withColumn("balance", A.difference("previous_year_expenses", "sum_transactions_value"))


YEAR_OVER_YEAR_ALL_ACCOUNT_TYPES_SQL = """
WITH y AS (
  SELECT b.id_ba_type, b.ba_type, CAST(year(t.transaction_date) AS INTEGER) AS transaction_year,
         CAST(SUM(t.transaction_value) AS DECIMAL(19,2)) AS sum_transactions_value
  FROM ledger_transactions t
  JOIN transaction_type ty ON ty.id_trans_type = t.id_trans_type
  JOIN transaction_bank_accounts a ON a.id_trans_ba = t.id_trans_ba
  JOIN bank_account_types b ON b.id_ba_type = a.id_ba_type
  WHERE ty.transaction_type_name = 'wydatek' AND t.transaction_date >= DATE '2015-01-01'
  GROUP BY 1, 2, 3
), p AS (
  SELECT *, lag(sum_transactions_value) OVER (PARTITION BY id_ba_type ORDER BY transaction_year) AS previous_year_expenses FROM y
)
SELECT id_ba_type, ba_type, transaction_year, sum_transactions_value, previous_year_expenses,
       CAST(previous_year_expenses - sum_transactions_value AS DECIMAL(20,2)) AS balance
FROM p
"""


def year_over_year_all_account_types(ledger, type_name: str = EXPENSE_TYPE, from_year: int = 2015) -> DataFrame:
    """Yearly totals of one type per account type, each with its previous year's total."""
    types = J.type_names(ledger).where(F.col("transaction_type_name") == type_name).select("id_trans_type")
    acct_types = ledger["bank_account_types"].select("id_ba_type", "ba_type")
    accts = ledger["transaction_bank_accounts"].select("id_trans_ba", "id_ba_type")
    accts = J.join_dimension(accts, acct_types, "id_ba_type")
    facts = _fact(ledger, "id_trans_type", "id_trans_ba", "transaction_date", "transaction_value")
    facts = facts.where(D.from_year("transaction_date", from_year))
    joined = J.join_dimension(J.join_dimension(facts, types, "id_trans_type"), accts, "id_trans_ba")
    yearly = A.sum_by(
        joined.withColumn("transaction_year", D.calendar_year("transaction_date")),
        ["id_ba_type", "ba_type", "transaction_year"],
        "transaction_value",
        "sum_transactions_value",
    )
    out = A.with_previous(
        yearly, "transaction_year", "sum_transactions_value", "previous_year_expenses", by=["id_ba_type"]
    )
    return out.withColumn("balance", A.difference("previous_year_expenses", "sum_transactions_value"))


# --- gaps between transactions ---------------------------------------------------

NEXT_TRANSACTION_GAP_SQL = """
WITH s AS (
  SELECT t.id_transaction, t.transaction_value, sc.subcategory_name, t.transaction_date
  FROM ledger_transactions t
  JOIN transaction_bank_accounts a ON a.id_trans_ba = t.id_trans_ba
  JOIN transaction_subcategory sc ON sc.id_trans_subcat = t.id_trans_subcat
  WHERE a.bank_account_name = 'Konto wspólne - Marta i Kuba' AND sc.subcategory_name = 'Technologie'
    AND t.transaction_date >= DATE '2020-01-01' AND t.transaction_date < DATE '2020-04-01'
)
SELECT *,
  last_value(transaction_date) OVER w AS next_tech_transaction,
  CAST(date_diff('day', transaction_date, last_value(transaction_date) OVER w) AS INTEGER)
    AS days_since_previous_tech_transactions
FROM s
WINDOW w AS (ORDER BY transaction_date GROUPS BETWEEN CURRENT ROW AND 1 FOLLOWING EXCLUDE CURRENT ROW)
"""


def next_transaction_gap(
    ledger,
    account: str = SHARED_ACCOUNT,
    subcategory: str = "Technologie",
    year: int = 2020,
    quarter: int = 1,
) -> DataFrame:
    """Next later date, and days until it, within one account's subcategory in one quarter."""
    accts = ledger["transaction_bank_accounts"].where(F.col("bank_account_name") == account).select("id_trans_ba")
    subs = (
        ledger["transaction_subcategory"]
        .where(F.col("subcategory_name") == subcategory)
        .select("id_trans_subcat", "subcategory_name")
    )
    facts = _fact(ledger, "id_transaction", "id_trans_ba", "id_trans_subcat", "transaction_date", "transaction_value")
    facts = facts.where(D.in_quarter("transaction_date", year, quarter))
    the_set = J.join_dimension(J.join_dimension(facts, accts, "id_trans_ba"), subs, "id_trans_subcat")
    the_set = the_set.select("id_transaction", "transaction_value", "subcategory_name", "transaction_date")
    out = next_date_gap(
        the_set, "transaction_date", [], "next_tech_transaction", "days_since_previous_tech_transactions"
    )
    return out.select(
        "id_transaction",
        "transaction_value",
        "subcategory_name",
        "transaction_date",
        "next_tech_transaction",
        "days_since_previous_tech_transactions",
    )


NEXT_TRANSACTION_GAP_ALL_SQL = """
WITH s AS (
  SELECT id_transaction, id_trans_ba, id_trans_subcat, transaction_date FROM ledger_transactions
  WHERE id_trans_ba IS NOT NULL AND id_trans_subcat IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT *,
  last_value(transaction_date) OVER w AS next_transaction_date,
  CAST(date_diff('day', transaction_date, last_value(transaction_date) OVER w) AS INTEGER) AS days_until_next
FROM s
WINDOW w AS (PARTITION BY id_trans_ba, id_trans_subcat ORDER BY transaction_date
             GROUPS BETWEEN CURRENT ROW AND 1 FOLLOWING EXCLUDE CURRENT ROW)
"""


def next_transaction_gap_all(ledger) -> DataFrame:
    """For every fact, the next later date of the same account and subcategory."""
    facts = _fact(ledger, "id_transaction", "id_trans_ba", "id_trans_subcat", "transaction_date").where(
        F.col("id_trans_ba").isNotNull()
        & F.col("id_trans_subcat").isNotNull()
        & F.col("transaction_date").isNotNull()
    )
    out = next_date_gap(facts, "transaction_date", ["id_trans_ba", "id_trans_subcat"])
    return out.select(
        "id_transaction",
        "id_trans_ba",
        "id_trans_subcat",
        "transaction_date",
        "next_transaction_date",
        "days_until_next",
    )


# --- listings -------------------------------------------------------------------

CATEGORY_YEAR_LISTING_SQL = """
SELECT c.category_name, t.transaction_date, CAST(year(t.transaction_date) AS INTEGER) AS transaction_year,
       t.transaction_value
FROM ledger_transactions t JOIN transaction_category c ON c.id_trans_cat = t.id_trans_cat
WHERE c.category_name = 'ŻYWNOŚĆ' AND t.transaction_date >= DATE '2015-01-01' AND t.transaction_date < DATE '2016-01-01'
"""


def category_year_listing(ledger, category: str = "ŻYWNOŚĆ", year: int = 2015) -> DataFrame:
    """One category's transactions in one calendar year."""
    cats = J.category_names(ledger).where(F.col("category_name") == category)
    facts = _fact(ledger, "id_trans_cat", "transaction_date", "transaction_value")
    facts = facts.where(D.in_year("transaction_date", year))
    joined = J.join_dimension(facts, cats, "id_trans_cat")
    return joined.select(
        "category_name",
        "transaction_date",
        D.calendar_year("transaction_date").alias("transaction_year"),
        "transaction_value",
    )


def _categorized_listing(ledger, facts: DataFrame, subs: DataFrame) -> DataFrame:
    joined = J.join_dimension(facts, subs, ["id_trans_subcat", "id_trans_cat"])
    joined = J.join_dimension(joined, J.category_names(ledger), "id_trans_cat")
    return joined.select(
        "category_name",
        "subcategory_name",
        "transaction_date",
        D.calendar_year("transaction_date").alias("transaction_year"),
        "transaction_value",
    )


_LISTING_FACT_COLS = ("id_trans_cat", "id_trans_subcat", "transaction_date", "transaction_value")

SUBCATEGORY_LIKE_LISTING_SQL = """
SELECT c.category_name, s.subcategory_name, t.transaction_date,
       CAST(year(t.transaction_date) AS INTEGER) AS transaction_year, t.transaction_value
FROM ledger_transactions t
JOIN transaction_category c ON c.id_trans_cat = t.id_trans_cat
JOIN transaction_subcategory s ON s.id_trans_subcat = t.id_trans_subcat AND s.id_trans_cat = t.id_trans_cat
WHERE s.subcategory_name LIKE '%Jedz%'
"""


def subcategory_like_listing(ledger, pattern: str = "%Jedz%") -> DataFrame:
    """Transactions whose whole subcategory name fits a case-sensitive ``LIKE`` pattern."""
    subs = J.subcategory_names(ledger).where(F.col("subcategory_name").like(pattern))
    return _categorized_listing(ledger, _fact(ledger, *_LISTING_FACT_COLS), subs)


SUBCATEGORY_TEXT_LISTING_SQL = r"""
SELECT c.category_name, s.subcategory_name, t.transaction_date,
       CAST(year(t.transaction_date) AS INTEGER) AS transaction_year, t.transaction_value
FROM ledger_transactions t
JOIN transaction_category c ON c.id_trans_cat = t.id_trans_cat
JOIN transaction_subcategory s ON s.id_trans_subcat = t.id_trans_subcat AND s.id_trans_cat = t.id_trans_cat
WHERE list_has_all(regexp_extract_all(lower(s.subcategory_name), '[\p{L}\p{M}\p{N}]+'), ['technologie'])
"""


def subcategory_text_listing(ledger, query: str = "technologie") -> DataFrame:
    """Transactions whose subcategory name holds every query word as a whole word, any case."""
    subs = J.subcategory_names(ledger).where(contains_all_words("subcategory_name", query, PLAIN_WORD))
    return _categorized_listing(ledger, _fact(ledger, *_LISTING_FACT_COLS), subs)


DATE_RANGE_LISTING_SQL = """
SELECT c.category_name, s.subcategory_name, t.transaction_date,
       CAST(year(t.transaction_date) AS INTEGER) AS transaction_year, t.transaction_value
FROM ledger_transactions t
JOIN transaction_category c ON c.id_trans_cat = t.id_trans_cat
JOIN transaction_subcategory s ON s.id_trans_subcat = t.id_trans_subcat AND s.id_trans_cat = t.id_trans_cat
WHERE t.transaction_date BETWEEN DATE '2016-01-01' AND DATE '2016-04-30'
"""


def date_range_listing(ledger, lo="2016-01-01", hi="2016-04-30", facts: DataFrame | None = None) -> DataFrame:
    """Categorized transactions dated in ``[lo, hi]``.

    ``facts`` may be a range read of the year-partitioned copy (see
    :func:`grosz.sources.storage.scan_partition_range`); the rows are the same.
    """
    src = facts if facts is not None else ledger[FACT]
    src = src.select(*_LISTING_FACT_COLS).where(D.between_dates("transaction_date", lo, hi))
    return _categorized_listing(ledger, src, J.subcategory_names(ledger))


CATEGORY_MISMATCH_ROWS_SQL = """
SELECT t.id_transaction, t.transaction_date, t.id_trans_cat, t.id_trans_subcat, s.id_trans_cat AS subcategory_category
FROM ledger_transactions t JOIN transaction_subcategory s ON s.id_trans_subcat = t.id_trans_subcat
WHERE t.id_trans_cat IS NULL OR s.id_trans_cat IS NULL OR t.id_trans_cat <> s.id_trans_cat
"""


def category_mismatch_rows(ledger) -> DataFrame:
    """Fact rows whose category differs from their subcategory's, which two-key joins drop."""
    subs = ledger["transaction_subcategory"].select(
        "id_trans_subcat", F.col("id_trans_cat").alias("subcategory_category")
    )
    facts = _fact(ledger, "id_transaction", "transaction_date", "id_trans_cat", "id_trans_subcat").where(
        F.col("id_trans_subcat").isNotNull()
    )
    joined = J.join_dimension(facts, subs, "id_trans_subcat")
    bad = (
        F.col("id_trans_cat").isNull()
        | F.col("subcategory_category").isNull()
        | (F.col("id_trans_cat") != F.col("subcategory_category"))
    )
    return joined.where(bad).select(
        "id_transaction", "transaction_date", "id_trans_cat", "id_trans_subcat", "subcategory_category"
    )


# --- labelled statements -----------------------------------------------------------

JOIN_LEDGER_WIDE_SQL = """
SELECT t.id_transaction, t.transaction_date, CAST(year(t.transaction_date) AS INTEGER) AS transaction_year,
       t.transaction_value, t.transaction_description, c.category_name, s.subcategory_name,
       y.transaction_type_name, a.bank_account_name, b.ba_type, o.owner_name
FROM ledger_transactions t
JOIN transaction_category c ON c.id_trans_cat = t.id_trans_cat
JOIN transaction_subcategory s ON s.id_trans_subcat = t.id_trans_subcat AND s.id_trans_cat = t.id_trans_cat
JOIN transaction_type y ON y.id_trans_type = t.id_trans_type
JOIN transaction_bank_accounts a ON a.id_trans_ba = t.id_trans_ba
JOIN bank_account_types b ON b.id_ba_type = a.id_ba_type
JOIN bank_account_owner o ON o.id_ba_own = a.id_ba_own
"""


def labelled_facts(ledger, facts: DataFrame | None = None, owner_filter=None) -> DataFrame:
    """Facts with category, subcategory, type, account, account type and owner names.

    The account side (accounts, their types and owners) is joined first, on
    dimension-sized data, so the fact meets it in a single join.
    """
    src = facts if facts is not None else ledger[FACT]
    accts = J.labelled_accounts(ledger, owner_filter)
    joined = J.join_dimension(src, accts, "id_trans_ba")
    joined = J.with_category_pair(joined, ledger)
    joined = J.join_dimension(joined, J.type_names(ledger), "id_trans_type")
    return joined.withColumn("transaction_year", D.calendar_year("transaction_date"))


def join_ledger_wide(ledger) -> DataFrame:
    """Every surviving fact labelled with all six dimension names."""
    return labelled_facts(ledger).select(
        "id_transaction",
        "transaction_date",
        "transaction_year",
        "transaction_value",
        "transaction_description",
        "category_name",
        "subcategory_name",
        "transaction_type_name",
        "bank_account_name",
        "ba_type",
        "owner_name",
    )


STATEMENT_COLUMNS = (
    "owner_name",
    "category_name",
    "subcategory_name",
    "transaction_type_name",
    "transaction_date",
    "transaction_year",
    "transaction_value",
    "ba_type",
)

OWNER_STATEMENT_SQL = """
SELECT o.owner_name, c.category_name, s.subcategory_name, y.transaction_type_name, t.transaction_date,
       CAST(year(t.transaction_date) AS INTEGER) AS transaction_year, t.transaction_value, b.ba_type
FROM ledger_transactions t
JOIN transaction_category c ON c.id_trans_cat = t.id_trans_cat
JOIN transaction_subcategory s ON s.id_trans_subcat = t.id_trans_subcat AND s.id_trans_cat = t.id_trans_cat
JOIN transaction_type y ON y.id_trans_type = t.id_trans_type
JOIN transaction_bank_accounts a ON a.id_trans_ba = t.id_trans_ba
JOIN bank_account_types b ON b.id_ba_type = a.id_ba_type
JOIN bank_account_owner o ON o.id_ba_own = a.id_ba_own
WHERE o.owner_name = 'Marta Wrzosek' AND t.transaction_date >= DATE '2016-01-01' AND t.transaction_date < DATE '2017-01-01'
"""


def owner_statement(ledger, owner: str = OWNER, year: int = 2016) -> DataFrame:
    """One owner's fully labelled transactions for a calendar year.

    The owner filter runs on the owners table, so only that owner's accounts
    (a handful of rows) are broadcast against the year's facts.
    """
    facts = ledger[FACT].where(D.in_year("transaction_date", year))
    out = labelled_facts(ledger, facts, owner_filter=F.col("owner_name") == owner)
    return out.select(*STATEMENT_COLUMNS)


USER_OWNER_PAIRS_SQL = """
SELECT b.id, b.id_user, u.user_login, u.user_name, b.id_ba_own, o.owner_name
FROM users_bank_account_owner b
JOIN users u ON u.id_user = b.id_user
JOIN bank_account_owner o ON o.id_ba_own = b.id_ba_own
"""


def user_owner_pairs(ledger) -> DataFrame:
    """Users paired with the owners they act for, through the many-to-many bridge."""
    bridge = ledger["users_bank_account_owner"].select("id", "id_user", "id_ba_own")
    users = ledger["users"].select("id_user", "user_login", "user_name")
    owners = ledger["bank_account_owner"].select("id_ba_own", "owner_name")
    out = J.join_dimension(J.join_dimension(bridge, users, "id_user"), owners, "id_ba_own")
    return out.select("id", "id_user", "user_login", "user_name", "id_ba_own", "owner_name")


# --- balances and double entries -------------------------------------------------------

ACCOUNT_DAILY_BALANCE_SQL = """
WITH d AS (
  SELECT id_trans_ba, transaction_date, CAST(SUM(transaction_value) AS DECIMAL(19,2)) AS day_total,
         COUNT(*) AS transactions
  FROM (SELECT DISTINCT * FROM ledger_transactions)
  WHERE id_trans_ba IS NOT NULL AND transaction_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT id_trans_ba, transaction_date, day_total, transactions,
       CAST(SUM(day_total) OVER (PARTITION BY id_trans_ba ORDER BY transaction_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(29,2)) AS running_balance
FROM d
"""


def account_daily_balance(ledger) -> DataFrame:
    """Per account and day: the day's total, its count and the running balance since the first day.

    Re-sent copies of a fact (equal id and date) count once, as on a bank statement.
    Facts are summed per (account, day) first, with partial aggregation, so
    the running-sum window holds one row per day of an account; a hot
    account costs its window at most a row per calendar day.  NULL amounts
    are skipped; an all-NULL day adds nothing to the balance.
    """
    facts = _fact(ledger, "id_transaction", "id_trans_ba", "transaction_date", "transaction_value").where(
        F.col("id_trans_ba").isNotNull() & F.col("transaction_date").isNotNull()
    )
    facts = facts.dropDuplicates(["id_transaction", "transaction_date"])
    daily = A.sum_by(facts, ["id_trans_ba", "transaction_date"], "transaction_value", "day_total", "transactions")
    w = Window.partitionBy("id_trans_ba").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_balance", F.sum(F.col("day_total").cast("decimal(29,2)")).over(w))


SUSPECTED_DOUBLE_ENTRIES_SQL = r"""
SELECT id_trans_ba, transaction_date, transaction_value,
       lower(trim(regexp_replace(transaction_description, '\s+', ' ', 'g'))) AS description_key,
       COUNT(*) AS entries, COUNT(DISTINCT id_transaction) AS distinct_ids,
       min(id_transaction) AS first_id, max(id_transaction) AS last_id
FROM ledger_transactions
WHERE id_trans_ba IS NOT NULL AND transaction_date IS NOT NULL AND transaction_value IS NOT NULL
  AND transaction_description IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING COUNT(DISTINCT id_transaction) > 1
"""


def suspected_double_entries(ledger) -> DataFrame:
    """Groups of facts with the same account, day, amount and description (case and spacing aside).

    Only groups whose rows carry more than one transaction id are listed:
    exact re-sent copies share an id and are not double entries.  Each group
    is one row with its size and id range, never the pairs inside it.
    """
    facts = _fact(ledger, "id_transaction", "id_trans_ba", "transaction_date", "transaction_value", "transaction_description")
    facts = facts.where(
        F.col("id_trans_ba").isNotNull()
        & F.col("transaction_date").isNotNull()
        & F.col("transaction_value").isNotNull()
        & F.col("transaction_description").isNotNull()
    )
    key = F.lower(F.trim(F.regexp_replace("transaction_description", r"\s+", " ")))
    grouped = facts.groupBy("id_trans_ba", "transaction_date", "transaction_value", key.alias("description_key")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("id_transaction").alias("distinct_ids"),
        F.min("id_transaction").alias("first_id"),
        F.max("id_transaction").alias("last_id"),
    )
    return grouped.where(F.col("distinct_ids") > 1)


def payee_key(description) -> "F.Column":
    """A description reduced to its payee: lower case, digit runs removed, spacing collapsed."""
    c = F.col(description) if isinstance(description, str) else description
    no_digits = F.regexp_replace(F.lower(c), r"[0-9]+", " ")
    return F.trim(F.regexp_replace(no_digits, r"\s+", " "))


def recurring_payments(ledger, min_months: int = 10, accuracy: int = 10_000) -> DataFrame:
    """Payees paid from one account in at least ``min_months`` months of a calendar year.

    Only facts of the expense type count, so neither income nor own transfers
    look like a subscription; the sign of an amount is not reliable.

    One row per (account, payee, year) that qualifies: the number of months
    with a charge, the number of payments, their total and a typical amount
    (approximate median).  Counting months per group is a partial aggregate
    over (account, payee, year, month) first, so a busy account or a common
    payee never gathers its rows in one task; the median is a mergeable
    sketch.
    """
    expenses = J.type_names(ledger).where(F.col("transaction_type_name") == EXPENSE_TYPE).select("id_trans_type")
    facts = _fact(
        ledger, "id_trans_type", "id_trans_ba", "transaction_date", "transaction_value", "transaction_description"
    )
    facts = J.join_dimension(facts, expenses, "id_trans_type").where(
        F.col("id_trans_ba").isNotNull()
        & F.col("transaction_date").isNotNull()
        & F.col("transaction_value").isNotNull()
        & F.col("transaction_description").isNotNull()
    )
    keyed = facts.select(
        "id_trans_ba",
        payee_key("transaction_description").alias("payee"),
        D.calendar_year("transaction_date").alias("transaction_year"),
        F.month("transaction_date").alias("_month"),
        "transaction_value",
    ).where(F.col("payee") != "")
    per_year = keyed.groupBy("id_trans_ba", "payee", "transaction_year").agg(
        F.countDistinct("_month").alias("months_charged"),
        F.count(F.lit(1)).alias("payments"),
        F.sum("transaction_value").alias("total_value"),
        F.percentile_approx(F.col("transaction_value").cast("double"), 0.5, accuracy).alias("typical_amount"),
    )
    return per_year.where(F.col("months_charged") >= min_months)


PAYEE_CATEGORY_MIX_SQL = r"""
WITH f AS (
  SELECT trim(regexp_replace(regexp_replace(lower(t.transaction_description), '[0-9]+', ' ', 'g'), '\s+', ' ', 'g')) AS payee,
         c.category_name
  FROM ledger_transactions t JOIN transaction_category c ON c.id_trans_cat = t.id_trans_cat
  WHERE t.transaction_description IS NOT NULL AND c.id_trans_cat <> -1
), g AS (
  SELECT payee, category_name, COUNT(*) AS transactions FROM f WHERE payee <> '' GROUP BY 1, 2
), w AS (
  SELECT *, SUM(transactions) OVER (PARTITION BY payee) AS payee_transactions,
         COUNT(*) OVER (PARTITION BY payee) AS categories FROM g
)
SELECT payee, category_name, transactions, CAST(payee_transactions AS BIGINT) AS payee_transactions,
       CAST(transactions AS DOUBLE) / payee_transactions AS share
FROM w WHERE categories > 1
"""


def payee_category_mix(ledger) -> DataFrame:
    """Payees filed under more than one category name, with each category's share of their facts.

    Facts of the unknown category are not filed yet, so they are left out.
    Facts are counted per (payee, category name) first; the per-payee window
    then holds at most one row per category, however common the payee.
    """
    facts = _fact(ledger, "id_trans_cat", "transaction_description")
    facts = facts.where(F.col("transaction_description").isNotNull() & (F.col("id_trans_cat") != UNKNOWN_KEY))
    joined = J.join_dimension(facts, J.category_names(ledger), "id_trans_cat")
    keyed = joined.select(payee_key("transaction_description").alias("payee"), "category_name").where(F.col("payee") != "")
    counted = keyed.groupBy("payee", "category_name").agg(F.count(F.lit(1)).alias("transactions"))
    per_payee = Window.partitionBy("payee")
    mixed = counted.withColumns(
        {
            "payee_transactions": F.sum("transactions").over(per_payee).cast("bigint"),
            "_categories": F.count(F.lit(1)).over(per_payee),
        }
    ).where(F.col("_categories") > 1)
    return mixed.select(
        "payee",
        "category_name",
        "transactions",
        "payee_transactions",
        (F.col("transactions") / F.col("payee_transactions")).alias("share"),
    )


OWNER_SPEND_VS_TRAILING_YEAR_SQL = """
WITH m AS (
  SELECT a.id_ba_own, o.owner_name, c.category_name,
         CAST(year(t.transaction_date) AS INTEGER) AS transaction_year,
         CAST(month(t.transaction_date) AS INTEGER) AS transaction_month,
         CAST(SUM(t.transaction_value) AS DECIMAL(19,2)) AS sum_of_transaction_value
  FROM ledger_transactions t
  JOIN transaction_category c ON c.id_trans_cat = t.id_trans_cat
  JOIN transaction_bank_accounts a ON a.id_trans_ba = t.id_trans_ba
  JOIN bank_account_owner o ON o.id_ba_own = a.id_ba_own
  WHERE t.transaction_date IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
), w AS (
  SELECT *,
    sum(sum_of_transaction_value) OVER p / 12 AS trailing_average,
    count(sum_of_transaction_value) OVER p AS trailing_months
  FROM m
  WINDOW p AS (PARTITION BY id_ba_own, owner_name, category_name ORDER BY transaction_year * 12 + transaction_month
               RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT id_ba_own, owner_name, category_name, transaction_year, transaction_month, sum_of_transaction_value,
       CAST(trailing_average AS DOUBLE) AS trailing_average, trailing_months,
       CAST(sum_of_transaction_value AS DOUBLE) - CAST(trailing_average AS DOUBLE) AS difference
FROM w
"""


def owner_spend_vs_trailing_year(ledger) -> DataFrame:
    """Each owner's monthly total per category next to the average of the 12 calendar months before it.

    The ledger holds no budgets, so the owner's own trailing year serves as
    the reference: ``trailing_average`` is a twelfth of the total of the
    previous 12 calendar months, so a month without facts counts as zero
    (``trailing_months`` of them have facts; NULL when none has), and
    ``difference`` is this month minus that average.
    Monthly totals come first (partial aggregation), so the window holds one
    row per month of an (owner, category), at most 84 over seven years.
    """
    series = ["id_ba_own", "owner_name", "category_name"]
    monthly = owner_monthly_category_spend(ledger).drop("transactions").repartition(_tasks_for_facts(ledger), *series)
    month_index = F.col("transaction_year") * 12 + F.col("transaction_month")
    trailing = Window.partitionBy(*series).orderBy(month_index).rangeBetween(-12, -1)
    value = F.col("sum_of_transaction_value")
    out = monthly.withColumns(
        {
            "trailing_average": F.sum(value.cast("double")).over(trailing) / 12,
            "trailing_months": F.count(value).over(trailing),
        }
    )
    return out.select(
        "id_ba_own",
        "owner_name",
        "category_name",
        "transaction_year",
        "transaction_month",
        "sum_of_transaction_value",
        "trailing_average",
        "trailing_months",
        (value.cast("double") - F.col("trailing_average")).alias("difference"),
    )
