"""Erasing users who left a shared ledger, with the owners, accounts and transactions that only they could reach."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grosz.operators.constraints import union_all
from grosz.operators.joins import join_dimension
from grosz.plans.key_filters import FILTERS
from grosz.plans.loading import ACCEPTED, MONTH_TOTALS, REGISTERED, REGISTERED_SCHEMA, month_totals
from grosz.plans.merging import write_years
from grosz.plans.postings import POSTINGS
from grosz.plans.repair import CHANGES
from grosz.plans.statements import STATEMENTS, TOTALS
from grosz.schema import ALL_TABLES, BRIDGE, FACT, IMPORTS, TRANSACTIONS, UNKNOWN_KEY
from grosz.sources.manifest import commit, write_part
from grosz.sources.storage import checkpointed
from grosz.sources.tables import Ledger, load_ledger, read_declared

OWNER, USER, ACCOUNT, TYPE = "id_ba_own", "id_user", "id_trans_ba", "id_ba_type"
REPLACEMENTS = {USER: None, TYPE: UNKNOWN_KEY}


@dataclass(frozen=True)
class Rule:
    """Columns that name an erased key: a row goes with those in ``removed_by``, and loses those in ``cleared``."""

    removed_by: dict[str, str]
    cleared: dict[str, str] = field(default_factory=dict)


RULES = {
    "users": Rule({USER: USER}),
    "bank_account_owner": Rule({OWNER: OWNER}),
    BRIDGE: Rule({OWNER: OWNER, USER: USER}),
    "bank_account_types": Rule({OWNER: OWNER}),
    "transaction_bank_accounts": Rule({OWNER: OWNER}, {TYPE: TYPE}),
    FACT: Rule({ACCOUNT: ACCOUNT}, {USER: USER}),
    IMPORTS: Rule({ACCOUNT: ACCOUNT}, {USER: USER}),
    "budgets": Rule({OWNER: OWNER}),
    "dimension_inserts": Rule({OWNER: OWNER}, {TYPE: TYPE}),
}
# Logs that repeat what the tables hold.
LOG_RULES = {
    ACCEPTED: Rule({ACCOUNT: ACCOUNT}, {USER: USER}),
    CHANGES: Rule({f"old_{ACCOUNT}": ACCOUNT, f"new_{ACCOUNT}": ACCOUNT}, {f"old_{USER}": USER, f"new_{USER}": USER}),
}
# Tables that their own jobs make anew from the others.
DERIVED = (STATEMENTS, TOTALS, POSTINGS, FILTERS)


def departed_keys(ledger: Ledger) -> dict[str, DataFrame]:
    """The keys of the users and owners who left, and of these owners' accounts and account types.

    A user has left who is inactive.  An owner has left whom the bridge pairs with users that exist, if all of those
    have left.  The unknown user and owner never leave.
    """
    left = (~F.col("active") & (F.col(USER) != UNKNOWN_KEY)).alias("left")
    users = ledger["users"].select(USER, left)
    owners = ledger["bank_account_owner"].where(F.col(OWNER) != UNKNOWN_KEY).select(OWNER)
    known = join_dimension(ledger[BRIDGE].select(OWNER, USER), users, USER)
    gone = known.groupBy(OWNER).agg(F.bool_and("left").alias("left")).where("left").select(OWNER)
    gone = checkpointed(gone.join(owners, OWNER, "left_semi"))
    of_gone = lambda table, key: checkpointed(join_dimension(ledger[table].select(OWNER, key), gone, OWNER).select(key).distinct())
    return {
        USER: checkpointed(users.where("left").select(USER).distinct()),
        OWNER: gone,
        ACCOUNT: of_gone("transaction_bank_accounts", ACCOUNT),
        TYPE: of_gone("bank_account_types", TYPE),
    }


def _marked(rows: DataFrame, rule: Rule, keys: dict[str, DataFrame]) -> DataFrame:
    """Add ``_removed`` and ``_changed`` to the rows, and put the replacements into those that change."""
    columns = rows.columns
    for column, kind in (rule.removed_by | rule.cleared).items():
        rows = join_dimension(rows, keys[kind].select(F.col(kind).alias(column), F.lit(True).alias(f"_{column}")), column, "left")
    met = lambda names: reduce(Column.__or__, [F.col(f"_{c}").isNotNull() for c in names], F.lit(False))
    new = {c: F.when(F.col(f"_{c}").isNull(), F.col(c)).otherwise(REPLACEMENTS[kind]).alias(c) for c, kind in rule.cleared.items()}
    removed = met(rule.removed_by)
    return rows.select(
        *[new.get(c, F.col(c)) for c in columns], removed.alias("_removed"), (~removed & met(rule.cleared)).alias("_changed")
    )


def _without_names(log: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """The log of registered rows, which keeps inserts from being repeated, without key and name of the erased ones."""
    tables = {"users": USER, "bank_account_owner": OWNER, "transaction_bank_accounts": ACCOUNT, "bank_account_types": TYPE}
    erased = union_all([keys[k].select(F.lit(t).alias("table_name"), F.col(k).alias("id_value")) for t, k in tables.items()])
    met = join_dimension(log, erased.withColumn("_erased", F.lit(True)), ["table_name", "id_value"], "left")
    kept = {c: F.when(F.col("_erased").isNull(), F.col(c)).alias(c) for c in ("id_value", "name")}
    return met.select(*[kept.get(c, F.col(c)) for c in log.columns])


def erase_departed_users(spark: SparkSession, home: str) -> DataFrame:
    """Erase from the ledger at ``home`` everyone who left; return each table's rows before, removed and changed.

    All tables are written anew and published in one step, so a run that
    fails erases nothing, and one that finds nobody writes nothing.  Logs of
    earlier loads and repairs lose the same rows; statements, posting lists and
    filters go, and their jobs make them anew.  Folders of earlier versions stay
    on disk for those who still read them, and must be deleted afterwards.
    """
    ledger = load_ledger(spark, home)
    before = ledger.manifest
    keys = departed_keys(ledger)

    def rows(table: str) -> DataFrame:
        paths = before.tables[table]
        return read_declared(spark, paths, ALL_TABLES[table]) if table in ALL_TABLES else spark.read.parquet(*paths)

    marked = {t: _marked(rows(t), rule, keys) for t, rule in (RULES | LOG_RULES).items() if t in before.tables}
    counts = checkpointed(
        union_all(
            [
                df.agg(
                    F.count(F.lit(1)).alias("rows_before"),
                    F.count_if("_removed").alias("rows_removed"),
                    F.count_if("_changed").alias("rows_changed"),
                ).select(F.lit(t).alias("table_name"), "*")
                for t, df in marked.items()
                if t in RULES
            ]
        )
    )
    if counts.where("rows_removed + rows_changed > 0").isEmpty():
        return counts

    left = {t: df.where("NOT _removed").drop("_removed", "_changed") for t, df in marked.items()}
    replace = {t: [write_part(df, home, t)] for t, df in left.items() if t != FACT}
    replace[FACT] = write_years(left[FACT], before) or [write_part(left[FACT], home, FACT)]
    if REGISTERED in before.tables:
        log = _without_names(before.read(spark, REGISTERED, REGISTERED_SCHEMA), keys)
        replace[REGISTERED] = [write_part(log, home, REGISTERED)]
    if MONTH_TOTALS in before.tables:
        facts = read_declared(spark, replace[FACT], TRANSACTIONS)
        replace[MONTH_TOTALS] = [write_part(month_totals(facts), home, MONTH_TOTALS)]
    commit(spark, before, replace=replace, drop=[t for t in before.tables if t.split(" from ")[0] in DERIVED])
    return counts


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------------

_CHANGED = {USER: "gone_users", TYPE: "gone_types"}
_KEYS = {USER: "gone_users", OWNER: "gone_owners", ACCOUNT: "gone_accounts"}


def _count_sql(table: str, rule: Rule) -> str:
    removed = " OR ".join(f"coalesce({c} IN (FROM {_KEYS[k]}), false)" for c, k in rule.removed_by.items())
    changed = " OR ".join(f"coalesce({c} IN (FROM {_CHANGED[k]}), false)" for c, k in rule.cleared.items()) or "false"
    return (
        f"SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER ({removed}) AS rows_removed, "
        f"count(*) FILTER (NOT ({removed}) AND ({changed})) AS rows_changed FROM {table}"
    )


ERASE_DEPARTED_USERS_SQL = """
WITH gone_users AS (SELECT id_user FROM users WHERE NOT active AND id_user <> -1),
gone_owners AS (
  SELECT id_ba_own FROM users_bank_account_owner JOIN users USING (id_user) JOIN bank_account_owner USING (id_ba_own)
  WHERE id_ba_own <> -1 GROUP BY 1 HAVING bool_and(id_user IN (FROM gone_users))),
gone_accounts AS (SELECT id_trans_ba FROM transaction_bank_accounts WHERE id_ba_own IN (FROM gone_owners)),
gone_types AS (SELECT id_ba_type FROM bank_account_types WHERE id_ba_own IN (FROM gone_owners))
""" + "\nUNION ALL ".join(_count_sql(t, rule) for t, rule in RULES.items())
