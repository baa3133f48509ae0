"""Inner equality joins of the fact to its dimensions.

Every report joins the large fact to small or medium dimensions.  A
dimension is broadcast only after the size of its files, or else its row
count, has been checked against a bound.  Beyond the bound, the join is left to Spark, where adaptive execution
may still find one side small, and splits a skewed key (account 1 carries a
tenth of all facts) across tasks.  Filters on dimension names run on the dimension
before the join, so the fact is cut by a broadcast hash join against a
handful of keys rather than shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.  Ledger
# dimension rows are ~100-300 bytes, so this keeps a broadcast under ~60 MB.
BROADCAST_MAX_ROWS = 200_000
# Compressed files up to this size hold less than that, and need no count.
BROADCAST_MAX_STORED_BYTES = 8 * 1024 * 1024


def stored_bytes(df: DataFrame) -> int:
    """The size of all files and rows that ``df`` is made from, which takes no job to find."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark the dimension ``dim`` for broadcast if it is small.

    It is when its files are, or else when it has at most ``max_rows`` rows.
    That count stops at the bound.  It reads ``dim``, so it is meant for stored
    dimensions and filters of them, never for facts or what is derived from them.
    """
    small = stored_bytes(dim) <= BROADCAST_MAX_STORED_BYTES or dim.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(dim) if small else dim


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Inner equality join of ``fact`` to ``dim``; NULL keys drop out, -1 joins.

    The dimension is broadcast when small.  Otherwise Spark chooses the join
    when it runs, by the true size of both sides.
    """
    return fact.join(bounded_broadcast(dim, max_rows), on=on, how=how)


def category_names(ledger) -> DataFrame:
    return ledger["transaction_category"].select("id_trans_cat", "category_name")


def subcategory_names(ledger) -> DataFrame:
    return ledger["transaction_subcategory"].select("id_trans_subcat", "id_trans_cat", "subcategory_name")


def type_names(ledger) -> DataFrame:
    return ledger["transaction_type"].select("id_trans_type", "transaction_type_name")


def labelled_accounts(ledger, owner_filter: Column | None = None) -> DataFrame:
    """Accounts with their account type and owner names (dimension-sized).

    The owner is the account's own ``id_ba_own``, not the account type's.
    Both joins are inner: an account whose type or owner is missing drops.
    """
    owners = ledger["bank_account_owner"].select("id_ba_own", "owner_name")
    if owner_filter is not None:
        owners = owners.where(owner_filter)
    accounts = ledger["transaction_bank_accounts"].select(
        "id_trans_ba", "id_ba_own", "id_ba_type", "bank_account_name"
    )
    types = ledger["bank_account_types"].select("id_ba_type", "ba_type")
    labelled = join_dimension(accounts, owners, "id_ba_own")
    labelled = join_dimension(labelled, types, "id_ba_type")
    return labelled.select("id_trans_ba", "bank_account_name", "ba_type", "owner_name", "id_ba_own")


def with_category_pair(facts: DataFrame, ledger) -> DataFrame:
    """Join category on ``id_trans_cat`` and subcategory on both keys.

    A fact whose category is not its subcategory's category drops out.
    """
    facts = join_dimension(facts, category_names(ledger), "id_trans_cat")
    return join_dimension(facts, subcategory_names(ledger), ["id_trans_subcat", "id_trans_cat"])
