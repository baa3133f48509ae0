"""Substring search through posting lists finds what a plain search finds, while the ledger grows."""

import os

import pytest

import edge_ledger
from grosz.plans import postings
from grosz.schema import FACT, TRANSACTIONS
from grosz.sources.manifest import adopt, commit, read_manifest, write_part


def add(spark, home, *texts):
    """Append made-up facts with these ids and descriptions."""
    rows = [edge_ledger.fact_row((key, 1, 1, 1, 2, 1, "2020-01-01", "-1.00", text)) for key, text in texts]
    part = write_part(spark.createDataFrame(rows, TRANSACTIONS.schema), home, FACT)
    commit(spark, read_manifest(spark, home), append={FACT: part})


@pytest.fixture
def home(spark, scratch):
    home = os.path.join(scratch, "home")
    adopt(spark, home, edge_ledger.store(edge_ledger.build(spark), os.path.join(scratch, "base")))
    return home


def test_descriptions_are_shuffled_and_not_their_trigrams(spark):
    facts = spark.createDataFrame([(1, "Kasztan"), (70_000, "kasztan"), (3, "Kasztan")], "id_transaction long, transaction_description string")
    lists = postings.posting_lists(facts)
    plan = lists._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
    assert {(r.id_range, *r.places) for r in lists.where("trigram = 'kas'").collect()} == {(0, 1, 3), (1, 70_000 - 65_536)}
