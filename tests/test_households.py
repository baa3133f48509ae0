"""Household groups equal a union-find over the bridge; the predictor clears its accuracy bar."""

import duckdb
from pyspark.sql import functions as F

from grosz.operators.graph import connected_components
from grosz.plans.households import household_components
from grosz.plans.prediction import predict_missing_subcategory
from grosz.sources.tables import load_ledger


def _union_find(users, owners, edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u in users:
        parent[("user", u)] = ("user", u)
    for o in owners:
        parent[("owner", o)] = ("owner", o)
    for u, o in edges:
        if ("user", u) in parent and ("owner", o) in parent:
            a, b = find(("user", u)), find(("owner", o))
            if a != b:
                parent[a] = b
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for g in groups.values():
        owned = [i for t, i in g if t == "owner"]
        for n in g:
            out[n] = (min(owned) if owned else None, len(g))
    return out


def test_households_match_union_find(spark, small):
    got = {(r.node_type, r.node_id): (r.household_id, r.household_size)
           for r in household_components(load_ledger(spark, small)).collect()}
    q = lambda s: [r[0] if len(r) == 1 else r for r in duckdb.sql(s).fetchall()]
    users = q(f"SELECT id_user FROM '{small}/users.parquet'")
    owners = q(f"SELECT id_ba_own FROM '{small}/bank_account_owner.parquet'")
    edges = q(f"SELECT id_user, id_ba_own FROM '{small}/users_bank_account_owner.parquet'")
    assert got == _union_find(users, owners, edges)


def test_long_chain_settles(spark):
    n = 300
    vertices = spark.range(n)
    edges = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = connected_components(vertices, edges)
    assert {r.component for r in labels.collect()} == {0}


def test_prediction_accuracy_on_held_out_facts(spark, data_root, scratch):
    ledger = load_ledger(spark, data_root + "/sf0.01")
    out = predict_missing_subcategory(ledger, scratch + "/p")
    acc = spark.read.parquet(scratch + "/p/accuracy").collect()[0]
    assert acc.held_out > 0 and acc.accuracy >= 0.8
    rows = out.collect()
    assert rows and all(0.0 <= r.confidence <= 1.0 and r.predicted_subcat != -1 for r in rows)
    targets = duckdb.sql(
        f"""SELECT count(*) FROM '{data_root}/sf0.01/ledger_transactions.parquet'
            WHERE (id_trans_subcat IS NULL OR id_trans_subcat = -1)
              AND regexp_matches(transaction_description, '[\\p{{L}}\\p{{N}}]')"""
    ).fetchall()[0][0]
    assert len(rows) == targets
