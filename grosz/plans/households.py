"""Households: users and account owners linked through the user-owner bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grosz.operators.graph import connected_components

# Users and owners share one vertex space: owner k is 2k, user k is 2k + 1.


def _owner_vertex(c) -> F.Column:
    return F.col(c) * 2


def _user_vertex(c) -> F.Column:
    return F.col(c) * 2 + 1


def household_components(ledger) -> DataFrame:
    """One row per user and owner: its household (smallest owner id in it, or NULL) and size.

    Edges are bridge rows whose user and owner both exist.
    """
    users = ledger["users"].select(F.col("id_user").alias("node_id")).distinct()
    owners = ledger["bank_account_owner"].select(F.col("id_ba_own").alias("node_id")).distinct()
    nodes = users.select(F.lit("user").alias("node_type"), "node_id", _user_vertex("node_id").alias("id")).unionByName(
        owners.select(F.lit("owner").alias("node_type"), "node_id", _owner_vertex("node_id").alias("id"))
    )
    bridge = ledger["users_bank_account_owner"].select("id_user", "id_ba_own")
    bridge = bridge.join(users.withColumnRenamed("node_id", "id_user"), "id_user", "left_semi")
    bridge = bridge.join(owners.withColumnRenamed("node_id", "id_ba_own"), "id_ba_own", "left_semi")
    edges = bridge.select(_user_vertex("id_user").alias("src"), _owner_vertex("id_ba_own").alias("dst"))
    labels = connected_components(nodes.select("id"), edges)
    labelled = nodes.join(labels, "id")
    per_household = labelled.groupBy("component").agg(
        F.min(F.when(F.col("node_type") == "owner", F.col("node_id"))).alias("household_id"),
        F.count(F.lit(1)).alias("household_size"),
    )
    return labelled.join(per_household, "component").select(
        "node_type", "node_id", "household_id", F.col("household_size").cast("bigint")
    )
