"""Connected components of a graph held as DataFrames.

Minimum-label propagation with pointer jumping: every round, each vertex
takes the smallest label among itself and its neighbours, then jumps to the
label of its label, which halves the remaining distance along chains.  A
round is two joins and one grouped ``min`` (partial aggregation, so a hub
vertex with many edges receives one partial minimum per task).  Each round's
labels are checkpointed to the shared folder to cut the growing lineage, and
the loop ends when a round changes no label; only that count reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grosz.sources.storage import checkpointed


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Label each vertex (``id``) with the smallest vertex id of its component (``component``).

    ``edges`` has columns ``src`` and ``dst``; direction is ignored.  Labels
    only ever decrease, so the loop always settles; ``max_rounds`` may bound
    it, and then raises rather than return unsettled labels.
    """
    both = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
        .transform(checkpointed)
    )
    labels = vertices.select("id", F.col("id").alias("component")).distinct().transform(checkpointed)
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        sent = both.join(labels, both.src == labels.id).select(F.col("dst").alias("id"), "component")
        merged = labels.unionByName(sent).groupBy("id").agg(F.min("component").alias("component"))
        hop = merged.select(F.col("id").alias("_via"), F.col("component").alias("_next"))
        jumped = (
            merged.join(hop, merged.component == hop._via, "left")
            .select("id", F.least("component", F.coalesce("_next", "component")).alias("component"))
            .transform(checkpointed)
        )
        changed = (
            jumped.join(labels.withColumnRenamed("component", "_old"), "id")
            .where(F.col("component") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
