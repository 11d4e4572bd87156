"""Connected components of a node-key graph, with DataFrames.

Nodes are linked when they share a key (a phone, an id number).  Rather than
materialising node-node edges (all pairs within a shared key), the graph is
kept bipartite: node -> key -> node.  Each round propagates the smallest label
from nodes to keys and back with two map-side-combined aggregates; the label
table is checkpointed every round so lineage stays flat.  Rounds stop when no
label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import materialize


def min_label_components(labels: DataFrame, edges: DataFrame, node_cols: list[str], key_col: str = "key",
                         label_col: str = "label", partitions: int | None = None) -> DataFrame:
    """`labels`: one row per node with its initial label (null = no label of its own;
    labels that are set must be unique, like the lead ids used here).  `edges`: (node
    columns, key).  Returns every node with the smallest label reachable from it
    through shared keys (null when no node of its component has a label).

    Each round moves labels one hop (node -> key -> node) and then jumps: a node also
    takes the current label of the node that owns its label, so a label travels along
    a chain in about log(length) rounds instead of one hop per round.  Labels only ever
    decrease, so the rounds end.

    `partitions` is the most that a table is kept in, for graphs that are small beside the session's shuffle partitions."""

    def compact(df: DataFrame) -> DataFrame:
        return df.coalesce(partitions) if partitions else df

    edges = materialize(compact(edges.select(*node_cols, key_col).filter(F.col(key_col).isNotNull()).distinct()))
    current = materialize(compact(labels.select(*node_cols, label_col)))
    owner_cols = [F.col(c).alias(f"_own_{c}") for c in node_cols]
    owners = materialize(compact(
        labels.filter(F.col(label_col).isNotNull()).select(F.col(label_col).alias("_own_label"), *owner_cols)
    ))
    while True:
        key_label = compact(
            compact(edges.join(current, node_cols)).groupBy(key_col).agg(F.min(label_col).alias("_key_label"))
            .filter(F.col("_key_label").isNotNull())
        )
        reached = compact(compact(edges.join(key_label, key_col)).groupBy(*node_cols).agg(F.min("_key_label").alias("_reached")))
        hop = compact(current.join(reached, node_cols, "left").select(
            *node_cols, F.col(label_col).alias("_old"), F.least(F.col(label_col), F.col("_reached")).alias(label_col)
        ))
        # The owner of each label, with the owner's label after this round's hop.
        owner_now = owners.join(
            hop.select(*[F.col(c).alias(f"_own_{c}") for c in node_cols], F.col(label_col).alias("_own_now")),
            [f"_own_{c}" for c in node_cols],
        ).select("_own_label", "_own_now")
        jumped = hop.join(owner_now, hop[label_col] == owner_now["_own_label"], "left").select(
            *node_cols, "_old", F.least(F.col(label_col), F.col("_own_now")).alias(label_col)
        )
        nxt = materialize(compact(jumped.withColumn("_changed", ~F.col(label_col).eqNullSafe(F.col("_old"))).drop("_old")))
        changed = nxt.filter(F.col("_changed")).limit(1).count()
        current = nxt.drop("_changed")
        if changed == 0:
            break
    return current
