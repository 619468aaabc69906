"""Connected components of an edge list by minimum-label propagation with
pointer jumping.

Every vertex starts with its own label.  Each round, a vertex first takes
the smallest label among itself and its neighbours, then jumps: it takes the
label of the vertex its label names, if that is smaller.  Labels are always
vertices of the same component and only decrease, so at the fixed point
every vertex holds its component's smallest vertex.  The jump lets the
minimum travel along chains geometrically, so a chain of n sites settles in
about log n rounds instead of n.

Each round is two joins and a grouped minimum over three shuffles; labels are
checkpointed to the session's checkpoint directory every round, which keeps the
plan small and lets a lost executor recompute only one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    ``vertices`` has column ``id``; ``edges`` has columns ``a`` and ``b``
    (undirected).  Ids must be orderable.  Returns (id, component).
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).cache()
    labels = vertices.select("id", F.col("id").alias("label"))
    while True:
        offered = both.join(labels.select(F.col("id").alias("b"), "label"), "b").select(
            F.col("a").alias("id"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("before")
        )
        own = labels.select("id", "label", F.col("label").alias("before"))
        # A vertex that only edges name has no label of its own and gets none.
        spread = own.unionByName(offered).groupBy("id").agg(F.min("label").alias("label"), F.max("before").alias("before")).where("before is not null")
        hop = spread.select(F.col("id").alias("__via"), F.col("label").alias("__hop"))
        labels = (
            spread.join(hop, spread["label"] == hop["__via"], "left")
            .select("id", F.least("label", F.coalesce("__hop", "label")).alias("label"), "before")
            .checkpoint(eager=True)
        )
        if labels.where("label != before").isEmpty():
            break
    both.unpersist()
    return labels.select("id", F.col("label").alias("component"))
