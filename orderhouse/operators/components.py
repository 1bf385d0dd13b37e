"""Connected components of a graph held as a table of edges.

While there are more edges than one task can hold, each round moves every
vertex to the neighbour with the smallest pseudo-random priority and rewrites
the edges between the new labels, so a chain of any length shrinks by a constant
share per round.  Edges within the fixed bound ``TASK_EDGES`` are finished in
one task, which gets no vertex without neighbours.  Partial aggregation keeps a vertex with very many neighbours cheap;
lineage is cut with reliable checkpoints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.sources.store import checkpoint_root

TASK_EDGES = 4_000_000


def connected_components(
    edges: DataFrame, left: str, right: str, task_edges: int = TASK_EDGES
) -> DataFrame:
    """One row per vertex of ``edges``: ``vertex`` and ``component``.

    Vertices are whole numbers.  ``component`` is one of them, the same for all
    that are linked directly or through others.  Edges with a NULL end are
    ignored; an edge from a vertex to itself makes it a component of its own.
    """
    checkpoint_root(edges.sparkSession)
    pairs = (
        edges.select(F.col(left).cast("long").alias("a"), F.col(right).cast("long").alias("b"))
        .where("a is not null and b is not null")
        .distinct()
        .checkpoint()
    )
    rounds, everything = [], pairs
    while pairs.where("a <> b").count() > task_edges:
        moved = _best_neighbours(pairs, len(rounds)).checkpoint()
        rounds.append(moved)
        pairs = (
            pairs.join(moved.toDF("a", "to_a"), "a")
            .join(moved.toDF("b", "to_b"), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
            .checkpoint()
        )
    last = pairs.where("a <> b").repartition(1).mapInArrow(_finish, "vertex long, component long").checkpoint()
    if not rounds:
        loops = pairs.where("a = b").select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        return last.unionByName(loops.join(last, "vertex", "left_anti")).checkpoint()
    labels = everything.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
    labels = labels.withColumn("component", F.col("vertex"))
    for moved in [*rounds, last]:
        labels = labels.join(moved.toDF("component", "to"), "component", "left").select(
            "vertex", F.coalesce("to", "component").alias("component")
        )
    return labels.checkpoint()


def _finish(batches):
    """Components of the edges of one task: the smaller label wins at both
    ends' current heads until nothing changes."""
    parts = [np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]) for batch in batches]
    if not parts:
        return
    vertices, ends = np.unique(np.concatenate(parts, axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    head = np.arange(len(vertices))
    while (head[a] != head[b]).any():
        low = np.minimum(head[a], head[b])
        np.minimum.at(head, head[a], low)
        np.minimum.at(head, head[b], low)
        while (head[head] != head).any():
            head = head[head]
    for at in range(0, len(vertices), 100_000):
        part = slice(at, at + 100_000)
        yield pa.RecordBatch.from_arrays(
            [pa.array(vertices[part]), pa.array(vertices[head[part]])], names=["vertex", "component"]
        )


def _best_neighbours(pairs: DataFrame, turn: int) -> DataFrame:
    """For each vertex, itself or its neighbour, whichever has the smallest
    priority in this round."""
    ends = pairs.select(
        F.explode(
            F.array(*[F.struct(F.col(v).alias("v"), F.col(w).alias("w")) for v in "ab" for w in "ab"])
        ).alias("e")
    ).select("e.v", "e.w")
    priority = F.struct(F.xxhash64(F.col("w"), F.lit(turn)).alias("p"), F.col("w").alias("w"))
    return ends.groupBy("v").agg(F.min(priority).alias("best")).select("v", "best.w")
