"""Connected components of an edge list, by hooking and pointer jumping over minimum labels.

Every vertex starts with the smallest id among itself and its neighbours as label. In each round a
vertex takes the minimum over the labels of its neighbours, the label of its label, and what
vertices that have just left its label for a smaller one report. The last two shorten chains
geometrically, whatever the order of ids along them. Labels only ever decrease and always name a
vertex of the same component, so the fixpoint labels every vertex with the smallest id of its
component. All messages are merged by a partial aggregation, so hub vertices cost no more than any
other key. Each round's labels are checkpointed to the session's checkpoint folder to cut lineage.

Ids may be of any orderable type, structs included. Edges between long ids first pass through a local step:
each task replaces bounded batches of its edges by stars around the smallest id they connect, which
settles components that lie inside one task's batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polymask.session import checkpoint_dir

#: Edges that a task joins into stars at a time.
BATCH_EDGES = 1_000_000


def smallest_connected(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in ``u`` and ``v``, and for each the smallest id connected with it."""
    ids, at = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = np.split(at, 2)
    group = np.arange(len(ids))
    while True:
        low = np.minimum(group[a], group[b])
        new = group.copy()
        np.minimum.at(new, group[a], low)
        np.minimum.at(new, group[b], low)
        new = new[new]
        if np.array_equal(new, group):
            return ids, ids[group]
        group = new


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def joined() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        ids, low = smallest_connected(rows.column("u").to_numpy(), rows.column("v").to_numpy())
        ids, low = ids[ids != low], low[ids != low]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([ids, low])), pa.array(np.concatenate([low, ids]))], ["u", "v"])

    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= BATCH_EDGES:
            yield joined()
            held, size = [], 0
    if size:
        yield joined()


def _both_ways(edges: DataFrame) -> DataFrame:
    """Every edge in both directions, once."""
    if {kind for _, kind in edges.dtypes} == {"bigint"}:
        return edges.mapInArrow(_stars, "u long, v long").distinct()
    ways = F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))
    return edges.select(F.explode(ways).alias("e")).select("e.u", "e.v").distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, id_col: str = "id",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """Returns ``(id, component)`` for every vertex, ``component`` being the smallest id among
    the vertices connected to it (itself included) through ``edges`` in either direction."""
    checkpoint_dir(vertices.sparkSession)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).filter(F.col("u") != F.col("v"))
    e = _both_ways(e).checkpoint()
    own = vertices.select(F.col(id_col).alias("id"), F.col(id_col).alias("label"))
    labels = (own.unionByName(e.select(F.col("u").alias("id"), F.col("v").alias("label")))
                 .groupBy("id").agg(F.min(F.least("id", "label")).alias("label")).withColumn("old", F.col("id")).checkpoint())
    none = F.lit(None).cast(labels.schema["label"].dataType).alias("old")
    while True:
        asks = e.unionByName(labels.filter("label != id").select(F.col("label").alias("u"), F.col("id").alias("v")))
        told = asks.join(labels.select(F.col("id").alias("u"), "label"), "u").select(F.col("v").alias("id"), "label", none)
        left = labels.filter("label != old").select(F.col("old").alias("id"), "label", none)
        kept = labels.select("id", "label", F.col("label").alias("old"))
        labels = (kept.unionByName(told).unionByName(left)
                      .groupBy("id").agg(F.min("label").alias("label"), F.min("old").alias("old")).checkpoint())
        if labels.filter("label != old").isEmpty():
            return labels.select(F.col("id").alias(id_col), F.col("label").alias("component"))
