"""Shapes cut into the cells of a grid, so that ground can be merged and measured cell by cell.

Pieces of different cells never overlap, and neighbouring pieces share their cut exactly. Areas are
therefore sums over cells, and a union only has to join pieces along the seams between cells. No step
depends on how far a shape or a chain of touching shapes reaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polymask.functions import geometry as G
from polymask.session import checkpoint_dir

#: Default cell size in degrees, some 27 km: much larger than an alert, so that few edges are cut. A cut
#: edge follows the straight line in degrees more closely than the shortest way on the ellipsoid does. Not
#: a round number, so that no line runs along the edges of shapes that were made on a grid themselves.
CELL = 0.25170837
#: Shapes that one call unites.
UNION_BATCH = 500


def tile(df: DataFrame, geom_col: str = "geom", size: float = CELL) -> DataFrame:
    """One row per polygon of each valid shape and grid cell: the other columns, ``cell_x``,
    ``cell_y`` and the piece as ``geom_col``. Shapes without area give no rows."""
    others = [c for c in df.columns if c != geom_col]
    return df.select(*others, F.inline(G.tiles(geom_col, size))).withColumnRenamed("geom", geom_col)


def union_in_levels(df: DataFrame, keys: list[str], geom_col: str = "geom", batch: int = UNION_BATCH) -> DataFrame:
    """The union of the shapes of each group of ``keys``: ``(*keys, geom_col)``.

    Repeated shapes are united once. Groups of more than ``batch`` shapes are united in batches and
    their results again, so no task gathers a large group."""
    shapes = df.select(*keys, geom_col).distinct().checkpoint()
    largest = shapes.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        parts = -(-largest // batch)
        split = [F.pmod(F.xxhash64(geom_col), F.lit(parts)).alias("_part")] if parts > 1 else []
        # a union takes far more time than its bytes suggest: a fixed number of partitions keeps adaptive
        # execution from joining the groups into a few long tasks
        spread = shapes.repartition(tasks, *keys, *split) if keys or split else shapes
        groups = spread.groupBy(*keys, *split).agg(F.collect_list(geom_col).alias("_gs"))
        shapes = groups.select(*keys, F.when(F.size("_gs") == 1, F.col("_gs")[0]).otherwise(G.union_all("_gs")).alias(geom_col))
        if parts <= 1:
            return shapes
        largest = parts


def union_polygons(df: DataFrame, keys: list[str], geom_col: str = "geom", size: float = CELL) -> DataFrame:
    """The union of the valid shapes of each group of ``keys``, one row per single polygon:
    ``(*keys, geom_col)``. Polygons of one group share no area and no edge.

    Shapes are united per cell. A polygon that stays clear of its cell's edge is finished; the others
    meet in the next coarser cell, sixteen to one, and so on. What lies inside is never touched
    again, and separate polygons of one group are united in separate tasks."""
    checkpoint_dir(df.sparkSession)
    pieces = union_in_levels(tile(df.select(*keys, geom_col), geom_col, size), [*keys, "cell_x", "cell_y"], geom_col)
    pieces = pieces.withColumn(geom_col, F.explode(G.dump(geom_col))).checkpoint()
    x0, x1, y0, y1 = pieces.agg(F.min("cell_x"), F.max("cell_x"), F.min("cell_y"), F.max("cell_y")).first()
    if x0 is None:
        return pieces.select(*keys, geom_col)
    finished = []
    for level in range(0, max(x1 - x0, y1 - y0).bit_length(), 2):
        box, edges = F.col("_box"), []
        for axis, first, low, high in (("cell_x", x0, 0, 2), ("cell_y", y0, 1, 3)):
            cell = F.shiftright(F.col(axis) - first, level)
            edges += [box[low] <= (F.shiftleft(cell, level) + first) * F.lit(size), box[high] >= (F.shiftleft(cell + 1, level) + first) * F.lit(size)]
        judged = pieces.withColumn("_box", G.bbox(geom_col)).withColumn("_open", edges[0] | edges[1] | edges[2] | edges[3]).checkpoint()
        finished.append(judged.filter("NOT _open").select(*keys, geom_col))
        parents = [(F.shiftleft(F.shiftright(F.col(c) - first, level + 2), level + 2) + first).alias(c) for c, first in (("cell_x", x0), ("cell_y", y0))]
        met = judged.filter("_open").groupBy(*keys, *parents).agg(F.collect_list(geom_col).alias("_gs"))
        pieces = met.select(*keys, "cell_x", "cell_y", F.explode(G.dump(G.union_all("_gs"))).alias(geom_col))
    out = pieces.select(*keys, geom_col)
    for part in finished:
        out = out.unionByName(part)
    return out.withColumn(geom_col, G.without_cuts(geom_col, size))
