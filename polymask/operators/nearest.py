"""Nearest-neighbour join: the distance from each shape to the closest of a set of shapes.

The targets are cut into the cells of a fine grid, and coarser grids are laid over it until a few
cells hold everything. Each shape starts with those few and goes down level by level. It keeps the
cells that could hold its nearest target: those no farther away than the farthest point of the cell
that is closest by that measure. Only the targets in the fine cells that remain are measured. The
bound is proven at every level, so the distance is exact however far the nearest target is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polymask.functions import geometry as G
from polymask.operators.spatial_join import BOX, estimate_cell_size, with_bbox
from polymask.operators.tiles import CELL, tile
from polymask.session import checkpoint_dir

#: Cells of the coarsest grid, at most; every shape starts with all of them.
TOP_CELLS = 16


def _cell(columns: list[Column]) -> Column:
    """A cell with the box of what it holds."""
    return F.struct("cell_x", "cell_y", *[c.alias(n) for c, n in zip(columns, BOX)])


def _gap(low: Column, high: Column, box_low: Column, box_high: Column) -> Column:
    return F.greatest(box_low - high, low - box_high, F.lit(0.0))


def nearest_distance(df: DataFrame, key: str, geom_col: str, targets: DataFrame, target_geom: str = "geom", size: float | None = None) -> DataFrame:
    """``(key, distance)`` in degrees from each shape of ``df`` to the nearest of the valid polygons
    in ``targets``; 0 where they share a point. ``key`` is unique. Shapes that are NULL or have no
    area, and all shapes if there is no target, have a NULL distance. ``size`` is that of the fine cells, by
    default such that a cell holds a few targets."""
    checkpoint_dir(df.sparkSession)
    size = size or min(CELL, 2 * estimate_cell_size((with_bbox(targets, target_geom), "")))
    pieces = with_bbox(tile(targets.select(F.col(target_geom).alias("_tg")), "_tg", size), "_tg").checkpoint()
    around = [F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax")]
    levels = [pieces.groupBy("cell_x", "cell_y").agg(_cell(around).alias("cell")).select("cell.*").checkpoint()]
    while levels[-1].count() > TOP_CELLS:
        parent = [F.shiftright(c, 1).alias(c) for c in ("cell_x", "cell_y")]
        children = F.collect_list(_cell([F.col(n) for n in BOX])).alias("children")
        levels.append(levels[-1].groupBy(*parent).agg(children, *[a.alias(n) for a, n in zip(around, BOX)]).checkpoint())
    top = levels[-1].select(F.collect_list(_cell([F.col(n) for n in BOX]))).scalar()

    shapes = with_bbox(df.select(key, F.col(geom_col).alias("_g")).filter(G.planar_area(geom_col) > 0), "_g", "_")
    point = G.bbox(G.inner_point("_g"))
    shapes = shapes.withColumn("_at", F.explode(F.array(point))).checkpoint()
    low = F.hypot(_gap(F.col("_xmin"), F.col("_xmax"), F.col("c.xmin"), F.col("c.xmax")), _gap(F.col("_ymin"), F.col("_ymax"), F.col("c.ymin"), F.col("c.ymax")))
    far = [F.greatest(F.abs(F.col("c." + a) - F.col("_at")[i]), F.abs(F.col("c." + b) - F.col("_at")[i])) for i, (a, b) in enumerate((("xmin", "xmax"), ("ymin", "ymax")))]
    boxes = shapes.drop("_g")

    def closest(asked: DataFrame) -> DataFrame:
        """The cells ``c`` that could hold the nearest target of each shape."""
        found = asked.select(*boxes.columns, "c.cell_x", "c.cell_y", low.alias("low"), F.hypot(*far).alias("high"))
        per = found.groupBy(key).agg(F.min("high").alias("high"), F.collect_list(F.struct("cell_x", "cell_y", "low")).alias("cells"), *[F.first(c).alias(c) for c in boxes.columns if c != key])
        return per.select(*boxes.columns, F.inline(F.filter("cells", lambda c: c.low <= F.col("high") * (1 + 1e-12)))).drop("low")

    asked = closest(boxes.withColumn("c", F.explode(top)))
    for level in reversed(levels[1:]):
        asked = closest(asked.join(level.select("cell_x", "cell_y", "children"), ["cell_x", "cell_y"]).withColumn("c", F.explode("children")))
    # Measuring costs far more than moving the shapes: spread them over all tasks first.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = asked.select(key, "cell_x", "cell_y").join(shapes.select(key, "_g"), key).repartition(tasks, "cell_x", "cell_y")
    met = left.join(pieces.select("cell_x", "cell_y", "_tg"), ["cell_x", "cell_y"])
    nearest = met.groupBy(key).agg(F.min(G.distance("_g", "_tg")).alias("distance"))
    return df.select(key).join(nearest, key, "left")
