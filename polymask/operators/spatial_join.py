"""Distributed spatial joins as equi-joins on a multi-level grid.

A pure range join on boxes plans as a nested-loop join. Instead each box is assigned a grid
level whose cell is at least as large as the box, so it touches at most 2x2 cells there; boxes
are replicated to the cells they cover and the two sides meet by an equi-join on
``(level, cell_x, cell_y)``. A pair is compared at the coarser of the two boxes' levels (the
finer box is also replicated there, again into at most 2x2 cells), and it is kept only in the
cell holding the point (max xmin, max ymin), so every overlapping pair comes out exactly once
without a ``distinct``. Very large shapes thus land on a coarse level instead of being copied to
thousands of fine cells, and dense areas spread over many small cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polymask.functions import geometry as G

BOX = ("xmin", "ymin", "xmax", "ymax")
#: Doublings of the cell size from one level in use to the next. Boxes are copied to every coarser level
#: that the other side uses, so more levels mean more bytes to shuffle, and fewer mean more boxes in a cell.
LEVEL_STEP = 3


def with_bbox(df: DataFrame, geom_col: str, prefix: str = "") -> DataFrame:
    """Adds ``{prefix}xmin .. {prefix}ymax`` from the shape's stored points; rows with a NULL or
    empty shape are dropped, since they overlap nothing.

    The box is produced by a generator over a one-element array, so the optimizer cannot copy
    the decoding call into the pushed-down NULL checks: each shape is decoded once here.
    """
    out = df.select("*", F.explode(F.array(G.bbox(geom_col))).alias("_bb")).filter(F.col("_bb").isNotNull())
    for i, n in enumerate(BOX):
        out = out.withColumn(prefix + n, F.col("_bb")[i])
    return out.drop("_bb")


def estimate_cell_size(*sides: tuple[DataFrame, str]) -> float:
    """Base cell size: twice the largest of the sides' median box extents (approximate
    quantiles, a single bounded aggregation per side); at least 1e-6 degrees."""
    ext = []
    for df, prefix in sides:
        e = df.select(F.greatest(F.col(prefix + "xmax") - F.col(prefix + "xmin"),
                                 F.col(prefix + "ymax") - F.col(prefix + "ymin")).alias("e"))
        q = e.approxQuantile("e", [0.5], 0.01)
        if q:
            ext.append(q[0])
    base = 2 * max(ext) if ext else 0.01
    return max(base, 1e-6)


def _level(prefix: str, base: float) -> Column:
    ext = F.greatest(F.col(prefix + "xmax") - F.col(prefix + "xmin"), F.col(prefix + "ymax") - F.col(prefix + "ymin"))
    return F.when(ext > base, F.ceil(F.log2(ext / F.lit(base)) / LEVEL_STEP) * LEVEL_STEP).otherwise(F.lit(0)).cast("int")


def _cell_size(level: Column, base: float) -> Column:
    return F.lit(base) * F.pow(F.lit(2.0), level.cast("double"))


def _cell(v: Column, size: Column) -> Column:
    return F.floor(v / size).cast("long")


def _replicate(df: DataFrame, prefix: str, base: float, other_levels: list[int]) -> DataFrame:
    """One row per (level, cell) the box is compared at: its own level plus every coarser level
    that the other side uses."""
    own = F.col(prefix + "lvl")
    others = F.filter(F.array(*[F.lit(int(v)) for v in other_levels]) if other_levels else F.array().cast("array<int>"),
                      lambda v: v > own)
    levels = F.array_union(F.array(own), others)

    def cells_at(lv):
        size = _cell_size(lv, base)
        xs = F.sequence(_cell(F.col(prefix + "xmin"), size), _cell(F.col(prefix + "xmax"), size))
        ys = F.sequence(_cell(F.col(prefix + "ymin"), size), _cell(F.col(prefix + "ymax"), size))
        return F.flatten(F.transform(xs, lambda cx: F.transform(ys, lambda cy: F.struct(
            lv.alias("lvl"), cx.alias("cx"), cy.alias("cy")))))

    cells = F.flatten(F.transform(levels, cells_at))
    return (df.withColumn("_cell", F.explode(cells))
              .withColumn(prefix + "clvl", F.col("_cell.lvl"))
              .withColumn(prefix + "cx", F.col("_cell.cx"))
              .withColumn(prefix + "cy", F.col("_cell.cy"))
              .drop("_cell"))


def bbox_join(left: DataFrame, right: DataFrame, left_prefix: str = "l_", right_prefix: str = "r_",
              cell_size: float | None = None, partitions: int | None = None,
              predicate: Column | None = None, equal: tuple[tuple[str, str], ...] = (),
              once: tuple[str, str] | None = None) -> DataFrame:
    """All (left, right) row pairs whose boxes overlap as closed intervals on both axes, and
    that satisfy ``predicate`` when given.

    Without ``cell_size`` the base cell is estimated from the right side, which should be the
    smaller (build) side, typically a materialised table such as the prepared mask.

    Both sides must carry box columns ``{prefix}xmin .. {prefix}ymax`` (see :func:`with_bbox`)
    and otherwise disjoint column names. Each overlapping pair is returned once, with all
    columns of both sides. ``predicate`` (an exact geometry test, say) is evaluated inside the
    join, after the cheap box and cell tests, so it runs once per distinct overlapping pair.
    ``equal`` names pairs of columns that must also be equal; they are part of the join key, so they
    spread a crowded cell over more tasks.
    ``once`` names the ids of both sides when these hold the same rows: no row is paired with itself, and of
    (a, b) and (b, a) one pair is returned, in either order. Only one side is then copied to coarser levels.
    ``partitions`` (default ``spark.sql.shuffle.partitions``) sets how many tasks the pairs are
    spread over.
    """
    base = cell_size or estimate_cell_size((right, right_prefix))
    lp, rp = left_prefix, right_prefix
    left = left.withColumn(lp + "lvl", _level(lp, base))
    right = right.withColumn(rp + "lvl", _level(rp, base))
    # Distinct levels per side: a handful of small integers.
    r_levels = sorted(r[0] for r in right.select(rp + "lvl").distinct().collect())
    l_levels = [] if once else sorted(r[0] for r in left.select(lp + "lvl").distinct().collect())
    lc = _replicate(left, lp, base, r_levels)
    rc = _replicate(right, rp, base, l_levels)
    # A pair is compared at the coarser of its two levels. Copies of a finer box at a coarser
    # level exist only to meet boxes living there, so two copies must never meet: a role key
    # lets a left box at its own level (role 0) meet every right row, and a left copy (role 1)
    # meet right boxes at their own level only (right own-level rows carry both roles).
    if once:  # the right side has no copies: a pair meets where the coarser box is the right one
        a, b, finer = F.col(once[0]), F.col(once[1]), F.col(lp + "lvl") < F.col(rp + "lvl")
        first = (finer & (a != b)) | ((F.col(lp + "lvl") == F.col(rp + "lvl")) & (a < b))
        predicate = first if predicate is None else first & predicate
    else:
        l_own = F.col(lp + "clvl") == F.col(lp + "lvl")
        r_own = F.col(rp + "clvl") == F.col(rp + "lvl")
        lc = lc.withColumn(lp + "role", F.when(l_own, F.lit(0)).otherwise(F.lit(1)))
        rc = rc.withColumn(rp + "role", F.explode(F.when(r_own, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    # Geometry predicates on the pairs cost far more CPU than their bytes suggest, so both sides
    # are hash-partitioned on the join key into a fixed number of partitions (which adaptive
    # execution does not coalesce): the join needs no further exchange and its pairs spread
    # over that many tasks whatever the input file layout.
    n = partitions or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = ("clvl", "cx", "cy") if once else ("clvl", "cx", "cy", "role")
    lkey = [lp + c for c in place] + [a for a, _ in equal]
    rkey = [rp + c for c in place] + [b for _, b in equal]
    lc = lc.repartition(n, *lkey)
    rc = rc.repartition(n, *rkey)
    lvl = F.greatest(lc[lp + "lvl"], rc[rp + "lvl"])
    size = _cell_size(lvl, base)
    cond = None
    for a, b in zip(lkey, rkey):
        cond = (lc[a] == rc[b]) if cond is None else cond & (lc[a] == rc[b])
    cond = (cond
            & (lc[lp + "xmin"] <= rc[rp + "xmax"]) & (rc[rp + "xmin"] <= lc[lp + "xmax"])
            & (lc[lp + "ymin"] <= rc[rp + "ymax"]) & (rc[rp + "ymin"] <= lc[lp + "ymax"])
            & (_cell(F.greatest(lc[lp + "xmin"], rc[rp + "xmin"]), size) == lc[lp + "cx"])
            & (_cell(F.greatest(lc[lp + "ymin"], rc[rp + "ymin"]), size) == lc[lp + "cy"]))
    if predicate is not None:
        cond = cond & predicate
    helper = [lp + c for c in ("lvl", "clvl", "cx", "cy", "role")] + [rp + c for c in ("lvl", "clvl", "cx", "cy", "role")]
    return lc.join(rc, cond, "inner").drop(*helper)


def spatial_join(left: DataFrame, right: DataFrame, left_geom: str, right_geom: str,
                 left_prefix: str = "l_", right_prefix: str = "r_", cell_size: float | None = None) -> DataFrame:
    """Inner join of rows whose shapes share at least one point (touching included)."""
    lb = with_bbox(left, left_geom, left_prefix)
    rb = with_bbox(right, right_geom, right_prefix)
    return bbox_join(lb, rb, left_prefix, right_prefix, cell_size, predicate=G.intersects(left_geom, right_geom))


def shrunk_hits(alerts: DataFrame, mask: DataFrame, key: str, geom_col: str, mask_geom: str,
                eps: float, cell_size: float | None = None) -> DataFrame:
    """Distinct keys of alerts whose shape shrunk inward by ``eps`` still meets some mask shape."""
    a = alerts.select(key, G.buffer(geom_col, -eps).alias("_shrunk"))
    m = mask.select(F.col(mask_geom).alias("_mgeom"))
    hits = spatial_join(a, m, "_shrunk", "_mgeom", "a_", "m_", cell_size)
    return hits.select(key).distinct()


def spatial_semi_join(alerts: DataFrame, mask: DataFrame, key: str, geom_col: str, mask_geom: str = "geom",
                      eps: float = 1e-9, cell_size: float | None = None) -> DataFrame:
    """Alerts that still meet the mask after shrinking by ``eps``, each once."""
    return alerts.join(shrunk_hits(alerts, mask, key, geom_col, mask_geom, eps, cell_size), key, "left_semi")


def spatial_anti_join(alerts: DataFrame, mask: DataFrame, key: str, geom_col: str, mask_geom: str = "geom",
                      eps: float = 1e-9, cell_size: float | None = None) -> DataFrame:
    """The complement of :func:`spatial_semi_join`; NULL and empty shapes stay."""
    return alerts.join(shrunk_hits(alerts, mask, key, geom_col, mask_geom, eps, cell_size), key, "left_anti")
