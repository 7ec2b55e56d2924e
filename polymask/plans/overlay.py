"""Overlay of current alerts with the prepared mask: candidates, inside and outside parts.

For every alert whose shape shares a point with some mask polygon, each such pair yields an
inside *piece*: the whole alert when that one polygon covers it, else the polygons of
(alert grown by eps) intersected with (mask polygon grown by eps). Pieces are gathered, not
merged. The alert is a *candidate* when its shape shrunk by eps still meets some mask polygon;
touching alone does not count. The outside part is the polygons of (alert grown by eps) minus
(the union of its pieces grown by eps), so overlapping mask classes are subtracted as shapes
and never double-counted. An alert that one polygon covers has an empty outside part outright.

All geometry runs per pair or per alert in the executors; the only grouping is by alert key,
whose group size is the number of mask polygons touching that one alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polymask.functions import geometry as G
from polymask.operators.spatial_join import bbox_join, with_bbox

PAIR_COLUMNS = ("_ag", "_mg")


def touching_pairs(alerts: DataFrame, mask: DataFrame, key: str, geom_col: str, mask_geom: str = "geom",
                   mask_cols: tuple[str, ...] = (), cell_size: float | None = None) -> DataFrame:
    """(alert, mask polygon) pairs whose shapes share at least one point.

    Columns: ``key``, ``_ag`` (alert shape), ``_mg`` (mask shape), the requested ``mask_cols``
    and any other alert columns passed in ``alerts``."""
    a = with_bbox(alerts.withColumnRenamed(geom_col, "_ag"), "_ag", "a_")
    m = with_bbox(mask.select(F.col(mask_geom).alias("_mg"), *mask_cols), "_mg", "m_")
    pairs = bbox_join(a, m, "a_", "m_", cell_size, predicate=G.intersects("_ag", "_mg"))
    box = [p + n for p in ("a_", "m_") for n in ("xmin", "ymin", "xmax", "ymax")]
    return pairs.drop(*box)


def measure_alerts(alerts: DataFrame, mask: DataFrame, key: str, geom_col: str, eps: float = 1e-9,
                   mask_geom: str = "geom", cell_size: float | None = None) -> DataFrame:
    """Per alert touching the mask: ``candidate``, ``inside_ha``, ``num_pieces``, ``total_ha``,
    ``outside_ha``, ``num_fractions`` and the ``outside`` shape (multipolygon WKB).

    ``alerts`` holds repaired shapes; ``mask`` one valid polygon per row. Alerts touching no mask
    polygon have no row. The result should be materialised by the caller: it feeds several
    outputs.
    """
    return _measure(_pieces(alerts, mask, key, geom_col, eps, mask_geom, cell_size=cell_size), [key], eps)


def measure_alerts_by_year(alerts: DataFrame, masks: DataFrame, key: str, geom_col: str, last_year: Column, eps: float = 1e-9,
                           mask_geom: str = "geom") -> DataFrame:
    """:func:`measure_alerts` against the masks of several years at once, per ``year`` and alert.

    ``masks`` has the array column ``years`` (see :func:`polymask.plans.mask.prepare_masks`), and
    ``last_year`` is the last year whose mask an alert is not too old for. Alerts are joined once, and
    a pair is clipped once for all years that share it."""
    pairs = _pieces(alerts.withColumn("_last", last_year), masks, key, geom_col, eps, mask_geom, ("years",), ("_last",))
    years = F.explode(F.filter("years", lambda y: y <= F.col("_last"))).alias("year")
    return _measure(pairs.select(key, "_ag", "_hit", "_piece", years), ["year", key], eps)


def _pieces(alerts: DataFrame, mask: DataFrame, key: str, geom_col: str, eps: float, mask_geom: str,
            mask_cols: tuple[str, ...] = (), alert_cols: tuple[str, ...] = (), cell_size: float | None = None) -> DataFrame:
    """Per touching pair: whether it is a genuine overlap, and the inside piece."""
    pairs = touching_pairs(alerts.select(key, geom_col, *alert_cols), mask, key, geom_col, mask_geom, mask_cols, cell_size)
    return pairs.select(key, "_ag", G.intersects(G.buffer("_ag", -eps), "_mg").alias("_hit"), G.clip_piece("_ag", "_mg", eps).alias("_piece"), *mask_cols, *alert_cols)


def _measure(pairs: DataFrame, keys: list[str], eps: float) -> DataFrame:
    # Erasing costs far more time than the bytes of an alert suggest: a fixed number of partitions
    # keeps adaptive execution from joining them into a few long tasks.
    n = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per = (pairs.repartition(n, *keys).groupBy(*keys)
                .agg(F.max("_hit").alias("candidate"),
                     F.first("_ag").alias("_ag"),
                     F.collect_list("_piece").alias("_pieces"),
                     (F.sum(G.geodesic_area("_piece")) / 10000.0).alias("inside_ha"),
                     F.sum(G.num_polygons("_piece")).cast("long").alias("num_pieces")))
    per = per.select(*keys, "candidate", "inside_ha", "num_pieces",
                     (G.geodesic_area("_ag") / 10000.0).alias("total_ha"),
                     F.when(F.col("candidate"), G.erase("_ag", "_pieces", eps)).alias("outside"))
    return per.select(*keys, "candidate", "inside_ha", "num_pieces", "total_ha", "outside",
                      (G.geodesic_area("outside") / 10000.0).alias("outside_ha"),
                      G.num_polygons("outside").cast("long").alias("num_fractions"))


def clip_to_mask(candidates: DataFrame, mask: DataFrame, key: str, geom_col: str, eps: float = 1e-9,
                 mask_geom: str = "geom", cell_size: float | None = None) -> DataFrame:
    """``candidates`` plus ``geom_inter``: the inside pieces of each alert gathered (not merged)
    into one multipolygon. Alerts touching no mask polygon get an empty multipolygon."""
    pairs = touching_pairs(candidates.select(key, geom_col), mask, key, geom_col, mask_geom, cell_size=cell_size)
    pieces = pairs.select(key, G.clip_piece("_ag", "_mg", eps).alias("_piece"))
    inter = pieces.groupBy(key).agg(G.collect_polygons(F.collect_list("_piece")).alias("geom_inter"))
    out = candidates.join(inter, key, "left")
    empty = G.collect_polygons(F.array().cast("array<binary>"))
    return out.withColumn("geom_inter", F.coalesce(F.col("geom_inter"), empty))


def erase_mask(clipped: DataFrame, geom_col: str, eps: float = 1e-9) -> DataFrame:
    """``clipped`` (from :func:`clip_to_mask`) plus ``geom_diff``: the polygons of (alert grown
    by eps) minus (its inside part grown by eps), as a multipolygon."""
    return clipped.withColumn("geom_diff", G.erase(geom_col, F.array("geom_inter"), eps))
