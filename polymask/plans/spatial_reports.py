"""Spatial reports: pairs, coverage, areas, duplicates, clusters and grids.

All pair searches go through the grid join of :mod:`polymask.operators.spatial_join`, so no
report compares every shape with every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polymask.functions import geometry as G
from polymask.operators.aggregates import explode_parts
from polymask.operators.components import connected_components
from polymask.operators.spatial_join import bbox_join, with_bbox
from polymask.operators.tiles import union_polygons
from polymask.plans.mask import mask_pieces


def alert_mask_box_pairs(alerts: DataFrame, mask_year: DataFrame) -> DataFrame:
    """(object_id, gid) whose stored boxes overlap as closed intervals, each pair once."""
    a = with_bbox(alerts.select("object_id", F.col("ogr_geometry").alias("_ag")), "_ag", "a_")
    m = with_bbox(mask_year.select("gid", F.col("geom").alias("_mg")), "_mg", "m_")
    return bbox_join(a, m, "a_", "m_").select("object_id", "gid")


def repaired_pairs(alerts: DataFrame, mask: DataFrame, mask_key: str = "gid") -> DataFrame:
    """(object_id, _ag, gid, _mg) whose repaired shapes share at least one point."""
    a = with_bbox(alerts.select("object_id", G.make_valid("ogr_geometry").alias("_ag")), "_ag", "a_")
    m = with_bbox(mask.select(mask_key, G.make_valid("geom").alias("_mg")), "_mg", "m_")
    return bbox_join(a, m, "a_", "m_", predicate=G.intersects("_ag", "_mg")).select("object_id", "_ag", mask_key, "_mg")


def covered_pairs(alerts: DataFrame, mask: DataFrame) -> DataFrame:
    """(object_id, gid) where one repaired mask feature alone covers the whole repaired alert."""
    return repaired_pairs(alerts, mask).filter(G.covered_by("_ag", "_mg")).select("object_id", "gid")


def pair_overlap(alerts: DataFrame, mask: DataFrame) -> DataFrame:
    """Geodesic area (m2) shared by each intersecting (alert, mask feature) pair; 0 if touching."""
    p = repaired_pairs(alerts, mask)
    return p.select("object_id", "gid", G.overlap_area("_ag", "_mg").alias("overlap_m2"))


def usable_alert_shapes(alerts: DataFrame) -> DataFrame:
    """(object_id, g): repaired shapes that are non-NULL, non-empty and of positive area."""
    a = alerts.select("object_id", G.make_valid("ogr_geometry").alias("g"))
    return a.filter(G.planar_area("g") > 0)


def overlapping_alert_pairs(alerts: DataFrame) -> DataFrame:
    """Unordered pairs of distinct alerts whose repaired shapes share area (> 0 m2).

    The area comes from a generator over a one-element array, so that the optimizer cannot copy the overlay
    into the filter: each pair is overlaid once."""
    a = with_bbox(usable_alert_shapes(alerts).checkpoint(), "g", "")
    left = a.select(F.col("object_id").alias("object_id_a"), F.col("g").alias("ga"),
                    *[F.col(c).alias("a_" + c) for c in ("xmin", "ymin", "xmax", "ymax")])
    right = a.select(F.col("object_id").alias("object_id_b"), F.col("g").alias("gb"),
                     *[F.col(c).alias("b_" + c) for c in ("xmin", "ymin", "xmax", "ymax")])
    pairs = bbox_join(left, right, "a_", "b_", predicate=G.intersects("ga", "gb"), once=("object_id_a", "object_id_b"))
    out = pairs.select(F.least("object_id_a", "object_id_b").alias("object_id_a"), F.greatest("object_id_a", "object_id_b").alias("object_id_b"),
                       F.explode(F.array(G.overlap_area("ga", "gb"))).alias("overlap_m2"))
    return out.filter(F.col("overlap_m2") > 0)


def alert_clusters(alerts: DataFrame) -> DataFrame:
    """Connected groups of alerts whose repaired shapes touch or overlap, transitively:
    (object_id, cluster_id = smallest object_id, cluster_size).

    Alerts with identical shapes (re-published copies, say) always share a cluster, so each
    distinct shape enters the spatial join once, represented by its smallest object_id; a shape
    repeated by a third of all rows thus adds no pairs. Copies are mapped back afterwards.
    """
    a = alerts.select("object_id", G.make_valid("ogr_geometry").alias("g")).filter(G.bbox("g").isNotNull())
    a = a.withColumn("_k", F.sha2(G.shape_key("g"), 256)).checkpoint()
    reps = a.groupBy("_k").agg(F.min("object_id").alias("rep"))
    member = a.select("object_id", "_k").join(reps, "_k").select("object_id", "rep")
    shapes = with_bbox(a.join(reps.select(F.col("rep").alias("object_id")), "object_id", "left_semi"), "g", "")
    left = shapes.select(F.col("object_id").alias("ia"), F.col("g").alias("ga"),
                         *[F.col(c).alias("a_" + c) for c in ("xmin", "ymin", "xmax", "ymax")])
    right = shapes.select(F.col("object_id").alias("ib"), F.col("g").alias("gb"),
                          *[F.col(c).alias("b_" + c) for c in ("xmin", "ymin", "xmax", "ymax")])
    edges = (bbox_join(left, right, "a_", "b_", predicate=G.intersects("ga", "gb"), once=("ia", "ib"))
             .select(F.col("ia").alias("src"), F.col("ib").alias("dst")))
    comp = connected_components(shapes.select(F.col("object_id").alias("id")), edges)
    labelled = member.join(comp.withColumnRenamed("id", "rep"), "rep").select("object_id", F.col("component").alias("cluster_id"))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("object_id", "cluster_id", "cluster_size")


def mask_components(raw: DataFrame, year: int = 2023) -> DataFrame:
    """(gid, component_id): connected groups of same-class mask pieces that the dissolve merges,
    component_id being the smallest gid among the component's pieces.

    Identical pieces of one class enter the spatial join once (their copies share its
    component), so repeated features add no pairs."""
    pieces = mask_pieces(raw, year).withColumn("_pid", F.monotonically_increasing_id())
    pieces = pieces.withColumn("_k", G.shape_key("geom")).checkpoint()
    reps = pieces.groupBy("class_name", "_k").agg(F.min("_pid").alias("_rep"))
    member = pieces.join(reps, pieces["class_name"].eqNullSafe(reps["class_name"]) & (pieces["_k"] == reps["_k"]))
    member = member.select("gid", "_rep")
    p = with_bbox(pieces.join(reps.select(F.col("_rep").alias("_pid")), "_pid", "left_semi")
                        .select("_pid", "class_name", "geom"), "geom", "")
    left = p.select(F.col("_pid").alias("ia"), F.col("class_name").alias("ca"), F.col("geom").alias("ga"),
                    *[F.col(c).alias("a_" + c) for c in ("xmin", "ymin", "xmax", "ymax")])
    right = p.select(F.col("_pid").alias("ib"), F.col("class_name").alias("cb"), F.col("geom").alias("gb"),
                     *[F.col(c).alias("b_" + c) for c in ("xmin", "ymin", "xmax", "ymax")])
    same = F.col("ca").eqNullSafe(F.col("cb"))
    edges = (bbox_join(left, right, "a_", "b_", predicate=same & G.intersects("ga", "gb"), once=("ia", "ib"))
             .select(F.col("ia").alias("src"), F.col("ib").alias("dst")))
    comp = connected_components(p.select(F.col("_pid").alias("id")), edges)
    tagged = member.join(comp.select(F.col("id").alias("_rep"), "component"), "_rep")
    first_gid = tagged.groupBy("component").agg(F.min("gid").alias("component_id"))
    return tagged.join(first_gid, "component").select("gid", "component_id").distinct()


def dissolve_by_class(raw: DataFrame) -> DataFrame:
    """Per class as stored (NULL one class, no year filter): number of features, number of
    polygons in the union of their repaired shapes, and the union's geodesic area in m2.

    Per class only counts and areas are summed, so no class is ever gathered into one task."""
    feats = raw.groupBy("class_name").agg(F.count(F.lit(1)).alias("num_features"))
    merged = union_polygons(raw.select("class_name", G.make_valid("geom").alias("geom")), ["class_name"])
    stats = merged.groupBy("class_name").agg(F.count(F.lit(1)).alias("num_polygons"),
                                             F.sum(G.geodesic_area("geom")).alias("area_m2"))
    j = feats.join(stats, feats["class_name"].eqNullSafe(stats["class_name"]), "left")
    return j.select(feats["class_name"], "num_features",
                    F.coalesce(F.col("num_polygons"), F.lit(0)).cast("long").alias("num_polygons"),
                    F.coalesce(F.col("area_m2"), F.lit(0.0)).alias("area_m2"))


def mask_area_by_class_state(raw: DataFrame) -> DataFrame:
    """Per (class_name, state): features, summed geodesic km2 of repaired shapes, stored km2."""
    area = F.coalesce(G.geodesic_area(G.make_valid("geom")), F.lit(0.0)) / 1e6
    return (raw.groupBy("class_name", "state")
               .agg(F.count(F.lit(1)).alias("num_features"), F.sum(area).alias("area_km2"),
                    F.sum("area_km").alias("stored_area_km")))


def duplicate_shapes(alerts: DataFrame) -> DataFrame:
    """Groups of two or more alerts whose repaired shapes are equal as point sets, whatever
    their vertex order, start point, ring direction or byte order."""
    a = usable_alert_shapes(alerts).select("object_id", G.shape_key("g").alias("_k"))
    g = (a.groupBy("_k").agg(F.min("object_id").alias("group_id"), F.count(F.lit(1)).alias("num_alerts"),
                             F.sort_array(F.collect_list("object_id")).alias("object_ids")))
    return g.filter(F.col("num_alerts") >= 2).select("group_id", "num_alerts", "object_ids")


def density_grid(alerts: DataFrame, cell: float = 0.1) -> DataFrame:
    """Alert counts and stored area per ``cell``-degree grid cell of the box centre."""
    b = G.bbox("ogr_geometry")
    a = alerts.select("area_total_km", b.alias("_b")).filter(F.col("_b").isNotNull())
    cx = F.floor(((F.col("_b")[0] + F.col("_b")[2]) / 2) / F.lit(cell)).cast("int")
    cy = F.floor(((F.col("_b")[1] + F.col("_b")[3]) / 2) / F.lit(cell)).cast("int")
    return (a.groupBy(cx.alias("cell_x"), cy.alias("cell_y"))
             .agg(F.count(F.lit(1)).alias("alert_count"), F.sum("area_total_km").alias("area_km_sum")))


def explode_mask_parts(raw: DataFrame) -> DataFrame:
    """One row per stored single polygon: gid, part_no, rings, points and planar area."""
    p = explode_parts(raw.select("gid", "geom"), "geom", "part_no")
    return p.select("gid", "part_no", G.num_rings("geom").alias("num_rings"),
                    G.num_points("geom").alias("num_points"), G.planar_area("geom").alias("area_deg2"))


def mask_parts_over(raw: DataFrame, min_m2: float = 1.0) -> DataFrame:
    """Single polygons of each repaired feature with geodesic area above ``min_m2``."""
    p = explode_parts(raw.select("gid", G.make_valid("geom").alias("geom")), "geom")
    p = p.select("gid", G.geodesic_area("geom").alias("area_m2"))
    return p.filter(F.col("area_m2") > F.lit(float(min_m2)))


def repair_report(raw: DataFrame) -> DataFrame:
    """Per feature: whether it was valid and the planar area of its repaired shape."""
    return raw.select("gid", G.is_valid("geom").alias("was_valid"),
                      G.planar_area(G.make_valid("geom")).alias("area_deg2"))


def validity_report(alerts: DataFrame, raw: DataFrame) -> DataFrame:
    """Type, emptiness and validity of every alert and raw mask shape."""
    def one(df, source, id_col, g):
        return df.select(F.lit(source).alias("source"), F.col(id_col).alias("id"), G.geom_type(g).alias("geom_type"),
                         G.is_empty(g).alias("is_empty"), G.is_valid(g).alias("is_valid"))
    return one(alerts, "alerts", "object_id", "ogr_geometry").unionByName(one(raw, "mask_polygons", "gid", "geom"))

