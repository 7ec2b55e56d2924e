"""Geometry aggregations: part explosion, gathering, fragment statistics and dissolve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polymask.functions import geometry as G
from polymask.operators.tiles import union_polygons


def explode_parts(df: DataFrame, geom_col: str, part_col: str | None = None) -> DataFrame:
    """One row per single non-empty part, other columns repeated; NULL or empty gives no rows.
    With ``part_col`` the 1-based part number is added."""
    if part_col:
        out = df.select(*[c for c in df.columns if c != geom_col], F.posexplode(G.dump(geom_col)).alias("_pos", geom_col))
        return out.withColumn(part_col, (F.col("_pos") + 1).cast("int")).drop("_pos")
    return df.select(*[c for c in df.columns if c != geom_col], F.explode(G.dump(geom_col)).alias(geom_col))


def collect_geometries(df: DataFrame, key: str, geom_col: str) -> DataFrame:
    """Per key, the polygons of all its rows gathered into one multipolygon, not merged."""
    return df.groupBy(key).agg(G.collect_polygons(F.collect_list(geom_col)).alias(geom_col))


def fragment_stats(df: DataFrame, key: str, geom_col: str) -> DataFrame:
    """Per key: ``num_fractions`` (single polygons) and ``area_ha`` (geodesic m2 / 10,000).
    Keys whose shape is empty get no row."""
    parts = explode_parts(df.select(key, geom_col), geom_col)
    return (parts.groupBy(key)
                 .agg(F.count(F.lit(1)).alias("num_fractions"),
                      (F.sum(G.geodesic_area(geom_col)) / 10000.0).alias("area_ha")))


def dissolve(df: DataFrame, by: str, geom_col: str) -> DataFrame:
    """Geometric union per value of ``by`` (NULL one group), one row per group with the union
    as a multipolygon; other attributes are dropped.

    Only the final gathering of a group's disjoint polygons into one value happens per group. When
    the caller needs polygons, counts or areas, use
    :func:`polymask.operators.tiles.union_polygons` and aggregate its rows instead.
    """
    return collect_geometries(union_polygons(df, [by], geom_col), by, geom_col)
