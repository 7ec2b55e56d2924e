"""Preparation of the yearly deforestation mask.

Raw mask features are filtered to the mask year, features whose stored shape has no planar
area are dropped, the rest are split into single polygons (each repaired if invalid) and
polygons of 1 m2 or less on the ellipsoid are dropped *before* any merging. What remains is
dissolved per class (NULL being one class) and split again into single, valid polygons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polymask.functions import geometry as G
from polymask.operators.aggregates import explode_parts
from polymask.operators.filters import drop_small_parts, drop_zero_area, filter_mask_year, year_class
from polymask.operators.tiles import union_polygons


def mask_pieces(raw: DataFrame, year: int, geom_col: str = "geom", class_col: str = "class_name",
                key: str = "gid", min_part_m2: float = 1.0) -> DataFrame:
    """The single polygons that enter the union: ``(key, part_no, sub_no, class_name, geom)``,
    ``sub_no`` numbering the polygons that repairing part ``part_no`` produced.

    Year filter, positive stored planar area, split into parts, each part repaired (which may
    split it further), parts of more than ``min_part_m2`` kept.
    """
    return single_parts(filter_mask_year(raw.select(key, class_col, geom_col), year, class_col), geom_col, min_part_m2)


def single_parts(features: DataFrame, geom_col: str = "geom", min_part_m2: float = 1.0) -> DataFrame:
    """The repaired single polygons of ``features`` that are not too small, with ``part_no`` and
    ``sub_no`` beside the other columns."""
    m = drop_zero_area(features, geom_col)
    parts = explode_parts(m, geom_col, "part_no")
    parts = parts.withColumn(geom_col, G.make_valid(geom_col))
    parts = explode_parts(parts, geom_col, "sub_no")
    return drop_small_parts(parts, geom_col, min_part_m2)


def prepare_mask(raw: DataFrame, year: int, geom_col: str = "geom", class_col: str = "class_name",
                 min_part_m2: float = 1.0) -> DataFrame:
    """The prepared mask: one row per single valid polygon, ``(class_name, geom, area_m2)``.

    Polygons of one class neither overlap nor share an edge; other columns are dropped.
    """
    pieces = single_parts(filter_mask_year(raw.select(class_col, geom_col), year, class_col), geom_col, min_part_m2)
    return _finished(union_polygons(pieces, [class_col], geom_col), geom_col)


def _finished(merged: DataFrame, geom_col: str) -> DataFrame:
    """Merged polygons, repaired where rounding has spoilt one, with their geodesic ``area_m2``."""
    single = explode_parts(merged.withColumn(geom_col, G.make_valid(geom_col)), geom_col)
    return single.withColumn("area_m2", G.geodesic_area(geom_col))


def prepare_masks(raw: DataFrame, years: tuple[int, ...], geom_col: str = "geom", class_col: str = "class_name",
                  min_part_m2: float = 1.0) -> DataFrame:
    """The prepared masks of several years from one union: ``(class_name, geom, area_m2, years)``.

    Classes are merged separately and belong to the year they end with, so a polygon is the same in
    every year's mask. Features without a class are part of each year's and are merged once."""
    found = F.filter(F.array(*[F.when(year_class(class_col, y), F.lit(y)) for y in years]), lambda y: y.isNotNull())
    features = raw.select(class_col, geom_col).filter(F.size(found) > 0)
    merged = union_polygons(single_parts(features, geom_col, min_part_m2), [class_col], geom_col)
    return _finished(merged, geom_col).withColumn("years", found)
