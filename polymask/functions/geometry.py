"""Geometry column operators.

Each function takes and returns ``Column`` objects (or column names) and calls a JVM function
registered by :func:`polymask.session.ensure`. Shapes are 2-D WKB in longitude/latitude degrees
(SRID 4674). A NULL shape gives NULL. Output shapes are little-endian WKB.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "readable", "geom_type", "is_empty", "is_valid", "make_valid", "buffer", "intersects",
    "covered_by", "intersection", "difference", "extract_polygons", "to_multi", "planar_area",
    "geodesic_area", "dump", "bbox", "union_all", "collect_polygons", "num_rings", "num_points",
    "num_polygons", "shape_key", "clip_piece", "erase", "overlap_area", "tiles", "distance", "new_ground", "inner_point", "without_cuts", "SRID",
]

#: Spatial reference of every shape: SIRGAS 2000 longitude/latitude.
SRID = 4674


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _call(name: str, *cols) -> Column:
    return F.call_function(name, *[_c(c) for c in cols])


def readable(g) -> Column:
    """True when the bytes decode as WKB."""
    return _call("pm_readable", g)


def geom_type(g) -> Column:
    """'Polygon', 'MultiPolygon', ... as encoded."""
    return _call("pm_geom_type", g)


def is_empty(g) -> Column:
    """True when the shape has no points."""
    return _call("pm_is_empty", g)


def is_valid(g) -> Column:
    """OGC validity: closed rings of 4+ points, no self-crossing, holes inside shells, parts
    meeting at most in points. Empty shapes are valid."""
    return _call("pm_is_valid", g)


def make_valid(g) -> Column:
    """Repairs an invalid shape by the even-odd rule (points covered an odd number of times by
    the rings are kept; doubly covered areas become gaps). Valid shapes are returned unchanged."""
    return _call("pm_make_valid", g)


def buffer(g, distance: float) -> Column:
    """Planar buffer in degrees (round joins, 8 segments per quarter circle); negative shrinks."""
    return _call("pm_buffer", g, F.lit(float(distance)))


def intersects(a, b) -> Column:
    """True when the shapes share at least one point (touching counts)."""
    return _call("pm_intersects", a, b)


def covered_by(a, b) -> Column:
    """True when no point of ``a`` lies outside ``b``."""
    return _call("pm_covered_by", a, b)


def intersection(a, b) -> Column:
    return _call("pm_intersection", a, b)


def difference(a, b) -> Column:
    return _call("pm_difference", a, b)


def extract_polygons(g) -> Column:
    """Polygonal part of a shape as a multipolygon, empty if none."""
    return _call("pm_polygons", g)


def to_multi(g) -> Column:
    """Promotes a single shape to its multi type."""
    return _call("pm_multi", g)


def planar_area(g) -> Column:
    """Planar area in square degrees: per polygon |shell| minus |holes| (shoelace), summed."""
    return _call("pm_planar_area", g)


def geodesic_area(g) -> Column:
    """Area on the GRS80 ellipsoid in square metres, holes subtracted."""
    return _call("pm_geodesic_area", g)


def dump(g) -> Column:
    """``array<binary>`` of the single non-empty parts, in encoded order."""
    return _call("pm_dump", g)


def bbox(g) -> Column:
    """``array<double>`` [xmin, ymin, xmax, ymax] of the stored points; NULL if empty."""
    return _call("pm_bbox", g)


def union_all(gs) -> Column:
    """Union of an ``array<binary>`` of shapes; overlaps and shared edges disappear."""
    return _call("pm_union_all", gs)


def collect_polygons(gs) -> Column:
    """Gathers the polygons of an ``array<binary>`` into one multipolygon without merging."""
    return _call("pm_collect_polygons", gs)


def num_rings(g) -> Column:
    return _call("pm_num_rings", g)


def num_points(g) -> Column:
    return _call("pm_num_points", g)


def num_polygons(g) -> Column:
    """Number of non-empty single polygons in the shape."""
    return _call("pm_num_polygons", g)


def shape_key(g) -> Column:
    """Canonical bytes of a valid polygonal shape's point set, for equality grouping."""
    return _call("pm_shape_key", g)


def clip_piece(alert, mask_polygon, eps: float) -> Column:
    """The alert whole if the mask polygon covers it, else the polygons of
    (alert grown by eps) intersected with (mask polygon grown by eps)."""
    return _call("pm_clip_piece", alert, mask_polygon, F.lit(float(eps)))


def erase(alert, pieces, eps: float) -> Column:
    """Polygons of (alert grown by eps) minus (union of ``pieces`` grown by eps), without
    rounding slivers thinner than eps/10."""
    return _call("pm_erase", alert, pieces, F.lit(float(eps)))


def overlap_area(a, b) -> Column:
    """Geodesic area in m2 of the polygonal part of the intersection of two shapes."""
    return _call("pm_overlap_area", a, b)


def tiles(g, size: float) -> Column:
    """A valid shape cut along the lines of a grid of ``size`` degrees: an array of
    ``(cell_x, cell_y, geom)`` with one polygon each. Neighbouring pieces share their cut exactly."""
    return _call("pm_tiles", g, F.lit(float(size)))


def distance(a, b) -> Column:
    """Smallest planar distance in degrees between two shapes, interiors included."""
    return _call("pm_distance", a, b)


def new_ground(gs) -> Column:
    """For each shape of an ``array<binary>``, the part that no earlier one covers."""
    return _call("pm_new_ground", gs)


def inner_point(g) -> Column:
    """A point inside a polygonal shape, away from its edges; NULL if the shape has no area."""
    return _call("pm_inner_point", g)


def without_cuts(g, size: float) -> Column:
    """Polygons joined from :func:`tiles`, without the points that the grid has put on their edges."""
    return _call("pm_without_cuts", g, F.lit(float(size)))
