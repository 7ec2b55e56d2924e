"""Row filters and geometry-column updates of the cleaning job.

SQL ``DELETE ... WHERE p`` removes a row only when ``p`` is TRUE, so rows where ``p`` is NULL
stay. The complements here are written NULL-safe for that reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polymask.functions import geometry as G


def _cutoff(cutoff) -> dt.date:
    return cutoff if isinstance(cutoff, dt.date) else dt.date.fromisoformat(str(cutoff))


def expired_condition(date_col: str, cutoff) -> Column:
    """Calendar date of ``date_col`` on or before ``cutoff``; NULL for a NULL date. As a filter
    it reaches the Parquet scan (the optimizer turns it into ``date_col < next day``)."""
    return F.to_date(F.col(date_col)) <= F.lit(_cutoff(cutoff))


def current_condition(date_col: str, cutoff) -> Column:
    """The NULL-safe complement of :func:`expired_condition`: later dates and NULL dates."""
    return ~expired_condition(date_col, cutoff) | F.col(date_col).isNull()


def expired_flag(date_col: str, cutoff) -> Column:
    """TRUE when the calendar date of ``date_col`` is on or before ``cutoff``; FALSE otherwise,
    including for a NULL date."""
    return F.coalesce(expired_condition(date_col, cutoff), F.lit(False))


def split_by_date(df: DataFrame, date_col: str, cutoff) -> tuple[DataFrame, DataFrame]:
    """(expired, current): rows dated on or before the cut-off, and all others (NULL dates stay
    current)."""
    return df.filter(expired_condition(date_col, cutoff)), df.filter(current_condition(date_col, cutoff))


def year_class(class_col: str, year: int) -> Column:
    """Mask rows of ``year``: class ending with the year (ignoring case, blanks count) or NULL.

    A year is written in digits, which have no case, so the suffix test needs no lower-casing
    and reaches the Parquet scan as a pushed-down ``StringEndsWith`` filter."""
    c = F.col(class_col)
    suffix = str(year)
    if suffix.lower() != suffix.upper():
        return c.isNull() | F.lower(c).endswith(suffix.lower())
    return c.isNull() | c.endswith(suffix)


def filter_mask_year(df: DataFrame, year: int, class_col: str = "class_name") -> DataFrame:
    """Keeps mask rows whose class ends with ``year``, whatever the prefix, and NULL classes."""
    return df.filter(year_class(class_col, year))


def drop_zero_area(df: DataFrame, geom_col: str = "geom") -> DataFrame:
    """Keeps rows whose stored shape has planar area > 0 (drops NULL, empty, flat and line-like)."""
    return df.filter(G.planar_area(geom_col) > 0)


def drop_small_parts(df: DataFrame, geom_col: str = "geom", min_part_m2: float = 1.0) -> DataFrame:
    """Keeps single parts whose geodesic area exceeds ``min_part_m2`` square metres."""
    return df.filter(G.geodesic_area(geom_col) > F.lit(float(min_part_m2)))


def filter_by_class(df: DataFrame, classes, class_col: str = "class_name", negate: bool = False) -> DataFrame:
    """``class IN (...)`` or ``class NOT IN (...)``, case-sensitive; NULL matches neither."""
    hit = F.col(class_col).isin(list(classes))
    return df.filter(~hit if negate else hit)


def repair_geometries(df: DataFrame, geom_col: str) -> DataFrame:
    """Rewrites only invalid shapes (even-odd repair); valid and NULL shapes are unchanged.
    Column order and every other column stay as they are."""
    return df.withColumn(geom_col, G.make_valid(geom_col))


def replace_geometry(df: DataFrame, geom_col: str, new_col: str) -> DataFrame:
    """Drops the original shape and gives the derived one its name and position."""
    cols = [F.col(new_col).alias(geom_col) if c == geom_col else F.col(c) for c in df.columns if c != new_col]
    return df.select(*cols)
