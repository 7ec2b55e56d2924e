"""Data checks before a run: problems per alert and per raw mask feature.

Each check is a boolean column; a row yields one output row per problem it has (``explode``
of the array of its problem names), so a row may be listed under several problems.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polymask.functions import geometry as G
from polymask.operators.filters import year_class

ALERT_PROBLEMS = ("null_shape", "unreadable_shape", "empty_shape", "zero_area", "invalid_shape",
                  "null_date", "null_class", "null_uuid", "repeated_uuid")

MASK_PROBLEMS = ("null_shape", "empty_shape", "zero_area", "invalid_shape", "off_year", "null_class",
                 "tiny_part", "repeated_shape")


def _problems(checks: dict[str, Column]) -> Column:
    return F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]), lambda x: x.isNotNull())


def alert_problems(alerts: DataFrame, key: str = "object_id", geom_col: str = "ogr_geometry",
                   date_col: str = "data_img", class_col: str = "class_name", uuid_col: str = "uuid") -> DataFrame:
    """``(object_id, problem)`` for every problem of every alert row.

    Shape checks run only on readable shapes; a repeated uuid lists every row holding it
    (counted per uuid with map-side partial counts, so a hot uuid costs nothing extra).
    """
    g = F.col(geom_col)
    base = alerts.select(key, geom_col, date_col, class_col, uuid_col).withColumn("_ok", G.readable(geom_col))
    reps = (alerts.filter(F.col(uuid_col).isNotNull()).groupBy(uuid_col).agg(F.count(F.lit(1)).alias("_n"))
                  .filter(F.col("_n") > 1).select(F.col(uuid_col).alias("_ru")))
    j = base.join(reps, F.col(uuid_col) == F.col("_ru"), "left")
    readable = g.isNotNull() & F.col("_ok")
    empty = F.when(readable, G.is_empty(geom_col))
    checks = {
        "null_shape": g.isNull(),
        "unreadable_shape": g.isNotNull() & ~F.col("_ok"),
        "empty_shape": F.coalesce(empty, F.lit(False)),
        "zero_area": F.coalesce(readable & ~empty & (G.planar_area(geom_col) == 0), F.lit(False)),
        "invalid_shape": F.coalesce(readable & ~G.is_valid(geom_col), F.lit(False)),
        "null_date": F.col(date_col).isNull(),
        "null_class": F.col(class_col).isNull(),
        "null_uuid": F.col(uuid_col).isNull(),
        "repeated_uuid": F.col("_ru").isNotNull(),
    }
    return j.select(key, F.explode(_problems(checks)).alias("problem"))


def problem_counts(problems: DataFrame, names: tuple[str, ...], count_col: str) -> DataFrame:
    """One row per problem name, all present, with the number of rows having it (0 if none)."""
    spark = problems.sparkSession
    all_names = spark.createDataFrame([(n,) for n in names], "problem string")
    counts = problems.groupBy("problem").agg(F.count(F.lit(1)).alias(count_col))
    return all_names.join(counts, "problem", "left").select("problem", F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col))


def mask_problems(raw: DataFrame, year: int = 2023, key: str = "gid", geom_col: str = "geom",
                  class_col: str = "class_name", min_part_m2: float = 1.0) -> DataFrame:
    """``(gid, problem)`` for every problem of every raw mask feature.

    ``tiny_part``: after repair, some single polygon has geodesic area <= ``min_part_m2``.
    ``repeated_shape``: the stored bytes equal another row's (every such row listed).
    """
    g = F.col(geom_col)
    reps = (raw.filter(g.isNotNull()).groupBy(g.alias("_rg")).agg(F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") > 1).select("_rg", F.lit(True).alias("_rep")))
    base = raw.select(key, geom_col, class_col)
    base = base.join(reps, g == F.col("_rg"), "left").drop("_rg")
    present = g.isNotNull()
    empty = F.when(present, G.is_empty(geom_col))
    parts = F.when(present, G.dump(G.make_valid(geom_col)))
    tiny = F.exists(parts, lambda p: G.geodesic_area(p) <= F.lit(float(min_part_m2)))
    checks = {
        "null_shape": ~present,
        "empty_shape": F.coalesce(empty, F.lit(False)),
        "zero_area": F.coalesce(present & ~empty & (G.planar_area(geom_col) == 0), F.lit(False)),
        "invalid_shape": F.coalesce(present & ~G.is_valid(geom_col), F.lit(False)),
        "off_year": ~year_class(class_col, year),
        "null_class": F.col(class_col).isNull(),
        "tiny_part": F.coalesce(tiny, F.lit(False)),
        "repeated_shape": F.coalesce(F.col("_rep"), F.lit(False)),
    }
    return base.select(key, F.explode(_problems(checks)).alias("problem"))
