from pyspark.sql import functions as F

from polymask import jobs
from polymask.functions import geometry as G
from polymask.plans.quality import MASK_PROBLEMS, mask_problems, problem_counts
from tests.conftest import box, data_dir, grid_box, multipolygon, polygon


def test_staged_table_changes_only_invalid_shapes(spark):
    d = data_dir("sf0.001")
    raw = jobs.table(spark, d, "alerts")
    staged = jobs.stage_alert_view(spark, d)
    assert staged.columns == raw.columns and staged.count() == raw.count()
    j = raw.alias("r").join(staged.alias("s"), "object_id")
    changed = j.filter(~F.col("r.ogr_geometry").eqNullSafe(F.col("s.ogr_geometry")))
    assert changed.filter(G.is_valid("r.ogr_geometry")).count() == 0
    assert changed.filter(~G.is_valid("s.ogr_geometry")).count() == 0
    others = [c for c in raw.columns if c != "ogr_geometry"]
    assert j.filter(~F.expr(" AND ".join(f"r.`{c}` <=> s.`{c}`" for c in others))).count() == 0


def test_every_mask_problem_is_found(spark):
    # made-up mask rows for the test
    sliver = polygon([grid_box(0, 0, 0.05, 0.05)])
    rows = [(1, "d2023", None), (2, "d2023", polygon([])), (3, "d2023", polygon([[(0, 0), (1, 0), (2, 0), (0, 0)]])),
            (4, "d2022", polygon([box(0, 0, 1, 1)])), (5, None, multipolygon([[box(0, 0, 2, 2)], [box(1, 1, 3, 3)]])),
            (6, "d2023", sliver), (7, "d2023", polygon([box(5, 5, 6, 6)])), (8, "d2023 ", polygon([box(5, 5, 6, 6)]))]
    raw = spark.createDataFrame(rows, "gid long, class_name string, geom binary")
    got = {(r[0], r[1]) for r in mask_problems(raw).collect()}
    assert got == {(1, "null_shape"), (2, "empty_shape"), (3, "zero_area"), (3, "invalid_shape"), (4, "off_year"),
                   (5, "invalid_shape"), (5, "null_class"), (6, "tiny_part"), (7, "repeated_shape"),
                   (8, "repeated_shape"), (8, "off_year")}
    counts = {r[0]: r[1] for r in problem_counts(mask_problems(raw), MASK_PROBLEMS, "feature_count").collect()}
    assert set(counts) == set(MASK_PROBLEMS) and counts["repeated_shape"] == 2
