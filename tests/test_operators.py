import pytest
from pyspark.sql import functions as F

from polymask import jobs
from polymask.functions import geometry as G
from polymask.operators.aggregates import dissolve, fragment_stats
from polymask.operators.filters import split_by_date
from polymask.plans.clean import CleanConfig, measure_current
from polymask.plans.overlay import clip_to_mask, erase_mask
from polymask.plans.spatial_reports import overlapping_alert_pairs
from tests.conftest import box, data_dir, grid_box, polygon


def test_dissolve_merges_shared_edges_and_keeps_null_class(spark):
    rows = [(1, "a", polygon([box(0, 0, 1, 1)])), (2, "a", polygon([box(1, 0, 2, 1)])),
            (3, "a", polygon([box(5, 5, 6, 6)])), (4, None, polygon([box(0, 0, 1, 1)])),
            (5, None, polygon([box(0.5, 0, 1.5, 1)]))]
    df = spark.createDataFrame(rows, "id long, cls string, geom binary")
    got = {r["cls"]: (r["n"], r["a"]) for r in dissolve(df, "cls", "geom").select(
        "cls", G.num_polygons("geom").alias("n"), G.planar_area("geom").alias("a")).collect()}
    assert got["a"][0] == 2 and got["a"][1] == pytest.approx(3)
    assert got[None][0] == 1 and got[None][1] == pytest.approx(1.5)


def test_clip_and_erase_shapes_match_the_fused_measurement(spark):
    alert = polygon([grid_box(0, 0, 100, 100)])
    alerts = spark.createDataFrame([(1, alert)], "object_id long, ogr_geometry binary")
    mask = spark.createDataFrame([(polygon([grid_box(40, -10, 60, 110)]),)], "geom binary")
    out = erase_mask(clip_to_mask(alerts, mask, "object_id", "ogr_geometry"), "ogr_geometry").first()
    stats = fragment_stats(spark.createDataFrame([(1, out["geom_diff"])], "object_id long, g binary"), "object_id", "g").first()
    assert stats["num_fractions"] == 2
    dated = alerts.withColumn("data_img", F.lit(None).cast("timestamp_ntz"))
    fused = measure_current(dated, mask, CleanConfig()).first()
    assert stats["area_ha"] == pytest.approx(fused["outside_ha"], rel=1e-9)


def test_split_by_date_keeps_null_dates_current(spark):
    df = spark.createDataFrame([(1, "2023-07-31 23:59:59"), (2, "2023-08-01 00:00:00"), (3, None)], "id int, d string")
    df = df.withColumn("d", F.col("d").cast("timestamp_ntz"))
    expired, current = split_by_date(df, "d", "2023-07-31")
    assert [r[0] for r in expired.collect()] == [1]
    assert sorted(r[0] for r in current.collect()) == [2, 3]


def test_overlay_plan_has_no_python_and_no_nested_loop(spark):
    alerts = spark.createDataFrame([(1, None, polygon([grid_box(0, 0, 100, 100)]))],
                                   "object_id long, data_img timestamp_ntz, ogr_geometry binary")
    mask = spark.createDataFrame([(polygon([grid_box(40, -10, 60, 110)]),)], "geom binary")
    plan = measure_current(alerts, mask, CleanConfig())._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "NestedLoop", "Cartesian"):
        assert bad not in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filters_reach_the_scan_and_columns_are_pruned(spark):
    from polymask import jobs
    from tests.conftest import data_dir

    d = data_dir("sf0.001")
    p = _plan(jobs.expired_alerts_by_month(spark, d))
    assert "LessThan(data_img,2023-08-01T00:00)" in p
    assert "ogr_geometry" not in p
    st = jobs.table(spark, d, "alerts")
    mask = jobs.table(spark, d, "mask_polygons").select("geom")
    p = _plan(measure_current(st, mask, CleanConfig()))
    assert "Or(GreaterThanOrEqual(data_img,2023-08-01T00:00),IsNull(data_img))" in p
    assert "ReadSchema: struct<object_id:bigint,data_img:timestamp_ntz,ogr_geometry:binary>" in p


def test_dissolve_by_class_laws(spark):
    from polymask import jobs
    from polymask.plans.spatial_reports import dissolve_by_class, mask_area_by_class_state
    from tests.conftest import data_dir

    raw = jobs.table(spark, data_dir("sf0.001"), "mask_polygons")
    base = {r["class_name"]: r for r in dissolve_by_class(raw).collect()}
    summed = {}
    for r in mask_area_by_class_state(raw).collect():
        summed[r["class_name"]] = summed.get(r["class_name"], 0.0) + r["area_km2"] * 1e6
    for cls, r in base.items():
        assert r["area_m2"] <= summed[cls] * (1 + 1e-9) + 1e-6
    one = raw.filter(F.col("class_name") == "d2023").limit(1)
    again = {r["class_name"]: r for r in dissolve_by_class(raw.unionByName(one)).collect()}
    assert again["d2023"]["num_features"] == base["d2023"]["num_features"] + 1
    assert again["d2023"]["num_polygons"] == base["d2023"]["num_polygons"]
    assert again["d2023"]["area_m2"] == pytest.approx(base["d2023"]["area_m2"], rel=1e-9)


def test_measuring_is_spread_over_all_partitions(spark):
    """Few bytes may take long to measure, so small tables are not gathered in few tasks."""
    _, measured = jobs._measured(spark, data_dir("sf0.001"))
    assert measured.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_each_pair_of_alerts_is_overlaid_once(spark):
    alerts = spark.createDataFrame([(i, polygon([grid_box(i, 0, i + 2, 2)])) for i in range(3)], "object_id long, ogr_geometry binary")
    pairs = overlapping_alert_pairs(alerts)
    assert sorted((r[0], r[1]) for r in pairs.collect()) == [(0, 1), (1, 2)]
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("pm_overlap_area(") == 1
