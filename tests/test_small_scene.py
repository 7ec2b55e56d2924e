"""Spatial reports over a scene of a few rectangles whose results are worked out by hand."""

import datetime as dt

import pytest

from polymask import jobs
from tests.conftest import grid_box, multipolygon, polygon

LATER, BEFORE = dt.datetime(2023, 9, 1), dt.datetime(2023, 7, 31)
CELL = 1e-8  # square degrees of a grid unit


def rect(*corners):
    return polygon([grid_box(*corners)])


#: A ring that crosses itself: two triangles of 25 units each, with opposite turns.
BOW = polygon([[(-60 + x / 1e4, -10 + y / 1e4) for x, y in [(0, 500), (10, 510), (10, 500), (0, 510), (0, 500)]]])
ALERTS = [
    (1, LATER, "MINERACAO", rect(0, 0, 100, 100), 7, 2.0),        # half under feature 1, a tenth under feature 2 too
    (2, LATER, None, rect(200, 0, 300, 100), 7, 3.0),             # touches feature 1 along an edge
    (3, BEFORE, None, rect(60, 20, 70, 30), 7, 4.0),              # inside feature 1, but expired
    (4, None, "X", rect(60, 20, 70, 30), None, 5.0),              # the same ground, without a date
    (5, LATER, "X", None, 8, 6.0),
    (6, LATER, "X", polygon([grid_box(60, 20, 70, 30)[::-1]], ">"), 7, None),  # the same ground, encoded otherwise
    (7, LATER, "X", rect(198, 200, 298, 300), 7, 1.0),            # a fiftieth under feature 3
]
MASK = [
    (1, "d2023", rect(50, 0, 200, 100)),
    (2, "r2023", rect(0, 0, 100, 10)),
    (3, "d2023", multipolygon([[grid_box(100, 200, 200, 300), grid_box(120, 220, 130, 230)[::-1]], [grid_box(400, 400, 410, 410)]])),
    (4, "d2020", rect(0, 0, 300, 300)),                           # another year
    (5, "d2023", None),
    (6, "d2023", BOW),
]


@pytest.fixture(scope="module")
def scene(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("scene"))
    alerts = [(i, f"u{i}", c, d, a, g, s) for i, d, c, s, g, a in ALERTS]
    spark.createDataFrame(alerts, "object_id long, uuid string, class_name string, data_img timestamp_ntz, area_total_km double, geocode long, ogr_geometry binary").write.parquet(folder + "/alerts.parquet")
    spark.createDataFrame(MASK, "gid long, class_name string, geom binary").write.parquet(folder + "/mask_polygons.parquet")
    spark.createDataFrame([(7, "Seven", "PA", 1.0, True)], "geocode long, name string, uf string, area_km2 double, in_legal_amazon boolean").write.parquet(folder + "/municipalities.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_pairs_of_alerts_and_features(spark, scene):
    touching = [(1, 1), (1, 2), (2, 1), (3, 1), (4, 1), (6, 1), (7, 3)]
    assert rows(jobs.alert_mask_intersecting_pairs(spark, scene)) == touching
    assert rows(jobs.alert_mask_box_pairs(spark, scene)) == touching
    assert rows(jobs.alerts_covered_by_mask_feature(spark, scene)) == [(3, 1), (4, 1), (6, 1)]
    own = {r[0]: r[1] * 1e4 for r in jobs.geodesic_area_by_alert(spark, scene).collect() if r[1]}
    shares = {(a, g): m2 / own[a] for a, g, m2 in jobs.alert_mask_pair_overlap(spark, scene).collect()}
    assert shares == pytest.approx({(1, 1): .5, (1, 2): .1, (2, 1): 0, (3, 1): 1, (4, 1): 1, (6, 1): 1, (7, 3): .02}, abs=1e-5)


def test_current_alerts_against_the_mask(spark, scene):
    assert rows(jobs.candidate_alerts(spark, scene)) == [(1,), (4,), (6,), (7,)]
    assert rows(jobs.alerts_clear_of_mask(spark, scene)) == [(2,), (5,)]
    report = {r["object_id"]: r for r in jobs.alert_mask_overlap_report(spark, scene).collect()}
    assert {i: r["outside_share"] for i, r in report.items()} == pytest.approx({1: .45, 2: 1, 4: 0, 5: None, 6: 0, 7: .98}, abs=1e-5)
    assert {i: r["num_fractions"] for i, r in report.items()} == {1: 1, 2: None, 4: 0, 5: None, 6: 0, 7: 1}
    assert [r["object_id"] for r in jobs.mostly_outside_alerts(spark, scene).collect()] == [7]
    by_class = {(i, c): m2 / 1e4 / report[i]["total_ha"] for i, c, m2 in jobs.alert_area_by_mask_class(spark, scene).collect()}
    assert by_class == pytest.approx({(1, "d2023"): .5, (1, "r2023"): .1, (4, "d2023"): 1, (6, "d2023"): 1, (7, "d2023"): .02}, abs=1e-5)


def test_shapes_of_the_mask(spark, scene):
    areas = {r[0]: r[1] / CELL for r in jobs.mask_nonzero_area(spark, scene).collect() if r[1] > CELL / 1e3}
    assert areas == pytest.approx({1: 15000, 2: 1000, 3: 10000, 4: 90000}, rel=1e-6)
    parts = jobs.explode_mask_parts(spark, scene).filter("gid = 3").orderBy("part_no").collect()
    assert [tuple(p)[:4] for p in parts] == [(3, 1, 2, 10), (3, 2, 1, 5)]
    assert [p["area_deg2"] / CELL for p in parts] == pytest.approx([9900, 100], rel=1e-6)
    repaired = {r[0]: (r[1], r[2]) for r in jobs.repair_mask_geometries(spark, scene).collect()}
    assert {g: valid for g, (valid, _) in repaired.items()} == {1: True, 2: True, 3: True, 4: True, 5: None, 6: False}
    assert repaired[6][1] / CELL == pytest.approx(50, rel=1e-5)
    assert sorted(r[0] for r in jobs.mask_parts_over_one_m2(spark, scene).collect()) == [1, 2, 3, 3, 4, 6, 6]
    kinds = {(r["source"], r["id"]): tuple(r)[2:] for r in jobs.geometry_validity_report(spark, scene).collect()}
    assert len(kinds) == len(ALERTS) + len(MASK)
    assert kinds["alerts", 5] == (None, None, None) and kinds["alerts", 6] == ("Polygon", False, True)
    assert kinds["mask_polygons", 3] == ("MultiPolygon", False, True) and kinds["mask_polygons", 6] == ("Polygon", False, False)


def test_reports_on_alerts(spark, scene):
    assert rows(jobs.duplicate_alert_shapes(spark, scene)) == [(3, 3, [3, 4, 6])]
    # All boxes have their centre within a tenth of a degree of the corner.
    assert rows(jobs.alert_density_grid(spark, scene)) == [(-600, -100, 6, 15.0)]
    own = {r[0]: r[1] or 0 for r in jobs.geodesic_area_by_alert(spark, scene).collect()}
    found = {r["geocode"]: r for r in jobs.alert_area_by_municipality(spark, scene).collect()}
    assert {g: (r["name"], r["uf"], r["alert_count"]) for g, r in found.items()} == {7: ("Seven", "PA", 5), None: (None, None, 2)}
    assert found[7]["area_ha"] == pytest.approx(sum(own[i] for i in (1, 2, 3, 6, 7)))
