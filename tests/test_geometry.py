import pytest
from pyspark.sql import functions as F

from polymask.functions import geometry as G
from tests.conftest import box, grid_box, multipolygon, polygon


def one(spark, expr, *shapes):
    df = spark.createDataFrame([tuple(shapes)], ", ".join(f"g{i} binary" for i in range(len(shapes))))
    return df.select(expr.alias("v")).first()["v"]


def test_geodesic_area_of_grid_square(spark):
    a = one(spark, G.geodesic_area("g0"), polygon([grid_box(0, 0, 100, 100)]))
    assert a == pytest.approx(1212714.67, rel=1e-6)


@pytest.mark.parametrize("side,expected", [(0.05, 0.303), (0.1, 1.213)])
def test_geodesic_area_of_slivers(spark, side, expected):
    a = one(spark, G.geodesic_area("g0"), polygon([grid_box(0, 0, side, side)]))
    assert a == pytest.approx(expected, abs=1e-3)


def test_holes_are_subtracted(spark):
    g = polygon([box(0, 0, 10, 10), box(2, 2, 4, 4)[::-1]])
    assert one(spark, G.planar_area("g0"), g) == pytest.approx(96)
    whole = one(spark, G.geodesic_area("g0"), polygon([box(0, 0, 10, 10)]))
    hole = one(spark, G.geodesic_area("g0"), polygon([box(2, 2, 4, 4)]))
    assert one(spark, G.geodesic_area("g0"), g) == pytest.approx(whole - hole, rel=1e-12)


def test_bowtie_is_invalid_and_repairs_to_two_triangles(spark):
    g = polygon([[(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]])
    assert one(spark, G.is_valid("g0"), g) is False
    assert one(spark, G.planar_area("g0"), g) == pytest.approx(0)
    assert one(spark, G.planar_area(G.make_valid("g0")), g) == pytest.approx(2)
    assert one(spark, G.num_polygons(G.make_valid("g0")), g) == 2


def test_doubly_covered_area_becomes_a_gap(spark):
    g = multipolygon([[box(0, 0, 2, 2)], [box(1, 1, 3, 3)]])
    assert one(spark, G.is_valid("g0"), g) is False
    assert one(spark, G.planar_area(G.make_valid("g0")), g) == pytest.approx(6)


def test_valid_shapes_come_back_unchanged(spark):
    g = polygon([box(0, 0, 1, 1)], ">")
    assert bytes(one(spark, G.make_valid("g0"), g)) == g


def test_unclosed_ring_decodes_but_is_invalid(spark):
    g = polygon([[(0, 0), (1, 0), (1, 1), (0, 1)]])
    assert one(spark, G.readable("g0"), g) is True
    assert one(spark, G.is_valid("g0"), g) is False
    assert one(spark, G.readable("g0"), b"\x01\x03\x00") is False


def test_big_endian_equals_little_endian(spark):
    le, be = polygon([box(0, 0, 3, 1)], "<"), polygon([box(0, 0, 3, 1)], ">")
    assert one(spark, G.geodesic_area("g0"), le) == one(spark, G.geodesic_area("g0"), be)
    assert bytes(one(spark, G.shape_key("g0"), le)) == bytes(one(spark, G.shape_key("g0"), be))


def test_shape_key_ignores_start_point_and_direction(spark):
    a = polygon([box(0, 0, 2, 1)])
    ring = box(0, 0, 2, 1)[:-1]
    b = polygon([[*ring[2:], *ring[:2], ring[2]][::-1]])
    assert bytes(one(spark, G.shape_key("g0"), a)) == bytes(one(spark, G.shape_key("g0"), b))


def test_empty_and_null(spark):
    empty = polygon([])
    assert one(spark, G.is_empty("g0"), empty) is True
    assert one(spark, G.is_valid("g0"), empty) is True
    assert one(spark, G.bbox("g0"), empty) is None
    assert one(spark, G.dump("g0"), empty) == []
    df = spark.createDataFrame([(None,)], "g binary")
    row = df.select(G.is_valid("g").alias("v"), G.geodesic_area("g").alias("a")).first()
    assert row["v"] is None and row["a"] is None


def test_predicates_and_overlay(spark):
    a, b = polygon([box(0, 0, 2, 2)]), polygon([box(2, 0, 4, 2)])
    assert one(spark, G.intersects("g0", "g1"), a, b) is True
    assert one(spark, G.covered_by("g0", "g1"), a, b) is False
    assert one(spark, G.overlap_area("g0", "g1"), a, b) == 0
    c = polygon([box(1, 0, 3, 2)])
    assert one(spark, G.planar_area(G.intersection("g0", "g1")), a, c) == pytest.approx(2)
    assert one(spark, G.planar_area(G.difference("g0", "g1")), a, c) == pytest.approx(2)
    assert one(spark, G.num_polygons(G.difference("g0", "g1")), polygon([box(0, 0, 3, 1)]),
               polygon([box(1, -1, 2, 2)])) == 2


def test_dump_and_bbox(spark):
    g = multipolygon([[box(0, 0, 1, 1)], [box(5, 5, 6, 7)]])
    assert len(one(spark, G.dump("g0"), g)) == 2
    assert one(spark, G.bbox("g0"), g) == [0, 0, 6, 7]


def test_unreadable_bytes_give_null_not_failure(spark):
    junk = b"\x01\x03\x00\x00\x00\xff\xff"  # made-up truncated bytes for the test
    df = spark.createDataFrame([(junk,)], "g binary")
    row = df.select(G.is_valid("g").alias("v"), G.make_valid("g").alias("m"), G.geodesic_area("g").alias("a"),
                    G.bbox("g").alias("b"), G.readable("g").alias("r")).first()
    assert (row["v"], row["m"], row["a"], row["b"], row["r"]) == (None, None, None, None, False)


def test_validation_lists_every_problem(spark):
    from polymask.plans.quality import alert_problems

    # made-up alert rows for the test
    rows = [(1, "u1", None, None, None), (2, "u1", "A", None, b"\x01\x03\x00"),
            (3, None, "B", None, polygon([])), (4, "u2", "C", None, polygon([[(0, 0), (1, 0), (2, 0), (0, 0)]]))]
    df = spark.createDataFrame(rows, "object_id long, uuid string, class_name string, data_img timestamp_ntz, ogr_geometry binary")
    got = {(r[0], r[1]) for r in alert_problems(df).collect()}
    assert got == {(1, "null_shape"), (1, "null_date"), (1, "null_class"), (1, "repeated_uuid"),
                   (2, "unreadable_shape"), (2, "null_date"), (2, "repeated_uuid"),
                   (3, "empty_shape"), (3, "null_date"), (3, "null_uuid"),
                   (4, "zero_area"), (4, "invalid_shape"), (4, "null_date")}


def test_erase_leaves_the_surroundings_and_the_hole_of_a_ring(spark):
    """Both pieces lie inside the shape, the smaller one in the hole of the other."""
    ring = polygon([grid_box(10, 10, 60, 60), grid_box(20, 20, 50, 50)])
    pieces = [ring, polygon([grid_box(30, 30, 40, 40)])]
    df = spark.createDataFrame([(polygon([grid_box(0, 0, 100, 100)]), pieces)], "g binary, pieces array<binary>")
    left = df.select(G.erase("g", "pieces", 1e-9).alias("g")).select(G.num_polygons("g"), G.planar_area("g"), G.is_valid("g")).first()
    assert left[0] == 2 and left[2]
    assert left[1] == pytest.approx((10000 - 2500 + 900 - 100) * 1e-8, rel=1e-3)


def test_growing_a_shape_by_eps_adds_no_points(spark):
    a = polygon([grid_box(0, 0, 100, 100)])
    left = G.erase("g0", F.array().cast("array<binary>"), 1e-9)
    assert one(spark, G.num_points(left), a) == 5


def union_of(spark, *shapes):
    df = spark.createDataFrame([(list(shapes),)], "gs array<binary>")
    return df.select(G.union_all("gs").alias("u"))


def test_union_leaves_polygons_that_meet_no_other_as_they_are(spark):
    alone = polygon([box(20, 20, 23, 21)[::-1]])  # clockwise, like every outer ring of a union
    parts = union_of(spark, polygon([box(0, 0, 2, 2)]), alone, polygon([box(1, 1, 3, 3)])).select(G.dump("u")).first()[0]
    assert len(parts) == 2 and alone in [bytes(p) for p in parts]


def test_union_of_a_frame_with_many_squares(spark):
    frame = polygon([box(0, 0, 40, 40), box(10, 10, 30, 30)[::-1]])
    across = [polygon([box(x, 9, x + 1, 11)]) for x in range(12, 28, 2)]  # half of each reaches into the hole
    within = [polygon([box(x, 20, x + 1, 21)]) for x in range(12, 28, 2)]  # islands in the hole
    chain = [polygon([box(50 + x, 0, 52 + x, 1)]) for x in range(30)]
    row = union_of(spark, *across, frame, *within, *chain).select(G.planar_area("u"), G.num_polygons("u"), G.is_valid("u")).first()
    assert row[0] == pytest.approx(1200 + 8 + 8 + 31) and row[1:] == (10, True)
