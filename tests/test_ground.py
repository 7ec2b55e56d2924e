"""Ground counted once and nearest distances, against sets of unit squares.

All shapes are made up for the tests: rectangles in units of a hundredth of a degree, spread over
several cells of the grid that the library cuts shapes along."""

import collections
import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from polymask.functions import geometry as G
from polymask.operators.nearest import nearest_distance
from polymask.operators.tiles import union_in_levels, union_polygons
from tests.conftest import box, multipolygon, polygon

UNIT, X0, Y0 = 0.01, -60.0, -5.0
CUTOFF = dt.date(2023, 7, 31)
CLASSES = ["MINERACAO", "DESMATAMENTO_CR", "DEGRADACAO", "mineracao", None]
ALERTS = "object_id long, uf string, class_name string, data_img timestamp_ntz, satellite string, sensor string, ogr_geometry binary"
MASK = "gid long, class_name string, main_class string, geom binary"


def shape(x, y, w, h):
    return polygon([box(X0 + x * UNIT, Y0 + y * UNIT, X0 + (x + w) * UNIT, Y0 + (y + h) * UNIT)])


def squares(x, y, w, h):
    return {(i, j) for i in range(x, x + w) for j in range(y, y + h)}


def flat():
    return polygon([[(X0, Y0), (X0 + 1, Y0), (X0 + 2, Y0), (X0, Y0)]])


@pytest.fixture(scope="module")
def hectares(spark):
    """Area of a set of squares, from the areas of one square per row of the grid."""
    rows = spark.createDataFrame([(j, shape(0, j, 1, 1)) for j in range(100)], "j int, g binary")
    area = dict(rows.select("j", G.geodesic_area("g") / 10000).collect())
    return lambda found: sum(area[j] for _, j in found)


@pytest.fixture(scope="module")
def world(spark):
    rng = random.Random(11)
    spot = lambda size: (rng.randrange(60), rng.randrange(60), rng.randint(1, size), rng.randint(1, size))
    alerts = []
    for n in range(160):
        date = None if n % 23 == 0 else dt.datetime(2023, 1, 1, 12) + dt.timedelta(days=rng.randrange(330))
        alerts.append([n, rng.choice(["PA", "MT", None]), rng.choice(CLASSES), date, rng.choice(["A", None]), rng.choice(["x", "y"]), spot(6)])
    alerts += [[200 + n, *a[1:]] for n, a in enumerate(alerts[:40])]  # published again
    masks = [[n, rng.choice(["d2023", "r2023", "d2022", "d2021", "d2023 ", None]), rng.choice(["desmatamento", "residuo", None]), spot(9)] for n in range(50)]
    masks += [[60 + n, *m[1:]] for n, m in enumerate(masks[:10])]
    rows = [(*a[:-1], shape(*a[-1])) for a in alerts] + [(900, "PA", "MINERACAO", dt.datetime(2023, 2, 1), "A", "x", None), (901, "PA", "MINERACAO", dt.datetime(2023, 2, 1), "A", "x", flat())]
    features = [(*m[:-1], shape(*m[-1])) for m in masks] + [(99, "d2023", "desmatamento", None)]
    return alerts, masks, spark.createDataFrame(rows, ALERTS).repartition(4).cache(), spark.createDataFrame(features, MASK).cache()


def cover(shapes):
    return set().union(*(squares(*s) for s in shapes))


def expired_clearings(alerts):
    return [a for a in alerts if a[2] in ("MINERACAO", "DESMATAMENTO_CR") and a[3] and a[3].date() <= CUTOFF]


def of_2023(masks):
    return [m for m in masks if m[1] is None or m[1].endswith("2023")]


def regions(found):
    """Sets of squares joined by edges."""
    found = set(found)
    while found:
        region, edge = set(), [found.pop()]
        while edge:
            x, y = edge.pop()
            region.add((x, y))
            near = {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)} & found
            found -= near
            edge += near
        yield region


@pytest.mark.parametrize("size", [0.25, 0.03])
def test_union_does_not_depend_on_the_cells(spark, size):
    ring = [[box(-0.4, -0.4, 0.4, 0.4), box(-0.3, -0.3, 0.3, 0.3)]]
    shapes = [multipolygon(ring), polygon([box(0.3, -0.05, 0.7, 0.05)]), polygon([[(0.7, 0), (0.9, 0.2), (0.9, -0.2), (0.7, 0)]]), polygon([box(-0.01, -0.01, 0.01, 0.01)])]
    df = spark.createDataFrame([(None, g) for g in shapes], "k string, geom binary")
    found = sorted(tuple(r)[1:] for r in union_polygons(df, ["k"], size=size).select("k", G.planar_area("geom"), G.num_rings("geom"), G.num_points(G.shape_key("geom"))).collect())
    # The ring keeps its hole, the triangle touches it in one point only, and cuts leave no points behind.
    assert [r[1:] for r in found] == [(1, 5), (1, 4), (2, 14)]
    assert [r[0] for r in found] == pytest.approx([0.0004, 0.04, 0.28 + 0.03])
    assert union_polygons(df.limit(0), ["k"]).count() == 0


def test_a_large_group_is_united_in_levels(spark):
    df = spark.createDataFrame([(n % 2, shape(n % 50, 0, 2, 1)) for n in range(200)], "k int, geom binary")
    for r in union_in_levels(df, ["k"], batch=4).select(G.num_polygons("geom").alias("n"), G.planar_area("geom").alias("a")).collect():
        assert r.n == 1 and r.a == pytest.approx(50 * UNIT * UNIT)


def test_nearest_distance_equals_a_comparison_with_every_target(spark):
    rng = random.Random(4)
    targets = [(rng.randrange(100), rng.randrange(100), rng.randint(1, 4), rng.randint(1, 4)) for _ in range(60)] + [(3000, 1500, 2, 2), (-2500, 400, 300, 1)]
    shapes = [(rng.randrange(-400, 500), rng.randrange(-400, 500), rng.randint(1, 3), rng.randint(1, 3)) for _ in range(120)] + [(2900, -300, 1, 1), (3000, 1500, 1, 1), (3002, 1502, 1, 1)]
    df = spark.createDataFrame([*enumerate(shape(*s) for s in shapes), (500, None), (501, flat())], "id long, g binary")
    mask = spark.createDataFrame([(shape(*t),) for t in targets], "geom binary")

    def gap(a, b):
        x, y = (max(0, b[i] - a[i] - a[i + 2], a[i] - b[i] - b[i + 2]) for i in (0, 1))
        return UNIT * math.hypot(x, y)

    found = dict(nearest_distance(df, "id", "g", mask).collect())
    assert (len(found), found[500], found[501]) == (len(shapes) + 2, None, None)
    for n, s in enumerate(shapes):
        assert found[n] == pytest.approx(min(gap(s, t) for t in targets), abs=1e-11)
    assert {r.distance for r in nearest_distance(df, "id", "g", mask.limit(0)).collect()} == {None}


def test_small_groups_are_united_in_several_tasks(spark):
    shapes = spark.createDataFrame([(i, polygon([box(i, 0, i + 1, 1)])) for i in range(40)], "id long, geom binary")
    united = union_in_levels(shapes, ["id"]).withColumn("task", F.spark_partition_id())
    assert united.select("task").distinct().count() > 1
