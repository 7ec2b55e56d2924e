import datetime as dt
import struct

import pytest
from conftest import box, data_dir, multipolygon, polygon
from pyspark.sql import functions as F

from polymask import jobs
from polymask.functions import geometry as G
from polymask.sources.shapefile import decode_archive, open_members, shp_records
from polymask.sources.shapefile_export import write_archives

FIELDS = {"id": "bigint", "name": "string", "seen": "date", "km": "double", "uf": "string"}
SCHEMA = "_to string, id long, name string, seen date, km double, uf string, geom binary"


def features(rows):
    return [f for r in rows for f in decode_archive("a.zip", bytes(r["content"]), FIELDS)[0]]


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path / "delivery")


def test_groups_are_cut_into_archives_in_order_of_the_key(spark, folder):
    square = polygon([box(0, 0, 1, 1)])
    rows = [("kept", i, f"n{i}", None, None, uf, square) for i, uf in enumerate(["PA", None, "PA", "P/A", "PA", None, "PA", "PA", "P A"])]
    out = write_archives(spark.createDataFrame(rows[::-1], SCHEMA), folder, {"_to": "destination", "uf": "uf"}, "id", "geom", size=2).collect()
    found = {(r["destination"], r["uf"], r["part_no"]): [int(f["id"]) for f in features([r])] for r in out}
    assert found == {("kept", "PA", 1): [0, 2], ("kept", "PA", 2): [4, 6], ("kept", "PA", 3): [7], ("kept", None, 1): [1, 5],
                     ("kept", "P/A", 1): [3], ("kept", "P A", 1): [8]}
    assert all(r["num_records"] == len(features([r])) for r in out)


def test_values_and_shapes_come_back(spark, folder):
    hole = polygon([box(0, 0, 9, 9), box(2, 2, 3, 3)[::-1]])
    two = multipolygon([[box(0, 0, 1, 1)[::-1]], [box(5, 5, 6, 6)]])
    flat = polygon([[(0, 0), (1, 1), (0, 0), (0, 0)]])
    rows = [("x", 1, "São João", dt.date(2023, 7, 31), 1.2345678, "PA", hole), ("x", 2, "é" * 200, None, -0.5, "PA", two),
            ("x", 3, None, dt.date(987, 1, 2), float("nan"), "PA", flat), ("x", 4, "", None, None, "PA", None), ("x", -5, " a ", None, 1e30, "PA", two)]
    out = write_archives(spark.createDataFrame(rows, SCHEMA), folder, {"_to": "to"}, "id", "geom").collect()
    got = {int(f["id"]): f for f in features(out)}
    assert [got[i]["name"] for i in (1, 2, 3, 4, -5)] == ["São João", "é" * 127, None, None, " a"]
    assert [got[i]["seen"] for i in (1, 2, 3)] == [dt.date(2023, 7, 31), None, dt.date(987, 1, 2)]
    assert [got[i]["km"] for i in (1, 2, 3, 4, -5)] == [1.234568, -0.5, None, None, 1e30]
    assert [got[i]["geom"] is None for i in (1, 2, 3, 4)] == [False, False, True, True]
    shapes = spark.createDataFrame([(hole, got[1]["geom"]), (two, got[2]["geom"])], "a binary, b binary")
    assert shapes.filter(G.shape_key("a") == G.shape_key("b")).count() == 2
    members, encoding = open_members(bytes(out[0]["content"]))
    assert encoding == "UTF-8" and len(members["shx"]) == 100 + 8 * 5
    for i, (_, body) in enumerate(shp_records(members["shp"])):  # every index entry leads to its record
        at, words = struct.unpack_from(">2i", members["shx"], 100 + 8 * i)
        assert struct.unpack_from(">2i", members["shp"], 2 * at) == (i + 1, words)


def test_no_features_give_no_archive(spark, folder):
    assert write_archives(spark.createDataFrame([], SCHEMA), folder, {"_to": "to"}, "id", "geom").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_yearly_outputs_hold_every_alert_once(spark, scale):
    out = jobs.export_yearly_outputs(spark, data_dir(scale)).collect()
    alerts = jobs.table(spark, data_dir(scale), "alerts")
    got = [(int(f["object_id"]), r["destination"], f["reason"]) for r in out
           for f in decode_archive("a.zip", bytes(r["content"]), {"object_id": "bigint", "reason": "string"})[0]]
    assert sorted(g[0] for g in got) == [r[0] for r in alerts.select("object_id").orderBy("object_id").collect()]
    assert {g[1] for g in got} <= {"kept", "masked", "removed"}
    assert sum(r["num_records"] for r in out) == alerts.agg(F.count("*")).first()[0]
