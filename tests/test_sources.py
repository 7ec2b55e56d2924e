import tempfile

import pytest

from polymask.sources.tables import append_by_name, scan_features, write_table
from tests.conftest import polygon


def test_scan_checks_roles_and_records_the_srid(spark):
    d = tempfile.mkdtemp(prefix="scan-")
    rows = [(1, "u", "C", None, polygon([[(0, 0), (1, 0), (1, 1), (0, 0)]]), "extra")]
    df = spark.createDataFrame(rows, "object_id long, uuid string, class_name string, data_img timestamp_ntz, "
                                     "ogr_geometry binary, other string")
    df.write.parquet(d + "/ok")
    out = scan_features(spark, d + "/ok")
    assert out.columns == df.columns
    assert out.schema["ogr_geometry"].metadata["srid"] == 4674
    df.drop("uuid").write.parquet(d + "/no_uuid")
    with pytest.raises(ValueError, match="uuid"):
        scan_features(spark, d + "/no_uuid")
    df.withColumn("ogr_geometry", df["other"]).write.parquet(d + "/text_geom")
    with pytest.raises(ValueError, match="binary"):
        scan_features(spark, d + "/text_geom")


def test_append_by_name_and_write_once(spark):
    d = tempfile.mkdtemp(prefix="append-") + "/t"
    base = spark.createDataFrame([(1, "a")], "gid long, uuid string")
    write_table(base, d)
    append_by_name(spark.createDataFrame([("b", 2)], "uuid string, gid long"), d)
    assert sorted(tuple(r) for r in spark.read.parquet(d).collect()) == [(1, "a"), (2, "b")]
    assert spark.read.parquet(d).columns == ["gid", "uuid"]
    with pytest.raises(ValueError, match="gid"):
        append_by_name(spark.createDataFrame([("c",)], "uuid string"), d)
    with pytest.raises(Exception):
        write_table(base, d)
