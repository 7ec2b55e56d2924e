"""Laws of the yearly clean on tables with NULLs, repeated rows and repeated keys."""

import duckdb
import pytest
from pyspark.sql import functions as F

from polymask import jobs
from tests.conftest import data_dir

D = data_dir("odd")


@pytest.fixture(scope="module")
def result(spark):
    return jobs._clean(spark, D)


def test_outputs_partition_the_alerts(spark, result):
    alerts = jobs.table(spark, D, "alerts")
    ids = sorted(r[0] for r in alerts.select("object_id").collect())
    parts = [result.removed, result.masked, result.kept]
    assert sorted(r[0] for p in parts for r in p.select("object_id").collect()) == ids
    assert result.routing.groupBy("object_id").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("name", jobs.TARGETS)
def test_pruned_targets_equal_sql_not_in(spark, result, name):
    con = duckdb.connect()
    con.execute(f"CREATE TABLE t AS SELECT * FROM read_parquet('{D}/{name}.parquet')")
    kept = [(r[0],) for r in result.kept.select("uuid").collect()]
    con.execute("CREATE TABLE s (uuid VARCHAR)")
    if kept:
        con.executemany("INSERT INTO s VALUES (?)", kept)
    con.execute("DELETE FROM t WHERE uuid NOT IN (SELECT uuid FROM s)")
    cols = "gid, uuid, class_name, view_date, area_km, county, uf, publish_month"
    expected = sorted(con.execute(f"SELECT {cols} FROM t").fetchall(), key=repr)
    got = sorted((tuple(r) for r in result.target(name).select(*cols.split(", ")).collect()), key=repr)
    assert got == expected


def test_masked_rows_are_listed_partial_overlaps(spark, result):
    m = result.masked.join(result.routing, "object_id")
    assert m.filter(F.col("reason") != "partial_listed").count() == 0
    assert m.filter(~F.col("class_name").isin("MINERACAO", "DESMATAMENTO_CR", "DESMATAMENTO_VEG")).count() == 0
