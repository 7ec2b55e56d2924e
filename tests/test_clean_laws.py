"""End-to-end laws of the yearly clean on the smallest tables."""

import pytest
from pyspark.sql import functions as F

from polymask import jobs
from polymask.functions import geometry as G
from polymask.operators.spatial_join import bbox_join, with_bbox
from polymask.plans.clean import DESTINATIONS, clean_by_mask
from polymask.session import fresh_dir
from tests.conftest import data_dir

D = data_dir("sf0.001")


@pytest.fixture(scope="module")
def result(spark):
    return jobs._clean(spark, D)


def test_every_alert_routed_once_and_outputs_partition_the_alerts(spark, result):
    alerts = jobs.table(spark, D, "alerts")
    routing = result.routing
    assert routing.count() == alerts.count() == routing.select("object_id").distinct().count()
    ids = {r[0] for r in alerts.select("object_id").collect()}
    parts = [result.removed, result.masked, result.kept]
    seen = [r[0] for p in parts for r in p.select("object_id").collect()]
    assert sorted(seen) == sorted(ids)
    assert result.masked.columns == alerts.columns
    assert result.removed.columns == alerts.columns + ["reason"]
    bad = routing.filter(~F.col("reason").isin(list(DESTINATIONS)))
    assert bad.count() == 0


def test_route_candidates_agrees_with_the_clean(spark, result):
    rc = jobs.route_candidates(spark, D).select("object_id", F.col("reason").alias("r1"))
    full = result.routing.select("object_id", F.col("reason").alias("r2"))
    j = rc.join(full, "object_id")
    assert j.count() == rc.count()
    assert j.filter(F.col("r1") != F.col("r2")).count() == 0


def test_candidates_and_clear_alerts_split_the_current_ones(spark):
    cur = jobs.split_alerts_by_cutoff(spark, D).filter(~F.col("expired")).select("object_id")
    cand = {r[0] for r in jobs.candidate_alerts(spark, D).collect()}
    clear = {r[0] for r in jobs.alerts_clear_of_mask(spark, D).collect()}
    assert not cand & clear
    assert cand | clear == {r[0] for r in cur.collect()}


def test_prepared_mask_polygons_of_a_class_do_not_overlap(spark):
    m = jobs.prepare_yearly_mask(spark, D).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    a = with_bbox(m.select(F.col("id").alias("ia"), F.col("class_name").alias("ca"), F.col("geom").alias("ga")), "ga", "a_")
    b = with_bbox(m.select(F.col("id").alias("ib"), F.col("class_name").alias("cb"), F.col("geom").alias("gb")), "gb", "b_")
    pairs = bbox_join(a, b, "a_", "b_").filter((F.col("ia") < F.col("ib")) & F.col("ca").eqNullSafe(F.col("cb")))
    shared = pairs.select(G.overlap_area("ga", "gb").alias("o")).agg(F.coalesce(F.max("o"), F.lit(0.0))).first()[0]
    assert shared < 1e-6
    assert m.filter(~G.is_valid("geom")).count() == 0


def test_rerun_is_refused_then_resumed(spark):
    out = fresh_dir(spark, "laws")
    args = (jobs.table(spark, D, "alerts"), jobs.table(spark, D, "mask_polygons"),
            {n: jobs.table(spark, D, n) for n in jobs.TARGETS}, out)
    first = clean_by_mask(spark, *args)
    with pytest.raises(FileExistsError):
        clean_by_mask(spark, *args)
    again = clean_by_mask(spark, *args, resume=True)
    assert again.attempt_dir == first.attempt_dir


def test_stream_routing_equals_batch_routing(spark, result):
    s = jobs.stream_route_alerts(spark, D)
    diff = s.join(result.routing, ["object_id", "reason", "destination"], "left_anti")
    assert s.count() == result.routing.count() and diff.count() == 0


def test_dedup_stream_keeps_first_arrival_per_uuid(spark):
    alerts = jobs.table(spark, D, "alerts")
    got = jobs.stream_alert_intake_dedup(spark, D)
    from pyspark.sql import Window
    w = Window.partitionBy("uuid").orderBy("published_at", "object_id")
    expected = alerts.withColumn("r", F.row_number().over(w)).filter((F.col("r") == 1) | F.col("uuid").isNull())
    assert sorted(r[0] for r in got.select("object_id").collect()) == sorted(r[0] for r in expected.select("object_id").collect())


def test_backlog_year_2023_equals_the_clean(spark, result):
    b = jobs.backlog_clean_by_year(spark, D)
    assert b.select("year").distinct().count() == 5
    assert b.groupBy("year").count().filter(F.col("count") != result.routing.count()).count() == 0
    y = b.filter(F.col("year") == 2023).drop("year")
    assert y.join(result.routing, ["object_id", "reason", "destination"], "left_anti").count() == 0


def test_year_with_a_half_written_marker_is_finished_once(spark):
    args = [jobs.table(spark, D, "alerts"), jobs.table(spark, D, "mask_polygons"), jobs._targets(spark, D), fresh_dir(spark, "stopped")]
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{args[3]}/year=2023/_COMPLETE/_temporary/0")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    first = clean_by_mask(spark, *args, resume=True)
    assert clean_by_mask(spark, *args, resume=True).attempt_dir == first.attempt_dir
    with pytest.raises(FileExistsError):
        clean_by_mask(spark, *args)
