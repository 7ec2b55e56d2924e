import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from polymask import jobs
from polymask.streaming import intake
from polymask.streaming.routing import route_stream, routed_so_far
from tests.conftest import data_dir

D = data_dir("sf0.001")


def land_in_two_files(spark, folder):
    """Writes the alerts as two Parquet files: earlier publications first."""
    alerts = jobs.table(spark, D, "alerts")
    cut = alerts.selectExpr("percentile_approx(published_at, 0.5)").first()[0]
    first = alerts.filter(F.col("published_at") <= F.lit(cut))
    second = alerts.filter(F.col("published_at") > F.lit(cut))
    return first, second


def test_dedup_state_survives_a_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    first, second = land_in_two_files(spark, base)
    first.coalesce(1).write.parquet(base + "/in/part1")
    schema = first.schema

    def run():
        s = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(base + "/in")
        intake.append_to_parquet(intake.first_arrivals(s), base + "/out", base + "/cp")

    run()
    second.coalesce(1).write.parquet(base + "/in/part2")
    run()
    run()  # nothing new: nothing written twice
    got = sorted(r[0] for r in spark.read.parquet(base + "/out").select("object_id").collect())
    alerts = jobs.table(spark, D, "alerts")
    w = Window.partitionBy("uuid").orderBy("published_at", "object_id")
    expected = alerts.withColumn("r", F.row_number().over(w)).filter((F.col("r") == 1) | F.col("uuid").isNull())
    assert got == sorted(r[0] for r in expected.select("object_id").collect())


def test_routing_stream_replay_writes_each_alert_once(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    first, second = land_in_two_files(spark, base)
    first.coalesce(1).write.parquet(base + "/in/part1")
    schema = first.schema
    mask = jobs._prepared(spark, D)

    def run():
        s = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(base + "/in")
        route_stream(spark, s, mask, base + "/out", base + "/cp")

    run()
    second.coalesce(1).write.parquet(base + "/in/part2")
    run()
    run()
    got = routed_so_far(spark, base + "/out")
    batch = jobs._clean(spark, D).routing
    assert got.count() == batch.count() == got.select("object_id").distinct().count()
    assert got.join(batch, ["object_id", "reason", "destination"], "left_anti").count() == 0


@pytest.fixture(scope="module")
def tables_in_folders(spark):
    """The small tables, each stored as a folder of three files."""
    base = tempfile.mkdtemp(prefix="stream-")
    for name in ("alerts", "mask_polygons", "mask_archives"):
        jobs.table(spark, D, name).repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_dedup_reads_a_table_of_many_files(spark, tables_in_folders):
    assert same_rows(jobs.stream_alert_intake_dedup(spark, tables_in_folders), jobs.stream_alert_intake_dedup(spark, D))


def test_daily_totals_read_a_table_of_many_files(spark, tables_in_folders):
    def rounded(df):
        return df.withColumn("area_km_sum", F.round("area_km_sum", 6))

    assert same_rows(rounded(jobs.stream_daily_alert_area(spark, tables_in_folders)), rounded(jobs.stream_daily_alert_area(spark, D)))


def test_late_alerts_are_found_in_a_table_of_many_files(spark, tables_in_folders):
    assert same_rows(jobs.stream_late_alert_monitor(spark, tables_in_folders), jobs.stream_late_alert_monitor(spark, D))


def test_mask_deliveries_are_read_from_a_table_of_many_files(spark, tables_in_folders):
    assert same_rows(jobs.stream_mask_archive_intake(spark, tables_in_folders), jobs.ingest_mask_archives(spark, D))


def test_alerts_are_routed_from_a_table_of_many_files(spark, tables_in_folders):
    assert same_rows(jobs.stream_route_alerts(spark, tables_in_folders), jobs.stream_route_alerts(spark, D))
