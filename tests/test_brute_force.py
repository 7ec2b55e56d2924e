"""Distributed plans against brute-force versions (cross joins) on the smallest real tables."""

import math

import pytest
from pyspark.sql import functions as F

from polymask import jobs
from polymask.functions import geometry as G
from polymask.plans.clean import CleanConfig, measure_current, stage_alerts
from tests.conftest import data_dir

D = data_dir("sf0.001")
CFG = CleanConfig()


def test_overlay_equals_cross_join_version(spark):
    staged = stage_alerts(jobs.table(spark, D, "alerts"), CFG).checkpoint()
    mask = jobs._prepared(spark, D)
    got = {r["object_id"]: r for r in measure_current(staged, mask, CFG).collect()}
    cur = staged.filter(~(F.to_date("data_img") <= F.lit("2023-07-31").cast("date")) | F.col("data_img").isNull())
    pairs = (cur.select("object_id", F.col("ogr_geometry").alias("a")).crossJoin(mask.select(F.col("geom").alias("m")))
                .filter(G.intersects("a", "m")))
    brute = (pairs.groupBy("object_id")
                  .agg(F.max(G.intersects(G.buffer("a", -CFG.eps), "m")).alias("candidate"),
                       (F.sum(G.geodesic_area(G.clip_piece("a", "m", CFG.eps))) / 1e4).alias("inside_ha"))
                  .collect())
    assert {r["object_id"] for r in brute} == set(got)
    for r in brute:
        g = got[r["object_id"]]
        assert g["candidate"] == r["candidate"]
        assert g["inside_ha"] == pytest.approx(r["inside_ha"], rel=1e-9, abs=1e-12)


def test_overlapping_pairs_equal_cross_join_version(spark):
    got = {(r[0], r[1]): r[2] for r in jobs.overlapping_alert_pairs(spark, D).collect()}
    a = jobs.table(spark, D, "alerts").select("object_id", G.make_valid("ogr_geometry").alias("g")).filter(
        G.planar_area("g") > 0).checkpoint()
    x = a.alias("x").crossJoin(a.alias("y")).filter(F.col("x.object_id") < F.col("y.object_id"))
    x = x.filter(G.intersects("x.g", "y.g")).select("x.object_id", "y.object_id", G.overlap_area("x.g", "y.g").alias("o"))
    brute = {(r[0], r[1]): r[2] for r in x.filter(F.col("o") > 0).collect()}
    assert got.keys() == brute.keys()
    for k, v in brute.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_clusters_equal_brute_force_components(spark):
    got = {r[0]: (r[1], r[2]) for r in jobs.alert_clusters(spark, D).collect()}
    a = jobs.table(spark, D, "alerts").select("object_id", G.make_valid("ogr_geometry").alias("g")).filter(
        G.bbox("g").isNotNull()).checkpoint()
    ids = [r[0] for r in a.collect()]
    x = a.alias("x").crossJoin(a.alias("y")).filter(F.col("x.object_id") < F.col("y.object_id"))
    edges = [(r[0], r[1]) for r in x.filter(G.intersects("x.g", "y.g")).select("x.object_id", "y.object_id").collect()]
    parent = {i: i for i in ids}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    expected = {i: (min(m), len(m)) for m in members.values() for i in m}
    assert got == expected


def test_approximate_reports_within_their_error(spark):
    alerts = jobs.table(spark, D, "alerts")
    exact = {r[0]: r[1] for r in alerts.filter(F.col("uuid").isNotNull()).groupBy("uf").agg(
        F.countDistinct("uuid")).collect()}
    for r in jobs.approx_distinct_uuids_by_state(spark, D).collect():
        assert r[1] == pytest.approx(exact.get(r[0], 0), rel=0.05, abs=0)
    n = alerts.count()
    counts = {r[0]: r[1] for r in alerts.groupBy("geocode").count().collect()}
    got = {r[0]: r[1] for r in jobs.approx_heavy_municipalities(spark, D).collect()}
    for g, c in counts.items():
        if c >= 0.01 * n:
            assert g in got
        if c < 0.009 * n:
            assert g not in got
    for g, c in got.items():
        assert abs(c - counts[g]) <= 0.001 * n
    lags = jobs.approx_publication_lag_quantiles(spark, D).collect()
    vals = {}
    for r in alerts.select("uf", "published_at", "data_img").collect():
        if r[2] is not None:
            vals.setdefault(r[0], []).append((r[1] - r[2]).total_seconds() / 86400)
    for r in lags:
        v = sorted(vals[r["uf"]])
        assert r["n"] == len(v)
        for q, got_v in ((0.5, r["p50"]), (0.95, r["p95"])):
            exact_rank = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if abs(x - got_v) <= 1e-9]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * len(v) + 1e-9


def test_mask_components_equal_brute_force(spark):
    from polymask.plans.mask import mask_pieces
    from polymask.plans.spatial_reports import mask_components

    raw = jobs.table(spark, data_dir("odd"), "mask_polygons")
    got = sorted(tuple(r) for r in mask_components(raw).collect())
    p = mask_pieces(raw, 2023).withColumn("pid", F.monotonically_increasing_id()).checkpoint()
    rows = p.select("pid", "gid").collect()
    x = p.alias("x").crossJoin(p.alias("y")).filter(
        (F.col("x.pid") < F.col("y.pid")) & F.col("x.class_name").eqNullSafe(F.col("y.class_name")))
    pairs = x.filter(G.intersects("x.geom", "y.geom")).select("x.pid", "y.pid").collect()
    parent = {r[0]: r[0] for r in rows}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    first = {}
    for pid, gid in rows:
        c = find(pid)
        first[c] = min(first.get(c, gid), gid)
    assert got == sorted({(gid, first[find(pid)]) for pid, gid in rows})


def test_overlay_does_not_depend_on_cell_size_or_partitions(spark):
    from polymask.plans.overlay import measure_alerts

    staged = stage_alerts(jobs.table(spark, D, "alerts"), CFG).checkpoint()
    mask = jobs._prepared(spark, D)
    cur = staged.filter(F.col("data_img").isNull() | (F.to_date("data_img") > F.lit("2023-07-31").cast("date")))
    cur = cur.select("object_id", "ogr_geometry")

    def run(cell):
        rows = measure_alerts(cur, mask, "object_id", "ogr_geometry", CFG.eps, cell_size=cell).collect()
        return {r["object_id"]: (r["candidate"], r["num_fractions"], round(r["outside_ha"] or 0, 9)) for r in rows}

    base = run(None)
    assert run(0.003) == base
    assert run(0.2) == base
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert run(None) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
