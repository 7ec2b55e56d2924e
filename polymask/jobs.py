"""Ready-to-run jobs over a folder of input tables.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet table per name
(``alerts``, ``mask_polygons``, ``published_alerts``, ``mask_layer_alerts``, ``mask_archives``,
``municipalities``), read as ``<data_dir>/<name>.parquet``. Jobs that write tables put them in a
fresh folder under the session's output root (see :func:`polymask.session.work_root`) and
return a DataFrame read back from what they wrote.

Mask year 2023, cut-off 2023-07-31 and the other defaults of
:class:`polymask.plans.clean.CleanConfig` apply throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polymask.functions import geometry as G
from polymask.operators.aggregates import fragment_stats
from polymask.operators.filters import current_condition, filter_mask_year
from polymask.operators.keys import attach_by_key, ratio_condition
from polymask.operators.nearest import nearest_distance
from polymask.operators.ordering import global_position
from polymask.operators.spatial_join import spatial_anti_join, spatial_semi_join
from polymask.plans import ground, quality, reports, spatial_reports
from polymask.plans.clean import CleanConfig, candidate_reason, clean_by_mask, destination_of, measure_current, reclean, stage_alerts
from polymask.plans.history import ProductionTables
from polymask.plans.mask import prepare_mask, prepare_masks
from polymask.plans.overlay import measure_alerts_by_year, touching_pairs
from polymask.session import checkpoint_dir, ensure, fresh_dir
from polymask.sources import shapefile, shapefile_export, split_delivery
from polymask.sources.tables import check_roles, check_unique_key, scan_features, write_table
from polymask.streaming import intake
from polymask.streaming.routing import route_stream, routed_so_far

CFG = CleanConfig()
TARGETS = ("published_alerts", "mask_layer_alerts")
BACKLOG_YEARS = (2019, 2020, 2021, 2022, 2023)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _setup(spark: SparkSession) -> None:
    ensure(spark)
    checkpoint_dir(spark)


def _alerts(spark, d) -> DataFrame:
    return table(spark, d, "alerts")


def _mask(spark, d) -> DataFrame:
    return table(spark, d, "mask_polygons")


def _targets(spark, d) -> dict[str, DataFrame]:
    return {n: table(spark, d, n) for n in TARGETS}


def _prepared(spark, d, year: int = 2023) -> DataFrame:
    return prepare_mask(_mask(spark, d), year).checkpoint()


def _measured(spark, d) -> tuple[DataFrame, DataFrame]:
    """(staged alerts, overlay measurements of current alerts), both materialised."""
    _setup(spark)
    staged = stage_alerts(_alerts(spark, d), CFG).checkpoint()
    return staged, measure_current(staged, _prepared(spark, d), CFG).checkpoint()


def _candidates(spark, d) -> tuple[DataFrame, DataFrame]:
    staged, m = _measured(spark, d)
    return staged, m.filter(F.col("candidate"))


def _clean(spark, d, cfg: CleanConfig = CFG):
    _setup(spark)
    return clean_by_mask(spark, _alerts(spark, d), _mask(spark, d), _targets(spark, d),
                         fresh_dir(spark, "clean"), cfg)


# ---------------------------------------------------------------------------- the yearly job

def clean_alerts_by_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annual clean: writes the mask, removed/masked/kept tables and pruned production
    tables, then returns the routing (object_id, reason, destination) of every alert."""
    return _clean(spark, data_dir).routing


def archive_removed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year's archive: removed alerts, whole, with all columns and the reason."""
    return _clean(spark, data_dir).removed


def publish_alert_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new production mask: partially overlapping alerts of the listed classes."""
    return _clean(spark, data_dir).masked


def publish_kept_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survivors of the clean, with their reason."""
    return _clean(spark, data_dir).kept


def prune_production_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both production tables cut to the kept alerts' uuids (SQL NOT IN), tagged by table."""
    r = _clean(spark, data_dir)
    out = None
    for n in TARGETS:
        t = r.target(n).select(F.lit(n).alias("table_name"), "*")
        out = t if out is None else out.unionByName(t)
    return out


def prune_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each production table would lose when pruned to this year's kept alerts."""
    r = _clean(spark, data_dir)
    kept = r.kept
    has_null = kept.select(F.coalesce(F.max(F.col("uuid").isNull()), F.lit(False))).scalar()
    out = None
    for n in TARGETS:
        before = table(spark, data_dir, n).agg(F.count(F.lit(1)).alias("rows_before"),
                                                F.count(F.when(F.col("uuid").isNull(), 1)).alias("null_uuid_rows"))
        after = r.target(n).agg(F.count(F.lit(1)).alias("rows_after"))
        t = before.select(F.lit(n).alias("table_name"), "rows_before", "null_uuid_rows").join(
            after.select(F.lit(n).alias("table_name"), "rows_after"), "table_name")
        out = t if out is None else out.unionByName(t)
    return out.select("table_name", "rows_before", "rows_after",
                      (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"),
                      "null_uuid_rows", has_null.alias("survivors_have_null"))


def backlog_clean_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes every alert against each of the masks of 2019-2023 (cut-off 31 July of the
    year), writing each year's outputs under that year; returns (year, object_id, reason,
    destination)."""
    _setup(spark)
    out_dir = fresh_dir(spark, "backlog")
    alerts, raw, targets = _alerts(spark, data_dir), _mask(spark, data_dir), _targets(spark, data_dir)
    check_unique_key(alerts, CFG.key)
    write_table(stage_alerts(alerts, CFG), out_dir + "/staged")
    staged = spark.read.parquet(out_dir + "/staged")
    out = None
    for year in BACKLOG_YEARS:
        r = clean_by_mask(spark, alerts, raw, targets, out_dir, CleanConfig(year=year), staged=staged)
        y = r.routing.select(F.lit(year).alias("year"), "object_id", "reason", "destination")
        out = y if out is None else out.unionByName(y)
    return out


def mask_backlog_by_year_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate measured against each of the masks of 2019-2023: (year, object_id, total_ha,
    outside_ha, num_fractions). The masks are written as one table, and the alerts are joined once."""
    _setup(spark)
    path = fresh_dir(spark, "backlog-masks") + "/masks"
    masks = prepare_masks(_mask(spark, data_dir), BACKLOG_YEARS).checkpoint()
    write_table(masks.withColumn("year", F.explode("years")).drop("years"), path)
    day = F.to_date(CFG.date_col)  # an alert is too old for the masks from its own season on
    last = F.when(day.isNull(), max(BACKLOG_YEARS)).otherwise(F.year(F.add_months(day, -7)))
    alerts = _alerts(spark, data_dir).filter(day.isNull() | (last >= min(BACKLOG_YEARS)))
    measured = measure_alerts_by_year(stage_alerts(alerts, CFG), masks, CFG.key, CFG.geom_col, last, CFG.eps)
    return measured.filter("candidate").select("year", "object_id", "total_ha", F.coalesce("outside_ha", F.lit(0.0)).alias("outside_ha"),
                                               F.coalesce("num_fractions", F.lit(0)).cast("long").alias("num_fractions"))


def prepare_yearly_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2023 mask, written as its own table: (class_name, geom, area_m2)."""
    _setup(spark)
    path = fresh_dir(spark, "mask") + "/mask_2023"
    write_table(prepare_mask(_mask(spark, data_dir), 2023), path)
    return spark.read.parquet(path)


def stage_alert_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working table: alerts with invalid shapes repaired, written after the key check."""
    _setup(spark)
    alerts = _alerts(spark, data_dir)
    check_unique_key(alerts, "object_id")
    path = fresh_dir(spark, "stage") + "/alerts_main"
    write_table(stage_alerts(alerts, CFG), path)
    return spark.read.parquet(path)


def read_alert_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert source with role columns checked and all columns untouched."""
    return scan_features(spark, f"{data_dir.rstrip('/')}/alerts.parquet")


def validate_alert_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """(object_id, problem) for every data problem of the alert view; the key check fails the
    run, and the list is written beside the working table."""
    _setup(spark)
    alerts = _alerts(spark, data_dir)
    check_roles(alerts, {"key": CFG.key, "date": CFG.date_col, "class": CFG.class_col, "uuid": CFG.uuid_col,
                         "geometry": CFG.geom_col}, CFG.geom_col)
    check_unique_key(alerts, "object_id")
    path = fresh_dir(spark, "stage") + "/alerts_quarantine"
    write_table(quality.alert_problems(alerts), path)
    return spark.read.parquet(path)


def alerts_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of alert rows with each of the nine problems (all listed)."""
    _setup(spark)
    return quality.problem_counts(quality.alert_problems(_alerts(spark, data_dir)), quality.ALERT_PROBLEMS, "alert_count")


def quarantine_bad_mask_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(gid, problem) for raw mask features the preparation drops or must repair; written
    beside the prepared mask."""
    _setup(spark)
    base = fresh_dir(spark, "mask")
    write_table(quality.mask_problems(_mask(spark, data_dir)), base + "/mask_quarantine_2023")
    return spark.read.parquet(base + "/mask_quarantine_2023")


def mask_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of raw mask rows with each of the eight problems (all listed)."""
    _setup(spark)
    return quality.problem_counts(quality.mask_problems(_mask(spark, data_dir)), quality.MASK_PROBLEMS, "feature_count")


# ---------------------------------------------------------------------------- stages

def split_alerts_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """(object_id, expired) for the 2023 cut-off."""
    return reports.expired_by_cutoff(_alerts(spark, data_dir))


def filter_mask_year_2023(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw mask features of 2023 by class name: (gid, class_name)."""
    return filter_mask_year(_mask(spark, data_dir), 2023).select("gid", "class_name")


def mask_nonzero_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """(gid, area_deg2) of raw mask features with positive stored planar area."""
    _setup(spark)
    m = _mask(spark, data_dir).select("gid", G.planar_area("geom").alias("area_deg2"))
    return m.filter(F.col("area_deg2") > 0)


def mask_parts_over_one_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """(gid, area_m2) per single polygon of repaired mask features above 1 m2."""
    _setup(spark)
    return spatial_reports.mask_parts_over(_mask(spark, data_dir))


def alerts_in_listed_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the three production-mask classes: (object_id, class_name)."""
    return reports.listed_class_alerts(_alerts(spark, data_dir))


def repair_mask_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """(gid, was_valid, area_deg2 after repair) for every raw mask feature."""
    _setup(spark)
    return spatial_reports.repair_report(_mask(spark, data_dir))


def geometry_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source, id, geom_type, is_empty, is_valid) for every alert and raw mask shape."""
    _setup(spark)
    return spatial_reports.validity_report(_alerts(spark, data_dir), _mask(spark, data_dir))


def explode_mask_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(gid, part_no, num_rings, num_points, area_deg2) per stored single polygon."""
    _setup(spark)
    return spatial_reports.explode_mask_parts(_mask(spark, data_dir))


def planar_area_by_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """(object_id, area_deg2) of every repaired alert shape."""
    _setup(spark)
    return _alerts(spark, data_dir).select("object_id", G.planar_area(G.make_valid("ogr_geometry")).alias("area_deg2"))


def geodesic_area_by_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """(object_id, area_ha) of every repaired alert shape on the GRS80 ellipsoid."""
    _setup(spark)
    return _alerts(spark, data_dir).select(
        "object_id", (G.geodesic_area(G.make_valid("ogr_geometry")) / 10000.0).alias("area_ha"))


def alert_mask_box_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(object_id, gid) of alerts and 2023 raw mask features with overlapping boxes."""
    _setup(spark)
    return spatial_reports.alert_mask_box_pairs(_alerts(spark, data_dir), filter_mask_year(_mask(spark, data_dir), 2023))


def alert_mask_intersecting_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(object_id, gid) whose repaired shapes share a point (2023 raw mask features)."""
    _setup(spark)
    p = spatial_reports.repaired_pairs(_alerts(spark, data_dir), filter_mask_year(_mask(spark, data_dir), 2023))
    return p.select("object_id", "gid")


def alerts_covered_by_mask_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """(object_id, gid) where one 2023 raw mask feature alone covers the alert."""
    _setup(spark)
    return spatial_reports.covered_pairs(_alerts(spark, data_dir), filter_mask_year(_mask(spark, data_dir), 2023))


def alert_mask_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """(object_id, gid, overlap_m2) for every intersecting pair."""
    _setup(spark)
    return spatial_reports.pair_overlap(_alerts(spark, data_dir), filter_mask_year(_mask(spark, data_dir), 2023))


def _current(spark, data_dir) -> DataFrame:
    """Current alerts with repaired shapes: (object_id, ogr_geometry)."""
    _setup(spark)
    current = _alerts(spark, data_dir).filter(current_condition("data_img", CFG.cutoff_date))
    return stage_alerts(current, CFG).select("object_id", CFG.geom_col)


def candidate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current alerts that genuinely overlap the prepared mask: (object_id)."""
    current = _current(spark, data_dir)
    return spatial_semi_join(current, _prepared(spark, data_dir), "object_id", CFG.geom_col, eps=CFG.eps).select("object_id")


def alerts_clear_of_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current alerts that are not candidates (kept without measurement): (object_id)."""
    current = _current(spark, data_dir)
    return spatial_anti_join(current, _prepared(spark, data_dir), "object_id", CFG.geom_col, eps=CFG.eps).select("object_id")


def clip_alerts_to_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: inside area (pieces gathered, not merged) and number of pieces."""
    _, c = _candidates(spark, data_dir)
    return c.select("object_id", "inside_ha", "num_pieces")


def erase_mask_from_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: outside area, own area and number of outside fragments."""
    _, c = _candidates(spark, data_dir)
    return c.select("object_id", F.coalesce(F.col("outside_ha"), F.lit(0.0)).alias("outside_ha"), "total_ha",
                    F.coalesce(F.col("num_fractions"), F.lit(0)).cast("long").alias("num_fractions"))


def _fragments(candidates: DataFrame) -> DataFrame:
    c = candidates
    return fragment_stats(c.filter(F.col("num_fractions") > 0).select("object_id", "outside"), "object_id", "outside")


def alert_fragment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate with a non-empty outside part: fragment count and area."""
    _, c = _candidates(spark, data_dir)
    return _fragments(c).select("object_id", "num_fractions", "area_ha")


def fragment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fragment rows ordered by fragment count (most first), then key, with their position."""
    _, c = _candidates(spark, data_dir)
    f = _fragments(c).select("object_id", "num_fractions")
    return global_position(f, [F.col("num_fractions").desc(), F.col("object_id").asc()])


def route_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules 3-8 applied to candidates only: (object_id, reason, destination)."""
    staged, c = _candidates(spark, data_dir)
    j = c.join(staged.select("object_id", "class_name"), "object_id")
    r = j.select("object_id", candidate_reason(CFG).alias("reason"))
    return r.withColumn("destination", destination_of(F.col("reason")))


def mostly_outside_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates whose fragment area is at least 0.95 of their own area (the first keep rule
    alone); candidates without fragments never match."""
    _, c = _candidates(spark, data_dir)
    j = attach_by_key(_fragments(c), c.select("object_id", "total_ha"), "object_id")
    return j.filter(ratio_condition(F.col("area_ha"), F.col("total_ha"), ">=", CFG.keep_ratio)).select(
        "object_id", "area_ha", "total_ha")


def alert_mask_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current alert: candidate flag, total, inside and outside area, share outside and
    fragment count (the audit sheet behind the routing)."""
    staged, m = _measured(spark, data_dir)
    current = staged.filter(current_condition("data_img", CFG.cutoff_date)).select(
        "object_id", (G.geodesic_area("ogr_geometry") / 10000.0).alias("_own_ha"))
    j = current.join(m, "object_id", "left")
    cand = F.coalesce(F.col("candidate"), F.lit(False))
    total = F.when(cand, F.col("total_ha")).otherwise(F.col("_own_ha"))
    outside = F.when(cand, F.coalesce(F.col("outside_ha"), F.lit(0.0))).otherwise(total)
    inside = F.when(cand, F.col("inside_ha")).otherwise(F.lit(0.0))
    share = F.when(total > 0, outside / total)
    return j.select("object_id", cand.alias("candidate"), total.alias("total_ha"), inside.alias("inside_ha"),
                    outside.alias("outside_ha"), share.alias("outside_share"),
                    F.when(cand, F.coalesce(F.col("num_fractions"), F.lit(0))).cast("long").alias("num_fractions"))


def alert_area_by_mask_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate and prepared-mask class: geodesic m2 of the alert under that class.

    Polygons of one class never overlap, so the area under the class's union is the sum of the
    per-polygon overlaps; classes may overlap one another, which this report exposes."""
    _setup(spark)
    staged = stage_alerts(_alerts(spark, data_dir), CFG).checkpoint()
    mask = _prepared(spark, data_dir)
    m = measure_current(staged, mask, CFG).filter(F.col("candidate")).select("object_id")
    cands = staged.join(m, "object_id", "left_semi").select("object_id", "ogr_geometry")
    pairs = touching_pairs(cands, mask, "object_id", "ogr_geometry", "geom", ("class_name",))
    per = pairs.select("object_id", "class_name", G.overlap_area("_ag", "_mg").alias("_a"))
    out = per.groupBy("object_id", "class_name").agg(F.sum("_a").alias("area_m2"))
    return out.filter(F.col("area_m2") > 0)


def alert_mask_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(object_id, distance_deg) from each alert clear of the mask to the nearest mask polygon."""
    current, mask = _current(spark, data_dir).checkpoint(), _prepared(spark, data_dir)
    clear = spatial_anti_join(current, mask, "object_id", CFG.geom_col, eps=CFG.eps).checkpoint()
    near = nearest_distance(clear, "object_id", CFG.geom_col, mask)
    return near.select("object_id", F.when(F.col("distance") < 1e-12, 0.0).otherwise(F.col("distance")).alias("distance_deg"))


# ---------------------------------------------------------------------------- ground counted once

def merge_production_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mask for the next season: the year's prepared mask and the alerts set aside as mask, merged
    into polygons that share no ground and written as a table of their own."""
    r = _clean(spark, data_dir)
    path = fresh_dir(spark, "production-mask") + "/merged"
    write_table(ground.merge_masks(r.table("mask"), r.masked, CFG.geom_col), path)
    return spark.read.parquet(path)


def first_alerted_area_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deforested ground per state and month, counted in the month alerts first reported it."""
    _setup(spark)
    return ground.first_alerted_by_month(_alerts(spark, data_dir))


def mask_alerted_beforehand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature of the 2023 mask, the area that expired deforestation alerts had reported."""
    _setup(spark)
    return ground.alerted_beforehand(_alerts(spark, data_dir), _mask(spark, data_dir), CFG.year, CFG.cutoff_date)


def degradation_turned_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degradation alerts whose ground was reported as cleared later: when first and how much."""
    _setup(spark)
    return ground.turned_clearing(_alerts(spark, data_dir))


def alert_confirmation_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per satellite and sensor, the ground its expired alerts reported and the 2023 mask confirms."""
    _setup(spark)
    return ground.confirmed_by_sensor(_alerts(spark, data_dir), _mask(spark, data_dir), CFG.year, CFG.cutoff_date)


def first_cleared_year_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """All deforested ground once, under the first year that mapped it, written as a table."""
    _setup(spark)
    path = fresh_dir(spark, "cleared") + "/first_year"
    write_table(ground.first_cleared_map(_mask(spark, data_dir)), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------- production tables

def retain_published_by_view_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """published_alerts rows kept by ``uuid NOT IN (alert uuids)``."""
    return reports.retain_by_view(_alerts(spark, data_dir), table(spark, data_dir, "published_alerts"))


def move_production_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history table after production alerts up to the cut-off have moved into it."""
    checkpoint_dir(spark)
    tables = ProductionTables(spark, fresh_dir(spark, "production")).start(table(spark, data_dir, "published_alerts"))
    return tables.move_to_history(_alerts(spark, data_dir), CFG.cutoff_date).history


def orphan_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production rows whose uuid the alert view does not expose."""
    return reports.orphan_rows(_alerts(spark, data_dir), _targets(spark, data_dir))


def target_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded more than once into either production table."""
    return reports.target_duplicates(_targets(spark, data_dir))


# ---------------------------------------------------------------------------- reports

def routing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and alert area per reason and destination this year."""
    r = _clean(spark, data_dir)
    area = r.table("routed").select("object_id", (G.geodesic_area("ogr_geometry") / 10000.0).alias("_ha"))
    j = r.routing.join(area, "object_id")
    return (j.groupBy("reason", "destination")
             .agg(F.count(F.lit(1)).alias("alert_count"), F.sum(F.coalesce(F.col("_ha"), F.lit(0.0))).alias("area_ha")))


def routing_summary_by_state_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing outcome per state, alert class and destination."""
    r = _clean(spark, data_dir)
    routed = r.table("routed")
    ha = F.coalesce(G.geodesic_area("ogr_geometry") / 10000.0, F.lit(0.0))
    return (routed.groupBy("uf", "class_name", "destination")
                  .agg(F.count(F.lit(1)).alias("alert_count"), F.sum(ha).alias("area_ha")))


def monthly_kept_area_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area of surviving alerts per municipality and publication month."""
    r = _clean(spark, data_dir)
    kept = r.kept.select("geocode", "publish_month", (G.geodesic_area("ogr_geometry") / 10000.0).alias("_ha"))
    j = reports.attach_municipality(kept, table(spark, data_dir, "municipalities"), null_unknown=False)
    return (j.groupBy("geocode", "publish_month")
             .agg(F.first("name", ignorenulls=True).alias("name"), F.count(F.lit(1)).alias("alert_count"),
                  F.sum(F.coalesce(F.col("_ha"), F.lit(0.0))).alias("area_ha"))
             .select("geocode", "publish_month", "name", "alert_count", "area_ha"))


def alert_area_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert count and measured area per municipality (unknown codes pooled as NULL)."""
    _setup(spark)
    a = _alerts(spark, data_dir).select("geocode", (G.geodesic_area(G.make_valid("ogr_geometry")) / 10000.0).alias("_ha"))
    j = reports.attach_municipality(a, table(spark, data_dir, "municipalities"), null_unknown=True)
    return (j.groupBy("geocode")
             .agg(F.first("name", ignorenulls=True).alias("name"), F.first("muni_uf", ignorenulls=True).alias("uf"),
                  F.count(F.lit(1)).alias("alert_count"), F.sum(F.coalesce(F.col("_ha"), F.lit(0.0))).alias("area_ha")))


def county_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts whose county text differs from the municipality's reference name, classified."""
    return reports.county_check(_alerts(spark, data_dir), table(spark, data_dir, "municipalities"))


def expired_alerts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts removed by date, per image month and state."""
    return reports.expired_by_month(_alerts(spark, data_dir))


def publication_lag_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication lag per publication month, with late arrivals."""
    return reports.publication_lag(_alerts(spark, data_dir))


def alerts_by_conservation_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert counts and stored protected-area overlap per conservation unit."""
    return reports.by_conservation_unit(_alerts(spark, data_dir))


def duplicate_alerts_by_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts published more than once under the same uuid."""
    return reports.duplicate_uuids(_alerts(spark, data_dir))


def approx_distinct_uuids_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct uuids per state."""
    return reports.approx_distinct_uuids(_alerts(spark, data_dir))


def approx_alert_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of measured alert area per class."""
    _setup(spark)
    a = _alerts(spark, data_dir).select("class_name", (G.geodesic_area(G.make_valid("ogr_geometry")) / 10000.0).alias("area_ha"))
    return reports.approx_quantiles(a, "class_name", "area_ha", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_publication_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p95 of publication lag per state."""
    a = _alerts(spark, data_dir).select("uf", reports.lag_days().alias("lag_days"))
    return reports.approx_quantiles(a, "uf", "lag_days", {"p50": 0.5, "p95": 0.95})


def approx_heavy_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities holding at least 1% of all alerts, with their counts."""
    return reports.heavy_hitters(_alerts(spark, data_dir).select("geocode"), "geocode", 0.01)


def alert_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert counts and stored area on a 0.1-degree grid."""
    _setup(spark)
    return spatial_reports.density_grid(_alerts(spark, data_dir))


def overlapping_alert_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of alerts sharing area, with the shared geodesic m2."""
    _setup(spark)
    return spatial_reports.overlapping_alert_pairs(_alerts(spark, data_dir))


def alert_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of touching or overlapping alerts."""
    _setup(spark)
    return spatial_reports.alert_clusters(_alerts(spark, data_dir))


def mask_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of same-class 2023 mask pieces that the dissolve merges."""
    _setup(spark)
    return spatial_reports.mask_components(_mask(spark, data_dir))


def dissolve_mask_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of all raw mask features per class: features, polygons, area."""
    _setup(spark)
    return spatial_reports.dissolve_by_class(_mask(spark, data_dir))


def mask_area_by_class_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw mask area per class and state, measured and stored."""
    _setup(spark)
    return spatial_reports.mask_area_by_class_state(_mask(spark, data_dir))


def duplicate_alert_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of alerts covering exactly the same ground."""
    _setup(spark)
    return spatial_reports.duplicate_shapes(_alerts(spark, data_dir))


# ---------------------------------------------------------------------------- shapefile deliveries

def _ingest(spark: SparkSession, archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Writes the features of readable archives and the quarantine list; returns both."""
    if archives.isEmpty():
        raise FileNotFoundError("no mask archive is present")
    base = fresh_dir(spark, "ingest")
    features, failures = shapefile.decode_archives(archives)
    write_table(failures, base + "/mask_archive_quarantine")
    write_table(features.withColumn("gid", F.monotonically_increasing_id()), base + "/mask_features")
    return spark.read.parquet(base + "/mask_features"), spark.read.parquet(base + "/mask_archive_quarantine")


def ingest_mask_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every readable zipped shapefile delivery, written as a mask table."""
    checkpoint_dir(spark)
    feats, _ = _ingest(spark, table(spark, data_dir, "mask_archives"))
    return feats.drop("gid")


def import_yearly_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2023 mask from the shapefile deliveries: imports them and writes the prepared mask."""
    _setup(spark)
    feats, _ = _ingest(spark, table(spark, data_dir, "mask_archives"))
    path = fresh_dir(spark, "mask") + "/mask_2023"
    write_table(prepare_mask(feats, CFG.year), path)
    return spark.read.parquet(path)


def import_split_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of mask deliveries that arrive in blocks of bytes, stored as a raw mask; incomplete or
    contradictory deliveries are quarantined."""
    checkpoint_dir(spark)
    base = fresh_dir(spark, "split-delivery")
    features, failures = split_delivery.decode_deliveries(table(spark, data_dir, "mask_delivery_blocks"))
    write_table(failures, base + "/delivery_quarantine")
    write_table(features.withColumn("gid", F.monotonically_increasing_id()), base + "/mask_features")
    return spark.read.parquet(base + "/mask_features").drop("gid")


def mask_archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered archive: problem, encoding and record counts."""
    return shapefile.archive_inventory(table(spark, data_dir, "mask_archives"))


def clean_from_shapefile_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annual clean with the raw mask loaded from the shapefile deliveries."""
    _setup(spark)
    feats, _ = _ingest(spark, table(spark, data_dir, "mask_archives"))
    r = clean_by_mask(spark, _alerts(spark, data_dir), feats, _targets(spark, data_dir), fresh_dir(spark, "clean"), CFG)
    return r.routing


def reclean_after_mask_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts whose outcome changes when the imported deliveries replace the year's mask, after
    bringing the year's outputs up to date."""
    _setup(spark)
    feats, _ = _ingest(spark, table(spark, data_dir, "mask_archives"))
    _, changes = reclean(_clean(spark, data_dir), feats, _targets(spark, data_dir), CFG)
    return changes


def export_yearly_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year's kept, masked and removed alerts as zipped shapefiles by destination and state, for
    other databases and desktop maps: one row per file written."""
    routed = _clean(spark, data_dir).table("routed")
    alerts = routed.select(
        F.col("destination").alias("_destination"), "object_id", "uuid", "class_name", F.to_date("data_img").alias("view_date"),
        F.col("area_total_km").alias("area_km"), "county", "uf", "reason", "ogr_geometry")
    return shapefile_export.write_archives(alerts, fresh_dir(spark, "export"), {"_destination": "destination", "uf": "uf"}, "object_id", "ogr_geometry")


# ---------------------------------------------------------------------------- streams

def _alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.stream_parquet(spark, f"{data_dir.rstrip('/')}/alerts.parquet")


def stream_late_alert_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts flagged as they arrive when published more than 30 days after their image."""
    checkpoint_dir(spark)
    base = fresh_dir(spark, "stream-late")
    intake.append_to_parquet(intake.late_alerts(_alert_stream(spark, data_dir)), base + "/late", base + "/_checkpoint")
    return spark.read.parquet(base + "/late")


def stream_alert_intake_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of each uuid (rows without uuid always pass), deduplicated at intake."""
    checkpoint_dir(spark)
    base = fresh_dir(spark, "stream-dedup")
    intake.append_to_parquet(intake.first_arrivals(_alert_stream(spark, data_dir)), base + "/passed", base + "/_checkpoint")
    return spark.read.parquet(base + "/passed")


def stream_daily_alert_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running alert counts and stored area per state and image day, updated by late rows."""
    checkpoint_dir(spark)
    base = fresh_dir(spark, "stream-daily")
    intake.upsert_batches(intake.daily_area(_alert_stream(spark, data_dir)), base + "/totals", base + "/_checkpoint")
    return intake.latest_rows(spark, base + "/totals", ["uf", "image_day"])


def stream_mask_archive_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of mask deliveries decoded as the archives arrive, each file once."""
    checkpoint_dir(spark)
    base = fresh_dir(spark, "stream-archives")
    archives = intake.stream_parquet(spark, f"{data_dir.rstrip('/')}/mask_archives.parquet")
    intake.archive_batches(archives, base, base + "/_checkpoint")
    return spark.read.parquet(base + "/features").drop("batch_id")


def stream_route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts routed continuously against the 2023 prepared mask; returns every routed alert."""
    _setup(spark)
    base = fresh_dir(spark, "stream-route")
    write_table(prepare_mask(_mask(spark, data_dir), 2023), base + "/mask")
    mask = spark.read.parquet(base + "/mask")
    route_stream(spark, _alert_stream(spark, data_dir), mask, base + "/out", base + "/_checkpoint")
    return routed_so_far(spark, base + "/out")
