"""The yearly clean: route every alert to kept, removed or masked against the prepared mask.

Rules, first match wins (areas geodesic on GRS80, ratios compared as products):

==  ======================================================  ================  ===========
#   condition                                               reason            destination
==  ======================================================  ================  ===========
1   image date on or before the cut-off (NULL never)        expired           removed
2   shape shrunk by eps meets no mask polygon               no_overlap        kept
3   nothing lies outside the mask                           covered           removed
4   outside area >= keep_ratio x alert area                 mostly_outside    kept
5   outside area <= remove_ratio x alert area               mostly_inside     removed
6   class exactly one of the listed classes                 partial_listed    masked
7   any other non-NULL class                                partial_other     kept
8   NULL class                                              unclassified      removed
==  ======================================================  ================  ===========

Alerts are routed whole. Outputs hold every alert column in input order with repaired
shapes; the two production tables are pruned to the uuids of the kept alerts with SQL
``NOT IN`` rules. A run writes everything into a fresh attempt folder and publishes it by
writing the year's completion marker last, so a stopped run leaves nothing that readers see
and a completed year is never overwritten.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid as uuidlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from polymask.functions import geometry as G
from polymask.operators.filters import current_condition, expired_flag, repair_geometries
from polymask.operators.keys import not_in_survivors
from polymask.plans.mask import prepare_mask
from polymask.plans.overlay import measure_alerts, touching_pairs
from polymask.plans.quality import alert_problems, mask_problems
from polymask.session import checkpoint_dir, ensure
from polymask.sources.tables import check_roles, check_unique_key, write_table

#: Alert classes whose partial overlaps become the new production mask.
LISTED_CLASSES = ("MINERACAO", "DESMATAMENTO_CR", "DESMATAMENTO_VEG")

#: Destination of each routing reason.
DESTINATIONS = {
    "expired": "removed",
    "no_overlap": "kept",
    "covered": "removed",
    "mostly_outside": "kept",
    "mostly_inside": "removed",
    "partial_listed": "masked",
    "partial_other": "kept",
    "unclassified": "removed",
}


@dataclasses.dataclass(frozen=True)
class CleanConfig:
    """Parameters of one yearly clean. The second naming profile uses
    ``date_col="date", geom_col="geom"``."""

    year: int = 2023
    cutoff: dt.date | None = None
    key: str = "object_id"
    date_col: str = "data_img"
    geom_col: str = "ogr_geometry"
    class_col: str = "class_name"
    uuid_col: str = "uuid"
    eps: float = 1e-9
    keep_ratio: float = 0.95
    remove_ratio: float = 0.30
    listed_classes: tuple[str, ...] = LISTED_CLASSES
    min_part_m2: float = 1.0
    mask_geom: str = "geom"
    mask_class: str = "class_name"
    mask_key: str = "gid"

    @property
    def cutoff_date(self) -> dt.date:
        """Inclusive date limit: 31 July of the mask year unless given."""
        return self.cutoff or dt.date(self.year, 7, 31)


def destination_of(reason: Column) -> Column:
    """Maps a reason column to its destination."""
    expr = F.lit(None).cast("string")
    for r, d in DESTINATIONS.items():
        expr = F.when(reason == r, F.lit(d)).otherwise(expr)
    return expr


def candidate_reason(cfg: CleanConfig) -> Column:
    """Rules 3-8 over a candidate row carrying ``class``, ``num_fractions`` (NULL when nothing is
    outside), ``outside_ha`` and ``total_ha``."""
    outside, total = F.col("outside_ha"), F.col("total_ha")
    cls = F.col(cfg.class_col)
    return (F.when(F.coalesce(F.col("num_fractions"), F.lit(0)) == 0, "covered")
             .when(outside >= total * F.lit(cfg.keep_ratio), "mostly_outside")
             .when(outside <= total * F.lit(cfg.remove_ratio), "mostly_inside")
             .when(cls.isin(list(cfg.listed_classes)), "partial_listed")
             .when(cls.isNotNull(), "partial_other")
             .otherwise("unclassified"))


def stage_alerts(alerts: DataFrame, cfg: CleanConfig) -> DataFrame:
    """The working copy: every column in input order, invalid shapes repaired."""
    check_roles(alerts, {"key": cfg.key, "date": cfg.date_col, "class": cfg.class_col,
                         "uuid": cfg.uuid_col, "geometry": cfg.geom_col}, cfg.geom_col)
    return repair_geometries(alerts, cfg.geom_col)


def measure_current(staged: DataFrame, mask: DataFrame, cfg: CleanConfig) -> DataFrame:
    """Overlay measurements of the alerts that are not expired (see :mod:`polymask.plans.overlay`)."""
    current = staged.filter(current_condition(cfg.date_col, cfg.cutoff_date)).select(cfg.key, cfg.geom_col)
    return measure_alerts(current, mask, cfg.key, cfg.geom_col, cfg.eps, cfg.mask_geom)


def route(staged: DataFrame, measured: DataFrame, cfg: CleanConfig) -> DataFrame:
    """``staged`` plus ``reason`` and ``destination`` for every row.

    ``measured`` comes from :func:`measure_current`; it is small next to the alerts (one row per
    alert touching the mask), and adaptive execution broadcasts it when its measured size allows.
    """
    m = measured.select(cfg.key, "candidate", "outside_ha", "total_ha", "num_fractions")
    j = staged.join(m, cfg.key, "left")
    reason = (F.when(expired_flag(cfg.date_col, cfg.cutoff_date), "expired")
               .when(~F.coalesce(F.col("candidate"), F.lit(False)), "no_overlap")
               .otherwise(candidate_reason(cfg)))
    out = j.select(*[F.col(c) for c in staged.columns], reason.alias("reason"))
    return out.withColumn("destination", destination_of(F.col("reason")))


@dataclasses.dataclass
class CleanResult:
    """Where a completed clean's tables live, and readers for them."""

    spark: SparkSession
    year_dir: str
    attempt_dir: str
    key: str = "object_id"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.attempt_dir}/{name}")

    def output(self, destination: str) -> DataFrame:
        """The alerts of one destination with all their columns and the reason, read from their own folder."""
        return self.table("routed").filter(F.col("destination") == destination).drop("destination")

    @property
    def routing(self) -> DataFrame:
        return self.table("routed").select(self.key, "reason", "destination")

    @property
    def removed(self) -> DataFrame:
        return self.output("removed")

    @property
    def masked(self) -> DataFrame:
        return self.output("masked").drop("reason")

    @property
    def kept(self) -> DataFrame:
        return self.output("kept")

    def target(self, name: str) -> DataFrame:
        return self.table(f"targets/{name}")


def completed_attempt(spark: SparkSession, year_dir: str) -> str | None:
    """The attempt folder published by the year's completion marker, or None: of the latest revision, the
    attempt that was finished first.

    A marker folder without a committed row, left by a run that stopped while writing it, counts
    as no marker."""
    try:
        rows = spark.read.schema("attempt string, finished string, revision int").json(f"{year_dir}/_COMPLETE").filter("attempt IS NOT NULL")
        first = rows.orderBy(F.desc("revision"), "finished", "attempt").first()
    except AnalysisException:
        return None
    return first["attempt"] if first else None


def clean_by_mask(spark: SparkSession, alerts: DataFrame, raw_mask: DataFrame, targets: dict[str, DataFrame],
                  out_dir: str, cfg: CleanConfig = CleanConfig(), resume: bool = False,
                  staged: DataFrame | None = None) -> CleanResult:
    """Runs the yearly clean and writes its outputs under ``out_dir/year=<year>/``.

    Tables written into a fresh ``attempt=<id>`` folder: the prepared ``mask`` with the
    ``mask_quarantine`` list of raw features it drops or repairs, the working table ``staged``
    (alerts with invalid shapes repaired) with ``staged_quarantine`` (alert data problems),
    ``measured`` (overlay measurements), ``routed`` (all alert columns and the reason, with one folder
    for each of the outputs ``removed``, ``kept`` and ``masked``), and ``targets/<name>`` for each
    pruned production table. The year's ``_COMPLETE`` marker, naming the attempt, is written last.

    A year already marked complete raises, unless ``resume`` is set, in which case the
    completed outputs are returned untouched. Folders of attempts that never completed are
    ignored (never read, never reused), so re-running after a stop yields the same tables as one
    uninterrupted run.

    ``staged`` may pass an already written working table (see :func:`stage_alerts`) so that
    several cleans of the same alerts, one per mask year, repair the shapes only once.
    """
    ensure(spark)
    checkpoint_dir(spark)
    year_dir = f"{out_dir.rstrip('/')}/year={cfg.year}"
    done = completed_attempt(spark, year_dir)
    if done is not None:
        if resume:
            return CleanResult(spark, year_dir, f"{year_dir}/attempt={done}", cfg.key)
        raise FileExistsError(f"outputs for {cfg.year} are already published in {year_dir}")
    adir = new_attempt(year_dir)
    if staged is None:
        check_unique_key(alerts, cfg.key)
    mask = write_mask(raw_mask, adir, cfg)

    # The working table is written once: every later step reads repaired shapes from it
    # instead of repairing again on each scan.
    if staged is None:
        write_table(stage_alerts(alerts, cfg), f"{adir}/staged")
        staged = spark.read.parquet(f"{adir}/staged")
        write_table(alert_problems(alerts, cfg.key, cfg.geom_col, cfg.date_col, cfg.class_col, cfg.uuid_col),
                    f"{adir}/staged_quarantine")
    return publish(staged, measure_current(staged, mask, cfg), targets, year_dir, adir, cfg)


def new_attempt(year_dir: str) -> str:
    """An unused attempt folder of the year."""
    return f"{year_dir}/attempt={uuidlib.uuid4().hex[:12]}"


def write_mask(raw_mask: DataFrame, attempt_dir: str, cfg: CleanConfig) -> DataFrame:
    """Writes the prepared mask and the list of raw features that it drops or repairs."""
    write_table(prepare_mask(raw_mask, cfg.year, cfg.mask_geom, cfg.mask_class, cfg.min_part_m2), f"{attempt_dir}/mask")
    write_table(mask_problems(raw_mask, cfg.year, cfg.mask_key, cfg.mask_geom, cfg.mask_class, cfg.min_part_m2),
                f"{attempt_dir}/mask_quarantine")
    return raw_mask.sparkSession.read.parquet(f"{attempt_dir}/mask")


def publish(staged: DataFrame, measured: DataFrame, targets: dict[str, DataFrame], year_dir: str, attempt_dir: str,
            cfg: CleanConfig, revision: int = 0) -> CleanResult:
    """Routes the alerts by their measurements, writes all outputs and marks the attempt complete."""
    spark = staged.sparkSession
    result = CleanResult(spark, year_dir, attempt_dir, cfg.key)
    write_table(measured, f"{attempt_dir}/measured")
    write_table(route(staged, result.table("measured"), cfg), f"{attempt_dir}/routed", partition_by=["destination"])
    for name, target in targets.items():
        write_table(not_in_survivors(target, result.kept, cfg.uuid_col), f"{attempt_dir}/targets/{name}")
    done = (attempt_dir.rpartition("=")[2], dt.datetime.now(dt.timezone.utc).isoformat(), revision)
    marker = spark.createDataFrame([done], "attempt string, finished string, revision int")
    # append: a folder left by a stopped run stays and gains the committed row
    marker.coalesce(1).write.mode("append").json(f"{year_dir}/_COMPLETE")
    return result


def changed_ground(old: DataFrame, new: DataFrame, class_col: str = "class_name", geom_col: str = "geom") -> DataFrame:
    """Polygons (``geom_col``) that only one of two prepared masks has."""
    both = old.select(class_col, geom_col, F.lit(0).alias("_side")).unionByName(new.select(class_col, geom_col, F.lit(1).alias("_side")))
    sides = both.groupBy(class_col, G.shape_key(geom_col)).agg(F.first(geom_col).alias(geom_col), F.count_distinct("_side").alias("_sides"))
    return sides.filter("_sides = 1").select(geom_col)


def reclean(previous: CleanResult, raw_mask: DataFrame, targets: dict[str, DataFrame],
            cfg: CleanConfig = CleanConfig()) -> tuple[CleanResult, DataFrame]:
    """Brings a completed year in line with a revised mask; returns the new outputs and the changes.

    An alert's outcome depends on the mask polygons that it touches, so only alerts that touch ground
    where the masks differ are measured again; the others keep their measurements. The outputs are
    written beside the old ones and replace them once complete. Changes: ``(key, old_reason,
    old_destination, new_reason, new_destination)`` of the alerts whose reason differs."""
    spark, adir = previous.spark, new_attempt(previous.year_dir)
    mask = write_mask(raw_mask, adir, cfg)
    staged = previous.table("routed").drop("reason", "destination")
    current = staged.filter(current_condition(cfg.date_col, cfg.cutoff_date)).select(cfg.key, cfg.geom_col)
    changed = changed_ground(previous.table("mask"), mask, cfg.mask_class, cfg.mask_geom).checkpoint()
    touched = touching_pairs(current, changed, cfg.key, cfg.geom_col, cfg.mask_geom).select(cfg.key).distinct().checkpoint()
    again = measure_alerts(current.join(touched, cfg.key, "left_semi"), mask, cfg.key, cfg.geom_col, cfg.eps, cfg.mask_geom)
    measured = previous.table("measured").join(touched, cfg.key, "left_anti").unionByName(again)
    marks = spark.read.schema("revision int").json(f"{previous.year_dir}/_COMPLETE")
    result = publish(staged, measured, targets, previous.year_dir, adir, cfg, (marks.agg(F.max("revision")).first()[0] or 0) + 1)
    old = previous.routing.select(cfg.key, F.col("reason").alias("old_reason"), F.col("destination").alias("old_destination"))
    new = result.routing.select(cfg.key, F.col("reason").alias("new_reason"), F.col("destination").alias("new_destination"))
    return result, old.join(touched, cfg.key, "left_semi").join(new, cfg.key).filter("old_reason != new_reason")
