"""Imported masks, revised masks and several mask years at once, against the full clean."""

import pytest
from pyspark.sql import functions as F

from polymask import jobs
from polymask.functions import geometry as G
from polymask.plans.clean import CleanConfig, clean_by_mask, completed_attempt, reclean
from polymask.plans.mask import prepare_mask, prepare_masks
from polymask.session import fresh_dir
from tests.conftest import data_dir

D = data_dir("sf0.001")
ODD = data_dir("odd")


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_imported_deliveries_are_a_mask_table(spark):
    mask = jobs.import_yearly_mask(spark, D)
    assert mask.columns == ["class_name", "geom", "area_m2"] and mask.count() > 0
    features = jobs.ingest_mask_archives(spark, D)
    twice = prepare_mask(features.unionByName(features), 2023)
    measure = [F.count(F.lit(1)), F.round(F.sum("area_m2"), 3)]
    assert rows(twice.groupBy("class_name").agg(*measure).fillna("")) == rows(mask.groupBy("class_name").agg(*measure).fillna(""))
    with pytest.raises(FileNotFoundError):
        jobs._ingest(spark, jobs.table(spark, D, "mask_archives").limit(0))


def test_changes_after_a_revised_mask_equal_a_full_clean(spark):
    # Half of the features are withdrawn (made up for the test).
    raw = jobs.table(spark, D, "mask_polygons")
    revised = raw.filter("gid % 2 = 0 OR class_name IS NULL")
    alerts = jobs.table(spark, D, "alerts")
    targets = jobs._targets(spark, D)
    old = clean_by_mask(spark, alerts, raw, targets, fresh_dir(spark, "revision"))
    new, changes = reclean(old, revised, targets)
    full = clean_by_mask(spark, alerts, revised, targets, fresh_dir(spark, "full"))
    assert rows(new.routing) == rows(full.routing)
    before, after = dict((r[0], r[1:]) for r in rows(old.routing)), dict((r[0], r[1:]) for r in rows(full.routing))
    assert rows(changes) == sorted((n, *before[n], *after[n]) for n in before if before[n][0] != after[n][0])
    assert changes.count() > 0
    assert sum(part.count() for part in (new.kept, new.removed, new.masked)) == alerts.count()
    assert rows(new.target("published_alerts").select("gid")) == rows(full.target("published_alerts").select("gid"))
    # The revision is now what the year's readers find; the same mask again changes nothing.
    assert new.attempt_dir.endswith(completed_attempt(spark, old.year_dir))
    last, none = reclean(new, revised, targets)
    assert none.count() == 0 and last.attempt_dir.endswith(completed_attempt(spark, old.year_dir))


def test_masks_of_several_years_equal_each_years_own(spark):
    raw = jobs.table(spark, ODD, "mask_polygons")
    together = prepare_masks(raw, (2022, 2023)).checkpoint()
    for year in (2022, 2023):
        keys = [F.coalesce("class_name", F.lit("")), F.hex(G.shape_key("geom"))]
        assert rows(together.filter(F.array_contains("years", year)).select(*keys)) == rows(prepare_mask(raw, year).select(*keys))


def test_backlog_in_one_pass_equals_each_years_clean(spark):
    found = jobs.mask_backlog_by_year_single_pass(spark, D).checkpoint()
    alerts, raw = jobs.table(spark, D, "alerts"), jobs.table(spark, D, "mask_polygons")
    for year in (2022, 2023):
        cfg = CleanConfig(year=year)
        own = jobs.measure_current(jobs.stage_alerts(alerts, cfg), prepare_mask(raw, year), cfg).filter("candidate")
        own = own.select("object_id", "total_ha", F.coalesce("outside_ha", F.lit(0.0)), F.coalesce("num_fractions", F.lit(0)))
        mine = rows(found.filter(F.col("year") == year).drop("year"))
        assert [(r[0], r[3]) for r in mine] == [(r[0], r[3]) for r in rows(own)]
        assert [r[1:3] for r in mine] == [pytest.approx(r[1:3], abs=1e-6) for r in rows(own)]
