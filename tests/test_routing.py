import datetime as dt

import pytest
from pyspark.sql import functions as F

from polymask.plans.clean import CleanConfig, measure_current, route
from tests.conftest import grid_box, polygon

ALERT = polygon([grid_box(0, 0, 100, 100)])
CFG = CleanConfig()


def route_one(spark, masks, cls="OTHER_A", alert=ALERT, date=dt.datetime(2023, 9, 1)):
    alerts = spark.createDataFrame([(1, date, cls, alert)],
                                   "object_id long, data_img timestamp_ntz, class_name string, ogr_geometry binary")
    mask = spark.createDataFrame([(m,) for m in masks], "geom binary")
    m = measure_current(alerts, mask, CFG)
    row = route(alerts, m, CFG).first()
    stats = m.first()
    return row["reason"], stats


def ring(x0, y0, x1, y1):
    return grid_box(x0, y0, x1, y1)


@pytest.mark.parametrize("mask,reason", [
    ([polygon([ring(100, 0, 200, 100)])], "no_overlap"),            # shared edge
    ([polygon([ring(100, 100, 200, 200)])], "no_overlap"),          # shared corner
    ([polygon([ring(-50, -50, 150, 150), ring(-10, -10, 110, 110)[::-1]])], "no_overlap"),  # in a hole
    ([polygon([ring(-10, -10, 110, 110)])], "covered"),
    ([ALERT], "covered"),
    ([polygon([ring(-10, -10, 50, 110)]), polygon([ring(50, -10, 110, 110)])], "covered"),  # jointly
    ([polygon([ring(98, -10, 200, 110)])], "mostly_outside"),      # 0.98 outside
    ([polygon([ring(40, 40, 60, 60)])], "mostly_outside"),         # mask makes a hole, 0.96
    ([polygon([ring(20, -10, 200, 110)])], "mostly_inside"),       # 0.20 outside
])
def test_reason_by_shape(spark, mask, reason):
    assert route_one(spark, mask)[0] == reason


@pytest.mark.parametrize("cls,reason", [("MINERACAO", "partial_listed"), ("DESMATAMENTO_CR ", "partial_other"),
                                        ("desmatamento_cr", "partial_other"), (None, "unclassified")])
def test_half_overlap_goes_by_class(spark, cls, reason):
    got, stats = route_one(spark, [polygon([ring(50, -10, 200, 110)])], cls)
    assert got == reason
    assert stats["outside_ha"] / stats["total_ha"] == pytest.approx(0.5, abs=1e-6)


def test_mask_splitting_the_alert_gives_two_fragments(spark):
    _, stats = route_one(spark, [polygon([ring(40, -10, 60, 110)])])
    assert stats["num_fractions"] == 2
    assert stats["outside_ha"] / stats["total_ha"] == pytest.approx(0.8, abs=1e-6)


def test_overlapping_classes_are_not_double_counted(spark):
    _, stats = route_one(spark, [polygon([ring(-10, -10, 40, 110)]), polygon([ring(20, -10, 60, 110)])])
    assert stats["outside_ha"] / stats["total_ha"] == pytest.approx(0.40, abs=1e-6)
    assert stats["num_pieces"] == 2


def test_line_alert_is_not_a_candidate(spark):
    line = polygon([[(-60, -10), (-59.99, -10), (-59.98, -10), (-60, -10)]])
    assert route_one(spark, [polygon([ring(-10, -10, 110, 110)])], alert=line)[0] == "no_overlap"


@pytest.mark.parametrize("date,reason", [(dt.datetime(2023, 7, 31, 23, 59, 59), "expired"),
                                         (dt.datetime(2023, 8, 1, 0, 0, 0), "covered"), (None, "covered")])
def test_cutoff_day_is_inclusive_and_null_never_expires(spark, date, reason):
    assert route_one(spark, [polygon([ring(-10, -10, 110, 110)])], date=date)[0] == reason
