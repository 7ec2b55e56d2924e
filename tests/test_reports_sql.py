import math

import duckdb
import pytest

from polymask import jobs
from polymask.plans import reports
from tests.conftest import data_dir

TABLES = ("alerts", "mask_polygons", "published_alerts", "mask_layer_alerts")

CASES = [
    (jobs.split_alerts_by_cutoff, reports.EXPIRED_BY_CUTOFF_SQL),
    (jobs.expired_alerts_by_month, reports.EXPIRED_BY_MONTH_SQL),
    (jobs.filter_mask_year_2023, reports.MASK_YEAR_SQL),
    (jobs.alerts_in_listed_classes, reports.LISTED_CLASSES_SQL),
    (jobs.duplicate_alerts_by_uuid, reports.DUPLICATE_UUIDS_SQL),
    (jobs.target_duplicate_rows, reports.TARGET_DUPLICATES_SQL),
    (jobs.orphan_target_rows, reports.ORPHAN_ROWS_SQL),
    (jobs.retain_published_by_view_uuid, reports.RETAIN_BY_VIEW_SQL),
    (jobs.publication_lag_by_month, reports.PUBLICATION_LAG_SQL),
    (jobs.alerts_by_conservation_unit, reports.CONSERVATION_UNITS_SQL),
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "date") and callable(v.date) and type(v).__name__ == "datetime" and v.hour == 0 and v.minute == 0:
        return v
    return v


def rows_key(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, scale, fn, sql):
    d = data_dir(scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in fn(spark, d).collect()]
    assert rows_key(got) == rows_key(expected)
