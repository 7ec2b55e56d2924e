"""Production alerts moved to the history, against the rule applied row by row."""

import datetime as dt

import pytest

from polymask import jobs
from polymask.plans import history
from polymask.plans.history import COLUMNS, ProductionTables
from polymask.session import fresh_dir
from tests.conftest import data_dir

CUTOFF = dt.date(2023, 7, 31)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_alert_is_in_one_table(spark, scale):
    published, view = jobs.table(spark, data_dir(scale), "published_alerts"), jobs.table(spark, data_dir(scale), "alerts")
    tables = ProductionTables(spark, fresh_dir(spark, "history")).start(published)
    before = published.collect()
    old = {r.gid: r for r in before if r.view_date and r.view_date <= CUTOFF}
    seen = {r.object_id: r for r in view.drop("ogr_geometry").collect()}
    for _ in range(2):  # a repeated move adds nothing
        tables.move_to_history(view, CUTOFF)
        assert tables.history.columns == COLUMNS
        moved = {r.gid: r for r in tables.history.collect()}
        assert tables.history.count() == len(moved) and set(moved) == set(old)
        assert sorted(r.gid for r in tables.production.collect()) == sorted(r.gid for r in before if r.gid not in old)
    for gid, r in moved.items():
        assert (r.classname, r.date, r.areatotalkm, r.uf, r.date_audit) == (old[gid].class_name, old[gid].view_date, old[gid].area_km, old[gid].uf, None)
        assert (r.lot, r.areamunkm) == ((seen[gid].lot, seen[gid].area_mun_km) if gid in seen else (None, None))


def test_a_stopped_move_changes_nothing(spark, monkeypatch):
    published, view = jobs.table(spark, data_dir("sf0.001"), "published_alerts"), jobs.table(spark, data_dir("sf0.001"), "alerts")
    tables = ProductionTables(spark, fresh_dir(spark, "history")).start(published)
    write = history.write_table

    def stops(df, path):
        write(df, path)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(history, "write_table", stops)
        with pytest.raises(OSError):
            tables.move_to_history(view, CUTOFF)
    assert tables.history is None and tables.production.count() == published.count()
    assert tables.move_to_history(view, CUTOFF).history.count() > 0
    with pytest.raises(FileExistsError):
        tables.start(published)
