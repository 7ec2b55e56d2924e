import duckdb
import pytest

from polymask.operators.keys import not_in_survivors

TARGET = [("a", 1), ("b", 2), (None, 3), ("a", 4)]


@pytest.mark.parametrize("survivors", [["a"], ["a", "a"], ["a", None], [], [None], ["zz"]])
def test_not_in_matches_sql_delete(spark, survivors):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (uuid VARCHAR, n INT)")
    con.executemany("INSERT INTO t VALUES (?, ?)", TARGET)
    con.execute("CREATE TABLE s (uuid VARCHAR)")
    if survivors:
        con.executemany("INSERT INTO s VALUES (?)", [(x,) for x in survivors])
    con.execute("DELETE FROM t WHERE uuid NOT IN (SELECT uuid FROM s)")
    expected = sorted(con.execute("SELECT uuid, n FROM t").fetchall(), key=lambda r: r[1])
    t = spark.createDataFrame(TARGET, "uuid string, n int")
    s = spark.createDataFrame([(x,) for x in survivors], "uuid string")
    got = sorted([tuple(r) for r in not_in_survivors(t, s, "uuid").collect()], key=lambda r: r[1])
    assert got == expected
