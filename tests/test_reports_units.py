import random
import unicodedata

from pyspark.sql import functions as F

from polymask.operators.ordering import global_position
from polymask.plans import reports


def test_county_issues(spark):
    # made-up municipality names for the test
    munis = spark.createDataFrame([(1, "São Félix", "PA"), (2, "Straße", "MT")], "geocode long, name string, uf string")
    decomposed = unicodedata.normalize("NFD", "são félix")
    alerts = spark.createDataFrame([
        (10, 1, "São Félix"), (11, 1, "  SÃO FÉLIX "), (12, 1, decomposed), (13, None, "x"), (14, 99, "x"),
        (15, 1, None), (16, 1, "Sao Felix"), (17, 2, "STRASSE")], "object_id long, geocode long, county string")
    got = {r["object_id"]: (r["issue"], r["expected_name"]) for r in reports.county_check(alerts, munis).collect()}
    assert got == {11: ("case_or_blanks", "São Félix"), 12: ("case_or_blanks", "São Félix"),
                   13: ("null_geocode", None), 14: ("unknown_geocode", None), 15: ("null_county", "São Félix"),
                   16: ("mismatch", "São Félix"), 17: ("case_or_blanks", "Straße")}


def test_unknown_geocodes_pool_into_one_null_row(spark):
    munis = spark.createDataFrame([(1, "A", "PA")], "geocode long, name string, uf string")
    alerts = spark.createDataFrame([(1, 2.0), (1, None), (7, 1.0), (None, 1.0)], "geocode long, _ha double")
    j = reports.attach_municipality(alerts, munis, null_unknown=True)
    got = {r[0]: r[1] for r in j.groupBy("geocode").agg(F.count(F.lit(1))).collect()}
    assert got == {1: 2, None: 2}


def test_global_position_matches_a_sort(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(5)) for i in range(500)]
    df = spark.createDataFrame(rows, "object_id long, n long").repartition(7)
    got = [(r[0], r[1], r[2]) for r in global_position(df, [F.col("n").desc(), F.col("object_id")]).collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(a, b, i + 1) for i, (a, b) in enumerate(expected)]
