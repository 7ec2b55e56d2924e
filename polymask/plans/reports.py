"""Reports over the alert view and the production tables that need no geometry.

Each report is a DataFrame function of its input tables; where a report can be stated in
plain SQL, the statement is kept beside it (``*_SQL``) and the tests compare the two on the
same tables.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polymask.operators.filters import expired_condition, expired_flag
from polymask.operators.keys import not_in_survivors

#: Classes of the production mask, compared exactly.
LISTED = ("MINERACAO", "DESMATAMENTO_CR", "DESMATAMENTO_VEG")

SECONDS_PER_DAY = 86400.0


def lag_days(published: str = "published_at", image: str = "data_img"):
    """(published_at - data_img) in fractional days (86,400 s each); NULL when either is NULL.
    Computed on the wall-clock values, so the session time zone plays no part."""
    micros = F.expr(f"timestampdiff(MICROSECOND, `{image}`, `{published}`)")
    return micros / F.lit(SECONDS_PER_DAY * 1e6)


# ---------------------------------------------------------------------------- date split

EXPIRED_BY_CUTOFF_SQL = """
SELECT object_id, coalesce(CAST(data_img AS DATE) <= DATE '2023-07-31', false) AS expired
FROM alerts
"""


def expired_by_cutoff(alerts: DataFrame, cutoff: dt.date = dt.date(2023, 7, 31), key: str = "object_id",
                      date_col: str = "data_img") -> DataFrame:
    """Per alert, whether its image date is on or before the cut-off (NULL dates are not)."""
    return alerts.select(key, expired_flag(date_col, cutoff).alias("expired"))


EXPIRED_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', data_img) AS DATE) AS image_month, uf,
       count(*) AS alert_count, sum(area_total_km) AS area_km_sum
FROM alerts WHERE CAST(data_img AS DATE) <= DATE '2023-07-31'
GROUP BY ALL
"""


def expired_by_month(alerts: DataFrame, cutoff: dt.date = dt.date(2023, 7, 31)) -> DataFrame:
    """Volume of alerts removed by date, per image month and state."""
    e = alerts.filter(expired_condition("data_img", cutoff))
    return (e.groupBy(F.trunc(F.to_date("data_img"), "month").alias("image_month"), "uf")
             .agg(F.count(F.lit(1)).alias("alert_count"), F.sum("area_total_km").alias("area_km_sum")))


# ---------------------------------------------------------------------------- classes

MASK_YEAR_SQL = """
SELECT gid, class_name FROM mask_polygons
WHERE class_name IS NULL OR lower(class_name) LIKE '%2023'
"""

LISTED_CLASSES_SQL = """
SELECT object_id, class_name FROM alerts
WHERE class_name IN ('MINERACAO', 'DESMATAMENTO_CR', 'DESMATAMENTO_VEG')
"""


def listed_class_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts of the three classes that feed the production mask (exact match)."""
    return alerts.filter(F.col("class_name").isin(list(LISTED))).select("object_id", "class_name")


# ---------------------------------------------------------------------------- duplicates

DUPLICATE_UUIDS_SQL = """
SELECT uuid, count(*) AS num_rows, min(object_id) AS first_object_id,
       list_sort(list(object_id)) AS object_ids
FROM alerts WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) >= 2
"""


def duplicate_uuids(alerts: DataFrame) -> DataFrame:
    """uuids held by two or more alert rows, with their object_ids ascending."""
    g = (alerts.filter(F.col("uuid").isNotNull()).groupBy("uuid")
               .agg(F.count(F.lit(1)).alias("num_rows"), F.min("object_id").alias("first_object_id"),
                    F.sort_array(F.collect_list("object_id")).alias("object_ids")))
    return g.filter(F.col("num_rows") >= 2)


TARGET_DUPLICATES_SQL = """
SELECT table_name, gid, uuid, count(*) AS copies FROM (
  SELECT 'published_alerts' AS table_name, * FROM published_alerts
  UNION ALL SELECT 'mask_layer_alerts' AS table_name, * FROM mask_layer_alerts)
GROUP BY ALL HAVING count(*) >= 2
"""


def target_duplicates(targets: dict[str, DataFrame]) -> DataFrame:
    """Rows loaded more than once (all columns equal, NULL equal to NULL) per production table."""
    out = None
    for name, t in targets.items():
        g = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
        g = g.select(F.lit(name).alias("table_name"), "gid", "uuid", "copies")
        out = g if out is None else out.unionByName(g)
    return out


ORPHAN_ROWS_SQL = """
SELECT 'published_alerts' AS table_name, gid, uuid, class_name, view_date FROM published_alerts t
WHERE uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM alerts a WHERE a.uuid = t.uuid)
UNION ALL
SELECT 'mask_layer_alerts', gid, uuid, class_name, view_date FROM mask_layer_alerts t
WHERE uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM alerts a WHERE a.uuid = t.uuid)
"""


def orphan_rows(alerts: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Production rows whose non-NULL uuid is in no alert; copies appear as often as loaded."""
    known = alerts.select("uuid").filter(F.col("uuid").isNotNull()).distinct()
    out = None
    for name, t in targets.items():
        o = t.filter(F.col("uuid").isNotNull()).join(known, "uuid", "left_anti")
        o = o.select(F.lit(name).alias("table_name"), "gid", "uuid", "class_name", "view_date")
        out = o if out is None else out.unionByName(o)
    return out


RETAIN_BY_VIEW_SQL = """
SELECT * FROM published_alerts WHERE NOT coalesce(uuid NOT IN (SELECT uuid FROM alerts), false)
"""


def retain_by_view(alerts: DataFrame, published: DataFrame) -> DataFrame:
    """published_alerts rows that ``DELETE ... WHERE uuid NOT IN (alert uuids)`` keeps."""
    return not_in_survivors(published, alerts, "uuid")


# ---------------------------------------------------------------------------- time and place

PUBLICATION_LAG_SQL = """
SELECT publish_month, count(*) AS alert_count, count(data_img) AS dated_count,
       count(*) FILTER (WHERE epoch_us(published_at) - epoch_us(data_img) > 30 * 86400e6) AS late_count,
       avg((epoch_us(published_at) - epoch_us(data_img)) / 86400e6) AS mean_lag_days,
       max((epoch_us(published_at) - epoch_us(data_img)) / 86400e6) AS max_lag_days
FROM alerts GROUP BY publish_month
"""


def publication_lag(alerts: DataFrame) -> DataFrame:
    """Per publication month: counts, late arrivals (> 30 days) and mean/max lag in days."""
    lag = lag_days()
    return (alerts.withColumn("_lag", lag).groupBy("publish_month")
                  .agg(F.count(F.lit(1)).alias("alert_count"), F.count("data_img").alias("dated_count"),
                       F.count(F.when(F.col("_lag") > 30, 1)).alias("late_count"),
                       F.avg("_lag").alias("mean_lag_days"), F.max("_lag").alias("max_lag_days")))


CONSERVATION_UNITS_SQL = """
SELECT regexp_replace(uc, '^\\s+|\\s+$', '', 'g') AS uc, count(*) AS alert_count,
       sum(area_uc_km) AS area_uc_km_sum
FROM alerts WHERE uc IS NOT NULL GROUP BY 1
"""


def by_conservation_unit(alerts: DataFrame) -> DataFrame:
    """Alert counts and stored protected-area overlap per conservation unit (trimmed name)."""
    uc = F.regexp_replace("uc", r"(?U)^\s+|\s+$", "")
    return (alerts.filter(F.col("uc").isNotNull()).groupBy(uc.alias("uc"))
                  .agg(F.count(F.lit(1)).alias("alert_count"), F.sum("area_uc_km").alias("area_uc_km_sum")))


def approx_distinct_uuids(alerts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL uuids per state (relative error ~rsd)."""
    return alerts.groupBy("uf").agg(F.approx_count_distinct("uuid", rsd).cast("double").alias("est_distinct_uuids"))


def approx_quantiles(df: DataFrame, by: str, value: str, qs: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Per group: exact ``n`` and approximate quantiles (each an actual value of the group,
    rank error at most ~1/accuracy of n), NULL values left out."""
    v = df.filter(F.col(value).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n"),
            F.percentile_approx(value, list(qs.values()), accuracy).alias("_q")]
    g = v.groupBy(by).agg(*aggs)
    return g.select(by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(qs)])


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01) -> DataFrame:
    """Values holding at least ``share`` of all rows, with their counts.

    One scan: counts per value are combined map-side (so a value holding a third of the rows
    costs one partial count per task), and the total is a scalar subquery over the same scan.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    return counts.filter(F.col("_c") >= total * F.lit(share)).select(col, F.col("_c").cast("double").alias("est_count"))


# ---------------------------------------------------------------------------- names

ISSUES = ("null_geocode", "unknown_geocode", "null_county", "case_or_blanks", "mismatch")


@F.pandas_udf(T.StringType())
def _fold(s: pd.Series) -> pd.Series:
    import unicodedata

    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()).casefold()
                 if isinstance(v, str) else None)


def county_check(alerts: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Alerts whose county text differs from the reference name of their geocode, classified.

    Exact matches (the vast majority) are settled JVM-side; only differing rows reach the
    vectorised Unicode folding (NFC, case folding, outer white space removed).
    """
    m = municipalities.select(F.col("geocode").alias("_g"), F.col("name").alias("expected_name"))
    j = alerts.select("object_id", "geocode", "county").join(m, F.col("geocode") == F.col("_g"), "left")
    j = j.filter(~F.coalesce(F.col("county") == F.col("expected_name"), F.lit(False)))
    issue = (F.when(F.col("geocode").isNull(), "null_geocode")
              .when(F.col("_g").isNull(), "unknown_geocode")
              .when(F.col("county").isNull(), "null_county")
              .when(_fold("county") == _fold("expected_name"), "case_or_blanks")
              .otherwise("mismatch"))
    return j.select("object_id", "geocode", "county", "expected_name", issue.alias("issue"))


def attach_municipality(alerts: DataFrame, municipalities: DataFrame, null_unknown: bool) -> DataFrame:
    """Alerts with ``name`` and ``muni_uf`` of their municipality (NULL when not found).
    With ``null_unknown`` the geocode of an unknown municipality becomes NULL too.

    The municipality table is a fixed reference list; adaptive execution broadcasts it on its
    measured size."""
    m = municipalities.select(F.col("geocode").alias("_g"), "name", F.col("uf").alias("muni_uf"))
    j = alerts.join(m, F.col("geocode") == F.col("_g"), "left")
    if null_unknown:
        j = j.withColumn("geocode", F.col("_g"))
    return j.drop("_g")
