"""Key-based pruning with SQL semantics.

``DELETE FROM t WHERE k NOT IN (SELECT k FROM s)`` deletes a row only when the predicate is
TRUE: with ``s`` empty every row goes; with a NULL in ``s`` nothing goes; otherwise a row stays
when its key is in ``s`` or is NULL. A plain anti-join gets the last two cases wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in_survivors(target: DataFrame, survivors: DataFrame, key: str = "uuid",
                     survivor_key: str | None = None) -> DataFrame:
    """Rows of ``target`` that ``DELETE ... WHERE key NOT IN (survivors)`` would keep, with
    duplicates and column order unchanged.

    The survivor set is reduced to its distinct non-NULL keys (shuffled, or broadcast when
    adaptive execution measures it small) and two scalars: its row count and whether it holds
    a NULL, each a one-row aggregate evaluated once as a scalar subquery.
    """
    sk = survivor_key or key
    s = survivors.select(F.col(sk).alias("_k"))
    n = s.select(F.count(F.lit(1))).scalar()
    has_null = s.select(F.coalesce(F.max(F.col("_k").isNull()), F.lit(False))).scalar()
    hits = s.filter(F.col("_k").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    joined = target.join(hits, target[key] == hits["_k"], "left")
    keep = (n > F.lit(0)) & (has_null | F.col(key).isNull() | F.col("_hit").isNotNull())
    return joined.filter(keep).select(*[target[c] for c in target.columns])


def ratio_condition(outside: Column, total: Column, op: str, ratio: float) -> Column:
    """``outside op total * ratio``, compared as a product (no division)."""
    rhs = total * F.lit(float(ratio))
    return {">=": outside >= rhs, "<=": outside <= rhs, ">": outside > rhs, "<": outside < rhs}[op]


def ratio_semi_join(candidates: DataFrame, stats: DataFrame, key: str, op: str, ratio: float,
                    outside_col: str = "area_ha", total_col: str = "total_ha") -> DataFrame:
    """Candidates having a stats row with ``outside op total * ratio``; no stats row, no match."""
    st = stats.select(F.col(key).alias("_sk"), F.col(outside_col).alias("_out"), F.col(total_col).alias("_tot"))
    cond = (candidates[key] == st["_sk"]) & ratio_condition(st["_out"], st["_tot"], op, ratio)
    return candidates.join(st, cond, "left_semi")


def ratio_anti_join(candidates: DataFrame, stats: DataFrame, key: str, op: str, ratio: float,
                    outside_col: str = "area_ha", total_col: str = "total_ha") -> DataFrame:
    """Candidates without such a stats row (the rule's ``DELETE``)."""
    st = stats.select(F.col(key).alias("_sk"), F.col(outside_col).alias("_out"), F.col(total_col).alias("_tot"))
    cond = (candidates[key] == st["_sk"]) & ratio_condition(st["_out"], st["_tot"], op, ratio)
    return candidates.join(st, cond, "left_anti")


def retain_by_key(target: DataFrame, survivors: DataFrame, key: str = "uuid") -> DataFrame:
    """The production-table prune: ``target`` rows kept by ``key NOT IN (survivors.key)``."""
    return not_in_survivors(target, survivors, key)


def attach_by_key(features: DataFrame, derived: DataFrame, key: str) -> DataFrame:
    """Inner equi-join putting derived columns (a clipped shape, say) beside the features."""
    return features.join(derived, key, "inner")
