"""Continuous routing of alerts as they enter the view, against a fixed prepared mask."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from polymask.plans.clean import CleanConfig, measure_current, route, stage_alerts
from polymask.streaming.intake import run_to_end


def route_stream(spark: SparkSession, alerts: DataFrame, mask: DataFrame, out_dir: str, checkpoint: str,
                 cfg: CleanConfig = CleanConfig()) -> None:
    """Routes each micro-batch of arriving alerts by the yearly rules against ``mask`` (the
    prepared mask, fixed for the stream) and appends every alert, with all its columns and
    reason, to ``out_dir/<destination>/batch_id=<n>``; a retried batch overwrites its folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        staged = stage_alerts(batch, cfg).persist()
        measured = measure_current(staged, mask, cfg).persist()
        routed = route(staged, measured, cfg).persist()
        for dest in ("kept", "removed", "masked"):
            part = routed.filter(F.col("destination") == dest).drop("destination")
            part.write.mode("overwrite").parquet(f"{out_dir}/{dest}/batch_id={batch_id}")
        for df in (routed, measured, staged):
            df.unpersist()
    q = alerts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(q)


def routed_so_far(spark: SparkSession, out_dir: str, key: str = "object_id") -> DataFrame:
    """(key, reason, destination) of every alert routed by :func:`route_stream`."""
    out = None
    for dest in ("kept", "removed", "masked"):
        try:
            d = spark.read.parquet(f"{out_dir}/{dest}").select(key, "reason", F.lit(dest).alias("destination"))
        except AnalysisException:
            continue
        out = d if out is None else out.unionByName(d)
    return out
