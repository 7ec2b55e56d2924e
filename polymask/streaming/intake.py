"""Streaming intake of alerts and mask deliveries."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from polymask.plans.reports import lag_days
from polymask.sources import shapefile


def stream_parquet(spark: SparkSession, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of ``table``, with the schema taken from the files already there.

    ``table`` is a folder of files, or one file: Spark streams folders only, so the file's folder is
    then watched for files of its name."""
    stored = spark.read.parquet(table)
    folder, _, name = table.rstrip("/").rpartition("/")
    s = spark.readStream.schema(stored.schema)
    if files_per_trigger:
        s = s.option("maxFilesPerTrigger", files_per_trigger)
    if [unquote(f).rpartition("/")[2] for f in stored.inputFiles()] == [name]:
        return s.option("pathGlobFilter", name).parquet(folder)
    return s.parquet(table)


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query and re-raises its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_parquet(df: DataFrame, path: str, checkpoint: str) -> None:
    """Runs ``df`` to the end of its input into an append-only Parquet sink (exactly once
    through the file sink's log)."""
    q = (df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
           .outputMode("append").trigger(availableNow=True).start())
    run_to_end(q)


# ---------------------------------------------------------------------------- late alerts

def late_alerts(alerts: DataFrame, days: float = 30.0) -> DataFrame:
    """Alerts reaching the view more than ``days`` after their image (NULL dates never late)."""
    lag = lag_days()
    return (alerts.withColumn("lag_days", lag).filter(F.col("lag_days") > F.lit(days))
                  .select("object_id", "uf", "data_img", "published_at", "lag_days"))


# ---------------------------------------------------------------------------- first arrival per uuid

DEDUP_SCHEMA = "object_id long, uuid string, published_at timestamp_ntz"
DEDUP_STATE = "published_at timestamp_ntz, object_id long"


def _first_arrival(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per uuid: pass the earliest row (published_at, then object_id) unless the uuid was seen
    before. Remembers the passed row in the state."""
    if state.exists:
        return
    arrived, object_id = min(row for pdf in batches for row in zip(pdf["published_at"], pdf["object_id"]))
    state.update((arrived, int(object_id)))
    yield pd.DataFrame({"object_id": [object_id], "uuid": [key[0]], "published_at": [arrived]})


def first_arrivals(alerts: DataFrame) -> DataFrame:
    """Streaming dedup of re-published alerts: the first arrival of each uuid passes; the
    seen-uuid state lives in the query's checkpoint, so it survives restarts. Rows without uuid
    all pass and take no part in the state."""
    rows = alerts.select("object_id", "uuid", "published_at")
    first = (rows.filter(F.col("uuid").isNotNull()).groupBy("uuid")
                 .applyInPandasWithState(_first_arrival, DEDUP_SCHEMA, DEDUP_STATE, "append",
                                         GroupStateTimeout.NoTimeout))
    return first.unionByName(rows.filter(F.col("uuid").isNull()))


# ---------------------------------------------------------------------------- running totals

def daily_area(alerts: DataFrame) -> DataFrame:
    """Running counts and stored area per state and image day (all rows, however late)."""
    return (alerts.filter(F.col("data_img").isNotNull())
                  .groupBy("uf", F.to_date("data_img").alias("image_day"))
                  .agg(F.count(F.lit(1)).alias("alert_count"), F.sum("area_total_km").alias("area_km_sum")))


def upsert_batches(df: DataFrame, path: str, checkpoint: str) -> None:
    """Runs an aggregation in update mode; each micro-batch's changed rows go to
    ``path/batch_id=<n>`` (overwritten on retry)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    q = (df.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
           .trigger(availableNow=True).start())
    run_to_end(q)


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest version of each key among the batches written by :func:`upsert_batches`."""
    from pyspark.sql import Window

    df = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch_id")


# ---------------------------------------------------------------------------- mask deliveries

def archive_batches(archives: DataFrame, path: str, checkpoint: str) -> None:
    """Decodes each micro-batch of arriving archives into ``path/features`` and quarantines
    unreadable ones in ``path/quarantine``; every file is processed once across restarts."""
    def write(batch: DataFrame, batch_id: int) -> None:
        features, failures = shapefile.decode_archives(batch)
        features.write.mode("overwrite").parquet(f"{path}/features/batch_id={batch_id}")
        failures.write.mode("overwrite").parquet(f"{path}/quarantine/batch_id={batch_id}")
    q = (archives.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    run_to_end(q)
