"""Exact duplicates through an extendible-hash index kept in shared files.

The index has one entry per distinct text: its digest, the id of the row that stays and the number
of copies. A directory maps the leading bits of the digest to buckets. It starts with one bucket
for all; a bucket with more entries than it may hold is split in two by its next bit, which
doubles the directory when the bucket already uses all the bits looked at. Splitting always helps,
since copies share one entry. The entries are written in the order of their buckets, so each task
owns a range of hashes.

Copies are found by an aggregate on the text itself: it chains texts whose hashes collide and
compares their bytes. It merges copies before the shuffle, so a text that fills a third of the
table sends one row per task. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polymask.session import fresh_dir

#: Most bits of the hash that the directory looks at; a multiple of four.
MAX_DEPTH = 20


def lower_ascii(text: Column) -> Column:
    """``text`` with the letters A-Z lower-cased and every other character as it is; null: empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)  # here the faster full lower-casing does the same
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _slot(sha256: Column) -> Column:
    """The leading bits of the hash that a directory of full size looks at."""
    return F.conv(F.substring(sha256, 1, MAX_DEPTH // 4), 16, 10).cast("int")


def directory(entries: DataFrame, bucket_rows: int) -> DataFrame:
    """``slot, depth, bucket`` for every slot in use: the bucket it points to and the number of
    leading bits that bucket shares. At most 2**20 rows, whatever the size of the index.

    A slot's bucket is the first, on the way from one bucket for all to the finest split, that
    holds no more than ``bucket_rows`` entries."""
    slots = entries.groupBy(_slot(F.col("sha256")).alias("slot")).agg(F.count(F.lit(1)).alias("rows"))
    paths = (slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))))
                  .withColumn("prefix", F.expr(f"shiftright(slot, {MAX_DEPTH} - depth)")))
    fitting = (paths.groupBy("depth", "prefix").agg(F.sum("rows").alias("total"))
                    .filter((F.col("total") <= bucket_rows) | (F.col("depth") == MAX_DEPTH)))
    found = paths.join(fitting, ["depth", "prefix"]).groupBy("slot").agg(F.min("depth").alias("depth"))
    return found.withColumn("bucket", F.expr(f"shiftleft(shiftright(slot, {MAX_DEPTH} - depth), {MAX_DEPTH} - depth)"))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_rows: int = 1_000_000) -> DataFrame:
    """Writes the index and returns it: ``sha256, keep_id`` (largest id), ``group_size``,
    ``depth`` and ``bucket``, one row per distinct text, in files sorted by bucket and hash."""
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "text-index")
    groups = (docs.select(F.col(id_col).alias("id"), lower_ascii(F.col(text_col)).alias("text")).groupBy("text")
                  .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    groups.select(F.sha2("text", 256).alias("sha256"), "keep_id", "group_size").write.parquet(path + "/entries")
    entries = spark.read.parquet(path + "/entries")
    placed = entries.withColumn("slot", _slot(F.col("sha256"))).join(directory(entries, bucket_rows), "slot").drop("slot")
    placed.repartitionByRange("bucket", "sha256").sortWithinPartitions("bucket", "sha256").write.parquet(path + "/buckets")
    return spark.read.parquet(path + "/buckets")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they agree after lower-casing A-Z; null counts as empty. Of equal texts
    the row with the largest id stays. An empty table gives an empty result; other columns of
    ``docs`` are not looked at."""
    index = build_index(docs, id_col, text_col).select("sha256", "keep_id", "group_size")
    rows = docs.select(F.col(id_col).alias("_id"), F.sha2(lower_ascii(F.col(text_col)), 256).alias("sha256"))
    return rows.join(index, "sha256").select(F.col("_id").alias(id_col), "keep_id", "group_size",
                                             (F.col("_id") == F.col("keep_id")).alias("kept"), F.col("sha256").alias("text_sha256"))
