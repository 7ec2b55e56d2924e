"""Preparation of a text corpus for training, as stages that each work on what the last one kept.

``run(spark, folder)`` applies them to ``<folder>/documents.parquet``; every stage's result is
written as Parquet and read again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polymask.llm import contamination, exact_dedup, near_dedup, packing, toxicity
from polymask.llm.jobs import table
from polymask.session import fresh_dir


#: Marks the column that tells rows apart, also those without a ``doc_id`` or with the same one.
MARK = "corpus_row"


def numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that is unique for every row, written so that it stays the same, and its
    name. Later stages find it by its mark; a column that the documents have themselves is left alone."""
    for field in docs.schema:
        if MARK in field.metadata:
            return docs, field.name
    key = "row_key"
    while key.lower() in [c.lower() for c in docs.columns]:
        key += "_"
    path = fresh_dir(spark, "numbered")
    docs.select("*", F.monotonically_increasing_id().alias(key, metadata={MARK: True})).write.parquet(path)
    return spark.read.parquet(path), key


def _one_of_each(docs: DataFrame, key: str, judged: DataFrame, group: str, best) -> DataFrame:
    """The row of each ``group`` whose ``doc_id`` is ``best`` (the largest or smallest), by ``key``
    among equal ones. A row without ``doc_id`` only stands for its group if all are."""
    rows = judged.select(key, F.col(group).alias("_group")).join(docs.select(key, "doc_id"), key)
    known = F.col("doc_id").isNull() if best is F.min else F.col("doc_id").isNotNull()
    chosen = rows.groupBy("_group").agg(best(F.struct(known.alias("known"), "doc_id", key)).alias("best")).select(f"best.{key}")
    return docs.join(chosen, key, "left_semi").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold, learnt from all labelled documents."""
    docs, key = numbered(spark, docs)
    labelled = toxicity.sample(docs, table(spark, sf_dir, "labels"), F.lit(True)).persist()
    field = toxicity.train(labelled)
    labelled.unpersist()
    clean = toxicity.score(docs, field, id_col=key).filter("predicted = 0").select(key)
    return docs.join(clean, key, "left_semi").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    docs, key = numbered(spark, docs)
    return _one_of_each(docs, key, exact_dedup.exact_duplicates(docs, id_col=key), "keep_id", F.max)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts share at least 80 percent of their shingles."""
    docs, key = numbered(spark, docs)
    return _one_of_each(docs, key, near_dedup.near_duplicates(docs, percent=80, id_col=key), "component_id", F.min)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    docs, key = numbered(spark, docs)
    leaks = contamination.find_leaks(docs, table(spark, sf_dir, "benchmark"), id_col=key).select(key).distinct()
    return docs.join(leaks, key, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces of 4096-token sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir`` and returns the packed pieces."""
    folder, docs = fresh_dir(spark, "corpus"), table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
