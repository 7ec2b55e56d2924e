"""The corpus operators applied to whole tables, each as a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polymask.llm import contamination, exact_dedup, language, lexical, manifest, near_dedup, ngram, packing, page_text, personal_data, repeats, toxicity, url_rules


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 4096-token training sequences with the corpus's mixture of sources."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(table(spark, data_dir, "documents"), path, end_id=2)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest and the spans."""
    return personal_data.summarize(personal_data.personal_data(table(spark, data_dir, "documents")))


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of equal texts."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def _remainder(n: int):
    """The fold of a document: the CRC-32 of its id as text, modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = _remainder(5) == 0
    known = language.learn(docs.filter(~held_out), order=F.xxhash64("doc_id"))
    return language.predict(docs, known).withColumn("held_out", held_out)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from two thirds of the labelled ones."""
    docs, held_out = table(spark, data_dir, "documents"), _remainder(3) == 1
    field = toxicity.train(toxicity.sample(docs, table(spark, data_dir, "labels"), ~held_out).persist())
    return toxicity.score(docs, field).withColumn("held_out", held_out)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document when runs of 20 words that stand earlier are removed."""
    return repeats.digest_repeats(table(spark, data_dir, "documents"))


def score_by_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document under a bigram model of six sevenths of them."""
    docs, held_out = table(spark, data_dir, "documents"), _remainder(7) == 2
    model = ngram.train(docs.filter(~held_out))
    return ngram.score(docs, model).withColumns({"held_out": held_out, "train_tokens": F.lit(model.tokens).cast("long")})


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its group of texts that share 85 percent of their five-word shingles."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage and how much of it."""
    return contamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page, with its layout."""
    return page_text.extract(table(spark, data_dir, "pages"))


#: Rules for web addresses: host, beginning of the path, verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the address of every web page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, data_dir, "pages"), rules)


def certify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle proof for every document, and whether a received copy, in which a fifth of the texts
    have lost their capitals A-Z, agrees with it."""
    docs = table(spark, data_dir, "documents")
    lost = (_remainder(5) == 0) & F.col("text").isNotNull()
    copy = {"text": F.when(lost, exact_dedup.lower_ascii(F.col("text"))).otherwise(F.col("text"))}
    proofs = manifest.prove(manifest.write_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], received=copy))
    found = proofs.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"),
                          manifest.fold(F.col("received"), F.col("path")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the words they share."""
    return lexical.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
