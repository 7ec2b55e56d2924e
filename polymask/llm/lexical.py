"""Ranked search by shared words: the best documents for every item of a query set.

The index is split twice. A *slice* is what one task reads of the documents. Within a slice, the
terms are dealt to owners by how common they are, the rarest first. Items travel through the owners
in that order: in each stage a bundle of items meets the postings of one owner of one slice, and every
item adds the owner's contributions to its accumulators, a sparse list of documents and scores. After
the last stage each slice names its best documents and the best of all slices are chosen.

An accumulator is dropped once its document can no longer be among the best of its slice, even if it
gained the most that the remaining terms can give; the results are the same as without that.
Terms are known by a 64-bit hash of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polymask.llm.words import Words, chunks
from polymask.session import checkpoint_dir, fresh_dir

#: Postings and documents in one slice, and items in one bundle: bounds of what a task holds.
SLICE_ROWS = 4_000_000
BUNDLE_ITEMS = 250
#: Slices, on average, whose postings of one term may come to one task.
GROUP_SLICES = 8
#: Share of the documents above which a term belongs to the next owner.
OWNER_SHARES = (1 / 256, 1 / 32, 1 / 4)
#: The terms of the items are marked in this many bits, so that other terms are not indexed.
MARK_BITS = 1 << 23

INDEX = "slice long, term long, docs array<long>, counts array<long>"
BUNDLE = "slice long, block long, item long, terms array<long>, weights array<long>, most array<long>, owners array<long>, docs array<long>, scores array<long>"
#: Stands for a null id among numbers: it comes last among equal scores.
NO_ID = (1 << 63) - 1


def _terms(words: Words, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (term, text) with the number of occurrences, in order."""
    terms, texts = words.hashes().view(np.int64), words.texts()
    if keep is not None:
        marked = keep[terms & (MARK_BITS - 1)]
        terms, texts = terms[marked], texts[marked]
    order = np.argsort(terms, kind="stable")
    terms, texts = terms[order], texts[order]
    first = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (texts[1:] != texts[:-1])])) if len(terms) else order
    return terms[first], texts[first], np.diff(np.append(first, len(terms)))


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(starts, pa.int64()), pa.array(values)).cast(pa.list_(pa.int64()))


def _index(batches: Iterator[pa.RecordBatch], marks: bytes, slice_rows: int) -> Iterator[pa.RecordBatch]:
    """The slices of one task. The row without a term lists the slice's documents: ids and lengths."""
    keep = np.unpackbits(np.frombuffer(marks, np.uint8), bitorder="little").view(bool)
    held: list[tuple[np.ndarray, ...]] = []
    rows = docs = number = 0

    def written() -> pa.RecordBatch:
        ids, lengths = (np.concatenate([part[k] for part in held]) for k in (0, 1))
        terms, texts, counts = (np.concatenate([part[k] for part in held]) for k in (2, 3, 4))
        order = np.argsort(terms, kind="stable")
        terms, texts, counts = terms[order], texts[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else order
        starts = np.concatenate([[0], first + len(ids), [len(terms) + len(ids)]]) if len(terms) else np.array([0, len(ids)])
        place = (TaskContext.get().partitionId() << 32) + number
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(starts) - 1, place)), pa.array([None, *terms[first].tolist()], pa.int64()),
             _lists(np.concatenate([ids, texts]), starts), _lists(np.concatenate([lengths, counts]), starts)], ["slice", "term", "docs", "counts"])

    for batch in batches:
        ids = batch.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
        for start, stop, words in chunks(batch.column("text"), fold_case=True, marks=False):
            terms, texts, counts = _terms(words, keep)
            held.append((ids[start:stop], np.diff(words.offsets), terms, texts + docs, counts))
            rows, docs = rows + len(terms) + stop - start, docs + stop - start
            if rows >= slice_rows:
                yield written()
                held, rows, docs, number = [], 0, 0, number + 1
    if held:
        yield written()


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = batch.column("item").to_numpy()
        for start, stop, words in chunks(batch.column("text"), fold_case=True, marks=False):
            terms, texts, counts = _terms(words)
            yield pa.RecordBatch.from_arrays([pa.array(items[start:stop][texts]), pa.array(terms), pa.array(counts)], ["item", "term", "repeats"])


def _flat(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each row's begin (with the end)."""
    column = table.column(name).combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])


def _stage(owner: int, last: bool, documents: int, occurrences: int, top: int):
    """Adds the contributions of one owner's terms to the accumulators of a bundle of items."""
    def run(key: tuple, bundle: pa.Table, postings: pa.Table) -> pa.Table:
        docs, starts = _flat(postings, "docs")
        counts, _ = _flat(postings, "counts")
        terms = postings.column("term").to_pylist()
        listing = slice(*starts[terms.index(None):][:2])
        ids, lengths = docs[listing], counts[listing]
        damping = 100 - 75 + (75 * lengths * documents) // max(1, occurrences)
        found = {term: slice(a, b) for term, a, b in zip(terms, starts[:-1].tolist(), starts[1:].tolist()) if term is not None}
        inside = np.ones(len(docs), bool)
        inside[listing] = False
        given = np.zeros(len(docs), np.int64)
        given[inside] = 1_000_000_000 * counts[inside] // (1000 * counts[inside] + 8 * damping[docs[inside]])

        lists = {name: _flat(bundle, name) for name in ("terms", "weights", "most", "owners", "docs", "scores")}
        (own, ends), sums = lists["terms"], np.zeros(len(ids), np.int64)
        out_docs, out_scores, sizes = [], [], [0]
        for row in range(bundle.num_rows):
            a, b = ends[row:row + 2]
            owners = lists["owners"][0][a:b]
            sums[:] = 0
            before = slice(*lists["docs"][1][row:row + 2])
            sums[lists["docs"][0][before]] = lists["scores"][0][before]
            for at in (a + np.flatnonzero(owners == owner)).tolist():
                if (where := found.get(int(own[at]))) is not None:
                    sums[docs[where]] += lists["weights"][0][at] * given[where]
            best = np.flatnonzero(sums)
            if len(best) > top:
                scores = sums[best]
                needed = np.partition(scores, len(best) - top)[len(best) - top]
                best = best[scores + lists["most"][0][a:b][owners > owner].sum() >= needed]
            if last:
                best = best[np.lexsort((ids[best], -sums[best]))[:top]]
            out_docs.append(ids[best] if last else best)
            out_scores.append(sums[best])
            sizes.append(sizes[-1] + len(best))
        for name, values in (("docs", out_docs), ("scores", out_scores)):
            bundle = bundle.set_column(bundle.column_names.index(name), name, _lists(np.concatenate(values), np.array(sizes)))
        return bundle

    return run


def search(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
           item_text_col: str = "text", slice_rows: int = SLICE_ROWS, bundle_items: int = BUNDLE_ITEMS) -> DataFrame:
    """``item_col, rank, id_col, score`` of the ``top`` documents for each item, with scores above 0.

    Terms are runs of letters and digits, where every character outside ASCII counts as a letter and
    A-Z are lower-cased. A document gains, for each term of the item and each time the item repeats
    it, more the rarer the term, the more often the document has it and the shorter the document is.
    Documents of one score are ordered by id, null last. Null and empty texts have no terms; an item
    that shares none with any document has no rows. Repeated rows of one item count once, repeated
    documents each. No other column is looked at."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    path = fresh_dir(spark, "lexical")
    items = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    items = items.withColumn("item", F.monotonically_increasing_id()).checkpoint()
    asked = items.select("item", "text").mapInArrow(_item_terms, "item long, term long, repeats long").checkpoint()

    # 1 MB of marks for any number of items.
    bit = F.col("term").bitwiseAND(F.lit(MARK_BITS - 1))
    marks = asked.groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(32767))).alias("bits")).collect()
    marked = {row.part: bytes(row.bits) for row in marks}
    bits = b"".join(marked.get(part, bytes(4096)) for part in range(MARK_BITS >> 15))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts.mapInArrow(lambda batches: _index(batches, bits, slice_rows), INDEX).write.parquet(path + "/index")
    index = spark.read.parquet(path + "/index")

    listing = index.filter("term IS NULL")
    documents, occurrences = listing.select(F.explode("counts").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    known = index.filter("term IS NOT NULL").groupBy("term").agg(F.sum(F.size("docs")).alias("df"), F.max(F.array_max("counts")).alias("tf"))
    owner = sum((F.col("df") > share * documents).cast("long") for share in OWNER_SHARES)
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1))).cast("long")
    weighed = asked.join(known, "term").select("item", "term", owner.alias("owner"), (weight * F.col("repeats")).alias("weight"), "tf")
    weighed = weighed.withColumn("most", F.col("weight") * F.expr("(1000000000 * tf) DIV (1000 * tf + 8 * 25)")).checkpoint()
    # A common term has postings in every slice: groups of slices meet their own copy of the terms.
    groups = -(-listing.count() // GROUP_SLICES) or 1
    terms = weighed.select("term", "owner").distinct().withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    owned = index.withColumn("group", F.pmod(F.xxhash64("slice"), F.lit(groups)).cast("int")).join(terms, ["term", "group"]).drop("group")
    owned = owned.unionByName(listing.withColumn("owner", F.explode(F.array(*[F.lit(n).cast("long") for n in range(len(OWNER_SHARES) + 1)]))))
    owned.write.partitionBy("owner").parquet(path + "/owned")

    # Every item visits every slice; the items of one block travel together.
    blocks = max(1, -(-items.count() // bundle_items))
    block = F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block")
    rows = F.collect_list(F.struct("term", "weight", "most", "owner"))
    bundles = weighed.groupBy("item").agg(rows.alias("t")).select(
        F.explode(listing.select(F.collect_list("slice")).scalar()).alias("slice"), block, "item", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"),
        F.col("t.most").alias("most"), F.col("t.owner").alias("owners"), *[F.array().cast("array<long>").alias(c) for c in ("docs", "scores")])
    for number in range(len(OWNER_SHARES) + 1):
        postings = spark.read.schema(INDEX + ", owner long").parquet(path + "/owned").filter(F.col("owner") == number).drop("owner")
        postings = postings.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
        stage = _stage(number, number == len(OWNER_SHARES), documents, occurrences or 0, top)
        bundles = bundles.groupBy("slice", "block").cogroup(postings.groupBy("slice", "block")).applyInArrow(stage, BUNDLE)
    found = bundles.select("item", F.inline(F.arrays_zip("docs", "scores")))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("scores"), "docs"))).filter(F.col("rank") <= top)
    return found.join(items.select("item", "item_id"), "item").select(
        F.col("item_id").alias(item_col), "rank", F.when(F.col("docs") != NO_ID, F.col("docs")).alias(id_col), F.col("scores").alias("score"))
