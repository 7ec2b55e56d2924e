"""Long passages that repeat within or across documents, removed after their first occurrence.

A passage repeats when ``length`` consecutive words stand somewhere earlier. In a suffix tree over
all texts these are the nodes at that depth, so suffixes are cut there: each is known by a 64-bit
hash of its first ``length`` words. Hash ranges split the suffixes into groups that fit in a
task's memory; sorting a group puts the suffixes below one node side by side, the earliest first.

A task sends only its own first occurrence of a passage, so a passage that a third of all texts
share costs one entry per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polymask.llm import exchange as X
from polymask.llm import words as W

#: Words whose suffixes a task sorts and sends at a time.
BLOCK_WORDS = 1_500_000


def _suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash, document and start of every suffix of at least ``length`` words, in blocks."""
    held, size = [], 0
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for start, stop, w in W.chunks(batch.column("text")):
            keys, text = W.shingles(w.hashes(), length), w.texts()
            place = np.arange(len(text)) - w.offsets[text]
            whole = text[:len(keys)] == text[length - 1:]
            held.append((keys[whole], ids[start:stop][text[:len(keys)][whole]], place[:len(keys)][whole].astype(np.int32)))
            size += len(keys)
            if size > BLOCK_WORDS:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _split(keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the earliest suffix of each key, in the order of keys, and of all others."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(keys) else np.zeros(0, bool)
    some = order[shared]
    order[shared] = some[np.lexsort((places[some], docs[some], keys[some]))]
    first = np.concatenate([[True], ~same]) if len(keys) else shared
    return order[first], order[~first]


def repeated_starts(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, starts``: for each document with repeats, the words at which a run of ``length`` words
    begins that also begins earlier (smaller id, or earlier in the same document), as
    little-endian 32-bit numbers in order."""
    rows = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = X.parts_for(rows)

    def home(ids: np.ndarray) -> np.ndarray:
        return ((W.mix(ids.astype(np.uint64)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)

    def to_documents(ids: np.ndarray, places: np.ndarray, part: np.ndarray, kind: str) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((places, ids, part))
        return X.send(part[order], [ids[order], places[order]], kind)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, places in _suffixes(batches, length):
            first, later = _split(keys, ids, places)
            part = ((keys[first] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            yield from X.send(part, [keys[first], ids[first], places[first]], "suffix")
            yield from to_documents(ids[later], places[later], home(ids[later]), "repeat")

    def subtree(part: int, found: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        if "suffix" in found:
            keys, ids, places = found.pop("suffix")
            _, later = _split(keys, ids, places)
            yield from to_documents(ids[later], places[later], home(ids[later]), "repeat")
        if "repeat" in found:
            ids, places = found["repeat"]
            yield from to_documents(ids, places, home(ids), "repeat")

    def by_document(part: int, found: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        ids, places = found["repeat"]
        order = np.lexsort((places, ids))
        ids, places = ids[order], places[order].astype("<i4")
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(ids)) + 1, [len(ids)]])
        for a in range(0, len(cuts) - 1, 1000):
            some = cuts[a:a + 1001].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(ids[some[:-1]]), pa.array([places[x:y].tobytes() for x, y in zip(some, some[1:])], pa.binary())], ["id", "starts"])

    repeats = X.gather(rows.mapInArrow(cut, X.SENT), parts, subtree, X.SENT)
    return X.gather(repeats, parts, by_document, "id long, starts binary")


def remove_repeats(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_removed, kept_text`` for every row.

    Removes each word covered by a repeated run; what counts as repeated is judged on the texts as
    they came. Kept words are joined by one blank. Null texts have no words; rows with a null id
    keep all of theirs. Ids must not repeat."""
    return _apply(docs, length, id_col, text_col, "kept_text string", lambda kept: pa.array([k.decode() for k in kept], pa.string()))


def digest_repeats(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`remove_repeats`, with the SHA-256 of the kept text in place of the text."""
    return _apply(docs, length, id_col, text_col, "kept_sha256 string", lambda kept: pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()))


def _apply(docs: DataFrame, length: int, id_col: str, text_col: str, field: str, finish) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = (text.as_py() or "").encode().split()  # splits bytes at exactly the six spaces
                totals.append(len(words))
                if starts.is_valid:
                    at = np.frombuffer(starts.as_py(), "<i4")
                    change = np.bincount(at, minlength=len(words) + 1)[:len(words) + 1] - np.bincount(at + length, minlength=len(words) + 1)[:len(words) + 1]
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), finish(kept)], ["_id", "n_words", "n_removed", field.split()[0]])

    starts = repeated_starts(docs, length, id_col, text_col)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    joined = rows.join(starts, rows["_id"] == starts["id"], "left").select("_id", "text", "starts")
    return joined.mapInArrow(run, f"_id {rows.schema['_id'].dataType.simpleString()}, n_words long, n_removed long, {field}").withColumnRenamed("_id", id_col)
