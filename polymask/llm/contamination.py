"""Benchmark passages in documents, also reworded ones, found by latent semantic retrieval.

The passages' TF-IDF matrix is reduced by a randomised singular value decomposition; its products
are summed over Spark tasks. Documents are read in overlapping windows of words, and passages are
cut into pieces as long as a window, so that the two can be compared however long a passage is. A
window whose latent vector points the same way as that of a piece makes document and passage a
candidate. It is confirmed when enough of the whole passage's words stand near the window in the
same order, among them most of the passage's rarest words, without which its answer cannot be told.

Passages of a few words leave nothing to reword. They are found by their exact word sequence.

Only the passages' own vocabulary is kept, as 2**19 hashed features at most, and passages are
compared in blocks, so a task's memory does not grow with the benchmark or the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polymask.llm import exchange as X
from polymask.llm import words as W

FEATURE_BITS = 19
#: Directions of the latent space, and extra ones while it is sought.
RANK, EXTRA = 64, 8
#: Words in a window, from one window to the next, and in the shortest passage sought with it: a
#: passage much shorter than the window would be drowned by its neighbours.
WINDOWS = ((24, 8, 16), (12, 4, 8))
#: Shorter passages are found by their exact words.
LEAST_WORDS = 8
#: Windows with fewer words that are among the rarest of some passage cannot hold most of one.
LEAST_RARE = 2
#: Bytes of passages in one block of the search, and cosines that are held at a time.
BLOCK_BYTES, COSINES = 4 << 20, 1 << 23


def _features(w: W.Words) -> np.ndarray:
    return (w.hashes() >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


@dataclass
class Space:
    """Latent space: ``row[feature]`` is the feature's row in ``vectors`` and ``weights`` (its
    inverse document frequency), or the last row, which is zero."""

    row: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Unit vectors of passages, given as equally long lists of rows."""
        out = np.zeros((len(rows), self.vectors.shape[1]), np.float32)
        for k in range(rows.shape[1]):
            out += self.vectors[rows[:, k]]
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit(passages: DataFrame, rank: int = RANK, seed: int = 11) -> Space | None:
    """The latent space of ``passages`` (``text``); None if they have no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, w in W.chunks(batch.column("text"), True, marks=False):
                pairs = np.unique(w.texts() << FEATURE_BITS | _features(w))
                found, n = np.unique(pairs & (1 << FEATURE_BITS) - 1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["feature", "n"])

    known = passages.mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).orderBy("feature").collect()
    if not known:
        return None
    total = passages.count()
    weights = np.log((total + 1) / (np.array([r["n"] for r in known]) + 0.5)).astype(np.float32)
    row = np.full(1 << FEATURE_BITS, len(known), np.int32)
    row[[r["feature"] for r in known]] = np.arange(len(known))

    def product(x: np.ndarray) -> np.ndarray:
        """The matrix's transpose times the matrix times ``x``, summed over tasks."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, _, w in W.chunks(batch.column("text"), True, marks=False):
                    if len(w.first):
                        pairs, times = np.unique(w.texts() << 32 | row[_features(w)], return_counts=True)
                        text, at = pairs >> 32, pairs & 0xFFFFFFFF
                        value = (1 + np.log(times)) * weights[at]
                        value /= np.sqrt(np.bincount(text, value**2))[text] + 1e-9
                        begin = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
                        sizes = np.diff(np.append(begin, len(text)))
                        latent = np.repeat(np.add.reduceat(value[:, None] * x[at], begin), sizes, axis=0) * value[:, None]
                        yield from X.send(np.zeros(1, np.int64).repeat(len(at)), [at, *latent.astype(np.float32).T])

        def add(part: int, found: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
            at, *columns = X.sums(*found[""])
            yield pa.RecordBatch.from_arrays([pa.array([X.to_bytes([at, *columns])], pa.binary())], ["data"])

        out = np.zeros_like(x)
        for r in X.gather(passages.mapInArrow(run, X.SENT), 1, add, "data binary").collect():
            at, *columns = X.from_bytes(bytes(r["data"]))
            out[at] += np.stack(columns, axis=1)
        return out

    size = min(rank + EXTRA, len(known))
    start = np.random.default_rng(seed).standard_normal((len(known), size))
    basis = np.linalg.qr(product(start))[0]
    values, turn = np.linalg.eigh(basis.T @ product(basis))
    vectors = (basis @ turn[:, np.argsort(-values)[:rank]] * weights[:, None]).astype(np.float32)
    return Space(row, np.append(weights, np.float32(0)), np.vstack([vectors, np.zeros((1, vectors.shape[1]), np.float32)]))


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a machine word of ``a`` at a time."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for x in b:
        if m := places.get(x):
            row = (row + (row & m) | row & ~m) & full
    return len(a) - row.bit_count()


def find_leaks(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", least_cosine: float = 0.7, least_order: float = 0.7, least_rare: float = 0.6) -> DataFrame:
    """``id_col, item_col, similarity`` for every document and benchmark passage found in it.

    ``similarity`` is the part of the passage's words that stand in the document in order. Documents
    without a passage have no row. Null and empty texts hold nothing. Passages under eight words
    must stand in the document word for word. Repeated passages are each reported; a null id is
    passed on."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = passages.select(F.col(item_col).alias("item"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text")).filter("trim(text) != ''")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, similarity double"
    space = fit(items.select("text"))
    out = docs.sparkSession.createDataFrame([], schema)
    if space is not None:
        blocks = -(-items.agg(F.sum(F.octet_length("text"))).first()[0] // BLOCK_BYTES)
        for block in range(blocks):
            some = items.filter(F.expr(f"pmod(xxhash64(item, text), {blocks}) = {block}")).toArrow()
            out = out.unionByName(rows.mapInArrow(_search(space, some, least_cosine, least_order, least_rare), schema))
    return out.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "similarity")


def _pieces(length: int, window: int) -> list[int]:
    """Where the pieces of a passage begin; the last one ends with the passage."""
    return [*range(0, length - window, window), max(length - window, 0)]


def _windows(offsets: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the first word of every window; each text begins with a new one."""
    count = -(-np.diff(offsets) // step)
    text = np.repeat(np.arange(len(count)), count)
    return text, offsets[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))


def _search(space: Space, items: pa.Table, least_cosine: float, least_order: float, least_rare: float):
    words: list[np.ndarray] = []
    exact: dict[int, dict[int, list[int]]] = {}
    for start, _, w in W.chunks(items.column("text"), True, marks=False):
        words += np.split(_features(w), w.offsets[1:-1])
        length, hashes = np.diff(w.offsets), w.hashes()
        for n in range(1, LEAST_WORDS):
            for i in np.flatnonzero(length == n).tolist():
                run = int(W.shingles(hashes[w.offsets[i]:w.offsets[i + 1]], n)[0])
                exact.setdefault(n, {}).setdefault(run, []).append(start + i)
    names = items.column("item").to_pylist()
    rare = {i: set(x[np.argsort(-space.weights[space.row[x]], kind="stable")[:max(3, len(x) // 4)]].tolist()) for i, x in enumerate(words) if len(x) >= LEAST_WORDS}
    nothing = len(space.weights) - 1
    telling = np.zeros(len(space.weights), np.int64)
    telling[[space.row[f] for some in rare.values() for f in some]] = 1
    sought, longest = [], np.inf
    for window, step, least in WINDOWS:
        pieces = [(i, a) for i in rare if least <= len(words[i]) < longest for a in _pieces(len(words[i]), window)]
        if pieces:
            rows = np.full((len(pieces), window), nothing, np.int32)
            for k, (i, a) in enumerate(pieces):
                part = words[i][a:a + window]
                rows[k, :len(part)] = space.row[part]
            sought.append((window, step, np.array([i for i, _ in pieces]), space.project(rows).T))
        longest = least

    def exactly(w: W.Words) -> Iterator[tuple[int, int]]:
        hashes, text = w.hashes(), w.texts()
        for n, known in exact.items():
            runs = W.shingles(hashes, n)
            at = np.flatnonzero(np.isin(runs, np.array(list(known), np.uint64)))
            at = at[text[at] == text[at + n - 1]]
            for t, run in set(zip(text[at].tolist(), runs[at].tolist())):
                yield from ((t, k) for k in known[run])

    def candidates(w: W.Words, at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, passage, first word and length of each window that resembles a piece."""
        for window, step, owner, latent in sought:
            text, begin = _windows(w.offsets, step)
            end = np.minimum(begin + window, w.offsets[text + 1])
            seen = np.concatenate([[0], np.cumsum(telling[at])])
            some = np.flatnonzero(seen[end] - seen[begin] >= LEAST_RARE)
            for part in np.array_split(some, len(some) * len(owner) // COSINES + 1):
                place = begin[part, None] + np.arange(window)
                rows = np.where(place < end[part, None], at[np.minimum(place, len(at) - 1)], nothing)
                i, k = np.nonzero(space.project(rows) @ latent >= least_cosine)
                yield from sorted(set(zip(text[part[i]].tolist(), owner[k].tolist(), begin[part[i]].tolist(), [window] * len(i))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, w in W.chunks(batch.column("text"), True, marks=False):
                if not len(w.first):
                    continue
                found = _features(w)
                best: dict[tuple[int, int], float] = dict.fromkeys(exactly(w), 1.0)
                for t, k, b, window in candidates(w, space.row[found]):
                    if best.get((t, k), 0) < 1:
                        low, high = max(w.offsets[t], b - len(words[k])), min(w.offsets[t + 1], b + window + len(words[k]))
                        near = found[low:high].tolist()
                        if len(rare[k].intersection(near)) >= least_rare * len(rare[k]):
                            share = common_subsequence(words[k].tolist(), near) / len(words[k])
                            if share >= least_order:
                                best[t, k] = max(share, best.get((t, k), 0))
                if best:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array([start + t for t, _ in best])), pa.array([names[k] for _, k in best], items.schema.field("item").type), pa.array(list(best.values()))],
                        ["id", "item", "similarity"])
    return run
