"""Toxic passages found by a linear-chain conditional random field.

Tokens have two labels, clean and toxic. Their features are the word and its beginnings, all
lower-cased, so that inflected and compound forms are caught. Only documents are labelled: a
feature that toxic documents have far more often than clean ones marks tokens of toxic documents
as toxic, and the field is then trained on these token labels.

Forward and backward passes give each token's probability of being toxic and the probability that
a text has no toxic token at all; one minus that is the score of the text. Tokens without any
feature of the field all look alike to it, so runs of them are crossed with one matrix power and
the cost of a text follows its number of marked tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polymask.llm import near_dedup
from polymask.llm import words as W

#: Bytes of the word beginnings that are features, besides the whole word.
BEGINNINGS = (4, 5, 6)
#: So large a part of the documents with a telling feature must be toxic.
LEAST_PRECISION = 0.9
#: Harmless features that may be expected to look as telling by chance.
MOST_FLUKES = 0.1


def features(w: W.Words) -> list[np.ndarray]:
    """The hashes of every feature of every word; one array per kind. A beginning as long as the
    word is the word itself."""
    return [w.hashes(), *(w.slices(w.first, np.minimum(w.first + n, w.last)) for n in BEGINNINGS)]


#: Log odds of a toxic token where nothing tells one.
NEVER = -50.0


@dataclass
class Field:
    """Weights of the field: ``keys`` (sorted feature hashes) speak for toxic by ``weights``;
    ``bias`` is that of any token; ``steps[a, b]`` favours label b after a."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float
    steps: np.ndarray

    @cached_property
    def _chain(self) -> tuple[np.ndarray, float, Callable[[int], np.ndarray]]:
        """The factors of a word without features, their largest eigenvalue, by which all products
        are scaled once per word, and powers of the scaled factors."""
        plain = np.exp(self.steps) * np.exp([0.0, self.bias])[None, :]
        values, vectors = np.linalg.eig(plain)
        back, top = np.linalg.inv(vectors), values.real.max()
        return plain, top, lambda n: ((vectors * (values / top) ** n) @ back).real

    def marks(self, w: W.Words) -> np.ndarray:
        """Summed weights of each word's known features; 0 for a word without any."""
        total = np.zeros(len(w.first))
        if len(self.keys):
            seen: list[np.ndarray] = []
            for h in features(w):
                at = np.minimum(np.searchsorted(self.keys, h), len(self.keys) - 1)
                hit = self.keys[at] == h
                for other in seen:
                    hit &= other != h
                seen.append(h)
                total += np.where(hit, self.weights[at], 0.0)
        return total

    def passes(self, marks: np.ndarray, at: np.ndarray, length: int) -> tuple[float, np.ndarray]:
        """Probability of any toxic token in a text of ``length`` words, and of each word in ``at``
        (the ones with marks) being toxic."""
        if length == 0:
            return 0.0, np.zeros(0)
        plain, top, power = self._chain

        gaps = np.diff(np.concatenate([[-1], at, [length]])) - 1
        state, clean, scale = np.array([1.0, 0.0]), 0.0, 0.0  # a text begins as if after a clean word
        forward = []
        stay = self.steps[0, 0] - np.log(top)
        for gap, mark in zip(gaps, marks):
            state = state @ power(gap) @ plain / top * np.array([1.0, np.exp(min(mark, 50.0))])
            total = state.sum()
            state, scale = state / total, scale + np.log(total)
            forward.append(state)
        scale += np.log((state @ power(gaps[-1])).sum())
        clean = stay * length
        after, each = power(gaps[-1]) @ np.ones(2), np.zeros(len(at))
        for i in range(len(at) - 1, -1, -1):
            both = forward[i] * after
            each[i] = both[1] / both.sum()
            after = power(gaps[i]) @ (plain / top * np.array([1.0, np.exp(min(marks[i], 50.0))])) @ after
            after /= after.sum()
        return float(np.clip(-np.expm1(clean - scale), 0.0, 1.0)), each


def _per_text(w: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text and feature, each once."""
    text, found = np.tile(w.texts(), 1 + len(BEGINNINGS)), np.concatenate(features(w))
    order = np.lexsort((text, found))
    text, found = text[order], found[order]
    new = np.concatenate([[True], (text[1:] != text[:-1]) | (found[1:] != found[:-1])])[:len(text)]
    return text[new], found[new]


def distinct_texts(labelled: DataFrame) -> DataFrame:
    """One of each group of equal or nearly equal texts with the same label."""
    rows = labelled.filter("toxic IS NOT NULL").select(F.monotonically_increasing_id().alias("id"), "text", "toxic").checkpoint()
    group = near_dedup.near_duplicates(rows, percent=80, id_col="id").select("id", "component_id")
    first = rows.select("id", "toxic").join(group, "id").groupBy("component_id", "toxic").agg(F.min("id").alias("id"))
    return rows.join(first.select("id"), "id", "left_semi")


def telling_features(labelled: DataFrame, least_docs: int = 3, least_odds: float = 40.0) -> np.ndarray:
    """Hashes of features that toxic documents have at least ``least_odds`` times as often, and no
    fewer than ``least_docs`` of them.

    ``labelled`` has ``text`` and ``toxic``, and is a bounded sample. Features are counted once per
    document, and copies of a document once altogether, since they also share its harmless words.
    So does a passage that stands in several documents: a word between the same neighbours counts
    once.

    Among very many rare words, some harmless ones are in toxic documents only by chance. So a
    feature must be in more of them than chance explains. Once such features are known, documents
    without any of them still lack a reason for their label; these are few, which makes a word that
    they share telling even if it is rare. This is repeated until no feature is added."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
            for start, stop, w in W.chunks(batch.column("text"), fold_case=True):
                text, feature = _per_text(w)
                found, at, n = np.unique(feature, return_inverse=True, return_counts=True)
                bad = np.bincount(at, toxic[start:stop][text], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(bad), pa.array(n - bad)], ["feature", "bad", "good"])

    texts = distinct_texts(labelled).persist()
    size = {r["toxic"]: r["count"] for r in texts.groupBy((F.col("toxic") == 1).alias("toxic")).count().collect()}
    counts = (texts.mapInArrow(count, "feature long, bad long, good long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
                   .filter(F.col("bad") + F.col("good") >= least_docs).persist())
    odds = (F.col("bad") / max(size.get(True, 0), 1)) / ((F.col("good") + 0.5) / max(size.get(False, 0), 1))
    sure = (F.col("bad") >= least_docs) & (odds >= least_odds) & (F.col("bad") >= LEAST_PRECISION * (F.col("bad") + F.col("good")))
    looked_at, rows = counts.count(), counts.filter(sure).orderBy("feature").collect()
    keys, total = np.array([r["feature"] for r in rows], np.int64).view(np.uint64), np.array([r["bad"] + r["good"] for r in rows], np.int64)
    order = np.argsort(keys)
    keys, total = keys[order], total[order]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, w in W.chunks(batch.column("text"), fold_case=True):
                text, near = np.tile(w.texts(), 1 + len(BEGINNINGS)), np.tile(_neighbours(w), 1 + len(BEGINNINGS))
                feature = np.concatenate(features(w))
                at = np.minimum(np.searchsorted(keys, feature), len(keys) - 1)
                hit = np.flatnonzero(keys[at] == feature)
                hit = hit[np.unique(text[hit] * len(keys) + at[hit], return_index=True)[1]]
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(start + text[hit])), pa.array(at[hit]), pa.array(near[hit].view(np.int64))], ["id", "at", "near"])

    if len(keys):
        held = texts.filter("toxic = 1").select("id", "text").mapInArrow(find, "id long, at long, near long").toArrow()
        keys = keys[_beyond_chance(*(held.column(c).to_numpy() for c in ("id", "at", "near")), total, size.get(True, 0), sum(size.values()), looked_at)]
    texts.unpersist()
    counts.unpersist()
    return keys


def _neighbours(w: W.Words) -> np.ndarray:
    """A hash of the two words before and after each word, within its text."""
    hashes, text = np.pad(w.hashes(), 2), np.pad(w.texts(), 2, constant_values=-1)
    out, n = np.zeros(len(w.first), np.uint64), len(w.first)
    for k in (0, 1, 3, 4):
        out = W.mix(out + np.where(text[k:k + n] == text[2:2 + n], hashes[k:k + n], np.uint64(k)))
    return out


def _beyond_chance(text: np.ndarray, at: np.ndarray, near: np.ndarray, total: np.ndarray, toxic: int, texts: int, looked_at: int) -> np.ndarray:
    """Which features chance does not explain. Toxic ``text`` has feature ``at`` between the words
    ``near``; ``total`` counts all texts with each feature, and ``looked_at`` the features compared."""
    order = np.lexsort((text, near, at))
    text, at, near = text[order], at[order], near[order]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (near[1:] != near[:-1])
    total = total - np.bincount(at[~new], minlength=len(total))
    telling = np.zeros(len(total), bool)
    while True:
        explained = np.unique(text[telling[at]])
        here = np.bincount(at[new & ~np.isin(text, explained)], minlength=len(total))
        ways = np.array([lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) for n, k in zip(total.tolist(), here.tolist())])
        flukes = np.log(max(looked_at, 1)) + ways + here * np.log(max(toxic - len(explained), 1) / max(texts, 1))
        more = (here > 0) & (flukes <= np.log(MOST_FLUKES)) & ~telling
        if not more.any():
            return telling
        telling |= more


def train(labelled: DataFrame, least_docs: int = 3, least_odds: float = 40.0, prior: float = 1.0) -> Field:
    """Fits the field to labelled documents (``text``, ``toxic``: 1 or 0), which should be a bounded
    sample. Without toxic documents every score is near 0.

    The token labels are fixed by the telling features, so the weights that maximise the
    likelihood follow from counts of labels, of neighbouring labels and of features with labels,
    each smoothed by ``prior``."""
    keys = telling_features(labelled, least_docs, least_odds)
    if not len(keys):
        return Field(keys, np.zeros(0), NEVER, np.zeros((2, 2)))
    marker = Field(keys, np.ones(len(keys)), 0.0, np.zeros((2, 2)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
            steps, hits = np.zeros((2, 2), np.int64), np.zeros(2, np.int64)
            for start, stop, w in W.chunks(batch.column("text"), fold_case=True):
                marked = marker.marks(w) > 0
                label = (marked & toxic[start:stop][w.texts()]).astype(np.int64)
                hits += np.bincount(label[marked], minlength=2)
                before = np.concatenate([[0], label[:-1]])
                before[w.offsets[:-1][np.diff(w.offsets) > 0]] = 0
                steps += np.bincount(2 * before + label, minlength=4).reshape(2, 2)
            yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in (*steps.ravel(), *hits)], ["a", "b", "c", "d", "clean", "toxic"])

    sums = labelled.select("text", "toxic").mapInArrow(run, "a long, b long, c long, d long, clean long, toxic long")
    row = [x or 0 for x in sums.agg(*(F.sum(c) for c in ("a", "b", "c", "d", "clean", "toxic"))).first()]
    steps = np.array(row[:4], float).reshape(2, 2)
    chance = (steps.sum(0) + prior) / (steps.sum() + 2 * prior)
    smooth = (steps + prior * chance) / (steps.sum(1, keepdims=True) + prior)
    # Tokens without a feature are never labelled toxic, so their odds are those of one unseen case.
    bias = np.log(prior / (steps.sum() + prior)) - np.log(chance[1] / chance[0])
    odds = np.log((row[5] + prior) / (row[4] + prior))
    return Field(keys, np.full(len(keys), odds - bias - np.log(chance[1] / chance[0])), float(bias), np.log(smooth))


def score(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """``id_col, score, predicted, spans`` for every row, from its whole text.

    ``spans`` lists ``(start, end, score)`` of tokens that are likelier toxic than not, in
    characters. Null and empty texts have score 0 and no span."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [], []
            for _, _, w in W.chunks(batch.column("text"), fold_case=True):
                marks = field.marks(w)
                hot = np.flatnonzero(marks)
                cut = np.searchsorted(hot, w.offsets)
                for i, (a, b) in enumerate(zip(w.offsets, w.offsets[1:])):
                    at = hot[cut[i]:cut[i + 1]]
                    total, each = field.passes(marks[at], at - a, int(b - a))
                    scores.append(total)
                    bad = at[each > 0.5]
                    starts = _characters(w.data, w.bounds[i], w.first[bad])
                    ends = _characters(w.data, w.bounds[i], w.last[bad])
                    spans.append([{"start": s, "end": e, "score": p} for s, e, p in zip(starts, ends, each[each > 0.5].tolist())])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64()), pa.array([int(s >= threshold) for s in scores], pa.int32()), pa.array(spans, span)],
                                             ["id", "score", "predicted", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, score double, predicted int, spans array<struct<start:bigint,end:bigint,score:double>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _characters(data: np.ndarray, begin: int, at: np.ndarray) -> list[int]:
    """Byte positions as numbers of characters since ``begin``."""
    if not len(at):
        return []
    heads = np.cumsum((data[begin:at[-1]] & 0xC0) != 0x80)
    return [int(heads[p - begin - 1]) if p > begin else 0 for p in at]


def sample(docs: DataFrame, labels: DataFrame, keep: Column, most: int = 20_000, id_col: str = "doc_id") -> DataFrame:
    """Texts with labels for training: at most ``most`` labelled rows that satisfy ``keep``, chosen
    by a hash of their id."""
    chosen = labels.filter(keep & F.col("toxic").isNotNull()).select(id_col, "toxic").orderBy(F.xxhash64(id_col), id_col).limit(most)
    return docs.select(id_col, "text").join(F.broadcast(chosen), id_col).select("text", "toxic")
