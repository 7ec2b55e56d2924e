"""An interpolated modified Kneser-Ney bigram model of a corpus, and the perplexity of texts under it.

Words are counted first: their hashes, sorted, give every word its number. Pairs of neighbouring
words are then counted by range of (previous, current) number. The ranges are chosen so that each
would hold equally many pairs if words were independent, which also spreads the pairs of a very
frequent word over many tasks. All counts are arrays in the shared folder, sorted by key, that
scoring tasks map into memory and search; nothing that grows with the corpus passes through the
driver or a task's own memory.

A text is its words and one end mark; its first word follows an end mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polymask.llm import exchange as X
from polymask.llm import words as W
from polymask.session import fresh_dir

END = np.uint64(0x9D39247E33776D41)
#: Words that a task counts or scores at a time.
BLOCK_WORDS = 1_500_000
_INFO = "part int, name string, value double"


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the tokens of consecutive texts and the number of tokens of each, in blocks."""
    held, size = [], 0
    for batch in batches:
        for _, _, w in W.chunks(batch.column("text"), fold_case=True):
            counts = np.diff(w.offsets) + 1
            held.append((np.insert(w.hashes(), w.offsets[1:], END), counts))
            size += int(counts.sum())
            if size > BLOCK_WORDS:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _info(part: int, **values: float) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_arrays([pa.array([part] * len(values), pa.int32()), pa.array(list(values)), pa.array([float(v) for v in values.values()])], ["part", "name", "value"])


def _discounts(n: list[float]) -> list[float]:
    """The discounts of counts 1, 2 and more, from how many keys have counts 1 to 4."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    return [min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.05), k + 0.95) if n[k] and n[k + 1] else (k + 1) * 0.5 for k in range(3)]


def _of_counts(counts: np.ndarray) -> dict[str, float]:
    return {f"n{k}": int((counts == k).sum()) for k in range(1, 5)}


@dataclass
class Model:
    """Where a model's arrays lie, and the few numbers that hold for the whole corpus.

    ``firsts[i]`` is the number of the first word of word part ``i`` (the total at the end) and
    ``before[i]`` the number of tokens in earlier parts; ``left_over`` is the chance that the
    discounts take from all words together."""

    path: str
    parts: int
    firsts: list[int]
    tokens: int
    before: list[int]
    pair_discounts: list[float] | None = None
    word_discounts: list[float] | None = None
    kinds_followed: int = 0
    left_over: float = 1.0

    @property
    def types(self) -> int:
        return self.firsts[-1]

    @cached_property
    def _open(self) -> dict[str, np.ndarray]:
        return {}

    def array(self, name: str, part: int) -> np.ndarray:
        key = f"{name}-{part:05d}"
        if key not in self._open:
            self._open[key] = X.load(f"{self.path}/{key}.npy")
        return self._open[key]

    def numbers(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each of these sorted, distinct hashes; unknown words have the number
        ``types`` and count 0."""
        number, count = np.full(len(words), self.types, np.int64), np.zeros(len(words), np.int64)
        part = word_part(words, self.parts)
        for p in np.unique(part).tolist():
            a, b = np.searchsorted(part, [p, p + 1])
            if self.firsts[p + 1] > self.firsts[p]:
                known, running = self.array("words", p), self.array("running", p)
                at = np.minimum(np.searchsorted(known, words[a:b]), len(known) - 1)
                hit = known[at] == words[a:b]
                number[a:b][hit] = at[hit] + self.firsts[p]
                count[a:b][hit] = (running[at + 1] - running[at])[hit]
        return number, count

    def by_number(self, name: str, numbers: np.ndarray) -> np.ndarray:
        """Values of a per-word array for known, sorted numbers."""
        out = np.zeros(len(numbers))
        cuts = np.searchsorted(numbers, self.firsts)
        for p in range(self.parts):
            if cuts[p + 1] > cuts[p]:
                out[cuts[p]:cuts[p + 1]] = self.array(name, p)[numbers[cuts[p]:cuts[p + 1]] - self.firsts[p]]
        return out

    def share_before(self, numbers: np.ndarray) -> np.ndarray:
        """The part of all tokens whose words have smaller numbers, for sorted numbers."""
        out = np.ones(len(numbers))
        cuts = np.searchsorted(numbers, self.firsts)
        for p in range(self.parts):
            if cuts[p + 1] > cuts[p]:
                out[cuts[p]:cuts[p + 1]] = (self.before[p] + self.array("running", p)[numbers[cuts[p]:cuts[p + 1]] - self.firsts[p]]) / self.tokens
        return out

    def pair_part(self, previous: np.ndarray, current: np.ndarray) -> np.ndarray:
        """The range that a pair belongs to; never falls as pairs rise."""
        some, at = np.unique(np.concatenate([previous, previous + 1, current]), return_inverse=True)
        low, high, inner = np.split(self.share_before(some)[at], 3)
        return np.minimum((self.parts * (low + (high - low) * inner)).astype(np.int64), self.parts - 1)


def word_part(words: np.ndarray, parts: int) -> np.ndarray:
    return ((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _sums(rows: DataFrame) -> dict[str, float]:
    return {r["name"]: r["value"] for r in rows.groupBy("name").agg(F.sum("value").alias("value")).collect()}


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """Counts all texts of ``docs``; null texts count as empty ones. Up to 2**32 distinct words."""
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    path, parts = fresh_dir(docs.sparkSession, "ngram-model"), X.parts_for(texts)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in _tokens(batches):
            known, n = np.unique(words, return_counts=True)
            yield from X.send(word_part(known, parts), [known, n.astype(np.uint32)])

    def store_words(part: int, found: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        words, n = X.sums(found[""][0], found[""][1].astype(np.int64))
        X.save(f"{path}/words-{part:05d}.npy", words)
        X.save(f"{path}/running-{part:05d}.npy", np.concatenate([[0], np.cumsum(n)]))
        yield from _info(part, types=len(words), tokens=n.sum())

    sizes = {(r["part"], r["name"]): int(r["value"]) for r in X.gather(texts.mapInArrow(count_words, X.SENT), parts, store_words, _INFO).collect()}
    types, tokens = ([sizes.get((p, name), 0) for p in range(parts)] for name in ("types", "tokens"))
    model = Model(path, parts, [0, *np.cumsum(types).tolist()], sum(tokens), [0, *np.cumsum(tokens).tolist()][:-1])
    if model.types >= 2**32:
        raise ValueError(f"{model.types} distinct words are more than the model can number")
    if not model.tokens:
        return model

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, counts in _tokens(batches):
            known, at = np.unique(np.append(words, END), return_inverse=True)
            number = model.numbers(known)[0].astype(np.uint64)[at]
            previous = np.concatenate([number[-1:], number[:-2]])  # an end mark precedes every text
            pairs, n = np.unique(previous << np.uint64(32) | number[:-1], return_counts=True)
            part = model.pair_part((pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64))
            yield from X.send(part, [pairs, n.astype(np.uint32)])

    firsts = np.array(model.firsts)

    def store_pairs(part: int, found: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        pairs, n = X.sums(found[""][0], found[""][1])
        X.save(f"{path}/pairs-{part:05d}.npy", pairs)
        X.save(f"{path}/pair-counts-{part:05d}.npy", n.astype(np.uint32))
        previous, current = (pairs >> np.uint64(32)).astype(np.int64), pairs & np.uint64(0xFFFFFFFF)
        after = X.sums(previous, n.astype(np.int64), *((n == k).astype(np.int64) for k in (1, 2)), (n > 2).astype(np.int64))
        yield from X.send(np.searchsorted(firsts, after[0], "right") - 1, [c.astype(np.uint32 if i else np.int64) for i, c in enumerate(after)], "after")
        followed, times = np.unique(current.astype(np.int64), return_counts=True)
        yield from X.send(np.searchsorted(firsts, followed, "right") - 1, [followed, times.astype(np.uint32)], "before")
        of = np.array(list(_of_counts(n).values()), np.int64)
        yield from X.send(np.searchsorted(firsts, previous[:1], "right") - 1, [of[k:k + 1] for k in range(4)], "counts")

    def store_contexts(part: int, found: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        size = int(firsts[part + 1] - firsts[part])
        for kind, names in (("after", ("total", "ones", "twos", "more")), ("before", ("kinds",))):
            word, *values = found.get(kind) or [firsts[:0]] * (1 + len(names))
            for name, v in zip(names, values):
                dense = np.bincount(word - firsts[part], v, size)
                X.save(f"{path}/{name}-{part:05d}.npy", dense.astype(np.int64 if name == "total" else np.uint32))
        followed = dense
        yield from _info(part, kinds=followed.sum(), **_of_counts(followed), **{f"p{k + 1}": c.sum() for k, c in enumerate(found.get("counts", []))})

    sent = X.gather(texts.mapInArrow(count_pairs, X.SENT), parts, store_pairs, X.SENT)
    seen = _sums(X.gather(sent, parts, store_contexts, _INFO))
    model.pair_discounts = _discounts([seen.get(f"p{k}", 0) for k in range(1, 5)])
    model.word_discounts = _discounts([seen.get(f"n{k}", 0) for k in range(1, 5)])
    model.kinds_followed = int(seen["kinds"])
    # Every word follows some token, so the words that follow more than two are all the others.
    n = [seen.get("n1", 0), seen.get("n2", 0)]
    model.left_over = float(np.dot(model.word_discounts, [*n, model.types - sum(n)]) / model.kinds_followed)
    return model


def _discounted(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.int64)], 0.0)


class Scorer:
    """Probabilities of tokens under a model."""

    def __init__(self, model: Model):
        self.model = model

    def word(self, numbers: np.ndarray) -> np.ndarray:
        """Chance of a word after a word that says nothing, for sorted numbers: how many different
        words it follows, and an equal share of the left-over for known words and the unknown."""
        m = self.model
        p = np.full(len(numbers), m.left_over / (m.types + 1))
        known = numbers < m.types
        p[known] += _discounted(m.by_number("kinds", numbers[known]), m.word_discounts) / m.kinds_followed
        return p

    def pairs(self, previous: np.ndarray, current: np.ndarray) -> np.ndarray:
        """Chance of ``current`` after ``previous``, in the order given."""
        m = self.model
        some, at = np.unique(np.concatenate([previous, current]), return_inverse=True)
        known = some < m.types
        word = self.word(some)
        total, rest = np.zeros(len(some)), np.zeros(len(some))
        total[known] = m.by_number("total", some[known])
        for name, d in zip(("ones", "twos", "more"), m.pair_discounts):
            rest[known] += d * m.by_number(name, some[known])
        before, now = np.split(at, 2)
        keys, inverse = np.unique(previous.astype(np.uint64) << np.uint64(32) | current.astype(np.uint64), return_inverse=True)
        counts = np.zeros(len(keys))
        part = m.pair_part((keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64))
        for p in np.unique(part).tolist():
            a, b = np.searchsorted(part, [p, p + 1])
            if p in self.stored:
                pairs = m.array("pairs", p)
                spot = np.minimum(np.searchsorted(pairs, keys[a:b]), len(pairs) - 1)
                counts[a:b] = np.where(pairs[spot] == keys[a:b], m.array("pair-counts", p)[spot], 0)
        n, of = counts[inverse], total[before]
        safe = np.maximum(of, 1)
        return np.where(of > 0, _discounted(n, m.pair_discounts) / safe + rest[before] / safe * word[now], word[now])

    @cached_property
    def stored(self) -> frozenset[int]:
        """Ranges that hold any pair."""
        found = set()
        for p in range(self.model.parts):
            try:
                self.model.array("pairs", p)
                found.add(p)
            except FileNotFoundError:
                pass
        return frozenset(found)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, n_known, base_score, score, perplexity`` for every row.

    Scores are log10 probabilities of the whole text: ``score`` under the model, ``base_score``
    under single-word counts with one added to each. ``n_known`` counts tokens seen in training. A
    null text counts as empty: its only token is the end mark. A model of an empty corpus gives
    every token the same chance, 1."""
    fields = ["id", "n_tokens", "n_known", "base_score", "score", "perplexity"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = None
        for batch in batches:
            for start, stop, w in W.chunks(batch.column("text"), fold_case=True):
                counts = np.diff(w.offsets) + 1
                ends = np.cumsum(counts)
                known, at = np.unique(np.insert(w.hashes(), w.offsets[1:], END), return_inverse=True)
                if model.tokens:
                    scorer = scorer or Scorer(model)
                    number, seen = (x[at] for x in model.numbers(known))
                    previous = np.concatenate([number[-1:], number[:-1]])
                    chance = np.log10(scorer.pairs(previous, number))
                    base = np.log10((seen + 1) / (model.tokens + model.types + 1))
                else:
                    seen, chance, base = (np.zeros(len(at)) for _ in range(3))
                total = np.add.reduceat(chance, ends - counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, stop - start), pa.array(counts), pa.array(np.add.reduceat((seen > 0).astype(np.int64), ends - counts)),
                     pa.array(np.add.reduceat(base, ends - counts)), pa.array(total), pa.array(10 ** np.minimum(-total / counts, 300))], fields)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double, perplexity double"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
