"""Training sequences with a fixed mixture of sources, packed without a pass over all texts.

Every source is a queue of tokens. A deficit round-robin fills the windows: each window grants each
queue its share of tokens; the fraction it could not grant stays owed to the queue and is paid, a
token at a time and in turn, by later windows. Because the grants follow a fixed rhythm, the state
after any number of windows is a formula (:class:`Rhythm`). A task that knows where a text stands in
its queue therefore knows its windows and offsets at once. The only global step sums the tokens
of each source and task.

Texts may be cut anywhere. Windows hold the same number of tokens, give or take one, and the
padding of the whole corpus is less than one window.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polymask.session import fresh_dir

#: Distinct words whose tokens a task remembers; beyond that it starts afresh.
CACHED_WORDS = 1_000_000
#: New words that are encoded as one text.
JOINED_WORDS = 1000
#: Words that one array pass works on.
PASS_WORDS = 200_000


class Numbers(dict):
    """Words numbered in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class Tokens:
    """Token ids of texts, found once per distinct word.

    For tokenizers that drop white space and split letters from other marks. Words are cut at
    blanks and line feeds only, which every such tokenizer treats as white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.lower_cases = self.tokenizer.encode("AbC", add_special_tokens=False).ids == self.tokenizer.encode("abc", add_special_tokens=False).ids
        self._clear()

    def _clear(self) -> None:
        self.known = Numbers({"": 0})
        self.ids = np.zeros(0, np.uint32)
        self.first = self.size = np.zeros(1, np.int64)  # the empty word has no token
        self.comma = self.known[","]
        self._learn()

    def _put(self, numbers: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.first[numbers] = len(self.ids) + np.cumsum(sizes) - sizes
        self.size[numbers] = sizes
        self.ids = np.concatenate([self.ids, ids])

    def _gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words one after another, and where those of each word stop."""
        size = self.size[numbers]
        stop = np.cumsum(size)
        return self.ids[np.arange(stop[-1] if len(stop) else 0) + np.repeat(self.first[numbers] - stop + size, size)], stop

    def _encode(self, words: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_each(self, words: list[str]) -> None:
        ids = self._encode(words)
        self._put(np.array([self.known[w] for w in words], np.int64), np.concatenate([self.ids[:0], *ids]), np.array([len(i) for i in ids], np.int64))

    def _encode_letters(self, words: list[str]) -> None:
        """Encodes words of letters many at a time, with commas between them: a call for each word
        costs as much again as finding its tokens. The comma's own token shows where a word stops."""
        runs = [",".join(words[i:i + JOINED_WORDS]) + "," for i in range(0, len(words), JOINED_WORDS)]
        ids = np.concatenate([self.ids[:0], *self._encode(runs)])
        stops = np.flatnonzero(ids == self.ids[self.first[self.comma]]) if self.size[self.comma] == 1 else ids[:0]
        if len(stops) == len(words):
            self._put(np.array([self.known[w] for w in words], np.int64), np.delete(ids, stops), np.diff(stops, prepend=-1) - 1)
        else:  # the comma has no token of its own
            self._encode_each(words)

    def _learn(self) -> None:
        """Finds the tokens of the words that have a number only.

        Letters with one mark behind them have the tokens of both, as the tokenizer splits
        letters from marks; where it also lower-cases, only the lower-case word is encoded. A letter
        that lower-casing turns into more than letters, as a capital dotted I, joins the mark instead."""
        start, number = len(self.first), self.known.__getitem__
        words = list(islice(self.known, start, None))
        parts = []  # stem and mark; the empty word where there is no mark
        for w in words:
            mark = 0
            if w[-1] in ".," and w[:-1].isalpha() and w[-2].lower().isalpha():
                mark, w = number(w[-1]), w[:-1]
            # Capital sigma depends on its place, and dotted I on the accents behind it.
            if self.lower_cases and (w.isascii() or not ("\u03a3" in w or "\u0130" in w)):
                w = w.lower()
            parts += number(w), mark
        parts = np.array(parts, np.int64).reshape(-1, 2)
        words += islice(self.known, start + len(words), None)
        more = np.zeros(len(words), np.int64)
        self.first, self.size = np.concatenate([self.first, more]), np.concatenate([self.size, more])
        derived = np.flatnonzero(parts[:, 0] != np.arange(start, start + len(parts)))
        whole = np.ones(len(words), bool)
        whole[derived] = False
        letters, others = [], []
        for w in compress(words, whole.tolist()):
            (letters if w.isalpha() and (w.isascii() or not ("\u03a3" in w or "\u0130" in w)) else others).append(w)
        self._encode_each(others)
        self._encode_letters(letters)
        ids, stop = self._gather(parts[derived].ravel())
        self._put(start + derived, ids, np.diff(stop[1::2], prepend=0))

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and where each text begins in them."""
        if len(self.known) > CACHED_WORDS:
            self._clear()
        words = [t.replace("\n", " ").split(" ") for t in texts]
        index = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, sum(map(len, words)))
        if len(self.known) > len(self.first):
            self._learn()
        ids, stop = self._gather(index)
        per_text = np.concatenate([[0], stop])[np.concatenate([[0], np.cumsum([len(ws) for ws in words])]).astype(np.int64)]
        bounds = per_text + np.arange(len(texts) + 1)
        out = np.full(len(ids) + len(texts), end_id, np.uint32)
        keep = np.ones(len(out), bool)
        keep[bounds[1:] - 1] = False
        out[keep] = ids
        return out, bounds


@lru_cache(1)
def tokens_of(path: str) -> Tokens:
    """One memory of known words per worker process."""
    return Tokens(path)


class Rhythm:
    """How many tokens each queue has given after any number of windows.

    With ``n`` windows, a queue of ``total`` tokens grants ``total // n`` to each. The rests of all
    queues, laid end to end, are dealt to the windows in turn."""

    def __init__(self, totals: list[int], window: int):
        self.windows = max(1, -(-sum(totals) // window))
        totals = np.array(totals, np.int64)
        self.base = totals // self.windows
        self.before = np.cumsum(self.base) - self.base
        self.rests = np.concatenate([[0], np.cumsum(totals % self.windows)])

    def _dealt(self, rest: np.ndarray, window: np.ndarray) -> np.ndarray:
        return rest // self.windows * window + np.minimum(rest % self.windows, window)

    def given(self, queue: np.ndarray, window: np.ndarray) -> np.ndarray:
        """Tokens that ``queue`` has given before ``window``."""
        return self.base[queue] * window + self._dealt(self.rests[queue + 1], window) - self._dealt(self.rests[queue], window)

    def offset(self, queue: np.ndarray, window: np.ndarray) -> np.ndarray:
        """Where the tokens of ``queue`` begin in ``window``."""
        return self.before[queue] + self._dealt(self.rests[queue], window + 1) - self._dealt(self.rests[queue], window)

    def window(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The window that takes the token at ``position`` of ``queue``."""
        low, high = np.zeros_like(position), np.full_like(position, self.windows - 1)
        while np.any(low < high):
            middle = (low + high + 1) // 2
            fits = self.given(queue, middle) <= position
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low

    def pieces(self, queue: np.ndarray, position: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cuts texts that stand at ``position`` of their queues: the number of the text, start in
        it, length, window and offset there, by piece."""
        first = self.window(queue, position)
        count = self.window(queue, position + size - 1) - first + 1
        text = np.repeat(np.arange(len(size)), count)
        window = first[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        q, at = queue[text], position[text]
        given = self.given(q, window)
        begin, end = np.maximum(given, at), np.minimum(self.given(q, window + 1), at + size[text])
        some = end > begin
        return tuple(x[some] for x in (text, begin - at, end - begin, window, self.offset(q, window) + begin - given))


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts with a bounded number of words, or one text."""
    texts = [t or "" for t in batch.column("text").to_pylist()]
    start = size = 0
    for i, t in enumerate(texts):
        if i > start and size + len(t) > 6 * PASS_WORDS:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(t)
    if texts:
        yield start, texts[start:]


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str, queue_col: str) -> DataFrame:
    """``doc_id, queue, task, at, ids``: the little-endian ids of every text and the number of
    tokens that its task has put into the same queue before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task, given = tokens_of(tokenizer_path), TaskContext.get().partitionId(), {}
        for batch in batches:
            for start, texts in _slices(batch):
                ids, bounds = tokens.encode(texts, end_id)
                queues = batch.column("queue").slice(start, len(texts)).to_pylist()
                at = []
                for q, n in zip(queues, np.diff(bounds).tolist()):
                    at.append(given.get(q, 0))
                    given[q] = at[-1] + n
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(queues, pa.string()), pa.array([task] * len(texts), pa.int64()), pa.array(at, pa.int64()),
                     pa.array([raw[4 * a:4 * b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())], pa.binary())], ["doc_id", "queue", "task", "at", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(F.col(queue_col).cast("string"), F.lit("")).alias("queue"))
    return rows.mapInArrow(run, "doc_id long, queue string, task long, at long, ids binary")


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096, id_col: str = "doc_id",
         text_col: str = "text", queue_col: str = "source") -> DataFrame:
    """Packs all texts into windows of at most ``window`` tokens that all have the corpus's own
    proportions of ``queue_col``.

    One row per piece: ``doc_id, start`` (tokens of the text before it), ``length, ids_crc32``
    (of the little-endian 32-bit ids), ``doc_tokens, sequence_id, offset`` and ``queue``. Each text
    ends with ``end_id``; a null text is empty and so has that token alone; rows without a source
    form a queue of their own. An empty table gives no piece. The number of sources must be small
    enough for a list on the driver; the number of texts in one is free."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "tokens")
    tokenize(docs, tokenizer_path, end_id, id_col, text_col, queue_col).write.option("compression", "zstd").parquet(path + "/ids")
    ids = spark.read.parquet(path + "/ids")
    tasks = ids.groupBy("queue", "task").agg(F.max(F.col("at") + F.octet_length("ids") / 4).cast("long").alias("n"))
    earlier = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).write.parquet(path + "/tasks")
    tasks = spark.read.parquet(path + "/tasks")
    totals = {r["queue"]: r["n"] for r in tasks.groupBy("queue").agg(F.sum("n").alias("n")).orderBy("queue").collect()}
    number, rhythm = {q: i for i, q in enumerate(totals)}, Rhythm(list(totals.values()), window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, queues = batch.column("ids").to_pylist(), batch.column("queue").to_pylist()
            size = np.fromiter(map(len, texts), np.int64, len(texts)) // 4
            text, start, length, window, offset = rhythm.pieces(
                np.array([number[q] for q in queues], np.int64), batch.column("position").to_numpy(), size)
            sums = [zlib.crc32(texts[t][4 * a:4 * (a + n)]) for t, a, n in zip(text.tolist(), start.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), *map(pa.array, (start, length, np.array(sums, np.int64), size[text], window, offset)), batch.column("queue").take(pa.array(text))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "queue"])

    placed = ids.join(tasks.select("queue", "task", "before"), ["queue", "task"]).select("doc_id", "queue", (F.col("before") + F.col("at")).alias("position"), "ids")
    return placed.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, queue string")
