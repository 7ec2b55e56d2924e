"""Groups of nearly equal texts: MinHash signatures, an inverted join over their coordinates, and an
exact comparison of the sets behind them.

Texts are sets of five-word shingles; equal sets are merged at once. Each set is posted under the
values of its first signature coordinates. Two sets as similar as wanted differ in all of these
with a chance below one in a hundred million, so the other coordinates are not posted, only
counted: sets that meet in a posting and agree in enough coordinates belong to one family. A
posting too long for that is skipped; its members are posted again under combinations of
coordinates, which only similar sets share, and join the family of the first they meet there.

Families only bring candidates together. Their members' whole sets are then compared, in blocks of
bounded size, and connected groups of sets that are really similar are returned. Tasks hand on a
link from each set to the first one of its local group, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polymask.llm import words as W
from polymask.operators.components import connected_components, smallest_connected
from polymask.session import fresh_dir

COORDINATES = 96
#: So many coordinates are posted, and so many must agree for a candidate.
POSTED, LEAST_MATCHES = 10, 58
#: Longest posting whose members are compared with each other.
LONG_POSTING = 256
#: For members of longer ones: the number of coordinates in a combination, and of combinations, by
#: the least percentage they are enough for. At it, a pair shares none in about 1 of 20,000 cases.
COMBINED, COMBINATIONS = 7, {85: 48, 80: 96}
#: Sets of a family that are compared as one block.
BLOCK = 400
_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_CHOICES = np.stack([_random.choice(COORDINATES, COMBINED, replace=False) for _ in range(max(COMBINATIONS.values()))])


def shingle_sets(w: W.Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``n``-word shingles of consecutive texts, each text's in order, and where each
    text begins. A text with fewer words has one shingle of them all."""
    hashes, text, length = w.hashes(), w.texts(), np.diff(w.offsets)
    runs = W.shingles(hashes, n)
    whole = text[:len(runs)] == text[n - 1:] if len(runs) else np.zeros(0, bool)
    owner, found = [text[:len(runs)][whole]], [runs[whole]]
    for size in range(1, n):
        short = np.flatnonzero(length == size)
        if len(short):
            owner.append(short)
            found.append(W.mix(W.shingles(hashes, size)[w.offsets[short]] + np.uint64(size)))
    owner, found = np.concatenate(owner), np.concatenate(found)
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])])[:len(owner)]
    return found[new], np.searchsorted(owner[new], np.arange(len(length) + 1))


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``id, n_shingles, set_id, signature`` (a byte per coordinate) and ``posts`` (the hashed
    values of the posted coordinates); the last three are null for a text without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, w in W.chunks(batch.column("text"), fold_case=True):
                found, bounds = shingle_sets(w, shingle_words)
                some = np.flatnonzero(np.diff(bounds))
                least = np.zeros((len(some), COORDINATES), np.uint32)
                for k, factor in enumerate(_FACTORS if len(some) else ()):
                    least[:, k] = np.minimum.reduceat((found * factor >> np.uint64(32)).astype(np.uint32), bounds[some])
                posts = W.mix(least[:, :POSTED].astype(np.uint64) + (np.arange(POSTED, dtype=np.uint64) << np.uint64(32)))
                out: list[list] = [[None] * (stop - start) for _ in range(3)]
                for i, text in enumerate(some.tolist()):
                    out[0][text] = hashlib.blake2b(found[bounds[text]:bounds[text + 1]].tobytes(), digest_size=16).digest()
                    out[1][text] = least[i].astype(np.uint8).tobytes()
                    out[2][text] = posts[i].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, stop - start), pa.array(np.diff(bounds)), pa.array(out[0], pa.binary()), pa.array(out[1], pa.binary()), pa.array(out[2], pa.list_(pa.int64()))],
                    ["id", "n_shingles", "set_id", "signature", "posts"])

    return docs.mapInArrow(run, "id long, n_shingles long, set_id binary, signature binary, posts array<long>")


def first_of_group(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items, the smallest item connected with it through the links ``a``-``b``."""
    group = np.arange(n)
    while True:
        low = np.minimum(group[a], group[b])
        new = group.copy()
        np.minimum.at(new, group[a], low)
        np.minimum.at(new, group[b], low)
        new = new[new]
        new = np.minimum(new, new[group])
        if np.array_equal(new, group):
            return group
        group = new


def _links(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    group = first_of_group(len(ids), a, b)
    some = np.flatnonzero(group != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[group[some]])], ["src", "dst"])


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, most: int) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` as tables that never cut a key's rows, of about ``most`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= most:
            rows = pa.Table.from_batches(held)
            keys = rows.column(key).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield rows.slice(0, cut)
                held = rows.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _whole_groups(batches, "post", 20_000):
        keys, ids = rows.column("post").to_numpy(), rows.column("id").to_numpy()
        signs = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        a, b, at = [], [], np.arange(len(keys))
        for distance in range(1, len(keys)):
            at = at[at + distance < len(keys)]
            at = at[keys[at] == keys[at + distance]]
            if not len(at):
                break
            for part in np.array_split(at, len(at) // 50_000 + 1):
                near = part[(signs[part] == signs[part + distance]).sum(1) >= LEAST_MATCHES]
                a.append(near)
                b.append(near + distance)
        if a:
            some, where = np.unique(ids, return_inverse=True)
            yield _links(some, where[np.concatenate(a)], where[np.concatenate(b)])


def _combine(percent: int):
    choices = _CHOICES[:next(n for least, n in COMBINATIONS.items() if percent >= least)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, COORDINATES).astype(np.uint64)
            for k, choice in enumerate(choices):
                keys = np.full(len(signs), k, np.uint64)
                for c in choice:
                    keys = keys << np.uint64(8) | signs[:, c]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(W.mix(keys).view(np.int64))], ["id", "post"])
    return run


def joined_by_source(links: DataFrame) -> DataFrame:
    """Fewer links that connect the same sets. A set has a link for each posting or block it was
    linked in; side by side in one task, these shrink to one link per set and a few between the
    sets they lead to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches, "src", 1_000_000):
            ids, low = smallest_connected(rows.column("src").to_numpy(), rows.column("dst").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(ids[ids != low]), pa.array(low[ids != low])], ["src", "dst"])

    return links.repartition("src").sortWithinPartitions("src").mapInArrow(run, "src long, dst long").distinct()


def families(sets: DataFrame, percent: int) -> DataFrame:
    """``id, family`` for sets that may be as similar as ``percent`` to another; ``sets`` has one row per set."""
    posts = sets.select("id", F.explode("posts").alias("post"))
    length = posts.groupBy("post").agg(F.count(F.lit(1)).alias("length")).filter("length > 1")
    met = posts.join(length, "post").checkpoint()
    signs = sets.select("id", "signature")
    short = met.filter(F.col("length") <= LONG_POSTING).select("id", "post").join(signs, "id").repartition("post").sortWithinPartitions("post")
    links = short.select("post", "id", "signature").mapInArrow(_count_matches, "src long, dst long")
    long = signs.join(met.filter(F.col("length") > LONG_POSTING).select("id").distinct(), "id", "left_semi")
    again = long.mapInArrow(_combine(percent), "id long, post long").checkpoint()
    first = again.groupBy("post").agg(F.min("id").alias("dst"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    links = links.unionByName(again.join(first, "post").filter("id != dst").select(F.col("id").alias("src"), "dst"))
    links = joined_by_source(links).checkpoint()
    members = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return connected_components(members, links).withColumnRenamed("component", "family")


def _similar(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets with 100 * intersection >= percent * union: within ``left``, or from ``left``
    to ``right`` (numbered after those of ``left``)."""
    every = left + (right or [])
    size = np.array([len(x) for x in every])
    owner = np.repeat(np.arange(len(every)), size)
    values, column, times = np.unique(np.concatenate(every), return_inverse=True, return_counts=True)
    shared = times > 1
    column, owner = (np.cumsum(shared) - 1)[column][shared[column]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    n, width = len(left), max(1, 4_000_000 // len(every))
    common = np.zeros((n, len(every) - n if right else n), np.float64)
    for begin in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [begin, begin + width])
        has = np.zeros((len(every), width), np.float32)
        has[owner[a:b], column[a:b] - begin] = 1
        common += has[:n] @ (has[n:] if right else has).T
    union = size[:n, None] + (size[n:] if right else size)[None, :] - common
    a, b = np.nonzero(100 * common >= percent * union)
    return (a, b + n) if right else (a[a < b], b[a < b])


def similar_sets(docs: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``src, dst`` between members of a family whose sets are similar enough, as a spanning
    forest of each pair of blocks. ``docs`` has ``id, text``."""
    size = members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = members.join(size, "family").withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, w in W.chunks(batch.column("text"), fold_case=True):
                found, bounds = shingle_sets(w, shingle_words)
                sets = [found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(c).slice(start, stop - start) for c in ("id", "family", "block", "blocks")] + [pa.array(sets, pa.binary())],
                                                 ["id", "family", "block", "blocks", "shingles"])

    sets = docs.join(placed, "id").select("id", "text", "family", "block", "blocks").mapInArrow(to_sets, "id long, family long, block int, blocks int, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    meetings = sets.select("*", other.alias("other")).withColumn("meeting", F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches, "meeting", 200):
            keys, ids, block = (rows.column(c).to_numpy() for c in ("meeting", "id", "block"))
            raw = rows.column("shingles")
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                sets = [np.frombuffer(raw[i].as_py(), np.uint64) for i in range(a, b)]
                second = np.flatnonzero(block[a:b] != block[a:b].min())
                first = np.setdiff1d(np.arange(b - a), second)
                order = np.concatenate([first, second])
                if len(second) or rows.column("other")[a].as_py() == block[a]:
                    found = _similar([sets[i] for i in first], [sets[i] for i in second], percent)
                    yield _links(ids[a:b][order], *found)

    sorted_rows = meetings.select("meeting", "id", "block", "other", "shingles").repartition("meeting").sortWithinPartitions("meeting", "block", "id")
    return sorted_rows.mapInArrow(compare, "src long, dst long")


def near_duplicates(docs: DataFrame, percent: int = 85, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` for every row.

    Texts are linked when their shingle sets agree to ``percent`` (80 or more) of their union, with
    A-Z lower-cased. ``component_id`` is the smallest id reachable over links; that row is kept.
    Null texts and texts without words are linked with nothing. Ids must be integers that do not
    repeat; other columns are not looked at."""
    if percent < 80:
        raise ValueError("signatures are too short to find sets that agree to less than 80 percent")
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "signatures")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signatures(rows, shingle_words).write.parquet(path)
    signed = spark.read.parquet(path)
    firsts = signed.filter("set_id IS NOT NULL").groupBy("set_id").agg(F.min("id").alias("first")).checkpoint()
    sets = signed.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
    links = joined_by_source(similar_sets(rows, families(sets, percent), shingle_words, percent)).checkpoint()
    members = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = connected_components(members, links).withColumnRenamed("id", "first")
    known = signed.select("id", "n_shingles", "set_id").join(firsts, "set_id", "left").join(groups, "first", "left")
    component = F.coalesce("component", "first", "id")
    return known.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))
