"""A Merkle manifest of a table: one digest for all of it, and a short proof for every row.

Every row is a leaf. The leaves of one group, in the order of their ids, form a tree: sixteen
consecutive digests become the digest of their parent, level by level, until one is left. The groups'
digests, in the order of the groups, form the upper tree in the same way.

The trees are stored by content: a record names a parent's digest and those of its children, and the
place of a leaf written in hexadecimal says which child leads to it on every level. Requests for leaves
descend from the root that way and collect the children they do not choose. Requests that share their first
digits descend as one, so no record is asked for more often than it occurs; turned round, what they
have collected is the proof, from the leaf up.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polymask.session import checkpoint_dir, fresh_dir

#: The nodes that a request has passed, from the root down: the place of the chosen child and the
#: digests of the others.
PATH = "array<struct<place:int,others:array<string>>>"


def digest(*columns: Column) -> Column:
    """The SHA-256 of a row's values as lowercase hexadecimal: null is ``-``, any other value the
    number of its UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@dataclasses.dataclass
class Manifest:
    """A written manifest. ``leaves`` has ``tree, rank, height, id, digest, received``."""

    spark: SparkSession
    path: str

    def leaves(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/leaves")

    def records(self, tree: str, level: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{tree}/level={level}")


def _ranked(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with the ``rank`` of each in its ``tree`` by ``id`` and ``digest``, from 0, and the
    ``height`` of that tree. Sorted by ranges: a large tree is spread over many tasks."""
    order = ["tree", "id", "digest"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn("part", F.shiftright("at", 33))
    parts = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("tree").orderBy("part")
    parts = parts.select("tree", "part", (F.sum("rows").over(before) - F.col("rows") - F.col("first")).alias("shift"),
                         F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    # Sixteen children each: the height is the number of hexadecimal digits of the last rank.
    height = F.when(F.col("size") == 1, 0).otherwise(F.length(F.hex(F.col("size") - 1)))
    return placed.join(parts, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift")).withColumn("height", height).drop("at", "part", "shift", "size")


def _grow(manifest: Manifest, name: str, leaves: DataFrame) -> DataFrame:
    """Writes the records of all trees over ``leaves``, level by level; returns their roots as
    ``tree, height, digest``."""
    level, roots = leaves.select("tree", "height", "rank", "digest"), []
    for number in range(1, (leaves.agg(F.max("height")).first()[0] or 0) + 1):
        roots.append(level.filter(F.col("height") == number - 1))
        runs = level.filter(F.col("height") >= number).groupBy("tree", "height", F.shiftright("rank", 4).alias("rank"))
        records = runs.agg(F.array_sort(F.collect_list(F.struct("rank", "digest"))).digest.alias("children"))
        records.withColumn("digest", F.sha2(F.array_join("children", ""), 256)).write.parquet(f"{manifest.path}/{name}/level={number}")
        level = manifest.records(name, number).select("tree", "height", "rank", "digest")
    for other in roots:
        level = level.unionByName(other)
    return level.select("tree", "height", "digest")


def _descend(manifest: Manifest, name: str, roots: DataFrame, leaves: DataFrame) -> DataFrame:
    """``leaves`` with the ``path`` to each from the root of its tree, which begins with the root's
    own; ``roots`` has ``tree, height, digest, path`` and further columns, which are passed on."""
    further = [c for c in roots.columns if c not in ("tree", "height", "digest", "path")]
    single = leaves.filter("height = 0").join(roots.drop("height", "digest"), "tree")
    requests = None
    for level in range(roots.agg(F.max("height")).first()[0] or 0, 0, -1):
        here = roots.filter(F.col("height") == level).withColumn("rank", F.lit(0).cast("long")).drop("height")
        requests = here if requests is None else requests.unionByName(here)
        records = manifest.records(name, level).select("digest", "children").dropDuplicates(["digest"])
        requests = requests.join(records, "digest").drop("digest")
        if level > 1:
            child = F.posexplode("children").alias("place", "digest")
            requests = requests.select("tree", "rank", "path", "children", *further, child).select(
                "tree", (F.col("rank") * 16 + F.col("place")).alias("rank"), "digest", *further, _longer(F.col("place")).alias("path"))
    if requests is None:
        return single
    requests = requests.withColumnRenamed("rank", "run")
    chosen = leaves.filter("height > 0").withColumn("run", F.shiftright("rank", 4)).join(requests, ["tree", "run"])
    return chosen.withColumn("path", _longer((F.col("rank") % 16).cast("int"))).drop("run", "children").unionByName(single)


def _longer(place: Column) -> Column:
    """The path of a request that chooses child number ``place`` of ``children``."""
    others = F.filter("children", lambda _, at: at != place)
    return F.concat("path", F.array(F.struct(place.alias("place"), others.alias("others")))).cast(PATH)


def write_manifest(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "source",
                   received: dict[str, Column] | None = None) -> Manifest:
    """Writes a manifest of ``columns`` of every row, grouped by ``group_col`` and ordered by ``id_col``.

    ``received`` gives some of the columns as they have arrived elsewhere, to be checked against the
    manifest later. Groups are ordered by their bytes, with null first; rows with one id, null
    included, by their digest. Other columns of ``docs`` are not looked at."""
    checkpoint_dir(docs.sparkSession)
    manifest = Manifest(docs.sparkSession, fresh_dir(docs.sparkSession, "manifest"))
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))  # in the order of the groups
    arrived = [(received or {}).get(c, F.col(c)) for c in columns]
    rows = docs.select(group.alias("tree"), F.col(id_col).alias("id"), digest(*map(F.col, columns)).alias("digest"), digest(*arrived).alias("received"))
    _ranked(rows, manifest.path + "/sorted").write.parquet(manifest.path + "/leaves")
    return manifest


def prove(manifest: Manifest) -> DataFrame:
    """``id, leaf, received, subroot, root, path`` for every row of the table. An empty table has
    no root and gives no rows."""
    subroots = _grow(manifest, "groups", manifest.leaves())
    tops = _ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", F.col("height").alias("below")), manifest.path + "/subroots")
    root = _grow(manifest, "top", tops).withColumns({"path": F.array().cast(PATH), "root": F.col("digest")}).checkpoint()
    found = _descend(manifest, "top", root, tops)
    starts = found.select(F.col("id").alias("tree"), F.col("below").alias("height"), "digest", F.col("digest").alias("subroot"), "root", "path").checkpoint()
    leaves = _descend(manifest, "groups", starts, manifest.leaves())
    return leaves.select("id", F.col("digest").alias("leaf"), "received", "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """The digest of all digests that prove a leaf, from the leaf up."""
    return F.sha2(F.array_join(F.flatten(F.reverse(path).others), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the digests on its path."""
    def parent(child: Column, node: Column) -> Column:
        before = F.slice(node.others, F.lit(1), node.place)
        after = F.slice(node.others, node.place + 1, F.lit(16))
        return F.sha2(F.concat(F.array_join(before, ""), child, F.array_join(after, "")), 256)

    return F.aggregate(F.reverse(path), leaf, parent)
