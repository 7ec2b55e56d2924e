"""Shapefiles too large for one file: delivered unpacked, in blocks of bytes, and decoded by many tasks.

Input rows are blocks: ``delivery``, ``member`` (``shp``, ``shx``, ``dbf``, ``cpg``), ``byte_offset``
and ``content``, in any order and of any length; blocks may overlap or be sent again. The index file
(``.shx``) says where each record lies. Records are dealt out in ranges, each range gathers its own bytes
of the three files from the blocks that hold them, and one task decodes it. No task holds a whole file.

A delivery that lacks a file or bytes of one, or whose blocks disagree on a byte, gives no features
but a quarantine row; others are not affected.
"""

from __future__ import annotations

import struct
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polymask.session import checkpoint_dir
from polymask.sources.shapefile import MASK_FIELDS, ArchiveError, dbf_records, polygon_rings, polygons_wkb

#: Records that one task decodes at a time.
RANGE_RECORDS = 1000
#: Blocks and the byte ranges that need them meet by pieces of this length.
MEET_BYTES = 1 << 20
#: A ``.dbf`` header is never longer.
DBF_HEADER = 1 << 16

_HEADS = "delivery string, problem string, encoding string, shp long, shx long, dbf long, header binary, record_bytes long"


def cut(blocks: DataFrame, wanted: DataFrame) -> DataFrame:
    """The pieces of ``blocks`` that lie in the byte ranges ``wanted`` (``delivery, member, part,
    start, stop``): ``delivery, part, member, start, stop, at, piece``."""
    def spread(df: DataFrame, first: str, stop: str) -> DataFrame:
        return df.withColumn("_meet", F.explode(F.expr(f"sequence({first} DIV {MEET_BYTES}, ({stop} - 1) DIV {MEET_BYTES})")))

    held = blocks.select("delivery", "member", "byte_offset", "content", (F.col("byte_offset") + F.octet_length("content")).alias("_end"))
    pairs = spread(held.filter("_end > byte_offset"), "byte_offset", "_end").join(spread(wanted.filter("stop > start"), "start", "stop"), ["delivery", "member", "_meet"])
    at = F.greatest("start", "byte_offset")
    pairs = pairs.filter((F.col("byte_offset") < F.col("stop")) & (F.col("start") < F.col("_end")) & (F.expr(f"greatest(start, byte_offset) DIV {MEET_BYTES}") == F.col("_meet")))
    piece = F.substring("content", (at - F.col("byte_offset") + 1).cast("int"), (F.least("stop", "_end") - at).cast("int"))
    return pairs.select("delivery", "part", "member", "start", "stop", at.alias("at"), piece.alias("piece"))


def joined(pieces: pd.DataFrame) -> tuple[int, bytes]:
    """The start and the bytes of the range that ``pieces`` of one file belong to."""
    start, stop = int(pieces["start"].iloc[0]), int(pieces["stop"].iloc[0])
    out, known = np.zeros(stop - start, np.uint8), np.zeros(stop - start, bool)
    for at, piece in zip(pieces["at"], pieces["piece"]):
        place, new = slice(at - start, at - start + len(piece)), np.frombuffer(piece, np.uint8)
        if (known[place] & (out[place] != new)).any():
            raise ArchiveError("contradictory_blocks")
        out[place], known[place] = new, True
    if not known.all():
        raise ArchiveError("missing_bytes")
    return start, out.tobytes()


def _files(pieces: pd.DataFrame) -> dict[str, tuple[int, bytes]]:
    return {member: joined(rows) for member, rows in pieces.groupby("member")}


def _head(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
    """What the headers of one delivery say: the length of each file and how text is stored."""
    row = {"delivery": key[0]}
    try:
        files = {member: data for member, (_, data) in _files(pieces).items()}
        for member, size in (("shp", 100), ("shx", 100), ("dbf", 32)):
            if member not in files:
                raise ArchiveError(f"missing_{member}")
            if len(files[member]) < size:
                raise ArchiveError("missing_bytes")
        records, header, size = struct.unpack("<IHH", files["dbf"][4:12])
        row |= {m: 2 * struct.unpack(">i", files[m][24:28])[0] for m in ("shp", "shx")}
        row |= {"dbf": header + records * size, "header": files["dbf"][:header], "record_bytes": size}
        row["encoding"] = files["cpg"].decode("ascii", errors="replace").strip() or None if "cpg" in files else None
    except ArchiveError as e:
        row = {"delivery": key[0], "problem": e.problem}
    return pd.DataFrame([row], columns=[c.split()[0] for c in _HEADS.split(", ")], dtype=object)


def _incomplete(blocks: DataFrame, heads: DataFrame) -> DataFrame:
    """Deliveries with a byte, before the length that a header states, that no block holds."""
    order = Window.partitionBy("delivery", "member").orderBy("byte_offset")
    reach = F.coalesce(F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = blocks.select("delivery", "member", "byte_offset", (F.col("byte_offset") + F.octet_length("content")).alias("_end"))
    files = spans.withColumn("_gap", F.when(F.col("byte_offset") > reach, reach)).groupBy("delivery", "member").agg(F.min("_gap").alias("gap"), F.max("_end").alias("end"))
    stated = heads.select("delivery", F.inline(F.array(*[F.struct(F.lit(m).alias("member"), F.col(m).alias("length")) for m in ("shp", "shx", "dbf")])))
    return stated.join(files, ["delivery", "member"]).filter("end < length OR gap < length").select("delivery").distinct()


def _decode(fields: dict[str, str]) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    columns = ["delivery", "record_no", *fields, "geom", "problem"]

    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        delivery, part = key
        try:
            files = _files(pieces)
            index = np.frombuffer(files["shx"][1], ">i4").reshape(-1, 2).astype(np.int64) * 2
            begin, shp = files["shp"]
            header, count = bytearray(pieces["header"].iloc[0]), 0
            if "dbf" in files:  # the range's records behind the file's own header are a table of their own
                count = len(files["dbf"][1]) // int(pieces["record_bytes"].iloc[0])
                header[4:8] = struct.pack("<I", count)
            attributes = dbf_records(bytes(header) + files["dbf"][1], pieces["encoding"].iloc[0])[0] if count else []
            rows = []
            for n, (offset, length) in enumerate(index.tolist()):
                values = attributes[n] if n < count else {}
                if values is None:  # flagged as deleted
                    continue
                content = shp[offset - begin + 8:offset - begin + 8 + length]
                geom = None if content[:4] == bytes(4) else polygons_wkb(polygon_rings(content))
                rows.append({"delivery": delivery, "record_no": part * RANGE_RECORDS + n + 1, **{f: values.get(f) for f in fields}, "geom": geom})
        except ArchiveError as e:
            rows = [{"delivery": delivery, "problem": e.problem}]
        except (struct.error, ValueError, IndexError):
            rows = [{"delivery": delivery, "problem": "unreadable_records"}]
        out = pd.DataFrame(rows, columns=columns, dtype=object)
        return out.where(out.notna(), None)

    return run


def _spans(batches):
    """Where the records of each range lie in the ``.shp``, from its part of the index."""
    for pdf in batches:
        rows = []
        for delivery, part, index in zip(pdf["delivery"], pdf["part"], pdf["index"]):
            at = np.frombuffer(index, ">i4").reshape(-1, 2).astype(np.int64) * 2
            rows.append((delivery, "shp", part, int(at[:, 0].min()), int((at.sum(axis=1) + 8).max())))
        yield pd.DataFrame(rows, columns=["delivery", "member", "part", "start", "stop"])


def decode_deliveries(blocks: DataFrame, fields: dict[str, str] = MASK_FIELDS) -> tuple[DataFrame, DataFrame]:
    """(features, quarantine) of all deliveries in ``blocks``.

    Features: ``delivery, record_no, <fields>, geom`` for every record not flagged as deleted, by the
    rules of :mod:`polymask.sources.shapefile`. Quarantine: ``delivery, cause``."""
    checkpoint_dir(blocks.sparkSession)
    size = F.max(F.col("byte_offset") + F.octet_length("content"))
    ends = blocks.groupBy("delivery", "member").agg(size.alias("_end"))
    limit = F.when(F.col("member") == "dbf", DBF_HEADER).when(F.col("member").isin("shp", "shx"), 100).when(F.col("member") == "cpg", 64)
    first = ends.select("delivery", "member", F.lit(0).cast("long").alias("part"), F.lit(0).cast("long").alias("start"), F.least(limit, "_end").cast("long").alias("stop"))
    heads = cut(blocks, first.filter("member IN ('shp', 'shx', 'dbf', 'cpg')")).groupBy("delivery").applyInPandas(_head, _HEADS).checkpoint()
    good = heads.filter("problem IS NULL")
    lacking = _incomplete(blocks, good).select("delivery", F.lit("missing_bytes").alias("problem")).checkpoint()
    good = good.join(lacking, "delivery", "left_anti").checkpoint()

    parts = good.filter("shx > 100").select("*", F.explode(F.expr(f"sequence(0L, (shx - 101) DIV {8 * RANGE_RECORDS})")).alias("part"))
    row = F.col("part") * RANGE_RECORDS
    indexed = parts.select("delivery", F.lit("shx").alias("member"), "part", (100 + 8 * row).alias("start"), F.least(F.col("shx"), 100 + 8 * (row + RANGE_RECORDS)).alias("stop"))
    begin = F.octet_length("header")
    listed = parts.select("delivery", F.lit("dbf").alias("member"), "part", (begin + F.col("record_bytes") * row).alias("start"),
                          F.least(F.col("dbf"), begin + F.col("record_bytes") * (row + RANGE_RECORDS)).alias("stop"))
    index = cut(blocks, indexed).groupBy("delivery", "part").applyInPandas(_index, "delivery string, part long, index binary, problem string").checkpoint()
    spans = index.filter("problem IS NULL").mapInPandas(_spans, "delivery string, member string, part long, start long, stop long")
    pieces = cut(blocks, indexed.unionByName(listed).unionByName(spans)).join(good.select("delivery", "encoding", "header", "record_bytes"), "delivery")
    schema = "delivery string, record_no long, " + ", ".join(f"{k} {v}" for k, v in fields.items()) + ", geom binary, problem string"
    decoded = pieces.groupBy("delivery", "part").applyInPandas(_decode(fields), schema).checkpoint()
    failed = heads.select("delivery", "problem")
    for other in (lacking, index.select("delivery", "problem"), decoded.select("delivery", "problem")):
        failed = failed.unionByName(other)
    failed = failed.filter("problem IS NOT NULL").groupBy("delivery").agg(F.min("problem").alias("cause")).checkpoint()
    return decoded.drop("problem").join(failed, "delivery", "left_anti"), failed


def _index(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
    try:
        row = (*key, joined(pieces)[1], None)
    except ArchiveError as e:
        row = (*key, None, e.problem)
    return pd.DataFrame([row], columns=["delivery", "part", "index", "problem"])
