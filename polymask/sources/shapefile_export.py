"""Features delivered as zipped polygon shapefiles, a bounded number to an archive.

Archives are made and written where their features are: the executors store each one as a file of
its own in the shared output folder, and nothing passes through the driver. The same features give
the same bytes, so a task that runs twice does no harm.
"""

from __future__ import annotations

import io
import re
import struct
import zipfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polymask.functions import geometry as G
from polymask.operators.ordering import global_position
from polymask.session import ensure

#: SIRGAS 2000 (SRID 4674) as desktop tools expect it in a ``.prj`` file.
PROJECTION = ('GEOGCS["GCS_SIRGAS_2000",DATUM["D_SIRGAS_2000",SPHEROID["GRS_1980",6378137.0,298.257222101]],'
              'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]')
#: Longest text that a field holds, in bytes.
TEXT_BYTES = 254
POLYGON = 5


# ---------------------------------------------------------------------------- shapes

def _rings(wkb: bytes) -> list[np.ndarray]:
    """Rings of a little-endian multipolygon, shells clockwise and holes counter-clockwise."""
    out, pos = [], 9
    for _ in range(struct.unpack_from("<I", wkb, 5)[0]):
        count, pos = struct.unpack_from("<I", wkb, pos + 5)[0], pos + 9
        for k in range(count):
            n = struct.unpack_from("<I", wkb, pos)[0]
            ring = np.frombuffer(wkb, "<f8", 2 * n, pos + 4).reshape(-1, 2)
            pos += 4 + 16 * n
            x, y = (ring - ring[0]).T
            clockwise = np.dot(x[:-1], y[1:]) < np.dot(x[1:], y[:-1])
            out.append(ring if clockwise == (k == 0) else ring[::-1])
    return out


def _shape(wkb: bytes | None) -> tuple[bytes, np.ndarray | None]:
    """Content of a shape record, and its box as ``xmin, ymin, xmax, ymax``."""
    rings = _rings(wkb) if wkb else []
    if not rings:
        return struct.pack("<i", 0), None
    points = np.concatenate(rings)
    box = np.concatenate([points.min(0), points.max(0)])
    starts = np.cumsum([0] + [len(r) for r in rings[:-1]]).astype("<i4")
    return struct.pack("<i4d2i", POLYGON, *box, len(rings), len(points)) + starts.tobytes() + points.astype("<f8").tobytes(), box


def shape_files(shapes: list[bytes | None]) -> tuple[bytes, bytes]:
    """The ``.shp`` and ``.shx`` files of multipolygons in WKB."""
    records, boxes, index, at = [], [], [], 50
    for number, wkb in enumerate(shapes, 1):
        body, box = _shape(wkb)
        if box is not None:
            boxes.append(box)
        records.append(struct.pack(">2i", number, len(body) // 2) + body)
        index.append(struct.pack(">2i", at, len(body) // 2))
        at += 4 + len(body) // 2
    every = np.array(boxes or [[0.0] * 4])
    extent = [*every[:, :2].min(0), *every[:, 2:].max(0), 0.0, 0.0, 0.0, 0.0]

    def file(words: int, parts: list[bytes]) -> bytes:
        return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, words) + struct.pack("<2i8d", 1000, POLYGON, *extent) + b"".join(parts)

    return file(at, records), file(50 + 4 * len(index), index)


# ---------------------------------------------------------------------------- attributes

def _field(kind: pa.DataType, values: list) -> tuple[bytes, int, int, list[bytes]]:
    """Type letter, width, decimals and the padded values of a field; NULL is blank."""
    if pa.types.is_date(kind):
        return b"D", 8, 0, [b" " * 8 if v is None else f"{v.year:04}{v.month:02}{v.day:02}".encode() for v in values]
    if pa.types.is_string(kind) or pa.types.is_large_string(kind):
        cut = [(v or "").encode()[:TEXT_BYTES].decode(errors="ignore").encode() for v in values]
        return b"C", TEXT_BYTES, 0, [v.ljust(TEXT_BYTES) for v in cut]
    decimals = 6 if pa.types.is_floating(kind) else 0
    texts = [f"{v:.{decimals}f}" if decimals and np.isfinite(v) else "" if decimals else str(v) for v in (np.nan if decimals and v is None else v for v in values)]
    texts = ["" if v is None else t for v, t in zip(values, texts)]
    width = max(20, *map(len, texts))
    return b"N", width, decimals, [t.rjust(width).encode() for t in texts]


def attribute_file(rows: pa.Table) -> bytes:
    """The ``.dbf`` file of a table of text, date, integer and decimal columns."""
    fields = [(name, *_field(rows.schema.field(name).type, rows[name].to_pylist())) for name in rows.column_names]
    heads = b"".join(struct.pack("<11sc4xBB14x", name.encode("ascii"), kind, width, decimals) for name, kind, width, decimals, _ in fields)
    # A fixed date of change, so that the same rows give the same file.
    head = struct.pack("<4BIHH20x", 3, 80, 1, 1, len(rows), 33 + len(heads), 1 + sum(f[2] for f in fields))
    return head + heads + b"\r" + b"".join(b" " + b"".join(values) for values in zip(*(f[4] for f in fields))) + b"\x1a"


def archive(name: str, rows: pa.Table, geom_col: str) -> bytes:
    """A ZIP of one shapefile called ``name`` with a record for each row, in order."""
    shp, shx = shape_files(rows[geom_col].to_pylist())
    members = {"shp": shp, "shx": shx, "dbf": attribute_file(rows.drop_columns([geom_col])), "prj": PROJECTION.encode(), "cpg": b"UTF-8"}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for ending, content in members.items():
            z.writestr(zipfile.ZipInfo(f"{name}.{ending}"), content, zipfile.ZIP_DEFLATED)
    return out.getvalue()


# ---------------------------------------------------------------------------- delivery

def write_archives(features: DataFrame, folder: str, by: dict[str, str], key: str, geom_col: str, size: int = 10_000) -> DataFrame:
    """Writes ``features`` as ZIP files into the new ``folder``; returns a row per file.

    ``by`` names the columns whose values (NULL is one) never share an archive, each with the name
    it has in the result. Within such a group, features go in order of the unique ``key``,
    ``size`` to an archive. All other columns but ``geom_col`` become fields; columns that are only
    in ``by`` start with ``_`` and don't. A feature without area has a null shape, a text beyond
    254 bytes is cut between characters. An empty table gives no file.

    Result: the ``by`` columns, ``part_no`` from 1, ``num_records`` and the file's ``content``. A
    group of any size is numbered and packed by many tasks."""
    spark = ensure(features.sparkSession)
    groups, folder = list(by), folder.rstrip("/")
    placed = global_position(features.select(*groups, key), [*groups, key], "_at")
    first = placed.groupBy(*groups).agg(F.min("_at").alias("_first"))
    same = [placed[g].eqNullSafe(first[g]) for g in groups]
    parts = placed.join(first, same).select(placed[key], (F.floor((F.col("_at") - F.col("_first")) / size) + 1).cast("int").alias("_part"))
    shape = F.when(G.planar_area(geom_col) > 0, G.extract_polygons(geom_col))
    fields = [c for c in features.columns if not c.startswith("_") and c != geom_col]

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(key)
        values = [rows[g][0].as_py() for g in groups]
        labels = ["none" if v is None else re.sub(r"[^A-Za-z0-9]+", "_", str(v))[:40] for v in values]
        part = rows["_part"][0].as_py()
        # The first key tells apart files of groups whose labels look the same.
        name = "-".join([*labels, str(part), str(rows[key][0].as_py())])
        content = archive(name, rows.select([*fields, geom_col]), geom_col)
        columns = [pa.array([v], rows.schema.field(g).type) for g, v in zip(groups, values)]
        return pa.table([*columns, pa.array([part], pa.int32()), pa.array([len(rows)], pa.int64()), pa.array([name + ".zip"]), pa.array([content], pa.binary())],
                        names=[*by.values(), "part_no", "num_records", "_file", "content"])

    types = ", ".join(f"`{name}` {features.schema[g].dataType.simpleString()}" for g, name in by.items())
    packed = (features.withColumn(geom_col, shape).join(parts, key).groupBy(*groups, "_part")
              .applyInArrow(pack, f"{types}, part_no int, num_records long, _file string, content binary"))
    written = F.call_function("pm_write_file", F.concat(F.lit(folder + "/archives/"), "_file"), "content")
    packed.select(*by.values(), "part_no", "num_records", "_file", written.alias("_bytes")).write.parquet(folder + "/index")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.zip").load(folder)
             .select(F.element_at(F.split("path", "/"), -1).alias("_file"), "content"))
    return spark.read.parquet(folder + "/index").join(files, "_file").select(*by.values(), "part_no", "num_records", "content")
