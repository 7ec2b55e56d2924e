"""Zipped shapefile deliveries: decode ZIP → .shp/.shx/.dbf/.cpg into features with WKB shapes.

Input rows look like Spark's ``binaryFile`` source (``path``, ``modification_time`` or
``modificationTime``, ``length``, ``content``), so the same functions serve a batch table of
archives, ``spark.read.format("binaryFile")`` over a folder of ``.zip`` files, and a
``readStream`` of that folder. Archives are independent, so Spark spreads them over tasks with
``mapInPandas``; each task decodes its archives with the small codec below (no reprojection;
shapes stay in the delivered SRID 4674 coordinates).

Decoding rules: record numbers are 1-based positions in the ``.shp``; DBF records flagged
deleted are skipped; text is decoded with the ``.cpg`` encoding (UTF-8 without one), each
undecodable byte sequence becoming U+FFFD, trailing blanks removed and blank values NULL; field
names are lower-cased. Rings are grouped into polygons: clockwise rings are shells,
counter-clockwise rings are holes of the smallest shell containing them (a hole inside no shell
becomes a shell); one shell gives a Polygon, several a MultiPolygon, a null shape NULL.
An archive that cannot be unzipped, lacks its ``.shp``, ``.shx`` or ``.dbf``, or is cut short
yields no features and a quarantine row instead.
"""

from __future__ import annotations

import datetime as dt
import io
import struct
import zipfile
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: DBF fields of a mask delivery and their Spark types.
MASK_FIELDS = {"class_name": "string", "state": "string", "image_date": "date", "area_km": "double", "descr": "string"}

INVENTORY_SCHEMA = ("path string, problem string, encoding string, num_records bigint, num_deleted bigint, "
                    "num_null_shapes bigint")

POLYGON_TYPES = {5, 15, 25}


class ArchiveError(Exception):
    """An archive that cannot be loaded; ``problem`` says why."""

    def __init__(self, problem: str, detail: str = ""):
        super().__init__(f"{problem}: {detail}" if detail else problem)
        self.problem = problem


# ---------------------------------------------------------------------------- ZIP members

def open_members(content: bytes) -> tuple[dict[str, bytes], str | None]:
    """The ``.shp``, ``.shx``, ``.dbf`` bytes present in an archive and its ``.cpg`` text
    (trimmed; None without a ``.cpg``)."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        names = {n.lower().rsplit(".", 1)[-1]: n for n in zf.namelist() if "." in n and not n.endswith("/")}
        members = {ext: zf.read(names[ext]) for ext in ("shp", "shx", "dbf", "cpg") if ext in names}
    except (zipfile.BadZipFile, EOFError, OSError, ValueError, zlib.error, RuntimeError) as e:
        # RuntimeError: an encrypted member; its subclass NotImplementedError: an unknown compression
        raise ArchiveError("unreadable_zip", str(e)) from e
    cpg = members.pop("cpg", None)
    encoding = cpg.decode("ascii", errors="replace").strip() if cpg is not None else None
    return members, encoding or None


def check_members(members: dict[str, bytes]) -> None:
    """Raises the first missing member as the archive's problem."""
    for ext in ("shp", "shx", "dbf"):
        if ext not in members:
            raise ArchiveError(f"missing_{ext}")


# ---------------------------------------------------------------------------- .shp

def shp_records(shp: bytes) -> list[tuple[int, bytes | None]]:
    """(shape type, content) per record in file order; content None for a null shape."""
    if len(shp) < 100:
        raise ArchiveError("unreadable_zip", "short .shp header")
    file_len = struct.unpack(">i", shp[24:28])[0] * 2
    if file_len > len(shp):
        raise ArchiveError("unreadable_zip", ".shp cut short")
    out, pos = [], 100
    while pos + 8 <= file_len:
        _, words = struct.unpack(">ii", shp[pos:pos + 8])
        start, end = pos + 8, pos + 8 + words * 2
        if end > len(shp) or words < 2:
            raise ArchiveError("unreadable_zip", ".shp record cut short")
        stype = struct.unpack("<i", shp[start:start + 4])[0]
        out.append((stype, None if stype == 0 else shp[start:end]))
        pos = end
    return out


def _signed_area(xy: np.ndarray) -> float:
    x, y = xy[:, 0], xy[:, 1]
    return 0.5 * float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1]))


def _inside(pt: np.ndarray, ring: np.ndarray) -> bool:
    """Even-odd ray test of a point against a closed ring (vectorised over edges)."""
    x, y = pt
    x0, y0, x1, y1 = ring[:-1, 0], ring[:-1, 1], ring[1:, 0], ring[1:, 1]
    crosses = (y0 > y) != (y1 > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        xi = x0 + (y - y0) * (x1 - x0) / (y1 - y0)
    return bool(np.count_nonzero(crosses & (x < xi)) % 2)


def _on_boundary(pt: np.ndarray, ring: np.ndarray) -> bool:
    """Whether a point lies on an edge of a closed ring."""
    a, b = ring[:-1], ring[1:]
    cross = (b[:, 0] - a[:, 0]) * (pt[1] - a[:, 1]) - (b[:, 1] - a[:, 1]) * (pt[0] - a[:, 0])
    within = np.all((np.minimum(a, b) <= pt) & (pt <= np.maximum(a, b)), axis=1)
    return bool(np.any((cross == 0) & within))


def _hole_inside(hole: np.ndarray, shell: np.ndarray) -> bool:
    """Whether a hole lies in a shell it may touch: decided by its first vertex or edge midpoint
    off the shell's boundary; a hole that runs along the boundary throughout is inside."""
    for pt in np.concatenate([hole[:-1], (hole[:-1] + hole[1:]) / 2]):
        if not _on_boundary(pt, shell):
            return _inside(pt, shell)
    return True


def polygon_rings(content: bytes) -> list[list[np.ndarray]]:
    """Polygons (shell first, then holes) of one polygon record."""
    stype = struct.unpack("<i", content[:4])[0]
    if stype not in POLYGON_TYPES:
        raise ArchiveError("unreadable_zip", f"shape type {stype} is not a polygon")
    nparts, npoints = struct.unpack("<ii", content[36:44])
    parts = np.frombuffer(content, "<i4", nparts, 44)
    pts = np.frombuffer(content, "<f8", 2 * npoints, 44 + 4 * nparts).reshape(-1, 2)
    bounds = list(parts) + [npoints]
    rings = [pts[bounds[i]:bounds[i + 1]] for i in range(nparts) if bounds[i + 1] - bounds[i] > 0]
    shells, holes = [], []
    for r in rings:
        (shells if _signed_area(r) <= 0 else holes).append(r)
    polys = [[s] for s in shells]
    areas = [abs(_signed_area(s)) for s in shells]
    for h in holes:
        best = None
        for i, s in enumerate(shells):
            if _hole_inside(h, s) and (best is None or areas[i] < areas[best]):
                best = i
        if best is None:
            polys.append([h])
            areas.append(abs(_signed_area(h)))
        else:
            polys[best].append(h)
    return polys


def polygons_wkb(polys: list[list[np.ndarray]]) -> bytes:
    """Little-endian WKB: Polygon for one polygon, MultiPolygon for several."""
    def poly(rings):
        body = [struct.pack("<BII", 1, 3, len(rings))]
        for r in rings:
            body.append(struct.pack("<I", len(r)))
            body.append(np.ascontiguousarray(r, "<f8").tobytes())
        return b"".join(body)
    if len(polys) == 1:
        return poly(polys[0])
    return struct.pack("<BII", 1, 6, len(polys)) + b"".join(poly(p) for p in polys)


# ---------------------------------------------------------------------------- .dbf

def dbf_records(dbf: bytes, encoding: str | None) -> tuple[list[dict | None], int]:
    """Attribute dicts per record (None for a deleted record) and the number deleted."""
    if len(dbf) < 32:
        raise ArchiveError("unreadable_zip", "short .dbf header")
    nrec, hlen, rlen = struct.unpack("<IHH", dbf[4:12])
    fields, pos = [], 32
    while pos + 32 <= hlen and dbf[pos] != 0x0D:
        name = dbf[pos:pos + 11].split(b"\x00", 1)[0].decode("ascii", errors="replace").strip().lower()
        fields.append((name, chr(dbf[pos + 11]), dbf[pos + 16]))
        pos += 32
    if hlen + nrec * rlen > len(dbf):
        raise ArchiveError("unreadable_zip", ".dbf cut short")
    codec = encoding or "utf-8"
    try:
        "".encode(codec)
    except LookupError:
        codec = "utf-8"
    out, deleted = [], 0
    for i in range(nrec):
        rec = dbf[hlen + i * rlen: hlen + (i + 1) * rlen]
        if rec[:1] == b"*":
            out.append(None)
            deleted += 1
            continue
        vals, off = {}, 1
        for name, ftype, flen in fields:
            raw = rec[off:off + flen]
            off += flen
            vals[name] = _field(raw, ftype, codec)
        out.append(vals)
    return out, deleted


def _field(raw: bytes, ftype: str, codec: str):
    if ftype in ("N", "F"):
        s = raw.decode("ascii", errors="replace").strip()
        try:
            return float(s) if s and not set(s) <= {"*"} else None
        except ValueError:
            return None
    if ftype == "D":
        s = raw.decode("ascii", errors="replace").strip()
        try:
            return dt.date(int(s[:4]), int(s[4:6]), int(s[6:8])) if len(s) == 8 and s.isdigit() else None
        except ValueError:
            return None
    if ftype == "L":
        s = raw.decode("ascii", errors="replace").strip().upper()
        return True if s in ("T", "Y") else False if s in ("F", "N") else None
    s = raw.decode(codec, errors="replace").rstrip(" \x00")
    return s if s.strip() else None


# ---------------------------------------------------------------------------- archives

def decode_archive(path: str, content: bytes, fields: dict[str, str] = MASK_FIELDS) -> tuple[list[dict], dict]:
    """Features of one archive and its inventory row; a failed archive has no features."""
    inv = {"path": path, "problem": None, "encoding": None, "num_records": None, "num_deleted": None,
           "num_null_shapes": None}
    try:
        members, encoding = open_members(content)
        inv["encoding"] = encoding
        check_members(members)
        recs = shp_records(members["shp"])
        attrs, deleted = dbf_records(members["dbf"], encoding)
        feats = []
        for i, (stype, body) in enumerate(recs):
            a = attrs[i] if i < len(attrs) else {}
            if a is None:
                continue
            geom = None if body is None else polygons_wkb(polygon_rings(body))
            row = {"path": path, "record_no": i + 1, **{f: a.get(f) for f in fields}, "geom": geom}
            feats.append(row)
        inv.update(num_records=len(recs), num_deleted=deleted,
                   num_null_shapes=sum(1 for _, b in recs if b is None))
        return feats, inv
    except ArchiveError as e:
        inv["problem"] = e.problem
        return [], inv
    except (struct.error, ValueError, IndexError):
        inv["problem"] = "unreadable_zip"
        return [], inv


def feature_schema(fields: dict[str, str] = MASK_FIELDS) -> str:
    return "path string, record_no bigint, " + ", ".join(f"{k} {v}" for k, v in fields.items()) + ", geom binary"


def _features(batches: Iterator[pd.DataFrame], fields: dict[str, str]) -> Iterator[pd.DataFrame]:
    cols = ["path", "record_no", *fields, "geom"]
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            feats, _ = decode_archive(path, bytes(content), fields)
            rows.extend(feats)
        yield pd.DataFrame(rows, columns=cols, dtype=object)


def _inventory(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["path", "problem", "encoding", "num_records", "num_deleted", "num_null_shapes"]
    for pdf in batches:
        rows = [decode_archive(p, bytes(c))[1] for p, c in zip(pdf["path"], pdf["content"])]
        out = pd.DataFrame(rows, columns=cols)
        for c in cols[3:]:
            out[c] = out[c].astype("Int64")
        yield out


def read_mask_archives(archives: DataFrame, fields: dict[str, str] = MASK_FIELDS) -> DataFrame:
    """Features of every readable archive: ``path, record_no, <fields>, geom`` (works on batch
    and streaming DataFrames)."""
    return archives.select("path", "content").mapInPandas(lambda it: _features(it, fields), feature_schema(fields))


def archive_inventory(archives: DataFrame) -> DataFrame:
    """One row per archive: its problem (NULL if loadable), encoding and record counts."""
    return archives.select("path", "content").mapInPandas(_inventory, INVENTORY_SCHEMA)


def quarantine(inventory: DataFrame) -> DataFrame:
    """Archives that cannot be loaded, with path and cause."""
    return inventory.filter(F.col("problem").isNotNull()).select("path", F.col("problem").alias("cause"))


def _features_and_failures(batches: Iterator[pd.DataFrame], fields: dict[str, str]) -> Iterator[pd.DataFrame]:
    cols = ["path", "record_no", *fields, "geom", "problem"]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = []
            feats, inv = decode_archive(path, bytes(content), fields)
            if inv["problem"] is not None:
                rows.append({"path": path, "problem": inv["problem"]})
            rows.extend({**f, "problem": None} for f in feats)
            # object columns keep None as NULL whatever mix of rows a batch holds
            yield pd.DataFrame(rows, columns=cols, dtype=object)


def decode_archives(archives: DataFrame, fields: dict[str, str] = MASK_FIELDS) -> tuple[DataFrame, DataFrame]:
    """(features, quarantine) from one decoding pass over the archives.

    Each archive is unzipped once; the combined rows are checkpointed (so neither output
    decodes again) and split into the features of readable archives and the ``(path, cause)``
    rows of archives that cannot be loaded.
    """
    # Decoding costs far more than moving the bytes: one input file's archives go to many tasks.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = archives.select("path", "content").repartition(tasks, "path").mapInPandas(
        lambda it: _features_and_failures(it, fields), feature_schema(fields) + ", problem string").checkpoint()
    features = both.filter(F.col("problem").isNull()).drop("problem")
    failures = both.filter(F.col("problem").isNotNull()).select("path", F.col("problem").alias("cause"))
    return features, failures
