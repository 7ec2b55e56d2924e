import io
import struct
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from polymask.functions import geometry as G
from polymask.sources import shapefile


def shp_polygon(rings):
    pts = [p for r in rings for p in r]
    parts, i = [], 0
    for r in rings:
        parts.append(i)
        i += len(r)
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    body = struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
    body += struct.pack(f"<{len(parts)}i", *parts) + b"".join(struct.pack("<2d", *p) for p in pts)
    return body


def make_archive(records, dbf_rows, encoding="UTF-8", drop=()):
    """A small shapefile ZIP built for the test (made-up attributes)."""
    recs, offsets, pos = b"", [], 50
    for i, content in enumerate(records):
        content = content if content is not None else struct.pack("<i", 0)
        recs += struct.pack(">2i", i + 1, len(content) // 2) + content
        offsets.append((pos, len(content) // 2))
        pos += 4 + len(content) // 2
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 50 + len(recs) // 2) + struct.pack("<2i", 1000, 5) + b"\0" * 64
    shp = header + recs
    shx = header[:24] + struct.pack(">i", 50 + 4 * len(records)) + header[28:] + b"".join(struct.pack(">2i", o, l) for o, l in offsets)
    fields = [("CLASS_NAME", "C", 20), ("STATE", "C", 2), ("IMAGE_DATE", "D", 8), ("AREA_KM", "N", 14), ("DESCR", "C", 120)]
    rlen = 1 + sum(f[2] for f in fields)
    hlen = 32 + 32 * len(fields) + 1
    dbf = struct.pack("<B3BIHH20x", 3, 123, 1, 1, len(dbf_rows), hlen, rlen)
    for name, t, ln in fields:
        dbf += name.encode().ljust(11, b"\0") + t.encode() + b"\0" * 4 + bytes([ln, 4 if t == "N" else 0]) + b"\0" * 14
    dbf += b"\r"
    for deleted, vals in dbf_rows:
        rec = b"*" if deleted else b" "
        for (name, t, ln), v in zip(fields, vals):
            raw = v if isinstance(v, bytes) else str(v).encode(encoding)
            rec += raw[:ln].ljust(ln, b" ") if t != "N" else raw[:ln].rjust(ln, b" ")
        dbf += rec
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for ext, data in (("shp", shp), ("shx", shx), ("dbf", dbf), ("cpg", encoding.encode())):
            if ext not in drop:
                z.writestr(f"m.{ext}", data)
    return buf.getvalue()


CW_SHELL = [(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)]
CCW_HOLE = [(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)]
CW_SHELL2 = [(10, 0), (10, 1), (11, 1), (11, 0), (10, 0)]


def test_archive_round_trip(spark):
    accented = "Área de preservação"
    content = make_archive(
        [shp_polygon([CW_SHELL, CCW_HOLE]), shp_polygon([CW_SHELL, CW_SHELL2]), None, shp_polygon([CW_SHELL2])],
        [(False, ["d2023", "AM", "20230105", "1.5", accented]),
         (False, ["r2023", "PA", "        ", "", "x"]),
         (False, ["", "MT", "20221231", "2.25", ""]),
         (True, ["d2023", "AM", "20230105", "1", "gone"])])
    df = spark.createDataFrame([("a.zip", content)], "path string, content binary")
    rows = {r["record_no"]: r for r in shapefile.read_mask_archives(df).withColumn(
        "area", G.planar_area("geom")).withColumn("t", G.geom_type("geom")).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["t"] == "Polygon" and rows[1]["area"] == pytest.approx(15)
    assert rows[1]["descr"] == accented and rows[1]["area_km"] == 1.5 and str(rows[1]["image_date"]) == "2023-01-05"
    assert rows[2]["t"] == "MultiPolygon" and rows[2]["area"] == pytest.approx(17)
    assert rows[2]["image_date"] is None and rows[2]["area_km"] is None
    assert rows[3]["geom"] is None and rows[3]["class_name"] is None
    inv = shapefile.archive_inventory(df).first()
    assert (inv["problem"], inv["encoding"], inv["num_records"], inv["num_deleted"], inv["num_null_shapes"]) == \
        (None, "UTF-8", 4, 1, 1)


def test_latin1_and_cut_characters(spark):
    text = "Reserva çã".encode("utf-8")[:-1]  # cut inside the last character
    content = make_archive([shp_polygon([CW_SHELL])], [(False, ["d2023", "AM", "20230105", "1", text])])
    df = spark.createDataFrame([("a.zip", content)], "path string, content binary")
    assert shapefile.read_mask_archives(df).first()["descr"] == "Reserva ç�"
    latin = make_archive([shp_polygon([CW_SHELL])], [(False, ["d2023", "AM", "20230105", "1", "ação"])], "ISO-8859-1")
    df = spark.createDataFrame([("b.zip", latin)], "path string, content binary")
    assert shapefile.read_mask_archives(df).first()["descr"] == "ação"


def test_broken_archives_are_quarantined(spark):
    good = make_archive([shp_polygon([CW_SHELL])], [(False, ["d2023", "AM", "20230105", "1", "x"])])
    df = spark.createDataFrame([("cut.zip", good[: len(good) // 2]), ("nodbf.zip", make_archive(
        [shp_polygon([CW_SHELL])], [(False, ["d2023", "AM", "20230105", "1", "x"])], drop=("dbf",)))],
        "path string, content binary")
    assert shapefile.read_mask_archives(df).count() == 0
    inv = {r["path"]: r for r in shapefile.archive_inventory(df).collect()}
    assert inv["nodbf.zip"]["encoding"] == "UTF-8" and inv["cut.zip"]["encoding"] is None
    assert inv["nodbf.zip"]["num_records"] is None
    q = {r["path"]: r["cause"] for r in shapefile.quarantine(shapefile.archive_inventory(df)).collect()}
    assert q == {"cut.zip": "unreadable_zip", "nodbf.zip": "missing_dbf"}


def test_one_pass_decode_splits_features_and_failures(spark):
    good = make_archive([shp_polygon([CW_SHELL]), None], [(False, ["d2023", "AM", "20230105", "1", "x"]),
                                                          (False, ["d2023", "AM", "20230105", "1", "y"])])
    df = spark.createDataFrame([("good.zip", good), ("cut.zip", good[:40])], "path string, content binary")
    feats, fails = shapefile.decode_archives(df)
    assert sorted((r["path"], r["record_no"]) for r in feats.collect()) == [("good.zip", 1), ("good.zip", 2)]
    assert [tuple(r) for r in fails.collect()] == [("cut.zip", "unreadable_zip")]


def _square(x0, y0, size, clockwise=True):
    ring = np.array([(x0, y0), (x0, y0 + size), (x0 + size, y0 + size), (x0 + size, y0), (x0, y0)], dtype="<f8")
    return ring if clockwise else ring[::-1]


def _record(rings):
    counts = [len(r) for r in rings]
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype("<i4")
    pts = np.concatenate(rings)
    box = struct.pack("<4d", pts[:, 0].min(), pts[:, 1].min(), pts[:, 0].max(), pts[:, 1].max())
    return struct.pack("<i", 5) + box + struct.pack("<ii", len(rings), len(pts)) + starts.tobytes() + pts.astype("<f8").tobytes()


@pytest.mark.parametrize("x,y", [(0, 4), (8, 4), (4, 0), (4, 8), (8, 8), (0, 0)])
def test_hole_touching_a_side_of_its_shell_stays_a_hole(x, y):
    shell = _square(0, 0, 10)
    for start in range(4):  # whichever vertex comes first
        ring = _square(x, y, 2, clockwise=False)[:-1]
        ring = np.roll(ring, start, axis=0)
        polys = shapefile.polygon_rings(_record([shell, np.concatenate([ring, ring[:1]])]))
        assert [len(p) for p in polys] == [2]


def test_encrypted_and_oddly_compressed_archives_are_quarantined():
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("a.shp", b"x" * 200)
    plain = buf.getvalue()
    central = plain.index(b"PK\x01\x02")
    encrypted, packed = bytearray(plain), bytearray(plain)
    encrypted[6] |= 1  # made-up damage: the flag bits of both headers say "encrypted"
    encrypted[central + 8] |= 1
    packed[8] = packed[central + 10] = 97  # an unknown compression method
    for content in (encrypted, packed):
        assert shapefile.decode_archive("p", bytes(content))[1]["problem"] == "unreadable_zip"
