"""Deliveries in blocks of bytes against the same shapefiles decoded whole. All files are made up."""

import random
import zipfile
from io import BytesIO

import pytest

from polymask.sources import shapefile, split_delivery
from tests.test_shapefile import CCW_HOLE, CW_SHELL, CW_SHELL2, make_archive, shp_polygon

BLOCKS = "block_id long, delivery string, member string, byte_offset long, content binary"


def archive(count, encoding="UTF-8"):
    shapes = [shp_polygon([CW_SHELL, CCW_HOLE]), None, shp_polygon([CW_SHELL, CW_SHELL2])]
    rows = [(n % 7 == 3, ["d2023", "AM", "" if n % 5 else "20230105", n / 4, f"Área é {n}"]) for n in range(count)]
    return make_archive([shapes[n % 3] for n in range(count)], rows, encoding)


def blocks(name, content, length, spoil=None):
    """Blocks of ``length`` bytes; ``spoil`` may change the list."""
    with zipfile.ZipFile(BytesIO(content)) as z:
        files = {n.rsplit(".")[-1]: z.read(n) for n in z.namelist()}
    out = [(name, member, at, data[at:at + length]) for member, data in files.items() for at in range(0, len(data), length)]
    return spoil(out) if spoil else out


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(split_delivery, "RANGE_RECORDS", 10)
    monkeypatch.setattr(split_delivery, "MEET_BYTES", 512)


def test_blocks_equal_the_whole_file(spark, small_ranges):
    whole = {"a": archive(57), "b": archive(1, "ISO-8859-1"), "none": archive(0), "exact": archive(20)}
    sent = blocks("a", whole["a"], 37) + blocks("b", whole["b"], 5000) + blocks("none", whole["none"], 50) + blocks("exact", whole["exact"], 1001)
    sent += blocks("a", whole["a"], 91)[::3]  # sent again, cut otherwise

    def without(member, first):
        return lambda found: [b for b in found if b[1] != member or b[2] < first]

    other = archive(30)
    sent += blocks("no shx", other, 100, without("shx", 0)) + blocks("short shp", other, 100, without("shp", 900)) + blocks("short dbf", other, 100, without("dbf", 1500))
    sent += blocks("gap", other, 100, lambda found: [b for b in found if b[1:3] != ("shp", 700)])
    sent += blocks("no cpg", other, 100, without("cpg", 0))
    sent += blocks("disagree", other, 100) + [("disagree", "dbf", 1210, b"~~")]
    random.Random(2).shuffle(sent)
    table = spark.createDataFrame([(n, *b) for n, b in enumerate(sent)], BLOCKS).repartition(5)
    features, failures = split_delivery.decode_deliveries(table)
    found = sorted(map(tuple, features.collect()), key=lambda r: r[:2])
    whole["no cpg"] = other
    expected = []
    for name, content in sorted(whole.items()):
        rows, inventory = shapefile.decode_archive(name, content)
        assert inventory["problem"] is None
        expected += [tuple(r.values()) for r in rows]
    assert found == expected
    assert dict(failures.collect()) == {"no shx": "missing_shx", "short shp": "missing_bytes", "short dbf": "missing_bytes", "gap": "missing_bytes",
                                        "disagree": "contradictory_blocks"}


def test_no_blocks(spark):
    features, failures = split_delivery.decode_deliveries(spark.createDataFrame([], BLOCKS))
    assert features.count() == failures.count() == 0
