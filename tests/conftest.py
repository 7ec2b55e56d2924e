import os
import struct
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="polymask-tests-")
    s = (SparkSession.builder.master("local[4]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.checkpoint.dir", scratch + "/checkpoint")
         .config("polymask.output.root", scratch + "/out")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    from polymask.session import ensure

    ensure(s)
    yield s


def ring_bytes(ring, order="<"):
    return struct.pack(order + "I", len(ring)) + b"".join(struct.pack(order + "dd", x, y) for x, y in ring)


def polygon(rings, order="<"):
    """WKB polygon from rings of (x, y) points."""
    flag = 1 if order == "<" else 0
    return bytes([flag]) + struct.pack(order + "II", 3, len(rings)) + b"".join(ring_bytes(r, order) for r in rings)


def multipolygon(polys, order="<"):
    flag = 1 if order == "<" else 0
    return bytes([flag]) + struct.pack(order + "II", 6, len(polys)) + b"".join(polygon(p, order) for p in polys)


def box(x0, y0, x1, y1):
    """Closed counter-clockwise ring of a rectangle."""
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def grid_box(x0, y0, x1, y1):
    """Rectangle in grid units: lon = -60 + x / 1e4, lat = -10 + y / 1e4."""
    return box(-60 + x0 / 1e4, -10 + y0 / 1e4, -60 + x1 / 1e4, -10 + y1 / 1e4)
