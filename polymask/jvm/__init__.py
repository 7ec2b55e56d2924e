"""Builds and registers the JVM geometry functions in a Spark session.

The functions live in ``GeomUdfs.java`` beside this file and run inside the executors' JVM over
the JTS library that ships with Spark, so geometry work never leaves the JVM. The source is
compiled once per source version into a small jar (``javac`` against Spark's own jars), added
to the session with ``ADD JAR`` (which ships it to every executor) and each function is
registered as a SQL function named ``pm_*``.

Set ``POLYMASK_JAR`` to use a prebuilt jar instead, e.g. one staged on shared storage for a
cluster whose driver has no JDK.
"""

from __future__ import annotations

import glob
import hashlib
import os
import shutil
import subprocess
import tempfile
import threading

from pyspark.sql import SparkSession
from pyspark.sql import types as T

_SOURCE = os.path.join(os.path.dirname(__file__), "GeomUdfs.java")
_LOCK = threading.Lock()

_BIN = T.BinaryType()
_BOOL = T.BooleanType()
_DBL = T.DoubleType()
_INT = T.IntegerType()
_TILE = T.StructType([T.StructField("cell_x", T.LongType()), T.StructField("cell_y", T.LongType()), T.StructField("geom", _BIN)])

# SQL name -> (nested class, return type)
FUNCTIONS: dict[str, tuple[str, T.DataType]] = {
    "pm_readable": ("Readable", _BOOL),
    "pm_geom_type": ("GeomType", T.StringType()),
    "pm_is_empty": ("IsEmpty", _BOOL),
    "pm_is_valid": ("IsValid", _BOOL),
    "pm_make_valid": ("MakeValid", _BIN),
    "pm_buffer": ("Buffer", _BIN),
    "pm_intersects": ("Intersects", _BOOL),
    "pm_covered_by": ("CoveredBy", _BOOL),
    "pm_intersection": ("Intersection", _BIN),
    "pm_difference": ("Difference", _BIN),
    "pm_polygons": ("Polygons", _BIN),
    "pm_multi": ("Multi", _BIN),
    "pm_planar_area": ("PlanarArea", _DBL),
    "pm_geodesic_area": ("GeodesicArea", _DBL),
    "pm_dump": ("Dump", T.ArrayType(_BIN)),
    "pm_bbox": ("Bbox", T.ArrayType(_DBL)),
    "pm_union_all": ("UnionAll", _BIN),
    "pm_collect_polygons": ("CollectPolygons", _BIN),
    "pm_num_rings": ("NumRings", _INT),
    "pm_num_points": ("NumPoints", _INT),
    "pm_num_polygons": ("NumPolygons", _INT),
    "pm_shape_key": ("ShapeKey", _BIN),
    "pm_clip_piece": ("ClipPiece", _BIN),
    "pm_erase": ("Erase", _BIN),
    "pm_overlap_area": ("OverlapArea", _DBL),
    "pm_tiles": ("Tiles", T.ArrayType(_TILE)),
    "pm_distance": ("Distance", _DBL),
    "pm_inner_point": ("InnerPoint", _BIN),
    "pm_without_cuts": ("WithoutCuts", _BIN),
    "pm_new_ground": ("NewGround", T.ArrayType(_BIN)),
    "pm_write_file": ("WriteFile", T.LongType()),
}


def _source_hash() -> str:
    with open(_SOURCE, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()[:16]


def class_path(spark: SparkSession) -> str:
    """Class path of the Spark that runs ``spark``, for the compiler.

    The driver JVM's own class path comes first: it lists the jars Spark was really started with,
    wherever the installation keeps them. ``SPARK_HOME/jars`` and the jars beside the Python
    package follow. Raises if none of them holds the JTS library.
    """
    import pyspark

    running = spark.sparkContext._jvm.java.lang.System.getProperty("java.class.path") or ""
    folders = [os.path.join(home, "jars") for home in (os.environ.get("SPARK_HOME"), os.path.dirname(pyspark.__file__)) if home]
    entries = [e for e in running.split(os.pathsep) if e]
    for folder in folders:
        entries += sorted(glob.glob(os.path.join(folder, "*.jar")))
    if not any(e.endswith(("*", ".jar")) for e in entries):
        raise RuntimeError(f"no Spark jars found to compile against; searched the JVM's class path ({running!r}) and {folders}")
    return os.pathsep.join(dict.fromkeys(entries))


def _run(command: list[str]) -> None:
    done = subprocess.run(command, capture_output=True, text=True)
    if done.returncode:
        raise RuntimeError(f"{os.path.basename(command[0])} failed: {(done.stderr or done.stdout).strip()[:2000]}")


def build_jar(spark: SparkSession) -> str:
    """Compiles the geometry functions into a jar, reusing a cached build of the same source."""
    prebuilt = os.environ.get("POLYMASK_JAR")
    if prebuilt:
        return prebuilt
    name = f"polymask-geom-{_source_hash()}.jar"
    candidates = [os.environ.get("POLYMASK_CACHE"), os.path.join(os.path.expanduser("~"), ".cache", "polymask"),
                  os.path.join(tempfile.gettempdir(), "polymask-cache")]
    for cache in [c for c in candidates if c]:
        if os.path.exists(os.path.join(cache, name)):
            return os.path.join(cache, name)
    javac, jar_tool = shutil.which("javac"), shutil.which("jar")
    if not javac or not jar_tool:
        raise RuntimeError("javac and jar are needed to build the geometry functions; or set POLYMASK_JAR")
    for cache in [c for c in candidates if c]:
        try:
            os.makedirs(cache, exist_ok=True)
            if os.access(cache, os.W_OK):
                break
        except OSError:
            continue
    else:
        raise RuntimeError("no writable folder to build the geometry functions in; set POLYMASK_CACHE")
    jar = os.path.join(cache, name)
    work = tempfile.mkdtemp(prefix="build-", dir=cache)
    classes = os.path.join(work, "classes")
    os.makedirs(classes)
    _run([javac, "-proc:none", "-nowarn", "-cp", class_path(spark), "-d", classes, _SOURCE])
    staged = os.path.join(work, "geom.jar")
    _run([jar_tool, "cf", staged, "-C", classes, "."])
    os.replace(staged, jar)
    shutil.rmtree(work, ignore_errors=True)
    return jar


def register(spark: SparkSession) -> None:
    """Makes the ``pm_*`` geometry functions available in ``spark`` (idempotent)."""
    with _LOCK:
        if spark.catalog.functionExists("pm_write_file"):
            return
        jar = build_jar(spark)
        spark.sql(f"ADD JAR '{jar}'")
        for name, (cls, rtype) in FUNCTIONS.items():
            spark.udf.registerJavaFunction(name, f"polymask.GeomUdfs${cls}", rtype)
