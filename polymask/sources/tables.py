"""Table reads and writes with the cleaning job's rules.

Sources are Parquet folders or files (any path Spark reads); geometry is WKB in a ``binary``
column whose field metadata records SRID 4674.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from polymask.functions.geometry import SRID


def tag_geometry(df: DataFrame, geom_col: str, srid: int = SRID) -> DataFrame:
    """Records the SRID in the geometry column's field metadata, keeping column order."""
    meta = {"srid": srid, "encoding": "WKB"}
    return df.select(*[F.col(c).alias(c, metadata=meta) if c == geom_col else F.col(c) for c in df.columns])


def check_roles(df: DataFrame, roles: dict[str, str], geom_col: str | None = None) -> None:
    """Fails when a role column is missing or the geometry column is not binary."""
    missing = [f"{role} ({col})" for role, col in roles.items() if col not in df.columns]
    if missing:
        raise ValueError("missing role columns: " + ", ".join(missing))
    if geom_col is not None and not isinstance(df.schema[geom_col].dataType, T.BinaryType):
        raise ValueError(f"geometry column {geom_col} must be binary WKB, got {df.schema[geom_col].dataType}")


def scan_features(spark: SparkSession, path: str, key: str = "object_id", date_col: str | None = "data_img",
                  class_col: str | None = "class_name", uuid_col: str | None = "uuid",
                  geom_col: str = "ogr_geometry") -> DataFrame:
    """Reads a feature table with every column in source order and values unchanged.

    Role columns are checked (absent roles passed as ``None`` are not required), the geometry
    column must be binary and gets SRID 4674 recorded in its metadata. No shape is decoded.
    """
    df = spark.read.parquet(path)
    roles = {"key": key, "date": date_col, "class": class_col, "uuid": uuid_col, "geometry": geom_col}
    check_roles(df, {r: c for r, c in roles.items() if c}, geom_col)
    return tag_geometry(df, geom_col)


def check_unique_key(df: DataFrame, key: str) -> None:
    """Fails when ``key`` is missing, NULL somewhere or repeated (one aggregate pass)."""
    if key not in df.columns:
        raise ValueError(f"missing key column {key}")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count(key).alias("nn")).first()
    if row["n"] != row["nn"]:
        raise ValueError(f"key column {key} holds NULL values")
    dup = df.groupBy(key).count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError(f"key column {key} holds repeated values")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Stores ``df`` as a new Parquet table; fails if ``path`` already exists."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_by_name(df: DataFrame, path: str) -> None:
    """Appends rows to an existing table matching columns by name, never by position.

    The appended rows are reordered to the stored table's column order; a column of the table
    missing from ``df`` is an error; duplicates are kept. Existing files are not rewritten.
    """
    spark = df.sparkSession
    target_cols = spark.read.parquet(path).columns
    missing = [c for c in target_cols if c not in df.columns]
    if missing:
        raise ValueError("appended rows lack columns: " + ", ".join(missing))
    df.select(*target_cols).write.mode("append").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` can be read as Parquet (folder present with data or schema)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
