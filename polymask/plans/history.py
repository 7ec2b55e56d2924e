"""Production alerts moved into the history table before pruning deletes them without a copy.

Both tables are published together. Each move writes the rows that enter the history and the
production table that remains into new folders, then adds one line to a manifest that names all
folders in force. Readers follow the latest line, so a move that stops at any point changes nothing,
and every alert is in exactly one of the tables.
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from polymask.operators.filters import expired_condition
from polymask.sources.tables import write_table

#: Columns of the history table: from the production table, and from the alert view.
FROM_PRODUCTION = {"classname": "class_name", "date": "view_date", "areatotalkm": "area_km", "county": "county", "uf": "uf", "publish_month": "publish_month"}
FROM_VIEW = {"quadrant": "quadrant", "orbitpoint": "orbitpoint", "lot": "lot", "sensor": "sensor", "satellite": "satellite",
             "areamunkm": "area_mun_km", "areauckm": "area_uc_km", "uc": "uc"}
COLUMNS = ["gid", "classname", "quadrant", "orbitpoint", "date", "date_audit", "lot", "sensor", "satellite", "areatotalkm", "areamunkm", "areauckm",
           "county", "uf", "uc", "publish_month"]
_LINE = "version int, production string, history array<string>"


@dataclasses.dataclass
class ProductionTables:
    """The production and history tables under one folder, as the latest manifest line names them."""

    spark: SparkSession
    root: str

    def _line(self):
        try:
            return self.spark.read.schema(_LINE).json(f"{self.root}/_manifest").filter("version IS NOT NULL").orderBy(F.desc("version"), "production").first()
        except AnalysisException:
            return None

    def _publish(self, version: int, production: str, history: list[str]) -> None:
        self.spark.createDataFrame([(version, production, history)], _LINE).coalesce(1).write.mode("append").json(f"{self.root}/_manifest")

    def start(self, production: DataFrame) -> ProductionTables:
        """Stores the first production table; the history is empty. Fails if there is one already."""
        if self._line():
            raise FileExistsError(f"{self.root} already holds production tables")
        name = f"production-{uuid.uuid4().hex[:12]}"
        write_table(production, f"{self.root}/{name}")
        self._publish(0, name, [])
        return self

    @property
    def production(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{self._line().production}")

    @property
    def history(self) -> DataFrame | None:
        """All rows moved so far, or None before the first move."""
        parts = self._line().history
        return self.spark.read.parquet(*[f"{self.root}/{part}" for part in parts]) if parts else None

    def move_to_history(self, alerts: DataFrame, cutoff) -> ProductionTables:
        """Moves the production rows dated on or before ``cutoff``, one per ``gid``, with what the
        alert view adds to them; rows without a date stay. What the history holds is kept, and an
        alert that it holds already is not added again."""
        line, run = self._line(), uuid.uuid4().hex[:12]
        production, history = self.production, self.history
        old = production.filter(expired_condition("view_date", cutoff)).dropDuplicates(["gid"])
        if history is not None:
            old = old.join(history.select("gid"), "gid", "left_anti")
        view = alerts.select(F.col("object_id").alias("gid"), *[F.col(c).alias("_" + name) for name, c in FROM_VIEW.items()])
        values = {**{name: F.col(c) for name, c in FROM_PRODUCTION.items()}, **{name: F.col("_" + name) for name in FROM_VIEW},
                  "gid": F.col("gid"), "date_audit": F.lit(None).cast("date")}
        write_table(old.join(view, "gid", "left").select(*[values[c].alias(c) for c in COLUMNS]), f"{self.root}/history-{run}")
        parts = [*line.history, f"history-{run}"]
        moved = self.spark.read.parquet(*[f"{self.root}/{part}" for part in parts]).select("gid")
        write_table(production.join(moved, "gid", "left_anti").select(production.columns), f"{self.root}/production-{run}")
        self._publish(line.version + 1, f"production-{run}", parts)
        return self
