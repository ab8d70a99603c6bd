"""A folder of published tables with an all-or-nothing switch.

Each run writes its tables under ``{root}/snapshots/{run_id}/{name}``.  Only
when every write has succeeded does it append one small catalog file naming
all of them; readers resolve a table name through the newest catalog entry.
A failed or stopped run therefore leaves the previously published tables
readable, and a re-run writes a fresh snapshot instead of appending to or
replacing an old one.  Everything goes through Spark's writers, so the root can be any shared
file system the cluster uses.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_run_id

_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("published_at", T.StringType()),
    ]
)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def catalog_path(self) -> str:
        return f"{self.root}/catalog"

    def snapshot_path(self, run_id: str, name: str) -> str:
        return f"{self.root}/snapshots/{run_id}/{name}"

    def stage(self, run_id: str, name: str, df: DataFrame) -> str:
        """Write ``df`` into this run's snapshot folder.

        Run ids are fresh for every attempt, so the folder is new; an existing
        one is refused rather than replaced, and nothing published is touched.
        """
        path = self.snapshot_path(run_id, name)
        df.write.mode("errorifexists").parquet(path)
        return path

    def publish(self, run_id: str, paths: dict[str, str]) -> None:
        """Switch every named table to its staged path in one catalog file."""
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        rows = [(name, path, run_id, now) for name, path in sorted(paths.items())]
        (
            self.spark.createDataFrame(rows, _CATALOG_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .json(self.catalog_path)
        )

    def write_tables(self, tables: dict[str, DataFrame], run_id: str | None = None) -> dict[str, str]:
        """Stage every table, then publish them together."""
        run_id = run_id or new_run_id()
        paths = {name: self.stage(run_id, name, df) for name, df in tables.items()}
        self.publish(run_id, paths)
        return paths

    def published(self) -> dict[str, str]:
        """Current path of every published table (one small row per table)."""
        try:
            catalog = self.spark.read.schema(_CATALOG_SCHEMA).json(self.catalog_path)
            latest = catalog.groupBy("table_name").agg(
                F.max_by("path", F.struct("published_at", "run_id")).alias("path")
            )
            return {r["table_name"]: r["path"] for r in latest.collect()}
        except Exception as exc:  # no catalog yet
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return {}
            raise

    def path(self, name: str) -> str:
        paths = self.published()
        if name not in paths:
            raise KeyError(f"table {name!r} has not been published under {self.root}")
        return paths[name]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
