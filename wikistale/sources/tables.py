"""Base tables as lazy DataFrames over Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

WIKI_TABLES = ("page", "pagelinks", "categorylinks", "category")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table stored as ``{location}/{name}.parquet`` (file or folder)."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class WikiTables:
    """The four base tables of one wiki.  Columns are pruned by each query."""

    page: DataFrame
    pagelinks: DataFrame
    categorylinks: DataFrame
    category: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "WikiTables":
        return cls(*(read_table(spark, location, name) for name in WIKI_TABLES))

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: dict[str, str]) -> "WikiTables":
        """Read the tables from explicit paths, for example a published snapshot."""
        return cls(*(spark.read.parquet(paths[name]) for name in WIKI_TABLES))

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WIKI_TABLES}

    def register_views(self) -> None:
        """Expose the tables to Spark SQL under their own names."""
        for name, df in self.as_dict().items():
            df.createOrReplaceTempView(name)
