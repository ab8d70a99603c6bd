"""Intermediate tables of the text operators, written once under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_run_id, work_root


def new_folder(spark, name: str) -> str:
    """A path for one run's own files, in the folder that driver and executors share."""
    return f"{work_root(spark)}/llm/{name}/{new_run_id()}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and go on from the written rows.

    Later steps then read files instead of computing the rows again, also
    after an executor is lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
