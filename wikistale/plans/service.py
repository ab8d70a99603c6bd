"""The query service's data work: ad-hoc SQL, category lookups and record export."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import OUTDATED_COLUMNS


class QueryRejected(ValueError):
    """The text is not a single read-only query."""


_TRAILING = re.compile(r"[\s;]+$")


def select(spark: SparkSession, sql: object, args: dict | None = None) -> DataFrame:
    """Run one read-only query over the registered views and return its rows lazily.

    The text is wrapped in parentheses on lines of their own, so Spark's
    grammar accepts it only when it is a single query (CTEs and ORDER BY
    included); DDL, DML and several statements fail to parse and nothing
    runs.  This is a guard against mistakes, not a security boundary.
    """
    if not isinstance(sql, str):
        raise QueryRejected("Expecting String Input")
    text = _TRAILING.sub("", sql)
    if not text.strip():
        raise QueryRejected("Not a Select Statement")
    try:
        return spark.sql(f"(\n{text}\n)", args=args)
    except Exception as exc:
        name = type(exc).__name__
        if "Parse" in name or "PARSE_SYNTAX_ERROR" in str(exc):
            raise QueryRejected(f"Not a single query: {exc}") from exc
        raise


def outdated_by_category(most_outdated: DataFrame, title: str | None) -> DataFrame:
    """Stored most-outdated rows for one category title, matched byte for byte.

    The title is bound as a literal value; quotes in it are ordinary
    characters.  Null, empty or unknown titles give no rows.
    """
    if title is None:
        return most_outdated.where(F.lit(False))
    return most_outdated.where(F.col("cat_title") == F.lit(title))


def preview(df: DataFrame, n: int = 3) -> DataFrame:
    """Any ``n`` rows (the documented example call); each partition stops early."""
    return df.limit(n)


def json_record(columns: list[str] | tuple[str, ...] = OUTDATED_COLUMNS) -> Column:
    """One JSON object per row with every column, nulls written as JSON null."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def export_json_records(df: DataFrame, path: str | None = None) -> DataFrame:
    """The service's record format: a ``json`` column, optionally written as JSON Lines.

    Writing goes through Spark's JSON writer (one file per partition), so
    the export is distributed and nothing passes through the driver.
    """
    records = df.select(json_record(df.columns).alias("json"))
    if path is not None:
        # A folder that already exists is refused rather than replaced.
        df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return records
