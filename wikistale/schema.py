"""Fixed schemas of the derived tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of both stored staleness tables, in their stored order.
OUTDATED_SCHEMA = T.StructType(
    [
        T.StructField("pl_from_page_id", T.LongType()),
        T.StructField("pl_from_page_title", T.StringType()),
        T.StructField("pl_from_page_touched", T.StringType()),
        T.StructField("pl_page_id", T.LongType()),
        T.StructField("pl_page_title", T.StringType()),
        T.StructField("pl_page_touched", T.StringType()),
        T.StructField("page_touched_diff", T.DoubleType()),
        T.StructField("cat_id", T.LongType()),
        T.StructField("cat_title", T.StringType()),
        T.StructField("cat_pages", T.IntegerType()),
    ]
)
OUTDATED_COLUMNS = tuple(OUTDATED_SCHEMA.names)

OUTDATED_TABLE = "outdated_pages_in_top_category"
MOST_OUTDATED_TABLE = "most_outdated_page_in_top_category"


def conform_columns(schema: T.StructType) -> list[Column]:
    """``schema``'s columns by name, in order, cast to the declared types."""
    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, in order, cast to the declared types."""
    return df.select(*conform_columns(schema))


def conform_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename columns by position to ``schema``'s names and cast, as an insert-select does."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    return conform(df.toDF(*schema.names), schema)
