"""Validation of the loaded base tables before anything is derived from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stamps import is_valid_stamp


def _violations(table: str, counts: DataFrame, checks: list[str]) -> DataFrame:
    """Turn one single-row aggregate with a column per check into (table, check, count) rows."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in checks)
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(checks)}, {pairs}) AS (check_name, violations)"),
    )


def base_table_checks(
    page: DataFrame, pagelinks: DataFrame, categorylinks: DataFrame, category: DataFrame
) -> DataFrame:
    """Count violations of the rules the staleness job silently relies on.

    One row per (table, check), always present, zero when clean.  Each link
    table is shuffled once by its whole row (copies per distinct row); the
    duplicate count and the membership checks (anti joins on one row per key)
    all start from that, so nothing is gathered on one task and each table is
    scanned once.
    """
    page_ids = page.select(F.col("page_id").alias("_id")).where(F.col("_id").isNotNull())
    page_counts = page.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("page_id").isNull(), True)).alias("null_page_id"),
        F.count_distinct("page_id").alias("ids"),
        F.count_distinct(F.struct("page_namespace", "page_title")).alias("names"),
        F.count(F.when(~is_valid_stamp("page_touched"), True)).alias("bad_stamp"),
    ).select(
        "null_page_id",
        (F.col("rows") - F.col("ids")).alias("repeated_page_id"),
        (F.col("rows") - F.col("names")).alias("repeated_name"),
        "bad_stamp",
    )

    def row_counts(df: DataFrame) -> DataFrame:
        """Each distinct row with its number of copies: the one shuffle a table's checks share."""
        return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))

    def repeated_rows(table: str, rows: DataFrame) -> DataFrame:
        counts = rows.agg((F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).alias("repeated_row"))
        return _violations(table, counts, ["repeated_row"])

    def unknown(table: str, check: str, rows: DataFrame, key: str, other: DataFrame) -> DataFrame:
        # Rows are counted per key first, so a key holding many rows is one row in the anti join.
        per_key = rows.groupBy(key).agg(F.sum("_n").alias("_n"))
        missing = per_key.join(other.distinct(), per_key[key] == other["_id"], "left_anti")
        counts = missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias(check))
        return _violations(table, counts, [check])

    link_rows = row_counts(pagelinks)
    member_rows = row_counts(categorylinks)
    titles = category.select(F.col("cat_title").alias("_id"))
    cat_counts = category.agg(
        (F.count(F.lit(1)) - F.count_distinct("cat_title")).alias("repeated_title"),
        F.count(F.when(F.col("cat_pages") < 0, True)).alias("negative_counter"),
    )
    parts = [
        _violations("page", page_counts, ["null_page_id", "repeated_page_id", "repeated_name", "bad_stamp"]),
        repeated_rows("pagelinks", link_rows),
        unknown("pagelinks", "unknown_source", link_rows, "pl_from", page_ids),
        repeated_rows("categorylinks", member_rows),
        unknown("categorylinks", "unknown_member", member_rows, "cl_from", page_ids),
        unknown("categorylinks", "unknown_category", member_rows, "cl_to", titles),
        _violations("category", cat_counts, ["repeated_title", "negative_counter"]),
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) over views named after the base tables.
BASE_TABLE_CHECKS_SQL = """
SELECT 'page' AS table_name, 'null_page_id' AS check_name, COUNT(*) FILTER (WHERE page_id IS NULL) AS violations FROM page
UNION ALL SELECT 'page', 'repeated_page_id', COUNT(*) - COUNT(DISTINCT page_id) FROM page
UNION ALL SELECT 'page', 'repeated_name', COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT page_namespace, page_title FROM page)) FROM page
UNION ALL SELECT 'page', 'bad_stamp', COUNT(*) FILTER (WHERE NOT COALESCE(regexp_full_match(page_touched, '[0-9]{14}')
    AND try_strptime(page_touched, '%Y%m%d%H%M%S') IS NOT NULL, false)) FROM page
UNION ALL SELECT 'pagelinks', 'repeated_row', COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM pagelinks)) FROM pagelinks
UNION ALL SELECT 'pagelinks', 'unknown_source', COUNT(*) FROM pagelinks WHERE pl_from NOT IN (SELECT page_id FROM page WHERE page_id IS NOT NULL)
UNION ALL SELECT 'categorylinks', 'repeated_row', COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categorylinks)) FROM categorylinks
UNION ALL SELECT 'categorylinks', 'unknown_member', COUNT(*) FROM categorylinks WHERE cl_from NOT IN (SELECT page_id FROM page WHERE page_id IS NOT NULL)
UNION ALL SELECT 'categorylinks', 'unknown_category', COUNT(*) FROM categorylinks WHERE cl_to NOT IN (SELECT cat_title FROM category WHERE cat_title IS NOT NULL)
UNION ALL SELECT 'category', 'repeated_title', COUNT(*) - COUNT(DISTINCT cat_title) FROM category
UNION ALL SELECT 'category', 'negative_counter', COUNT(*) FILTER (WHERE cat_pages < 0) FROM category
"""
