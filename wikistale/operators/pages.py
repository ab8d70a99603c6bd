"""Page-table reports: namespaces, touched stamps, titles and table checks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stamps import is_valid_stamp, stamp_epoch_seconds, stamp_to_timestamp
from ..functions.text import simple_lower, starts_with_literal

SNAPSHOT_STAMP = "20261101000000"


def namespace_summary(page: DataFrame) -> DataFrame:
    """Pages, redirects and total and mean size per namespace."""
    return (
        page.groupBy("page_namespace")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.count(F.when(F.col("page_is_redirect") == 1, True)).alias("redirects"),
            F.sum("page_len").cast("bigint").alias("total_len"),
        )
        .withColumn("avg_len", F.col("total_len") / F.col("pages"))
    )


def touched_rollup(page: DataFrame) -> DataFrame:
    """Pages by namespace and touched year, with namespace subtotals and a grand total.

    Pages with an invalid stamp count under a null year.  ``rollup`` computes
    all three levels in one aggregation; ``grouping_id`` tells a subtotal
    apart from a detail row whose year is null.
    """
    year = F.when(is_valid_stamp("page_touched"), F.substring("page_touched", 1, 4).cast("int"))
    rolled = (
        page.select("page_namespace", year.alias("touched_year"))
        .rollup("page_namespace", "touched_year")
        .agg(F.count(F.lit(1)).alias("pages"), F.grouping_id().alias("_gid"))
    )
    level = (
        F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "namespace").otherwise("total")
    )
    return rolled.select(level.alias("level"), "page_namespace", "touched_year", "pages")


def touched_by_month(page: DataFrame) -> DataFrame:
    """Pages per calendar month (``yyyy-MM``) of a valid touched stamp."""
    month = F.concat(F.substring("page_touched", 1, 4), F.lit("-"), F.substring("page_touched", 5, 2))
    return (
        page.where(is_valid_stamp("page_touched"))
        .groupBy(month.alias("month"))
        .agg(F.count(F.lit(1)).alias("pages"))
    )


def page_age_days(page: DataFrame, snapshot: str = SNAPSHOT_STAMP) -> DataFrame:
    """Each page's touched time and whole days elapsed at ``snapshot`` (floor; negative if later)."""
    snap = datetime.strptime(snapshot, "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)
    snap_seconds = int(snap.timestamp())
    elapsed = F.lit(snap_seconds) - stamp_epoch_seconds("page_touched")
    return page.select(
        "page_id",
        stamp_to_timestamp("page_touched").alias("touched_at"),
        F.floor(elapsed / 86400).cast("int").alias("age_days"),
    )


def page_stamp_validation(page: DataFrame, snapshot: str = SNAPSHOT_STAMP) -> DataFrame:
    """Pages whose stamp is null, malformed, not a real date-time, or after ``snapshot``."""
    s = F.col("page_touched")
    problem = (
        F.when(s.isNull(), "null")
        .when(~s.rlike(r"^[0-9]{14}\z"), "malformed")
        .when(~is_valid_stamp(s), "invalid")
        .when(s > F.lit(snapshot), "future")
    )
    return page.select("page_id", "page_touched", problem.alias("problem")).where(F.col("problem").isNotNull())


def case_collision_titles(page: DataFrame) -> DataFrame:
    """Titles in one namespace that differ only by letter case.

    Grouping is by the folded title, then only groups with two or more pages
    are kept; the title lists hold just those colliding pages.
    """
    keys = ["page_namespace", "folded_title"]
    folded = page.select("page_namespace", "page_title", simple_lower("page_title").alias("folded_title"))
    shared = folded.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    # Only colliding titles are gathered; the semi join leaves the rows
    # partitioned by the same keys, so the final grouping adds no shuffle.
    return (
        folded.join(shared, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.collect_list("page_title").alias("titles"))
        .select(
            "page_namespace",
            "folded_title",
            F.array_sort("titles").alias("titles"),
            F.col("n").cast("int").alias("n"),
        )
    )


def title_prefix_search(page: DataFrame, prefix: str, namespace: int = 0) -> DataFrame:
    """Pages in ``namespace`` whose title starts with ``prefix`` (pushed to the Parquet scan)."""
    return page.where((F.col("page_namespace") == namespace) & starts_with_literal("page_title", prefix)).select(
        "page_id", "page_title"
    )


# Reference SQL (DuckDB dialect) over a view named page.
_VALID = "COALESCE(regexp_full_match(page_touched, '[0-9]{14}') AND try_strptime(page_touched, '%Y%m%d%H%M%S') IS NOT NULL, false)"

NAMESPACE_SUMMARY_SQL = """
SELECT page_namespace, COUNT(*) AS pages, COUNT(*) FILTER (WHERE page_is_redirect = 1) AS redirects,
       CAST(SUM(page_len) AS BIGINT) AS total_len, SUM(page_len) / COUNT(*) AS avg_len
FROM page GROUP BY page_namespace
"""

TOUCHED_ROLLUP_SQL = f"""
WITH y AS (SELECT page_namespace, CASE WHEN {_VALID} THEN CAST(substr(page_touched, 1, 4) AS INTEGER) END AS touched_year
           FROM page)
SELECT 'detail' AS level, page_namespace, touched_year, COUNT(*) AS pages FROM y GROUP BY 2, 3
UNION ALL SELECT 'namespace', page_namespace, NULL, COUNT(*) FROM y GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, COUNT(*) FROM y
"""

TOUCHED_BY_MONTH_SQL = f"""
SELECT substr(page_touched, 1, 4) || '-' || substr(page_touched, 5, 2) AS month, COUNT(*) AS pages
FROM page WHERE {_VALID} GROUP BY 1
"""

PAGE_AGE_DAYS_SQL = f"""
SELECT page_id,
       CASE WHEN {_VALID} THEN strptime(page_touched, '%Y%m%d%H%M%S') END AS touched_at,
       CASE WHEN {_VALID} THEN CAST(floor((epoch(TIMESTAMP '2026-11-01 00:00:00')
            - epoch(strptime(page_touched, '%Y%m%d%H%M%S'))) / 86400) AS INTEGER) END AS age_days
FROM page
"""

PAGE_STAMP_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT page_id, page_touched,
         CASE WHEN page_touched IS NULL THEN 'null'
              WHEN NOT regexp_full_match(page_touched, '[0-9]{{14}}') THEN 'malformed'
              WHEN NOT {_VALID} THEN 'invalid'
              WHEN page_touched > '20261101000000' THEN 'future' END AS problem
  FROM page) WHERE problem IS NOT NULL
"""

CASE_COLLISION_TITLES_SQL = """
SELECT page_namespace, lower(page_title) AS folded_title, list_sort(list(page_title)) AS titles,
       CAST(COUNT(*) AS INTEGER) AS n
FROM page GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

TITLE_PREFIX_SEARCH_SQL = """
SELECT page_id, page_title FROM page WHERE page_namespace = 0 AND starts_with(page_title, 'List_of_')
"""
