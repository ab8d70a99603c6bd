"""Category operators: the top-k cut, memberships, the subcategory graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import bounded_broadcast
from .skew import hot_keys, salted_join

DEFAULT_K = 10


def top_categories(category: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` categories with the largest stored ``cat_pages``; ties go to the smaller id.

    The stored counter is used as it is, even when zero or negative.  The cut
    is a ``TakeOrderedAndProject`` (a per-partition top-k merged once), so the
    category table is never sorted as a whole.  Columns: rank, cat_id,
    cat_title, cat_pages.
    """
    order = [F.desc("cat_pages"), F.asc("cat_id")]
    top = category.select("cat_id", "cat_title", "cat_pages").orderBy(*order).limit(k)
    # The window sees at most k rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cat_id",
        "cat_title",
        "cat_pages",
    )


def category_members(categorylinks: DataFrame, categories: DataFrame, max_categories: int | None = None) -> DataFrame:
    """Memberships (``cl_from``) in the given categories, matched by exact title.

    Repeated ``categorylinks`` rows are kept.  When ``max_categories`` bounds
    the category side (a top-k cut), it is broadcast and the membership scan
    needs no shuffle; otherwise the planner chooses.  Columns: cl_from,
    cat_id, cat_title, cat_pages.
    """
    cats = categories.select("cat_id", "cat_title", "cat_pages")
    links = categorylinks.select("cl_from", "cl_to")
    if max_categories is not None:
        joined = links.join(bounded_broadcast(cats, max_categories), links.cl_to == cats.cat_title, "inner")
    else:
        # Unbounded category side: a shuffle join, with very large categories salted.
        joined = salted_join(links, cats, ["cl_to"], ["cat_title"], hot_keys(links, ["cl_to"]))
    return joined.select("cl_from", "cat_id", "cat_title", "cat_pages")


def top_category_members(page: DataFrame, categorylinks: DataFrame, category: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Memberships of the top-k categories with a flag telling whether the member page exists."""
    members = category_members(categorylinks, top_categories(category, k), k)
    ids = page.select(F.col("page_id").alias("cl_from")).where(F.col("cl_from").isNotNull())
    exists = ids.join(members.select("cl_from").distinct(), "cl_from", "left_semi").withColumn(
        "member_exists", F.lit(True)
    )
    return members.join(exists, "cl_from", "left").select(
        "cl_from", "cat_id", "cat_title", "cat_pages", F.coalesce("member_exists", F.lit(False)).alias("member_exists")
    )


def uncategorized_pages(page: DataFrame, categorylinks: DataFrame) -> DataFrame:
    """Articles (namespace 0, not redirects) with no membership row at all."""
    articles = page.where((F.col("page_namespace") == 0) & (F.col("page_is_redirect") == 0)).select(
        "page_id", "page_title"
    )
    members = categorylinks.select(F.col("cl_from").alias("page_id")).distinct()
    return articles.join(members, "page_id", "left_anti")


def _member_counts(categorylinks: DataFrame) -> DataFrame:
    """Per ``cl_to``: distinct member ids and membership rows (two-level, skew-safe)."""
    return (
        categorylinks.groupBy("cl_to", "cl_from")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("cl_to")
        .agg(F.count("cl_from").alias("members"), F.sum("_rows").cast("bigint").alias("link_rows"))
    )


def wanted_categories(categorylinks: DataFrame, category: DataFrame) -> DataFrame:
    """Category titles used by memberships that have no category row."""
    titles = category.select(F.col("cat_title").alias("cl_to"))
    return _member_counts(categorylinks).join(titles, "cl_to", "left_anti")


def category_count_drift(categorylinks: DataFrame, category: DataFrame) -> DataFrame:
    """Stored ``cat_pages`` against the real number of distinct members."""
    counts = _member_counts(categorylinks).select(F.col("cl_to").alias("cat_title"), "members")
    actual = F.coalesce("members", F.lit(0)).cast("bigint")
    return category.select("cat_id", "cat_title", "cat_pages").join(counts, "cat_title", "left").select(
        "cat_id", "cat_title", "cat_pages", actual.alias("actual_members"),
        (F.col("cat_pages").cast("bigint") - actual).alias("drift"),
    )


def category_member_overlap(categorylinks: DataFrame, category: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Distinct shared members for each pair of top categories that share any.

    Each member page is reduced to the sorted set of its top categories
    (at most ``k`` ids), pages are counted per distinct set, and only then
    are the category pairs of each distinct set expanded.  The pair rows are
    bounded by the number of distinct sets times k(k-1)/2, independent of how
    many pages share a set.
    """
    members = category_members(categorylinks, top_categories(category, k), k).select("cl_from", "cat_id")
    sets = (
        members.groupBy("cl_from")
        .agg(F.array_sort(F.collect_set("cat_id")).alias("cats"))
        .where(F.size("cats") >= 2)
        .groupBy("cats")
        .agg(F.count(F.lit(1)).alias("pages"))
    )
    pairs = F.flatten(
        F.transform(
            "cats",
            lambda a: F.transform(
                F.filter("cats", lambda b: b > a), lambda b: F.struct(a.alias("cat_id_a"), b.alias("cat_id_b"))
            ),
        )
    )
    return (
        sets.select(F.explode(pairs).alias("p"), "pages")
        .groupBy(F.col("p.cat_id_a").alias("cat_id_a"), F.col("p.cat_id_b").alias("cat_id_b"))
        .agg(F.sum("pages").cast("bigint").alias("shared"))
    )


def membership_additions_by_month(categorylinks: DataFrame, category: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Distinct members added per top category and month of ``cl_timestamp``."""
    top = bounded_broadcast(top_categories(category, k).select("cat_id", "cat_title"), k)
    links = categorylinks.select("cl_from", "cl_to", F.date_format("cl_timestamp", "yyyy-MM").alias("month"))
    return (
        links.join(top, links.cl_to == top.cat_title, "inner")
        .where(F.col("month").isNotNull())
        .groupBy("cat_id", "month", "cl_from")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("cat_id", "month")
        .agg(F.count("cl_from").alias("additions"))
    )


def category_tree_edges(page: DataFrame, categorylinks: DataFrame) -> DataFrame:
    """Subcategory edges: a category page (namespace 14) filed under a category title."""
    cat_pages = page.where(F.col("page_namespace") == 14).select(
        F.col("page_id").alias("cl_from"), F.col("page_title").alias("child_title")
    )
    return (
        categorylinks.select("cl_from", F.col("cl_to").alias("parent_title"))
        .join(cat_pages, "cl_from", "inner")
        .select("parent_title", "child_title")
        .distinct()
    )


# Reference SQL (DuckDB dialect) over views named after the base tables.
_TOP10 = "(SELECT cat_id, cat_title, cat_pages FROM category ORDER BY cat_pages DESC, cat_id LIMIT 10)"

TOP_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cat_pages DESC, cat_id) AS INTEGER) AS rank, cat_id, cat_title, cat_pages
FROM category ORDER BY cat_pages DESC, cat_id LIMIT 10
"""

TOP_CATEGORY_MEMBERS_SQL = f"""
SELECT cl.cl_from, t.cat_id, t.cat_title, t.cat_pages,
       EXISTS (SELECT 1 FROM page p WHERE p.page_id = cl.cl_from) AS member_exists
FROM categorylinks cl JOIN {_TOP10} t ON cl.cl_to = t.cat_title
"""

UNCATEGORIZED_PAGES_SQL = """
SELECT page_id, page_title FROM page
WHERE page_namespace = 0 AND page_is_redirect = 0
  AND NOT EXISTS (SELECT 1 FROM categorylinks cl WHERE cl.cl_from = page.page_id)
"""

WANTED_CATEGORIES_SQL = """
SELECT cl_to, COUNT(DISTINCT cl_from) AS members, COUNT(*) AS link_rows
FROM categorylinks WHERE cl_to NOT IN (SELECT cat_title FROM category) GROUP BY cl_to
"""

CATEGORY_COUNT_DRIFT_SQL = """
SELECT c.cat_id, c.cat_title, c.cat_pages, COALESCE(m.n, 0) AS actual_members,
       CAST(c.cat_pages AS BIGINT) - COALESCE(m.n, 0) AS drift
FROM category c LEFT JOIN (SELECT cl_to, COUNT(DISTINCT cl_from) AS n FROM categorylinks GROUP BY cl_to) m
  ON m.cl_to = c.cat_title
"""

CATEGORY_MEMBER_OVERLAP_SQL = f"""
WITH m AS (SELECT DISTINCT cl.cl_from, t.cat_id FROM categorylinks cl JOIN {_TOP10} t ON cl.cl_to = t.cat_title)
SELECT a.cat_id AS cat_id_a, b.cat_id AS cat_id_b, COUNT(*) AS shared
FROM m a JOIN m b ON a.cl_from = b.cl_from AND a.cat_id < b.cat_id
GROUP BY a.cat_id, b.cat_id
"""

MEMBERSHIP_ADDITIONS_BY_MONTH_SQL = f"""
SELECT t.cat_id, strftime(cl.cl_timestamp, '%Y-%m') AS month, COUNT(DISTINCT cl.cl_from) AS additions
FROM categorylinks cl JOIN {_TOP10} t ON cl.cl_to = t.cat_title
WHERE cl.cl_timestamp IS NOT NULL
GROUP BY 1, 2
"""

CATEGORY_TREE_EDGES_SQL = """
SELECT DISTINCT cl.cl_to AS parent_title, p.page_title AS child_title
FROM categorylinks cl JOIN page p ON p.page_id = cl.cl_from AND p.page_namespace = 14
"""
