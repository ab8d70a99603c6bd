"""Link-graph operators: resolving links to pages and link statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stamps import digit_score
from ..session import bounded_broadcast
from .skew import DEFAULT_BUCKETS, hot_key_sets, hot_keys, key_hash, salted_join


def resolve_links(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Attach each link's source page (by id) and target page (by namespace and title).

    Byte-for-byte equi-joins: case, accents and namespace must agree;
    redirects are not followed; links from unknown ids or to missing pages
    drop out; repeated link rows repeat.  Columns: pl_from, src_namespace,
    pl_namespace, pl_title, dst_page_id.

    The target join is the skew-prone one (a few hub titles take a large
    share of all links), so hot targets are salted across tasks.
    """
    src = page.select(F.col("page_id").alias("pl_from"), F.col("page_namespace").alias("src_namespace"))
    dst = page.select(
        F.col("page_id").alias("dst_page_id"),
        F.col("page_namespace").alias("dst_namespace"),
        F.col("page_title").alias("dst_title"),
    )
    links = pagelinks.select("pl_from", "pl_namespace", "pl_title")
    hot_sources, hot_targets = hot_key_sets(links, [["pl_from"], ["pl_namespace", "pl_title"]])
    with_src = _join_sources(links, src.withColumnRenamed("pl_from", "src_id"), hot_sources)
    return salted_join(
        with_src, dst, ["pl_namespace", "pl_title"], ["dst_namespace", "dst_title"], hot_targets
    ).select("pl_from", "src_namespace", "pl_namespace", "pl_title", "dst_page_id")


def _join_sources(links: DataFrame, sources: DataFrame, hot_sources: DataFrame) -> DataFrame:
    """Attach source-page columns (keyed by ``src_id``) to links, salting very active sources."""
    return salted_join(links, sources, ["pl_from"], ["src_id"], hot_sources).drop("src_id")


def _link_targets(pagelinks: DataFrame) -> DataFrame:
    """One row per link target (namespace, title) with its row count and distinct sources.

    All rows of a target are sent to one task, once, where its sources are
    counted.  The rows of hub titles, which hold a large share of all links, are
    spread over tasks by their sources, and their counts added up.
    """
    target = ["pl_namespace", "pl_title"]
    hot = hot_keys(pagelinks, target)
    salt = F.when(key_hash(target).isin(hot), F.pmod(F.xxhash64("pl_from"), F.lit(DEFAULT_BUCKETS))) if hot else F.lit(None)
    dealt = pagelinks.select(*target, "pl_from", salt.cast("int").alias("_salt")).repartition(*target, "_salt")
    return (
        dealt.groupBy(*target, "_salt", "pl_from").agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy(*target, "_salt").agg(F.sum("_rows").alias("links"), F.count("pl_from").alias("linking_pages"))
        .groupBy(*target).agg(F.sum("links").cast("bigint").alias("links"), F.sum("linking_pages").alias("linking_pages"))
    )


def _page_names(page: DataFrame) -> DataFrame:
    return page.select(F.col("page_namespace").alias("pl_namespace"), F.col("page_title").alias("pl_title"))


def outdated_links(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Every resolved link whose source page is older than its target, with its digit score."""
    src = page.select(F.col("page_id").alias("src_id"), F.col("page_touched").alias("src_touched")).where(
        F.col("src_touched").isNotNull()
    )
    dst = page.select(
        F.col("page_id").alias("pl_page_id"),
        F.col("page_namespace").alias("dst_namespace"),
        F.col("page_title").alias("dst_title"),
        F.col("page_touched").alias("dst_touched"),
    ).where(F.col("dst_touched").isNotNull())
    links = pagelinks.select("pl_from", "pl_namespace", "pl_title")
    hot_sources, hot_targets = hot_key_sets(links, [["pl_from"], ["pl_namespace", "pl_title"]])
    joined = salted_join(
        _join_sources(links, src, hot_sources),
        dst,
        ["pl_namespace", "pl_title"],
        ["dst_namespace", "dst_title"],
        hot_targets,
        extra=F.col("src_touched") < F.col("dst_touched"),
    )
    return joined.select(
        "pl_from", "pl_page_id", digit_score("src_touched", "dst_touched").alias("page_touched_diff")
    ).where(F.col("page_touched_diff").isNotNull())


def wanted_pages(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Red links: targets naming no page, with link rows and distinct linking ids."""
    targets = _link_targets(pagelinks)
    return targets.join(_page_names(page), ["pl_namespace", "pl_title"], "left_anti").select(
        "pl_namespace", "pl_title", "links", "linking_pages"
    )


def most_linked_titles(page: DataFrame, pagelinks: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` targets with most distinct linking pages, flagged if the target exists."""
    order = [F.desc("linking_pages"), F.asc("pl_namespace"), F.asc("pl_title")]
    head = _link_targets(pagelinks).orderBy(*order).limit(n)
    existing = _page_names(page).join(
        bounded_broadcast(head.select("pl_namespace", "pl_title"), n), ["pl_namespace", "pl_title"], "left_semi"
    ).withColumn("target_exists", F.lit(True))
    return head.join(existing.distinct(), ["pl_namespace", "pl_title"], "left").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "pl_namespace",
        "pl_title",
        "linking_pages",
        F.coalesce("target_exists", F.lit(False)).alias("target_exists"),
    )


def namespace_link_matrix(pagelinks: DataFrame) -> DataFrame:
    """Links and distinct linking ids per (source namespace, target namespace)."""
    return (
        pagelinks.groupBy("pl_from_namespace", "pl_namespace", "pl_from")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("pl_from_namespace", "pl_namespace")
        .agg(F.sum("_rows").cast("bigint").alias("links"), F.count("pl_from").alias("sources"))
    )


def repeated_link_rows(pagelinks: DataFrame) -> DataFrame:
    """Link rows present more than once, with their number of copies."""
    cols = ["pl_from", "pl_namespace", "pl_title", "pl_from_namespace"]
    return pagelinks.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def referenced_titles(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Every (namespace, title) that is a page name or a link target, and which it is."""
    names = page.select(
        F.col("page_namespace").alias("namespace"), F.col("page_title").alias("title"),
        F.lit(True).alias("has_page"), F.lit(False).alias("linked"),
    )
    targets = pagelinks.select(
        F.col("pl_namespace").alias("namespace"), F.col("pl_title").alias("title"),
        F.lit(False).alias("has_page"), F.lit(True).alias("linked"),
    )
    return names.unionByName(targets).groupBy("namespace", "title").agg(
        F.max("has_page").alias("has_page"), F.max("linked").alias("linked")
    )


def link_degree(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Distinct targets each page links to and distinct ids linking to it.

    Both degrees come from one scan: distinct (source, target) pairs are
    counted per source and per target in a single grouping-sets
    aggregation, then attached to the pages.
    """
    keys = ["pl_from", "pl_namespace", "pl_title"]
    pairs = pagelinks.select(*keys).distinct()
    counts = pairs.groupingSets([["pl_from"], ["pl_namespace", "pl_title"]], *keys).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_set")
    )
    # grouping_id sets a bit for each key left out: 0b011 groups by source, 0b100 by target.
    out_deg = counts.where(F.col("_set") == 3).select(F.col("pl_from").alias("page_id"), F.col("n").alias("out_links"))
    in_deg = counts.where(F.col("_set") == 4).select("pl_namespace", "pl_title", F.col("n").alias("in_links"))
    pages = page.select(
        "page_id", F.col("page_namespace").alias("pl_namespace"), F.col("page_title").alias("pl_title")
    )
    return (
        pages.join(out_deg, "page_id", "left")
        .join(in_deg, ["pl_namespace", "pl_title"], "left")
        .select(
            "page_id",
            F.coalesce("out_links", F.lit(0)).cast("bigint").alias("out_links"),
            F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links"),
        )
    )


def orphan_pages(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Articles (namespace 0, not redirects) that no other existing page links to.

    Links are first reduced to one row per target title holding the smallest
    and largest existing source id; a title is linked from some *other* page
    exactly when either differs from the page's own id.  That keeps hub
    titles from skewing the final anti join.
    """
    ids = page.select(F.col("page_id").alias("pl_from")).distinct()
    # Distinct (title, source) pairs first, so a source with a huge number of
    # link rows is already reduced before the existence check on its id.
    pairs = pagelinks.where(F.col("pl_namespace") == 0).select("pl_from", "pl_title").distinct()
    sources = (
        pairs.join(ids, "pl_from", "left_semi")
        .groupBy("pl_title")
        .agg(F.min("pl_from").alias("lo"), F.max("pl_from").alias("hi"))
    )
    articles = page.where((F.col("page_namespace") == 0) & (F.col("page_is_redirect") == 0)).select(
        "page_id", "page_title"
    )
    cond = (articles.page_title == sources.pl_title) & (
        (sources.lo != articles.page_id) | (sources.hi != articles.page_id)
    )
    return articles.join(sources, cond, "left_anti")


def misdirected_links(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Red links whose title exists as a page in other namespaces."""
    red = wanted_pages(page, pagelinks).select("pl_namespace", "pl_title", "links")
    # Few titles are red links, so only their namespaces are gathered; a title's are bounded by the number of namespaces.
    spaces = page.select(F.col("page_title").alias("pl_title"), "page_namespace")
    return red.join(spaces, "pl_title").groupBy("pl_namespace", "pl_title", "links").agg(
        F.array_sort(F.collect_set("page_namespace")).alias("other_namespaces")
    ).select("pl_namespace", "pl_title", "other_namespaces", "links")


def approx_heavy_link_targets(pagelinks: DataFrame, share: float = 0.01) -> DataFrame:
    """Targets holding at least ``share`` of all link rows, with their counts.

    Counts come from a map-side-combined aggregation, so hub targets are
    reduced before the shuffle; the threshold is a scalar subquery over the
    total row count, evaluated once by the planner.
    """
    total = pagelinks.select(F.count(F.lit(1))).scalar()
    counts = pagelinks.groupBy("pl_namespace", "pl_title").agg(F.count(F.lit(1)).alias("approx_links"))
    return counts.where(F.col("approx_links") >= total * F.lit(share))


# Reference SQL (DuckDB dialect) over views named after the base tables.
RESOLVE_LINKS_SQL = """
SELECT pl.pl_from, src.page_namespace AS src_namespace, pl.pl_namespace, pl.pl_title, dst.page_id AS dst_page_id
FROM pagelinks pl
JOIN page src ON src.page_id = pl.pl_from
JOIN page dst ON dst.page_namespace = pl.pl_namespace AND dst.page_title = pl.pl_title
"""

OUTDATED_LINKS_SQL = """
SELECT pl.pl_from, dst.page_id AS pl_page_id,
       CAST(src.page_touched AS DOUBLE) - CAST(dst.page_touched AS DOUBLE) AS page_touched_diff
FROM pagelinks pl
JOIN page src ON src.page_id = pl.pl_from
JOIN page dst ON dst.page_namespace = pl.pl_namespace AND dst.page_title = pl.pl_title
WHERE src.page_touched < dst.page_touched
  AND regexp_matches(src.page_touched, '^-?[0-9]+(\\.[0-9]+)?$')
  AND regexp_matches(dst.page_touched, '^-?[0-9]+(\\.[0-9]+)?$')
"""

WANTED_PAGES_SQL = """
SELECT pl_namespace, pl_title, COUNT(*) AS links, COUNT(DISTINCT pl_from) AS linking_pages
FROM pagelinks pl
WHERE NOT EXISTS (SELECT 1 FROM page p WHERE p.page_namespace = pl.pl_namespace AND p.page_title = pl.pl_title)
GROUP BY pl_namespace, pl_title
"""

MOST_LINKED_TITLES_SQL = """
WITH t AS (SELECT pl_namespace, pl_title, COUNT(DISTINCT pl_from) AS linking_pages FROM pagelinks GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY linking_pages DESC, pl_namespace, pl_title) AS INTEGER) AS rank,
       pl_namespace, pl_title, linking_pages,
       EXISTS (SELECT 1 FROM page p WHERE p.page_namespace = t.pl_namespace AND p.page_title = t.pl_title)
         AS target_exists
FROM t ORDER BY linking_pages DESC, pl_namespace, pl_title LIMIT 100
"""

NAMESPACE_LINK_MATRIX_SQL = """
SELECT pl_from_namespace, pl_namespace, COUNT(*) AS links, COUNT(DISTINCT pl_from) AS sources
FROM pagelinks GROUP BY 1, 2
"""

REPEATED_LINK_ROWS_SQL = """
SELECT pl_from, pl_namespace, pl_title, pl_from_namespace, COUNT(*) AS copies
FROM pagelinks GROUP BY 1, 2, 3, 4 HAVING COUNT(*) >= 2
"""

REFERENCED_TITLES_SQL = """
WITH n AS (SELECT page_namespace AS namespace, page_title AS title, true AS has_page, false AS linked FROM page
           UNION ALL
           SELECT pl_namespace, pl_title, false, true FROM pagelinks)
SELECT namespace, title, bool_or(has_page) AS has_page, bool_or(linked) AS linked FROM n GROUP BY 1, 2
"""

LINK_DEGREE_SQL = """
WITH d AS (SELECT DISTINCT pl_from, pl_namespace, pl_title FROM pagelinks)
SELECT p.page_id,
       (SELECT COUNT(*) FROM d WHERE d.pl_from = p.page_id) AS out_links,
       (SELECT COUNT(*) FROM d WHERE d.pl_namespace = p.page_namespace AND d.pl_title = p.page_title) AS in_links
FROM page p
"""

ORPHAN_PAGES_SQL = """
SELECT p.page_id, p.page_title FROM page p
WHERE p.page_namespace = 0 AND p.page_is_redirect = 0
  AND NOT EXISTS (
    SELECT 1 FROM pagelinks pl JOIN page s ON s.page_id = pl.pl_from
    WHERE pl.pl_namespace = p.page_namespace AND pl.pl_title = p.page_title AND pl.pl_from <> p.page_id)
"""

MISDIRECTED_LINKS_SQL = """
WITH red AS (
  SELECT pl_namespace, pl_title, COUNT(*) AS links FROM pagelinks pl
  WHERE NOT EXISTS (SELECT 1 FROM page p WHERE p.page_namespace = pl.pl_namespace AND p.page_title = pl.pl_title)
  GROUP BY 1, 2)
SELECT red.pl_namespace, red.pl_title, list_sort(list_distinct(list(p.page_namespace))) AS other_namespaces, red.links
FROM red JOIN page p ON p.page_title = red.pl_title
GROUP BY red.pl_namespace, red.pl_title, red.links
"""
