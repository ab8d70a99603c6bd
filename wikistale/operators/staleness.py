"""Staleness: links from a page to a page touched more recently.

A link row is *outdated* when its source page's touched stamp sorts before
its target's (as byte strings).  Its score is the source stamp minus the
target stamp, so the most outdated rows have the lowest (most negative)
score.  The default ``digits`` metric reads stamps as plain numbers, which
is the historical definition; ``seconds`` measures real elapsed time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stamps import score_function
from ..schema import OUTDATED_SCHEMA, conform_columns
from ..session import bounded_broadcast
from .categories import DEFAULT_K, category_members, top_categories
from .skew import hot_key_sets, salted_join


def link_targets(page: DataFrame) -> DataFrame:
    """Pages as link targets: the name that a link gives (dst_namespace, dst_title) and the columns of the page it means."""
    return page.select(
        F.col("page_namespace").alias("dst_namespace"),
        F.col("page_title").alias("dst_title"),
        F.col("page_id").alias("pl_page_id"),
        F.col("page_title").alias("pl_page_title"),
        F.col("page_touched").alias("pl_page_touched"),
    ).where(F.col("pl_page_touched").isNotNull())


def score_member_links(
    members: DataFrame, page: DataFrame, pagelinks: DataFrame, metric: str = "digits", targets: DataFrame | None = None
) -> DataFrame:
    """Outdated links from member pages, one row per (membership, link row, target).

    ``members`` carries cl_from, cat_id, cat_title, cat_pages (a bag).  The
    plan narrows work before touching the link table: only pages that are
    members of some category become sources, each link is resolved and
    scored once, and only then multiplied by the source's memberships.
    Every join on a link column is salted for its hot keys: hub targets in
    the target join, and sources with a very large out-degree in the two
    joins on the source id.

    ``targets`` may replace :func:`link_targets`, to give names to other pages;
    columns that it has besides are added to the result.
    """
    score = score_function(metric)
    member_ids = members.select(F.col("cl_from").alias("pl_from_page_id")).distinct()
    src = page.select(
        F.col("page_id").alias("pl_from_page_id"),
        F.col("page_title").alias("pl_from_page_title"),
        F.col("page_touched").alias("pl_from_page_touched"),
    ).where(F.col("pl_from_page_touched").isNotNull())
    src = src.join(member_ids, "pl_from_page_id", "left_semi")

    dst = link_targets(page) if targets is None else targets
    further = [c for c in dst.columns if c not in OUTDATED_SCHEMA.names and not c.startswith("dst_")]

    links = pagelinks.select("pl_from", "pl_namespace", "pl_title")
    hot_sources, hot_targets = hot_key_sets(links, [["pl_from"], ["pl_namespace", "pl_title"]])
    from_members = salted_join(links, src, ["pl_from"], ["pl_from_page_id"], hot_sources).drop("pl_from")
    outdated = (
        salted_join(
            from_members,
            dst,
            ["pl_namespace", "pl_title"],
            ["dst_namespace", "dst_title"],
            hot_targets,
            extra=F.col("pl_from_page_touched") < F.col("pl_page_touched"),
        )
        .withColumn("page_touched_diff", score("pl_from_page_touched", "pl_page_touched"))
        .where(F.col("page_touched_diff").isNotNull())
        .drop("pl_namespace", "pl_title", "dst_namespace", "dst_title")
    )
    joined = salted_join(
        outdated,
        members,
        ["pl_from_page_id"],
        ["cl_from"],
        hot_sources,
    )
    return joined.select(*conform_columns(OUTDATED_SCHEMA), *further)


def outdated_pages(
    page: DataFrame,
    pagelinks: DataFrame,
    categorylinks: DataFrame,
    category: DataFrame,
    k: int = DEFAULT_K,
    metric: str = "digits",
) -> DataFrame:
    """Every link from a member page of a top-k category to a newer page, scored.

    Nothing is deduplicated: repeated memberships or link rows repeat output
    rows.  Top categories are chosen from the stored counter before any join.
    """
    members = category_members(categorylinks, top_categories(category, k), k)
    return score_member_links(members, page, pagelinks, metric)


def group_min(df: DataFrame, key: str, score: str) -> DataFrame:
    """Lowest ``score`` per ``key`` (partial aggregation before the shuffle)."""
    return df.groupBy(key).agg(F.min(score).alias("min_score"))


def argmin_with_ties(df: DataFrame, key: str, score: str) -> DataFrame:
    """Keep every row whose ``score`` equals its group's minimum; ties and repeats kept.

    ``rank() = 1`` over the group lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle: each input partition keeps only
    its own rows at its local minimum, so a group holding a large share of
    all rows sends only those tied candidates to its task, and the data is
    read once.  Rows with a null key or score are never a minimum.
    """
    w = Window.partitionBy(key).orderBy(F.col(score).asc())
    return (
        df.where(F.col(key).isNotNull() & F.col(score).isNotNull())
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def argmin_by_join(df: DataFrame, key: str, score: str, max_groups: int | None = None) -> DataFrame:
    """The same rows as :func:`argmin_with_ties`, as a grouped minimum joined back.

    The minimum is a partial aggregate (one row per group); with a proven
    bound on the number of groups it is broadcast into a semi join.  This
    form reads ``df`` twice.
    """
    mins = group_min(df, key, score).withColumnRenamed(key, "_min_key")
    if max_groups is not None:
        mins = bounded_broadcast(mins, max_groups)
    return df.join(mins, (df[key] == mins["_min_key"]) & (df[score] == mins["min_score"]), "left_semi")


def most_outdated_pages(outdated: DataFrame, max_categories: int | None = DEFAULT_K) -> DataFrame:
    """Per category, every outdated row at the category's lowest score.

    A category without outdated rows is absent and is not replaced.
    ``max_categories`` is kept for callers; the window form needs no bound.
    """
    return argmin_with_ties(outdated, "cat_id", "page_touched_diff")


def most_outdated_of_category(
    page: DataFrame, pagelinks: DataFrame, categorylinks: DataFrame, category: DataFrame, title: str | None, k: int = DEFAULT_K
) -> DataFrame:
    """The most outdated rows of one top-k category by exact title, without computing the others.

    The title is matched before any link is read.  A title that is null,
    unknown or not among the top k gives no rows.
    """
    one = top_categories(category, k).where(F.col("cat_title") == F.lit(title))
    members = category_members(categorylinks, one, k)
    return argmin_with_ties(score_member_links(members, page, pagelinks), "cat_id", "page_touched_diff")


def most_outdated_all_categories(
    page: DataFrame, pagelinks: DataFrame, categorylinks: DataFrame, category: DataFrame
) -> DataFrame:
    """The flagship answer with every category row counted as a top category.

    The category side is not bounded here, so its join and the minimums are
    left to the planner (broadcast only once their real size is known).
    """
    members = category_members(categorylinks, category)
    outdated = score_member_links(members, page, pagelinks)
    return argmin_with_ties(outdated, "cat_id", "page_touched_diff")


def category_min_score(outdated: DataFrame) -> DataFrame:
    """Per category present: lowest score, row count and rows at the lowest score.

    One pass in two aggregation levels: rows are first counted per
    (category, score), which spreads a large category over many tasks, then
    each category takes its total and the count at its smallest score.
    """
    per_score = outdated.groupBy("cat_id", "cat_title", "page_touched_diff").agg(F.count(F.lit(1)).alias("_n"))
    return per_score.groupBy("cat_id", "cat_title").agg(
        F.min("page_touched_diff").alias("min_score"),
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.min_by("_n", "page_touched_diff").cast("bigint").alias("n_at_min"),
    )


def category_staleness_summary(
    page: DataFrame,
    categorylinks: DataFrame,
    category: DataFrame,
    outdated: DataFrame,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Per top category: existing member pages, outdated rows and pages, worst score."""
    top = top_categories(category, k)
    members = category_members(categorylinks, top, k).select("cat_id", "cl_from")
    existing = members.join(
        page.select(F.col("page_id").alias("cl_from")), "cl_from", "left_semi"
    )
    # Two-level aggregations: group by (category, page) first, so one large
    # category is spread over many tasks before its per-category totals.
    member_counts = existing.distinct().groupBy("cat_id").agg(F.count("cl_from").alias("member_pages"))
    stale = (
        outdated.groupBy("cat_id", "pl_from_page_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("page_touched_diff").alias("score"))
        .groupBy("cat_id")
        .agg(
            F.sum("rows").alias("outdated_rows"),
            F.count("pl_from_page_id").alias("outdated_pages"),
            F.min("score").alias("min_score"),
        )
    )
    return (
        bounded_broadcast(top, k)
        .join(member_counts, "cat_id", "left")
        .join(stale, "cat_id", "left")
        .select(
            "cat_id",
            "cat_title",
            "cat_pages",
            F.coalesce("member_pages", F.lit(0)).cast("bigint").alias("member_pages"),
            F.coalesce("outdated_rows", F.lit(0)).cast("bigint").alias("outdated_rows"),
            F.coalesce("outdated_pages", F.lit(0)).cast("bigint").alias("outdated_pages"),
            "min_score",
        )
    )


def outdated_page_listing(outdated: DataFrame, n: int = 50, offset: int = 100) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + n`` of the outdated rows, most outdated first.

    A global top-(offset + n) cut (``TakeOrderedAndProject``): each partition
    keeps its own best ``offset + n`` rows and only those are merged, so the
    cost does not grow with a full sort of the table.
    """
    order = ["page_touched_diff", "cat_id", "pl_from_page_id", "pl_page_id"]
    head = outdated.orderBy(*order).limit(offset + n)
    numbered = head.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"), *outdated.columns
    )
    return numbered.where(F.col("position") > offset)


def stale_target_hubs(outdated: DataFrame, page: DataFrame, n: int = 20) -> DataFrame:
    """The newer pages that make the most distinct top-category pages outdated."""
    # Distinct (target, source) pairs first, then a partial-aggregated count,
    # so a hub target linked from a third of all pages is split across tasks.
    # Only ids are counted; the first n pages get their title and stamp at the end.
    per_target = (
        outdated.select("pl_page_id", "pl_from_page_id").distinct()
        .groupBy("pl_page_id")
        .agg(F.count("pl_from_page_id").alias("outdated_sources"))
    )
    order = [F.desc("outdated_sources"), F.asc("pl_page_id")]
    head = per_target.orderBy(*order).limit(n)
    ranked = head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "pl_page_id", "outdated_sources")
    return link_targets(page).join(bounded_broadcast(ranked, n), "pl_page_id").select(
        "rank",
        "pl_page_id",
        "pl_page_title",
        "pl_page_touched",
        "outdated_sources",
    ).orderBy("rank")


def approx_staleness_quantiles(outdated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: exact row count and approximate median and 90th percentile score.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``1 / accuracy``), merged across partitions, so a hot category never
    needs all its scores in one place.
    """
    return outdated.groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("page_touched_diff", [0.5, 0.9], accuracy).alias("_q"),
    ).select("cat_id", "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# Reference SQL (portable to DuckDB) for the default top-10 digit-score jobs,
# over views named page, pagelinks, categorylinks and category.
OUTDATED_PAGES_SQL = """
WITH top_cat AS (
  SELECT cat_id, cat_title, cat_pages FROM category ORDER BY cat_pages DESC, cat_id LIMIT 10
)
SELECT src.page_id AS pl_from_page_id, src.page_title AS pl_from_page_title,
       src.page_touched AS pl_from_page_touched,
       dst.page_id AS pl_page_id, dst.page_title AS pl_page_title, dst.page_touched AS pl_page_touched,
       CAST(src.page_touched AS DOUBLE) - CAST(dst.page_touched AS DOUBLE) AS page_touched_diff,
       top_cat.cat_id, top_cat.cat_title, top_cat.cat_pages
FROM top_cat
JOIN categorylinks cl ON cl.cl_to = top_cat.cat_title
JOIN page src ON src.page_id = cl.cl_from
JOIN pagelinks pl ON pl.pl_from = cl.cl_from
JOIN page dst ON dst.page_namespace = pl.pl_namespace AND dst.page_title = pl.pl_title
WHERE src.page_touched < dst.page_touched
  AND regexp_matches(src.page_touched, '^-?[0-9]+(\\.[0-9]+)?$')
  AND regexp_matches(dst.page_touched, '^-?[0-9]+(\\.[0-9]+)?$')
"""

MOST_OUTDATED_PAGES_SQL = f"""
WITH q1 AS ({OUTDATED_PAGES_SQL})
SELECT q1.* FROM q1
JOIN (SELECT cat_id, MIN(page_touched_diff) AS m FROM q1 GROUP BY cat_id) b
  ON q1.cat_id = b.cat_id AND q1.page_touched_diff = b.m
"""


def approx_distinct_linked_targets(
    page: DataFrame, pagelinks: DataFrame, categorylinks: DataFrame, category: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Per top category: estimated distinct existing pages its members link to.

    A HyperLogLog++ sketch per category (relative error about 1%) is merged
    across partitions, so a large category never needs its distinct targets
    in one place.  Categories whose members link nowhere get 0.
    """
    from .links import resolve_links

    top = top_categories(category, k)
    members = category_members(categorylinks, top, k).select("cl_from", "cat_id").distinct()
    member_ids = members.select(F.col("cl_from").alias("pl_from")).distinct()
    sources = pagelinks.join(member_ids, "pl_from", "left_semi")
    # Distinct (source, target) pairs: a source's repeated links collapse
    # before the per-category expansion.
    resolved = resolve_links(page, sources).select("pl_from", "dst_page_id").distinct()
    per_cat = (
        resolved.join(members, resolved.pl_from == members.cl_from, "inner")
        .groupBy("cat_id")
        .agg(F.approx_count_distinct("dst_page_id", 0.01).alias("_n"))
    )
    return bounded_broadcast(top, k).join(per_cat, "cat_id", "left").select(
        "cat_id", "cat_title", F.coalesce("_n", F.lit(0)).cast("double").alias("approx_targets")
    )


def top_category_descendants(
    page: DataFrame, categorylinks: DataFrame, category: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Every category below each top-k category in the subcategory graph, with its depth."""
    from .categories import category_tree_edges
    from .graph import descendants

    roots = top_categories(category, k).select(F.col("cat_title").alias("root_title"))
    return descendants(category_tree_edges(page, categorylinks), roots)


def most_outdated_in_category_tree(
    page: DataFrame, pagelinks: DataFrame, categorylinks: DataFrame, category: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """The flagship answer with membership expanded through subcategories.

    A page belongs to a top category once when it is filed under the
    category itself or under any of its descendants, however many paths or
    repeated rows lead there.
    """
    top = top_categories(category, k).select("cat_id", "cat_title", "cat_pages")
    below = top_category_descendants(page, categorylinks, category, k)
    tree = top.select(F.col("cat_title").alias("tree_title"), "cat_id", "cat_title", "cat_pages").unionByName(
        below.join(bounded_broadcast(top, k), below.root_title == top.cat_title).select(
            F.col("descendant_title").alias("tree_title"), "cat_id", "cat_title", "cat_pages"
        )
    ).distinct()
    links = categorylinks.select("cl_from", "cl_to")
    members = (
        links.join(tree, links.cl_to == tree.tree_title, "inner")
        .select("cl_from", "cat_id", "cat_title", "cat_pages")
        .distinct()
    )
    return most_outdated_pages(score_member_links(members, page, pagelinks), k)

# Reference SQL for the other top-10 staleness reports (DuckDB dialect).
_TOP10 = "(SELECT cat_id, cat_title, cat_pages FROM category ORDER BY cat_pages DESC, cat_id LIMIT 10)"
_VALID = "COALESCE(regexp_full_match({0}, '[0-9]{{14}}') AND try_strptime({0}, '%Y%m%d%H%M%S') IS NOT NULL, false)"

MOST_OUTDATED_PAGES_SECONDS_SQL = f"""
WITH q1 AS (
  SELECT src.page_id AS pl_from_page_id, src.page_title AS pl_from_page_title,
         src.page_touched AS pl_from_page_touched,
         dst.page_id AS pl_page_id, dst.page_title AS pl_page_title, dst.page_touched AS pl_page_touched,
         CAST(epoch(strptime(src.page_touched, '%Y%m%d%H%M%S')) - epoch(strptime(dst.page_touched, '%Y%m%d%H%M%S')) AS DOUBLE)
           AS page_touched_diff,
         t.cat_id, t.cat_title, t.cat_pages
  FROM {_TOP10} t
  JOIN categorylinks cl ON cl.cl_to = t.cat_title
  JOIN page src ON src.page_id = cl.cl_from
  JOIN pagelinks pl ON pl.pl_from = cl.cl_from
  JOIN page dst ON dst.page_namespace = pl.pl_namespace AND dst.page_title = pl.pl_title
  WHERE src.page_touched < dst.page_touched
    AND {_VALID.format('src.page_touched')} AND {_VALID.format('dst.page_touched')}
)
SELECT q1.* FROM q1
JOIN (SELECT cat_id, MIN(page_touched_diff) AS m FROM q1 GROUP BY cat_id) b
  ON q1.cat_id = b.cat_id AND q1.page_touched_diff = b.m
"""

MOST_OUTDATED_ALL_CATEGORIES_SQL = MOST_OUTDATED_PAGES_SQL.replace(
    "SELECT cat_id, cat_title, cat_pages FROM category ORDER BY cat_pages DESC, cat_id LIMIT 10",
    "SELECT cat_id, cat_title, cat_pages FROM category",
)

CATEGORY_MIN_SCORE_SQL = f"""
WITH q1 AS ({OUTDATED_PAGES_SQL}),
m AS (SELECT cat_id, cat_title, MIN(page_touched_diff) AS min_score, COUNT(*) AS n_rows FROM q1 GROUP BY cat_id, cat_title)
SELECT m.cat_id, m.cat_title, m.min_score, m.n_rows,
       (SELECT COUNT(*) FROM q1 WHERE q1.cat_id = m.cat_id AND q1.page_touched_diff = m.min_score) AS n_at_min
FROM m
"""

CATEGORY_STALENESS_SUMMARY_SQL = f"""
WITH q1 AS ({OUTDATED_PAGES_SQL}), t AS {_TOP10}
SELECT t.cat_id, t.cat_title, t.cat_pages,
       (SELECT COUNT(DISTINCT cl.cl_from) FROM categorylinks cl
         WHERE cl.cl_to = t.cat_title AND cl.cl_from IN (SELECT page_id FROM page)) AS member_pages,
       (SELECT COUNT(*) FROM q1 WHERE q1.cat_id = t.cat_id) AS outdated_rows,
       (SELECT COUNT(DISTINCT pl_from_page_id) FROM q1 WHERE q1.cat_id = t.cat_id) AS outdated_pages,
       (SELECT MIN(page_touched_diff) FROM q1 WHERE q1.cat_id = t.cat_id) AS min_score
FROM t
"""

OUTDATED_PAGE_LISTING_SQL = f"""
WITH q1 AS ({OUTDATED_PAGES_SQL}),
n AS (SELECT row_number() OVER (ORDER BY page_touched_diff, cat_id, pl_from_page_id, pl_page_id) AS position, * FROM q1)
SELECT * FROM n WHERE position > 100 AND position <= 150
"""

STALE_TARGET_HUBS_SQL = f"""
WITH q1 AS ({OUTDATED_PAGES_SQL}),
h AS (SELECT pl_page_id, pl_page_title, pl_page_touched, COUNT(DISTINCT pl_from_page_id) AS outdated_sources
      FROM q1 GROUP BY pl_page_id, pl_page_title, pl_page_touched)
SELECT CAST(row_number() OVER (ORDER BY outdated_sources DESC, pl_page_id) AS INTEGER) AS rank,
       pl_page_id, pl_page_title, pl_page_touched, outdated_sources
FROM h ORDER BY outdated_sources DESC, pl_page_id LIMIT 20
"""

OUTDATED_BY_CATEGORY_SQL = f"""
WITH q2 AS ({MOST_OUTDATED_PAGES_SQL})
SELECT * FROM q2 WHERE cat_title = (SELECT cat_title FROM category ORDER BY cat_pages DESC, cat_id LIMIT 1)
"""
