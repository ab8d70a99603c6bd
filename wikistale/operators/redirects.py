"""Redirect pages: where each one finally leads, and staleness measured at that page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .categories import DEFAULT_K, category_members, top_categories
from .staleness import argmin_with_ties, link_targets, score_member_links


def resolve_redirects(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Follow every redirect to its end, however long the chain.

    Each redirect first points to the page it names.  In every pass it then takes
    over what its target has found so far, which doubles the distance followed: a
    chain of a thousand redirects takes ten joins.  Along a chain, the redirects
    that are still open lie at successive distances from its end, so a pass that
    closes none of them leaves only loops.

    Columns: rd_from; outcome ('page', 'missing', 'interwiki' or 'loop'); hops
    (redirects followed, null for a loop); target_page_id (for 'page').
    """
    names = page.groupBy("page_namespace", "page_title").agg(F.min("page_id").alias("next"))
    sources = redirect.select(F.col("rd_from").alias("next"), F.lit(True).alias("goes_on")).distinct()
    abroad = F.coalesce(F.col("rd_interwiki") != "", F.lit(False))
    named = redirect.join(
        names, (F.col("rd_namespace") == F.col("page_namespace")) & (F.col("rd_title") == F.col("page_title")), "left"
    )
    outcome = F.when(abroad, "interwiki").when(F.col("next").isNull(), "missing").when(F.col("goes_on").isNull(), "page")
    state = reliable_checkpoint(
        named.join(sources, "next", "left").select("rd_from", outcome.alias("outcome"), F.lit(1).alias("hops"), "next")
    )
    is_open = F.col("outcome").isNull()
    left, before = state.where(is_open).count(), None
    while left and left != before:
        further = state.select(
            F.col("rd_from").alias("next"), F.col("outcome").alias("_outcome"), F.col("hops").alias("_hops"), F.col("next").alias("_next")
        ).dropDuplicates(["next"])
        followed = state.where(is_open).join(further, "next").select(
            "rd_from", F.col("_outcome").alias("outcome"), (F.col("hops") + F.col("_hops")).alias("hops"), F.col("_next").alias("next")
        )
        state = reliable_checkpoint(state.where(~is_open).unionByName(followed))
        left, before = state.where(is_open).count(), left
    return state.select(
        "rd_from",
        F.coalesce("outcome", F.lit("loop")).alias("outcome"),
        F.when(~is_open, F.col("hops")).alias("hops"),
        F.when(F.col("outcome") == "page", F.col("next")).alias("target_page_id"),
    )


def followed_link_targets(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """:func:`~.staleness.link_targets` with redirects replaced by the page they lead to, and ``via_redirect``.

    Names of redirects that lead to no page of this wiki are left out.
    """
    resolved = resolve_redirects(page, redirect).select("rd_from", "target_page_id").dropDuplicates(["rd_from"])
    targets = link_targets(page)
    direct = targets.join(resolved, F.col("pl_page_id") == F.col("rd_from"), "left_anti").withColumn("via_redirect", F.lit(False))
    names = page.select(F.col("page_id").alias("rd_from"), F.col("page_namespace").alias("dst_namespace"), F.col("page_title").alias("dst_title"))
    led = names.join(resolved.where("target_page_id IS NOT NULL"), "rd_from").join(
        targets.drop("dst_namespace", "dst_title"), F.col("target_page_id") == F.col("pl_page_id")
    )
    return direct.unionByName(led.select(*targets.columns, F.lit(True).alias("via_redirect")))


def redirect_followed_staleness(
    page: DataFrame, pagelinks: DataFrame, categorylinks: DataFrame, category: DataFrame, redirect: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """The most outdated rows per top category, with links followed through redirects before they are scored."""
    members = category_members(categorylinks, top_categories(category, k), k)
    outdated = score_member_links(members, page, pagelinks, targets=followed_link_targets(page, redirect))
    return argmin_with_ties(outdated, "cat_id", "page_touched_diff")


# Reference SQL (DuckDB dialect) over views named page, pagelinks, categorylinks, category and redirect.
RESOLVE_REDIRECTS_SQL = """
WITH RECURSIVE step AS (
  SELECT r.rd_from, p.page_id AS next,
         CASE WHEN coalesce(r.rd_interwiki, '') <> '' THEN 'interwiki' WHEN p.page_id IS NULL THEN 'missing'
              WHEN p.page_id NOT IN (SELECT rd_from FROM redirect) THEN 'page' END AS outcome
  FROM redirect r LEFT JOIN page p ON p.page_namespace = r.rd_namespace AND p.page_title = r.rd_title
), walk AS (
  SELECT rd_from, next, outcome, 1 AS hops FROM step
  UNION ALL
  SELECT walk.rd_from, step.next, step.outcome, walk.hops + 1
  FROM walk JOIN step ON walk.next = step.rd_from
  WHERE walk.outcome IS NULL AND walk.hops <= (SELECT count(*) FROM (SELECT next FROM step WHERE outcome IS NULL))
)
SELECT s.rd_from, coalesce(w.outcome, 'loop') AS outcome, w.hops::INT AS hops,
       CASE WHEN w.outcome = 'page' THEN w.next END AS target_page_id
FROM step s LEFT JOIN walk w ON w.rd_from = s.rd_from AND w.outcome IS NOT NULL
"""

REDIRECT_FOLLOWED_STALENESS_SQL = f"""
WITH resolved AS ({RESOLVE_REDIRECTS_SQL}),
target AS (
  SELECT n.page_namespace, n.page_title, coalesce(r.target_page_id, n.page_id) AS page_id, r.rd_from IS NOT NULL AS via_redirect
  FROM page n LEFT JOIN resolved r ON r.rd_from = n.page_id WHERE r.rd_from IS NULL OR r.outcome = 'page'
),
top_cat AS (SELECT cat_id, cat_title, cat_pages FROM category ORDER BY cat_pages DESC, cat_id LIMIT 10),
outdated AS (
  SELECT src.page_id AS pl_from_page_id, src.page_title AS pl_from_page_title, src.page_touched AS pl_from_page_touched,
         dst.page_id AS pl_page_id, dst.page_title AS pl_page_title, dst.page_touched AS pl_page_touched,
         CAST(src.page_touched AS DOUBLE) - CAST(dst.page_touched AS DOUBLE) AS page_touched_diff,
         top_cat.cat_id, top_cat.cat_title, top_cat.cat_pages, t.via_redirect
  FROM top_cat JOIN categorylinks cl ON cl.cl_to = top_cat.cat_title
  JOIN page src ON src.page_id = cl.cl_from
  JOIN pagelinks pl ON pl.pl_from = cl.cl_from
  JOIN target t ON t.page_namespace = pl.pl_namespace AND t.page_title = pl.pl_title
  JOIN page dst ON dst.page_id = t.page_id
  WHERE src.page_touched < dst.page_touched
    AND regexp_matches(src.page_touched, '^-?[0-9]+(\\.[0-9]+)?$') AND regexp_matches(dst.page_touched, '^-?[0-9]+(\\.[0-9]+)?$')
)
SELECT o.* FROM outdated o
JOIN (SELECT cat_id, min(page_touched_diff) AS least FROM outdated GROUP BY cat_id) m
  ON o.cat_id = m.cat_id AND o.page_touched_diff = m.least
"""
