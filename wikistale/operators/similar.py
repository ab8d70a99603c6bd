"""Similarity joins: titles that differ by a few letters, and pages that mostly the same pages link to."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..llm.storage import written
from .links import RESOLVE_LINKS_SQL, resolve_links, wanted_pages
from .skew import hot_keys, salted_join


def _segment_places(edits: int) -> set[tuple[int, int, int, int, int]]:
    """Where two untouched segments of a text can lie in another text within ``edits`` edits.

    A text is cut into ``edits + 2`` segments.  Each edit touches one of them (an
    insertion the one behind it), so at least two stay whole.  For the first two
    whole ones this lists their numbers, how far each can have moved, and how much
    longer the other text then is.
    """
    places = set()
    for growth in product([None, *range(-edits, edits + 1)], repeat=edits + 2):
        if sum(max(1, abs(g)) for g in growth if g is not None) <= edits:
            first, second = [i for i, g in enumerate(growth) if g is None][:2]
            moved = [sum(g or 0 for g in growth[:i]) for i in (first, second, None)]
            places.add((first, second, *moved))
    return places


def _with_segment_keys(rows: DataFrame, text: str, places: set[tuple[int, int, int, int, int]], edits: int) -> DataFrame:
    """``rows`` once for each place, with a ``key`` of the two segments of ``text`` there and the other text's length."""
    names = ("first", "second", "first_moved", "second_moved", "longer")
    listed = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, place)]) for place in sorted(places)])
    length = F.char_length(text) - F.col("_place.longer")

    def segment(which: str) -> Column:
        number = F.col(f"_place.{which}")
        start, end = (F.floor(length * n / (edits + 2)).cast("int") for n in (number, number + 1))
        return F.col(text).substr(start + F.col(f"_place.{which}_moved") + 1, end - start)

    key = F.xxhash64(length, "_place.first", "_place.second", segment("first"), segment("second"))
    return rows.select("*", F.explode(listed).alias("_place")).select(*rows.columns, key.alias("key"))


def red_link_suggestions(page: DataFrame, pagelinks: DataFrame, edits: int = 2) -> DataFrame:
    """Existing pages whose title is at most ``edits`` edits from a red link in the same namespace.

    An edit inserts, deletes or replaces one code point.  Titles that near agree
    in two of ``edits + 2`` segments, so only rows that share such a pair are
    compared.  A pair holds about half of a title: a common beginning alone does
    not bring titles together, and adaptive execution splits what is left of it.
    """
    places = _segment_places(edits)
    red = wanted_pages(page, pagelinks).select("pl_namespace", "pl_title", "links")
    names = page.select(F.col("page_namespace").alias("pl_namespace"), "page_id", "page_title")
    unmoved = {(first, second, 0, 0, 0) for first, second, *_ in places}
    near = _with_segment_keys(red, "pl_title", places, edits).join(
        _with_segment_keys(names, "page_title", unmoved, edits), ["pl_namespace", "key"]
    )
    return (
        near.withColumn("edits", F.levenshtein("pl_title", "page_title", edits))
        .where(F.col("edits") >= 0)
        .select("pl_namespace", "pl_title", "page_id", "page_title", "edits", "links")
        .distinct()
    )


def _rarest_linkers(linkers: DataFrame, least_shared: int, least_similarity: float) -> DataFrame:
    """``(linker, page_id, n, left)``: of each page's ``n`` linkers, those of which a similar page shares one.

    Linkers are ordered by how many pages they link to, rarest first.  A similar
    page shares so many of a page's linkers that some are left to share only up to
    a certain place in this order; ``left`` counts the linkers from the row's place on.
    """
    degree = linkers.groupBy(F.col("linker").alias("_linker")).agg(F.count("*").alias("degree"))
    ranked = salted_join(linkers, degree, ["linker"], ["_linker"], hot_keys(linkers, ["linker"]))
    # Places are 64 for each degree, so a page's places stay few and none of them gets very many of its linkers.
    ranked = written(ranked.select("page_id", "linker", (F.col("degree") * 64 + F.pmod(F.xxhash64("linker"), F.lit(64))).alias("place")), "ranked_linkers")
    places = ranked.groupBy("page_id", "place").agg(F.count("*").alias("here"))
    from_last = Window.partitionBy("page_id").orderBy(F.desc("place"))
    places = places.withColumn("n", F.sum("here").over(Window.partitionBy("page_id"))).withColumn("left", F.sum("here").over(from_last))
    enough = F.greatest(F.lit(least_shared), F.ceil(least_similarity * F.col("n") - 1e-6))
    places = places.where((F.col("n") >= least_shared) & (F.col("left") >= enough)).drop("here")
    return ranked.join(places, ["page_id", "place"]).select("linker", "page_id", "n", "left")


def colinked_pages(page: DataFrame, pagelinks: DataFrame, least_shared: int = 3, least_similarity: float = 0.5) -> DataFrame:
    """All pairs of pages that mostly the same other pages link to, with the exact similarity of their linkers.

    Similar pages share at least one of their rarest linkers, so only pages that
    meet there are compared, and only if their numbers of linkers allow it; each
    such pair is then counted in full.  A list that links to everything is among
    the rarest linkers of few pages, so it brings few together.
    """
    linkers = written(
        resolve_links(page, pagelinks).where("pl_from != dst_page_id")
        .select(F.col("dst_page_id").alias("page_id"), F.col("pl_from").alias("linker")).distinct(),
        "linkers",
    )
    rarest = written(_rarest_linkers(linkers, least_shared, least_similarity), "rarest_linkers")
    one, other = (rarest.select("linker", *[F.col(c).alias(f"{c}_{side}") for c in ("page_id", "n", "left")]) for side in "ab")
    # Two pages with n_a and n_b linkers are similar enough if they share this many.
    needed = F.greatest(F.lit(least_shared), (F.col("n_a") + F.col("n_b")) * (least_similarity / (1 + least_similarity)) - 1e-6)
    pairs = one.join(other, "linker").where(
        ((F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("page_id_a") < F.col("page_id_b"))))
        & (F.least("n_a", "left_a", "left_b") >= needed)
    ).select("page_id_a", "page_id_b", "n_a", "n_b").distinct()
    # The linkers of the page with fewer of them are looked up among those of the other.
    of_one = salted_join(linkers, pairs, ["page_id"], ["page_id_a"], hot_keys(linkers, ["page_id"])).drop("page_id")
    shared = (
        of_one.join(linkers.withColumnRenamed("page_id", "page_id_b"), ["page_id_b", "linker"])
        .groupBy("page_id_a", "page_id_b", "n_a", "n_b").agg(F.count("*").alias("shared"))
    )
    return shared.select(
        F.least("page_id_a", "page_id_b").alias("page_id_a"),
        F.greatest("page_id_a", "page_id_b").alias("page_id_b"),
        "shared",
        (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("similarity"),
    ).where((F.col("shared") >= least_shared) & (F.col("similarity") >= least_similarity))


# Reference SQL (DuckDB dialect) over views named page and pagelinks.
COLINKED_PAGES_SQL = f"""
WITH linker AS (SELECT DISTINCT dst_page_id AS page_id, pl_from FROM ({RESOLVE_LINKS_SQL}) WHERE pl_from <> dst_page_id),
size AS (SELECT page_id, count(*) AS n FROM linker GROUP BY page_id),
pair AS (
  SELECT a.page_id AS page_id_a, b.page_id AS page_id_b, count(*) AS shared
  FROM linker a JOIN linker b ON a.pl_from = b.pl_from AND a.page_id < b.page_id GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT page_id_a, page_id_b, shared, shared / (a.n + b.n - shared) AS similarity
FROM pair JOIN size a ON a.page_id = page_id_a JOIN size b ON b.page_id = page_id_b
WHERE shared / (a.n + b.n - shared) >= 0.5
"""
