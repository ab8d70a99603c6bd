from collections import Counter

from pyspark.sql import functions as F

from wikistale.operators import staleness
from wikistale.operators.categories import top_categories
from wikistale.schema import OUTDATED_COLUMNS

from .wiki_fixture import wiki


def _pairs(df):
    return Counter((r.cat_title, r.pl_from_page_id, r.pl_page_id, r.page_touched_diff) for r in df.collect())


def _q1(spark, k=3, metric="digits"):
    t = wiki(spark)
    return staleness.outdated_pages(t.page, t.pagelinks, t.categorylinks, t.category, k, metric)


def test_top_categories_breaks_ties_by_id(spark):
    rows = top_categories(wiki(spark).category, 3).collect()
    assert [(r["rank"], r.cat_title) for r in rows] == [(1, "Big"), (2, "Tied"), (3, "Fresh")]


def test_outdated_rows_digit_score(spark):
    q1 = _q1(spark)
    assert tuple(q1.columns) == OUTDATED_COLUMNS
    assert _pairs(q1) == Counter(
        {
            ("Big", 1, 2, -8869764041.0): 1,
            ("Big", 3, 4, -1130000000.0): 1,
            ("Big", 3, 7, -1130000000.0): 1,
            ("Tied", 3, 4, -1130000000.0): 1,
            ("Tied", 3, 7, -1130000000.0): 1,
        }
    )


def test_most_outdated_keeps_ties(spark):
    q2 = staleness.most_outdated_pages(_q1(spark), 3)
    assert _pairs(q2) == Counter(
        {
            ("Big", 1, 2, -8869764041.0): 1,
            ("Tied", 3, 4, -1130000000.0): 1,
            ("Tied", 3, 7, -1130000000.0): 1,
        }
    )


def test_seconds_metric_picks_other_winner(spark):
    q2 = staleness.most_outdated_pages(_q1(spark, metric="seconds"), 3)
    assert _pairs(q2) == Counter(
        {
            ("Big", 3, 4, -31536000.0): 1,
            ("Big", 3, 7, -31536000.0): 1,
            ("Tied", 3, 4, -31536000.0): 1,
            ("Tied", 3, 7, -31536000.0): 1,
        }
    )


def test_k10_adds_edge_and_small(spark):
    q1 = _q1(spark, k=10)
    q2 = staleness.most_outdated_pages(q1, 10)
    assert q1.count() == 7
    assert q2.count() == 5


def test_repeated_rows_repeat_output(spark):
    t = wiki(spark)
    doubled = t.pagelinks.unionByName(t.pagelinks.where(F.col("pl_from") == 1))
    q1 = staleness.outdated_pages(t.page, doubled, t.categorylinks, t.category, 3)
    q2 = staleness.most_outdated_pages(q1, 3)
    assert _pairs(q2)[("Big", 1, 2, -8869764041.0)] == 2


def test_laws_on_generated_tables(spark, small):
    from wikistale.sources.tables import WikiTables

    t = WikiTables.load(spark, small)
    q1 = staleness.outdated_pages(t.page, t.pagelinks, t.categorylinks, t.category)
    q2 = staleness.most_outdated_pages(q1)
    rows1 = Counter(tuple(r) for r in q1.collect())
    rows2 = Counter(tuple(r) for r in q2.collect())
    assert not rows2 - rows1
    assert all(r.page_touched_diff < 0 for r in q1.collect())
    # The grouped-minimum-and-join form gives the same bag.
    by_join = staleness.argmin_by_join(q1, "cat_id", "page_touched_diff", 10)
    assert Counter(tuple(r) for r in by_join.collect()) == rows2
    mins = {r.cat_id: r.min_score for r in staleness.group_min(q1, "cat_id", "page_touched_diff").collect()}
    assert all(r.page_touched_diff == mins[r.cat_id] for r in q2.collect())


def test_result_does_not_depend_on_partitioning(spark, small):
    from wikistale.sources.tables import WikiTables

    t = WikiTables.load(spark, small)
    base = Counter(tuple(r) for r in staleness.outdated_pages(t.page, t.pagelinks, t.categorylinks, t.category).collect())
    spread = WikiTables(*(df.repartition(7) for df in (t.page, t.pagelinks, t.categorylinks, t.category)))
    again = staleness.outdated_pages(spread.page, spread.pagelinks, spread.categorylinks, spread.category)
    assert Counter(tuple(r) for r in again.collect()) == base


def test_category_tree_expands_members(spark):
    # Made-up rows: category page 11 ("Sub") is filed under "Big"; page 12 is in "Sub".
    page = spark.createDataFrame(
        [(1, 0, "A", "20200101000000"), (2, 0, "B", "20210101000000"), (11, 14, "Sub", "20200101000000"),
         (12, 0, "C", "20190101000000"), (13, 14, "Big", "20200101000000")],
        "page_id bigint, page_namespace int, page_title string, page_touched string",
    )
    links = spark.createDataFrame([(1, 0, "B"), (12, 0, "B")], "pl_from bigint, pl_namespace int, pl_title string")
    members = spark.createDataFrame(
        [(1, "Big"), (11, "Big"), (12, "Sub"), (13, "Sub")], "cl_from bigint, cl_to string"
    )
    cats = spark.createDataFrame([(10, "Big", 5)], "cat_id bigint, cat_title string, cat_pages int")
    got = staleness.most_outdated_in_category_tree(page, links, members, cats, 1).collect()
    assert [(r.pl_from_page_id, r.pl_page_id) for r in got] == [(12, 2)]
    plain = staleness.most_outdated_pages(staleness.outdated_pages(page, links, members, cats, 1), 1).collect()
    assert [(r.pl_from_page_id, r.pl_page_id) for r in plain] == [(1, 2)]
