"""Redirects followed to their end, on a few made-up pages."""

from wikistale.operators.redirects import redirect_followed_staleness, resolve_redirects
from wikistale.operators.staleness import most_outdated_pages, outdated_pages

from .wiki_fixture import wiki

REDIRECT = "rd_from bigint, rd_namespace int, rd_title string, rd_interwiki string"


def test_long_chains_loops_and_dead_ends(spark):
    page = spark.createDataFrame([(k, 0, f"P{k}") for k in range(40)], "page_id bigint, page_namespace int, page_title string")
    chain = [(k, 0, f"P{k + 1}", None) for k in range(12)]
    loop = [(20, 0, "P21", ""), (21, 0, "P22", None), (22, 0, "P20", None), (23, 0, "P20", None), (24, 0, "P24", None)]
    ends = [(30, 0, "Nowhere", None), (31, 0, "P30", None), (32, 0, "P1", "de"), (33, 0, "P32", None), (99, 0, "P39", None), (34, 1, "P1", None)]
    found = {r.rd_from: tuple(r)[1:] for r in resolve_redirects(page, spark.createDataFrame(chain + loop + ends, REDIRECT)).collect()}
    assert found == {
        **{k: ("page", 12 - k, 12) for k in range(12)},
        **{k: ("loop", None, None) for k in range(20, 25)},
        30: ("missing", 1, None), 31: ("missing", 2, None), 34: ("missing", 1, None),
        32: ("interwiki", 1, None), 33: ("interwiki", 2, None), 99: ("page", 1, 39),
    }


def test_staleness_behind_redirects(spark):
    t = wiki(spark)
    tables = (t.page, t.pagelinks, t.categorylinks, t.category)
    none = redirect_followed_staleness(*tables, spark.createDataFrame([], REDIRECT), 3)
    plain = most_outdated_pages(outdated_pages(*tables, 3))
    assert sorted(map(tuple, none.drop("via_redirect").collect())) == sorted(map(tuple, plain.collect()))
    assert not none.where("via_redirect").count()
    # Alpha links to Beta, which now leads to the article touched last.
    moved = redirect_followed_staleness(*tables, spark.createDataFrame([(2, 0, "beta", None)], REDIRECT), 3)
    big = [(r.pl_from_page_id, r.pl_page_id, r.pl_page_title, r.via_redirect) for r in moved.collect() if r.cat_title == "Big"]
    assert big == [(1, 6, "beta", True)]
