"""Similarity joins against comparisons of all pairs."""

import glob
import os
import random

import duckdb
import pytest

from wikistale import jobs
from wikistale.operators import similar

PAGE = "page_id bigint, page_namespace int, page_title string"
LINK = "pl_from bigint, pl_namespace int, pl_title string"


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_suggestions_match_a_comparison_of_all_titles(spark, edits):
    # Made-up titles: short and long ones over few letters, some outside ASCII, and copies changed in up to four places.
    rnd = random.Random(edits)
    titles = ["".join(rnd.choices("aé_𝔘", k=rnd.choice([1, 2, 3, 4, 5, 7, 12, 25]))) for _ in range(120)]
    changed = []
    for title in titles:
        letters = list(title)
        for _ in range(rnd.randint(0, 4)):
            at = rnd.randint(0, len(letters))
            letters[at:at + rnd.randint(0, 1)] = rnd.choices("aé_x", k=rnd.randint(0, 1))
        changed.append("".join(letters))
    page = [(i, i % 2, t) for i, t in enumerate(titles)]
    links = [(1, i % 2, t) for i, t in enumerate(changed)] + [(2, 0, changed[0])] * 2
    names = {(ns, t) for _, ns, t in page}
    expected = {
        (ns, red, i, title, _edits(red, title), sum(link[1:] == (ns, red) for link in links))
        for ns, red in {link[1:] for link in links} - names for i, space, title in page
        if space == ns and _edits(red, title) <= edits
    }
    found = similar.red_link_suggestions(spark.createDataFrame(page, PAGE), spark.createDataFrame(links, LINK), edits).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def _all_colinked(folder):
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/page*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-len('.parquet')]} AS SELECT * FROM '{path}'")
    return {(a, b): (shared, similarity) for a, b, shared, similarity in con.execute(similar.COLINKED_PAGES_SQL).fetchall()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_colinked_pages_are_exact_and_nearly_all(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    rows = jobs.colinked_pages(spark, folder).collect()
    found = {(r.page_id_a, r.page_id_b): (r.shared, r.similarity) for r in rows}
    expected = _all_colinked(folder)
    assert len(found) == len(rows) and found.items() <= expected.items()
    assert len(found) >= 0.9 * len(expected)


def test_colinked_pages_beside_a_list_of_everything(spark):
    # Made up: page 0 links to all others; pages 100 to 159 come in pairs with the same three or four further linkers.
    page = spark.createDataFrame([(i, 0, f"P{i}") for i in range(400)], PAGE)
    links = [(0, 0, f"P{i}") for i in range(400)]
    for i in range(100, 160):
        links += [(200 + (i // 2 * 4 + k) % 200, 0, f"P{i}") for k in range(3 + i % 2)]
    found = similar.colinked_pages(page, spark.createDataFrame(links + links[:50], LINK)).collect()
    assert {tuple(r) for r in found} <= {(i, i + 1, 4, 0.8) for i in range(100, 160, 2)}
    assert len(found) >= 27


def test_colinked_pages_at_the_limit_are_all_found(spark):
    # Made up: pages 2i and 2i + 1 have four and five linkers, three of them in common.
    page = spark.createDataFrame([(i, 0, f"P{i}") for i in range(25000)], PAGE)
    links = [(10000 + i + 2500 * k, 0, f"P{2 * i + side}") for i in range(2500) for side in (0, 1) for k in ((0, 1, 2, 3), (0, 1, 2, 4, 5))[side]]
    found = similar.colinked_pages(page, spark.createDataFrame(links, LINK)).collect()
    assert sorted(map(tuple, found)) == [(2 * i, 2 * i + 1, 3, 0.5) for i in range(2500)]
