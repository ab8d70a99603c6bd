import os

import numpy as np
import pytest

from wikistale import jobs
from wikistale.operators.categories import category_tree_edges
from wikistale.sources.tables import WikiTables


def _tree_sizes(pages, filed):
    """Exact numbers of pages in each category and in its tree, by a plain search."""
    titles = {i: t for i, ns, t in pages if ns == 14}
    articles = {i for i, ns, _ in pages if ns != 14}
    below, direct = {}, {}
    for member, title in filed:
        below.setdefault(title, set()).add(titles.get(member))
        direct.setdefault(title, set()).update({member} & articles)
    found = {}
    for root in direct:
        seen, queue = {root}, [root]
        while queue:
            more = below.get(queue.pop(), set()) - seen - {None}
            seen |= more
            queue.extend(more)
        found[root] = len(direct[root]), len(set().union(*(direct.get(t, set()) for t in seen)))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_tree_sizes_are_near_the_exact_ones(spark, data_dir, scale):
    t = WikiTables.load(spark, os.path.join(data_dir, scale))
    expected = _tree_sizes(
        [tuple(r) for r in t.page.select("page_id", "page_namespace", "page_title").collect()],
        [tuple(r) for r in t.categorylinks.select("cl_from", "cl_to").collect()],
    )
    found = jobs.category_tree_sizes(spark, os.path.join(data_dir, scale)).collect()
    assert len(found) == len(expected) and {r.cat_title: r.direct_pages for r in found} == {c: n for c, (n, _) in expected.items()}
    assert all(abs(r.tree_pages - expected[r.cat_title][1]) <= 0.1 * expected[r.cat_title][1] for r in found)
