"""Jobs without reference SQL, checked against plain Python over the same tables."""

import json
import os
from collections import Counter, deque

from wikistale import jobs
from wikistale.operators import staleness
from wikistale.sources.tables import WikiTables


def test_category_preview_rows_are_distinct_category_rows(spark, small):
    rows = [tuple(r) for r in jobs.category_preview(spark, small).collect()]
    table = {tuple(r) for r in WikiTables.load(spark, small).category.collect()}
    assert len(rows) == min(3, len(table))
    assert len(set(rows)) == len(rows)
    assert set(rows) <= table


def test_category_descendants_match_breadth_first_search(spark, data_dir):
    loc = os.path.join(data_dir, "sf0.01")
    t = WikiTables.load(spark, loc)
    cat_pages = {r.page_id: r.page_title for r in t.page.where("page_namespace = 14").collect()}
    children = {}
    for r in t.categorylinks.select("cl_from", "cl_to").collect():
        if r.cl_from in cat_pages:
            children.setdefault(r.cl_to, set()).add(cat_pages[r.cl_from])
    roots = [r.cat_title for r in jobs.top_categories(spark, loc).collect()]
    expected = {}
    for root in roots:
        seen, queue = {}, deque([(root, 0)])
        while queue:
            node, d = queue.popleft()
            for child in sorted(children.get(node, ())):
                if child not in seen:
                    seen[child] = d + 1
                    queue.append((child, d + 1))
        expected.update({(root, c): d for c, d in seen.items()})
    got = {(r.root_title, r.descendant_title): r.depth for r in jobs.category_descendants(spark, loc).collect()}
    assert got == expected


def test_export_json_records_parse_back_to_the_flagship_rows(spark, small):
    t = WikiTables.load(spark, small)
    expected = Counter(
        tuple(r)
        for r in staleness.most_outdated_pages(
            staleness.outdated_pages(t.page, t.pagelinks, t.categorylinks, t.category)
        ).collect()
    )
    records = [json.loads(r.json) for r in jobs.export_json_records(spark, small).collect()]
    columns = list(staleness.OUTDATED_SCHEMA.names)
    assert all(set(d) == set(columns) for d in records)
    assert Counter(tuple(d[c] for c in columns) for d in records) == expected
