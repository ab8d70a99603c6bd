"""Approximate jobs against exact answers computed the slow way."""

import os
from collections import Counter, defaultdict

import pytest

from wikistale import jobs
from wikistale.operators import links, staleness
from wikistale.sources.tables import WikiTables, read_table


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    lo = [i + 1 for i, v in enumerate(values) if v == got]
    assert lo, "quantile is not one of the values"
    first, last = lo[0], lo[-1]
    slack = 0.01 * n + 1
    assert first - slack <= q * n <= last + slack


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_staleness_quantiles(spark, data_dir, scale):
    loc = os.path.join(data_dir, scale)
    t = WikiTables.load(spark, loc)
    q1 = staleness.outdated_pages(t.page, t.pagelinks, t.categorylinks, t.category)
    scores = defaultdict(list)
    for r in q1.select("cat_id", "page_touched_diff").collect():
        scores[r.cat_id].append(r.page_touched_diff)
    rows = jobs.approx_staleness_quantiles(spark, loc).collect()
    assert {r.cat_id for r in rows} == set(scores)
    for r in rows:
        assert r.n_rows == len(scores[r.cat_id])
        _rank_ok(scores[r.cat_id], 0.5, r.p50)
        _rank_ok(scores[r.cat_id], 0.9, r.p90)


def test_latency_quantiles(spark, data_dir):
    loc = os.path.join(data_dir, "odd")
    log = {r.request_id: r for r in read_table(spark, loc, "api_requests").collect()}
    by_path = defaultdict(list)
    for r in log.values():
        by_path[r.path].append(r.elapsed_ms)
    for r in jobs.request_latency_quantiles(spark, loc).collect():
        assert r.requests == len(by_path[r.path])
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            _rank_ok(by_path[r.path], q, v)


def test_heavy_link_targets(spark, data_dir):
    loc = os.path.join(data_dir, "sf0.01")
    rows = read_table(spark, loc, "pagelinks").select("pl_namespace", "pl_title").collect()
    counts = Counter((r.pl_namespace, r.pl_title) for r in rows)
    total = len(rows)
    got = {(r.pl_namespace, r.pl_title): r.approx_links for r in jobs.approx_heavy_link_targets(spark, loc).collect()}
    for key, c in counts.items():
        if c >= 0.01 * total:
            assert key in got
        if c < 0.005 * total:
            assert key not in got
    assert all(abs(got[k] - counts[k]) <= 0.001 * total for k in got)


def test_distinct_linked_targets_within_five_percent(spark, data_dir):
    loc = os.path.join(data_dir, "sf0.01")
    t = WikiTables.load(spark, loc)
    top = {r.cat_title: r.cat_id for r in jobs.top_categories(spark, loc).collect()}
    members = defaultdict(set)
    for r in t.categorylinks.select("cl_from", "cl_to").collect():
        if r.cl_to in top:
            members[top[r.cl_to]].add(r.cl_from)
    targets = defaultdict(set)
    for r in links.resolve_links(t.page, t.pagelinks).select("pl_from", "dst_page_id").collect():
        for cat, ids in members.items():
            if r.pl_from in ids:
                targets[cat].add(r.dst_page_id)
    for r in jobs.approx_distinct_linked_targets(spark, loc).collect():
        exact = len(targets[r.cat_id])
        assert abs(r.approx_targets - exact) <= 0.05 * exact
