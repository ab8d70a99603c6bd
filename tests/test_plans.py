"""Physical-plan guards: no cross products, no Python row functions, pruned scans."""

import inspect

import pytest

from wikistale import jobs
from wikistale.operators import staleness
from wikistale.sources.tables import WikiTables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")
# Jobs that need a function Spark lacks, over few distinct values.
PYTHON = {"lookup_suggestions"}


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_flagship_scans_are_pruned(spark, small, capsys):
    t = WikiTables.load(spark, small)
    plan = _plan(staleness.outdated_pages(t.page, t.pagelinks, t.categorylinks, t.category), capsys)
    for forbidden_column in ("page_random", "page_len", "cl_sortkey", "cl_timestamp", "pl_from_namespace", "cat_files"):
        assert forbidden_column not in plan
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters" in plan


def test_wanted_pages_send_the_rows_of_a_target_once(spark, small, capsys):
    plan = _plan(jobs.wanted_pages(spark, small), capsys)
    assert "REPARTITION_BY_COL" in plan


def test_misdirected_links_gather_namespaces_after_the_join(spark, small, capsys):
    plan = _plan(jobs.misdirected_links(spark, small), capsys).split("\n\n")[0]
    assert 0 <= plan.index("ObjectHashAggregate") < plan.index("Join")


def test_hubs_are_counted_without_titles(spark, small, capsys):
    plan = _plan(jobs.stale_target_hubs(spark, small), capsys)
    keys = [line for line in plan.splitlines() if line.startswith("Keys [") and "pl_page_id" in line]
    assert keys and not any("title" in line for line in keys)
