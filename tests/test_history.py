"""Jobs over monthly dumps, held against each dump loaded on its own."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from wikistale.operators.categories import category_members
from wikistale.operators.staleness import score_member_links
from wikistale.plans import history
from wikistale.plans.refresh import full_refresh
from wikistale.plans.store import TableStore
from wikistale.sources.dumps import decode_dump_table
from wikistale.sources.snapshots import Snapshots
from wikistale.sources.tables import WIKI_TABLES, read_table


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def lines(spark, small):
    return read_table(spark, small, "dump_snapshots").persist()


@pytest.fixture(scope="module")
def months(lines):
    return [r[0] for r in lines.select("snapshot").distinct().orderBy("snapshot").collect()]


def of(lines, month):
    return lines.where(F.col("snapshot") == month).drop("snapshot")


def test_page_versions_give_every_month_back(lines, months):
    versions = history.page_versions(lines).persist()
    for month in months:
        valid = versions.where(f"valid_from <= '{month}' AND (valid_to IS NULL OR valid_to > '{month}')")
        assert bag(valid.drop("valid_from", "valid_to")) == bag(decode_dump_table(of(lines, month), "page").distinct())
    # A version that goes on is one row: rows that follow each other differ.
    pages = bag(versions.drop("valid_from", "valid_to").join(versions.select("page_id", F.col("valid_to").alias("_to")), "page_id"))
    assert sum(pages.values()) and versions.select("page_id", "valid_from").distinct().count() == versions.count()


def test_history_is_kept_by_month(spark, lines, months, scratch):
    store = TableStore(spark, f"{scratch}/history")
    first = history.outdated_pages_history(lines.where(F.col("snapshot") == months[0]), store)
    before, files = bag(first), set(first.inputFiles())
    whole = history.outdated_pages_history(lines, store)
    assert files <= set(whole.inputFiles())  # the first month was not written again
    assert bag(whole.where(F.col("snapshot") == months[0])) == before
    for month in months:
        alone = full_refresh(of(lines, month), TableStore(spark, f"{scratch}/{month}"))
        assert bag(whole.where(F.col("snapshot") == month).drop("snapshot")) == bag(alone)


def test_incremental_refresh_equals_full_loads(spark, lines, months, scratch):
    store = TableStore(spark, f"{scratch}/steps")
    history.incremental_refresh(lines.where(F.col("snapshot") < months[-1]), store)  # as if stopped before the last month
    report = {(r.snapshot, r.table_name): r for r in history.incremental_refresh(lines, store).collect()}
    assert len(report) == len(months) * len(WIKI_TABLES)
    for table in WIKI_TABLES:
        before = Counter()
        for month in months:
            now = bag(decode_dump_table(of(lines, month), table))
            row, kept = report[month, table], sum((now & before).values())
            assert (row.kept_rows, row.added_rows, row.removed_rows) == (kept, sum(now.values()) - kept, sum(before.values()) - kept)
            before = now
        assert bag(store.read(table)) == before
    published = store.published()
    assert bag(history.incremental_refresh(lines, store)) == Counter(tuple(r) for r in report.values())
    assert store.published() == published  # nothing new, nothing written


def test_turnover_adds_up(lines, months):
    found = history.outdated_page_turnover(lines).collect()
    snapshots, pages = Snapshots(lines), {}
    for month in months:
        t = snapshots.tables(month)
        rows = score_member_links(category_members(t.categorylinks, t.category), t.page, t.pagelinks)
        pages[month] = {(r.cat_id, r.pl_from_page_id) for r in rows.collect()}
    assert {r.snapshot for r in found} == set(months[1:])
    for r in found:
        now, before = ({p for c, p in pages[m] if c == r.cat_id} for m in (r.snapshot, months[months.index(r.snapshot) - 1]))
        assert (r.still_outdated, r.newly_outdated, r.settled) == (len(now & before), len(now - before), len(before - now))


def test_broken_links_match_a_plain_search(spark, data_dir, months):
    lines = read_table(spark, f"{data_dir}/sf0.1", "dump_snapshots")  # the smaller ones have hardly any
    pages = {m: decode_dump_table(of(lines, m), "page").select("page_id", "page_namespace", "page_title").collect() for m in months}
    now = {r[0]: (r[1], r[2]) for r in pages[months[-1]]}
    seen = {}
    for month in months[:-1]:
        for i, *name in sorted(pages[month], reverse=True):
            seen[tuple(name)] = month, i
    expected, linkers = {}, {}
    for r in decode_dump_table(of(lines, months[-1]), "pagelinks").collect():
        linkers.setdefault((r.pl_namespace, r.pl_title), []).append(r.pl_from)
    for name, ids in linkers.items():
        if name in seen and name not in now.values():
            month, i = seen[name]
            expected[name] = ("renamed" if i in now else "deleted", month, i, *now.get(i, (None, None)), len(ids), len(set(ids)))
    found = history.broken_link_repairs(lines).collect()
    assert len(found) == len(expected) and {(r[0], r[1]): tuple(r[2:]) for r in found} == expected
    assert {r.outcome for r in found} == {"renamed", "deleted"}
