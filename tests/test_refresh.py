import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wikistale.operators import staleness
from wikistale.plans.refresh import QUARANTINE_TABLE, decode_base_tables, full_refresh
from wikistale.plans.store import TableStore
from wikistale.schema import MOST_OUTDATED_TABLE, OUTDATED_TABLE
from wikistale.sources import dumps
from wikistale.sources.tables import WikiTables, read_table


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_full_refresh_publishes_the_flagship_of_the_decoded_tables(spark, data_dir, scratch):
    lines = read_table(spark, os.path.join(data_dir, "odd"), "dump_lines")
    store = TableStore(spark, scratch)
    result = full_refresh(lines, store)
    decoded = decode_base_tables(lines)
    t = WikiTables(decoded["page"], decoded["pagelinks"], decoded["categorylinks"], decoded["category"])
    q1 = staleness.outdated_pages(t.page, t.pagelinks, t.categorylinks, t.category)
    expected = staleness.most_outdated_pages(q1)
    assert _bag(result) == _bag(expected)
    published = store.published()
    assert set(published) == {"page", "pagelinks", "categorylinks", "category", QUARANTINE_TABLE, OUTDATED_TABLE, MOST_OUTDATED_TABLE}
    assert _bag(store.read(OUTDATED_TABLE)) == _bag(q1)
    assert _bag(store.read(QUARANTINE_TABLE)) == _bag(dumps.quarantine(lines))

    # A second run publishes a new snapshot with the same rows, never appended ones.
    again = full_refresh(lines, store)
    assert _bag(again) == _bag(result)
    assert store.published()[MOST_OUTDATED_TABLE] != published[MOST_OUTDATED_TABLE]
    assert _bag(store.read("pagelinks")) == _bag(decoded["pagelinks"])


def test_failed_refresh_publishes_nothing(spark, data_dir, scratch):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "dump_lines")
    store = TableStore(spark, scratch)
    first = _bag(full_refresh(lines, store))
    before = store.published()
    # Drop the page_touched column line from every page header.
    broken = lines.where(~(F.col("file_name").contains("-page.") & F.col("line").contains("`page_touched`")))
    with pytest.raises(dumps.DumpError):
        full_refresh(broken, store)
    assert store.published() == before
    assert _bag(store.read(MOST_OUTDATED_TABLE)) == first
    assert store.read("page").count() > 0


def test_header_schema_matches_a_plain_reading(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "odd"), "dump_lines")
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    expected = set()
    for name, rows in by_file.items():
        rows.sort()
        inside, pos = False, 0
        for _, line in rows:
            if line.startswith("CREATE TABLE"):
                inside = True
                continue
            if inside and line.startswith(")"):
                break
            if inside and line.startswith("  `"):
                pos += 1
                col = line[3:line.index("`", 3)]
                rest = line[line.index("`", 3) + 2:]
                cut = len(rest)
                for marker in (" NOT NULL", " NULL", " DEFAULT", " AUTO_INCREMENT"):
                    i = rest.find(marker)
                    if i != -1:
                        cut = min(cut, i)
                declared = rest[:cut]
                if cut == len(rest) and declared.endswith(","):
                    declared = declared[:-1]
                expected.add((name, pos, col, declared, "NOT NULL" not in line))
    got = {tuple(r) for r in dumps.header_columns(lines).collect()}
    assert got == expected
