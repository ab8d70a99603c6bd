"""One acceptance query per SQL family, run through the ad-hoc query path.

Each text is portable, so DuckDB running it over the same Parquet tables gives
the expected rows.
"""

import glob
import json
import math
import os
from collections import Counter

import duckdb
import pytest

from wikistale.plans import examples, service
from wikistale.sources.tables import WikiTables

FAMILIES = {name: sql for name, sql in examples.EXAMPLES.items() if name != "sql_json"}
FAMILIES["cte"] = """
    with big as (select cat_title from category where cat_pages > 100)
    select cl_to, count(*) as n from categorylinks where cl_to in (select cat_title from big) group by cl_to"""


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


@pytest.fixture(scope="module")
def both(spark, small):
    WikiTables.load(spark, small).register_views()
    con = duckdb.connect()
    for path in glob.glob(f"{small}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


@pytest.mark.parametrize("family", sorted(FAMILIES))
def test_family_matches_duckdb(spark, both, family):
    sql = FAMILIES[family]
    got = Counter(tuple(_norm(x) for x in r) for r in service.select(spark, sql).collect())
    expected = Counter(tuple(_norm(x) for x in r) for r in both.execute(sql).fetchall())
    assert got == expected


def test_json_functions(spark, both):
    row = service.select(
        spark, """select get_json_object('{"k": 69}', '$.k') as k, to_json(named_struct('a', 1, 'b', 'x')) as j"""
    ).first()
    assert row.k == "69"
    assert json.loads(row.j) == {"a": 1, "b": "x"}


def test_json_example_round_trips(spark, both):
    rows = service.select(spark, examples.SQL_JSON).collect()
    cats = {r[0]: (r[1], r[2]) for r in both.execute("select cat_id, cat_title, cat_pages from category").fetchall()}
    assert len(rows) == len(cats)
    for r in rows:
        assert json.loads(r.doc) == {"title": cats[r.cat_id][0], "pages": cats[r.cat_id][1]}
        assert r.pages == cats[r.cat_id][1]
