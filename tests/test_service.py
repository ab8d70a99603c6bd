import json

import pytest

from wikistale.operators import staleness
from wikistale.plans import service

from .wiki_fixture import wiki


@pytest.fixture()
def views(spark):
    t = wiki(spark)
    t.register_views()
    q1 = staleness.outdated_pages(t.page, t.pagelinks, t.categorylinks, t.category, 3)
    q2 = staleness.most_outdated_pages(q1, 3)
    q2.createOrReplaceTempView("most_outdated_page_in_top_category")
    return q2


def test_documented_example_query(spark, views):
    rows = service.select(spark, "select * from category limit 3").collect()
    assert len(rows) == 3


@pytest.mark.parametrize(
    "sql", ["SELECT 1", "  select 2", "with x as (select 1 as a) select a from x", "select 1;", "select 1 -- note"]
)
def test_accepts_any_single_query(spark, views, sql):
    assert service.select(spark, sql).count() == 1


@pytest.mark.parametrize(
    "sql",
    [
        "drop table page",
        "with x as (select 1) insert into page select * from x",
        "select 1; drop table page",
        "create table t (a int)",
        "",
    ],
)
def test_rejects_non_queries_without_side_effects(spark, views, sql):
    with pytest.raises(service.QueryRejected):
        service.select(spark, sql)
    assert spark.catalog.tableExists("page")
    assert spark.table("page").count() == 8


def test_rejects_non_strings(spark):
    with pytest.raises(service.QueryRejected):
        service.select(spark, 42)


def test_unknown_table_is_an_error(spark, views):
    with pytest.raises(Exception):
        service.select(spark, "select * from no_such_table").collect()


@pytest.mark.parametrize(
    "title,n", [("Big", 1), ("Tied", 2), ("Fresh", 0), ("Small", 0), ("big", 0), ("Big ", 0), ("", 0), (None, 0),
                ("x' or '1'='1", 0)],
)
def test_lookup_by_title(views, title, n):
    assert service.outdated_by_category(views, title).count() == n


def test_json_records_round_trip(spark, views, scratch):
    out = f"{scratch}/records"
    records = service.export_json_records(views, out).collect()
    parsed = sorted((json.loads(r.json) for r in records), key=lambda d: (d["cat_id"], d["pl_page_id"]))
    expected = sorted((r.asDict() for r in views.collect()), key=lambda d: (d["cat_id"], d["pl_page_id"]))
    assert parsed == expected
    written = sorted((json.loads(r.value) for r in spark.read.text(out).collect()), key=lambda d: (d["cat_id"], d["pl_page_id"]))
    assert written == expected
    assert all(len(d) == 10 for d in written)


def test_json_writes_nulls(spark):
    df = spark.createDataFrame([(1, None)], "a bigint, b string")
    assert json.loads(df.select(service.json_record(["a", "b"]).alias("j")).first().j) == {"a": 1, "b": None}


def test_named_parameters_are_values(spark, views):
    sql = "select cat_title from category where cat_title = :title"
    assert [r.cat_title for r in service.select(spark, sql, args={"title": "Big"}).collect()] == ["Big"]
    # A made-up injection attempt stays a plain value.
    assert service.select(spark, sql, args={"title": "x' or '1'='1"}).count() == 0
