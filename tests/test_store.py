import pytest

from wikistale.plans.store import TableStore


def test_catalog_switches_all_tables_at_once(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.published() == {}
    with pytest.raises(KeyError):
        store.path("page")
    first = store.write_tables({"a": spark.range(3), "b": spark.range(1)}, run_id="20260101T000000-first")
    assert store.published() == first
    second = store.write_tables({"a": spark.range(5)}, run_id="20260102T000000-second")
    published = store.published()
    assert published["a"] == second["a"]
    assert published["b"] == first["b"]
    assert store.read("a").count() == 5
    # An existing snapshot folder is never replaced.
    with pytest.raises(Exception):
        store.stage("20260102T000000-second", "a", spark.range(7))
    assert store.read("a").count() == 5
