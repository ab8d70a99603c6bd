import pytest

from wikistale.schema import OUTDATED_SCHEMA, conform, conform_by_position


def test_conform_by_position_renames_and_casts(spark):
    # Made-up row in the order an insert-select would deliver it, with narrower types.
    df = spark.createDataFrame(
        [(1, "A", "20200101000000", 2, "B", "20210101000000", -1.0, 10, "Cat", 5)],
        "a int, b string, c string, d int, e string, f string, g double, h int, i string, j bigint",
    )
    out = conform_by_position(df, OUTDATED_SCHEMA)
    assert [f.dataType for f in out.schema] == [f.dataType for f in OUTDATED_SCHEMA]
    assert out.columns == list(OUTDATED_SCHEMA.names)
    assert out.first().pl_page_id == 2


def test_conform_by_position_checks_width(spark):
    with pytest.raises(ValueError):
        conform_by_position(spark.createDataFrame([(1,)], "a int"), OUTDATED_SCHEMA)


def test_conform_selects_by_name(spark):
    df = spark.createDataFrame([("x", 1)], "cat_title string, cat_id int")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("cat_id", T.LongType()), T.StructField("cat_title", T.StringType())])
    assert [tuple(r) for r in conform(df, schema).collect()] == [(1, "x")]
