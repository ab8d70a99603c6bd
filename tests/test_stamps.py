from datetime import datetime

import pytest

from wikistale.functions import stamps

# Made-up stamps covering the dirty forms seen in wiki tables.
CASES = [
    ("20191231235959", True, datetime(2019, 12, 31, 23, 59, 59), 20191231235959.0),
    ("20200229120000", True, datetime(2020, 2, 29, 12, 0, 0), 20200229120000.0),
    ("20190229120000", False, None, 20190229120000.0),
    ("20191231235960", False, None, 20191231235960.0),
    ("20191301000000", False, None, 20191301000000.0),
    ("00000000000000", False, None, 0.0),
    ("20190101", False, None, 20190101.0),
    ("2019-01-01 00:00:00", False, None, None),
    ("", False, None, None),
    (" 20190101000000", False, None, None),
    (None, False, None, None),
]


@pytest.mark.parametrize("stamp,valid,when,number", CASES)
def test_stamp_reading(spark, stamp, valid, when, number):
    df = spark.createDataFrame([(stamp,)], "s string")
    row = df.select(
        stamps.is_valid_stamp("s").alias("valid"),
        stamps.stamp_to_timestamp("s").alias("when"),
        stamps.stamp_as_number("s").alias("number"),
    ).first()
    assert row.valid is valid
    assert row.when == when
    assert row.number == number


def test_scores_across_new_year(spark):
    df = spark.createDataFrame([("20191231235959", "20200101000000")], "a string, b string")
    row = df.select(stamps.digit_score("a", "b").alias("d"), stamps.seconds_score("a", "b").alias("s")).first()
    assert row.d == -8869764041.0
    assert row.s == -1.0


def test_unknown_metric_is_rejected():
    with pytest.raises(ValueError):
        stamps.score_function("minutes")
