import pytest

from wikistale.functions.text import loose_title, simple_lower


@pytest.mark.parametrize(
    "title,folded",
    [
        ("ΑΛΦΑΣ", "αλφασ"),  # no final-sigma context
        ("ΣΑΣ ΑΣ", "σασ ασ"),
        ("İstanbul", "istanbul"),  # one code point, not two
        ("Café_Ünter", "café_ünter"),
        ("Кремень", "кремень"),
        ("ǅ", "ǆ"),
        ("", ""),
        (None, None),
    ],
)
def test_simple_lower(spark, title, folded):
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(simple_lower("t").alias("f")).first().f == folded


@pytest.mark.parametrize(
    "title,form",
    [
        (" Living_people\u00a0", "living people"),
        ("a _\u2003_ b", "a b"),
        ("CAFE\u0301", "caf\u00e9"),  # composed before it is folded
        ("Stra\u00dfe \u1e9e", "stra\u00dfe \u00df"),  # one character for one, never two
        ("\u0130", "\u0130"),  # has no simple folding
        ("\u03a3\u03c2", "\u03c3\u03c3"),
        ("a\x1fb", "a\x1fb"),  # a control character that is not white space
        ("_", ""),
        (None, None),
    ],
)
def test_loose_title(spark, title, form):
    assert spark.createDataFrame([(title,)], "t string").select(loose_title("t").alias("f")).first().f == form
