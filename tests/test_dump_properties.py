from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wikistale.sources import dumps

# Characters that stress the value syntax: quotes, backslashes, tuple
# separators, control characters the escapes name, the word NULL, accents.
ALPHABET = st.sampled_from(list("ab'\\\"(),;\n\r\t\x00\x1a\x08 _%éÑЖΣ") + ["NULL", "),(", "\\n"])
TITLES = st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=60)


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append(
            {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r", "\t": "\\t", "\x00": "\\0", "\x1a": "\\Z", "\x08": "\\b"}.get(ch, ch)
        )
    return "".join(out)


HEADER = [
    "CREATE TABLE `category` (",
    "  `cat_id` int(10) unsigned NOT NULL,",
    "  `cat_title` varbinary(255) NOT NULL,",
    "  `cat_pages` int(11) NOT NULL DEFAULT '0',",
    "  `cat_subcats` int(11) NOT NULL DEFAULT '0',",
    "  `cat_files` int(11) NOT NULL DEFAULT '0'",
    ") ENGINE=InnoDB;",
]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(titles=TITLES, per_line=st.integers(min_value=1, max_value=7))
def test_any_title_survives_encoding_and_decoding(spark, titles, per_line):
    tuples = [f"({i},'{_escape(t)}',{i - 3},0,0)" for i, t in enumerate(titles)]
    inserts = [
        "INSERT INTO `category` VALUES " + ",".join(tuples[j:j + per_line]) + ";"
        for j in range(0, len(tuples), per_line)
    ]
    rows = [("w-category.sql", n + 1, line) for n, line in enumerate(HEADER + inserts)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = sorted((r.cat_id, r.cat_title, r.cat_pages) for r in dumps.decode_dump_table(lines, "category").collect())
    assert got == [(i, t, i - 3) for i, t in enumerate(titles)]
    assert dumps.quarantine(lines).count() == 0


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(titles=TITLES, cuts=st.lists(st.floats(min_value=0.0, max_value=0.999), min_size=1, max_size=8))
def test_lines_cut_short_are_quarantined_and_load_nothing(spark, titles, cuts):
    # Made-up transfer damage: each insert line is cut at some point before its end.
    line = "INSERT INTO `category` VALUES " + ",".join(
        f"({i},'{_escape(t)}',0,0,0)" for i, t in enumerate(titles)
    ) + ";"
    damaged = sorted({line[: max(1, int(c * (len(line) - 1)))] for c in cuts})
    damaged = [d for d in damaged if d.startswith("INSERT INTO ")]
    rows = [("w-category.sql", n + 1, text) for n, text in enumerate(HEADER + damaged)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    assert dumps.decode_dump_table(lines, "category").count() == 0
    reasons = {r.line_no: r.reason for r in dumps.quarantine(lines).collect()}
    assert reasons == {len(HEADER) + n + 1: "unparsable" for n in range(len(damaged))}
