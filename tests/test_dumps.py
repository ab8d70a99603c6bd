import gzip
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wikistale.plans.refresh import decode_base_tables
from wikistale.sources import dumps
from wikistale.sources.tables import read_table

from .dump_parser import Bad, parse_values

# A made-up page dump with awkward titles: quotes, ),( inside quotes, a
# trailing backslash, the text NULL, an empty title, escaped and literal
# backslash-n, and an accent.
HEADER = [
    "-- comment lines and DDL yield no rows",
    "DROP TABLE IF EXISTS `page`;",
    "CREATE TABLE `page` (",
    "  `page_id` int(8) unsigned NOT NULL,",
    "  `page_namespace` int(11) NOT NULL,",
    "  `page_title` varbinary(255) NOT NULL,",
    "  `page_touched` varbinary(14) DEFAULT NULL,",
    "  PRIMARY KEY (`page_id`)",
    ");",
]
INSERTS = [
    "INSERT INTO `page` VALUES (1,0,'O\\'Brien','20200101000000'),(2,0,'A_(b),(c)','20200101000000'),"
    "(3,0,'Back\\\\','20200101000000');",
    "INSERT INTO `page` VALUES (4,0,'NULL',NULL),(5,-1,'','20200101000000'),(6,0,'a\\nb','20200101000000'),"
    "(7,0,'a\\\\nb','20200101000000'),(8,0,'Café','20200101000000');",
]
EXPECTED_TITLES = ["O'Brien", "A_(b),(c)", "Back\\", "NULL", "", "a\nb", "a\\nb", "Café"]


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_awkward_values_decode_exactly(spark):
    lines = _lines(spark, {"examplewiki-latest-page.sql": HEADER + INSERTS})
    got = dumps.decode_dump_table(lines, "page").orderBy("page_id").collect()
    assert [r.page_title for r in got] == EXPECTED_TITLES
    assert [r.page_id for r in got if r.page_touched is None] == [4]
    assert got[4].page_namespace == -1


def test_packed_and_unpacked_copies_load_once(spark):
    lines = _lines(
        spark,
        {"examplewiki-latest-page.sql": HEADER + INSERTS, "examplewiki-latest-page.sql.gz": HEADER + INSERTS},
    )
    assert dumps.decode_dump_table(lines, "page").count() == 8


def test_reordered_and_extra_header_columns_match_by_name(spark):
    header = HEADER[:3] + [
        "  `page_title` varbinary(255) NOT NULL,",
        "  `page_extra` int NOT NULL,",
        "  `page_id` int(8) unsigned NOT NULL,",
        "  `page_namespace` int(11) NOT NULL,",
        "  `page_touched` varbinary(14) DEFAULT NULL",
        ");",
    ]
    insert = "INSERT INTO `page` VALUES ('X\\'y',7,1,0,'20200101000000');"
    got = dumps.decode_dump_table(_lines(spark, {"w-page.sql": header + [insert]}), "page").collect()
    assert [(r.page_id, r.page_title, r.page_namespace) for r in got] == [(1, "X'y", 0)]


def test_header_without_inserts_gives_empty_typed_table(spark):
    df = dumps.decode_dump_table(_lines(spark, {"w-page.sql": HEADER}), "page")
    assert df.count() == 0
    assert df.schema == dumps.DUMP_SCHEMAS["page"]


def test_missing_required_column_is_an_error(spark):
    header = [line for line in HEADER if "page_touched" not in line]
    with pytest.raises(dumps.DumpError):
        dumps.decode_dump_table(_lines(spark, {"w-page.sql": header + INSERTS}), "page")


def test_bad_lines_are_quarantined_not_loaded(spark):
    cut = INSERTS[0][: len(INSERTS[0]) // 2]
    wrong_count = "INSERT INTO `page` VALUES (9,0,'x');"
    lines = _lines(spark, {"w-page.sql": HEADER + INSERTS + [cut, wrong_count]})
    assert dumps.decode_dump_table(lines, "page").count() == 8
    bad = {(r.line_no, r.reason) for r in dumps.quarantine(lines).collect()}
    assert bad == {(12, "unparsable"), (13, "field_count")}


def test_header_schema(spark):
    rows = dumps.header_columns(_lines(spark, {"w-page.sql": HEADER})).orderBy("position").collect()
    assert [(r.position, r.column_name, r.declared_type, r.nullable) for r in rows] == [
        (1, "page_id", "int(8) unsigned", False),
        (2, "page_namespace", "int(11)", False),
        (3, "page_title", "varbinary(255)", False),
        (4, "page_touched", "varbinary(14)", True),
    ]


def test_decoder_matches_brute_force_parser(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        lines = read_table(spark, os.path.join(data_dir, scale), "dump_lines")
        chosen = dumps.choose_dump_files(lines)
        rows = lines.collect()
        for table, (dump, *others) in chosen.items():
            assert not others
            if table not in dumps.DUMP_SCHEMAS:
                continue
            expected = Counter()
            n = len(dump.columns)
            for r in rows:
                if r.file_name != dump.file_name or not r.line.startswith("INSERT INTO "):
                    continue
                try:
                    tuples = parse_values(r.line)
                except Bad:
                    continue
                if any(len(t) != n for t in tuples):
                    continue
                for t in tuples:
                    values = dict(zip(dump.columns, t))
                    expected[tuple(_typed(values.get(f.name), f) for f in dumps.DUMP_SCHEMAS[table].fields)] += 1
            got = Counter(tuple(_plain(v) for v in row) for row in dumps.decode_table(lines, table, dump).collect())
            assert got == expected, (scale, table)


def test_quarantine_matches_brute_force_parser(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "odd"), "dump_lines")
    counts = {r.file_name: r.n for r in dumps.header_columns(lines).groupBy("file_name").agg(F.count("*").alias("n")).collect()}
    expected = set()
    for r in lines.collect():
        if not r.line.startswith("INSERT INTO "):
            continue
        try:
            tuples = parse_values(r.line)
        except Bad:
            expected.add((r.file_name, r.line_no, "unparsable"))
            continue
        if any(len(t) != counts.get(r.file_name, -1) for t in tuples):
            expected.add((r.file_name, r.line_no, "field_count"))
    got = {(r.file_name, r.line_no, r.reason) for r in dumps.quarantine(lines).collect()}
    assert got == expected


def test_read_dump_files_plain_and_gzip(spark, scratch):
    text = "\n".join(HEADER + INSERTS) + "\n"
    with open(os.path.join(scratch, "examplewiki-latest-page.sql"), "w", encoding="utf-8") as fh:
        fh.write(text)
    packed_dir = os.path.join(scratch, "packed")
    os.makedirs(packed_dir)
    with gzip.open(os.path.join(packed_dir, "examplewiki-latest-page.sql.gz"), "wt", encoding="utf-8") as fh:
        fh.write(text)
    for folder in (scratch, packed_dir):
        lines = dumps.read_dump_files(spark, folder)
        numbered = sorted((r.line_no, r.line) for r in lines.collect())
        assert numbered == list(enumerate(HEADER + INSERTS, start=1))
        assert sorted(r.page_title for r in dumps.decode_dump_table(lines, "page").collect()) == sorted(EXPECTED_TITLES)


def test_round_trip_through_dump_text(spark, small):
    """Render the base tables as dump lines with Spark, decode them, compare."""
    from wikistale.sources.tables import WikiTables

    t = WikiTables.load(spark, small)
    lines = []
    for table in ("page", "pagelinks", "categorylinks", "category"):
        schema = dumps.DUMP_SCHEMAS[table]
        df = getattr(t, table).select(*schema.names)
        header = [f"CREATE TABLE `{table}` ("] + [f"  `{c}` text NOT NULL," for c in schema.names] + [");"]
        body = _render_inserts(df, table)
        lines.append(
            spark.createDataFrame([(f"w-{table}.sql", i + 1, l) for i, l in enumerate(header)], "file_name string, line_no bigint, line string")
        )
        lines.append(body.select(F.lit(f"w-{table}.sql").alias("file_name"), (F.col("n") + 100).alias("line_no"), "line"))
    all_lines = lines[0]
    for part in lines[1:]:
        all_lines = all_lines.unionByName(part)
    decoded = decode_base_tables(all_lines)
    for table, df in decoded.items():
        original = getattr(t, table).select(*dumps.DUMP_SCHEMAS[table].names)
        for c, f in zip(original.columns, dumps.DUMP_SCHEMAS[table].fields):
            original = original.withColumn(c, F.col(c).cast(f.dataType))
        assert Counter(map(tuple, df.collect())) == Counter(map(tuple, original.collect())), table


def _render_inserts(df, table):
    def lit(c):
        s = F.col(c).cast("string")
        esc = F.regexp_replace(F.regexp_replace(F.regexp_replace(s, r"\\", r"\\\\"), "'", r"\\'"), "\n", r"\\n")
        quoted = F.concat(F.lit("'"), esc, F.lit("'"))
        numeric = dict(df.dtypes)[c] in ("bigint", "int", "double")
        return F.when(F.col(c).isNull(), F.lit("NULL")).otherwise(s if numeric else quoted)

    tuples = df.select(F.concat(F.lit("("), F.concat_ws(",", *[lit(c) for c in df.columns]), F.lit(")")).alias("t"))
    grouped = tuples.withColumn("g", F.abs(F.hash("t")) % 5).groupBy("g").agg(F.collect_list("t").alias("ts"))
    return grouped.select(
        F.col("g").alias("n"),
        F.concat(F.lit(f"INSERT INTO `{table}` VALUES "), F.array_join("ts", ","), F.lit(";")).alias("line"),
    )


def _typed(field, schema_field):
    if field is None:
        return None
    kind, value = field
    if kind == "n":
        return None
    name = schema_field.dataType.typeName()
    if name in ("long", "integer"):
        try:
            return int(value)
        except ValueError:
            return None
    if name == "double":
        return round(float(value), 9)
    if name == "timestamp_ntz":
        from datetime import datetime

        try:
            return datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    return value


def _plain(v):
    return round(v, 9) if isinstance(v, float) else v


def test_line_numbers_are_dense_across_many_splits(spark, scratch):
    # A made-up dump large enough to be read as many input partitions.
    n = 30000
    path = os.path.join(scratch, "examplewiki-latest-pagelinks.sql")
    with open(path, "w", encoding="utf-8") as fh:
        for i in range(1, n + 1):
            fh.write(f"-- line {i:06d} {'x' * (i % 17)}\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = dumps.read_dump_files(spark, scratch)
        raw = lines.select("line_no", "line")
        splits = spark.read.text(path).rdd.getNumPartitions()
        rows = sorted(raw.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert splits > 5
    assert [r.line_no for r in rows] == list(range(1, n + 1))
    assert all(r.line.startswith(f"-- line {r.line_no:06d} ") for r in rows)


def test_every_distinct_dump_of_a_table_is_loaded(spark):
    # Made-up dumps: two months of one table, the first both packed and unpacked, with different column orders.
    def dump(name, columns, values):
        head = ["CREATE TABLE `category` (", *[f"  `{c}` {kind}," for c, kind in columns], ") ENGINE=InnoDB;"]
        return [(name, n, line) for n, line in enumerate([*head, f"INSERT INTO `category` VALUES {values};"], 1)]

    columns = [("cat_id", "int(10)"), ("cat_title", "varbinary(255)"), ("cat_pages", "int(11)")]
    rows = [
        *dump("wiki-1-category.sql", columns, "(1,'A',5)"),
        *dump("wiki-1-category.sql.gz", columns, "(1,'A',5)"),
        *dump("wiki-2-category.sql.gz", [columns[1], columns[0], columns[2]], "('B',2,7)"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    found = dumps.decode_dump_table(lines, "category").select("cat_id", "cat_title", "cat_pages").collect()
    assert sorted(map(tuple, found)) == [(1, "A", 5), (2, "B", 7)]
