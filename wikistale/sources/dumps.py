"""Wiki SQL dumps: inventory, table headers, decoding and quarantine.

A dump is a text file of SQL: comments, ``SET``, ``DROP TABLE``, a
multi-line ``CREATE TABLE`` naming the columns in order, then long
``INSERT INTO `t` VALUES (...),(...);`` lines.  The jobs here work on dump
*lines* as a DataFrame (file_name, line_no, line), whether they come from a
table of landed lines or straight from the files (:func:`read_dump_files`).
Decoding is entirely built-in column expressions: extract tuples, then
fields, unescape, cast.  Only the table headers (a few dozen short rows) are
brought to the driver, to build the typed projection and to check that the
columns the jobs need are present.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sqldump import field_value, insert_tuples, once, tuple_fields
from ..session import reliable_checkpoint

INSERT_PREFIX = "INSERT INTO "

# Output schema of each decoded table, and the columns the staleness jobs
# read (a header lacking one of those is an error).
DUMP_SCHEMAS: dict[str, T.StructType] = {
    "page": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("page_namespace", T.IntegerType()),
            T.StructField("page_title", T.StringType()),
            T.StructField("page_is_redirect", T.IntegerType()),
            T.StructField("page_random", T.DoubleType()),
            T.StructField("page_touched", T.StringType()),
            T.StructField("page_latest", T.LongType()),
            T.StructField("page_len", T.LongType()),
        ]
    ),
    "pagelinks": T.StructType(
        [
            T.StructField("pl_from", T.LongType()),
            T.StructField("pl_namespace", T.IntegerType()),
            T.StructField("pl_title", T.StringType()),
            T.StructField("pl_from_namespace", T.IntegerType()),
        ]
    ),
    "categorylinks": T.StructType(
        [
            T.StructField("cl_from", T.LongType()),
            T.StructField("cl_to", T.StringType()),
            T.StructField("cl_sortkey", T.StringType()),
            T.StructField("cl_timestamp", T.TimestampNTZType()),
            T.StructField("cl_type", T.StringType()),
        ]
    ),
    "category": T.StructType(
        [
            T.StructField("cat_id", T.LongType()),
            T.StructField("cat_title", T.StringType()),
            T.StructField("cat_pages", T.IntegerType()),
            T.StructField("cat_subcats", T.IntegerType()),
            T.StructField("cat_files", T.IntegerType()),
        ]
    ),
}
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "page": ("page_id", "page_namespace", "page_title", "page_touched"),
    "pagelinks": ("pl_from", "pl_namespace", "pl_title"),
    "categorylinks": ("cl_from", "cl_to"),
    "category": ("cat_id", "cat_title", "cat_pages"),
}


class DumpError(ValueError):
    """A dump cannot be loaded: missing file, header or required column."""


def table_name_of(file_name) -> F.Column:
    """The table a dump file holds: after the last '-', up to the next '.'."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(F.substring_index(name, "-", -1), ".", 1)


def dump_inventory(lines: DataFrame) -> DataFrame:
    """One row per file: table, whether gzip-packed, line and insert-line counts."""
    return (
        lines.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("line").startswith(INSERT_PREFIX), True)).alias("n_insert_lines"),
        )
        .select(
            "file_name",
            table_name_of("file_name").alias("table_name"),
            F.col("file_name").endswith(".gz").alias("packed"),
            "n_lines",
            "n_insert_lines",
        )
    )


def header_columns(lines: DataFrame) -> DataFrame:
    """Column definitions of each file's ``CREATE TABLE`` statement.

    The statement spans the lines from ``CREATE TABLE`` to the first line
    starting with ``)`` after it; its column lines start with two spaces and
    a backticked name (keys and constraints do not).  One filtered scan keeps
    only those three kinds of line (a few dozen per file); the statement
    bounds and column positions are then found with small per-file windows.
    """
    line = F.col("line")
    is_create = line.startswith("CREATE TABLE")
    is_close = line.startswith(")")
    is_column = line.rlike(r"^  `[^`]+`")
    candidates = lines.where(is_create | is_close | is_column).select(
        "file_name", "line_no", "line",
        is_create.alias("_create"), is_close.alias("_close"), is_column.alias("_column"),
    )
    upto = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = candidates.select(
        "*",
        F.max(F.when(F.col("_create"), F.col("line_no"))).over(upto).alias("_last_create"),
        F.max(F.when(F.col("_close"), F.col("line_no"))).over(upto).alias("_last_close"),
        F.min(F.when(F.col("_create"), F.col("line_no"))).over(Window.partitionBy("file_name")).alias("_first_create"),
    )
    # Inside the first CREATE TABLE: after it, and no closing line since.
    inside = (
        F.col("_column")
        & (F.col("_last_create") == F.col("_first_create"))
        & (F.col("_last_close").isNull() | (F.col("_last_close") < F.col("_last_create")))
    )
    cols = located.where(inside)
    definition = F.regexp_extract("line", r"^  `[^`]+` ?(.*)$", 1)
    declared = F.regexp_extract(definition, r"^(.*?)(?: NOT NULL| NULL| DEFAULT| AUTO_INCREMENT|,?$)", 1)
    return cols.select(
        "file_name",
        F.row_number().over(Window.partitionBy("file_name").orderBy("line_no")).cast("int").alias("position"),
        F.regexp_extract("line", r"^  `([^`]+)`", 1).alias("column_name"),
        declared.alias("declared_type"),
        (~F.col("line").contains("NOT NULL")).alias("nullable"),
    )


def complete_headers(lines: DataFrame) -> DataFrame:
    """``file_name`` of the files whose ``CREATE TABLE`` statement is there from its first line to its last, without a gap."""
    first = lines.where(F.col("line").startswith("CREATE TABLE")).groupBy("file_name").agg(F.min("line_no").alias("first"))
    after = lines.join(first, "file_name").where("line_no >= first").select("file_name", "line_no", "first", "line").distinct()
    last = after.where(F.col("line").startswith(")")).groupBy("file_name").agg(F.min("line_no").alias("last"))
    statement = after.join(last, "file_name").where("line_no <= last").groupBy("file_name", "first", "last").count()
    return statement.where("count = last - first + 1").select("file_name")


def parsed_insert_lines(lines: DataFrame) -> DataFrame:
    """Insert lines with their tuples split into raw field tokens.

    Columns: file_name, line_no, well_formed, fields (array<array<string>>).
    """

    def split(found: Column) -> Column:
        return F.struct(found["well_formed"].alias("well_formed"), tuple_fields(found["tuples"]).alias("fields"))

    inserts = lines.where(F.col("line").startswith(INSERT_PREFIX))
    return inserts.select("file_name", "line_no", once(insert_tuples(F.col("line")), split).alias("_p")).select(
        "file_name", "line_no", "_p.well_formed", "_p.fields"
    )


def _field_counts(headers: DataFrame) -> DataFrame:
    return headers.groupBy("file_name").agg(F.count(F.lit(1)).cast("int").alias("n_columns"))


def parse_with_counts(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Insert lines parsed once, with their file's header column count.

    Columns: file_name, line_no, well_formed, fields, n_columns.  Both the
    quarantine and the typed decoding can start from this, so a refresh
    runs the expensive text parsing a single time.
    """
    counts = _field_counts(headers if headers is not None else header_columns(lines))
    return parsed_insert_lines(lines).join(counts, "file_name", "left")


def quarantine_parsed(parsed: DataFrame) -> DataFrame:
    """Bad lines among already parsed insert lines (see :func:`quarantine`)."""
    count_ok = F.coalesce(
        F.forall("fields", lambda f: F.size(f) == F.col("n_columns")), F.lit(False)
    )
    reason = F.when(~F.col("well_formed"), "unparsable").when(~count_ok, "field_count")
    return parsed.select("file_name", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine(lines: DataFrame) -> DataFrame:
    """Every insert line that cannot be loaded, with the reason.

    'unparsable' when the line is not a complete, well-formed statement;
    otherwise 'field_count' when some tuple's field count differs from its
    file's header.  Good lines, comments and DDL give no rows.
    """
    return quarantine_parsed(parse_with_counts(lines))


@dataclass(frozen=True)
class DumpFile:
    file_name: str
    columns: tuple[str, ...]


def choose_dump_files(lines: DataFrame) -> dict[str, list[DumpFile]]:
    """The dumps of each table, with their header columns (small metadata on the driver).

    Packed and unpacked copies of one dump, which differ in their name by
    ``.gz``, are identical; the packed copy is read and the other ignored, so
    no row is loaded twice.
    """
    inv = dump_inventory(lines).select("file_name", "table_name", "packed")
    heads = header_columns(lines).groupBy("file_name").agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("cols")
    )
    rows = inv.join(heads, "file_name", "left").collect()
    chosen: dict[str, list[DumpFile]] = {}
    seen: set[str] = set()
    for r in sorted(rows, key=lambda r: (r["table_name"], not r["packed"], r["file_name"])):
        name = r["file_name"].removesuffix(".gz")
        if name in seen:
            continue
        seen.add(name)
        cols = tuple(c["column_name"] for c in (r["cols"] or []))
        chosen.setdefault(r["table_name"], []).append(DumpFile(r["file_name"], cols))
    return chosen


def check_headers(table: str, dumps: list[DumpFile] | None) -> None:
    """Raise when a table has no dump, or one whose header lacks a required column."""
    if not dumps:
        raise DumpError(f"no dump file for table {table!r}")
    for dump in dumps:
        if not dump.columns:
            raise DumpError(f"dump {dump.file_name!r} has no CREATE TABLE header")
        missing = [c for c in REQUIRED_COLUMNS[table] if c not in dump.columns]
        if missing:
            raise DumpError(f"dump {dump.file_name!r} lacks required columns {missing}")


def decode_files(
    parsed: DataFrame, file_names: list[str], columns: tuple[str, ...], schema: T.StructType, keep: Sequence[Column] = ()
) -> DataFrame:
    """Typed rows of the parsed insert lines of files whose headers all name ``columns``; ``keep`` adds columns of the line."""
    n = len(columns)
    good = (
        parsed.where(F.col("file_name").isin(file_names))
        .where(F.col("well_formed") & F.forall("fields", lambda f: F.size(f) == F.lit(n)))
        .select(*keep, F.explode("fields").alias("f"))
    )
    position = {name: i for i, name in enumerate(columns)}
    out = []
    for field in schema.fields:
        if field.name in position:
            text = field_value(F.col("f")[position[field.name]])
            out.append(text.try_cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return good.select(*[c for c in good.columns if c != "f"], *out)


def decode_parsed(parsed: DataFrame, table: str, dump: DumpFile, schema: T.StructType | None = None) -> DataFrame:
    """Typed rows of one table from already parsed insert lines (see :func:`decode_table`)."""
    return decode_files(parsed, [dump.file_name], dump.columns, schema or DUMP_SCHEMAS[table])


def decode_table(lines: DataFrame, table: str, dump: DumpFile, schema: T.StructType | None = None) -> DataFrame:
    """Typed rows of one table from its dump's insert lines.

    Fields map to the header's columns by position and are cast to
    ``schema`` (by name; absent optional columns are null).  Lines that do
    not parse, or whose tuples' field counts differ from the header, give no
    rows (see :func:`quarantine`).  Every tuple is one row; repeats are kept.
    """
    parsed = parsed_insert_lines(lines.where(F.col("file_name") == dump.file_name))
    return decode_parsed(parsed, table, dump, schema)


def decode_dump_table(lines: DataFrame, table: str) -> DataFrame:
    """Decode every distinct dump of ``table``, each by its own header.

    Lines are parsed once and the parsed ones are checkpointed: otherwise the
    parsing would be repeated in every expression that reads its result.
    """
    dumps = choose_dump_files(lines).get(table)
    check_headers(table, dumps)
    files = [dump.file_name for dump in dumps]
    parsed = reliable_checkpoint(parsed_insert_lines(lines.where(F.col("file_name").isin(files))))
    return reduce(DataFrame.unionByName, [decode_parsed(parsed, table, dump) for dump in dumps])


def read_dump_files(spark: SparkSession, path: str, pattern: str = "*.sql*") -> DataFrame:
    """Dump files of a landing folder as (file_name, line_no, line) rows.

    Gzip-packed files are decompressed inside the scan.  Line numbers are
    dense per file without gathering a file into one task: each row's index
    within its input partition is offset by the line counts of the same
    file's earlier partitions (a small per-partition count table).  A gzip
    file cannot be split, so it is read by one task and its rows are spread
    out again by the first shuffle that uses them.
    """
    raw = (
        spark.read.option("pathGlobFilter", pattern)
        .text(path)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("line"),
        )
    )
    blocks = raw.groupBy("file_name", "_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_name", "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    numbered = raw.join(offsets, ["file_name", "_part"]).select(
        "file_name",
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )
    # Spread the lines of unsplittable (gzip) files over the cluster before parsing.
    return numbered.repartition("file_name", "line_no")


# Reference SQL (DuckDB dialect) over a view named dump_lines.
DUMP_SCAN_SQL = """
SELECT file_name, split_part(string_split(file_name, '-')[-1], '.', 1) AS table_name,
       ends_with(file_name, '.gz') AS packed, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE starts_with(line, 'INSERT INTO ')) AS n_insert_lines
FROM dump_lines GROUP BY file_name
"""
