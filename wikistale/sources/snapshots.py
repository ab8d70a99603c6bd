"""Successive dumps of one wiki: every snapshot decoded into the four base tables at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_run_id, reliable_checkpoint, work_root
from .dumps import DUMP_SCHEMAS, check_headers, choose_dump_files, decode_files, parse_with_counts, quarantine_parsed
from .tables import WIKI_TABLES, WikiTables


class Snapshots:
    """The base tables of every snapshot of ``lines(snapshot, file_name, line_no, line)``, decoded once and stored by snapshot.

    ``names`` lists the snapshots in order.  Each dump file is read by its own
    header, packed copies of a file are read once, and malformed lines give no
    rows (see :meth:`quarantine`).
    """

    def __init__(self, lines: DataFrame, tables: tuple[str, ...] = WIKI_TABLES):
        self.spark = lines.sparkSession
        self.names = [r[0] for r in lines.select("snapshot").distinct().orderBy("snapshot").collect()]
        # A file's name is unique within its snapshot.
        named = lines.select(F.concat_ws("/", "snapshot", "file_name").alias("file_name"), "line_no", "line")
        chosen = choose_dump_files(named)
        for table in tables:
            check_headers(table, chosen.get(table))
        files = [dump.file_name for table in tables for dump in chosen[table]]
        self._parsed = reliable_checkpoint(parse_with_counts(named.where(F.col("file_name").isin(files))))
        self._root = f"{work_root(self.spark)}/snapshots/{new_run_id()}"
        snapshot = F.substring_index("file_name", "/", 1).alias("snapshot")
        for table in tables:
            layouts: dict[tuple[str, ...], list[str]] = {}
            for dump in chosen[table]:
                layouts.setdefault(dump.columns, []).append(dump.file_name)
            parts = [decode_files(self._parsed, names, columns, DUMP_SCHEMAS[table], [snapshot]) for columns, names in layouts.items()]
            reduce(DataFrame.unionByName, parts).write.partitionBy("snapshot").parquet(f"{self._root}/{table}")

    def all(self, table: str) -> DataFrame:
        """Rows of ``table`` in all snapshots, with ``snapshot``."""
        schema = T.StructType([*DUMP_SCHEMAS[table].fields, T.StructField("snapshot", T.StringType())])
        return self.spark.read.schema(schema).parquet(f"{self._root}/{table}")

    def tables(self, snapshot: str) -> WikiTables:
        """The base tables of one snapshot."""
        return WikiTables(*(self.all(t).where(F.col("snapshot") == snapshot).drop("snapshot") for t in WIKI_TABLES))

    def quarantine(self) -> DataFrame:
        """Insert lines that could not be loaded: snapshot, file_name, line_no and reason."""
        place = F.split("file_name", "/", 2)
        bad = quarantine_parsed(self._parsed)
        return bad.select(place[0].alias("snapshot"), place[1].alias("file_name"), "line_no", "reason")
