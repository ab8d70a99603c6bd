"""Streaming ingest of dump lines into the four typed base tables.

Lines may land in any order across files: an insert line can arrive before
its file's ``CREATE TABLE`` header, and the packed and unpacked copies of a
dump may both arrive.  Each micro-batch therefore

* adds its header (non-insert) lines to the header state,
* takes the new insert lines plus those still waiting for a header,
* keeps one copy of each (dump, line number), skipping lines already handled;
  a dump and its ``.gz`` copy are one, other dumps of a table count as well,
* decodes lines whose header is complete into the typed tables, puts bad
  lines in quarantine and leaves the rest pending.

Every output of batch ``n`` goes to its own ``batch_id=n`` folder and is
rewritten if the batch is replayed after a failure; state is read only from
earlier batches.  Together with the stream checkpoint this makes a restart
neither lose nor repeat rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel
from pyspark.errors import AnalysisException

from ..sources.dumps import (
    DUMP_SCHEMAS,
    INSERT_PREFIX,
    DumpFile,
    complete_headers,
    decode_parsed,
    header_columns,
    parsed_insert_lines,
    quarantine_parsed,
    table_name_of,
)
from ..session import bounded_broadcast
from ..sources.tables import WIKI_TABLES

LINE_COLUMNS = ["file_name", "line_no", "line"]


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parquet rows at ``path``, or an empty frame when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _state(spark: SparkSession, path: str, before: int, schema: str) -> DataFrame:
    """Rows of a per-batch state folder written by batches earlier than ``before``."""
    df = _read_or_empty(spark, path, f"{schema}, batch_id int")
    return df.where(F.col("batch_id") < before).drop("batch_id")


class DumpIngestStream:
    """Folder layout and micro-batch logic of one streaming dump ingest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        # A replayed micro-batch rewrites only the folder this batch itself wrote.
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch_id={batch_id}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        lines_schema = "file_name string, line_no bigint, line string"
        batch = batch.select(*LINE_COLUMNS).persist()
        is_insert = F.col("line").startswith(INSERT_PREFIX)

        new_headers = batch.where(~is_insert)
        headers_so_far = _state(spark, self.path("headers"), batch_id, lines_schema).unionByName(new_headers)
        # Pending lines are a full snapshot per batch: only the previous one counts.
        pending_before = _read_or_empty(spark, f"{self.path('pending')}/batch_id={batch_id - 1}", lines_schema)
        handled = _state(spark, self.path("handled"), batch_id, "dump string, line_no bigint")

        candidates = (
            pending_before.unionByName(batch.where(is_insert))
            .withColumn("dump", F.regexp_replace("file_name", r"\.gz$", ""))
            .dropDuplicates(["dump", "line_no"])
            .join(handled, ["dump", "line_no"], "left_anti")
        )

        # Header metadata is tiny: a few dozen column names per file.  A header that a batch cuts off waits for its rest.
        heads: dict[str, tuple[str, ...]] = {}
        for r in (
            header_columns(headers_so_far)
            .join(complete_headers(headers_so_far), "file_name", "left_semi")
            .groupBy("file_name")
            .agg(F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("cols"))
            .collect()
        ):
            heads[r["file_name"]] = tuple(c["column_name"] for c in r["cols"])

        ready_files = list(heads)
        ready = candidates.where(F.col("file_name").isin(ready_files)).persist()
        waiting = candidates.where(~F.col("file_name").isin(ready_files)).select(*LINE_COLUMNS)

        counts = spark.createDataFrame(
            [(f, len(c)) for f, c in heads.items()], "file_name string, n_columns int"
        )
        # Parse once per batch; the quarantine and every typed table read this.
        parsed = (
            parsed_insert_lines(ready.select(*LINE_COLUMNS))
            .join(bounded_broadcast(counts, len(heads)), "file_name", "left")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        reasons = quarantine_parsed(parsed).withColumn("table_name", table_name_of("file_name"))

        for table in WIKI_TABLES:
            parts = [
                decode_parsed(parsed, table, DumpFile(f, cols))
                for f, cols in heads.items()
                if _table_of(f) == table
            ]
            if parts:
                self._write(reduce(DataFrame.unionByName, parts), f"tables/{table}", batch_id)

        self._write(reasons, "quarantine", batch_id)
        self._write(ready.select("dump", "line_no"), "handled", batch_id)
        self._write(waiting, "pending", batch_id)
        self._write(new_headers, "headers", batch_id)
        parsed.unpersist()
        ready.unpersist()
        batch.unpersist()

    def summary(self) -> DataFrame:
        """Rows loaded and lines rejected per base table so far."""
        spark = self.spark
        rows = []
        for table in WIKI_TABLES:
            schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DUMP_SCHEMAS[table].fields)
            loaded = _read_or_empty(spark, self.path(f"tables/{table}"), schema)
            rows.append(loaded.agg(F.count(F.lit(1)).alias("rows_loaded")).select(F.lit(table).alias("table_name"), "rows_loaded"))
        loaded = reduce(DataFrame.unionByName, rows)
        rejected = (
            _read_or_empty(spark, self.path("quarantine"), "file_name string, line_no bigint, reason string, table_name string")
            .groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        return loaded.join(rejected, "table_name", "left").select(
            "table_name", "rows_loaded", F.coalesce("n", F.lit(0)).cast("bigint").alias("lines_rejected")
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(f"tables/{name}")).drop("batch_id")


def _table_of(file_name: str) -> str:
    return file_name.rsplit("-", 1)[-1].split(".", 1)[0]


def stream_dump_ingest(lines: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Run the ingest over every available line, then return the per-table summary."""
    ingest = DumpIngestStream(lines.sparkSession, root)
    query = (
        lines.writeStream.foreachBatch(ingest.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ingest.summary()
