"""Streaming jobs over the service's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ..functions.times import instant_to_ntz, ntz_to_instant
from ..operators.requests import LOOKUP_PATH, answer_lookups, lookup_answers
from ..session import reliable_checkpoint

# How late a request may be logged after it was received and still count.
LATE_LIMIT = "48 hours"


def read_log_stream(
    spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*", files_per_batch: int | None = None
) -> DataFrame:
    """The request log as a stream of the Parquet files in ``folder`` matching ``glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run_available(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_category_lookups(
    log: DataFrame, most_outdated: DataFrame, output: str, checkpoint: str
) -> DataFrame:
    """Answer lookups as log lines arrive; each request id is answered once.

    Copies of a request share their logged_at, so deduplication needs state
    only within the watermark on logged_at.  The answers side is the stored
    most-outdated table reduced to one row per top category, checkpointed
    once and broadcast into every micro-batch.
    The Parquet sink commits each micro-batch exactly once with the
    checkpoint, so restarts neither lose nor repeat answers.
    """
    lookups = (
        log.where(F.col("path") == LOOKUP_PATH)
        .select("request_id", "received_at", "category", ntz_to_instant(F.col("logged_at")).alias("_logged"))
        .withWatermark("_logged", LATE_LIMIT)
        .dropDuplicatesWithinWatermark(["request_id"])
    )
    # The static side would be re-evaluated by every micro-batch; it is at
    # most one row per top category, so it is computed and checkpointed once.
    answers = reliable_checkpoint(lookup_answers(most_outdated))
    answered = answer_lookups(lookups, answers)
    _run_available(answered.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return log.sparkSession.read.parquet(output)


def stream_request_counts(log: DataFrame, output: str, checkpoint: str, compact_every: int = 50) -> DataFrame:
    """Requests per path and hour of receipt, accepting lines up to two days late.

    Update mode emits every changed (hour, path) count at each micro-batch,
    including hours still open at the end of the input; each batch's updates
    are written to their own folder (rewritten if the batch is replayed), and
    the current answer is the latest update per key.  Every
    ``compact_every`` batches the latest counts so far are also written as a
    snapshot, so reading the answer touches one snapshot and at most that
    many recent batch folders however long the stream has run.
    """
    spark = log.sparkSession
    counts = (
        log.select("request_id", "path", ntz_to_instant(F.col("received_at")).alias("_received"))
        .withWatermark("_received", LATE_LIMIT)
        .dropDuplicatesWithinWatermark(["request_id"])
        .groupBy(F.window("_received", "1 hour"), "path")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(instant_to_ntz(F.col("window.start")).alias("window_start"), "path", "requests")
    )

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch rewrites only the folders this batch itself wrote.
        batch.write.mode("overwrite").parquet(f"{output}/updates/batch_id={batch_id}")
        if batch_id > 0 and batch_id % compact_every == 0:
            latest_counts(spark, output, upto=batch_id).write.mode("overwrite").parquet(
                f"{output}/snapshots/upto={batch_id}"
            )

    _run_available(counts.writeStream.outputMode("update").foreachBatch(write_updates), checkpoint)
    return latest_counts(spark, output)


_COUNT_SCHEMA = "window_start timestamp_ntz, path string, requests bigint"


def _read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def latest_counts(spark: SparkSession, output: str, upto: int | None = None) -> DataFrame:
    """The current count per (window_start, path): newest snapshot plus later batch updates."""
    snapshots = _read_parquet_or_empty(spark, f"{output}/snapshots", f"{_COUNT_SCHEMA}, upto bigint")
    if upto is not None:
        snapshots = snapshots.where(F.col("upto") < upto)
    # One number per snapshot folder: the partition values, not the data.
    newest = snapshots.agg(F.max("upto")).first()[0]
    base = (
        snapshots.where(F.col("upto") == newest).select("window_start", "path", "requests", F.col("upto").alias("batch_id"))
        if newest is not None
        else spark.createDataFrame([], f"{_COUNT_SCHEMA}, batch_id bigint")
    )
    updates = _read_parquet_or_empty(spark, f"{output}/updates", f"{_COUNT_SCHEMA}, batch_id bigint")
    if newest is not None:
        updates = updates.where(F.col("batch_id") > newest)
    if upto is not None:
        updates = updates.where(F.col("batch_id") <= upto)
    return (
        base.unionByName(updates)
        .groupBy("window_start", "path")
        .agg(F.max_by("requests", "batch_id").alias("requests"))
    )
