import os
from collections import Counter

from pyspark.sql import functions as F

from wikistale import jobs
from wikistale.sources.tables import read_table
from wikistale.streaming.dumps import DumpIngestStream, stream_dump_ingest
from wikistale.sources import dumps


def _split(df, folder, parts, order):
    """Write ``df`` as several Parquet files, in stored order, to stream them one by one."""
    numbered = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark").sql.Window.orderBy(*order)))
    for i in range(1, parts + 1):
        numbered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:02d}")
    return [f"{folder}/part{i:02d}" for i in range(1, parts + 1)]


def _stage_files(spark, folder, src_parts):
    """Move the split files into one landing folder (copying, so nothing is deleted)."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(src_parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                with open(os.path.join(part, name), "rb") as src, open(os.path.join(folder, f"f{i:02d}.parquet"), "wb") as dst:
                    dst.write(src.read())


def test_dump_ingest_stream_equals_batch(spark, data_dir, scratch):
    lines = read_table(spark, os.path.join(data_dir, "odd"), "dump_lines")
    parts = _split(lines, f"{scratch}/split", 5, ["file_name", "line_no"])
    landing = f"{scratch}/landing"
    _stage_files(spark, landing, parts[::-1])  # later lines land first
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    summary = {r.table_name: (r.rows_loaded, r.lines_rejected) for r in stream_dump_ingest(stream, f"{scratch}/out", f"{scratch}/ck").collect()}
    ingest = DumpIngestStream(spark, f"{scratch}/out")
    bad = dumps.quarantine(lines).withColumn("t", dumps.table_name_of("file_name"))
    for table in ("page", "pagelinks", "categorylinks", "category"):
        batch = dumps.decode_dump_table(lines, table)
        assert Counter(map(tuple, ingest.table(table).collect())) == Counter(map(tuple, batch.collect())), table
        rejected = bad.where(F.col("t") == table).select("line_no").distinct().count()
        assert summary[table] == (batch.count(), rejected)


def test_dump_ingest_stream_loads_every_dump_of_a_table(spark, data_dir, scratch):
    lines = read_table(spark, os.path.join(data_dir, "odd"), "dump_lines").where(dumps.table_name_of("file_name") == "category")
    # A made-up second dump: the same lines under another date, with other titles.
    other = lines.withColumn("file_name", F.concat(F.lit("later-"), "file_name")).withColumn("line", F.regexp_replace("line", ",'", ",'Later_"))
    both = lines.unionByName(other)
    both.coalesce(1).write.parquet(f"{scratch}/landing")
    stream = spark.readStream.schema(lines.schema).parquet(f"{scratch}/landing")
    stream_dump_ingest(stream, f"{scratch}/out", f"{scratch}/ck")
    batch = Counter(map(tuple, dumps.decode_dump_table(both, "category").collect()))
    assert sum(batch.values()) > dumps.decode_dump_table(lines, "category").count()
    assert Counter(map(tuple, DumpIngestStream(spark, f"{scratch}/out").table("category").collect())) == batch


def test_header_cut_by_a_batch(spark, scratch):
    """Rows wait until their file's header is complete, also if its lines arrive out of order."""
    name = "madeup-latest-category.sql.gz"
    header = ["CREATE TABLE `category` (", "  `cat_id` int,", "  `cat_title` varbinary(255),", "  `cat_pages` int", ");"]
    lines = [(name, k, line) for k, line in enumerate([*header, "INSERT INTO `category` VALUES (1,'A',3),(2,'B',4);"])]
    ingest = DumpIngestStream(spark, f"{scratch}/cut")
    for batch_id, some in enumerate([lines[:2] + lines[5:], lines[4:5], lines[2:4], lines[5:]]):
        ingest.process(spark.createDataFrame(some, "file_name string, line_no bigint, line string"), batch_id)
    found = {r.table_name: (r.rows_loaded, r.lines_rejected) for r in ingest.summary().collect()}
    assert found["category"] == (2, 0)


def test_added_and_replaced_input(spark, small, scratch):
    log = spark.read.parquet(f"{small}/api_requests.parquet").limit(200)
    path = f"{scratch}/api_requests.parquet"

    def counted():
        return jobs.stream_request_counts(spark, scratch).agg({"requests": "sum"}).first()[0]

    middle = log.orderBy("logged_at").offset(100).first()["logged_at"]
    half = log.where(F.col("logged_at") < middle)
    half.coalesce(1).write.parquet(path)
    assert counted() == half.select("request_id").distinct().count()
    log.where(F.col("logged_at") >= middle).coalesce(1).write.mode("append").parquet(path)
    assert counted() == log.select("request_id").distinct().count()
    half.coalesce(1).write.mode("overwrite").parquet(path)
    assert counted() == half.select("request_id").distinct().count()
