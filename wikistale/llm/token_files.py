"""Files of token ids in which any single document can be read without its neighbours.

A folder holds a zstandard dictionary, shard files and a table of the shards.
The dictionary is trained on serialized id arrays of a sample of documents, so
that short documents compress well each on its own.  A shard holds:

* one zstandard frame per document, in ascending doc_id order;
* the index: one :data:`ENTRY` per document, with the end of its frame;
* the footer: number of documents, width of an id in bytes, and the SHA-256 of the dictionary.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import written
from .tokens import encoder, shared_definition
from .words import blocks

ENTRY = np.dtype([("end", "<u8"), ("doc_id", "<i8"), ("has_id", "u1"), ("n_ids", "<u4")])
FOOTER = "<QB32s"
# Texts that the dictionary is trained on: about so many, each of at most so many characters.
SAMPLE, SAMPLE_CHARS = 2000, 8000
DICTIONARY_BYTES = 64 << 10
SHARDS = "shard int, file string, documents long, n_ids long"


def _open(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for arrays like ``samples``; too few to train on serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or bytes(8)


def narrow(ids: bytes, width: int) -> bytes:
    """32-bit ids as ``width``-byte ones."""
    return ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every document of ``docs(doc_id, text)`` into shard files under ``folder``; returns the shard table.

    Null and empty texts consist of the end id.  Rows without doc_id come
    first; repeated rows are written as often as they occur, ordered by a hash
    of their text.  An empty table gives a folder without documents.  A task
    that runs again writes a new file, and only the table of shards says which
    files count.
    """
    spark = docs.sparkSession
    definition = shared_definition(spark, tokenizer)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    words = encoder(definition.value, end_id)
    some = docs.where(F.length("text").between(1, SAMPLE_CHARS) & (F.rand(7) < SAMPLE / max(1, docs.count())))
    texts = [r["text"].encode() for r in some.select("text").collect()]
    width = 2 if max(words.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    dictionary = train_dictionary([narrow(words.encode(t), width) for t in texts])
    digest = hashlib.sha256(dictionary).digest()
    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, store, index, end, out = encoder(definition.value, end_id), None, [], 0, None
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        shard = TaskContext.get().partitionId()
        name = f"{shard:08d}-{uuid.uuid4().hex}.ids"
        for batch in batches:
            for rows, texts in blocks(batch):
                if out is None:
                    store, path = _open(folder)
                    out = store.open_output_stream(f"{path}/{name}")
                for doc, text in zip(rows.column("doc_id").to_pylist(), texts):
                    ids = words.encode(text)
                    frame = packer.compress(narrow(ids, width))
                    out.write(frame)
                    end += len(frame)
                    index.append((end, doc or 0, doc is not None, len(ids) // 4))
        if out is not None:
            table = np.array(index, ENTRY)
            out.write(table.tobytes())
            out.write(struct.pack(FOOTER, len(table), width, digest))
            out.close()
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "file": name, "documents": len(table), "n_ids": int(table["n_ids"].sum())}],
                pa.schema([("shard", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("n_ids", pa.int64())]),
            )

    # The hash splits a doc_id that very many rows share.
    keyed = docs.withColumn("tie", F.xxhash64("text"))
    ordered = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    shards = written(ordered.mapInArrow(write, SHARDS), "token_shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    shards.coalesce(1).write.parquet(f"{folder}/shards")
    return spark.read.parquet(f"{folder}/shards")


class Shard:
    """One shard file, open for reading."""

    def __init__(self, folder: str, name: str):
        store, path = _open(folder)
        with store.open_input_stream(f"{path}/dictionary") as file:
            dictionary = file.read()
        self.file = store.open_input_file(f"{path}/{name}")
        size = self.file.size()
        footer = size - struct.calcsize(FOOTER)
        n, self.width, digest = struct.unpack(FOOTER, self.file.read_at(size - footer, footer))
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} was written with another dictionary")
        self.index = np.frombuffer(self.file.read_at(n * ENTRY.itemsize, footer - n * ENTRY.itemsize), ENTRY)
        self.reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def ids(self, k: int) -> np.ndarray:
        """Token ids of the shard's document number ``k``."""
        start = int(self.index["end"][k - 1]) if k else 0
        frame = self.file.read_at(int(self.index["end"][k]) - start, start)
        return np.frombuffer(self.reader.decompress(frame), f"<u{self.width}").astype("<u4")

    def find(self, doc_id: int) -> np.ndarray | None:
        """Token ids of the first document with this id."""
        known = self.index["doc_id"][self.index["has_id"] == 1]
        k = int(np.searchsorted(known, doc_id))
        return self.ids(len(self.index) - len(known) + k) if k < len(known) and known[k] == doc_id else None


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32`` and ``ids``."""
    shards = spark.read.parquet(f"{folder}/shards")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, start = Shard(folder, row["file"]), row["first_id"]
                rows, held = [], 0
                for k, entry in enumerate(shard.index):
                    ids = shard.ids(k)
                    doc = int(entry["doc_id"]) if entry["has_id"] else None
                    rows.append((doc, start, len(ids), zlib.crc32(ids), ids))
                    start, held = start + len(ids), held + len(ids)
                    if held > 1 << 20 or k == len(shard.index) - 1:
                        *columns, ids = zip(*rows)
                        ends = np.cumsum([0, *columns[2]], dtype=np.int32)
                        columns = [pa.array(c, pa.int64()) for c in columns]
                        columns.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).view(np.int32))))
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])
                        rows, held = [], 0

    # One task per shard.
    return shards.repartition(max(1, shards.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
    )
