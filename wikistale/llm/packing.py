"""Pack documents into training windows that hold every source in its target proportion.

Each source is a queue of token ids.  Deficit round-robin serves the queues in
turn: in each round a queue may give its share of one window, and what it could
not give, a fraction of a token at most, is carried to the next round.  Rounds
follow each other without a gap and windows are cut every ``window`` tokens, so
only the last one needs padding.  A source that runs dry leaves its share to
the others.

The number of tokens that a queue has given after any number of rounds is plain
arithmetic, so every task places its own documents from a few totals: queues
carry on across partitions and no task sees a whole queue.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import written
from .tokens import encoder, shared_definition
from .words import blocks

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"
)


def plan_segments(totals: list[int], weights: list[float], window: int) -> list[tuple[int, int, list[int], list[int]]]:
    """``(position, rounds, given, take)`` per segment: where it starts, what each queue gave before and gives in it.

    Proportions are constant within a segment; a new one starts when a queue has
    run dry.  A queue whose share is less than a token per window waits for the
    others to run dry.
    """
    given, position, segments = [0] * len(totals), 0, []
    while position < sum(totals):
        left = [t - g for t, g in zip(totals, given)]
        share = [w if n else 0.0 for w, n in zip(weights, left)]
        if not sum(share):
            share = [float(n) for n in left]
        share = [w if w * window >= sum(share) else 0.0 for w in share]
        if not sum(share):
            share = [float(n == max(left)) for n in left]
        share = [w / sum(share) for w in share]
        rounds = max(1, int(min(n / w for n, w in zip(left, share) if w)) // window)
        size = min(rounds * window, sum(left))
        take = [min(n, int(size * w)) for n, w in zip(left, share)]
        for q in sorted(range(len(left)), key=lambda q: -share[q]):
            take[q] += min(size - sum(take), left[q] - take[q])
        segments.append((position, rounds, given, take))
        given = [g + t for g, t in zip(given, take)]
        position += size
    return segments


class Placer:
    """Finds where the tokens of a queue lie in the sequence of windows."""

    def __init__(self, segments: list[tuple[int, int, list[int], list[int]]], window: int):
        self.window = window
        self.queues = []
        for q in range(len(segments[0][2]) if segments else 0):
            # All queues up to this one, and up to the one before it, in each segment.
            turns = [(at, rounds, given[q], sum(take), sum(take[:q]), take[q]) for at, rounds, given, take in segments]
            self.queues.append([t for t in turns if t[5]])

    def pieces(self, queue: int, first: int, n: int) -> Iterator[tuple[int, int, int]]:
        """``(start, length, position)`` of each stretch of a document that has tokens ``first`` to ``first + n``."""
        turns, done, kept = self.queues[queue], 0, None
        segment = bisect_right(turns, first, key=lambda t: t[2]) - 1
        while done < n:
            position, rounds, given, total, before, take = turns[segment]
            y = first + done - given
            if y >= take:
                segment += 1
                continue
            upto = lambda k: (before + take) * k // rounds - before * k // rounds
            k = y * rounds // take
            while upto(k) > y:
                k -= 1
            while upto(k + 1) <= y:
                k += 1
            position += total * k // rounds + before * (k + 1) // rounds - before * k // rounds + y - upto(k)
            length = min(n - done, upto(k + 1) - y, self.window - position % self.window)
            if kept and position % self.window and kept[2] + kept[1] == position:
                kept = (kept[0], kept[1] + length, kept[2])
            else:
                if kept:
                    yield kept
                kept = (done, length, position)
            done += length
        if kept:
            yield kept


def _queues(docs: DataFrame, window: int, named: Iterable[str | None] = ()) -> list[str | None]:
    """Sources that are ``named``, and those with text enough for a token in every window: at most ``window`` of them.

    Others share one queue.
    """
    named = set(named)
    sizes = docs.groupBy("source").agg(F.sum(F.octet_length("text") + 1).alias("n"))
    sizes = written(sizes, "source_sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    own = (F.col("n") * window >= total) | F.col("source").isin([n for n in named if n is not None])
    own = own | F.col("source").isNull() if None in named else own
    return [r["source"] for r in sizes.where(own).orderBy("source").collect()]


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096, proportions: dict[str, float] | None = None
) -> DataFrame:
    """One row per piece of a document: its tokens, and its place ``(sequence_id, offset)`` in the windows.

    ``tokenizer`` is the path of a tokenizer that drops white space; each
    document ends with ``end_id``.  ``proportions`` gives the share of tokens
    per source; without it each source has its own share of all tokens in every
    window.  Sources left out of ``proportions`` follow when the others are
    used up.

    Every token lies in exactly one piece.  Null and empty texts consist of the
    end id; documents with a null source form a source of their own; repeated
    rows and rows with a null doc_id are packed like others; an empty table
    gives no pieces.  Other columns are ignored.
    """
    definition = shared_definition(docs.sparkSession, tokenizer)
    names = _queues(docs, window, proportions or ())
    number = {name: k for k, name in enumerate(names)}
    rest = len(names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = encoder(definition.value, end_id), TaskContext.get().partitionId()
        given: dict[int, int] = defaultdict(int)
        for batch in batches:
            for some, texts in blocks(batch):
                rows = []
                for source, text in zip(some.column("source").to_pylist(), texts):
                    ids, queue = words.encode(text), number.get(source, rest)
                    rows.append((queue, given[queue], len(ids) // 4, ids))
                    given[queue] += len(ids) // 4
                queue, before, n, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("doc_id"),
                        some.column("source"),
                        pa.array([part] * len(rows), pa.int32()),
                        pa.array(queue, pa.int32()),
                        pa.array(before, pa.int64()),
                        pa.array(n, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "source", "part", "queue", "before", "n", "ids"],
                )

    plain = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    encoded = written(
        plain.mapInArrow(
            encode, "doc_id long, source string, part int, queue int, before long, n long, ids binary"
        ),
        "token_ids",
    )
    by_part = written(encoded.groupBy("queue", "part").agg(F.sum("n").alias("n")), "queue_sizes")
    totals = {r["queue"]: r["n"] for r in by_part.groupBy("queue").agg(F.sum("n").alias("n")).collect()}
    sizes = [totals.get(q, 0) for q in range(rest + 1)]
    weights = [float(n) for n in sizes]
    if proportions is not None:
        weights = [float(proportions.get(name, 0)) for name in names] + [0.0]
    segments = docs.sparkSession.sparkContext.broadcast(plan_segments(sizes, weights, window))
    # One row per task and queue; a queue's window holds as many rows as there were tasks.
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select("queue", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        placer = Placer(segments.value, window)
        for batch in batches:
            rows = []
            for doc, source, queue, first, n, ids in zip(*(column.to_pylist() for column in batch.columns)):
                for start, length, position in placer.pieces(queue, first, n):
                    crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
                    rows.append((doc, start, length, crc, n, position // window, position % window, source))
            if rows:
                kinds = [pa.int64()] * 7 + [pa.string()]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in PIECES.split(", ")])

    placed = encoded.join(offsets, ["queue", "part"])
    return placed.select(
        "doc_id", "source", "queue", (F.col("first") + F.col("before")).alias("first"), "n", "ids"
    ).mapInArrow(place, PIECES)
