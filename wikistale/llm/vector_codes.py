"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned in passes over all vectors, as in k-means.  Nearest
entries are found with a geometric near-neighbour access tree over each
codebook.  A node of the tree has a few split points, every other entry belongs
to the nearest of them, and the node stores between which distances from each
split point the entries of each subtree lie.  The distances from a vector to the
split points then rule out whole subtrees.  Components are integers, so squared
distances are exact and ties go to the smaller number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import with_group_facts
from .storage import written

SCALE, PARTS, ENTRIES, PASSES = 1024, 4, 256, 4
# Scaled components are held within this bound, so that squared distances fit 64-bit integers.
LARGEST = 1 << 26
# Split points of a tree node, and entries that are compared one by one.
SPLITS, LEAF = 8, 12
# Relative error allowed for in square roots.
SLACK = 1e-9
# Vectors handled at a time.
BLOCK = 1 << 14


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices."""
    largest = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    if 4 * largest * largest * max(1, a.shape[1]) < 1 << 53:  # doubles hold every sum exactly
        x, y = a.astype(np.float64), b.astype(np.float64)
        return ((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T)).astype(np.int64)
    return np.stack([((a - row) ** 2).sum(1) for row in b], axis=1)


@dataclass
class Node:
    """``splits`` are entry numbers; subtree j holds ``rest[j]``, at distances ``low[i, j]`` to ``high[i, j]`` from split i."""

    splits: np.ndarray
    rest: list[Node | None]
    low: np.ndarray
    high: np.ndarray


def build(entries: np.ndarray, ids: np.ndarray) -> Node:
    """The tree over ``entries[ids]``.  Split points lie far apart: each is the farthest from those before it."""
    if len(ids) <= LEAF:
        return Node(ids, [], np.zeros((0, 0)), np.zeros((0, 0)))
    apart = squared_distances(entries[ids], entries[ids[:1]])[:, 0]
    chosen = [0]
    while len(chosen) < SPLITS and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, squared_distances(entries[ids], entries[ids[chosen[-1:]]])[:, 0])
    if len(chosen) == 1:  # all entries are equal, and the first one wins every tie
        return Node(ids[:1], [], np.zeros((0, 0)), np.zeros((0, 0)))
    away = squared_distances(entries[ids], entries[ids[chosen]])
    home, roots = away.argmin(1), np.sqrt(away)
    home[chosen] = -1
    low, high = np.full((len(chosen),) * 2, np.inf), np.full((len(chosen),) * 2, -np.inf)
    rest: list[Node | None] = []
    for j in range(len(chosen)):
        inside = home == j
        rest.append(build(entries, ids[inside]) if inside.any() else None)
        if inside.any():
            low[:, j], high[:, j] = roots[inside].min(0) * (1 - SLACK), roots[inside].max(0) * (1 + SLACK)
    return Node(ids[chosen], rest, low, high)


def search(tree: Node, entries: np.ndarray, points: np.ndarray, best: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Lower ``best`` (squared distance) and ``at`` (entry number) of ``points[rows]`` to their nearest entries in the tree."""
    away = squared_distances(points[rows], entries[tree.splits])
    order = np.argsort(tree.splits)
    nearest = order[away[:, order].argmin(1)]
    found, number = away[np.arange(len(rows)), nearest], tree.splits[nearest]
    closer = (found < best[rows]) | ((found == best[rows]) & (number < at[rows]))
    best[rows[closer]], at[rows[closer]] = found[closer], number[closer]
    roots = np.sqrt(away)
    # The subtree of the nearest split point comes first: what it finds rules out most of the others.
    for first in (True, False):
        for j, child in enumerate(tree.rest):
            if child is None:
                continue
            asked = np.flatnonzero((nearest == j) == first)
            reach = np.sqrt(best[rows[asked]])[:, None] * (1 + SLACK)
            near = roots[asked] * (1 - SLACK) - reach <= tree.high[:, j]
            far = roots[asked] * (1 + SLACK) + reach >= tree.low[:, j]
            asked = asked[(near & far).all(1)]
            if len(asked):
                search(child, entries, points, best, at, rows[asked])


def assign(codebooks: list[np.ndarray], trees: list[Node], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest entry for each vector and part, and the squared distances."""
    codes = np.zeros((len(vectors), len(codebooks)), np.int64)
    errors = np.full(codes.shape, np.iinfo(np.int64).max)
    for k, (book, points) in enumerate(zip(codebooks, parts_of(vectors))):
        best, at = errors[:, k].copy(), np.full(len(vectors), len(book))
        search(trees[k], book, points, best, at, np.arange(len(vectors)))
        codes[:, k], errors[:, k] = at, best
    return codes, errors


def parts_of(vectors: np.ndarray) -> list[np.ndarray]:
    """``PARTS`` consecutive parts of each vector, equal if its length allows."""
    return np.array_split(vectors, PARTS, axis=1)


def with_integers(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors``, written, with ``__vector``: scaled components rounded down, as 32-bit integers in bytes.

    It is null where the vector is null or holds a null or non-finite component.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = np.diff(batch.offsets.to_numpy())
            cells = batch.values.slice(batch.offsets[0].as_py(), int(sizes.sum()))
            values = cells.to_numpy(zero_copy_only=False).astype(np.float64)  # null: not a number
            with np.errstate(invalid="ignore"):
                scaled = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST)
            ends = np.cumsum(sizes)
            odd = np.append(0, np.cumsum(~np.isfinite(values)))
            right = (odd[ends] == odd[ends - sizes]) & batch.is_valid().to_numpy(zero_copy_only=False)
            data = np.where(np.isfinite(values), scaled, 0).astype("<i4").tobytes()
            yield pa.array([data[4 * (e - n) : 4 * e] if ok else None for e, n, ok in zip(ends, sizes, right)], pa.binary())

    integers = F.arrow_udf(run, "binary")(F.col(column).cast("array<double>"))
    return written(vectors.select("vec_id", "label", integers.alias("__vector")), "vectors").where(F.col("__vector").isNotNull())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            some = batch.slice(at, BLOCK)
            data = b"".join(some.column("__vector").to_pylist())
            yield some, np.frombuffer(data, "<i4").reshape(some.num_rows, -1).astype(np.int64)


def learn_codebooks(vectors: DataFrame) -> list[np.ndarray]:
    """The codebooks of ``vectors`` (see :func:`with_integers`), which all have the same length.

    They start as the parts of the vectors with the smallest ids.  In each pass
    every entry becomes the mean, rounded down, of the parts nearest to it; an
    entry without any stays.  Each task sends one sum for each entry.
    """
    first = vectors.select("vec_id", "__vector").orderBy("vec_id", "__vector").limit(ENTRIES).collect()
    books = parts_of(np.stack([np.frombuffer(r["__vector"], "<i4") for r in first]).astype(np.int64))
    for _ in range(PASSES):
        shared = vectors.sparkSession.sparkContext.broadcast((books, [build(b, np.arange(len(b))) for b in books]))
        width = books[0].shape[1]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books, trees = shared.value
            sums = np.zeros((PARTS, len(books[0]), width + 1), np.int64)
            for _, block in _blocks(batches):
                codes, _ = assign(books, trees, block)
                for k, points in enumerate(parts_of(block)):
                    np.add.at(sums[k, :, : points.shape[1]], codes[:, k], points)
                    sums[k, :, -1] += np.bincount(codes[:, k], minlength=len(books[0]))
            part, entry = np.nonzero(sums[:, :, -1])
            columns = [part, entry, *sums[part, entry].T]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names)

        names = ["part", "entry", *(f"s{i}" for i in range(width)), "n"]
        found = vectors.select("__vector").mapInArrow(run, ", ".join(f"{c} long" for c in names))
        total = found.groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in names[2:])).collect()
        books = [b.copy() for b in books]
        for part, entry, *sums, n in total:
            books[part][entry] = np.array(sums[: books[part].shape[1]]) // n
    return books


def digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers, by codebook and entry."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def encode(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Codes for all rows of ``vectors(vec_id, label, <column>)``, with codebooks learned from them.

    Per vector: ``vec_id``, ``code`` (two hex digits for each part), ``error``
    (squared distance to what the code stands for), ``label_error`` (errors of
    all rows with the same label; nulls are a label) and ``codebooks_sha256``.

    Left out are vectors that are null, hold a null or non-finite component, or
    differ in length from that of the smallest id.  Components beyond +-65,536
    count as that.  Repeated rows all count; with fewer than 256 vectors the
    codebooks are shorter; without any the result is empty.  Other columns are
    ignored.
    """
    rows = with_integers(vectors, column)
    first = rows.orderBy("vec_id", "__vector").select(F.length("__vector")).first()
    rows = rows.where(F.length("__vector") == (first[0] if first else 0))
    books = learn_codebooks(rows) if first else [np.zeros((0, 0), np.int64)] * PARTS
    shared = vectors.sparkSession.sparkContext.broadcast((books, [build(b, np.arange(len(b))) for b in books]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, block in _blocks(batches):
            codes, errors = assign(*shared.value, block)
            text = codes.astype(np.uint8).tobytes().hex()
            cells = [text[i : i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)]
            columns = [some.column("vec_id"), some.column("label"), pa.array(cells), pa.array(errors.sum(1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    coded = written(rows.mapInArrow(run, schema), "vector_codes")
    by_label = written(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors")
    return with_group_facts(coded, by_label, "label").select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256")
    )
