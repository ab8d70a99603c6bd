"""Finds passages of a benchmark's items in documents.

A document is read through windows with as many words as an item has, or as a
whole if it is shorter.  A
window's 64-bit SimHash is looked up in a multi-index of the items of that
length: the bits are cut into blocks, and two fingerprints within
``BLOCKS * (BLOCK_DISTANCE + 1) - 1`` bits of each other differ by at most
``BLOCK_DISTANCE`` bits in at least one block, so none of them is missed.
Candidates count if their shingles, weighted by how often they occur, agree by
at least ``SIMILARITY``.

Windows without enough shingles of any item cannot reach that similarity and
get no fingerprint.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lookup import Lookup
from .storage import written
from .words import mix, split_words

SHINGLE, SIMILARITY = 5, 0.8
BLOCKS, BLOCK_DISTANCE = 8, 2
# Items are searched for in groups of about so many bytes; each group is broadcast in turn.
GROUP_BYTES = 16 << 20
# Windows handled at a time.
WINDOWS = 4096
FOUND = "array<struct<item_id: bigint, start: bigint, similarity: double>>"

_PLAIN = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def lower_case(texts: pa.Array) -> list[bytes]:
    return [t or b"" for t in pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()]


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``SHINGLE`` words, and where each text's begin; punctuation does not count."""
    words = split_words([t.translate(_PLAIN) for t in texts])
    hashes = words.hashes()
    n = max(0, len(hashes) - SHINGLE + 1)
    out = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        out = mix(out ^ hashes[k : n + k]) + np.uint64(k + 1)
    of = words.text_of_word()
    out = out[of[:n] == of[SHINGLE - 1 : SHINGLE - 1 + n]] | np.uint64(1)
    return out, np.append(0, np.cumsum(np.maximum(words.counts - SHINGLE + 1, 0)))


def simhashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of the windows ``hashes[start : start + size]``."""
    bits = np.unpackbits(mix(hashes).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    return np.packbits((sums[starts + size] - sums[starts]) * 2 > size, axis=1, bitorder="little").view(np.uint64).ravel()


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared occurrences of shingles over all of them."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(at[: len(a)], minlength=len(values)), np.bincount(at[len(a) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class Items:
    """Benchmark items by number of shingles, with the multi-index of their fingerprints."""

    def __init__(self, ids: list[int], texts: list[bytes]):
        hashes, first = shingles(texts)
        every = np.unique(hashes)
        self.known = Lookup(every)
        self.by_size: dict[int, tuple[list[int], list[np.ndarray], np.ndarray, np.ndarray]] = {}
        sizes = np.diff(first)
        near = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)) <= BLOCK_DISTANCE
        for size in np.unique(sizes[sizes > 0]).tolist():
            own = [hashes[first[k] : first[k + 1]] for k in np.flatnonzero(sizes == size)]
            prints = np.concatenate([simhashes(h, np.array([0]), size) for h in own])
            blocks = prints.view(np.uint8).reshape(-1, BLOCKS)
            # index[block, value]: which items are near that value in that block, one bit each.
            index = np.packbits(np.stack([near[:, blocks[:, b]] for b in range(BLOCKS)]), axis=2)
            self.by_size[size] = [ids[k] for k in np.flatnonzero(sizes == size)], own, prints, index

    def find(self, hashes: np.ndarray, hits: np.ndarray) -> list[dict]:
        """The best window for each item in one text, given which of its shingles occur in any item."""
        counted = np.append(0, np.cumsum(hits))
        best: dict[int, tuple[float, int]] = {}
        for size, (ids, own, prints, index) in self.by_size.items():
            # With as many shingles on both sides, a similarity s takes 2s / (1 + s) of them in common.
            least = ceil(2 * SIMILARITY / (1 + SIMILARITY) * size - 1e-9)
            if len(hashes) < size:
                # A shorter text is one window; a similarity s takes a share s of the item's shingles.
                if counted[-1] < ceil(SIMILARITY * size - 1e-9):
                    continue
                window = simhashes(hashes, np.array([0]), len(hashes))
                for k in np.flatnonzero(np.bitwise_count(prints ^ window) < BLOCKS * (BLOCK_DISTANCE + 1)):
                    found = similarity(hashes, own[k])
                    if found >= SIMILARITY and found > best.get(ids[k], (0.0, 0))[0]:
                        best[ids[k]] = found, 0
                continue
            if counted[-1] < least:
                continue
            starts = np.flatnonzero(counted[size:] - counted[:-size] >= least)
            while len(starts):
                some = starts[: np.searchsorted(starts, starts[0] + WINDOWS)]
                starts = starts[len(some) :]
                part = hashes[some[0] : some[-1] + size]
                windows = simhashes(part, some - some[0], size)
                parts = windows.view(np.uint8).reshape(-1, BLOCKS)
                near = np.bitwise_or.reduce([index[b, parts[:, b]] for b in range(BLOCKS)])
                for w, k in np.argwhere(np.unpackbits(near, axis=1, count=len(ids))):
                    if np.bitwise_count(windows[w] ^ prints[k]) >= BLOCKS * (BLOCK_DISTANCE + 1):
                        continue
                    at = int(some[w])
                    found = similarity(hashes[at : at + size], own[k])
                    if found >= SIMILARITY and found > best.get(ids[k], (0.0, 0))[0]:
                        best[ids[k]] = found, at
        return [{"item_id": item, "start": at, "similarity": s} for item, (s, at) in sorted(best.items())]


def _finder(shared: Broadcast[list[tuple[int, str]]]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = Items([i for i, _ in shared.value], lower_case(pa.array([t for _, t in shared.value], pa.string())))
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("similarity", pa.float64())]))
        for batch in batches:
            found: list[list[dict]] = []
            for at in range(0, len(batch), 512):
                hashes, first = shingles(lower_case(batch.slice(at, 512)))
                hits = index.known.find(hashes) >= 0
                any_hits = np.append(0, np.cumsum(hits))[first]
                for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    found.append(index.find(hashes[a:b], hits[a:b]) if any_hits[k + 1] > any_hits[k] else [])
            yield pa.array(found, kind)

    return find


def with_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: for each item found in the text, its best window.

    A leak has ``item_id``, ``start`` (number of words before the window) and
    ``similarity``.  Null and empty texts have none.  Items with a null id, a
    null text or fewer than five words are not searched for.  Repeated items
    are found once per id.  Repeated rows of ``docs`` get equal answers, and a
    column named ``leaks`` is replaced.
    """
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    groups = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES
    docs = docs.withColumn("leaks", F.array().cast(FOUND))
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r["item_id"], r["text"]) for r in rows])

        docs = docs.withColumn("leaks", F.concat("leaks", F.arrow_udf(_finder(shared), FOUND)(F.col("text").cast("string"))))
        if groups > 1:
            docs = written(docs, "leaks")
    return docs
