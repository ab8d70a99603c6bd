"""Words of many texts at once, as numpy arrays over one byte buffer.

A word is a longest run of bytes other than space and the ASCII controls
tab to carriage return; A-Z are lower-cased first.  Texts are handled in
blocks of a few megabytes, so memory follows the block (or the single
longest text), never the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * _ODD[1]
    h = (h ^ (h >> np.uint64(27))) * _ODD[2]
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """``data[starts[i]:ends[i]]`` is word i; text t owns words ``first[t]`` to ``first[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, eight bytes at a step."""
        return hash_spans(self.data, self.starts, self.ends)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``data[start:end]`` per span; ``data`` must go on for 8 bytes after the last end."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    left = ends - starts
    h = mix((eights[starts] & _LOW_BYTES[np.minimum(left, 8)]) + left.astype(np.uint64) * _ODD[0])
    rest = np.flatnonzero(left > 8)
    at = 8
    while len(rest):
        part = eights[starts[rest] + at] & _LOW_BYTES[np.minimum(left[rest] - at, 8)]
        h[rest] = mix((h[rest] ^ part) + _ODD[0])
        at += 8
        rest = rest[left[rest] > at]
    return h


def split_words(texts: list[bytes], lower: bool = True) -> Words:
    data = b" ".join(texts) + b" " * 9
    if lower:
        data = data.lower()
    space = _IS_SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=bounds[1:])
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def blocks(batch: pa.RecordBatch, text: str = "text", size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of a batch holding about ``size`` bytes of text each, with their texts as UTF-8 (null: empty)."""
    column = batch.column(batch.schema.get_field_index(text))
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + size, "right")))
        part = batch.slice(at, to - at)
        cells = column.slice(at, to - at).cast(pa.large_binary())
        yield part, pc.fill_null(cells, b"").to_pylist()
        at = to
