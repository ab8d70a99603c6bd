"""Near-duplicate documents by SimHash, linked through unequal Hamming partitions.

Each text gets a 64-bit fingerprint: bit b is set if more than half of its
shingle hashes have it set.  Two fingerprints link when at most ``distance``
bits differ.  To find all such pairs without comparing everything, the bits are
split into partitions, correlated bits together, and each partition gets its
own threshold.  When the thresholds plus one add up to ``distance + 1``, any
linked pair is within its threshold in at least one partition (the generalised
pigeonhole principle).  Dynamic programming picks the thresholds with the fewest
expected probes and candidates at the table's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import written
from .words import blocks, split_words

BITS = 64
SEED = 42


def text_fingerprints(texts: list[bytes], shingle: int = 3) -> np.ndarray:
    """64-bit fingerprints of UTF-8 texts; a text without words has fingerprint 0."""
    plain = split_words([b" ".join(t.split()) for t in texts])
    view, digest = memoryview(plain.data), xxhash.xxh64_intdigest
    out = np.zeros(len(texts), np.uint64)
    starts, ends = plain.starts.tolist(), plain.ends.tolist()
    weights = np.left_shift(np.uint64(1), np.arange(BITS, dtype=np.uint64))
    for t, (a, b) in enumerate(zip(plain.first[:-1].tolist(), plain.first[1:].tolist())):
        if a == b:
            continue
        n = max(1, b - a - shingle + 1)
        spans = zip(starts[a : a + n], ends[min(a + shingle, b) - 1 : b])
        hashes = np.array([digest(view[s:e], SEED) for s, e in spans], "<u8")
        ones = np.zeros(BITS, np.int64)
        for part in range(0, n, 1 << 16):
            bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.uint32)
        out[t] = weights[ones * 2 > n].sum(dtype=np.uint64)
    return out


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs``, written once, with ``bits`` (the fingerprint as a signed long) and ``row`` (a number for each row).

    Null texts count as empty.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            prints = [np.zeros(0, np.uint64)]
            for _, texts in blocks(pa.RecordBatch.from_arrays([batch], ["text"])):
                prints.append(text_fingerprints(texts, shingle))
            bits, rows = np.concatenate(prints).view(np.int64), np.arange(row, row + len(batch))
            row += len(batch)
            yield pa.StructArray.from_arrays([pa.array(bits), pa.array(rows)], ["bits", "row"])

    found = F.arrow_udf(run, "struct<bits: bigint, row: bigint>")(F.col("text").cast("string"))
    plain = docs.drop("bits", "row")
    return written(plain.withColumn("__print", found).select(*plain.columns, "__print.*"), "fingerprints")


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each pair of bits, how many have both set (4,096 sums)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy().astype(np.int64)
            for at in range(0, len(values), 1 << 16):
                some = values[at : at + (1 << 16)]
                bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                total += bits.T @ bits
                n += len(some)
        cells = np.append(total.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells), dtype=np.int32)), pa.array(cells)], ["cell", "n"])

    rows = prints.select("bits").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for row in rows:
        cells[row["cell"]] = row["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def group_bits(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the bits into equal groups, each grown by the bit that correlates most with it."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        group = [min(left, key=lambda b: (spread[b], b))]
        left.remove(group[0])
        while len(group) < BITS * (k + 1) // parts - BITS * k // parts:
            best = max(left, key=lambda b: (alike[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def plan_partitions(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds, of the least expected probes plus candidates."""
    share = np.diag(both) / max(n, 1)
    differ = 2 * share * (1 - share)
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for parts in range(distance + 1, 0, -1):
        groups = group_bits(both, n, parts)
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            apart = np.array([1.0])
            for b in group:
                apart = np.convolve(apart, [1 - differ[b], differ[b]])
            cost = [0.0] + [
                n * sum(comb(len(group), k) for k in range(t + 1)) + n * n / 2 * apart[: t + 1].sum()
                for t in range(distance + 1)
            ]
            nxt: dict[int, tuple[float, list[int]]] = {}
            for used, (spent, levels) in plans.items():
                for level in range(distance + 2 - used):
                    option = (spent + cost[level], [*levels, level])
                    if used + level not in nxt or option < nxt[used + level]:
                        nxt[used + level] = option
            plans = nxt
        spent, levels = plans[distance + 1]
        if best is None or spent < best[0]:
            best = (spent, [(g, level - 1) for g, level in zip(groups, levels) if level])
    return best[1]


def _probes(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """One row per fingerprint and partition value within that partition's threshold."""
    keys = []
    for k, (group, threshold) in enumerate(plan):
        mask = sum(1 << b for b in group)
        flips = [sum(1 << b for b in some) for t in range(threshold + 1) for some in combinations(group, t)]
        signed = [x - (1 << 64) if x >> 63 else x for x in (mask, *flips)]
        own = F.col("bits").bitwiseAND(F.lit(signed[0]))
        keys += [F.struct(F.lit(k).alias("part"), own.bitwiseXOR(F.lit(f)).alias("value")) for f in signed[1:]]
    return prints.select("doc_id", "bits", F.explode(F.array(*keys)).alias("key")).select("key.*", "doc_id", "bits")


def link_bucket(ids: np.ndarray, bits: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links within one bucket: fewer edges than rows, whatever the number of pairs."""
    left = np.arange(len(ids))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            now = queue.pop()
            near = np.bitwise_count(bits[left] ^ bits[now]) <= distance
            found = left[near]
            left = left[~near]
            queue.extend(found)
            for other in found:
                yield int(ids[now]), int(ids[other])


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Edges ``(a, b)`` that connect exactly the fingerprints within ``distance`` bits, directly or through others.

    ``prints`` has one row per distinct fingerprint: ``doc_id`` and ``bits``.
    """
    n, both = _bit_counts(prints)
    probes = _probes(prints, plan_partitions(n, both, distance))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        for batch in _with_end(batches):
            if batch is not None:
                new = [batch.column(c).to_numpy().astype(np.int64) for c in range(4)]
                kept = [np.concatenate(x) for x in zip(kept, new)] if kept else new
            if not kept or not len(kept[0]):
                continue
            part, value, ids, bits = kept
            cuts = np.flatnonzero((part[1:] != part[:-1]) | (value[1:] != value[:-1])) + 1
            ends = np.append(cuts, len(part)) if batch is None else cuts
            starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
            edges: list[tuple[int, int]] = []
            many = ends - starts > 1
            for a, b in zip(starts[many].tolist(), ends[many].tolist()):
                edges.extend(link_bucket(ids[a:b], bits[a:b].view(np.uint64), distance))
            kept = [x[ends[-1] :] for x in kept] if len(ends) else kept
            if edges:
                pairs = np.array(edges, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return probes.repartition("part", "value").sortWithinPartitions("part", "value").mapInArrow(run, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _roots(prints: DataFrame, distance: int) -> DataFrame:
    """``(bits, root)``: each distinct fingerprint with the smallest one that it reaches over links."""
    distinct = written(prints.select("bits").distinct(), "distinct_fingerprints")
    edges = links(distinct.select(F.col("bits").alias("doc_id"), "bits"), distance)
    groups = connected_components(edges).toDF("bits", "component")
    return written(
        distinct.join(groups, "bits", "left").select("bits", F.coalesce("component", "bits").alias("root")), "roots"
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``distance`` differing bits.  Null, empty and blank texts all have
    fingerprint 0 and link like any others.  Columns besides ``doc_id`` and
    ``text`` are ignored; repeated rows give repeated results; rows with a null
    doc_id get a fingerprint and, if alone, a null component.  An empty table
    gives an empty result.
    """
    prints = with_fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "bits")
    smallest = prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")).join(_roots(prints, distance), "bits")
    lowest = smallest.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = smallest.join(lowest, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def representatives(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest doc_id.

    Rows with a null doc_id stay only where no other row of the group has one.
    Of repeated rows one stays.  Columns named ``bits`` or ``row`` are left out.
    """
    prints = with_fingerprints(docs, shingle)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = prints.groupBy("bits").agg(F.min(place).alias("place")).join(_roots(prints, distance), "bits")
    staying = first.groupBy("root").agg(F.min("place").alias("place")).select("place.row")
    return prints.join(staying, "row", "left_semi").drop("bits", "row")
