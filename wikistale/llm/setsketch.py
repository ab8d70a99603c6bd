"""Documents with nearly the same set of shingles, found with SetSketch registers.

Each register of a sketch takes the minimum of an exponentially distributed hash
over a document's distinct shingles, and keeps only its order of magnitude to a
base near one.  Sketches of two sets merge to that of their union by taking the
larger value of each register.  The more shingles two sets share, the more of
their registers agree, so documents meet in buckets by bands of registers.  Where
two of them meet, the numbers of larger, smaller and equal registers give the
likelihood of every similarity.  Pairs that are likely similar enough are then
confirmed on their full sets.

Documents with equal sets count once until the end.  Groups of near copies are
linked by a spanning forest first; after that, only pairs that would join two
groups are left to look at, in as many rounds as it takes to settle all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.skew import hot_keys, salted_join
from ..session import bounded_broadcast
from .components import connected_components
from .storage import written
from .words import BLOCK_BYTES, blocks, mix, split_words

SHINGLE, SIMILARITY = 4, (4, 5)  # words, and the least similarity as a fraction
BANDS, BAND = 32, 6
REGISTERS, BASE = BANDS * BAND, 1.2
# Added to a register's value, which is above -20 for any hash.
LOWEST = 20
# Least similarity by likelihood for a pair to be confirmed: four standard deviations below 0.8.
LIKELY = 0.68
# Larger buckets are dealt out to pairs of parts of this many rows.
PART = 8192
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


def shingle_sets(texts: list[bytes], shingle: int = SHINGLE) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each UTF-8 text; with fewer words, of all of them together."""
    words = split_words(texts)
    hashes, counts = words.hashes(), words.counts
    padded = np.append(hashes, np.zeros(shingle, np.uint64))
    whole = np.zeros(len(hashes), np.uint64)
    for k in range(shingle):
        whole = whole * _STEP + padded[k : k + len(hashes)]
    whole = mix(whole)
    sets = []
    for at, n in zip(words.first.tolist(), counts.tolist()):
        if n >= shingle:
            sets.append(np.unique(whole[at : at + n - shingle + 1]))
        else:
            value = np.full(1 if n else 0, n, np.uint64)
            for word in hashes[at : at + n]:
                value = mix(value * _STEP + word)
            sets.append(value)
    return sets


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``REGISTERS`` bytes for each set; an empty set has zeros."""
    out = np.zeros((len(sets), REGISTERS), np.uint8)
    full = np.array([k for k, s in enumerate(sets) if len(s)], np.int64)
    if not len(full):
        return out
    values = np.concatenate(sets)
    starts = np.cumsum([0, *(len(sets[k]) for k in full)])[:-1]
    for r, factor in enumerate(_FACTORS):
        # The smallest of the exponential values -log(1 - h / 2**64) belongs to the smallest h.
        lowest = np.minimum.reduceat(values * factor, starts).astype(np.float64)
        share = np.minimum((lowest + 0.5) / 2.0**64, 1 - 2.0**-53)
        level = np.floor(1 - np.log(-np.log1p(-share)) / np.log(BASE))
        out[full, r] = np.clip(level + LOWEST, 1, 255)
    return out


def likely(sketch: np.ndarray, n: int, others: np.ndarray, sizes: np.ndarray, least: float = LIKELY) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``others`` are most likely at least ``least`` similar to ``sketch``, and how many registers agree.

    For sets of relative sizes u and v and similarity J, a register of the first
    is the larger one with probability p(u - vJ), and the smaller one with
    p(v - uJ), where p(x) = -log(1 - x (b - 1) / b) / log(b).  The likelihood has
    one maximum, which lies above ``least`` if it still rises there.  Sets whose
    sizes alone rule out the wanted similarity are never likely.
    """
    larger = np.count_nonzero(others < sketch, axis=1)
    smaller = np.count_nonzero(others > sketch, axis=1)
    equal = sketch.shape[0] - larger - smaller
    u, v = n / (n + sizes), sizes / (n + sizes)
    part, log = (BASE - 1) / BASE, np.log(BASE)
    rest_u, rest_v = 1 - np.maximum(u - v * least, 0) * part, 1 - np.maximum(v - u * least, 0) * part
    p_u, p_v = np.maximum(-np.log(rest_u) / log, 1e-9), np.maximum(-np.log(rest_v) / log, 1e-9)
    slope_u, slope_v = v * part / log / rest_u, u * part / log / rest_v
    rises = equal * (slope_u + slope_v) / np.maximum(1 - p_u - p_v, 1e-9) >= larger * slope_u / p_u + smaller * slope_v / p_v
    over, under = SIMILARITY
    return rises & (under * np.minimum(n, sizes) >= over * np.maximum(n, sizes)), equal


def forest(ids: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
    """Likely pairs that connect all rows of a bucket that likely pairs connect: fewer pairs than rows."""
    left = np.arange(len(ids))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            now = queue.pop(0)
            near, _ = likely(rows[now], sizes[now], rows[left], sizes[left])
            for other in left[near]:
                yield ids[now], ids[other]
            queue.extend(left[near])
            left = left[~near]


def crossing(
    ids: np.ndarray, sizes: np.ndarray, rows: np.ndarray, groups: np.ndarray, width: int, band: int
) -> Iterator[tuple[int, int]]:
    """Likely pairs between different groups of a bucket, at most the ``width`` best for each row.

    If a row has more, the pair (-1, -1) follows.  Sets that also agree in a band
    before ``band``, the bucket's own, are a pair of that band's bucket only.
    """
    _, group, members = np.unique(groups, return_inverse=True, return_counts=True)
    order = np.lexsort((group, members[group]))  # small groups first
    ids, sizes, rows, group = ids[order], sizes[order], rows[order], group[order]
    for now in range(len(ids)):
        later = now + np.searchsorted(group[now:] != group[now], True)
        if later == len(ids):
            return
        near, equal = likely(rows[now], sizes[now], rows[later:], sizes[later:])
        found = np.flatnonzero(near)
        before = (rows[later + found, : band * BAND] == rows[now, : band * BAND]).reshape(len(found), band, BAND)
        found = found[~before.all(axis=2).any(axis=1)]
        if len(found) > width:
            found = found[np.argsort(-equal[found], kind="stable")[:width]]
            yield -1, -1
        for other in found:
            yield ids[now], ids[later + other]


def _pairs(buckets: DataFrame, width: int) -> DataFrame:
    """Distinct pairs ``(a, b)`` from each bucket: :func:`forest` for width 0, else :func:`crossing`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found(last: bool) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held).combine_chunks()
            keys = [rows.column(c).to_numpy() for c in ("key", "i", "j")]
            cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            cuts = [0, *cuts.tolist(), *([rows.num_rows] if last else [])]
            ids, sizes, groups = (rows.column(c).to_numpy() for c in ("id", "n", "group"))
            pairs: list[tuple[int, int]] = []
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1 and (not width or (groups[a:b] != groups[a]).any()):
                    sketch = np.frombuffer(b"".join(rows.column("sketch").slice(a, b - a).to_pylist()), np.uint8).reshape(b - a, -1)
                    some = (ids[a:b], sizes[a:b], sketch)
                    pairs.extend(crossing(*some, groups[a:b], width, int(keys[0][a]) % BANDS) if width else forest(*some))
            held[:] = [] if last else rows.slice(cuts[-1]).to_batches()
            if pairs:
                ends = np.array(list(set(pairs)), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) > 4 * PART:
                yield from found(False)
        if held:
            yield from found(True)

    dealt = buckets.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "id")
    return written(dealt.mapInArrow(run, "a long, b long").distinct(), "likely_pairs")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    over, under = SIMILARITY

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for one, other in batches:
            out = []
            for x, y in zip(one, other):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                out.append(under * shared >= over * (len(both) - shared))
            yield pa.array(out, pa.bool_())

    with_b = pairs.where("a >= 0").join(sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b")
    # One document may be in very many pairs.
    both = salted_join(with_b, sets.select(F.col("id").alias("__a"), "set"), ["a"], ["__a"], hot_keys(pairs, ["a"]))
    return written(both.where(F.arrow_udf(run, "boolean")("set_b", "set")).select("a", "b"), "links")


def _buckets(distinct: DataFrame) -> DataFrame:
    """``(key, i, j, id)``: sets that agree in a band of registers; those of a large bucket are dealt to all pairs (i, j) of its parts.

    The remainder of ``key`` by ``BANDS`` is the band's number.
    """
    hashes = [F.xxhash64(F.substring("sketch", BAND * k + 1, BAND), F.lit(k)) for k in range(BANDS)]
    bands = [h - F.pmod(h, F.lit(BANDS)) + k for k, h in enumerate(hashes)]
    keyed = written(distinct.select("id", F.explode(F.array(*bands)).alias("key")), "bands")
    shared = keyed.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    parts = F.ceil(F.col("rows") / PART).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    dealt = F.transform(F.sequence(F.lit(0), parts - 1), lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j")))
    return written(keyed.join(shared, "key").select("key", "id", F.inline(dealt)), "buckets")


def similar_groups(distinct: DataFrame, sets_of: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """``(node, component)`` for every set of ``distinct(id, n, sketch)`` with a link.

    ``sets_of(ids, count)`` gives the full sets ``(id, set)`` of a table of ids.
    """
    buckets = _buckets(distinct)
    ids = buckets.select("id").distinct()
    sketched = written(distinct.join(ids, "id", "left_semi"), "bucket_sketches")
    pairs = _pairs(buckets.join(sketched.withColumn("group", F.col("id")), "id"), 0)
    ends = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "likely_ids")
    count = ends.count()
    ends = bounded_broadcast(ends, count)
    sets = sets_of(ends, count)
    # Only sets with a likely partner can still be linked.
    buckets, sketched = written(buckets.join(ends, "id", "left_semi"), "buckets"), sketched.join(ends, "id", "left_semi")
    links, width = _confirmed(pairs, sets), 16
    while True:
        groups = written(connected_components(links), "components")
        named = sketched.join(groups.withColumnRenamed("node", "id"), "id", "left")
        named = named.select("id", "n", "sketch", F.coalesce("component", "id").alias("group"))
        pairs = _pairs(buckets.join(named, "id"), width)
        more = _confirmed(pairs, sets)
        if not pairs.where("a < 0").take(1):
            return connected_components(links.union(more)) if more.take(1) else groups
        links, width = written(links.union(more), "links"), width * 16


def described(docs: DataFrame, what: str, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``row`` (a number), ``n``, a digest (``x``, ``y``) and ``what`` (``sketch`` or ``set``) of every text's shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for some, texts in blocks(batch, size=BLOCK_BYTES // 2):
                sets = shingle_sets(texts, shingle)
                # Two sums over differently mixed hashes, of 128 bits together.
                sums = [np.array([mix(s ^ seed).sum(dtype=np.uint64) for s in sets], np.uint64) for seed in _FACTORS[:2]]
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("doc_id"),
                        pa.array(np.arange(row, row + len(sets))),
                        pa.array([len(s) for s in sets], pa.int64()),
                        *(pa.array(s.view(np.int64)) for s in sums),
                        pa.array([r.tobytes() for r in (sketches(sets) if what == "sketch" else sets)], pa.binary()),
                    ],
                    ["doc_id", "row", "n", "x", "y", what],
                )
                row += len(sets)

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, row long, n long, x long, y long, {what} binary")


def full_sets(docs: DataFrame, wanted: DataFrame, count: int, shingle: int = SHINGLE) -> DataFrame:
    """``(id, set)`` for the ``count`` rows of ``wanted(id, lowest, x, y)``, made from the texts once more.

    Sets take several times the room of their texts, and most texts are like no
    other, so only the sets that are needed are ever written.  ``lowest`` is the
    doc_id of a text that has the set.
    """
    texts = docs.select("doc_id", "text")
    names = bounded_broadcast(wanted.select(F.col("lowest").alias("doc_id")).distinct(), count)
    some = texts.join(names, "doc_id", "left_semi")
    if wanted.where("lowest IS NULL").take(1):
        some = some.union(texts.where("doc_id IS NULL"))
    digests = bounded_broadcast(wanted.select("id", "x", "y"), count)
    found = written(described(some, "set", shingle).select("x", "y", "set").join(digests, ["x", "y"]).select("id", "set"), "likely_sets")
    # Texts that share a doc_id, or have none, may give a set twice.
    return found if found.count() == count else written(found.dropDuplicates(["id"]), "likely_sets")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest doc_id reachable over links) of every document.

    Documents are linked if they share at least four fifths of the distinct
    shingles that either has.  Null, empty and blank texts have none and are
    linked with nothing; with fewer words than a shingle has, all of them count
    as one.  Repeated rows give repeated results, rows with a null doc_id are
    grouped too but never name a group, other columns are ignored, and an empty
    table gives an empty result.  A link is missed with a probability of about
    one in 70,000 at a similarity of 0.8, and less above it.
    """
    rows = written(described(docs, "sketch", shingle), "sketches")
    full = rows.where("n > 0")
    # One row stands for all with equal sets.
    distinct = written(
        full.groupBy("x", "y").agg(F.min("row").alias("id"), F.min("doc_id").alias("lowest"), F.min("n").alias("n"), F.min("sketch").alias("sketch")),
        "distinct_sets",
    )

    def sets_of(ids: DataFrame, count: int) -> DataFrame:
        return full_sets(docs, distinct.join(ids, "id", "left_semi").select("id", "lowest", "x", "y"), count, shingle)

    groups = similar_groups(distinct.select("id", "n", "sketch"), sets_of)
    groups = groups.withColumnRenamed("node", "id")
    named = distinct.select("x", "y", "id", "lowest").join(groups, "id", "left")
    named = written(named.select("x", "y", "lowest", F.coalesce("component", "id").alias("root")), "set_groups")
    lowest = named.groupBy("root").agg(F.min("lowest").alias("component_id"))
    by_set = named.join(lowest, "root").select(F.col("x").alias("__x"), F.col("y").alias("__y"), "component_id")
    small = full.select("doc_id", "n", "x", "y")
    grouped = salted_join(small, by_set, ["x", "y"], ["__x", "__y"], hot_keys(small, ["x", "y"]))
    alone = rows.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return grouped.select("doc_id", "n", "component_id").union(alone).withColumnRenamed("n", "n_shingles")
