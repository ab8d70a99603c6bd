"""Language model scores by prediction by partial matching.

The model is a trie of byte contexts, up to ``ORDER`` bytes long, with the
number of times each byte followed each context in the training texts.  A byte
is predicted from the longest context that is in the trie.  If it never
followed that context, the model escapes to the next shorter one, where the
bytes that it has already ruled out are excluded.  The chance of an escape is
estimated from the number of distinct bytes seen in the context.

Texts are scored word by word: letters A-Z in lower case, words separated by one
space, and an end after the last.  Counts cover the whole corpus, and every one
of them is used.  The most frequent bytes in their contexts are sent to all
executors.  The others are looked up where their part of the trie is: contexts
with the same last bytes lie in one shard, so each shard can follow all escapes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lookup import Lookup
from .storage import written
from .words import blocks, split_words

ORDER = 6
# At most so many bytes in their contexts, and as many words, are looked up without a join.
ENTRIES = 1 << 20
# Contexts of up to so many bytes are in every shard; longer ones are dealt out by one byte more, to 2**SHARD_BITS shards.
SHORT, SHARD_BITS = 2, 9
START, END = b"\x0b", b"\n"
# Distinct contexts that a task gathers before it passes them on.
GATHERED = 1_000_000
# Bytes of text handled at a time; each takes about a hundred bytes of memory meanwhile.
BLOCK = 1 << 20
UNSEEN = -np.log10(256)
_SPREAD = 2654435761
ASKED = "asked array<struct<shard: int, keys: binary, texts: binary>>"
# A context's number has its length above its bytes.
_TAG = np.uint64(8 * ORDER)


def normal(text: bytes) -> bytes:
    return b" ".join(text.lower().split())


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte to predict with the ``ORDER`` bytes before it, as one number, and the end of each text in that array."""
    data = np.frombuffer(b"".join(START * ORDER + t + END for t in texts), np.uint8)
    keys = np.zeros(len(data) - ORDER if len(data) else 0, np.uint64)
    for k in range(ORDER + 1):
        keys = (keys << np.uint64(8)) | data[k : len(data) - ORDER + k]
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    ends = np.cumsum(sizes)
    real = np.ones(len(keys), bool)
    for k in range(ORDER):  # bytes of the padding are not predicted
        real[(ends + np.arange(len(texts)) * ORDER)[:-1] + k] = False
    return keys[real], ends


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def gather(docs: DataFrame) -> DataFrame:
    """Counts ``(kind, key, n)`` over all texts: byte contexts with the next byte (kind 0), and words by hash (kind 1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]

        def passed_on(kind: int) -> pa.RecordBatch:
            keys, n = _merged(held[kind])
            held[kind] = []
            kinds = pa.array(np.full(len(keys), kind, np.int32))
            return pa.RecordBatch.from_arrays([kinds, pa.array(keys.view(np.int64)), pa.array(n)], ["kind", "key", "n"])

        for batch in batches:
            for _, texts in blocks(batch, size=BLOCK):
                texts = [normal(t) for t in texts]
                held[0].append(np.unique(contexts(texts)[0], return_counts=True))
                held[1].append(np.unique(split_words(texts, False).hashes(), return_counts=True))
                for kind in (0, 1):
                    if sum(len(k) for k, _ in held[kind]) > GATHERED:
                        held[kind] = [_merged(held[kind])]
                        if len(held[kind][0][0]) > GATHERED // 2:
                            yield passed_on(kind)
        for kind in (0, 1):
            if held[kind]:
                yield passed_on(kind)

    counts = docs.select("text").mapInArrow(run, "kind int, key long, n long")
    return written(counts.groupBy("kind", "key").agg(F.sum("n").alias("n")), "text_counts")


class Trie:
    """Contexts with logarithms to base 10 of everything that scoring adds up.

    ``keys`` are bytes in their longest contexts (see :func:`contexts`), seen
    ``n`` times; ``short`` are bytes in contexts of ``SHORT`` bytes, for which
    ``keys`` need not be complete.
    """

    def __init__(self, keys: np.ndarray, n: np.ndarray, short: np.ndarray, short_n: np.ndarray):
        orders = []
        for k in range(ORDER + 1):
            grams, seen = (keys, n) if k > SHORT else (short, short_n)
            grams, seen = _merged([(grams & np.uint64((1 << 8 * (k + 1)) - 1), seen)])
            orders.append(((np.uint64(k) << _TAG + np.uint64(8)) | grams, seen))
        entry, n = (np.concatenate(column) for column in zip(*orders))
        nodes, node = np.unique(entry >> np.uint64(8), return_inverse=True)
        distinct, total = np.bincount(node, minlength=len(nodes)), np.bincount(node, n, len(nodes))
        # The next shorter context of each node, and there the counts of the bytes that the node rules out.
        depth = nodes >> _TAG
        low = np.uint64(1) << (np.maximum(depth, 1) - np.uint64(1)) * np.uint64(8)
        parent_key = (np.maximum(depth, 1) - np.uint64(1) << _TAG) | (nodes & (low - np.uint64(1)))
        parent = np.searchsorted(nodes, parent_key)
        above = (parent_key[node] << np.uint64(8)) | (entry & np.uint64(255))
        ruled_out = np.bincount(node, n[np.searchsorted(entry, above)], len(nodes))
        size = total[parent] - ruled_out
        # Half an occurrence of each distinct byte goes to the escape.
        left = (distinct[parent] - distinct) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            whole = np.log10(total)
            self.nodes = Lookup(
                self._key(nodes),
                whole.astype(np.float32),
                (np.log10(distinct / 2) - whole).astype(np.float32),
                np.where(size > 0, np.log10(size), 0).astype(np.float32),
                np.where((size > 0) & (left > 0), np.log10(left / size), 0).astype(np.float32),
            )
            self.entries = Lookup(
                self._key(entry), np.log10(n - 0.5).astype(np.float32), (np.log10(n - 0.5) - whole[node]).astype(np.float32)
            )

    @staticmethod
    def _key(keys: np.ndarray) -> np.ndarray:
        return keys + np.uint64(1)

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """For each byte in its context (see :func:`contexts`), the logarithm of its probability."""
        out = np.zeros(len(keys), np.float32)
        # Nearly all bytes are known in the longest context.
        at = self.entries.find(self._key((np.uint64(ORDER) << _TAG + np.uint64(8)) | keys))
        out[at >= 0] = self.entries.values[1][at[at >= 0]]
        left = np.flatnonzero(at < 0)
        longer = np.full(len(left), -1)
        for k in range(ORDER, -1, -1):
            kept = keys[left] & np.uint64((1 << 8 * (k + 1)) - 1)
            node = self.nodes.find(self._key((np.uint64(k) << _TAG) | (kept >> np.uint64(8))))
            entry = self.entries.find(self._key((np.uint64(k) << _TAG + np.uint64(8)) | kept))
            whole, escape, size, further = self.nodes.values
            seen, begun = entry >= 0, longer >= 0
            logs = self.entries.values[0]
            out[left[seen]] += logs[entry[seen]] - np.where(begun, size[longer], whole[node])[seen]
            gone = ~seen & (node >= 0)
            out[left[gone]] += np.where(begun, further[longer], escape[node])[gone]
            longer = np.where(node >= 0, node, longer)[~seen]
            left = left[~seen]
        out[left] += UNSEEN
        return out


def _shard(keys: np.ndarray) -> np.ndarray:
    last = (keys >> np.uint64(8)) & np.uint64((1 << 8 * (SHORT + 1)) - 1)
    return ((last * np.uint64(_SPREAD)) & np.uint64((1 << 32) - 1)) >> np.uint64(32 - SHARD_BITS)


def _shard_column(key: Column) -> Column:
    """:func:`_shard` as an expression."""
    last = F.shiftright(key, 8).bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1))
    return F.shiftright((last * F.lit(_SPREAD)).bitwiseAND(F.lit((1 << 32) - 1)), 32 - SHARD_BITS).cast("int")


def _frequent(full: DataFrame) -> Lookup:
    """The most frequent bytes in their longest contexts, at most ``ENTRIES``, with the logarithms of their probabilities."""
    sizes = full.groupBy("n").count().orderBy(F.desc("n")).toArrow()
    fit = np.cumsum(sizes.column("count").to_numpy()) <= ENTRIES
    least = int(sizes.column("n").to_numpy()[fit].min()) if fit.any() else (1 << 62)
    # A context has at most 256 different next bytes.
    kept = F.collect_list(F.when(F.col("n") >= least, F.struct("key", "n")))
    nodes = full.groupBy(F.shiftright("key", 8).alias("context")).agg(F.sum("n").alias("total"), kept.alias("kept"))
    found = nodes.select("total", F.inline("kept")).toArrow()
    total, key, n = (found.column(c).to_numpy() for c in ("total", "key", "n"))
    return Lookup(Trie._key(key.view(np.uint64)), (np.log10(n - 0.5) - np.log10(total)).astype(np.float32))


def _asked(keys: np.ndarray, rows: np.ndarray) -> list[dict]:
    """Bytes to look up in each shard, and the texts that they are in."""
    shards = _shard(keys)
    order = np.lexsort((keys, shards))
    keys, rows, shards = keys[order], rows[order].astype(np.uint32), shards[order]
    cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(keys)]
    return [
        {"shard": int(shards[a]), "keys": keys[a:b].tobytes(), "texts": rows[a:b].tobytes()} for a, b in zip(cuts, cuts[1:]) if b > a
    ]


def _looked_up(full: DataFrame, asked: DataFrame) -> DataFrame:
    """``(row, rest)``: logarithms for ``asked(row, shard, keys, texts)``, added up by text."""
    short = full.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1)).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    shared = full.sparkSession.sparkContext.broadcast((short.column("key").to_numpy().view(np.uint64), short.column("n").to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, counted, trie = -1, [], None
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            asks = batch.column("keys").is_valid().to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(2 * shards + asks)) + 1).tolist(), len(shards)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if shards[a] != now:
                    now, counted, trie = shards[a], [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], None
                if not asks[a]:
                    counted.append((part.column("key").to_numpy().view(np.uint64), part.column("n").to_numpy()))
                    continue
                if trie is None:
                    trie = Trie(*(np.concatenate(column) for column in zip(*counted)), *shared.value)
                    counted = []
                keys, texts = part.column("keys").to_pylist(), part.column("texts").to_pylist()
                first = np.repeat(part.column("row").to_numpy(), [len(k) // 8 for k in keys])
                logs = trie.log_probabilities(np.frombuffer(b"".join(keys), np.uint64))
                rows, at = np.unique(first + np.frombuffer(b"".join(texts), np.uint32), return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.bincount(at, logs, len(rows)))], ["row", "rest"])

    rows = full.select(_shard_column(F.col("key")).alias("shard"), "key", "n").unionByName(asked, allowMissingColumns=True)
    # A shard's counts come before what is looked up in them.
    dealt = rows.repartition("shard").sortWithinPartitions("shard", F.col("keys").isNotNull())
    return dealt.mapInArrow(run, "row long, rest double").groupBy("row").agg(F.sum("rest").alias("rest"))


def score(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text with a model of those for which ``learn`` (an expression over doc_id) is true.

    Per row of ``docs(doc_id, text)``: ``doc_id``, ``n_tokens`` (words and the
    end), ``n_known`` (tokens that occur in the training texts),
    ``train_tokens``, ``base_score`` (by smoothed word frequencies) and
    ``score`` (by partial matching), both logarithms to base 10 of the text's
    probability.  Null, empty and blank texts consist of the end alone;
    repeated rows are scored alike; without training texts every byte has the
    same probability; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id"), F.col("text").cast("string"))
    training = docs.where(F.coalesce(learn, F.lit(False)))
    counts, ends = gather(training), training.count()
    full, words = counts.where("kind = 0").select("key", "n"), counts.where("kind = 1")
    n, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, distinct = n + ends, distinct + (ends > 0)
    # At most ENTRIES words are this frequent; the others are joined below.
    common = words.where(F.col("n") >= n / ENTRIES).select("key", "n").toArrow()
    found = Lookup(common.column("key").to_numpy().view(np.uint64), np.log10(common.column("n").to_numpy() + 0.1))
    shared = docs.sparkSession.sparkContext.broadcast((_frequent(full), found))
    end_log = float(np.log10(ends + 0.1))
    asks = pa.list_(pa.struct([("shard", pa.int32()), ("keys", pa.binary()), ("texts", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (frequent, common), row = shared.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            for some, texts in blocks(batch, size=BLOCK):
                texts = [normal(t) for t in texts]
                keys, stops = contexts(texts)
                at = frequent.find(Trie._key(keys))
                text, here = np.repeat(np.arange(len(texts)), np.diff(stops, prepend=0)), at >= 0
                logs = np.bincount(text[here], frequent.values[0][at[here]], len(texts))
                asked = _asked(keys[~here], text[~here])
                split = split_words(texts, False)
                hashes, of = split.hashes(), split.text_of_word()
                at = common.find(hashes)
                known = at >= 0
                base = end_log + np.bincount(of[known], common.values[0][at[known]], len(texts))
                rare = np.bincount(of[~known], minlength=len(texts))
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("doc_id"),
                        pa.array(np.arange(row, row + len(texts))),
                        pa.array(split.counts + 1),
                        pa.array(split.counts - rare + (ends > 0)),
                        pa.array(base),
                        pa.array(logs),
                        pa.ListArray.from_arrays(
                            pa.array(np.append(0, np.cumsum(rare)).astype(np.int32)), pa.array(hashes[~known].view(np.int64))
                        ),
                        # What a block has to look up stands in its first row.
                        pa.array([asked, *[[]] * (len(texts) - 1)], asks),
                    ],
                    ["doc_id", "row", "n_tokens", "n_known", "base", "score", "rare", "asked"],
                )
                row += len(texts)

    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row long, n_tokens long, n_known long"
    scored = written(docs.mapInArrow(run, f"{kind}, base double, score double, rare array<long>, {ASKED}"), "text_scores")
    rare = scored.select("row", F.explode("rare").alias("key")).join(words.select("key", "n"), "key", "left")
    by_row = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_base"), F.count("n").alias("rare_known")
    )
    per_token = float(np.log10(n + 0.1 * (distinct + 1)))
    rest = _looked_up(full, scored.select("row", F.inline("asked")))
    return scored.join(by_row, "row", "left").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"),
    )
