"""Alignment of two tokenizations of the same texts.

A byte-level BPE (A) and a sentencepiece model (B) cut a text, with one space put
before it, at different bytes.  Where a token of each ends at the same byte, both
can be cut; between two such cuts lies a group of tokens that stand for the same
bytes.  Groups are found by divide and conquer: look for a shared end near the
middle, split there, and go on with both halves until a part has none.

Many texts are aligned at once, as one long row of tokens.  Both tokenizers work
within words, so a worker encodes a word once and remembers its ids.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lookup import Lookup
from .storage import written
from .words import blocks

# Places tried near the middle of a part before all of it is searched.
STEPS = 16
# Words kept per Python worker from one block of texts to the next, and the longest one kept.
WORDS, LONGEST = 100_000, 64
# Linked id pairs whose counts are looked up without a join.
PAIRS = 1 << 20
# Links that a task gathers before it counts them.
GATHERED = 4_000_000
# Links that are looked up at once.
LOOKED_UP = 1 << 18
BLOCK = 1 << 17
# How byte-level BPE splits a text before it merges bytes.
BYTE_LEVEL_WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space that begins with a space or a line break, and what follows up to the next such place.
WORD = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
WHOLE = re.compile(r"(?s).+")


def shared_cuts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions ``i, j`` with ``a[i] == b[j]``, in order; both arrays ascend and have the same last value.

    A part of the arrays ends at a shared value.  Each step looks for another one
    near the middle of every part, from there outwards, and divides the part at it.
    """
    found = []
    parts = np.array([[0, len(a) - 1, 0, len(b) - 1, 0]] if len(a) else np.zeros((0, 5)), np.int64)
    while len(parts):
        first_a, last_a, first_b, last_b, step = parts.T
        done = step > last_a - first_a
        far = parts[~done & (step >= STEPS)]
        found.append(parts[done][:, [1, 3]])
        parts = parts[~done & (step < STEPS)]
        first_a, last_a, first_b, last_b, step = parts.T
        i = (first_a + last_a) // 2 + (step + 1) // 2 * np.where(step % 2, 1, -1)
        inside = (i >= first_a) & (i < last_a)
        i = np.where(inside, i, first_a)
        j = np.searchsorted(b, a[i])
        cut = inside & (b[j] == a[i])
        new = [parts[~cut] + [0, 0, 0, 0, 1]]
        start = np.zeros(np.count_nonzero(cut), np.int64)
        new.append(np.stack([first_a[cut], i[cut], first_b[cut], j[cut], start], axis=1))
        new.append(np.stack([i[cut] + 1, last_a[cut], j[cut] + 1, last_b[cut], start], axis=1))
        for first_a, last_a, first_b, last_b, _ in far.tolist():  # nothing near the middle: search the whole part
            every = np.arange(first_a, last_a)
            every = every[b[np.searchsorted(b, a[every])] == a[every]]
            if len(every):
                i = every[np.abs(every - (first_a + last_a) // 2).argmin()]
                j = np.searchsorted(b, a[i])
                new.append(np.array([[first_a, i, first_b, j, 0], [i + 1, last_a, j + 1, last_b, 0]]))
            else:
                found.append(np.array([[last_a, last_b]]))
        parts = np.concatenate(new)
    cuts = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
    cuts = cuts[np.argsort(cuts[:, 0])]
    return cuts[:, 0], cuts[:, 1]


def written_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, ends: np.ndarray) -> list[str]:
    """The ids of each group as ``a1,a2|b1``, joined by ``;``, in one string for the groups up to each of ``ends``."""
    group_a = np.searchsorted(last_a, np.arange(len(a)))
    group_b = np.searchsorted(last_b, np.arange(len(b)))
    # Ids of A come before those of B in each group.
    at_a = np.arange(len(a)) + np.append(0, last_b + 1)[group_a]
    at_b = np.arange(len(b)) + last_a[group_b] + 1
    ids, marks = np.zeros(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int8)
    ids[at_a], ids[at_b] = a, b
    marks[at_a[last_a]], marks[at_b[last_b]] = 1, 2
    marks = pa.DictionaryArray.from_arrays(pa.array(marks), pa.array([",", "|", ";"])).cast(pa.string())
    texts = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), marks, "")
    sizes = np.cumsum(np.append(0, pc.binary_length(texts).to_numpy()))
    data, stops = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[0].as_py(), [0]
    stops += sizes[np.append(0, last_a + last_b + 2)[ends]].tolist()
    return [data[i : max(i, j - 1)] for i, j in zip(stops, stops[1:])]


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that byte-level BPE writes for bytes: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Aligner(dict):
    """Aligns many texts at once.

    It maps each word, with the white space before it, to its ids in both
    vocabularies as 32-bit integers, or to None if one of them does not keep the
    word byte for byte.
    """

    def __init__(self, definition_a: str, model_b: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        super().__init__()
        definition = json.loads(definition_a)
        splitter, model = definition.get("pre_tokenizer") or {}, definition["model"]
        special = {token["content"] for token in definition.get("added_tokens", [])}
        alphabet, vocabulary = _byte_alphabet(), model["vocab"]
        ranks = {bytes(alphabet[c] for c in t): i for t, i in vocabulary.items() if t not in special}
        merges = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True) or merges != sorted(merges):
            raise ValueError("the first tokenizer must be a byte-level BPE that numbers its tokens in the order of the merges")
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes_a[list(ranks.values())] = [len(t) for t in ranks]
        self.encode_a = Encoding("a", pat_str=BYTE_LEVEL_WORD, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.b = SentencePieceProcessor(model_proto=model_b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.sizes_b = np.array([len(t) for t in self.bytes_b], np.int64)
        self.again: set[str] = set()
        # No piece may reach over the start of a word.
        self.by_word = not any(re.search("[^▁]▁|\n", p) for p in pieces)
        self.words = (WORD if self.by_word else WHOLE).findall

    def _learn(self, words: set[str]) -> None:
        if len(self) > WORDS:
            for word in self.keys() - self.again:
                del self[word]
            self.again.clear()
        new = [word for word in words if word not in self]
        self.again |= words.difference(new)
        # The model puts a space before each text; a letter before a word takes it, and its token is left out.
        in_b = self.b.encode(["a" + w for w in new] if self.by_word else [w[1:] for w in new], num_threads=1)
        for word, b in zip(new, in_b):
            b = b[1:] if self.by_word else b
            same = b"".join([self.bytes_b[i] for i in b]) == word.encode()
            self[word] = (array("I", self.encode_a(word)).tobytes(), array("I", b).tobytes()) if same else None

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str], list[bytes]]:
        """Numbers of tokens of A and B, groups and links of each text (see :func:`align`)."""
        split = [self.words(" " + text) if text else [] for text in texts]
        self._learn(set().union(*split))
        in_a, in_b = [], []
        for words in split:
            found = [self[w] for w in words]
            found = [] if None in found else found
            in_a.append(b"".join([a for a, _ in found]))
            in_b.append(b"".join([b for _, b in found]))
        for word in [w for w in self.keys() & set().union(*split) if len(w) > LONGEST]:
            del self[word]
        n_a, n_b = (np.array([len(x) // 4 for x in some], np.int64) for some in (in_a, in_b))
        a, b = (np.frombuffer(b"".join(some), np.uint32).astype(np.int64) for some in (in_a, in_b))
        last_a, last_b = shared_cuts(np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b]))
        ends = np.searchsorted(last_a, np.cumsum(n_a))
        links = (a[last_a] << 32 | b[last_b]).tobytes()
        return (
            n_a, n_b, written_groups(a, b, last_a, last_b, ends),
            [links[8 * i : 8 * j] for i, j in zip([0, *ends.tolist()], ends.tolist())],
        )


@lru_cache(maxsize=1)
def aligner(definition_a: str, model_b: bytes) -> Aligner:
    """The aligner of this Python worker, which later tasks find with the words of earlier ones."""
    return Aligner(definition_a, model_b)


def align(docs: DataFrame, tokenizer_a: str, model_b: str) -> DataFrame:
    """Align the tokens of every text of ``docs(doc_id, text)``.

    Per row: ``doc_id``; ``n_a`` and ``n_b`` (tokens); ``groups``, the token ids
    as ``a1,a2|b1;a3|b2,b3``; ``links``, for each pair of tokens that end
    together, the id of A times 2**32 plus that of B, as little-endian 64-bit
    integers.  ``tokenizer_a`` (a definition in JSON) and ``model_b`` are paths to
    the tokenizers' files, which only the driver reads.

    Strings of special tokens in a text are plain text.  A text that is null,
    empty, or not kept byte for byte by both tokenizers has no tokens: zeros and
    empty groups and links.  Repeated rows are aligned alike, other columns are
    ignored, and an empty table gives an empty result.
    """
    files = (Path(tokenizer_a).read_text(encoding="utf-8"), Path(model_b).read_bytes())
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligner(*shared.value)
        for batch in batches:
            for some, texts in blocks(batch, size=BLOCK):
                n_a, n_b, groups, links = words.align([t.decode() for t in texts])
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("doc_id"),
                        pa.array(n_a),
                        pa.array(n_b),
                        pa.array(groups, pa.string()),
                        pa.array(links, pa.binary()),
                    ],
                    ["doc_id", "n_a", "n_b", "groups", "links"],
                )

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_a long, n_b long, groups string, links binary")


def count_links(aligned: DataFrame) -> DataFrame:
    """``(link, n, best)``: how often each pair of ids is linked in all texts, and whether no other pair of its B id is more often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            links, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(links.view(np.int64)), pa.array(n)], ["link", "n"])

        for batch in batches:
            for links in batch.column(0):
                held.append(np.frombuffer(links.as_buffer() or b"", np.uint64))
                size += len(held[-1])
                if size > GATHERED:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    pairs = aligned.select("links").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    pairs = written(pairs, "link_counts")
    id_b = F.col("link").bitwiseAND(F.lit((1 << 32) - 1))
    highest = pairs.groupBy(id_b.alias("b")).agg(F.max("n").alias("highest"))
    return written(
        pairs.withColumn("b", id_b).join(highest, "b").select("link", "n", (F.col("n") == F.col("highest")).alias("best")), "links"
    )


def _frequent(counts: DataFrame) -> Lookup:
    """The most frequent links, at most ``PAIRS``, with their counts."""
    sizes = counts.groupBy(F.floor(F.log2("n") * 8).alias("size")).agg(F.count("*").alias("links"), F.min("n").alias("n"))
    least, room = 1 << 62, PAIRS
    for row in sizes.orderBy(F.desc("size")).collect():  # at most 8 rows for each doubling of n
        room -= row["links"]
        least = row["n"] if room >= 0 else least
    found = counts.where(F.col("n") >= least).toArrow()
    link, n, best = (found.column(c).to_numpy(zero_copy_only=False) for c in ("link", "n", "best"))
    return Lookup(link.view(np.uint64) + np.uint64(1), n, best)


def link_sums(links: pa.Array, frequent: Lookup) -> pa.Array:
    """For each text's links, their number, the sums over ``frequent`` ones, and the ``rare`` others.

    A batch holds the links of thousands of texts, so they are looked up in
    parts of about :data:`LOOKED_UP`.
    """
    sizes = pc.fill_null(pc.binary_length(links), 0).to_numpy(zero_copy_only=False).astype(np.int64) // 8
    total, parts, at = np.cumsum(sizes), [], 0
    while at < len(sizes) or not parts:
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + LOOKED_UP, "right")))
        n_links = sizes[at:to]
        some = np.frombuffer(b"".join(x.as_buffer() or b"" for x in links[at:to]), np.uint64)
        text = np.repeat(np.arange(len(n_links)), n_links)
        slots = frequent.find(some + np.uint64(1))
        known = slots >= 0
        n, best = (np.zeros(len(n_links), np.int64) for _ in range(2))
        np.add.at(n, text[known], frequent.values[0][slots[known]])
        np.add.at(best, text[known], frequent.values[1][slots[known]])
        rare = np.bincount(text[~known], minlength=len(n_links))
        rest = pa.ListArray.from_arrays(np.append(0, np.cumsum(rare)).astype(np.int32), pa.array(some[~known].view(np.int64)))
        parts.append(pa.StructArray.from_arrays([pa.array(n_links), pa.array(best), pa.array(n), rest], ["n_links", "n_best", "count_sum", "rare"]))
        at = to
    return pa.concat_arrays(parts)


def with_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` (links that are the most frequent of their B id) and ``count_sum`` for each row.

    ``aligned`` is a stored result of :func:`align` and ``counts`` that of
    :func:`count_links`.  Counts of the most frequent links are sent to all
    executors; the others are joined.
    """
    shared = aligned.sparkSession.sparkContext.broadcast(_frequent(counts))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield link_sums(batch, shared.value)

    look = F.arrow_udf(run, "struct<n_links: long, n_best: long, count_sum: long, rare: array<long>>")
    found = aligned.withColumn("__found", look("links")).withColumn("__row", F.expr("uuid()"))
    found = written(found.drop("links").select(*[c for c in aligned.columns if c != "links"], "__found.*", "__row"), "link_sums")
    rare = found.select("__row", F.explode("rare").alias("link")).join(counts, "link")
    sums = rare.groupBy("__row").agg(F.sum(F.col("best").cast("long")).alias("__best"), F.sum("n").alias("__n"))
    return found.join(sums, "__row", "left").select(
        *[c for c in aligned.columns if c != "links"],
        "n_links",
        (F.col("n_best") + F.coalesce("__best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("__n", F.lit(0))).alias("count_sum"),
    )
