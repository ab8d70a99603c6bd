"""Toxicity classifier learned from confirmed toxic examples and unlabelled text.

Nobody has to confirm that a text is harmless.  The classifier minimises the
non-negative positive-unlabelled risk

    prior * loss(toxic as toxic) + max(0, loss(unlabelled as clean) - prior * loss(toxic as clean))

in which the second term estimates the risk on clean text, since a known share
(the class prior) of the unlabelled texts is toxic.  It cannot fall below zero:
where a step would make it negative, the classifier steps back instead of
fitting the unlabelled toxic texts as clean.

Features are a text's words and their first letters, which also catch unseen
forms of a word.  Only features much more common among toxic texts are used.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The classifier is fitted on at most so many toxic and about so many unlabelled texts of at most so many bytes.
TOXIC, UNLABELLED, SAMPLE_BYTES = 4000, 8000, 20_000
BUCKETS = 1 << 22
# Lengths of the stems, and the shares of a text's words that make a feature a frequent one.
STEMS = (4, 5, 6, 7)
SHARES = (0.0, 0.006, 0.015)
# A feature is used if texts with it are toxic with at least this probability, going by the class prior.
# It must also occur in more toxic texts than chance explains, by so many standard deviations.
PRECISION, DEVIATIONS = 0.6, 4
STEPS, RATE, SHRINK, CERTAIN = 400, 0.1, 1e-4, 5.0
# Texts with at least this score count as toxic.
THRESHOLD = 0.3
# Words remembered per task while scoring.
WORDS = 400_000

_PLAIN = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


def word_features(word: bytes) -> tuple[int, ...]:
    """Hash buckets of a word and of its first letters."""
    return tuple(zlib.crc32(part) % BUCKETS for part in (word + b" ", *(word[:n] for n in STEMS if len(word) >= n)))


def with_levels(counts: Counter[int], n_words: int) -> list[int]:
    """The buckets of a text, and further ones for those that occur often for its length."""
    found = list(counts)
    for level, share in enumerate(SHARES, 1):
        least = max(2, share * n_words)
        found += [(f + level * 0x9E3779B1) % BUCKETS for f, n in counts.items() if n >= least]
    return found


def text_features(text: bytes) -> np.ndarray:
    """Distinct feature buckets of a text."""
    words = text.translate(_PLAIN).split()
    counts: Counter[int] = Counter()
    for word, n in Counter(words).items():
        for f in word_features(word):
            counts[f] += n
    return np.unique(np.array(with_levels(counts, len(words)), np.int32))


@dataclass
class Classifier:
    """A weight per feature bucket, and the value of a text without any of them."""

    weights: dict[int, float]
    bias: float


class Scorer(dict):
    """Maps words to the features that count, and scores texts."""

    def __init__(self, model: Classifier):
        super().__init__()
        self.weights, self.bias = model.weights, model.bias
        # Buckets that have a weight at some level.
        self.used = {(f - k * 0x9E3779B1) % BUCKETS for f in self.weights for k in range(len(SHARES) + 1)}

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        found = tuple(f for f in word_features(word) if f in self.used)
        if len(self) >= WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = found
        return found

    def score(self, text: bytes) -> float:
        words = text.translate(_PLAIN).split()
        counts = Counter(f for some in filter(None, map(self.__getitem__, words)) for f in some)
        value = self.bias + sum(self.weights.get(f, 0.0) for f in {*with_levels(counts, len(words))})
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Classifier:
    """Minimise the non-negative risk over feature sets by gradient descent with momentum."""
    if not toxic or not unlabelled or not prior:
        return Classifier({}, -30.0)
    sets, n = [*toxic, *unlabelled], len(toxic)
    among_toxic, among_all = np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS, np.int32)
    for k, features in enumerate(sets):
        (among_toxic if k < n else among_all)[features] += 1
    # One text more among the unlabelled keeps features seen in a few toxic texts from looking certain.
    likely = prior * (among_toxic / n) >= PRECISION * (among_all + 1) / (len(unlabelled) + 1)
    by_chance = n * (among_all + 1) / (len(unlabelled) + 1)
    used = np.flatnonzero(likely & (among_toxic >= 1 + by_chance + DEVIATIONS * np.sqrt(by_chance)))
    at = np.full(BUCKETS, -1, np.int32)
    at[used] = np.arange(len(used))
    kept = [at[features][at[features] >= 0] for features in sets]
    rows, columns = np.repeat(np.arange(len(sets)), [len(k) for k in kept]), np.concatenate(kept)
    weights, bias = np.zeros(len(used)), -2.0
    moment, scale = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    share = np.where(np.arange(len(sets)) < n, prior / n, 1 / len(unlabelled))
    is_toxic = np.arange(len(sets)) < n
    for step in range(1, STEPS + 1):
        value = bias + np.bincount(rows, weights[columns], len(sets))
        # Beyond CERTAIN the loss is flat: an unbounded one would let a few sure texts outweigh all others.
        p, flat = 1 / (1 + np.exp(-np.clip(value, -CERTAIN, CERTAIN))), np.abs(value) > CERTAIN
        as_clean = -np.log1p(-p)
        clean_risk = (as_clean * share)[~is_toxic].sum() - (as_clean * share)[is_toxic].sum()
        slope = np.where(is_toxic, -p, p) * share
        slope = slope + np.where(is_toxic, (p - 1) * share, 0) if clean_risk >= 0 else -slope
        slope[flat & (slope * value < 0)] = 0
        gradient = np.append(np.bincount(columns, slope[rows], len(used)) + SHRINK * weights, slope.sum())
        moment = 0.9 * moment + 0.1 * gradient
        scale = 0.999 * scale + 0.001 * gradient**2
        change = RATE * moment / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return Classifier(dict(zip(used.tolist(), weights.tolist())), float(bias))


def train(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> Classifier:
    """Fit a classifier on ``docs(doc_id, text)`` with the ids that ``labels(doc_id, toxic)`` confirms as toxic.

    Rows for which ``learn`` (an expression over doc_id) is not true are left
    out of everything.  The class prior is the share of toxic among the labels.
    """
    learn = F.lit(True) if learn is None else learn
    own = labels.where(F.col("doc_id").isNotNull() & learn).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = own.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = own.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TOXIC).select("doc_id", "toxic")
    rows = docs.where(learn & (F.octet_length("text") <= SAMPLE_BYTES)).select("doc_id", "text")
    share = UNLABELLED / max(1, docs.count())

    @F.udf("binary", useArrow=False)
    def features(text: str) -> bytes:
        return text_features(text.encode()).tobytes()

    # At most TOXIC ids are broadcast, and one text for each comes back, however often the id occurs.
    named = rows.join(F.broadcast(toxic), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
    drawn = rows.where(F.rand(7) < share)
    sets = [[np.frombuffer(r[0], np.int32) for r in some.select(features("text")).toLocalIterator()] for some in (named, drawn)]
    return fit(*sets, prior)


def with_score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` with ``toxicity``, the probability from 0 to 1 that the text is toxic.

    Null and empty texts get the score of a text without telling words;
    repeated rows get equal scores; a column named ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        for batch in batches:
            scores: list[float] = []
            for at in range(0, len(batch), 256):
                scores += [scorer.score(text or b"") for text in batch.slice(at, 256).cast(pa.large_binary()).to_pylist()]
            yield pa.array(scores, pa.float64())

    return docs.withColumn("toxicity", F.arrow_udf(score, "double")(F.col("text").cast("string")))
