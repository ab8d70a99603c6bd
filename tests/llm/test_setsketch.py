"""Groups of similar documents against a comparison of all pairs, on texts made up here."""

import re
from itertools import combinations

import numpy as np
import pytest

from wikistale.llm import setsketch

RNG = np.random.default_rng(11)
WORDS = [f"w{k}" for k in range(500)]


def changed(text, n):
    words = text.split(" ")
    for k in RNG.choice(len(words), n, replace=False):
        words[k] = f"new{RNG.integers(1 << 30)}"
    return " ".join(words)


def word_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


def plain(rows):
    """``{doc_id: (set size, smallest reachable doc_id)}`` from all pairs."""
    sets = {k: word_set(t) for k, t in rows}
    root = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    return {k: (len(s), root[k]) for k, s in sets.items()}


@pytest.fixture(scope="module")
def rows():
    base = [" ".join(RNG.choice(WORDS, n)) for n in (60, 90, 200, 400)]
    texts = [None, "", " \t\n", "one", "One", "one two three", "ONE two\nthree", *base, " ".join(WORDS * 40)]
    texts += [changed(t, n) for t in base for n in (1, 1, 2, 3, 5, 8, 12)]
    # Chains in which only neighbours are similar enough, and many near copies of one text.
    for _ in range(12):
        texts.append(changed(texts[-1], 4))
    texts += [changed(base[2], 3) for _ in range(60)]
    return [(k, t) for k, t in enumerate(texts)]


@pytest.mark.parametrize("part", [8192, 10])
def test_same_groups_as_all_pairs(spark, monkeypatch, rows, part):
    """Also with large buckets dealt out in parts."""
    monkeypatch.setattr(setsketch, "PART", part)
    docs = spark.createDataFrame([*rows, rows[8]], "doc_id long, text string").selectExpr("*", "'x' AS row", "'y' AS n", "1 AS id")
    found = setsketch.near_duplicates(docs).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain(rows)


def test_likelihood_tells_similar_from_different():
    sets = [np.unique(RNG.integers(0, 1 << 63, 1000).astype(np.uint64))]
    for shared in (1000, 950, 889, 700, 500, 0):  # similarities 1, 0.90, 0.80, 0.54, 0.33 and 0
        sets.append(np.unique(np.append(sets[0][:shared], RNG.integers(0, 1 << 63, 1000 - shared).astype(np.uint64))))
    found = setsketch.sketches(sets)
    near, equal = setsketch.likely(found[0], 1000, found[1:], np.full(6, 1000))
    assert near.tolist() == [True] * 3 + [False] * 3 and (np.diff(equal) <= 0).all()
    # The sketch of a union is the larger value of each register.
    union = setsketch.sketches([np.union1d(sets[0], sets[-1])])[0]
    assert (union == np.maximum(found[0], found[-1])).all()


def test_null_ids_and_empty_table(spark):
    rows = [(None, "a b c d e"), (7, "a b c d e"), (9, ""), (None, None)]
    found = setsketch.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in found[:2]) == [("7", 2, 7), ("None", 2, 7)]
    assert setsketch.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_texts_with_shared_or_missing_ids(spark):
    """Sets are found again by doc_id: some here have none, and some share theirs with another text."""
    base = " ".join(RNG.choice(WORDS, 100))
    near = [changed(base, 1) for _ in range(3)]
    rows = [(None, near[0]), (None, "no copy of anything else here"), (5, near[1]), (5, "another text with this id"), (5, near[1]), (8, near[2]), (None, near[0])]
    found = setsketch.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.component_id for r in found if r.n_shingles == 97] == [5] * 5


def test_a_likely_pair_is_listed_in_one_band_only():
    # Made up: twelve sketches of equal sizes that differ in one register each.
    rows = np.full((12, setsketch.REGISTERS), 30, np.uint8)
    rows[np.arange(12), np.arange(12) * setsketch.BAND] = 31
    ids, sizes = np.arange(12), np.full(12, 100)
    found = []
    for band in range(setsketch.BANDS):
        part = rows[:, band * setsketch.BAND : (band + 1) * setsketch.BAND]
        same = (part == part[-1]).all(axis=1)
        found += setsketch.crossing(ids[same], sizes[same], rows[same], ids[same], 100, band)
    assert len(found) == len(set(found)) == 66
