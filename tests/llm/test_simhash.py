import re

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from wikistale.llm import simhash
from wikistale.llm.components import connected_components


def slow_fingerprint(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    if not words:
        return 0
    rows = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in rows]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, distance=3):
    low = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t\x0b\x1f\xa0aAbÉé."), max_size=4))
def test_fingerprint_matches_the_definition(texts):
    got = simhash.text_fingerprints([t.encode() for t in texts])
    assert [int(x) for x in got] == [slow_fingerprint(t) for t in texts]


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [list(rng.choice(vocabulary, n)) for n in (1, 2, 3, 300, 900, 1500, 2500)]
    texts = [None, "", " \n ", "The the THE", "the the the"]
    for words in base:
        texts.append(" ".join(words))
        for _ in range(12):
            copy = list(words)
            for at in rng.integers(0, len(copy), 1 + len(copy) // 1500):
                copy[at] = str(rng.choice(vocabulary))
            texts.append(" ".join(copy))
    rows = [(int(i) * 7 % 1009, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    expected = {i: slow_fingerprint(t or "") for i, t, _ in rows}
    low = slow_components(expected)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(df).collect()}
    assert got == {i: (f"{expected[i]:016x}", low[i]) for i in expected}
    assert len(set(low.values())) < len(low) - 20


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
    twice = spark.createDataFrame([(4, "a b"), (4, "a b"), (None, "c d e f")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(twice).collect()) == [
        (0, None), (4, 4), (4, 4),
    ]


def test_thresholds_cover_the_distance_at_every_size():
    for n in (0, 1, 10**5, 10**10):
        both = np.full((64, 64), n / 4) + np.eye(64) * n / 4
        plan = simhash.plan_partitions(n, both, 3)
        assert sum(t + 1 for _, t in plan) == 4
        assert len({b for group, _ in plan for b in group}) == sum(len(group) for group, _ in plan)
    assert max(t for _, t in plan) > 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200)]
    df = spark.createDataFrame([*edges, *edges[:5]], "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 300: 200}
    assert got == expected
