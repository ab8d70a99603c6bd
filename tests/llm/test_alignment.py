"""Two tokenizations aligned by word against a plain scan of whole texts."""

import os
import tracemalloc
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wikistale.llm import alignment


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@cache
def tools():
    a, b = paths()
    plain = Tokenizer.from_file(a)
    plain.encode_special_tokens = True
    return plain, SentencePieceProcessor(model_file=b), alignment.Aligner(Path(a).read_text(), Path(b).read_bytes())


def scanned(text):
    """Token ids and groups of a whole text, by comparing every end with every other one."""
    a, b, aligner = tools()
    ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
    alphabet = alignment._byte_alphabet()
    parts = [[bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids[0]], [aligner.bytes_b[i] for i in ids[1]]]
    if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
        return 0, 0, "", []
    ends = [[len(b"".join(p[: k + 1])) for k in range(len(p))] for p in parts]
    groups, links, i, j = [], [], 0, 0
    for k, end in enumerate(ends[0]):
        if end in ends[1]:
            m = ends[1].index(end)
            groups.append(",".join(map(str, ids[0][i : k + 1])) + "|" + ",".join(map(str, ids[1][j : m + 1])))
            links.append((ids[0][k], ids[1][m]))
            i, j = k + 1, m + 1
    return len(ids[0]), len(ids[1]), ";".join(groups), links


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="aAbeElst'’.,!<|>_-0929 \n\n\t\x0b\x1c\x85\xa0　éß§▁한中😀", max_size=24) | st.text(max_size=12))
def test_words_are_aligned_as_in_the_whole_text(text):
    text = text.encode("utf-8", "replace").decode()
    texts = ["a", text, "", text + " b"]
    n_a, n_b, groups, links = tools()[2].align(texts)
    wanted = [scanned(t) for t in texts]
    assert list(zip(n_a, n_b, groups)) == [w[:3] for w in wanted]
    assert [len(x) // 8 for x in links] == [len(w[3]) for w in wanted]


@given(st.lists(st.integers(1, 60), max_size=40), st.lists(st.integers(1, 60), max_size=40))
def test_shared_cuts(a, b):
    a, b = sorted({*a, 61}), sorted({*b, 61})
    i, j = alignment.shared_cuts(np.array(a), np.array(b))
    assert list(zip(i, j)) == [(a.index(x), b.index(x)) for x in sorted({*a} & {*b})]


@pytest.mark.parametrize("pairs", [1 << 20, 3])
def test_counts_of_links(spark, monkeypatch, pairs):
    """Also with nearly all links left to the join."""
    monkeypatch.setattr(alignment, "PAIRS", pairs)
    texts = [None, "", " ", "It's 12,345 o'clock — “quote”", "<|endoftext|> <s> clock", "clock clocks\n\nclock", "a▁b", "clock " * 3000]
    docs = spark.createDataFrame([*enumerate(texts), (5, texts[5])], "doc_id long, text string").selectExpr("*", "1 AS links", "2 AS n")
    aligned = alignment.written(alignment.align(docs, *paths()), "aligned")
    found = alignment.with_link_counts(aligned, alignment.count_links(aligned)).collect()
    every = {k: scanned(t or "") for k, t in enumerate(texts)}
    counts = Counter(link for k in [*every, 5] for link in every[k][3])
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert sorted(r.doc_id for r in found) == sorted([*every, 5])
    for row in found:
        n_a, n_b, groups, links = every[row.doc_id]
        best = sum(counts[link] == highest[link[1]] for link in links)
        wanted = (n_a, n_b, groups, len(links), best, sum(counts[link] for link in links))
        assert (row.n_a, row.n_b, row.groups, row.n_links, row.n_best, row.count_sum) == wanted


def test_links_of_a_large_batch_take_little_memory():
    # Made up: 2,000 texts of 1,000 links each, of which every other one is frequent, and one without any.
    links = np.tile(np.arange(1000, dtype=np.uint64), 2000)
    batch = pa.array([*(part.tobytes() for part in np.split(links, 2000)), b""], pa.binary())
    frequent = alignment.Lookup(np.arange(0, 1000, 2) + 1, np.full(500, 3), np.ones(500, bool))
    tracemalloc.start()
    found = alignment.link_sums(batch, frequent)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * links.nbytes
    assert found[0].as_py() == {"n_links": 1000, "n_best": 500, "count_sum": 1500, "rare": list(range(1, 1000, 2))}
    assert found[:2000].to_pylist() == [found[0].as_py()] * 2000 and found[2000].as_py()["n_links"] == 0


def test_empty_table(spark):
    aligned = alignment.align(spark.createDataFrame([], "doc_id long, text string"), *paths())
    assert alignment.with_link_counts(aligned, alignment.count_links(aligned)).count() == 0
