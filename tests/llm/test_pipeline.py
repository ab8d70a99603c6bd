"""Each stage of the corpus pipeline on a few made-up documents with awkward columns."""

import importlib
import sys
from pathlib import Path

import numpy as np
import pytest

RNG = np.random.default_rng(8)
WORDS = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "nu") for b in ("st", "ra", "ni", "po", "le")]


def prose(n):
    return " ".join(RNG.choice(WORDS, n))


@pytest.fixture(scope="module")
def pipeline():
    sys.path.insert(0, str(Path(__file__).parents[2]))
    return importlib.import_module("corpus_pipeline")


def test_stages_keep_good_rows_and_all_columns(spark, pipeline, scratch):
    item = prose(40)
    texts = {k: prose(120) for k in range(200)}
    toxic = [k for k in texts if k % 10 == 3]
    texts |= {k: texts[k] + " vile scum" * 6 for k in toxic}
    texts |= {201: texts[0], 202: f"{prose(50)} {item} {prose(50)}", 203: None, 204: "", 205: "too short"}
    rows = [(k, t, "en", "web", k * 7, f"own {k}", k, [k], 0.5, 1.5) for k, t in texts.items()]
    names = "doc_id long, text string, lang string, source string, row long, bits string, n_words long, leaks array<long>, toxicity double, distance double"
    docs = spark.createDataFrame(rows, names)
    labels = [(k, 1, int(k in toxic)) for k in range(150)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stages, left = dict(pipeline.STAGES), set(texts)
    gone = {"toxicity": set(toxic), "quality": {203, 204, 205}, "near_duplicates": {201}, "decontamination": {202}}
    for name, out in gone.items():
        result = stages[name](spark, docs, scratch)
        assert result.schema.names == docs.schema.names
        left -= out
        assert sorted(map(str, map(tuple, result.collect()))) == sorted(str(r) for r in rows if r[0] in left), name
        docs = docs.where(docs.doc_id.isin(sorted(left)))
    assert {r.doc_id for r in stages["packing"](spark, docs, scratch).collect()} == left
