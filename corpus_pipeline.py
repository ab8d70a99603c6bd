"""Turn raw documents into packed training windows, stage by stage.

Each stage reads what the one before it kept, applies one operator to all of it,
and writes its result.  All stages but the last return rows of ``documents`` with
their columns as they were.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikistale.llm import jobs, leaks, packing, quality, simhash, toxicity
from wikistale.llm.storage import written
from wikistale.sources.tables import read_table


# Columns that the operators read; the others get neutral names meanwhile, so that no result takes their place.
READ = ("doc_id", "text", "lang", "source")


def kept(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``choose`` returns, with their columns as they were."""
    names = [c if c in READ else f"__column_{k}" for k, c in enumerate(docs.columns)]
    return choose(docs.toDF(*names)).select(names).toDF(*docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels takes for toxic.

    Null and empty texts are scored as empty ones, and copies alike.
    """
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return kept(docs, lambda rows: toxicity.with_score(rows, model).where(F.col("toxicity") < toxicity.THRESHOLD))


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail fixed limits or are outliers of their language and source.

    Null and empty texts fail; null languages and sources are groups of their own.
    """
    return quality.judge(docs, docs.columns).where("kept").select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Texts without words are near duplicates of each other, and so are repeated rows.
    """
    return kept(docs, simhash.representatives)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; null and empty texts hold none."""
    items = read_table(spark, sf_dir, "benchmark")
    return kept(docs, lambda rows: leaks.with_leaks(rows, items).where(F.size("leaks") == 0))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into windows with every source in proportion; a null text is an empty document."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER), jobs.END_ID)


STAGES = [
    ("toxicity", without_toxic),
    ("quality", of_good_quality),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
