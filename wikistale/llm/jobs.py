"""Runnable jobs over the text tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import alignment, leaks, licences, packing, ppm, quality, setsketch, simhash, token_files, toxicity, vector_codes as codes, wrappers
from .storage import new_folder, written

# Vocabulary file within the folder named by TOKENIZER_DIR, and the id that ends each document.
TOKENIZER, END_ID = "word_bpe_49k.json", 2
# Two tokenizers in the same folder whose tokens are aligned.
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _tokenizer(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(n: int) -> Column:
    """A document's fold from 0 to n - 1, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(-1))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the ids is held out from training."""
    docs, held_out = read_table(spark, location, "documents"), _fold(4) == 2
    model = toxicity.train(docs, read_table(spark, location, "labels"), ~held_out)
    scored = toxicity.with_score(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score every document with a byte model of the corpus; a tenth of the ids is held out from training."""
    held_out = _fold(10) == 0
    scores = ppm.score(read_table(spark, location, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """List the benchmark items found in each document, with the place and the similarity of the passage."""
    found = leaks.with_leaks(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Group every document with its near copies by SimHash."""
    return simhash.near_duplicates(read_table(spark, location, "documents"))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Judge every document by fixed limits and by distance from its language and source."""
    return quality.judge(read_table(spark, location, "documents")).select("row.*", "*").drop("row")


def main_texts(spark: SparkSession, location: str) -> DataFrame:
    """Extract the main text of every web page with a wrapper learned for its host."""
    pages = wrappers.with_main_text(read_table(spark, location, "pages"))
    text = F.col("main_text").alias("text")
    return pages.select("page_id", "url", text, F.length("main_text").cast("long").alias("n_chars"))


def licence_texts(spark: SparkSession, location: str) -> DataFrame:
    """Name the licence that each document is a copy of, if any."""
    docs = read_table(spark, location, "documents")
    return licences.identify(docs, licences.known_licences(spark)).select("doc_id", "digest", "licence")


def stored_token_ids(spark: SparkSession, location: str) -> DataFrame:
    """Write every document's token ids to compressed files and report on each document as read back from them."""
    folder = new_folder(spark, "token_files")
    token_files.write_token_files(read_table(spark, location, "documents"), folder, _tokenizer(), END_ID)
    return token_files.read_token_files(spark, folder).drop("ids")


def packed_windows(spark: SparkSession, location: str) -> DataFrame:
    """Pack all documents into windows of 4,096 tokens that each hold every source in proportion."""
    return packing.pack(read_table(spark, location, "documents"), _tokenizer(), END_ID)


def aligned_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Align two tokenizations of every document; report group and link counts and a digest of the groups."""
    aligned = alignment.align(read_table(spark, location, "documents"), _tokenizer(BYTE_LEVEL), _tokenizer(PIECES))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = written(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned_tokens")
    counted = alignment.with_link_counts(aligned, alignment.count_links(aligned))
    return counted.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )


def vector_codes(spark: SparkSession, location: str) -> DataFrame:
    """Encode every vector in four bytes, with codebooks learned from all of them."""
    return codes.encode(read_table(spark, location, "embeddings"))


def similar_word_sets(spark: SparkSession, location: str) -> DataFrame:
    """Group documents whose sets of four-word shingles are at least 0.8 similar, and say which one to keep."""
    found = setsketch.near_duplicates(read_table(spark, location, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
