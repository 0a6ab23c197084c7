"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodscope.llm import (
    bpe, decontaminate, language, main_text, packing, quality, quality_rules, repeats, simhash, token_trees, toxicity,
)
from periodscope.session import table_home
from periodscope.sources.sinks import replace_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    return repeats.removal_digests(repeats.remove_repeats(table(spark, folder, "documents")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document and digests of its ids and decoded text."""
    encoded = bpe.encode_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return bpe.encoding_digests(encoded)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality_rules.apply_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document."""
    ratings = quality.graded_ratings(table(spark, folder, "labels"))
    return quality.grade_quality(table(spark, folder, "documents"), ratings)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain test items, with the items."""
    return decontaminate.leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near-copies it belongs to."""
    return simhash.simhash_components(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.predicted_languages(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    return toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's token ids in training sequences of 4096 tokens, with a checksum of the ids."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def stored_token_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Segments and token counts of every document, stored for edits to start from."""
    trees = token_trees.count_trees(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return replace_table(trees, table_home(spark, "token_trees", folder))
