"""Corpus jobs: each applies one operator to the tables of a warehouse folder.

Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import (
    byte_bpe,
    exact_dedup,
    lexical_search,
    line_dedup,
    quality_neighbours,
    repeated_passages,
    set_join,
    shards,
    source_mix,
    token_counts,
    token_files,
    vector_dedup,
)
from lakeforge.llm.storage import Workspace
from lakeforge.sources.tables import read_table

#: Weights of sources in code-point order, repeated as often as needed.
SOURCE_WEIGHTS = [3, 1, 2]


def tokenizer_file(name: str) -> str:
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token files, read back: where each starts and a checksum of its ids."""
    path = f"{Workspace(spark, 'token-files').path}/tokens"
    token_files.write_token_files(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), path, end_id=2)
    return token_files.read_token_files(spark, path)


def boilerplate_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that too many documents of their source repeat."""
    return line_dedup.drop_boilerplate(read_table(spark, root, "documents"), "source")


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by 4-word shingle sets with a similarity of 0.85 or more."""
    return set_join.similar_groups(read_table(spark, root, "documents"), width=4, percent=85)


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from each document by a mix half as large again as the corpus."""
    return source_mix.mix_sources(read_table(spark, root, "documents"), SOURCE_WEIGHTS, share=1.5, limit=2.0)


def exact_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one of its exact copies that stays, the last."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"), keep="largest")


def token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and whether it exceeds a context of 2048."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), limit=2048)


def byte_bpe_job(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to."""
    encoded = byte_bpe.encode_documents(
        read_table(spark, root, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    scored = quality_neighbours.score_quality(
        read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "labels"))
    return scored.select("doc_id", quality_neighbours.held_out(F.col("doc_id")).alias("held_out"),
                         F.col("quality_score").alias("score"), F.col("quality_predicted").alias("predicted"))


def near_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings grouped by a cosine of 0.95 or more."""
    return vector_dedup.near_duplicates(read_table(spark, root, "embeddings"), cosine=0.95)


def document_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size, equal texts together."""
    return shards.balanced_shards(read_table(spark, root, "documents"), 40)


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its passages of 35 or more words that stand anywhere else."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"), width=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def lexical_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), top=10)
