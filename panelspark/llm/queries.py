"""The operators of this package applied to whole tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import (
    centroids,
    decontamination,
    packing,
    quality,
    repeated_lines,
    repeated_passages,
    shards,
    token_counts,
    url_rules,
    vector_search,
)
from panelspark.llm import main_text as extraction
from panelspark.llm import near_copies as near_duplicates
from panelspark.sources.tables import new_run_dir, read_table

TOKENIZER = "word_bpe_49k.json"
#: The vocabulary that token limits refer to.
LIMIT_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer's file, from the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return decontamination.find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier document holds, as digests."""
    out = repeated_passages.remove_repeated_passages(read_table(spark, root, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file())


def without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without lines that an earlier document holds, as digests."""
    out = repeated_lines.remove_repeated_lines(read_table(spark, root, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in eight shards of equal row counts, copies together."""
    out = shards.shard_documents(read_table(spark, root, "documents"))
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates.near_copy_classes(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality and toxicity of each document, and whether to keep it."""
    out = quality.assess_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return out.select("doc_id", "quality", "toxicity", "keep")


#: Rules for page URLs: a host with its subdomains, and the start of the path.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on the URL of each page."""
    listed = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), listed).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every vector whose id is divisible by 20."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    return extraction.extract_main_text(read_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of each document. The store of counts is a new one, so that each distinct
    text of the table is encoded; jobs that run again and again pass one store to all runs."""
    store = new_run_dir(spark, "token_counts")
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file(LIMIT_TOKENIZER), store)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The vectors in 16 clusters."""
    return centroids.cluster_vectors(read_table(spark, root, "embeddings"))
