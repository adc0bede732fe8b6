"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and is written as Parquet before the
next one starts, so that a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.decontamination import find_benchmark_items
from panelspark.llm.near_copies import near_copy_classes
from panelspark.llm.packing import pack_documents
from panelspark.llm.quality import assess_documents
from panelspark.llm.queries import tokenizer_file
from panelspark.llm.repeated_lines import remove_repeated_lines
from panelspark.sources.tables import new_run_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of poor quality and toxic ones. Each row is judged by its text, whatever its id."""
    return assess_documents(docs, read_table(spark, sf_dir, "labels")).filter("keep").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and count the characters left. Rows with one id are
    one document; rows without an id keep their lines."""
    out = remove_repeated_lines(docs).select(*docs.columns)
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else out


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near copies. If its row is repeated, all repeats stay, as
    they are one document; rows without an id are not compared and stay."""
    later = near_copy_classes(docs).filter("class_id != doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark. Rows without an id are not searched and stay."""
    found = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, each row by itself."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_items),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the table ``documents`` under ``sf_dir``; returns the packed pieces."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{k}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
