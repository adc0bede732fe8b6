"""The corpus pipeline as a whole, and the columns that the queries on whole tables add."""

import hashlib
import os
import zlib

import pytest

import corpus_pipeline
from panelspark.llm import queries


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_pipeline_packs_what_the_stages_keep(spark, root, tokenizer):
    """Given documents, two of them with an id that is repeated or missing."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    items = [r.text for r in spark.read.parquet(os.path.join(root, "benchmark.parquet")).collect()]
    pieces = corpus_pipeline.run(spark, root).toPandas()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert 0 < pieces.doc_id.nunique() < len(texts) and set(pieces.doc_id) <= set(texts)
    assert not any(item in texts[i] for i in set(pieces.doc_id) for item in items)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 2048


def test_stages_with_repeated_and_missing_ids(spark, docs):
    """Made-up texts; copies with an id of their own go, rows with the kept id or without one stay."""
    text = " ".join(f"word{i}" for i in range(40))
    rows = docs((1, text), (1, text), (2, text), (None, text), (None, text), (3, "something else"))
    kept = corpus_pipeline.drop_near_copies(spark, rows, "").collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "1", "3", "None", "None"]
    kept = corpus_pipeline.drop_repeated_lines(spark, rows, "").collect()
    assert sorted((str(r.doc_id), bool(r.text)) for r in kept) == [("1", True), ("1", True), ("2", False), ("3", True), ("None", True), ("None", True)]


def test_digests_of_whole_tables(spark, root):
    """Hashes and sizes that the queries derive are those of the given and the remaining texts."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).collect()
    texts = {r.doc_id: r.text or "" for r in docs}
    seen = set()
    expected = {}
    for i in sorted(texts):
        kept, own = [], set()
        for line in texts[i].split("\n"):
            key = "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))
            own.add(key)
            if len(key) < 10 or key not in seen:
                kept.append(line)
        seen |= own
        expected[i] = (texts[i].count("\n") + 1, texts[i].count("\n") + 1 - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.without_repeated_lines(spark, root).collect()}
    assert got == expected
    shards = queries.document_shards(spark, root).toPandas()
    assert set(shards.law) == {"rows"} and shards.grown_shard.isna().all()
    assert {(r.doc_id, r["size"], r.text_crc32) for _, r in shards.iterrows()} == {(i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    sizes = shards.groupby("shard").slot.agg(["count", "max"])
    assert len(sizes) == 8 and sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["max"] == sizes["count"] - 1).all()
