"""Token counts of texts, kept in a table by the digests of text and tokenizer."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.sources.tables import folder_names, new_run_dir, written

#: Words of which a worker remembers the number of tokens before it starts afresh.
REMEMBERED = 300_000
#: Longer words, as in texts without spaces, are not remembered.
LONG = 64
#: Characters of a text that are split into words at once.
SLICE = 1 << 20
#: Byte-level tokenizers never join what stands before such a place to what follows.
WORD = re.compile(r"(?= \S)")


def tokenizer_version(name: str, data: bytes) -> str:
    """A digest of a tokenizer's file and of the library that reads it: what counts depend on."""
    import sentencepiece
    import tokenizers

    library = sentencepiece if name.endswith(".model") else tokenizers
    return hashlib.sha256(f"{library.__name__} {library.__version__}\n".encode() + data).hexdigest()


def _splits_at_spaces(settings: dict) -> bool:
    """Whether a word with the space before it always has the same tokens."""
    first = settings["pre_tokenizer"] or {}
    plain = settings["normalizer"] is None and first.get("type") == "ByteLevel" and first.get("use_regex", True) and not first["add_prefix_space"]
    return plain and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings["added_tokens"])


def slices(text: str) -> Iterator[str]:
    """Cut a long text before a space, so that no word is split."""
    at = 0
    while at < len(text):
        cut = WORD.search(text, at + SLICE)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def _library(name: str, data: bytes) -> Callable[[list[str]], list[int]]:
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    whole = Tokenizer.from_str(data.decode())
    whole.no_truncation()
    whole.no_padding()
    return lambda texts: [len(ids) for ids in whole.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def token_counter(name: str, data: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts, from the name and content of a tokenizer's file: a
    ``.model`` of sentencepiece, else a ``.json`` of tokenizers.

    Begin and end tokens are not added, and nothing is cut or padded. Where the tokenizer allows it,
    the counts of words are remembered, which is faster, and long texts are read in slices. A
    Python worker keeps the function, with the words, from one task to the next.
    """
    encode, known = _library(name, data), {}
    if name.endswith(".model") or not _splits_at_spaces(json.loads(data)):
        return encode

    def count_part(words: list[str]) -> int:
        new = [word for word in set(words) if word not in known]
        known.update(zip(new, encode(new), strict=True))
        total = sum(map(known.__getitem__, words))
        for word in new:
            if len(word) > LONG:
                del known[word]
        if len(known) > REMEMBERED:
            known.clear()
        return total

    return lambda texts: [sum(count_part(WORD.split(part)) for part in slices(text)) for text in texts]


def _encode(name: str, data: bytes):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(name, data)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                yield pa.record_batch([part.column(0), pa.array(count(part.column(1).to_pylist()), pa.int64())], names=["digest", "n_tokens"])

    return run


def stored_counts(like: DataFrame, store: str, version: str) -> DataFrame:
    """What ``store`` holds for one version of a tokenizer: ``digest`` and ``n_tokens``."""
    spark, path = like.sparkSession, os.path.join(store, f"tokenizer={version}")
    schema = "digest binary, n_tokens long"
    return spark.read.schema(schema).parquet(path) if folder_names(spark, path) else spark.createDataFrame([], schema)


def count_tokens(docs: DataFrame, tokenizer: str, store: str, limit: int = 1024, normal_form: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Count the tokens of each text, encoding only texts that ``store`` does not know yet.

    ``store`` is a folder that runs share, of any store that Spark reads. It maps the SHA-256 of a
    text to its number of tokens, for each version of a tokenizer (see :func:`token_counter`)
    apart. Each distinct text without a stored count is encoded once and its count appended, so a
    table that grows costs no more than its new texts. ``normal_form`` may join texts that the
    tokenizer takes for the same, for example by lower-casing; it must not change the counts.

    Returns ``doc_id``, ``n_bytes`` (of the text in UTF-8), ``n_tokens`` and ``over_limit``, whether
    there are more than ``limit`` tokens, for every row, rows with a null or repeated ``doc_id``
    too. A null text counts as an empty one, which has no tokens. An empty table gives no rows.
    Other columns are not returned. Texts of any length are read whole.
    """
    spark, name = docs.sparkSession, os.path.basename(tokenizer)
    with open(tokenizer, "rb") as file:
        data = file.read()  # sent to the tasks, so that all use this version
    version = tokenizer_version(name, data)
    out = new_run_dir(spark, "token_count_runs")
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(normal_form(text), 256)).alias("digest")
    keys = written(docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest), os.path.join(out, "digests"))

    known = stored_counts(docs, store, version)
    missing = written(keys.select("digest").distinct().join(known, "digest", "left_anti"), os.path.join(out, "missing"))
    if not missing.isEmpty():
        # Spark drops the stored texts before it shuffles if it can broadcast the missing digests.
        texts = docs.select(digest, normal_form(text).alias("text")).dropDuplicates(["digest"]).join(missing, "digest", "left_semi")
        counts = texts.select("digest", "text").mapInArrow(_encode(name, data), "digest binary, n_tokens long")
        counts.write.mode("append").parquet(os.path.join(store, f"tokenizer={version}"))

    # Two runs at once may have stored the same text.
    known = stored_counts(docs, store, version).groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))
    # A text that over a thousandth of all rows share is looked up in a table of under 1,000 rows.
    common = keys.groupBy("digest").count().filter(F.col("count") > keys.count() / 1000).select("digest")
    common = written(common.join(known, "digest"), os.path.join(out, "common"))
    rows = keys.join(F.broadcast(common), "digest", "left")
    rest = rows.filter("n_tokens is null").drop("n_tokens").join(known, "digest")
    rows = rows.filter("n_tokens is not null").unionByName(rest)
    return rows.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
