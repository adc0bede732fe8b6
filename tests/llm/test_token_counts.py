"""Token counts against the tokenizers themselves; all texts are made up."""

import os

import pytest
from pyspark.sql import functions as F

from panelspark.llm import token_counts
from panelspark.llm.token_counts import count_tokens

TEXTS = [None, "", " ", "a", "It's 12 o'clock,  or\n\n later ", "\ta   b 　c  d", "x<|endoftext|> y <|endoftext|>z", "你好 世界。", "naïve été", "  two   spaces  ", "\x1c a\x85 b", "</s> <s> <unk>"]


def content(path: str) -> tuple[str, bytes]:
    with open(path, "rb") as file:
        return os.path.basename(path), file.read()


def library_count(path: str, text: str) -> int:
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        return len(SentencePieceProcessor(model_file=path).encode(text))
    from tokenizers import Tokenizer

    return len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, docs, tmp_path, monkeypatch, name):
    monkeypatch.setattr(token_counts, "SLICE", 7)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    count = token_counts.token_counter(*content(path))
    assert count([t or "" for t in TEXTS]) == [library_count(path, t or "") for t in TEXTS]
    long = "One sentence after another.  " * 3000
    rows = [*enumerate(TEXTS), (None, "a"), (3, "a"), (99, long)]
    got = count_tokens(docs(*rows), path, str(tmp_path / "store"), limit=1000).collect()
    expected = [(i, len((t or "").encode()), library_count(path, t or "")) for i, t in rows]
    assert sorted(map(str, ((r.doc_id, r.n_bytes, r.n_tokens) for r in got))) == sorted(map(str, expected))
    assert [r.doc_id for r in got if r.over_limit] == [99]


def test_only_new_texts_are_encoded(spark, docs, tokenizer, tmp_path):
    store = str(tmp_path / "store")
    folder = os.path.join(store, "tokenizer=" + token_counts.tokenizer_version(*content(tokenizer)))
    first = count_tokens(docs((1, "one"), (2, "one"), (3, "two words")), tokenizer, store).collect()
    assert sorted(map(tuple, first)) == [(1, 3, 1, False), (2, 3, 1, False), (3, 9, 2, False)]
    assert spark.read.parquet(folder).count() == 2
    # A stored count is taken as it is, so a changed one shows that nothing was encoded again.
    kept = spark.createDataFrame([("one", 7)], "text string, n_tokens long").select(F.unhex(F.sha2("text", 256)).alias("digest"), "n_tokens")
    other = str(tmp_path / "other")
    kept.write.parquet(os.path.join(other, os.path.basename(folder)))
    again = count_tokens(docs((1, "one"), (4, "three little words")), tokenizer, other).collect()
    assert sorted(map(tuple, again)) == [(1, 3, 7, False), (4, 18, 3, False)]
    assert spark.read.parquet(os.path.join(other, os.path.basename(folder))).count() == 2
    assert count_tokens(docs((1, "x")).limit(0), tokenizer, store).count() == 0


def test_texts_that_a_tokenizer_takes_for_the_same(docs, tokenizer, tmp_path):
    got = count_tokens(docs((1, "Some Words"), (2, "some words")), tokenizer, str(tmp_path / "s"), normal_form=F.lower).collect()
    assert {r.n_tokens for r in got} == {2} and {r.n_bytes for r in got} == {10}
