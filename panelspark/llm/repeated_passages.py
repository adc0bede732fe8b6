"""Removal of long word sequences that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm import wordhash as wh


def _seeds(words: wh.Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Half-length windows, and which of them to look up: the least hash of each full window.

    Equal full windows choose equal halves, so a repeated full window always shares one.
    """
    half = wh.windows(words.hashes, length // 2) | np.uint64(1)
    width = length - length // 2 + 1
    least = np.where(words.inside(length), wh.sliding(np.minimum, half, width), np.uint64(0))
    pad = np.zeros(width - 1, np.uint64)
    return half, wh.sliding(np.maximum, np.concatenate([pad, least, pad]), width) == half if len(least) else half != half


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def _pairs(keys: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    if len(keys):
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])])
        keys, ids = keys[new], ids[new]
    return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(ids)], names=["window", "doc_id"])


def _short_windows(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, end, data, limits in wh.text_blocks(batch.column(1)):
                words = wh.Words(data, limits)
                half, chosen = _seeds(words, length)
                at = np.flatnonzero(chosen)
                yield _pairs(half[at], ids[row:end][words.rows()[at]])

    return run


def _long_windows(length: int):
    """Windows of full length around the repeated half-length windows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, end, data, limits in wh.text_blocks(batch.column(1)):
                words = wh.Words(data, limits)
                half, chosen = _seeds(words, length)
                at = np.flatnonzero(chosen)
                at = at[np.isin(half[at], _flat(batch.column(2).slice(row, end - row)))]
                near = _covered(at - (length - length // 2), length - length // 2 + 1, len(words.hashes))
                full = words.inside(length)
                at = np.flatnonzero(full & near[: len(full)])
                yield _pairs(wh.windows(words.hashes, length)[at], ids[row:end][words.rows()[at]])

    return run


def _covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a span of ``length`` from one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.clip(starts, 0, size), 1)
    np.add.at(change, np.clip(starts + length, 0, size), -1)
    return np.cumsum(change[:-1]) > 0


def _remove(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(2)
            for row, end, data, limits in wh.text_blocks(batch.column(1)):
                words = wh.Words(data, limits)
                gone = np.zeros(len(words.hashes), bool)
                lists = found.slice(row, end - row)
                if lists.null_count < len(lists):
                    sizes = np.diff(words.first)
                    full, rows = words.inside(length), words.rows().astype(np.uint64)
                    owner = np.repeat(np.arange(end - row, dtype=np.uint64), lists.value_lengths().fill_null(0).to_numpy())
                    own = wh.join(_flat(lists), owner)
                    at = np.flatnonzero(full & (sizes > 0)[rows[: len(full)].astype(np.int64)])
                    at = at[np.isin(wh.join(wh.windows(words.hashes, length)[at], rows[at]), own)]
                    gone = _covered(at, length, len(gone))
                removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
                raw, texts = data.tobytes(), []
                for i in range(end - row):
                    text = raw[limits[i] : limits[i + 1]]
                    if removed[i + 1] == removed[i]:
                        texts.append(b" ".join(text.split()))
                    else:
                        kept = np.flatnonzero(~gone[words.first[i] : words.first[i + 1]]) + words.first[i]
                        texts.append(b" ".join(raw[a:b] for a, b in zip(words.starts[kept], words.ends[kept], strict=True)))
                yield pa.record_batch(
                    [batch.column(0).slice(row, end - row), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(words.first)), pa.array(np.diff(removed))],
                    names=["doc_id", "text", "n_words", "n_removed"],
                )

    return run


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word that lies in a window of ``length`` words which also starts in a
    document with a smaller ``doc_id``. Words are runs of anything but ASCII white space.

    Windows are judged by level-wise doubling. Windows of half the length are counted first,
    one for each span of ``length`` words; only around those that two documents share are
    windows twice as long compared. All windows are judged on the input text.

    Returns ``doc_id``, ``text`` (the words kept, joined by one space), ``n_words`` and
    ``n_removed``, one row for each input row. A null text counts as empty. Rows with a null
    ``doc_id`` keep all their words and take none from others. Repeated rows of one document
    are one document, so they take nothing from each other. Other columns are not returned.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.filter("doc_id is not null")

    def shared(rows: DataFrame) -> DataFrame:
        """Windows found in several documents, with the first of them."""
        return rows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")

    def lists(rows: DataFrame) -> DataFrame:
        return rows.groupBy("doc_id").agg(F.collect_list("window").alias("windows"))

    schema = "window long, doc_id long"
    short = known.mapInArrow(_short_windows(length), schema)
    near = lists(short.join(shared(short), "window"))
    full = docs.join(near, "doc_id", "left").select("doc_id", "text", "windows").mapInArrow(_long_windows(length), schema)
    later = lists(full.join(shared(full), "window").filter("doc_id > first"))
    return (
        docs.join(later, "doc_id", "left")
        .select("doc_id", "text", "windows")
        .mapInArrow(_remove(length), "doc_id long, text string, n_words long, n_removed long")
    )
