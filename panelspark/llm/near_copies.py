"""Near copies of documents, by weighted MinHash signatures and exact comparison."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm import wordhash as wh
from panelspark.operators.links import linked_classes
from panelspark.sources.tables import reliable_checkpoint

SHINGLE = 5
BANDS, ROWS = 20, 5
SIZE = BANDS * ROWS
#: Share of equal signature bytes below which two texts are not compared exactly. At similarity
#: 0.8 a share this low is more than four standard deviations off.
LEAST_SHARE = 0.63
#: Texts, and shingles of all its texts, in a block. Larger buckets are cut into several.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 21


def shingle_counts(data: np.ndarray, limits: np.ndarray) -> tuple[wh.Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block, and the hash, row and count of each distinct five-word shingle."""
    words = wh.Words(data, limits, wh.PUNCTUATION, wh.FOLDED)
    at = np.flatnonzero(words.inside(SHINGLE))
    shingles, rows = wh.windows(words.hashes, SHINGLE)[at], words.rows()[at]
    _, first, counts = np.unique(wh.join(shingles, rows.astype(np.uint64)), return_index=True, return_counts=True)
    return words, shingles[first], rows[first], counts


def _draw(seed: np.ndarray) -> np.ndarray:
    """Uniform numbers above 0 and up to 1."""
    return ((wh.mix(seed) >> np.uint64(11)).astype(np.float64) + 1) / 9007199254740992.0


def signatures(shingles: np.ndarray, rows: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """BagMinHash: for each of ``size`` rows, the first arrival in each of its registers.

    A shingle's weight is its count. The weights are cut at 1, 2, 4 and so on, and every interval
    has a Poisson process of its own whose points have a time, a register and a weight; a point
    counts if its weight is within the shingle's. So two texts share a register's first arrival
    with the probability of their weighted Jaccard similarity, and a shingle costs as many
    processes as its count has binary digits. Times are followed only as far as a row needs to
    fill its registers, which for most shingles is not even one point.
    """
    first = np.full((size, SIZE), np.inf)
    weight = np.bincount(rows, counts, size)
    horizon = (np.log(SIZE) + 4) / np.maximum(weight, 1)
    waiting = weight > 0
    while waiting.any():
        low, length = 0, 1
        while (own := np.flatnonzero((counts > low) & waiting[rows])).size:
            seed = wh.join(shingles[own], np.full(len(own), length + (low > 0), np.uint64))
            row, count, time, step = rows[own], counts[own], np.zeros(len(own)), np.uint64(0)
            while len(seed):
                seed = seed + np.uint64(0x9E3779B97F4A7C15)
                time = time - np.log(_draw(seed)) / (SIZE * length)
                live = time <= horizon[row]
                seed, row, count, time = seed[live], row[live], count[live], time[live]
                spot = wh.mix(seed ^ np.uint64(0x5851F42D4C957F2D))
                counted = low + length * _draw(spot) <= count
                register = (spot % np.uint64(SIZE)).astype(np.int64)
                np.minimum.at(first, (row[counted], register[counted]), time[counted])
            low, length = low + length, low + length
        waiting &= np.isinf(first).any(axis=1)
        horizon = horizon * 2
    return first


SIGNED = "doc_id long, copy_1 long, copy_2 long, signature binary, bands array<long>, length long"


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, limits in wh.text_blocks(batch.column(1)):
            words, shingles, rows, counts = shingle_counts(data, limits)
            place = (np.arange(len(words.hashes)) - words.first[words.rows()]).astype(np.uint64)
            copies = []
            for salt in (1, 2):  # two hashes of the whole word sequence
                sums = np.concatenate([[np.uint64(0)], np.cumsum(wh.join(words.hashes + np.uint64(salt), place))])
                copies.append((sums[words.first[1:]] - sums[words.first[:-1]]).view(np.int64))
            marks = wh.mix(signatures(shingles, rows, counts, end - row).view(np.uint64))
            bands = marks[:, ::ROWS]
            for k in range(1, ROWS):
                bands = wh.join(bands.ravel(), marks[:, k::ROWS].ravel()).reshape(bands.shape)
            bands = wh.mix(bands + np.arange(BANDS, dtype=np.uint64))
            lengths = np.bincount(rows, counts, end - row).astype(np.int64)
            raw = (marks & np.uint64(255)).astype(np.uint8)
            lists = [b if ok else [] for b, ok in zip(bands.view(np.int64), lengths > 0, strict=True)]
            empty = np.diff(words.first) == 0
            yield pa.record_batch(
                [
                    batch.column(0).slice(row, end - row),
                    *(pa.array(c, mask=empty) for c in copies),
                    pa.array([r.tobytes() for r in raw], pa.binary()),
                    pa.array(lists, pa.list_(pa.int64())),
                    pa.array(lengths),
                ],
                names=["doc_id", "copy_1", "copy_2", "signature", "bands", "length"],
            )


def _bytes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SIZE)


def _with_hub(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The share of signature bytes that each text has in common with its bucket's hub."""
    for batch in batches:
        share = (_bytes(batch.column("signature")) == _bytes(batch.column("hub_signature"))).mean(axis=1)
        yield pa.record_batch([*batch.columns[:4], pa.array(share)], names=["bucket", "id", "hub", "length", "share"])


def _similarity(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted Jaccard similarity of the shingles of two texts."""
    for batch in batches:
        found = []
        for left, right in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
            (_, _, data, limits), *more = wh.text_blocks(pa.array([left.as_py() + "\n" + right.as_py()]))
            cut = len(left.as_py().encode())
            _, shingles, rows, counts = shingle_counts(data, np.array([0, cut, len(data)]))
            _, place = np.unique(shingles, return_inverse=True)
            both = np.zeros((2, place.max() + 1))
            both[rows, place] = counts
            found.append(both.min(axis=0).sum() / both.max(axis=0).sum())
        yield pa.record_batch([*batch.columns[:2], pa.array(found, pa.float64())], names=["a", "b", "similarity"])


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text, repeats told apart, so that common weights are common entries."""
    for batch in batches:
        for row, end, data, limits in wh.text_blocks(batch.column(1)):
            _, shingles, rows, counts = shingle_counts(data, limits)
            order = np.argsort(rows, kind="stable")
            shingles, rows, counts = shingles[order], rows[order], counts[order]
            repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            entries = wh.join(np.repeat(shingles, counts), repeat.astype(np.uint64))
            cuts = np.cumsum(np.bincount(rows, counts, end - row).astype(np.int64))[:-1]
            sets = [part.tobytes() for part in np.split(entries, cuts)]
            yield pa.record_batch([batch.column(0).slice(row, end - row), pa.array(sets, pa.binary())], names=["id", "shingles"])


def similarities(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Jaccard similarity of each two sets, as products of ``width`` columns of their 0-1 table."""
    sizes = np.array([len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = holders > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)))
    for start in range(0, int(common.sum()), width):
        low, high = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[row[low:high], column[low:high] - start] = 1
        both += held @ held.T
    return both / np.maximum(sizes[:, None] + sizes - both, 1)


def hub_pairs(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The texts beside the hub of each bucket, and the pairs ``a``, ``b`` of hubs and texts that
    are likely similar.

    Texts that agree in a band of their signatures share a bucket. Its hub is the text with the
    most company over all its buckets, usually the one that the others were copied from. So a
    group of thousands of copies finds most of its links with one comparison for each text.
    """
    member = texts.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    shared = member.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    member = reliable_checkpoint(member.join(shared, "bucket"))
    company = member.groupBy("id").agg(F.sum("members").alias("company"))
    known = company.join(texts.select(F.col("doc_id").alias("id"), "signature", "length"), "id")
    member = reliable_checkpoint(member.select("bucket", "id").join(known, "id"))
    hubs = member.groupBy("bucket").agg(F.max(F.struct("company", (-F.col("id")).alias("last"), "signature")).alias("hub"))
    hubs = hubs.select("bucket", (-F.col("hub.last")).alias("hub"), F.col("hub.signature").alias("hub_signature"))
    beside = member.join(hubs, "bucket").filter("id != hub").select("bucket", "id", "hub", "length", "signature", "hub_signature")
    beside = reliable_checkpoint(beside.mapInArrow(_with_hub, "bucket long, id long, hub long, length long, share double"))
    pairs = beside.filter(F.col("share") >= LEAST_SHARE).select(F.least("hub", "id").alias("a"), F.greatest("hub", "id").alias("b"))
    return beside.select("bucket", "id", "length"), pairs.distinct()


def links_of_classes(beside: DataFrame, classes: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between the classes that the hubs left apart.

    Where the texts beside a hub are of several classes, each two of them are compared exactly.
    Every two blocks of a large bucket are a group of their own, so that no task grows with it.
    """
    classed = beside.join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    classed = reliable_checkpoint(classed)
    size = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("length") / BLOCK_SHINGLES)
    mixed = classed.groupBy("bucket").agg(
        F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.ceil(size).alias("blocks"),
        F.bit_xor(F.xxhash64("id")).alias("mark_1"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("mark_2"),
    )
    # buckets of the same texts are compared once
    mixed = mixed.filter("low < high").groupBy("mark_1", "mark_2").agg(F.min_by(F.struct("bucket", "blocks"), "bucket").alias("one")).select("one.*")
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    apart = classed.join(mixed, "bucket").select("bucket", "id", "class_id", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    apart = reliable_checkpoint(apart.select("bucket", "id", "class_id", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")))
    wanted = docs.join(apart.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = wanted.select("doc_id", "text").mapInArrow(_shingle_sets, "id long, shingles binary")

    def compare(group: pa.Table) -> pa.Table:
        alike = similarities([np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]) >= similarity
        own = group["class_id"].to_numpy()
        alike |= own[:, None] == own
        least, before = own, None
        while before is None or (least < before).any():
            least, before = np.where(alike, least, np.iinfo(np.int64).max).min(axis=1), least
        return pa.table({"a": least[least < own], "b": own[least < own]})

    return apart.join(sets, "id").groupBy("bucket", "left", "right").applyInArrow(compare, "a long, b long").distinct()


def near_copy_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Classes of documents linked by a weighted Jaccard ``similarity`` of five-word shingles.

    Words are runs of letters and digits; the case of A-Z and punctuation do not count. Equal word
    sequences form one text first. BagMinHash signatures in bands deal texts into buckets, and the
    exact similarity of the whole texts decides: first with one text of each bucket, then between
    all others of a bucket that are not yet in one class.

    Returns ``doc_id`` and ``class_id``, the least id of the class, one row for each document with
    an id. Texts without words, null ones included, are like no other. Texts of one to four words
    are only like equal ones. Repeated rows are one document. Other columns are not returned.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = reliable_checkpoint(docs.mapInArrow(_sign, SIGNED))
    copies = signed.filter("copy_1 is not null").groupBy("copy_1", "copy_2").agg(F.min("doc_id").alias("text_id"))
    texts = signed.join(copies.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    beside, pairs = hub_pairs(texts)
    pairs = reliable_checkpoint(pairs)
    sides = [docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]
    compared = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b")
    links = compared.mapInArrow(_similarity, "a long, b long, similarity double").filter(F.col("similarity") >= similarity)
    classes = linked_classes(links)
    merged = linked_classes(links_of_classes(beside, classes, docs, similarity)).select(F.col("id").alias("class_id"), F.col("class_id").alias("merged_id"))
    return (
        signed.select("doc_id", "copy_1", "copy_2")
        .join(copies, ["copy_1", "copy_2"], "left")
        .join(classes.withColumnRenamed("id", "text_id"), "text_id", "left")
        .withColumn("class_id", F.coalesce("class_id", "text_id", "doc_id"))
        .join(merged, "class_id", "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("merged_id", "class_id")).alias("class_id"))
    )
