"""Search for benchmark items in documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.sources.tables import reliable_checkpoint

SHINGLE = 5
#: Positions of the first filter: a table of at most so many numbers, whatever the benchmark holds.
SLOTS = 1 << 20


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str) -> Column:
    """A hash of every five neighbouring words."""
    at = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))
    each = F.transform(at, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))))
    return F.when(F.size(words) >= SHINGLE, each).otherwise(F.array().cast("array<long>"))


def _weights(ordered: str) -> Column:
    """Sorted shingles with their repeats told apart, so that set sizes are sums of weights."""
    return F.transform(ordered, lambda h, i: F.xxhash64(h, i - F.array_position(ordered, h)))


def telling_shingles(places: DataFrame, similarity: float) -> DataFrame:
    """For each item its rarest shingles, so many that every window of the wanted similarity holds one.

    Such a window lacks at most a share of 1 - ``similarity`` of the item's shingles, so one more than
    these is enough. A stock phrase of many items is common, and thus hardly ever among them.
    """
    spread = places.groupBy("shingle").agg(F.countDistinct("item_id").alias("items"))
    order = F.row_number().over(Window.partitionBy("item_id").orderBy("items", "shingle", "shift"))
    enough = F.floor((1 - similarity) * (F.col("n_words") - SHINGLE + 1) + 1e-9) + 1
    return places.join(spread, "shingle").withColumn("order", order).filter(F.col("order") <= enough).select("item_id", "shingle").distinct()


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Find the benchmark items that documents hold, word for word or nearly so.

    Words are runs of letters and digits in lower case. An item is found where a window of as many
    words as the item has a weighted Jaccard ``similarity`` of five-word shingles with it. Windows
    are laid so that a shingle of the item has the same place in both, and from the first word where
    the item would start before it. Each is compared exactly with that item, if the document holds
    one of the item's rarest shingles (see :func:`telling_shingles`).

    Returns ``doc_id``, ``item_id``, ``start`` (the first word, from 0), ``n_words`` and
    ``similarity``, one row for each document and item with the best window. Texts and items that
    are null or have under five words match nothing, nor do null ids. Repeated rows count once.
    """
    items = (
        benchmark.filter("item_id is not null and text is not null").select("item_id", _words("text").alias("item"))
        .withColumn("item_shingles", _shingles("item")).filter(F.size("item_shingles") > 0)
    )
    places = items.select("item_id", F.size("item").alias("n_words"), F.posexplode("item_shingles").alias("shift", "shingle")).distinct()
    texts = docs.filter("doc_id is not null and text is not null").select("doc_id", _words("text").alias("words"))
    slot = F.shiftrightunsigned("shingle", 44)
    assert SLOTS == 1 << (64 - 44)
    hits = (
        texts.select("doc_id", F.posexplode(_shingles("words")).alias("at", "shingle"))
        .withColumn("slot", slot)
        .join(F.broadcast(places.select(slot.alias("slot")).distinct()), "slot", "left_semi")
        .join(places.select("shingle").distinct(), "shingle", "left_semi")
    )
    hits = reliable_checkpoint(hits.select("doc_id", "at", "shingle"))
    pairs = hits.select("doc_id", "shingle").distinct().join(telling_shingles(places, similarity), "shingle").select("doc_id", "item_id").distinct()
    start = F.greatest(F.col("at") - F.col("shift"), F.lit(0))
    spans = pairs.join(places, "item_id").join(hits, ["doc_id", "shingle"])
    spans = spans.groupBy("doc_id").agg(F.collect_set(F.struct(start.alias("start"), "n_words", "item_id")).alias("spans"))
    windows = (
        texts.join(spans, "doc_id")
        .select("doc_id", "words", F.explode("spans").alias("span"))
        .select("doc_id", "span.*", F.array_join(F.slice("words", F.col("span.start") + 1, F.col("span.n_words")), " ").alias("window"))
    )
    # equal windows, however many documents hold them, are compared once
    found = (
        windows.select("window", "item_id").distinct()
        .join(items.select("item_id", F.array_sort("item_shingles").alias("item_shingles")), "item_id")
        .withColumn("window_words", F.split("window", " "))
        .withColumn("window_shingles", F.array_sort(_shingles("window_words")))
        .withColumn("a", _weights("item_shingles"))
        .withColumn("b", _weights("window_shingles"))
        .withColumn("similarity", F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b")))
        .filter(F.col("similarity") >= similarity)
        .select("window", "item_id", "similarity")
    )
    best = F.max_by(F.struct("start", "n_words", "similarity"), F.struct("similarity", -F.col("start")))
    return windows.join(found, ["window", "item_id"]).groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
