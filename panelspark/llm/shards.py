"""Even shards that keep equal texts together."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.numbering import BUCKETS, numbered
from panelspark.sources.tables import reliable_checkpoint

GROUP = ["text_1", "text_2", "part"]


def _by_shard(values: list[int]) -> Column:
    """The entry of ``values`` for the row's shard."""
    return F.get(F.array(*map(F.lit, values)), F.col("shard").cast("int")).cast("long")


def shard_documents(docs: DataFrame, shards: int = 8, rounds: int = 4) -> DataFrame:
    """Deal documents into ``shards`` whose row counts differ by at most one, with equal texts
    in as few shards as possible.

    Balanced label propagation: documents start in a shard drawn from their id. In each round a
    group of equal texts moves to the shard that holds most of it, as far as that shard's quota
    of linked documents allows; groups that find no room try another shard in the next round.
    Groups larger than a quarter of a shard are placed before, the largest first, and only split
    where no shard has room for all of one. At the end, documents beyond a
    shard's share, unlinked ones first, fill the shards that are short.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard`` and
    ``slot``, the place in the shard from 0, for each input row. A null text counts as empty. Null
    and repeated ids are dealt like others. Other columns are not returned.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_1"),
        F.xxhash64(F.lit(1), text).alias("text_2"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"),
    )
    rows = reliable_checkpoint(rows)
    total = rows.count()
    share = total // shards
    copies = rows.groupBy("text_1", "text_2").agg(F.count("*").alias("copies")).filter("copies > 1")
    large = copies.filter(F.col("copies") > max(1, share // 4)).collect()  # fewer than five for each shard
    cuts, homes, room = _place_large(large, share, shards)
    copies = copies.join(docs.sparkSession.createDataFrame(cuts, "text_1 long, text_2 long, cuts array<long>"), ["text_1", "text_2"], "left")
    part = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<long>")), lambda cut: cut <= F.pmod(F.xxhash64(F.lit(2), "doc_id"), "copies")))
    linked = rows.join(copies.filter("cuts is null"), ["text_1", "text_2"]).withColumn("part", F.lit(0))
    held = reliable_checkpoint(linked.groupBy(*GROUP, "shard").agg(F.count("*").alias("held")))
    home = None
    for _ in range(rounds):
        moved = held if home is None else held.drop("shard").join(home, GROUP).groupBy(*GROUP, "shard").agg(F.sum("held").alias("held"))
        home, settled = _propagate(held, moved, room, shards)
        if settled:
            break
    home = home.union(docs.sparkSession.createDataFrame(homes, "text_1 long, text_2 long, part int, shard int"))
    placed = rows.join(copies, ["text_1", "text_2"], "left").withColumn("part", part)
    placed = placed.join(home.withColumnRenamed("shard", "home"), GROUP, "left").withColumn("shard", F.coalesce("home", "shard"))
    placed = reliable_checkpoint(placed.select("doc_id", "size", "text_crc32", "shard", "text_1", F.col("home").isNotNull().alias("linked")))
    half = BUCKETS // 2
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(half)) + F.when(F.col("linked"), 0).otherwise(half)
    placed = numbered(placed, ["shard"], ["doc_id", "text_1"], "slot", bucket)
    return _even_out(placed, {r.shard: r["count"] for r in rows_of(placed)}, total, shards)


def rows_of(placed: DataFrame) -> list:
    return placed.groupBy("shard").count().collect()  # a row for each shard


def _place_large(groups: list, share: int, shards: int) -> tuple[list, list, list[int]]:
    """Where each large group is cut, the shard of each of its parts, and the room left in each shard."""
    cuts, homes, room = [], [], [share] * shards
    for text_1, text_2, copies in sorted(groups, key=lambda g: (-g[2], g[0], g[1])):
        ends, done = [], 0
        while done < copies:
            fits = [s for s in range(shards) if room[s] >= copies - done]
            shard = min(fits, key=room.__getitem__) if fits else max(range(shards), key=room.__getitem__)
            taken = min(copies - done, room[shard]) or copies - done  # the last few rows when all are full
            homes.append((text_1, text_2, len(ends), shard))
            room[shard] = max(0, room[shard] - taken)
            done += taken
            ends.append(done)
        cuts.append((text_1, text_2, ends[:-1]))
    return cuts, homes, room


def _propagate(held: DataFrame, now: DataFrame, room: list[int], shards: int) -> tuple[DataFrame, bool]:
    """One round: the shard of each group, and whether no group wants to move any more."""
    load = {r.shard: r.load for r in now.groupBy("shard").agg(F.sum("held").alias("load")).collect()}
    free = [room[s] - load.get(s, 0) for s in range(shards)]
    order = F.struct(_by_shard([int(f > 0) for f in free]), "held", F.xxhash64(*GROUP, "shard"))
    wish = now.groupBy(*GROUP).agg(F.max_by("shard", order).alias("shard"), F.max_by("held", order).alias("there"), F.sum("held").alias("all"), F.max_by("shard", "held").alias("old"))
    wanted = {r.shard: r.wanted for r in wish.groupBy("shard").agg(F.sum(F.col("all") - F.col("there")).alias("wanted")).collect()}
    # of the groups that want to move in, as many as the quota has room for, drawn by hash
    odds = [min(1000, 1000 * max(0, free[s]) // max(1, wanted.get(s) or 0)) for s in range(shards)]
    moves = F.pmod(F.xxhash64(*GROUP), F.lit(1000)) < _by_shard(odds)
    home = reliable_checkpoint(wish.select(*GROUP, F.when(moves, F.col("shard")).otherwise(F.col("old")).alias("shard")))
    return home, all(odds[s] == 1000 for s in range(shards) if wanted.get(s))


def _even_out(placed: DataFrame, sizes: dict[int, int], total: int, shards: int) -> DataFrame:
    """Move the last documents of shards above their share to the ends of those below."""
    have = [sizes.get(s, 0) for s in range(shards)]
    share = [total // shards + (s < total % shards) for s in range(shards)]
    over, free = ([max(0, sign * (h - w)) for h, w in zip(have, share, strict=True)] for sign in (1, -1))
    turn = F.col("slot") - _by_shard(share) + _by_shard([0, *accumulate(over)][:-1])
    starts = [0, *accumulate(free)]

    def landing(values: list[int]) -> Column:
        cases = [(turn < starts[s + 1], values[s]) for s in range(shards) if free[s]]
        return reduce(lambda rest, case: F.when(case[0], F.lit(case[1])).otherwise(rest), reversed(cases), F.lit(0)).cast("long")

    stays = F.col("slot") < _by_shard(share)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.when(stays, F.col("shard")).otherwise(landing(list(range(shards)))).cast("int").alias("shard"),
        F.when(stays, F.col("slot")).otherwise(turn + landing([have[s] - starts[s] for s in range(shards)])).alias("slot"),
    )
