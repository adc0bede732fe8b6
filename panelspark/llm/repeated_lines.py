"""Removal of lines that an earlier document already holds."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.sources.tables import checkpoint_dir

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["key_1", "key_2"]


def _folded(line: Column) -> Column:
    """The line without white space at its ends and with A-Z lower-cased. Spark's ``lower``
    is faster but would also change letters beyond ASCII."""
    line = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


class LineRuns:
    """Line keys seen so far with the first document of each, as sorted runs in levels.

    Every batch adds a run of its new keys. Once a level holds ``fan`` runs they are merged
    into one run of the next level, so the runs to read stay few as batches are added. Runs
    are Parquet folders in the shared folder of checkpoints, and are never changed.
    """

    def __init__(self, spark, fan: int = 4):
        self.spark, self.fan = spark, fan
        self.folder = os.path.join(checkpoint_dir(spark), f"line-runs-{uuid.uuid4().hex}")
        self.levels: list[list[str]] = [[]]

    def write(self, rows: DataFrame, name: str) -> str:
        path = os.path.join(self.folder, name)
        rows.write.parquet(path)
        return path

    def keys(self) -> DataFrame:
        """All keys with their first document."""
        paths = [path for level in self.levels for path in level]
        return self.spark.read.schema("key_1 long, key_2 long, first long").parquet(*paths)

    def add(self, firsts: DataFrame) -> None:
        """Merge-anti-join a batch of keys with the runs and keep the new ones as a run."""
        if any(self.levels):
            firsts = firsts.join(self.keys().hint("merge"), KEY, "left_anti")
        self._keep(firsts, 0)

    def _keep(self, rows: DataFrame, level: int) -> None:
        name = f"level-{level}-{uuid.uuid4().hex}"
        self.levels[level].append(self.write(rows.sortWithinPartitions(*KEY), name))
        if len(self.levels[level]) == self.fan:
            merged = self.spark.read.parquet(*self.levels[level]).repartition(*KEY)
            self.levels[level] = []
            if level + 1 == len(self.levels):
                self.levels.append([])
            self._keep(merged, level + 1)


def remove_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """Drop lines that a document with a smaller ``doc_id`` also holds.

    Lines are compared without white space at their ends and without regard to the case of
    A-Z; those shorter than ``min_chars`` characters always stay. The documents are worked off
    in ``batches`` of ascending ``doc_id``, each against the runs of keys of those before.

    Returns all columns of ``docs`` with the lines kept in ``text``, and adds ``n_lines`` (before
    dropping) and ``n_dropped``; columns of these names are replaced. A null text stays null
    and counts as one empty line. Rows with a null ``doc_id`` stay as they are. Repeated rows
    of one document are treated alike and keep the lines that the document holds first.
    """
    spark = docs.sparkSession
    runs = LineRuns(spark)
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    # one row for each line that may repeat; two hashes tell lines apart at any number of rows
    each = (
        docs.filter("doc_id is not null and text is not null")
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(lines).alias("place", "line"))
        .select("doc_id", "place", _folded(F.col("line")).alias("line"))
        .filter(F.char_length("line") >= min_chars)
        .select("doc_id", "place", F.xxhash64("line").alias("key_1"), F.xxhash64(F.lit(1), "line").alias("key_2"))
    )
    each = spark.read.schema("doc_id long, place int, key_1 long, key_2 long").parquet(runs.write(each, "lines"))
    cuts = sorted(set(each.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.02))) if batches > 1 else []
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        batch = each.filter((F.lit(low is None) | (F.col("doc_id") > low)) & (F.lit(high is None) | (F.col("doc_id") <= high)))
        runs.add(batch.groupBy(*KEY).agg(F.min("doc_id").alias("first")))
    later = each.join(runs.keys(), KEY).filter("doc_id > first").select(F.col("doc_id").alias("later_id"), "place").distinct()
    places = later.groupBy("later_id").agg(F.sort_array(F.collect_list("place")).alias("places"))
    # a flag for each line up to the last one dropped, so that a document costs one pass
    before = F.transform("places", lambda p, i: p - F.coalesce(F.get("places", i - 1), F.lit(-1)) - 1)
    flags = F.flatten(F.transform(before, lambda gap: F.concat(F.array_repeat(F.lit(False), gap), F.array(F.lit(True)))))
    kept = F.filter(F.zip_with(lines_of("doc.text"), flags, lambda line, gone: F.when(~F.coalesce(gone, F.lit(False)), line)), lambda x: x.isNotNull())
    out = (
        docs.select(F.struct("*").alias("doc"))
        .join(places, F.col("doc.doc_id") == F.col("later_id"), "left")
        .withColumn("text", F.when(F.col("places").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n")))
    )
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return out.select(
        *(F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in names),
        F.size(lines_of("doc.text")).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def lines_of(column: str) -> Column:
    return F.split(F.coalesce(F.col(column), F.lit("")), "\n")
