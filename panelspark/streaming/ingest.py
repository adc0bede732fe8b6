"""Streaming ingest of answers into the current-answer table.

Answer rows arrive as files in any order and any micro-batch split, possibly repeated
and possibly days late. The target is a table keyed by ``(sub_id, item)`` that holds, per
key, the distinct versions seen. The winning one has the latest ``answered_at``, then the
larger value, then the larger label, nulls lowest. No version is ever given up, since a late
answer must still replace an older one.

The upsert is in merge-on-read form: each micro-batch writes one row for every key it
holds into its own folder ``changes/batch_id=<n>``, overwriting that folder, so a batch
replayed after a failure rewrites the same rows (exactly once). Readers merge the rows of a
key (:func:`read_current`); :func:`compact` folds the finished batches into a snapshot,
after which reads scan the snapshot and the later batches only. The stream itself keeps no
state between batches, so memory does not grow with the table. Restart from the checkpoint
folder resumes at the first unfinished batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from panelspark.sources.tables import folder_names, is_file

KEY = ["sub_id", "item"]
OUTPUT_COLUMNS = ["sub_id", "export_name", "item", "value", "value_label", "answered_at", "n_versions"]
#: The stored table.
TABLE = "sub_id bigint, item string, versions array<struct<answered_at: timestamp, value: double, value_label: string, export_name: string>>"


def _keyed(versions: DataFrame) -> DataFrame:
    """One row per key with its distinct ``versions``."""
    version = F.struct("answered_at", "value", "value_label", "export_name")
    return versions.groupBy(*KEY).agg(F.collect_set(version).alias("versions"))


def _merged(parts: list[DataFrame]) -> DataFrame:
    """The rows of all parts with one row per key. A single part has no more than that."""
    if len(parts) == 1:
        return parts[0]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return _keyed(rows.select(*KEY, F.explode("versions").alias("v")).select(*KEY, "v.*"))


def _upsert(target: str):
    def write_batch(answers: DataFrame, batch_id: int) -> None:
        path = os.path.join(target, "changes", f"batch_id={batch_id}")
        _keyed(answers).write.mode("overwrite").parquet(path)

    return write_batch


def start_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest of answer files under ``source`` into ``target``."""
    schema = schema if schema is not None else spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source
    if is_file(spark, source):
        # A single file is streamed through a one-name glob over its folder, since the
        # file source lists folders.
        path = os.path.join(os.path.dirname(source), "{" + os.path.basename(source) + "}")
    stream = reader.parquet(path).select("sub_id", "export_name", "item", "value", "value_label", "answered_at")
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_upsert(target))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _latest_snapshot(spark: SparkSession, target: str) -> int | None:
    snapshot_dir = os.path.join(target, "snapshot")
    done = [
        int(name.split("=", 1)[1])
        for name in folder_names(spark, snapshot_dir)
        if name.startswith("upto=") and "_SUCCESS" in folder_names(spark, os.path.join(snapshot_dir, name))
    ]
    return max(done) if done else None


def _parts(spark: SparkSession, target: str, upto: int | None = None) -> list[DataFrame]:
    """The newest complete snapshot (``snapshot/upto=<n>``), if any, and the change folders after it,
    as far as batch ``upto``. Each holds a key once."""
    snapshot = _latest_snapshot(spark, target)
    paths = [] if snapshot is None else [os.path.join(target, "snapshot", f"upto={snapshot}")]
    for batch in _batches(spark, target):
        if (snapshot is None or batch > snapshot) and (upto is None or batch <= upto):
            paths.append(os.path.join(target, "changes", f"batch_id={batch}"))
    return [spark.read.schema(TABLE).parquet(path) for path in paths]


def _batches(spark: SparkSession, target: str) -> list[int]:
    names = folder_names(spark, os.path.join(target, "changes"))
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The current-answer table: per key, the winning version and the number of distinct ones."""
    parts = _parts(spark, target)
    rows = _merged(parts) if parts else spark.createDataFrame([], TABLE)
    rows = rows.select(*KEY, F.array_max("versions").alias("w"), F.size("versions").cast("long").alias("n_versions"))
    return rows.select(*KEY, "w.*", "n_versions").select(*OUTPUT_COLUMNS)


def compact(spark: SparkSession, target: str) -> int | None:
    """Fold every finished batch into a new snapshot ``snapshot/upto=<n>``, so later
    reads scan one table plus the batches after it. Nothing is deleted; older change
    folders are simply no longer read. Returns ``n``, or None when there is nothing."""
    batches = _batches(spark, target)
    if not batches:
        return None
    upto = batches[-1]
    if upto != _latest_snapshot(spark, target):
        # Only batches up to ``upto`` go into the snapshot, even if more arrive meanwhile.
        _merged(_parts(spark, target, upto)).write.mode("overwrite").parquet(os.path.join(target, "snapshot", f"upto={upto}"))
    return upto


def ingest_answers(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the ingest until every file now under ``source`` is processed, then return
    the current-answer table."""
    q = start_ingest(spark, source, target, checkpoint, max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_current(spark, target)
