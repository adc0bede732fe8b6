"""Readers for the raw survey tables and the session-level folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "respondents",
    "answers",
    "roster",
    "corrections",
    "listed_duplicates",
    "exports",
    "codebook",
    "translations",
    "late_respondents",
    "late_answers",
    "pilot_profiles",
    "screen_rules",
)

OUTPUT_CONF = "spark.panelspark.output.dir"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


class Tables:
    """Lazy access to the raw tables under one folder; each read is a fresh scan, so
    Catalyst prunes columns and pushes filters into every use separately."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def respondents_once(self, where: Column | None = None) -> DataFrame:
        """Respondents with delivered-twice rows counted once (equal sub_id means an
        identical row, so one shuffle on sub_id settles it). A row predicate ``where``
        is applied before the shuffle, where it reaches the Parquet scan; since repeated
        rows are identical, that gives the same rows as filtering afterwards."""
        r = self.respondents if where is None else self.respondents.filter(where)
        return r.dropDuplicates(["sub_id"])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session has none and runs in local mode, a private folder is created and
    registered; a cluster session without the setting is an error, since a machine-local
    folder is not visible to executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="panelspark-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``spark.panelspark.output.dir`` if set, else a
    folder beside the checkpoints."""
    path = spark.conf.get(OUTPUT_CONF, None)
    if not path:
        path = os.path.join(checkpoint_dir(spark), "panelspark-output")
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so runs never overwrite each other."""
    return os.path.join(output_root(spark), job, uuid.uuid4().hex)


def record_run(summary: DataFrame, table: str, out: str) -> None:
    """Append the ``summary`` of a finished run, with its folder as ``run_dir``, to a table that all runs
    share. Jobs do this after all other writes, and the rows appear together in one file, so whoever
    starts from this table never reads a run that stopped halfway."""
    rows = summary.withColumn("run_dir", F.lit(out)).coalesce(1)  # a few rows for each dataset
    rows.write.mode("append").parquet(os.path.join(output_root(summary.sparkSession), table))


def last_run(spark: SparkSession, table: str) -> str | None:
    """The folder of the run recorded last in a table of :func:`record_run`; none before the first."""
    if not folder_names(spark, os.path.join(output_root(spark), table)):
        return None
    runs = spark.read.option("mergeSchema", True).parquet(os.path.join(output_root(spark), table))
    return runs.agg(F.max_by("run_dir", "run_ts")).first()[0]


def written(df: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back. Spark then knows its size, so that joins
    with a small table become broadcasts and those with a large one do not."""
    df.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any store that Spark reads; none if the folder is missing."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in store.listStatus(where)] if store.exists(where) else []


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file in any store that Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(where) and store.getFileStatus(where).isFile()


def stored(df: DataFrame) -> DataFrame:
    """A copy of ``df`` in a new folder of its own, for tables that are read several times. Each read
    takes only the columns that it needs, where a checkpoint restores every row as an object."""
    return written(df, new_run_dir(df.sparkSession, "stored"))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage, so later
    reads neither repeat its shuffles nor depend on executors that may be lost."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
