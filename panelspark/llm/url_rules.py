"""Verdicts on URLs by a list of hosts and paths."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Blocks of 512 bits: half a megabyte for a list of any length. A longer list lets more URLs pass
#: to the join, which decides in any case.
BLOCKS = 1 << 13
PROBES = 6


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both are empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and the bits it has there, as eight 64-bit words."""
    hashes = hashes.astype(np.uint64)
    words = np.zeros((len(hashes), 8), np.uint64)
    for k in range(PROBES):
        bit = (hashes >> np.uint64(9 * k)) & np.uint64(511)
        words[np.arange(len(hashes)), (bit >> np.uint64(6)).astype(np.int64)] |= np.uint64(1) << (bit & np.uint64(63))
    return ((hashes >> np.uint64(54)) * np.uint64(0x9E3779B1) + hashes) % np.uint64(BLOCKS), words


def _hash(key: str) -> int:
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(key.encode())


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """A blocked Bloom filter of the column ``key``: each key sets bits in one block only."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, words = _bits(np.array([_hash(k) for k in batch.column(0).to_pylist()], np.uint64))
            yield pa.record_batch([pa.array(block.view(np.int64)), *(pa.array(w.view(np.int64)) for w in words.T.copy())], names=["block", *names])

    names = [f"word_{k}" for k in range(8)]
    rows = keys.select("key").mapInArrow(run, "block long, " + ", ".join(f"{n} long" for n in names))
    table = np.zeros((BLOCKS, 8), np.int64)
    for row in rows.groupBy("block").agg(*(F.bit_or(n) for n in names)).collect():  # at most BLOCKS rows
        table[row[0]] = row[1:]
    return table.view(np.uint64)


def _covering(host: str, path: str) -> list[str]:
    """The host and its parent domains, each with the whole path and the folders above it."""
    labels = host.split(".")
    paths = {path, *(path[: k + 1] for k, c in enumerate(path) if c == "/")}
    return [".".join(labels[k:]) + p for k in range(len(labels)) for p in paths]


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge the column ``url`` by the longest entry of ``listed`` that covers it.

    ``listed`` has ``rule``, a host and a path like ``example.org/news/``, and ``verdict``. A rule
    covers its host and all subdomains. Its path is a folder, which ends in ``/``, or a whole path.
    Every URL is looked up with its parent domains and folders: a Bloom filter drops nearly all
    that are not listed, and a join with the list settles the others. URLs that no rule covers get
    the verdict ``otherwise``. If a rule is listed twice, the greater verdict holds.

    Returns all columns of ``pages`` with ``host``, ``path``, ``rule`` (or null) and ``verdict``;
    columns of these names are replaced. A null URL and one without ``://`` have an empty host and
    path. Repeated rows are judged alike.
    """
    rules = listed.filter("rule is not null").groupBy(F.col("rule").alias("key")).agg(F.max("verdict").alias("listed_verdict"))
    table = bloom_filter(rules)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_covering(h, p) for h, p in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
            row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            flat = np.array([k for own in keys for k in own], object)
            block, words = _bits(np.array([_hash(k) for k in flat], np.uint64))
            hit = np.flatnonzero(((table[block.astype(np.int64)] & words) == words).all(axis=1))
            at = pa.array(row[hit])
            yield pa.record_batch([batch.column(0).take(at), batch.column(1).take(at), pa.array(flat[hit], pa.string())], names=["host", "path", "key"])

    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = url_parts(F.col("url"))
    pages = pages.select(F.struct(*names).alias("page"), host.alias("host"), path.alias("path"))  # one column, so that no name can clash
    possible = pages.filter("host != ''").select("host", "path").distinct().mapInArrow(run, "host string, path string, key string")
    best = F.max_by(F.struct(F.col("key").alias("rule"), F.col("listed_verdict").alias("verdict")), F.struct(F.char_length("key"), "key"))
    found = possible.join(rules, "key").groupBy("host", "path").agg(best.alias("found"))
    out = pages.join(found, ["host", "path"], "left")
    return out.select("page.*", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))
