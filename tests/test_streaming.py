"""The streaming ingest ends at the batch deduplication whatever the file order, the
micro-batch split, repeats, late rows and a stop and restart in between."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from panelspark.operators.answers import current_answers
from panelspark.streaming.ingest import ingest_answers, read_current

SCHEMA = "sub_id long, export_name string, item string, value double, value_label string, answered_at timestamp"
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _rows():
    h = dt.timedelta(hours=1)
    return [
        (1, "E", "FTOS_1", 3.0, None, T0),
        (1, "E", "FTOS_1", 3.0, None, T0),  # exact repeat
        (1, "E", "FTOS_1", 5.0, None, T0 + h),  # answered again later
        (1, "E", "FTOS_2", None, "A2", T0),
        (1, "E", "FTOS_2", None, "A10", T0),  # same time: larger label wins
        (2, "E", "FTOS_1", None, None, T0),
        (2, "E", "FTOS_1", 4.0, None, T0),  # same time: a value beats null
        (3, "E", "LPS_1", 2.0, None, T0 + 72 * h),  # saved days late
        (3, "E", "LPS_1", 6.0, None, T0),
    ]


def _write_files(folder, groups, start):
    os.makedirs(folder, exist_ok=True)
    names = ["sub_id", "export_name", "item", "value", "value_label", "answered_at"]
    types = [pa.int64(), pa.string(), pa.string(), pa.float64(), pa.string(), pa.timestamp("us", tz="UTC")]
    schema = pa.schema(list(zip(names, types)))
    for i, rows in enumerate(groups, start=start):
        cols = list(zip(*rows))
        ts = [t.replace(tzinfo=dt.timezone.utc) for t in cols[5]]
        table = pa.table([*[pa.array(c, type=ty) for c, ty in zip(cols[:5], types[:5])], pa.array(ts, types[5])],
                         schema=schema)
        pq.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"))


def _as_set(df):
    return {tuple(r) for r in df.select(*sorted(df.columns)).collect()}


def test_stream_with_restart_equals_batch_dedup(spark):
    rows = _rows()
    expected = _as_set(current_answers(spark.createDataFrame(rows, SCHEMA)))
    work = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    src, target, ckpt = (os.path.join(work, x) for x in ("src", "target", "ckpt"))
    # Late and repeated rows arrive in a later file than the rows they replace or repeat.
    first, second = [rows[i] for i in (0, 3, 5, 7)], [rows[i] for i in (1, 2, 4, 6, 8)]
    _write_files(src, [first], 0)
    ingest_answers(spark, src, target, ckpt, max_files_per_trigger=1)
    mid = _as_set(read_current(spark, target))
    assert len(mid) == 4
    # Restart from the same checkpoint after more files arrive, one file per batch.
    _write_files(src, [[r] for r in second], 1)
    result = ingest_answers(spark, src, target, ckpt, max_files_per_trigger=1)
    assert _as_set(result) == expected
    got = {(r["sub_id"], r["item"]): r for r in result.collect()}
    assert got[(1, "FTOS_1")]["value"] == 5.0 and got[(1, "FTOS_1")]["n_versions"] == 2
    assert got[(1, "FTOS_2")]["value_label"] == "A2"  # code-point order: "A2" > "A10"
    assert got[(2, "FTOS_1")]["value"] == 4.0
    assert got[(3, "LPS_1")]["value"] == 2.0


def test_compaction_keeps_the_current_table(spark):
    from panelspark.streaming.ingest import compact

    rows = _rows()
    expected = _as_set(current_answers(spark.createDataFrame(rows, SCHEMA)))
    work = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    src, target, ckpt = (os.path.join(work, x) for x in ("src", "target", "ckpt"))
    _write_files(src, [[r] for r in rows[:5]], 0)
    ingest_answers(spark, src, target, ckpt, max_files_per_trigger=2)
    upto = compact(spark, target)
    assert upto is not None
    _write_files(src, [[r] for r in rows[5:]], 5)
    result = ingest_answers(spark, src, target, ckpt, max_files_per_trigger=2)
    assert _as_set(result) == expected
    compact(spark, target)
    assert _as_set(read_current(spark, target)) == expected


def test_folders_may_be_uris(spark):
    base = tempfile.mkdtemp(prefix="panelspark-stream-")
    _write_files(os.path.join(base, "in"), [_rows()], 0)
    found = ingest_answers(spark, *(f"file://{base}/{name}" for name in ("in", "out", "checkpoint")))
    assert found.count() == 4


def test_the_stream_keeps_no_answers_in_memory_between_batches(spark):
    """What was seen is kept in the table, so the checkpoint holds no state that grows with it."""
    base = tempfile.mkdtemp(prefix="panelspark-stream-")
    src, target, ckpt = (os.path.join(base, x) for x in ("in", "out", "checkpoint"))
    _write_files(src, [[r] for r in _rows()], 0)
    found = ingest_answers(spark, src, target, ckpt, max_files_per_trigger=1)
    assert _as_set(found) == _as_set(current_answers(spark.createDataFrame(_rows(), SCHEMA)))
    assert "offsets" in os.listdir(ckpt) and "state" not in os.listdir(ckpt)
