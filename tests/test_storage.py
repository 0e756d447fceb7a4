"""Tests for published tables, commit logs and scratch directories."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from territory_stats.errors import InputError
from territory_stats.storage import files, scratch
from territory_stats.storage.ledger import CommitLog
from territory_stats.storage.merging import merge_in_batches, upsert_latest
from territory_stats.storage.table import BUCKETS_SETTING, Table
from tests.comparing import assert_rows_equal


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "v int, k string")


@pytest.fixture
def table(spark, output_dir):
    return Table(spark, output_dir, ["k"])


def test_reading_unpublished_table_raises(table):
    assert not table.exists
    with pytest.raises(InputError, match="No table"):
        table.read()


def test_replace_preserves_snapshot_isolation(spark, table, rows):
    snapshot_df = table.replace(rows((1, "a"))).read()
    old_dirs = table.folders()
    table.replace(rows((2, "b")))
    assert_rows_equal(snapshot_df, [(1, "a")])
    assert_rows_equal(Table(spark, table.path).read(), [(2, "b")])
    assert table.unused_folders() == old_dirs


def test_failed_write_preserves_previous_state(spark, table, rows, interrupt):
    table.replace(rows((1, "a")))
    with pytest.raises(PySparkException):
        table.replace(rows((2, "b"), (0, "c")).filter(1 / col("v") > 0))
    with interrupt(table.path):
        table.upsert(rows((3, "a")))
    assert_rows_equal(Table(spark, table.path).read(), [(1, "a")])


@pytest.mark.parametrize("buckets", [1, 16])
def test_upsert_replaces_or_deletes_all_rows_for_key(
    spark, table, rows, configure, buckets
):
    configure({BUCKETS_SETTING: buckets})
    is_deleted = col("v") < 0
    table.upsert(
        rows((1, "a"), (2, "a"), (3, "b"), (4, "c"), (-1, "x")), delete_where=is_deleted
    )
    table.upsert(
        rows((5, "a"), (-1, "b"), (-1, "c"), (None, "d")), delete_where=is_deleted
    )
    table.upsert(rows((6, "c"), (7, "c")))
    reopened = Table(spark, table.path)
    assert_rows_equal(reopened.read(), [(5, "a"), (6, "c"), (7, "c"), (None, "d")])
    assert_rows_equal(reopened.rows_for(rows((0, "a"), (0, "a"), (0, "b"))), [(5, "a")])
    assert_rows_equal(
        spark.read.parquet(*reopened.folders()), reopened.read().collect()
    )


def test_single_key_batch_reads_and_writes_only_its_bucket(
    spark, table, rows, configure
):
    configure({BUCKETS_SETTING: 8})
    dirs_before = table.replace(rows(*[(i, f"{i:02d}") for i in range(80)])).folders()
    [bucket_file] = table.rows_for(rows((0, "59"))).inputFiles()
    other_dirs = [
        bucket_dir for bucket_dir in dirs_before if bucket_dir not in bucket_file
    ]
    assert len(other_dirs) == 7

    # Temporarily corrupt the other buckets so the upsert fails if it reads them.
    contents = {
        path: path.read_bytes()
        for bucket_dir in other_dirs
        for path in Path(bucket_dir).glob("part-*")
    }
    for path in contents:
        path.write_bytes(b"not Parquet")
    dirs_after = table.upsert(rows((-1, "59"))).folders()
    for path, content in contents.items():
        path.write_bytes(content)

    assert dirs_after[:-1] == other_dirs
    expected = [(-1 if i == 59 else i, f"{i:02d}") for i in range(80)]
    assert_rows_equal(Table(spark, table.path).read(), expected)


def test_bytes_written_grow_linearly_with_appends(spark, output_dir):
    log_table = Table(spark, output_dir)
    bytes_written = []
    for _ in range(2):
        for i in range(50):
            log_table.append(spark.range(i, i + 10, numPartitions=1))
        paths = Path(output_dir).rglob("*")
        bytes_written.append(
            sum(path.stat().st_size for path in paths if path.is_file())
        )
    assert bytes_written[1] == pytest.approx(2 * bytes_written[0], rel=0.01)
    assert Table(spark, output_dir).read().count() == 1000
    assert log_table.unused_folders() == []


def test_unbucketed_table_is_bucketed_on_first_upsert(spark, output_dir, rows):
    Table(spark, output_dir).replace(rows((1, "a"), (2, "b")))
    Table(spark, output_dir, ["k"]).upsert(rows((3, "a"))).upsert(rows((4, "c")))
    assert_rows_equal(Table(spark, output_dir).read(), [(3, "a"), (2, "b"), (4, "c")])


def test_replaying_committed_batch_is_idempotent(spark, table, rows):
    table.append(rows((1, "a")), mark=0).append(rows((2, "b")), mark=1)
    reopened = Table(spark, table.path)
    reopened.append(rows((2, "b")), mark=1).upsert(rows((9, "a")), mark=0)
    assert_rows_equal(reopened.read(), [(1, "a"), (2, "b")])


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, table, rows):
    table.replace(rows((1, "a")))
    Table(spark, table.path).append(rows((2, "b")))
    with pytest.raises(FileExistsError):
        table.append(rows((3, "c")))
    assert_rows_equal(Table(spark, table.path).read(), [(1, "a"), (2, "b")])


def test_upsert_latest_keeps_latest_row_per_key(table, rows):
    upsert_latest(table, rows((5, "a"), (None, "b")), ["v"])
    upsert_latest(table, rows((4, "a"), (1, "b"), (2, "c")), ["v"])
    assert_rows_equal(table.read(), [(5, "a"), (1, "b"), (2, "c")])


def test_merge_in_batches_processes_unmerged_rows_once_in_order(spark, table):
    def record_batch(batch_df) -> None:
        batches.append(sorted(row.id for row in batch_df.collect()))

    base_id, batches = 2**60, []
    merge_in_batches(
        table, spark.range(base_id + 100, base_id + 200), "id", record_batch, 1
    )
    merge_in_batches(table, spark.range(base_id, base_id + 9000), "id", record_batch, 3)
    merged_offsets = [row_id - base_id for batch in batches for row_id in batch]
    assert merged_offsets == [*range(100, 200), *range(100), *range(200, 9000)]
    assert len(batches) == 4


def test_commit_log_returns_latest_entry_per_key(spark, output_dir):
    commit_log = CommitLog(spark, output_dir)
    for entry in [{"k": "é", "v": 1}, {"k": "b", "v": None}, {"k": "é", "v": 3}]:
        commit_log.record(entry)
    assert commit_log.last()["v"] == 3
    assert_rows_equal(
        commit_log.read("k string, v int", ["k"]), [("é", 3), ("b", None)]
    )


def test_create_text_does_not_overwrite_existing_file(spark, output_dir):
    files.create_text(spark, f"{output_dir}/note", "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{output_dir}/note", "second")
    assert Path(output_dir, "note").read_text() == "first"


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = scratch.resolve_output_dir(spark, None)
    second_dir = scratch.resolve_output_dir(spark, None)
    assert first_dir != second_dir
    assert first_dir.startswith(spark.sparkContext.getCheckpointDir())


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
