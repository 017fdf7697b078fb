"""Test idempotent Parquet appends and versioned tables, including recovery from mid-write crashes."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quoteflow.frames import materialize
from quoteflow.session import shared_folder
from quoteflow.sources.files import Journal, Location
from quoteflow.sources.folders import ParquetFolder
from quoteflow.sources.versioned import (
    TableReservedError,
    VersionedTable,
    by_day,
    by_hour,
)
from tests.builders import NOW, at, make_df, stopped_at
from tests.compare import assert_same_rows

SCHEMA = "time TIMESTAMP, n LONG"
YESTERDAY = at(days=-1)


def add_up(rows):
    return rows.groupBy("time").agg(F.sum("n").alias("n"))


@pytest.fixture
def open_days(spark, tmp_path):
    return lambda **kwargs: VersionedTable(
        spark, str(tmp_path), SCHEMA, by_day("time"), **kwargs
    )


@pytest.fixture
def days(spark, open_days):
    table = open_days()
    table.replace(make_df(spark, [(YESTERDAY, 1), (NOW, 2)], SCHEMA))
    return table


def test_partially_committed_append_completes_exactly_once(spark, tmp_path):
    folder = ParquetFolder(spark, str(tmp_path), "id LONG")
    with stopped_at(Location, "rename", after_calls=2):
        folder.append(spark.range(0, 40, numPartitions=4), "first")
    for _ in range(2):
        assert not folder.append(spark.range(0, 40, numPartitions=3), "first")
    assert folder.append(spark.range(40, 50), "second")
    assert_same_rows(folder.read(), spark.range(50))


def test_failed_append_leaves_no_visible_rows(spark, tmp_path):
    folder = ParquetFolder(spark, str(tmp_path), "id LONG")
    failing_df = spark.range(0, 40, numPartitions=4).filter(
        "assert_true(id < 39) IS NULL"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        folder.append(failing_df, "load")
    assert folder.read().isEmpty()
    folder.append(spark.range(40), "load")
    assert folder.read().count() == 40


def test_written_timestamps_have_statistics_for_data_skipping(spark, tmp_path):
    ParquetFolder(spark, str(tmp_path), SCHEMA).append(
        make_df(spark, [(NOW, 1)], SCHEMA)
    )
    (file,) = tmp_path.glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).statistics.max == NOW


def test_merge_rewrites_only_affected_partitions(spark, days, open_days):
    unaffected_files = days.read(["2025-03-13"]).inputFiles()
    days.fold(make_df(spark, [(NOW, 5)], SCHEMA), add_up)
    assert_same_rows(open_days().read(), [(YESTERDAY, 1), (NOW, 7)])
    assert days.read(["2025-03-13"]).inputFiles() == unaffected_files


def test_merge_with_repeated_idempotency_token_is_ignored(spark, days, open_days):
    for table in (days, open_days()):
        table.fold(make_df(spark, [(NOW, 5)], SCHEMA), add_up, token="batch-1")
    assert_same_rows(days.read(), [(YESTERDAY, 1), (NOW, 7)])


def test_write_interrupted_before_commit_leaves_table_unchanged(spark, days, open_days):
    with stopped_at(Journal, "add"):
        days.replace(make_df(spark, [(NOW, 9)], SCHEMA))
    assert_same_rows(open_days().read(), [(YESTERDAY, 1), (NOW, 2)])


def test_reads_have_snapshot_isolation(spark, days):
    snapshot_df = days.read()
    days.replace(make_df(spark, [], SCHEMA), ["2025-03-14"])
    assert snapshot_df.count() == 2
    assert days.partitions() == ["2025-03-13"]


def test_replace_rejects_rows_outside_target_partitions(spark, days):
    with pytest.raises(ValueError, match="2025-03-13"):
        days.replace(make_df(spark, [(YESTERDAY, 9)], SCHEMA), ["2025-03-14"])


@pytest.mark.parametrize(
    ("schema", "stored"), [(SCHEMA, by_hour), ("time TIMESTAMP", by_day)]
)
def test_table_rejects_mismatched_schema_or_partitioning(
    spark, days, tmp_path, schema, stored
):
    with pytest.raises(ValueError, match="another kind of table"):
        VersionedTable(spark, str(tmp_path), schema, stored("time")).read()


def test_table_opened_by_path_alone_is_read_only(spark, days, tmp_path):
    reader = VersionedTable.for_reading(spark, str(tmp_path))
    with pytest.raises(Exception, match="opened for reading"):
        reader.replace(days.read())
    assert_same_rows(reader.read(), [(YESTERDAY, 1), (NOW, 2)])


def test_conflicting_merge_fails_and_preserves_concurrent_commit(
    spark, days, open_days
):
    def merge_with_concurrent_write(df):
        open_days().fold(make_df(spark, [(NOW, 100)], SCHEMA), add_up)
        return add_up(df)

    with pytest.raises(FileExistsError):
        days.fold(make_df(spark, [(NOW, 5)], SCHEMA), merge_with_concurrent_write)
    assert_same_rows(days.read(), [(YESTERDAY, 1), (NOW, 102)])


def test_reservation_blocks_other_writers_until_committed(spark, days, open_days):
    token = days.reserve("move")
    assert open_days().reserve("move") == token
    with pytest.raises(TableReservedError, match="move"):
        days.replace(make_df(spark, [], SCHEMA))
    days.replace(make_df(spark, [], SCHEMA), token=token)
    assert days.reserved_for() is None


def test_table_deletes_only_its_own_superseded_writes(spark, days, open_days, tmp_path):
    (earlier_write_dir,) = (tmp_path / "data").iterdir()
    table = open_days(grace=timedelta(0))
    for n in range(4):
        table.replace(make_df(spark, [(NOW, n)], SCHEMA))
    assert len(list((tmp_path / "data").iterdir())) == 3
    assert str(earlier_write_dir / "day=2025-03-13") in table.superseded_folders()
    assert_same_rows(table.read(), [(NOW, 3)])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
