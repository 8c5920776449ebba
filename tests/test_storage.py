from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from stargauge.sources import files, scratch, snapshots
from tests.comparison import assert_same_rows


def to_local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_second_write_replaces_table(spark, tmp_path):
    first_version = snapshots.write_table(spark.range(3), str(tmp_path))
    snapshots.write_table(spark.range(5, 7), str(tmp_path))

    assert_same_rows(snapshots.read_table(spark, str(tmp_path)), [(5,), (6,)])
    assert first_version.count() == 3


def test_interrupted_write_keeps_previous_version_and_allows_later_writes(
    spark, tmp_path
):
    location = str(tmp_path)
    snapshots.write_table(spark.range(1), location)
    with pytest.raises(InterruptedError), snapshots.new_version(
        spark, location
    ) as folder:
        spark.range(9).write.parquet(folder)
        raise InterruptedError

    assert snapshots.read_table(spark, location).count() == 1
    snapshots.write_table(spark.range(2), location)
    assert snapshots.read_table(spark, location).count() == 2


def test_reading_missing_table_raises_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no finished version"):
        snapshots.read_table(spark, str(tmp_path / "nothing"))


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.ManagedFolder(spark, str(tmp_path))


def test_scratch_tables_are_written_under_scratch_root(spark):
    df, metrics = scratch.materialize_with_metrics(spark.range(4), total=F.sum("id"))

    assert metrics == {"total": 6}
    assert (
        to_local_path(scratch.get_scratch_root(spark))
        in to_local_path(df.inputFiles()[0]).parents
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark):
        scoped_path = to_local_path(scratch.materialize(spark.range(1)).inputFiles()[0])
        assert scoped_path.exists()

    assert not scoped_path.exists()
    assert unscoped_df.count() == 1


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = scratch.materialize(spark.range(1))
    published_df = snapshots.write_table(spark.range(1), str(tmp_path))
    paths = [to_local_path(df.inputFiles()[0]) for df in (scratch_df, published_df)]
    scratch.release(scratch_df, published_df)

    assert [path.exists() for path in paths] == [False, True]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=sc))
