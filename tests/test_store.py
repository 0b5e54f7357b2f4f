"""Tests for atomic multi-table publishing, partition overwrites and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from aislewise.schemas import SchemaError
from aislewise.sources.readers import create_small_df
from aislewise.sources.scratch import Scratch, get_shared_folder
from aislewise.sources.store import BY_DAY, Run, open_latest_version, publish_table
from tests.support.tables import make_date


def make_dated_df(spark, *rows):
    return create_small_df(
        spark, [(n, make_date(day)) for n, day in rows], "n int, snapshot_date date"
    )


def collect_numbers(df):
    return sorted(row[0] for row in df.collect())


def test_draft_is_not_visible_until_published(spark, location):
    publish_table(spark.range(2), location, "first")
    draft = open_latest_version(spark, location).draft()
    draft.replace_all({"first": spark.range(1), "second": spark.range(3)})

    published = open_latest_version(spark, location)
    assert collect_numbers(published.read("first")) == [0, 1]
    with pytest.raises(SchemaError, match="second"):
        published.read("second")

    draft.publish()
    assert collect_numbers(open_latest_version(spark, location).read("first")) == [0]
    assert collect_numbers(open_latest_version(spark, location).read("second")) == [
        0,
        1,
        2,
    ]


def test_reader_snapshot_is_isolated_from_later_versions(spark, location):
    first_version_df = publish_table(spark.range(1), location, "table")
    publish_table(spark.range(2), location, "table")
    assert collect_numbers(first_version_df) == [0]


def test_second_concurrent_writer_is_rejected(spark, location):
    first_draft, second_draft = (
        open_latest_version(spark, location).draft() for _ in range(2)
    )
    first_draft.replace("table", spark.range(1))
    second_draft.replace("table", spark.range(2))
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert collect_numbers(open_latest_version(spark, location).read("table")) == [0]


def date_partitions(*days):
    return {f"snapshot_date={make_date(day)}" for day in days}


def test_replace_partitions_preserves_files_in_other_partitions(spark, location):
    draft = open_latest_version(spark, location).draft()
    draft.replace("table", make_dated_df(spark, (1, 1), (2, 2), (3, 2), (6, 4)), BY_DAY)
    first_day_files = draft.read("table", date_partitions(1)).inputFiles()

    draft.replace_partitions(
        "table", make_dated_df(spark, (4, 2), (5, 3)), BY_DAY, date_partitions(2, 3, 4)
    )
    assert collect_numbers(draft.read("table")) == [1, 4, 5]
    assert draft.read("table", date_partitions(1)).inputFiles() == first_day_files != []


def test_replace_partitions_preserves_appends_to_other_partitions(spark, location):
    draft = open_latest_version(spark, location).draft()
    draft.append("table", make_dated_df(spark, (1, 1), (2, 2)), BY_DAY)
    draft.append("table", make_dated_df(spark, (3, 1), (4, 2)), BY_DAY)
    draft.replace_partitions(
        "table", make_dated_df(spark, (5, 2)), BY_DAY, date_partitions(2)
    )
    assert collect_numbers(draft.read("table")) == [1, 3, 5]


def test_finished_runs_persist_across_versions(spark, location):
    open_latest_version(spark, location).draft().publish(
        Run("stream", 3)
    ).draft().publish()
    version = open_latest_version(spark, location)
    assert [
        batch_id
        for batch_id in (2, 3, 4)
        if version.has_finished(Run("stream", batch_id))
    ] == [2, 3]
    assert not version.has_finished(Run("other"))


def test_scratch_uses_shared_folder_and_deletes_only_its_own_tables(spark):
    other_df = Scratch(spark).stage(spark.range(2))
    with Scratch(spark) as scratch:
        staged_file = Path(urlparse(scratch.stage(spark.range(3)).inputFiles()[0]).path)
        assert staged_file.exists() and staged_file.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert not staged_file.exists()
    assert other_df.count() == 2


def test_released_table_is_deleted_immediately(spark):
    with Scratch(spark) as scratch:
        released_df = scratch.stage(spark.range(3))
        retained_df = scratch.stage(spark.range(2))
        scratch.release(released_df)
        assert not Path(urlparse(released_df.inputFiles()[0]).path).exists()
        assert retained_df.count() == 2


def test_scratch_falls_back_to_warehouse_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    settings = {"spark.sql.warehouse.dir": "hdfs:///warehouse/"}
    session = SimpleNamespace(sparkContext=context, conf=settings)
    assert get_shared_folder(session) == "hdfs:///warehouse"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_rejects_local_disk_fallback_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    settings = {"spark.sql.warehouse.dir": "file:/home/spark-warehouse"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf=settings))
