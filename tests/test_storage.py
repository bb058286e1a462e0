from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starcast.operators.feed import RatingTable
from starcast.plans import inputs_sql
from starcast.session import run_concurrently
from starcast.sources.storage import materialize, scratch_scope, get_checkpoint_root
from starcast.sources.tables import read_table
from starcast.sources.versioned import KeyedTable
from tests.support import (
    arrow_table,
    assert_same_rows,
    ratings_frame,
    run_sql,
    collect_tuples,
    corrupt_files,
)


def mock_cluster_session(conf: dict):
    """Return a mock SparkSession with a YARN master and the given config."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_checkpoint_root(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_cluster_session({}))


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(get_checkpoint_root(spark)).path
        )
    assert not file.exists()
    assert unscoped_df.count() == 3


def test_write_overwrites_only_library_owned_output(spark, folder):
    folder.write("ours", spark.range(5))
    assert folder.write("ours", spark.range(2)).count() == 2
    spark.range(7).write.parquet(f"{folder.path}/theirs")
    with pytest.raises(FileExistsError):
        folder.write("theirs", spark.range(2))
    assert folder.read("theirs").count() == 7


def test_reads_latest_version_per_key_before_and_after_compaction(spark, folder):
    schema = "id long, value string"
    table = KeyedTable(
        folder, schema, ["id"], alive="value IS NOT NULL", compact_after=2
    )
    assert table.read().isEmpty()
    table.initialize(
        lambda: spark.createDataFrame([(1, "a"), (2, "a"), (3, "a")], schema)
    )
    table.initialize(lambda: pytest.fail("the starting table is built once"))
    for version, rows in enumerate(
        [[(1, "b"), (4, "b")], [(1, "c"), (2, None)], [(4, None)], [(2, "e")]], 1
    ):
        table.write(version, spark.createDataFrame(rows, schema))
    assert sorted((folder / "snapshots").finished("*")) == ["version=0", "version=2"]
    assert dict(collect_tuples(table.read())) == {1: "c", 2: "e", 3: "a"}
    assert dict(collect_tuples(table.read(before=2))) == {
        1: "b",
        2: "a",
        3: "a",
        4: "b",
    }
    assert dict(
        collect_tuples(table.read(keys=spark.range(3, 9), with_deleted=True))
    ) == {3: "a", 4: None}


def test_single_user_batch_reads_and_compacts_only_affected_bucket(
    spark, folder, configure
):
    def merge_event(event_id: int, rating: float | None) -> RatingTable:
        table = RatingTable(folder)
        table.compact_after = 1
        event = event_id, 7, event_id % 2, rating, datetime(2025, 1, 1)
        table.merge(spark.createDataFrame(arrow_table("rating_events", [event])))
        return table

    RatingTable(folder).start_from(
        ratings_frame(spark, [(user, 0, 3.0) for user in range(40)])
    )
    configure("spark.sql.shuffle.partitions", 9)
    merge_event(1, 1.0)
    (user_bucket,) = Path(folder.path).glob("changes/version=1/bucket=*")
    other_bucket_files = {
        file: file.read_bytes()
        for file in Path(folder.path).rglob("*.parquet")
        if file.parent.name != user_bucket.name
    }
    assert corrupt_files(other_bucket_files) == 3
    merge_event(2, None)
    table = merge_event(3, 5.0)
    assert [
        path.name for path in Path(folder.path).glob("snapshots/version=2/bucket=*")
    ] == [user_bucket.name]

    for file, content in other_bucket_files.items():
        file.write_bytes(content)
    expected = [(7, 1, 5.0) if user == 7 else (user, 0, 3.0) for user in range(40)]
    assert sorted(row[:3] for row in collect_tuples(table.read())) == expected


def test_uncommitted_version_is_ignored_and_overwritten(spark, folder):
    table = KeyedTable(folder, "id long", ["id"])
    writer_without_marker = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet((folder / "changes").claim("version=1"))
    assert table.read().isEmpty()
    table.write(table.next_version(), spark.range(2))
    assert sorted(collect_tuples(table.read())) == [(0,), (1,)]


def test_feed_merge_is_order_independent_and_idempotent(spark, odd_dir, folder):
    events = read_table(spark, odd_dir, "rating_events")
    table = RatingTable(folder)
    table.start_from(read_table(spark, odd_dir, "ratings"))
    for feed in (
        events.filter("day(rated_at) > 10"),
        events.filter("day(rated_at) <= 12"),
        events,
    ):
        table.merge(feed)
    assert table.next_version() == 3
    assert_same_rows(
        table.read().drop("rated_at"), run_sql(inputs_sql.MERGED_RATINGS, odd_dir)
    )
