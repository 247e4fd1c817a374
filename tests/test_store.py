from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql.functions import col

from shelfgap.session import (
    materialize,
    run_concurrently,
    scratch_scope,
    get_shared_folder,
)
from shelfgap.sources import files, store
from shelfgap.sources.store import MissingTableError, Table
from shelfgap.sources.tables import find_table, read_table
from tests.compare import assert_rows_equal
from tests.conftest import Stopped
from tests.tables import make_df


@pytest.fixture
def table(spark, out_dir):
    return Table(spark, out_dir, "things")


def rows(spark, *pairs):
    return make_df(spark, "key long, value string", pairs)


def test_replace_does_not_affect_readers_of_previous_version(spark, table):
    previous_df = table.replace(rows(spark, (1, "a")))
    table.replace(previous_df.withColumn("key", col("key") + 1))
    assert_rows_equal(table.read(), [(2, "a")])
    assert_rows_equal(previous_df, [(1, "a")])


def test_interrupted_write_preserves_previous_version_and_can_be_retried(
    spark, table, stop_before_commit
):
    table.replace(rows(spark, (1, "old")))
    stop_before_commit("things", 2)
    with pytest.raises(Stopped):
        table.replace(rows(spark, (1, "new")))
    assert_rows_equal(table.read(), [(1, "old")])
    assert table.superseded() == []
    assert_rows_equal(table.replace(rows(spark, (1, "new"))), [(1, "new")])
    assert len(table.superseded()) == 2


def test_interrupted_first_write_does_not_create_table(
    spark, table, out_dir, stop_before_commit
):
    stop_before_commit("things", 1)
    with pytest.raises(Stopped):
        table.replace(rows(spark, (1, "a")))
    assert find_table(spark, out_dir, "things") is None
    with pytest.raises(MissingTableError, match="things"):
        read_table(spark, out_dir, "things")


def test_unless_empty_publishes_empty_input_only_if_table_is_missing(spark, table):
    assert_rows_equal(table.publish(rows(spark), unless_empty=True), [])
    table.publish(rows(spark, (1, "a")), unless_empty=True)
    assert_rows_equal(table.publish(rows(spark), unless_empty=True), [(1, "a")])


@pytest.mark.parametrize("moves_before_the_stop", [0, 1])
def test_interrupted_publish_never_exposes_mixed_versions(
    spark, table, monkeypatch, moves_before_the_stop
):
    def move_or_raise(*args):
        if not remaining_moves:
            raise Stopped
        remaining_moves.pop()(*args)

    table.publish(rows(spark, (1, "old")))
    remaining_moves = [files.move] * moves_before_the_stop
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "move", move_or_raise)
        table.publish(rows(spark, (2, "new")))
    assert not Path(table.path).exists() or pd.read_parquet(
        table.path
    ).values.tolist() == [[1, "old"]]
    assert_rows_equal(table.read(), [(2, "new")])
    table.publish(rows(spark), unless_empty=True)
    assert pd.read_parquet(table.path).values.tolist() == [[2, "new"]]
    assert_rows_equal(spark.read.parquet(*table.superseded()), [(1, "old")])


def test_published_path_has_no_stale_rows_and_external_files_are_preserved(
    spark, table
):
    rows(spark, (0, "foreign")).write.parquet(table.path)
    assert_rows_equal(table.publish(rows(spark), unless_empty=True), [(0, "foreign")])
    table.publish(rows(spark, (1, "a")))
    assert_rows_equal(
        table.upsert(rows(spark, (2, "b")), ["key"]), [(1, "a"), (2, "b")]
    )
    assert not Path(table.path).exists() and not any(
        "/found-" in folder for folder in table.superseded()
    )
    assert_rows_equal(spark.read.parquet(f"{table.home}/found-*"), [(0, "foreign")])


def test_key_lookup_reads_only_matching_buckets(spark, out_dir):
    table = Table(spark, out_dir, "things", bucket_by="key")
    table.replace(rows(spark, *[(key, "a") for key in range(200)]))
    table.upsert(rows(spark, *[(key, "b") for key in range(100)]), ["key"])
    pruned_df = table.read_near(rows(spark, (7, None)))
    assert len({Path(file).parent.name for file in pruned_df.inputFiles()}) == 1
    assert_rows_equal(pruned_df.where("key = 7"), [(7, "b")])
    assert (
        table.read_near(rows(spark)).isEmpty()
        and table.read_near(table.read()).count() == 200
    )


def test_upserts_and_deletes_survive_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(store, "MAX_CHANGE_SETS", 2)
    expected = {}
    for changes in (
        {1: "a", 2: "b", 3: None},
        {2: None, 3: "c"},
        {2: "again", 3: None},
        {1: "z"},
        {},
    ):
        batch = rows(spark, *changes.items()).withColumn("gone", col("value").isNull())
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_rows_equal(
            table.upsert(batch, ["key"], "gone", note={"size": len(changes)}),
            list(expected.items()),
        )
        assert len(table.version().change_sets) <= 2
    table.compact()
    assert table.note() == {"size": 0}
    assert_rows_equal(
        spark.read.parquet(f"{table.home}/{table.version().snapshot}"),
        list(expected.items()),
    )


def test_upsert_writes_only_incoming_rows(spark, table):
    table.replace(rows(spark, (1, "a"), (2, "b")))
    table.upsert(rows(spark, (2, "c")), ["key"])
    assert_rows_equal(table.last_written(), [(2, "c")])
    with pytest.raises(ValueError, match="keyed by"):
        table.upsert(rows(spark, (2, "c")), ["value"])


def test_append_does_not_overwrite_existing_rows(spark, table):
    table.append(rows(spark, (1, "a")))
    assert_rows_equal(table.append(rows(spark, (1, "b"))), [(1, "a"), (1, "b")])


def test_write_text_overwrites_files_only_with_replace_and_never_directories(
    spark, tmp_path
):
    path = str(tmp_path / "note.txt")
    files.write_text(spark, path, "é")
    with pytest.raises(FileExistsError):
        files.write_text(spark, path, "other")
    with pytest.raises(FileExistsError):
        files.write_text(spark, str(tmp_path), "other", replace=True)
    files.write_text(spark, path, "🍫", replace=True)
    assert files.read_text(spark, path) == "🍫"
    assert [file.name for file in tmp_path.iterdir()] == ["note.txt"]


def test_write_text_replaces_file_when_plain_rename_fails(spark, tmp_path, monkeypatch):
    class FailingRenameFileSystem:
        def __init__(self, fs):
            self.system = fs.getRawFileSystem()

        def __getattr__(self, name):
            return (
                (lambda *paths: False)
                if name == "rename"
                else getattr(self.system, name)
            )

    path = tmp_path / "note.txt"
    path.write_text("old")
    monkeypatch.setattr(files, "_without_checksums", FailingRenameFileSystem)
    files.write_text(spark, str(path), "new", replace=True)
    assert path.read_text() == "new"


def test_failed_version_is_not_marked_latest(spark, out_dir):
    with files.new_edition(spark, out_dir) as first_version:
        pass
    with pytest.raises(Stopped), files.new_edition(spark, out_dir):
        raise Stopped
    assert files.find_latest_version(spark, out_dir) == first_version


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_files_materialized_within_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(outer_df).inputFiles()
    assert (
        not any(files.exists(spark, file) for file in scoped_files)
        and outer_df.count() == 3
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_run_concurrently_completes_remaining_jobs_after_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 1, 2])
    assert sorted(results) == [3, 6]
