"""Tests for season stores, snapshots, named tables and merged tables, including failure recovery."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import get_file_mtimes, collect_sorted_rows
from yardline.operators import joins
from yardline.session import get_checkpoint_dir
from yardline.sources import merged
from yardline.sources.merged import MergedTable
from yardline.sources.paths import StoragePath
from yardline.sources.tables import TableExistsError
from yardline.sources.workspace import Workspace

SCORES_SCHEMA = "player STRING, season INT, points BIGINT"


@pytest.fixture
def old(frame):
    return frame(
        SCORES_SCHEMA, ("a", 2020, 1), ("a", 2021, 2), ("b", 2021, 3), ("a", 2022, 4)
    )


@pytest.fixture
def new(frame):
    return frame(SCORES_SCHEMA, ("a", 2020, 10), ("a", 2021, 20))


@pytest.fixture
def store(workspace):
    return workspace.season_store("scores")


def test_only_missing_seasons_are_loaded(store, old, new, tmp_path):
    assert store.load(old, [2020]) == [2020]
    mtimes_before = get_file_mtimes(tmp_path / "seasons/scores/season=2020")
    assert store.load(new, [2020, 2021]) == [2021]
    assert store.load(new, [2020, 2021]) == []
    assert get_file_mtimes(tmp_path / "seasons/scores/season=2020") == mtimes_before
    assert collect_sorted_rows(store.read(schema=old.schema)) == [
        ("a", 2020, 1),
        ("a", 2021, 20),
    ]


def test_read_scans_only_requested_partitions(store, old):
    store.load(old, [2020, 2021, 2022])
    df = store.read([2021, 1999], old.schema)
    assert {path.split("/")[-2] for path in df.inputFiles()} == {"season=2021"}
    assert collect_sorted_rows(df) == [("a", 2021, 2), ("b", 2021, 3)]


def test_forced_load_overwrites_partitions_and_clears_empty_seasons(
    spark, store, old, new
):
    store.load(old, [2020, 2021, 2022])
    assert store.load(new, [2021, 2022], force=True) == [2021, 2022]
    assert store.finished() == {2020, 2021, 2022}
    assert collect_sorted_rows(spark.read.parquet(str(store.root)), *old.columns) == [
        ("a", 2020, 1),
        ("a", 2021, 20),
    ]


def test_empty_season_is_marked_as_loaded(store, old, new):
    store.load(new, [2022])
    assert store.load(old, [2022]) == []
    assert store.read([2022], old.schema).collect() == []


def test_partially_written_season_is_ignored_and_reloaded(store, old, new):
    old.filter("season = 2021").drop("season").write.parquet(str(store.folder(2021)))
    assert store.read([2021], old.schema).collect() == []
    with pytest.raises(FileNotFoundError):
        store.read([2021])
    assert store.load(new, [2021]) == [2021]
    assert collect_sorted_rows(store.read([2021], old.schema)) == [("a", 2021, 20)]


def inject_season_failure(season, rows):
    return rows.repartition(2).withColumn(
        "points", F.expr(f"IF(season = {season}, raise_error('stop'), points)")
    )


def test_retry_loads_only_failed_season(store, old):
    with pytest.raises(PySparkException):
        store.load(inject_season_failure(2021, old), [2020, 2021, 2022])
    assert store.finished() == {2020, 2022}
    assert store.load(old, [2020, 2021, 2022]) == [2021]
    assert collect_sorted_rows(store.read(schema=old.schema)) == collect_sorted_rows(
        old
    )


def test_failed_forced_load_preserves_existing_rows(store, old, new):
    store.load(old, [2020, 2021, 2022])
    with pytest.raises(PySparkException):
        store.load(
            inject_season_failure(2021, new),
            [2020, 2021],
            force=True,
            seasons_per_write=2,
        )
    assert collect_sorted_rows(store.read(schema=old.schema)) == collect_sorted_rows(
        old
    )
    with pytest.raises(PySparkException):
        store.load(inject_season_failure(2021, new), [2020, 2021], force=True)
    assert collect_sorted_rows(store.read(schema=old.schema)) == [
        ("a", 2020, 10),
        *collect_sorted_rows(old)[1:],
    ]


def test_seasons_with_different_schemas_are_unioned_by_name(store, frame):
    store.load(frame("season INT, a INT, b INT", (2020, 1, 2)), [2020])
    store.load(frame("c INT, a INT, season INT", (5, 4, 2021)), [2021])
    assert collect_sorted_rows(store.read(), "season", "a", "b", "c") == [
        (2020, 1, 2, None),
        (2021, 4, None, 5),
    ]


def test_snapshot_is_rebuilt_only_if_incomplete_or_forced(
    workspace, old, new, tmp_path
):
    new.write.parquet(str(tmp_path / "snapshots/scores/a"))
    assert collect_sorted_rows(
        workspace.snapshot("scores", old)
    ) == collect_sorted_rows(old)
    assert collect_sorted_rows(
        workspace.snapshot("scores", new)
    ) == collect_sorted_rows(old)
    assert collect_sorted_rows(
        workspace.snapshot("scores", new, force=True)
    ) == collect_sorted_rows(new)


def test_failed_overwrite_preserves_existing_table_snapshot_and_report(
    workspace, old, new
):
    write_read_pairs = [
        (lambda rows: workspace.tables.write(rows, "scores"), workspace.tables.read),
        (
            lambda rows: workspace.snapshot("scores", rows, force=True),
            workspace.read_snapshot,
        ),
        (lambda rows: workspace.write_report("scores", rows), workspace.read_report),
    ]
    for overwrite, read in write_read_pairs:
        overwrite(old)
        with pytest.raises(PySparkException):
            overwrite(inject_season_failure(2021, new))
        assert collect_sorted_rows(read("scores")) == collect_sorted_rows(old)
        overwrite(read("scores").filter("player = 'b'"))
        assert collect_sorted_rows(read("scores")) == [("b", 2021, 3)]


def test_workspace_without_database_does_not_modify_catalog(spark, old):
    catalog_before = spark.catalog.listDatabases(), spark.catalog.listTables()
    Workspace.fresh(spark).tables.write(old, "scores")
    assert (spark.catalog.listDatabases(), spark.catalog.listTables()) == catalog_before


def test_named_table_write_modes(workspace, old, new):
    tables = workspace.tables
    assert tables.write(old, "scores", "fail").count() == 4
    appended = tables.write(
        new.select("points", "player", "season"), "scores", "append"
    )
    assert collect_sorted_rows(appended) == collect_sorted_rows(old.union(new))
    with pytest.raises(TableExistsError):
        tables.write(old, "scores", "fail")
    with pytest.raises(ValueError, match="Unknown write mode"):
        tables.write(old, "scores", "upsert")
    with pytest.raises(ValueError, match="has the columns"):
        tables.write(old.drop("points"), "scores", "append")
    assert tables.read("scores").count() == 6
    assert collect_sorted_rows(tables.write(new.select("points"), "scores")) == [
        (10,),
        (20,),
    ]


def test_unregistered_table_is_discovered_from_storage(spark, workspace, old, tmp_path):
    workspace.tables.write(old, "scores")
    reopened = Workspace(spark, str(tmp_path), database="reopened")
    assert (
        collect_sorted_rows(reopened.tables.read("scores"))
        == collect_sorted_rows(spark.sql("FROM reopened.scores"))
        == collect_sorted_rows(old)
    )
    with pytest.raises(FileNotFoundError, match="run the job that builds it"):
        reopened.tables.read("absent")


def test_reader_sees_table_overwritten_by_another_workspace(spark, old, new, tmp_path):
    root = str(tmp_path / "Zoë's folder: 100%")
    writer = Workspace(spark, root)
    reader = Workspace(spark, root, database="second_reader")
    for df in (old, new):
        writer.season_store("scores").load(df, [2020, 2021, 2022], force=True)
        writer.tables.write(
            writer.season_store("scores").read(schema=df.schema), "scores"
        )
        assert collect_sorted_rows(reader.tables.read("scores")) == collect_sorted_rows(
            df
        )


def test_cluster_requires_checkpoint_dir():
    def mock_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_checkpoint_dir(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({}))


def sum_points(rows):
    return rows.groupBy("player", "season").agg(F.sum("points").alias("points"))


EXPECTED_MERGED_ROWS = [
    ("a", 2020, 11),
    ("a", 2021, 22),
    ("a", 2022, 4),
    ("b", 2021, 3),
]


@pytest.fixture
def totals(workspace, old):
    table = MergedTable(
        workspace.merged_folder("totals"),
        old.schema,
        ["player", "season"],
        sum_points,
        "season",
    )
    assert table.read().collect() == []
    table.merge(old, 0)
    return table


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_merge_does_not_rewrite_existing_files(
    totals, new, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    base_dir = tmp_path / "merged/totals/part0"
    mtimes_before = get_file_mtimes(base_dir)
    totals.merge(new, 1)
    assert collect_sorted_rows(totals.read()) == EXPECTED_MERGED_ROWS
    assert mtimes_before and get_file_mtimes(base_dir) == mtimes_before


def test_replayed_and_empty_batches_are_no_ops(totals, new):
    for batch, batch_id in [(new, 1), (new, 1), (new.limit(0), 2)]:
        totals.merge(batch, batch_id)
    assert collect_sorted_rows(totals.read()) == EXPECTED_MERGED_ROWS


@pytest.mark.parametrize("last_step", ["touch", "rename"])
def test_merge_applies_exactly_once_after_failure_before_or_after_write(
    totals, new, monkeypatch, last_step
):
    def raise_os_error(*paths):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoragePath, last_step, raise_os_error)
        totals.merge(new, 1)
    totals.merge(new, 1)
    assert collect_sorted_rows(totals.read()) == EXPECTED_MERGED_ROWS


def test_failed_initial_merge_leaves_table_empty(workspace, old, new, monkeypatch):
    def raise_os_error(*paths):
        raise OSError("stopped")

    table = MergedTable(
        workspace.merged_folder("totals"),
        old.schema,
        ["player", "season"],
        sum_points,
        "season",
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoragePath, "touch", raise_os_error)
        table.merge(old)
    assert table.read().collect() == []
    table.merge(new)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(new)


def test_merges_into_externally_written_table(workspace, old, new):
    root = workspace.merged_folder("totals")
    old.write.partitionBy("season").parquet(str(root / "table"))
    table = MergedTable(root, old.schema, ["player", "season"], sum_points, "season")
    table.merge(new)
    assert collect_sorted_rows(table.read()) == EXPECTED_MERGED_ROWS


def test_small_deltas_are_compacted_without_rewriting_large_base(
    spark, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged, "MAX_DELTAS", 2)
    df = spark.range(200_000).selectExpr(
        "string(id) AS player", "2020 AS season", "1L AS points"
    )
    table = MergedTable(
        workspace.merged_folder("sums"), df.schema, ["player", "season"], sum_points
    )
    table.merge(df)
    base_mtimes = get_file_mtimes(tmp_path / "merged/sums/part0")
    for batch_id in (1, 2, 3, 1, 3):
        table.merge(df.limit(100), batch_id)
    assert get_file_mtimes(tmp_path / "merged/sums/part0") == base_mtimes
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2
    assert collect_sorted_rows(table.read().groupBy("points").count()) == [
        (1, 199_900),
        (4, 100),
    ]
    for _ in range(2):
        table.merge(df)
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 1
    assert collect_sorted_rows(table.read().groupBy("points").count()) == [
        (3, 199_900),
        (6, 100),
    ]
