from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ratelock import Mart
from ratelock.functions.times import DateRange
from ratelock.mart import latest_rows, store
from ratelock.mart.store import Layout, StoredTable, Table
from ratelock.operators.skew import KeySet
from ratelock.session import temporary_conf_default, run_concurrently
from ratelock.sources.feeds import MissingInputError
from ratelock.sources.files import (
    exists,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from ratelock.sources.literals import create_literal_table
from tests.support import InjectedFailure, inject_failure

DATED = Table(
    "star",
    "dated",
    "id string not null, day date not null, n int",
    key=("id",),
    partition="day",
)
PLAIN = replace(DATED, name="plain", partition=None)
CHANGE_TRACKED = replace(DATED, name="changing", by_changes=True)
parametrize_tables = pytest.mark.parametrize(
    "definition", [DATED, PLAIN], ids=["dated", "plain"]
)


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from (id, day of June, n) tuples."""
    return lambda *values: create_literal_table(
        spark,
        [(key, date(2026, 6, day), n) for key, day, n in values],
        "id string, day date, n int",
    )


def collect_rows(table: StoredTable) -> list[tuple]:
    return sorted((row.id, row.day.day, row.n) for row in table.read().collect())


def list_partition_files(table: StoredTable, day: int) -> list[str]:
    return [
        path for path in table.read().inputFiles() if f"day=2026-06-{day:02}" in path
    ]


def test_replace_dates_overwrites_or_clears_only_partitions_in_range(
    mart, reopen, rows
):
    table = mart.table(DATED)
    table.append(rows(("a", 1, 1), ("b", 2, 1), ("c", 3, 1), ("d", 3, 1)))
    original_files = list_partition_files(table, 1)
    table.replace_dates(
        rows(("c", 3, 2), ("e", 4, 2)), DateRange(date(2026, 6, 2), date(2026, 6, 5))
    )
    assert (
        collect_rows(table)
        == collect_rows(reopen().table(DATED))
        == [("a", 1, 1), ("c", 3, 2), ("e", 4, 2)]
    )
    assert list_partition_files(table, 1) == original_files

    with pytest.raises(Exception, match="lie outside"):
        table.replace_dates(rows(("x", 1, 3)), DateRange.ending(date(2026, 6, 9)))
    assert list_partition_files(table, 1) == original_files


@parametrize_tables
def test_upsert_updates_row_date_and_optionally_keeps_latest_version(
    mart, rows, definition
):
    table = mart.table(definition)
    table.upsert(rows(("a", 1, 5), ("b", 2, 5)))
    table.upsert(rows(("a", 2, 1), ("c", 3, 1)))
    assert collect_rows(table) == [("a", 2, 1), ("b", 2, 5), ("c", 3, 1)]
    table.upsert(rows(("a", 4, 2), ("b", 4, 2)), newest=["n"])
    assert collect_rows(table) == [("a", 4, 2), ("b", 2, 5), ("c", 3, 1)]


@parametrize_tables
def test_insert_missing_preserves_existing_rows(mart, rows, definition):
    table = mart.table(definition)
    table.insert_missing(rows(("a", 1, 1)))
    table.insert_missing(rows(("a", 1, 2), ("b", 1, 2)))
    table.insert_missing(rows())
    assert collect_rows(table) == [("a", 1, 1), ("b", 1, 2)]


@parametrize_tables
def test_null_in_required_column_is_rejected_without_data_loss(mart, rows, definition):
    table = mart.table(definition)
    table.replace(rows(("a", 1, 1)))
    for write in (table.append, table.replace, table.upsert):
        with pytest.raises(Exception, match="id must not be null"):
            write(rows(("b", 1, 2), (None, 2, 2)))
    assert collect_rows(table) == [("a", 1, 1)]
    with pytest.raises(ValueError, match="lack the columns n"):
        table.append(rows().drop("n"))
    table.replace(rows())
    assert collect_rows(table) == []


@parametrize_tables
def test_next_job_recovers_merge_interrupted_during_publish(
    mart, reopen, rows, monkeypatch, definition
):
    table = mart.table(definition)
    table.append(rows(("moves", 1, 1), ("bystander", 2, 1)))
    inject_failure(monkeypatch, StoredTable, "_publish")
    with pytest.raises(InjectedFailure):
        table.upsert(rows(("moves", 2, 2)))
    # Simulate the worst-case failure: the old files are deleted but the new ones are not yet written.
    rows().drop("day").write.parquet(
        table.path + ("/day=2026-06-02" if table.partition else ""), mode="overwrite"
    )

    table = reopen().table(definition)
    table.upsert(rows(("later", 3, 3)))
    assert collect_rows(table) == [
        ("bystander", 2, 1),
        ("later", 3, 3),
        ("moves", 2, 2),
    ]


def test_orphaned_files_from_killed_append_are_not_committed(mart, rows):
    table = mart.table(PLAIN)
    rows(("ghost", 1, 1)).write.parquet(
        f"{table.path}/_temporary/0/task_202601010000_0001_m_000000"
    )
    table.append(rows(("a", 1, 1)))
    assert collect_rows(table) == [("a", 1, 1)]


def test_schema_evolution_adds_columns_without_rewrite_and_rejects_type_changes(
    mart, reopen, rows
):
    table = mart.table(DATED)
    table.append(rows(("old", 1, 1)))
    original_files = list_partition_files(table, 1)
    table.append_wider(rows(("new", 2, 1)).selectExpr("*", "' ☃\\n' AS note"))
    table.add_columns("n int, note string")
    assert list_partition_files(table, 1) == original_files

    evolved_definition = replace(DATED, columns=f"{DATED.columns}, note string")
    for evolved_table in (table, reopen().table(evolved_definition)):
        assert {row.id: row.note for row in evolved_table.read().collect()} == {
            "old": None,
            "new": " ☃\n",
        }
    with pytest.raises(ValueError, match="stored as int and cannot become string"):
        table.add_columns("n string")
    with pytest.raises(ValueError, match="stored as int and cannot become string"):
        reopen().table(replace(DATED, columns="id string, day date, n string"))


def test_reading_missing_table_raises(mart):
    with pytest.raises(MissingInputError, match="no table dated"):
        mart.read(DATED)


def test_duplicate_mart_name_is_rejected(spark, mart, tmp_path):
    mart.table(DATED)
    with pytest.raises(ValueError, match="already belongs"):
        Mart(spark, str(tmp_path / "elsewhere"), mart.name).table(DATED)


def test_mart_path_supports_spaces_and_quotes(spark, tmp_path, rows):
    table = Mart(spark, str(tmp_path / "the desk's mart")).table(DATED)
    table.append(rows(("a", 1, 1)))
    table.upsert(rows(("a", 2, 2)))
    assert collect_rows(table) == [("a", 2, 2)]
    assert [path.name for path in tmp_path.iterdir()] == ["the desk's mart"]


def test_materialize_writes_to_shared_checkpoint_dir(spark, rows):
    file_uri, *_ = materialize(rows(("a", 1, 1))).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(urlparse(file_uri).path).is_relative_to(urlparse(checkpoint_dir).path)


def test_scratch_scope_removes_only_folders_created_within_it(spark, rows):
    outer_df = materialize(rows(("a", 1, 1)))
    with scratch_scope():
        scoped_dirs = [
            create_scratch_folder(spark),
            *run_concurrently(spark, [lambda: create_scratch_folder(spark)]),
        ]
        assert all(exists(spark, folder) for folder in scoped_dirs)
    assert not any(exists(spark, folder) for folder in scoped_dirs)
    assert outer_df.count() == 1


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_conf_persists_until_last_overlapping_context_exits(spark):
    first, second = (
        temporary_conf_default(spark, "ratelock.test.setting", "on") for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("ratelock.test.setting") == "on"
    assert spark.conf.get("ratelock.test.setting", None) is None


def test_bucket_count_is_persisted_and_immutable(spark, mart, reopen):
    mart.store_layout(Layout(n_buckets=3))
    mart.table(DATED)
    assert {
        row.bucket for row in reopen().with_bucket(spark.range(100), "id").collect()
    } == {0, 1, 2}
    with pytest.raises(ValueError, match="cannot take"):
        reopen().store_layout(Layout())


def test_change_log_resolves_to_latest_rows_in_dataframe_and_sql_reads(
    spark, mart, rows
):
    table = mart.table(CHANGE_TRACKED)
    table.put(rows(("a", 1, 1), ("b", 1, 1), ("c", 2, 1)))
    compacted_files = table.compacted.read().inputFiles()
    table.put(
        rows(("a", 3, 2), ("d", 3, 2)),
        replacing=rows(("b", 1, 1), ("c", 1, 1), ("unknown", 1, 1)),
    )
    table.sync(rows(("a", 3, 3), ("b", 4, 3), ("d", 3, 2)))

    assert collect_rows(table) == [("a", 3, 3), ("b", 4, 3), ("d", 3, 2)]
    assert sorted(spark.table(f"{mart.name}_star.changing").collect()) == sorted(
        table.read().collect()
    )
    assert table.compacted.read().inputFiles() == compacted_files
    assert table.changes.read().where("batch_no = 2").count() == 2
    assert table.select(KeySet("n", rows(("any", 1, 1), ("any", 1, 2)))).select(
        "id"
    ).collect() == [("d",)]


@pytest.mark.parametrize("step", [1, 2], ids=["folding in", "clearing"])
def test_compaction_runs_at_size_threshold_and_loses_no_data_on_failure(
    mart, reopen, rows, monkeypatch, step
):
    monkeypatch.setattr(latest_rows, "_MIN_COMPACTED_BYTES", 1)
    mart.table(CHANGE_TRACKED).put(rows(("a", 1, 1), ("b", 2, 1), ("c", 3, 1)))
    inject_failure(monkeypatch, StoredTable, "_publish", step)
    with pytest.raises(InjectedFailure):
        mart.table(CHANGE_TRACKED).put(rows(("a", 3, 2)), replacing=rows(("b", 2, 1)))

    table = reopen().table(CHANGE_TRACKED)
    assert collect_rows(table) == [("a", 3, 2), ("c", 3, 1)]
    table.put(rows(("c", 3, 3)))
    assert (
        collect_rows(table)
        == collect_rows(table.compacted)
        == [("a", 3, 2), ("c", 3, 3)]
    )
    assert table.changes.read().isEmpty()


def test_small_change_files_are_compacted_without_rewriting_base_table(
    mart, rows, monkeypatch
):
    monkeypatch.setattr(store, "_MAX_SMALL_FILES", 2)
    table = mart.table(CHANGE_TRACKED)
    for n in range(4):
        table.put(rows(("a", 1, n)))
    assert (collect_rows(table), collect_rows(table.compacted)) == (
        [("a", 1, 3)],
        [("a", 1, 0)],
    )
    assert len(table.changes.read().inputFiles()) == 1
