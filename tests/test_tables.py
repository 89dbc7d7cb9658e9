from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallyhouse.schemas import BALANCES, CURRENCIES, RUN_LOG
from tallyhouse.scratch import materialize, release, new_scratch_folder, workspace
from tallyhouse.settings import overridden
from tallyhouse.sources.warehouse import Warehouse
from tests.building import with_runtime_error, write_table
from tests.comparing import assert_rows

FIRST, SECOND, THIRD = (date(2018, 1, day) for day in (1, 2, 3))
EXISTING_ROWS = [(FIRST, 1, 1, 1), (SECOND, 1, 2, 2), (THIRD, 1, None, None)]
NEW_ROWS = [(FIRST, 2, 9, 9)]


@pytest.fixture(params=["written", "attached"])
def table(request, warehouse, frame, tmp_path):
    table = warehouse.table(BALANCES)
    if request.param == "written":
        table.overwrite(frame(BALANCES, EXISTING_ROWS))
    else:
        write_table(tmp_path, "given", BALANCES, EXISTING_ROWS)
        table.attach(tmp_path / "given.parquet")
    return table


def test_overwrite_partitions_clears_empty_partitions_and_preserves_others(
    table, frame
):
    for _ in range(2):
        table.overwrite_partitions(frame(BALANCES, NEW_ROWS), [FIRST, SECOND])
        assert_rows(table.read(), NEW_ROWS + EXISTING_ROWS[2:])
    assert_rows(table.read([SECOND, THIRD]), EXISTING_ROWS[2:])
    assert table.count_by_partition([FIRST, SECOND]) == {FIRST: 1}


def test_overwrite_partitions_rejects_rows_outside_target_partitions(table, frame):
    with pytest.raises(ValueError, match="2018-01-01"):
        table.overwrite_partitions(frame(BALANCES, NEW_ROWS), [SECOND])
    assert_rows(table.read(), EXISTING_ROWS)


def test_failed_write_leaves_rows_and_metadata_unchanged(table, frame):
    with pytest.raises(Exception, match="task lost"):
        table.overwrite(with_runtime_error(frame(BALANCES, NEW_ROWS)), {"batch": 1})
    assert_rows(table.read(), EXISTING_ROWS)
    assert not table.notes


def test_self_overwrite_preserves_snapshot_isolation(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.filter("balance_out = 2"))
    assert_rows(table.read(), EXISTING_ROWS[1:2])
    assert_rows(snapshot_df, EXISTING_ROWS)


def test_appended_rows_and_metadata_are_visible_to_other_readers(
    spark, warehouse, table, frame
):
    existing_reader = Warehouse(spark, warehouse.location).table(BALANCES)
    table.append(frame(BALANCES, NEW_ROWS), {"batch": 4})
    for reader in (
        existing_reader,
        Warehouse(spark, warehouse.location).table(BALANCES),
    ):
        assert_rows(reader.read(), EXISTING_ROWS + NEW_ROWS)
        assert reader.notes == {"batch": 4}


def test_create_tables_preserves_existing_tables(warehouse, table):
    warehouse.create_tables()
    assert_rows(table.read(), EXISTING_ROWS)
    assert warehouse.table(CURRENCIES).exists
    assert warehouse.read(CURRENCIES).dtypes == [
        (field.name, field.type) for field in CURRENCIES.fields
    ]
    with pytest.raises(FileExistsError):
        table.attach(warehouse.location)


def test_commit_fails_after_concurrent_write(spark, warehouse, table, frame):
    staged_write = table.draft(frame(BALANCES, []))
    Warehouse(spark, warehouse.location).table(BALANCES).overwrite(
        frame(BALANCES, NEW_ROWS)
    )
    with pytest.raises(FileExistsError):
        table.publish(staged_write)
    assert_rows(table.read(), NEW_ROWS)


def test_rejects_location_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Warehouse(spark, tmp_path / "books[1]").table(BALANCES)


def test_week_of_balances_is_written_by_one_task_as_one_zstd_file_per_day(
    spark, warehouse, frame
):
    rows = [
        (date(2018, 1, day), account, 5, 5)
        for account in range(3)
        for day in range(1, 8)
    ]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse.table(BALANCES).overwrite(frame(BALANCES, rows))
    assert_rows(warehouse.read(BALANCES), rows)
    files = [
        Path(urlparse(file).path) for file in warehouse.read(BALANCES).inputFiles()
    ]
    task_ids = {file.name.split("-")[1] for file in files}
    assert (len(files), len(task_ids)) == (7, 1)
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_date_filter_uses_partition_pruning(warehouse, frame, capsys):
    warehouse.table(BALANCES).overwrite(frame(BALANCES, EXISTING_ROWS))
    warehouse.read(BALANCES).filter("on_date = '2018-01-02'").explain("formatted")
    assert "PartitionFilters: [isnotnull(on_date" in capsys.readouterr().out


def test_unused_folders_lists_only_overwritten_directories(warehouse, frame):
    table = warehouse.table(BALANCES)
    table.overwrite(frame(BALANCES, EXISTING_ROWS))
    overwritten_dirs = {
        Path(urlparse(file).path).parent for file in table.read([FIRST]).inputFiles()
    }
    table.overwrite_partitions(frame(BALANCES, NEW_ROWS), [FIRST])
    assert {
        Path(urlparse(folder).path) for folder in table.unused_folders()
    } == overwritten_dirs


def test_run_log_records_start_and_final_status(warehouse, frame):
    warehouse.table(RUN_LOG).overwrite(
        frame(RUN_LOG, [(1, None, None, "earlier", "success", 3, None)])
    )
    with warehouse.log.run("good") as run:
        assert_rows(
            warehouse.log.recorded().select("status", "end_time"), [("started", None)]
        )
        run.rows_loaded = 5
    with pytest.raises(KeyError), warehouse.log.daily_runs(
        "bad", [FIRST, SECOND]
    ) as runs:
        runs[0].rows_loaded = 7
        raise KeyError("ключ")

    log_df = warehouse.log.read()
    expected_failures = [
        ("bad", day, "error", 0, "KeyError: 'ключ'") for day in (FIRST, SECOND)
    ]
    assert_rows(
        log_df.select(
            "table_name", "on_date", "status", "rows_loaded", "error_message"
        ),
        [
            ("earlier", None, "success", 3, None),
            ("good", None, "success", 5, None),
            *expected_failures,
        ],
    )
    assert log_df.select("log_id").distinct().count() == 4
    assert log_df.filter("end_time > start_time").count() == 3


def test_new_run_id_exceeds_existing_ids(warehouse, frame):
    warehouse.table(RUN_LOG).overwrite(
        frame(RUN_LOG, [(2**60, None, None, "earlier", "success", 3, None)])
    )
    with warehouse.log.run("later") as run:
        assert run.log_id > 2**60


def test_upserts_apply_by_key_until_partition_is_overwritten(table, frame):
    table.amend(frame(BALANCES, [(FIRST, 1, 5, 5), (SECOND, 1, 6, 6), *NEW_ROWS]))
    table.amend(frame(BALANCES, [(FIRST, 1, None, 7)]))
    upserted_rows = [(FIRST, 1, None, 7), *NEW_ROWS]
    assert_rows(table.read(), [*upserted_rows, (SECOND, 1, 6, 6), EXISTING_ROWS[2]])
    assert_rows(table.read([FIRST]), upserted_rows)
    assert not table.unused_folders()
    table.overwrite_partitions(frame(BALANCES, []), [SECOND])
    assert_rows(table.read(), [*upserted_rows, EXISTING_ROWS[2]])


def test_nested_workspace_releases_intermediates_and_transfers_result_to_parent(spark):
    with workspace(spark):
        with workspace(spark) as keep:
            materialized_dfs = [materialize(spark.range(1)), keep(spark.range(2))]
            intermediate_path, result_path = (
                Path(urlparse(df.inputFiles()[0]).path) for df in materialized_dfs
            )
        assert result_path.exists() and not intermediate_path.exists()
    assert not result_path.exists()


def test_release_deletes_files_only_for_materialized_dataframes(spark):
    materialized_df = materialize(spark.range(5))
    scratch_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
    release(spark.read.parquet(str(scratch_dir)))
    assert scratch_dir.exists()
    release(materialized_df)
    assert not scratch_dir.exists()


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_folder(configured_session, "frame").startswith(
        "hdfs:///shared/frame-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(make_cluster_session({}), "frame")
