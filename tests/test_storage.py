from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from oddsloom import schemas
from oddsloom.sources import scratch
from oddsloom.sources.keyed import KeyedTable
from oddsloom.sources.stages import StageCheckpoints
from oddsloom.sources.tables import read_table
from tests.support import (
    SimulatedCrash,
    assert_rows,
    get_file_mtimes,
    count_scanned_rows,
    stop_before_marker,
)

KEY_VALUE_SCHEMA = schemas.schema_of(k=schemas.STRING, v=schemas.LONG)


def _pairs(spark, *rows):
    return spark.createDataFrame(rows, KEY_VALUE_SCHEMA)


def test_read_table_raises_on_missing_schema_column(spark, tmp_path):
    _pairs(spark, ("a", 1)).write.parquet(str(tmp_path / "t"))
    with pytest.raises(ValueError, match="userId"):
        read_table(spark, str(tmp_path / "t"), schemas.BETS)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    assert materialized_df.count() == 3 and all(
        checkpoint_dir in path for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("max_change_folders", [1, 2, 16])
def test_keyed_table_upserts_and_deletes_all_rows_for_key(
    spark, tmp_path, max_change_folders
):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], max_change_folders
    )
    assert table.read().isEmpty()
    table.merge(_pairs(spark, ("a", 1), ("a", 2), ("b", 1), ("c", 1)))
    table.merge(
        _pairs(spark, ("a", 3), ("d", 1)), deleted=_pairs(spark, ("a", 0), ("b", 0))
    )
    table.merge(_pairs(spark), deleted=_pairs(spark, ("d", 0)))
    table.merge(_pairs(spark, ("b", 4), ("b", 5)))
    assert_rows(table.read(), [("a", 3), ("b", 4), ("b", 5), ("c", 1)])
    assert_rows(table.read(before=2), [("a", 3), ("c", 1), ("d", 1)])
    assert_rows(
        table.read(only=_pairs(spark, ("a", 0), ("d", 0)).select("k")), [("a", 3)]
    )
    assert_rows(table.written_in(1), [("a", 3), ("d", 1)])
    active_files = {*table.read().inputFiles(), *table.read(before=3).inputFiles()}
    assert bool(table.superseded_folders()) == (max_change_folders < 3)
    assert not any(
        folder in path for folder in table.superseded_folders() for path in active_files
    )


def test_keyed_table_ignores_uncommitted_and_replayed_writes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"])
    table.merge(_pairs(spark, ("a", 1)))
    with stop_before_marker("changes"):
        table.merge(_pairs(spark, ("a", 2), ("lost", 2)))
    assert_rows(table.read(), [("a", 1)])
    table.merge(_pairs(spark, ("a", 3)), version=1)
    table.merge(_pairs(spark, ("a", 4)), version=1)
    assert_rows(table.read(), [("a", 3)])


def test_small_merges_avoid_full_table_scan_and_rewrite(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], max_change_folders=2
    )
    table.merge(
        spark.range(400_000, numPartitions=8).selectExpr(
            "format_string('%06d', id) AS k", "id AS v"
        )
    )
    initial_mtimes = get_file_mtimes(tmp_path)
    table.merge(_pairs(spark), deleted=_pairs(spark, ("000007", 0)))
    for value in range(3):
        table.merge(_pairs(spark, ("399999", value)), note={"value": value})
    result = table.read(
        only=_pairs(spark, ("000007", 0), ("000008", 0), ("399999", 0)).select("k")
    )
    assert_rows(result, [("000008", 8), ("399999", 2)])
    assert count_scanned_rows(result) < 50_000 and (
        table.note(),
        table.note(before=4),
    ) == ({"value": 2}, {"value": 1})

    superseded = table.superseded_folders()
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"]).expire()
    assert superseded and table.superseded_folders() == superseded
    table.expire()
    assert (
        not table.superseded_folders()
        and initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    )
    assert table.read().count() == table.read(before=4).count() == 399_999


def test_scanned_rows_scale_with_number_of_lookup_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"])
    num_rows = 8_000_000
    table.merge(
        spark.range(num_rows, numPartitions=8).selectExpr("string(id) AS k", "id AS v")
    )
    for num_keys in (8, 80, 160, 400):
        result = table.read(
            only=spark.range(0, num_rows, num_rows // num_keys).selectExpr(
                "string(id) AS k"
            )
        )
        assert (
            result.count() == num_keys
            and count_scanned_rows(result) < num_keys * num_rows / 900
        )
    assert (
        table.read(
            only=spark.range(0, num_rows, 16).selectExpr("string(id) AS k")
        ).count()
        == num_rows // 16
    )


def test_working_tables_are_deleted_on_context_exit(spark):
    with scratch.working_tables(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        retained_df = scratch.materialize(temp_df)
        temp_paths = temp_df.inputFiles()
    assert retained_df.count() == 3 and not any(
        Path(path.removeprefix("file://")).exists() for path in temp_paths
    )


def test_stages_are_recomputed_only_if_incomplete_or_stale(spark, tmp_path):
    path = str(tmp_path / "stage")
    stages = StageCheckpoints(spark).depending_on("input")

    def crash_mid_write() -> None:
        Path(path).mkdir()
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        stages.run(path, crash_mid_write)
    assert stages.table(path, lambda: spark.range(1)).count() == 1
    assert stages.table(path, lambda: spark.range(2)).count() == 1
    assert stages.depending_on("more").table(path, lambda: spark.range(3)).count() == 3
    assert stages.table(path, lambda: spark.range(4)).count() == 4
