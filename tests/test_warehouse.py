from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchmill.session import SCALING_CONFIG
from matchmill.sources.folders import Folder
from matchmill.sources.scratch import get_scratch_root
from matchmill.sources.warehouse import (
    ConcurrentModificationError,
    Warehouse,
    open_output,
    open_working_copy,
)
from tests.builders import write_landing_file, write_tables
from tests.compare import assert_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, write_tables(tmp_path / "data", players=[("a",), ("a",)]))


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.folder.location)


def plainly(folder):
    return sorted(pq.read_table(folder / "players.parquet")["puuid"].to_pylist())


def test_replaces_table_in_place_from_query_on_same_table(warehouse, tmp_path):
    warehouse.replace({"players": warehouse.read("players").distinct()})
    assert plainly(tmp_path / "data") == ["a"]
    write_landing_file(tmp_path / "data", "players", [("late",)])
    assert_rows(reopen_warehouse(warehouse).read("players"), [("a",), ("late",)])


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse, tmp_path):
    failing_df = spark.range(9).select(
        F.when(F.col("id") == 5, F.raise_error("disk full")).otherwise(1).alias("x")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(
            {"players": warehouse.read("players").limit(0), "other": failing_df}
        )
    assert plainly(tmp_path / "data") == ["a", "a"]
    assert not reopen_warehouse(warehouse).has("other")


def test_crash_between_renames_loses_no_data(spark, warehouse, tmp_path, monkeypatch):
    def move_then_crash(*args, original_move=Folder.move):
        original_move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_then_crash)
        warehouse.replace({"players": warehouse.read("players").distinct()})
    assert reopen_warehouse(warehouse).read("players").count() == 2
    open_output(spark, warehouse.folder.location)
    assert plainly(tmp_path / "data") == ["a", "a"]


def test_replace_backs_up_data_not_written_by_current_job(spark, warehouse, tmp_path):
    for puuid in "bcd":
        warehouse.replace({"players": spark.sql(f"SELECT '{puuid}' AS puuid")})
    write_landing_file(tmp_path / "data", "players", [("foreign",)])
    warehouse.replace({"players": spark.sql("SELECT 'e' AS puuid")})
    reopen_warehouse(warehouse).replace({"players": spark.sql("SELECT 'f' AS puuid")})
    assert list(map(plainly, sorted(tmp_path.glob("data/_replaced/*")))) == [
        ["a", "a"],
        ["d", "foreign"],
        ["e"],
    ]


def test_append_preserves_existing_rows_and_validates_columns(
    spark, warehouse, tmp_path
):
    for puuid in "bc":
        warehouse.append({"players": spark.sql(f"SELECT '{puuid}' AS puuid")})
    assert plainly(tmp_path / "data") == ["a", "a", "b", "c"]
    with pytest.raises(ValueError, match="columns"):
        warehouse.append({"players": spark.range(1)})


def test_concurrent_write_aborts_replace_and_invalidates_markers(warehouse, tmp_path):
    warehouse.replace(warehouse.read_all(["players"]))
    warehouse.mark("players", "checked")
    assert reopen_warehouse(warehouse).is_marked("players", "checked")
    deduplicated_df = warehouse.read("players").distinct()
    write_landing_file(tmp_path / "data", "players", [("late",)])
    with pytest.raises(ConcurrentModificationError, match="players"):
        warehouse.replace({"players": deduplicated_df})
    assert plainly(tmp_path / "data") == ["a", "a", "late"]
    assert not warehouse.is_marked("players", "checked")


def test_rejects_in_place_parquet_copy_that_would_shadow_csv_table(spark, tmp_path):
    (tmp_path / "players.csv").write_text("puuid\na\n")
    with pytest.raises(ValueError, match="in place"):
        open_working_copy(Warehouse(spark, tmp_path), str(tmp_path), ["players"])


def test_applies_scaling_config_without_overriding_session_settings(spark, tmp_path):
    session = spark.newSession()
    overrides = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "7"}
    session.conf.set(*next(iter(overrides.items())))
    Warehouse(session, tmp_path)
    assert {
        key: session.conf.get(key) for key in SCALING_CONFIG
    } == SCALING_CONFIG | overrides


def test_working_copy_does_not_modify_source(warehouse, tmp_path):
    working_copy = open_working_copy(warehouse, str(tmp_path / "copy"), ["players"])
    working_copy.replace({"players": working_copy.read("players").distinct()})
    assert (
        open_working_copy(warehouse, str(tmp_path / "copy"), ["players"])
        .read("players")
        .count()
        == 1
    )
    assert [path.name for path in (tmp_path / "data").iterdir()] == ["players.parquet"]


def test_scratch_root_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir", "matchmill-") in get_scratch_root(
        spark
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
