"""Warehouse releases are published atomically, and publishing never deletes previously published data."""

from pathlib import Path

import pytest

from authpulse.scaling.scratch import create_scratch_folder, scratch_scope
from authpulse.sources import warehouse as warehouses
from authpulse.sources.keyed import KeyedTable
from authpulse.sources.tables import create_small_dataframe


def test_failed_release_is_invisible_to_readers_and_can_be_retried(spark, warehouse):
    warehouse.publish("numbers", spark.range(1))
    with pytest.raises(ConnectionError), warehouse.release() as release:
        release.replace("numbers", spark.range(2))
        assert (release.read("numbers").count(), warehouse.read("numbers").count()) == (
            2,
            1,
        )
        raise ConnectionError
    assert warehouse.read("numbers").count() == 1
    assert warehouse.publish("numbers", spark.range(2)).count() == 2


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, warehouse):
    snapshot_df = warehouse.publish("numbers", spark.range(3))
    old_folders = warehouse.snapshot().folders("numbers")
    warehouse.publish("numbers", spark.range(5))
    assert snapshot_df.count() == 3
    assert warehouse.superseded_folders() == old_folders


def test_concurrent_writer_fails_instead_of_overwriting_earlier_commit(warehouse):
    with pytest.raises(FileExistsError), warehouse.release() as slow_release:
        slow_release.notes["writer"] = "slower"
        with warehouse.release() as fast_release:
            fast_release.notes["writer"] = "faster"
    assert warehouse.snapshot().notes == {"writer": "faster"}


def test_snapshot_finds_latest_release_for_any_release_count(warehouse):
    for release_number in range(10):
        assert warehouse.snapshot().number == release_number
        with warehouse.release():
            pass


def test_unpublished_table_error_lists_available_tables(spark, warehouse):
    warehouse.publish("numbers", spark.range(1))
    with pytest.raises(FileNotFoundError, match=r"'letters' is not published.*numbers"):
        warehouse.read("letters")


def test_appended_folders_are_compacted_without_data_loss(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouses, "MERGED_AT_ONCE", 2)
    folder_counts = []
    for i in range(5):
        with warehouse.release() as release:
            release.append("numbers", spark.range(i, i + 1))
        folder_counts.append(len(release.folders("numbers")))
    assert folder_counts == [1, 1, 2, 1, 2]
    assert sorted(row.id for row in warehouse.read("numbers").collect()) == list(
        range(5)
    )


def test_keyed_table_keeps_current_rows_and_rewrites_only_changed_key_ranges(
    spark, warehouse
):
    prices = KeyedTable("prices", "key", range_digits=1)

    def apply_changes(**changes: int | None) -> set[str]:
        changes_df = create_small_dataframe(
            spark, changes.items(), "key string, price int"
        )
        with warehouse.release() as release:
            prices.put(release, changes_df, changes_df.dropna())
        return set(release.folders("prices"))

    old_folders = apply_changes(a1=1, a2=2, b1=3, c1=4)
    new_folders = apply_changes(a1=5, a3=6, c1=None)
    assert (len(old_folders), len(new_folders), len(old_folders & new_folders)) == (
        3,
        2,
        1,
    )
    warehouse.snapshot().create_views()
    assert sorted(map(tuple, spark.table("prices").collect())) == [
        ("a1", 5),
        ("a2", 2),
        ("a3", 6),
        ("b1", 3),
    ]
    matched_df = prices.rows_of(
        warehouse.snapshot(), create_small_dataframe(spark, [("a2",)], "key string")
    )
    assert matched_df.collect() == [("a2", 2)] and len(matched_df.inputFiles()) == 1


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_its_own_folders(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    unscoped_folder = Path(create_scratch_folder(session))
    with scratch_scope():
        assert Path(create_scratch_folder(session)).parent == tmp_path
    assert list(tmp_path.glob("authpulse-*")) == [unscoped_folder]


@pytest.mark.parametrize("partitions", [3, 40])
def test_partitioned_write_preserves_all_rows_without_sorting(
    spark, tmp_path, partitions
):
    session = spark.newSession()
    df = session.range(0, 200, 1, 1).selectExpr(
        "id", f"nullif(id % {partitions}, 0) AS part"
    )
    with warehouses.Warehouse(
        session, str(tmp_path / "warehouse")
    ).release() as release:
        release.replace("numbers", df, "part")
    assert sorted(release.read("numbers").collect()) == df.collect()
    assert len(release.folders("numbers")) == partitions

    session.read.parquet(
        str(Path(release.folders("numbers")[0]).parent)
    ).createTempView("numbers")
    plan = (
        session.sql("EXPLAIN INSERT INTO numbers SELECT id, id % 3 FROM range(9)")
        .first()
        .plan
    )
    assert "WriteFiles" in plan and "Sort " not in plan
