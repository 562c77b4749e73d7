"""Tests for table publishing and job scratch directories."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, coalesce, col, current_timestamp, lit

from fluvane.operators.changes import deleted_rows
from fluvane.session import (
    configured,
    materialize,
    create_scratch_dir,
    run_concurrently,
)
from fluvane.sources import periods
from fluvane.sources.files import Files
from fluvane.sources.warehouse import Warehouse
from tests.support import SimulatedCrash, failing_publish, make_df, values

SCHEMA = "year int, week int, value string"


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, SCHEMA, records)


@pytest.fixture
def reopen(warehouse):
    return lambda: warehouse.table("layer", "name")


@pytest.fixture
def weekly(warehouse):
    def week_partition_key():
        return coalesce(col("year") * 100 + col("week"), lit(0))

    return lambda: warehouse.table("layer", "name", SCHEMA, week_partition_key)


def test_missing_table_reads_as_empty_only_with_schema(warehouse, reopen):
    assert warehouse.table("layer", "name", SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        reopen().read()


def test_append_and_replace_preserve_reader_snapshots(rows, reopen):
    reopen().append(rows((2025, 1, "a")))
    reopen().append(rows((2025, 2, "b")))
    snapshot_df = reopen().read()
    assert reopen().replace(snapshot_df.filter("week = 2"))["rows"] == 1
    assert (values(snapshot_df, "value"), values(reopen().read(), "value")) == (
        ["a", "b"],
        ["b"],
    )


def test_empty_append_creates_missing_table_and_is_otherwise_noop(rows, reopen):
    for _ in range(2):
        reopen().append(rows())
    assert [path.name for path in Path(reopen().path).iterdir()] == ["00000001"]


def test_table_metadata_is_computed_on_write_and_carried_forward(rows, reopen):
    reopen().append(
        rows((2025, 7, "a")), {"last_week": F.max("week"), "source": "test"}
    )
    reopen().replace(rows(), {"last_week": F.max("week")})
    assert reopen().notes == {"last_week": 7, "source": "test"}


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, rows, reopen):
    reopen().replace(rows((2025, 1, "kept")))
    with pytest.raises(PySparkException):
        reopen().replace(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    table = reopen()
    with pytest.raises(SimulatedCrash), failing_publish("name"):
        table.replace(spark.range(3), {"read_until": 3})
    for handle in (table, reopen()):
        assert (values(handle.read()), handle.notes) == ([(2025, 1, "kept")], {})


def test_conflicting_concurrent_write_is_rejected(rows, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append(rows((2025, 1, "first")))
    with pytest.raises(FileExistsError):
        second_writer.append(rows((2025, 1, "second")))
    assert values(reopen().read(), "value") == ["first"]


def test_overwrites_and_reads_touch_only_selected_partitions(rows, weekly):
    untouched_rows = (2024, 1, "old year"), (None, 1, "undated")
    weekly().append(rows(*untouched_rows, (2025, 1, "a"), (2025, 2, "b")))
    weekly().replace(rows((2025, 2, "b2"), (2025, 3, "c")), periods=[202502])
    write_metrics = weekly().replace(rows((2025, 3, "c2")), periods=[202501, 202503])
    assert write_metrics["rows"] == 1
    assert values(weekly().read(), "value") == ["b2", "c2", "old year", "undated"]
    assert values(weekly().read_since(202502), "value") == ["b2", "c2"]
    assert values(weekly().read([202503]), "value") == ["c2"]
    (input_file,) = weekly().read([202503]).inputFiles()
    assert "/00000003/rewritten/period=202503/" in input_file
    assert [path.partition("/name/")[2] for path in weekly().unused_folders()] == [
        "00000001/appended/period=202501",
        "00000001/appended/period=202502",
        "00000002/rewritten/period=202503",
    ]


def test_external_files_support_period_filter_but_not_partition_overwrite(
    rows, weekly, tmp_path
):
    rows((2025, 1, "a"), (2025, 2, "b")).write.parquet(str(tmp_path / "stored"))
    weekly().adopt(str(tmp_path / "stored"))
    assert values(weekly().read([202502]), "value") == ["b"]
    with pytest.raises(ValueError):
        weekly().replace(rows(), periods=[202502])


def test_out_of_range_weeks_are_clamped_to_boundary_partitions(spark):
    invalid_df = spark.range(-5000, 5000).selectExpr(
        "int(id * 9999) epi_year", "int(id % 99) epi_week"
    )
    assert values(invalid_df.select(periods.epi_week()).distinct()) == [
        (200000,),
        (209954,),
    ]


def test_change_log_reads_from_any_version_and_excludes_interrupted_writes(
    spark, warehouse
):
    def open_table():
        return warehouse.table("layer", "name", "id bigint")

    def retain_matching_rows(condition):
        existing_df = open_table().read()
        open_table().replace(
            existing_df.filter(condition), changes=partial(deleted_rows, existing_df)
        )

    open_table().append(spark.range(2))
    with pytest.raises(SimulatedCrash), failing_publish("name"):
        retain_matching_rows("false")
    retain_matching_rows("id = 1")
    open_table().replace(open_table().read())
    open_table().append(spark.range(5, 6))
    select_exprs = ("version", "change", "id", "before.id AS old_id")
    expected_changes = [(2, "delete", None, 0), (4, "insert", 5, None)]
    assert (
        values(open_table().read_changes().selectExpr(*select_exprs))[2:]
        == expected_changes
    )
    assert (
        values(open_table().read_changes(after=1).selectExpr(*select_exprs))
        == expected_changes
    )
    assert values(open_table().read_changes(after=4).selectExpr(*select_exprs)) == []


def test_newer_data_is_never_listed_as_unused(rows, reopen):
    stale_handle = reopen()
    stale_handle.append(rows((2025, 1, "a")))
    reopen().append(rows((2025, 2, "b")))
    assert stale_handle.unused_folders() == []


def test_external_files_are_read_in_place_and_never_modified(warehouse, rows, tmp_path):
    source_dir = tmp_path / "stored"
    rows((2025, 1, "a")).drop("value").write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    table = warehouse.table("layer", "name", SCHEMA)
    table.adopt(str(source_dir))
    table.append(rows((2025, 2, "b")))
    assert values(table.read()) == [(2025, 1, None), (2025, 2, "b")]
    assert values(table.read_written(), "value") == ["b"]
    table.replace(rows())
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


def test_dry_run_counts_rows_without_writing(spark, rows, tmp_path):
    table = Warehouse(spark, str(tmp_path / "dry"), dry_run=True).table("layer", "name")
    assert table.append(rows((2025, 1, "a")))["rows"] == 1
    assert not (tmp_path / "dry").exists()


def test_tables_can_be_queried_by_layer_and_name(spark, warehouse, rows, reopen):
    reopen().append(rows((2025, 1, "a")))
    warehouse.register_views()
    assert warehouse.contents() == [("layer", "name")]
    assert values(spark.sql("SELECT value FROM layer_name")) == [("a",)]


def test_filesystem_deletes_only_temp_dirs_it_created(spark, tmp_path):
    fs = Files(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        fs.make_temporary(str(tmp_path))
    with pytest.raises(KeyError):
        fs.discard_temporary(str(tmp_path))
    assert tmp_path.exists()


def test_scratch_dir_is_created_under_checkpoint_dir(spark, tmp_path):
    session = Mock(
        sparkContext=spark.sparkContext, conf={"spark.checkpoint.dir": str(tmp_path)}
    )
    assert Path(create_scratch_dir(session)).parent == tmp_path


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = Mock(master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(Mock(sparkContext=context, conf={}))


def test_materialized_dataframe_is_not_recomputed(spark):
    with configured(spark, {"spark.sql.session.timeZone": "UTC"}):
        materialized_df = materialize(
            spark.range(3).withColumn("at", current_timestamp())
        )
        assert values(materialized_df) == values(materialized_df)


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
