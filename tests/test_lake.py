"""Tests for lake table round trips and recovery from interrupted writes."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit, md5, sha2

from chatmere.records import BOOLEAN, LONG, STRING
from chatmere.scratch import tidying_up
from chatmere.session import scoped_settings
from chatmere.sinks.lake import (
    TOMBSTONE_COL,
    Lake,
    LakeTable,
    SchemaMismatchError,
    TableSpec,
)
from chatmere.sinks.merge import (
    CLEANUP_INTERVAL_BATCHES,
    append_versions,
    drop_old_versions,
    merge,
    upsert,
)
from chatmere.sinks.writing import MIB
from tests.comparing import assert_same_rows, list_data_files
from tests.failures import failing
from tests.made_up import EDGE_CASE_IDS, LONG_IDS
from tests.measuring import rows_moved

SPEC = TableSpec(
    "things",
    {"part": STRING, "id": STRING, "n": LONG},
    partition_by=("part",),
    key=("id",),
)


@pytest.fixture
def table(lake):
    return lake.table(SPEC).ensure()


@pytest.fixture
def things(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "part string, id string, n long"
    )


def test_partition_values_round_trip_and_partitions_can_be_cleared(table, things):
    values = [
        *EDGE_CASE_IDS,
        None,
        "~",
        " ",
        "..",
        "null",
        "${env:HOME}",
        "a\\b+*",
        "é😂\0\n",
    ]
    values += [
        *LONG_IDS,
        "7" * 250,
        "7" * 251,
        "*" * 83,
        "*" * 84,
        "漢" * 16,
        "漢" * 17,
        "~~" + "0" * 64,
    ]
    rows = [(part, "a", 1) for part in values]
    table.append(things(*rows, ("stays", "b", 2)))
    assert_same_rows(table.read(), [*rows, ("stays", "b", 2)])

    table.rewrite_partitions(things(*rows), things())
    assert_same_rows(table.read(), [("stays", "b", 2)])
    assert len(list_data_files(table)) == 1


def test_rejects_mismatched_table_spec_and_dataframe_schema(lake, table, things):
    wider_spec = replace(SPEC, columns=SPEC.columns | {"extra": STRING})
    for mismatched_spec in (wider_spec, replace(SPEC, partition_by=("id",))):
        with pytest.raises(SchemaMismatchError):
            lake.table(mismatched_spec).ensure()
    for mismatched_df in (things().drop("n"), things().withColumn("n", lit("1"))):
        with pytest.raises(SchemaMismatchError):
            table.append(mismatched_df)


def test_recreating_catalog_entry_recovers_stored_rows(spark, lake, table, things):
    table.append(things(("007", "a", 1), ("", "b", 2), (None, "c", 3)))
    spark.sql(f"DROP TABLE {table.name}")
    with pytest.raises(SchemaMismatchError):
        lake.table(replace(SPEC, columns={"part": STRING, "id": STRING})).ensure()
    assert_same_rows(
        lake.table(SPEC).ensure().read(),
        [("007", "a", 1), ("", "b", 2), (None, "c", 3)],
    )


def test_existing_table_uses_catalog_location(spark, lake, things):
    original = replace(lake, root=f"{lake.root} with a space").table(SPEC).ensure()
    original.append(things(("x", "a", 1)))
    lake.table(SPEC).ensure().append_new(things(("x", "a", 1), ("x", "b", 2)), SPEC.key)
    assert_same_rows(original.read(), [("x", "a", 1), ("x", "b", 2)])


def test_cleanup_removes_only_temporary_lakes(spark, table, things):
    with tidying_up():
        temp_table = Lake.temporary(spark).table(SPEC).ensure()
        for target in (temp_table, table):
            target.append(things(("x", "a", 1)))
    assert not temp_table.exists() and not list_data_files(temp_table)
    assert_same_rows(table.read(), [("x", "a", 1)])


def test_lookups_filter_by_partition_and_value_range(table, things):
    rows = [("", "a", 1), ("", "b", 9), (None, "c", 2), ("x", "d", 1)]
    table.append(things(*rows))
    probe_df = things(("", "z", 1), (None, "z", 2))
    assert_same_rows(table.read_near(probe_df, span="n"), [rows[0], rows[2]])
    assert_same_rows(table.read_near(things()), [])
    assert_same_rows(table.read_partitions(probe_df), rows[:3])


def test_lookups_prune_with_many_partition_values(spark, table, things):
    table.append(things(("12344", "a", 1), ("12345", "b", 1), (LONG_IDS[0], "c", 1)))
    probe_df = (
        spark.range(0, 60_000, 2)
        .selectExpr("string(id) AS part")
        .union(things((LONG_IDS[0], "", 0)).select("part"))
    )
    assert_same_rows(table.read_near(probe_df).select("id"), [("a",), ("c",)])


def test_partition_filter_prunes_other_partitions(spark, table, things, tmp_path):
    table.append(things(("x", "a", 1), ("é", "b", 1), ("z", "c", 1)))
    with rows_moved(spark, tmp_path) as metrics:
        assert_same_rows(table.read().filter("part = 'é'"), [("é", "b", 1)])
    assert metrics.read == 1


def test_legacy_table_accepts_long_partition_values(spark, lake, things):
    table = lake.table(SPEC).ensure()
    spark.sql(f"DROP TABLE {table.name}")
    spark.sql(
        table.create_statement().replace(",_long_partition_values ARRAY<STRING>", "")
    )
    assert len(spark.table(table.name).columns) == 3
    table.ensure().append(things((LONG_IDS[1], "a", 1)))
    assert_same_rows(table.read(), [(LONG_IDS[1], "a", 1)])


def test_retrying_partial_append_is_idempotent_and_preserves_duplicates(table, things):
    batch = [("x", "a", 1), ("x", "a", 1), ("x", "a", 1), ("y", None, 2)]
    table.append(things(batch[0]))
    for _ in range(2):
        table.append_again(things(*batch))
        assert_same_rows(table.read(), batch)


def test_task_output_from_crashed_write_is_not_committed(table, things):
    table.append(things(("x", "a", 1)))
    (data_file,) = list_data_files(table)
    stale_task_dir = (
        data_file.parent.parent / "_temporary/0/task_1_0000_m_000000/part=x"
    )
    stale_task_dir.mkdir(parents=True)
    shutil.copyfile(data_file, stale_task_dir / "part-crashed.parquet")

    table.append(things(("x", "b", 2)))
    assert_same_rows(table.read(), [("x", "a", 1), ("x", "b", 2)])


def test_skewed_partition_is_written_by_multiple_tasks(spark, lake):
    table = lake.table(replace(SPEC, file_bytes=200_000)).ensure()
    skewed_df = spark.range(0, 60_000, 1, 12).select(
        lit("hot").alias("part"),
        md5(col("id").cast("string")).alias("id"),
        col("id").alias("n"),
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        table.append(skewed_df)
    assert len(list_data_files(table)) >= 6 and table.read().count() == 60_000


@pytest.mark.parametrize("target_mib, files", [(512, {1}), (32, {2, 3})])
def test_append_respects_target_file_size(spark, lake, target_mib, files):
    table = lake.table(replace(SPEC, file_bytes=target_mib * MIB)).ensure()
    table.append(
        spark.range(0, 470_000, 1, 16).selectExpr(
            "'p' AS part", "sha2(string(id), 512) AS id", "id AS n"
        )
    )
    sizes = [path.stat().st_size / MIB for path in list_data_files(table)]
    assert (
        len(sizes) in files and 55 < sum(sizes) < 65 and max(sizes) < 1.2 * target_mib
    )


def test_merge_moves_updated_rows_and_rewrites_only_affected_partitions(table, things):
    merge(table, things(("x", "a", 1), ("y", "b", 5), ("z", "c", 1)), ["n"])
    unaffected_files = {
        path for path in list_data_files(table) if path.parent.name != "part=x"
    }

    merge(
        table,
        things(("w", "a", 3), ("v", "a", 2), ("w", "b", 4), (None, "d", 1)),
        ["n"],
    )
    assert_same_rows(
        table.read(), [("w", "a", 3), ("y", "b", 5), ("z", "c", 1), (None, "d", 1)]
    )
    assert unaffected_files < list_data_files(table)


@pytest.mark.parametrize(
    "step, after",
    [("_finish_rewrite", False), ("_insert", True), ("drop_partitions", True)],
)
def test_interrupted_merge_can_be_retried(table, things, step, after):
    merge(table, things(("x", "a", 1), ("y", "b", 1), ("y", "c", 1)), ["n"])
    batch_df = things(("y", "a", 2), ("y", "b", 2))
    with failing(LakeTable, step, after=after):
        merge(table, batch_df, ["n"])
    assert_same_rows(table.read(), [("y", "a", 2), ("y", "b", 2), ("y", "c", 1)])
    merge(table.ensure(), batch_df, ["n"])
    merge(table.ensure(), things(("y", "e", 1)), ["n"])
    assert_same_rows(
        table.ensure().read(),
        [("y", "a", 2), ("y", "b", 2), ("y", "c", 1), ("y", "e", 1)],
    )


def test_partition_lost_during_overwrite_is_restored_from_staging(table, things):
    table.append(things(("x", "a", 1), ("x", "b", 1)))
    with failing(LakeTable, "_finish_rewrite"):
        upsert(table, things(("x", "a", 2)))
    for path in list_data_files(table):
        Path(path).unlink()
    assert_same_rows(table.read(), [("x", "a", 2), ("x", "b", 1)])
    assert_same_rows(table.ensure().read(), [("x", "a", 2), ("x", "b", 1)])


def test_reads_latest_version_and_periodically_drops_old_versions(lake, things):
    table = lake.table(
        replace(SPEC, columns=SPEC.columns | {TOMBSTONE_COL: BOOLEAN}, newest_by=("n",))
    ).ensure()

    def append_batch(batch_id: int, *rows: tuple) -> None:
        append_versions(
            table, things(*rows).withColumn(TOMBSTONE_COL, col("n") == 9), batch_id
        )

    append_batch(0, ("x", "a", 1), ("x", "b", 1), ("z", "c", 1))
    unaffected_files = {
        path for path in list_data_files(table) if path.parent.name == "part=z"
    }
    latest_rows = [("y", "a", 2, False), ("z", "c", 1, False)]
    append_batch(1, ("y", "a", 2), ("x", "b", 9))
    assert_same_rows(table.read(), latest_rows)
    assert table.read_stored().count() == 5
    append_batch(CLEANUP_INTERVAL_BATCHES - 1, ("y", "a", 2))
    assert_same_rows(table.read_stored(), latest_rows)
    assert unaffected_files < list_data_files(table)


def test_drop_old_versions_shuffles_retained_rows_only_once(
    spark, lake, things, tmp_path
):
    table = lake.table(
        replace(SPEC, columns=SPEC.columns | {"text": STRING}, newest_by=("n",))
    ).ensure()
    # Synthetic incompressible text, 2 MB in total.
    text = concat(*[sha2(concat("id", lit(f"-{n}")), 512) for n in range(8)])
    rows = [("x", str(row_id), 1) for row_id in range(2000)]
    for batch in (rows, [("y", "0", 2)]):
        table.append(things(*batch).withColumn("text", text))
    with rows_moved(spark, tmp_path) as metrics:
        drop_old_versions(table)
    assert_same_rows(table.read_stored().drop("text"), [("y", "0", 2), *rows[1:]])
    assert metrics.shuffled_bytes < 3_000_000
