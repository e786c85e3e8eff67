import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartloom import Inputs, Store
from chartloom.operators.labels import get_latest_labels, parse_uploads
from chartloom.plans.following.jobs import stream_rule_based_extraction
from chartloom.plans.preparing.jobs import stage_batched_events, stage_ground_truth
from chartloom.sources import tables
from chartloom.sources.inputs import MissingColumnsError
from chartloom.sources.label_files import read_label_files
from chartloom.sources.schemas import SOURCE_COLUMNS
from tests.support import make_arrow_table, make_label, make_truth_df, collect_tuples


def make_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_read_raises_on_missing_column(spark, tmp_path):
    pq.write_table(
        make_arrow_table("ground_truth", [make_label("p", "A")]).drop("notes"),
        tmp_path / "ground_truth.parquet",
    )
    with pytest.raises(MissingColumnsError, match="notes"):
        Inputs(spark, tmp_path).read("ground_truth")


def test_catalog_tables_are_cast_to_declared_schema_in_batch_and_streaming(
    spark, tmp_path
):
    select_list = "1001 AS MEMBER_ID, 1 AS BATCH_NUMBER, 'Has A01.' AS BATCHED_EVENTS, '2025-01-01' AS LOADED_AT, 0 AS EXTRA"
    source_df = spark.sql(
        f"SELECT {select_list}, date(NULL) AS MIN_EVENT_DATE, date(NULL) AS MAX_EVENT_DATE"
    )
    source_df.write.saveAsTable("default.batched_events", path=str(tmp_path / "events"))
    assert (
        dict(Inputs(spark, "catalog:default").read("batched_events").dtypes)
        == SOURCE_COLUMNS["batched_events"]
    )
    stream_result = stream_rule_based_extraction(spark, "catalog:default")
    assert collect_tuples(stream_result, "patient_id", "icd10_code") == [
        ("1001", "A01")
    ]


def test_label_files_are_read_as_numbered_lines(spark, tmp_path):
    header = "member_id,expected_icd10_codes,notes"
    for name, text, hour in (
        ("b.csv", f"{header}\r\np,A01,\r\n\r\nq,A01,\r\n", 1),
        ("a.csv", f"{header}\np,B20,", 2),
    ):
        (tmp_path / name).write_bytes(text.encode())
        os.utime(tmp_path / name, (0, hour * 3600))
    uploads = read_label_files(spark, str(tmp_path))
    assert collect_tuples(uploads)[2:5] == [
        (3, "b.csv", datetime(1970, 1, 1, 1), 3, ""),
        (4, "b.csv", datetime(1970, 1, 1, 1), 4, "q,A01,"),
        (5, "a.csv", datetime(1970, 1, 1, 2), 1, header),
    ]
    assert collect_tuples(get_latest_labels(parse_uploads(uploads))) == [
        ("p", "B20", None, 6),
        ("q", "A01", None, 4),
    ]


def test_unknown_experiment_requires_model_name(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    with pytest.raises(LookupError):
        inputs.experiment("new")
    assert inputs.experiment("new", model_name="m").experiment_name == "new"
    assert inputs.experiment("exp_001", name="Renamed").batch_group_size == 8


def test_staging_removes_only_spaces_from_code_lists(spark):
    truth = make_truth_df(
        spark,
        make_label("a", "e11. 9, A,\tA,"),
        make_label("b", ""),
        make_label("c", None),
    )
    assert collect_tuples(
        truth, "patient_id", "expected_codes_array", "num_expected_codes"
    ) == [
        ("a", ["e11.9", "A", "\tA", ""], 4),
        ("b", [""], 1),
        ("c", None, None),
    ]


def test_staging_registers_views(spark, awkward_dir):
    assert (
        stage_batched_events(spark, awkward_dir).count()
        == spark.table("stg_batched_events").count()
    )
    assert (
        stage_ground_truth(spark, awkward_dir).count()
        == spark.table("stg_ground_truth").count()
    )


def test_failed_write_preserves_existing_rows(spark, store):
    table = store.table("t")
    table.replace(make_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(8).selectExpr(
                "'b' AS key", "int(if(id < 7, id, raise_error('broken'))) AS value"
            )
        )
    assert collect_tuples(table.read()) == [("a", 1)]


def test_read_ignores_folders_without_success_marker(spark, store):
    table = store.table("t")
    table.append(make_df(spark, ("a", 1)))
    table.append(make_df(spark, ("b", 2)))
    (Path(table.folders()[-1]) / "_SUCCESS").unlink()
    table.append(make_df(spark, ("c", 3)))
    assert collect_tuples(table.read()) == [("a", 1), ("c", 3)]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    before = store.table("t").replace(make_df(spark, ("a", 1)))
    after = store.table("t").replace(before.selectExpr("key", "value + 1 AS value"))
    assert (collect_tuples(before), collect_tuples(after)) == ([("a", 1)], [("a", 2)])
    assert [Path(folder).name for folder in store.table("t").superseded()] == [
        "0000000001-full"
    ]


@pytest.mark.parametrize(
    ("changes_per_merge", "bucket_by"), [(8, None), (2, None), (2, "key")]
)
def test_upsert_replaces_all_rows_with_matching_keys(
    spark, store, monkeypatch, changes_per_merge, bucket_by
):
    monkeypatch.setattr(tables, "CHANGES_PER_MERGE", changes_per_merge)
    table = store.table("t", keys=["key"], bucket_by=bucket_by)
    table.replace(make_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    table.upsert(make_df(spark, ("a", 6), (None, 7)), clearing=make_df(spark, ("b", 0)))
    for _ in range(4):
        table.upsert(
            make_df(spark, ("d", 8), ("d", 9)), clearing=make_df(spark, ("d", 0))
        )
    reader = Store(spark, store.path).table("t")
    assert collect_tuples(reader.read()) == [
        ("a", 6),
        ("c", 4),
        ("d", 8),
        ("d", 9),
        (None, 7),
    ]
    assert collect_tuples(
        reader.read(among=make_df(spark, ("b", 0), (None, 0)).select("key"))
    ) == [(None, 7)]
    assert any("from" in folder for folder in table.folders()) == (
        changes_per_merge == 2
    )


def test_compaction_skips_large_commit_and_bounds_folder_count(
    spark, store, monkeypatch
):
    monkeypatch.setattr(tables, "CHANGES_PER_MERGE", 3)
    table = store.table("t", keys=["key"], bucket_by="key")
    table.upsert(
        spark.range(0, 50_000, 1, 1).selectExpr("string(id) AS key", "0 AS value")
    )
    (large_folder,) = table.folders()
    for value in range(1, 16):
        table.upsert(spark.sql(f"SELECT '7' AS key, {value} AS value"))
        store.retire()
        assert (
            table.folders()[0] == large_folder
            and len(table.folders()) + len(table.superseded()) <= 8
        )
    result = table.read(among=spark.sql("SELECT '7' AS key"))
    assert (
        collect_tuples(result) == [("7", 15)]
        and len({Path(file).parent.name for file in result.inputFiles()}) == 1
    )
    assert table.read().count() == 50_000


def test_drop_deletes_only_files_from_current_run(spark, store):
    store.table("t").replace(make_df(spark, ("a", 1)))
    (previous_folder,) = store.table("t").folders()
    table = Store(spark, store.path).table("t")
    table.replace(make_df(spark, ("b", 2)))
    (current_folder,) = table.folders()
    table.drop()
    assert store.names() == []
    assert Path(previous_folder).exists() and not Path(current_folder).exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(make_df(spark, ("c", 3)))
    assert collect_tuples(table.read()) == [("c", 3)]


def test_stored_tables_can_be_queried_by_name(spark, store):
    store.table("scores").replace(make_df(spark, ("a", 1)))
    store.create_views()
    assert collect_tuples(spark.sql("SELECT value FROM scores")) == [(1,)]
