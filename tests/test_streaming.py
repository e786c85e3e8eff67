"""Tests that streaming matches batch results with out-of-order rows, multiple micro-batches and crash recovery."""

import inspect
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chartloom import Inputs, Store
from chartloom.plans.following import jobs as following
from chartloom.sources import tables
from chartloom.streaming.batches import (
    build_patient_written_codes_job,
    build_ready_groups_job,
)
from chartloom.streaming.health import build_failure_bursts_job, build_hourly_health_job
from chartloom.streaming.job import STATE_STORE_SETTINGS
from chartloom.streaming.replies import build_live_codes_job, live_scores
from chartloom.streaming.turnaround import build_batch_turnaround_job
from tests.support import (
    START,
    add_file,
    assert_same_rows,
    make_batch,
    make_call,
    run_sql_definition,
    experiment,
    make_label,
    collect_records,
    make_reply,
    collect_tuples,
    write_tables,
)

BUILDERS = {
    "stream_ready_groups": lambda inputs, store: build_ready_groups_job(
        inputs.batch_stream(), store
    ),
    "stream_rule_based_extraction": lambda inputs, store: build_patient_written_codes_job(
        inputs.batch_stream(), store
    ),
    "stream_extracted_codes": lambda inputs, store: build_live_codes_job(
        inputs.call_stream(), store
    ),
    "stream_experiment_scores": lambda inputs, store: live_scores(
        inputs.call_stream(), inputs.truth, store
    ),
    "stream_call_health": lambda inputs, store: build_hourly_health_job(
        inputs.call_stream(), store
    ),
    "stream_failure_bursts": lambda inputs, store: build_failure_bursts_job(
        inputs.call_stream(), inputs.experiments, store
    ),
    "stream_batch_turnaround": lambda inputs, store: build_batch_turnaround_job(
        inputs.batch_stream(), inputs.call_stream(), "exp_001", store
    ),
}
ONE_MICROSECOND = timedelta(microseconds=1)
STREAMED_TABLES = ("batched_events", "llm_responses")


def test_every_streaming_job_is_covered():
    assert set(BUILDERS) == {
        name for name, _ in inspect.getmembers(following) if name.startswith("stream_")
    }


@pytest.mark.parametrize("name", BUILDERS)
def test_output_is_exactly_once_across_micro_batches_and_crash(
    spark, store, tmp_path, awkward_rows, name
):
    data_dir = write_tables(
        tmp_path / "data",
        **awkward_rows | {table: awkward_rows[table][::3] for table in STREAMED_TABLES},
    )

    def build_job():
        return BUILDERS[name](
            Inputs(spark, data_dir, files_per_delivery=1), Store(spark, store.path)
        )

    assert_same_rows(
        collect_records(build_job().catch_up()), run_sql_definition(data_dir, name)
    )

    for table in STREAMED_TABLES:
        add_file(data_dir, table, awkward_rows[table][1::3])
        add_file(data_dir, table, awkward_rows[table][2::3])
    job = build_job()

    def write_then_crash(micro_batch_df):
        job.apply(micro_batch_df)
        raise RuntimeError("stopped before saving progress")

    with pytest.raises(StreamingQueryException, match="stopped before saving progress"):
        replace(job, apply=write_then_crash).catch_up()
    assert_same_rows(
        collect_records(build_job().catch_up()), run_sql_definition(data_dir, name)
    )
    assert all(
        spark.conf.get(setting, None) is None for setting in STATE_STORE_SETTINGS
    )


@pytest.mark.parametrize(
    "job", [following.stream_extracted_codes, following.stream_experiment_scores]
)
def test_newer_unparsable_reply_retracts_previous_codes(spark, store, tmp_path, job):
    data_dir = write_tables(
        tmp_path / "data",
        llm_responses=[make_call("p", make_reply("A01"))],
        ground_truth=[make_label("p", "A01")],
    )
    assert job(spark, data_dir, output=store.path).count() == 1
    add_file(data_dir, "llm_responses", [make_call("p", "No codes today.")])
    assert job(spark, data_dir, output=store.path).count() == 0


@pytest.mark.parametrize("name", ["stream_extracted_codes", "stream_failure_bursts"])
def test_running_query_processes_new_files_across_compactions(
    spark, store, tmp_path, awkward_rows, monkeypatch, name
):
    monkeypatch.setattr(tables, "CHANGES_PER_MERGE", 2)
    data_dir = write_tables(tmp_path / "data", experiments=awkward_rows["experiments"])
    job = BUILDERS[name](Inputs(spark, data_dir), store)
    query = job.start(every="100 milliseconds")
    try:
        for part in range(4):
            add_file(data_dir, "llm_responses", awkward_rows["llm_responses"][part::4])
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(collect_records(job.read()), run_sql_definition(data_dir, name))


def test_totals_recover_after_crash_without_reading_older_ledger_entries(
    spark, store, tmp_path
):
    truth = [make_label("p", "A01"), make_label("q", "A01")]
    data_dir = write_tables(
        tmp_path / "data",
        llm_responses=[make_call("p", make_reply("A01"))],
        ground_truth=truth,
    )
    job = BUILDERS["stream_experiment_scores"](Inputs(spark, data_dir), store)
    job.catch_up()
    # Corrupt the ledger files so that any read of the first patient's entry fails.
    for file in Path(store.table("live_score_ledger").path).rglob("*.parquet"):
        file.write_bytes(b"unreadable")
    micro_batch_df = spark.createDataFrame(
        [("default", "q", "1-1", 99, ["B20"])], job.changes.schema
    )
    job.apply(micro_batch_df)
    (Path(store.table("live_scores").folders()[-1]) / "_SUCCESS").unlink()
    job.apply(micro_batch_df)
    assert collect_tuples(job.read()) == [("default", 2, 1, 1, 1, 0.5, 0.5, 0.5)]


def test_gap_of_exactly_ten_minutes_does_not_end_burst(spark, tmp_path):
    gap = timedelta(minutes=10)
    calls = [
        make_call("p", None, called_at=START + offset)
        for offset in (0 * gap, gap, 2 * gap, 3 * gap + ONE_MICROSECOND)
    ]
    data_dir = write_tables(
        tmp_path, llm_responses=calls, experiments=[experiment("default")]
    )
    assert collect_tuples(following.stream_failure_bursts(spark, data_dir)) == [
        ("model", START, START + 2 * gap, 3, 1)
    ]


def test_turnaround_window_includes_reply_at_exactly_36_hours(spark, tmp_path):
    delays = {
        "a": -ONE_MICROSECOND,
        "b": timedelta(0),
        "c": timedelta(hours=36),
        "d": timedelta(hours=36) + ONE_MICROSECOND,
    }
    calls = [
        make_call(patient, "{}", experiment_id="exp_001", called_at=START + delay)
        for patient, delay in delays.items()
    ]
    data_dir = write_tables(
        tmp_path,
        llm_responses=calls,
        batched_events=[make_batch(patient, 1) for patient in delays],
    )
    result = following.stream_batch_turnaround(spark, data_dir)
    assert collect_tuples(result, "patient_id", "wait_seconds") == [
        ("a", None),
        ("b", 0),
        ("c", 129_600),
        ("d", None),
    ]
