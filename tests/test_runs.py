"""Tests for the results that runs persist and the model calls they make."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from chartloom import Experiment, Inputs, Store
from chartloom.inference import ReplayBackend, RuleBackend
from chartloom.operators.codes import get_current_codes
from chartloom.plans.labelling.jobs import load_truth_uploads, merge_truth_uploads
from chartloom.plans.rehearsing.jobs import (
    rehearse_daily_runs,
    rehearse_rescoring,
    rehearse_restart,
)
from chartloom.plans.reporting import jobs as reporting
from chartloom.plans.running.jobs import run_experiment, run_patient_subset
from chartloom.runs import (
    full,
    history,
    incremental,
    labels,
    outputs,
    resumable,
    strict,
)
from tests.support import (
    START,
    SpyBackend,
    make_batch,
    make_batches_df,
    make_call,
    make_calls_df,
    experiment,
    make_label,
    make_reply,
    make_truth_df,
    collect_tuples,
    write_tables,
)

EXPERIMENT = Experiment("trial", "Coder's trial", "model-a")


@pytest.fixture
def spy(tmp_path_factory):
    return SpyBackend(tmp_path_factory.mktemp("calls"))


@pytest.fixture
def charts(spark):
    return make_batches_df(
        spark,
        make_batch("p", 1, "A01"),
        make_batch("p", 2),
        make_batch("q", 1, "B20"),
        make_batch(None, 1),
    )


def test_experiment_sends_full_charts_for_selected_patients_and_replays_only_its_model(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        batched_events=[
            make_batch("q", 1),
            *(make_batch("p", n) for n in range(1, 10)),
        ],
        llm_responses=[
            make_call("p", make_reply("A01"), "1-9"),
            make_call("q", make_reply("B20")),
        ],
        ground_truth=[make_label("p", "A01")],
        experiments=[experiment("default", batch_group_size=8)],
    )
    assert collect_tuples(
        run_experiment(spark, data_dir, patients=["p"]), "total_records", "micro_f1"
    ) == [(1, 1.0)]
    with pytest.raises(ValueError, match="never-called"):
        run_experiment(spark, data_dir, model_name="never-called")


def test_reports_and_validation_read_stored_run_and_reset_drops_only_run_tables(
    spark, store, charts
):
    full.run(
        charts,
        make_truth_df(spark, make_label("p", "A01")),
        EXPERIMENT,
        RuleBackend(),
        store,
    )
    expected_counts = {
        reporting.report_extraction_summary: 3,
        reporting.extraction_totals: 1,
        reporting.report_raw_json: 3,
        reporting.report_code_details: 2,
        reporting.top_codes: 2,
        reporting.report_latest_summaries: 1,
        reporting.report_record_metrics: 2,
        reporting.best_worst_records: 2,
        reporting.report_code_comparison: 2,
    }
    assert {
        job: len(job(spark, "unused", output=store.path).collect())
        for job in expected_counts
    } == expected_counts
    assert collect_tuples(
        outputs.validate(store).filter("NOT passed"), "column_name", "failures"
    ) == [("patient_id", 1)]

    store.table("notes").replace(spark.range(1))
    assert (
        sum(
            row.rows_dropped
            for row in outputs.reset(Store(spark, store.path)).collect()
        )
        == 11
    )
    assert store.names() == ["notes"]
    assert (
        collect_tuples(outputs.reset(store), "rows_dropped", "still_exists")
        == [(0, False)] * 6
    )


def test_failed_run_preserves_previous_results(spark, store, charts):
    before = full.store_results(charts, EXPERIMENT, RuleBackend(), store)
    with pytest.raises(Exception, match="A model call failed"):
        full.store_results(
            charts,
            EXPERIMENT,
            ReplayBackend(make_calls_df(spark), "trial"),
            store,
            on_error="raise",
        )
    assert collect_tuples(store.table(outputs.RESULTS_TABLE).read()) == collect_tuples(
        before
    )


@pytest.mark.parametrize("padding", [0, 2000])
def test_subset_run_calls_model_only_for_selected_patients(
    spark, awkward_dir, spy, padding
):
    patients = ["1001", "1001", "1003", None, *(f"absent {n}" for n in range(padding))]
    run_patient_subset(
        spark, awkward_dir, patients=patients, backend=spy.backend
    ).collect()
    assert [call.split(" ")[0] for call in spy.new_calls()] == ["1001", "1003"]


def test_incremental_run_processes_only_changed_patients_including_late_data(
    spark, store, spy
):
    def refresh_and_get_calls(*rows):
        incremental.refresh_results(
            make_batches_df(spark, *rows),
            EXPERIMENT,
            spy.backend,
            Store(spark, store.path),
        )
        return spy.new_calls()

    initial_rows = [make_batch("kept", 1), make_batch("grown", 1), make_batch(None, 1)]
    day_offsets = {"grown": 0, "new": -30, None: 1}
    new_rows = [
        make_batch(patient, 2, loaded_at=START + timedelta(days=offset))
        for patient, offset in day_offsets.items()
    ]
    assert refresh_and_get_calls() == []
    assert refresh_and_get_calls(*initial_rows) == ["grown 1-1", "kept 1-1"]
    assert refresh_and_get_calls(*initial_rows, *new_rows) == ["grown 1-2", "new 2-2"]
    assert refresh_and_get_calls(*initial_rows, *new_rows) == []
    assert collect_tuples(
        incremental.read_stored_results(store, "trial"), "patient_id", "last_action"
    ) == [
        ("grown", "updated"),
        ("kept", "kept"),
        ("new", "inserted"),
        (None, "updated"),
    ]


@pytest.mark.parametrize(
    "job", [rehearse_daily_runs, rehearse_restart, rehearse_rescoring]
)
def test_rerun_with_same_output_path_is_idempotent(spark, store, sample_dir, job):
    first, second = (job(spark, sample_dir, output=store.path) for _ in range(2))
    assert collect_tuples(first) == collect_tuples(second)
    if job is rehearse_restart:
        assert collect_tuples(second.select("attempt").distinct()) == [(1,), (2,)]


def test_restart_recomputes_only_uncommitted_results(spark, store, spy):
    batches = make_batches_df(
        spark,
        *(
            make_batch(patient, n)
            for patient in [*"abcdefghij", None]
            for n in range(1, 4)
        ),
    )

    def run_extraction(stop_after=None, **overrides):
        grouped_experiment = replace(EXPERIMENT, **{"batch_group_size": 2} | overrides)
        return resumable.extract_remaining(
            batches,
            grouped_experiment,
            spy.backend,
            Store(spark, store.path),
            11,
            stop_after,
        )

    run_extraction(stop_after=1)
    first_run_calls = spy.new_calls()
    run_extraction(stop_after=1)
    second_run_calls = spy.new_calls()
    (Path(store.table(resumable.RESULTS).folders()[-1]) / "_SUCCESS").unlink()
    final_rows = collect_tuples(
        run_extraction(), "patient_id", "group_number", "attempt"
    )
    final_run_calls = spy.new_calls()

    # Uncommitted results are rebuilt from the replies that were logged before the write.
    assert first_run_calls and second_run_calls and not final_run_calls
    assert sorted(first_run_calls + second_run_calls) == [
        f"{patient} {span}" for patient in "abcdefghij" for span in ("1-2", "3-3")
    ]
    assert len(final_rows) == 22 and {attempt for _, _, attempt in final_rows} == {1, 2}
    assert (
        collect_tuples(run_extraction(), "patient_id", "group_number", "attempt")
        == final_rows
    )
    for override in (
        {"batch_group_size": 8},
        {"model_name": "model-b"},
        {"prompt_closing": "Be brief."},
    ):
        with pytest.raises(ValueError, match="other settings"):
            run_extraction(**override)
    assert spy.new_calls() == []


def test_aborted_experiment_writes_no_results(spark, store, awkward_dir):
    calls = make_calls_df(
        spark,
        make_call("p", None),
        make_call("p", "unparsable but answered"),
        make_call("p", make_reply("A01"), experiment_id="exp_001"),
        make_call("q", None, experiment_id="exp_001", error_message="busy"),
    )
    report = strict.publish_complete(
        calls, Inputs(spark, awkward_dir).experiments, store
    )
    assert collect_tuples(
        report.filter("status = 'aborted'"), "experiment_id", "first_error"
    ) == [("exp_001", "busy")]
    assert collect_tuples(
        store.table(strict.RESULTS).read(), "experiment_id", "patient_id"
    ) == [("default", "p")]


def test_score_history_is_replaced_only_for_rerun_experiments(spark, store):
    def record_run(run_number, rerun_ids, **codes):
        calls = make_calls_df(
            spark,
            *(
                make_call("p", make_reply(code), experiment_id=name)
                for name, code in codes.items()
            ),
        )
        return history.record_scores(
            get_current_codes(calls),
            make_truth_df(spark, make_label("p", "A01")),
            store,
            run_number,
            rerun_ids,
        )

    record_run(1, [], a="B20", b="B20", c="B20")
    summaries = record_run(2, ["a", "c"], a="A01")
    assert collect_tuples(summaries, "experiment_id", "run_number", "micro_f1") == [
        ("a", 2, 1.0),
        ("b", 1, 0.0),
    ]
    assert collect_tuples(
        store.table(history.RECORD_HISTORY_TABLE).read(), "experiment_id", "f1_score"
    ) == [("a", 1.0), ("b", 0.0)]


def test_every_uploaded_line_is_accepted_or_quarantined(spark, store, awkward_dir):
    status_counts = Counter(
        row.status
        for row in load_truth_uploads(spark, awkward_dir, output=store.path).collect()
    )
    accepted_df, quarantine_df = (
        store.table(name).read()
        for name in (labels.ACCEPTED_TABLE, labels.QUARANTINE_TABLE)
    )
    assert accepted_df.schema == Inputs(spark, awkward_dir).read("ground_truth").schema
    assert quarantine_df.columns == ["file_name", "line_number", "line_text", "reason"]
    assert (
        Counter(row.reason for row in quarantine_df.collect())
        + Counter(ok=accepted_df.count())
        == status_counts
    )


def test_merging_same_uploads_again_leaves_labels_unchanged(spark, store, awkward_dir):
    first, second = (
        merge_truth_uploads(spark, awkward_dir, output=store.path) for _ in range(2)
    )
    assert collect_tuples(first.drop("last_action")) == collect_tuples(
        second.drop("last_action")
    )
