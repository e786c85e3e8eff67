"""Tests for jobs that chain multiple runs, using synthetic charts and responses."""

from datetime import timedelta

import pytest
from chartloom.plans.labelling.jobs import merge_truth_uploads
from chartloom.plans.reporting.jobs import report_latest_summaries
from chartloom.plans.running.jobs import (
    RUN_LISTING_COLUMNS,
    evaluate_stored_run,
    run_all_experiments,
    run_fallback_extraction,
    run_grouped_extraction,
)
from chartloom.runs import history
from tests.support import (
    START,
    SpyBackend,
    make_batch,
    experiment,
    make_label,
    collect_tuples,
    write_tables,
)

TWO_EXPERIMENTS = [experiment("default"), experiment("exp_001", 8)]


@pytest.fixture
def spy(tmp_path_factory):
    return SpyBackend(tmp_path_factory.mktemp("calls"))


def test_experiments_share_run_history_and_rerun_makes_no_model_calls(
    spark, store, tmp_path, spy
):
    data_dir = write_tables(
        tmp_path / "data",
        batched_events=[
            make_batch("p", 1),
            make_batch("p", 2),
            make_batch("p", 2, "amended"),
            make_batch("unlisted", 1),
        ],
        ground_truth=[make_label("p", "A01,B20")],
        experiments=[
            experiment("late", 1) | {"started_at": START + timedelta(1)},
            experiment("old"),
        ],
    )
    for expected_calls in (3, 0):
        runs_df = run_all_experiments(
            spark, data_dir, patients=["p"], backend=spy.backend, output=store.path
        )
        assert [row[:-1] for row in runs_df.collect()] == [
            (1, "late", "late", 2, 2, 1, 1, 2, 1, 0, 1, 1.0, 0.5, 0.6667, 0.6667),
            (2, "old", "old", 1, 1, 1, 1, 2, 1, 0, 1, 1.0, 0.5, 0.6667, 0.6667),
        ]
        assert len(spy.new_calls()) == expected_calls
    assert dict(runs_df.dtypes) == RUN_LISTING_COLUMNS
    assert [
        store.table(name).read().count()
        for name in (history.RUN_LOG_TABLE, history.RUN_RECORDS_TABLE)
    ] == [2, 2]
    summaries_df = report_latest_summaries(spark, data_dir, output=store.path)
    assert collect_tuples(summaries_df, "recency_rank", "experiment_id") == [
        (1, "late"),
        (2, "old"),
    ]


def test_run_listing_is_empty_without_experiments(spark, tmp_path):
    runs_df = run_all_experiments(spark, write_tables(tmp_path))
    assert runs_df.collect() == [] and dict(runs_df.dtypes) == RUN_LISTING_COLUMNS
