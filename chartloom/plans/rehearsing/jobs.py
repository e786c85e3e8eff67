"""Jobs that replay two runs from recorded calls to show how the second changes the first's output, at no model cost.

Each job seeds the initial state only if its output is empty, then calls the real job. Reruns are idempotent.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.dates import moment
from chartloom.inference import Backend, ReplayBackend
from chartloom.operators.codes import get_current_codes, with_experiment_names
from chartloom.plans.defaults import BASELINE_EXPERIMENT, GROUP_SIZE, GROUPED_EXPERIMENT
from chartloom.plans.running.jobs import (
    experiment_history,
    resume_extraction,
    run_incremental_extraction,
)
from chartloom.runs import history, incremental, resumable
from chartloom.sources.inputs import Inputs
from chartloom.sources.tables import Store


def rehearse_daily_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run_at: datetime = datetime(2025, 4, 1, 6),
    backend: Backend | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run extraction on batches loaded before `first_run_at`, then refresh the results incrementally."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output)
    backend = backend or ReplayBackend(inputs.calls, BASELINE_EXPERIMENT)
    if not incremental.get_last_run_number(store, BASELINE_EXPERIMENT):
        initial_batches = inputs.batches.filter(
            F.col("loaded_at") < moment(first_run_at)
        )
        incremental.refresh_results(
            initial_batches,
            inputs.experiment(BASELINE_EXPERIMENT),
            backend,
            store,
            first_action="kept",
        )
    return run_incremental_extraction(
        spark, data_dir, backend=backend, output=store.path
    )


def rehearse_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    backend: Backend | None = None,
    output: str | None = None,
) -> DataFrame:
    """Interrupt a grouped extraction before it is half complete, then resume from the same output."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output)
    backend = backend or ReplayBackend(inputs.calls, GROUPED_EXPERIMENT)
    if not store.table(resumable.RESULTS).exists():
        experiment = replace(
            inputs.experiment(GROUPED_EXPERIMENT), batch_group_size=GROUP_SIZE
        )
        first_wave_size = max(inputs.batches.count() // (2 * GROUP_SIZE), 1)
        resumable.extract_remaining(
            inputs.batches, experiment, backend, store, first_wave_size, stop_after=1
        )
    return resume_extraction(spark, data_dir, backend=backend, output=store.path)


def rehearse_rescoring(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run_at: datetime = datetime(2025, 5, 1),
    output: str | None = None,
) -> DataFrame:
    """Score all experiments on calls made before `first_run_at`, then rescore the baseline on all its calls."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output)
    if not store.table(history.SUMMARY_HISTORY_TABLE).exists():
        initial_codes = get_current_codes(
            inputs.calls_to_parse.filter(F.col("called_at") < moment(first_run_at))
        )
        history.record_scores(
            with_experiment_names(initial_codes, inputs.experiments),
            inputs.truth,
            store,
            run_number=1,
        )
    return experiment_history(spark, data_dir, run_number=2, output=store.path)
