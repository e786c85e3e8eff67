"""Jobs that run an experiment and manage its output tables."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.experiment import Experiment
from chartloom.inference import Backend, ReplayBackend
from chartloom.operators.batching import GROUP_KEY
from chartloom.operators.codes import (
    get_current_codes,
    flatten_results,
    with_code_list,
    with_experiment_names,
)
from chartloom.operators.extraction import OnError
from chartloom.operators.scoring import HEADLINE_SCORES, HEADLINE_TOTALS, TOTALS
from chartloom.plans.defaults import BASELINE_EXPERIMENT, GROUP_SIZE, GROUPED_EXPERIMENT
from chartloom.plans.labelling.jobs import merge_truth_uploads
from chartloom.runs import (
    evaluation,
    fallback,
    full,
    history,
    incremental,
    outputs,
    resumable,
    series,
    strict,
)
from chartloom.runs.recording import log_free_replies
from chartloom.sources.inputs import Inputs
from chartloom.sources.staging import filter_patients
from chartloom.sources.tables import Store

RUN_LISTING_COLUMNS = {
    "recency_rank": "bigint",
    "experiment_id": "string",
    "experiment_name": "string",
    **dict.fromkeys(("requests", "answered_requests", *HEADLINE_TOTALS), "bigint"),
    **dict.fromkeys(HEADLINE_SCORES, "double"),
    "evaluated_at": "timestamp",
}


def _create_baseline_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store and populate its six output tables by replaying the baseline experiment."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark)
    experiment = replace(inputs.experiment(BASELINE_EXPERIMENT), batch_group_size=None)
    full.run(
        inputs.batches,
        inputs.truth,
        experiment,
        ReplayBackend(inputs.calls, BASELINE_EXPERIMENT),
        store,
    )
    return store


def run_experiment(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_id: str = BASELINE_EXPERIMENT,
    experiment_name: str | None = None,
    model_name: str | None = None,
    group_size: int = 0,
    patients: Iterable[str] | DataFrame | None = None,
    backend: Backend | None = None,
    on_error: OnError = "record",
    output: str | None = None,
) -> DataFrame:
    """Run one experiment end to end, write its six output tables and return its scores.

    Charts are sent whole unless `group_size` is positive, and `patients` restricts the run to a subset. Other settings
    default to the experiments table; an ID not in that table requires at least `model_name`. The default backend replays
    recorded calls and is only valid for the recorded model. If set, `output` also retains earlier experiment summaries.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output)
    experiment = replace(
        inputs.experiment(experiment_id, experiment_name, model_name),
        batch_group_size=group_size,
    )
    if backend is None:
        if (
            model_name is not None
            and model_name != inputs.experiment(experiment_id).model_name
        ):
            raise ValueError(
                f"The replies recorded for {experiment_id!r} aren't {model_name}'s; choose a backend."
            )
        backend = ReplayBackend(inputs.calls, experiment_id)
    batches = (
        inputs.batches
        if patients is None
        else filter_patients(inputs.batches, patients)
    )
    summary = full.run(batches, inputs.truth, experiment, backend, store, on_error)
    if output:
        history.replace_experiment_rows(
            summary, store, history.RUN_SUMMARIES_TABLE, experiment_id
        )
    return summary


def run_all_experiments(
    spark: SparkSession,
    data_dir: str,
    *,
    patients: Iterable[str] | DataFrame | None = None,
    backend: Backend | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run all configured experiments end to end, record them in a shared history and list the runs newest first.

    Each uses its own prompt, model, options and group size, and `patients` restricts all runs to a subset. The default
    backend replays each experiment's recorded calls. A run that extracts no codes is logged but has no summary to list.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output)

    def resolve_backend(experiment: Experiment) -> Backend:
        return backend or ReplayBackend(inputs.calls, experiment.experiment_id)

    batches = (
        inputs.batches
        if patients is None
        else filter_patients(inputs.batches, patients)
    )
    series.run_sequentially(
        batches, inputs.truth, inputs.all_experiments(), resolve_backend, store
    )
    if not store.table(history.RUN_LOG_TABLE).exists():
        return spark.range(0).select(
            *(
                F.lit(None).cast(dtype).alias(name)
                for name, dtype in RUN_LISTING_COLUMNS.items()
            )
        )
    return series.list_latest_runs(store).select(*RUN_LISTING_COLUMNS)


def run_grouped_extraction(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_id: str = GROUPED_EXPERIMENT,
    group_size: int = GROUP_SIZE,
    backend: Backend | None = None,
    output: str | None = None,
) -> DataFrame:
    """Extract codes from small batch groups, recording failed calls without aborting the run.

    For any backend, raw replies are also written to the output's call log and can be read with "+store:<output>".
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output)
    experiment = replace(inputs.experiment(experiment_id), batch_group_size=group_size)
    backend = backend or ReplayBackend(inputs.calls, experiment_id)
    results = full.store_results(inputs.batches, experiment, backend, store)
    log_free_replies(results, backend, store)
    store.table(outputs.CODES_TABLE).replace(flatten_results(results))
    return with_code_list(results).select(
        *GROUP_KEY,
        "batch_group_range",
        "min_date",
        "max_date",
        "status",
        "error_message",
        "batch_group_summary",
        "num_codes_extracted",
        "codes",
    )


def run_fallback_extraction(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_id: str = BASELINE_EXPERIMENT,
    fallback_id: str = GROUPED_EXPERIMENT,
    group_size: int = GROUP_SIZE,
    backend: Backend | None = None,
    output: str | None = None,
) -> DataFrame:
    """Extract from whole charts, falling back to small groups on call or parse failure; return one row per patient."""
    inputs = Inputs(spark, data_dir)
    return fallback.extract_with_fallback(
        inputs.batches,
        inputs.experiment(experiment_id),
        backend or ReplayBackend(inputs.calls, experiment_id),
        replace(inputs.experiment(fallback_id), batch_group_size=group_size),
        backend or ReplayBackend(inputs.calls, fallback_id),
        Store(spark, output),
    )


def run_patient_subset(
    spark: SparkSession,
    data_dir: str,
    *,
    patients: Iterable[str] | DataFrame = ("1001", "1002", "1003"),
    experiment_id: str = BASELINE_EXPERIMENT,
    backend: Backend | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run whole-chart extraction for the selected patients only, to limit model cost."""
    inputs = Inputs(spark, data_dir)
    patients = patients if isinstance(patients, DataFrame) else list(patients)
    experiment = replace(inputs.experiment(experiment_id), batch_group_size=None)
    backend = backend or ReplayBackend(
        filter_patients(inputs.calls, patients), experiment_id
    )
    results = full.store_results(
        filter_patients(inputs.batches, patients),
        experiment,
        backend,
        Store(spark, output),
    )
    return results.select(
        "patient_id",
        "experiment_id",
        "batch_group_range",
        "min_date",
        "max_date",
        "clinical_text",
        "batch_group_summary",
        "num_codes_extracted",
        "model_used",
    )


def run_incremental_extraction(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_id: str = BASELINE_EXPERIMENT,
    backend: Backend | None = None,
    output: str | None = None,
) -> DataFrame:
    """Refresh stored results by reprocessing only patients with new batches, and report the action taken per patient."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output)
    backend = backend or ReplayBackend(inputs.calls, experiment_id)
    incremental.refresh_results(
        inputs.batches, inputs.experiment(experiment_id), backend, store
    )
    return incremental.read_stored_results(store, experiment_id).selectExpr(
        "patient_id",
        "batch_group_range",
        "min_date",
        "max_date",
        "bigint(length(clinical_text)) AS text_length",
        "batch_group_summary",
        "num_codes_extracted",
        "model_used",
        "last_action",
    )


def resume_extraction(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_id: str = GROUPED_EXPERIMENT,
    group_size: int = GROUP_SIZE,
    groups_per_wave: int = resumable.GROUPS_PER_WAVE,
    backend: Backend | None = None,
    output: str | None = None,
) -> DataFrame:
    """Resume a grouped extraction, skipping groups already stored in its output."""
    inputs = Inputs(spark, data_dir)
    experiment = replace(inputs.experiment(experiment_id), batch_group_size=group_size)
    backend = backend or ReplayBackend(inputs.calls, experiment_id)
    results = resumable.extract_remaining(
        inputs.batches, experiment, backend, Store(spark, output), groups_per_wave
    )
    return with_code_list(results).select(
        *GROUP_KEY,
        "batch_group_range",
        "status",
        "num_codes_extracted",
        "codes",
        "attempt",
    )


def run_strict_extraction(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish results only for experiments with every request answered, and report on all experiments."""
    inputs = Inputs(spark, data_dir)
    return strict.publish_complete(
        inputs.calls, inputs.experiments, Store(spark, output)
    )


def experiment_history(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_id: str = BASELINE_EXPERIMENT,
    run_number: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Record one experiment's scores in the shared history as `run_number`, leaving other experiments unchanged."""
    inputs = Inputs(spark, data_dir)
    calls = inputs.calls_to_parse.filter(F.col("experiment_id") == experiment_id)
    codes = with_experiment_names(get_current_codes(calls), inputs.experiments)
    summaries = history.record_scores(
        codes, inputs.truth, Store(spark, output), run_number, [experiment_id]
    )
    return summaries.select(
        "experiment_id",
        "experiment_name",
        "run_number",
        "total_records",
        *TOTALS,
        "micro_f1",
        "macro_f1",
    )


def validate_results(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the data quality tests on the results in `output`, or on replayed whole-chart and grouped runs if unset."""

    def validate_store(store: Store, experiment_id: str | None) -> DataFrame:
        experiment_id_col = F.lit(experiment_id).cast("string").alias("experiment_id")
        return outputs.validate(store).select(experiment_id_col, "*").drop("table_name")

    def replay_and_validate(experiment_id: str, group_size: int | None) -> DataFrame:
        inputs = Inputs(spark, data_dir)
        store = Store(spark)
        experiment = replace(
            inputs.experiment(experiment_id), batch_group_size=group_size
        )
        full.store_results(
            inputs.batches,
            experiment,
            ReplayBackend(inputs.calls, experiment_id),
            store,
        )
        return validate_store(store, experiment_id)

    if output:
        store = Store(spark, output)
        return validate_store(
            store,
            store.table(outputs.RESULTS_TABLE)
            .read()
            .agg(F.max("experiment_id"))
            .first()[0],
        )
    return replay_and_validate(BASELINE_EXPERIMENT, None).unionByName(
        replay_and_validate(GROUPED_EXPERIMENT, GROUP_SIZE)
    )


def evaluate_stored_run(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate the run in `output` and score it against the merged labels stored there, without calling the model.

    If `output` is unset, a new store is first populated with a grouped run and the merged labels.
    """
    if output:
        return evaluation.evaluate(Store(spark, output))
    store = Store(spark)
    run_grouped_extraction(spark, data_dir, output=store.path)
    merge_truth_uploads(spark, data_dir, output=store.path)
    return evaluation.evaluate(store).fillna({"experiment_id": GROUPED_EXPERIMENT})


def output_table_counts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """List the output tables in `output` with their row counts; defaults to a fresh baseline run."""
    store = Store(spark, output) if output else _create_baseline_store(spark, data_dir)
    return outputs.count_table_rows(
        store, [name for name in store.names() if name in outputs.OUTPUT_TABLES]
    )


def reset_outputs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Drop the six output tables in `output` and report what they contained; defaults to a fresh baseline run."""
    return outputs.reset(
        Store(spark, output) if output else _create_baseline_store(spark, data_dir)
    )
