"""Reports for inspecting source data and results.

Result reports read the run stored in `output` if it is set. Otherwise they compute results from the recorded calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators import reports
from chartloom.operators.batching import get_chart_metadata
from chartloom.operators.codes import get_current_codes, with_experiment_names
from chartloom.operators.extraction import get_recorded_results
from chartloom.operators.scoring import match_codes, score_records, summarize
from chartloom.plans.defaults import BASELINE_EXPERIMENT
from chartloom.runs.history import RUN_SUMMARIES_TABLE
from chartloom.runs.outputs import (
    CODES_TABLE,
    MATCHES_TABLE,
    RECORDS_TABLE,
    RESULTS_TABLE,
    SUMMARY_TABLE,
)
from chartloom.sources.inputs import Inputs
from chartloom.sources.staging import filter_patients
from chartloom.sources.tables import Store


def _read_stored_table(inputs: Inputs, output: str, name: str) -> DataFrame:
    return Store(inputs.spark, output).table(name).read()


def _load_results(inputs: Inputs, output: str | None) -> DataFrame:
    if output:
        return _read_stored_table(inputs, output, RESULTS_TABLE)
    return get_recorded_results(
        get_chart_metadata(inputs.batches), inputs.calls, BASELINE_EXPERIMENT
    )


def _load_codes(inputs: Inputs, output: str | None, *detail_cols: str) -> DataFrame:
    return (
        _read_stored_table(inputs, output, CODES_TABLE)
        if output
        else get_current_codes(inputs.calls_to_parse, detail_cols)
    )


def _load_matches(inputs: Inputs, output: str | None) -> DataFrame:
    return (
        _read_stored_table(inputs, output, MATCHES_TABLE)
        if output
        else match_codes(_load_codes(inputs, None), inputs.truth)
    )


def _load_records(inputs: Inputs, output: str | None) -> DataFrame:
    return (
        _read_stored_table(inputs, output, RECORDS_TABLE)
        if output
        else score_records(_load_matches(inputs, None))
    )


def report_source_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clinical batches by patient, each with a text preview."""
    return reports.list_batches(Inputs(spark, data_dir).batches)


def report_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected codes and coder notes by patient."""
    return reports.list_truth(Inputs(spark, data_dir).truth)


def report_extraction_summary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """List each patient's result with its code count and a summary preview."""
    inputs = Inputs(spark, data_dir)
    results = _load_results(inputs, output)
    return reports.list_results(
        results if output else with_experiment_names(results, inputs.experiments)
    )


def extraction_totals(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count the codes and patients in a run."""
    return reports.compute_result_totals(_load_results(Inputs(spark, data_dir), output))


def report_raw_json(
    spark: SparkSession, data_dir: str, *, count: int = 5, output: str | None = None
) -> DataFrame:
    """Show the code JSON and summary returned by the model for the first `count` patients."""
    inputs = Inputs(spark, data_dir)
    if output:
        return reports.preview_results_as_json(
            _read_stored_table(inputs, output, RESULTS_TABLE), count
        )
    # Select the patients first to avoid parsing all other replies.
    charts = reports.list_first_by_patient(get_chart_metadata(inputs.batches), count)
    results = get_recorded_results(
        charts, filter_patients(inputs.calls, charts), BASELINE_EXPERIMENT
    )
    return reports.preview_results_as_json(results, count)


def report_code_details(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """List each extracted code with a justification preview and its citation count."""
    return reports.list_codes(
        _load_codes(Inputs(spark, data_dir), output, "justification", "evidence_count")
    )


def top_codes(
    spark: SparkSession, data_dir: str, *, count: int = 10, output: str | None = None
) -> DataFrame:
    """Rank each experiment's most frequently extracted codes."""
    return reports.list_most_frequent_codes(
        _load_codes(Inputs(spark, data_dir), output), count
    )


def report_latest_summaries(
    spark: SparkSession, data_dir: str, *, count: int = 10, output: str | None = None
) -> DataFrame:
    """Show headline scores for the latest experiments; recorded experiments use the timestamp of their last call."""
    inputs = Inputs(spark, data_dir)
    if output:
        table_name = (
            RUN_SUMMARIES_TABLE
            if Store(spark, output).table(RUN_SUMMARIES_TABLE).exists()
            else SUMMARY_TABLE
        )
        return reports.list_latest_summaries(
            _read_stored_table(inputs, output, table_name), count
        )
    summaries = summarize(_load_records(inputs, None)).drop("evaluated_at")
    last_calls = inputs.calls.groupBy("experiment_id").agg(
        F.expr("max(called_at) AS evaluated_at")
    )
    timestamped_summaries = with_experiment_names(
        summaries.join(last_calls, "experiment_id"), inputs.experiments
    )
    return reports.list_latest_summaries(timestamped_summaries, count)


def report_record_metrics(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """List each experiment's patients in descending order of F1."""
    return reports.list_records(_load_records(Inputs(spark, data_dir), output))


def best_worst_records(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Show the highest- and lowest-scoring patient for each experiment."""
    return reports.list_best_and_worst_records(
        _load_records(Inputs(spark, data_dir), output)
    )


def report_code_comparison(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """List each patient's extracted and expected codes side by side."""
    return reports.list_matches(_load_matches(Inputs(spark, data_dir), output))
