"""Jobs that extract codes from charts and model replies."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from chartloom.experiment import Experiment
from chartloom.inference import Backend, ReplayBackend, RuleBackend
from chartloom.inference.offline import offline_coder
from chartloom.inference.service import resolve_service_backend
from chartloom.operators.baselines import count_mentions, match_descriptions
from chartloom.operators.batching import build_fixed_size_groups
from chartloom.operators.codes import flatten_calls
from chartloom.operators.extraction import extract_codes, build_run_log
from chartloom.operators.replies import parse_replies, result_fields, salvage_codes
from chartloom.plans.defaults import BASELINE_EXPERIMENT, GROUP_SIZE, GROUPED_EXPERIMENT
from chartloom.runs import full, outputs, recording
from chartloom.sources.calls import CALL_KEYS
from chartloom.sources.inputs import Inputs
from chartloom.sources.tables import Store


def extraction_results(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_id: str = BASELINE_EXPERIMENT,
    backend: Backend | None = None,
    output: str | None = None,
) -> DataFrame:
    """Extract codes from each patient's whole chart in one model call and store the parsed replies."""
    inputs = Inputs(spark, data_dir)
    experiment = replace(inputs.experiment(experiment_id), batch_group_size=None)
    backend = backend or ReplayBackend(inputs.calls, experiment_id)
    results = full.store_results(
        inputs.batches, experiment, backend, Store(spark, output)
    )
    return results.drop("group_number", "status", "error_message", "raw_response")


def live_model_extraction(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_id: str = GROUPED_EXPERIMENT,
    concurrency: int = 32,
    requests_per_wave: int = recording.REQUESTS_PER_WAVE,
    output: str | None = None,
) -> DataFrame:
    """Send each group's prompt to the configured model service with bounded concurrency and store the replies.

    Raw replies are logged after each wave, and a restart sends only unanswered requests. To score or analyse the
    replies in other jobs, append "+store:<output>" to the data directory.
    If no service is configured, this is a dry run that uses offline rules and is flagged as such in model_name.
    """
    inputs = Inputs(spark, data_dir)
    experiment, backend = resolve_service_backend(
        spark, inputs.experiment(experiment_id), offline_coder, concurrency
    )
    return recording.record_calls(
        inputs.batches, experiment, backend, Store(spark, output), requests_per_wave
    )


def call_log(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_id: str = BASELINE_EXPERIMENT,
    output: str | None = None,
) -> DataFrame:
    """Store a run's parameters, timestamp and input size."""
    inputs = Inputs(spark, data_dir)
    run_log = build_run_log(inputs.batches, inputs.experiment(experiment_id))
    return Store(spark, output).table(outputs.CALL_LOG_TABLE).replace(run_log)


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap and parse each logged reply, flagging failed calls and unparsable replies."""
    # Duplicate calls are identical, so hash-based deduplication on whole rows avoids sorting any text.
    parsed = parse_replies(
        Inputs(spark, data_dir).calls.select(*CALL_KEYS, "raw_response").distinct()
    )
    fields = result_fields()
    return parsed.withColumns(fields).select(
        *CALL_KEYS, "status", "llm_response", *fields
    )


def extracted_codes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store one normalised row per code in each experiment's current replies, with its justification and evidence."""
    inputs = Inputs(spark, data_dir)
    return (
        Store(spark, output)
        .table(outputs.CODES_TABLE)
        .replace(flatten_calls(inputs.calls_to_parse, inputs.experiments))
    )


def salvage_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover codes from unparsable replies where possible, without calling the model again."""
    return salvage_codes(Inputs(spark, data_dir).calls_to_parse)


def rule_based_extraction(
    spark: SparkSession,
    data_dir: str,
    *,
    group_size: int = GROUP_SIZE,
    concurrency: int | None = None,
) -> DataFrame:
    """Run extraction with a rule-based backend that returns the codes appearing explicitly in the text."""
    groups = build_fixed_size_groups(Inputs(spark, data_dir).batches, group_size)
    experiment = Experiment(
        "written_codes", "Codes written in the text", "rule", group_size
    )
    return count_mentions(extract_codes(groups, experiment, RuleBackend(concurrency)))


def dictionary_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conditions by matching catalog descriptions against chart text."""
    inputs = Inputs(spark, data_dir)
    return match_descriptions(inputs.batches_to_search, inputs.catalog)
