"""Jobs that audit source data, model replies and the evidence that replies cite."""

from pyspark.sql import DataFrame, SparkSession

from chartloom.analysis import audits, evidence, grading, monitoring, validity
from chartloom.inference.offline import offline_grader
from chartloom.inference.service import resolve_service_backend
from chartloom.operators.codes import get_current_codes
from chartloom.runs.recording import REQUESTS_PER_WAVE, RecordingBackend
from chartloom.sources.inputs import Inputs
from chartloom.sources.tables import Store


def source_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows with missing, padded, duplicate or inconsistent values."""
    inputs = Inputs(spark, data_dir)
    return audits.check_sources(inputs.batches, inputs.truth)


def batch_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which charts have sequence gaps or duplicate, conflicting or out-of-order batches."""
    return audits.audit_sequences(Inputs(spark, data_dir).batches)


def truth_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the empty, mistyped, unknown or duplicate expected codes that distort the scores."""
    inputs = Inputs(spark, data_dir)
    return audits.audit_labels(inputs.truth, inputs.catalog)


def evaluation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stage at which labelled patients drop out of each experiment and are excluded from its scores."""
    inputs = Inputs(spark, data_dir)
    return monitoring.compute_coverage(
        inputs.batches, inputs.truth, inputs.calls_to_parse, inputs.experiments
    )


def response_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each experiment's replies violate the requested format."""
    return monitoring.check_format_compliance(Inputs(spark, data_dir).calls_to_parse)


def reply_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each experiment's reply envelopes and code fences, to detect changes in a service's format."""
    return monitoring.summarize_response_formats(Inputs(spark, data_dir).calls_to_parse)


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which errors tend to be followed by a successful call, to identify retryable errors."""
    return monitoring.summarize_error_recovery(Inputs(spark, data_dir).calls)


def token_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each experiment's daily token usage and the tokens wasted on unusable replies."""
    return monitoring.compute_daily_token_usage(Inputs(spark, data_dir).calls_to_parse)


def code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in each experiment's code distribution and report the code with the largest increase."""
    return monitoring.compute_monthly_drift(
        get_current_codes(Inputs(spark, data_dir).calls_to_parse)
    )


def approx_patients_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count for each code, per month and overall."""
    return monitoring.estimate_patients_per_code(
        get_current_codes(Inputs(spark, data_dir).calls_to_parse)
    )


def invalid_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extracted codes that are not billable: malformed, unknown, too general or retired."""
    inputs = Inputs(spark, data_dir)
    return validity.find_invalid_codes(
        get_current_codes(inputs.calls_to_parse), inputs.catalog
    )


def code_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw spellings changed by normalization, to verify that it never turns one code into another."""
    return validity.summarize_raw_spellings(
        get_current_codes(Inputs(spark, data_dir).calls_to_parse)
    )


def suggest_code_repairs(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest billable spelling for each extracted code that isn't in the catalog."""
    inputs = Inputs(spark, data_dir)
    return validity.suggest_repairs(
        get_current_codes(inputs.calls_to_parse), inputs.catalog, max_distance
    )


def clinical_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the individual events in the batch texts by patient and evidence id."""
    return evidence.chart_events(Inputs(spark, data_dir).batches_to_search)


def evidence_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the citations for every code in the current replies."""
    return evidence.cited_evidence(
        get_current_codes(Inputs(spark, data_dir).calls_to_parse, ["citations"])
    )


def evidence_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate citations against the charts to find hallucinated, misattributed or inaccurate ones."""
    inputs = Inputs(spark, data_dir)
    citations = evidence.cited_evidence(
        get_current_codes(inputs.calls_to_parse, ["citations"])
    )
    return evidence.ground_citations(
        citations, evidence.chart_events(inputs.batches_to_search)
    )


def missed_documented_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find billable codes that appear in a prompt's text but not in its reply. Does not require labels."""
    inputs = Inputs(spark, data_dir)
    return evidence.overlooked_codes(
        inputs.batches_to_search, inputs.calls_to_parse, inputs.catalog
    )


def judge_justifications(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "grader",
    concurrency: int = 32,
    requests_per_wave: int = REQUESTS_PER_WAVE,
    output: str | None = None,
) -> DataFrame:
    """Grade each code against its cited chart entries using the configured model service, and store the grades.

    `model_name` identifies the grading model on that service. Raw replies are logged after each wave of requests, so
    a restart sends only unanswered requests. If no service is configured, the job is a dry run that uses the offline
    rule-based grader, as recorded in graded_by.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output)
    grader, service = resolve_service_backend(
        spark, grading.grader(model_name), offline_grader, concurrency
    )
    backend = RecordingBackend(
        service, store.table("grading_calls"), requests_per_wave=requests_per_wave
    )
    codes = get_current_codes(inputs.calls_to_parse, ["justification", "citations"])
    grades = grading.grade_codes(
        codes, evidence.chart_events(inputs.batches_to_search), grader, backend
    )
    return store.table("justification_grades").replace(grades)
