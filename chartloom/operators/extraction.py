"""From batch groups, through a model, to one result per group."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.experiment import Experiment
from chartloom.functions.codes import extract_code_items
from chartloom.inference import Backend, ReplayBackend
from chartloom.inference.prompts import SENDABLE_CONDITION, build_coding_requests
from chartloom.operators.codes import explode_items
from chartloom.operators.replies import parse_replies, result_fields
from chartloom.sources.calls import REQUEST_KEYS

OnError = Literal["record", "raise"]

RESULT_COLUMNS = [
    "experiment_id",
    "experiment_name",
    "patient_id",
    "group_number",
    "batch_group_range",
    "min_date",
    "max_date",
    "clinical_text",
    "status",
    "error_message",
    "raw_response",
    "llm_response",
    "icd10_codes_json",
    "batch_group_summary",
    "num_codes_extracted",
    "model_used",
    "extracted_at",
]


def _parse_results(answered: DataFrame, experiment: Experiment) -> DataFrame:
    return parse_replies(answered).withColumns(
        {
            **result_fields(),
            "status": F.expr(f"if({SENDABLE_CONDITION}, status, 'not_sent')"),
            "experiment_name": F.lit(experiment.experiment_name),
            "model_used": F.lit(experiment.model_name),
            "extracted_at": F.current_timestamp(),
        }
    )


def _raise_on_failure(answered: DataFrame) -> DataFrame:
    failure = "raise_error(concat('A model call failed: ', coalesce(error_message, 'no reply')))"
    return answered.withColumn(
        "raw_response",
        F.expr(
            f"if({SENDABLE_CONDITION} AND raw_response IS NULL, {failure}, raw_response)"
        ),
    )


def extract(
    groups: DataFrame,
    experiment: Experiment,
    backend: Backend,
    on_error: OnError = "record",
) -> DataFrame:
    """Ask the backend about each group and parse its reply; returns RESULT_COLUMNS.

    `status` is 'parsed', 'unparsable', 'failed', or 'not_sent' for a group without patient or range. With
    `on_error="raise"` a failed call fails the job instead. Every action on the result calls the backend again,
    so store it before using it twice.
    """
    if on_error not in ("record", "raise"):
        raise ValueError(f"on_error must be 'record' or 'raise', not {on_error!r}.")
    answered = backend.complete(build_coding_requests(groups, experiment))
    if on_error == "raise":
        answered = _raise_on_failure(answered)
    return _parse_results(answered, experiment).select(*RESULT_COLUMNS)


def get_recorded_results(
    outlines: DataFrame, calls: DataFrame, experiment_id: str
) -> DataFrame:
    """The parsed recorded reply to each patient and range of `outlines`. Unlike `extract` this needs no text."""
    requests = outlines.withColumn("experiment_id", F.lit(experiment_id))
    parsed = parse_replies(ReplayBackend(calls, experiment_id).complete(requests))
    return parsed.withColumns(
        {**result_fields(), "extracted_at": F.current_timestamp()}
    ).drop("envelope", "body")


def extract_codes(
    groups: DataFrame, experiment: Experiment, backend: Backend
) -> DataFrame:
    """Ask the backend about each group and return just the code items, for when no results need be kept."""
    parsed = parse_replies(backend.complete(build_coding_requests(groups, experiment)))
    return explode_items(
        parsed.select(
            *REQUEST_KEYS, "group_number", extract_code_items("body").alias("items")
        )
    )


def build_run_log(batches: DataFrame, experiment: Experiment) -> DataFrame:
    """One row with a run's variables, time and input size. num_patients_processed counts batch rows."""
    per_patient = batches.groupBy("patient_id").count()
    return per_patient.agg(
        F.lit(experiment.experiment_id).alias("experiment_id"),
        F.lit(experiment.experiment_name).alias("experiment_name"),
        F.lit(experiment.model_name).alias("model_name"),
        F.expr("current_timestamp() AS run_timestamp"),
        F.expr("coalesce(sum(count), 0) AS num_patients_processed"),
        F.expr("count(patient_id) AS num_distinct_patients"),
    )
