"""Whole-chart code extraction with a fallback to smaller batch groups, so that no patient is silently dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.experiment import Experiment
from chartloom.inference import Backend
from chartloom.operators.batching import (
    group_batches,
    deduplicate_groups_by_range,
    build_whole_chart_groups,
)
from chartloom.operators.codes import with_code_list
from chartloom.operators.extraction import extract
from chartloom.runs.recording import durable, log_free_replies
from chartloom.sources.staging import filter_patients
from chartloom.sources.tables import Store
from chartloom.toolkit.scratch import materialize

RESULTS_TABLE = "fallback_results"

ROUTE_EXPR = """CASE
    WHEN unsent THEN 'not_sent'
    WHEN fallback_requests = 0 THEN 'whole_chart'
    WHEN fallback_parsed = fallback_requests THEN 'groups'
    WHEN fallback_parsed > 0 THEN 'partial'
    ELSE 'failed'
END"""


def _extract_and_log(
    groups: DataFrame, experiment: Experiment, backend: Backend, store: Store
) -> DataFrame:
    """Run extraction once, log the responses, and return the patient ID, status and codes of each group."""
    results = with_code_list(extract(groups, experiment, durable(backend, store)))
    responses = materialize(
        results.drop("clinical_text", "llm_response", "icd10_codes_json"), "answers"
    )
    log_free_replies(responses, backend, store)
    return responses.select("patient_id", "status", "codes")


def _aggregate_by_patient(
    chart_results: DataFrame, group_results: DataFrame
) -> DataFrame:
    """Aggregate both passes into one row per patient, exploding codes so that they are deduplicated map-side."""
    results = chart_results.withColumn("again", F.lit(False)).unionByName(
        group_results.withColumn("again", F.lit(True))
    )
    codes = results.selectExpr(
        "* EXCEPT (codes)", "posexplode_outer(codes) AS (place, code)"
    )
    flagged_codes = codes.withColumn("counts", F.expr("again AND nvl(place, 0) = 0"))
    patients = flagged_codes.groupBy("patient_id").agg(
        F.expr("bool_or(status = 'not_sent') AS unsent"),
        F.expr("count_if(counts) AS fallback_requests"),
        F.expr("count_if(counts AND status = 'parsed') AS fallback_parsed"),
        F.expr("sort_array(collect_set(nullif(code, ''))) AS codes"),
    )
    return patients.selectExpr(
        "patient_id",
        f"{ROUTE_EXPR} AS route",
        "fallback_requests",
        "fallback_parsed",
        "codes",
    )


def extract_with_fallback(
    batches: DataFrame,
    primary: Experiment,
    primary_backend: Backend,
    fallback: Experiment,
    fallback_backend: Backend,
    store: Store,
) -> DataFrame:
    """Extract from whole charts, retry failed or unparsable ones in fallback groups, and write one row per patient.

    `route` is 'whole_chart' or 'not_sent', or after a retry 'groups', 'partial' or 'failed' when all, some or none of
    the group responses were parsed. Raw responses and errors from both passes are written to the store's call log.
    """
    chart_results = _extract_and_log(
        build_whole_chart_groups(batches), primary, primary_backend, store
    )
    retry_batches = filter_patients(
        batches, chart_results.filter("status IN ('failed', 'unparsable')")
    )
    group_results = _extract_and_log(
        deduplicate_groups_by_range(
            group_batches(retry_batches, fallback.batch_group_size)
        ),
        fallback,
        fallback_backend,
        store,
    )
    return store.table(RESULTS_TABLE).replace(
        _aggregate_by_patient(chart_results, group_results)
    )
