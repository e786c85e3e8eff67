"""End-to-end experiment pipeline: extract codes from clinical text and score them."""

from pyspark.sql import DataFrame

from chartloom.experiment import Experiment
from chartloom.inference import Backend
from chartloom.operators.batching import group_batches
from chartloom.operators.codes import flatten_results
from chartloom.operators.extraction import OnError, extract, build_run_log
from chartloom.operators.scoring import match_codes, score_records, summarize
from chartloom.runs.outputs import (
    CALL_LOG_TABLE,
    CODES_TABLE,
    MATCHES_TABLE,
    RECORDS_TABLE,
    RESULTS_TABLE,
    SUMMARY_TABLE,
)
from chartloom.runs.recording import durable
from chartloom.sources.tables import Store


def store_results(
    batches: DataFrame,
    experiment: Experiment,
    backend: Backend,
    store: Store,
    on_error: OnError = "record",
) -> DataFrame:
    """Send each batch group to the backend once, overwrite the results table and return it.

    Downstream steps read the stored rows, so they cannot trigger another model call. Paid responses are logged as they
    arrive and reused by reruns against the same store.
    """
    groups = group_batches(batches, experiment.batch_group_size)
    return store.table(RESULTS_TABLE).replace(
        extract(groups, experiment, durable(backend, store), on_error)
    )


def store_scores(codes: DataFrame, truth: DataFrame, store: Store) -> DataFrame:
    """Overwrite the three evaluation tables and return the summary."""
    matches = store.table(MATCHES_TABLE).replace(match_codes(codes, truth))
    records = store.table(RECORDS_TABLE).replace(score_records(matches))
    return store.table(SUMMARY_TABLE).replace(summarize(records))


def run(
    batches: DataFrame,
    truth: DataFrame,
    experiment: Experiment,
    backend: Backend,
    store: Store,
    on_error: OnError = "record",
) -> DataFrame:
    """Run extraction and scoring on the staged inputs, overwrite all six output tables and return the summary."""
    store.table(CALL_LOG_TABLE).replace(build_run_log(batches, experiment))
    results = store_results(batches, experiment, backend, store, on_error)
    return store_scores(
        store.table(CODES_TABLE).replace(flatten_results(results)), truth, store
    )
