"""Run multiple experiments sequentially and write their results to shared history tables."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.experiment import Experiment
from chartloom.inference import Backend
from chartloom.operators.batching import group_batches, deduplicate_groups_by_range
from chartloom.operators.codes import with_code_list
from chartloom.operators.extraction import extract, build_run_log
from chartloom.operators.scoring import match_codes, score_records, summarize
from chartloom.runs.history import (
    RUN_LOG_TABLE,
    RUN_RECORDS_TABLE,
    RUN_SUMMARIES_TABLE,
    replace_experiment_rows,
)
from chartloom.runs.recording import durable
from chartloom.sources.calls import CASE_KEYS
from chartloom.sources.tables import Store
from chartloom.toolkit.scratch import materialize, working_scope


def _run_experiment(
    log_entry: DataFrame,
    groups: DataFrame,
    truth: DataFrame,
    experiment: Experiment,
    backend: Backend,
    store: Store,
) -> None:
    results = with_code_list(extract(groups, experiment, durable(backend, store)))
    responses = materialize(
        results.select(*CASE_KEYS, "experiment_name", "status", "codes"), "answers"
    )
    counts = responses.selectExpr(
        "count(*) AS requests", "count_if(status != 'failed') AS answered_requests"
    ).first()
    log_entry = log_entry.withColumns(
        {name: F.lit(count).cast("bigint") for name, count in counts.asDict().items()}
    )
    codes = responses.withColumn("icd10_code_normalized", F.explode("codes"))
    replace_experiment_rows(log_entry, store, RUN_LOG_TABLE, experiment.experiment_id)
    records = replace_experiment_rows(
        score_records(match_codes(codes, truth)),
        store,
        RUN_RECORDS_TABLE,
        experiment.experiment_id,
    )
    replace_experiment_rows(
        summarize(records), store, RUN_SUMMARIES_TABLE, experiment.experiment_id
    )


def run_sequentially(
    batches: DataFrame,
    truth: DataFrame,
    experiments: Sequence[Experiment],
    backend_factory: Callable[[Experiment], Backend],
    store: Store,
) -> None:
    """Run extraction and scoring for each experiment, and upsert its log entry, record scores and summary.

    Charts are grouped once per group size and reused across experiments. Each run is written before the next starts,
    so completed runs stay in the history after a crash.
    """

    @cache
    def get_groups(group_size: int) -> DataFrame:
        return materialize(
            deduplicate_groups_by_range(group_batches(batches, group_size)), "groups"
        )

    for experiment in experiments:
        groups = get_groups(max(experiment.batch_group_size or 0, 0))
        with working_scope():
            _run_experiment(
                build_run_log(batches, experiment),
                groups,
                truth,
                experiment,
                backend_factory(experiment),
                store,
            )


def list_latest_runs(store: Store) -> DataFrame:
    """Return each experiment's stored summary with its request counts and `recency_rank` (1 is the most recent)."""
    counts = (
        store.table(RUN_LOG_TABLE)
        .read()
        .select("experiment_id", "requests", "answered_requests")
    )
    runs = store.table(RUN_SUMMARIES_TABLE).read().join(counts, "experiment_id", "left")
    rank = F.expr(
        "bigint(row_number() OVER (ORDER BY evaluated_at DESC, experiment_id DESC))"
    )
    return runs.withColumn("recency_rank", rank).orderBy("recency_rank")
