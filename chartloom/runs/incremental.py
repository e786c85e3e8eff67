"""Daily incremental extraction that reprocesses only patients with newly loaded batches.

Each result row records its patient's source row count and latest load time. Late-arriving files are therefore detected
regardless of their timestamps, and progress is committed atomically with the results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.experiment import Experiment
from chartloom.inference import Backend
from chartloom.operators.batching import build_whole_chart_groups
from chartloom.operators.extraction import extract
from chartloom.runs.recording import durable
from chartloom.sources.calls import CASE_KEYS
from chartloom.sources.tables import Store
from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import lookup_join

RESULTS_TABLE = "incremental_results"


def _read_experiment_rows(store: Store, experiment_id: str) -> DataFrame:
    return (
        store.table(RESULTS_TABLE)
        .read()
        .filter(F.col("experiment_id") == experiment_id)
    )


def get_last_run_number(store: Store, experiment_id: str) -> int:
    """Return the number of the experiment's latest run that wrote rows, or 0 if there is none."""
    if not store.table(RESULTS_TABLE).exists():
        return 0
    return (
        _read_experiment_rows(store, experiment_id).agg(F.max("run_number")).first()[0]
        or 0
    )


def refresh_results(
    batches: DataFrame,
    experiment: Experiment,
    backend: Backend,
    store: Store,
    first_action: str = "inserted",
) -> None:
    """Run whole-chart extraction for patients whose source row count or latest load time changed; upsert the results.

    `first_action` is the `last_action` value for rows written by the initial load.
    """
    table = store.table(RESULTS_TABLE, keys=CASE_KEYS)
    last_run_number = get_last_run_number(store, experiment.experiment_id)
    source_progress = batches.groupBy("patient_id").agg(
        F.expr(
            "struct(count(*) AS source_rows, CAST(max(loaded_at) AS timestamp_ntz) AS loaded_through) AS progress"
        )
    )
    if last_run_number:
        stored_progress = _read_experiment_rows(
            store, experiment.experiment_id
        ).selectExpr("patient_id", "progress AS known")
        changed = lookup_join(source_progress, stored_progress, ["patient_id"]).filter(
            "progress IS DISTINCT FROM known"
        )
        changed = changed.selectExpr(
            "patient_id",
            "progress",
            "nvl2(known, 'updated', 'inserted') AS last_action",
        )
        changed = materialize(changed, "changed-patients")
        if changed.isEmpty():
            return
        # Grouping reads its input more than once, so materialize it to avoid rescanning the full source.
        batches = materialize(
            lookup_join(batches, changed, ["patient_id"], "left_semi"), "changed-charts"
        )
    else:
        changed = source_progress.withColumn("last_action", F.lit(first_action))
    results = extract(
        build_whole_chart_groups(batches), experiment, durable(backend, store)
    )
    table.upsert(
        lookup_join(results, changed, ["patient_id"]).withColumn(
            "run_number", F.lit(last_run_number + 1)
        )
    )


def read_stored_results(store: Store, experiment_id: str) -> DataFrame:
    """Read an experiment's results, setting `last_action` to 'kept' on rows not written by the latest non-empty run."""
    action = F.expr(
        f"if(run_number = {get_last_run_number(store, experiment_id)}, last_action, 'kept')"
    )
    return _read_experiment_rows(store, experiment_id).withColumn("last_action", action)
