"""Resumable extraction that checkpoints results after each wave, so a restart doesn't repeat paid calls."""

from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.experiment import Experiment
from chartloom.inference import Backend
from chartloom.operators.batching import GROUP_KEY, group_batches
from chartloom.operators.extraction import extract
from chartloom.runs.recording import durable
from chartloom.runs.waves import in_waves
from chartloom.sources.tables import Store
from chartloom.toolkit.scratch import working_scope
from chartloom.toolkit.skew import lookup_join

RESULTS = "resumable_results"
GROUPS_PER_WAVE = 1_000_000


def _settings_digest(experiment: Experiment) -> str:
    """Hash the settings that affect results: the model, prompts, call options and group size."""
    return sha256(repr(replace(experiment, experiment_name="")).encode()).hexdigest()


def extract_remaining(
    batches: DataFrame,
    experiment: Experiment,
    backend: Backend,
    store: Store,
    groups_per_wave: int = GROUPS_PER_WAVE,
    stop_after: int | None = None,
) -> DataFrame:
    """Run extraction for groups with no stored result yet, and return all of the experiment's results.

    Each wave is committed atomically, and paid responses are logged in smaller waves within it. `stop_after` limits
    the number of waves, e.g. to stay within a budget. Stored failures are not retried. `attempt` numbers the runs
    that wrote rows. Raises ValueError if the settings differ from those of the stored results.
    """
    table = store.table(RESULTS, keys=["experiment_id", *GROUP_KEY])
    experiment_filter = F.col("experiment_id") == experiment.experiment_id
    attempt, digest = 1, _settings_digest(experiment)
    groups = group_batches(batches, experiment.batch_group_size)
    if table.exists():
        stored_results = table.read().filter(experiment_filter)
        last_attempt, stored_digest = stored_results.agg(
            F.max("attempt"), F.max("settings")
        ).first()
        if stored_digest not in (None, digest):
            raise ValueError(
                f"{experiment.experiment_id!r} was begun with other settings; give it another output."
            )
        attempt += last_attempt or 0
        join_keys = [*GROUP_KEY, "batch_group_range"]
        groups = lookup_join(
            groups, stored_results.select(*join_keys), join_keys, "left_anti"
        )

    audit_columns = {
        "attempt": F.lit(attempt).cast("bigint"),
        "settings": F.lit(digest),
    }
    for wave in in_waves(groups, groups_per_wave)[:stop_after]:
        if not (wave.isEmpty() and table.exists()):
            with working_scope():
                table.upsert(
                    extract(wave, experiment, durable(backend, store)).withColumns(
                        audit_columns
                    )
                )
    return table.read().filter(experiment_filter)
