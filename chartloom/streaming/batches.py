"""Streaming jobs over staged clinical batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.ranges import format_range
from chartloom.operators.baselines import extract_explicit_codes
from chartloom.sources.tables import Store
from chartloom.streaming.job import StreamJob, build_upsert_job


def build_ready_groups_job(
    batches: DataFrame, store: Store, group_size: int = 8
) -> StreamJob:
    """Build a job that emits each group of `group_size` batch numbers (1-8, 9-16, ...) once it is complete.

    State per group is one timestamp per batch number, regardless of chart length or how often a batch is resent.
    """
    indexed_batches = batches.filter(
        "patient_id IS NOT NULL AND batch_number >= 1"
    ).selectExpr(
        "*",
        f"(batch_number - 1) % {group_size} AS place",
        "batch_number - place AS first_number",
    )
    arrival_cols = [f"arrival_{offset}" for offset in range(group_size)]
    groups = indexed_batches.groupBy("patient_id", "first_number").agg(
        *(
            F.expr(f"min(if(place = {offset}, loaded_at, NULL)) AS {name}")
            for offset, name in enumerate(arrival_cols)
        )
    )
    ready_groups = groups.dropna(subset=arrival_cols).select(
        "patient_id",
        format_range("first_number", F.expr(f"first_number + {group_size - 1}")).alias(
            "batch_group_range"
        ),
        F.array_min(F.array(*arrival_cols)).alias("opened_at"),
        F.array_max(F.array(*arrival_cols)).alias("ready_at"),
    )
    return build_upsert_job(
        "ready_groups", store, ready_groups, ["patient_id", "batch_group_range"]
    )


def build_patient_written_codes_job(batches: DataFrame, store: Store) -> StreamJob:
    """Build a job that tracks the explicit codes in each patient's chart, with their first and last load times."""
    keys = ["patient_id", "icd10_code"]
    patient_codes = (
        extract_explicit_codes(batches, "loaded_at", "max_event_date")
        .groupBy(*keys)
        .agg(
            F.expr("min(loaded_at) AS first_loaded_at"),
            F.expr("max(loaded_at) AS last_loaded_at"),
            F.expr("max(max_event_date) AS last_event_date"),
        )
    )
    return build_upsert_job("written_codes", store, patient_codes, keys)
