"""Jobs that read the tables as streams.

Each job processes all available files and returns its stored result. Rerunning with the same `output` resumes from
the checkpoint. To run continuously, call `start` on the job from `chartloom.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession

from chartloom.plans.defaults import GROUP_SIZE, GROUPED_EXPERIMENT
from chartloom.sources.inputs import Inputs
from chartloom.sources.tables import Store
from chartloom.streaming.batches import (
    build_patient_written_codes_job,
    build_ready_groups_job,
)
from chartloom.streaming.health import build_failure_bursts_job, build_hourly_health_job
from chartloom.streaming.replies import build_live_codes_job, live_scores
from chartloom.streaming.turnaround import build_batch_turnaround_job


def stream_ready_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    group_size: int = GROUP_SIZE,
    output: str | None = None
) -> DataFrame:
    """Emit each batch group for extraction as soon as all its batches have arrived."""
    return build_ready_groups_job(
        Inputs(spark, data_dir).batch_stream(), Store(spark, output), group_size
    ).catch_up()


def stream_rule_based_extraction(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Track the explicit codes in each patient's chart as batches arrive."""
    return build_patient_written_codes_job(
        Inputs(spark, data_dir).batch_stream(), Store(spark, output)
    ).catch_up()


def stream_extracted_codes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Track the codes in each request's current reply as calls arrive."""
    return build_live_codes_job(
        Inputs(spark, data_dir).call_stream(), Store(spark, output)
    ).catch_up()


def stream_experiment_scores(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Track each experiment's micro-averaged scores while it is running."""
    inputs = Inputs(spark, data_dir)
    return live_scores(
        inputs.call_stream(), inputs.truth, Store(spark, output)
    ).catch_up()


def stream_call_health(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Track failures, unparsable replies and latency by experiment and hour."""
    return build_hourly_health_job(
        Inputs(spark, data_dir).call_stream(), Store(spark, output)
    ).catch_up()


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Detect model outages from bursts of failed calls."""
    inputs = Inputs(spark, data_dir)
    return build_failure_bursts_job(
        inputs.call_stream(), inputs.experiments, Store(spark, output)
    ).catch_up()


def stream_batch_turnaround(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_id: str = GROUPED_EXPERIMENT,
    output: str | None = None
) -> DataFrame:
    """Track each batch's turnaround time from load to coding and flag batches not coded within 36 hours."""
    inputs = Inputs(spark, data_dir)
    return build_batch_turnaround_job(
        inputs.batch_stream(), inputs.call_stream(), experiment_id, Store(spark, output)
    ).catch_up()
