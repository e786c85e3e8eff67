"""Streaming jobs that monitor model service health from the call log."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.dates import moment, period_number
from chartloom.operators.replies import parse_replies
from chartloom.sources.tables import Store
from chartloom.streaming.job import StreamJob
from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import lookup_join

BURSTS_SCHEMA = (
    "model_name string, first_failure_at timestamp_ntz, last_failure_at timestamp_ntz,"
    " failed_calls bigint, patients bigint"
)
HOURLY_KEYS = ["experiment_id", "window_start"]
SPAN_KEYS = ["model_name", "first_failure_at", "last_failure_at"]


def _aggregate_hourly(calls: DataFrame) -> DataFrame:
    return (
        calls.distinct()
        .groupBy(*HOURLY_KEYS)
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(status = 'failed') AS failed_calls"),
            F.expr("count_if(status = 'unparsable') AS unparsable_calls"),
            F.expr("avg(latency_ms) AS mean_latency_ms"),
            F.expr("max(latency_ms) AS max_latency_ms"),
        )
    )


def build_hourly_health_job(calls: DataFrame, store: Store) -> StreamJob:
    """Build a job that tracks latency and counts of calls, failures and unparsable replies per experiment and hour.

    Calls are logged without their text, and each micro-batch recomputes only the hours it affects. Unlike streaming
    deduplication, this drops large numbers of duplicates before the shuffle and keeps no per-call state.
    """
    hour = F.expr(
        "CAST(date(called_at) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(called_at)) AS window_start"
    )
    outcomes = parse_replies(calls).select(
        "experiment_id", hour, "response_id", "status", "latency_ms"
    )
    outcome_log = store.table(
        "call_outcomes", schema=outcomes.schema, bucket_by="window_start"
    )
    health_table = store.table(
        "call_health", HOURLY_KEYS, _aggregate_hourly(outcomes).schema
    )

    def process_micro_batch(micro_batch: DataFrame) -> None:
        affected_hours = materialize(
            outcome_log.append(micro_batch.distinct()).select(*HOURLY_KEYS).distinct(),
            "hours",
        )
        health_table.upsert(_aggregate_hourly(outcome_log.read(among=affected_hours)))

    return StreamJob(
        "call_health", store, outcomes, process_micro_batch, health_table.read
    )


def _merge_failure_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each model's spans that are at most `gap` apart. Counts are reset to null when spans are merged."""
    window = Window.partitionBy("model_name").orderBy(
        "first_failure_at", "last_failure_at"
    )
    previous_max_end = F.max("last_failure_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = F.coalesce(
        F.col("first_failure_at") - previous_max_end > gap, F.lit(True)
    )
    sessionized = spans.withColumn("opens", is_new_burst).withColumn(
        "burst", F.count_if("opens").over(window)
    )
    merged = sessionized.groupBy("model_name", "burst").agg(
        F.expr("min(first_failure_at) AS first_failure_at"),
        F.expr("max(last_failure_at) AS last_failure_at"),
        *(
            F.expr(f"if(count(*) = 1, max({name}), NULL) AS {name}")
            for name in ("failed_calls", "patients")
        ),
    )
    return merged.drop("burst")


def build_failure_bursts_job(
    calls: DataFrame,
    experiments: DataFrame,
    store: Store,
    gap: timedelta = timedelta(minutes=10),
    min_calls: int = 3,
) -> StreamJob:
    """Build a job that tracks bursts per model: at least `min_calls` failed calls, each within `gap` of the last.

    Session windows would need a watermark and put all of a model's failures in one task. Instead, failures are
    pre-aggregated into time buckets of length `gap`. A bucket's failures all belong to one burst, so only the
    per-bucket spans are sorted, and their number depends only on elapsed time. Counts are then recomputed for the
    bursts that a micro-batch affects.
    """
    failure_log = store.table("failed_calls")
    bursts_table = store.table("failure_bursts", schema=BURSTS_SCHEMA)
    failures = (
        calls.filter("raw_response IS NULL")
        .join(experiments, "experiment_id")
        .select(
            "model_name",
            "response_id",
            "patient_id",
            "called_at",
            period_number("called_at", gap).alias("period"),
        )
    )

    def process_micro_batch(micro_batch: DataFrame) -> None:
        new_spans = (
            failure_log.append(micro_batch)
            .groupBy("model_name", "period")
            .agg(
                F.expr("min(called_at) AS first_failure_at"),
                F.expr("max(called_at) AS last_failure_at"),
            )
        )
        all_spans = bursts_table.read().unionByName(
            new_spans.drop("period"), allowMissingColumns=True
        )
        merged_spans = materialize(_merge_failure_spans(all_spans, gap), "spans")
        affected_spans = merged_spans.filter("failed_calls IS NULL").select(*SPAN_KEYS)
        earliest, latest = affected_spans.selectExpr(
            "min(first_failure_at)", "max(last_failure_at)"
        ).first()
        candidates = failure_log.read().filter(
            F.col("called_at").between(moment(earliest), moment(latest))
        )
        period = F.explode(
            F.sequence(
                period_number("first_failure_at", gap),
                period_number("last_failure_at", gap),
            )
        )
        burst_calls = lookup_join(
            candidates,
            affected_spans.withColumn("period", period),
            ["model_name", "period"],
            "inner",
        )
        updated_bursts = burst_calls.groupBy(*SPAN_KEYS).agg(
            F.expr("count(DISTINCT response_id) AS failed_calls"),
            F.expr("count(DISTINCT patient_id) AS patients"),
        )
        bursts_table.replace(
            merged_spans.filter("failed_calls IS NOT NULL").unionByName(updated_bursts)
        )

    def read_bursts() -> DataFrame:
        return bursts_table.read().filter(f"failed_calls >= {min_calls}")

    return StreamJob(
        "failure_bursts", store, failures, process_micro_batch, read_bursts
    )
