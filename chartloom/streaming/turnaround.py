"""Streaming job that joins clinical batches to replies to measure turnaround time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.dates import moment
from chartloom.operators.turnaround import LOAD_KEYS, find_first_replies
from chartloom.sources.tables import Store
from chartloom.streaming.job import StreamJob
from chartloom.toolkit.scratch import materialize

TURNAROUND_SCHEMA = (
    "patient_id string, batch_number bigint, loaded_at timestamp_ntz,"
    " response_id bigint, answered_at timestamp_ntz, wait_seconds bigint"
)
REPLY_COLUMNS = ["patient_id", "batch_group_range", "response_id", "called_at"]


def build_batch_turnaround_job(
    batches: DataFrame,
    calls: DataFrame,
    experiment_id: str,
    store: Store,
    deadline: timedelta = timedelta(hours=36),
) -> StreamJob:
    """Build a job that matches each loaded batch to the experiment's first reply covering it within `deadline`.

    Unmatched batches get nulls. A stream-stream outer join would need a watermark, so both streams are logged
    without their text instead. Each micro-batch rejoins only its own patients' rows that fall within `deadline` of
    its time range.
    """
    turnaround_table = store.table("batch_turnaround", LOAD_KEYS, TURNAROUND_SCHEMA)
    loads = batches.select(*LOAD_KEYS).dropna()
    replies = (
        calls.filter(F.col("experiment_id") == experiment_id)
        .filter("raw_response IS NOT NULL")
        .select(*REPLY_COLUMNS)
    )
    arrivals = loads.unionByName(replies, allowMissingColumns=True).selectExpr(
        "*", "nvl(loaded_at, called_at) seen_at"
    )
    arrival_log = store.table(
        "turnaround_arrivals", schema=arrivals.schema, bucket_by="patient_id"
    )

    def process_micro_batch(micro_batch: DataFrame) -> None:
        new_arrivals = arrival_log.append(micro_batch)
        earliest, latest = map(
            moment, new_arrivals.selectExpr("min(seen_at)", "max(seen_at)").first()
        )
        patient_arrivals = arrival_log.read(
            among=new_arrivals.select("patient_id").distinct()
        )
        affected = materialize(
            patient_arrivals.filter(
                F.col("seen_at").between(earliest - deadline, latest + deadline)
            ),
            "nearby",
        )
        affected_loads = affected.filter(F.col("loaded_at") <= latest).select(
            *LOAD_KEYS
        )
        turnaround_table.upsert(
            find_first_replies(
                affected_loads,
                affected.filter("called_at IS NOT NULL").select(*REPLY_COLUMNS),
                deadline,
            )
        )

    return StreamJob(
        "batch_turnaround", store, arrivals, process_micro_batch, turnaround_table.read
    )
