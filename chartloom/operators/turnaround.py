"""Measure the latency from loading a batch to the first reply that covers it."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.dates import seconds_between
from chartloom.operators.coverage import (
    BATCH_KEYS,
    join_by_batch_range,
    split_hot_batches,
)
from chartloom.toolkit.ordering import with_preceding_aggregates
from chartloom.toolkit.scratch import materialize

LOAD_KEYS = [*BATCH_KEYS, "loaded_at"]
REPLY_STRUCT_EXPR = "struct(called_at, response_id) AS reply"


def _asof_join_replies(loads: DataFrame, replies: DataFrame) -> DataFrame:
    """As-of join each load to its next reply by scanning the batch's merged timeline from latest to earliest."""
    reply_events = join_by_batch_range(
        replies, loads.select(*BATCH_KEYS).distinct()
    ).selectExpr(*BATCH_KEYS, "called_at happened_at", REPLY_STRUCT_EXPR)
    load_events = loads.selectExpr(*BATCH_KEYS, "loaded_at AS happened_at").distinct()
    timeline = materialize(
        load_events.unionByName(reply_events, allowMissingColumns=True), "timeline"
    )
    descending_order = [F.desc("happened_at"), F.isnull("reply")]
    with_next_reply = with_preceding_aggregates(
        timeline, BATCH_KEYS, descending_order, minimums={"next_reply": "reply"}
    ).filter("reply IS NULL")
    return with_next_reply.selectExpr(
        *BATCH_KEYS, "happened_at AS loaded_at", "next_reply AS reply"
    )


def find_first_replies(
    loads: DataFrame, replies: DataFrame, max_wait: timedelta
) -> DataFrame:
    """For each distinct load (LOAD_KEYS), return the first reply covering its batch within `max_wait`, if any."""
    regular_loads, hot_loads = split_hot_batches(loads)
    candidates = join_by_batch_range(replies, regular_loads).selectExpr(
        *LOAD_KEYS, REPLY_STRUCT_EXPR
    )
    if hot_loads is not None:
        candidates = candidates.unionByName(_asof_join_replies(hot_loads, replies))
    loaded_at = F.col("loaded_at")
    answered_at = F.col("reply.called_at")
    on_time = candidates.filter(
        (answered_at - loaded_at).between(timedelta(0), max_wait)
    )
    first_replies = (
        loads.unionByName(on_time, allowMissingColumns=True)
        .groupBy(*LOAD_KEYS)
        .agg(F.expr("min(reply) AS reply"))
    )
    wait_seconds = seconds_between(loaded_at, answered_at)
    return first_replies.select(
        *LOAD_KEYS,
        "reply.response_id",
        answered_at.alias("answered_at"),
        wait_seconds.alias("wait_seconds")
    )
