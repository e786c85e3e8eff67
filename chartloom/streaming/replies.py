"""Streaming jobs over the model replies in the call log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.codes import extract_code_items, extract_code_set
from chartloom.functions.scores import (
    COUNTS,
    MICRO_SCORES,
    rounded_ratio,
    score_columns,
)
from chartloom.operators.codes import explode_items
from chartloom.operators.replies import parse_replies
from chartloom.operators.scoring import TOTALS, match_codes
from chartloom.sources.calls import CASE_KEYS, REQUEST_KEYS
from chartloom.sources.tables import Store
from chartloom.streaming.job import StreamJob
from chartloom.toolkit.scratch import materialize

SUM_COLUMNS = ("total_records", *TOTALS)
RUNNING_TOTALS_SCHEMA = ", ".join(f"{name} bigint" for name in (*SUM_COLUMNS, "entry"))


def _get_latest_replies(
    calls: DataFrame, col_name: str, value_expr: Column
) -> DataFrame:
    """Return the response_id and `value_expr` of the latest reply per request, regardless of arrival order."""
    replies = parse_replies(calls.filter("raw_response IS NOT NULL")).withColumn(
        col_name, value_expr
    )
    latest = replies.groupBy(*REQUEST_KEYS).agg(
        F.expr(f"max(struct(called_at, response_id, {col_name})) AS reply")
    )
    return latest.select(*REQUEST_KEYS, "reply.response_id", f"reply.{col_name}")


def build_live_codes_job(calls: DataFrame, store: Store) -> StreamJob:
    """Build a job that tracks the codes in each request's latest reply. A newer reply with no codes clears them."""

    def explode_codes(replies: DataFrame) -> DataFrame:
        return explode_items(replies).select(
            *REQUEST_KEYS,
            "code_index",
            "response_id",
            "icd10_code",
            "icd10_code_normalized",
            "evidence_count",
        )

    latest_replies = _get_latest_replies(
        calls, "items", extract_code_items("body", ["evidence_count"])
    )
    codes_table = store.table(
        "live_codes", REQUEST_KEYS, explode_codes(latest_replies).schema
    )

    def process_micro_batch(micro_batch: DataFrame) -> None:
        replies = materialize(micro_batch, "delivery")
        codes_table.upsert(
            explode_codes(replies),
            clearing=replies.filter("nvl(array_size(items), 0) = 0"),
        )

    return StreamJob(
        "live_codes", store, latest_replies, process_micro_batch, codes_table.read
    )


def _sum_entries(entries: DataFrame, keys: list[str], version: int) -> DataFrame:
    sums = entries.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )
    return sums.withColumn("entry", F.lit(version).cast("bigint"))


def live_scores(calls: DataFrame, ground_truth: DataFrame, store: Store) -> StreamJob:
    """Build a job that tracks each experiment's totals and micro-averaged scores against static ground truth.

    Each micro-batch rescores only the cases it affects and appends the deltas from their previous counts to a ledger.
    This retracts the contributions of superseded replies, and a replayed micro-batch appends nothing new.
    The totals record the last ledger `entry` applied as a high-water mark, so only later entries are added.
    """
    latest_replies = _get_latest_replies(calls, "codes", extract_code_set("body"))
    requests_table = store.table(
        "live_request_codes",
        REQUEST_KEYS,
        latest_replies.schema,
        bucket_by="patient_id",
    )
    ledger = store.table(
        "live_score_ledger",
        schema=f"experiment_id string, patient_id string, {RUNNING_TOTALS_SCHEMA}",
        bucket_by="patient_id",
    )
    totals_table = store.table(
        "live_scores", schema=f"experiment_id string, {RUNNING_TOTALS_SCHEMA}"
    )

    def with_micro_scores(totals: DataFrame) -> DataFrame:
        return totals.withColumns(score_columns(MICRO_SCORES, TOTALS, rounded_ratio))

    def process_micro_batch(micro_batch: DataFrame) -> None:
        cases = materialize(
            requests_table.upsert(micro_batch).select(*CASE_KEYS).distinct(), "cases"
        )
        codes = requests_table.read(among=cases).selectExpr(
            *CASE_KEYS, "explode(codes) AS icd10_code_normalized"
        )
        new_counts = (
            match_codes(codes, ground_truth)
            .selectExpr(*CASE_KEYS, "1L", *COUNTS)
            .toDF(*CASE_KEYS, *SUM_COLUMNS)
        )
        retractions = ledger.read(among=cases).select(
            *CASE_KEYS, *((-F.col(name)).alias(name) for name in SUM_COLUMNS)
        )
        version = ledger.next_version()
        deltas = _sum_entries(new_counts.unionByName(retractions), CASE_KEYS, version)
        ledger.append(
            deltas.filter(" OR ".join(f"{name} != 0" for name in SUM_COLUMNS))
        )

        last_applied_version = totals_table.read().agg(F.max("entry")).first()[0] or 0
        pending = ledger.read(after=last_applied_version).filter(
            f"entry > {last_applied_version}"
        )
        new_totals = _sum_entries(
            totals_table.read().unionByName(pending, allowMissingColumns=True),
            ["experiment_id"],
            version,
        )
        totals_table.replace(with_micro_scores(new_totals))

    def read_scores() -> DataFrame:
        return with_micro_scores(
            totals_table.read().filter("total_records > 0").drop("entry")
        )

    return StreamJob(
        "live_scores", store, latest_replies, process_micro_batch, read_scores
    )
