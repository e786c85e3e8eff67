"""Inference backends that produce responses for a DataFrame of requests."""

from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from chartloom.functions.codes import extract_code_mentions
from chartloom.functions.json_values import value_at, with_parsed_json
from chartloom.inference.clients import ANSWER, ModelClient, answer_chunks
from chartloom.inference.prompts import SENDABLE_CONDITION
from chartloom.sources.calls import latest_first_order
from chartloom.toolkit.ordering import top_n_per_key
from chartloom.toolkit.skew import lookup_join


class Backend(Protocol):
    def complete(self, requests: DataFrame) -> DataFrame:
        """Return one row per request, dropping `messages` and adding `raw_response` and `error_message`.

        A failed call has a null raw_response. A request with a null user message must not be sent; both added
        columns are null. A backend may add `adapted_response`, which takes precedence for parsing when not null.
        """


@dataclass(frozen=True)
class ReplayBackend:
    """Replays an experiment's recorded calls, so that a run can be repeated at no cost.

    Each request gets its latest response, or the error from its latest call if there is no response.
    """

    calls: DataFrame
    experiment_id: str

    def complete(self, requests: DataFrame) -> DataFrame:
        join_keys = ["patient_id", "batch_group_range"]
        recorded = self.calls.where(F.col("experiment_id") == self.experiment_id).where(
            SENDABLE_CONDITION
        )
        latest = top_n_per_key(
            recorded,
            join_keys,
            [F.isnull("raw_response"), *latest_first_order()],
            1,
            "recency",
        )
        responses = latest.selectExpr(
            *join_keys,
            "raw_response",
            "nvl2(raw_response, NULL, error_message) AS error_message"
        )
        return lookup_join(requests.drop("messages"), responses, join_keys)


@dataclass(frozen=True)
class RuleBackend:
    """Rule-based baseline that returns one item per code mention in clinical_text, without calling a model.

    `concurrency` is the number of requests processed in parallel; None keeps the input partitioning.
    """

    concurrency: int | None = None

    def complete(self, requests: DataFrame) -> DataFrame:
        requests = requests.drop("messages")
        if self.concurrency:
            requests = requests.repartition(self.concurrency)
        items = F.transform(
            extract_code_mentions("clinical_text"),
            lambda code: F.struct(code.alias("code")),
        )
        body = F.to_json(
            F.struct("patient_id", "batch_group_range", items.alias("icd10_codes"))
        )
        return requests.withColumns(
            {
                "raw_response": F.when(F.expr(SENDABLE_CONDITION), body),
                "error_message": F.expr("string(NULL)"),
            }
        )


@dataclass(frozen=True)
class ClientBackend:
    """Calls a model client from the executors, with at most `concurrency` calls in flight across the cluster.

    Calls are I/O-bound, so each task runs up to `calls_per_task` concurrently. Transient errors are retried, up to
    `attempts` tries in total, after any service-requested delay plus exponential backoff starting at `pause_seconds`.
    A retried task repeats its calls; `chartloom.runs.recording` limits how many. The output also includes
    called_at, latency_ms and adapted_response.
    """

    client: ModelClient
    concurrency: int = 32
    calls_per_task: int = 4
    attempts: int = 7
    pause_seconds: float = 1.0

    def __post_init__(self):
        if min(self.concurrency, self.calls_per_task, self.attempts) < 1:
            raise ValueError(
                "concurrency, calls_per_task and attempts must be at least 1."
            )

    def complete(self, requests: DataFrame) -> DataFrame:
        num_threads = min(self.calls_per_task, self.concurrency)
        process_partition = partial(
            answer_chunks,
            client=self.client,
            threads=num_threads,
            attempts=self.attempts,
            pause=self.pause_seconds,
        )
        passthrough_fields = [
            field for field in requests.schema if field.name != "messages"
        ]
        schema = StructType(
            [*passthrough_fields, *from_arrow_schema(ANSWER, prefer_timestamp_ntz=True)]
        )
        return _with_adapted_response(
            requests.repartition(self.concurrency // num_threads).mapInArrow(
                process_partition, schema
            )
        )


def _with_adapted_response(responses: DataFrame) -> DataFrame:
    """Add `adapted_response`, an envelope with the chat service's message object flattened to the text the parser expects.

    A message without content falls back to its refusal text and therefore counts as unparsable.
    """
    message = value_at(
        "envelope", "choices[0].message", "struct<content: string, refusal: string>"
    )
    choice = F.struct(
        F.coalesce(message.content, message.refusal, F.lit("")).alias("message")
    )
    adapted = F.struct(
        F.array(choice).alias("choices"),
        value_at("envelope", "usage", "variant").alias("usage"),
    )
    parsed = with_parsed_json(responses, "envelope", F.col("raw_response"))
    return parsed.withColumn(
        "adapted_response", F.when(message.isNotNull(), F.to_json(adapted))
    ).drop("envelope")
