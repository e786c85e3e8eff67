"""All-or-nothing publishing: an experiment is published only if every request received a response."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.replies import get_current_replies, result_fields
from chartloom.sources.calls import REQUEST_KEYS
from chartloom.sources.tables import Store

RESULTS = "published_results"
PUBLISH_STATUS_TABLE = "publishing_verdicts"


def _compute_publish_status(calls: DataFrame, experiments: DataFrame) -> DataFrame:
    requests = calls.groupBy(*REQUEST_KEYS).agg(
        F.expr(
            "if(count(raw_response) = 0, min(struct(called_at, response_id, error_message)), NULL) AS failure"
        )
    )
    totals = requests.groupBy("experiment_id").agg(
        F.expr("count(*) AS requests"),
        F.expr("count(failure) AS failed_requests"),
        F.expr("min(failure).error_message AS first_error"),
    )
    return experiments.join(totals, "experiment_id", "left").selectExpr(
        "experiment_id",
        "if(failed_requests > 0, 'aborted', 'published') AS status",
        "coalesce(requests, 0) AS requests",
        "coalesce(failed_requests, 0) AS failed_requests",
        "first_error",
    )


def publish_complete(
    calls: DataFrame, experiments: DataFrame, store: Store
) -> DataFrame:
    """Publish the current responses of experiments with no failed requests, and return one status row per experiment.

    Empty or unparsable responses are not failures. The status is computed first to avoid parsing aborted experiments.
    """
    publish_status = store.table(PUBLISH_STATUS_TABLE).replace(
        _compute_publish_status(calls, experiments)
    )
    publishable_calls = calls.join(
        publish_status.filter("status = 'published'"), "experiment_id", "left_semi"
    )
    fields = {"llm_response": F.col("llm_response"), **result_fields()}
    published = store.table(RESULTS).replace(
        get_current_replies(publishable_calls, fields)
    )
    published_counts = published.groupBy("experiment_id").count()
    return publish_status.join(published_counts, "experiment_id", "left").selectExpr(
        "experiment_id",
        "status",
        "requests",
        "failed_requests",
        "coalesce(count, 0) AS rows_published",
        "first_error",
    )
