"""Key columns, deduplication and sort order for the call log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A case is one patient in one experiment, a request is one prompt for a case, and a call is one attempt at a request.
CASE_KEYS = ["experiment_id", "patient_id"]
REQUEST_KEYS = [*CASE_KEYS, "batch_group_range"]
CALL_KEYS = ["response_id", *REQUEST_KEYS]


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate the call log by `response_id`."""
    return calls.dropDuplicates(["response_id"])


def latest_first_order() -> list[Column]:
    """Return sort columns that put the latest call first, breaking ties by `response_id`."""
    return [F.desc("called_at"), F.desc("response_id")]


def get_response_column(calls: DataFrame) -> Column:
    """Return the column to parse: the backend's `adapted_response` where available, otherwise `raw_response`."""
    return F.coalesce(
        *(
            name
            for name in ("adapted_response", "raw_response")
            if name in calls.columns
        )
    )
