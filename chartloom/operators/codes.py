"""Flatten model replies into one row per extracted code."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.codes import (
    CODES_FIELD,
    extract_code_items,
    extract_code_set,
    normalize_code,
)
from chartloom.functions.json_values import with_parsed_json
from chartloom.operators.replies import get_current_replies, reply_summary
from chartloom.sources.calls import CASE_KEYS

STORED_DETAILS = ("justification", "evidence_json")
STORED_ITEM_EXPRS = (
    "code_index",
    "icd10_code",
    "icd10_code_normalized",
    *STORED_DETAILS,
    "bigint(coalesce(json_array_length(evidence_json), 0)) AS evidence_count",
    "batch_group_summary",
    "model_used",
    "extracted_at",
)


def explode_items(replies: DataFrame) -> DataFrame:
    """Replace the array column `items` by one row per item, adding icd10_code_normalized. Repeated codes stay."""
    # With a plain inline, Spark infers a filter on the array and evaluates the array expression two more times.
    exploded = replies.selectExpr("* EXCEPT (items)", "inline_outer(items)").filter(
        "code_index IS NOT NULL"
    )
    return exploded.withColumn(
        "icd10_code_normalized", normalize_code(F.col("icd10_code"))
    )


def get_current_codes(calls: DataFrame, item_fields: Sequence[str] = ()) -> DataFrame:
    """Return the code items from each request's current reply, with the selected ITEM_FIELDS."""
    replies = get_current_replies(
        calls, {"items": extract_code_items("body", item_fields)}
    )
    return explode_items(replies.drop("status")).withColumnRenamed(
        "called_at", "extracted_at"
    )


def case_codes(codes: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the case keys, the normalized code as icd10_code, and `extra_columns`. Drop empty normalized codes."""
    return codes.filter("icd10_code_normalized != ''").selectExpr(
        *CASE_KEYS, "icd10_code_normalized AS icd10_code", *extra_columns
    )


def with_experiment_names(df: DataFrame, experiments: DataFrame) -> DataFrame:
    """Add experiment_name and model_used, which are null for unknown experiments."""
    names = experiments.selectExpr(
        "experiment_id", "experiment_name", "model_name AS model_used"
    )
    return df.join(names, "experiment_id", "left")


def _with_parsed_body(results: DataFrame) -> DataFrame:
    """Parse the stored code JSON into a `body` column with the same structure as a reply."""
    return with_parsed_json(
        results,
        "body",
        F.concat(F.lit(f'{{"{CODES_FIELD}":'), "icd10_codes_json", F.lit("}")),
    )


def flatten_results(results: DataFrame) -> DataFrame:
    """Flatten stored extraction results into one row per code item, with its group's dates and summary."""
    items = _with_parsed_body(results).withColumn(
        "items", extract_code_items("body", STORED_DETAILS)
    )
    group_columns = (
        "patient_id",
        "group_number",
        "batch_group_range",
        "min_date",
        "max_date",
    )
    return explode_items(items).selectExpr(
        "experiment_id", "experiment_name", *group_columns, *STORED_ITEM_EXPRS
    )


def flatten_calls(calls: DataFrame, experiments: DataFrame) -> DataFrame:
    """Flatten the current replies in a call log into one row per code item, using the stored table's schema."""
    fields = {
        "items": extract_code_items("body", STORED_DETAILS),
        "batch_group_summary": reply_summary(),
    }
    replies = with_experiment_names(get_current_replies(calls, fields), experiments)
    codes = explode_items(replies).withColumnRenamed("called_at", "extracted_at")
    return codes.selectExpr(
        "experiment_id",
        "experiment_name",
        "patient_id",
        "batch_group_range",
        *STORED_ITEM_EXPRS,
    )


def with_code_list(results: DataFrame) -> DataFrame:
    """Add `codes` to stored extraction results: the reply's distinct normalized codes in ascending order."""
    return (
        _with_parsed_body(results)
        .withColumn("codes", extract_code_set("body"))
        .drop("body")
    )
