"""Parse raw model replies, including malformed ones."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.codes import (
    CODES_FIELD,
    extract_code_items,
    normalize_code_set,
)
from chartloom.functions.json_values import (
    EMPTY_STRUCT_ARRAY_TYPE,
    json_at,
    length_or_zero,
    text_at,
    value_at,
    with_parsed_json,
)
from chartloom.functions.text import strip_fences
from chartloom.sources.calls import (
    CALL_KEYS,
    REQUEST_KEYS,
    deduplicate_calls,
    latest_first_order,
    get_response_column,
)
from chartloom.toolkit.ordering import top_n_per_key

# JSON paths to the reply text in a service's response envelope, in order of preference.
TEXT_PATHS = ("choices[0].messages", "choices[0].message")

# Fallback patterns for malformed replies: the outermost JSON object, or individual code fields.
OUTER_OBJECT_PATTERN = r"(?s)\A[^{]*+(\{.*\})"
CODE_FIELD_PATTERN = r'"code"\s*:\s*"([^"\\]*)"'


def with_envelope(calls: DataFrame) -> DataFrame:
    """Add an `envelope` column containing the reply parsed as JSON."""
    return with_parsed_json(calls, "envelope", get_response_column(calls))


def parse_replies(calls: DataFrame) -> DataFrame:
    """Add `envelope`, the reply text (`llm_response`), that text parsed as JSON (`body`) and `status`.

    If a reply has no envelope, the raw response is used as its text. `status` is 'failed' if there is no reply,
    and otherwise 'parsed' or 'unparsable'.
    """
    text = F.coalesce(
        *(text_at("envelope", path) for path in TEXT_PATHS), "raw_response"
    )
    unwrapped = with_envelope(calls).withColumn("llm_response", text)
    return with_parsed_json(
        unwrapped, "body", strip_fences(F.col("llm_response"))
    ).selectExpr(
        "*",
        "CASE WHEN raw_response IS NULL THEN 'failed' WHEN body IS NULL THEN 'unparsable' ELSE 'parsed' END status",
    )


def reply_summary() -> Column:
    return text_at("body", "batch_group_summary")


def result_fields() -> dict[str, Column]:
    """Return the result columns derived from a parsed body. The code count includes blank and duplicate items."""
    return {
        "icd10_codes_json": json_at("body", CODES_FIELD),
        "batch_group_summary": reply_summary(),
        "num_codes_extracted": length_or_zero(
            value_at("body", CODES_FIELD, EMPTY_STRUCT_ARRAY_TYPE)
        ),
    }


def get_current_replies(calls: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Return the latest answered call per request, with its status and `fields` computed from the parsed reply.

    Replies are parsed before the shuffle, so only the fields are shuffled, not the much larger raw text.
    """
    parsed = parse_replies(calls.filter("raw_response IS NOT NULL")).withColumns(
        dict(fields)
    )
    projected = parsed.select(*CALL_KEYS, "called_at", "status", *fields)
    return top_n_per_key(
        projected, REQUEST_KEYS, latest_first_order(), 1, "recency"
    ).drop("recency")


def salvage_codes(calls: DataFrame) -> DataFrame:
    """Recover codes from unparsable replies.

    `method` is 'object' if the outermost braces delimit valid JSON, 'fragments' if only individual code fields
    can be extracted (e.g. from a truncated reply), and otherwise 'none'.
    """
    unparsable = deduplicate_calls(
        parse_replies(calls)
        .filter("status = 'unparsable'")
        .select(*CALL_KEYS, "llm_response")
    )
    reparsed = with_parsed_json(
        unparsable, "body", F.regexp_extract("llm_response", OUTER_OBJECT_PATTERN, 1)
    )
    reparsed = reparsed.withColumn(
        "fragments", F.regexp_extract_all("llm_response", F.lit(CODE_FIELD_PATTERN), 1)
    )
    codes = F.when(
        F.expr("body IS NOT NULL"), extract_code_items("body")["icd10_code"]
    ).otherwise(F.col("fragments"))
    return reparsed.select(
        *CALL_KEYS,
        F.expr(
            "CASE WHEN body IS NOT NULL THEN 'object' WHEN size(fragments) > 0 THEN 'fragments' ELSE 'none' END"
        ).alias("method"),
        F.array_remove(normalize_code_set(codes), "").alias("codes"),
    )
