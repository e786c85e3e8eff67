"""Parsing and field access for JSON with no guaranteed schema. Malformed input never fails a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches any array; used when only the length is needed.
EMPTY_STRUCT_ARRAY_TYPE = "array<struct<>>"


def with_parsed_json(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse `text` into `output_col` for the accessors below; null unless it is exactly one JSON value.

    Spark's parser stops after the first value and would accept trailing text. To detect this, the text is wrapped
    in an array with its own hash as a sentinel, which is the second element only if the text is one complete value.
    A generator expression produces the result so that downstream filters don't repeat the parse.
    """
    hashed = df.withColumn("_text", text).selectExpr(
        "*", "string(xxhash64(_text)) AS _hash"
    )
    parsed = hashed.selectExpr(
        "*",
        "inline(array(struct(try_parse_json(concat('[', _text, ',', _hash, ']')), _hash))) AS (_pair, _seal)",
    )
    document_sql = f"if(try_variant_get(_pair, '$[1]', 'string') = _seal, _pair, NULL) AS {output_col}"
    return parsed.selectExpr("* EXCEPT (_text, _hash, _pair, _seal)", document_sql)


def value_at(document_col: str, path: str, data_type: str) -> Column:
    """Return the value at a path such as "usage.prompt_tokens" as `data_type`, with null wherever the cast fails."""
    # The value stays in its wrapper array because unwrapping it would rebuild the variant.
    return F.try_variant_get(document_col, f"$[0].{path}", data_type)


def text_at(document_col: str, path: str) -> Column:
    """Return strings unchanged and other values as compact JSON with sorted keys; null if missing or null."""
    return value_at(document_col, path, "string")


def integer_at(document_col: str, path: str) -> Column:
    """Return the integer at `path`; null for any other type, including numeric strings."""
    is_integer = (
        F.schema_of_variant(value_at(document_col, path, "variant")) == "BIGINT"
    )
    return F.when(is_integer, value_at(document_col, path, "bigint"))


def members_at(document_col: str, path: str, element_type: str) -> Column:
    """Return an array's elements, or an object's values in key order, as `element_type`; null for other types."""
    values = F.map_values(value_at(document_col, path, f"map<string, {element_type}>"))
    return F.coalesce(value_at(document_col, path, f"array<{element_type}>"), values)


def json_text(value: Column) -> Column:
    """Serialize a variant to JSON; null if it is missing or null."""
    return F.when(~F.is_variant_null(value), F.to_json(value))


def json_at(document_col: str, path: str) -> Column:
    """Return the value at `path` as JSON; null if missing or null. Arrays are serialized in place to avoid a copy."""
    is_array = value_at(document_col, path, EMPTY_STRUCT_ARRAY_TYPE).isNotNull()
    return F.when(is_array, text_at(document_col, path)).otherwise(
        json_text(value_at(document_col, path, "variant"))
    )


def length_or_zero(array: Column) -> Column:
    return F.coalesce(F.array_size(array), F.expr("0L"))
