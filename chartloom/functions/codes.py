"""Expressions over diagnosis codes and the code items of a reply."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.json_values import (
    EMPTY_STRUCT_ARRAY_TYPE,
    json_text,
    length_or_zero,
    members_at,
)
from chartloom.functions.text import ascii_upper

# The shape of an ICD-10 code, the characters that normalising removes from one, and all those that it alters.
CODE_PATTERN = r"[A-Z][0-9]{2}(?:\.[A-Z0-9]{1,4})?"
NON_CODE_CHAR_PATTERN = "[^A-Za-z0-9.]"
NON_NORMALIZED_CHAR_PATTERN = "[^A-Z0-9.]"

# A code standing alone in running text, where only full stops may follow it. The lookahead is a quick first test.
MENTION_PATTERN = rf"(?=[A-Z])(?<![A-Za-z0-9.])({CODE_PATTERN})\.*+(?![A-Za-z0-9])"

CATEGORY_LENGTH = 3
CODES_FIELD = "icd10_codes"


class ItemField(NamedTuple):
    """How to get a column from a code item: which key to read, as which type, and what to make of it."""

    key: str
    kind: str
    finish: Callable[[Column], Column] = lambda value: value


# Jobs name the details that they need, so that no others are decoded or shuffled.
ITEM_FIELDS = {
    "icd10_code": ItemField("code", "string"),
    "justification": ItemField("justification", "string"),
    "evidence_json": ItemField("evidence", "variant", json_text),
    "evidence_count": ItemField("evidence", EMPTY_STRUCT_ARRAY_TYPE, length_or_zero),
    "citations": ItemField(
        "evidence",
        "array<struct<evidence_id: string, source_type: string, date: string>>",
    ),
}


def normalize_code(code: Column) -> Column:
    """The code's ASCII letters, digits and dots, upper-cased. The result may be empty."""
    return F.when(
        code.rlike(NON_NORMALIZED_CHAR_PATTERN),
        ascii_upper(F.regexp_replace(code, NON_CODE_CHAR_PATTERN, "")),
    ).otherwise(code)


def is_well_formed(code: Column) -> Column:
    return code.rlike(rf"\A{CODE_PATTERN}\z")


def code_category(code: Column | str) -> Column:
    """The disease category that a code belongs to, as E11 for E11.9."""
    return F.substring(code, 1, CATEGORY_LENGTH)


def extract_code_mentions(text: Column | str) -> Column:
    """Every code written out in a text, in order and with repeats."""
    return F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 1)


def split_code_list(codes: Column | str) -> Column:
    """A coder's comma-separated list without its spaces. Case, repeats and empty pieces stay."""
    return F.split(F.replace(codes, F.lit(" ")), ",")


def extract_code_items(body: str, details: Sequence[str] = ()) -> Column:
    """The items of a parsed reply that name a code, as structs of code_index, icd10_code and the chosen details."""
    chosen = {name: ITEM_FIELDS[name] for name in ("icd10_code", *details)}
    kinds = {detail.key: detail.kind for detail in chosen.values()}
    if len(kinds) < len(chosen):
        raise ValueError(
            f"Evidence can be read in one way at a time, not as {', '.join(details)}."
        )
    fields = ", ".join(f"{key}: {kind}" for key, kind in kinds.items())
    items = members_at(body, CODES_FIELD, f"struct<{fields}>")

    def finish(item: Column, index: Column) -> Column:
        columns = (
            detail.finish(item[detail.key]).alias(name)
            for name, detail in chosen.items()
        )
        return F.struct(index.cast("bigint").alias("code_index"), *columns)

    return F.filter(
        F.transform(items, finish), lambda item: F.trim(item["icd10_code"]) != ""
    )


def normalize_code_set(codes: Column) -> Column:
    """The distinct normalised forms of an array of codes, ascending; empty for null."""
    return F.coalesce(
        F.sort_array(F.array_distinct(F.transform(codes, normalize_code))), F.array()
    )


def extract_code_set(body: str) -> Column:
    """The distinct normalised codes of a parsed reply, ascending."""
    return normalize_code_set(extract_code_items(body)["icd10_code"])
