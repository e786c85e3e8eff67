"""Tests for parsing and flattening model replies. All replies, including malformed ones, are synthetic."""

import json

import pytest

from chartloom.operators.codes import get_current_codes, flatten_calls
from chartloom.operators.replies import parse_replies, result_fields, salvage_codes
from tests.support import (
    START,
    make_call,
    make_calls_df,
    collect_records,
    make_reply,
    make_source_df,
    collect_tuples,
)

BODY = make_reply("A01", "B20")


def make_envelope(**choice):
    return json.dumps({"choices": [choice]})


# Case name -> (raw reply, expected status, expected code count).
CASES = {
    "bare": (BODY, "parsed", 2),
    "under messages": (make_envelope(messages=BODY), "parsed", 2),
    "under message": (make_envelope(messages=None, message=BODY), "parsed", 2),
    "message object is not opened": (
        make_envelope(message={"role": "assistant", "content": BODY}),
        "parsed",
        0,
    ),
    "no choices": ('{"choices": []}', "parsed", 0),
    "tagged fence": (f"```json\n{BODY}\n```", "parsed", 2),
    "fence amid white space": (f" \n```\f{BODY} \f\r\n``` \n", "parsed", 2),
    "closing fence only": (f"{BODY}```", "parsed", 2),
    "fence inside a string": (make_reply("```"), "parsed", 1),
    "endless white space": (BODY + " " * 300_000 + "x", "unparsable", 0),
    "upper-case tag": (f"```JSON\n{BODY}\n```", "unparsable", 0),
    "two closing fences": (f"{BODY}\n```\n```", "unparsable", 0),
    "leading prose": (f"Sure: {BODY}", "unparsable", 0),
    "trailing prose": (f"{BODY} Anything else?", "unparsable", 0),
    "prose after the envelope": (make_envelope(messages=BODY) + " x", "unparsable", 0),
    "two values": (f"{BODY},{BODY}", "unparsable", 0),
    "stray bracket": (f"{BODY},1]", "unparsable", 0),
    "word that starts like JSON": ("null and void", "unparsable", 0),
    "repeated key": ('{"icd10_codes": [], "icd10_codes": []}', "unparsable", 0),
    "trailing comma": ('{"icd10_codes": [1,]}', "unparsable", 0),
    "single quotes": ("{'icd10_codes': []}", "unparsable", 0),
    "not a number": ("NaN", "unparsable", 0),
    "endless nesting": ("[" * 50_000, "unparsable", 0),
    "cut off": (BODY[:-3], "unparsable", 0),
    "empty": ("", "unparsable", 0),
    "JSON null": ("null", "parsed", 0),
    "keys are case-sensitive": ('{"ICD10_CODES": [1]}', "parsed", 0),
    "blank items count": ('{"icd10_codes": [null, "x", {}, [], 1]}', "parsed", 5),
    "object is no array": ('{"icd10_codes": {"a": {"code": "A01"}}}', "parsed", 0),
    "no reply": (None, "failed", 0),
}


@pytest.fixture(scope="module")
def parsed(spark):
    calls = make_calls_df(
        spark, *(make_call(name, raw) for name, (raw, _, _) in CASES.items())
    )
    rows = collect_records(
        parse_replies(calls).withColumns(result_fields()).drop("envelope", "body")
    )
    return {row["patient_id"]: row for row in rows}


@pytest.mark.parametrize("name", CASES)
def test_status_and_code_count(parsed, name):
    assert (parsed[name]["status"], parsed[name]["num_codes_extracted"]) == CASES[name][
        1:
    ]


def test_message_object_is_serialized_as_compact_json_with_sorted_keys(parsed):
    expected = json.dumps({"content": BODY, "role": "assistant"}, separators=(",", ":"))
    assert parsed["message object is not opened"]["llm_response"] == expected


def test_blank_codes_are_dropped_without_reindexing(spark):
    calls = make_calls_df(
        spark,
        make_call(
            "p", make_reply(None, "  ", " e11.9 -x", "---", 250, "E11.9", "E11.9", "É1")
        ),
    )
    assert collect_tuples(
        get_current_codes(calls), "code_index", "icd10_code_normalized"
    ) == [
        (2, "E11.9X"),
        (3, ""),
        (4, "250"),
        (5, "E11.9"),
        (6, "E11.9"),
        (7, "1"),
    ]


def test_code_items_in_json_object_are_read_in_key_order(spark):
    calls = make_calls_df(
        spark,
        make_call(
            "p", '{"icd10_codes": {"z": {"code": "A01"}, "b": 1, "a": {"code": "B20"}}}'
        ),
    )
    assert collect_tuples(get_current_codes(calls), "code_index", "icd10_code") == [
        (0, "B20"),
        (2, "A01"),
    ]


def test_scalars_and_empty_collections_yield_no_codes(spark):
    calls = make_calls_df(
        spark,
        *(
            make_call(text, f'{{"icd10_codes": {text}}}')
            for text in ("null", '"A01"', "7", "[]", "{}")
        ),
    )
    assert get_current_codes(calls).collect() == []


def test_only_arrays_count_as_evidence(spark):
    items = [{"code": "A"}] + [
        {"code": "A", "evidence": value}
        for value in (None, "text", {"a": 1}, [1, None])
    ]
    calls = make_calls_df(spark, make_call("p", json.dumps({"icd10_codes": items})))
    codes = flatten_calls(calls, make_source_df(spark, "experiments", []))
    assert collect_tuples(codes, "code_index", "evidence_count", "evidence_json") == [
        (0, 0, None),
        (1, 0, None),
        (2, 0, '"text"'),
        (3, 0, '{"a":1}'),
        (4, 2, "[1,null]"),
    ]


def test_current_codes_use_latest_reply_and_ignore_failed_calls(spark):
    later = START.replace(year=2026)
    calls = make_calls_df(
        spark,
        make_call("retried", make_reply("A01")),
        make_call("retried", None, called_at=later),
        make_call("tied", make_reply("A01")),
        make_call("tied", make_reply("B20")),
        make_call("spoilt", "Sorry.", called_at=later),
        make_call("spoilt", make_reply("A01")),
    )
    assert collect_tuples(get_current_codes(calls), "patient_id", "icd10_code") == [
        ("retried", "A01"),
        ("tied", "B20"),
    ]


def test_salvage_codes_tries_outer_object_then_fragments(spark):
    texts = {
        "fine": BODY,
        "prose": f"Sure: {BODY} Bye.",
        "cut": BODY[:-6],
        "refusal": "No {codes}.",
    }
    calls = make_calls_df(
        spark, *(make_call(name, text) for name, text in texts.items())
    )
    assert collect_tuples(salvage_codes(calls), "patient_id", "method", "codes") == [
        ("cut", "fragments", ["A01"]),
        ("prose", "object", ["A01", "B20"]),
        ("refusal", "none", []),
    ]
