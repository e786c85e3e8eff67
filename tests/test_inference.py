"""Tests for inference backends and clients. The endpoint, access key and chat responses are fake."""

import io
import json
import time
import urllib.error
import urllib.request

import pytest

from chartloom import Experiment
from chartloom.inference import ClientBackend, RuleBackend
from chartloom.inference.service import URL_SETTING
from chartloom.operators.batching import build_whole_chart_groups
from chartloom.operators.extraction import extract
from chartloom.plans.auditing.jobs import judge_justifications
from chartloom.plans.extracting.jobs import live_model_extraction, parse_responses
from tests.support import (
    add_file,
    make_batch,
    make_batches_df,
    make_call,
    make_chat_stub,
    experiment,
    make_reply,
    setting,
    collect_tuples,
    write_tables,
)

EXPERIMENT = Experiment("default", "Test", "model-a", max_tokens=123)
URL = "https://models.invalid/v1/chat/completions"


@pytest.fixture(scope="module")
def groups(spark):
    rows = [
        make_batch("p", 1, "Has A01."),
        make_batch("q", 1, "Well."),
        make_batch(None, 1, "B20"),
        make_batch("r", None, "B20"),
    ]
    return build_whole_chart_groups(make_batches_df(spark, *rows))


def test_client_receives_messages_model_and_options(groups):
    results_df = extract(
        groups.filter("patient_id = 'p'"), EXPERIMENT, ClientBackend(json.dumps)
    )
    request = json.loads(results_df.first().llm_response)
    assert [message["role"] for message in request.pop("messages")] == [
        "system",
        "user",
    ]
    assert request == {"model": "model-a", "max_tokens": 123, "temperature": 0.0}


def test_failed_call_is_recorded_or_raised(groups):
    def failing_client(request):
        if "A01" in request["messages"][1]["content"]:
            raise ValueError("too long")
        return "{}"

    results_df = extract(groups, EXPERIMENT, ClientBackend(failing_client))
    expected = [("p", "failed", "ValueError: too long"), ("q", "parsed", None)]
    assert (
        collect_tuples(results_df, "patient_id", "status", "error_message")[:2]
        == expected
    )
    assert (
        len(extract(groups, EXPERIMENT, RuleBackend(), on_error="raise").collect()) == 4
    )
    with pytest.raises(Exception, match="A model call failed: ValueError: too long"):
        extract(
            groups, EXPERIMENT, ClientBackend(failing_client), on_error="raise"
        ).collect()


def test_in_flight_calls_respect_concurrency_limit(spark):
    def slow_client(request):
        start = time.time()
        time.sleep(0.05)
        return json.dumps([start, time.time()])

    groups_df = build_whole_chart_groups(
        make_batches_df(spark, *(make_batch(str(n), 1) for n in range(40)))
    )
    results_df = extract(
        groups_df,
        EXPERIMENT,
        ClientBackend(slow_client, concurrency=5, calls_per_task=2),
    )
    intervals = [json.loads(row.llm_response) for row in results_df.collect()]
    assert (
        2
        <= max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 5
    )


def test_refusal_is_stored_verbatim_and_marked_unparsable(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        batched_events=[make_batch("p", 1)],
        experiments=[experiment("exp_001")],
    )
    refusal_response, refusal_url = make_chat_stub(
        content=None, refusal="I can't help with that."
    )
    for url in (refusal_url, make_chat_stub(content="{}")[1]):
        with setting(spark, URL_SETTING, url):
            call_log_df = live_model_extraction(spark, data_dir, output=store.path)
        assert collect_tuples(call_log_df, "model_name", "raw_response") == [
            ("model", refusal_response)
        ]
    parsed_df = parse_responses(spark, f"{data_dir}+store:{store.path}")
    assert collect_tuples(parsed_df, "status", "llm_response") == [
        ("unparsable", "I can't help with that.")
    ]


def test_service_grades_only_new_items_after_restart(spark, store, tmp_path):
    def run_grading(**message):
        with setting(spark, URL_SETTING, make_chat_stub(**message)[1]):
            return collect_tuples(
                judge_justifications(spark, data_dir, output=store.path),
                "patient_id",
                "grade",
                "graded_by",
            )

    data_dir = write_tables(
        tmp_path / "data", llm_responses=[make_call("p", make_reply("A01"))]
    )
    assert run_grading(content='{"grade": "supported"}') == [
        ("p", "supported", "grader")
    ]
    add_file(data_dir, "llm_responses", [make_call("q", make_reply("B20"))])
    assert run_grading(refusal="No.") == [
        ("p", "supported", "grader"),
        ("q", "ungraded", "grader"),
    ]


def test_codes_are_graded_against_cited_evidence(spark, tmp_path):
    def make_item(code, justification, *evidence_ids):
        return {
            "code": code,
            "justification": justification,
            "evidence": [{"evidence_id": i} for i in evidence_ids],
        }

    items = [
        make_item("A01", None, "E1", "E1"),
        make_item("B20", "Takes quoluvamex.", "E2"),
        make_item("C33", "Takes quoluvamex.", "E3", "E9"),
        make_item("D40", "A guess."),
    ]
    batches = [
        make_batch(
            "p",
            1,
            "E1 | 2024-01-01 | note | Coded A01.\nE2 | 2024-01-02 | medication | Quoluvamex daily",
        ),
        make_batch("q", 1, "E3 | 2024-01-01 | note | Coded C33."),
    ]
    data_dir = write_tables(
        tmp_path,
        batched_events=batches,
        llm_responses=[make_call("p", json.dumps({"icd10_codes": items}))],
    )
    grades_df = judge_justifications(spark, data_dir)
    assert collect_tuples(
        grades_df,
        "experiment_id",
        "icd10_code_normalized",
        "entries_cited",
        "entries_found",
        "grade",
    ) == [
        ("default", "A01", 1, 1, "supported"),
        ("default", "B20", 1, 1, "partly_supported"),
        ("default", "C33", 2, 0, "unsupported"),
        ("default", "D40", 0, 0, "unsupported"),
    ]
