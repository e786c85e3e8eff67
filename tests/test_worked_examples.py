"""Test jobs on small tables against hand-calculated expected rows. All charts and replies are synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from hashlib import sha256

import pytest

from chartloom.plans.registry import JOBS
from chartloom.sources.schemas import SOURCE_COLUMNS
from tests.support import (
    START,
    make_batch,
    make_call,
    experiment,
    make_label,
    make_reply,
    collect_tuples,
    write_tables,
)

DAY = timedelta(days=1)
CATALOG = [
    dict(zip(SOURCE_COLUMNS["code_catalog"], entry))
    for entry in (
        ("CH1", None, "Chapter", False, None),
        ("A01", "CH1", "Fever", True, None),
        ("B20", "CH1", "Cough", False, None),
        ("B20.1", "B20", "Dry cough", True, None),
        ("B20.2", "B20", "Wet cough", True, START.date()),
    )
]


def scored_tables():
    """Build scoring tables for three labelled patients.

    The baseline predicts the wrong cough code for each; "new" corrects it for p and has a failed call for q.
    """
    return {
        "batched_events": [
            make_batch("p", 1, "A01"),
            make_batch("q", 1, "B20.1 too"),
            make_batch("q", 2, "B20.1"),
        ],
        "ground_truth": [make_label(patient, "A01, b20.1") for patient in "pqr"],
        "llm_responses": [
            *(make_call(patient, make_reply("A01", "B20.2")) for patient in "pqr"),
            make_call("p", make_reply("A01", "B20.1"), experiment_id="new"),
            make_call("q", None, "1-2", experiment_id="new"),
        ],
        "experiments": [experiment("default", 1), experiment("new")],
        "coder_uploads": [
            dict(
                zip(
                    SOURCE_COLUMNS["coder_uploads"],
                    (line_number, "labels.csv", START, line_number, text),
                )
            )
            for line_number, text in enumerate(
                ["member_id,expected_icd10_codes,notes", 'p,"A01,B20.2",'], 1
            )
        ],
    }


def expected_stratum_sample(experiment_id, outcome, errors):
    """Return the expected rows for a stratum small enough to be fully sampled, ranked by SHA-256 digest."""
    sorted_errors = sorted(
        errors,
        key=lambda error: sha256(
            "|".join([experiment_id, *error]).encode()
        ).hexdigest(),
    )
    return [
        (experiment_id, *error, outcome, rank, len(errors), 1.0)
        for rank, error in enumerate(sorted_errors, 1)
    ]


EXPECTED_SCORING_ROWS = {
    "code_outcomes": [
        *(
            ("default", patient, *outcome)
            for patient in "pqr"
            for outcome in (("A01", "tp", 0), ("B20.1", "fn", None), ("B20.2", "fp", 0))
        ),
        ("new", "p", "A01", "tp", 0),
        ("new", "p", "B20.1", "tp", 0),
        ("new", "q", "A01", "fn", None),
        ("new", "q", "B20.1", "fn", None),
    ],
    "production_readiness": [
        ("default", 3, 0, 3, 3, 3, 0.5, 0.5, 0.5, 0.5, False),
        ("new", 2, 1, 2, 0, 2, 1.0, 0.5, 2 / 3, 0.5, False),
    ],
    "per_code_metrics": [
        ("default", "A01", 3, 0, 0, 1.0, 1.0, 1.0, 3),
        ("default", "B20.1", 0, 0, 3, 0.0, 0.0, 0.0, 1),
        ("default", "B20.2", 0, 3, 0, 0.0, 0.0, 0.0, 2),
        ("new", "A01", 1, 0, 1, 1.0, 0.5, 2 / 3, 1),
        ("new", "B20.1", 1, 0, 1, 1.0, 0.5, 2 / 3, 2),
    ],
    "category_level_summary": [
        ("default", 6, 0, 0, 1.0, 1.0, 1.0, 3),
        ("new", 2, 0, 2, 1.0, 0.5, 2 / 3, 0),
    ],
    "catalog_rollup": [
        ("default", "A01", 1, 3, 0, 0, 1.0),
        ("default", "B20", 1, 3, 0, 0, 1.0),
        ("default", "B20.1", 2, 0, 0, 3, 0.0),
        ("default", "B20.2", 2, 0, 3, 0, 0.0),
        ("default", "CH1", 0, 3, 0, 0, 1.0),
        *(
            ("new", code, depth, 1, 0, 1, 2 / 3)
            for code, depth in (("A01", 1), ("B20", 1), ("B20.1", 2), ("CH1", 0))
        ),
    ],
    "evidence_threshold_sweep": [
        ("default", 0, 3, 3, 3, 0.5, 0.5, 0.5, True),
        *(
            ("default", threshold, 0, 0, 6, 0.0, 0.0, 0.0, False)
            for threshold in range(1, 6)
        ),
        ("new", 0, 2, 0, 2, 1.0, 0.5, 2 / 3, True),
        *(
            ("new", threshold, 0, 0, 4, 0.0, 0.0, 0.0, False)
            for threshold in range(1, 6)
        ),
    ],
    "scores_by_chart_size": [
        *(("default", decile, 1, 1, 1, 1, 0.5, 0.5, 0.5) for decile in (0, 1, 6)),
        ("new", 1, 1, 2, 0, 0, 1.0, 1.0, 1.0),
        ("new", 6, 1, 0, 0, 2, 0.0, 0.0, 0.0),
    ],
    "explicit_vs_inferred": [
        ("default", "explicit", 1, 0, 1, 1.0, 0.5),
        ("default", "inferred", 2, 3, 2, 0.4, 0.5),
        ("new", "explicit", 1, 0, 1, 1.0, 0.5),
        ("new", "inferred", 1, 0, 1, 1.0, 0.5),
    ],
    "code_confusions": [("B20.1", "B20.2", 3, 3, 4, 0.75, True)],
    "confusion_families": [("B20.1", "B20.1", 2, 1), ("B20.2", "B20.1", 2, 1)],
    "frequent_code_sets": [("A01,B20.2", 2, 3, 1.0)],
    "experiment_comparison": [("new", 2, 1, 1, 0, 0.5, 0.5, 0.5)],
    "code_regressions": [
        ("new", "p", "B20.1", "fixed"),
        ("new", "p", "B20.2", "false_removed"),
        ("new", "q", "A01", "broken"),
        ("new", "q", "B20.2", "false_removed"),
    ],
    "experiment_agreement": [("default", "new", 1, 0, 1, 3, 1 / 3)],
    "ensemble_vote": [
        ("p", "A01", 2, 2, True),
        *(
            (patient, code, 1, 1, code == "A01")
            for patient in "qr"
            for code in ("A01", "B20.2")
        ),
    ],
    "rescore_after_truth_update": [
        ("default", 1, 3, 3, 3, 4, 0.5, 0.6667),
        ("new", 1, 1, 1, 1, 1, 0.5, 0.5),
    ],
    "review_sample": sorted(
        [
            *expected_stratum_sample(
                "default", "fn", [(patient, "B20.1") for patient in "pqr"]
            ),
            *expected_stratum_sample(
                "default", "fp", [(patient, "B20.2") for patient in "pqr"]
            ),
            *expected_stratum_sample("new", "fn", [("q", "A01"), ("q", "B20.1")]),
        ]
    ),
    "missed_documented_codes": [("default", "q", "1-1", "B20.1", 1, 1)],
    "pending_groups": [("default", "q", "2-2", 0, True), ("new", "q", "1-2", 1, False)],
    "run_size_forecast": [
        ("default", 3, 41 / 4, 17 / 4, 0, 300),
        ("new", 2, 33 / 4, 22 / 4, 0, 200),
    ],
}


def cited_tables():
    """Build tables with one reply covering every grounding verdict, and charts and labels with every quality issue."""
    citations = [
        (None, "note", "2024-01-01"),
        ("E9", "note", "2024-01-01"),
        ("E2", "lab", "2024-01-02"),
        ("E1", "note", "2024-01-02"),
        ("E1", "lab", "2024-01-01"),
        ("E1", "NOTE", "2024-01-01"),
    ]
    evidence = [
        dict(zip(("evidence_id", "source_type", "date"), citation))
        for citation in citations
    ]
    items = [{"code": "A01", "justification": "A. B. C. D.", "evidence": evidence}]
    items += [{"code": code} for code in ("b201", "B20", "Z99", "B20.2")]
    return {
        "batched_events": [
            make_batch(
                "p", 1, "E1 | 2020-01-01 | lab | first draft", loaded_at=START + DAY
            ),
            make_batch(
                "p",
                1,
                "E1 | 2024-01-01 | note | a | b\r\nno event",
                loaded_at=START + 2 * DAY,
            ),
            make_batch("p", 4, dates=(date(2024, 2, 1), date(2024, 1, 1))),
            # Deliberate hash collision: these two texts have the same length and XXH64 hash.
            make_batch("q", 1, "chart text no. 1"),
            make_batch("q", 1, "bkhxjgyo33lT98B0"),
            *[make_batch("q", 2, "E2 | 2024-02-30 | lab | ")] * 2,
            make_batch(None, None, "x", dates=(None, None)),
        ],
        "ground_truth": [make_label("p", "A01,A01,b20,Z99,"), make_label(" q", None)],
        "llm_responses": [
            make_call("p", json.dumps({"patient_id": "p", "icd10_codes": items}))
        ],
    }


VERDICTS = (
    "no_id",
    "invented",
    "other_patient",
    "wrong_date",
    "wrong_type",
    "grounded",
)
EXPECTED_CITATION_ROWS = {
    "clinical_event_lines": [
        ("p", "E1", date(2024, 1, 1), "note", "a | b", 2),
        ("q", "E2", None, "lab", "", 2),
    ],
    "evidence_grounding": [
        ("default", "p", "1-1", 0, position, "A01", *id_and_verdict)
        for position, id_and_verdict in enumerate(
            zip((None, "E9", "E2", "E1", "E1", "E1"), VERDICTS)
        )
    ],
    "patient_problem_list": [
        (
            "default",
            "p",
            "A01",
            "Fever",
            1,
            3,
            date(2024, 1, 1),
            date(2024, 1, 2),
            "A. B. C. D.",
        ),
        *(
            ("default", "p", code, description, 1, 0, None, None, None)
            for code, description in (
                ("B20", "Cough"),
                ("B20.2", "Wet cough"),
                ("B201", None),
                ("Z99", None),
            )
        ),
    ],
    "batch_sequence_audit": [("p", 2, 1, 2, 2, 1, 1), ("q", 2, 2, 0, 0, 1, 0)],
    "truth_label_audit": [
        ("p", "", "empty", 1),
        ("p", "A01", "repeated", 2),
        ("p", "Z99", "unknown", 1),
        ("p", "b20", "not_normalized", 1),
    ],
    "source_quality_checks": [
        ("batched_events", "empty_text", 1, 8),
        ("batched_events", "null_batch_number", 1, 8),
        ("batched_events", "null_dates", 1, 8),
        ("batched_events", "null_member_id", 1, 8),
        ("batched_events", "padded_member_id", 0, 8),
        ("batched_events", "repeated_key", 6, 8),
        ("batched_events", "reversed_dates", 1, 8),
        ("ground_truth", "no_batches", 1, 2),
        ("ground_truth", "null_codes", 1, 2),
        ("ground_truth", "null_member_id", 0, 2),
        ("ground_truth", "padded_member_id", 1, 2),
        ("ground_truth", "repeated_key", 0, 2),
    ],
    "invalid_codes": [
        ("default", "B20", "not_billable", 1, 1, "B20"),
        ("default", "B20.2", "retired", 1, 1, "B20.2"),
        ("default", "B201", "malformed", 1, 1, "b201"),
        ("default", "Z99", "unknown", 1, 1, "Z99"),
    ],
    "suggest_code_repairs": [("B201", 1, "B20.1", 1, 1), ("Z99", 1, None, None, 0)],
    "response_compliance": [("default", 1, 0, 0, 1, 0, 1, 5, 4, 1, 4)],
}


def logged_tables():
    """Build tables with one patient per coverage stage and a call log spanning two months."""

    def make_response_with_usage(text, prompt_tokens):
        usage = {"prompt_tokens": prompt_tokens, "completion_tokens": 1}
        return json.dumps({"choices": [{"messages": text}], "usage": usage})

    return {
        "batched_events": [
            make_batch("a", 1, "x" * 8),
            make_batch("c", 1, "x" * 16),
            make_batch("e", 1),
        ],
        "ground_truth": [make_label(patient, "A01") for patient in "abcdef"],
        "llm_responses": [
            make_call(
                "a", None, called_at=START - timedelta(hours=1), error_message="busy"
            ),
            make_call("a", make_response_with_usage(make_reply("A01", "B20.1"), 12)),
            *[
                make_call(
                    "a",
                    make_response_with_usage(f"```json\n{make_reply('A01')}\n```", 12),
                )
            ]
            * 2,
            make_call("b", make_reply()),
            make_call("c", make_response_with_usage("Sorry.", 14)),
            make_call("d", None, error_message="busy"),
            make_call(
                "unlabelled", make_reply("A01", "B20.1"), called_at=START + 31 * DAY
            ),
        ],
        "experiments": [experiment("default")],
    }


STAGES = ("evaluated", "failed", "no_batches", "no_codes", "not_called", "unparsable")
EXPECTED_CALL_LOG_ROWS = {
    "evaluation_coverage": [("default", stage, 1, 1 / 6) for stage in STAGES],
    "token_usage_daily": [
        ("default", date(2025, 1, 1), 6, 3, 38, 3, 28, 41),
        ("default", date(2025, 2, 1), 1, 0, 0, 0, 0, 41),
    ],
    "code_drift": [
        ("default", date(2025, 1, 1), 1, None, None),
        ("default", date(2025, 2, 1), 2, 0.5, "B20.1"),
    ],
    "repeat_call_stability": [("default", 1, 2, 0, 0.5)],
    "fit_token_estimate": [("model", 3, 0.25, 10.0, 1.0)],
    "failure_recovery": [("default", "busy", 2, 2, 1)],
    "reply_formats": [
        ("default", "bare", False, 2, 2),
        ("default", "choices[0].messages", False, 2, 1),
        ("default", "choices[0].messages", True, 1, 1),
    ],
}

EXAMPLE_CASES = (
    (scored_tables, EXPECTED_SCORING_ROWS),
    (cited_tables, EXPECTED_CITATION_ROWS),
    (logged_tables, EXPECTED_CALL_LOG_ROWS),
)
EXPECTED_RESULTS = (
    EXPECTED_SCORING_ROWS | EXPECTED_CITATION_ROWS | EXPECTED_CALL_LOG_ROWS
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield futures keyed by job name. Jobs run concurrently because one job on small tables leaves most cores idle."""

    def collect_job_rows(name, data):
        return collect_tuples(JOBS[name](spark, data))

    with ThreadPoolExecutor(6) as pool:
        futures = {}
        for build_tables, expected in EXAMPLE_CASES:
            data = write_tables(
                tmp_path_factory.mktemp("example"),
                code_catalog=CATALOG,
                **build_tables(),
            )
            futures |= {
                name: pool.submit(collect_job_rows, name, data) for name in expected
            }
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_output_matches_expected_rows(results, name):
    expected = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in EXPECTED_RESULTS[name]
    ]
    assert results[name].result() == expected
