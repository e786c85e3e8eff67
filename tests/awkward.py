"""Generators for small test tables dominated by edge cases. All data, including malformed replies, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import make_batch, make_call, make_label

PATIENTS = [
    "1001",
    "1002",
    "1003",
    "1005",
    "1010",
    "1011",
    "1012",
    "A12",
    " 1001",
    "é",
    "😀",
    "￮",
    "",
]
CODES = ["A01", "A01.1", "A01.12", "A01.2", "B20", "B20.5", "C33.901A", "D40", "E11.9"]
EDGE_CASE_CODES = [
    "a01.1",
    " B20 ",
    "A011",
    "Z99.9",
    "E11.",
    "---",
    "",
    "  ",
    "\t",
    None,
    250,
    "ß01",
    "A01.1" * 9,
    True,
]
DATES = [
    "2024-02-29",
    "2024-03-01",
    "2023-02-29",
    "2024-3-1",
    "0000-01-01",
    "",
    "2024-03-01 ",
    "1500-01-01",
]
TYPES = ["note", "NOTE", "lab", "läb", "LÄB", ""]
SENTENCES = [
    "Has red fever, acute.",
    "RED-fever",
    "red red fever acute left",
    "no blue\ncough",
    "blue Éough",
    "a | b",
    "xA01 A01.12345 A01.1.2 .B20 a01.1",
    "Größe 😀",
]

# Loads and calls cluster around these timestamps: a month boundary, a daylight saving gap, and two cutoffs.
BASE_TIMESTAMPS = [
    datetime(2025, 1, 31, 23, 50),
    datetime(2025, 3, 9, 2),
    datetime(2025, 4, 1, 6),
    datetime(2025, 5, 1),
]
OFFSETS = [timedelta(minutes=m) for m in (-10, 0, 0, 5, 10, 20, 31, 36 * 60)] + [
    timedelta(minutes=20, microseconds=1)
]


def _random_timestamp(pick):
    return pick(BASE_TIMESTAMPS) + pick(OFFSETS)


def _text(rng):
    pick = rng.choice

    def make_line():
        content = f"{pick(SENTENCES)} {pick(CODES)}{pick(['', '.', '..', ')', 'x'])}"
        event = f"EV{rng.randrange(30)} | {pick(DATES)} | {pick(TYPES)} | {content}"
        return pick(
            [
                event,
                event,
                event,
                event + "\r",
                event + "\r\r",
                content,
                "",
                " |  |  | ",
                "a | | b | c",
            ]
        )

    return (
        pick([None, ""])
        if rng.random() < 0.15
        else "\n".join(make_line() for _ in range(pick([1, 1, 2, 3, 90, 260])))
    )


def _make_batches(rng):
    event_dates = [None, date(2024, 1, 1), date(2024, 6, 1), date(2023, 1, 1)]
    rows = []
    for patient_id in [*PATIENTS[:-2], "", None, "no-numbers"]:
        batch_numbers = (
            [None]
            if patient_id == "no-numbers"
            else list(range(1, rng.choice([2, 3, 9, 18])))
        )
        extra_numbers = (
            []
            if patient_id == "no-numbers"
            else rng.choices([None, 1, 1, 2, 0, -3, 40, 70_000], k=rng.randrange(4))
        )
        for number in batch_numbers + extra_numbers:
            rows.append(
                make_batch(
                    patient_id,
                    number,
                    _text(rng),
                    _random_timestamp(rng.choice),
                    rng.choices(event_dates, k=2),
                )
            )
    return (
        rows
        + rng.sample(rows, 8)
        + [make_batch("1002", 2, "B20", BASE_TIMESTAMPS[0])] * 26
    )


def _make_code_item(rng):
    pick = rng.choice

    def make_citation():
        complete = {
            "evidence_id": f"EV{rng.randrange(34)}",
            "source_type": pick(TYPES),
            "date": pick(DATES),
        }
        return pick(
            [
                complete,
                complete,
                complete,
                {"evidence_id": "EV1"},
                {"date": 5},
                "EV2",
                None,
                [complete],
            ]
        )

    citations = [make_citation() for _ in range(rng.randrange(7))]
    item = {
        "code": pick(CODES) if rng.random() < 0.75 else pick(EDGE_CASE_CODES),
        "justification": pick(
            [
                "Stated in a note.",
                "Deduced from labs.",
                "A. B! C?\nD.",
                "1.5 mg. A.",
                "",
                None,
                7,
            ]
        ),
        "evidence": pick(
            [citations, citations, citations, None, "see chart", {"evidence_id": "EV1"}]
        ),
    }
    return (
        item if rng.random() < 0.9 else pick([None, "A01", 3, {"Code": "A01"}, [item]])
    )


def _make_raw_response(rng, patient_id, batch_range):
    pick = rng.choice
    items = [_make_code_item(rng) for _ in range(rng.randrange(6))]
    items_by_key = {f"k{9 - index}": item for index, item in enumerate(items)}
    body = {
        "patient_id": pick([patient_id, patient_id, 1001, None]),
        "batch_group_range": pick([batch_range, batch_range, "0-0"]),
        "icd10_codes": (
            items
            if rng.random() < 0.8
            else pick([items_by_key, items_by_key, None, "A01", 4])
        ),
        "batch_group_summary": pick(
            ["a\nb\n\nc\nd\ne", "😀" * 160, "a\n" * 9, "", None, ["x"]]
        ),
    }
    text = json.dumps(body, ensure_ascii=pick([True, False]))
    if rng.random() < 0.25:
        malformed = [
            f"{text} Anything else?",
            f"Sure: {text}",
            f"```JSON\n{text}\n```",
            text[:-40],
            f"{text},{text}",
        ]
        text = pick(
            [
                *malformed,
                '{"a":1,"a":2,' + text[1:],
                "",
                "null",
                "null and void",
                "1]",
                f"[{text}]",
                "{no}",
            ]
        )
    else:
        text = pick(
            [text, f"```json\n{text}\n```", f" \n``` {text}```\t", f"{text}\n```"]
        )
    usage = {
        "prompt_tokens": pick([rng.randrange(900)] * 5 + ["7", 1.5]),
        "completion_tokens": pick([11, 0, 40, None]),
    }
    choices = ({"messages": text}, {"messages": None, "message": text})
    envelopes = [{"choices": [choice], "usage": usage} for choice in choices]
    return pick([text, *map(json.dumps, envelopes * 3), '{"choices":[]}'])


def _make_calls(rng, batches):
    rows = []
    for patient_id in [*PATIENTS, "never-charted"]:
        batch_numbers = [
            row["batch_number"] for row in batches if row["member_id"] == patient_id
        ]
        batch_numbers = [number for number in batch_numbers if number is not None] or [
            1
        ]
        full_range = f"{min(batch_numbers)}-{max(batch_numbers)}"
        for _ in range(rng.choice([2, 25, 45])):
            experiment_id = rng.choice(
                ["default", "default", "exp_001", "exp_001", "exp_002", "unlisted"]
            )
            batch_range = rng.choice(
                [full_range] * 4
                + ["1-8", "1-8", "9-16", "2-2", "8-1", "all", "1-8\n", f"1-{10**20}"]
            )
            raw_response = (
                None
                if rng.random() < 0.3
                else _make_raw_response(rng, patient_id, batch_range)
            )
            details = {
                "latency_ms": rng.choice([None, 5, 900]),
                "error_message": (
                    rng.choice(["busy", "timed out", None])
                    if raw_response is None
                    else None
                ),
            }
            rows.append(
                make_call(
                    patient_id,
                    raw_response,
                    batch_range,
                    experiment_id,
                    _random_timestamp(rng.choice),
                    **details,
                )
            )
    rows.append(make_call("1001", "", experiment_id="complete"))
    return rows + rng.sample(rows, 15) + [rows[0]] * 12


def _make_truth(rng):
    def make_expected_codes():
        codes = rng.choices(
            CODES * 2 + ["a01.1", "A011", "", "\tB20", "Z99.9", "A01;B20"],
            k=rng.randrange(1, 6),
        )
        return rng.choice([", ".join(codes)] * 8 + [None, ""])

    member_ids = [
        *PATIENTS[:-1],
        None,
        None,
        "only-labelled",
        "never-charted",
        "1001",
        *["1002"] * 6,
    ]
    rows = [
        make_label(member_id, make_expected_codes(), rng.choice([None, "Notes"]))
        for member_id in member_ids
        if member_id != "1012"
    ]
    return rows + rows[:2]


def _make_uploads(rng):
    member_ids = ["1001", '"1003"', "1012", " 1001", "new", "", '""']
    suffixes = [',"A01, B20",x', ",A01,", ',,"a ""b"", c"', ',"D40",\\']
    suffixes += [",A01", ",a,b,c", ',"A01,x', ',A"1,x', ',"A01" ,x']
    lines = [
        "member_id,expected_icd10_codes,notes",
        "",
        *(rng.choice(member_ids) + rng.choice(suffixes) for _ in range(50)),
    ]
    return [
        dict(
            line_id=i,
            file_name="a.csv",
            uploaded_at=rng.choice(BASE_TIMESTAMPS),
            line_number=i + 1,
            line_text=text,
        )
        for i, text in enumerate(lines)
    ]


def _make_experiments():
    group_sizes = {
        "default": None,
        "exp_001": 8,
        "exp_002": 3,
        "complete": 0,
        "idle": -1,
    }
    return [
        {
            "experiment_id": experiment_id,
            "experiment_name": 'Coder\'s "name"',
            "model_name": "large" if experiment_id != "exp_002" else "small",
            "batch_group_size": group_size,
            "system_message": "Be {exact}.",
            "prompt_intro": "100%s of it",
            "prompt_closing": "\\d $1 😀",
            "max_tokens": 8000,
            "temperature": 0.0,
            "started_at": BASE_TIMESTAMPS[0],
        }
        for experiment_id, group_size in group_sizes.items()
    ]


def _make_catalog():
    entries = [
        ("CH1", None, "Fevers", False, None),
        ("A01", "CH1", "Red fever", False, None),
        ("A01.1", "A01", "Red fever, acute", True, date(2025, 4, 1)),
        ("A01.12", "A01.1", "Red fever, acute, left", True, None),
        ("A01.2", "A01", "red  FEVER (acute)", True, None),
        ("B20", "B20.5", "Blue cough", True, None),
        ("B20.5", "B20", "Cough", True, None),
        ("C33.901A", "B20", "?!", True, date(2020, 1, 1)),
        ("D40", "D40", "Red", True, None),
        ("E11.9", "missing", "Gr e", True, None),
    ]
    return [
        dict(
            zip(
                ("icd10_code", "parent_code", "description", "billable", "retired_on"),
                row,
            )
        )
        for row in entries
    ]


def make_edge_case_tables(seed):
    """Return the shuffled rows of all six input tables, keyed by table name."""
    rng = random.Random(seed)
    batches = _make_batches(rng)
    tables = {
        "batched_events": batches,
        "llm_responses": _make_calls(rng, batches),
        "ground_truth": _make_truth(rng),
        "coder_uploads": _make_uploads(rng),
        "experiments": _make_experiments(),
        "code_catalog": _make_catalog(),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
