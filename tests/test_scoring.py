from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from chartloom.functions.scores import (
    COUNTS,
    MICRO_SCORES,
    RECORD_SCORES,
    format_percent,
    rounded_ratio,
)
from chartloom.operators.codes import get_current_codes
from chartloom.operators.scoring import TOTALS, match_codes, score_records, summarize
from chartloom.plans.reporting import jobs as reporting
from tests.support import (
    make_call,
    make_calls_df,
    make_label,
    collect_records,
    make_reply,
    make_truth_df,
    collect_tuples,
)

# Case name -> (extracted codes, the patient's ground truth rows, (num_expected, TP, FP, FN) per record).
CASES = {
    "repeat in the list": (["A"], ["A,A"], [(2, 1, 0, 1)]),
    "repeat in the reply": (["A", "a "], ["A"], [(1, 1, 0, 0)]),
    "trailing comma": (["A"], ["A, "], [(2, 1, 0, 1)]),
    "empty list": (["A"], [""], [(1, 0, 1, 1)]),
    "null list": (["A"], [None], [(0, 0, 1, 0)]),
    "no truth": (["A"], [], [(0, 0, 1, 0)]),
    "lower-case truth": (["E11.9"], ["e11.9"], [(1, 0, 1, 1)]),
    "empty code meets empty piece": (["---"], ["A,"], [(2, 1, 0, 1)]),
    "two truth rows": (["A"], ["A", "B"], [(1, 0, 1, 1), (1, 1, 0, 0)]),
    "nothing extracted": ([], ["A"], []),
}


def compute_record_scores(spark, **options):
    calls = make_calls_df(
        spark,
        *(make_call(name, make_reply(*codes)) for name, (codes, _, _) in CASES.items()),
    )
    truth = make_truth_df(
        spark,
        *(
            make_label(name, codes)
            for name, (_, code_lists, _) in CASES.items()
            for codes in code_lists
        ),
    )
    return collect_records(
        score_records(match_codes(get_current_codes(calls), truth, **options))
    )


def get_match_counts(rows, patient_id):
    return sorted(
        tuple(row[column] for column in ("num_expected", *COUNTS))
        for row in rows
        if row["patient_id"] == patient_id
    )


@pytest.fixture(scope="module")
def plain(spark):
    return compute_record_scores(spark)


@pytest.mark.parametrize("name", CASES)
def test_match_counts(plain, name):
    assert get_match_counts(plain, name) == CASES[name][2]


def test_scores_are_zero_without_true_positives(plain):
    assert {
        row[score]
        for row in plain
        if not row["true_positives"]
        for score in RECORD_SCORES
    } == {0.0}


def test_expected_codes_can_be_normalized(spark):
    rows = compute_record_scores(spark, normalize_expected=True)
    for name in ("repeat in the list", "trailing comma", "lower-case truth"):
        assert get_match_counts(rows, name) == [(1, 1, 0, 0)]


def test_single_record_summary(spark):
    codes = get_current_codes(
        make_calls_df(spark, make_call("p", make_reply(*(f"C{n}" for n in range(40)))))
    )
    truth = make_truth_df(
        spark, make_label("p", ",".join(f"C{n}" for n in range(21, 51)))
    )
    summary = summarize(score_records(match_codes(codes, truth)))
    assert collect_tuples(summary, *TOTALS, *MICRO_SCORES, "stddev_f1") == [
        (19, 21, 11, 0.475, 0.6333, 0.5429, None)
    ]


def test_ratios_round_half_up_exactly(spark):
    pairs = [
        (part, whole)
        for whole in (32, 160, 800, 20_000, 4 * 10**13)
        for part in range(1, whole, whole // 32 + 1)
    ]
    result = spark.createDataFrame(pairs, "part long, whole long").select(
        rounded_ratio(F.col("part"), F.col("whole"))
    )
    expected = [
        float((Decimal(part) / whole).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        for part, whole in pairs
    ]
    assert [row[0] for row in result.collect()] == expected


def test_percentages_round_half_up(spark):
    scores = spark.createDataFrame(
        [(0.6125,), (0.0,), (1.0,), (0.0005,)], "score double"
    )
    assert [row[0] for row in scores.select(format_percent("score")).collect()] == [
        "61.3%",
        "0.0%",
        "100.0%",
        "0.1%",
    ]


def by_patient(row):
    return row.patient_id is None, row.patient_id


@pytest.mark.parametrize(
    ("report", "key"),
    [
        (reporting.report_source_preview, by_patient),
        (reporting.report_ground_truth, by_patient),
        (reporting.report_extraction_summary, by_patient),
        (reporting.report_raw_json, by_patient),
        (
            reporting.report_code_details,
            lambda row: (row[0], row[1], row.code_index, row.batch_group_range),
        ),
        (reporting.report_latest_summaries, lambda row: row.recency_rank),
        (
            reporting.report_record_metrics,
            lambda row: (row.experiment_id, -row.f1_score),
        ),
        (
            reporting.report_code_comparison,
            lambda row: (row.experiment_id, row.patient_id),
        ),
    ],
)
def test_reports_are_sorted(spark, awkward_dir, report, key):
    sort_keys = [key(row) for row in report(spark, awkward_dir).collect()]
    assert sort_keys and sort_keys == sorted(sort_keys)
