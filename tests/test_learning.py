"""Test trained models for accuracy on held-out patients and for label leakage."""

import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from chartloom.plans.training.jobs import (
    error_themes,
    learned_code_confidence,
    learned_code_prediction,
    learned_missing_codes,
)
from tests.support import (
    make_call,
    run_sql_definition,
    make_label,
    make_reply,
    setting,
    collect_tuples,
    write_tables,
)


def is_held_out(patient_id):
    return patient_id.endswith(("0", "5"))


def build_code_sets(rows):
    codes_by_patient = defaultdict(set)
    for row in rows:
        codes_by_patient[row["patient_id"]].add(row["icd10_code"])
    return codes_by_patient


def common_training_codes(labels):
    counts = Counter(
        code
        for patient_id, codes in labels.items()
        if not is_held_out(patient_id)
        for code in codes
    )
    return sorted(counts, key=lambda code: (-counts[code], code))


def baseline_codes(data_dir):
    return build_code_sets(
        row
        for row in run_sql_definition(data_dir, "case_codes")
        if row["experiment_id"] == "default"
    )


def check_ranked_lists(predictions_df):
    """Validate ranks, scores and the held-out flag, then return each patient's codes in rank order."""
    rows_by_patient = defaultdict(list)
    for row in predictions_df.orderBy("code_rank").collect():
        rows_by_patient[row.patient_id].append(row)
    for patient_id, rows in rows_by_patient.items():
        assert [row.code_rank for row in rows] == list(
            range(1, len({row.icd10_code for row in rows}) + 1)
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert {row.held_out for row in rows} == {is_held_out(patient_id)}
    return {
        patient_id: [row.icd10_code for row in rows]
        for patient_id, rows in rows_by_patient.items()
    }


def count_held_out_hits(predictions, labels):
    return sum(
        len(labels[patient_id].intersection(codes))
        for patient_id, codes in predictions.items()
        if is_held_out(patient_id)
    )


def test_text_predictions_outperform_most_frequent_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = build_code_sets(run_sql_definition(data_dir, "true_codes"))
    predictions = check_ranked_lists(learned_code_prediction(spark, data_dir))
    baseline = dict.fromkeys(predictions, common_training_codes(labels)[:5])
    assert count_held_out_hits(predictions, labels) >= 3 * count_held_out_hits(
        baseline, labels
    )


def test_missing_code_suggestions_outperform_most_frequent_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = build_code_sets(run_sql_definition(data_dir, "true_codes"))
    extracted = baseline_codes(data_dir)
    common_codes = common_training_codes(labels)
    baseline = {
        patient_id: [code for code in common_codes if code not in codes][:3]
        for patient_id, codes in extracted.items()
    }
    assert count_held_out_hits(
        check_ranked_lists(learned_missing_codes(spark, data_dir)), labels
    ) >= 2 * count_held_out_hits(baseline, labels)


def test_confidence_meets_auc_and_brier_score_targets(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    probabilities = {
        row[:3]: row.probability
        for row in learned_code_confidence(spark, data_dir).collect()
    }
    labelled_rows = [
        row
        for row in run_sql_definition(data_dir, "code_outcomes")
        if row["outcome"] != "fn"
    ]
    base_rate = np.mean(
        [
            row["outcome"] == "tp"
            for row in labelled_rows
            if not is_held_out(row["patient_id"])
        ]
    )
    held_out_rows = [row for row in labelled_rows if is_held_out(row["patient_id"])]
    y_true = np.array([row["outcome"] == "tp" for row in held_out_rows])
    y_prob = np.array(
        [
            probabilities[row["experiment_id"], row["patient_id"], row["icd10_code"]]
            for row in held_out_rows
        ]
    )
    assert (np.mean(np.sign(y_prob[y_true][:, None] - y_prob[~y_true])) + 1) / 2 >= 0.85
    assert np.mean((y_prob - y_true) ** 2) < np.mean((base_rate - y_true) ** 2)


def test_returns_top_k_codes_for_every_patient(spark, awkward_dir, awkward_rows):
    patient_ids = {row["member_id"] for row in awkward_rows["batched_events"]} - {None}
    predictions = check_ranked_lists(learned_code_prediction(spark, awkward_dir))
    assert {
        patient_id: len(codes) for patient_id, codes in predictions.items()
    } == dict.fromkeys(patient_ids, 5)

    training_codes = set(
        common_training_codes(
            build_code_sets(run_sql_definition(awkward_dir, "true_codes"))
        )
    )
    suggestions = check_ranked_lists(learned_missing_codes(spark, awkward_dir))
    for patient_id, extracted in baseline_codes(awkward_dir).items():
        codes = suggestions.pop(patient_id, [])
        assert set(codes) <= training_codes - extracted and len(codes) == min(
            3, len(training_codes - extracted)
        )
    assert not suggestions


@pytest.mark.parametrize(
    "job", [learned_code_prediction, learned_missing_codes, learned_code_confidence]
)
def test_held_out_labels_do_not_leak(spark, tmp_path, awkward_dir, awkward_rows, job):
    training_labels = [
        row
        for row in awkward_rows["ground_truth"]
        if not is_held_out(row["member_id"] or "")
    ]
    modified_dir = write_tables(
        tmp_path,
        **awkward_rows
        | {"ground_truth": [*training_labels, make_label("1005", "X99")]},
    )
    assert collect_tuples(job(spark, modified_dir)) == [
        pytest.approx(row, abs=1e-6) for row in collect_tuples(job(spark, awkward_dir))
    ]


def test_confidence_defaults_to_half_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, llm_responses=[make_call("p", make_reply("A01", "---"))]
    )
    assert collect_tuples(learned_code_confidence(spark, data_dir)) == [
        ("default", "p", "A01", 0.5, False)
    ]


def test_themes_cluster_false_positives_by_justification(spark, tmp_path):
    def make_response(n):
        justifications = {
            "A01": "Stated.",
            "B20": f"Deduced from drug d{n}.",
            "C33": f"Family history f{n}.",
            "D40": None,
        }
        return json.dumps(
            {
                "icd10_codes": [
                    {"code": code, "justification": text}
                    for code, text in justifications.items()
                ]
            }
        )

    calls = [make_call(str(n), make_response(n)) for n in range(61)]
    labels = [make_label(str(n), "A01") for n in range(60)]
    themes = error_themes(
        spark, write_tables(tmp_path, llm_responses=calls, ground_truth=labels), count=2
    ).collect()
    assert sorted(
        (row.top_codes, row.wrong_codes, sorted((row.top_terms or "").split()))
        for row in themes
    ) == [
        (["B20"], 60, ["deduced", "drug"]),
        (["C33"], 60, ["family", "history"]),
        (["D40"], 60, []),
    ]


def test_repeated_rare_justification_forms_theme_regardless_of_partitioning(
    spark, tmp_path
):
    justifications = [("B20", f"Deduced from drug d{n}.") for n in range(70)] + [
        ("C33", "Misread room label.")
    ] * 40
    responses = (
        json.dumps({"icd10_codes": [{"code": code, "justification": text}]})
        for code, text in justifications
    )
    calls = [make_call(str(n), response) for n, response in enumerate(responses)]
    labels = [make_label(str(n), "A01") for n in range(110)]
    data_dir = write_tables(tmp_path, llm_responses=calls, ground_truth=labels)
    results = []
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        for num_partitions in (4, 7):
            with setting(spark, "spark.sql.shuffle.partitions", num_partitions):
                results.append(sorted(error_themes(spark, data_dir, count=2).collect()))
    assert results[0] == results[1]
    assert {row.top_terms: row.wrong_codes for row in results[0]} == {
        "deduced drug": 70,
        "label misread room": 40,
    }


def test_each_false_positive_is_assigned_to_one_theme(spark, awkward_dir):
    labels = build_code_sets(run_sql_definition(awkward_dir, "true_codes"))
    extracted = [
        (row["patient_id"], row["icd10_code_normalized"])
        for row in run_sql_definition(awkward_dir, "extracted_codes")
    ]
    false_positives = [
        code
        for patient_id, code in extracted
        if code and labels[patient_id] and code not in labels[patient_id]
    ]
    assert (
        sum(row.wrong_codes for row in error_themes(spark, awkward_dir).collect())
        == len(false_positives)
        > 0
    )
