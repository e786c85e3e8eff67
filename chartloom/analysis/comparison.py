"""Compare experiments against a baseline, against each other, and across repeated calls or label updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.analysis.breakdowns import score_cases
from chartloom.analysis.outcomes import CASE_CODE_KEY
from chartloom.functions.codes import extract_code_set
from chartloom.operators.labels import merge_labels
from chartloom.operators.replies import parse_replies
from chartloom.operators.scoring import (
    match_code_sets,
    build_patient_code_sets,
    score_records,
    summarize,
)
from chartloom.sources.calls import (
    CALL_KEYS,
    CASE_KEYS,
    REQUEST_KEYS,
    deduplicate_calls,
)
from chartloom.sources.staging import stage_truth
from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import lookup_join, with_shuffle_hint


def compare_to_baseline(outcomes: DataFrame, baseline: str) -> DataFrame:
    """Return each non-baseline experiment's wins, losses and mean F1 on the patients it shares with the baseline."""
    cases = score_cases(outcomes).withColumn(
        "is_baseline", F.col("experiment_id") == baseline
    )
    # Window partitions stay small because a patient has one row per experiment.
    # Exact F1 comparison is safe because equal fractions produce equal doubles.
    paired = cases.selectExpr(
        "*",
        "max(if(is_baseline, f1_score, NULL)) OVER (PARTITION BY patient_id) AS baseline_f1",
    )
    return (
        paired.filter("NOT is_baseline AND baseline_f1 IS NOT NULL")
        .groupBy("experiment_id")
        .agg(
            F.expr("count(*) AS patients"),
            F.expr("count_if(f1_score > baseline_f1) AS wins"),
            F.expr("count_if(f1_score < baseline_f1) AS losses"),
            F.expr("count_if(f1_score = baseline_f1) AS draws"),
            F.expr("avg(f1_score) AS macro_f1"),
            F.expr("avg(baseline_f1) AS baseline_macro_f1"),
            F.expr(
                "stddev_samp(f1_score - baseline_f1) / sqrt(count(*)) AS standard_error"
            ),
        )
    )


def find_changed_codes(outcomes: DataFrame, baseline: str) -> DataFrame:
    """Return codes extracted by either an experiment or the baseline, but not both, for the patients they share."""
    flagged = outcomes.select(
        *CASE_CODE_KEY,
        "outcome",
        (F.col("experiment_id") == baseline).alias("is_baseline"),
    )
    flagged = materialize(flagged, "outcomes")
    baseline_outcomes = flagged.filter("is_baseline").drop("experiment_id")
    other_outcomes = flagged.filter("NOT is_baseline")
    comparable_outcomes = other_outcomes.join(
        with_shuffle_hint(baseline_outcomes.select("patient_id").distinct()),
        "patient_id",
        "left_semi",
    )
    baseline_per_case = (
        other_outcomes.select(*CASE_KEYS)
        .distinct()
        .join(with_shuffle_hint(baseline_outcomes), "patient_id")
    )
    extracted = (
        comparable_outcomes.unionByName(baseline_per_case)
        .filter("outcome != 'fn'")
        .groupBy(*CASE_CODE_KEY)
        .agg(
            F.expr("count(*) AS sides"),
            F.expr("bool_or(is_baseline) AS lost"),
            F.expr("bool_or(outcome = 'tp') AS is_true"),
        )
    )
    change_kind_expr = "if(is_true, if(lost, 'broken', 'fixed'), if(lost, 'false_removed', 'false_added')) AS change_kind"
    return extracted.filter("sides = 1").selectExpr(*CASE_CODE_KEY, change_kind_expr)


def compute_pairwise_agreement(codes: DataFrame) -> DataFrame:
    """Compute code set overlap for each pair of experiments, over patients with codes in both.

    Codes are aggregated into one set per case first, so each side of the self-join has at most one row per
    patient and experiment.
    """
    code_sets = materialize(
        build_patient_code_sets(codes.filter("icd10_code_normalized != ''")),
        "code-sets",
    )
    left, right = (
        code_sets.selectExpr(
            "patient_id",
            f"experiment_id AS experiment_{side}",
            f"extracted_codes_array AS {side}",
        )
        for side in "ab"
    )
    overlaps = (
        left.join(right, "patient_id")
        .filter("experiment_a < experiment_b")
        .selectExpr(
            "*",
            "size(array_intersect(a, b)) AS shared",
            "size(a) + size(b) - shared AS either",
        )
    )
    return overlaps.groupBy("experiment_a", "experiment_b").agg(
        F.expr("count(*) AS patients"),
        F.expr("count_if(shared = either) AS identical_sets"),
        F.expr("sum(shared) AS shared_codes"),
        F.expr("sum(either) AS all_codes"),
        F.expr("avg(shared / either) AS mean_jaccard"),
    )


def compute_repeat_stability(calls: DataFrame) -> DataFrame:
    """Compute code overlap across parsed replies to the same request, per experiment."""
    # Few requests have multiple calls, so filter to those before parsing.
    requests = calls.groupBy(*REQUEST_KEYS).agg(
        F.expr("min(response_id) < max(response_id) AS repeated")
    )
    repeated_calls = lookup_join(
        calls,
        materialize(requests.filter("repeated"), "repeated-requests"),
        REQUEST_KEYS,
        "left_semi",
    )
    parsed = (
        parse_replies(repeated_calls)
        .filter("status = 'parsed'")
        .select(*CALL_KEYS, extract_code_set("body").alias("codes"))
    )
    # Add one empty-string sentinel per call. Its count equals the number of calls and is always the maximum.
    exploded = deduplicate_calls(parsed).selectExpr(
        *REQUEST_KEYS, "explode(array_union(codes, array(''))) AS code"
    )
    per_code = exploded.groupBy(*REQUEST_KEYS, "code").agg(F.expr("count(*) AS calls"))
    per_call_count = per_code.groupBy(*REQUEST_KEYS, "calls").agg(
        F.expr("count_if(code != '') AS codes")
    )
    overlaps = per_call_count.groupBy(*REQUEST_KEYS).agg(
        F.expr("max(calls) AS calls"),
        F.expr("coalesce(try_divide(max_by(codes, calls), sum(codes)), 1) AS overlap"),
    )
    return (
        overlaps.filter("calls > 1")
        .groupBy("experiment_id")
        .agg(
            F.expr("count(*) AS repeated_requests"),
            F.expr("sum(calls) AS calls"),
            F.expr("count_if(overlap = 1) AS stable_requests"),
            F.expr("avg(overlap) AS mean_overlap"),
        )
    )


def rescore(codes: DataFrame, ground_truth: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each experiment's published score before and after merging `labels` into the ground truth."""
    code_sets = materialize(build_patient_code_sets(codes), "code-sets")
    labels = materialize(labels, "labels")

    def summarize_scores(truth: DataFrame, suffix: str) -> DataFrame:
        return summarize(
            score_records(match_code_sets(code_sets, stage_truth(truth)))
        ).selectExpr(
            "experiment_id",
            f"total_records AS records_{suffix}",
            f"total_true_positives AS true_positives_{suffix}",
            f"micro_f1 AS micro_f1_{suffix}",
        )

    with_labels = code_sets.join(labels, F.expr("patient_id = member_id"), "left")
    relabelled = with_labels.groupBy("experiment_id").agg(
        F.expr("count(member_id) AS patients_relabelled")
    )
    before = summarize_scores(ground_truth, "before")
    after = summarize_scores(merge_labels(ground_truth, labels), "after")
    metric_columns = (
        f"{name}_{suffix}"
        for name in ("records", "true_positives", "micro_f1")
        for suffix in ("before", "after")
    )
    comparison = relabelled.join(before, "experiment_id").join(after, "experiment_id")
    return comparison.select("experiment_id", "patients_relabelled", *metric_columns)
