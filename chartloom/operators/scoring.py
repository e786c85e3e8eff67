"""The published evaluation, which scores extracted codes against the coders' raw ground truth labels.

Only patients with an extracted code are scored, expected codes only have their spaces removed, and a patient with
two ground truth rows is scored twice. See `chartloom.analysis.outcomes` for a stricter evaluation without these quirks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.codes import normalize_code_set
from chartloom.functions.scores import (
    COUNTS,
    MICRO_SCORES,
    SCORE_SCALE,
    RECORD_SCORES,
    to_basis_points,
    rounded_quotient,
    rounded_ratio,
    score_columns,
)
from chartloom.toolkit.skew import skewed_left_join

TOTALS = tuple(f"total_{count}" for count in COUNTS)
MACRO_SCORES = ("macro_precision", "macro_recall", "macro_f1")
HEADLINE_TOTALS = (
    "total_records",
    "total_extracted_codes",
    "total_expected_codes",
    *TOTALS,
)
HEADLINE_SCORES = (*MICRO_SCORES, "macro_f1")


def _experiment_columns(df: DataFrame) -> list[str]:
    """Return whichever of the experiment id and name columns are present in `df`."""
    return [
        column
        for column in ("experiment_id", "experiment_name")
        if column in df.columns
    ]


def build_patient_code_sets(codes: DataFrame) -> DataFrame:
    """Collect the distinct normalized codes per experiment and patient, sorted ascending.

    Partial aggregation deduplicates before the shuffle, so set size is bounded by the vocabulary, not chart length.
    """
    code_sets = codes.groupBy(*_experiment_columns(codes), "patient_id").agg(
        F.expr(
            "sort_array(collect_set(icd10_code_normalized)) AS extracted_codes_array"
        )
    )
    return code_sets.selectExpr(
        "*", "bigint(size(extracted_codes_array)) AS num_extracted"
    )


def match_code_sets(
    code_sets: DataFrame, truth: DataFrame, normalize_expected: bool = False
) -> DataFrame:
    """Count true positives, false positives and false negatives per code set and matching ground truth row.

    With `normalize_expected`, expected codes are normalized like extracted ones, dropping blanks and duplicates.
    """
    if normalize_expected:
        normalized = F.array_remove(
            normalize_code_set(F.col("expected_codes_array")), ""
        )
        truth = truth.withColumn(
            "expected_codes_array",
            F.when(F.expr("expected_codes IS NOT NULL"), normalized),
        )
    matched = skewed_left_join(code_sets, truth, ["patient_id"]).selectExpr(
        *_experiment_columns(code_sets),
        "patient_id",
        "extracted_codes_array",
        "expected_codes_array",
        "expected_codes",
        "condition_notes",
        "num_extracted",
        "bigint(coalesce(array_size(expected_codes_array), 0)) AS num_expected",
        "bigint(coalesce(array_size(array_intersect(extracted_codes_array, expected_codes_array)), 0)) true_positives",
    )
    return matched.selectExpr(
        "*",
        "num_extracted - true_positives AS false_positives",
        "num_expected - true_positives AS false_negatives",
    )


def match_codes(
    codes: DataFrame, truth: DataFrame, normalize_expected: bool = False
) -> DataFrame:
    """Aggregate code item rows into per-patient sets and apply `match_code_sets`."""
    return match_code_sets(build_patient_code_sets(codes), truth, normalize_expected)


def score_records(matches: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each match, rounded half up to four decimals."""
    return matches.withColumns(
        score_columns(RECORD_SCORES, divide=rounded_ratio)
    ).select(
        *_experiment_columns(matches),
        "patient_id",
        "num_extracted",
        "num_expected",
        *COUNTS,
        *RECORD_SCORES,
        "extracted_codes_array",
        "expected_codes_array",
        "condition_notes",
    )


def summarize(records: DataFrame) -> DataFrame:
    """Return one row per experiment with totals, micro- and macro-averaged scores, and F1 min, max and stddev.

    Metrics are derived from integer aggregates, so rounding does not depend on partitioning.
    """
    experiment_columns = _experiment_columns(records)
    in_basis_points = records.withColumns(
        {score: to_basis_points(score) for score in RECORD_SCORES}
    )
    totals = in_basis_points.groupBy(*experiment_columns).agg(
        F.expr("count(*) AS total_records"),
        F.expr("sum(num_extracted) AS total_extracted_codes"),
        F.expr("sum(num_expected) AS total_expected_codes"),
        *(F.expr(f"sum({count}) AS {total}") for count, total in zip(COUNTS, TOTALS)),
        *(
            F.expr(f"sum({score}) AS {macro}")
            for score, macro in zip(RECORD_SCORES, MACRO_SCORES)
        ),
        F.expr(f"min(f1_score) / {SCORE_SCALE} AS min_f1"),
        F.expr(f"max(f1_score) / {SCORE_SCALE} AS max_f1"),
        F.expr("CAST(sum(f1_score) AS DECIMAL(18)) AS f1_sum"),
        F.expr("sum(CAST(f1_score * f1_score AS DECIMAL(12))) AS f1_squares"),
    )
    variance = "try_divide(double(total_records * f1_squares - f1_sum * f1_sum), total_records * (total_records - 1D))"
    scored = totals.withColumns(
        {
            **score_columns(MICRO_SCORES, TOTALS, rounded_ratio),
            **{
                macro: rounded_quotient(F.col(macro), F.col("total_records"))
                / SCORE_SCALE
                for macro in MACRO_SCORES
            },
            "stddev_f1": F.expr(f"round(sqrt({variance})) / {SCORE_SCALE}"),
            "evaluated_at": F.current_timestamp(),
        }
    )
    return scored.select(
        *experiment_columns,
        "total_records",
        "total_extracted_codes",
        "total_expected_codes",
        *TOTALS,
        *MICRO_SCORES,
        *MACRO_SCORES,
        "min_f1",
        "max_f1",
        "stddev_f1",
        "evaluated_at",
    )
