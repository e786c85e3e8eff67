"""Code suggestions based on chart text or previously extracted codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.analysis.outcomes import true_codes
from chartloom.functions.codes import extract_code_mentions
from chartloom.learning.associations import LABEL_KEY, fit, rank_codes
from chartloom.learning.holdout import mark_held_out, filter_training_rows
from chartloom.operators.codes import case_codes
from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import lookup_join

WORD_PATTERN = "(?<![a-z0-9])[a-z]++(?![0-9])"


def extract_chart_terms(batches: DataFrame) -> DataFrame:
    """Extract each patient's distinct code mentions and words, skipping words with digits (IDs or measurements)."""
    alpha_tokens = F.regexp_extract_all(
        F.lower("clinical_text"), F.lit(WORD_PATTERN), 0
    )
    terms = F.explode(
        F.concat(alpha_tokens, extract_code_mentions("clinical_text"))
    ).alias("feature")
    return (
        batches.filter("patient_id IS NOT NULL").select("patient_id", terms).distinct()
    )


def predict_from_text(
    batches: DataFrame, ground_truth: DataFrame, top_n: int = 5
) -> DataFrame:
    """Fit on labeled training charts and predict the `top_n` codes for each patient from their chart text."""
    patients = materialize(batches.select("patient_id").dropna().distinct(), "patients")
    terms = materialize(extract_chart_terms(batches), "terms")
    labels = materialize(
        lookup_join(
            true_codes(filter_training_rows(ground_truth)),
            patients,
            ["patient_id"],
            "left_semi",
        ),
        "labels",
    )
    model = fit(terms, labels, labels.select("patient_id").distinct())
    return mark_held_out(rank_codes(model, terms, patients, top_n))


def suggest_missing_codes(
    codes: DataFrame, ground_truth: DataFrame, top_n: int = 3
) -> DataFrame:
    """Learn which true codes co-occur with extracted codes and suggest `top_n` additional codes for each patient."""
    extracted = materialize(
        case_codes(codes).select(*LABEL_KEY).distinct(), "extracted"
    )
    features = extracted.toDF("patient_id", "feature")
    labels = materialize(true_codes(filter_training_rows(ground_truth)), "labels")
    model = fit(features, labels, labels.select("patient_id").distinct())
    return mark_held_out(
        rank_codes(
            model,
            features,
            extracted.select("patient_id").distinct(),
            top_n,
            excluded=extracted,
        )
    )
