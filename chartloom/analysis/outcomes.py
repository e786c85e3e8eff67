"""Classify each case's codes against normalized labels, as the input to error analysis.

A case is an (experiment, labelled patient) pair with at least one call, even a failed one. Unlike the published
scores, these outcomes penalize an experiment for patients with no usable reply, but not for label formatting errors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.codes import extract_code_items, normalize_code
from chartloom.functions.scores import COUNTS
from chartloom.operators.replies import parse_replies
from chartloom.sources.calls import (
    CALL_KEYS,
    CASE_KEYS,
    REQUEST_KEYS,
    latest_first_order,
)
from chartloom.toolkit.ordering import top_n_per_key
from chartloom.toolkit.skew import with_shuffle_hint

CASE_CODE_KEY = [*CASE_KEYS, "icd10_code"]

# True positive, false positive, false negative. The order must match COUNTS.
OUTCOMES = ("tp", "fp", "fn")


def _explode_expected_codes(truth: DataFrame) -> DataFrame:
    exploded = truth.filter("patient_id IS NOT NULL").selectExpr(
        "patient_id", "explode(expected_codes_array) AS piece"
    )
    return exploded.select(
        "patient_id", normalize_code(F.col("piece")).alias("icd10_code")
    ).filter("icd10_code != ''")


def true_codes(truth: DataFrame) -> DataFrame:
    """Return each patient's distinct, normalized, non-empty expected codes across all their ground truth rows."""
    return _explode_expected_codes(truth).distinct()


def _classify_outcome(extracted: str, true: str) -> Column:
    return F.expr(
        f"CASE WHEN NOT bool_or({true}) THEN 'fp' WHEN bool_or({extracted}) THEN 'tp' ELSE 'fn' END outcome"
    )


def compute_outcomes(calls: DataFrame, truth: DataFrame) -> DataFrame:
    """Return one row per case and extracted or expected code, with its outcome and maximum evidence_count.

    Both tables are scanned once. Each case gets an extra null-code sentinel row, which is exploded into its labels.
    """
    labels = (
        _explode_expected_codes(truth)
        .groupBy("patient_id")
        .agg(F.expr("collect_set(icd10_code) AS labels"))
    )
    parsed = parse_replies(calls).withColumn(
        "items", extract_code_items("body", ["evidence_count"])
    )
    projected = parsed.selectExpr(
        *CALL_KEYS, "called_at", "raw_response IS NULL AS failed", "items"
    )
    latest = top_n_per_key(
        projected, REQUEST_KEYS, ["failed", *latest_first_order()], 1, "recency"
    )
    items = latest.selectExpr(
        *CASE_KEYS, "explode_outer(array_append(items, NULL)) AS item"
    )
    codes = items.groupBy(
        *CASE_KEYS, normalize_code(F.col("item.icd10_code")).alias("code")
    ).agg(F.expr("max(item.evidence_count) AS evidence_count"))
    with_labels = codes.filter("code IS DISTINCT FROM ''").join(
        with_shuffle_hint(labels), "patient_id"
    )
    all_codes = with_labels.withColumn(
        "icd10_code", F.expr("explode(nvl2(code, array(code), labels))")
    )
    return all_codes.groupBy(*CASE_CODE_KEY).agg(
        _classify_outcome(
            extracted="evidence_count IS NOT NULL", true="evidence_count IS NULL"
        ),
        F.expr("max(evidence_count) AS evidence_count"),
    )


def recompute_outcomes(outcomes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Reclassify outcomes after icd10_code has been rolled up to a coarser value that several codes may share."""
    return outcomes.groupBy(*CASE_CODE_KEY).agg(
        _classify_outcome(extracted="outcome != 'fn'", true="outcome != 'fp'"),
        *extra_aggs,
    )


def count_outcomes(
    outcomes: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Return the COUNTS columns grouped by `keys`, followed by any extra aggregates."""
    counts = (
        F.expr(f"count_if(outcome = '{outcome}') AS {name}")
        for outcome, name in zip(OUTCOMES, COUNTS)
    )
    return outcomes.groupBy(*keys).agg(*counts, *extra_aggs)


def sum_outcome_counts() -> list[Column]:
    """Return aggregate expressions that sum each of the COUNTS columns."""
    return [F.expr(f"sum({name}) AS {name}") for name in COUNTS]
