"""Score breakdowns that show where an experiment underperforms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.analysis.outcomes import (
    CASE_CODE_KEY,
    recompute_outcomes,
    sum_outcome_counts,
    count_outcomes,
)
from chartloom.functions.codes import code_category
from chartloom.functions.scores import (
    COUNTS,
    MICRO_SCORES,
    RECORD_SCORES,
    score_columns,
)
from chartloom.operators.baselines import extract_explicit_codes
from chartloom.sources.calls import CASE_KEYS
from chartloom.toolkit.ordering import (
    top_n_per_key,
    with_global_position,
    with_position,
)
from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import lookup_join, with_shuffle_hint

PRODUCTION_TARGET = 0.8


def score_cases(outcomes: DataFrame) -> DataFrame:
    """Return outcome counts and unrounded scores for each case."""
    return count_outcomes(outcomes, CASE_KEYS).withColumns(score_columns(RECORD_SCORES))


def assess_readiness(
    outcomes: DataFrame, target: float = PRODUCTION_TARGET
) -> DataFrame:
    """Score each experiment and flag whether micro precision, recall and F1 all exceed the target."""
    totals = (
        score_cases(outcomes)
        .groupBy("experiment_id")
        .agg(
            F.expr("count(*) AS cases"),
            F.expr("count_if(true_positives + false_positives = 0) AS empty_cases"),
            *sum_outcome_counts(),
            F.expr("avg(f1_score) AS macro_f1"),
        )
    )
    meets_target = (F.least(*MICRO_SCORES) > target).alias("meets_target")
    scored = totals.withColumns(score_columns(MICRO_SCORES))
    return scored.select(
        "experiment_id",
        "cases",
        "empty_cases",
        *COUNTS,
        *MICRO_SCORES,
        "macro_f1",
        meets_target,
    )


def score_by_code(outcomes: DataFrame) -> DataFrame:
    """Compute scores per experiment and code; `error_rank` 1 is the code with the most errors."""
    counts = materialize(
        count_outcomes(outcomes, ["experiment_id", "icd10_code"]), "code-counts"
    )
    order_by = [F.expr("false_positives + false_negatives").desc(), "icd10_code"]
    ranked = with_position(counts, ["experiment_id"], order_by).withColumns(
        score_columns(RECORD_SCORES)
    )
    return ranked.selectExpr("* EXCEPT (position)", "position + 1 AS error_rank")


def score_by_category(outcomes: DataFrame) -> DataFrame:
    """Score each experiment at the category level. `near_misses` counts false positives in an expected category."""
    categories = recompute_outcomes(
        outcomes.withColumn("icd10_code", code_category("icd10_code")),
        F.expr("count_if(outcome = 'fp') AS wrong_codes"),
    )
    totals = count_outcomes(
        categories,
        ["experiment_id"],
        F.expr("sum(if(outcome = 'tp', wrong_codes, 0)) AS near_misses"),
    )
    return totals.withColumns(score_columns(MICRO_SCORES)).select(
        "experiment_id", *COUNTS, *MICRO_SCORES, "near_misses"
    )


def score_by_evidence_threshold(
    outcomes: DataFrame, max_threshold: int = 5
) -> DataFrame:
    """Score each experiment for `min_evidence` from 0 to `max_threshold`, dropping codes with fewer citations."""
    counts_by_evidence = count_outcomes(outcomes, ["experiment_id", "evidence_count"])
    with_thresholds = counts_by_evidence.selectExpr(
        "*", f"explode(sequence(0L, {max_threshold}L)) AS min_evidence"
    )
    meets_threshold = "evidence_count >= min_evidence"
    totals = with_thresholds.groupBy("experiment_id", "min_evidence").agg(
        F.expr(f"sum(if({meets_threshold}, true_positives, 0)) AS true_positives"),
        F.expr(f"sum(if({meets_threshold}, false_positives, 0)) AS false_positives"),
        F.expr(
            f"sum(false_negatives + if({meets_threshold}, 0, true_positives)) AS false_negatives"
        ),
    )
    is_best = "row_number() OVER (PARTITION BY experiment_id ORDER BY micro_f1 DESC, min_evidence) = 1 AS is_best"
    return totals.withColumns(score_columns(MICRO_SCORES)).selectExpr("*", is_best)


def score_by_chart_size(outcomes: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute scores per experiment and exact decile of chart length; decile 0 holds patients without batches."""
    charts = batches.filter("patient_id IS NOT NULL").groupBy("patient_id")
    sizes = materialize(
        charts.agg(F.expr("coalesce(sum(text_length), 0) AS chars")), "chart-sizes"
    )
    ranked = with_global_position(sizes, ["chars", "patient_id"])
    deciles = ranked.selectExpr(
        "patient_id", f"10 * position div {max(sizes.count(), 1)} + 1 AS size_decile"
    )
    cases = (
        count_outcomes(outcomes, CASE_KEYS)
        .join(with_shuffle_hint(deciles), "patient_id", "left")
        .fillna({"size_decile": 0})
    )
    totals = cases.groupBy("experiment_id", "size_decile").agg(
        F.expr("count(*) AS cases"), *sum_outcome_counts()
    )
    return totals.withColumns(score_columns(MICRO_SCORES))


def score_by_basis(outcomes: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute precision and recall for codes found in the chart text ('explicit') and all others ('inferred')."""
    explicit_codes = (
        extract_explicit_codes(batches)
        .distinct()
        .withColumn("basis", F.lit("explicit"))
    )
    with_basis = lookup_join(
        outcomes, with_shuffle_hint(explicit_codes), ["patient_id", "icd10_code"]
    ).fillna({"basis": "inferred"})
    return (
        count_outcomes(with_basis, ["experiment_id", "basis"])
        .withColumns(score_columns(MICRO_SCORES))
        .drop("micro_f1")
    )


def sample_errors(outcomes: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Sample errors deterministically, stratified by experiment and outcome; `weight` is the inverse sampling rate."""
    stratum_keys = ["experiment_id", "outcome"]
    errors = materialize(
        outcomes.filter("outcome != 'tp'").select(*CASE_CODE_KEY, "outcome"), "errors"
    )
    order_by = [F.sha2(F.concat_ws("|", *CASE_CODE_KEY), 256)]
    sampled = top_n_per_key(errors, stratum_keys, order_by, per_stratum, "sample_rank")
    return sampled.join(errors.groupBy(*stratum_keys).count(), stratum_keys).selectExpr(
        *CASE_CODE_KEY,
        "outcome",
        "sample_rank",
        "count AS stratum_size",
        f"count / least(count, {per_stratum}) AS weight",
    )
