"""A sparse multi-label model of association rules from patient features to co-occurring codes.

There are thousands of codes, so a dense classifier per code would be huge. This model is trained from co-occurrence
counts, stored as a table, and applied with a join.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.toolkit.ordering import top_n_per_key, with_global_position
from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import lookup_join, tiled_join

LABEL_KEY = ["patient_id", "icd10_code"]

# Minimum support (in patients), confidence, and lift over the code's base rate required of a rule.
# Smoothing discounts rare features. The values come from cross-validation on training patients.
MIN_PATIENTS = 2
MIN_CONFIDENCE = 0.1
MIN_LIFT = 3
SMOOTHING = 2

# Weights are quantized to integer multiples of this step, so that sums and ranks don't depend on row order.
WEIGHT_STEP = 1e-9


class AssociationModel(NamedTuple):
    """`rules` has feature, icd10_code and weight; `base_rates` has icd10_code, weight and position (frequency rank)."""

    rules: DataFrame
    base_rates: DataFrame


def _weight_expr(probability_sql: str) -> str:
    """Return SQL for a quantized weight. The probability is squared so one strong feature outweighs many weak ones."""
    return f"bigint(pow({probability_sql}, 2) / {WEIGHT_STEP}) AS weight"


def fit(
    features: DataFrame, labels: DataFrame, patients: DataFrame
) -> AssociationModel:
    """Fit the model on the distinct `features` and `labels` of the training `patients`."""
    num_patients = max(patients.count(), 1)
    label_counts = materialize(
        labels.groupBy("icd10_code").agg(F.expr("count(*) AS holders")), "label-counts"
    )
    ranked = with_global_position(label_counts, [F.desc("holders"), "icd10_code"])
    base_rates = ranked.selectExpr(
        "icd10_code", "position", _weight_expr(f"holders / {num_patients}")
    )

    train_features = lookup_join(features, patients, ["patient_id"], "left_semi")
    # A feature's lift is at most the inverse of its prevalence, so common features can be pruned before the join.
    support_filter = (
        f"support >= {MIN_PATIENTS} AND support * {MIN_LIFT} <= {num_patients}"
    )
    support = materialize(
        train_features.groupBy("feature")
        .agg(F.expr("count(*) AS support"))
        .filter(support_filter),
        "support",
    )
    frequent_labels = lookup_join(
        labels,
        label_counts.filter(f"holders >= {MIN_PATIENTS}"),
        ["icd10_code"],
        "left_semi",
    )
    cooccurrences = tiled_join(
        lookup_join(features, support, ["feature"], "inner"),
        frequent_labels,
        ["patient_id"],
    )
    candidate_rules = (
        cooccurrences.groupBy("feature", "support", "icd10_code")
        .count()
        .selectExpr("*", f"count / (support + {SMOOTHING}) AS confidence")
        .filter(f"count >= {MIN_PATIENTS} AND confidence >= {MIN_CONFIDENCE}")
    )
    rules = lookup_join(candidate_rules, label_counts, ["icd10_code"]).filter(
        f"confidence >= {MIN_LIFT} * holders / {num_patients}"
    )
    return AssociationModel(
        materialize(
            rules.selectExpr("feature", "icd10_code", _weight_expr("confidence")),
            "rules",
        ),
        materialize(base_rates, "base-rates"),
    )


def rank_codes(
    model: AssociationModel,
    features: DataFrame,
    patients: DataFrame,
    top_n: int,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return the `top_n` highest-scoring codes for each patient, omitting their `excluded` codes.

    The most frequent codes are candidates for every patient, with enough added to fill the list after exclusions.
    """
    candidate_counts = patients.selectExpr("patient_id", f"{top_n}L AS depth")
    if excluded is not None:
        extra_counts = excluded.selectExpr("patient_id", "1L AS depth")
        candidate_counts = (
            candidate_counts.unionByName(extra_counts)
            .groupBy("patient_id")
            .agg(F.expr("sum(depth) AS depth"))
        )
    positions = candidate_counts.selectExpr(
        "patient_id", "explode(sequence(0L, depth - 1)) AS position"
    )
    base_weights = lookup_join(positions, model.base_rates, ["position"], "inner").drop(
        "position"
    )
    rule_weights = lookup_join(features, model.rules, ["feature"], "inner").drop(
        "feature"
    )
    scored = (
        rule_weights.unionByName(base_weights)
        .groupBy(*LABEL_KEY)
        .agg(F.expr(f"sum(weight) * {WEIGHT_STEP} AS score"))
    )
    if excluded is not None:
        scored = scored.join(excluded, LABEL_KEY, "left_anti")
    top_codes = top_n_per_key(
        scored, ["patient_id"], [F.desc("score"), "icd10_code"], top_n, "code_rank"
    )
    return top_codes.select("patient_id", "code_rank", "icd10_code", "score")
