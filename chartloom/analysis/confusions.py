"""Find and group codes that the model confuses with each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.codes import code_category
from chartloom.sources.calls import CASE_KEYS
from chartloom.toolkit.components import connected_components
from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import lookup_join, tiled_join


def find_confused_pairs(outcomes: DataFrame, min_patients: int = 2) -> DataFrame:
    """Return (false negative, false positive) code pairs that co-occur in a case for at least `min_patients` patients.

    Codes below that threshold are dropped before the join, which removes the one-off hallucinations that inflate a
    long chart's code list. Cases that are still large are joined in tiles to spread the work across tasks.
    """
    errors = materialize(
        outcomes.filter("outcome != 'tp'").select(*CASE_KEYS, "icd10_code", "outcome"),
        "errors",
    )
    error_keys = ["icd10_code", "outcome"]
    totals = errors.groupBy(*error_keys).agg(
        F.expr("count(*) AS cases"), F.expr("count(DISTINCT patient_id) AS patients")
    )
    frequent_errors = materialize(
        totals.filter(f"patients >= {min_patients}"), "common-errors"
    )
    candidates = lookup_join(errors, frequent_errors, error_keys, "left_semi")
    pairs = tiled_join(
        candidates.filter("outcome = 'fp'").selectExpr(
            *CASE_KEYS, "icd10_code AS given_code"
        ),
        candidates.filter("outcome = 'fn'").selectExpr(
            *CASE_KEYS, "icd10_code AS missed_code"
        ),
        CASE_KEYS,
    )
    pair_counts = pairs.groupBy("missed_code", "given_code").agg(
        F.expr("count(*) AS cases"), F.expr("count(DISTINCT patient_id) AS patients")
    )
    missed_counts = frequent_errors.filter("outcome = 'fn'").selectExpr(
        "icd10_code AS missed_code", "cases AS missed_cases"
    )
    return (
        pair_counts.filter(f"patients >= {min_patients}")
        .join(missed_counts, "missed_code")
        .withColumns(
            {
                "share": F.expr("cases / missed_cases"),
                "same_category": code_category("missed_code")
                == code_category("given_code"),
            }
        )
    )


def group_confused_codes(pairs: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Group codes into connected components of pairs meeting `min_share`; `family` is each component's lowest code."""
    filtered_pairs = pairs.filter(F.col("share") >= min_share)
    edges_expr = "stack(2, missed_code, given_code, given_code, missed_code) AS (icd10_code, partner)"
    edges = materialize(filtered_pairs.selectExpr(edges_expr).distinct(), "links")
    components = connected_components(edges).toDF("icd10_code", "family")
    sizes = components.groupBy("family").agg(F.expr("count(*) AS family_size"))
    degrees = edges.groupBy("icd10_code").agg(F.expr("count(*) AS links"))
    return lookup_join(components, sizes, ["family"]).join(degrees, "icd10_code")
