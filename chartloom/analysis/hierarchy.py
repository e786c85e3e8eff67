"""Scores rolled up through the code hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.analysis.outcomes import recompute_outcomes, count_outcomes
from chartloom.functions.scores import COUNTS, RECORD_SCORES, score_columns
from chartloom.sources.calls import CASE_KEYS
from chartloom.toolkit.scratch import materialize

JUMPS_PER_PASS = 3


def build_lineages(catalog: DataFrame) -> DataFrame:
    """Build each catalog entry's `lineage`: itself, then its ancestors up to a null or unknown parent, or a cycle.

    Uses pointer jumping: each entry repeatedly appends the lineage of its next unresolved ancestor, so the maximum
    path length grows fourfold per pass.
    """
    paths = catalog.selectExpr(
        "icd10_code", "array(icd10_code) AS lineage", "parent_code AS onward"
    )
    while True:
        ancestor_paths = paths.selectExpr(
            "icd10_code AS onward", "lineage AS above", "onward AS beyond"
        )
        for _ in range(JUMPS_PER_PASS):
            joined = paths.join(ancestor_paths, "onward", "left")
            paths = joined.selectExpr(
                "icd10_code",
                "array_union(lineage, coalesce(above, array())) AS lineage",
                "beyond AS onward",
            )
        paths = paths.withColumn(
            "onward", F.expr("if(array_contains(lineage, onward), NULL, onward)")
        )
        paths = materialize(paths, "lineages")
        if paths.filter("onward IS NOT NULL").isEmpty():
            return paths.drop("onward")


def score_by_catalog_entry(outcomes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute counts and F1 per experiment and catalog entry, rolling each case's codes up to their ancestors."""
    lineages = build_lineages(catalog)
    with_ancestors = outcomes.join(lineages, "icd10_code").selectExpr(
        *CASE_KEYS, "outcome", "explode(lineage) AS icd10_code"
    )
    counts = count_outcomes(
        recompute_outcomes(with_ancestors), ["experiment_id", "icd10_code"]
    ).withColumns(score_columns(RECORD_SCORES))
    return counts.join(lineages, "icd10_code").selectExpr(
        "experiment_id",
        "icd10_code",
        "bigint(size(lineage) - 1) AS depth",
        *COUNTS,
        "f1_score"
    )
