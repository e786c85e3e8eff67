"""Validation of extracted codes against the ICD-10 catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.codes import is_well_formed
from chartloom.toolkit.scratch import materialize

CODE_COLUMN = "icd10_code_normalized"


def find_invalid_codes(codes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each experiment's codes that are 'malformed', 'unknown', 'not_billable' or 'retired' at extraction time."""
    catalog_lookup = catalog.selectExpr(
        f"icd10_code AS {CODE_COLUMN}", "billable", "retired_on"
    )
    catalog_problem = F.expr(
        "CASE WHEN billable IS NULL THEN 'unknown' WHEN NOT billable THEN 'not_billable'"
        " WHEN retired_on <= date(extracted_at) THEN 'retired' END"
    )
    problem = F.when(is_well_formed(F.col(CODE_COLUMN)), catalog_problem).otherwise(
        "malformed"
    )
    invalid = (
        codes.join(catalog_lookup, CODE_COLUMN, "left")
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
    )
    group_keys = ["experiment_id", CODE_COLUMN, "problem"]
    # Grouping sets compute the per-patient and per-spelling counts in a single pass.
    dimensions = ["patient_id", "icd10_code"]
    counts = invalid.groupingSets(
        [[*group_keys, dim] for dim in dimensions], *group_keys, *dimensions
    ).count()
    return counts.groupBy(*group_keys).agg(
        F.expr("sum(count) FILTER (WHERE icd10_code IS NOT NULL) AS occurrences"),
        F.expr("count(patient_id) AS patients"),
        F.expr(
            "min_by(icd10_code, struct(-count, icd10_code)) FILTER (WHERE icd10_code IS NOT NULL) AS top_spelling"
        ),
    )


def _deletion_variants(code_col: str, max_deletions: int) -> Column:
    """Return all strings obtained by deleting up to `max_deletions` characters from a code."""
    variants_sql = f"array({code_col})"
    for _ in range(max_deletions):
        delete_one_sql = "transform(sequence(0, length(text)), kept -> left(text, kept) || substr(text, kept + 2))"
        variants_sql = f"array_distinct(flatten(transform({variants_sql}, text -> {delete_one_sql})))"
    return F.expr(variants_sql)


def suggest_repairs(
    codes: DataFrame, catalog: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the nearest billable code, by edit distance, for each extracted code missing from the catalog.

    Uses symmetric deletion: two codes within distance d share a variant after at most d deletions each. Joining on
    these variants finds every such pair without a cross join against the catalog.
    """
    code_counts = (
        codes.filter(f"{CODE_COLUMN} != ''")
        .groupBy(CODE_COLUMN)
        .agg(F.expr("count(*) AS occurrences"))
    )
    unknown = materialize(
        code_counts.join(catalog, F.expr(f"{CODE_COLUMN} = icd10_code"), "left_anti"),
        "unknown-codes",
    )
    billable = catalog.filter("billable").select("icd10_code")
    max_length = billable.selectExpr("max(length(icd10_code))").first()[0] or 0

    def explode_variants(df: DataFrame, code_col: str) -> DataFrame:
        return df.select(
            code_col,
            F.explode(_deletion_variants(code_col, max_distance)).alias("remnant"),
        )

    unknown_variants = explode_variants(
        unknown.filter(f"length({CODE_COLUMN}) <= {max_length + max_distance}"),
        CODE_COLUMN,
    )
    pairs = unknown_variants.join(explode_variants(billable, "icd10_code"), "remnant")
    distances = pairs.selectExpr(
        CODE_COLUMN,
        "icd10_code",
        f"bigint(levenshtein({CODE_COLUMN}, icd10_code)) AS edit_distance",
    )
    tiebreaker = (
        f"struct(replace({CODE_COLUMN}, '.') != replace(icd10_code, '.'), icd10_code)"
    )
    per_distance = (
        distances.filter(f"edit_distance <= {max_distance}")
        .distinct()
        .groupBy(CODE_COLUMN, "edit_distance")
        .agg(
            F.expr(f"min_by(icd10_code, {tiebreaker}) AS suggested_code"),
            F.expr("count(*) AS candidates"),
        )
    )
    nearest = per_distance.groupBy(CODE_COLUMN).agg(
        F.expr("min(struct(edit_distance, suggested_code, candidates)) AS best")
    )
    return unknown.join(nearest, CODE_COLUMN, "left").selectExpr(
        CODE_COLUMN,
        "occurrences",
        "best.suggested_code",
        "best.edit_distance",
        "coalesce(best.candidates, 0) AS candidates",
    )


def summarize_raw_spellings(codes: DataFrame) -> DataFrame:
    """Count occurrences and experiments for each raw spelling that differs from its normalized form."""
    return (
        codes.filter(f"icd10_code != {CODE_COLUMN}")
        .groupBy("icd10_code", CODE_COLUMN)
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr("count(DISTINCT experiment_id) AS experiments"),
        )
    )
