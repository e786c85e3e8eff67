"""Data quality checks to run on the source tables before incurring model costs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.codes import NON_NORMALIZED_CHAR_PATTERN
from chartloom.operators.coverage import BATCH_KEYS
from chartloom.toolkit.ordering import with_preceding_aggregates
from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import lookup_join

ID_CHECKS = {
    "null_member_id": "patient_id IS NULL",
    "padded_member_id": "patient_id != trim(patient_id)",
}
BATCH_CHECKS = ID_CHECKS | {
    "null_batch_number": "batch_number IS NULL",
    "empty_text": "coalesce(clinical_text, '') = ''",
    "null_dates": "min_event_date IS NULL OR max_event_date IS NULL",
    "reversed_dates": "min_event_date > max_event_date",
}
TRUTH_CHECKS = ID_CHECKS | {"null_codes": "expected_codes IS NULL"}


def _count_failures_per_key(
    df: DataFrame, keys: list[str], checks: dict[str, str]
) -> DataFrame:
    keys_not_null = " AND ".join(f"{column} IS NOT NULL" for column in keys)
    return df.groupBy(*keys).agg(
        F.expr("count(*) AS total_rows"),
        F.expr(f"if({keys_not_null} AND count(*) > 1, count(*), 0) AS repeated_key"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in checks.items()
        ),
    )


def _build_failure_report(counts: DataFrame, table_name: str) -> DataFrame:
    totals = counts.selectExpr(
        *(f"coalesce(sum({column}), 0) AS {column}" for column in counts.columns)
    )
    per_check = totals.unpivot("total_rows", None, "check_name", "failing_rows")
    return per_check.select(
        F.lit(table_name).alias("table_name"),
        "check_name",
        "failing_rows",
        "total_rows",
    )


def check_sources(batches: DataFrame, truth: DataFrame) -> DataFrame:
    """Count rows with missing, duplicate or inconsistent values in both sources, returning one row per check."""
    per_batch = _count_failures_per_key(batches, BATCH_KEYS, BATCH_CHECKS).drop(
        *BATCH_KEYS
    )
    patients_with_batches = batches.selectExpr(
        "patient_id", "true AS charted"
    ).distinct()
    per_patient = (
        _count_failures_per_key(truth, ["patient_id"], TRUTH_CHECKS)
        .join(patients_with_batches, "patient_id", "left")
        .selectExpr(
            "* EXCEPT (patient_id, charted)",
            "if(charted OR patient_id IS NULL, 0, total_rows) AS no_batches",
        )
    )
    return _build_failure_report(per_batch, "batched_events").unionByName(
        _build_failure_report(per_patient, "ground_truth")
    )


def audit_sequences(batches: DataFrame) -> DataFrame:
    """Report duplicate rows, sequence gaps, conflicting texts and late-arriving batches per patient."""
    valid_batches = batches.dropna(subset=BATCH_KEYS)
    batch_stats = valid_batches.groupBy(*BATCH_KEYS).agg(
        F.expr("count(*) AS copies"), F.expr("min(loaded_at) AS arrival")
    )
    batch_stats = materialize(batch_stats, "batch-numbers")
    # Text only needs to be compared for duplicate batch keys.
    duplicate_keys = materialize(
        batch_stats.filter("copies > 1").select(*BATCH_KEYS), "repeated-numbers"
    )
    texts = (
        lookup_join(valid_batches, duplicate_keys, BATCH_KEYS, "left_semi")
        .select(*BATCH_KEYS, "clinical_text")
        .dropna()
        .distinct()
    )
    conflicts = (
        texts.groupBy(*BATCH_KEYS)
        .count()
        .filter("count > 1")
        .selectExpr("patient_id", "true AS conflicting")
    )
    with_next_batch = with_preceding_aggregates(
        batch_stats,
        ["patient_id"],
        [F.desc("batch_number")],
        minimums={"next_number": "batch_number", "first_higher_arrival": "arrival"},
    )
    gaps = with_next_batch.selectExpr(
        "*", "coalesce(next_number - batch_number - 1, 0) AS gap"
    )
    return (
        gaps.unionByName(conflicts, allowMissingColumns=True)
        .groupBy("patient_id")
        .agg(
            F.expr("count(batch_number) AS batches"),
            F.expr("sum(copies - 1) AS surplus_rows"),
            F.expr("sum(gap) AS missing_numbers"),
            F.expr("max(gap) AS longest_gap"),
            F.expr("count_if(conflicting) AS conflicting_batches"),
            F.expr("count_if(arrival > first_higher_arrival) AS late_batches"),
        )
    )


def audit_labels(truth: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return expected codes that are 'empty', 'not_normalized', 'unknown' to the catalog, or 'repeated' in one list."""
    # Sorting makes duplicate codes adjacent.
    sorted_codes = truth.filter("patient_id IS NOT NULL").selectExpr(
        "patient_id", "sort_array(expected_codes_array) AS listed"
    )
    exploded = sorted_codes.selectExpr(
        "*", "posexplode(listed) AS (place, expected_code)"
    )
    code_counts = exploded.groupBy("patient_id", "expected_code").agg(
        F.expr("count(*) AS occurrences"),
        F.expr("bool_or(get(listed, place - 1) = expected_code) AS repeated"),
    )
    problem_expr = f"""CASE
        WHEN expected_code = '' THEN 'empty'
        WHEN expected_code RLIKE '{NON_NORMALIZED_CHAR_PATTERN}' THEN 'not_normalized'
        WHEN icd10_code IS NULL THEN 'unknown'
        WHEN repeated THEN 'repeated'
    END AS problem"""
    with_catalog = code_counts.join(
        catalog, F.expr("expected_code = icd10_code"), "left"
    )
    return with_catalog.selectExpr(
        "patient_id", "expected_code", problem_expr, "occurrences"
    ).filter("problem IS NOT NULL")
