"""Reports and summary metrics for inspecting a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.scores import (
    COUNTS,
    MICRO_SCORES,
    RECORD_SCORES,
    format_percent,
)
from chartloom.functions.text import preview
from chartloom.operators.scoring import TOTALS
from chartloom.sources.calls import CASE_KEYS, REQUEST_KEYS
from chartloom.toolkit.ordering import top_n_per_key, sort_with_salt

# Preview lengths for long text columns in reports.
CLINICAL_PREVIEW_CHARS = 200
SUMMARY_PREVIEW_CHARS = 150
JUSTIFICATION_PREVIEW_CHARS = 200


def _patient_sort_order() -> Column:
    return F.asc_nulls_last("patient_id")


def list_first_by_patient(df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows ordered by patient id, nulls last."""
    return df.orderBy(_patient_sort_order()).limit(limit)


def list_batches(batches: DataFrame) -> DataFrame:
    """List all batches with a text preview, sorted by patient."""
    clinical_preview = preview("clinical_text", CLINICAL_PREVIEW_CHARS).alias(
        "clinical_preview"
    )
    report = batches.select(
        "patient_id",
        "batch_number",
        clinical_preview,
        "min_event_date",
        "max_event_date",
        "text_length",
    )
    return sort_with_salt(
        report, _patient_sort_order(), F.asc_nulls_last("batch_number")
    )


def list_truth(truth: DataFrame) -> DataFrame:
    """List all ground truth rows as entered by the coders, sorted by patient."""
    report = truth.selectExpr(
        "patient_id",
        "expected_codes AS expected_icd10_codes",
        "condition_notes AS notes",
    )
    return sort_with_salt(report, _patient_sort_order())


def list_results(results: DataFrame) -> DataFrame:
    """List all extraction results with their code count and a summary preview, sorted by patient."""
    summary_preview = preview("batch_group_summary", SUMMARY_PREVIEW_CHARS).alias(
        "summary_preview"
    )
    report = results.select(
        "patient_id",
        "batch_group_range",
        "num_codes_extracted",
        summary_preview,
        "model_used",
        "extracted_at",
    )
    return sort_with_salt(report, _patient_sort_order())


def compute_result_totals(results: DataFrame) -> DataFrame:
    """Count a run's extracted code items and distinct patients. Null ids count as one patient."""
    per_patient = results.groupBy("patient_id").agg(
        F.expr("sum(num_codes_extracted) AS codes")
    )
    return per_patient.selectExpr(
        "coalesce(sum(codes), 0) AS total_codes", "count(*) AS patients"
    )


def preview_results_as_json(results: DataFrame, limit: int = 5) -> DataFrame:
    """Return the code JSON and summary of the first results by patient id; null codes default to an empty list."""
    report = results.selectExpr(
        "patient_id",
        "nvl(icd10_codes_json, '[]') AS icd10_codes_json",
        "batch_group_summary",
    )
    return list_first_by_patient(report, limit)


def list_codes(codes: DataFrame) -> DataFrame:
    """List all extracted codes as returned by the model, with a truncated justification."""
    justification_preview = F.substring(
        "justification", 1, JUSTIFICATION_PREVIEW_CHARS
    ).alias("justification")
    report = codes.select(
        *REQUEST_KEYS,
        "code_index",
        "icd10_code",
        justification_preview,
        "evidence_count",
    )
    return report.orderBy(*CASE_KEYS, "code_index", "batch_group_range")


def list_most_frequent_codes(codes: DataFrame, limit: int = 10) -> DataFrame:
    """List each experiment's most frequent codes, without normalizing them."""
    code_counts = codes.groupBy("experiment_id", "icd10_code").agg(
        F.expr("count(*) AS occurrences")
    )
    ranked = top_n_per_key(
        code_counts,
        ["experiment_id"],
        [F.desc("occurrences"), "icd10_code"],
        limit,
        "code_rank",
    )
    return ranked.select("experiment_id", "code_rank", "icd10_code", "occurrences")


def list_latest_summaries(summaries: DataFrame, limit: int = 10) -> DataFrame:
    """List the latest evaluation summaries, newest first, with micro scores also formatted as percentages."""
    percent_columns = ("precision_text", "recall_text", "f1_text")
    latest = summaries.orderBy(F.desc("evaluated_at"), "experiment_id").limit(limit)
    return latest.select(
        F.expr(
            "bigint(row_number() OVER (ORDER BY evaluated_at DESC, experiment_id)) AS recency_rank"
        ),
        "experiment_id",
        "experiment_name",
        "total_records",
        "total_extracted_codes",
        "total_expected_codes",
        *TOTALS,
        *MICRO_SCORES,
        *(
            format_percent(score).alias(name)
            for score, name in zip(MICRO_SCORES, percent_columns)
        ),
        "evaluated_at",
    ).orderBy("recency_rank")


def list_records(records: DataFrame) -> DataFrame:
    """List each experiment's records by descending F1, with scores rounded to two decimals."""
    rounded_scores = (f"round({score}, 2) AS {score}" for score in RECORD_SCORES)
    report = records.drop("extracted_codes_array", "expected_codes_array")
    ordered = sort_with_salt(report, "experiment_id", F.desc("f1_score"), "patient_id")
    return ordered.selectExpr(
        *CASE_KEYS,
        "num_extracted",
        "num_expected",
        *COUNTS,
        *rounded_scores,
        "condition_notes",
    )


def list_best_and_worst_records(records: DataFrame) -> DataFrame:
    """List each experiment's 'best' and 'worst' record by F1, breaking ties by lowest patient id."""
    extremes = records.groupBy("experiment_id").agg(
        F.expr("min(struct(-f1_score, patient_id, f1_score)) AS best"),
        F.expr("min(struct(f1_score, patient_id)) AS worst"),
    )
    return extremes.selectExpr(
        "experiment_id",
        "stack(2, 'best', best.patient_id, best.f1_score, 'worst', worst.patient_id, worst.f1_score)"
        " AS (kind, patient_id, f1_score)",
    )


def list_matches(matches: DataFrame) -> DataFrame:
    """List extracted and expected codes side by side, sorted by experiment and patient."""
    return sort_with_salt(
        matches.select(
            *CASE_KEYS, "extracted_codes_array", "expected_codes_array", *COUNTS
        ),
        *CASE_KEYS,
    )
