"""Validation and scoring of a run using only its stored tables, with no model calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.codes import flatten_results
from chartloom.operators.scoring import HEADLINE_SCORES, HEADLINE_TOTALS
from chartloom.runs.full import store_scores
from chartloom.runs.labels import TRUTH_TABLE
from chartloom.runs.outputs import RESULTS_TABLE, validate
from chartloom.sources.staging import stage_truth
from chartloom.sources.tables import Store

# Maps each output column to the (test, column) pair whose failure count it reports.
FAILURE_COUNTS = {
    "null_patient_ids": ("not_null", "patient_id"),
    "null_code_counts": ("not_null", "num_codes_extracted"),
    "repeated_patient_ids": ("unique", "patient_id"),
}


def evaluate(store: Store) -> DataFrame:
    """Validate the stored results, score them against the stored labels and return a single summary row.

    Only the three evaluation tables are written. Test failures do not abort the evaluation, but a missing table raises
    an error with the table name. If no patient has a code, the totals are 0 and the scores are null.
    """
    results = store.table(RESULTS_TABLE).read()
    labels = store.table(TRUTH_TABLE).read()
    failures = {
        (row.test_name, row.column_name): row.failures
        for row in validate(store).collect()
    }
    summary = store_scores(flatten_results(results), stage_truth(labels), store)
    validation_summary = results.agg(
        F.expr("max(experiment_id) AS experiment_id"),
        F.expr("count(*) AS stored_groups"),
        F.expr("count_if(status IN ('parsed', 'unparsable')) AS answered_groups"),
        *(
            F.lit(failures[test_key]).cast("bigint").alias(name)
            for name, test_key in FAILURE_COUNTS.items()
        ),
    )
    scores = summary.select("experiment_id", *HEADLINE_TOTALS, *HEADLINE_SCORES)
    return validation_summary.join(scores, "experiment_id", "left").fillna(
        0, HEADLINE_TOTALS
    )
