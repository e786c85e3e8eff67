"""Jobs that score all experiments' recorded replies against the ground truth."""

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators.codes import get_current_codes, with_experiment_names
from chartloom.operators.scoring import (
    match_code_sets,
    build_patient_code_sets,
    score_records,
    summarize,
)
from chartloom.runs import outputs
from chartloom.sources.inputs import Inputs
from chartloom.sources.tables import Store


def _build_named_matches(inputs: Inputs, normalize_expected: bool = False) -> DataFrame:
    """Build the code matches for every experiment in the call log, including experiment names."""
    code_sets = with_experiment_names(
        build_patient_code_sets(get_current_codes(inputs.calls_to_parse)),
        inputs.experiments,
    )
    return match_code_sets(code_sets, inputs.truth, normalize_expected)


def code_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    normalize_expected: bool = False,
    output: str | None = None
) -> DataFrame:
    """Store each patient's true positive, false positive and false negative code counts."""
    matches = _build_named_matches(Inputs(spark, data_dir), normalize_expected)
    return Store(spark, output).table(outputs.MATCHES_TABLE).replace(matches)


def record_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    normalize_expected: bool = False,
    output: str | None = None
) -> DataFrame:
    """Store precision, recall and F1 for each evaluated patient."""
    records = score_records(
        _build_named_matches(Inputs(spark, data_dir), normalize_expected)
    )
    return Store(spark, output).table(outputs.RECORDS_TABLE).replace(records)


def experiment_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    normalize_expected: bool = False,
    output: str | None = None
) -> DataFrame:
    """Store each experiment's totals, micro- and macro-averaged scores, and F1 spread."""
    summaries = summarize(
        score_records(_build_named_matches(Inputs(spark, data_dir), normalize_expected))
    )
    return Store(spark, output).table(outputs.SUMMARY_TABLE).replace(summaries)


def cleaned_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each experiment with expected codes normalised like extracted ones, so formatting is not penalised."""
    return summarize(
        score_records(
            _build_named_matches(Inputs(spark, data_dir), normalize_expected=True)
        )
    )
