"""Jobs that compare experiments or combine their codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.analysis import code_sets, comparison, consensus, evidence
from chartloom.operators.codes import get_current_codes
from chartloom.plans.defaults import BASELINE_EXPERIMENT
from chartloom.plans.diagnosing.jobs import code_outcomes
from chartloom.sources.inputs import Inputs


def experiment_comparison(
    spark: SparkSession, data_dir: str, *, baseline: str = BASELINE_EXPERIMENT
) -> DataFrame:
    """Compare each experiment to the baseline, paired by patient, with the standard error of the difference."""
    return comparison.compare_to_baseline(code_outcomes(spark, data_dir), baseline)


def code_regressions(
    spark: SparkSession, data_dir: str, *, baseline: str = BASELINE_EXPERIMENT
) -> DataFrame:
    """List the codes that each experiment fixed, broke, added or removed relative to the baseline."""
    return comparison.find_changed_codes(code_outcomes(spark, data_dir), baseline)


def experiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise code overlap between experiments. Does not require labels."""
    return comparison.compute_pairwise_agreement(
        get_current_codes(Inputs(spark, data_dir).calls_to_parse)
    )


def repeat_call_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether a model returns the same codes across repeated calls for the same request."""
    return comparison.compute_repeat_stability(Inputs(spark, data_dir).calls_to_parse)


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each patient's codes by majority vote across experiments, and flag those in the ground truth."""
    inputs = Inputs(spark, data_dir)
    return consensus.majority_vote(
        get_current_codes(inputs.calls_to_parse), inputs.truth
    )


def weighted_consensus(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Score each patient's codes by a vote that weights each experiment by its agreement with the others."""
    return consensus.weighted_vote(
        get_current_codes(Inputs(spark, data_dir).calls_to_parse), iterations
    )


def patient_problem_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the codes from all of a patient's batch groups into one problem list, with descriptions and dates."""
    inputs = Inputs(spark, data_dir)
    return evidence.problem_lists(
        get_current_codes(inputs.calls_to_parse, ["justification", "citations"]),
        inputs.catalog,
    )


def frequent_code_sets(
    spark: SparkSession, data_dir: str, *, experiment_id: str = BASELINE_EXPERIMENT
) -> DataFrame:
    """Find frequent itemsets of two to four codes that an experiment assigns to the same patient."""
    calls = Inputs(spark, data_dir).calls_to_parse.filter(
        F.col("experiment_id") == experiment_id
    )
    return code_sets.find_frequent_itemsets(get_current_codes(calls))
