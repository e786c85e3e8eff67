"""Jobs that analyse each experiment's errors against cleaned labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chartloom.analysis import bootstrap, breakdowns, confusions, denials, hierarchy
from chartloom.analysis.outcomes import compute_outcomes
from chartloom.sources.inputs import Inputs


def code_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each code as a true positive, false positive or false negative, for labelled patients with calls."""
    inputs = Inputs(spark, data_dir)
    return compute_outcomes(inputs.calls_to_parse, inputs.truth)


def production_readiness(
    spark: SparkSession, data_dir: str, *, target: float = breakdowns.PRODUCTION_TARGET
) -> DataFrame:
    """Check which experiments meet the production target when penalised for patients with no results."""
    return breakdowns.assess_readiness(code_outcomes(spark, data_dir), target)


def bootstrap_f1_interval(
    spark: SparkSession, data_dir: str, *, resamples: int = 4000
) -> DataFrame:
    """Compute each experiment's micro F1 with a 95% confidence interval by bootstrapping over patients."""
    return bootstrap.bootstrap_f1_intervals(code_outcomes(spark, data_dir), resamples)


def per_code_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each code and rank the codes by error count."""
    return breakdowns.score_by_code(code_outcomes(spark, data_dir))


def category_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score experiments at the disease category level, ignoring errors in subcategory digits."""
    return breakdowns.score_by_category(code_outcomes(spark, data_dir))


def catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score experiments at every node of the code hierarchy, up to chapter level."""
    return hierarchy.score_by_catalog_entry(
        code_outcomes(spark, data_dir), Inputs(spark, data_dir).catalog
    )


def evidence_threshold_sweep(
    spark: SparkSession, data_dir: str, *, highest: int = 5
) -> DataFrame:
    """Sweep the minimum number of citations per code to show the precision-recall trade-off."""
    return breakdowns.score_by_evidence_threshold(
        code_outcomes(spark, data_dir), highest
    )


def scores_by_chart_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score experiments by chart length decile to check whether accuracy drops on long charts."""
    return breakdowns.score_by_chart_size(
        code_outcomes(spark, data_dir), Inputs(spark, data_dir).batches
    )


def explicit_vs_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score codes that appear explicitly in a chart separately from inferred codes."""
    return breakdowns.score_by_basis(
        code_outcomes(spark, data_dir), Inputs(spark, data_dir).batches_to_search
    )


def denied_mentions(
    spark: SparkSession, data_dir: str, *, cues: Sequence[str] = denials.NEGATION_CUES
) -> DataFrame:
    """Find false positives whose only mentions in the chart are negated, e.g. after "ruled out"."""
    return denials.find_negated_false_positives(
        code_outcomes(spark, data_dir), Inputs(spark, data_dir).batches_to_search, cues
    )


def code_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of false positive and false negative codes that tend to co-occur."""
    return confusions.find_confused_pairs(code_outcomes(spark, data_dir))


def confusion_families(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.1
) -> DataFrame:
    """Cluster codes that are confused with one another into families."""
    return confusions.group_confused_codes(code_confusions(spark, data_dir), min_share)


def review_sample(
    spark: SparkSession, data_dir: str, *, per_stratum: int = 25
) -> DataFrame:
    """Draw a deterministic stratified sample of each experiment's false positives and negatives for coder review."""
    return breakdowns.sample_errors(code_outcomes(spark, data_dir), per_stratum)
