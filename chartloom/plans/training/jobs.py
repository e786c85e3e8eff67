"""Jobs that train a small model and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.learning import confidence, suggestions, themes
from chartloom.operators.codes import get_current_codes
from chartloom.plans.defaults import BASELINE_EXPERIMENT
from chartloom.sources.inputs import Inputs


def learned_code_prediction(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Predict each patient's most likely codes from chart text, as a low-cost alternative to the LLM."""
    inputs = Inputs(spark, data_dir)
    return suggestions.predict_from_text(inputs.batches_to_search, inputs.truth, count)


def learned_missing_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_id: str = BASELINE_EXPERIMENT,
    count: int = 3
) -> DataFrame:
    """Suggest the codes an experiment most likely missed, based on the codes it extracted."""
    inputs = Inputs(spark, data_dir)
    codes = get_current_codes(
        inputs.calls_to_parse.filter(F.col("experiment_id") == experiment_id)
    )
    return suggestions.suggest_missing_codes(codes, inputs.truth, count)


def learned_code_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each extracted code is correct."""
    inputs = Inputs(spark, data_dir)
    codes = get_current_codes(inputs.calls_to_parse, ["evidence_count"])
    return confidence.estimate_confidence(
        codes, inputs.batches_to_search, inputs.truth, inputs.catalog
    )


def error_themes(spark: SparkSession, data_dir: str, *, count: int = 8) -> DataFrame:
    """Cluster the justifications for false positives into themes to guide prompt improvements."""
    inputs = Inputs(spark, data_dir)
    return themes.find_themes(
        get_current_codes(inputs.calls_to_parse, ["justification"]), inputs.truth, count
    )
