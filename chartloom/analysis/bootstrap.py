"""Bootstrap confidence intervals for micro F1, resampled at the case level."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.analysis.outcomes import count_outcomes
from chartloom.sources.calls import CASE_KEYS
from chartloom.toolkit.shipping import register_module_by_value

register_module_by_value(__name__)

RESAMPLES_PER_TASK = 500


def _bootstrap_resample(key: tuple[str, int], kinds: pd.DataFrame) -> pd.DataFrame:
    experiment_id, chunk_id = key
    kinds = kinds.sort_values(["agreed", "listed"])
    numerators, denominators, counts = (
        kinds[name].to_numpy() for name in ("agreed", "listed", "count")
    )
    num_cases = counts.sum()
    rng = np.random.default_rng([zlib.crc32(experiment_id.encode()), chunk_id])
    samples = rng.multinomial(num_cases, counts / num_cases, RESAMPLES_PER_TASK)
    return pd.DataFrame(
        {
            "experiment_id": experiment_id,
            "cases": num_cases,
            "micro_f1": (counts @ numerators) / (counts @ denominators),
            "f1": (samples @ numerators) / (samples @ denominators),
        }
    )


def bootstrap_f1_intervals(
    outcomes: DataFrame, resamples: int = 4000, confidence: float = 0.95
) -> DataFrame:
    """Return each experiment's micro F1 with a percentile bootstrap interval, independent of row order.

    A case only affects F1 through its (numerator, denominator) contribution, and there are few distinct pairs.
    Sampling cases with replacement is therefore equivalent to a multinomial draw over the pair counts, whose cost
    doesn't grow with the number of patients.
    """
    f1_terms = count_outcomes(outcomes, CASE_KEYS).selectExpr(
        "experiment_id",
        "2 * true_positives AS agreed",
        "2 * true_positives + false_positives + false_negatives listed",
    )
    num_chunks = -(-resamples // RESAMPLES_PER_TASK)
    pair_counts = (
        f1_terms.groupBy(*f1_terms.columns)
        .count()
        .selectExpr("*", f"explode(sequence(1, {num_chunks})) AS part")
    )
    samples = pair_counts.groupBy("experiment_id", "part").applyInPandas(
        _bootstrap_resample,
        "experiment_id string, cases bigint, micro_f1 double, f1 double",
    )
    tail_probability = (1 - confidence) / 2
    return samples.groupBy("experiment_id", "cases", "micro_f1").agg(
        F.percentile("f1", tail_probability).alias("f1_low"),
        F.percentile("f1", 1 - tail_probability).alias("f1_high"),
    )
