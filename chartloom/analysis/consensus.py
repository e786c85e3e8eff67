"""Combine codes from all experiments by voting. Sets of experiments stay small regardless of data volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.analysis.outcomes import true_codes
from chartloom.operators.codes import case_codes
from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import collect_bounded, lookup_join

CANDIDATE_KEY = ["patient_id", "icd10_code"]


def collect_votes(codes: DataFrame) -> DataFrame:
    """List, per patient and code, the experiments that extracted it (`backers`) or any code for the patient (`voters`)."""
    candidates = (
        case_codes(codes)
        .groupBy(*CANDIDATE_KEY)
        .agg(F.expr("sort_array(collect_set(experiment_id)) AS backers"))
    )
    candidates = materialize(candidates, "ballots")
    votes = candidates.selectExpr("patient_id", "explode(backers) AS voter")
    voters = votes.groupBy("patient_id").agg(
        F.expr("sort_array(collect_set(voter)) AS voters")
    )
    return lookup_join(candidates, voters, ["patient_id"])


def majority_vote(codes: DataFrame, truth: DataFrame) -> DataFrame:
    """Return codes extracted by more than half of a patient's voters; `is_expected` is null for unlabelled patients."""
    vote_counts = collect_votes(codes).selectExpr(
        *CANDIDATE_KEY,
        "bigint(size(backers)) AS votes",
        "bigint(size(voters)) AS voters",
    )
    labels = true_codes(truth)
    majority_codes = vote_counts.filter("2 * votes > voters").join(
        labels.selectExpr("*", "true AS listed"), CANDIDATE_KEY, "left"
    )
    flagged = lookup_join(
        majority_codes,
        labels.selectExpr("patient_id", "true AS labelled").distinct(),
        ["patient_id"],
    )
    return flagged.selectExpr(
        *vote_counts.columns, "if(labelled, listed IS NOT NULL, NULL) AS is_expected"
    )


def _weighted_support(weights: dict[str, float]) -> Column:
    """Return the total weight of `backers` divided by that of `voters`. Missing weights default to 1."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit(list(weights.values()))
    ).cast("map<string, double>")

    def sum_weights(column: str) -> Column:
        return F.aggregate(
            column,
            F.lit(0.0),
            lambda acc, experiment_id: acc
            + F.coalesce(weight_map[experiment_id], F.lit(1.0)),
        )

    return sum_weights("backers") / sum_weights("voters")


def weighted_vote(codes: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each candidate's support, weighting each experiment by its soft F1 against the consensus.

    Candidates with the same `backers` and `voters` have the same support, so the iterations use counts of those
    patterns without rescanning the candidates. Only the weights, one per experiment, are collected to the driver.
    """
    candidates = collect_votes(codes)
    patterns = materialize(
        candidates.groupBy("backers", "voters").count(), "vote-patterns"
    )
    weights: dict[str, float] = {}
    for _ in range(iterations):
        votes = patterns.withColumn("support", _weighted_support(weights)).selectExpr(
            "*", "explode(voters) AS voter"
        )
        vote_indicator = "int(array_contains(backers, voter))"
        soft_f1 = F.expr(
            f"2 * sum(count * support * {vote_indicator}) / sum(count * (support + {vote_indicator}))"
        )
        weights = dict(
            collect_bounded(votes.groupBy("voter").agg(soft_f1), "experiments")
        )
    return candidates.select(
        *CANDIDATE_KEY,
        F.expr("bigint(size(backers)) AS votes"),
        _weighted_support(weights).alias("support"),
    )
