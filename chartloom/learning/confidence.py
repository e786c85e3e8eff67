"""Estimate the probability that an extracted code is correct, so that coders can review low-confidence codes first."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.analysis.consensus import CANDIDATE_KEY
from chartloom.analysis.outcomes import CASE_CODE_KEY, true_codes
from chartloom.learning.holdout import mark_held_out, filter_training_rows
from chartloom.operators.baselines import extract_explicit_codes
from chartloom.operators.codes import case_codes
from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import lookup_join

FEATURES = {
    "items": "ln(items)",
    "evidence": "ln(1 + evidence_count)",
    "in_catalog": "billable IS NOT NULL",
    "is_billable": "billable IS TRUE",
    "is_written": "written_in IS NOT NULL",
    "written_often": "ln(nvl(written_in, 1))",
    "other_backers": "ln(backers)",
    "dissent": "(voters - backers) / voters",
    "popularity": "ln(holders)",
}
EXPERIMENT_HASH_BUCKETS = 256
REGULARIZATION = 0.001
MAX_ITERATIONS = 25


def build_code_features(
    codes: DataFrame, batches: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute FEATURES for each case and code. No feature depends on labels."""
    extracted = (
        case_codes(codes, "evidence_count")
        .groupBy(*CASE_CODE_KEY)
        .agg(
            F.expr("count(*) AS items"), F.expr("max(evidence_count) AS evidence_count")
        )
    )
    extracted = materialize(extracted, "given-codes")
    occurrences = extracted.select(*CASE_CODE_KEY).unionByName(
        extract_explicit_codes(batches), allowMissingColumns=True
    )
    per_candidate = occurrences.groupBy(*CANDIDATE_KEY).agg(
        F.expr("count(experiment_id) AS backers"),
        F.expr("nullif(count_if(experiment_id IS NULL), 0) AS written_in"),
    )
    per_patient = extracted.groupBy("patient_id").agg(
        F.expr("size(collect_set(experiment_id)) AS voters")
    )
    per_code = extracted.groupBy("icd10_code").agg(
        F.expr("count(DISTINCT patient_id) AS holders")
    )
    per_code = per_code.join(
        catalog.select("icd10_code", "billable"), "icd10_code", "left"
    )
    enriched = lookup_join(
        lookup_join(
            extracted.join(per_candidate, CANDIDATE_KEY), per_patient, ["patient_id"]
        ),
        per_code,
        ["icd10_code"],
    )
    return enriched.selectExpr(
        *CASE_CODE_KEY,
        *(f"double({expr}) AS {name}" for name, expr in FEATURES.items()),
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=EXPERIMENT_HASH_BUCKETS,
        inputCols=["experiment_id"],
        outputCol="experiment",
    )
    assembler = VectorAssembler(
        inputCols=[*FEATURES, "experiment"], outputCol="features"
    )
    return assembler.transform(hasher.transform(df))


def estimate_confidence(
    codes: DataFrame, batches: DataFrame, ground_truth: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Fit a logistic regression on the codes of labeled training patients and score all codes.

    `codes` must include evidence_count. If the training data doesn't contain both classes, no model is fitted
    and every code gets the smoothed positive rate.
    """
    features = materialize(build_code_features(codes, batches, catalog), "signals")
    labels = true_codes(filter_training_rows(ground_truth))
    train_features = lookup_join(
        features, labels.select("patient_id"), ["patient_id"], "left_semi"
    )
    examples = train_features.join(
        labels.withColumn("label", F.lit(1.0)), CANDIDATE_KEY, "left"
    ).fillna({"label": 0.0})
    # Many codes have identical features, so train on deduplicated examples weighted by count.
    examples = materialize(
        examples.groupBy("experiment_id", *FEATURES, "label").count(), "examples"
    )
    positives, total = examples.selectExpr(
        "nvl(sum(label * count), 0)", "nvl(sum(count), 0)"
    ).first()
    if 0 < positives < total:
        estimator = LogisticRegression(
            weightCol="count", regParam=REGULARIZATION, maxIter=MAX_ITERATIONS
        )
        scored = estimator.fit(_assemble_features(examples)).transform(
            _assemble_features(features)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        scored = features
        probability = F.lit((positives + 1) / (total + 2))
    return mark_held_out(
        scored.select(*CASE_CODE_KEY, probability.alias("probability"))
    )
