"""Find recurring themes in a model's justifications for false positive codes."""

from math import ceil

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    StopWordsRemover,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.analysis.consensus import CANDIDATE_KEY
from chartloom.analysis.outcomes import true_codes
from chartloom.functions.text import words
from chartloom.operators.codes import case_codes
from chartloom.toolkit.ordering import top_n_per_key
from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import lookup_join

NUM_HASH_FEATURES = 2**14
JUSTIFICATIONS_PER_PARTITION = 200_000
TERMS_PER_THEME = 6
CODES_PER_THEME = 3
SEED = 7

# Theme ID for items whose justification is null or contains no words.
NO_THEME = -1


def _build_features(justifications: DataFrame) -> DataFrame:
    """Build L2-normalized bag-of-words vectors, weighting each word by its IDF and its log document frequency.

    IDF alone would overweight rare drug and disease names, which don't indicate recurring themes.
    """
    hashed = HashingTF(
        inputCol="words", outputCol="found", numFeatures=NUM_HASH_FEATURES, binary=True
    ).transform(justifications)
    idf_model = IDF(inputCol="found").fit(hashed)
    doc_freq = (idf_model.numDocs + 1) * np.exp(-idf_model.idf.toArray())
    weights = np.log1p(idf_model.numDocs / doc_freq) * np.log(doc_freq)
    weighted = ElementwiseProduct(
        scalingVec=weights, inputCol="found", outputCol="weighted"
    ).transform(hashed)
    return Normalizer(inputCol="weighted", outputCol="features").transform(weighted)


def _cluster_justifications(justifications: DataFrame, num_themes: int) -> DataFrame:
    """Assign a `theme` to each distinct justification using k-means weighted by `uses`."""
    total = justifications.count()
    if not total:
        return justifications.withColumn("theme", F.lit(NO_THEME))
    # Initial centroids are sampled by row position, so make the partitioning and sort order deterministic.
    repartitioned = justifications.repartition(
        ceil(total / JUSTIFICATIONS_PER_PARTITION), "justification"
    )
    vectors = _build_features(repartitioned.sortWithinPartitions("justification"))
    # The block solver fails when there are fewer distinct justifications than clusters.
    kmeans = KMeans(
        k=num_themes,
        seed=SEED,
        maxIter=10,
        solver="row",
        weightCol="uses",
        predictionCol="theme",
    )
    return materialize(
        kmeans.fit(vectors).transform(vectors).select(*justifications.columns, "theme"),
        "themed-wordings",
    )


def _get_top_terms(clustered: DataFrame) -> DataFrame:
    """Return each theme's top terms: words that are frequent within the theme and rare outside it."""
    content_words = F.array_except(
        "words", F.lit(StopWordsRemover.loadDefaultStopWords("english"))
    )
    term_counts = (
        clustered.withColumn("word", F.explode(content_words))
        .groupBy("theme", "word")
        .agg(F.sum("uses").alias("uses"))
    )
    scored = term_counts.withColumn(
        "merit", F.expr("uses * (uses / sum(uses) OVER (PARTITION BY word))")
    )
    top_terms = top_n_per_key(
        scored, ["theme"], [F.desc("merit"), "word"], TERMS_PER_THEME, "place"
    )
    per_theme = top_terms.groupBy("theme").agg(
        F.expr("sort_array(collect_list(struct(place, word, merit))) AS terms")
    )
    filtered_terms_sql = "filter(terms, term -> 4 * term.merit >= terms[0].merit)"
    return per_theme.selectExpr(
        "theme", f"array_join({filtered_terms_sql}.word, ' ') AS top_terms"
    )


def find_themes(
    codes: DataFrame, ground_truth: DataFrame, num_themes: int = 8
) -> DataFrame:
    """Cluster the justification text of labeled patients' false positive codes using k-means.

    Returns one row per theme with its top terms, counts, most frequent codes and most frequent justification.
    `codes` must include justification.
    """
    labels = true_codes(ground_truth)
    labeled_codes = lookup_join(
        case_codes(codes, "justification"),
        labels.select("patient_id"),
        ["patient_id"],
        "left_semi",
    )
    false_positives = materialize(
        lookup_join(labeled_codes, labels, CANDIDATE_KEY, "left_anti"), "wrong-codes"
    )
    justifications = false_positives.groupBy("justification").agg(
        F.count("*").alias("uses")
    )
    justifications = justifications.withColumn("words", words("justification")).filter(
        "size(words) > 0"
    )
    clustered = _cluster_justifications(
        materialize(justifications, "wordings"), num_themes
    )
    themed_codes = lookup_join(
        false_positives, clustered.select("justification", "theme"), ["justification"]
    )
    themed_codes = materialize(themed_codes.fillna({"theme": NO_THEME}), "themed-codes")

    def get_most_frequent(column: str, top_n: int) -> DataFrame:
        counts = themed_codes.groupBy("theme", column).count()
        return top_n_per_key(
            counts, ["theme"], [F.desc("count"), column], top_n, "place"
        )

    theme_counts = themed_codes.groupBy("theme").agg(
        F.expr("count(*) AS wrong_codes"),
        F.expr("count(DISTINCT patient_id) AS patients"),
        F.expr("count(DISTINCT experiment_id) AS experiments"),
    )
    top_codes = (
        get_most_frequent("icd10_code", CODES_PER_THEME)
        .groupBy("theme")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, icd10_code))).icd10_code AS top_codes"
            )
        )
    )
    summary = theme_counts.join(top_codes, "theme").join(
        get_most_frequent("justification", 1), "theme"
    )
    return summary.join(_get_top_terms(clustered), "theme", "left").select(
        F.expr("bigint(theme) AS theme"),
        "top_terms",
        "wrong_codes",
        "patients",
        "experiments",
        "top_codes",
        F.expr("justification AS example"),
    )
