"""Score toxicity with a support vector machine (SVM) on a subsequence string kernel, using Nyström landmarks.

The SVM is trained on sentences that inherit their document's label. Most words in a toxic sentence are harmless, so
this is a multiple-instance learning problem (Andrews et al., 2002): every word of a clean sentence should fall below
the margin, while a toxic sentence is represented by its witnesses, the words associated with the toxic label. A
document's score is calibrated on the count and proportion of its words that the SVM flags.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.blocks import map_blocks
from chartloom.llm.columns import sanitize_utf8, with_struct_fields
from chartloom.llm.sampling import uniform_hash, count_labels, sample_balanced
from chartloom.llm.solvers import fit_logistic, fit_svm, nystrom_basis
from chartloom.llm.subsequences import (
    HASH_BITS,
    iter_feature_blocks,
    compute_kernel,
    project,
    sparse_features,
    split_words,
    strip_padding,
)
from chartloom.toolkit.scratch import materialize

# A sentence ends at the end of a line or at terminal punctuation; long ones are split every 400 characters.
SENTENCE_PATTERN = r"(?m)\S.{0,398}?(?:[.!?](?=\s)|$)|\S.{399}"

# How many times more likely an insult, or a subsequence shared by insults, is in toxic text than in clean text.
INSULT_LIFT = 50
SUBSEQUENCE_LIFT = 20
# A word with this fraction of informative subsequences only has to be more common in toxic text to be selected.
INFORMATIVE_SHARE = 0.1
MAX_OCCURRENCES_PER_DOCUMENT = 3
MINING_PASSES = 3
NEGATIVES_PER_PASS = 700
SVM_COST = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """SVM weights and bias over hashed subsequences, plus the logistic calibration that maps flagged words to scores.

    `insults` are the witness words. `lookalikes` are clean words that would be mistaken for padded insults.
    """

    hashes: np.ndarray
    weights: np.ndarray
    bias: float = -1.0
    slopes: tuple[float, float] = (0.0, 0.0)
    intercept: float = -10.0
    insults: frozenset[str] = frozenset()
    lookalikes: frozenset[str] = frozenset()

    def direction(self) -> np.ndarray:
        dense = np.zeros(1 << HASH_BITS, np.float32)
        dense[self.hashes] = self.weights
        return dense


EMPTY_MODEL = ToxicityModel(np.zeros(0, int), np.zeros(0))


def _count_word_occurrences(sentences: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and their independent occurrence counts in clean (row 0) and toxic (row 1) sentences.

    A word counts once per distinct preceding word, capped at a few occurrences per document. This keeps boilerplate,
    near-duplicates and repetition within one text from making a word look informative.
    """
    sentence_indices, words = split_words(sentences["sentence"].combine_chunks())
    # Arrow's pool would otherwise retain the memory of the intermediate strings, which NumPy can't reuse.
    pa.default_memory_pool().release_unused()
    word_ids = words.indices.to_numpy().astype(np.int64)
    vocab_size = len(words.dictionary)
    label_word_keys = (
        sentences["label"].to_numpy()[sentence_indices] * vocab_size + word_ids
    )

    def count_distinct(contexts: np.ndarray) -> np.ndarray:
        pairs = np.sort(contexts * 2 * vocab_size + label_word_keys)
        return np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] % max(2 * vocab_size, 1),
            minlength=2 * vocab_size,
        )

    previous_word_ids = np.where(
        np.diff(sentence_indices, prepend=-1) == 0, np.roll(word_ids, 1), vocab_size
    )
    document_ids = np.unique(sentences["document"].to_numpy(), return_inverse=True)[1][
        sentence_indices
    ]
    counts = np.minimum(
        count_distinct(previous_word_ids),
        MAX_OCCURRENCES_PER_DOCUMENT * count_distinct(document_ids),
    )
    return words.dictionary, counts.reshape(2, vocab_size)


def _log_likelihood_ratio(counts: np.ndarray, lift: float) -> np.ndarray:
    """Return each word's log-likelihood ratio of being `lift` times more likely in toxic sentences versus neutral."""
    base_rate = counts[1].sum() / counts.sum()
    return np.log(np.array([1, lift]) / (1 - base_rate + base_rate * lift)) @ counts


def _select_toxic_words(words: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Return the indices of toxic words, most frequent first, based on word and subsequence counts.

    The evidence threshold grows with vocabulary size to correct for multiple comparisons. A subsequence needs evidence
    from several words.
    """
    threshold = 0.9 * np.log(len(words))
    capped_evidence = np.minimum(
        _log_likelihood_ratio(counts, SUBSEQUENCE_LIFT), threshold / 3
    )
    subsequence_evidence = np.zeros(1 << HASH_BITS)
    informative_share = np.zeros(len(words))
    for indices, hashes, _ in iter_feature_blocks(words):
        hashes = np.sort(hashes, axis=0).astype(np.int32)
        np.add.at(
            subsequence_evidence,
            hashes.ravel(),
            (
                capped_evidence[indices] * (np.diff(hashes, axis=0, prepend=-1) > 0)
            ).ravel(),
        )
    is_informative = subsequence_evidence > threshold
    for indices, hashes, _ in iter_feature_blocks(words):
        informative_share[indices] = is_informative.take(hashes).mean(axis=0)
    selected = np.flatnonzero(
        _log_likelihood_ratio(counts, INSULT_LIFT)
        > threshold * np.maximum(1 - informative_share / INFORMATIVE_SHARE, 0)
    )
    return selected[np.argsort(-counts[1, selected], kind="stable")]


def _generate_obfuscations(word: str) -> list[str]:
    """Return variants of a word with an inserted character, as data augmentation so the SVM ignores such noise."""
    return [
        f"{word[:index]}*{word[index:]}"
        for index in (len(word) // 4, len(word) // 2, 3 * len(word) // 4)
    ]


def _fit_kernel_svm(
    examples: pa.Array,
    is_positive: np.ndarray,
    costs: np.ndarray,
    landmark_words: pa.Array,
    landmark_ids: np.ndarray,
) -> ToxicityModel:
    """Fit the SVM on Nyström features and convert the landmark weights to one weight per subsequence.

    Each landmark is the feature-space sum of the `landmark_words` assigned to it by `landmark_ids`.
    """
    gram_matrix = np.zeros((landmark_ids.max() + 1,) * 2)
    np.add.at(
        gram_matrix,
        landmark_ids,
        compute_kernel(landmark_words, landmark_words, landmark_ids),
    )
    basis = nystrom_basis(gram_matrix)
    # Append a heavily weighted all-zero negative so that words resembling no landmark are classified as clean.
    features = np.vstack(
        [
            compute_kernel(examples, landmark_words, landmark_ids) @ basis,
            np.zeros(basis.shape[1]),
        ]
    )
    weights, bias = fit_svm(
        features, np.append(is_positive, False), np.append(costs, costs.sum())
    )
    word_indices, hashes, values = sparse_features(landmark_words)
    hashes, hash_indices = np.unique(hashes, return_inverse=True)
    return ToxicityModel(
        hashes,
        np.bincount(
            hash_indices, values * (basis @ weights)[landmark_ids[word_indices]]
        ),
        bias,
    )


def fit_sentences(sentences: pa.Table, num_landmarks: int = 640) -> ToxicityModel:
    """Train an uncalibrated SVM on a table of `sentence`, `label` (0 or 1) and source `document`.

    There are too many clean words to fit at once, so each pass of hard negative mining adds the highest-scoring ones.
    The landmarks are all witnesses plus the clean words closest to the margin. An insult that resembles no landmark
    can't be learned, so witnesses share landmarks when they exceed half of `num_landmarks`.
    """
    words, counts = _count_word_occurrences(sentences)
    witnesses = _select_toxic_words(words, counts) if counts.any(axis=1).all() else []
    if not len(witnesses):
        return EMPTY_MODEL
    insults = words.take(witnesses).to_pylist()
    positives = pa.array(
        [
            *insults,
            *(variant for word in insults for variant in _generate_obfuscations(word)),
        ],
        words.type,
    )
    positive_costs = np.concatenate(
        [counts[1, witnesses], np.repeat(counts[1, witnesses] / 30, 3)]
    )

    _, hashes, values = sparse_features(words.take(witnesses))
    scores = project(words, np.bincount(hashes, values, 1 << HASH_BITS))
    clean_indices = np.setdiff1d(np.flatnonzero(counts[0]), witnesses)
    negatives = np.zeros(0, int)
    insult_landmark_ids = np.arange(len(witnesses)) % max(num_landmarks // 2, 1)
    for remaining_passes in reversed(range(MINING_PASSES)):
        candidates = np.setdiff1d(clean_indices, negatives)
        negatives = np.append(
            negatives,
            candidates[
                np.argsort(-scores[candidates], kind="stable")[:NEGATIVES_PER_PASS]
            ],
        )
        negatives = negatives[np.argsort(-scores[negatives], kind="stable")]
        clean_landmark_ids = np.arange(insult_landmark_ids.max() + 1, num_landmarks)[
            : len(negatives)
        ]
        model = _fit_kernel_svm(
            pa.concat_arrays([positives, words.take(negatives)]),
            np.arange(len(positives) + len(negatives)) < len(positives),
            SVM_COST * np.concatenate([positive_costs, counts[0, negatives]]),
            words.take(np.append(witnesses, negatives[: len(clean_landmark_ids)])),
            np.append(insult_landmark_ids, clean_landmark_ids),
        )
        if remaining_passes:
            scores = project(words, model.direction())
    known_insults = frozenset(insults)
    lookalikes = frozenset(
        word
        for word in words.take(clean_indices).to_pylist()
        if strip_padding(word, known_insults)
    )
    return replace(model, insults=known_insults, lookalikes=lookalikes)


def _score_words(
    words: pa.Array, model: ToxicityModel, weight_vector: np.ndarray
) -> np.ndarray:
    """Return each word's SVM decision value. Padded insults get the higher of their padded and unpadded values."""
    matched_insults = [
        None if word in model.lookalikes else strip_padding(word, model.insults)
        for word in np.asarray(words)
    ]
    unpadded = pa.array(matched_insults, words.type)
    scores = project(words, weight_vector)
    padded_indices = np.flatnonzero(unpadded.is_valid())
    scores[padded_indices] = np.maximum(
        scores[padded_indices], project(unpadded.drop_null(), weight_vector)
    )
    return scores + model.bias


def _flagged_word_features(text: Column, model: ToxicityModel) -> Column:
    """Return the count and percentage of flagged words in each text, damped by log1p and tanh respectively."""

    def build_featurizer():
        weight_vector = model.direction()

        def featurize(texts: pa.Array) -> pa.Array:
            text_indices, words = split_words(texts)
            flagged = np.clip(
                _score_words(words.dictionary, model, weight_vector) + 0.5, 0, 1
            ).round(6)
            count = np.bincount(
                text_indices, flagged[words.indices.to_numpy()], len(texts)
            )
            percent = (
                100
                * count
                / np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
            )
            return pa.StructArray.from_arrays(
                [np.log1p(count), np.tanh(percent)], ["number", "share"]
            )

        return featurize

    return map_blocks(text, build_featurizer, "number double, share double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 3000,
    max_sentences: int = 150_000,
    num_landmarks: int = 640,
) -> ToxicityModel:
    """Train and calibrate a model on `docs` (doc_id, text) and `labels` (doc_id, toxic as 0 or 1).

    Samples at most `sample_size` distinct texts, half of them toxic, and collects at most `max_sentences` distinct
    sentences to the driver. Null ids, texts and labels are ignored. If only one class remains, the model always
    predicts that class; if none remains, it always predicts clean.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    label_counts = count_labels(valid_labels)
    sampled_labels = F.broadcast(
        sample_balanced(valid_labels, "doc_id", label_counts, sample_size)
    )
    labeled_docs = docs.select("doc_id", F.col("text").cast("string")).join(
        sampled_labels, "doc_id"
    )
    # Duplicate ids can fan out in the join, so reapply the sample limit.
    sample = materialize(
        sample_balanced(
            labeled_docs, "text", dict.fromkeys(label_counts, 1), sample_size
        ),
        "toxicity-sample",
    )

    exploded = sample.withColumn("document", F.xxhash64("text")).select(
        "document",
        "label",
        F.explode(F.regexp_extract_all("text", F.lit(SENTENCE_PATTERN), 0)).alias(
            "sentence"
        ),
    )
    sentences = exploded.groupBy("sentence", "label").agg(
        F.min("document").alias("document")
    )
    sampled_sentences = sentences.orderBy(
        uniform_hash("sentence"), "sentence", "label"
    ).limit(max_sentences)
    model = fit_sentences(sampled_sentences.toArrow(), num_landmarks)

    features = sample.select(
        "label", _flagged_word_features(sanitize_utf8("text"), model).alias("flags")
    ).select("label", "flags.*")
    calibration_data = np.array(sorted(features.collect())).reshape(-1, 3)
    if not len(calibration_data):
        return model
    targets = calibration_data[:, 0].astype(int)
    # The sample is balanced, so reweight its rows to match the original class distribution.
    sample_weights = (
        np.array([label_counts[label] for label in targets])
        / np.bincount(targets)[targets]
    )
    slopes, intercept = fit_logistic(
        calibration_data[:, 1:],
        targets,
        sample_weights / sample_weights.mean(),
        ridge=0.3,
    )
    return replace(model, slopes=tuple(slopes.tolist()), intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `predicted` (1 if score >= 0.5, else 0).

    Null and empty texts score the same as any text with no flagged words. Duplicate rows are each scored. Other columns
    pass through, but existing `score` and `predicted` columns are replaced.
    """

    def predict(features: Column) -> Column:
        score = 1 / (
            1
            + F.exp(
                -(
                    model.intercept
                    + model.slopes[0] * features.number
                    + model.slopes[1] * features.share
                )
            )
        )
        return F.struct(
            score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
        )

    return with_struct_fields(
        docs, predict(_flagged_word_features(sanitize_utf8(text_column), model))
    )
