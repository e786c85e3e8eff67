"""Language identification by kernel ridge regression on a blended-spectrum presence kernel.

The kernel counts the distinct character n-grams, of all lengths up to a limit, that two texts share, and is normalised
to 1 for identical texts (Ionescu, Popescu and Cahill, 2014). One regression per language is fitted on a Nystrom
approximation built from a set of landmark passages.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.blocks import map_blocks, slice_by_size
from chartloom.llm.columns import sanitize_utf8, with_struct_fields
from chartloom.llm.sampling import uniform_hash, count_labels, sample_balanced
from chartloom.llm.solvers import nystrom_basis

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
HASH_BITS = 22
# Fibonacci hashing multiplier (2 ** 32 divided by the golden ratio). The hash is taken from the top bits.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
WINDOW_CHARS = 1 << 18
TEXTS_PER_PRODUCT = 32
# Weights are quantised to this step so that sums are exact and a text's score doesn't depend on the rest of its batch.
WEIGHT_STEP = 2.0**-24

# Training passage lengths. Each sampled text yields one of each, so the model handles both short and long texts.
PASSAGE_CHARS = (16, 96, 1024, 4096)
LANDMARK_CHARS = 1024


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.concatenate(([True], values[1:] != values[:-1]))]


def hash_ngrams(text: str) -> np.ndarray:
    """Return the distinct n-gram hashes of a text, after lower-casing it and padding both ends with a space."""
    padded, hash_arrays = f" {text.lower()} ", []
    for start in range(0, len(padded), WINDOW_CHARS):
        window = padded[start : start + WINDOW_CHARS + MAX_NGRAM_LENGTH - 1]
        code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ code_points[offset:]) * HASH_MULTIPLIER
            hash_arrays.append(hashes >> (32 - HASH_BITS))
        hash_arrays = [_distinct(np.concatenate(hash_arrays))]
    return hash_arrays[0]


class NgramMatrix:
    """A matrix with one row per vocabulary n-gram, for multiplication with n-gram presence vectors."""

    def __init__(self, vocabulary: np.ndarray, rows: np.ndarray):
        self.rows = np.vstack([rows, np.zeros((1, rows.shape[1]), rows.dtype)])
        self.row_of = np.full(1 << HASH_BITS, len(vocabulary), np.int32)
        self.row_of[vocabulary] = np.arange(len(vocabulary))

    def product(self, texts: Sequence[str]) -> np.ndarray:
        """Multiply the texts' L2-normalised presence vectors by the matrix."""
        batches = slice_by_size(np.ones(len(texts), int), TEXTS_PER_PRODUCT)
        return np.vstack(
            [
                self._batch_product([hash_ngrams(text) for text in texts[batch]])
                for batch in batches
            ]
        )

    def _batch_product(self, ngram_sets: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        row_indices = self.row_of[np.concatenate(ngram_sets)]
        is_used = np.zeros(len(self.rows), bool)
        is_used[row_indices] = True
        presence = np.zeros(
            (len(ngram_sets), is_used.sum()), np.result_type(self.rows, np.float32)
        )
        presence[
            np.repeat(np.arange(len(ngram_sets)), sizes),
            (np.cumsum(is_used) - 1)[row_indices],
        ] = 1
        return (
            presence
            @ self.rows[is_used].astype(presence.dtype)
            / np.sqrt(sizes)[:, None]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier.

    `vocabulary` holds the landmarks' n-gram hashes, and `weights` their presence vectors multiplied by the regression
    coefficients.
    """

    languages: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray


def _fit_ridge(
    passages: list[str], labels: list[str], landmarks: list[str], ridge: float
) -> LanguageModel:
    ngram_sets = [hash_ngrams(text) for text in landmarks]
    vocabulary = _distinct(np.concatenate(ngram_sets))
    vocab_indices = [np.searchsorted(vocabulary, ngrams) for ngrams in ngram_sets]
    presence = np.zeros((len(vocabulary), len(ngram_sets)), bool)
    for column, rows in enumerate(vocab_indices):
        presence[rows, column] = True
    scale = 1 / np.sqrt(presence.sum(axis=0))
    landmark_matrix = NgramMatrix(vocabulary, presence)

    basis = nystrom_basis(landmark_matrix.product(landmarks) * scale)
    features = (landmark_matrix.product(passages) * scale) @ basis
    languages = sorted(set(labels))
    targets = np.array(
        [[label == language for language in languages] for label in labels], float
    )
    gram = features.T @ features + ridge * np.eye(basis.shape[1])
    coefficients = scale[:, None] * (
        basis @ np.linalg.solve(gram, features.T @ targets)
    )

    weights = np.zeros((len(vocabulary), len(languages)))
    for rows, coefficient in zip(vocab_indices, coefficients):
        weights[rows] += coefficient
    return LanguageModel(
        tuple(languages), vocabulary, np.round(weights / WEIGHT_STEP) * WEIGHT_STEP
    )


def fit_languages(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_size: int = 1600,
    num_landmarks: int = 256,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a language identifier on at most `sample_size` distinct labelled texts, using `num_landmarks` landmarks.

    Both budgets are split evenly across languages. Only passages of bounded length are collected to the driver. Rows
    with a null text or label, or with no letters, are ignored; if no rows remain, the model has no languages.
    """
    labelled = docs.select(
        F.col(text).cast("string").alias("text"),
        F.col(label).cast("string").alias("label"),
    )
    sample = sample_balanced(labelled, "text", count_labels(labelled), sample_size)
    # Sampling keeps the texts with the lowest hashes, so passage offsets need an independent hash to avoid bias.
    sample = sample.withColumn("draw", uniform_hash("text", "label"))
    exprs = [
        f"substring(text, 1 + int(draw * greatest(length(text) - {size}, 0)), {size})"
        for size in PASSAGE_CHARS
    ]
    rows = sorted(
        sample.filter(F.col("text").rlike(r"\p{L}"))
        .selectExpr("draw", "label", *exprs)
        .collect()
    )
    if not rows:
        return LanguageModel((), np.zeros(0, np.uint32), np.zeros((0, 0)))

    examples = sorted(
        {(passage, label) for _, label, *passages in rows for passage in passages}
    )
    candidates: dict[str, list[str]] = {}
    for _, language, *passages in rows:
        candidates.setdefault(language, []).append(
            passages[PASSAGE_CHARS.index(LANDMARK_CHARS)]
        )
    quota = max(num_landmarks // len(candidates), 1)
    landmarks = [
        passage
        for group in candidates.values()
        for passage in sorted(group, key=len, reverse=True)[:quota]
    ]
    return _fit_ridge(
        [passage for passage, _ in examples],
        [label for _, label in examples],
        landmarks,
        ridge,
    )


def _split_passages(text: str) -> list[str]:
    """Split a text evenly into passages within the maximum training length, dropping those with no letters."""
    num_passages = max(ceil(len(text) / max(PASSAGE_CHARS)), 1)
    boundaries = (
        len(text) * index // num_passages for index in range(num_passages + 1)
    )
    return [
        passage
        for start, end in pairwise(boundaries)
        if any(map(str.isalpha, passage := text[start:end]))
    ]


def _compute_mean_scores(weights: NgramMatrix, texts: list[list[str]]) -> np.ndarray:
    """Return the length-weighted mean passage scores for each text, given as a list of passages.

    Scoring a text in one piece would penalise long texts, which contain more out-of-vocabulary n-grams.
    """
    passages = [passage for text_passages in texts for passage in text_passages]
    text_ids = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    sizes = np.array(list(map(len, passages)))
    fractions = sizes / np.bincount(text_ids, sizes)[text_ids]
    return np.column_stack(
        [
            np.bincount(text_ids, fractions * scores)
            for scores in weights.product(passages).T
        ]
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the highest-scoring language for the full text, and its `score`.

    A text longer than the training passages is split into consecutive passages, and scores are averaged over all that
    contain a letter, so the score doesn't depend on text length.

    The score is clipped to [0, 1] and is low for unknown languages. Ties go to the first language in sorted order.
    Texts that are null or have no letters get "und" and 0, as do all texts if the model has no languages. Duplicate
    rows are each scored. Other columns are preserved, but existing `lang_pred` and `score` columns are overwritten.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def make_predictor():
        weights = NgramMatrix(model.vocabulary, model.weights)

        def predict(block: pa.Array) -> pa.Array:
            texts = [_split_passages(value) for value in block.to_pylist()]
            best_index = np.full(len(texts), -1)
            best_score = np.zeros(len(texts))
            scorable = [index for index, passages in enumerate(texts) if passages]
            if scorable and model.languages:
                scores = _compute_mean_scores(
                    weights, [texts[index] for index in scorable]
                )
                best_index[scorable], best_score[scorable] = scores.argmax(
                    axis=1
                ), scores.max(axis=1).clip(0, 1)
            return pa.StructArray.from_arrays(
                [pa.array(labels[best_index], pa.string()), best_score],
                ["lang_pred", "score"],
            )

        return predict

    return with_struct_fields(
        docs,
        map_blocks(
            sanitize_utf8(text), make_predictor, "lang_pred string, score double"
        ),
    )
