"""A gap-weighted subsequence kernel on words (Lodhi et al., 2002).

Two words are similar to the extent that they share short character subsequences, contiguous or not; each skipped
character lowers a subsequence's weight. A word thus stays similar to variants with inserted or doubled characters.

A subsequence has four characters and skips at most two. A word with filler characters throughout therefore has low
similarity to the original. A wider window wouldn't help, as subsequences containing the filler would dominate.
`strip_padding` handles those words.
"""

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartloom.llm.blocks import byte_view, from_byte_view, concat_ranges, slice_by_size

SEQUENCE_LENGTH = 4
MAX_SKIPPED_CHARS = 2
DECAY = 0.8
MAX_WORD_LENGTH = 32
HASH_BITS = 22
# Fibonacci hashing multiplier (2 ** 32 divided by the golden ratio). The hash is taken from the top bits.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
WORDS_PER_STEP = 4096
PRODUCTS_PER_STEP = 1 << 20
DIGITS = re.compile(r"\d+")


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Tokenise the texts, returning each word's source text index and the dictionary-encoded words in order.

    Words are lower-cased and stripped of punctuation, and runs of single characters are merged, so that "I.D.I.O.T"
    and "i d i o t" both become "idiot". Overlong words are split.
    """
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\pZ\s]+", ""
    )
    tokens = pc.utf8_split_whitespace(
        pc.replace_substring_regex(cleaned, rf"[^\pZ\s]{{{MAX_WORD_LENGTH}}}", r"\0 ")
    )
    lengths = pc.utf8_length(tokens.flatten()).to_numpy()
    data, offsets = byte_view(tokens.flatten())
    non_empty = np.flatnonzero(lengths)
    text_ids = pc.list_parent_indices(tokens).to_numpy()[non_empty]
    is_single_char = lengths[non_empty] == 1
    is_word_start = np.ones(len(non_empty), bool)
    is_word_start[1:] = ~(is_single_char[1:] & is_single_char[:-1]) | (
        text_ids[1:] != text_ids[:-1]
    )
    words = from_byte_view(
        data, np.append(offsets[non_empty[is_word_start]], len(data))
    ).view(pa.large_string())
    return text_ids[is_word_start], words.dictionary_encode()


def strip_padding(word: str, vocabulary: frozenset[str]) -> str | None:
    """Return the longest `vocabulary` word obtained by removing padding from `word`, or None if there is none.

    Padding is every second character, all digits, or all occurrences of one repeated character. A single inserted
    character is left to the kernel. Matches under three characters are ignored, as ordinary words contain them by
    chance.
    """
    candidates = [
        word[::2],
        word[1::2],
        DIGITS.sub("", word),
        *[word.replace(filler, "") for filler in set(word)],
    ]
    matches = [
        candidate
        for candidate in vocabulary.intersection(candidates)
        if 3 <= len(candidate) < len(word) - 1
    ]
    return max(sorted(matches), key=len) if matches else None


def iter_feature_blocks(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the kernel's explicit features in blocks of equal-length words.

    Each block holds the word indices, their subsequence hashes (one column per word) and the L2-normalised subsequence
    weights. Word boundaries count as characters.
    """
    lengths = pc.utf8_length(words).to_numpy()
    code_points = np.frombuffer(
        byte_view(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths).tolist():
        padded_length = max(length + 2, SEQUENCE_LENGTH)
        max_span = min(SEQUENCE_LENGTH + MAX_SKIPPED_CHARS, padded_length)
        patterns = [
            (0, *offsets)
            for offsets in combinations(range(1, max_span), SEQUENCE_LENGTH - 1)
        ]
        weights = np.concatenate(
            [
                np.full(padded_length - pattern[-1], DECAY ** pattern[-1])
                for pattern in patterns
            ]
        )
        word_indices = np.flatnonzero(lengths == length)
        for batch_start in range(0, len(word_indices), WORDS_PER_STEP):
            indices = word_indices[batch_start : batch_start + WORDS_PER_STEP]
            padded = np.full((padded_length, len(indices)), ord(" "), np.uint32)
            padded[1 : length + 1] = code_points[
                starts[indices] + np.arange(length)[:, None]
            ]
            hashes = np.vstack(
                [_hash_subsequences(padded, pattern) for pattern in patterns]
            )
            yield indices, hashes, weights / np.linalg.norm(weights)


def _hash_subsequences(padded: np.ndarray, pattern: tuple[int, ...]) -> np.ndarray:
    hashes = np.uint32(1)
    for offset in pattern:
        hashes = (
            hashes ^ padded[offset : offset + len(padded) - pattern[-1]]
        ) * HASH_MULTIPLIER
    return hashes >> (32 - HASH_BITS)


def sparse_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features of a small set of words as three parallel arrays (COO format): word index, hash, weight."""
    blocks = [
        np.broadcast_arrays(index, hashes, weights[:, None])
        for index, hashes, weights in iter_feature_blocks(words)
    ]
    return tuple(
        np.concatenate([part.ravel() for part in parts]) for parts in zip(*blocks)
    )


def project(words: pa.Array, direction: np.ndarray) -> np.ndarray:
    """Return each word's inner product with `direction`, a dense feature-space vector indexed by hash."""
    products = np.zeros(len(words))
    for indices, hashes, weights in iter_feature_blocks(words):
        products[indices] = weights @ direction.take(hashes)
    return products


def compute_kernel(
    words: pa.Array, landmarks: pa.Array, pool_ids: np.ndarray | None = None
) -> np.ndarray:
    """Compute the kernel matrix of words (rows) against landmarks (columns) by joining on subsequence hash.

    `pool_ids` maps each landmark to an output column; the values of landmarks that share a column are summed.
    """
    pool_ids = np.arange(len(landmarks)) if pool_ids is None else pool_ids
    features = sparse_features(landmarks)
    landmark_ids, landmark_hashes, landmark_weights = (
        part[np.argsort(features[1], kind="stable")] for part in features
    )
    columns = pool_ids[landmark_ids]
    num_columns = pool_ids.max() + 1
    rows, hashes, weights = sparse_features(words)
    starts = np.searchsorted(landmark_hashes, hashes)
    counts = np.searchsorted(landmark_hashes, hashes, "right") - starts
    kernel = np.zeros(len(words) * num_columns)
    for batch in slice_by_size(counts, PRODUCTS_PER_STEP):
        matches = concat_ranges(starts[batch], counts[batch])
        flat_indices = (
            np.repeat(rows[batch] * num_columns, counts[batch]) + columns[matches]
        )
        np.add.at(
            kernel,
            flat_indices,
            np.repeat(weights[batch], counts[batch]) * landmark_weights[matches],
        )
    return kernel.reshape(len(words), num_columns)
