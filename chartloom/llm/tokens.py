"""Pack token ids into one binary value per text, as little-endian uint32 so data loaders can memory-map them."""

import os
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.llm.blocks import byte_view, from_byte_view

ID_TYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MEMO_BYTES = 32 << 20

CLAUSE_MARKS = ",.;:!?"
IS_BLANK, IS_MARK, IS_ALPHANUMERIC = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (whitespace, CLAUSE_MARKS, ascii_letters + digits)
)
# The last two bytes of each non-ASCII whitespace character. U+3000 is the highest such code point.
MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory` (default: $TOKENIZER_DIR). Only the driver needs the file."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR]) / name


def pack_ids(*ids: int) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def token_count(ids: Column | str) -> Column:
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("bigint")


def find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets where the standard byte-level split pattern always starts a match.

    These are ASCII whitespace after a visible character of any script, and clause punctuation after an ASCII letter or
    digit. The pattern never looks across them, so concatenating the ids of each word gives the ids of the full text.
    """
    candidates = np.flatnonzero((IS_BLANK | IS_MARK)[data[1:]]) + 1
    previous_bytes = data[candidates - 1]
    follows_visible = (previous_bytes > ord(" ")) & ~np.isin(
        data[candidates - 2].astype(np.uint16) << 8 | previous_bytes,
        MULTIBYTE_SPACE_SUFFIXES,
    )
    return candidates[
        np.where(
            IS_BLANK[data[candidates]], follows_visible, IS_ALPHANUMERIC[previous_bytes]
        )
    ]


class CachedWordEncoder:
    """Encode texts word by word, caching each distinct word's ids. The cache is cleared once it exceeds MEMO_BYTES."""

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]):
        self.encode_words = encode_words
        self.words = self.ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_word_starts(data)] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_view(data, boundaries).dictionary_encode()
        ids, id_offsets = byte_view(self._ids_of(words.dictionary).take(words.indices))
        return from_byte_view(
            ids, id_offsets[np.searchsorted(boundaries, offsets)]
        ).cast(pa.binary())

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self.words.nbytes + self.ids.nbytes > MEMO_BYTES:
            self.words = self.ids = pa.array([], pa.large_binary())
        # Look up cached words in the block rather than the reverse, to keep the hash table small.
        block_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[block_indices[block_indices >= 0]] = np.flatnonzero(
            block_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_indices < 0] = len(self.words) + np.arange(
                len(cache_misses)
            )
            self.words = pa.concat_arrays([self.words, cache_misses])
            self.ids = pa.concat_arrays(
                [
                    self.ids,
                    self.encode_words(cache_misses.view(pa.large_string()).to_pylist()),
                ]
            )
        return self.ids.take(cache_indices)
