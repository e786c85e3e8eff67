"""Tokenize documents using a byte-level tokenizer file from the tokenizers library."""

import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path
from string import whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from chartloom.llm.blocks import from_byte_view, map_blocks
from chartloom.llm.columns import sanitize_utf8
from chartloom.llm.tokens import CLAUSE_MARKS, ID_TYPE, CachedWordEncoder, pack_ids

# The library uses about 200 bytes of memory per input byte, so long texts are encoded in segments.
CHARS_PER_SEGMENT = 512
# Guaranteed pre-token boundaries: whitespace, or punctuation after an ASCII alphanumeric, hiragana or Han character.
SAFE_SPLIT_PATTERN = (
    rf'(?<=\S)(?=[\t-\r ])|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[{CLAUSE_MARKS}"+、。，])'
)
SEGMENT_PATTERN = re.compile(
    rf"(?s).{{{CHARS_PER_SEGMENT},}}?(?:{SAFE_SPLIT_PATTERN})|.+"
)


def _iter_segments(words: list[str]) -> Iterator[str]:
    """Yield segments to encode, joining words only where the tokenizer would re-split them and splitting long runs."""
    joinable = (
        word[0] in whitespace and not previous[-1].isspace()
        for previous, word in pairwise(words)
    )
    breaks = [index for index, can_join in enumerate(joinable, 1) if not can_join]
    for start, end in pairwise([0, *breaks, len(words)]):
        yield from SEGMENT_PATTERN.findall("".join(words[start:end]))


def _build_encoder(tokenizer_json: str) -> CachedWordEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Byte-level tokens are stored as one character per byte; added tokens are stored verbatim.
    byte_lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    byte_lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    token_lengths = np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(
        int
    )

    def encode_words(words: list[str]) -> pa.Array:
        encoded = (
            tokenizer.encode(segment, add_special_tokens=False).ids
            for segment in _iter_segments(words)
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        word_ends = np.cumsum([0, *map(len, map(str.encode, words))])
        offsets = np.searchsorted(np.cumsum(token_lengths[ids]), word_ends, "right")
        return from_byte_view(ids.view(np.uint8), offsets * ID_TYPE.itemsize)

    return CachedWordEncoder(encode_words)


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_space_tokens = any(
        " " in token.content or token.lstrip or token.rstrip for token in added_tokens
    )
    has_splittable_tokens = any(
        re.search(SAFE_SPLIT_PATTERN, token.content) for token in added_tokens
    )
    return (
        is_plain_byte_level
        and not has_space_tokens
        and not has_splittable_tokens
        and not tokenizer.normalizer
    )


def tokenize(
    docs: DataFrame,
    tokenizer_path: Path | str,
    text_column: str = "text",
    end_id: int = 0,
) -> DataFrame:
    """Add `token_ids`: the library's packed ids for the full text, without special tokens, followed by `end_id`.

    Null or empty text yields only `end_id`. Duplicate rows are each tokenized. Other columns pass through, but an
    existing `token_ids` is replaced. Does not shuffle.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if not _splits_at_words(Tokenizer.from_str(tokenizer_json)):
        raise ValueError(f"{tokenizer_path} is no plain byte-level tokenizer.")
    ids = map_blocks(
        sanitize_utf8(text_column), lambda: _build_encoder(tokenizer_json), "binary"
    )
    return docs.withColumn("token_ids", F.concat(ids, F.lit(pack_ids(end_id))))
