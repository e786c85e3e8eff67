"""Byte-level BPE encoding with a lazily determinised transducer, and streaming decoding."""

import sys
from base64 import b64decode
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Replace

from chartloom.llm.blocks import byte_view, map_blocks
from chartloom.llm.columns import sanitize_utf8, with_struct_fields
from chartloom.llm.tokens import ID_TYPE, CachedWordEncoder
from chartloom.llm.transducer import Transducer
from chartloom.llm.utf8 import Utf8Decoder

# GPT-2-style pre-tokenization pattern. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
IDS_PER_CHUNK = 4096


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token to rank. The rank is both the token id and its merge priority."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")

    @classmethod
    def read(cls, path: Path | str) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(dict(zip(map(b64decode, fields[::2]), map(int, fields[1::2]))))


@cache
def _get_recent_unicode_chars() -> str:
    """Return recently added Unicode letters and digits that tokenizer libraries, unlike `regex`, treat as symbols."""
    alphanumeric = r"[\p{L}\p{N}]+"
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    return Replace(Regex(alphanumeric), "").normalize_str(
        "".join(regex.findall(alphanumeric, all_chars))
    )


def _build_encoder(vocabulary: Vocabulary, symbols: str) -> CachedWordEncoder:
    """Build an encoder that treats the characters in `symbols` as punctuation during pre-tokenization."""
    encode_piece = Transducer(vocabulary.ranks).encode
    pattern = regex.compile(SPLIT_PATTERN)
    symbol_mask = dict.fromkeys(map(ord, symbols), "#")

    def pre_tokenize(word: str) -> list[str]:
        if word.isascii():
            return pattern.findall(word)
        return [
            word[match.start() : match.end()]
            for match in pattern.finditer(word.translate(symbol_mask))
        ]

    def encode_words(words: list[str]) -> pa.Array:
        ids = [
            b"".join([encode_piece(piece.encode()) for piece in pre_tokenize(word)])
            for word in words
        ]
        return pa.array(ids, pa.large_binary())

    return CachedWordEncoder(encode_words)


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        by_id = {rank: token for token, rank in vocabulary.ranks.items()}
        self.unknown = max(by_id) + 1
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        self.tokens = pa.array(
            [by_id.get(rank, replacement) for rank in range(self.unknown + 1)],
            pa.large_binary(),
        )
        self.characters = Utf8Decoder()

    def __call__(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = byte_view(packed_ids)
        return pa.array(
            [
                self._text(data[start:end].view(ID_TYPE))
                for start, end in pairwise(offsets)
            ],
            pa.string(),
        )

    def _text(self, ids: np.ndarray) -> str:
        parts = []
        for offset in range(0, len(ids), IDS_PER_CHUNK):
            tokens = self.tokens.take(
                np.minimum(ids[offset : offset + IDS_PER_CHUNK], self.unknown)
            )
            parts.append(self.characters.feed(byte_view(tokens)[0].tobytes()))
        return "".join(parts) + self.characters.finish()


def encode_texts(
    df: DataFrame, vocabulary: Vocabulary, text: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Add an `output` column with the packed token ids of the full text. Special tokens are encoded as plain text.

    Null or empty text produces no ids. Duplicate rows are each encoded. Other columns are preserved, and an existing
    `output` column is replaced. Does not shuffle.
    """
    encoder_factory = partial(_build_encoder, vocabulary, _get_recent_unicode_chars())
    return df.withColumn(
        output, map_blocks(sanitize_utf8(text), encoder_factory, "binary")
    )


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add an `output` column with the text decoded from the packed `ids`. Otherwise behaves like `encode_texts`.

    Null ids decode to an empty string. Unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    non_null_ids = F.coalesce(F.col(ids), F.lit(b""))
    return df.withColumn(
        output, map_blocks(non_null_ids, lambda: _Decoder(vocabulary), "string")
    )


def encode_and_decode(
    df: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add `token_ids` and `decoded` as `encode_texts` and `decode_ids` would, using one Python worker for both."""
    symbols = _get_recent_unicode_chars()

    def build_codec():
        encode = _build_encoder(vocabulary, symbols)
        decode = _Decoder(vocabulary)
        return lambda texts: pa.StructArray.from_arrays(
            [ids := encode(texts), decode(ids)], ["token_ids", "decoded"]
        )

    return with_struct_fields(
        df,
        map_blocks(
            sanitize_utf8(text), build_codec, "token_ids binary, decoded string"
        ),
    )
