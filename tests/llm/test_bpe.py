import codecs
import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_ids,
    encode_and_decode,
    encode_texts,
)
from chartloom.llm.jobs import MULTILINGUAL_RANKS, token_round_trip
from chartloom.llm.tables import read_table
from chartloom.llm.tokens import ID_TYPE, pack_ids, resolve_tokenizer_path
from chartloom.llm.transducer import Transducer
from chartloom.llm.utf8 import Utf8Decoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    get_executed_plan,
    table,
    make_boundary_texts,
)
from tests.support import collect_tuples

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(resolve_tokenizer_path(MULTILINGUAL_RANKS))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.lists(st.text("abc", min_size=1, max_size=40)),
)
def test_transducer_matches_tiktoken_for_arbitrary_ranks(merges, pieces):
    tokens = [bytes([byte]) for byte in range(256)] + [
        merge.encode() for merge in merges
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    transducer = Transducer(ranks, most_transitions=30)
    reference = make_tiktoken_encoding(ranks, ".+")
    for piece in pieces:
        assert transducer.encode(piece.encode()) == pack_ids(
            *reference.encode_ordinary(piece)
        )


def test_lookahead_is_bounded_for_very_long_pieces(vocabulary):
    transducer = Transducer(vocabulary.ranks)
    rng = random.Random(0)
    for piece in ("a" * 20_000, "=" * 5000, "".join(rng.choices("etaoinsh", k=20_000))):
        assert transducer.encode(piece.encode()) == pack_ids(
            *make_tiktoken_encoding(vocabulary.ranks).encode_ordinary(piece)
        )
    assert max(map(len, transducer.states)) < 4 * max(map(len, vocabulary.ranks))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"),
            max_size=5,
        ).map(bytes)
    )
)
def test_incremental_decoding_matches_one_shot_decoding(chunks):
    decoder = Utf8Decoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == codecs.decode(
        b"".join(chunks), errors="replace"
    )


def test_decoder_emits_character_on_final_byte():
    decoder = Utf8Decoder()
    assert [decoder.feed(bytes([byte])) for byte in "é😀".encode()] == [
        "",
        "é",
        "",
        "",
        "",
        "😀",
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(1)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u3000",
        "'s",
        "'",
        "the",
        "É",
        "7",
        "!",
        "語",
        "😀",
        "\x7f",
    ]
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices(parts, k=25)) for _ in range(500)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "token_ids", "decoded"
    )
    result_df = decode_ids(encode_texts(docs_df, vocabulary), vocabulary)
    reference = make_tiktoken_encoding(vocabulary.ranks)
    for text, (_, ids, decoded) in zip(
        texts, collect_tuples(result_df, "doc_id", "token_ids", "decoded"), strict=True
    ):
        assert np.frombuffer(ids, ID_TYPE).tolist() == reference.encode_ordinary(
            text or ""
        )
        assert decoded == (text or "")
    assert "Exchange" not in get_executed_plan(result_df)


def test_token_ids_match_tiktoken_at_split_boundaries(spark, vocabulary):
    texts = make_boundary_texts()
    reference = make_tiktoken_encoding(vocabulary.ranks)
    encoded = collect_tuples(
        encode_texts(make_documents_df(spark, texts), vocabulary), "doc_id", "token_ids"
    )
    assert [ids for _, ids in encoded] == [
        pack_ids(*reference.encode_ordinary(text)) for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_unicode(spark, vocabulary):
    # "'s" is a separate piece after a letter or digit, but after a symbol the apostrophe joins the symbol's piece.
    code_points = [
        code_point
        for code_point in range(0x80, 0x40000, 13)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = " ".join(f"{chr(code_point)}'s" for code_point in code_points)
    expected = pack_ids(*make_tiktoken_encoding(vocabulary.ranks).encode_ordinary(text))
    assert collect_tuples(
        encode_texts(make_documents_df(spark, [text]), vocabulary), "token_ids"
    ) == [(expected,)]


def test_handles_invalid_token_ids_and_empty_input(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xe2"]
    letter_id = vocabulary.ranks[b"a"]
    df = table(
        spark,
        "n int, token_ids binary",
        enumerate(
            [None, pack_ids(letter_id, lead_byte_id), pack_ids(10**9, letter_id)]
        ),
    )
    assert collect_tuples(decode_ids(df.coalesce(1), vocabulary), "n", "decoded") == [
        (0, ""),
        (1, "a\ufffd"),
        (2, "\ufffda"),
    ]
    assert encode_texts(make_documents_df(spark, []), vocabulary).collect() == []


def test_invalid_utf8_decodes_to_replacement_character(spark, vocabulary):
    # Deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert collect_tuples(encode_and_decode(docs_df, vocabulary), "decoded") == [
        ("a\ufffdb",)
    ]


def test_round_trip_job_hashes_token_ids_and_decoded_bytes(
    spark, sample_dir, vocabulary
):
    encode = make_tiktoken_encoding(vocabulary.ranks).encode_ordinary
    expected = [
        (
            doc_id,
            len(encode(text)),
            sha256(pack_ids(*encode(text))).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in collect_tuples(
            read_table(spark, sample_dir, "documents").fillna(""), "doc_id", "text"
        )
    ]
    assert collect_tuples(token_round_trip(spark, sample_dir)) == expected
