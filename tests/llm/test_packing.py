import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from chartloom.llm import packing
from chartloom.llm.jobs import PACKING_TOKENIZER, packing_plan
from chartloom.llm.packing import (
    TournamentTree,
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
)
from chartloom.llm.tokenizing import SEGMENT_PATTERN, CHARS_PER_SEGMENT, tokenize
from chartloom.llm.tokens import ID_TYPE, pack_ids, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    table,
    make_boundary_texts,
)
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def get_sequence_lengths(chunks, capacity):
    """Return the token count of each sequence, asserting that its chunks are contiguous and fit the capacity."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] <= capacity - chunk.length
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def test_tournament_tree_matches_linear_first_fit():
    lengths = random.Random(0).choices(range(1, 101), k=300)
    tree = TournamentTree(len(lengths), 100)
    bins = [0] * len(lengths)
    for length in lengths:
        first_fit = next(
            index for index, used in enumerate(bins) if used + length <= 100
        )
        assert tree.place(length) == (first_fit, bins[first_fit])
        bins[first_fit] += length


def test_edge_case_texts_match_reference_tokenizer(spark, ids_of):
    rng = random.Random(1)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\u00a0",
        "'s",
        "'",
        "the",
        "É",
        "7",
        "!",
        "語",
        "<|endoftext|>",
    ]
    texts = (
        EDGE_CASE_TEXTS
        + ["".join(rng.choices(parts, k=20)) for _ in range(500)]
        + ["same", "same"]
    )
    tokenized_df = tokenize(
        with_conflicting_columns(make_documents_df(spark, texts), "token_ids"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
    )
    assert [ids for _, ids in collect_tuples(tokenized_df, "doc_id", "token_ids")] == [
        pack_ids(*ids_of(text)) for text in texts
    ]


def test_token_ids_match_reference_tokenizer_at_split_boundaries(spark, ids_of):
    texts = make_boundary_texts()
    tokenized_df = tokenize(
        make_documents_df(spark, texts), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    assert [ids for _, ids in collect_tuples(tokenized_df, "doc_id", "token_ids")] == [
        pack_ids(*ids_of(text)) for text in texts
    ]


def test_long_texts_without_whitespace_are_tokenized_in_small_segments(spark, ids_of):
    texts = [
        unit * 3000
        for unit in (
            "这是一句话，",
            "これは文です。",
            '{"a":[1,2]}',
            "QUJD+REVG/",
            "<|endoftext|>x!",
        )
    ]
    assert (
        max(len(segment) for text in texts for segment in SEGMENT_PATTERN.findall(text))
        < 2 * CHARS_PER_SEGMENT
    )
    tokenized_df = tokenize(
        make_documents_df(spark, texts), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    assert [ids for _, ids in collect_tuples(tokenized_df, "doc_id", "token_ids")] == [
        pack_ids(*ids_of(text)) for text in texts
    ]


def test_rejects_tokenizer_with_added_token_spanning_split_boundary(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    tokenizer.add_tokens(["<note:end>"])
    tokenizer.save(str(tmp_path / "added.json"))
    with pytest.raises(ValueError, match="byte-level"):
        tokenize(make_documents_df(spark, []), tmp_path / "added.json")


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize(
            make_documents_df(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_every_token_is_packed_once_with_little_padding(
    spark, corpus_dir, corpus, ids_of
):
    chunks = sorted(packing_plan(spark, corpus_dir).collect())
    ids_by_doc = {doc_id: ids_of(row.text) for doc_id, row in corpus.items()}
    packed_counts = defaultdict(int)
    for chunk in chunks:
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == crc32(
            pack_ids(
                *ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
            )
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert np.mean(get_sequence_lengths(chunks, 1024)) > 0.99 * 1024


def test_packing_is_independent_of_partitioning_with_ties_duplicates_and_null_ids(
    spark,
):
    rows = [
        (None if n % 5 == 0 else n // 2, pack_ids(*range(n % 3, n % 23)))
        for n in range(200)
    ] * 2 + [(7, None)]
    chunks_df = with_conflicting_columns(
        split_into_chunks(table(spark, "doc_id bigint, token_ids binary", rows), 8),
        "offset",
        "group",
        "piece",
    )
    single_partition_df, multi_partition_df = (
        pack_chunks(
            chunks_df.repartition(num_partitions), len(rows), 8, documents_per_group=50
        )
        for num_partitions in (1, 5)
    )
    assert collect_tuples(single_partition_df) == collect_tuples(multi_partition_df)
    assert sum(get_sequence_lengths(single_partition_df.collect(), 8)) == sum(
        len(ids or b"") // ID_TYPE.itemsize for _, ids in rows
    )


def test_long_documents_are_split_across_small_groups_and_remainders_share_a_sequence(
    spark,
):
    docs_df = table(
        spark,
        "doc_id bigint, token_ids binary",
        [(doc_id, pack_ids(*range(8004))) for doc_id in (1, 2)],
    )
    chunks = pack_chunks(split_into_chunks(docs_df, 8), 2, 8).collect()
    assert get_sequence_lengths(chunks, 8) == [8] * 2001
    group_sizes = Counter(
        chunk.sequence_id % (1 + packing.SPARE_GROUPS) for chunk in chunks
    )
    assert max(group_sizes.values()) == 2 * (packing.CHUNKS_PER_RANGE + 1)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(1, pack_ids(*[1] * 13)), (2, pack_ids(*[2] * 4)), (3, pack_ids(3))]
    docs_df = table(spark, "doc_id bigint, token_ids binary", rows)
    sequences_df = assemble_sequences(
        pack_chunks(split_into_chunks(docs_df, 8), 3, 8), 8, pad_id=9
    )
    assert [row[1:] for row in collect_tuples(sequences_df)] == [
        (pack_ids(*[1] * 8), [1], [8]),
        (pack_ids(1, 1, 1, 1, 1, 3, 9, 9), [1, 3], [5, 1]),
        (pack_ids(2, 2, 2, 2), [2], [4]),
    ]
    assert pack_chunks(split_into_chunks(docs_df.limit(0)), 0).collect() == []
