import random

import numpy as np
import pytest

from chartloom.llm import simhash
from chartloom.llm.links import compute_spanning_edges
from chartloom.llm.simhash import (
    choose_segments,
    build_segments,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    table,
)
from tests.support import collect_tuples


@pytest.mark.parametrize("shingle_words", [1, 4])
@pytest.mark.parametrize("step", [4, 1 << 18])
def test_fingerprints_match_reference_implementation(monkeypatch, shingle_words, step):
    monkeypatch.setattr(simhash, "WORDS_PER_STEP", step)
    for text in [
        *EDGE_CASE_TEXTS[1:-1],
        *(" ".join("AbcdÉfghijklm"[:size]) + " " for size in range(14)),
    ]:
        assert simhash.compute_fingerprint(
            text.encode(), shingle_words
        ) % 2**64 == plain.simhash(text, shingle_words)


@pytest.mark.parametrize(("segments", "distance"), [(2, 4), (3, 4), (2, 1), (4, 7)])
def test_connected_components_match_brute_force_with_skewed_buckets(
    spark, monkeypatch, segments, distance
):
    monkeypatch.setattr(simhash, "TILE_SIZE", 16)
    rng = random.Random(segments)
    fingerprints = {0, 2**64 - 1}
    for centre in (rng.getrandbits(64) for _ in range(40)):
        for _ in range(rng.choice([2, 2, 2, 100])):
            fingerprints.add(
                centre
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.randrange(distance + 2))
                )
            )
    fingerprints = np.sort(np.array(list(fingerprints), np.uint64).view(np.int64))
    nodes_df = table(spark, "node bigint", zip(fingerprints.tolist()))
    edges = np.array(
        simhash.link_fingerprints(
            nodes_df, distance, build_segments(segments, distance)
        ).collect()
    )
    _, roots = compute_spanning_edges(
        np.append(edges[:, 0], fingerprints), np.append(edges[:, 1], fingerprints)
    )
    assert np.array_equal(
        roots, fingerprints[plain.hamming_groups(fingerprints.tolist(), distance)]
    )


def test_segment_length_grows_with_corpus_size():
    assert [segment.radius for segment in choose_segments(10**6, 4)] == [1, 1, 0]
    assert [segment.radius for segment in choose_segments(10**10, 4)] == [2, 1]


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    texts = [row.text for row in corpus.values()] + EDGE_CASE_TEXTS
    groups_df = group_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, texts), "node", "fingerprint", "first"
        )
    )
    _, fingerprints, components = zip(*collect_tuples(groups_df))
    assert list(components) == plain.hamming_groups(fingerprints).tolist()
    assert len(set(components)) < len(set(fingerprints)) < len(texts)
    assert [
        fingerprint % 2**64 for fingerprint in fingerprints[-len(EDGE_CASE_TEXTS) :]
    ] == [plain.simhash(text) for text in EDGE_CASE_TEXTS]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [(3, "A b c"), (2, "a b  c"), (2, "a b  c"), (None, "a b c"), (2, "other")]
    rows += [(None, "x"), (None, "x"), (9, None), (8, "")]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows), "identity", "row", "copy"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (2, "a b  c"),
        (2, "other"),
        (8, ""),
        (None, "x"),
    ]
    assert deduplicated_df.columns == docs_df.columns


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []
