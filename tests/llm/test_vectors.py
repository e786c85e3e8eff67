from itertools import product

import numpy as np
import pytest

from chartloom.llm import cap_filters
from chartloom.llm.cap_filters import (
    ProductCode,
    sample_product_codes,
    group_similar_vectors,
)
from chartloom.llm.neighbours import BinaryCoder, MultiIndex, nearest_neighbours
from tests.llm.plain import cosine_similarities, label_components
from tests.llm.support import with_conflicting_columns, make_embeddings_df
from tests.support import collect_tuples

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
    [1.0, 0.0, 0.0],
]
MIXED_LENGTHS = [
    [1.0, 0.0],
    [1.0, 0.1],
    [0.0, 1.0],
    [-1.0, 0.0],
    *[[1.0, 0.0, 0.0]] * 2,
    [1.0, 0.0, 0.1],
    [1.0],
]


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_multi_index_returns_all_codes_at_each_hamming_distance():
    rng = np.random.default_rng(0)
    codes = (
        np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)), axis=1)
        .view(np.uint64)
        .ravel()
    )
    distances = np.bitwise_count(codes ^ codes[0])
    for radius, indices in enumerate(MultiIndex(codes).rings(codes[0])):
        assert sorted(indices) == np.flatnonzero(distances == radius).tolist()


def test_learned_rotation_quantises_better_than_random_rotation():
    rng = np.random.default_rng(1)
    sample = l2_normalize(
        rng.standard_normal((20, 64))[rng.integers(20, size=500)]
        + 0.3 * rng.standard_normal((500, 64))
    )
    learned_rotation = BinaryCoder.fit(sample).projection
    random_rotation = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(64), abs=1e-9)
    assert (
        np.abs(sample @ learned_rotation).sum()
        > 1.05 * np.abs(sample @ random_rotation).sum()
    )


@pytest.mark.parametrize("length", [8, 64, 200])
def test_recall_against_brute_force_over_several_shards_and_blocks(spark, length):
    vectors = np.random.default_rng(length).standard_normal((3000, length))
    embeddings_df = make_embeddings_df(spark, vectors)
    exact_scores = cosine_similarities(vectors) - 3 * np.eye(3000)
    options = {
        "values_per_shard": 1000 * length,
        "queries_per_block": 80,
        "sample_size": 500,
    }
    actual = collect_tuples(
        nearest_neighbours(
            embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, **options
        )
    )
    assert [row[:2] for row in actual] == list(product(range(0, 3000, 20), range(1, 6)))
    assert [score for *_, score in actual] == pytest.approx(
        [exact_scores[query, hit] for query, _, hit, _ in actual], abs=1e-12
    )
    assert (
        np.mean(
            [hit in np.argsort(-exact_scores[query])[:5] for query, _, hit, _ in actual]
        )
        >= 0.9
    )


def test_search_handles_ties_duplicates_and_invalid_vectors(spark):
    vectors = [
        [1.0, 0.0],
        [2e300, 0.0],
        [4e-320, 0.0],
        [-1.0, 0.0],
        [-1.0, 0.0],
        [1.0, 0.0],
        *INVALID_VECTORS,
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, vectors, [0, 2, 1, 3, 3, None, *range(10, 17)]),
        "id",
        "vector",
        "rank",
        "score",
    )
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id NOT IN (1, 2) OR vec_id IS NULL"), embeddings_df
    )
    assert collect_tuples(neighbours_df) == [
        (0, 1, 1, 1),
        (0, 2, 2, 1),
        (0, 3, 3, -1),
        (3, 1, 0, -1),
        (3, 2, 1, -1),
        (3, 3, 2, -1),
    ]


def test_list_decoding_matches_brute_force(monkeypatch):
    monkeypatch.setattr(cap_filters, "MOST_BLOCK_WORDS", 100)
    rng = np.random.default_rng(2)
    code = ProductCode.random(64, 300_000, rng)
    vectors = l2_normalize(rng.standard_normal((30, 64)))
    first, second, third = vectors @ code.blocks
    inner_products = (
        first[:, :, None, None] + second[:, None, :, None] + third[:, None, None, :]
    ).reshape(30, -1)
    expected = sorted(zip(*np.nonzero(inner_products >= code.height)))
    assert expected and sorted(zip(*code.decode(vectors))) == expected


@pytest.mark.parametrize("total", [1000, 10**9])
def test_pairs_at_similarity_threshold_share_a_filter(total):
    left, orthogonal = np.linalg.qr(
        np.random.default_rng(3).standard_normal((1000, 48, 2))
    )[0].transpose(2, 0, 1)
    right = 0.9 * left + np.sqrt(0.19) * orthogonal
    matched_pairs = set()
    for code in sample_product_codes(48, total, 0.9, miss=0.001):
        matched_pairs |= {
            row
            for row, _ in set(zip(*code.decode(left))) & set(zip(*code.decode(right)))
        }
    assert len(matched_pairs) >= 995


def test_degrees_and_connected_components_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((150, 64))
    dense_cluster = centres[0] + 0.1 * rng.standard_normal((150, 64))
    near_threshold = centres[1:80] + 0.47 * rng.standard_normal((79, 64))
    chain = [
        np.cos(0.4 * step) * np.eye(64)[0] + np.sin(0.4 * step) * np.eye(64)[1]
        for step in range(8)
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                centres,
                dense_cluster,
                near_threshold,
                chain,
                dense_cluster[:5],
                [centres[99]] * 40,
            ]
        )
    )
    adjacency = (cosine_similarities(vectors) >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    ids = np.arange(len(vectors))
    component_ids = label_components(adjacency)
    groups_df = group_similar_vectors(make_embeddings_df(spark, vectors), tile_size=40)
    assert collect_tuples(groups_df) == list(
        zip(ids, adjacency.sum(axis=1), component_ids, ids == component_ids)
    )


def test_grouping_handles_duplicates_and_invalid_vectors(spark):
    vectors = [[1.0, 0.0], [1.0, 0.0], [5.0, 0.1], [0.0, 1.0], *INVALID_VECTORS]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, vectors, [1, 1, None, 2, *range(10, 17)]),
        "node",
        "kept",
        "n_links",
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (2, *range(10, 17))]
    assert collect_tuples(group_similar_vectors(embeddings_df)) == [
        (1, 2, 1, True),
        (1, 2, 1, True),
        *singletons,
        (None, 2, 1, False),
    ]


def test_search_handles_mixed_dimensions(spark):
    embeddings_df = make_embeddings_df(spark, MIXED_LENGTHS)
    actual = collect_tuples(
        nearest_neighbours(embeddings_df, embeddings_df, count=1), "query_id", "vec_id"
    )
    assert actual == [(0, 1), (1, 0), (2, 1), (3, 2), (4, 5), (5, 4), (6, 4)]


def test_grouping_handles_mixed_dimensions(spark):
    actual = collect_tuples(
        group_similar_vectors(make_embeddings_df(spark, MIXED_LENGTHS))
    )
    degrees = [1, 1, 0, 0, 2, 2, 2, 0]
    component_ids = [0, 0, 2, 3, 4, 4, 4, 7]
    assert actual == [
        (
            vec_id,
            degrees[vec_id],
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(8)
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    assert (
        nearest_neighbours(make_embeddings_df(spark, [[1.0]]), empty_df).collect() == []
    )
    assert group_similar_vectors(empty_df).collect() == []
