from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from chartloom.cli import main
from chartloom.llm import jobs, tokens
from chartloom.llm.links import compute_spanning_edges
from chartloom.llm.postings import PostingLists
from chartloom.llm.sampling import count_labels, sample_balanced
from chartloom.llm.tokens import CachedWordEncoder, find_word_starts
from chartloom.plans.registry import discover_jobs
from tests.llm.plain import label_components
from tests.support import collect_tuples


def test_hot_key_is_split_into_tiles_that_cover_each_pair_once(spark):
    df = spark.range(300).selectExpr(
        "if(id < 100, -1, id div 2) AS key", "id AS node", "id AS entry"
    )
    index = PostingLists(df, tile_size=10)
    pair_counts = Counter()
    for left, right, same_tile in index.meet_within_keys().collect():
        assert len(left) < 25
        pair_counts.update(
            (min(a, b), max(a, b))
            for a in left
            for b in right
            if a < b or not same_tile
        )
    assert pair_counts == Counter(
        [*combinations(range(100), 2), *((n, n + 1) for n in range(100, 300, 2))]
    )


def test_spanning_edges_point_to_min_node_in_component():
    adjacency = np.random.default_rng(0).random((200, 200)) < 0.003
    adjacency |= adjacency.T | np.eye(200, dtype=bool)
    assert np.array_equal(
        compute_spanning_edges(*np.nonzero(adjacency))[1], label_components(adjacency)
    )


def test_samples_are_bounded_keep_rare_labels_and_are_independent_of_partitioning(
    spark,
):
    df = spark.range(9000).selectExpr(
        "least(id, 6000) AS value", "if(id < 3, 'rare', 'common') AS label"
    )
    sample_a, sample_b = (
        collect_tuples(
            sample_balanced(df.repartition(n), "value", count_labels(df), 100)
        )
        for n in (1, 5)
    )
    assert sample_a == sample_b and Counter(label for _, label in set(sample_a)) == {
        "rare": 3,
        "common": 50,
    }


def test_cached_encoder_encodes_each_word_once_until_cache_is_full(monkeypatch):
    cache_misses = []

    def encode_uppercase(words):
        cache_misses.extend(words)
        return pa.array([word.upper().encode() for word in words], pa.large_binary())

    encoder = CachedWordEncoder(encode_uppercase)
    assert encoder(pa.array(["skipped", "a b b", "", "c b"])[1:]).to_pylist() == [
        b"A B B",
        b"",
        b"C B",
    ]
    assert encoder(pa.array(["c d b"])).to_pylist() == [b"C D B"] and cache_misses == [
        "a",
        " b",
        "c",
        " d",
    ]
    monkeypatch.setattr(tokens, "MEMO_BYTES", 1)
    assert encoder(pa.array(["a b"])).to_pylist() == [b"A B"] and cache_misses[4:] == [
        "a",
        " b",
    ]


def test_find_word_starts_handles_any_script_and_preserves_whitespace_runs():
    words = ["один", " два", "\n三", " end", ".", "\r\n   x　\ny", "?!"]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    assert [
        part.tobytes().decode() for part in np.split(data, find_word_starts(data))
    ] == words


def test_jobs_run_from_cli(spark, sample_dir, tmp_path):
    main(
        [
            "chat_windows",
            sample_dir,
            "--budget",
            "200",
            "--save",
            str(tmp_path / "windows"),
        ],
        spark,
        discover_jobs(jobs),
    )
    windows = spark.read.parquet(str(tmp_path / "windows")).collect()
    assert windows and all(
        window.over_budget == (window.n_tokens > 200) for window in windows
    )
