"""Tests that compare the skew-safe helpers with plain Python reference implementations on random rows."""

from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartloom.toolkit import scratch, skew
from chartloom.toolkit.components import connected_components
from chartloom.toolkit.files import Location
from chartloom.toolkit.ordering import (
    with_preceding_aggregates,
    sort_into_slices,
    sort_with_salt,
    with_global_position,
)
from tests.support import setting, collect_tuples

HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)
KEYS = st.sampled_from(["hot", "hot", "hot", None, None, "a", "b", ""])


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(KEYS, st.none() | st.integers(-9, 9)), min_size=15, max_size=60)
)
def test_preceding_aggregates_match_python_reference(spark, pairs):
    df = spark.createDataFrame(
        [(*pair, position) for position, pair in enumerate(pairs)],
        "key string, n int, place int",
    )
    with setting(spark, skew.HOT_KEY_SETTING, 4):
        result = with_preceding_aggregates(
            df, ["key"], [F.desc("place")], sums={"total": "n"}, minimums={"least": "n"}
        )
    expected = []
    for position, (key, _) in enumerate(pairs):
        preceding_values = [
            n
            for other_key, n in pairs[position + 1 :]
            if other_key == key and n is not None
        ]
        expected.append(
            (position, sum(preceding_values), min(preceding_values, default=None))
        )
    assert collect_tuples(result, "place", "total", "least") == expected


def test_salted_sort_distributes_ties_across_partitions(spark):
    df = spark.range(8000, numPartitions=8).selectExpr("least(id, 5) AS key")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        partitions = sort_with_salt(df, "key").rdd.glom().collect()
    assert [row.key for partition in partitions for row in partition] == [
        0,
        1,
        2,
        3,
        4,
    ] + [5] * 7995
    assert max(map(len, partitions)) < 2000


def test_global_positions_are_contiguous(spark):
    ranked_df = with_global_position(spark.range(500), [F.desc("id")])
    assert collect_tuples(ranked_df, "id", "position") == [
        (n, 499 - n) for n in range(500)
    ]


def test_duplicate_rows_are_distributed_across_slices(spark):
    duplicates_df = spark.range(8000).selectExpr("'same' AS key")
    positions = collect_tuples(
        sort_into_slices(duplicates_df, ["key"]), "_place", "_slice"
    )
    slice_sizes = [
        len(list(rows)) for _, rows in groupby(positions, key=lambda row: row[1])
    ]
    assert (
        len(slice_sizes) == 8 and max(slice_sizes) < 2000 and sum(slice_sizes) == 8000
    )


@pytest.mark.parametrize("listed_keys", [10, 1])
def test_hot_keys_are_split_by_filter_or_join(
    spark, many_hot_keys, monkeypatch, listed_keys
):
    monkeypatch.setattr(skew, "MAX_COLLECTED_ROWS", listed_keys)
    df = spark.createDataFrame(
        [("a",)] * 4 + [(None,)] * 5 + [("b",)] * 3, "key string"
    )
    regular_df, hot_df = skew.split_hot_keys(df, ["key"])
    assert collect_tuples(regular_df) == [("b",)] * 3
    assert collect_tuples(hot_df) == [("a",)] * 4 + [(None,)] * 5


def test_tiled_join_matches_inner_join_and_balances_partitions(spark):
    left_df = spark.range(12).selectExpr(
        "if(id < 10, 'hot', string(id)) AS key", "id AS a"
    )
    right_df = spark.range(1001).selectExpr(
        "if(id < 1000, 'hot', '10') AS key", "id AS b"
    )
    joined_df = skew.tiled_join(left_df, right_df, ["key"])
    assert collect_tuples(joined_df) == collect_tuples(left_df.join(right_df, "key"))
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 4000
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most"):
        skew.collect_bounded(spark.range(skew.MAX_COLLECTED_ROWS + 1), "numbers")


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=20, max_size=40
    )
)
def test_connected_components_match_python_reference(spark, edges):
    groups = []
    for edge in ({a, b} for a, b in edges if a != b):
        groups = [group for group in groups if not group & edge] + [
            edge.union(*(g for g in groups if g & edge))
        ]
    result = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_tuples(result) == sorted(
        (node, min(group)) for group in groups for node in group
    )


def test_long_chain_forms_single_component(spark):
    nodes = list(accumulate(range(299), lambda node, _: (node + 127) % 300, initial=0))
    result = connected_components(
        spark.createDataFrame(list(zip(nodes, nodes[1:])), "a int, b int")
    )
    assert collect_tuples(result) == [(node, 0) for node in range(300)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_working_scope_deletes_only_tables_created_inside_it(spark):
    outer_df = scratch.materialize(spark.range(3), "numbers")
    with scratch.working_scope():
        scoped_files = scratch.materialize(outer_df, "numbers").inputFiles()
    assert outer_df.count() == 3
    assert not any(Location(spark, path).exists() for path in scoped_files)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.chartloom.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_shared_folder(spark)
