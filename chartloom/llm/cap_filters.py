"""Near-duplicate detection for embeddings using spherical-cap filters (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their inner product exceeds the cap height. Similar vectors are
likely to share a filter. The directions are codewords of random product codes, so the few filters that a vector passes
can be enumerated without scanning the millions of others.

Each vector passes dozens of filters, so only a compact sketch is shuffled to each one. The join on filters produces
candidate cell pairs, and the full vectors are shuffled only to verify those candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import acos, ceil, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.blocks import slice_by_size
from chartloom.llm.columns import with_struct_fields
from chartloom.llm.links import compute_spanning_edges, with_component_min
from chartloom.llm.postings import PostingLists, iter_entry_pairs
from chartloom.llm.vectors import (
    count_by_length,
    to_normalized_matrix,
    sanitize_vectors,
)
from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import lookup_join, get_shuffle_partitions

# Shorter vectors are embedded in a space of this dimension, in which small caps still overlap.
MIN_DIMENSION = 64
MOST_BLOCK_WORDS = 1024
# Expected number of unrelated vectors that a vector collides with per filter and per cell, respectively.
FILTER_LOAD_FACTOR = 4.0
CELL_LOAD_FACTOR = 0.1
TRIAL_PAIRS = 2000
TRIAL_COLLISIONS = 400
SKETCH_FIELDS = tuple(f"sketch_{word}" for word in range(4))
SKETCH_BITS = 64 * len(SKETCH_FIELDS)
VECTORS_PER_STEP = 512
VALUES_PER_STEP = 1 << 20
TILE_SIZE = 256


@dataclass(frozen=True)
class ProductCode:
    """Filter directions formed by summing one codeword per block. The blocks lie in orthogonal random subspaces."""

    blocks: np.ndarray
    height: float

    @classmethod
    def random(
        cls, length: int, min_filters: float, rng: np.random.Generator
    ) -> "ProductCode":
        """Sample a code with at least `min_filters` filters, of which a vector passes one on average."""
        n_blocks = max(ceil(log(min_filters, MOST_BLOCK_WORDS)), 2)
        n_codewords = ceil(min_filters ** (1 / n_blocks))
        block_dim = ceil(max(length, MIN_DIMENSION) / n_blocks)
        codewords = rng.standard_normal((n_blocks, block_dim, n_codewords))
        codewords /= np.linalg.norm(codewords, axis=1, keepdims=True) * np.sqrt(
            n_blocks
        )
        rotation = np.linalg.qr(rng.standard_normal((n_blocks * block_dim, length)))[0]
        blocks = (
            rotation.reshape(n_blocks, block_dim, length).transpose(0, 2, 1) @ codewords
        )
        return cls(blocks, _cap_height(n_blocks * block_dim, 1 / n_codewords**n_blocks))

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each (row, filter) where a unit vector reaches the cap height, pruning partial sums that cannot."""
        products = vectors @ self.blocks
        block_max = products.max(axis=2)
        remaining_bounds = block_max.sum(axis=0) - np.cumsum(block_max, axis=0)
        rows = np.arange(len(vectors))
        filters = np.zeros(len(vectors), np.int64)
        sums = np.zeros(len(vectors))
        for block, bound in zip(products, remaining_bounds):
            viable, codewords = np.nonzero(
                block[rows] >= (self.height - sums - bound[rows])[:, None]
            )
            rows = rows[viable]
            filters = filters[viable] * block.shape[1] + codewords
            sums = sums[viable] + block[rows, codewords]
        return rows, filters

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest filter for each vector, whether or not the vector passes it."""
        n_blocks, _, n_codewords = self.blocks.shape
        return np.ravel_multi_index(
            (vectors @ self.blocks).argmax(axis=2), (n_codewords,) * n_blocks
        )


def _cap_height(dimension: int, share: float) -> float:
    """Return the height of the cap that covers the fraction `share` of the unit sphere."""
    heights = np.linspace(1, -1, 200_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(heights[np.searchsorted(cumulative_area, share * cumulative_area[-1])])


def _estimate_collision_probability(
    dimension: int, min_filters: float, threshold: float, rng: np.random.Generator
) -> float:
    """Conservatively estimate the probability that a pair at the threshold shares a filter in a single code.

    The codes are randomly rotated, so the probability measured on random pairs holds for any pair at that angle.
    """
    collisions = trials = 0
    while collisions < TRIAL_COLLISIONS:
        left, orthogonal = np.linalg.qr(
            rng.standard_normal((TRIAL_PAIRS, dimension, 2))
        )[0].transpose(2, 0, 1)
        right = threshold * left + sqrt(1 - threshold**2) * orthogonal
        code = ProductCode.random(dimension, min_filters, rng)
        collisions += len(
            {
                row
                for row, _ in set(zip(*code.decode(left)))
                & set(zip(*code.decode(right)))
            }
        )
        trials += TRIAL_PAIRS
    return (collisions - 2 * sqrt(collisions)) / trials


def sample_product_codes(
    length: int, total: int, threshold: float, miss: float
) -> list[ProductCode]:
    """Sample enough codes for `total` vectors to reach a false negative rate of `miss` at exactly the threshold."""
    rng = np.random.default_rng(0)
    min_filters = max(total, 1000) / FILTER_LOAD_FACTOR
    collision_prob = _estimate_collision_probability(
        max(length, MIN_DIMENSION), min_filters, threshold, rng
    )
    return [
        ProductCode.random(length, min_filters, rng)
        for _ in range(ceil(log(miss) / log(1 - collision_prob)))
    ]


def _compute_signature(
    vector: str, length: int, total: int, codes: list[ProductCode]
) -> Column:
    """Compute a vector's `filters` across all codes, its `cell` (nearest filter in a finer code) and its sketch.

    Each sketch bit records which side of a random hyperplane the vector lies on.
    """
    rng = np.random.default_rng(1)
    hyperplanes = rng.standard_normal((length, SKETCH_BITS))
    cell_code = ProductCode.random(length, max(total, 1000) / CELL_LOAD_FACTOR, rng)

    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for offset in range(0, len(batch), VECTORS_PER_STEP):
                vectors = to_normalized_matrix(
                    batch[offset : offset + VECTORS_PER_STEP]
                )
                matches = [code.decode(vectors) for code in codes]
                rows = np.concatenate([rows for rows, _ in matches])
                filters = np.concatenate(
                    [
                        ids * len(codes) + code_idx
                        for code_idx, (_, ids) in enumerate(matches)
                    ]
                )
                order = np.argsort(rows, kind="stable")
                lists = pa.ListArray.from_arrays(
                    np.searchsorted(rows[order], range(len(vectors) + 1)),
                    filters[order],
                )
                sketches = np.packbits(vectors @ hyperplanes > 0, axis=1).view(np.int64)
                columns = [lists, cell_code.nearest(vectors), *sketches.T]
                yield pa.StructArray.from_arrays(
                    columns, ["filters", "cell", *SKETCH_FIELDS]
                )

    bigint_fields = ", ".join(f"{name} bigint" for name in ("cell", *SKETCH_FIELDS))
    return F.arrow_udf(compute_signatures, f"filters array<bigint>, {bigint_fields}")(
        vector
    )


def _find_candidate_cell_pairs(
    nodes: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return the cell pairs (`key`, `wanted`) that contain two vectors with a shared filter and similar sketches."""
    # A pair at the threshold exceeds this Hamming distance with a probability below one in a million.
    mean_distance = SKETCH_BITS * acos(threshold) / pi
    max_distance = (
        mean_distance + 5 * sqrt(mean_distance * (1 - mean_distance / SKETCH_BITS)) + 2
    )

    def filter_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.array(batch[side].flatten().flatten()) for side in ("own", "others")
            )
            for left_idx, right_idx in iter_entry_pairs(batch["own"], batch["others"]):
                diffs = (
                    lhs[left_idx] ^ rhs[right_idx]
                    for lhs, rhs in zip(left[2:], right[2:])
                )
                similar = (
                    sum(
                        np.bitwise_count(diff.view(np.uint64)).astype(np.int16)
                        for diff in diffs
                    )
                    <= max_distance
                )
                similar &= left[0][left_idx] != right[0][right_idx]
                cells = left[1][left_idx[similar]], right[1][right_idx[similar]]
                pairs = pa.table(
                    {"key": np.minimum(*cells), "wanted": np.maximum(*cells)}
                )
                yield from pairs.group_by(
                    pairs.column_names, use_threads=False
                ).aggregate([]).to_batches()

    entry = F.struct("node", "cell", *SKETCH_FIELDS).alias("entry")
    index = PostingLists(
        nodes.select(F.explode("filters").alias("key"), "node", entry),
        tile_size,
        least=2,
    )
    return materialize(
        index.meet_within_keys()
        .mapInArrow(filter_by_sketch, "key bigint, wanted bigint")
        .distinct(),
        "cells",
    )


def _iter_members(
    posting_lists: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the node ids, copy counts and unit vectors of each posting list."""
    nodes, copies, vectors = posting_lists.flatten().flatten()
    columns = nodes.to_numpy(), copies.to_numpy(), to_normalized_matrix(vectors)
    for start, end in pairwise([0, *np.cumsum(posting_lists.value_lengths())]):
        yield tuple(column[start:end] for column in columns)


def _compute_edges(
    left: tuple, right: tuple, is_self_join: bool, threshold: float
) -> np.ndarray:
    """Return (node, root, links) rows that count the similar pairs between two lists and preserve connectivity."""
    (left_nodes, left_copies, left_vectors), (
        right_nodes,
        right_copies,
        right_vectors,
    ) = (left, right)
    similar = left_vectors @ right_vectors.T >= threshold
    left_idx, right_idx = np.nonzero(
        similar & (left_nodes[:, None] < right_nodes) if is_self_join else similar
    )
    nodes, roots = compute_spanning_edges(left_nodes[left_idx], right_nodes[right_idx])
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(
        link_counts,
        np.searchsorted(nodes, left_nodes[left_idx]),
        right_copies[right_idx],
    )
    np.add.at(
        link_counts,
        np.searchsorted(nodes, right_nodes[right_idx]),
        left_copies[left_idx],
    )
    return np.column_stack([nodes, roots, link_counts])


def _verify_candidates(
    nodes: DataFrame,
    candidates: DataFrame,
    length: int,
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Compare the vectors of the candidate cells. Each vector has one cell, so no pair is counted twice."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(
                batch[side].value_lengths().to_numpy() for side in ("own", "others")
            )
            for chunk in slice_by_size(sizes * length, VALUES_PER_STEP):
                left, right, is_self_join = batch[chunk].columns
                list_pairs = zip(
                    _iter_members(left), _iter_members(right), is_self_join.to_pylist()
                )
                edges = np.vstack(
                    [_compute_edges(*pair, threshold) for pair in list_pairs]
                )
                yield pa.record_batch(list(edges.T), ["node", "root", "links"])

    entries = nodes.select(
        F.col("cell").alias("key"),
        "node",
        F.struct("node", "copies", "vector").alias("entry"),
    )
    candidate_keys = candidates.selectExpr(
        "explode(array(key, wanted)) AS key"
    ).distinct()
    cell_index = PostingLists(
        lookup_join(entries, candidate_keys, ["key"], "left_semi"), tile_size
    )
    paired_lists = cell_index.meet(cell_index.lists.join(candidates, "key"))
    return materialize(
        paired_lists.mapInArrow(verify, "node bigint, root bigint, links bigint"),
        "vector-links",
    )


def _group_vectors_of_length(
    vectors: DataFrame,
    length: int,
    total: int,
    threshold: float,
    miss: float,
    tile_size: int,
) -> DataFrame:
    """Group the `total` vectors of the given `length` into connected components by similarity."""
    digest = F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    vectors = vectors.filter(F.size("vector") == length).withColumn("digest", digest)

    deduplicated = vectors.groupBy("digest", "vector").agg(F.count("*").alias("copies"))
    # Decoding is expensive relative to the data size, so repartition explicitly to stop AQE coalescing partitions.
    repartitioned = deduplicated.repartition(get_shuffle_partitions(vectors), "digest")
    decoded = with_struct_fields(
        repartitioned,
        _compute_signature(
            "vector",
            length,
            total,
            sample_product_codes(length, total, threshold, miss),
        ),
    )
    nodes = materialize(
        decoded.withColumn("node", F.monotonically_increasing_id()), "filtered-vectors"
    )
    edges = _verify_candidates(
        nodes,
        _find_candidate_cell_pairs(nodes, threshold, tile_size),
        length,
        threshold,
        tile_size,
    )

    link_counts = nodes.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    link_counts = link_counts.selectExpr(
        "digest", "node", "copies - 1 + nvl(links, 0) AS n_links"
    )
    id_to_node = lookup_join(
        vectors.select("id", "digest"), link_counts, ["digest"]
    ).drop("digest")
    components = with_component_min(
        id_to_node, edges.select("node", "root"), "id", "least"
    )
    return components.selectExpr(
        "id AS vec_id", "n_links", "least AS component_id", "id <=> least AS kept"
    )


def group_similar_vectors(
    df: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector: str = "embedding",
    miss: float = 0.001,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group near-duplicate vectors, returning `vec_id`, `n_links`, `component_id` and `kept` for every row.

    `n_links` counts links to other rows, `component_id` is the minimum id in the connected component, and `kept` marks
    rows with that id. Rows are linked only if their double-precision cosine similarity is at least `threshold`. The
    false negative rate is `miss` at the threshold and much lower above it. Identical vectors are compared once and
    always linked, so duplicate rows link to each other.

    Cosine similarity requires equal lengths, so each length is processed separately. Vectors that are null, zero,
    non-finite or contain a null are never linked. A null id is a component's minimum only if it has no other ids.
    Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss < 1):
        raise ValueError(
            "The threshold and the chance to miss must lie between 0 and 1."
        )
    vectors = sanitize_vectors(df, id_column, vector)
    totals = {
        length: total for length, total in count_by_length(vectors).items() if total > 1
    }
    singletons = vectors.filter(F.isnull("vector") | ~F.size("vector").isin(*totals))
    unlinked = singletons.selectExpr(
        "id AS vec_id", "bigint(0) AS n_links", "id AS component_id", "true AS kept"
    )
    groups = (
        _group_vectors_of_length(vectors, length, total, threshold, miss, tile_size)
        for length, total in totals.items()
    )
    return reduce(DataFrame.union, groups, unlinked)
