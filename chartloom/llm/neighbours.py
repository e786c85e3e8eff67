"""Approximate nearest neighbours by multi-index hashing (Norouzi et al., 2012) on learned binary codes.

Vectors are encoded as 64-bit codes using a rotation learned by iterative quantisation (Gong and Lazebnik, 2011). Each
16-bit substring of the codes is indexed. By the pigeonhole principle, probing small Hamming balls around a query's
substrings retrieves every code within a given radius. These candidates are then reranked by exact cosine similarity.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.blocks import concat_ranges
from chartloom.llm.sampling import OVERSAMPLING_FACTOR, uniform_hash
from chartloom.llm.vectors import (
    count_by_length,
    to_normalized_matrix,
    sanitize_vectors,
)
from chartloom.toolkit.ordering import top_n_per_key

BITS = 64
SUBSTRINGS = 4
SUBSTRING_BITS = BITS // SUBSTRINGS
ROTATION_STEPS = 20
VALUES_PER_SHARD = 1 << 21
QUERIES_PER_BLOCK = 4096
RESULT_SCHEMA = pa.schema(
    {
        "query": pa.int64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class BinaryCoder:
    """A binary encoder that projects onto the top principal components and applies a learned rotation."""

    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 0) -> "BinaryCoder":
        """Learn a rotation that minimises quantisation error. The sample isn't centred, as that distorts angles."""
        components = np.linalg.eigh(sample.T @ sample)[1][:, -BITS:]
        projected = sample @ components
        target = np.random.default_rng(seed).standard_normal((projected.shape[1], BITS))
        for _ in range(ROTATION_STEPS):
            u, _, vt = np.linalg.svd(target, full_matrices=False)
            target = projected.T @ np.sign(projected @ (u @ vt))
        return cls(components @ u @ vt)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return (
            np.packbits(vectors @ self.projection > 0, axis=1).view(np.uint64).ravel()
        )


class MultiIndex:
    """An index of binary codes with one hash table per substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        substrings = codes.view(np.uint16).reshape(-1, SUBSTRINGS).T
        self.rows = np.argsort(substrings, axis=1, kind="stable")
        self.sizes = np.array(
            [np.bincount(keys, minlength=1 << SUBSTRING_BITS) for keys in substrings]
        )
        self.starts = np.cumsum(self.sizes, axis=1) - self.sizes
        masks = np.arange(1 << SUBSTRING_BITS)
        self.spheres = [
            masks[np.bitwise_count(masks) == flips]
            for flips in range(SUBSTRING_BITS + 1)
        ]

    def rings(self, code: np.uint64):
        """Yield the indices of the rows at Hamming distance exactly 0, 1, 2 ... from `code`.

        Each step increases the search radius of one substring by one bit. Any code not yet seen is outside the radius
        on every substring, so its total distance exceeds the current radius.
        """
        query_substrings = np.array([code]).view(np.uint16)
        seen = np.zeros(len(self.codes), bool)
        candidates = np.zeros(0, int)
        distances = np.zeros(0, np.uint8)
        for radius in range(BITS + 1):
            flips, table = divmod(radius, SUBSTRINGS)
            buckets = self.spheres[flips] ^ query_substrings[table]
            rows = self.rows[table][
                concat_ranges(self.starts[table][buckets], self.sizes[table][buckets])
            ]
            rows = rows[~seen[rows]]
            seen[rows] = True
            candidates = np.append(candidates, rows)
            distances = np.append(distances, np.bitwise_count(self.codes[rows] ^ code))
            yield candidates[distances == radius]


def min_cosine_by_radius(recall: float) -> np.ndarray:
    """For each Hamming radius, return the minimum cosine at which two codes fall within it with probability `recall`.

    Assumes each bit differs with probability angle / pi, as it does for a random hyperplane.
    """
    flip_prob = np.linspace(0, 1, 2001)[:, None]
    flips = np.arange(BITS + 1)
    binomials = np.array([comb(BITS, count) for count in flips], float)
    cdf = np.cumsum(
        binomials * flip_prob**flips * (1 - flip_prob) ** (BITS - flips), axis=1
    )
    return np.cos(np.pi * np.where(cdf >= recall, flip_prob, 0).max(axis=0))


def _search_shard(
    queries: pa.Table,
    shard: pa.Table,
    coder: BinaryCoder,
    count: int,
    min_cosines: np.ndarray,
) -> pa.Table:
    """Find each query's top `count` rows in a shard, growing the radius until a closer row is unlikely to be missed."""
    if not len(queries) or not len(shard):
        return RESULT_SCHEMA.empty_table()
    ids = shard["id"].to_numpy()
    vectors = to_normalized_matrix(shard["vector"])
    query_vectors = to_normalized_matrix(queries["vector"])
    index = MultiIndex(coder.encode(vectors))
    results = []
    for i, (query_id, vector, code) in enumerate(
        zip(queries["id"].to_numpy(), query_vectors, coder.encode(query_vectors))
    ):
        top_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        for rows, min_cosine in zip(index.rings(code), min_cosines):
            rows = rows[ids[rows] != query_id]
            if len(rows):
                top_ids = np.append(top_ids, ids[rows])
                scores = np.append(scores, (vectors[rows] * vector).sum(axis=1))
                order = np.lexsort((top_ids, -scores))[:count]
                top_ids, scores = top_ids[order], scores[order]
            if len(top_ids) == count and scores[-1] >= min_cosine:
                break
        results.append((np.full(len(top_ids), i), top_ids, scores))
    indices, top_ids, scores = map(np.concatenate, zip(*results))
    return pa.table(
        [queries["query"].take(indices), queries["id"].take(indices), top_ids, scores],
        schema=RESULT_SCHEMA,
    )


def _fit_coder(df: DataFrame, dim: int, num_rows: int, sample_size: int) -> BinaryCoder:
    presampled = (
        df.select("vector")
        .filter(uniform_hash("vector") * num_rows < OVERSAMPLING_FACTOR * sample_size)
        .distinct()
    )
    sample = (
        presampled.orderBy(uniform_hash("vector"))
        .limit(sample_size)
        .toArrow()["vector"]
    )
    return BinaryCoder.fit(to_normalized_matrix(sample) if len(sample) else np.eye(dim))


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    count: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.95,
    sample_size: int = 4096,
    values_per_shard: int = VALUES_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's `count` approximate nearest neighbours, or all if fewer: (query_id, rank, vec_id, score).

    The score is the cosine similarity in double precision, ranks start at 1, and ties go to the smaller id. `recall` is
    the target probability of finding the farthest true neighbour; closer ones are more likely to be found. The rotation
    is fitted on at most `sample_size` candidates. All candidates are indexed in shards of bounded size, and each shard
    is searched with every block of queries.

    Cosine similarity requires equal dimensions, so each dimension is searched in a separate pass. Candidates with the
    same id as the query are skipped. Rows are dropped if their id is null, or their vector is null, zero, non-finite or
    contains a null. Duplicate rows count once. Other columns are ignored.
    """
    corpus_df, query_df = (
        sanitize_vectors(df, id_column, vector_column).dropna()
        for df in (candidates, queries)
    )
    corpus_counts = count_by_length(corpus_df)
    query_counts = count_by_length(query_df)
    min_cosines = min_cosine_by_radius(recall)
    empty_df = corpus_df.sparkSession.createDataFrame(RESULT_SCHEMA.empty_table())

    def replicate(
        df: DataFrame, key: str, num_buckets: int, replica_key: str, num_replicas: int
    ):
        """Hash distinct rows into `key` buckets, replicate them across `replica_key`, and group by both keys."""
        keyed = df.distinct().withColumn("query", F.xxhash64("id", "vector"))
        keyed = keyed.withColumn(key, F.pmod("query", F.lit(num_buckets)).cast("int"))
        return keyed.withColumn(
            replica_key, F.expr(f"explode(sequence(0, {num_replicas - 1}))")
        ).groupBy("shard", "block")

    def search_dimension(dim: int) -> DataFrame:
        dim_queries, dim_corpus = (
            df.filter(F.size("vector") == dim) for df in (query_df, corpus_df)
        )
        coder = _fit_coder(dim_corpus, dim, corpus_counts[dim], sample_size)
        shards = ceil(corpus_counts[dim] * dim / values_per_shard)
        blocks = ceil(query_counts[dim] / queries_per_block)

        def search(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(block, shard, coder, count, min_cosines)

        cogrouped = replicate(dim_queries, "block", blocks, "shard", shards).cogroup(
            replicate(dim_corpus, "shard", shards, "block", blocks)
        )
        return cogrouped.applyInArrow(search, empty_df.schema)

    matches = reduce(
        DataFrame.union,
        (search_dimension(dim) for dim in query_counts if dim in corpus_counts),
        empty_df,
    )
    ranked = top_n_per_key(
        matches, ["query_id", "query"], [F.desc("score"), "vec_id"], count, "rank"
    )
    return ranked.selectExpr("query_id", "int(rank) AS rank", "vec_id", "score")
