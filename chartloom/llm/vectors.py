"""Validate and normalize embeddings for cosine similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sanitize_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Select `id` and `vector`, replacing zero vectors and those with null or non-finite components with null."""
    is_float32 = df.select(vector_column).dtypes[0][1] == "array<float>"
    values = (
        F.col(vector_column)
        if is_float32
        else F.col(vector_column).cast("array<double>")
    )
    # NaN sorts above infinity, so the extremes detect both. Null elements make array_contains return null on a miss.
    max_abs = F.greatest(F.array_max(values), -F.array_min(values))
    infinity = F.expr("float('Infinity')")
    is_valid = (
        (max_abs > 0) & (max_abs < infinity) & ~F.array_contains(values, infinity)
    )
    return df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.when(is_valid, values).alias("vector"),
    )


def count_by_length(vectors: DataFrame) -> dict[int, int]:
    """Count non-null vectors by length, shortest first."""
    length_counts = (
        vectors.dropna(subset="vector")
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    return dict(sorted(length_counts.collect()))


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert valid, equal-length vectors to a float64 matrix with L2-normalized rows."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = list_array.flatten().to_numpy().astype(float).reshape(len(list_array), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
