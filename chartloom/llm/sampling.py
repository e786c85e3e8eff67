"""Deterministic, size-bounded training samples that depend only on row content, not on order or partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.toolkit.ordering import top_n_per_key
from chartloom.toolkit.skew import collect_bounded

# Rows are presampled to this multiple of the target size, to allow for sampling variance and duplicates.
OVERSAMPLING_FACTOR = 2


def uniform_hash(*columns: str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def count_labels(df: DataFrame) -> dict:
    """Return the row count for each non-null `label`."""
    return dict(
        sorted(
            collect_bounded(
                df.dropna(subset="label").groupBy("label").count(), "labels"
            )
        )
    )


def sample_balanced(
    df: DataFrame, column: str, counts: dict, sample_size: int
) -> DataFrame:
    """Sample distinct non-null (`column`, `label`) pairs, up to an equal share of `sample_size` per label in `counts`."""
    pairs = df.select(column, "label").dropna()
    if not counts:
        return pairs.limit(0)
    quota = max(sample_size // len(counts), 1)
    fractions = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit([OVERSAMPLING_FACTOR * quota / count for count in counts.values()]),
    )
    presampled = pairs.filter(
        uniform_hash(column) < fractions[F.col("label")]
    ).distinct()
    return top_n_per_key(
        presampled, ["label"], [uniform_hash(column), column], quota, "place"
    ).drop("place")
