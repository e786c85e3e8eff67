"""Hot key detection and joins that spread skewed keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chartloom.toolkit.scratch import is_single_machine, materialize

# Session setting: a key with more rows than this threshold is spread across multiple tasks.
HOT_KEY_SETTING = "spark.chartloom.hotKeyRows"
HOT_KEY_ROWS = 10_000

SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
MAX_COLLECTED_ROWS = 10_000
PARTNERS_PER_TILE = 32


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, defaulting to one per core in local mode."""
    spark = df.sparkSession
    if spark.conf.get(SHUFFLE_SETTING, None) is None and is_single_machine(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_SETTING))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle. Larger inputs are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def collect_bounded(df: DataFrame, description: str) -> list[Row]:
    """Collect a result that should be small, raising instead of truncating if it exceeds `MAX_COLLECTED_ROWS`."""
    rows = df.take(MAX_COLLECTED_ROWS + 1)
    if len(rows) > MAX_COLLECTED_ROWS:
        raise ValueError(f"Expected at most {MAX_COLLECTED_ROWS} {description}.")
    return rows


def _null_safe_isin(column: str, values: set) -> Column:
    """Build an `isin` predicate that never evaluates to null and can be pushed down to a scan."""
    non_null_match = F.col(column).isNotNull() & F.col(column).isin(
        sorted(values - {None})
    )
    return non_null_match | F.col(column).isNull() if None in values else non_null_match


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: int = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows with regular keys and rows with hot keys. The latter is None if no key is hot.

    Each row counts as `weight` rows. Keys are counted eagerly, reading only the key columns, so `df` should be cheap
    to recompute, like a scan. A small set of hot keys becomes a pushed-down filter; a large one uses a join.
    """
    threshold = int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        df.groupBy(*keys)
        .count()
        .filter(f"count * {weight} > {threshold}")
        .drop("count")
    )
    collected_keys = hot_keys.select(keys[0], key_hash).take(MAX_COLLECTED_ROWS + 1)
    if not collected_keys:
        return df, None
    if len(collected_keys) > MAX_COLLECTED_ROWS:
        hot_keys = materialize(hot_keys, "hot-keys")
        return lookup_join(df, hot_keys, keys, "left_anti"), lookup_join(
            df, hot_keys, keys, "left_semi"
        )
    first_key_values, hot_hashes = zip(*collected_keys)
    is_hot = _null_safe_isin(keys[0], set(first_key_values))
    if len(keys) > 1:
        is_hot &= key_hash.isin(*hot_hashes)
    return df.filter(~is_hot), df.filter(is_hot)


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that a table that grows with the input is not broadcast in its next join.

    Spark initially plans joins from compressed file sizes and ignores rows added by an explode. Millions of narrow
    rows can therefore be estimated as a small table, which the driver would have to hold in memory.
    """
    return df.hint("merge")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup` table with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a hot key only if both sides are shuffled for the join itself. Null-safe
    join keys guarantee this, even when `lookup` was just grouped by the same columns.
    """
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a salted many-to-many inner join. The rows of `right` must be distinct.

    A many-to-many key can have a small input but a huge output, which AQE doesn't detect as skew. Its right rows are
    therefore hashed into tiles (salt buckets) and its left rows replicated per tile, so tiles can join in parallel.
    """
    tile_counts = right.groupBy(*keys).agg(
        F.expr(f"ceil(count(*) / {PARTNERS_PER_TILE}) AS _tiles")
    )
    tile_counts = with_shuffle_hint(materialize(tile_counts, "tile-counts"))
    salted = lookup_join(right, tile_counts, keys).withColumn(
        "_tile", F.pmod(F.xxhash64(*right.columns), F.col("_tiles"))
    )
    replicated = lookup_join(left, tile_counts, keys, "inner").withColumn(
        "_tile", F.expr("explode(sequence(0, _tiles - 1))")
    )
    join_keys = [*keys, "_tile"]
    return (
        replicated.repartition(get_shuffle_partitions(left), *join_keys)
        .join(with_shuffle_hint(salted), join_keys)
        .drop("_tile", "_tiles")
    )


def skewed_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left join in which `right` may have hot keys.

    AQE can't split the right side of a left join. Hot keys are guaranteed to match, so they use an inner join
    instead, against only the few left rows with those keys.
    """
    keys = list(keys)
    regular_right, hot_right = split_hot_keys(right.dropna(subset=keys), keys)
    if hot_right is None:
        return left.join(regular_right, keys, "left")
    left = materialize(left, "join-rows")
    hot_left = materialize(
        left.join(hot_right.select(*keys).distinct(), keys, "left_semi"),
        "hot-join-rows",
    )
    regular_left = left.join(hot_left.select(*keys), keys, "left_anti")
    return regular_left.join(regular_right, keys, "left").unionByName(
        hot_left.join(hot_right.repartition(get_shuffle_partitions(hot_right)), keys)
    )
