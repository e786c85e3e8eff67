"""Per-key running aggregates and ranks that avoid sorting a hot key in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import lookup_join, get_shuffle_partitions, split_hot_keys

Order = Sequence[Column | str]
Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based row number in `rank_col`.

    Spark also applies the limit before the shuffle, so each task sends at most `n` rows of a hot key.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {n}").withColumn(
        rank_col, F.expr(f"bigint({rank_col})")
    )


def _with_tiebreaker(rows: DataFrame) -> DataFrame:
    """Add a unique `_serial` column so that even large runs of duplicate rows can be range-partitioned.

    IDs are assigned in sorted order, so they are stable across task retries.
    """
    return rows.sortWithinPartitions(*rows.columns).withColumn(
        "_serial", F.monotonically_increasing_id()
    )


def sort_with_salt(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort like `orderBy`, but salt the sort key so that tied rows can go to different tasks.

    The salt is the source partition ID, so tied rows that must stay together have already fit in one task. It
    doesn't depend on the order in which a retried task reads its rows.
    """
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def sort_into_slices(rows: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition `rows` into sorted slices of similar size.

    `_slice` is the partition ID and `_place` is consecutive within each slice. Range boundaries are sampled, so the
    result is materialized to keep it consistent for all readers.
    """
    order_by = [*order_by, "_serial"]
    ordered = (
        _with_tiebreaker(rows)
        .repartitionByRange(get_shuffle_partitions(rows), *order_by)
        .sortWithinPartitions(*order_by)
    )
    indexed = ordered.withColumns(
        {"_slice": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    return materialize(indexed.drop("_serial"), "slices")


def join_slice_metadata(
    sliced: DataFrame, metadata: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join `metadata` (one row per key and slice) to the sliced rows, then repartition to one slice per task."""
    joined = lookup_join(
        sliced, materialize(metadata, "slice-facts"), [*keys, "_slice"]
    )
    return joined.repartitionById(get_shuffle_partitions(sliced), "_slice")


def _with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    sums: Mapping[str, str],
    minimums: Mapping[str, str],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: F.coalesce(F.sum(source).over(preceding_window), F.lit(0))
            for name, source in sums.items()
        }
        | {
            name: F.min(source).over(preceding_window)
            for name, source in minimums.items()
        }
    )


def _with_sliced_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    sums: Mapping[str, str],
    minimums: Mapping[str, str],
) -> DataFrame:
    """Aggregate preceding rows within each slice, then combine with the carry-over from the key's earlier slices."""
    sliced = sort_into_slices(rows, [*keys, *order_by])
    slice_keys = [*keys, "_slice"]
    slice_totals = sliced.groupBy(*slice_keys).agg(
        *(F.sum(source).alias(name) for name, source in sums.items()),
        *(F.min(source).alias(name) for name, source in minimums.items()),
    )
    carry_cols = {name: f"_carried_{name}" for name in (*sums, *minimums)}
    carry_over = _with_window_aggregates(
        slice_totals,
        keys,
        ["_slice"],
        {carry_cols[name]: name for name in sums},
        {carry_cols[name]: name for name in minimums},
    )
    joined = join_slice_metadata(
        sliced, carry_over.select(*slice_keys, *carry_cols.values()), keys
    )
    combined = _with_window_aggregates(
        joined, slice_keys, ["_place"], sums, minimums
    ).withColumns(
        {name: F.col(name) + F.col(carry_cols[name]) for name in sums}
        | {name: F.least(name, carry_cols[name]) for name in minimums}
    )
    return combined.drop("_slice", "_place", *carry_cols.values())


def _with_sliced_position(
    rows: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Compute `position` by adding an offset per key and slice to `_place`, which is consecutive within a slice."""
    sliced = sort_into_slices(rows, [*keys, *order_by])
    slice_keys = [*keys, "_slice"]
    slice_stats = sliced.groupBy(*slice_keys).agg(
        F.expr("count(*) AS _rows"), F.expr("min(_place) AS _first")
    )
    offsets = _with_window_aggregates(
        slice_stats, keys, ["_slice"], {"_before": "_rows"}, {}
    )
    joined = lookup_join(
        sliced,
        materialize(
            offsets.selectExpr(*slice_keys, "_before - _first AS _offset"), "offsets"
        ),
        slice_keys,
    )
    return joined.selectExpr(
        "* EXCEPT (_slice, _place, _offset)", "_place + _offset AS position"
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    *,
    sums: Mapping[str, str] | None = None,
    minimums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and minimums per key, excluding the current row.

    `sums` and `minimums` map output column names to source columns. Regular keys use a plain window; hot keys are
    range-partitioned into slices. `rows` is read more than once and should be a scan.
    """
    sums, minimums = sums or {}, minimums or {}
    regular_rows, hot_rows = split_hot_keys(rows, keys)
    result = _with_window_aggregates(regular_rows, keys, order_by, sums, minimums)
    return (
        result
        if hot_rows is None
        else result.unionByName(
            _with_sliced_aggregates(hot_rows, keys, order_by, sums, minimums)
        )
    )


def with_position(
    rows: DataFrame, keys: Sequence[str], order_by: Order, then: Transform = _identity
) -> DataFrame:
    """Add `position`, the 0-based row number within each key; otherwise like `with_preceding_aggregates`.

    `then` is applied to regular and hot keys before the union, so that it can reuse the window's shuffle.
    """
    regular_rows, hot_rows = split_hot_keys(rows, keys)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    result = then(regular_rows.withColumn("position", row_number.cast("bigint") - 1))
    return (
        result
        if hot_rows is None
        else result.unionByName(then(_with_sliced_position(hot_rows, keys, order_by)))
    )


def with_global_position(rows: DataFrame, order_by: Order) -> DataFrame:
    """Add `position`, the 0-based row number across all rows."""
    return _with_sliced_position(
        rows.withColumn("_all", F.lit(True)), ["_all"], order_by
    ).drop("_all")
