"""Range-join requests to the batches they cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.ranges import parse_range
from chartloom.toolkit.skew import lookup_join, get_shuffle_partitions, split_hot_keys

BATCH_KEYS = ["patient_id", "batch_number"]

# A high estimate of how many requests cover one batch, i.e. the join fan-out of each load of that batch.
REQUESTS_PER_BATCH = 200

# Each bin holds 2**shift batch numbers. A range uses the smallest bin size that gives at most about 2**SPAN_BITS bins.
MIN_SHIFT = 3
SHIFT_STEP = 4
SPAN_BITS = 8


def split_hot_batches(loads: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split off the loads of hot batches, which were loaded too often to join pairwise with their requests."""
    return split_hot_keys(loads, BATCH_KEYS, weight=REQUESTS_PER_BATCH)


def join_by_batch_range(
    requests: DataFrame, batches: DataFrame, repartition: bool = False
) -> DataFrame:
    """Join each request to its patient's rows in `batches` whose batch_number falls within its batch_group_range.

    Joining on the patient alone would compare every request of a long chart with every batch in a single task, so
    batch numbers are binned and the bin (`cell`) is added to the join key. Wide ranges use larger bins, and a batch is
    replicated only for the bin sizes that its patient's requests use. `repartition` spreads the bins across all shuffle
    partitions, for inputs so small that Spark would coalesce their partitions despite a large join fan-out.
    """
    excess_bits = f"greatest(length(bin(high - low)) - {MIN_SHIFT + SPAN_BITS}, 0)"
    ranges = (
        requests.withColumns(parse_range("batch_group_range"))
        .filter("low <= high")
        .withColumn(
            "shift",
            F.expr(
                f"int({MIN_SHIFT} + {SHIFT_STEP} * ceil({excess_bits} / {SHIFT_STEP}))"
            ),
        )
    )
    coarse_shifts = (
        ranges.filter(f"shift > {MIN_SHIFT}")
        .groupBy("patient_id")
        .agg(F.collect_set("shift").alias("shifts"))
    )
    binned_batches = (
        lookup_join(batches, coarse_shifts, ["patient_id"])
        .withColumn(
            "shift",
            F.expr(f"explode(array_append(coalesce(shifts, array()), {MIN_SHIFT}))"),
        )
        .withColumn("cell", F.expr("shiftright(batch_number, shift)"))
    )
    binned_requests = ranges.withColumn(
        "cell",
        F.expr("explode(sequence(shiftright(low, shift), shiftright(high, shift)))"),
    )
    join_keys = ["patient_id", "shift", "cell"]
    if repartition:
        binned_requests, binned_batches = (
            df.repartition(get_shuffle_partitions(df), *join_keys)
            for df in (binned_requests, binned_batches)
        )
    joined = binned_requests.join(binned_batches, join_keys).filter(
        "batch_number BETWEEN low AND high"
    )
    return joined.drop("low", "high", "shift", "shifts", "cell")
