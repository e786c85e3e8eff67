"""Pack consecutive batches into groups that fit a token budget.

Each group boundary depends on all preceding batches, so packing is a sequential scan of the chart. Hot-key charts
are still scanned in parallel: each slice first computes a small transition table covering any remaining capacity
in the group carried over from the previous slice. These tables are then chained to resolve each slice's start state.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.ranges import format_range
from chartloom.functions.text import CHARS_PER_TOKEN, char_count
from chartloom.operators.batching import GROUP_KEY, chart_order
from chartloom.toolkit.ordering import sort_into_slices, join_slice_metadata
from chartloom.toolkit.shipping import register_module_by_value
from chartloom.toolkit.skew import split_hot_keys

register_module_by_value(__name__)

SLICE_KEYS = ["patient_id", "_slice"]

# Sentinel capacity for a closed group, which rejects even an empty batch. Every chart's scan starts in this state.
NO_CAPACITY = -1


def _compute_slice_transitions(sizes: np.ndarray, budget_chars: int) -> pd.DataFrame:
    """Return the slice's state transition for each character count it could add to the carried-over group."""
    count = len(sizes)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    ends = np.maximum(
        np.searchsorted(offsets, offsets[:-1] + budget_chars, "right") - 1,
        np.arange(1, count + 1),
    ).tolist()
    group_counts = [0] * (count + 1)
    last_starts = list(range(count + 1))
    for i in reversed(range(count)):
        group_counts[i] = group_counts[ends[i]] + 1
        if ends[i] < count:
            last_starts[i] = last_starts[ends[i]]
    added_chars = np.concatenate(
        [[NO_CAPACITY], np.unique(offsets[offsets <= budget_chars])]
    )
    first_starts = np.maximum(np.searchsorted(offsets, added_chars, "right") - 1, 0)
    last_group_sizes = offsets[-1] - offsets[np.take(last_starts, first_starts)]
    return pd.DataFrame(
        {
            "added": added_chars,
            "opened": np.take(group_counts, first_starts),
            "room": budget_chars - last_group_sizes,
        }
    )


def _resolve_slice_start_states(reports: pd.DataFrame) -> pd.DataFrame:
    """Chain one chart's transition tables to get each slice's starting group number and remaining capacity."""
    group = -1
    capacity = NO_CAPACITY
    start_states = []
    for slice_id, transitions in reports.sort_values(["_slice", "added"]).groupby(
        "_slice"
    ):
        start_states.append((slice_id, group, capacity))
        transition = transitions.iloc[
            transitions["added"].searchsorted(max(capacity, NO_CAPACITY), "right") - 1
        ]
        group += transition["opened"]
        capacity = (
            transition["room"]
            if transition["opened"]
            else capacity - transition["added"]
        )
    states_pdf = pd.DataFrame(
        start_states, columns=["_slice", "start_group", "start_room"]
    )
    return states_pdf.assign(patient_id=reports["patient_id"].iloc[0])


def _assign_group_numbers(sorted_batches: DataFrame, budget_chars: int) -> DataFrame:
    """Assign a group_number to each row. Each slice's rows must be contiguous and in chart order."""

    def scan_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key = None
        group = -1
        capacity = NO_CAPACITY
        for record_batch in record_batches:
            group_numbers = []
            columns = (
                record_batch[name].to_pylist()
                for name in (*SLICE_KEYS, "start_group", "start_room", "chars")
            )
            for patient_id, slice_id, start_group, start_capacity, chars in zip(
                *columns
            ):
                if (patient_id, slice_id) != current_key:
                    current_key = (patient_id, slice_id)
                    group = start_group
                    capacity = start_capacity
                if chars > capacity:
                    group, capacity = group + 1, budget_chars
                capacity -= chars
                group_numbers.append(group)
            output_batch = record_batch.select(["patient_id", "batch_number", "chars"])
            yield output_batch.append_column(
                "group_number", pa.array(group_numbers, pa.int64())
            )

    projected = sorted_batches.select(
        *SLICE_KEYS, "start_group", "start_room", "batch_number", "chars"
    )
    return projected.mapInArrow(
        scan_partition,
        "patient_id string, batch_number bigint, chars bigint, group_number bigint",
    )


def _slice_with_start_states(
    hot_batches: DataFrame, order: list, budget_chars: int
) -> DataFrame:
    """Split hot-key charts into slices and join each row to its slice's start state."""

    def compute_transitions(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        sizes = pdf.sort_values("_place")["chars"].to_numpy()
        return _compute_slice_transitions(sizes, budget_chars).assign(
            patient_id=key[0], _slice=key[1]
        )

    sliced = sort_into_slices(hot_batches, order).drop("clinical_text")
    transitions = (
        sliced.drop("batch_number")
        .groupBy(*SLICE_KEYS)
        .applyInPandas(
            compute_transitions,
            "patient_id string, _slice int, added bigint, opened bigint, room bigint",
        )
    )
    start_states = transitions.groupBy("patient_id").applyInPandas(
        _resolve_slice_start_states,
        "patient_id string, _slice int, start_group bigint, start_room bigint",
    )
    return join_slice_metadata(
        sliced, start_states, ["patient_id"]
    ).sortWithinPartitions("_place")


def build_token_budget_groups(batches: DataFrame, budget_tokens: int) -> DataFrame:
    """Return one row per group of consecutive batches that fits the token budget.

    A batch is added to the current group if it fits, and otherwise starts a new group. Batches are never split, so
    a single-batch group can be `over_budget`.
    """
    budget_chars = budget_tokens * CHARS_PER_TOKEN
    order = ["patient_id", *chart_order(["batch_number", "clinical_text"])]
    sized_batches = batches.select(
        "patient_id",
        "batch_number",
        "clinical_text",
        char_count("clinical_text").alias("chars"),
    )
    regular_batches, hot_batches = split_hot_keys(sized_batches, ["patient_id"])
    unsliced = regular_batches.repartition("patient_id").sortWithinPartitions(*order)
    numbered = _assign_group_numbers(
        unsliced.selectExpr(
            "*", "0 _slice", "-1 start_group", f"{NO_CAPACITY} start_room"
        ),
        budget_chars,
    )
    if hot_batches is not None:
        numbered = numbered.unionByName(
            _assign_group_numbers(
                _slice_with_start_states(hot_batches, order, budget_chars), budget_chars
            )
        )
    return numbered.groupBy(*GROUP_KEY).agg(
        F.expr("count(*) AS batch_count"),
        format_range(F.min("batch_number"), F.max("batch_number")).alias(
            "batch_group_range"
        ),
        F.expr(f"sum(chars) / {CHARS_PER_TOKEN} AS estimated_tokens"),
        F.expr(f"sum(chars) > {budget_chars} AS over_budget"),
    )
