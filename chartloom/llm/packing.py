"""Pack tokenised documents into training sequences with first-fit decreasing bin packing (Johnson, 1973).

A document is split into chunks only if it is longer than a sequence. Documents are hashed into groups that are packed
independently, each small enough for one task and varied enough to need almost no padding.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.llm.tokens import ID_TYPE, pack_ids, token_count

SEQUENCE_TOKENS = 1024
DOCUMENTS_PER_GROUP = 2048
# A document contributes at most CHUNKS_PER_RANGE full chunks to its group. Full chunks can't share a sequence, so each
# further range is hashed to an overflow group. SPARE_GROUPS is large enough that ranges rarely collide.
CHUNKS_PER_RANGE = 16
SPARE_GROUPS = 1 << 32


def split_into_chunks(docs: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Split (doc_id, token_ids) rows into full chunks and a remainder: (doc_id, start, length, doc_tokens, token_ids).

    Null or empty `token_ids` produce no chunks. Other columns are ignored.
    """
    with_counts = docs.select(
        "doc_id", "token_ids", token_count("token_ids").alias("doc_tokens")
    )
    starts = F.expr(
        f"explode(if(doc_tokens > 0, sequence(0L, doc_tokens - 1, {capacity}), array()))"
    )
    bytes_per_token = ID_TYPE.itemsize
    return with_counts.withColumn("start", starts).selectExpr(
        "doc_id",
        "start",
        f"least(doc_tokens - start, {capacity}) AS length",
        "doc_tokens",
        f"substring(token_ids, {bytes_per_token} * start + 1, {bytes_per_token * capacity}) AS token_ids",
    )


class TournamentTree:
    """Tracks the remaining capacity of each bin. Each internal node stores the maximum over its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << max(num_bins - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin it fits, and return the bin index and the item's offset in that bin."""
        remaining, node = self.room, 1
        while node < self.leaves:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self.leaves, self.capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def pack_chunks(
    chunks: DataFrame,
    num_documents: int,
    capacity: int = SEQUENCE_TOKENS,
    documents_per_group: int = DOCUMENTS_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Add `sequence_id` and `offset` to (doc_id, start, length) rows. A sequence's chunks are contiguous from offset 0.

    `num_documents` is the approximate number of source documents and only sets the number of groups, which stay small
    regardless of document length. Sequence ids aren't consecutive. Every row is packed exactly once, including
    duplicates and rows with a null id; ties on length are broken by id, then start. A length that is null or outside 1
    to `capacity` raises an error. Other columns, such as `token_ids`, are preserved, but existing `sequence_id` and
    `offset` columns are overwritten.
    """
    num_groups = max(ceil(num_documents / documents_per_group), 1)
    chunks = chunks.drop("sequence_id", "offset")
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    doc_key = F.coalesce(F.col("doc_id").cast("string"), row_hash.cast("string"))
    range_id = F.expr(
        f"if(length = {capacity}, start div {capacity * CHUNKS_PER_RANGE}, 0)"
    )
    key_hash = F.xxhash64(F.lit(seed), doc_key, range_id)
    group_id = F.when(
        range_id > 0, num_groups + F.pmod(key_hash, F.lit(SPARE_GROUPS))
    ).otherwise(F.pmod(key_hash, F.lit(num_groups)))
    bucketed = chunks.select(
        group_id.alias("group"), row_hash.alias("content"), F.struct("*").alias("piece")
    )

    def pack_group(group: pa.Table) -> pa.Table:
        order = [
            (("piece", "length"), "descending"),
            *((("piece", name), "ascending") for name in ("doc_id", "start")),
        ]
        sorted_chunks = group.sort_by([*order, ("content", "ascending")])[
            "piece"
        ].combine_chunks()
        lengths = sorted_chunks.field("length").fill_null(0).to_pylist()
        if not 1 <= min(lengths) <= max(lengths) <= capacity:
            raise ValueError(f"Pieces must have from 1 to {capacity} tokens.")
        bins, offsets = np.array(
            list(map(TournamentTree(len(lengths), capacity).place, lengths))
        ).T
        sequence_ids = bins * (num_groups + SPARE_GROUPS) + group["group"][0].as_py()
        return pa.table(
            {"piece": sorted_chunks, "sequence_id": sequence_ids, "offset": offsets}
        )

    output_schema = (
        StructType([bucketed.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        bucketed.groupBy("group")
        .applyInArrow(pack_group, output_schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence: (sequence_id, token_ids, doc_ids, lengths).

    Sequences are padded to `capacity`, unless their length is already a power of two.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("filled")
    )
    pad_length = F.expr(f"int(if(bit_count(filled) = 1, 0, {capacity} - filled))")
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return sequences.select(
        "sequence_id",
        F.concat(
            token_ids, F.unhex(F.repeat(F.lit(pack_ids(pad_id).hex()), pad_length))
        ).alias("token_ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )
