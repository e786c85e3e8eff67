"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Two fingerprints within a given Hamming distance are within a much smaller distance on at least one segment. Each
segment is therefore indexed and probed within a small Hamming ball, and full fingerprints are compared only for the
resulting candidate pairs. No pair within the distance is missed.
"""

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chartloom.llm.blocks import map_blocks
from chartloom.llm.columns import text_or_empty
from chartloom.llm.links import compute_spanning_edges, with_component_min
from chartloom.llm.postings import PostingLists, iter_entry_pairs
from chartloom.toolkit.ordering import top_n_per_key
from chartloom.toolkit.scratch import materialize

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
WORDS_PER_STEP = 1 << 18
TILE_SIZE = 256
# The cost of shuffling one probe, measured in fingerprint comparisons.
COMPARISONS_PER_PROBE = 30


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer."""
    bit_counts, num_shingles, words, remaining = (
        np.zeros(BITS, np.int64),
        0,
        [],
        text.lower().strip(),
    )
    while remaining:
        new_words = remaining.split(None, WORDS_PER_STEP)
        remaining = new_words.pop() if len(new_words) > WORDS_PER_STEP else b""
        words = words[len(words) - shingle_words + 1 :] + new_words
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash fingerprint of a text column.

    A bit is set if it is set in over half the XXH64 hashes of the full text's word shingles, including duplicates.
    Words are split on ASCII whitespace, with A-Z lower-cased. A text with too few words forms a single shingle. A null
    text or one with no words has fingerprint zero.
    """

    def hash_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(value, shingle_words) for value in texts.to_pylist()],
            pa.int64(),
        )

    return map_blocks(text_or_empty(text).cast("binary"), lambda: hash_block, "bigint")


class Segment(NamedTuple):
    """A contiguous range of fingerprint bits and its Hamming search radius."""

    shift: int
    width: int
    radius: int

    def ball_size(self) -> int:
        return sum(comb(self.width, flips) for flips in range(self.radius + 1))

    def ball(self) -> list[int]:
        """Return the XOR masks that flip at most `radius` of the segment's bits."""
        bits = [1 << position for position in range(self.width)]
        return [
            sum(flipped)
            for flips in range(self.radius + 1)
            for flipped in combinations(bits, flips)
        ]


def build_segments(count: int, max_distance: int) -> list[Segment]:
    """Build segments so that any two fingerprints within `max_distance` are within at least one segment's radius."""
    widths = [len(range(index, BITS, count)) for index in range(count)]
    radii = [len(range(index, max_distance + 1, count)) - 1 for index in range(count)]
    return [
        Segment(sum(widths[:index]), widths[index], radii[index])
        for index in range(count)
        if radii[index] >= 0
    ]


def choose_segments(num_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the segmentation with the lowest estimated cost.

    Wider segments need more probes but produce fewer false positives, which pays off as the corpus grows.
    """

    def cost(segments: list[Segment]) -> float:
        return sum(
            seg.ball_size() * (COMPARISONS_PER_PROBE + num_fingerprints / 2**seg.width)
            for seg in segments
        )

    return min(
        (
            build_segments(count, max_distance)
            for count in range(2, max(max_distance // 2, 1) + 2)
        ),
        key=cost,
    )


def _find_close_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row's two fingerprint lists pairwise, and yield spanning edges for pairs within `max_distance`."""
    left_fingerprints = left.flatten().to_numpy()
    right_fingerprints = right.flatten().to_numpy()
    for left_indices, right_indices in iter_entry_pairs(left, right):
        src = left_fingerprints[left_indices]
        dst = right_fingerprints[right_indices]
        is_close = (src != dst) & (
            np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
        )
        yield pa.record_batch(
            list(compute_spanning_edges(src[is_close], dst[is_close])), ["node", "root"]
        )


def link_fingerprints(
    nodes: DataFrame, max_distance: int, segments: list[Segment]
) -> DataFrame:
    """Return edges that give the distinct fingerprints in `node` the same components as all pairs within `max_distance`."""
    # Each key holds the segment index in its upper 32 bits and the segment value in its lower 32 bits.
    keys = [
        F.shiftrightunsigned("node", seg.shift)
        .bitwiseAND((1 << seg.width) - 1)
        .bitwiseOR(seg_index << 32)
        for seg_index, seg in enumerate(segments)
    ]
    entries = nodes.select(
        F.explode(F.array(*keys)).alias("key"), "node", F.col("node").alias("entry")
    )
    index = PostingLists(entries, TILE_SIZE)
    flip_masks = F.from_json(
        F.lit(str([seg.ball() for seg in segments])), "array<array<bigint>>"
    )
    with_masks = index.lists.withColumn(
        "flips", F.explode(flip_masks[F.shiftright("key", 32).cast("int")])
    )
    # Hamming distance is symmetric, so only the higher of two keys probes for the other.
    probes = with_masks.withColumn("wanted", F.expr("key ^ flips")).filter(
        "wanted < key OR wanted = key AND (tiles > 1 OR size(entries) > 1)"
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_close_pairs(batch["own"], batch["others"], max_distance)

    return (
        index.meet(probes)
        .select("own", "others")
        .mapInArrow(verify_candidates, "node bigint, root bigint")
    )


def _with_canonical_id(
    docs: DataFrame, row_key: Column, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key as `identity`, its fingerprint as `node`, and its group's minimum key as `first`."""
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"Shingles need a word, and the distance must be from 0 to {BITS - 1}."
        )
    fingerprints = docs.select(
        row_key.alias("identity"), fingerprint(text, shingle_words).alias("node")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    segments = choose_segments(fingerprints.count(), max_distance)
    edges = link_fingerprints(
        fingerprints.select("node").distinct(), max_distance, segments
    )
    return with_component_min(fingerprints, edges, "identity", "first")


def group_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are connected if they differ in at most `max_distance` bits, so null and empty texts share a group.
    Duplicate rows are each returned, and sharing an id doesn't connect two texts. `component_id` is null only if every
    id in the group is null. Other columns are ignored.
    """
    grouped = _with_canonical_id(
        docs, F.col("doc_id"), text, shingle_words, max_distance
    )
    return grouped.selectExpr(
        "identity AS doc_id", "node AS fingerprint", "first AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row, with all its columns, per group found by `group_near_duplicates`.

    Keeps the row with the smallest `doc_id`, with nulls last. Ties are broken by row content.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(text_or_empty(text)).alias("text_hash"),
    )
    canonical = _with_canonical_id(
        docs, row_key, text, shingle_words, max_distance
    ).filter("identity = first")
    # Cast to the exact stored type so the join reuses the window's partitioning and the texts are shuffled only once.
    stored_type = canonical.schema["identity"].dataType
    keyed_docs = docs.select(
        row_key.cast(stored_type).alias("identity"), F.struct("*").alias("row")
    )
    deduplicated = top_n_per_key(
        keyed_docs, ["identity"], [F.xxhash64(F.col("row").cast("string"))], 1, "copy"
    )
    return deduplicated.join(
        canonical.select("identity").distinct(), "identity", "left_semi"
    ).select("row.*")
