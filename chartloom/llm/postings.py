"""An inverted index with bounded posting lists, so that joins never send a hot key to a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.blocks import concat_ranges, slice_by_size
from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import lookup_join

PAIRS_PER_STEP = 1 << 19


class PostingLists:
    """An inverted index over (key, node, entry) rows, where `node` identifies an entry within its key.

    Each key's entries are hash-partitioned into tiles of about `tile_size`. `lists` has one (key, tile, tiles, entries)
    row per tile. Keys with fewer than `least` entries are dropped.
    """

    def __init__(self, df: DataFrame, tile_size: int, least: int = 1):
        tile_counts = df.groupBy("key").agg(
            F.ceil(F.count("*") / tile_size).alias("tiles")
        )
        self._crowded = materialize(tile_counts.filter("tiles > 1"), "crowded-keys")
        salted = self._with_tiles(df).withColumn(
            "tile", F.pmod(F.xxhash64("node"), F.col("tiles"))
        )
        postings = salted.groupBy("key", "tile", "tiles").agg(
            F.collect_list("entry").alias("entries")
        )
        self.lists = materialize(
            postings.filter(f"tiles > 1 OR size(entries) >= {least}"), "posting-lists"
        )

    def meet(self, probes: DataFrame) -> DataFrame:
        """Join `probes`, rows of `lists` with an added `wanted` join key, to every posting list for that key.

        Returns the probe list as `own`, the matched list as `others`, and a `same` flag for self-matches. Each pair of
        tiles within a key appears once.
        """
        keyed_probes = probes.selectExpr(
            "key AS own_key", "tile AS own_tile", "entries AS own", "wanted AS key"
        )
        target_tiles = F.expr(
            "explode(sequence(if(key = own_key, own_tile, 0), tiles - 1))"
        )
        replicated = (
            self._with_tiles(keyed_probes)
            .withColumn("tile", target_tiles)
            .drop("tiles")
        )
        joined = replicated.join(self.lists, ["key", "tile"])
        return joined.selectExpr(
            "own", "entries AS others", "key = own_key AND tile = own_tile AS same"
        )

    def meet_within_keys(self) -> DataFrame:
        """Self-join the posting lists on their key, with the same output as `meet`. Single-tile keys skip the shuffle."""
        single_tile = self.lists.filter("tiles = 1").selectExpr(
            "entries AS own", "entries AS others", "true AS same"
        )
        return single_tile.union(
            self.meet(self.lists.filter("tiles > 1").withColumn("wanted", F.col("key")))
        )

    def _with_tiles(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self._crowded, ["key"]).fillna({"tiles": 1})


def iter_entry_pairs(
    left: pa.ListArray, right: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the Cartesian product of each row's two lists in bounded batches, as indices into the flattened columns."""
    left_sizes, right_sizes = (
        lists.value_lengths().to_numpy() for lists in (left, right)
    )
    counts = np.repeat(right_sizes, left_sizes)
    starts = np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes)
    for batch in slice_by_size(counts, PAIRS_PER_STEP):
        yield np.repeat(
            np.arange(batch.start, batch.stop), counts[batch]
        ), concat_ranges(starts[batch], counts[batch])
