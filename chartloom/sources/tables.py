"""Versioned result tables with atomic writes.

Plain Parquet has no atomic overwrite, so every write goes to a new numbered subdirectory of the table and is committed
only once Spark writes its `_SUCCESS` marker. A failed run therefore leaves the previous version readable, and
readers are isolated from writers. Each table assumes a single writer at a time.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.toolkit.files import PARQUET_OPTIONS, Location
from chartloom.toolkit.scratch import new_scratch_path
from chartloom.toolkit.skew import lookup_join

# A version is a full snapshot ("full"), a delta on top of earlier versions ("change"), or a drop marker ("drop").
# A delta with a "from" suffix is a compaction that replaces all deltas from that version number onward.
VERSION_NAME_PATTERN = re.compile(r"(\d{10})-(full|change|drop)(?:-from-(\d{10}))?")
CHANGES_PER_MERGE = 8
NUM_BUCKETS = 32


class Version(NamedTuple):
    folder: str
    number: int
    kind: str
    first: int


class Table:
    """A versioned Parquet table.

    Setting `keys` enables upserts. With `schema`, reads return an empty DataFrame before the first write. With
    `bucket_by`, each version is hash-partitioned on that column, which enables partition pruning for lookups.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.keys: list[str] = []
        self.schema: StructType | str | None = None
        self.bucket_by: str | None = None
        self._written: dict[str, StructType] = {}

    def exists(self) -> bool:
        return bool(self._current())

    def folders(self) -> list[str]:
        """Return the Parquet directories in the current snapshot, oldest first."""
        return [version.folder for version in self._current()]

    def superseded(self) -> list[str]:
        """Return obsolete version directories, which can be deleted, oldest first, once they have no active readers."""
        current = self.folders()
        return [
            version.folder
            for version in self._versions()[:-1]
            if version.folder not in current
        ]

    def next_version(self) -> int:
        """Return the next version number, starting at 1."""
        return max((version.number for version in self._versions()), default=0) + 1

    def read(self, among: DataFrame | None = None, after: int = 0) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame.

        `among` filters the result with a semi join; for a keyed table, its columns must be a subset of the keys.
        The filter is applied before versions are resolved, so looking up a few keys doesn't shuffle the table.
        `after` skips versions up to and including that number, for callers that need none of their rows.
        """
        versions = [version for version in self._current() if version.number > after]
        if not versions and self.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return _drop_tombstones(
            self._latest([version.folder for version in versions], among)
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, and return the rows read back from storage."""
        return _drop_tombstones(self._scan([self._write(df, "full")]))

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` to a table without keys, and return only the new rows read back from storage."""
        if self.keys:
            raise ValueError(f"{self.path} has keys; use upsert.")
        return self._change(df)

    def upsert(self, df: DataFrame, clearing: DataFrame | None = None) -> DataFrame:
        """Upsert `df`, replacing all rows with matching keys, and return only the new rows read back from storage.

        Existing rows for the keys in `clearing` are deleted even if `df` has no rows for those keys.
        """
        if not self.keys:
            raise ValueError(f"{self.path} has no keys; use append.")
        if clearing is not None:
            tombstones = clearing.select(*self.keys).withColumn("_cleared", F.lit(True))
            df = df.withColumn("_cleared", F.lit(False)).unionByName(
                tombstones, allowMissingColumns=True
            )
        return self._change(df)

    def retire(self) -> None:
        """Delete superseded versions written by this instance, retaining the last few for active readers."""
        if len(self._written) > CHANGES_PER_MERGE:
            self._remove(
                [folder for folder in self.superseded() if folder in self._written][
                    :-CHANGES_PER_MERGE
                ]
            )

    def drop(self) -> None:
        """Drop the table if it exists. Only files written by this instance are physically deleted."""
        if self.exists():
            Location(
                self.spark, f"{self.path}/{self.next_version():010d}-drop/_SUCCESS"
            ).touch()
        self._remove(list(self._written))

    def _remove(self, written_folders: list[str]) -> None:
        for folder in written_folders:
            del self._written[folder]
            Location(self.spark, folder).remove()

    def _versions(self) -> list[Version]:
        matches = filter(
            None,
            map(
                VERSION_NAME_PATTERN.fullmatch,
                Location(self.spark, self.path).children(),
            ),
        )
        return [
            Version(f"{self.path}/{m[0]}", int(m[1]), m[2], int(m[3] or m[1]))
            for m in matches
        ]

    def _current(self) -> list[Version]:
        current: list[Version] = []
        for version in reversed(self._versions()):
            is_compacted = current and version.number >= current[0].first
            if (
                is_compacted
                or not Location(self.spark, f"{version.folder}/_SUCCESS").exists()
            ):
                continue
            if version.kind != "drop":
                current.insert(0, version)
            if version.kind != "change":
                break
        return current

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(NUM_BUCKETS))

    def _scan(self, folders: list[str], among: DataFrame | None = None) -> DataFrame:
        cached_schema = self._written.get(folders[-1]) if folders else None
        if self.bucket_by and folders:
            buckets = range(NUM_BUCKETS)
            if among is not None and self.bucket_by in among.columns:
                buckets = [
                    row[0] for row in among.select(self._bucket()).distinct().collect()
                ]
            partition_names = {f"_bucket={bucket}" for bucket in buckets}
            entries = (
                (folder, name)
                for folder in folders
                for name in Location(self.spark, folder).children()
            )
            folders = [
                f"{folder}/{name}"
                for folder, name in entries
                if name in partition_names
            ]
        if not folders:
            return self.spark.createDataFrame([], cached_schema or self.schema).limit(0)
        df = (
            self.spark.read.schema(cached_schema) if cached_schema else self.spark.read
        ).parquet(*folders, recursiveFileLookup=True)
        return (
            df if among is None else lookup_join(df, among, among.columns, "left_semi")
        )

    def _latest(self, folders: list[str], among: DataFrame | None = None) -> DataFrame:
        """Read `folders`. For a keyed table, keep only the rows from the latest version of each key."""
        df = self._scan(folders, among)
        if len(folders) < 2 or "_version" not in df.columns:
            return df
        keys = df.schema["_version"].metadata["keys"]
        base_version = int(VERSION_NAME_PATTERN.match(folders[0].rpartition("/")[2])[1])
        latest_versions = (
            df.filter(f"_version > {base_version}")
            .groupBy(*keys)
            .agg(F.max("_version").alias("_newest"))
        )
        return (
            lookup_join(df, latest_versions, keys)
            .filter("_newest IS NULL OR _version = _newest")
            .drop("_newest")
        )

    def _change(self, df: DataFrame) -> DataFrame:
        self._merge_recent_changes()
        return _drop_tombstones(self._scan([self._write(df, "change")]))

    def _merge_recent_changes(self) -> None:
        """Compact recent deltas into one, skipping leading deltas that are larger than all later ones combined.

        A row is therefore rewritten only when its directory doubles in size, and the number of directories grows
        logarithmically with the table size.
        """
        deltas = [version for version in self._current() if version.kind == "change"]
        if len(deltas) < CHANGES_PER_MERGE:
            return
        sizes = [Location(self.spark, version.folder).size() for version in deltas]
        for start in range(len(deltas) - CHANGES_PER_MERGE + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                compacted = self._latest([version.folder for version in deltas[start:]])
                self._write(compacted, f"change-from-{deltas[start].first:010d}")
                return

    def _write(self, df: DataFrame, kind: str) -> str:
        version_number = self.next_version()
        if self.keys:
            tombstone_col = (
                F.col("_cleared")
                if "_cleared" in df.columns
                else F.lit(False).alias("_cleared")
            )
            version_col = F.lit(version_number).alias(
                "_version", metadata={"keys": self.keys}
            )
            df = df.select(
                *df.drop("_cleared", "_version").columns, tombstone_col, version_col
            )
        writer = df.write
        if self.bucket_by:
            bucketed = df.withColumn("_bucket", self._bucket()).hint(
                "rebalance", "_bucket"
            )
            writer = bucketed.write.partitionBy("_bucket")
        folder = f"{self.path}/{version_number:010d}-{kind}"
        writer.options(**PARQUET_OPTIONS).parquet(folder)
        self._written[folder] = df.schema
        return folder


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return (
        df.filter("NOT _cleared").drop("_cleared", "_version")
        if "_cleared" in df.columns
        else df
    )


class Store:
    """A directory of tables. `path` defaults to a new directory in the cluster's shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark, "output")
        self._tables: dict[str, Table] = {}

    def table(
        self,
        name: str,
        keys: Sequence[str] = (),
        schema: StructType | str | None = None,
        bucket_by: str | None = None,
    ) -> Table:
        """Return a handle to the named table, which may not exist yet. Only `name` is required for reads."""
        table = self._tables.setdefault(name, Table(self.spark, f"{self.path}/{name}"))
        table.keys = list(keys) or table.keys
        table.schema = schema or table.schema
        table.bucket_by = bucket_by or table.bucket_by
        return table

    def retire(self) -> None:
        """Clean up superseded versions written by this instance. Long-running writers must call this periodically."""
        for table in self._tables.values():
            table.retire()

    def names(self) -> list[str]:
        """Return the sorted names of the existing tables."""
        return [
            name
            for name in Location(self.spark, self.path).children()
            if self.table(name).exists()
        ]

    def create_views(self) -> None:
        """Register each table as a Spark SQL temporary view with the same name."""
        for name in self.names():
            self.table(name).read().createOrReplaceTempView(name)
