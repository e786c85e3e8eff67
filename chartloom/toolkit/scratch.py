"""Scratch directories and tables on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from chartloom.toolkit.files import PARQUET_OPTIONS, Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_tables_in_scope: ContextVar[list[Location] | None] = ContextVar(
    "tables_in_scope", default=None
)


@cache
def _get_local_folder(spark: SparkSession) -> str:
    temp_dir = tempfile.mkdtemp(prefix="chartloom-")
    Location(spark, temp_dir).remove_at_exit()
    return temp_dir


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode.

    Local mode falls back to a temporary directory that is deleted when the application exits.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _get_local_folder(spark)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/chartloom/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def working_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that they don't accumulate in a long-running application."""
    scratch_tables: list[Location] = []
    token = _tables_in_scope.set(scratch_tables)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for table in scratch_tables:
            table.remove()


def materialize(
    df: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` to a scratch Parquet table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss and gives later steps column pruning and an accurate size for
    join planning. It is deleted when the enclosing `working_scope` exits, or at application exit if there is none.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    df.write.options(**PARQUET_OPTIONS).parquet(path, partitionBy=partition_by)
    table = Location(spark, path)
    scope = _tables_in_scope.get()
    if scope is None:
        table.remove_at_exit()
    else:
        scope.append(table)
    return spark.read.schema(df.schema).parquet(path)
