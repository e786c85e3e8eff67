"""Column helpers that let operators preserve the caller's other columns without name collisions."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def sanitize_utf8(name: str) -> Column:
    """Apply `text_or_empty` and replace invalid UTF-8, which Spark accepts but Python rejects, with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(name))


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that is not already in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any existing columns with the same names."""
    temp_name = unused_column_name(df)
    with_struct = df.withColumn(temp_name, struct_column)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_lookup(df: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Left join `key` to the first column of `lookup`, which must be unique, and add the remaining lookup columns.

    The null-safe join gives both sides a dedicated shuffle, so adaptive query execution can split a skewed key.
    """
    temp_name = unused_column_name(df)
    lookup_key, *fields = lookup.columns
    joined = df.join(
        lookup.select(F.struct("*").alias(temp_name)),
        key.eqNullSafe(F.col(temp_name)[lookup_key]),
        "left",
    )
    return joined.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)
