"""Corpus table schemas and readers. Each table is a `<name>.parquet` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A type of None skips the cast, so embeddings keep their stored precision.
TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": None, "label": "int"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select the columns of `df` that are in the table's schema, in schema order and cast to their declared types."""
    input_columns = {column.lower() for column in df.columns}
    column_types = {
        column: dtype
        for column, dtype in TABLE_SCHEMAS[table_name].items()
        if column in input_columns
    }
    return df.select(
        *(
            F.col(column).cast(dtype) if dtype else column
            for column, dtype in column_types.items()
        )
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return conform_to_schema(
        spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet"),
        table_name,
    )
