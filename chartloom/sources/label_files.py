"""Read coders' CSV files into the coder_uploads schema."""

from pyspark.sql import DataFrame, SparkSession

from chartloom.sources.inputs import conform_to_schema
from chartloom.toolkit.ordering import with_global_position


def read_label_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at `path` into one row per raw line, using the file modification time as the upload time.

    Line IDs are assigned in upload order, so a patient's later label has the higher ID.
    Each file is loaded whole, which is fine for small, manually maintained lists.
    """
    lines = spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_name",
        "convert_timezone('UTC', _metadata.file_modification_time) AS uploaded_at",
        r"posexplode(split(regexp_replace(value, r'\r?\n\z', ''), r'\r?\n')) AS (place, line_text)",
    )
    numbered = with_global_position(lines, ["uploaded_at", "file_name", "place"])
    return conform_to_schema(
        numbered.selectExpr("*", "position + 1 AS line_id", "place + 1 AS line_number"),
        "coder_uploads",
    )
