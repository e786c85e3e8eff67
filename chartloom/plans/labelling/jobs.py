"""Jobs that ingest new and corrected labels from coders."""

from pyspark.sql import DataFrame, SparkSession

from chartloom.analysis.comparison import rescore
from chartloom.operators.codes import get_current_codes
from chartloom.operators.labels import LABEL_COLUMNS, get_latest_labels, parse_uploads
from chartloom.runs.labels import apply_uploads, load_uploads
from chartloom.sources.inputs import Inputs
from chartloom.sources.tables import Store


def load_truth_uploads(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse uploaded CSV lines, storing valid lines as labels and quarantining invalid ones."""
    lines = load_uploads(Inputs(spark, data_dir).uploads, Store(spark, output))
    return lines.select("line_id", "file_name", "line_number", "status", *LABEL_COLUMNS)


def merge_truth_uploads(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge each patient's latest uploaded labels into a stored copy of the ground truth."""
    inputs = Inputs(spark, data_dir)
    return apply_uploads(
        inputs.read("ground_truth"), inputs.uploads, Store(spark, output)
    )


def rescore_after_truth_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the recorded replies to show how the uploaded labels change each experiment's score."""
    inputs = Inputs(spark, data_dir)
    labels = get_latest_labels(parse_uploads(inputs.uploads))
    return rescore(
        get_current_codes(inputs.calls_to_parse), inputs.read("ground_truth"), labels
    )
