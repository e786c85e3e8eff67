"""Stage batches and ground truth with the column names used downstream. Staging does not clean or drop any data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.codes import split_code_list
from chartloom.functions.text import CHARS_PER_TOKEN

MAX_IDS_IN_FILTER = 1_000


def stage_batches(batched_events: DataFrame) -> DataFrame:
    """Rename the batch columns, and add each text's length in code points and estimated token count."""
    return batched_events.selectExpr(
        "member_id AS patient_id",
        "batch_number",
        "batched_events AS clinical_text",
        "* EXCEPT (member_id, batch_number, batched_events)",
        "bigint(length(batched_events)) AS text_length",
        f"length(batched_events) / {CHARS_PER_TOKEN} AS estimated_tokens",
    )


def stage_truth(ground_truth: DataFrame) -> DataFrame:
    """Rename the label columns, and add the expected codes as an array along with its size."""
    renamed = ground_truth.selectExpr(
        "member_id AS patient_id",
        "expected_icd10_codes AS expected_codes",
        "notes AS condition_notes",
    )
    parsed = renamed.withColumn(
        "expected_codes_array", split_code_list("expected_codes")
    )
    return parsed.withColumn(
        "num_expected_codes", F.expr("bigint(array_size(expected_codes_array))")
    )


def filter_patients(df: DataFrame, patients: Iterable[str] | DataFrame) -> DataFrame:
    """Filter `df` to the given patients, passed as IDs or as a DataFrame with a `patient_id` column.

    Short ID lists use an IN filter for predicate pushdown; long lists and DataFrames use a semi join.
    """
    if not isinstance(patients, DataFrame):
        ids = sorted({patient_id for patient_id in patients if patient_id is not None})
        if len(ids) <= MAX_IDS_IN_FILTER:
            return df.filter(F.col("patient_id").isin(ids))
        patients = df.sparkSession.createDataFrame(
            [(patient_id,) for patient_id in ids], "patient_id string"
        )
    return df.join(patients.select("patient_id"), "patient_id", "left_semi")
