"""Patient-level holdout split. Held-out labels are excluded from all training and reserved for evaluation."""

from pyspark.sql import DataFrame

HELD_OUT_CONDITION = "right(patient_id, 1) IN ('0', '5')"


def filter_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(f"NOT {HELD_OUT_CONDITION}")


def mark_held_out(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{HELD_OUT_CONDITION} AS held_out")
