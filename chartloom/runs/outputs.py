"""The six output tables of a run, with utilities to count, reset and validate them."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.checks import run_column_tests
from chartloom.sources.tables import Store
from chartloom.toolkit.scratch import materialize

RESULTS_TABLE = "llm_sp_results"
CODES_TABLE = "llm_extracted_codes"
CALL_LOG_TABLE = "llm_call_log"
MATCHES_TABLE = "eval_code_matches"
RECORDS_TABLE = "eval_metrics_per_record"
SUMMARY_TABLE = "eval_experiment_summary"
OUTPUT_TABLES = (
    RESULTS_TABLE,
    CODES_TABLE,
    CALL_LOG_TABLE,
    MATCHES_TABLE,
    RECORDS_TABLE,
    SUMMARY_TABLE,
)

DECLARED_TESTS = {
    RESULTS_TABLE: {
        "patient_id": ("not_null", "unique"),
        "num_codes_extracted": ("not_null",),
    }
}


def count_table_rows(
    store: Store, table_names: Sequence[str] | None = None
) -> DataFrame:
    """Return the row count of each given table (default: all tables in the store). Missing tables report 0."""
    counts = [store.spark.sql("SELECT '' AS table_name, 0L AS row_count LIMIT 0")]
    for name in store.names() if table_names is None else table_names:
        table = store.table(name)
        df = table.read() if table.exists() else store.spark.range(0)
        counts.append(
            df.agg(F.lit(name).alias("table_name"), F.expr("count(*) AS row_count"))
        )
    return reduce(DataFrame.unionByName, counts).orderBy("table_name")


def reset(store: Store) -> DataFrame:
    """Drop any existing output tables, leaving other tables intact, and return the dropped row count for each."""
    row_counts = materialize(count_table_rows(store, OUTPUT_TABLES), "dropped")
    for name in OUTPUT_TABLES:
        store.table(name).drop()
    still_exists = F.col("table_name").isin(store.names())
    return row_counts.withColumnRenamed("row_count", "rows_dropped").withColumn(
        "still_exists", still_exists
    )


def validate(
    store: Store,
    tests_by_table: Mapping[str, Mapping[str, Sequence[str]]] = DECLARED_TESTS,
) -> DataFrame:
    """Run the data quality tests declared for each table and column, and return one row per test."""
    test_results = (
        run_column_tests(store.table(name).read(), column_tests).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, column_tests in tests_by_table.items()
    )
    return reduce(DataFrame.unionByName, test_results)
