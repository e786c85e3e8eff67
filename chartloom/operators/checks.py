"""Declarative data quality tests for the columns of stored tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# SQL that counts each test's failures, given every distinct `value` of a column and its row `count`.
TEST_EXPRESSIONS = {
    "not_null": "coalesce(sum(count) FILTER (WHERE value IS NULL), 0)",
    "unique": "count_if(value IS NOT NULL AND count > 1)",
}


def _test_column(df: DataFrame, column: str, tests: Sequence[str]) -> DataFrame:
    value_counts = df.groupBy(F.col(column).alias("value")).count()
    failure_exprs = (f"{TEST_EXPRESSIONS[test]} AS `{test}`" for test in tests)
    totals = value_counts.selectExpr(
        "coalesce(sum(count), 0) AS rows_tested", *failure_exprs
    )
    return totals.unpivot(
        "rows_tested", list(tests), "test_name", "failures"
    ).withColumn("column_name", F.lit(column))


def run_column_tests(
    df: DataFrame, tests_by_column: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one result row per column and test. Failures are reported rather than raised, so all tests run."""
    results = reduce(
        DataFrame.unionByName,
        (_test_column(df, column, tests) for column, tests in tests_by_column.items()),
    )
    return results.selectExpr(
        "test_name", "column_name", "rows_tested", "failures", "failures = 0 AS passed"
    )
