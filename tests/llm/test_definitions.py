"""Check that jobs expressible in SQL return the same rows as their reference queries."""

import duckdb
import pytest

from chartloom.llm import definitions, jobs
from tests.support import assert_same_rows, collect_records


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.url_verdicts, definitions.URL_VERDICTS_SQL),
        (jobs.secret_findings, definitions.STRONG_SECRET_COUNTS_SQL),
    ],
    ids=["urls", "secrets"],
)
def test_job_matches_reference_sql(spark, corpus_dir, job, statement):
    with duckdb.connect() as connection:
        for name in ("pages", "documents"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        result = connection.sql(statement)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(
        collect_records(job(spark, corpus_dir).select(*expected[0])), expected
    )
