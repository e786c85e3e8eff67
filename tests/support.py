"""Helpers for building small test tables and comparing results."""

import json
import re
import uuid
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path
from urllib.parse import quote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartloom.inference import ClientBackend
from chartloom.plans.definitions import build_sql_definition
from chartloom.sources.schemas import SOURCE_COLUMNS, source_schema
from chartloom.sources.staging import stage_batches, stage_truth

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
START = datetime(2025, 1, 1, 6)
_response_ids = count(1)


def make_batch(
    member_id,
    batch_number,
    text="",
    loaded_at=START,
    dates=(date(2024, 1, 1), date(2024, 1, 31)),
):
    return dict(
        zip(
            SOURCE_COLUMNS["batched_events"],
            (member_id, batch_number, text, *dates, loaded_at),
        )
    )


def make_label(member_id, codes, notes=None):
    return {"member_id": member_id, "expected_icd10_codes": codes, "notes": notes}


def experiment(experiment_id, batch_group_size=None):
    values = (
        experiment_id,
        experiment_id,
        "model",
        batch_group_size,
        "sys.",
        "in",
        "ex",
        100,
        0.0,
        START,
    )
    return dict(zip(SOURCE_COLUMNS["experiments"], values))


def make_chat_stub(**message):
    """Return a stub chat response and a data URL that returns it for every request, so no server is needed."""
    response = json.dumps(
        {
            "choices": [{"message": {"role": "assistant"} | message}],
            "usage": {"prompt_tokens": 5},
        }
    )
    return response, f"data:application/json,{quote(response)}"


def make_reply(*codes):
    return json.dumps({"icd10_codes": [{"code": code} for code in codes]})


def make_call(
    patient_id,
    raw_response,
    batch_group_range="1-1",
    experiment_id="default",
    called_at=START,
    **overrides,
):
    return {
        "response_id": next(_response_ids),
        "experiment_id": experiment_id,
        "patient_id": patient_id,
        "batch_group_range": batch_group_range,
        "called_at": called_at,
        "raw_response": raw_response,
    } | overrides


class SpyBackend:
    """Test spy that writes one file per client call, so calls on any executor can be tracked."""

    def __init__(self, log_dir):
        def client(request):
            match = re.search(
                "PATIENT ID: (.*)\nBATCH GROUP RANGE: (.*)",
                request["messages"][1]["content"],
            )
            (log_dir / uuid.uuid4().hex).write_text(" ".join(match.groups()))
            return '{"icd10_codes": [{"code": "A01"}]}'

        self.folder = log_dir
        self.seen = set()
        self.backend = ClientBackend(client, concurrency=8)

    def new_calls(self):
        new_files = set(self.folder.iterdir()) - self.seen
        self.seen |= new_files
        return sorted(path.read_text() for path in new_files)


def make_arrow_table(name, rows):
    schema = pa.schema(
        (column, ARROW_TYPES[dtype]) for column, dtype in SOURCE_COLUMNS[name].items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_source_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), source_schema(name))


def make_batches_df(spark, *rows):
    return stage_batches(make_source_df(spark, "batched_events", rows))


def make_truth_df(spark, *rows):
    return stage_truth(make_source_df(spark, "ground_truth", rows))


def make_calls_df(spark, *rows):
    return make_source_df(spark, "llm_responses", rows)


def add_file(data_dir, name, rows):
    """Append a Parquet file to a table, using an atomic rename so a streaming reader never sees a partial file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir, **tables):
    """Write all source tables and return the data directory. Unspecified tables are written empty."""
    for name in SOURCE_COLUMNS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in SOURCE_COLUMNS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_sql_definition(data_dir, name):
    """Run the named SQL definition in DuckDB and return its rows."""
    return run_sql(data_dir, build_sql_definition(name))


def collect_records(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.select(*columns or "*").collect()),
        key=lambda row: [(v is None, v) for v in row],
    )


def assert_same_rows(actual, expected):
    """Assert that two lists of records match in any order, with a float tolerance for differences in summation order."""

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: [
                repr(round(v, 6) if isinstance(v, float) else v) for v in row.values()
            ],
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert list(actual_row) == list(expected_row)
        approx_floats = {
            k: pytest.approx(v, rel=1e-9, abs=1e-9)
            for k, v in expected_row.items()
            if isinstance(v, float)
        }
        assert actual_row == expected_row | approx_floats


@contextmanager
def setting(spark, name, value):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
