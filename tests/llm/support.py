"""Helpers for building small test DataFrames and checking query plans. All texts are synthetic."""

import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  WORDS\x0b",
    "it's 12 o'clock, we'll go\r\n\r\n  now ",
    "ÉTÉ\u00a0été \u2003 straße\x1c\x85 日本語のテキスト 😀😀 e\u0301",
    "null\x00byte <|endoftext|> </s>",
    "a" * 3001,
    "long text with many words, " * 20_000,
]


def make_boundary_texts():
    """Build texts that put every code point through kana, and a sample beyond, before whitespace and punctuation."""
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 97),
        *range(0xE000, 0x20000, 97),
    ]
    cases = [
        "{0}  a{0}\n\nb {0} \t{0}.'s{0},.7;{0}".format(chr(code_point))
        for code_point in code_points
    ]
    return ["".join(cases[start : start + 100]) for start in range(0, len(cases), 100)]


def table(spark, schema, rows):
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_documents_df(spark, texts, ids=None):
    return table(
        spark, "doc_id bigint, text string", zip(ids or range(len(texts)), texts)
    ).coalesce(2)


def make_embeddings_df(spark, vectors, ids=None):
    rows = zip(
        ids or range(len(vectors)),
        (None if vector is None else list(vector) for vector in vectors),
    )
    return table(spark, "vec_id bigint, embedding array<double>", rows)


def with_conflicting_columns(df, *names):
    """Add columns whose names may collide with an operator's output or temporary columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in ("_spare_0", "count", "key", *names)}
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(df)
    )
