"""Tests for secret detection and redaction. All keys, passwords and hosts are fake."""

import random

from pyspark.sql import functions as F

from chartloom.llm.credentials import MAX_PAIR_DISTANCE, find_secrets, redact_spans
from tests.llm.plain import find_strong_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    with_conflicting_columns,
    make_documents_df,
)
from tests.support import collect_tuples

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "madeUp0/" * 5
HEX = "0123456789abcdef" * 2


def test_strong_spans_match_reference_implementation(spark):
    parts = [
        "token",
        "API_KEY",
        "Secret",
        "=",
        " : ",
        '"',
        " ",
        "\n\n",
        "é😀",
        "abc",
        "to\u212aen=",
    ]
    parts += ["AKIA", FAKE_ACCESS_KEY_ID, HEX, HEX[:23]]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)]
    texts += ["secret=token : abcdefg", f"x {HEX} " * 5000, HEX, HEX, *EDGE_CASE_TEXTS]
    ids = [None, None, 7, 7, *range(4, len(texts))]
    secrets_df = find_secrets(
        with_conflicting_columns(
            make_documents_df(spark, texts, ids), "digest", "secret_spans"
        )
    )
    rows = secrets_df.collect()
    assert len(rows) == len(texts) and {row.digest for row in rows} == {"mine"}
    for row in rows:
        assert [
            span
            for span in row.secret_spans
            if span.kind in ("assign", "access", "hex")
        ] == find_strong_spans(row.text)
    assert_native_plan(secrets_df)


def test_weak_matches_require_nearby_complementary_match(spark):
    expected = {
        FAKE_SECRET_KEY: [],
        "user=madeup host=db.invalid": [],
        f"pwd=made-up {FAKE_SECRET_KEY}": [],
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": ["access", "key"],
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": ["access"],
        "user=madeup pwd=made-up host=db.invalid": ["account", "passphrase", "server"],
        "postgres://db.invalid/main with password: made-up": ["service", "assign"],
        "see https://news.invalid/a, token=made-up": ["assign"],
        "user=madeup"
        + " " * MAX_PAIR_DISTANCE
        + "pwd=made-up": ["account", "passphrase"],
        "user=madeup" + " " * (MAX_PAIR_DISTANCE + 1) + "pwd=made-up": [],
        "user=madeup pwd=made-up " * 3000: ["account", "passphrase"] * 3000,
    }
    assert (
        dict(
            collect_tuples(
                find_secrets(make_documents_df(spark, list(expected))),
                "text",
                "secret_spans.kind",
            )
        )
        == expected
    )


def test_all_account_fields_are_paired_with_secret_and_redacted(spark):
    names = [
        "user",
        "user_name",
        "login",
        "client_id",
        "keyid",
        "app_id",
        "appid",
        "APP_ID",
    ]
    expected = {f"{name}=madeup pwd=made-up": "# #" for name in names} | {
        "app_id=madeup": "app_id=madeup"
    }
    secrets_df = find_secrets(make_documents_df(spark, list(expected)))
    assert (
        dict(
            secrets_df.select(
                "text", redact_spans(F.col("text"), F.col("secret_spans"), "#")
            ).collect()
        )
        == expected
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected = {
        None: None,
        "clean": "clean",
        HEX: "#",
        f'é😀 token = "{HEX}" and {FAKE_ACCESS_KEY_ID}, {FAKE_SECRET_KEY}.': 'é😀 #" and #, #.',
        f"token={HEX}.{HEX}.z end": "# end",
        f"\ufeff{HEX}\ufeff " * 50_000: "\ufeff#\ufeff " * 50_000,
    }
    secrets_df = find_secrets(make_documents_df(spark, list(expected)))
    assert (
        dict(
            secrets_df.select(
                "text", redact_spans(F.col("text"), F.col("secret_spans"), "#")
            ).collect()
        )
        == expected
    )


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []
