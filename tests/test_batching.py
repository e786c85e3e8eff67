from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom import Experiment
from chartloom.inference.prompts import build_coding_requests
from chartloom.operators import batching
from chartloom.operators.baselines import match_descriptions, extract_explicit_codes
from chartloom.operators.batching import (
    BATCH_SEPARATOR,
    build_fixed_size_groups,
    group_batches,
    build_whole_chart_groups,
)
from chartloom.operators.coverage import join_by_batch_range
from chartloom.operators.packing import build_token_budget_groups
from chartloom.plans.extracting.jobs import extraction_results
from chartloom.plans.reporting.jobs import extraction_totals
from chartloom.toolkit.skew import HOT_KEY_SETTING
from tests.support import (
    make_batch,
    make_batches_df,
    make_call,
    experiment,
    make_reply,
    setting,
    make_source_df,
    collect_tuples,
    write_tables,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def test_splits_batches_into_fixed_size_groups(spark):
    groups_df = build_fixed_size_groups(
        make_batches_df(spark, *(make_batch("p", n) for n in range(17, 0, -1))), 8
    )
    expected = [(0, 8, "1-8"), (1, 8, "9-16"), (2, 1, "17-17")]
    assert (
        collect_tuples(groups_df, "group_number", "batch_count", "batch_group_range")
        == expected
    )


@pytest.mark.parametrize("size", [None, 0, 8])
def test_grouping_skips_null_text_and_keeps_empty_strings(spark, size):
    rows = [
        make_batch("p", None, "last"),
        make_batch("p", 2, ""),
        make_batch("p", 3, None),
        make_batch("p", 1, "a"),
        make_batch("q", 1, None),
    ]
    groups_df = group_batches(make_batches_df(spark, *rows), size)
    assert collect_tuples(groups_df, "patient_id", "clinical_text") == [
        ("p", BATCH_SEPARATOR.join(["a", "", "last"])),
        ("q", ""),
    ]


def test_hot_key_chart_text_is_concatenated_in_order(spark, many_hot_keys):
    texts = [None] * 9 + [f"text {n}" for n in range(30)] + [None] * 9 + [""] * 4
    charts_df = build_whole_chart_groups(
        make_batches_df(
            spark, *(make_batch("p", n, text) for n, text in enumerate(texts))
        )
    )
    assert collect_tuples(charts_df, "clinical_text") == [
        (BATCH_SEPARATOR.join(text for text in texts if text is not None),)
    ]


def test_hot_key_chart_yields_one_row_with_its_response(spark, many_hot_keys, tmp_path):
    batches = [make_batch("p", n, "text") for n in range(1, 10)]
    calls = [make_call("p", make_reply("A01"), "1-9")]
    data_dir = write_tables(
        tmp_path,
        batched_events=batches,
        llm_responses=calls,
        experiments=[experiment("default")],
    )
    results_df = extraction_results(spark, data_dir)
    assert collect_tuples(
        results_df, "patient_id", "batch_group_range", "num_codes_extracted"
    ) == [("p", "1-9", 1)]
    assert collect_tuples(extraction_totals(spark, data_dir)) == [(1, 1)]


@pytest.mark.parametrize("batches", [2, 40], ids=["ordinary", "hot"])
def test_oversized_chart_raises_error_with_patient_id(
    spark, many_hot_keys, monkeypatch, batches
):
    monkeypatch.setattr(batching, "MAX_CHART_BYTES", 300)
    batches_df = make_batches_df(
        spark,
        make_batch("small", 1, "x"),
        *(make_batch("large", n, "x" * 200) for n in range(batches)),
    )
    with pytest.raises(Exception, match="patient large .* batch_group_size"):
        build_whole_chart_groups(batches_df).collect()


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["p", "p", None]),
            st.sampled_from([0, 0, 1, 1, 2, 5, 12, 13]),
        ),
        min_size=40,
    )
)
def test_hot_key_packing_matches_sequential_scan(spark, sizes):
    groups = {}
    for patient_id, size in sizes:
        patient_groups = groups.setdefault(patient_id, [])
        if patient_groups and sum(patient_groups[-1]) + size <= 12:
            patient_groups[-1].append(size)
        else:
            patient_groups.append([size])
    batches_df = make_batches_df(
        spark,
        *(
            make_batch(patient_id, n, "x" * size)
            for n, (patient_id, size) in enumerate(sizes)
        ),
    )
    with setting(spark, HOT_KEY_SETTING, 3):
        actual = collect_tuples(
            build_token_budget_groups(batches_df, 3),
            "patient_id",
            "group_number",
            "batch_count",
            "estimated_tokens",
        )
    expected = {
        (patient_id, n, len(g), sum(g) / 4)
        for patient_id, patient_groups in groups.items()
        for n, g in enumerate(patient_groups)
    }
    assert len(actual) == len(expected) and set(actual) == expected


def test_range_join_matches_exact_batches_for_any_range_width(spark):
    batch_numbers = [-1, 0, 1, 7, 8, 9, 2047, 2048, 2049, 70_000, 2**40, 2**63 - 1]
    ranges = [
        (low, high) for low in batch_numbers[1:] for high in [*batch_numbers[1:], 2**70]
    ]
    range_labels = [f"{low}-{high}" for low, high in ranges] + [
        "",
        "-1-8",
        "1-",
        "1 - 8",
        "1-8\n",
        f"{2**70}-{2**71}",
    ]
    requests_df = spark.createDataFrame(
        [("p", label) for label in range_labels],
        "patient_id string, batch_group_range string",
    )
    batches_df = spark.createDataFrame(
        [(p, n) for p in "pq" for n in batch_numbers],
        "patient_id string, batch_number long",
    )
    expected = sorted(
        (f"{low}-{high}", n)
        for low, high in ranges
        for n in batch_numbers
        if low <= n <= high
    )
    assert (
        collect_tuples(
            join_by_batch_range(requests_df, batches_df),
            "batch_group_range",
            "batch_number",
        )
        == expected
    )


def test_prompts_keep_special_characters_and_mark_missing_dates(spark):
    experiment = Experiment(
        "e",
        "E",
        "m",
        system_message="It's {x}",
        prompt_intro="100%s",
        prompt_closing='"$1\\',
    )
    batches_df = make_batches_df(
        spark,
        make_batch("p", 3, "%d {0}", dates=(None, date(2024, 2, 29))),
        make_batch(None, 1),
    )
    patient_row, null_patient_row = collect_tuples(
        build_coding_requests(build_whole_chart_groups(batches_df), experiment),
        "patient_id",
        "messages.content",
    )
    assert patient_row[1] == [
        "It's {x}",
        '100%s\n\nPATIENT ID: p\nBATCH GROUP RANGE: 3-3\nDATE RANGE: N/A to 2024-02-29\n\nDATA:\n%d {0}\n\n"$1\\',
    ]
    assert null_patient_row[1] == ["It's {x}", None]


def test_explicit_codes_match_whole_tokens_only(spark):
    text = "A01. (B20.5), C33.901A... éD40 | xE11 E11x e11 .E11 E11.12345 E11.1.2 E1 E111 E11.a"
    codes_df = extract_explicit_codes(make_batches_df(spark, make_batch("p", 1, text)))
    assert collect_tuples(codes_df, "icd10_code") == [
        ("A01",),
        ("B20.5",),
        ("C33.901A",),
        ("D40",),
    ]


def test_descriptions_match_ascii_words_only(spark):
    catalog_df = make_source_df(
        spark,
        "code_catalog",
        [{"icd10_code": "A01", "description": "Sore knee", "billable": True}],
    )
    texts = [
        "SORE,\nknee; sore knee",
        "sore knees",
        "sore \N{KELVIN SIGN}nee",
        "x " * 50_000 + "soreéknee",
    ]
    batches_df = make_batches_df(
        spark, *(make_batch(str(n), n, text) for n, text in enumerate(texts))
    )
    assert collect_tuples(
        match_descriptions(batches_df, catalog_df), "patient_id", "matching_rows"
    ) == [("0", 1), ("3", 1)]
