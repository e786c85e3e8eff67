"""Tests for stale replies, negated codes and cleaned labels, using synthetic charts and hand-computed results."""

from datetime import timedelta

import pytest

from chartloom.analysis.denials import find_negated_codes
from chartloom.plans.diagnosing.jobs import denied_mentions
from chartloom.plans.preparing.jobs import stale_results
from chartloom.plans.scoring.jobs import cleaned_label_summary
from tests.support import (
    START,
    assert_same_rows,
    make_batch,
    make_batches_df,
    make_call,
    run_sql_definition,
    experiment,
    make_label,
    collect_records,
    make_reply,
    collect_tuples,
    write_tables,
)


def test_stale_replies_are_classified_as_replaced_pending_or_no_chart(spark, tmp_path):
    later = START + timedelta(1)
    data_dir = write_tables(
        tmp_path,
        batched_events=[
            *(
                make_batch(patient, n)
                for patient in ("done", "open")
                for n in (1, 2, 3)
            ),
            make_batch("bare", None),
        ],
        experiments=[experiment("default", 2)],
        llm_responses=[
            *(make_call("done", "unparsable", span) for span in ("1-1", "1-2", "3-3")),
            make_call("done", make_reply(), "1-1", called_at=later),
            *(make_call("open", make_reply(), span) for span in ("1-1", "1-2")),
            *(make_call("open", None, span) for span in ("3-3", "7-7")),
            *(make_call(patient, make_reply()) for patient in ("bare", "gone")),
            make_call("gone", make_reply(), experiment_id="unlisted"),
        ],
    )
    columns = ("patient_id", "batch_group_range", "called_at", "chart_range", "status")
    assert collect_tuples(stale_results(spark, data_dir), *columns) == [
        ("bare", "1-1", START, None, "no_chart"),
        ("done", "1-1", later, "1-3", "replaced"),
        ("gone", "1-1", START, None, "no_chart"),
        ("open", "1-1", START, "1-3", "pending"),
    ]


def test_negation_cue_applies_to_subsequent_codes_in_same_sentence(spark, tmp_path):
    first_text = "A01 RULED OUT A02.1, no sign of A03. A04 screened for\nA05 overruled out A06! Ruled out.A07 ruled outs"
    second_text = "Family history of A03 or A08 or A09? A08. \N{LATIN SMALL LETTER LONG S}creened for A10"
    data_dir = write_tables(
        tmp_path,
        batched_events=[
            make_batch("p", 4, first_text),
            make_batch("p", 4, first_text),
            make_batch("p", None, second_text),
            make_batch("p", 1, None),
        ],
        ground_truth=[make_label("p", "A09")],
        llm_responses=[
            make_call(
                "p", make_reply("A02.1", *(f"A{number:02}" for number in range(1, 12)))
            )
        ],
    )
    result = denied_mentions(spark, data_dir)
    assert collect_tuples(result) == [
        ("default", "p", "A02.1", 2, 4, ["ruled out"]),
        ("default", "p", "A03", 3, 4, ["family history of", "no sign of", "ruled out"]),
    ]
    assert_same_rows(
        collect_records(result), run_sql_definition(data_dir, "denied_mentions")
    )


def test_negation_cues_match_literally_and_cover_very_long_sentences(spark):
    charts = make_batches_df(
        spark, make_batch("p", None, "r/o B20 (r/o) " + "A01 " * 100_000)
    )
    assert collect_tuples(find_negated_codes(charts, ["(r/o)"])) == [
        ("p", "A01", 100_000, None, ["(r/o)"])
    ]
    with pytest.raises(ValueError, match="cue"):
        find_negated_codes(charts, [])


def test_label_cleaning_normalizes_formatting_but_does_not_restore_dots(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        ground_truth=[make_label("p", "a01,\tA01,,B201;"), make_label("q", None)],
        llm_responses=[
            make_call("p", make_reply("A01", "B20.1", "?")),
            make_call("q", make_reply("A01")),
        ],
    )
    columns = (
        "total_records",
        "total_extracted_codes",
        "total_expected_codes",
        "total_true_positives",
        "macro_f1",
    )
    assert collect_tuples(cleaned_label_summary(spark, data_dir), *columns) == [
        (2, 4, 2, 1, 0.2)
    ]
