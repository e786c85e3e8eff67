"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from chartloom import Inputs
from chartloom.plans.registry import JOBS
from chartloom.sources.staging import filter_patients
from chartloom.toolkit.skew import split_hot_keys
from tests.support import make_batch, setting, write_tables


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""

    def explain(name):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
            JOBS[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "top_codes",
        "code_outcomes",
        "response_compliance",
        "repeat_call_stability",
        "token_usage_daily",
    ],
)
def test_envelope_and_body_are_each_parsed_once_in_jvm(plan_of, name):
    plan = plan_of(name)
    assert plan.count("parseJson") == 2
    assert not re.search("Python|Arrow|Pandas|Cartesian|Broadcast", plan)


def test_superseded_replies_are_dropped_before_shuffle(plan_of):
    assert "row_number(), 1, Partial" in plan_of("evidence_items")


def test_non_skewed_charts_are_shuffled_once(plan_of):
    assert plan_of("chunked_batch_groups").count("hashpartitioning") == 1


@pytest.mark.parametrize(
    "name", ["pending_groups", "extraction_totals", "report_extraction_summary"]
)
def test_unused_text_column_is_pruned(plan_of, name):
    schemas = re.findall("ReadSchema: (.*)", plan_of(name))
    assert any("batch_number" in schema for schema in schemas)
    assert not any("batched_events" in schema for schema in schemas)


def test_small_patient_filter_is_pushed_down(spark, sample_dir, capsys):
    filter_patients(Inputs(spark, sample_dir).batches, ["1001", "1002"]).explain(
        "formatted"
    )
    assert "PushedFilters: [In(member_id, [1001,1002])]" in capsys.readouterr().out


def test_code_outcomes_scans_each_table_once(plan_of):
    plan = plan_of("code_outcomes")
    assert (plan.count("ReadSchema"), plan.count("hashpartitioning")) == (2, 4)


def test_calls_are_deduplicated_without_sort(plan_of):
    assert "Sort" not in plan_of("parse_responses")


@pytest.mark.parametrize("name", ["report_source_preview", "report_ground_truth"])
def test_reports_are_sorted_once(plan_of, name):
    assert len(re.findall(r"\(\d+\) Sort", plan_of(name))) == 1


def test_split_hot_keys_prunes_text_and_pushes_down_filter(
    spark, many_hot_keys, tmp_path, capsys
):
    batches = Inputs(
        spark,
        write_tables(tmp_path, batched_events=[make_batch("hot", n) for n in range(9)]),
    ).batches
    unreadable_df = batches.withColumn(
        "clinical_text", F.raise_error(F.col("clinical_text"))
    )
    _, hot_df = split_hot_keys(unreadable_df, ["patient_id"])
    hot_df.explain("formatted")
    assert "EqualTo(member_id,hot)" in capsys.readouterr().out
