"""Check that tables that scale with patient count are never broadcast via the driver, even if their files are small."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from chartloom.plans.registry import JOBS

ERROR_ANALYSES = [
    "code_outcomes",
    "code_confusions",
    "code_regressions",
    "scores_by_chart_size",
    "explicit_vs_inferred",
    "denied_mentions",
    "bootstrap_f1_interval",
    "catalog_rollup",
    "category_level_summary",
    "evidence_threshold_sweep",
    "experiment_comparison",
    "production_readiness",
    "review_sample",
    "confusion_families",
    "per_code_metrics",
]


@pytest.fixture
def plans_of(spark, awkward_dir, monkeypatch, capsys):
    """Return a function that captures the physical plans of a job's intermediate tables and result."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    def explain_job(name):
        JOBS[name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return explain_job


@pytest.mark.parametrize("name", ERROR_ANALYSES)
def test_joins_on_patient_id_are_not_broadcast(plans_of, name):
    join_strategies = re.findall(r"(\w+Join) \[.*patient_id", plans_of(name))
    assert join_strategies and "BroadcastHashJoin" not in join_strategies
