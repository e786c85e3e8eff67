import pytest

from chartloom.cli import build_parser, main, run_job
from chartloom.inference.service import URL_SETTING
from chartloom.plans.registry import JOBS
from tests.support import (
    START,
    make_batch,
    make_chat_stub,
    experiment,
    make_label,
    make_reply,
    setting,
    collect_tuples,
    write_tables,
)


def test_help_lists_every_job():
    assert all(name in build_parser().format_help() for name in JOBS)


def test_option_types_are_inferred_from_defaults():
    args = build_parser().parse_args(
        "resume_extraction data --groups-per-wave 5 --group-size none".split()
    )
    assert (args.groups_per_wave, args.group_size, args.experiment_id) == (
        5,
        None,
        "exp_001",
    )


def test_run_then_report(spark, awkward_dir, store, tmp_path, capsys):
    options = [
        "--experiment-id",
        "mine",
        "--model-name",
        "rule",
        "--backend",
        "rules",
        "--output",
        store.path,
    ]
    main(["run_experiment", awkward_dir, *options], spark)
    assert "mine" in capsys.readouterr().out
    main(
        [
            "top_codes",
            awkward_dir,
            "--count",
            "2",
            "--output",
            store.path,
            "--save",
            str(tmp_path / "top"),
        ],
        spark,
    )
    assert [
        row.experiment_id for row in spark.read.parquet(str(tmp_path / "top")).collect()
    ] == ["mine", "mine"]


def test_recorded_calls_are_scored_against_merged_labels_validated_and_listed(
    spark, store, tmp_path
):
    def run_command(job, source, *options):
        args = build_parser().parse_args(
            [job, source, "--output", store.path, *options]
        )
        return run_job(spark, args)

    upload = {"file_name": "labels.csv", "uploaded_at": START}
    lines = enumerate(["member_id,expected_icd10_codes,notes", "p,A01,"], 1)
    data_dir = write_tables(
        tmp_path / "data",
        batched_events=[make_batch("p", 1, "B20")],
        ground_truth=[make_label("p", "B20")],
        experiments=[experiment("paid")],
        coder_uploads=[
            upload | {"line_id": n, "line_number": n, "line_text": text}
            for n, text in lines
        ],
    )
    with setting(spark, URL_SETTING, make_chat_stub(content=make_reply("A01"))[1]):
        run_command("live_model_extraction", data_dir, "--experiment-id", "paid")
    run_command("merge_truth_uploads", data_dir)
    layered_source = f"{data_dir}+store:{store.path}"
    run_command("run_experiment", layered_source, "--experiment-id", "paid")
    assert (
        collect_tuples(
            run_command("validate_results", data_dir), "experiment_id", "passed"
        )
        == [("paid", True)] * 3
    )
    run_command(
        "run_experiment",
        layered_source,
        "--experiment-id",
        "rule",
        "--model-name",
        "rule",
        "--backend",
        "rules",
    )
    summaries_df = run_command("report_latest_summaries", data_dir)
    assert collect_tuples(
        summaries_df, "recency_rank", "experiment_id", "micro_f1"
    ) == [(1, "rule", 0.0), (2, "paid", 1.0)]


def test_service_backend_requires_endpoint(spark, awkward_dir):
    with pytest.raises(SystemExit, match="model.url"):
        main(["run_experiment", awkward_dir, "--backend", "service"], spark)
