"""Jobs that stage the sources, group batches into prompts and estimate run size."""

from pyspark.sql import DataFrame, SparkSession

from chartloom.inference.prompts import build_coding_requests
from chartloom.operators.batching import (
    GROUP_KEY,
    build_fixed_size_groups,
    group_batches,
)
from chartloom.operators.packing import build_token_budget_groups
from chartloom.operators.planning import (
    fit_tokens_per_char,
    forecast_runs,
    find_pending_requests,
    find_stale_replies,
    compute_token_quantiles,
)
from chartloom.plans.defaults import GROUP_SIZE, GROUPED_EXPERIMENT
from chartloom.sources.inputs import Inputs


def stage_batched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the clinical batches, with renamed columns and token estimates, as the temp view stg_batched_events."""
    staged = Inputs(spark, data_dir).batches.drop("loaded_at")
    staged.createOrReplaceTempView("stg_batched_events")
    return staged


def stage_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the expected codes, with each list split into an array, as the temp view stg_ground_truth."""
    staged = Inputs(spark, data_dir).truth
    staged.createOrReplaceTempView("stg_ground_truth")
    return staged


def chunked_batch_groups(
    spark: SparkSession, data_dir: str, *, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Split each chart into fixed-size batch groups and concatenate each group's text."""
    return build_fixed_size_groups(Inputs(spark, data_dir).batches, group_size)


def token_budget_groups(
    spark: SparkSession, data_dir: str, *, budget_tokens: int = 2000
) -> DataFrame:
    """Pack each chart's consecutive batches into groups that fit a token budget."""
    return build_token_budget_groups(Inputs(spark, data_dir).batches, budget_tokens)


def build_prompts(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_id: str = GROUPED_EXPERIMENT,
    group_size: int = GROUP_SIZE
) -> DataFrame:
    """Show the messages and call options that an experiment would send for each batch group."""
    inputs = Inputs(spark, data_dir)
    requests = build_coding_requests(
        group_batches(inputs.batches, group_size), inputs.experiment(experiment_id)
    )
    return requests.select(
        *GROUP_KEY,
        "batch_group_range",
        "messages",
        "model_name",
        "max_tokens",
        "temperature"
    )


def pending_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each experiment's batch groups that have no reply yet."""
    inputs = Inputs(spark, data_dir)
    return find_pending_requests(inputs.batches, inputs.calls, inputs.experiments)


def stale_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List replies whose batch range no longer matches the patient's chart, flagging those superseded by newer ones."""
    inputs = Inputs(spark, data_dir)
    return find_stale_replies(inputs.batches, inputs.calls, inputs.experiments)


def run_size_forecast(
    spark: SparkSession, data_dir: str, *, prompt_limit_tokens: int = 8000
) -> DataFrame:
    """Forecast each experiment's call count, token usage and number of prompts over the token limit."""
    inputs = Inputs(spark, data_dir)
    return forecast_runs(inputs.batches, inputs.experiments, prompt_limit_tokens)


def approx_token_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of tokens per batch, to help choose group sizes and budgets."""
    return compute_token_quantiles(Inputs(spark, data_dir).batches)


def fit_token_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each model's tokens-per-character ratio from the usage reported by the service."""
    inputs = Inputs(spark, data_dir)
    return fit_tokens_per_char(
        inputs.batches, inputs.calls_to_parse, inputs.experiments
    )
