"""Estimate a run's requests and token usage before incurring model costs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.dates import month_label
from chartloom.functions.json_values import integer_at
from chartloom.functions.ranges import format_range
from chartloom.functions.text import CHARS_PER_TOKEN
from chartloom.inference.prompts import SENDABLE_CONDITION
from chartloom.operators.batching import chart_order, get_chart_metadata
from chartloom.operators.coverage import (
    BATCH_KEYS,
    join_by_batch_range,
    split_hot_batches,
)
from chartloom.operators.replies import with_envelope
from chartloom.sources.calls import (
    CALL_KEYS,
    CASE_KEYS,
    REQUEST_KEYS,
    deduplicate_calls,
    latest_first_order,
)
from chartloom.toolkit.ordering import (
    top_n_per_key,
    with_preceding_aggregates,
    with_position,
)
from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import collect_bounded, lookup_join

WHOLE_CHART = 0
QUANTILES = {"p50_tokens": 0.5, "p90_tokens": 0.9, "p99_tokens": 0.99}
QUANTILE_ACCURACY = 10_000


def _with_group_size(experiments: DataFrame) -> DataFrame:
    return experiments.selectExpr(
        "*", f"greatest(batch_group_size, {WHOLE_CHART}) AS group_size"
    )


def _plan_groups(
    batches: DataFrame, order: list[str], experiments: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return the sendable groups for every group size in use. Charts are sorted only once for all sizes."""
    sizes = [
        row[0]
        for row in collect_bounded(
            experiments.select("group_size").distinct(), "group sizes"
        )
    ]

    def aggregate_groups(positioned: DataFrame) -> DataFrame:
        exploded = positioned.withColumn(
            "group_size", F.explode(F.lit(sizes).cast("array<bigint>"))
        )
        group_number = F.expr(
            f"if(group_size = {WHOLE_CHART}, 0, position div group_size) AS group_number"
        )
        group_range = format_range(F.min("batch_number"), F.max("batch_number")).alias(
            "batch_group_range"
        )
        return exploded.groupBy("patient_id", "group_size", group_number).agg(
            group_range, *aggregates
        )

    valid_batches = batches.filter("patient_id IS NOT NULL")
    return with_position(
        valid_batches, ["patient_id"], chart_order(order), then=aggregate_groups
    ).filter(SENDABLE_CONDITION)


def _plan_ranges(batches: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return each patient's ranges per group size. Ties on batch_number don't affect ranges, so no text is read."""
    groups = _plan_groups(
        batches.select("patient_id", "batch_number"), ["batch_number"], experiments
    )
    return groups.drop("group_number").distinct()


def find_pending_requests(
    batches: DataFrame, calls: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Return each experiment's unanswered requests with their failed call counts.

    `patient_has_reply` flags patients who have a reply for another range in the same experiment.
    """
    experiments = _with_group_size(experiments)
    requests = (
        _plan_ranges(batches, experiments)
        .join(experiments, "group_size")
        .select(*REQUEST_KEYS)
    )
    attempts = calls.groupBy(*REQUEST_KEYS).agg(
        F.expr("count(DISTINCT response_id) AS failed_calls"),
        F.expr("count(raw_response) > 0 AS answered"),
    )
    attempts = materialize(attempts, "tries")
    answered_patients = (
        attempts.filter("answered")
        .selectExpr(*CASE_KEYS, "true AS patient_has_reply")
        .distinct()
    )
    pending = (
        requests.join(attempts, REQUEST_KEYS, "left")
        .filter("answered IS NOT TRUE")
        .drop("answered")
    )
    return lookup_join(pending, answered_patients, CASE_KEYS).fillna(
        {"failed_calls": 0, "patient_has_reply": False}
    )


def find_stale_replies(
    batches: DataFrame, calls: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Return the given experiments' latest replies whose range no longer exists in the patient's chart.

    `status` is 'no_chart' if the chart has no ranges, 'replaced' if every current range has a reply, and otherwise
    'pending'. Text changes within an unchanged range are not detected.
    """
    sizes = _with_group_size(experiments).select("experiment_id", "group_size")
    chart_keys = ["patient_id", "group_size"]
    ranges = materialize(
        _plan_ranges(batches, sizes).withColumn("present", F.lit(True)), "ranges"
    )
    answered = calls.filter("raw_response IS NOT NULL").select(*CALL_KEYS, "called_at")
    replies = top_n_per_key(
        answered, REQUEST_KEYS, latest_first_order(), 1, "recency"
    ).join(sizes, "experiment_id")
    flagged = materialize(
        replies.join(ranges, [*chart_keys, "batch_group_range"], "left"), "replies"
    )

    range_counts = ranges.groupBy(*chart_keys).agg(F.expr("count(*) AS needed"))
    reply_counts = (
        flagged.filter("present").groupBy(*CASE_KEYS).agg(F.expr("count(*) AS done"))
    )
    chart_ranges = get_chart_metadata(batches).selectExpr(
        "patient_id", "batch_group_range AS chart_range"
    )
    stale = lookup_join(
        lookup_join(flagged.filter("present IS NULL"), range_counts, chart_keys),
        reply_counts,
        CASE_KEYS,
    )
    return lookup_join(stale, chart_ranges, ["patient_id"]).selectExpr(
        *REQUEST_KEYS,
        "response_id",
        "called_at",
        "chart_range",
        "CASE WHEN needed IS NULL THEN 'no_chart' WHEN done = needed THEN 'replaced' ELSE 'pending' END AS status",
    )


def forecast_runs(
    batches: DataFrame, experiments: DataFrame, prompt_limit_tokens: int
) -> DataFrame:
    """Estimate each experiment's call count, prompt tokens, oversized prompts and maximum reply tokens."""
    plans = _with_group_size(experiments).selectExpr(
        "experiment_id",
        "group_size",
        "max_tokens",
        "length(system_message || prompt_intro || prompt_closing) wording",
    )
    order = ["batch_number", "clinical_text"]
    chars = F.expr("coalesce(sum(length(clinical_text)), 0) AS chars")
    groups = _plan_groups(batches.select("patient_id", *order), order, plans, chars)
    # Pre-aggregate groups by length to keep the join on the low-cardinality group_size key small.
    length_counts = groups.groupBy("group_size", "chars").count()
    prompts = plans.join(length_counts, "group_size", "left").selectExpr(
        "*", f"(chars + wording) / {CHARS_PER_TOKEN} tokens"
    )
    return prompts.groupBy("experiment_id").agg(
        F.expr("coalesce(sum(count), 0) AS planned_calls"),
        F.expr("coalesce(sum(count * tokens), 0) AS estimated_tokens"),
        F.expr("max(tokens) AS largest_prompt_tokens"),
        F.expr(
            f"sum(if(tokens > {prompt_limit_tokens}, count, 0)) AS oversized_prompts"
        ),
        F.expr("coalesce(sum(count * max_tokens), 0) AS max_reply_tokens"),
    )


def compute_token_quantiles(batches: DataFrame) -> DataFrame:
    """Compute approximate quantiles of batch token counts, per load month and overall ('all')."""
    periods = F.explode(F.array(month_label("loaded_at"), F.lit("all")))
    with_period = batches.filter("clinical_text IS NOT NULL").withColumn(
        "period", periods
    )
    summary = with_period.groupBy("period").agg(
        F.expr("count(*) AS batches"),
        F.expr("max(estimated_tokens) AS largest_tokens"),
        F.percentile_approx(
            "estimated_tokens", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    return summary.selectExpr(
        "* EXCEPT (quantiles)",
        *(f"quantiles[{i}] {name}" for i, name in enumerate(QUANTILES)),
    )


def _count_chars_sent(calls: DataFrame, batches: DataFrame) -> DataFrame:
    """For each response_id, count the characters in its range that had been loaded by the time of the call."""
    loads = batches.dropna(subset=BATCH_KEYS).select(
        *BATCH_KEYS, "loaded_at", F.expr("text_length AS chars")
    )
    regular_loads, hot_loads = split_hot_batches(loads)
    chars_sent = (
        join_by_batch_range(calls, regular_loads)
        .filter("loaded_at <= called_at")
        .select("response_id", "chars")
    )
    if hot_loads is not None:
        chars_sent = chars_sent.unionByName(_compute_cumulative_chars(calls, hot_loads))
    return chars_sent.groupBy("response_id").agg(F.expr("sum(chars) AS chars"))


def _compute_cumulative_chars(calls: DataFrame, loads: DataFrame) -> DataFrame:
    """Compute the characters loaded per batch as of each covering call, using a running sum over a merged timeline."""
    call_batches = join_by_batch_range(calls, loads.select(*BATCH_KEYS).distinct())
    call_events = call_batches.selectExpr(
        *BATCH_KEYS, "called_at AS happened_at", "response_id"
    )
    load_events = loads.groupBy(*BATCH_KEYS, F.expr("loaded_at AS happened_at")).agg(
        F.expr("sum(chars) AS added")
    )
    timeline = materialize(
        load_events.unionByName(call_events, allowMissingColumns=True), "timeline"
    )
    loads_first_order = ["happened_at", F.asc_nulls_first("response_id")]
    totals = with_preceding_aggregates(
        timeline, BATCH_KEYS, loads_first_order, sums={"chars": "added"}
    )
    return totals.filter("response_id IS NOT NULL").select("response_id", "chars")


def fit_tokens_per_char(
    batches: DataFrame, calls: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Fit a per-model least-squares regression of reported prompt tokens on characters of chart text sent."""
    token_usage = with_envelope(calls).select(
        *CALL_KEYS,
        "called_at",
        integer_at("envelope", "usage.prompt_tokens").alias("y"),
    )
    models = experiments.select("experiment_id", "model_name")
    observed = materialize(
        deduplicate_calls(token_usage.filter("y IS NOT NULL")).join(
            models, "experiment_id"
        ),
        "metered",
    )
    samples = observed.join(
        _count_chars_sent(observed, batches), "response_id", "left"
    ).selectExpr("*", "nvl(chars, 0) AS x")
    return samples.groupBy("model_name").agg(
        F.expr("count(*) AS calls"),
        F.expr("if(min(x) < max(x), regr_slope(y, x), NULL) AS tokens_per_char"),
        F.expr("if(min(x) < max(x), regr_intercept(y, x), NULL) AS overhead_tokens"),
        F.expr(
            "if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared"
        ),
    )
