"""Model service monitoring: patient coverage, format compliance, token usage and code drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.codes import CODES_FIELD, extract_code_items
from chartloom.functions.dates import month_label, month_start
from chartloom.functions.json_values import (
    EMPTY_STRUCT_ARRAY_TYPE,
    integer_at,
    text_at,
    value_at,
)
from chartloom.functions.text import OPENING_FENCE
from chartloom.operators.codes import case_codes
from chartloom.operators.replies import (
    TEXT_PATHS,
    get_current_replies,
    parse_replies,
    reply_summary,
)
from chartloom.sources.calls import (
    CALL_KEYS,
    CASE_KEYS,
    REQUEST_KEYS,
    deduplicate_calls,
)
from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import lookup_join

# Funnel stages a labelled patient can reach in an experiment, in pipeline order.
STAGES = ("no_batches", "not_called", "failed", "unparsable", "no_codes", "evaluated")

# Format constraints specified in the prompt.
SUMMARY_LINES = (5, 8)
MAX_SENTENCES = 3
SENTENCE_END = r"[.!?](?= |\n|\z)"

# HyperLogLog sketches with 2**14 registers have a relative error of about 0.8%.
SKETCH_BITS = 14


def compute_coverage(
    batches: DataFrame, truth: DataFrame, calls: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Count patients with ground truth by the furthest of the STAGES they reach, per experiment.

    Patients without calls are counted by subtracting those with calls from the total, which avoids a cross join of
    experiments and patients.
    """
    no_batches, not_called, failed, unparsable, no_codes, evaluated = range(len(STAGES))
    patients_with_batches = batches.selectExpr(
        "patient_id", f"{not_called} AS idle_stage"
    ).distinct()
    patients = (
        truth.select("patient_id")
        .dropna()
        .distinct()
        .join(patients_with_batches, "patient_id", "left")
    )
    patients = materialize(patients.fillna({"idle_stage": no_batches}), "members")
    initial_counts = dict(patients.groupBy("idle_stage").count().collect())

    reply_stages = get_current_replies(
        calls, {"items": F.array_size(extract_code_items("body"))}
    ).selectExpr(
        *CASE_KEYS,
        f"if(items > 0, {evaluated}, if(status = 'parsed', {no_codes}, {unparsable})) AS stage",
    )
    all_stages = reply_stages.unionByName(
        calls.selectExpr(*CASE_KEYS, f"{failed} AS stage")
    )
    case_stages = (
        all_stages.groupBy(*CASE_KEYS)
        .agg(F.expr("max(stage) AS stage"))
        .join(patients, "patient_id")
    )
    stage_deltas = case_stages.selectExpr(
        "experiment_id", "stack(2, stage, 1L, idle_stage, -1L) AS (stage, patients)"
    )
    stack_args = ", ".join(
        f"{stage}, {initial_counts.get(stage, 0)}L"
        for stage in (no_batches, not_called)
    )
    initial_totals = experiments.selectExpr(
        "experiment_id", f"stack(2, {stack_args}) AS (stage, patients)"
    )
    totals = (
        initial_totals.unionByName(stage_deltas)
        .groupBy("experiment_id", "stage")
        .agg(F.expr("sum(patients) AS patients"))
    )
    return (
        totals.filter("patients > 0")
        .join(experiments, "experiment_id", "left_semi")
        .select(
            "experiment_id",
            F.get(F.lit(list(STAGES)), "stage").alias("stage"),
            "patients",
            F.expr(f"patients / {sum(initial_counts.values())} AS share"),
        )
    )


def check_format_compliance(calls: DataFrame) -> DataFrame:
    """Count the current replies and code items that violate each format rule, per experiment."""

    def flag_violation(condition: Column) -> Column:
        return (F.isnotnull("body") & condition).cast("int")

    def matches_request(field: str) -> Column:
        return text_at("body", f"{field}").eqNullSafe(F.col(field))

    def check_item(item: Column) -> Column:
        justification = F.coalesce(item["justification"], F.lit(""))
        return F.struct(
            (justification == "").alias("no_justification"),
            (F.regexp_count(justification, F.lit(SENTENCE_END)) > MAX_SENTENCES).alias(
                "long_justification"
            ),
            (item["evidence_count"] == 0).alias("no_evidence"),
        )

    line_count = F.regexp_count(
        F.coalesce(reply_summary(), F.lit("")), F.lit(r"[^\n]+")
    )
    reply_violations = {
        "unparsable": F.isnull("body").cast("int"),
        "wrong_patient": flag_violation(~matches_request("patient_id")),
        "wrong_range": flag_violation(~matches_request("batch_group_range")),
        "codes_not_array": flag_violation(
            F.isnull(value_at("body", CODES_FIELD, EMPTY_STRUCT_ARRAY_TYPE))
        ),
        "bad_summary": flag_violation(~line_count.between(*SUMMARY_LINES)),
    }
    items = F.coalesce(
        F.transform(
            extract_code_items("body", ["justification", "evidence_count"]), check_item
        ),
        F.array(),
    )
    item_violations = ("no_justification", "long_justification", "no_evidence")
    return (
        get_current_replies(calls, {**reply_violations, "items": items})
        .groupBy("experiment_id")
        .agg(
            F.expr("count(*) AS replies"),
            *(
                F.expr(f"sum({violation}) AS {violation}")
                for violation in reply_violations
            ),
            F.expr("sum(size(items)) AS code_items"),
            *(
                F.expr(
                    f"sum(size(array_remove(items.{violation}, false))) AS {violation}"
                )
                for violation in item_violations
            ),
        )
    )


def summarize_response_formats(calls: DataFrame) -> DataFrame:
    """Count total and parsed replies by experiment, JSON path of the text, and presence of a code fence."""
    matched_paths = (
        F.when(text_at("envelope", path).isNotNull(), path) for path in TEXT_PATHS
    )
    reply_formats = parse_replies(calls.filter("raw_response IS NOT NULL")).select(
        "response_id",
        "experiment_id",
        "status",
        F.coalesce(*matched_paths, F.lit("bare")).alias("text_location"),
        F.col("llm_response").rlike(OPENING_FENCE).alias("fenced"),
    )
    return (
        deduplicate_calls(reply_formats)
        .groupBy("experiment_id", "text_location", "fenced")
        .agg(
            F.expr("count(*) AS replies"),
            F.expr("count_if(status = 'parsed') AS parsed"),
        )
    )


def summarize_error_recovery(calls: DataFrame) -> DataFrame:
    """Count failed calls, affected requests and requests that later got a reply, per experiment and error."""
    unique_calls = deduplicate_calls(
        calls.selectExpr(
            *CALL_KEYS, "called_at", "error_message", "raw_response IS NULL AS failed"
        )
    )
    call_stats = unique_calls.groupBy(*REQUEST_KEYS, "failed", "error_message").agg(
        F.expr("count(*) AS calls"), F.expr("max(called_at) AS last_at")
    )
    call_stats = materialize(call_stats, "call-kinds")
    replies = (
        call_stats.filter("NOT failed")
        .groupBy(*REQUEST_KEYS)
        .agg(F.expr("max(last_at) AS answered_at"))
    )
    return (
        lookup_join(call_stats.filter("failed"), replies, REQUEST_KEYS)
        .groupBy("experiment_id", "error_message")
        .agg(
            F.expr("sum(calls) AS failed_calls"),
            F.expr("count(*) AS requests"),
            F.expr("count_if(answered_at >= last_at) AS recovered_requests"),
        )
    )


def compute_daily_token_usage(calls: DataFrame) -> DataFrame:
    """Compute token usage per experiment and day, including tokens wasted on unparsable or superseded replies."""
    usage = parse_replies(calls).select(
        *CALL_KEYS,
        "called_at",
        "status",
        integer_at("envelope", "usage.prompt_tokens").alias("prompt"),
        integer_at("envelope", "usage.completion_tokens").alias("completion"),
    )
    usage = deduplicate_calls(usage).selectExpr(
        "*", "date(called_at) AS call_date", "prompt + completion AS spent"
    )
    # Pre-aggregate by request and day to keep window partitions small regardless of the retry count.
    daily_request_usage = usage.groupBy(*REQUEST_KEYS, "call_date").agg(
        F.expr("count(*) AS calls"),
        F.expr("count(spent) AS metered_calls"),
        F.expr("sum(nvl2(spent, prompt, 0)) AS prompt_tokens"),
        F.expr("sum(nvl2(spent, completion, 0)) AS completion_tokens"),
        F.expr(
            "max_by(if(status = 'parsed', nvl(spent, 0), 0), struct(called_at, response_id))"
            " FILTER (WHERE status != 'failed') AS usable"
        ),
    )
    last_reply_date = f"max(nvl2(usable, call_date, NULL)) OVER (PARTITION BY {', '.join(REQUEST_KEYS)})"
    with_used_tokens = daily_request_usage.selectExpr(
        "*", f"if(call_date = {last_reply_date}, usable, 0) AS used"
    )
    daily_totals = with_used_tokens.groupBy("experiment_id", "call_date").agg(
        *(
            F.sum(name).alias(name)
            for name in ("calls", "metered_calls", "prompt_tokens", "completion_tokens")
        ),
        F.expr("sum(prompt_tokens + completion_tokens - used) AS wasted_tokens"),
    )
    running_total = "sum(prompt_tokens + completion_tokens) OVER (PARTITION BY experiment_id ORDER BY call_date)"
    return daily_totals.selectExpr("*", f"{running_total} AS tokens_to_date")


def compute_monthly_drift(codes: DataFrame) -> DataFrame:
    """Compute each experiment's monthly code drift as total variation distance from the previous month with codes."""
    month_keys = ["experiment_id", "month_start"]
    assignments = case_codes(
        codes.withColumn("month_start", month_start("extracted_at")), "month_start"
    ).distinct()
    counts = materialize(
        assignments.groupBy(*month_keys, "icd10_code").count(), "monthly-codes"
    )
    month_window = "OVER (PARTITION BY experiment_id ORDER BY month_start)"
    monthly_totals = (
        counts.groupBy(*month_keys)
        .agg(F.expr("sum(count) AS assignments"))
        .selectExpr(
            "*",
            f"lag(month_start) {month_window} AS last_month",
            f"lag(assignments) {month_window} AS last_assignments",
        )
    )
    previous_counts = counts.selectExpr(
        "experiment_id",
        "month_start AS last_month",
        "icd10_code",
        "count AS last_count",
    )
    paired = counts.join(monthly_totals, month_keys).join(
        previous_counts, ["experiment_id", "last_month", "icd10_code"], "left"
    )
    # Express the change in share over a common denominator so ties are exact. Increases and decreases cancel out, so
    # the distance equals the sum of the increases, and codes absent from the current month can be ignored.
    share_delta = "CAST(count AS DECIMAL(18)) * last_assignments - CAST(nvl(last_count, 0) AS DECIMAL(18)) * assignments"
    return (
        paired.selectExpr("*", f"{share_delta} AS rise")
        .groupBy(*month_keys, "assignments")
        .agg(
            F.expr(
                "double(sum(greatest(rise, 0))) / assignments / max(last_assignments) AS drift"
            ),
            F.expr(
                "min_by(icd10_code, struct(-rise, icd10_code)) FILTER (WHERE rise IS NOT NULL) AS top_riser"
            ),
        )
    )


def estimate_patients_per_code(codes: DataFrame) -> DataFrame:
    """Count occurrences and approximate distinct patients per code and month, merging HLL sketches for period 'all'."""
    monthly_codes = case_codes(
        codes.withColumn("month", month_label("extracted_at")), "month"
    )
    monthly_sketches = monthly_codes.groupBy("icd10_code", "month").agg(
        F.expr("count(*) AS occurrences"),
        F.expr(f"hll_sketch_agg(xxhash64(patient_id), {SKETCH_BITS}) AS sketch"),
    )
    return (
        monthly_sketches.selectExpr("*", "explode(array(month, 'all')) AS period")
        .groupBy("icd10_code", "period")
        .agg(
            F.expr("sum(occurrences) AS occurrences"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_patients"),
        )
    )
