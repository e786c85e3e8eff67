"""Combine each patient's batches into the groups that are sent to the model.

Every grouping returns GROUP_COLUMNS. Null patient ids are treated as one patient, and duplicate rows are counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.ranges import format_range
from chartloom.toolkit.ordering import top_n_per_key, sort_into_slices, with_position
from chartloom.toolkit.skew import split_hot_keys

# Delimiter between batch texts in a prompt.
BATCH_SEPARATOR = "\n\n---BATCH SEPARATOR---\n\n"

GROUP_KEY = ["patient_id", "group_number"]
GROUP_COLUMNS = [
    *GROUP_KEY,
    "batch_count",
    "batch_group_range",
    "min_date",
    "max_date",
    "clinical_text",
]
BATCH_COLUMNS = ["batch_number", "clinical_text", "min_event_date", "max_event_date"]
BATCH_NUMBER_ORDER = "batch_number IS NULL, batch_number"

# Spark rows are limited to 2 GiB, and a request stores its text twice: on its own and inside the prompt.
MAX_CHART_BYTES = 1020 * 2**20
CHART_TOO_LARGE_MESSAGE = "The chart of patient %s is too large for one request. Give the experiment a batch_group_size."
TEXT_BYTES_EXPR = f"bigint(octet_length(clinical_text)) + {len(BATCH_SEPARATOR)}"


def chart_order(columns: list[str] = BATCH_COLUMNS) -> list[Column]:
    """Return the sort order for a chart's batches. Later columns only break ties between resent batches."""
    return [F.asc_nulls_last(column) for column in columns]


def _as_spans(batches: DataFrame) -> DataFrame:
    """Convert each batch to a single-batch span, which `_merge_spans` can aggregate repeatedly."""
    return batches.selectExpr(
        "*",
        "bigint(1) AS batch_count",
        "batch_number AS first_batch",
        "batch_number AS last_batch",
        "min_event_date AS min_date",
        "max_event_date AS max_date",
    )


def _merge_spans(spans: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Aggregate to one span per key, concatenating non-null texts sorted by `order_by` (null if there are none)."""
    texts = F.expr(
        f"sort_array(collect_list(struct({order_by}, clinical_text))).clinical_text"
    )
    return spans.groupBy(*keys).agg(
        F.expr("sum(batch_count) AS batch_count"),
        F.expr("min(first_batch) AS first_batch"),
        F.expr("max(last_batch) AS last_batch"),
        F.expr("min(min_date) AS min_date"),
        F.expr("max(max_date) AS max_date"),
        F.when(
            F.expr("count(clinical_text) > 0"), F.concat_ws(BATCH_SEPARATOR, texts)
        ).alias("clinical_text"),
    )


def _format_groups(spans: DataFrame) -> DataFrame:
    groups = spans.withColumn(
        "batch_group_range", format_range("first_batch", "last_batch")
    )
    return groups.select(*GROUP_COLUMNS).fillna({"clinical_text": ""})


def build_fixed_size_groups(batches: DataFrame, size: int) -> DataFrame:
    """Split each chart into groups of up to `size` rows. For example, 17 rows at size 8 give groups of 8, 8 and 1."""

    def group_by_position(positioned: DataFrame) -> DataFrame:
        numbered = positioned.withColumn("group_number", F.expr(f"position div {size}"))
        return _merge_spans(_as_spans(numbered), GROUP_KEY, "position")

    df = batches.select("patient_id", *BATCH_COLUMNS)
    return _format_groups(
        with_position(df, ["patient_id"], chart_order(), then=group_by_position)
    )


def _merge_long_charts(batches: DataFrame) -> DataFrame:
    """Merge long charts in two stages: sort and concatenate slices in parallel, then combine the slices per patient."""
    sliced = sort_into_slices(
        batches.withColumn("bytes", F.expr(TEXT_BYTES_EXPR)),
        ["patient_id", *chart_order()],
    )
    chart_sizes = sliced.groupBy("patient_id").agg(F.expr("sum(bytes) AS bytes"))
    if oversized := chart_sizes.filter(f"bytes > {MAX_CHART_BYTES}").first():
        raise ValueError(CHART_TOO_LARGE_MESSAGE % oversized.patient_id)
    partial_spans = _merge_spans(_as_spans(sliced), ["patient_id", "_slice"], "_place")
    return _merge_spans(partial_spans, ["patient_id"], "_slice")


def build_whole_chart_groups(batches: DataFrame) -> DataFrame:
    """Combine each chart into a single group with group_number 0.

    A chart too large for one request row raises an error naming the patient; it is never split automatically.
    """
    regular_batches, skewed_batches = split_hot_keys(
        batches.select("patient_id", *BATCH_COLUMNS), ["patient_id"]
    )
    # Repartition first, since map-side aggregation of the texts would not reduce the shuffle size.
    charts = _merge_spans(
        _as_spans(regular_batches.repartition("patient_id")),
        ["patient_id"],
        BATCH_NUMBER_ORDER,
    )
    size_error = F.raise_error(F.format_string(CHART_TOO_LARGE_MESSAGE, "patient_id"))
    validated_text = F.when(
        F.expr(f"{TEXT_BYTES_EXPR} > {MAX_CHART_BYTES}"), size_error
    ).otherwise(F.col("clinical_text"))
    charts = charts.withColumn("clinical_text", validated_text)
    if skewed_batches is not None:
        charts = charts.unionByName(_merge_long_charts(skewed_batches))
    return _format_groups(charts.withColumn("group_number", F.expr("bigint(0)")))


def group_batches(batches: DataFrame, size: int | None) -> DataFrame:
    """Build groups of at most `size` batches, or one group per chart if `size` is None or less than 1."""
    return (
        build_fixed_size_groups(batches, size)
        if size and size > 0
        else build_whole_chart_groups(batches)
    )


def deduplicate_groups_by_range(groups: DataFrame) -> DataFrame:
    """Keep the first group per non-null patient and range. Ranges repeat only when a batch was resent many times."""
    request_keys = ["patient_id", "batch_group_range"]
    return top_n_per_key(
        groups.dropna(subset=request_keys), request_keys, ["group_number"], 1, "copy"
    ).drop("copy")


def get_chart_metadata(batches: DataFrame) -> DataFrame:
    """Return each chart's batch range and date range without reading the text column."""
    return batches.groupBy("patient_id").agg(
        format_range(F.min("batch_number"), F.max("batch_number")).alias(
            "batch_group_range"
        ),
        F.expr("min(min_event_date) AS min_date"),
        F.expr("max(max_event_date) AS max_date"),
    )
