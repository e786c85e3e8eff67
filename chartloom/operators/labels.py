"""Parse coders' CSV uploads of new and corrected labels and upsert them into the ground truth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.sources.schemas import SOURCE_COLUMNS
from chartloom.toolkit.ordering import top_n_per_key
from chartloom.toolkit.skew import lookup_join

LABEL_COLUMNS = list(SOURCE_COLUMNS["ground_truth"])

# A field is either fully quoted, with inner quotes escaped by doubling, or contains no quotes. Spark's CSV reader
# would silently repair a stray or unclosed quote and accept an incorrect label.
CSV_FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
CSV_RECORD_PATTERN = rf"\A{','.join([CSV_FIELD_PATTERN] * len(LABEL_COLUMNS))}\z"
OUTER_QUOTES_PATTERN = r'\A"|"\z'


def _extract_csv_field(position: int) -> Column:
    unquoted = F.regexp_replace(
        F.regexp_extract("line_text", CSV_RECORD_PATTERN, position),
        OUTER_QUOTES_PATTERN,
        "",
    )
    return F.nullif(F.replace(unquoted, F.lit('""'), F.lit('"')), F.lit(""))


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each non-header line into LABEL_COLUMNS, converting empty fields to null.

    `status` is 'malformed' unless the line has exactly these fields, 'no_member' if the id is missing, else 'ok'.
    """
    fields = {
        name: _extract_csv_field(position)
        for position, name in enumerate(LABEL_COLUMNS, 1)
    }
    status = F.when(
        F.col("line_text").rlike(CSV_RECORD_PATTERN),
        F.expr("nvl2(member_id, 'ok', 'no_member')"),
    )
    return (
        uploads.filter("line_number > 1")
        .withColumns(fields)
        .withColumn("status", status.otherwise("malformed"))
    )


def get_latest_labels(lines: DataFrame) -> DataFrame:
    """Return the most recently uploaded valid line for each member."""
    order = [F.desc("uploaded_at"), F.desc("line_id")]
    latest = top_n_per_key(
        lines.filter("status = 'ok'"), ["member_id"], order, 1, "recency"
    )
    return latest.select(*LABEL_COLUMNS, "line_id")


def merge_labels(ground_truth: DataFrame, labels: DataFrame) -> DataFrame:
    """Upsert `labels`, replacing all rows of each matching member; `last_action` records each row's merge action."""
    join_keys = ["member_id"]
    unchanged = lookup_join(
        ground_truth.select(*LABEL_COLUMNS),
        labels.select(*join_keys),
        join_keys,
        "left_anti",
    )
    existing_members = ground_truth.selectExpr(
        *join_keys, "'updated' AS last_action"
    ).distinct()
    upserts = labels.join(existing_members, join_keys, "left").fillna(
        {"last_action": "inserted"}
    )
    return unchanged.withColumn("last_action", F.lit("kept")).unionByName(
        upserts, allowMissingColumns=True
    )
