"""Load coders' label files and merge them into the stored ground truth."""

from pyspark.sql import DataFrame

from chartloom.operators.labels import (
    LABEL_COLUMNS,
    get_latest_labels,
    merge_labels,
    parse_uploads,
)
from chartloom.sources.inputs import STORED_TABLE_NAMES
from chartloom.sources.tables import Store
from chartloom.toolkit.scratch import materialize

ACCEPTED_TABLE = "accepted_labels"
QUARANTINE_TABLE = "quarantined_label_lines"
TRUTH_TABLE = STORED_TABLE_NAMES["ground_truth"]


def load_uploads(uploads: DataFrame, store: Store) -> DataFrame:
    """Write valid lines as labels, quarantine the rest with a rejection reason, and return all parsed lines."""
    lines = materialize(parse_uploads(uploads), "label-lines")
    store.table(ACCEPTED_TABLE).replace(
        lines.filter("status = 'ok'").select(*LABEL_COLUMNS)
    )
    rejected = lines.filter("status != 'ok'")
    store.table(QUARANTINE_TABLE).replace(
        rejected.selectExpr("file_name", "line_number", "line_text", "status AS reason")
    )
    return lines


def apply_uploads(
    ground_truth: DataFrame, uploads: DataFrame, store: Store
) -> DataFrame:
    """Merge each member's latest upload into the stored ground truth, seeded from `ground_truth`, and return it.

    The source is never modified, and readers see the previous version until the merge is committed.
    """
    table = store.table(TRUTH_TABLE)
    labels = materialize(get_latest_labels(parse_uploads(uploads)), "labels")
    return table.replace(
        merge_labels(table.read() if table.exists() else ground_truth, labels)
    )
