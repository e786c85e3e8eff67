"""Precision, recall and F1 from counts of true positives, false positives and false negatives."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTS = ("true_positives", "false_positives", "false_negatives")
RECORD_SCORES = ("precision_score", "recall_score", "f1_score")
MICRO_SCORES = ("micro_precision", "micro_recall", "micro_f1")

# Published scores have four decimal places, so they are exact in basis points.
SCORE_SCALE = 10_000


def ratio(part: Column, whole: Column) -> Column:
    """Return `part / whole`, or 0 when the numerator is 0, regardless of the denominator."""
    return F.when(part > 0, part / whole).otherwise(0.0)


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two non-negative integers and round half up, using only integer arithmetic."""
    return F.call_function("div", dividend * 2 + divisor, divisor * 2)


def rounded_ratio(part: Column, whole: Column) -> Column:
    """Return `ratio` rounded half up to four decimal places."""
    return F.when(
        part > 0, rounded_quotient(part * SCORE_SCALE, whole) / SCORE_SCALE
    ).otherwise(0.0)


def to_basis_points(score_col: str) -> Column:
    """Convert a four-decimal score to integer basis points, so that sums don't depend on row order."""
    return F.round(F.col(score_col) * SCORE_SCALE).cast("bigint")


def score_columns(
    output_cols: Sequence[str],
    count_cols: Sequence[str] = COUNTS,
    divide: Callable[[Column, Column], Column] = ratio,
) -> dict[str, Column]:
    """Return precision, recall and F1 keyed by `output_cols`, for `withColumns`. All are 0 without a true positive."""
    tp, fp, fn = (F.col(name) for name in count_cols)
    predicted, actual = tp + fp, tp + fn
    return dict(
        zip(
            output_cols,
            (
                divide(tp, predicted),
                divide(tp, actual),
                divide(tp * 2, predicted + actual),
            ),
        )
    )


def format_percent(score_col: str) -> Column:
    """Format a four-decimal score as a percentage with one decimal place, e.g. 0.6125 as '61.3%'."""
    return F.concat(
        F.round(F.col(score_col).cast("decimal(5, 4)") * 100, 1), F.lit("%")
    )
