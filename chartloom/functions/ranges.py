"""Formatting and parsing of 'low-high' batch ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RANGE_PATTERN = r"\A([0-9]+)-([0-9]+)\z"
MAX_BIGINT = 2**63 - 1


def format_range(low: Column | str, high: Column | str) -> Column:
    """Format a range as 'low-high'; null if either bound is null."""
    return F.concat(low, F.lit("-"), high)


def parse_range(label: Column | str) -> dict[str, Column]:
    """Parse a range label into `low` and `high` columns. `low` is null unless both bounds are unsigned integers."""
    low, high = (
        F.regexp_extract(label, RANGE_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    return {"low": low, "high": F.coalesce(high, F.lit(MAX_BIGINT))}
