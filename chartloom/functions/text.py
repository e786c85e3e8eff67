"""Column expressions for free text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

CHARS_PER_TOKEN = 4

# Markdown code fences and surrounding whitespace; the opening fence may have a lowercase language tag.
OPENING_FENCE = r"\A\s*```[a-z]*\s*"
CLOSING_FENCE = r"(?<!\s)\s*```\s*\z"
DEFAULT_CLOSING_FENCE = "\n```"

# The only non-ASCII characters whose lowercase form contains an ASCII letter.
ASCII_LOOKALIKES = ("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "\N{KELVIN SIGN}")


def char_count(text: Column | str) -> Column:
    """Return the number of code points, or 0 for null."""
    return F.coalesce(F.length(text), F.lit(0)).cast("bigint")


def ascii_upper(text: Column | str) -> Column:
    """Convert a-z to uppercase, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def words(text: Column | str) -> Column:
    """Split text into lowercase ASCII alphanumeric tokens, preserving order."""
    for character in ASCII_LOOKALIKES:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), 0)


def preview(text: Column | str, length: int) -> Column:
    """Return the first `length` characters followed by an ellipsis, for display."""
    return F.concat(F.substring(text, 1, length), F.lit("..."))


def strip_fences(text: Column) -> Column:
    """Remove one opening and one closing code fence, where present."""
    # Fast paths for common endings: the closing regex is tried at every position, which costs as much as parsing.
    without_closing_fence = (
        F.when(text.endswith("}"), text)
        .when(
            text.endswith("}" + DEFAULT_CLOSING_FENCE),
            F.left(text, F.length(text) - len(DEFAULT_CLOSING_FENCE)),
        )
        .otherwise(F.regexp_replace(text, CLOSING_FENCE, ""))
    )
    return F.regexp_replace(without_closing_fence, OPENING_FENCE, "")
