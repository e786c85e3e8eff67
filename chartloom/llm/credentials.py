"""Finding and redacting secrets in text by linking the parts of credentials, in built-in functions only.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are reported wherever
they match. Weak ones would flood the report with user names and checksums, so they count only where an interval join
finds a complementary part close by in the same paragraph.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.llm.columns import text_or_empty, join_lookup
from chartloom.toolkit.scratch import materialize

MAX_PAIR_DISTANCE = 200
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


class CredentialPattern(NamedTuple):
    """A regular expression for one part of a credential. Matches whose `group` is under `least` characters fail.

    `hint` is a quicker expression that is found in every text with a match; the others aren't searched further.
    """

    kind: str
    role: str
    regex: str
    hint: str = ""
    strong: bool = False
    group: int = 0
    least: int = 1


ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
VALUE_CHAR = r"""[^\s"'<>,;]"""
ASSIGNMENT_HINT = r"""(?i)[:=](?<=(?:pass|password|passwd|passphrase|pwd|pin|secret|token|key|["'\x20])[:=])"""
LONG_TOKEN_HINT = r"[\w+/]{20}"
ACCOUNT_KEYWORDS = r"user(?:_?name)?|login|(?:client|key|app)_?id"
SERVICE_URL_PREFIXES = r"(?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|redis|amqps?|s?ftp|ssh|s3)://|https?://api\."
MIXED_CHARS_LOOKAHEAD = "".join(
    rf"(?=[\w+/]*[{characters}])" for characters in ("A-Z", "a-z", "0-9")
)

PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        ASSIGNMENT_HINT,
        strong=True,
        group=2,
        least=6,
    ),
    CredentialPattern(
        "access", "identifier", r"AKIA[A-Z0-9]{16,}", LONG_TOKEN_HINT, strong=True
    ),
    CredentialPattern("hex", "secret", r"[0-9a-f]{24,}", LONG_TOKEN_HINT, strong=True),
    CredentialPattern(
        "account",
        "identifier",
        rf"(?i)(?<![a-z])(?:{ACCOUNT_KEYWORDS}){ASSIGNMENT_OPERATOR}[\w.@-]{{3,}}",
    ),
    CredentialPattern(
        "passphrase",
        "secret",
        rf"(?i)(?<![a-z])(?:pass(?:phrase)?|pwd|pin){ASSIGNMENT_OPERATOR}{VALUE_CHAR}{{4,}}",
        ASSIGNMENT_HINT,
    ),
    CredentialPattern(
        "key",
        "secret",
        rf"(?<![\w+/])(?=[\w+/]{{32}}){MIXED_CHARS_LOOKAHEAD}[\w+/]+={{0,2}}",
        LONG_TOKEN_HINT,
    ),
    CredentialPattern(
        "server",
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){ASSIGNMENT_OPERATOR}{VALUE_CHAR}{{3,}}",
    ),
    CredentialPattern(
        "service", "endpoint", rf"(?:{SERVICE_URL_PREFIXES}){VALUE_CHAR}+"
    ),
)
PARAGRAPH_BREAK = CredentialPattern("break", "break", r"\n[\x20\t\r]*\n")

# A weak candidate's role, and a role whose presence confirms it.
COMPLEMENTARY_PARTS = (
    ("secret", "identifier"),
    ("secret", "endpoint"),
    ("identifier", "secret"),
    ("endpoint", "secret"),
)


def _may_contain_secret(text: Column, patterns: Sequence[CredentialPattern]) -> Column:
    """Whether anything could be reported, which takes a strong match or a weak secret."""
    by_hint: dict[str, list[Column]] = {}
    for pattern in patterns:
        if pattern.strong or pattern.role == "secret":
            by_hint.setdefault(pattern.hint, []).append(text.rlike(pattern.regex))
    return reduce(
        or_,
        (
            text.rlike(hint) & reduce(or_, searches)
            for hint, searches in by_hint.items()
        ),
    )


def _extract_matches(pattern: CredentialPattern) -> Column:
    """A pattern's matches in `text`, each with its length and the distance from the end of the one before."""
    groups = (
        F.regexp_extract_all("text", F.lit(pattern.regex), n).alias(f"group_{n}")
        for n in {0, pattern.group}
    )
    return F.transform(
        F.arrays_zip(F.split("text", pattern.regex).alias("gap"), *groups),
        lambda each: F.struct(
            F.lit(pattern.kind).alias("kind"),
            F.lit(pattern.role).alias("role"),
            F.lit(pattern.strong).alias("strong"),
            F.length(each.group_0).alias("size"),
            (F.length(each.gap) + F.length(each.group_0)).alias("advance"),
            (F.length(each[f"group_{pattern.group}"]) >= pattern.least).alias("passes"),
        ),
    )


def _find_candidates(
    texts: DataFrame, patterns: Sequence[CredentialPattern]
) -> DataFrame:
    """One row per passing match, with its `start`, its `end` and the number of its paragraph as `scope`."""
    by_pattern = F.array(*map(_extract_matches, (*patterns, PARAGRAPH_BREAK)))
    listed = texts.select(
        "digest", F.posexplode(by_pattern).alias("priority", "matches")
    )
    matches = listed.select(
        "digest", "priority", F.posexplode("matches").alias("number", "match")
    )
    so_far = Window.partitionBy("digest").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        matches.select("digest", "priority", "number", "match.*")
        .filter("size IS NOT NULL")
        .withColumn(
            "end",
            F.sum("advance").over(
                so_far.partitionBy("digest", "priority").orderBy("number")
            ),
        )
        .withColumn("start", F.expr("end - size"))
        .withColumn(
            "scope",
            F.count_if(F.col("role") == "break").over(
                so_far.orderBy("start", "priority")
            ),
        )
        .filter("passes AND role != 'break'")
        .select("digest", "scope", "priority", "kind", "role", "strong", "start", "end")
    )


def _confirm_weak_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """The weak candidates that lie within `reach` characters of a complementary part in their scope.

    Intervals meet on grid cells. A candidate's reach is wider than a cell, so of the parts in one cell only the
    first start and the last end matter, and a paragraph full of parts yields no more than a row per role and cell.
    """

    def cells(margin: int) -> Column:
        return F.expr(
            f"explode(sequence((start - {margin}) div {reach}, (end + {margin}) div {reach}))"
        )

    cell = ["digest", "scope", "cell"]
    parts = candidates.withColumn("cell", cells(0)).groupBy(
        *cell, F.col("role").alias("partner")
    )
    extents = parts.agg(
        F.min("start").alias("first_start"), F.max("end").alias("last_end")
    )
    completes = reduce(
        or_,
        (
            (F.col("role") == own) & (F.col("partner") == other)
            for own, other in COMPLEMENTARY_PARTS
        ),
    )
    near = F.expr(f"first_start <= end + {reach} AND last_end >= start - {reach}")
    reaching = candidates.filter("NOT strong").withColumn("cell", cells(reach))
    return (
        reaching.join(extents, cell).filter(completes & near).select(candidates.columns)
    )


def _find_secret_spans(
    texts: DataFrame, patterns: Sequence[CredentialPattern], reach: int
) -> DataFrame:
    candidates = materialize(_find_candidates(texts, patterns), "secret-candidates")
    reported = candidates.filter("strong").unionByName(
        _confirm_weak_candidates(candidates, reach)
    )
    ordered = F.sort_array(F.collect_set(F.struct("start", "priority", "kind", "end")))
    spans = F.transform(
        ordered, lambda span: F.struct(span.kind, span.start, span.end)
    ).cast(SPANS_TYPE)
    return reported.groupBy("digest").agg(spans.alias("secret_spans"))


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    patterns: Sequence[CredentialPattern] = PATTERNS,
    reach: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Add `secret_spans` to every row: the (kind, start, end) of each reported match in the whole text.

    Each pattern's matches are leftmost and don't overlap, though different patterns' may. Offsets count code points,
    the end is exclusive, and spans are ordered by start and then as `patterns` lists them. Null and empty texts have
    none. Repeated rows each get their spans, from one search. Other columns pass through, and an earlier
    `secret_spans` is replaced. Only texts that hold a possible secret are shuffled.
    """
    body = text_or_empty(text)
    suspect = _may_contain_secret(body, patterns)
    suspects = materialize(docs.filter(suspect), "secret-suspects")
    digest = F.unhex(F.sha2(body, 256))
    texts = suspects.select(digest.alias("digest"), body.alias("text")).distinct()
    nothing = F.array().cast(SPANS_TYPE)
    searched = join_lookup(suspects, digest, _find_secret_spans(texts, patterns, reach))
    searched = searched.withColumn("secret_spans", F.coalesce("secret_spans", nothing))
    return docs.filter(~suspect).withColumn("secret_spans", nothing).union(searched)


def redact_spans(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """`text` with `mask` in place of each run of overlapping `spans`, which are ordered by start. Null stays null."""
    # With starts and ends sorted apart, text is uncovered exactly where a start isn't before the previous end.
    ends = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    starts = F.concat(spans["start"], F.array(F.length(text)))
    gaps = F.filter(
        F.arrays_zip(ends.alias("start"), starts.alias("end")),
        lambda gap: gap.start <= gap.end,
    )

    def masked(wide: Column) -> Column:
        def part(gap: Column) -> Column:
            piece = F.substring(wide, 4 * gap.start + 1, 4 * (gap.end - gap.start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), piece), "UTF-32")

        return F.array_join(F.transform(gaps, part), mask)

    # The text is encoded once at a fixed width, since in UTF-8 every cut would have to count from its beginning.
    return F.when(
        F.size(spans) > 0, F.transform(F.array(F.encode(text, "UTF-32")), masked)[0]
    ).otherwise(text)
