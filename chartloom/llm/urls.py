"""Match URLs against host and path allowlist and blocklist rules, using only built-in Spark functions.

As in Safe Browsing lookups, each URL is expanded into host-suffix and path-prefix expressions. These are equi-joined to
the rules on short hash prefixes. Matches are verified against the full digest, and the highest-precedence rule applies.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.columns import text_or_empty, join_lookup
from chartloom.toolkit.skew import collect_bounded

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
PREFIX_BYTES = 4


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (verdict, host, path) rules. Read long lists from files instead."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _label_count(host_column: str) -> Column:
    return F.size(F.split(host_column, r"\."))


def _with_hash_prefix(
    df: DataFrame, input_column: str, digest_column: str, prefix_bytes: int
) -> DataFrame:
    hashed = df.withColumn(digest_column, F.unhex(F.sha2(input_column, 256)))
    return hashed.withColumn(
        "prefix",
        F.conv(F.hex(F.substring(digest_column, 1, prefix_bytes)), 16, 10).cast(
            "bigint"
        ),
    )


def _clean_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        F.col("host").isNotNull() & F.col("verdict").isin("allow", "block")
    )
    path = F.regexp_replace(text_or_empty("path"), "^/?", "/")
    return valid_rules.select(
        "verdict", _lower_ascii(F.col("host")).alias("host"), path.alias("path")
    )


def _generate_lookup_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each URL into a host suffix and path prefix for every (label count, path length) pair in the rules."""
    lengths_by_depth = rules.groupBy(_label_count("host").alias("labels")).agg(
        F.collect_set(F.length("path"))
    )
    rule_sizes = [
        [label_count, path_length]
        for label_count, lengths in collect_bounded(lengths_by_depth, "host depths")
        for path_length in lengths
    ]
    size_array = F.from_json(F.lit(str(sorted(rule_sizes))), "array<array<int>>")
    label_count = F.col("cut")[0]
    path_length = F.col("cut")[1]
    return (
        urls.withColumns({"labels": _label_count("host"), "length": F.length("path")})
        .withColumn("cut", F.explode(size_array))
        .filter((label_count <= F.col("labels")) & (path_length <= F.col("length")))
        .select(
            F.concat("host", "path").alias("place"),
            F.concat(
                F.expr("substring_index(host, '.', -cut[0])"),
                F.left("path", path_length),
            ).alias("expression"),
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = "allow",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict`. Unmatched rows get a null rule and `default`.

    `rules` has the columns verdict ("allow" or "block"), host and path, and may be of any size. A rule matches its host
    and all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence; ties go to block
    rules, then to the longer host. Rules with a null host or an unknown verdict are ignored, and rule paths are
    normalized to start with "/".

    The host runs from the first "://" to "/", "?" or "#", with A-Z lowercased, and the path from there to "?" or "#".
    Both are empty for a null URL or one without "://". Duplicate rows are each evaluated. Other columns pass through,
    but existing columns with any of the four output names are replaced.
    """
    host, path = (
        F.regexp_extract(text_or_empty(url_column), HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})
    rules = _clean_rules(rules)
    probes = _with_hash_prefix(
        _generate_lookup_expressions(parsed.select("host", "path"), rules),
        "expression",
        "digest",
        prefix_bytes,
    )
    hashed_rules = _with_hash_prefix(
        rules.distinct().withColumn("rule", F.concat("host", "path")),
        "rule",
        "wanted",
        prefix_bytes,
    )
    # Use BETWEEN instead of equality to keep the digest out of the join key, so the key stays a single bigint.
    matches = probes.join(hashed_rules, "prefix").filter(
        F.col("digest").between(F.col("wanted"), F.col("wanted"))
    )
    precedence = F.struct(
        F.length("rule"),
        F.col("verdict") == "block",
        F.length("host"),
        "rule",
        "verdict",
    )
    best_matches = matches.groupBy("place").agg(F.max(precedence).alias("best"))
    classified = join_lookup(
        parsed,
        F.concat("host", "path"),
        best_matches.select("place", "best.rule", "best.verdict"),
    )
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
