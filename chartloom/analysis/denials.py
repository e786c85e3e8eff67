"""Detect codes that a chart mentions only in a negated context, as in "ruled out E11.9"."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.analysis.outcomes import CASE_CODE_KEY
from chartloom.functions.codes import CODE_PATTERN, extract_code_mentions
from chartloom.toolkit.skew import with_shuffle_hint

# Phrases indicating that later codes in the sentence aren't the patient's own diagnoses.
NEGATION_CUES = ("ruled out", "no sign of", "family history of", "screened for")
SENTENCE_BREAK = r"\n|[.!?] "


def _text_after_cue(cue: str) -> Column:
    """Return the text after the cue's first occurrence in `sentence`, or an empty string if the cue is absent."""
    return F.regexp_extract(
        "sentence", rf"(?is)(?<![A-Za-z0-9]){re.escape(cue)}(?![A-Za-z0-9])(.*)", 1
    )


def find_negated_codes(
    batches: DataFrame, cues: Iterable[str] = NEGATION_CUES
) -> DataFrame:
    """Return each patient's codes that always follow a cue in their sentence, with the matched `cues` sorted ascending.

    Cues match whole words, ignoring ASCII case. Duplicate rows count toward `mentions`. Each task shuffles only one
    row per patient and code, and no clinical text.
    """
    cues = sorted(set(cues))
    if not cues or not all(cues):
        raise ValueError("Give at least one cue, and no empty one.")
    sentences = batches.filter("patient_id IS NOT NULL").select(
        "patient_id",
        "batch_number",
        F.explode(F.split("clinical_text", SENTENCE_BREAK)).alias("sentence"),
    )
    # A cue negates the last N codes in its sentence. The generator computes N once per sentence, not per mention.
    codes_and_scopes = F.struct(
        extract_code_mentions("sentence"),
        F.array(*(F.size(extract_code_mentions(_text_after_cue(cue))) for cue in cues)),
    )
    sentence_codes = sentences.filter(F.col("sentence").rlike(CODE_PATTERN)).select(
        "patient_id",
        "batch_number",
        F.inline(F.array(codes_and_scopes)).alias("codes", "reach"),
    )
    mentions = sentence_codes.selectExpr(
        "* EXCEPT (codes)", "posexplode(reverse(codes)) AS (from_end, icd10_code)"
    )
    matched_cues = (
        F.when(F.expr(f"bool_or(from_end < reach[{index}])"), cue)
        for index, cue in enumerate(cues)
    )
    mention_stats = mentions.groupBy("patient_id", "icd10_code").agg(
        F.expr("count(*) AS mentions"),
        F.expr("min(batch_number) AS first_batch"),
        F.array_compact(F.array(*matched_cues)).alias("cues"),
        F.expr("bool_and(from_end < array_max(reach)) AS always_denied"),
    )
    return mention_stats.filter("always_denied").drop("always_denied")


def find_negated_false_positives(
    outcomes: DataFrame, batches: DataFrame, cues: Iterable[str] = NEGATION_CUES
) -> DataFrame:
    """Return false positives that `find_negated_codes` reports for the same patient."""
    negated_codes = with_shuffle_hint(find_negated_codes(batches, cues))
    false_positives = outcomes.filter("outcome = 'fp'").join(
        negated_codes, ["patient_id", "icd10_code"]
    )
    return false_positives.select(*CASE_CODE_KEY, "mentions", "first_batch", "cues")
