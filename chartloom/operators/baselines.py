"""Rule-based extraction baselines for measuring what a language model adds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.codes import extract_code_mentions
from chartloom.functions.text import words
from chartloom.operators.batching import GROUP_KEY
from chartloom.toolkit.scratch import materialize


def extract_explicit_codes(batches: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per batch and distinct code in its text, with `extra_columns`. Null patient ids are dropped."""
    code = F.explode(F.array_distinct(extract_code_mentions("clinical_text"))).alias(
        "icd10_code"
    )
    return batches.filter("patient_id IS NOT NULL").select(
        "patient_id", *extra_columns, code
    )


def count_mentions(codes: DataFrame) -> DataFrame:
    """Deduplicate codes within each group, counting their `mentions` and reindexing by first occurrence."""
    mention_counts = codes.groupBy(*GROUP_KEY, "batch_group_range", "icd10_code").agg(
        F.expr("min(code_index) AS code_index"), F.expr("count(*) AS mentions")
    )
    code_index = (
        F.row_number().over(Window.partitionBy(*GROUP_KEY).orderBy("code_index")) - 1
    )
    return mention_counts.withColumn("code_index", code_index.cast("bigint"))


def match_descriptions(batches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the batch rows that contain each billable code's description as a phrase, per patient and code.

    Each word of a text is joined to the descriptions' first words, and only those candidates are compared in full, so
    the cost scales with text size rather than catalog size.
    """
    billable_codes = catalog.withColumn("words", words("description")).filter(
        "billable AND size(words) > 0"
    )
    phrases = materialize(
        billable_codes.selectExpr(
            "icd10_code",
            "words[0] AS word",
            "size(words) AS length",
            "array_join(words, ' ') phrase",
        ),
        "phrases",
    )
    max_phrase_length = phrases.agg(F.max("length")).first()[0] or 1
    texts = batches.filter("patient_id IS NOT NULL").select(
        "patient_id",
        "batch_number",
        # Use a generator so each text is hashed and split once rather than for every downstream filter and match.
        F.inline(
            F.array(F.struct(F.sha2("clinical_text", 256), words("clinical_text")))
        ).alias("text_id", "words"),
    )
    candidates = texts.selectExpr("*", "posexplode(words) AS (start, word)").selectExpr(
        "* EXCEPT (words)", f"slice(words, start + 1, {max_phrase_length}) AS ahead"
    )
    matches = (
        candidates.join(phrases.select("word", "length").distinct(), "word")
        .withColumn("phrase", F.expr("array_join(slice(ahead, 1, length), ' ')"))
        .join(phrases.drop("word"), ["length", "phrase"])
    )
    # Rows have no id, but identical texts match at the same positions, so the count at any position is the row count.
    text_keys = ["patient_id", "icd10_code", "text_id"]
    first_batch = F.expr("min(batch_number) AS batch_number")
    per_position = matches.groupBy(*text_keys, "start").agg(
        F.expr("count(*) AS copies"), first_batch
    )
    per_text = per_position.groupBy(*text_keys).agg(
        F.expr("max(copies) AS copies"), first_batch
    )
    return per_text.groupBy("patient_id", "icd10_code").agg(
        F.expr("sum(copies) AS matching_rows"),
        F.expr("min(batch_number) AS first_batch"),
    )
