"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. The classifiers are fitted on the
labelled tables in the data directory `sf_dir`. All stages but the last return only the columns of the documents table.
Null text is treated as empty, near-deduplication also removes exact duplicates, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.credentials import find_secrets, redact_spans
from chartloom.llm.jobs import PACKING_TOKENIZER
from chartloom.llm.language import fit_languages, identify_language
from chartloom.llm.packing import split_into_chunks, pack_chunks
from chartloom.llm.simhash import drop_near_duplicates
from chartloom.llm.tables import conform_to_schema, read_table
from chartloom.llm.tokenizing import tokenize
from chartloom.llm.tokens import resolve_tokenizer_path
from chartloom.llm.toxicity import fit_toxicity, score_toxicity
from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import repartition_small_scan

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match no labelled language. Keep all if there are no labels."""
    model = fit_languages(read_table(spark, sf_dir, "documents"))
    min_score = MIN_LANGUAGE_SCORE if model.languages else 0
    return conform_to_schema(
        identify_language(docs, model).filter(F.col("score") >= min_score), "documents"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return conform_to_schema(
        score_toxicity(docs, model).filter("predicted = 0"), "documents"
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of near duplicates."""
    return drop_near_duplicates(
        conform_to_schema(docs, "documents"), shingle_words=4, max_distance=4
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets and recompute `n_chars` for the modified documents. No document is dropped."""
    redacted = find_secrets(conform_to_schema(docs, "documents")).withColumn(
        "text", redact_spans(F.col("text"), F.col("secret_spans"))
    )
    result = redacted.withColumn(
        "n_chars", F.expr("if(size(secret_spans) > 0, length(text), n_chars)")
    )
    return conform_to_schema(result, "documents")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1,024-token sequences. Return one row per chunk with token IDs and position."""
    chunks = split_into_chunks(
        tokenize(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")), docs.count()
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = repartition_small_scan(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
