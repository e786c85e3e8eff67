"""Predefined jobs that run each operator over its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.bpe import Vocabulary, encode_and_decode
from chartloom.llm.cap_filters import group_similar_vectors
from chartloom.llm.chat import format_chats
from chartloom.llm.credentials import PATTERNS, find_secrets
from chartloom.llm.language import fit_languages, identify_language
from chartloom.llm.neighbours import nearest_neighbours
from chartloom.llm.packing import SEQUENCE_TOKENS, split_into_chunks, pack_chunks
from chartloom.llm.sampling import in_fold
from chartloom.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, group_near_duplicates
from chartloom.llm.tables import read_table
from chartloom.llm.tokenizing import tokenize
from chartloom.llm.tokens import token_count, resolve_tokenizer_path
from chartloom.llm.toxicity import fit_toxicity, score_toxicity
from chartloom.llm.urls import apply_url_rules, create_rules_df
from chartloom.toolkit.skew import repartition_small_scan

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"

# Default (verdict, host, path) rules, used when no rules table is provided.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of documents are excluded from training and flagged `held_out`."""
    held_out = in_fold(4, 2)
    model = fit_languages(read_table(spark, data_dir, "documents").filter(~held_out))
    predictions = identify_language(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, *, rules: str | None = None
) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. `rules` is the path to a Parquet rules table."""
    rules_df = spark.read.parquet(rules) if rules else create_rules_df(spark, URL_RULES)
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rules_df)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in each document, with counts and a digest of the strong matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secret_spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    strong_kinds = [pattern.kind for pattern in PATTERNS if pattern.strong]
    return find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        serialize_spans("secret_spans").alias("spans"),
    )


def text_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = group_near_duplicates(
        _read_documents(spark, data_dir),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, every: int = 50, count: int = 5
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of `every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % every == 0), embeddings, count
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text for verification."""
    vocabulary = Vocabulary.read(
        resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    return encode_and_decode(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        token_count("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.9
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and flag the one to keep in each group."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"), threshold)


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Assign each document chunk a position in the training sequences, with a checksum in place of its token ids."""
    tokenized = tokenize(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    chunks = split_into_chunks(tokenized, capacity)
    chunk_metadata = chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return pack_chunks(
        chunk_metadata, read_table(spark, data_dir, "documents").count(), capacity
    )


def chat_windows(
    spark: SparkSession, data_dir: str, *, budget: int = 1024, history: int = 256
) -> DataFrame:
    """Format every conversation as training windows with loss masks."""
    return format_chats(read_table(spark, data_dir, "conversations"), budget, history)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A fifth are flagged `held_out`, and their labels are excluded from training."""
    held_out = in_fold(5, 0)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_toxicity(read_table(spark, data_dir, "documents"), labels)
    scored = score_toxicity(_read_documents(spark, data_dir), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
