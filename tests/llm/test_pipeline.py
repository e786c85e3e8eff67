"""Tests for the corpus pipeline. The injected documents, including their insults and secret, are synthetic."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chartloom.llm.jobs import PACKING_TOKENIZER
from chartloom.llm.language import fit_languages, identify_language
from chartloom.llm.tables import TABLE_SCHEMAS, read_table
from chartloom.llm.tokens import pack_ids, resolve_tokenizer_path
from chartloom.toolkit.scratch import materialize
from tests.llm.support import with_conflicting_columns, table
from tests.support import collect_tuples

DOCUMENTS_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in TABLE_SCHEMAS["documents"].items()
)


@pytest.fixture(scope="module")
def clean(spark, corpus_dir, corpus):
    """Return high-quality, non-toxic English texts with little overlap."""
    high_quality_df = read_table(spark, corpus_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    rows = (corpus[doc_id] for (doc_id,) in collect_tuples(high_quality_df, "doc_id"))
    return [
        row.text
        for row in rows
        if row.lang == "en" and 1000 < len(row.text) < 5000 and "=" not in row.text
    ][:5]


def test_each_stage_affects_only_targeted_documents(spark, corpus_dir, clean):
    input_rows = [
        (1, clean[0]),
        (1, clean[0]),
        (2, clean[0].upper()),
        (3, None),
        (4, ""),
        (5, "12345 ---"),
        (6, "これは知らない言語の文章です"),
        (7, clean[1].replace(" the ", " the stupid idiot ")),
        (8, f'{clean[2]} token = "made-up-0000"'),
        (9, f"{clean[3]}\n" * 300),
        (None, clean[4]),
    ]
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, None, -1) for doc_id, text in input_rows],
    )
    ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(
            stage(
                spark,
                with_conflicting_columns(docs_df, "score", "predicted", "secret_spans"),
                corpus_dir,
            ),
            name,
        )
        assert dict(docs_df.dtypes) == TABLE_SCHEMAS["documents"]
        ids_per_stage.append(
            [doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id")]
        )
    assert ids_per_stage == [
        [1, 1, 2, 7, 8, 9, None],
        [1, 1, 2, 8, 9, None],
        [1, 8, 9, None],
        [1, 8, 9, None],
    ]

    redacted = f'{clean[2]} [REDACTED]"'
    expected = [
        (1, clean[0], -1),
        (8, redacted, len(redacted)),
        (9, dict(input_rows)[9], -1),
        (None, clean[4], -1),
    ]
    assert collect_tuples(docs_df, "doc_id", "text", "n_chars") == expected

    packed_df = corpus_pipeline.STAGES[-1][1](
        spark, with_conflicting_columns(docs_df, "token_ids", "start"), corpus_dir
    )
    chunks = collect_tuples(packed_df, "doc_id", "start", "token_ids")
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    for doc_id, text, _ in expected:
        assert b"".join(
            ids for chunk_doc_id, _, ids in chunks if chunk_doc_id == doc_id
        ) == pack_ids(*tokenizer.encode(text).ids, 0)


def test_language_filter_is_independent_of_document_length(spark, corpus_dir, corpus):
    rng = random.Random(5)
    words = [
        word
        for _, row in sorted(corpus.items())
        if row.lang == "en"
        for word in (row.text or "").split()
    ]
    # Several MB of synthetic, non-repeating text with a random hex ID in each paragraph.
    english_text = "\n".join(
        f"{' '.join(rng.choices(words, k=60))} {rng.getrandbits(48):x}"
        for _ in range(15_000)
    )
    unknown_lang_text = english_text[:5000] + "".join(
        map(chr, rng.choices(range(0x3041, 0x3097), k=200_000))
    )
    texts = [english_text[:40_000], english_text, unknown_lang_text]
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, None, -1) for doc_id, text in enumerate(texts)],
    )
    model = fit_languages(read_table(spark, corpus_dir, "documents"))
    scores = dict(collect_tuples(identify_language(docs_df, model), "doc_id", "score"))
    assert len(english_text) > 4_000_000 and scores[1] == pytest.approx(
        scores[0], abs=0.05
    )
    assert collect_tuples(
        corpus_pipeline.keep_known_languages(spark, docs_df, corpus_dir), "doc_id"
    ) == [(0,), (1,)]


def test_empty_tables_pass_through_all_stages(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, corpus_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
