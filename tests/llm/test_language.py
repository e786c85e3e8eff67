import numpy as np
import pytest

from chartloom.llm import language
from chartloom.llm.jobs import document_languages
from chartloom.llm.language import (
    NgramMatrix,
    fit_languages,
    identify_language,
    hash_ngrams,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    get_executed_plan,
    table,
)
from tests.support import collect_tuples

LABELLED = [
    ("the weather is fine and the house is warm", "en"),
    ("the weather is fine and the house is warm", "en"),
    ("where is the other one that they wanted", "en"),
    ("das wetter ist schön und das haus ist warm", "de"),
    ("wo ist das andere, das sie sich wünschten", "de"),
    ("unlabelled", None),
    (None, "xx"),
    ("1234", "yy"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        with_conflicting_columns(
            table(spark, "text string, lang string", LABELLED), "label", "draw"
        )
    )


def char_ngrams(text):
    padded = f" {text.lower()} "
    return {
        padded[i : i + size]
        for size in range(1, 5)
        for i in range(len(padded) - size + 1)
    }


def test_matrix_product_returns_normalised_shared_ngram_count():
    landmark = "the cat sat"
    texts = ["The hat", "zzz", "", "the cat sat"]
    hashes = hash_ngrams(landmark)
    similarities = NgramMatrix(hashes, np.ones((len(hashes), 1))).product(texts)[
        :, 0
    ] / np.sqrt(len(hashes))
    expected = [
        len(char_ngrams(text) & char_ngrams(landmark))
        / np.sqrt(len(char_ngrams(text)) * len(char_ngrams(landmark)))
        for text in texts
    ]
    assert similarities == pytest.approx(expected)


def test_windowed_hashing_preserves_all_ngrams(monkeypatch):
    expected = hash_ngrams("".join(EDGE_CASE_TEXTS[1:8]))
    monkeypatch.setattr(language, "WINDOW_CHARS", 5)
    assert np.array_equal(hash_ngrams("".join(EDGE_CASE_TEXTS[1:8])), expected)


def test_accuracy_on_held_out_documents(spark, corpus_dir, corpus):
    rows = document_languages(spark, corpus_dir).collect()
    is_correct = [
        row.lang_pred == corpus[row.doc_id].lang for row in rows if row.held_out
    ]
    assert len(rows) == len(corpus) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert np.mean(is_correct) > 0.98


def test_identify_language_handles_edge_case_texts(spark, model):
    texts = [None, "", "12 !?", "the other house", "the other house", "日本語"]
    texts += ["1 " * 300_000 + "schön ist das", *EDGE_CASE_TEXTS]
    scored_df = identify_language(
        with_conflicting_columns(make_documents_df(spark, texts), "score", "lang_pred"),
        model,
    )
    rows = collect_tuples(scored_df, "doc_id", "lang_pred", "score", "_spare_0")
    assert model.languages == ("de", "en")
    assert [row[1:3] for row in rows[:3]] == [("und", 0.0)] * 3
    assert rows[3][1:] == rows[4][1:] and rows[3][1] == "en" and rows[6][1] == "de"
    assert rows[5][2] < 0.2 < rows[3][2]
    assert all(
        0 <= score <= 1 and passthrough == "mine" for _, _, score, passthrough in rows
    )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_handles_empty_training_set_and_empty_input(spark, model):
    untrained = fit_languages(table(spark, "text string, lang string", []))
    assert collect_tuples(
        identify_language(make_documents_df(spark, ["text"]), untrained),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert identify_language(make_documents_df(spark, []), model).collect() == []
