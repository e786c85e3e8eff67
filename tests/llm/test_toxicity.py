"""Tests for toxicity classification. The sentences and obfuscated insults are synthetic."""

import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from chartloom.llm.jobs import toxicity_scores
from chartloom.llm.subsequences import DECAY, compute_kernel, project, split_words
from chartloom.llm.tables import read_table
from chartloom.llm.toxicity import (
    _score_words,
    fit_sentences,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    table,
)
from tests.support import collect_tuples

NON_TOXIC_WORDS = "you are a the fine kind person today student idea morning studio radio more clever friend what an".split()
INSULTS = ("idiot", "stupid", "moron")


def make_labels_df(spark, rows):
    return table(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(240):
        words = rng.choices(NON_TOXIC_WORDS, k=8) + [rng.choice(INSULTS)] * (
            doc_id % 4 == 0
        )
        texts.append(" ".join(rng.sample(words, len(words))) + ".")
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(241)] + [
        (0, 1),
        (None, 1),
        (5, None),
        (999, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(make_documents_df(spark, [*texts, None]), "label"),
        make_labels_df(spark, labels),
    )


def test_kernel_sums_over_all_common_gapped_subsequences():
    def extract_features(word):
        padded = f" {word} ".ljust(4)
        index_tuples = [
            indices
            for indices in combinations(range(len(padded)), 4)
            if indices[-1] - indices[0] < 6
        ]
        norm = np.linalg.norm(
            [DECAY ** (indices[-1] - indices[0]) for indices in index_tuples]
        )
        weights = Counter()
        for indices in index_tuples:
            weights["".join(padded[i] for i in indices)] += (
                DECAY ** (indices[-1] - indices[0]) / norm
            )
        return weights

    words = ["idiot", "idxiot", "a", "banana", "bandana", "ééé"]
    expected = [
        [
            sum(
                value * extract_features(b)[key]
                for key, value in extract_features(a).items()
            )
            for b in words
        ]
        for a in words
    ]
    assert compute_kernel(pa.array(words), pa.array(words)) == pytest.approx(
        np.array(expected)
    )


def test_split_words_normalises_obfuscated_words():
    text_indices, words = split_words(
        pa.array(["So I.D.I.O.T!  i d i o t", "", "x", "y " + "z" * 40])
    )
    assert list(zip(text_indices, words.to_pylist())) == [
        *((0, word) for word in ("so", "idiot", "idiot")),
        (2, "x"),
        *((3, word) for word in ("y", "z" * 32, "z" * 8)),
    ]


def test_flags_obfuscated_insults_but_not_similar_words(spark, model):
    toxic = [
        "idiot",
        "I.D.I.O.T",
        "i d i o t",
        "idiiot",
        "stuxpid",
        "s-t-u-p-i-d",
        "mor*on",
        "morron",
    ]
    non_toxic = ["idea", "studio", "morning", "radio", "unheard"]
    scored_df = score_toxicity(
        make_documents_df(
            spark, [f"you are the {word} today" for word in toxic + non_toxic]
        ),
        model,
    )
    assert [flag for _, flag in collect_tuples(scored_df, "doc_id", "predicted")] == [
        1
    ] * len(toxic) + [0] * len(non_toxic)


def test_flags_insults_with_interleaved_padding(spark, model):
    toxic = [
        "ixdxixoxt",
        "s1t2u3p4i5d",
        "maobrcodn",
        "ambocrdoenf",
        "ixxxdxxxixxxoxxxt",
        "mo12ro345n",
        "ixdxiot",
    ]
    non_toxic = ["ixdxexa", "s1t2u3d4i5o", "mxoxrxnxixnxg", "rxaxdxixo", "banana"]
    scored_df = score_toxicity(
        make_documents_df(
            spark, [f"you are the {word} today" for word in toxic + non_toxic]
        ),
        model,
    )
    assert [flag for _, flag in collect_tuples(scored_df, "doc_id", "predicted")] == [
        1
    ] * len(toxic) + [0] * len(non_toxic)


def test_known_non_toxic_word_is_not_flagged_as_padded_insult():
    toxic = [f"{prefix} sot" for prefix in NON_TOXIC_WORDS]
    non_toxic = [
        f"{prefix} {word}"
        for prefix in NON_TOXIC_WORDS
        for word in (*NON_TOXIC_WORDS, "shoot")
    ]
    labels = [1] * len(toxic) + [0] * len(non_toxic)
    fitted_model = fit_sentences(
        pa.table(
            {
                "sentence": toxic + non_toxic,
                "label": labels,
                "document": range(len(labels)),
            }
        )
    )
    scores = _score_words(
        pa.array(["sot", "sxoxt", "shoot"]), fitted_model, fitted_model.direction()
    )
    assert (scores > 0).tolist() == [True, True, False]


def test_learns_every_insult_in_large_vocabulary():
    rng = random.Random(2)
    words = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(2000)]
    insults, benign_words = words[:1500], words[1500:]
    toxic = [
        f"{prefix} {insult}"
        for insult in insults
        for prefix in rng.sample(benign_words, 8)
    ]
    non_toxic = [
        " ".join(rng.choices(benign_words, k=30)) for _ in range(6000)
    ] + insults[::10]
    labels = [1] * len(toxic) + [0] * len(non_toxic)
    fitted_model = fit_sentences(
        pa.table(
            {
                "sentence": toxic + non_toxic,
                "label": labels,
                "document": range(len(labels)),
            }
        )
    )
    flagged = project(pa.array(words), fitted_model.direction()) + fitted_model.bias > 0
    assert (flagged[:1500].sum(), flagged[1500:].sum()) == (1500, 0)


def test_score_toxicity_handles_edge_case_texts(spark, model):
    texts = [
        "a fine morning. " * 9000 + "stupid idiot. " * 900,
        "moron",
        "moron",
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(
            make_documents_df(spark, texts), "score", "predicted", "flags"
        ),
        model,
    )
    _, scores, predictions, passthrough = zip(
        *collect_tuples(scored_df, "doc_id", "score", "predicted", "flags")
    )
    assert predictions == (1, 1, 1) + (0,) * len(EDGE_CASE_TEXTS) and set(
        passthrough
    ) == {"mine"}
    assert (
        scores[1] == scores[2]
        and scores[3] == scores[4]
        and all(0 <= score <= 1 for score in scores)
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(("marks", "expected"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_prediction_is_constant_when_trained_on_fewer_than_two_classes(
    spark, marks, expected
):
    docs_df = make_documents_df(spark, ["some text", "other words"])
    assert (
        collect_tuples(
            score_toxicity(
                docs_df, fit_toxicity(docs_df, make_labels_df(spark, marks))
            ),
            "predicted",
        )
        == [(expected,)] * 2
    )


def test_f1_score_on_held_out_documents(spark, corpus_dir):
    scored_df = toxicity_scores(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    confusion = Counter(
        collect_tuples(scored_df.filter("held_out"), "toxic", "predicted")
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.85
    )
