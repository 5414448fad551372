from __future__ import annotations

import math
import re
import sys
from collections import Counter

import numpy as np
import pytest

from shopgauge.llm import kneser_ney, plans
from shopgauge.llm.language import identify_languages, train_language_identifier
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    hash_bucket,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import data_folder, create_dataframe, collect_rows

LABELLED_SCHEMA = "lang string, text string"
# Syllables for two synthetic languages.
SYLLABLES = {"aa": "ka lo mi nu pe ra".split(), "bb": "sch ung ö ber keit zu".split()}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, generate_text(60, seed, SYLLABLES[lang]))
        for lang in SYLLABLES
        for seed in range(150)
    ]
    rows += [rows[0]] * 200 + [(None, "no label"), ("cc", None), ("cc", "12 34")]
    return train_language_identifier(
        create_dataframe(spark, LABELLED_SCHEMA, rows), texts_per_language=50
    )


def reference_ngrams(text: str, order: int) -> list[str]:
    words = re.findall("[a-z]+", text.lower())
    padded = "\0" * (order - 1) + "".join(f"{word}\0" for word in words)
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / (sys.maxunicode + 1)
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (max(1, list(counts.values()).count(frequency)) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_cross_entropy_matches_reference_kneser_ney(monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "WINDOW", 7)
    counts = Counter(reference_ngrams(generate_text(200, seed=1), order))
    ngrams = np.array([list(map(ord, ngram)) for ngram in counts], np.uint32)
    model = kneser_ney.estimate_levels(ngrams, np.array(list(counts.values())))

    texts = ["", "Kalo, 12 MINU!", "...", "zebra quiz", generate_text(12, seed=2), "k"]
    entropies, lengths = kneser_ney.cross_entropies([model], texts)
    for text, entropy, length in zip(texts, entropies[:, 0], lengths):
        bits = [
            -math.log2(reference_probability(counts, ngram))
            for ngram in reference_ngrams(text, order)
        ]
        assert length == len(bits)
        assert entropy * length == pytest.approx(sum(bits), rel=1e-6)


def test_accepts_known_languages_and_rejects_unknown(spark, identifier):
    known_texts = [
        generate_text(size, 999, SYLLABLES[lang])
        for lang in SYLLABLES
        for size in (1, 5, 400_000)
    ]
    unknown_texts = [
        "Совсем другой язык и другие буквы",
        generate_text(50, 1, ["wy", "xq", "dj", "fv"]),
    ]
    predictions = identify_languages(
        create_documents(spark, known_texts + unknown_texts), identifier
    ).orderBy("doc_id")
    actual = collect_rows(predictions.select("lang_pred", "rejected"))
    assert identifier.languages == ["aa", "bb"]
    assert predictions.filter("score > 0.9").count() == len(known_texts)
    assert actual[:6] == [("aa", False)] * 3 + [("bb", False)] * 3
    assert all(lang in SYLLABLES and rejected for lang, rejected in actual[6:])


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    docs = with_conflicting_columns(
        create_documents(spark, EDGE_CASE_TEXTS * 2 + ["\u0301"]), "score", "rejected"
    )
    predictions = identify_languages(docs, identifier).collect()
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS) + 1
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter
        assert 0 <= row.score <= (0.5 if row.rejected else 1)
        assert has_letter or (row.score, row.rejected) == (0, True)


def test_handles_empty_training_set_and_empty_input(spark):
    empty_model = train_language_identifier(
        create_dataframe(spark, LABELLED_SCHEMA, [])
    )
    predictions = identify_languages(
        create_documents(spark, ["some words", None]), empty_model
    ).orderBy("doc_id")
    assert collect_rows(predictions.select("lang_pred", "rejected")) == [
        ("und", False),
        ("und", True),
    ]
    assert identify_languages(create_documents(spark, []), empty_model).isEmpty()


def test_held_out_accuracy(spark):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    predictions = plans.document_languages(spark, data_folder("sf0.01")).collect()
    assert all(row.held_out == (hash_bucket(row.doc_id, 4) == 2) for row in predictions)
    held_out = [row for row in predictions if row.held_out]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.02
