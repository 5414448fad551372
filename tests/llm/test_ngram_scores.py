from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopgauge.llm import ngram_chunks, plans
from shopgauge.llm.elias_fano import EliasFano
from shopgauge.llm.ngram_model import train_ngram_model
from shopgauge.llm.ngram_scores import score_texts
from shopgauge.llm.ngram_trie import Trie
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    hash_bucket,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_folder, collect_rows


class ReferenceNgramModel:
    """Dict-based model with the same smoothing; ``step``, if set, quantizes log probabilities."""

    def __init__(self, texts, order: int, step: float | None = None) -> None:
        self.order, self.step = order, step
        self.counts = Counter(
            tokens[i : i + length]
            for tokens in map(self.tokens, texts)
            for length in range(1, order + 1)
            for i in range(len(tokens) - length + 1)
        )
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.rarities = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        unigram_counts = [
            n
            for ngram, n in self.counts.items()
            if len(ngram) == 1 and ngram != ("start",)
        ]
        self.total = sum(unigram_counts)
        self.outcomes = sum(unigram_counts) + len(unigram_counts) + 1

    @staticmethod
    def tokens(text: str | None) -> tuple:
        return ("start", *(text or "").encode().lower().split(), "end")

    def rounded(self, value: float) -> float:
        if not (self.step and value):
            return value
        return 10 ** (round(math.log10(value) / self.step) * self.step)

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / self.outcomes
        lower_order_prob = self.probability(ngram[1:])
        context_count = self.counts[ngram[:-1]]
        if not context_count:
            return lower_order_prob
        n1, n2 = (max(1, self.rarities[len(ngram), frequency]) for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        discounted_prob = self.rounded(
            max(self.counts[ngram] - discount, 0) / context_count
        )
        return (
            discounted_prob
            + self.rounded(discount * self.followers[ngram[:-1]] / context_count)
            * lower_order_prob
        )

    def scores(self, text: str | None) -> tuple:
        tokens = self.tokens(text)
        ngrams = [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**55), min_size=1, max_size=300))
def test_elias_fano_access_and_successor(numbers):
    values = np.sort(numbers)
    encoded = EliasFano.encode(values)
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    targets = np.concatenate([[0], values, values + 1, np.maximum(values - 1, 0)])
    positions, is_exact_match = encoded.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_overhead_is_under_four_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 512, 10_000))
    assert (
        8 * sum(array.nbytes for array in EliasFano.encode(values)) / len(values)
        < 8 + 4
    )


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(2, 700), (3, 700), (3, 1 << 23), (8, 3000)]
)
def test_scores_match_reference_model_regardless_of_sharding(
    spark, monkeypatch, order, shard_bytes
):
    monkeypatch.setattr(ngram_chunks, "CODEBOOK_WORDS", 20)
    # Skew the data so that the n-grams sharing one frequent prefix span several shards.
    phrases = [
        " ".join(f"of the {n}" for n in range(start, start + 16))
        for start in range(0, 1500, 15)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *phrases,
        *(generate_text(30, seed % 40) for seed in range(60)),
    ]
    model = train_ngram_model(
        create_documents(spark, texts),
        order=order,
        chunk_bytes=2000,
        shard_bytes=shard_bytes,
    )
    if shard_bytes < 1000:
        assert max(Counter(map(tuple, model.boundaries[:-1].T)).values()) > 1

    reference = ReferenceNgramModel(texts, order, model.step)
    texts += [
        "unknown words",
        "of the of the OF THE",
        *(generate_text(30, n) for n in range(70, 90)),
    ]
    docs = with_conflicting_columns(create_documents(spark, texts), "score", "chunk")
    actual = score_texts(
        docs, model, keep=["doc_id", "chunk", "score"], chunk_bytes=1500
    )
    assert model.tokens == reference.total
    assert_same_rows(
        actual, [(n, "extra", *reference.scores(text)) for n, text in enumerate(texts)]
    )


def test_handles_empty_training_set_and_empty_input(spark):
    model = train_ngram_model(create_documents(spark, []))
    assert collect_rows(score_texts(create_documents(spark, ["two words"]), model)) == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(create_documents(spark, []), model).isEmpty()


def test_saved_model_reproduces_sample_scores(spark, tmp_path):
    rows = sample_rows("documents", "sf0.001")
    model_dir = tmp_path / "a model"
    reference = ReferenceNgramModel(
        [row["text"] for row in rows if hash_bucket(row["doc_id"], 7) != 2], order=3
    )
    actual = collect_rows(
        plans.language_model_scores(
            spark, data_folder("sf0.001"), output=str(model_dir)
        )
    )
    for row, scored_row in zip(rows, sorted(actual), strict=True):
        token_count, in_vocab_count, unigram_score, score = reference.scores(
            row["text"]
        )
        held_out = hash_bucket(row["doc_id"], 7) == 2
        assert scored_row[:5] == (
            row["doc_id"],
            held_out,
            token_count,
            in_vocab_count,
            reference.total,
        )
        assert scored_row[5] == pytest.approx(unigram_score)
        assert scored_row[6] == pytest.approx(score, abs=0.02 * token_count)

    rescored_df = plans.language_model_scores(
        spark, data_folder("sf0.001"), model=str(model_dir)
    )
    assert_same_rows(rescored_df, actual)
    (path,) = model_dir.glob("tries/*.trie")
    assert not Trie.open(path.as_uri()).levels[-1].words.lower.flags.owndata
    assert path.stat().st_size < 6 * len(reference.counts)
