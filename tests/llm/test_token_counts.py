from __future__ import annotations

import struct
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from shopgauge.llm import inputs, plans
from shopgauge.llm.token_counts import UnigramCounter, count_tokens, mark_spaces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import data_folder, collect_rows

# Appending this protobuf fragment to a serialized SentencePiece model sets its type to unigram.
UNIGRAM_TRAINER_SPEC = bytes([0x12, 0x02, 0x18, 0x01])


@pytest.fixture(scope="module")
def library_count():
    """Return a ``tokenizers`` Unigram token counter using the model file's pieces and scores."""
    processor = sentencepiece.SentencePieceProcessor(
        model_file=inputs.tokenizer_path(inputs.PIECE_FILE)
    )
    pieces = [
        (processor.id_to_piece(index), processor.get_score(index))
        for index in range(len(processor))
    ]
    model = Unigram(pieces, processor.unk_id(), byte_fallback=True)
    return lambda text: len(model.tokenize(mark_spaces(text or "")))


def test_tie_break_prefers_longer_last_piece():
    # Both abc+d and a+b+cd score -6. The second has more pieces, but its last piece is longer.
    counter = UnigramCounter({"a": -2, "b": -2, "c": -9, "d": -3, "abc": -3, "cd": -2})
    assert counter.count("abcd") == 3


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.text("aabbé z", max_size=30),
    st.booleans(),
)
def test_counts_match_reference_with_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = list((dict.fromkeys(reserved, 0) | scores).items())
    expected = Unigram(pieces, 0, byte_fallback).tokenize(mark_spaces(text))
    counter = UnigramCounter(scores, byte_fallback=byte_fallback)
    assert sum(map(counter.count, counter.words(text))) == len(expected)


def test_counts_match_sentencepiece_unigram_encoder(tmp_path):
    # The model scores runs of spaces at -1e9, where float32 addition rounds away the other scores.
    model_bytes = Path(inputs.tokenizer_path(inputs.PIECE_FILE)).read_bytes()
    path = tmp_path / "unigram.model"
    path.write_bytes(
        model_bytes.replace(struct.pack("<f", -1e9), struct.pack("<f", -4e4))
        + UNIGRAM_TRAINER_SPEC
    )
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    counter = UnigramCounter.from_sentencepiece(path)
    texts = [row["text"] for row in sample_rows("documents", "sf0.001")]
    for text in [*texts, *EDGE_CASE_TEXTS[1:], "<s> <0x41> <unk>"]:
        assert sum(map(counter.count, counter.words(text))) == len(model.encode(text))


def test_edge_case_counts_match_reference_tokenizer(spark, library_count):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "  two   spaces ▁ ",
        generate_text(50_000, seed=1),
    ]
    counter = UnigramCounter.from_sentencepiece(
        inputs.tokenizer_path(inputs.PIECE_FILE)
    )
    counts_df = count_tokens(
        with_conflicting_columns(create_documents(spark, texts), "n_tokens"), counter
    )
    actual = [
        count
        for (count,) in collect_rows(counts_df.orderBy("doc_id").select("n_tokens"))
    ]
    assert actual == list(map(library_count, texts))
    assert count_tokens(create_documents(spark, []), counter).isEmpty()


def test_sample_counts_match_reference_tokenizer(spark, library_count):
    expected = {
        row["doc_id"]: library_count(row["text"]) for row in sample_rows("documents")
    }
    assert (
        dict(collect_rows(plans.unigram_token_counts(spark, data_folder("sf0.01"))))
        == expected
    )
