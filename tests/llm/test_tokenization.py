from __future__ import annotations

import hashlib
import random
import struct
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopgauge.llm import inputs, plans
from shopgauge.llm.bpe_file import BpeFile
from shopgauge.llm.bpe_merges import Merges
from shopgauge.llm.bpe_streams import StreamDecoder, StreamEncoder
from shopgauge.llm.tokenization import decode_tokens, encode_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_folder, collect_rows

# Fragments whose tokenization depends on the characters that follow.
FRAGMENTS = [
    *"' l ll 're 's a e th ing 1 23 ! < <| |> endoftext <|endoftext|> <|startoftext|>".split(),
    *" \n\t\u00a0\u0301\u0327\u0338\u1100\u1161\u11a8ΣİÅ🙂日",
    "    ",
    "aaaaaaaaa",
    "!!!!!!!!",
]


@pytest.fixture(scope="module", params=[inputs.BPE_FILE, "byte_bpe_50k.json"])
def tokenizer(request) -> tuple[BpeFile, Tokenizer, StreamEncoder, StreamDecoder]:
    path = inputs.tokenizer_path(request.param)
    bpe_file = BpeFile(path)
    return (
        bpe_file,
        Tokenizer.from_file(path),
        StreamEncoder(bpe_file),
        StreamDecoder(bpe_file),
    )


def reference_token_ids(reference: Tokenizer, text: str | None) -> list[int]:
    return reference.encode(text or "", add_special_tokens=False).ids


def encode_chunks(encoder: StreamEncoder, chunks) -> list[int]:
    return np.frombuffer(
        b"".join([*map(encoder.feed, chunks), encoder.finish()]), "<u4"
    ).tolist()


def split_into_chunks(sequence, chunk_size: int) -> list:
    return [
        sequence[start : start + chunk_size]
        for start in range(0, len(sequence), chunk_size)
    ]


def test_lookahead_covers_full_merge_chain():
    # Later pairs merge first, so the last letter determines whether the first two merge.
    pairs = list(pairwise("abcdefg"))[::-1]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*"abcdefg", *map("".join, pairs)])
    }
    merges = Merges(pairs, vocabulary)
    assert merges.lookahead == 6
    assert merges.apply(range(6))[0] != merges.apply(range(7))[0]


@pytest.mark.parametrize("seed", range(30))
def test_streaming_matches_batch_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    pairs = []
    while len(pairs) < 1 + seed // 3:
        pair = rng.choices(tokens, k=2)
        if "".join(pair) not in tokens:
            tokens.append("".join(pair))
            pairs.append(pair)
    merges = Merges(pairs, {token: token_id for token_id, token in enumerate(tokens)})
    word, buffer = rng.choices([0, 1], k=1000), []
    assert [*merges.release(buffer, word), *merges.apply(buffer)] == merges.apply(word)


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20),
    st.integers(1, 40),
)
def test_encoding_matches_reference_for_any_chunk_size(
    tokenizer, fragments, chunk_size
):
    _, reference, encoder, _ = tokenizer
    text = "".join(fragments) * 2
    assert encode_chunks(
        encoder, split_into_chunks(text, chunk_size)
    ) == reference_token_ids(reference, text)


def test_encoding_matches_reference_across_unicode_range(tokenizer):
    _, reference, encoder, _ = tokenizer
    text = "".join(
        f"{chr(code_point)}a"
        for code_point in [*range(0xD800), *range(0xE000, 0x33000, 3)]
    )
    assert encode_chunks(encoder, split_into_chunks(text, 997)) == reference_token_ids(
        reference, text
    )


def test_encodes_long_words_in_constant_memory(tokenizer):
    bpe_file, reference, encoder, _ = tokenizer
    text = generate_text(5000, seed=1).replace(" ", "") + " " * 5000 + "!" * 5000

    def with_buffer_check(chunks):
        for chunk in chunks:
            yield chunk
            buffer_size = (
                len(encoder.raw) + len(encoder.normalised) + len(encoder.word.symbols)
            )
            assert buffer_size < 3 * bpe_file.merges.lookahead + 30

    assert encode_chunks(
        encoder, with_buffer_check(split_into_chunks(text, 100))
    ) == reference_token_ids(reference, text)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 255) | st.integers(0, 51_000), max_size=30),
    st.integers(1, 5),
)
def test_decoding_matches_reference_including_invalid_utf8(
    tokenizer, token_ids, chunk_size
):
    _, reference, _, decoder = tokenizer
    text = "".join(
        [*map(decoder.feed, split_into_chunks(token_ids, chunk_size)), decoder.finish()]
    )
    assert text == reference.decode(token_ids, skip_special_tokens=False)


def test_dataframe_round_trip_handles_edge_cases(spark, tokenizer):
    bpe_file, reference, *_ = tokenizer
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "é" * 40_000 + " " + generate_text(30_000, seed=1),
    ]
    docs = with_conflicting_columns(
        create_documents(spark, texts), "token_ids", "decoded"
    )
    actual = decode_tokens(encode_texts(docs, bpe_file), bpe_file).select(
        "doc_id", "token_ids", "decoded"
    )
    encoded = [reference_token_ids(reference, text) for text in texts]
    decoded = reference.decode_batch(encoded, skip_special_tokens=False)
    assert sorted(collect_rows(actual)) == list(
        zip(range(len(texts)), encoded, decoded)
    )
    assert encode_texts(create_documents(spark, []), bpe_file).isEmpty()


def test_readable_decoding_restores_original_text(spark, tokenizer):
    bpe_file, reference, *_ = tokenizer
    token_ids = [None, *reference_token_ids(reference, "naïve 日本語 🙂 "), 10**6]
    df = spark.createDataFrame([(token_ids,), (None,)], "token_ids array<int>")
    actual = decode_tokens(df, bpe_file, readable=True).select("decoded")
    assert_same_rows(actual, [("naïve 日本語 🙂 ",), ("",)])


def test_round_trip_digests_match_reference_on_sample_data(spark):
    reference = Tokenizer.from_file(inputs.tokenizer_path(inputs.BPE_FILE))
    expected = []
    for row in sample_rows("documents"):
        token_ids = reference_token_ids(reference, row["text"])
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            reference.decode(token_ids, False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                *(hashlib.sha256(p).hexdigest() for p in payloads),
            )
        )
    assert_same_rows(plans.bpe_round_trip(spark, data_folder("sf0.01")), expected)
