from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shopgauge.llm import inputs
from shopgauge.llm.pseudonyms import PiiRewriter
from shopgauge.session import materialized
from tests.llm.corpora import generate_text, with_conflicting_columns, write_table
from tests.support import assert_same_rows, create_dataframe, collect_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
ITEM_SCHEMA = "item_id bigint, text string"

# The key and the IP address are dummy test values.
KEY = "a key for tests"
BENCHMARK_PASSAGE = generate_text(30, seed=1000)
CLEAN_DOCS = [(doc_id, generate_text(200, doc_id), "aa") for doc_id in range(40)]
CLEAN_DOCS += [
    (None, generate_text(200, 40), "aa"),
    (41, generate_text(60_000, 41), None),
    (3, generate_text(200, 42), "aa"),
]
PII_DOCS = [(50, f"{generate_text(200, 50)} 192.0.2.45", "aa")]
CONTAMINATED_DOCS = [(60, f"{generate_text(200, 60)} {BENCHMARK_PASSAGE}", "aa")]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1],
    (70, CLEAN_DOCS[2][1].upper(), "aa"),
    (71, CLEAN_DOCS[41][1] + " kalo", "aa"),
]
UNREADABLE_DOCS = [
    (80, None, "aa"),
    (81, "", None),
    (82, "Совсем другой язык и другие буквы", None),
]


@pytest.fixture(autouse=True)
def key(spark):
    spark.conf.set(inputs.KEY_SETTING, KEY)
    yield
    spark.conf.unset(inputs.KEY_SETTING)


def test_stages_produce_expected_rows_and_preserve_columns(spark, tmp_path):
    source = write_table(tmp_path, "benchmark", ITEM_SCHEMA, [(1, BENCHMARK_PASSAGE)])
    rows = CLEAN_DOCS + PII_DOCS + CONTAMINATED_DOCS + DUPLICATE_DOCS + UNREADABLE_DOCS
    docs = with_conflicting_columns(
        create_dataframe(spark, DOCUMENT_SCHEMA, rows),
        "rejected",
        "score",
        "pii_spans",
        "token_ids",
    )
    extra_values = ("extra",) * (len(docs.columns) - 3)
    pseudonymized_rows = [
        (50, PiiRewriter(KEY.encode()).rewrite(PII_DOCS[0][1])[0], "aa")
    ]
    assert pseudonymized_rows != PII_DOCS

    distinct_rows = CLEAN_DOCS + PII_DOCS + CONTAMINATED_DOCS
    expected_by_stage = [
        distinct_rows + DUPLICATE_DOCS,
        distinct_rows,
        CLEAN_DOCS + PII_DOCS,
        CLEAN_DOCS + pseudonymized_rows,
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        columns = docs.columns
        docs = materialized(stage(spark, docs, source), name)
        assert docs.columns == columns
        assert_same_rows(docs, [row + extra_values for row in expected])

    tokenizer = Tokenizer.from_file(inputs.tokenizer_path(inputs.BPE_FILE))
    encoded = [
        (doc_id, tokenizer.encode(text).ids)
        for doc_id, text, _ in CLEAN_DOCS + pseudonymized_rows
    ]
    expected = [
        (doc_id, len(ids), ids, tokenizer.decode(ids)) for doc_id, ids in encoded
    ]
    assert_same_rows(corpus_pipeline.STAGES[-1][1](spark, docs, source), expected)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_table(tmp_path, "documents", DOCUMENT_SCHEMA, [])
    result = corpus_pipeline.run(
        spark, write_table(tmp_path, "benchmark", ITEM_SCHEMA, [])
    )
    assert (result.columns, collect_rows(result)) == (
        ["doc_id", "n_tokens", "token_ids", "decoded"],
        [],
    )
