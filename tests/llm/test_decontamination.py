from __future__ import annotations

import itertools
import random

import pytest

from shopgauge.llm import bloom, plans
from shopgauge.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from shopgauge.llm.spaced_seeds import SpacedSeeds
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_folder, create_dataframe, collect_rows

ITEM_SCHEMA = "item_id bigint, text string"
PASSAGE = [f"word{number}" for number in range(13)]


def passage_with_replacements(positions) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(PASSAGE)
    )


def reference_overlaps(texts: list[list[str]], items: list[list[str]]):
    """Find overlaps by brute force, comparing every text window with every item window."""
    for (doc_id, text), (item_id, item) in itertools.product(
        enumerate(texts), enumerate(items)
    ):
        for offset in range(-len(item), len(text)):
            aligned = range(max(offset, 0), min(len(text), len(item) + offset))
            windows = (aligned[i : i + 13] for i in range(len(aligned) - 12))
            window_matches = (
                [i for i in window if text[i] == item[i - offset]] for window in windows
            )
            if overlap := [
                i
                for positions in window_matches
                if len(positions) >= 11
                for i in positions
            ]:
                yield doc_id, item_id, min(overlap), max(overlap) + 1, min(
                    overlap
                ) - offset


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    edits = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    docs = create_documents(
        spark,
        (
            f"{generate_text(9, 1)} {passage_with_replacements(edit)} {generate_text(9, 2)}"
            for edit in edits
        ),
    )
    report = contamination_report(
        docs, create_dataframe(spark, ITEM_SCHEMA, [(1, passage_with_replacements(()))])
    )
    expected = [(doc_id, len(edit) == 2) for doc_id, edit in enumerate(edits)]
    assert_same_rows(report.select("doc_id", "contaminated"), expected)


@pytest.mark.parametrize(
    "filter_words", [1, 1 << 22], ids=["full filter", "sparse filter"]
)
def test_overlaps_match_brute_force(spark, monkeypatch, filter_words):
    monkeypatch.setattr(bloom, "MAX_WORDS", filter_words)
    rng = random.Random(5)
    texts, items = (
        [rng.choices("ab", k=rng.randint(13, 40)) for _ in range(n)] for n in (25, 6)
    )
    benchmark = create_dataframe(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    expected = list(reference_overlaps(texts, items))
    assert len(expected) > 50
    assert_same_rows(
        find_overlaps(create_documents(spark, map(" ".join, texts)), benchmark),
        expected,
    )


def test_handles_case_punctuation_short_items_and_unspaced_scripts(spark):
    items = [
        (1, "Él dijo: one two three four five six"),
        (2, "too short to tell"),
        (3, "一二三四五六七八"),
    ]
    texts = [
        "so, ÉL DIJO\nONE-two (three) four; five six!",
        "dijo one two three four five six",
    ]
    texts += ["it is too short to tell", "数字は一二三四五六七八です"]
    overlaps = find_overlaps(
        create_documents(spark, texts), create_dataframe(spark, ITEM_SCHEMA, items)
    )
    assert_same_rows(overlaps, [(0, 1, 1, 9, 0), (3, 3, 3, 11, 0)])


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    leaked_text = passage_with_replacements(())
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "clean"),
        (50, "clean"),
        (50, "clean"),
    ]
    rows = [
        *clean_rows,
        (None, leaked_text),
        (50, leaked_text),
        (50, leaked_text),
        (60, f"{generate_text(300_000, 1)} {leaked_text}"),
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, DOCUMENT_SCHEMA, rows), "seed", "item_id", "word"
    )
    benchmark = create_dataframe(
        spark,
        ITEM_SCHEMA,
        [(None, leaked_text), (None, leaked_text), (1, None), (2, "")],
    )
    decontaminated_df = drop_contaminated(
        docs, with_conflicting_columns(benchmark, "doc_id")
    )
    assert decontaminated_df.columns == docs.columns
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_tables(spark):
    docs = create_documents(spark, [passage_with_replacements(())])
    benchmark = create_dataframe(
        spark, ITEM_SCHEMA, [(1, passage_with_replacements(()))]
    )
    assert collect_rows(contamination_report(docs, benchmark.limit(0))) == [
        (0, False, 0, None, 0)
    ]
    assert contamination_report(docs.limit(0), benchmark).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("1111111", "110111011"))


def test_sample_contamination_matches_substring_search(spark):
    def normalize(text: str) -> str:
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    items = [normalize(row["text"]) for row in sample_rows("benchmark")]
    texts = {row["doc_id"]: normalize(row["text"]) for row in sample_rows("documents")}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    report = plans.benchmark_contamination(spark, data_folder("sf0.01"))
    assert_same_rows(report.select("doc_id", "contaminated"), expected)
