from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shopgauge.llm import bloom, plans
from shopgauge.llm.hamming_pivots import PivotTable, find_hamming_edges
from shopgauge.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_same_rows, create_dataframe, collect_rows


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return set(map(frozenset, components.values()))


def all_close_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def clustered_fingerprints(radius: int) -> list[int]:
    """Generate random walks that flip about ``radius`` bits per step, plus one dense cluster."""
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, radius + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints += [fingerprints[0] ^ rng.getrandbits(18) for _ in range(400)]
    return sorted({value - 2**63 for value in fingerprints})


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_fingerprints_within_radius_share_a_cell_and_are_connected(radius):
    fingerprints = clustered_fingerprints(radius)
    table = PivotTable(radius)
    close_pairs = all_close_pairs(fingerprints, radius)
    cells = dict(zip(fingerprints, map(set, zip(*table.cells(np.array(fingerprints))))))
    assert all(cells[a] & cells[b] for a, b in close_pairs)

    src, dst = table.links(np.array(fingerprints), np.array([len(fingerprints)]))
    assert len(src) < len(fingerprints)
    assert reference_components(
        fingerprints, zip(src.tolist(), dst.tolist())
    ) == reference_components(fingerprints, close_pairs)


def test_pivot_distances_prune_unrelated_pairs():
    distances = PivotTable(3).distances(np.random.PCG64(1).random_raw(20_000))
    assert (np.abs(distances[::2] - distances[1::2]).max(axis=1) > 3).all()


def test_tiling_oversized_cells_preserves_connected_components(spark):
    fingerprints = clustered_fingerprints(3)
    edges = find_hamming_edges(
        create_dataframe(spark, "fingerprint bigint", zip(fingerprints)), 3, tile_rows=2
    )
    assert reference_components(
        fingerprints, collect_rows(edges)
    ) == reference_components(fingerprints, all_close_pairs(fingerprints, 3))


def test_groups_match_brute_force(spark, tmp_path):
    words = generate_text(1500, seed=1).split()
    overlapping_texts = [
        " ".join(words[offset : offset + 1000]) for offset in range(0, 120, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *[generate_text(40, 2)] * 30,
        generate_text(40, 2).upper(),
        "a b " * 40_000,
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    rows += [rows[3], (rows[4][0], "another text under a used id")]

    fingerprints = [reference_simhash(text) for _, text in rows]
    ids_by_fingerprint = defaultdict(list)
    for (doc_id, _), fp in zip(rows, fingerprints):
        ids_by_fingerprint[fp].append(doc_id)
    groups = reference_components(
        ids_by_fingerprint, all_close_pairs(ids_by_fingerprint, 3)
    )
    min_doc_ids = {
        fp: min(min(ids_by_fingerprint[member]) for member in group)
        for group in groups
        for fp in group
    }
    assert max(map(len, groups)) > 3

    actual = plans.simhash_groups(
        spark, write_table(tmp_path, "documents", DOCUMENT_SCHEMA, rows)
    )
    assert_same_rows(
        actual,
        [
            (row[0], f"{fp:016x}", min_doc_ids[fp])
            for row, fp in zip(rows, fingerprints)
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (generate_text(50, seed) for seed in range(4))
    rows = [(5, a), (2, a), (2, a), (None, a), (None, b), (None, b)]
    rows += [(2, c), (9, d), (7, None), (8, "")]
    docs = with_conflicting_columns(
        create_dataframe(spark, DOCUMENT_SCHEMA, rows), "fingerprint", "group", "kept"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, a), (None, b), (2, c), (9, d), (7, None)],
    )


def test_bloom_filter_false_positives_are_not_dropped(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    docs = create_documents(
        spark, (generate_text(50, seed % 100) for seed in range(300))
    )
    assert_same_rows(drop_near_duplicates(docs).select("doc_id"), zip(range(100)))


def test_handles_empty_table(spark):
    assert near_duplicate_groups(create_documents(spark, [])).isEmpty()
