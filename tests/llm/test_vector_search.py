from __future__ import annotations

import math
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from shopgauge.llm import plans
from shopgauge.llm.vector_search import (
    PivotIndex,
    farthest_points,
    pivot_distances,
    quantise,
    top_inner_products,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, assert_same_table, data_folder, collect_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"
INT64_MAX = 2**63 - 1


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        other_candidates = [row for row in candidates if row[0] != query_id]
        exact_scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in other_candidates
        ]
        sort_keys = [
            (-max(-INT64_MAX, min(score, INT64_MAX)), vec_id)
            for score, vec_id in exact_scores
        ]
        for rank, (score, vec_id) in enumerate(sorted(sort_keys)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    "largest", [2, 10**9, 10**10], ids=["ties", "large", "overflowing"]
)
def test_top_inner_products_match_brute_force(spark, largest):
    rng = random.Random(largest)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(3)]) for n in range(-50, 350)
    ]
    rows += [rows[0], (7, [1, 1, 1]), (400, []), (410, [largest])]
    invalid_rows = [(None, [1, 1, 1]), (500, None), (510, [1, None, 1])]
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows + invalid_rows, VECTOR_SCHEMA), "distances", "score"
    )
    actual = top_inner_products(
        vectors.filter("vec_id % 10 = 0"), vectors, 5, block_rows=150
    )
    assert_same_rows(
        actual, reference_top_k([row for row in rows if row[0] % 10 == 0], rows, 5)
    )


def test_pivot_index_prunes_clustered_data_and_stays_exact():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-60, 60, (40, 16)).repeat(100, 0) + rng.integers(
        -2, 3, (4000, 16)
    )
    distances = pivot_distances(vectors, farthest_points(vectors[::7], 32))
    index = PivotIndex(np.arange(4000), vectors, distances)
    rows = list(enumerate(vectors.tolist()))
    scored_counts = []
    for query_id in range(0, 4000, 200):
        ids, scores, num_scored = index.search(
            query_id, vectors[query_id], distances[query_id], 10
        )
        assert list(zip(ids, scores)) == [
            row[2:] for row in reference_top_k([rows[query_id]], rows, 10)
        ]
        scored_counts.append(num_scored)
    assert np.mean(scored_counts) < 4000 / 4


def test_quantise_floors_components_and_maps_non_finite_to_null(spark):
    values = [0.5, -0.001, 3e38, math.nan, math.inf, -math.inf, None]
    df = spark.createDataFrame([(values,)], "embedding array<float>")
    assert collect_rows(df.select(quantise("embedding", 64))) == [
        ([32, -1, INT64_MAX, *[None] * 4],)
    ]


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors = spark.createDataFrame([(1, [2]), (2, [-3])], VECTOR_SCHEMA)
    assert_same_rows(
        top_inner_products(vectors, vectors, 20), [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert top_inner_products(vectors, vectors.limit(0), 20).isEmpty()
    assert top_inner_products(vectors.limit(0), vectors, 20).isEmpty()


def test_nearest_embeddings_match_duckdb_on_sample_data(spark):
    folder = data_folder("sf0.1")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'"
        )
        expected = pa.table(connection.sql(plans.NEAREST_EMBEDDINGS_SQL))
    assert_same_table(plans.nearest_embeddings(spark, folder), expected)
