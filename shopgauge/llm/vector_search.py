"""Exact maximum inner product search with pivot-based candidate pruning."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.session import materialized

PIVOT_SAMPLE = 1024
# Limits each block's matrix to 64 MB, so higher-dimensional vectors get fewer rows per block.
BLOCK_COMPONENTS = 1 << 23
# Bounds are relaxed by this fraction of the maximum squared distance, well above rounding error.
ROUNDING_TOLERANCE = 1e-5

_MAX_SCORE = 2**63 - 1
_MATCH_FIELDS = "query bigint, query_id bigint, vec_id bigint, score bigint"


def quantise(vector_col: str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, clamped to bigint, or null if x is not finite."""

    def quantise_component(x: Column) -> Column:
        return F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))

    return F.transform(vector_col, quantise_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    pivots: int = 32,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The score is
    the exact inner product, ties go to the smaller ``vec_id``, and candidates with the query's own
    ``vec_id`` are excluded. Neither input is deduplicated, and short vectors are zero-padded. Rows
    with a null ID, vector or component are dropped. Scores that overflow a bigint are clamped to
    +/-(2^63 - 1).

    Each vector's distances to the pivots are computed once. Every pair of query and candidate
    blocks is then searched independently, and only its top ``k`` per query are shuffled for the
    final ranking. Pivots are selected from a sample of at most 1,024 rows. ``pivots`` and
    ``block_rows`` affect performance only.
    """
    if min(k, pivots, block_rows) < 1:
        raise ValueError("k, pivots and block_rows must be positive.")
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    (query_count, query_dim), (candidate_count, candidate_dim) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    )
    dim = max(1, query_dim or 0, candidate_dim or 0)
    block_rows = max(1, min(block_rows, BLOCK_COMPONENTS // dim))
    sample = (
        candidates.orderBy(F.xxhash64("vec_id"))
        .limit(min(PIVOT_SAMPLE, block_rows))
        .toArrow()
    )
    pivot_vectors = farthest_points(_to_padded_matrix(sample["vector"], dim), pivots)

    candidate_blocks = max(1, math.ceil(candidate_count / block_rows))
    min_tasks = 2 * queries.sparkSession.sparkContext.defaultParallelism
    query_blocks = max(
        math.ceil(query_count / block_rows), math.ceil(min_tasks / candidate_blocks)
    )

    def group_by_block_pair(
        df: DataFrame, block_col: str, blocks: int, other_col: str, other_blocks: int
    ):
        indexed = _with_pivot_distances(df, pivot_vectors)
        bucketed = indexed.withColumn(
            block_col, F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")
        )
        replicated = bucketed.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        )
        return replicated.groupBy("query_block", "candidate_block")

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        index = PivotIndex(*_unpack_block(candidate_table, pivot_vectors))
        matches = [np.empty((4, 0), np.int64)]
        row_ids = query_table["row"].to_numpy()
        for row_id, query_id, vector, distances in zip(
            row_ids, *_unpack_block(query_table, pivot_vectors)
        ):
            ids, scores, _ = index.search(query_id, vector, distances, k)
            matches.append(
                [np.full_like(ids, row_id), np.full_like(ids, query_id), ids, scores]
            )
        return pa.table(
            list(np.hstack(matches)), names=["query", "query_id", "vec_id", "score"]
        )

    query_groups = group_by_block_pair(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    candidate_groups = group_by_block_pair(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        search_block_pair, _MATCH_FIELDS
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


class PivotIndex:
    """A block of candidates indexed by pivot distances (Micó, Oncina and Vidal, 1994).

    By the triangle inequality, the distance from a query q to a candidate x is at least the largest
    difference between their distances to any pivot. This gives an upper bound on the score, since
    q·x = (|q|² + |x|² - |q - x|²) / 2.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray
    ) -> None:
        self.ids = ids
        self.squares = np.square(vectors, dtype=np.float64).sum(axis=1)
        self.longest = math.sqrt(self.squares.max(initial=0))
        self.vectors = vectors
        self.floats = vectors.astype(np.float32)
        self.table = np.ascontiguousarray(distances.T, np.float32)
        self.farthest = float(self.table.max(initial=0))
        self.gaps = np.empty_like(self.table)

    def search(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` IDs, their scores, and the number of candidates scored.

        Candidates are scored in growing batches, highest upper bound first, until all remaining
        bounds are below the k-th best score.
        """
        squared_norm = float(np.square(query, dtype=np.float64).sum())
        np.subtract(self.table, np.float32(distances)[:, None], out=self.gaps)
        min_distances = np.abs(self.gaps, out=self.gaps).max(axis=0).astype(np.float64)
        max_distance = math.sqrt(squared_norm) + self.longest + self.farthest
        bounds = (
            squared_norm + self.squares - min_distances**2
        ) / 2 + ROUNDING_TOLERANCE * max_distance**2
        bounds = np.maximum(bounds, -_MAX_SCORE)
        order = np.argsort(-bounds)
        order = order[self.ids[order] != query_id]

        # Use the fastest dtype that holds every partial sum without rounding or overflow.
        max_abs_score = math.sqrt(squared_norm) * self.longest
        vectors = self.floats if max_abs_score < 2**24 else self.vectors
        query = query.astype(vectors.dtype if max_abs_score < 2**62 else object)
        ids, scores = np.empty((2, 0), np.int64)
        num_scored = 0
        while num_scored < len(order) and (
            len(ids) < k or bounds[order[num_scored]] >= scores[-1]
        ):
            batch = order[num_scored : 2 * num_scored + 4 * k]
            num_scored += len(batch)
            batch_scores = vectors.take(batch, axis=0) @ query
            if batch_scores.dtype == object:
                batch_scores = batch_scores.clip(-_MAX_SCORE, _MAX_SCORE)
            batch_scores = batch_scores.astype(np.int64)
            meets_threshold = (
                batch_scores >= scores[-1] if len(ids) == k else slice(None)
            )
            ids = np.concatenate([ids, self.ids[batch[meets_threshold]]])
            scores = np.concatenate([scores, batch_scores[meets_threshold]])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
        return ids, scores, num_scored


def farthest_points(sample: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` pivots by farthest-point sampling, starting with the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(count - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()].astype(np.float64))
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per vector and one column per pivot."""
    return np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _with_pivot_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add pivot ``distances`` and a unique ``row`` ID to tell duplicates apart, and materialize."""

    @F.arrow_udf("array<float>")
    def compute_distances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_size = max(1, BLOCK_COMPONENTS // pivots.shape[1])
        for vectors in batches:
            for start in range(0, len(vectors), chunk_size):
                matrix = _to_padded_matrix(
                    vectors[start : start + chunk_size], pivots.shape[1]
                )
                distances = pivot_distances(matrix, pivots).astype(np.float32)
                offsets = np.arange(len(distances) + 1, dtype=np.int32) * len(pivots)
                yield pa.ListArray.from_arrays(offsets, distances.ravel())

    columns = {
        "distances": compute_distances("vector"),
        "row": F.monotonically_increasing_id(),
    }
    return materialized(df.withColumns(columns), "pivot-table")


def _unpack_block(
    block: pa.Table, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    num_pivots, dim = pivots.shape
    vectors = _to_padded_matrix(block["vector"], dim)
    distances = _to_padded_matrix(block["distances"], num_pivots)
    return block["vec_id"].to_numpy(), vectors, distances


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one zero-padded row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = values
    return matrix
