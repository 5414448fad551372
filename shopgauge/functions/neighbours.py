"""Approximate nearest neighbour search over sparse vectors, using an inverted file (IVF) index.

About sqrt(n) of the n candidates are sampled as centres. Each candidate is assigned to the cell of
its nearest centre, and each query probes its nearest few cells, so the cost is O(n^1.5). Centres
are compared using a low-dimensional random projection; distances within a cell are exact.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.session import materialized

PROBES = 24
# Bounds the broadcast centres (32 MB) and cell sizes regardless of input size.
MAX_CELLS = 1 << 16
# Cells with more queries or candidates than this are split into tiles of about this size.
TILE_ROWS = 1 << 14
# Number of points or features a task processes per chunk.
STRIDE = 256

_SKETCH_WIDTH = 64
_TILE_KEYS = ("cell", "query_block", "candidate_block")


def nearest_neighbours(
    points: DataFrame, k: int, num_probes: int = PROBES
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per query, or all candidates if there are fewer.

    ``points`` has a unique ``id``, an ``is_query`` flag and two parallel arrays: ``features``
    (64-bit hashes in ascending order) and their ``values``. Non-query points are the candidates.
    Increasing ``num_probes`` improves recall at a higher cost. Returns ``query_id``, ``rank``
    (1-based), ``id`` and the exact Euclidean ``distance``. The result is deterministic.
    """
    if k < 1:
        raise ValueError(f"At least one neighbour must be asked for, not {k}.")
    vector_hash = F.xxhash64("features", "values")
    points = materialized(
        _with_sketch(points.withColumn("spot", vector_hash)), "points"
    )
    # A query needs at most k identical vectors. Each task applies this limit before the shuffle.
    duplicate_rank = F.row_number().over(Window.partitionBy("spot").orderBy("id"))
    candidates = (
        points.filter("NOT is_query")
        .withColumn("twin", duplicate_rank)
        .filter(F.col("twin") <= k)
    )
    candidates = materialized(candidates, "candidates")

    # Every cell contains at least its centre, so probing k cells yields enough candidates.
    centres = _sample_centres(candidates.filter("twin = 1"))
    candidate_cells = materialized(
        _assign_cells(candidates, centres, 1), "cell-members"
    )
    query_cells = materialized(
        _assign_cells(points.filter("is_query"), centres, max(num_probes, k)), "visits"
    )

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    ranked_df = _nearest_in_tiles(
        *_assign_tiles(query_cells, candidate_cells), k
    ).withColumn("rank", rank)
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "id", "distance"
    )


def _sample_centres(candidates: DataFrame) -> Broadcast:
    """Broadcast the distinct sketches of the candidates with the lowest hashes."""
    num_cells = min(math.isqrt(candidates.count()) + 1, MAX_CELLS)
    sketches = (
        candidates.orderBy("spot").limit(num_cells).select("sketch").toArrow()["sketch"]
    )
    matrix = sketches.combine_chunks().flatten().to_numpy().reshape(-1, _SKETCH_WIDTH)
    return candidates.sparkSession.sparkContext.broadcast(
        np.unique(matrix, axis=0).astype(float)
    )


def _assign_tiles(
    query_cells: DataFrame, candidate_cells: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign tiles to both sides so each query-candidate pair in a cell shares exactly one tile."""
    sides = {"query_block": query_cells, "candidate_block": candidate_cells}
    sides = {
        name: df.withColumn("cell", F.explode("cells")) for name, df in sides.items()
    }
    query_blocks, candidate_blocks = (
        df.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).alias(f"{name}s"))
        for name, df in sides.items()
    )
    block_counts = materialized(
        query_blocks.join(candidate_blocks, "cell"), "cell-blocks"
    )

    def assign_blocks(block_col: str, other_col: str) -> DataFrame:
        df = sides[block_col].drop("cells").join(block_counts, "cell")
        df = df.withColumn(block_col, F.pmod(F.xxhash64("id"), f"{block_col}s"))
        return df.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.col(f"{other_col}s") - 1))
        )

    return assign_blocks("query_block", "candidate_block"), assign_blocks(
        "candidate_block", "query_block"
    )


# Executor-side functions are nested so that they are serialized by value and executors do not need
# this package installed.


def _with_sketch(points: DataFrame) -> DataFrame:
    """Add a ``sketch`` column: a random projection whose signs are the bits of each feature hash.

    The projection is rounded to integers so that products are exact regardless of batching.
    """

    def compute_sketches(batches):
        import pyarrow as pa

        for batch in batches:
            row_indices = batch["features"].value_parent_indices().to_numpy()
            features, values = (
                batch[name].flatten().to_numpy() for name in ("features", "values")
            )
            projections = [
                np.bincount(
                    row_indices,
                    np.where(features >> bit & 1, values, -values),
                    len(batch),
                )
                for bit in range(_SKETCH_WIDTH)
            ]
            quantized = np.rint(32 * np.column_stack(projections)).astype(np.int32)
            sketches = pa.FixedSizeListArray.from_arrays(
                quantized.ravel(), _SKETCH_WIDTH
            )
            yield batch.append_column("sketch", sketches.cast(pa.list_(pa.int32())))

    return points.mapInArrow(
        compute_sketches, f"{points.schema.toDDL()}, sketch array<int>"
    )


def _assign_cells(points: DataFrame, centres: Broadcast, num_cells: int) -> DataFrame:
    """Assign each point to the ``cells`` of its ``num_cells`` nearest centres."""
    point_cols = ("id", "spot", "features", "values")

    def find_nearest_cells(batches):
        import pyarrow as pa

        matrix = centres.value
        num_nearest = min(num_cells, len(matrix))
        squared_norms = (matrix**2).sum(axis=1)
        for batch in batches if num_nearest else ():
            for start in range(0, len(batch), STRIDE):
                chunk = batch.slice(start, STRIDE)
                sketches = chunk["sketch"].flatten().to_numpy().reshape(len(chunk), -1)
                distance_scores = squared_norms - 2.0 * sketches @ matrix.T
                nearest = np.argpartition(distance_scores, num_nearest - 1, axis=1)[
                    :, :num_nearest
                ]
                cells = pa.FixedSizeListArray.from_arrays(nearest.ravel(), num_nearest)
                yield chunk.select(point_cols).append_column(
                    "cells", cells.cast(pa.list_(pa.int64()))
                )

    schema = f"{points.select(*point_cols).schema.toDDL()}, cells array<bigint>"
    return points.select(*point_cols, "sketch").mapInArrow(find_nearest_cells, schema)


def _nearest_in_tiles(
    query_tiles: DataFrame, candidate_tiles: DataFrame, k: int
) -> DataFrame:
    """Find the ``k`` nearest candidates for each query within each of its tiles."""

    class Points:
        def __init__(self, table):
            self.ids = table["id"].to_numpy()
            self.spots = table["spot"].to_numpy()
            features, values = (
                table[name].combine_chunks() for name in ("features", "values")
            )
            self.owners = np.repeat(
                np.arange(len(table)), features.value_lengths().to_numpy()
            )
            self.features = features.flatten().to_numpy()
            self.values = values.flatten().to_numpy()
            self.squares = np.bincount(
                self.owners, self.values**2, len(table)
            ).astype(float)
            self.vocabulary = np.unique(self.features)

        def dense(self, features):
            matrix = np.zeros((len(self.ids), len(features)))
            mask = np.isin(self.features, features)
            col_indices = np.searchsorted(features, self.features[mask])
            matrix[self.owners[mask], col_indices] = self.values[mask]
            return matrix

        def squared_distances(self, other):
            sq_distances = self.squares[:, None] + other.squares
            shared_features = np.intersect1d(
                self.vocabulary, other.vocabulary, assume_unique=True
            )
            for start in range(0, len(shared_features), STRIDE):
                features = shared_features[start : start + STRIDE]
                sq_distances -= 2 * self.dense(features) @ other.dense(features).T
            # Floating-point error would otherwise give identical vectors a nonzero distance.
            sq_distances[self.spots[:, None] == other.spots] = 0
            return sq_distances

    def search_tile(queries, candidates):
        import pyarrow as pa

        names = ["query_id", "id", "distance"]
        num_nearest = min(k, len(candidates))
        results = [
            pa.table([np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)], names)
        ]
        queries = queries.sort_by("id")
        candidate_points = Points(candidates.sort_by("id"))
        for start in range(0, len(queries) if num_nearest else 0, STRIDE):
            query_points = Points(queries.slice(start, STRIDE))
            sq_distances = query_points.squared_distances(candidate_points)
            nearest = np.argpartition(sq_distances, num_nearest - 1, axis=1)[
                :, :num_nearest
            ]
            distances = np.sqrt(
                np.take_along_axis(sq_distances, nearest, axis=1).clip(min=0)
            )
            columns = [
                query_points.ids.repeat(num_nearest),
                candidate_points.ids[nearest].ravel(),
                distances.ravel(),
            ]
            results.append(pa.table(columns, names))
        return pa.concat_tables(results)

    queries, candidates = (
        df.select(*_TILE_KEYS, "id", "spot", "features", "values").groupBy(*_TILE_KEYS)
        for df in (query_tiles, candidate_tiles)
    )
    schema = "query_id bigint, id bigint, distance double"
    return queries.cogroup(candidates).applyInArrow(search_tile, schema)
