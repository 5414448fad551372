"""Link near-duplicate 64-bit fingerprints using pivot-based Hamming distance search."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.joins import skew_safe_join
from shopgauge.llm.arrays import combined_hash
from shopgauge.llm.batches import slice_by_size
from shopgauge.session import materialized

FAMILY_PIVOTS = 10
SPREAD_PIVOTS = 29
MEMBER_BATCH_SIZE = 1 << 15


class PivotTable:
    """Generates and prunes candidate pairs using Hamming distances to fixed pivot fingerprints.

    By the triangle inequality, fingerprints within ``radius`` bits of each other have distances to
    any pivot that differ by at most ``radius``. A pair can therefore be pruned if the difference
    is larger for any pivot.

    The table also provides blocking keys. The first pivot is zero, followed by ``radius + 2`` pivot
    families that cover disjoint sets of bits. A family's distances, minus the distance to zero,
    depend only on that family's bits. Fingerprints within the radius therefore match on at least
    two families, and each pair of families defines a blocking key, called a *cell*.
    """

    def __init__(self, radius: int) -> None:
        if not 0 <= radius <= 30:
            raise ValueError("The bit distance must be from 0 to 30.")
        self.radius = radius
        self.families = radius + 2
        family_masks = [
            sum(1 << bit for bit in range(i, 64, self.families))
            for i in range(self.families)
        ]
        masks = np.repeat(
            np.array([0, *family_masks, 2**64 - 1], np.uint64),
            [1, *[FAMILY_PIVOTS] * self.families, SPREAD_PIVOTS],
        )
        self.pivots = masks & np.random.PCG64(0).random_raw(len(masks))

    def distances(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the Hamming distance matrix, with a row per fingerprint and a column per pivot."""
        return np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ self.pivots
        ).view(np.int8)

    def cells(self, fingerprints: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cell IDs of all fingerprints for each pair of pivot families."""
        distances = self.distances(fingerprints)
        deltas = (distances[:, 1:-SPREAD_PIVOTS] - distances[:, :1]).view(np.uint8).T
        hashes = [
            combined_hash(rows, len(fingerprints))
            for rows in np.split(deltas, self.families)
        ]
        for seed, pair in enumerate(itertools.combinations(hashes, 2)):
            yield combined_hash(pair, len(fingerprints), seed).view(np.int64)

    def links(
        self, fingerprints: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Connect near-duplicate fingerprints within consecutive groups of the given sizes.

        Returns an edge from each non-root fingerprint to the minimum of its connected component,
        so there are fewer edges than fingerprints regardless of how many pairs match.
        """
        nodes, members = np.unique(fingerprints, return_inverse=True)
        distances = self.distances(nodes)
        # Sort by group and distance to one pivot, so each member's candidates directly follow it.
        sort_keys = (
            np.repeat(np.arange(len(sizes)) << 8, sizes) + distances[members, -1]
        )
        order = np.argsort(sort_keys)
        members = members[order]
        sort_keys = np.append(sort_keys[order], np.iinfo(np.int64).max)

        roots = np.arange(len(nodes))
        active = np.arange(len(members))
        for lag in itertools.count(1):
            active = active[sort_keys[active + lag] - sort_keys[active] <= self.radius]
            if not len(active):
                break
            a, b = members[active], members[active + lag]
            unconnected = roots[a] != roots[b]
            a, b = a[unconnected], b[unconnected]
            is_candidate = (
                np.abs(distances[a] - distances[b]).max(axis=1) <= self.radius
            )
            a, b = a[is_candidate], b[is_candidate]
            is_match = (
                np.bitwise_count((nodes[a] ^ nodes[b]).view(np.uint64)) <= self.radius
            )
            roots = _union_components(roots, a[is_match], b[is_match])
        non_root = roots != np.arange(len(nodes))
        return nodes[non_root], nodes[roots[non_root]]


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting distinct ``fingerprint`` values within ``radius`` bits.

    Cells with more than ``tile_rows`` members are salted into slices of about that size, and each
    pair of slices forms a tile. This spreads skewed cells across tasks without missing any pair.
    """
    pivots = PivotTable(radius)

    def assign_cells(batches):
        for batch in batches:
            for cells in pivots.cells(batch["fingerprint"].to_numpy()):
                yield pa.record_batch(
                    {"cell": cells, "fingerprint": batch["fingerprint"]}
                )

    def build_edges(batches):
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for chunk in slice_by_size(sizes, MEMBER_BATCH_SIZE):
                members = batch["members"][chunk].flatten().to_numpy()
                yield pa.record_batch(
                    list(pivots.links(members, sizes[chunk])), names=["a", "b"]
                )

    assignments = fingerprints.mapInArrow(
        assign_cells, "cell bigint, fingerprint bigint"
    )
    slice_counts = assignments.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_rows).alias("slices")
    )
    skewed_cells = materialized(slice_counts.filter("slices > 1"), "crowded-cells")

    num_slices = F.coalesce("slices", F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), num_slices)
    return (
        skew_safe_join(assignments, skewed_cells, ["cell"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .groupBy("cell", F.least(salt, "other"), F.greatest(salt, "other"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(build_edges, "a bigint, b bigint")
    )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of ``a`` and ``b``. Return each node's root, its component's minimum."""
    while (unconnected := roots[a] != roots[b]).any():
        a = roots[a[unconnected]]
        b = roots[b[unconnected]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
