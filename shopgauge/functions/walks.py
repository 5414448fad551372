"""Expected total rewards for random walks on an absorbing Markov chain."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.functions.joins import skew_safe_join
from shopgauge.session import checkpoint_dataframe

# Average number of states per block. The tile for a pair of such blocks takes 8 MB.
BLOCK_STATES = 1024

_TILE_SCHEMA = "row bigint, column bigint, height bigint, cells binary"


def state_id(*columns: str) -> Column:
    """Hash a combination of string columns, including nulls, into a fixed-length state ID."""
    return F.md5(F.to_json(F.array(*columns)))


def with_expected_rewards(
    states: DataFrame, transitions: DataFrame, rewards: Mapping[str, Column]
) -> DataFrame:
    """Add the expected total rewards until absorption for a walk starting from each state.

    ``transitions`` has ``state``, ``next_state`` and ``share`` (the transition probability). A
    state's absorption probability is 1 minus the sum of its shares. ``rewards`` maps each output
    column name to an expression over ``states`` for the reward per visit. ``own_visits`` is the
    expected number of visits to the starting state.

    Inverts I - Q, where Q is the transition matrix, by block Gauss-Jordan elimination. States are
    hash-partitioned into blocks, and each pass eliminates one block with one task per tile. The
    result is exact after one pass per block, regardless of walk length. Tiles between unreachable
    blocks are never created. The worst-case cost is cubic in the number of states.
    """
    num_blocks = max(1, math.ceil(states.count() / BLOCK_STATES))
    block_window = Window.partitionBy("block")
    indexed_states = checkpoint_dataframe(
        states.withColumn("block", F.pmod(F.xxhash64("state"), F.lit(num_blocks)))
        .withColumn("place", F.row_number().over(block_window.orderBy("state")) - 1)
        .withColumn("size", F.count("*").over(block_window))
    )
    tiles = _build_tiles(
        _build_matrix_entries(
            indexed_states, transitions, list(rewards.values()), num_blocks
        )
    )
    for pivot in range(num_blocks):
        tiles = checkpoint_dataframe(_eliminate_pivot(tiles, pivot, num_blocks))

    solutions = (
        _extract_solutions(tiles, num_blocks)
        .groupBy("block", "place")
        .agg(
            F.max(F.when(F.col("is_diagonal"), F.col("values")[0])).alias("own_visits"),
            F.max(F.when(~F.col("is_diagonal"), F.col("values"))).alias("totals"),
        )
    )
    totals = (F.col("totals")[index].alias(name) for index, name in enumerate(rewards))
    return indexed_states.join(solutions, ["block", "place"]).select(
        *states.columns, "own_visits", *totals
    )


def _build_matrix_entries(
    indexed_states: DataFrame,
    transitions: DataFrame,
    rewards: list[Column],
    num_blocks: int,
) -> DataFrame:
    """Build the entries of I - Q, augmented with the rewards as an extra block column."""
    position = F.struct("block", "place", "size")
    positions_df = indexed_states.select("state", position.alias("at"))
    joined_df = skew_safe_join(transitions, positions_df, ["state"])
    joined_df = skew_safe_join(
        joined_df, positions_df.toDF("next_state", "to"), ["next_state"]
    )
    state_entries = [F.struct(position.alias("to"), F.lit(1.0).alias("value"))]
    for index, reward in enumerate(rewards):
        reward_position = F.expr(
            f"struct({num_blocks}L AS block, {index} AS place, {len(rewards)}L AS size)"
        )
        state_entries.append(
            F.struct(reward_position.alias("to"), reward.cast("double").alias("value"))
        )
    return indexed_states.select(
        position.alias("at"), F.inline(F.array(*state_entries))
    ).union(joined_df.select("at", "to", -F.col("share")))


# Executor-side functions are nested so that they are serialized by value and executors do not need
# this package installed.


def _build_tiles(entries: DataFrame) -> DataFrame:
    def build_tile(key, table):
        import numpy as np
        import pyarrow as pa

        row, column, height, width = (scalar.as_py() for scalar in key)
        cells = np.zeros((height, width))
        np.add.at(
            cells,
            (table["i"].to_numpy(), table["j"].to_numpy()),
            table["value"].to_numpy(),
        )
        return pa.table(
            dict(row=[row], column=[column], height=[height], cells=[cells.tobytes()])
        )

    flattened_df = entries.select("at.*", "to.*", "value")
    renamed_df = flattened_df.toDF(
        "row", "i", "height", "column", "j", "width", "value"
    )
    return renamed_df.groupBy("row", "column", "height", "width").applyInArrow(
        build_tile, _TILE_SCHEMA
    )


def _eliminate_pivot(tiles: DataFrame, pivot: int, num_blocks: int) -> DataFrame:
    """Update each tile from its old value and up to three tiles in the pivot row and column."""

    def update_tile(key, table):
        import numpy as np
        import pyarrow as pa

        row, column = (scalar.as_py() for scalar in key)
        old_tiles = {
            (tile["row"], tile["column"]): np.frombuffer(tile["cells"]).reshape(
                tile["height"], -1
            )
            for tile in table.to_pylist()
        }
        identity = np.eye(len(old_tiles.get((pivot, pivot), ())))
        left = -identity if row == pivot else old_tiles.get((row, pivot))
        top = identity if column == pivot else old_tiles.get((pivot, column))
        cells = None if pivot in (row, column) else old_tiles.get((row, column))
        if left is not None and top is not None:
            cells = (0 if cells is None else cells) - left @ np.linalg.solve(
                old_tiles[pivot, pivot], top
            )
        if cells is None:
            return table.select(["row", "column", "height", "cells"])[:0]
        height = len(cells)
        return pa.table(
            dict(row=[row], column=[column], height=[height], cells=[cells.tobytes()])
        )

    def explode_target_blocks(block_col: str, count: int) -> Column:
        all_blocks = F.sequence(F.lit(0), F.lit(count - 1))
        return F.explode(
            F.when(F.col(block_col) == pivot, all_blocks).otherwise(F.array(block_col))
        )

    return (
        tiles.withColumn("new_row", explode_target_blocks("row", num_blocks))
        .withColumn("new_column", explode_target_blocks("column", num_blocks + 1))
        .groupBy("new_row", "new_column")
        .applyInArrow(update_tile, _TILE_SCHEMA)
    )


def _extract_solutions(tiles: DataFrame, num_blocks: int) -> DataFrame:
    """Return two rows per state: its diagonal entry in the inverse and its total rewards."""

    def unpack_tiles(batches):
        import numpy as np
        import pyarrow as pa

        for tile in (tile for batch in batches for tile in batch.to_pylist()):
            height = tile["height"]
            is_diagonal = tile["row"] == tile["column"]
            cells = np.frombuffer(tile["cells"]).reshape(height, -1)
            yield pa.record_batch(
                {
                    "block": [tile["row"]] * height,
                    "place": np.arange(height),
                    "is_diagonal": [is_diagonal] * height,
                    "values": (
                        cells.diagonal()[:, None] if is_diagonal else cells
                    ).tolist(),
                }
            )

    schema = "block bigint, place bigint, is_diagonal boolean, values array<double>"
    return tiles.filter(F.col("column").isin(F.col("row"), num_blocks)).mapInArrow(
        unpack_tiles, schema
    )
