"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.columns import month_start, all_not_null, week_start
from shopgauge.operators.common import COMPLETED, completed_orders, with_profile

# Sketches of 2^14 entries have a standard error of 0.8%.
SKETCH_BITS = 14


def daily_user_sketches(events: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of user IDs per day and traffic source, at most 16 KB each."""
    return (
        events.filter(all_not_null("user_id", "event_date"))
        .groupBy("event_date", "traffic_source")
        .agg(F.hll_sketch_agg("user_id", bits).alias("sketch"))
    )


def approx_active_users(sketches: DataFrame) -> DataFrame:
    """Daily, weekly and monthly users per source, from :func:`daily_user_sketches` alone."""
    periods = {
        "day": F.col("event_date"),
        "week": week_start("event_date"),
        "month": month_start("event_date"),
    }
    return (
        sketches.withColumns(periods)
        .unpivot(["traffic_source", "sketch"], list(periods), "grain", "period_start")
        .groupBy("grain", "period_start", "traffic_source")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"))
    )


def approx_source_overlap(events: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimate the user counts in the union and intersection of each pair of traffic sources.

    Events are aggregated into one theta sketch per source, which avoids a user-level self-join.
    Sources are hashed into blocks, and each block is joined to all sources in a single task, so a
    sketch is shuffled once per block rather than once per pair.
    """
    sketches = (
        events.filter(all_not_null("user_id", "traffic_source"))
        .groupBy("traffic_source")
        .agg(F.theta_sketch_agg("user_id", bits).alias("sketch"))
    )
    # Use a power of two with at least two blocks per core, as hashing leaves some partitions empty.
    num_blocks = (
        2 << (events.sparkSession.sparkContext.defaultParallelism - 1).bit_length()
    )
    # Use a bitmask: with modulo, Spark would push a null check down to one side and scan twice.
    block_id = F.hash("source_a").bitwiseAND(num_blocks - 1)
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    hashed_sketches = sketches.toDF("source_a", "a").withColumn("block", block_id)
    replicated_sketches = sketches.toDF("source_b", "b").withColumn(
        "block", all_block_ids
    )
    pairs = replicated_sketches.repartition(num_blocks, "block").join(
        hashed_sketches, "block"
    )

    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", bits))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return pairs.filter(F.col("source_a") < F.col("source_b")).select(
        "source_a",
        "source_b",
        union_size.alias("approx_either_users"),
        F.least(intersection_size, union_size).alias("approx_shared_users"),
    )


def approx_order_value_percentiles(
    orders: DataFrame,
    users: DataFrame,
    accuracy: int = 2000,
    completed: str = COMPLETED,
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month and country.

    Each estimate is an actual order amount with a relative rank error of at most 1 / ``accuracy``.
    """
    percentiles = (50, 90, 99)
    valid_orders = completed_orders(orders, completed).filter(
        all_not_null("order_date", "amount")
    )
    estimates = F.percentile_approx(
        F.col("amount").cast("double"),
        [percentile / 100 for percentile in percentiles],
        accuracy,
    )
    return (
        with_profile(valid_orders, users, "country")
        .groupBy(month_start("order_date").alias("month_start"), "country")
        .agg(
            F.count("*").alias("order_count"),
            *(
                estimates[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_heavy_users(events: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find heavy hitters (e.g. bots, shared terminals) with at least 1 / ``one_in`` of the rows.

    Only signed-in rows count. Map-side aggregation before the shuffle is as cheap as a
    frequent-items sketch plus a verification pass, so ``approx_rows`` is actually exact.
    """
    signed_in_events = events.filter(all_not_null("user_id"))
    counts = signed_in_events.groupBy("user_id").agg(F.count("*").alias("approx_rows"))
    return counts.withColumn(
        "total_rows", counts.agg(F.sum("approx_rows")).scalar()
    ).filter(F.col("approx_rows") * one_in >= F.col("total_rows"))
