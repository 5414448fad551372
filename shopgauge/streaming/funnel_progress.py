"""Each user's progress through the purchase funnel, with no limit on event lateness."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopgauge.functions.columns import seconds_between, timestamp_ntz_lit
from shopgauge.functions.joins import skew_safe_join
from shopgauge.operators.common import PRODUCT_VIEW, timeline_events
from shopgauge.operators.funnels import PURCHASE_STEPS, PURCHASE_WINDOW, step_times
from shopgauge.sources.stored import VersionedTable
from shopgauge.streaming.batches import days_in_window, start_batches

_STEP_TIME_COLUMNS = ("viewed_at", "carted_at", "checked_out_at", "purchased_at")
_SCHEMA = "user_id bigint, steps_reached bigint, earliness decimal(18,6), " + ", ".join(
    f"{name} timestamp_ntz" for name in _STEP_TIME_COLUMNS
)
_STEP_SCHEMA = (
    "user_id bigint, event_ts timestamp_ntz, event_type string, version bigint"
)


def _output_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output}/progress", _SCHEMA, ["user_id"], precedence=["earliness"]
    )


def start(
    events: DataFrame,
    output: str,
    *,
    within: timedelta = PURCHASE_WINDOW,
    every: str | None = None,
) -> StreamingQuery:
    """Store funnel steps by day and recompute each batch's funnels from the surrounding days.

    An event can only affect a funnel that starts at most ``within`` before it, so those days
    contain the whole funnel. The rest of a user's history is never read: if their funnel started
    earlier, the stored row takes precedence over the batch's candidate row.
    """
    spark = events.sparkSession
    progress = _output_table(spark, output)
    steps = VersionedTable(spark, f"{output}/steps", _STEP_SCHEMA, dated_by="event_ts")

    def process_batch(batch: DataFrame, version: int) -> None:
        steps.append(
            _deduplicate_steps(batch).withColumn("version", F.lit(version)), version
        )
        new_steps = steps.read(version, where=F.col("version") == version)
        if version == 1:
            # The first batch, possibly years of backlog, has no earlier history to look up.
            candidates = step_times(
                new_steps, PURCHASE_STEPS, _STEP_TIME_COLUMNS, within
            )
        else:
            days = days_in_window(new_steps, "event_ts", before=within, after=within)
            history = steps.read(version, near=days, among=new_steps.select("user_id"))
            candidates = _affected_funnels(
                step_times(history, PURCHASE_STEPS, _STEP_TIME_COLUMNS, within),
                new_steps,
                within,
            )
        earliness = seconds_between(
            "viewed_at", timestamp_ntz_lit(datetime(1970, 1, 1))
        )
        progress.upsert(candidates.withColumn("earliness", earliness), version)

    funnel_events = events.filter(F.col("event_type").isin(*PURCHASE_STEPS))
    stream = timeline_events(funnel_events, "event_type").drop("event_id")
    return start_batches(stream, output, process_batch, every)


def _deduplicate_steps(batch: DataFrame) -> DataFrame:
    """Keep each user's earliest view, and deduplicate other steps by user, type and timestamp."""
    time_key = F.when(F.col("event_type") != PRODUCT_VIEW, F.col("event_ts"))
    return batch.groupBy("user_id", "event_type", time_key).agg(
        F.min("event_ts").alias("event_ts")
    )


def _affected_funnels(
    funnels: DataFrame, new_steps: DataFrame, within: timedelta
) -> DataFrame:
    """Keep funnels with a new step in their window; others may be based on partial history."""
    in_window = F.col("event_ts").between(
        F.col("viewed_at"), F.col("viewed_at") + F.lit(within)
    )
    matched = skew_safe_join(new_steps, funnels, ["user_id"], "inner").filter(in_window)
    return matched.select(*funnels.columns).distinct()


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return every user who entered the funnel, with the timestamp of each step reached."""
    return _output_table(spark, output).read().drop("earliness")
