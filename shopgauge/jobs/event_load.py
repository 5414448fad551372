"""Load the collector's raw JSON lines into the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.joins import build_range_filter
from shopgauge.functions.ranks import first_rows
from shopgauge.jobs.quarantine import quarantine
from shopgauge.session import checkpoint_dataframe, run_concurrently
from shopgauge.sources.lines import parse_event_lines
from shopgauge.sources.tables import EVENT_LINES, EVENTS


def load_event_lines(lines: DataFrame, events: DataFrame, output: str) -> DataFrame:
    """Append new, deduplicated events from ``lines`` to the table, which is seeded from ``events``.

    Returns every parsed line with its ``outcome``: ``rejected`` (and quarantined) if invalid,
    ``loaded`` if it is the first line received for a new event, and ``duplicate`` otherwise.
    Loaded events are stored with their ``line_id``, so a rerun reports the same outcomes.
    """
    spark = lines.sparkSession
    table = EVENTS.stored(spark, output)
    initial_events = events.withColumn("line_id", F.lit(None))
    parsed, _ = run_concurrently(
        spark,
        lambda: checkpoint_dataframe(_clear_raw_text_if_valid(lines)),
        lambda: table.seed(initial_events),
    )

    def append_new_events() -> DataFrame:
        valid_events = parsed.filter(F.col("reason").isNull()).drop(
            "raw_line", "reason"
        )
        incoming_ids = valid_events.select("event_id")
        range_filter = build_range_filter(incoming_ids, "event_id")
        existing_ids = (
            table.read(where=range_filter, among=incoming_ids)
            .select("event_id")
            .distinct()
        )
        deduplicated = first_rows(
            valid_events, ["event_id"], ["received_ts", "line_id"]
        )
        table.append(deduplicated.join(existing_ids, "event_id", "left_anti"))
        return table.read(where=range_filter & F.col("line_id").isNotNull())

    loaded_events, _ = run_concurrently(
        spark, append_new_events, lambda: quarantine(parsed, output, EVENT_LINES)
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("loaded"), "loaded")
        .otherwise("duplicate")
    )
    payload_columns = [name for name in EVENTS.columns.names if name != "received_ts"]
    loaded_flags = loaded_events.select(
        "line_id", "event_id", F.lit(True).alias("loaded")
    )
    flagged_lines = parsed.join(loaded_flags, ["line_id", "event_id"], "left")
    return flagged_lines.select("line_id", outcome.alias("outcome"), *payload_columns)


def _clear_raw_text_if_valid(lines: DataFrame) -> DataFrame:
    """Parse the lines and set ``raw_line`` to null for valid ones.

    The raw text accounts for most of the row size and is only needed for the quarantine.
    """
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("raw_line"))
    return parse_event_lines(lines).withColumn("raw_line", rejected_text)
