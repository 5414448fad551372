"""Sequential pattern mining over sessions, to discover candidate funnels.

Each session's event sequence is encoded as bitmaps, with one 64-bit word per event type and block
of 64 events, so row and group sizes do not grow with session length. Frequent patterns are extended
one step at a time from their earliest end position in each sequence. Most sequences fit in one word
and are searched within a single row; only longer ones need joins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.functions import bitsets
from shopgauge.functions.columns import all_not_null, safe_divide
from shopgauge.functions.joins import skew_safe_join
from shopgauge.functions.slices import SLICE, slice_hot_keys
from shopgauge.operators.common import EVENT_ORDER, PURCHASE, timeline_events
from shopgauge.operators.sessions import SESSION_GAP
from shopgauge.session import materialized

# A partial session is the part of a session in one slice of the user's events, usually all of it.
_PARTIAL_SESSION_KEY = ("user_id", SLICE, "opened")
_SESSION_KEY = ("user_id", "session")
_COUNT_COLUMNS = ("sessions", "purchase_sessions")
# Frequent patterns are broadcast as hash bucket IDs, so this caps the size of the broadcast.
_BUCKETS = 1 << 20


def frequent_journey_patterns(
    events: DataFrame,
    min_share: float = 0.001,
    max_steps: int = 5,
    gap: timedelta = SESSION_GAP,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Find all patterns of up to ``max_steps`` event types in at least ``min_share`` of sessions.

    A session contains a pattern if those types occur in order, not necessarily consecutively,
    before its first purchase. Sessions are never truncated, and duplicate events count once.

    Returns ``step_1``, ``step_2``, etc. (null past the end of the pattern), ``sessions``,
    ``purchase_sessions`` and ``purchase_lift``, the purchase rate of matching sessions divided by
    that of all sessions.
    """
    if not 0 < min_share <= 1 or max_steps < 1:
        raise ValueError(
            "min_share must be above 0 and at most 1, and max_steps at least 1."
        )
    blocks = materialized(_build_event_bitmaps(events, gap, purchase), "trail-pieces")
    complete_sessions = blocks.filter("is_whole").select(
        "marks", F.col("bought").alias("buys")
    )
    split_blocks = blocks.filter("NOT is_whole")
    partial_sessions = materialized(
        _assign_sessions(split_blocks, gap), "session-parts"
    )
    outcomes = complete_sessions.select("buys").unionByName(
        partial_sessions.filter("opens").select("buys")
    )
    total_sessions, purchase_sessions = outcomes.agg(
        F.count("*"), F.count_if("buys")
    ).first()
    min_support = math.ceil(Fraction(str(min_share)) * total_sessions)

    sequences = materialized(
        _build_sequence_bitmaps(complete_sessions, split_blocks, partial_sessions),
        "trails",
    )
    short_sequences = sequences.filter(~all_not_null("long_trail"))
    long_sequences = sequences.filter(all_not_null("long_trail"))
    bitmaps = materialized(
        long_sequences.select(
            "long_trail.*", *_COUNT_COLUMNS, "word", F.inline("marks")
        ),
        "marks",
    )
    prefixes = bitmaps.select(
        *_SESSION_KEY, *_COUNT_COLUMNS, F.lit(-1).cast("long").alias("position")
    ).distinct()
    steps, frequent_by_length = [], []
    for length in range(1, max_steps + 1):
        steps.append(f"step_{length}")
        candidates = _extend_patterns(prefixes, bitmaps).withColumnRenamed(
            "event_type", steps[-1]
        )
        if length < max_steps:
            candidates = materialized(candidates, "pattern-ends")
        matches = _extend_single_word_patterns(
            short_sequences, steps, frequent_by_length
        ).unionByName(candidates.select(*steps, *_COUNT_COLUMNS))
        support_counts = matches.groupBy(*steps).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        frequent_by_length.append(
            materialized(
                support_counts.filter(F.col("sessions") >= min_support), "patterns"
            )
        )
        prefixes = skew_safe_join(
            candidates, frequent_by_length[-1].select(*steps), steps, "left_semi"
        )
        if length == 1:
            frequent_types = frequent_by_length[0].select(
                F.col("step_1").alias("event_type")
            )
            bitmaps = skew_safe_join(
                bitmaps, frequent_types, ["event_type"], "left_semi"
            )

    patterns = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), frequent_by_length
    )
    lift = safe_divide(
        safe_divide("purchase_sessions", "sessions"),
        safe_divide(F.lit(purchase_sessions), F.lit(total_sessions)),
    )
    return patterns.select(*steps, *_COUNT_COLUMNS, lift.alias("purchase_lift"))


def _build_event_bitmaps(events: DataFrame, gap: timedelta, purchase: str) -> DataFrame:
    """Build a bitmap per event type (``marks``) for each partial session and 64-event ``word``.

    Positions increase in event order. Events at or after a partial session's first purchase get no
    bitmap and use no extra positions. A block has ``is_whole`` set if it must be its session's only
    block: it is the first word, it is not full, and the user's events were not split into slices.
    """
    slices = slice_hot_keys(
        timeline_events(events, "event_type"), "user_id", EVENT_ORDER
    )
    slice_window = Window.partitionBy(*slices.partition).orderBy(*EVENT_ORDER)
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    row_number = F.col("place")
    is_purchase = F.col("event_type") == purchase
    is_same_session = F.col("event_ts") <= F.lag("event_ts").over(slice_window) + F.lit(
        gap
    )
    offset = F.when(F.col("bought"), 0).otherwise(row_number - F.col("opened"))
    indexed_events = (
        slices.assigned()
        .withColumn(
            "is_copy",
            F.lag("event_id").over(slice_window).eqNullSafe(F.col("event_id")),
        )
        .filter("NOT is_copy")
        .withColumns(
            {
                "place": F.row_number().over(slice_window),
                "opens": ~is_same_session.eqNullSafe(True),
            }
        )
        .withColumn(
            "opened", F.max(F.when(F.col("opens"), row_number)).over(running_window)
        )
        .withColumn(
            "last_purchase",
            F.max(F.when(is_purchase, row_number).otherwise(0)).over(running_window),
        )
        .withColumn("bought", F.col("last_purchase") >= F.col("opened"))
        .withColumn("event_type", F.when(~F.col("bought"), F.col("event_type")))
        .withColumn("position", F.col(SLICE) * F.lit(2**32) + offset)
    )
    time_bounds = [F.min("start").alias("start"), F.max("end").alias("end")]
    has_purchase = F.bool_or("bought").alias("bought")
    type_bitmap = F.when(all_not_null("event_type"), F.struct("event_type", "bits"))
    is_complete = ((F.col("word") == 0) & (F.bit_count(F.bit_or("bits")) < 64)).alias(
        "is_whole"
    )
    blocks = (
        indexed_events.withColumns(dict.fromkeys(("start", "end"), F.col("event_ts")))
        .groupBy(*_PARTIAL_SESSION_KEY, bitsets.word("position"), "event_type")
        .agg(*time_bounds, has_purchase, bitsets.bitset_agg("position").alias("bits"))
        .groupBy(*_PARTIAL_SESSION_KEY, "word")
        .agg(
            *time_bounds,
            has_purchase,
            F.sort_array(F.collect_list(type_bitmap)).alias("marks"),
            is_complete,
        )
    )
    if not slices.any_hot:
        return blocks
    hot_users = slices.cuts.select("user_id", F.lit(True).alias("is_cut"))
    return (
        skew_safe_join(blocks, F.broadcast(hot_users), ["user_id"])
        .withColumn("is_whole", F.col("is_whole") & ~all_not_null("is_cut"))
        .drop("is_cut")
    )


def _assign_sessions(blocks: DataFrame, gap: timedelta) -> DataFrame:
    """Assign a ``session`` number to each partial session.

    A user has at most one partial session per slice and ``gap`` interval.
    """
    user_window = Window.partitionBy("user_id").orderBy(SLICE, "opened")
    session_window = Window.partitionBy(*_SESSION_KEY)
    is_same_session = F.col("start") <= F.lag("end").over(user_window) + F.lit(gap)
    first_purchase_slice = F.min(F.when(F.col("bought"), F.col(SLICE))).over(
        session_window
    )
    return (
        blocks.groupBy(*_PARTIAL_SESSION_KEY)
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.bool_or("bought").alias("bought"),
            F.count("*").alias("words"),
        )
        .withColumn("opens", ~is_same_session.eqNullSafe(True))
        .withColumn("session", F.count_if("opens").over(user_window))
        .select(
            *_PARTIAL_SESSION_KEY,
            "session",
            "opens",
            first_purchase_slice.isNotNull().alias("buys"),
            (F.col(SLICE) > first_purchase_slice)
            .eqNullSafe(True)
            .alias("follows_purchase"),
            (F.sum("words").over(session_window) > 1).alias("is_long"),
        )
    )


def _build_sequence_bitmaps(
    complete_sessions: DataFrame, split_blocks: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Return the bitmaps (``marks``) and session counts for each sequence and ``word``.

    Most sequences fit in one word and recur across many sessions. Identical ones are aggregated
    into one row with a null ``long_trail``. For longer sequences, ``long_trail`` holds the session
    key that links their words.
    """
    is_long = F.col("is_long")
    return (
        skew_safe_join(
            split_blocks,
            partial_sessions.filter("NOT follows_purchase"),
            _PARTIAL_SESSION_KEY,
            "inner",
        )
        .unionByName(complete_sessions, allowMissingColumns=True)
        .groupBy(
            F.when(is_long, F.struct(*_SESSION_KEY)).alias("long_trail"),
            F.when(is_long, F.col("word")).otherwise(0).alias("word"),
            "marks",
        )
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("buys").alias("purchase_sessions"),
        )
    )


def _prune_candidates(
    rows: DataFrame, steps: Sequence[str], frequent_patterns: DataFrame
) -> DataFrame:
    """Keep the ``rows`` whose ``steps`` hash to the same bucket as a frequent pattern.

    A broadcast semi join avoids shuffling ``rows``. False positives from hash collisions are
    harmless, since every extension of an infrequent pattern is also infrequent.
    """

    def hash_bucket(columns: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(_BUCKETS))

    buckets = frequent_patterns.select(
        hash_bucket(frequent_patterns.drop(*_COUNT_COLUMNS).columns).alias("bucket")
    ).distinct()
    return rows.join(
        F.broadcast(buckets), hash_bucket(steps) == F.col("bucket"), "left_semi"
    )


def _extend_single_word_patterns(
    sequences: DataFrame, steps: Sequence[str], frequent_by_length: Sequence[DataFrame]
) -> DataFrame:
    """Return one row per single-word sequence and pattern in it that extends a frequent prefix.

    Recomputing the prefix matches takes a few bit operations, which is cheaper than storing them.
    """

    def extend_prefixes(prefixes: DataFrame) -> DataFrame:
        bitmaps = prefixes.drop("bits").select("*", F.inline("marks"))
        next_positions = bitmaps.withColumn(
            "position", bitsets.next_set_bit("bits", "position")
        )
        return next_positions.filter(all_not_null("position"))

    candidates = extend_prefixes(
        sequences.withColumn("position", F.lit(-1).cast("long"))
    )
    for length, frequent_patterns in enumerate(frequent_by_length, 1):
        prefix_cols = steps[:length]
        prefixes = candidates.withColumnRenamed("event_type", prefix_cols[-1])
        candidates = extend_prefixes(
            _prune_candidates(prefixes, prefix_cols, frequent_patterns)
        )
    if frequent_by_length:
        candidates = _prune_candidates(
            candidates, ["event_type"], frequent_by_length[0]
        )
    return candidates.withColumnRenamed("event_type", steps[-1]).select(
        *steps, *_COUNT_COLUMNS
    )


def _extend_patterns(prefixes: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Extend each prefix with every later ``event_type``, at that type's next ``position``.

    Many prefixes share the same few end positions, so each sequence is searched once per position.
    """
    position_key = [*_SESSION_KEY, "position"]
    position_bitmaps = skew_safe_join(
        bitmaps.drop(*_COUNT_COLUMNS),
        prefixes.select(*position_key).distinct(),
        _SESSION_KEY,
        "inner",
    )
    next_positions = (
        position_bitmaps.withColumn("found", bitsets.next_set_bit("bits", "position"))
        .filter(all_not_null("found"))
        .groupBy(*position_key, "event_type")
        .agg(F.min("found").alias("found"))
    )
    candidates = skew_safe_join(prefixes, next_positions, position_key, "inner")
    return candidates.drop("position").withColumnRenamed("found", "position")
