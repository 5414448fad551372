"""Lookalike audiences for marketing: the users who behave most like each high-value user."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions import bitsets
from shopgauge.functions.columns import all_not_null
from shopgauge.functions.neighbours import PROBES, nearest_neighbours
from shopgauge.operators.common import COMPLETED, buyer_totals, completed_orders

FEATURE_COLUMNS = ("event_type", "traffic_source")


def build_behaviour_vectors(events: DataFrame) -> DataFrame:
    """Build a sparse vector per signed-in user: ln(1 + events) per event type and traffic source.

    ``features`` holds the hashes of the user's event types and sources, and ``values`` holds the
    corresponding log counts. Events are deduplicated, and null types and sources add no feature.
    """
    features = (
        F.when(all_not_null(name), F.xxhash64(F.lit(name), name))
        for name in FEATURE_COLUMNS
    )
    entry = F.when(
        all_not_null("feature"), F.struct("feature", F.log1p("events").alias("value"))
    )
    return (
        events.filter(all_not_null("user_id"))
        .groupBy("user_id", *FEATURE_COLUMNS, bitsets.word("event_id"))
        .agg(bitsets.count("event_id").alias("events"))
        .withColumn("feature", F.explode(F.array(*features)))
        .groupBy("user_id", "feature")
        .agg(F.sum("events").alias("events"))
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("point"))
        .selectExpr("user_id", "point.feature AS features", "point.value AS `values`")
    )


def lookalike_audience(
    events: DataFrame,
    orders: DataFrame,
    min_spend: Decimal = Decimal(200),
    num_matches: int = 5,
    probes: int = PROBES,
    completed_status: str = COMPLETED,
) -> DataFrame:
    """Find each seed user's ``num_matches`` approximate nearest neighbours by behaviour.

    Seeds are users with events whose completed spend is at least ``min_spend``. They are never
    returned as matches, and one user may match several seeds. ``distance`` is the exact distance
    between the vectors from :func:`build_behaviour_vectors`. Increasing ``probes`` improves recall.
    """
    spend = buyer_totals(completed_orders(orders, completed_status))
    is_seed = (F.col("total_amount") >= F.lit(min_spend)).eqNullSafe(True)
    vectors = (
        build_behaviour_vectors(events)
        .join(spend, "user_id", "left")
        .select(
            F.col("user_id").alias("id"),
            is_seed.alias("is_query"),
            "features",
            "values",
        )
    )
    return nearest_neighbours(vectors, num_matches, probes).selectExpr(
        "query_id AS seed_user_id",
        "bigint(rank) AS match_rank",
        "id AS user_id",
        "distance",
    )
