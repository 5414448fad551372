"""Identity resolution: link accounts that share browsers, as likely one person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.columns import all_not_null
from shopgauge.functions.components import connected_components
from shopgauge.functions.joins import skew_safe_join
from shopgauge.session import checkpoint_dataframe


def stitch_user_identities(events: DataFrame) -> DataFrame:
    """Assign each user to a group of accounts transitively linked by shared browsers.

    ``group_id`` is the group's minimum user ID, and ``anonymous_events`` counts the signed-out
    events from its browsers. Each browser links its users to the one with the minimum ID, so a
    browser with n accounts adds n - 1 edges. Accounts with no shared browser stay out of the graph.
    """
    anonymous_event_id = F.when(F.col("user_id").isNull(), F.col("event_id"))
    visitor_user_pairs = checkpoint_dataframe(
        events.filter(F.col("user_id").isNotNull() | F.col("visitor_id").isNotNull())
        .groupBy("visitor_id", "user_id")
        .agg(F.count_distinct(anonymous_event_id).alias("anonymous"))
    )
    signed_in_pairs = visitor_user_pairs.filter(all_not_null("user_id")).drop(
        "anonymous"
    )
    browsers = checkpoint_dataframe(
        visitor_user_pairs.filter(all_not_null("visitor_id"))
        .groupBy("visitor_id")
        .agg(
            F.min("user_id").alias("owner"),
            (F.count("user_id") > 1).alias("shared"),
            F.sum("anonymous").alias("anonymous"),
        )
        .filter(F.col("shared") | (all_not_null("owner") & (F.col("anonymous") > 0)))
    )
    edges = skew_safe_join(
        signed_in_pairs, browsers.filter("shared"), ["visitor_id"], "inner"
    )
    components = connected_components(edges.selectExpr("user_id AS a", "owner AS b"))
    linked_users = components.withColumnRenamed("node", "user_id")

    anonymous_counts = browsers.groupBy(F.col("owner").alias("user_id")).agg(
        F.sum("anonymous").alias("anonymous")
    )
    groups = (
        linked_users.join(anonymous_counts, "user_id", "left")
        .groupBy("component")
        .agg(
            F.min("user_id").alias("least"),
            F.count("*").alias("members"),
            F.sum("anonymous").alias("pooled"),
        )
    )
    return (
        signed_in_pairs.select("user_id")
        .distinct()
        .join(skew_safe_join(linked_users, groups, ["component"]), "user_id", "left")
        .join(anonymous_counts, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("least", "user_id").alias("group_id"),
            F.coalesce("members", F.lit(1)).alias("group_users"),
            F.coalesce("pooled", "anonymous", F.lit(0)).alias("anonymous_events"),
        )
    )
