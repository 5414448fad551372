"""Data quality checks for source data issues that distort the metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.functions import bitsets
from shopgauge.functions.columns import (
    zero_if_null,
    all_not_null,
    safe_divide,
    sum_or_zero,
)
from shopgauge.operators.common import COMPLETED, PURCHASE, completed_orders
from shopgauge.operators.engagement import user_counts
from shopgauge.operators.revenue import daily_gmv


def source_checks(users: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``failing_rows`` and ``total_rows`` per table and check, including passing checks.

    The checks cover nulls, duplicate IDs, negative amounts, users without a profile and rows dated
    before their user's signup.
    """
    user_checks = _null_checks("signup_date", "country", "device")
    order_checks = _null_checks("user_id", "order_date", "amount", "status")
    order_checks["negative_amount"] = F.col("amount") < 0
    event_checks = _null_checks("user_id", "event_date", "event_type", "traffic_source")
    table_counts = [
        ("shop_users", _count_failures(users, [], user_checks)),
        ("shop_users", _count_duplicate_ids(users, "user_id")),
        (
            "shop_orders",
            _count_fact_failures(orders, "order_date", users, order_checks),
        ),
        ("shop_orders", _count_duplicate_ids(orders, "order_id")),
        (
            "shop_events",
            _count_fact_failures(events, "event_date", users, event_checks),
        ),
        ("shop_events", _count_duplicate_ids(events, "event_id")),
    ]
    results = (
        counts.unpivot("total_rows", None, "check_name", "failing_rows").select(
            F.lit(table).alias("table_name"), "check_name", "failing_rows", "total_rows"
        )
        for table, counts in table_counts
    )
    return reduce(DataFrame.unionByName, results)


def _null_checks(*columns: str) -> dict[str, Column]:
    return {f"null_{column}": F.col(column).isNull() for column in columns}


def _count_failures(
    df: DataFrame, keys: Sequence[str], checks: Mapping[str, Column]
) -> DataFrame:
    counts = (F.count_if(is_invalid).alias(name) for name, is_invalid in checks.items())
    return df.groupBy(*keys).agg(F.count("*").alias("total_rows"), *counts)


def _count_fact_failures(
    facts: DataFrame, date_col: str, users: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Count row and profile check failures in one scan, aggregating by user-day before the join."""
    profiles = users.select("user_id", "signup_date", F.lit(True).alias("known"))
    profile_checks = {
        "unknown_user": F.col("user_id").isNotNull() & F.col("known").isNull(),
        "before_signup": F.col(date_col) < F.col("signup_date"),
    }
    return (
        _count_failures(facts, ["user_id", date_col], checks)
        .join(profiles, "user_id", "left")
        .withColumns(
            {
                name: F.when(is_invalid, F.col("total_rows"))
                for name, is_invalid in profile_checks.items()
            }
        )
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("total_rows", *checks, *profile_checks)
            )
        )
    )


def _count_duplicate_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Count duplicates as the row count minus the number of distinct IDs."""
    bitset_counts = df.groupBy(bitsets.word(id_col)).agg(
        F.count("*").alias("rows"), bitsets.count(id_col).alias("ids")
    )
    return bitset_counts.agg(
        sum_or_zero("rows").alias("total_rows"),
        sum_or_zero(F.col("rows") - F.col("ids")).alias("repeated_id"),
    )


def purchase_order_reconciliation(
    events: DataFrame,
    orders: DataFrame,
    purchase: str = PURCHASE,
    completed: str = COMPLETED,
) -> DataFrame:
    """Return the user-days where the purchase event and completed order counts differ."""
    purchase_events = (
        events.filter(
            (F.col("event_type") == purchase) & all_not_null("user_id", "event_date")
        )
        .select("user_id", F.col("event_date").alias("activity_date"), "event_id")
        .distinct()
    )
    sales = (
        completed_orders(orders, completed)
        .filter(all_not_null("user_id", "order_date"))
        .select(
            "user_id", F.col("order_date").alias("activity_date"), "order_id", "amount"
        )
    )
    mismatch_type = (
        F.when(F.col("completed_orders") == 0, "no_order")
        .when(F.col("purchase_events") == 0, "no_event")
        .otherwise("count_differs")
    )
    return (
        purchase_events.unionByName(sales, allowMissingColumns=True)
        .groupBy("user_id", "activity_date")
        .agg(
            F.count("event_id").alias("purchase_events"),
            F.count("order_id").alias("completed_orders"),
            sum_or_zero("amount").alias("order_amount"),
        )
        .filter(F.col("purchase_events") != F.col("completed_orders"))
        .withColumn("finding", mismatch_type)
    )


def daily_completeness(
    events: DataFrame,
    day_offsets: Sequence[int] = (0, 1, 3, 7),
    max_lateness_days: int = 30,
) -> DataFrame:
    """Return the share of each day's active users seen by the end of each of the ``day_offsets``.

    Late-arriving events keep raising recent counts, so this shows how long to wait before reporting
    a day. Offsets past the latest received date are omitted. A day is marked ``is_open`` until
    ``max_lateness_days`` have passed; until then ``dau`` is not final and ``completeness`` is null.
    """
    received_date = F.col("received_ts").cast("date")
    max_received_date = events.agg(F.max(received_date)).scalar()
    delays = (
        events.filter(all_not_null("user_id", "event_date"))
        .groupBy("event_date", "user_id")
        .agg(F.datediff(F.min(received_date), "event_date").alias("delay"))
        .groupBy("event_date", "delay")
        .count()
    )
    known_user_count = F.when(F.col("delay") <= F.col("days_later"), F.col("count"))
    age_days = F.datediff(max_received_date, "event_date")
    return (
        delays.withColumn(
            "days_later", F.explode(F.lit(list(day_offsets)).cast("array<long>"))
        )
        .filter(F.col("days_later") <= age_days)
        .groupBy("event_date", "days_later")
        .agg(
            F.sum("count").alias("dau"),
            sum_or_zero(known_user_count).alias("known_users"),
        )
        .withColumn("is_open", age_days < max_lateness_days)
        .withColumn(
            "completeness", F.when(~F.col("is_open"), safe_divide("known_users", "dau"))
        )
    )


def daily_metric_anomalies(
    events: DataFrame, orders: DataFrame, factor: float = 2.0, lookback_weeks: int = 8
) -> DataFrame:
    """Return the days on which a metric is more than ``factor`` times above or below its baseline.

    Every day from the first to the last event received date is evaluated, as is any later day with
    sales. A day without rows counts as 0, so full outages are detected. The baseline (``usual``) is
    the median for the same weekday over the previous ``lookback_weeks``, at least half of which
    must fall on or after the first received date. If the baseline is 0, any nonzero value is an
    anomaly and ``times_usual`` is null.
    """
    metrics = ("active_users", "purchase_users", "order_count", "gmv")
    received_date = F.col("received_ts").cast("date")
    date_range = events.agg(
        F.struct(F.min(received_date).alias("start"), F.max(received_date).alias("end"))
    )
    activity = user_counts(events, ["event_date"]).withColumnRenamed(
        "event_date", "day"
    )
    daily_metrics = (
        activity.join(
            daily_gmv(orders).withColumnRenamed("order_date", "day"), "day", "full"
        )
        .withColumns({"span": date_range.scalar(), "sold": all_not_null("order_count")})
        .filter(F.col("day") >= F.col("span.start"))
        .withColumns({name: zero_if_null(name).cast("double") for name in metrics})
        .unpivot(["day", "span", "sold"], metrics, "metric", "value")
    )
    # Explode each value to its own day and to the later days whose baseline includes it, since
    # those days may have no rows.
    is_same_day = F.col("weeks_later") == 0
    metrics_with_history = (
        daily_metrics.withColumn(
            "weeks_later", F.explode(F.sequence(F.lit(0), F.lit(lookback_weeks)))
        )
        .groupBy(
            F.date_add("day", 7 * F.col("weeks_later")).alias("day"), "metric", "span"
        )
        .agg(
            sum_or_zero(F.when(is_same_day, F.col("value"))).alias("value"),
            F.bool_or(is_same_day & F.col("sold")).alias("sold"),
            F.collect_list(F.when(~is_same_day, F.col("value"))).alias("earlier"),
        )
        .filter((F.col("day") <= F.col("span.end")) | F.col("sold"))
    )
    num_weeks = F.least(
        F.floor(F.datediff("day", "span.start") / 7).cast("int"), F.lit(lookback_weeks)
    )
    zero_padding = F.array_repeat(F.lit(0.0), num_weeks - F.size("earlier"))
    history = F.sort_array(F.concat("earlier", zero_padding))
    lower, upper = (
        F.get(history, (n / 2).cast("int")) for n in (num_weeks - 1, num_weeks)
    )
    is_within_bounds = F.col("times_usual").between(1 / factor, factor)
    return (
        metrics_with_history.filter(num_weeks >= lookback_weeks / 2)
        .select("day", "metric", "value", ((lower + upper) / 2).alias("usual"))
        .withColumn("times_usual", safe_divide("value", "usual"))
        .filter(~F.coalesce(is_within_bounds, F.col("value") == 0))
    )
