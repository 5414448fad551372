"""Conversions per A/B test variant, from the exposure stream and the event stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopgauge.functions.columns import all_not_null, safe_divide
from shopgauge.functions.ranks import first_rows
from shopgauge.operators.common import PURCHASE
from shopgauge.operators.experiments import ARM, EXPOSURE_ORDER, UNIT
from shopgauge.operators.funnels import SPAN_SCHEMA, purchase_spans, with_purchase_after
from shopgauge.session import cached, run_concurrently
from shopgauge.sources.stored import VersionedTable
from shopgauge.sources.tables import EXPOSURES
from shopgauge.streaming.batches import increment_totals, days_in_window, start_batches

CONVERSION_WINDOW = timedelta(hours=168)

_SCHEMA = "experiment_id bigint, variant string, users bigint, conversions bigint"
_UNIT_SCHEMA = f"{EXPOSURES.schema}, converted boolean"
_RUNNING_SCHEMA = "experiment_id bigint, day date"


def _output_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/arms", _SCHEMA, key=ARM)


def start(
    exposures: DataFrame, events: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Count users by their first exposure, and as converted if they purchase in the week after it.

    Exposures and purchases may arrive in any order and arbitrarily late. Each batch recomputes
    its users' experiment units and applies the deltas to the totals. It reads only purchases in
    the week after its exposures, and only units of experiments with an exposure in the prior week.
    """
    spark = events.sparkSession
    arms = _output_table(spark, output)
    units = VersionedTable(spark, f"{output}/units", _UNIT_SCHEMA, UNIT, sort_by=UNIT)
    purchases = VersionedTable(
        spark, f"{output}/purchases", SPAN_SCHEMA, dated_by="first_purchase"
    )
    exposure_days = VersionedTable(
        spark, f"{output}/running", _RUNNING_SCHEMA, sort_by=["day"]
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        users = batch.select("user_id")
        new_exposures = batch.filter(all_not_null("exposure_id"))
        new_purchases = batch.filter(all_not_null("event_ts"))
        new_exposure_days = new_exposures.select(
            "experiment_id", F.to_date("exposed_ts").alias("day")
        ).distinct()
        lookback_days = days_in_window(
            new_purchases, "event_ts", before=CONVERSION_WINDOW
        ).toDF("day")
        active_experiments = exposure_days.read(
            version - 1, near=lookback_days
        ).unionByName(new_exposure_days)
        previous_units = units.read(version - 1, near=active_experiments, among=users)

        # Spans are dated by their first purchase and last at most one window, so look back too.
        days = days_in_window(
            new_exposures,
            "exposed_ts",
            before=CONVERSION_WINDOW,
            after=CONVERSION_WINDOW,
        )
        new_spans = purchase_spans(new_purchases, CONVERSION_WINDOW)
        spans = purchases.read(version - 1, near=days, among=users).unionByName(
            new_spans
        )
        known_exposures = previous_units.unionByName(
            new_exposures.drop("event_ts"), allowMissingColumns=True
        )
        first_exposures = first_rows(
            known_exposures, UNIT, EXPOSURE_ORDER
        ).withColumnRenamed("converted", "already")
        updated_units = with_purchase_after(
            first_exposures, "exposed_ts", spans, CONVERSION_WINDOW, inclusive=True
        )
        updated_units = updated_units.withColumn(
            "converted", F.expr("converted OR already IS TRUE")
        )
        with cached(updated_units):
            deltas = _conversion_deltas(updated_units, 1).unionByName(
                _conversion_deltas(previous_units, -1)
            )
            run_concurrently(
                spark,
                lambda: purchases.append(new_spans, version),
                lambda: exposure_days.append(new_exposure_days, version),
                lambda: units.upsert(updated_units, version),
                lambda: increment_totals(arms, deltas, version, drop_at_zero="users"),
            )

    purchase_events = events.filter(
        (F.col("event_type") == PURCHASE) & all_not_null("event_ts")
    )
    stream = exposures.unionByName(
        purchase_events.select("user_id", "event_ts"), allowMissingColumns=True
    )
    return start_batches(
        stream.filter(all_not_null("user_id")), output, process_batch, every, cache=True
    )


def _conversion_deltas(units: DataFrame, sign: int) -> DataFrame:
    conversions = F.when(F.col("converted"), sign)
    return units.select(
        *ARM, F.lit(sign).alias("users"), conversions.alias("conversions")
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return users, conversions and the conversion rate for each variant that has users."""
    return (
        _output_table(spark, output)
        .read()
        .withColumn("conversion_rate", safe_divide("conversions", "users"))
    )
