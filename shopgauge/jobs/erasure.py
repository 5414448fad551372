"""Write copies of the fact tables with deleted accounts erased and revenue preserved."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.columns import (
    month_start,
    zero_if_null,
    all_not_null,
    sum_or_zero,
)
from shopgauge.functions.joins import skew_safe_join
from shopgauge.session import run_concurrently, materialized, temporary_table
from shopgauge.sources.stored import store
from shopgauge.sources.tables import EVENTS, EXPOSURES, ORDERS

_DATE_COLUMNS = {
    EVENTS.name: "event_date",
    EXPOSURES.name: "exposed_ts",
    ORDERS.name: "order_date",
}
_AUDIT_KEYS = ("table_name", "month_start")


class IncompleteErasure(RuntimeError):
    """Raised when an output table still references an account missing from the user table."""


def erase_deleted_accounts(
    users: DataFrame,
    orders: DataFrame,
    events: DataFrame,
    exposures: DataFrame,
    output: str,
) -> DataFrame:
    """Write each of the three fact tables under its name, erasing accounts missing from ``users``.

    Their events and exposures are removed, and their orders are anonymized as guest orders.
    Signed-out events are also removed if their browser was used only by deleted accounts. All
    other rows are preserved, including duplicates.

    The copies are then read back and validated. The result, also written as ``erasure_audit``,
    counts removed, anonymized and remaining rows and remaining users per table and month. Copies
    from earlier runs stay on disk until they are expired; ``stored.list_superseded_folders`` lists
    them.
    """
    source_tables = {
        EVENTS.name: events,
        EXPOSURES.name: exposures,
        ORDERS.name: orders,
    }
    # The intermediate tables identify deleted accounts, so they must not persist after the run.
    with (
        temporary_table(
            _count_rows_per_user(source_tables), "rows-per-user"
        ) as counts_before,
        temporary_table(
            _find_orphaned_rows(counts_before, users).select("user_id").distinct(),
            "deleted",
        ) as deleted_users,
        temporary_table(
            _find_deleted_user_visitors(events, deleted_users), "browsers"
        ) as visitor_ids,
    ):
        sanitized_tables = {
            EVENTS.name: _drop_signed_out_events(
                _drop_deleted_user_rows(events, deleted_users), visitor_ids
            ),
            EXPOSURES.name: _drop_deleted_user_rows(exposures, deleted_users),
            ORDERS.name: _anonymize_orders(orders, deleted_users),
        }
        writes = (
            partial(store, df, f"{output}/{name}")
            for name, df in sanitized_tables.items()
        )
        output_tables = dict(
            zip(sanitized_tables, run_concurrently(users.sparkSession, *writes))
        )

        counts_after = materialized(
            _count_rows_per_user(output_tables), "remaining-rows"
        )
        if (
            orphaned_row := _find_orphaned_rows(counts_after, users)
            .select("table_name")
            .first()
        ):
            raise IncompleteErasure(
                f"The copy of {orphaned_row.table_name} still has deleted accounts."
            )
        return store(
            _audit_erasure(counts_before, counts_after), f"{output}/erasure_audit"
        )


def _count_rows_per_user(tables: Mapping[str, DataFrame]) -> DataFrame:
    key_dfs = (
        df.select(
            F.lit(name), month_start(F.col(_DATE_COLUMNS[name]).cast("date")), "user_id"
        )
        for name, df in tables.items()
    )
    all_keys = reduce(DataFrame.union, key_dfs).toDF(*_AUDIT_KEYS, "user_id")
    return all_keys.groupBy(*all_keys.columns).count()


def _find_orphaned_rows(df: DataFrame, users: DataFrame) -> DataFrame:
    return df.filter(all_not_null("user_id")).join(users, "user_id", "left_anti")


def _flag_deleted_users(df: DataFrame, deleted_users: DataFrame) -> DataFrame:
    flags = deleted_users.withColumn("is_deleted", F.lit(True))
    return skew_safe_join(df, flags, ["user_id"]).fillna({"is_deleted": False})


def _find_deleted_user_visitors(
    events: DataFrame, deleted_users: DataFrame
) -> DataFrame:
    logins = events.filter(all_not_null("user_id", "visitor_id")).select(
        "user_id", "visitor_id"
    )
    return (
        _flag_deleted_users(logins.distinct(), deleted_users)
        .groupBy("visitor_id")
        .agg(F.bool_and("is_deleted").alias("only_deleted"))
        .filter("only_deleted")
        .select("visitor_id")
    )


def _drop_deleted_user_rows(df: DataFrame, deleted_users: DataFrame) -> DataFrame:
    return skew_safe_join(df, deleted_users, ["user_id"], "left_anti")


def _drop_signed_out_events(events: DataFrame, visitor_ids: DataFrame) -> DataFrame:
    signed_out_keys = visitor_ids.withColumn("user_id", F.lit(None).cast("long"))
    return skew_safe_join(
        events, signed_out_keys, ["visitor_id", "user_id"], "left_anti"
    )


def _anonymize_orders(orders: DataFrame, deleted_users: DataFrame) -> DataFrame:
    masked_user_id = F.when(~F.col("is_deleted"), F.col("user_id"))
    return (
        _flag_deleted_users(orders, deleted_users)
        .withColumn("user_id", masked_user_id)
        .drop("is_deleted")
    )


def _audit_erasure(counts_before: DataFrame, counts_after: DataFrame) -> DataFrame:
    """Compare the source row counts with those read back from the output tables."""
    null_user_count = sum_or_zero(F.when(F.col("user_id").isNull(), F.col("count")))
    totals_before = counts_before.groupBy(*_AUDIT_KEYS).agg(
        F.sum("count").alias("rows"), null_user_count.alias("guests")
    )
    totals_after = counts_after.groupBy(*_AUDIT_KEYS).agg(
        F.sum("count").alias("kept"),
        null_user_count.alias("userless"),
        F.count("user_id").alias("users"),
    )
    anonymized_count = F.when(
        F.col("table_name") == ORDERS.name, F.col("userless") - F.col("guests")
    )
    return skew_safe_join(totals_before, totals_after, _AUDIT_KEYS).select(
        *_AUDIT_KEYS,
        (F.col("rows") - zero_if_null("kept")).alias("removed_rows"),
        zero_if_null(anonymized_count).alias("anonymized_rows"),
        zero_if_null("kept").alias("remaining_rows"),
        zero_if_null("users").alias("remaining_users"),
    )
