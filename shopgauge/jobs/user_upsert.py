"""Upsert nightly CSV exports into the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.ranks import last_rows
from shopgauge.jobs.quarantine import quarantine
from shopgauge.operators.customers import PROFILE
from shopgauge.session import cached, run_concurrently
from shopgauge.sources.lines import parse_user_lines
from shopgauge.sources.tables import USER_LINES, USERS

_EXPORT_ORDER = ("exported_ts", "line_id")


def upsert_user_export(lines: DataFrame, users: DataFrame, output: str) -> DataFrame:
    """Upsert each user's latest valid record into the table, which is seeded from ``users``.

    Invalid lines are quarantined. A late-arriving export never overwrites a newer one, even across
    runs. Returns the resulting table with each user's ``outcome``: ``inserted``, ``updated`` or
    ``unchanged``. Outcomes are relative to ``users``, so a rerun reports the same results.
    """
    spark = lines.sparkSession
    table = USERS.stored(spark, output)
    initial_users = users.withColumns(dict.fromkeys(_EXPORT_ORDER, F.lit(None)))
    with cached(parse_user_lines(lines)) as parsed:
        run_concurrently(
            spark,
            lambda: table.seed(initial_users),
            lambda: quarantine(parsed, output, USER_LINES),
        )
        valid_users = parsed.filter(F.col("reason").isNull()).select(
            *table.schema.names
        )
        table.upsert(
            _get_profile_updates(
                valid_users, table.read(among=valid_users.select("user_id"))
            )
        )

    initial_profiles = users.select("user_id", F.struct(*PROFILE).alias("before"))
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.struct(*PROFILE) != F.col("before"), "updated")
        .otherwise("unchanged")
    )
    joined = table.read().join(initial_profiles, "user_id", "left")
    return joined.select("user_id", *PROFILE, outcome.alias("outcome"))


def _get_profile_updates(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    export_position = F.struct(*_EXPORT_ORDER)
    return (
        last_rows(incoming, ["user_id"], _EXPORT_ORDER)
        .join(
            existing.select("user_id", export_position.alias("stored_position")),
            "user_id",
            "left",
        )
        .filter(
            F.col("stored_position").isNull()
            | (export_position > F.col("stored_position"))
        )
    )
