"""The shop's source tables: their names, declared schemas and readers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from shopgauge.sources import files
from shopgauge.sources.stored import VersionedTable

# Process a backlog in batches of this size, so that a restart reprocesses at most one batch.
BATCH_BYTES = 1 << 38


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


@dataclass(frozen=True)
class SourceTable:
    """A table read from a ``source``, which takes one of three forms.

    - A folder that holds the Parquet file, or the possibly partitioned folder, ``<name>.parquet``.
    - ``catalog:<database>``, with a table or view ``<name>`` in any format the session can read.
    - ``stored:<folder>``, for the copies that the ingestion jobs maintain in that output folder.

    ``change_columns`` declares a stored copy's metadata columns, describing each row's last change.
    """

    name: str
    schema: str
    change_columns: str = "line_id bigint"
    is_log: bool = True
    day_column: str | None = None

    @cached_property
    def columns(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def path(self, folder: str) -> str:
        return f"{folder}/{self.name}.parquet"

    def read(
        self,
        spark: SparkSession,
        source: str,
        since: date | None = None,
        until: date | None = None,
    ) -> DataFrame:
        """Read the raw rows using the declared schema. Missing columns are read as nulls.

        ``since`` and ``until`` are optional inclusive bounds on ``day_column``.
        """
        df = self._open(spark, source, spark.read.schema(self.schema)).to(self.columns)
        if since is not None:
            df = df.filter(df[self.day_column] >= since)
        return df if until is None else df.filter(df[self.day_column] <= until)

    def actual_schema(self, spark: SparkSession, source: str) -> StructType:
        """Return the schema found in the source, which may differ from the declared one."""
        return self._open(spark, source, spark.read).schema

    def stream(
        self, spark: SparkSession, source: str, **options: str | int
    ) -> DataFrame:
        """Read the table as a stream. ``options`` such as maxFilesPerTrigger set the batch size."""
        reader = spark.readStream.options(
            **(options or {"maxBytesPerTrigger": BATCH_BYTES})
        )
        scheme, _, location = str(source).partition(":")
        if scheme == "catalog":
            return reader.table(f"{location}.{self.name}").to(self.columns)
        if scheme == "stored":
            raise ValueError(
                "Stored copies cannot be streamed; name the feed's own source."
            )
        path = self.path(source)
        if not files.is_folder(spark, path):
            # The file stream source treats a plain path as a folder; a glob can match one file.
            path = f"{files.escape_glob(source)}/{{{self.name}.parquet}}"
        return reader.schema(self.schema).parquet(path).to(self.columns)

    def stored(self, spark: SparkSession, folder: str) -> VersionedTable:
        """Return the stored copy in ``folder``. Logs are append-only and too large to compact."""
        path = f"{folder}/{self.name.removeprefix('shop_')}"
        schema = f"{self.schema}, {self.change_columns}"
        primary_key = self.columns.names[:1]
        if self.is_log:
            return VersionedTable(spark, path, schema, combine=False)
        return VersionedTable(spark, path, schema, key=primary_key, sort_by=primary_key)

    def _open(
        self, spark: SparkSession, source: str, reader: DataFrameReader
    ) -> DataFrame:
        scheme, _, location = str(source).partition(":")
        if scheme == "catalog":
            return spark.table(f"{location}.{self.name}")
        if scheme == "stored":
            table = self.stored(spark, location)
            if table.version() is None:
                raise FileNotFoundError(
                    f"No job has stored {self.name} in {location} yet."
                )
            return table.read().filter(
                "NOT deleted" if "deleted" in table.schema.names else "true"
            )
        return reader.parquet(self.path(source))

    def require_schema(self, actual: StructType) -> None:
        """Raise :class:`SchemaMismatch` listing all missing or mistyped columns, if any."""
        actual_types = {field.name: field.dataType.simpleString() for field in actual}
        errors = []
        for field in self.columns:
            expected = field.dataType.simpleString()
            if field.name not in actual_types:
                errors.append(f"column {field.name} ({expected}) is missing")
            elif actual_types[field.name] != expected:
                errors.append(
                    f"column {field.name} is {actual_types[field.name]}, expected {expected}"
                )
        if errors:
            raise SchemaMismatch(f"Table {self.name}: {'; '.join(errors)}.")


USERS = SourceTable(
    "shop_users",
    "user_id bigint, signup_date date, country string, device string",
    change_columns="exported_ts timestamp_ntz, line_id bigint",
    is_log=False,
)
# Deleted orders are kept as tombstones, so that an older, late-arriving change cannot restore them.
ORDERS = SourceTable(
    "shop_orders",
    "order_id bigint, user_id bigint, order_date date, amount decimal(18,2), status string",
    change_columns="changed_ts timestamp_ntz, last_change_id bigint, deleted boolean",
    is_log=False,
    day_column="order_date",
)
EVENTS = SourceTable(
    "shop_events",
    "event_id bigint, user_id bigint, event_date date, event_type string, traffic_source string, "
    "event_ts timestamp_ntz, received_ts timestamp_ntz, visitor_id string",
    day_column="event_date",
)
EXPERIMENTS = SourceTable(
    "ab_experiments",
    "experiment_id bigint, experiment_name string, control_variant string, control_share double, "
    "start_date date, end_date date",
)
EXPOSURES = SourceTable(
    "ab_exposures",
    "exposure_id bigint, experiment_id bigint, user_id bigint, variant string, "
    "exposed_ts timestamp_ntz",
)
ORDER_CHANGES = SourceTable(
    "order_changes",
    "change_id bigint, order_id bigint, change_type string, changed_ts timestamp_ntz, "
    "user_id bigint, order_date date, amount decimal(18,2), status string",
)
EVENT_LINES = SourceTable(
    "event_lines", "line_id bigint, received_ts timestamp_ntz, raw_line string"
)
USER_LINES = SourceTable(
    "user_lines", "line_id bigint, exported_ts timestamp_ntz, raw_line string"
)
