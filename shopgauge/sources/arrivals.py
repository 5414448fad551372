"""Processed-file tracking for incremental batch reads."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.sources import files
from shopgauge.sources.stored import VersionedTable

_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp"


class IncrementalFileSource:
    """Expose new or modified files as ``rows``, based on the processed-file log at ``log_path``.

    Other files are not opened. If the input is not read directly from files (e.g. a view), all
    rows are treated as new. Only file metadata, which Spark has already listed, is collected.
    """

    def __init__(self, df: DataFrame, log_path: str) -> None:
        spark = df.sparkSession
        self.rows, self._new = df, None
        self._log = VersionedTable(spark, log_path, _SCHEMA)
        if input_paths := _list_input_files(df):
            metadata_cols = self._log.schema.names
            input_files = spark.read.format("binaryFile").load(input_paths)
            input_files = input_files.select(
                *(f"_metadata.{name}" for name in metadata_cols)
            )
            self._new = input_files.join(
                self._log.read(), metadata_cols, "left_anti"
            ).toArrow()
            if len(self._new) < len(input_paths):
                new_paths = self._new["file_path"].to_pylist()
                self.rows = df.filter(F.col("_metadata.file_path").isin(new_paths))

    def record(self, left_over: Column | None = None) -> None:
        """Mark new files as processed, except those with deferred rows matching ``left_over``."""
        if not self._new:
            return
        processed_files = self.rows.sparkSession.createDataFrame(self._new).coalesce(1)
        if left_over is not None:
            pending_files = (
                self.rows.filter(left_over).select("_metadata.file_path").distinct()
            )
            processed_files = processed_files.join(
                pending_files, "file_path", "left_anti"
            )
        self._log.append(processed_files)


def _list_input_files(df: DataFrame) -> list[str]:
    try:
        df.select("_metadata.file_path")
    except AnalysisException:
        return []
    return [files.escape_glob(unquote(uri)) for uri in df.inputFiles()]
