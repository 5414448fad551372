"""Helpers to build small tables and to compare results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from shopgauge.functions import slices
from shopgauge.sources import tables
from shopgauge.sources.stored import VersionedTable
from shopgauge.sources.tables import SourceTable

ALL_TABLES = [
    value for value in vars(tables).values() if isinstance(value, SourceTable)
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def data_folder(scale: str) -> str:
    """Return the dataset path under ``TEST_DATA_DIR`` for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in fields
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, table: SourceTable | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame using a table's schema or a DDL string, padding short rows with nulls."""
    schema = table if isinstance(table, str) else table.schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def add_file(folder: Path | str, table: SourceTable, rows: Iterable[Sequence]) -> None:
    """Append one Parquet file to a table to simulate an upstream feed."""
    path = Path(table.path(str(folder)))
    path.mkdir(parents=True, exist_ok=True)
    part_number = len(list(path.iterdir()))
    pq.write_table(
        arrow_table(table.schema, rows), path / f"part-{part_number}.parquet"
    )


def table_rows(folder: Path | str, table: SourceTable) -> list[tuple]:
    return collect_rows(pq.read_table(table.path(str(folder))))


def run_sql(statement: str, folder: Path | str) -> pa.Table:
    """Run DuckDB SQL against the source tables present in the folder."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(table.path(str(folder)))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table.name} AS FROM '{files}'")
        return pa.table(connection.sql(statement))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance of 1e-9 for floats."""

    def sort_key(row: tuple) -> list:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return [non_floats, [value for value in row if isinstance(value, float)]]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected_rows = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and order match, and that the rows match in any order."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(collect_rows(actual_table), collect_rows(expected))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def count_records_written(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return count_records_written(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_records_written(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return node_records + sum(
            count_records_written(children.apply(i)) for i in range(children.size())
        )

    df.toArrow()
    return count_records_written(df._jdf.queryExecution().executedPlan())


def use_tiny_slices(monkeypatch: pytest.MonkeyPatch) -> None:
    """Split keys every few rows so that small tables exercise many slice boundaries."""
    monkeypatch.setattr(slices, "MIN_SLICE_ROWS", 2)
    monkeypatch.setattr(slices, "SAMPLES_PER_SLICE", 3)
    monkeypatch.setattr(slices, "HOT_KEY_SLICES", 3)


@contextmanager
def stopped_while_writing(table_name: str) -> Iterator[None]:
    """Simulate a crash in the table's next write, leaving its files written but uncommitted."""
    original_write = VersionedTable._write

    def write_and_fail(table, *args):
        folder = Path(table.path)
        existing_markers = set(folder.rglob("_SUCCESS"))
        original_write(table, *args)
        if folder.name == table_name:
            for marker in set(folder.rglob("_SUCCESS")) - existing_markers:
                marker.unlink()
                raise InterruptedError("the job was stopped")

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(VersionedTable, "_write", write_and_fail)
        with pytest.raises(Exception, match="the job was stopped"):
            yield
