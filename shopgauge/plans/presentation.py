"""Final output formatting for plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def format_report(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort by ``sort_cols``, if given, then cast decimal columns to double."""
    if sort_cols:
        df = df.orderBy(*sort_cols)
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
