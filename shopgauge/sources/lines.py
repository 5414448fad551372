"""Strict parsing of raw JSON event lines and CSV user lines.

Spark's readers are permissive: they coerce ``5`` to a string, ignore text after a JSON object and
accept a quote in the middle of a CSV field. A loader must reject such lines, so these parsers
validate each field's format before casting. Both add the parsed columns and a ``reason`` column
containing the first validation error, or null for a valid line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from shopgauge.sources.tables import EVENTS, USERS

# Date (yyyy-MM-dd) and timestamp (yyyy-MM-ddTHH:mm:ss.SSS) formats used by both feeds.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A quoted or unquoted CSV field. Possessive quantifiers avoid a stack overflow on long fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+")++|[^",]*+'


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` as a single JSON object into all event columns except ``received_ts``.

    IDs must be unquoted 64-bit integers and all other values strings. Only ``event_id`` is
    required. Unknown fields are ignored. All parsed columns are null for invalid lines.
    """
    fields = [field for field in EVENTS.columns if field.name != "received_ts"]

    # The parser stops after one value. To detect trailing content, wrap the line in an array
    # and append a sentinel that the line cannot contain (its own hash).
    sentinel = F.xxhash64("raw_line")
    wrapped_json = F.concat(
        F.lit("["),
        "raw_line",
        F.lit(',{"event_id":'),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    variant_schema = (
        f"array<struct<{', '.join(f'{field.name} variant' for field in fields)}>>"
    )
    parsed = _with_pushdown_barrier(
        lines,
        "_values",
        F.from_json(wrapped_json, variant_schema, _STRICT_JSON_OPTIONS),
    )
    record = F.get("_values", 0)
    sentinel_record = F.get("_values", 1)
    is_single_object = record.isNotNull() & sentinel_record["event_id"].try_cast(
        "bigint"
    ).eqNullSafe(sentinel)

    parsed_cols = {}
    errors = [F.when(~is_single_object, "not one JSON object")]
    for field in fields:
        raw_value = record[field.name]
        variant_type = F.schema_of_variant(raw_value)
        if field.dataType.simpleString() == "bigint":
            parsed_cols[field.name] = F.when(
                variant_type == "BIGINT", raw_value.try_cast("bigint")
            )
        else:
            parsed_cols[field.name] = _strict_cast(
                F.when(variant_type == "STRING", raw_value.try_cast("string")),
                field.dataType,
            )
        is_invalid = (
            raw_value.isNotNull()
            & ~F.is_variant_null(raw_value)
            & F.col(field.name).isNull()
        )
        errors.append(F.when(is_invalid, f"invalid {field.name}"))
    return _with_rejection_reason(parsed.withColumns(parsed_cols), fields, errors).drop(
        "_values"
    )


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` as a single CSV record into the user columns.

    Quotes must enclose the whole field, with embedded quotes doubled. Empty fields become null,
    whitespace is preserved and ``user_id`` is required. All parsed columns are null for invalid
    lines.
    """
    fields = list(USERS.columns)
    has_valid_quoting = F.col("raw_line").rlike(
        rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)*+(?:{_CSV_FIELD_PATTERN})\z"
    )
    cells = F.regexp_extract_all(
        F.concat("raw_line", F.lit(",")), F.lit(rf"\G({_CSV_FIELD_PATTERN}),")
    )
    tokenized = _with_pushdown_barrier(
        lines, "_cells", F.when(has_valid_quoting, cells)
    )

    parsed_cols = {}
    errors = [
        F.when(F.col("_cells").isNull(), "misplaced quote"),
        F.when(F.size("_cells") != len(fields), f"not {len(fields)} fields"),
    ]
    for index, field in enumerate(fields):
        text = _unquote_csv_field(F.get("_cells", index))
        if field.dataType.simpleString() == "bigint":
            parsed_cols[field.name] = F.when(
                text.rlike(r"\A\d+\z"), text.try_cast("bigint")
            )
        else:
            parsed_cols[field.name] = _strict_cast(text, field.dataType)
        is_invalid = text.isNotNull() & F.col(field.name).isNull()
        errors.append(F.when(is_invalid, f"invalid {field.name}"))
    return _with_rejection_reason(
        tokenized.withColumns(parsed_cols), fields, errors
    ).drop("_cells")


def _with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator to block predicate pushdown.

    Otherwise Spark would inline the expression into downstream filters once per reference.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))


def _strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null unless it matches that type's format."""
    pattern = _TYPE_PATTERNS.get(data_type.simpleString())
    return (
        text
        if pattern is None
        else F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
    )


def _unquote_csv_field(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def _with_rejection_reason(
    df: DataFrame, fields: list[StructField], errors: list[Column]
) -> DataFrame:
    """Add the first validation error as ``reason`` and set ``fields`` to null on invalid rows."""
    id_col = fields[0].name
    reason = F.coalesce(
        F.when(F.coalesce("raw_line", F.lit("")) == "", "empty line"),
        *errors,
        F.when(F.col(id_col).isNull(), f"missing {id_col}"),
    )
    is_valid = F.col("reason").isNull()
    return df.withColumn("reason", reason).withColumns(
        {field.name: F.when(is_valid, F.col(field.name)) for field in fields}
    )
