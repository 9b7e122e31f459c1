"""Record validation, cleaning and data quality metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
)

from recordhub.functions import text, times
from recordhub.functions.identity import KEY_COLUMNS


def check_required(df: DataFrame, required: Sequence[str] | None = None) -> DataFrame:
    """Add ``missing_fields`` and ``is_valid``. If no fields are required, every row is valid.

    A field is missing if it is null, ``''``, zero, false or an empty collection, or if the column
    is not in the schema.
    """
    column_types = {field.name: field.dataType for field in df.schema}
    field_checks = (
        F.when(_is_blank(name, column_types.get(name)), name) for name in required or ()
    )
    missing_fields = F.array_compact(F.array(*field_checks).cast("array<string>"))
    validated = df.withColumn("missing_fields", missing_fields)
    return validated.withColumn("is_valid", F.size("missing_fields") == 0)


def _is_blank(name: str, data_type: DataType | None) -> Column:
    value = F.col(text.quoted(name))
    match data_type:
        case None:
            return F.lit(True)
        case StringType() | BinaryType():
            is_empty = F.length(value) == 0
        case NumericType():
            is_empty = value == 0
        case BooleanType():
            is_empty = ~value
        case ArrayType() | MapType():
            is_empty = F.size(value) == 0
        case _:
            is_empty = F.lit(False)
    return value.isNull() | is_empty


def split_valid(
    df: DataFrame, required: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid) by required fields; invalid rows keep ``missing_fields``."""
    validated = check_required(df, required)
    return (
        validated.filter("is_valid").drop("is_valid", "missing_fields"),
        validated.filter("NOT is_valid").drop("is_valid"),
    )


def get_text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def clean_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean up control characters and whitespace in ``columns`` (default: all string columns)."""
    names = get_text_columns(df) if columns is None else columns
    return df.withColumns({name: text.clean(text.quoted(name)) for name in names})


def sanitize_columns(
    df: DataFrame, max_length: int = text.MAX_STORED_LENGTH
) -> DataFrame:
    """Truncate every string column to ``max_length``, then clean it."""
    return df.withColumns(
        {
            name: text.sanitize(text.quoted(name), max_length)
            for name in get_text_columns(df)
        }
    )


def build_defect_report(feed: DataFrame) -> DataFrame:
    """Count distinct rows with missing or malformed identity values, per source and field."""
    distinct_rows = feed.groupBy(
        "row_id", "source_name", F.struct(*_build_defect_flags()).alias("has")
    ).count()
    return distinct_rows.groupBy("source_name").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(count - 1) AS n_redelivered"),
        *(
            F.expr(f"count_if(has.{name}) AS {name}")
            for name in distinct_rows.schema["has"].dataType.names
        ),
    )


def _build_defect_flags() -> list[Column]:
    values = {name: F.trim(text.null_to_empty(name)) for name in KEY_COLUMNS}
    format_checks = {
        "email": values["email"].rlike(r"\A[^@ ]+@[^@ ]+\z")
        & ~values["email"].contains(".."),
        "phone": values["phone"].rlike(r"\A[0-9]{10}\z"),
        "dob": times.is_calendar_date(values["dob"]),
    }
    return [
        *((value == "").alias(f"no_{name}") for name, value in values.items()),
        (F.concat(*values.values()) == "").alias("no_identity"),
        *(
            ((values[name] != "") & ~is_valid).alias(f"bad_{name}")
            for name, is_valid in format_checks.items()
        ),
    ]
