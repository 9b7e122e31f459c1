"""Column expressions for text cleaning and string conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
)

# Maximum length of a stored value, in code points.
MAX_STORED_LENGTH = 10_000

# The ASCII control characters other than tab, line feed and carriage return.
CONTROL_CHARACTERS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]"

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Whitespace plus the ASCII file, group, record and unit separators.
WHITE_SPACE_OR_SEPARATOR = WHITE_SPACE + "\x1c\x1d\x1e\x1f"

NESTED_TYPES = (StructType, ArrayType, MapType)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def null_to_empty(value: Column | str) -> Column:
    """Replace null with the empty string, which represents a missing value in master data."""
    return F.coalesce(value, F.lit(""))


def as_text(value: Column, data_type: DataType) -> Column:
    """Convert a value to a string: JSON if nested, Base64 if binary. Null and NaN return null."""
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, NESTED_TYPES):
        return F.to_json(value)
    if isinstance(data_type, BinaryType):
        return F.translate(F.base64(value), "\r\n", "")
    if isinstance(data_type, (FloatType, DoubleType)):
        return F.when(~F.isnan(value), value.cast("string"))
    return value.cast("string")


def cut(value: Column | str, max_length: int = MAX_STORED_LENGTH) -> Column:
    """Truncate a value to ``max_length`` code points. Null becomes ``''``."""
    return F.substring(null_to_empty(value), 1, max_length)


def strip(value: Column | str, chars: str = WHITE_SPACE) -> Column:
    """Remove leading and trailing characters that are in ``chars``."""
    return F.btrim(value, F.lit(chars))


def clean(value: Column | str) -> Column:
    """Remove control characters, collapse whitespace and trim. Null becomes ``''``."""
    value = null_to_empty(value)
    printable = F.regexp_replace(value, CONTROL_CHARACTERS, "")
    collapsed = F.regexp_replace(printable, r"\p{IsWhite_Space}+", " ")
    # Fast path: most values are single-spaced printable ASCII, which is much cheaper to check for.
    is_clean = value.rlike(r"\A[ -~]*+\z") & ~value.contains("  ")
    return F.trim(F.when(is_clean, value).otherwise(collapsed))


def sanitize(value: Column | str, max_length: int = MAX_STORED_LENGTH) -> Column:
    """Truncate and then clean a value so that it is safe to store."""
    return clean(cut(value, max_length))
