"""Identity columns of a person record and the canonical key hashed from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY = "canonical_key"
INGESTED_AT = "ingest_timestamp"

# The columns that every master table has, those that are case-folded, and those that are hashed.
PERSON_COLUMNS = ("name", "first_name", "last_name", "email", "phone", "dob")
NORMALIZED_COLUMNS = ("name", "first_name", "last_name", "email", "phone")
KEY_COLUMNS = ("name", "email", "phone", "dob")

# The delimiter between hashed values, and the placeholder hashed when there are no key columns.
KEY_SEPARATOR = "||"
NO_KEY = "no_key"


def lower_and_trim(value: Column | str) -> Column:
    """Lowercase and trim spaces. Tabs, non-breaking spaces and inner spaces are preserved."""
    return F.trim(F.lower(value))


def canonical_key(values: Sequence[Column | str]) -> Column:
    """Return the hex SHA-256 of the identity values.

    Null means the source lacks the column and is omitted from the hash input. ``''`` means the
    value is missing and keeps its position. The two therefore produce different keys.
    """
    hash_input = F.lit(NO_KEY)
    if values:
        joined = F.concat_ws(KEY_SEPARATOR, *values)
        hash_input = F.when(F.coalesce(*values).isNotNull(), joined).otherwise(
            hash_input
        )
    return F.sha2(hash_input, 256)
