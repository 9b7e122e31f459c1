"""API endpoints, pricing and parsing of logged request parameters."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The two billable endpoints, as they appear in requests and in the usage log.
SEARCH = "/query"
LOOKUP = "/record/{canonical_key}"

# Searchable columns and their corresponding filter parameters.
SEARCHED_COLUMNS = ("name", "email")
FILTER_COLUMNS = ("name_like", "email_like")

# Default search page size and number of records per billing unit.
DEFAULT_LIMIT = 100
RECORDS_PER_UNIT = 100

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized so that it cannot collide with logged text.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Tariff:
    """Pricing of ``rate`` credits per 100 records, rounded up, for pages up to ``max_limit``."""

    rate: int = 1
    max_limit: int = 1_000

    def __post_init__(self) -> None:
        if self.rate < 0 or self.max_limit < 1:
            raise ValueError(
                "the rate must not be negative and the largest limit must be positive"
            )

    def clamp(self, limit: Column) -> Column:
        return F.least(limit, F.lit(self.max_limit))

    def cost(self, limit: Column) -> Column:
        """Return the credit cost of page size ``limit``, regardless of matches. Null stays null."""
        units = F.ceil(self.clamp(limit) / RECORDS_PER_UNIT)
        return F.when(limit.isNotNull(), F.greatest(units * self.rate, F.lit(1)))


STANDARD_PRICING_PLAN = Tariff()


def key_hash(api_key: Column | str) -> Column:
    """Hash an API key to its stored form, unsalted hex SHA-256. Null or empty keys return null."""
    return F.sha2(F.nullif(api_key, F.lit("")), 256)


def _parse_json_fields(
    json_col: Column | str, names: Sequence[str], data_type: str
) -> Column:
    # Spark's parser ignores anything after the first JSON value, so wrap the input in an array with
    # a trailing sentinel. The sentinel is the second element only if the input is exactly one value.
    wrapped = F.concat(F.lit("["), json_col, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    fields_ddl = ", ".join(f"`{name}`: {data_type}" for name in names)
    parsed = F.from_json(
        wrapped,
        f"ARRAY<STRUCT<{fields_ddl}, {_END_SENTINEL}: BOOLEAN>>",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(
        F.array(parsed), lambda pair: F.when(F.get(pair, 1)[_END_SENTINEL], pair[0])
    )[0]


def with_params(logs: DataFrame, *names: str) -> DataFrame:
    """Add top-level fields of the JSON ``query_params`` as columns, parsing each row once.

    ``limit`` and ``offset`` must be non-negative JSON integers; they are cast to double because
    JSON integers are unbounded. Other fields must be strings. Invalid values become null.
    """

    def extract_param(name: str) -> Column:
        field = F.col("_params")[name]
        variant_type = F.schema_of_variant(field)
        if name not in ("limit", "offset"):
            return F.when(variant_type == "STRING", field.cast("string"))
        # The variant type cannot distinguish 100.0 from a very large integer, so check the raw text.
        is_digits = _parse_json_fields("query_params", [name], "STRING")[name].rlike(
            r"\A[0-9]+\z"
        )
        number = field.try_cast("double")
        is_integer = (variant_type == "BIGINT") | (variant_type != "STRING") & is_digits
        return F.when(number >= 0, F.when(is_integer, number))

    # A generator stops the optimizer from inlining and re-evaluating these in downstream filters.
    param_columns = F.inline(
        F.array(F.struct(*(extract_param(name).alias(name) for name in names)))
    )
    parsed = logs.withColumn(
        "_params", _parse_json_fields("query_params", names, "VARIANT")
    )
    return parsed.select("*", param_columns).drop("_params")
