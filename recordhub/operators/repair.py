"""Repair and recover quarantined records."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordhub.functions import text
from recordhub.sources.json_files import is_strict_json

# The delimiters to try on a rejected line, in order of preference.
SALVAGE_DELIMITERS = (",", ";", "\t", "|")


def repair_json(quarantine: DataFrame) -> DataFrame:
    """Try to repair malformed JSON lines by cleaning them and closing open braces and brackets.

    Missing characters are found by simple counting, and braces are closed before brackets. This
    repairs lines truncated between the values of an object.
    Returns (file_name, raw_text, recovered, repaired_text).
    """

    @F.arrow_udf("boolean")
    def is_valid_json(texts: pa.Array) -> pa.Array:
        return pa.array(map(is_strict_json, texts.to_pylist()), pa.bool_())

    cleaned = F.col("cleaned")
    return (
        quarantine.filter("reason = 'malformed_json'")
        .withColumn("cleaned", text.clean("raw_text"))
        .withColumn(
            "closed",
            F.concat(
                cleaned,
                _missing_closing_brackets(cleaned, "{}"),
                _missing_closing_brackets(cleaned, "[]"),
            ),
        )
        .withColumn("recovered", is_valid_json("closed"))
        .selectExpr(
            "file_name",
            "raw_text",
            "recovered",
            "if(recovered, closed, NULL) AS repaired_text",
        )
    )


def get_unrepaired_lines(repair_results: DataFrame) -> DataFrame:
    """Return the lines that ``repair_json`` could not repair, in the quarantine schema."""
    return repair_results.filter("NOT recovered").selectExpr(
        "file_name", "'malformed_json' AS reason", "raw_text"
    )


def _missing_closing_brackets(value: Column, bracket_pair: str) -> Column:
    n_opening, n_closing = (
        F.regexp_count(value, F.lit("\\" + bracket)) for bracket in bracket_pair
    )
    return F.repeat(F.lit(bracket_pair[1]), n_opening - n_closing)


def salvage_lines(lines: DataFrame) -> DataFrame:
    """Split ``raw_text`` on the preferred delimiter it contains and clean each field.

    Quoting is ignored. Adds ``delimiter`` and ``cells``, both null if no delimiter is found.
    """
    line = F.col("raw_text")
    delimiter = F.coalesce(
        *(F.when(line.contains(sep), sep) for sep in SALVAGE_DELIMITERS)
    )
    fields = F.split(line, F.concat(F.lit("["), "delimiter", F.lit("]")))
    return lines.withColumn("delimiter", delimiter).withColumn(
        "cells", F.transform(fields, text.clean)
    )
