"""Read CSV files that each have their own header, delimiter and encoding.

Spark's CSV source requires one schema and one dialect per scan. Here Python only reads and decodes
text blocks; Spark expressions parse the rows and cells of all files in a single query plan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordhub.sources.blocks import Grammar, read_block, plan_text_blocks
from recordhub.sources.folder import RawFolder
from recordhub.sources.tasks import flat_map

# Supported delimiters, in tie-breaking order.
DELIMITERS = ",;\t"

REJECTED_STATUS = "corrupt_csv"
REJECTION_REASON = "the first line has no comma, semicolon or tab"

# ~ is a placeholder for the file's delimiter. Quoting can only begin at the start of a cell.
_QUOTED = r'"(?:[^"]++|"")*+"'
_QUOTE = rf'(?<![^~\n]){_QUOTED}|(?<=[^~\n])"'
_CELLS = rf'[^"\r\n]*+(?:(?:{_QUOTE}|\r(?!\n))[^"\r\n]*+)*+'
_LINE_END = r"\r?\n"
_UNCLOSED = rf'"(?s:.*?)(?=(?:{_LINE_END})?\z)'
_ROW = rf"(?!\z)({_CELLS}(?:{_UNCLOSED})?)(?:{_LINE_END}|\z)"
# A cell with only enclosing quotes is captured without them; any other cell is captured verbatim.
_CELL = rf'\G(?:"(?=[^"]*+"~))?+((?<=")[^"]*+|(?:{_QUOTED})?+[^~]*+)"?~'
_QUOTED_HEADER = re.compile(rf"(?<![^{DELIMITERS}]){_QUOTED}?")


def sniff_delimiter(first_line: str) -> str | None:
    """Return the most frequent delimiter outside quotes, or ``None`` if none appears at all."""
    if not any(delimiter in first_line for delimiter in DELIMITERS):
        return None
    return max(DELIMITERS, key=_QUOTED_HEADER.sub("", first_line).count)


def csv_blocks(raw: RawFolder) -> DataFrame:
    """Read text blocks (file_name, delimiter, lead, text). Rejected files have a null delimiter."""
    location = raw.location

    def read_csv_block(
        file_name: str, encoding: str | None, span: dict | None
    ) -> Iterator[tuple]:
        block = read_block(location, file_name, encoding, span)
        yield file_name, sniff_delimiter(block.first_line), block.lead, block.text

    schema = "file_name STRING, delimiter STRING, lead STRING, text STRING"
    return flat_map(
        plan_text_blocks(raw, "csv", _detect_grammar),
        read_csv_block,
        schema,
        batch_rows=4,
    )


def read_units(raw: RawFolder) -> DataFrame:
    return parse_blocks(csv_blocks(raw))


def parse_blocks(blocks_df: DataFrame) -> DataFrame:
    """Parse CSV blocks into units.

    Short rows are padded. Rows with too many cells or an unclosed quote are marked as corrupt.
    """
    rows = F.concat(
        F.regexp_extract_all("lead", _build_delimiter_pattern(_ROW)),
        _split_rows(F.col("text")),
    )
    # An unclosed quote consumes the rest of the text, so it can only occur in the last row.
    is_last_row_closed = F.rlike(
        F.element_at("rows", -1), _build_delimiter_pattern(rf"\A{_CELLS}\z")
    )
    lines_df = (
        blocks_df.filter("delimiter IS NOT NULL OR lead = ''")
        .select("file_name", "delimiter", rows.alias("rows"))
        .select(
            "*",
            _split_cells(F.get("rows", 0)).alias("headers"),
            F.when(~is_last_row_closed, F.size("rows") - 1).alias("open_place"),
        )
        .selectExpr("* EXCEPT (rows)", "posexplode_outer(rows) AS (place, line)")
        .filter("line IS NULL OR place > 0 AND line != '' OR place = open_place")
        .withColumn("cells", _split_cells(F.col("line")))
    )
    reason = (
        F.when(F.isnull("delimiter"), REJECTED_STATUS)
        .when(F.expr("place = open_place"), "unclosed_quote")
        .when(F.size("cells") > F.size("headers"), "too_many_cells")
    )
    return lines_df.withColumn("reason", reason).selectExpr(
        "file_name",
        "CASE WHEN delimiter IS NULL THEN 'skipped' WHEN reason IS NULL THEN 'record'"
        " ELSE 'corrupt' END AS kind",
        "delimiter AS section",
        "headers",
        "concat(cells, array_repeat('', size(headers) - size(cells))) AS cells",
        "reason",
        f"CASE WHEN delimiter IS NULL THEN '{REJECTION_REASON}' WHEN reason IS NOT NULL THEN line END"
        " AS raw_text",
    )


def extract_file_headers(blocks_df: DataFrame) -> DataFrame:
    """Return (file_name, headers) for each accepted file, including files with no data rows."""
    first_blocks_df = blocks_df.filter("delimiter IS NOT NULL AND lead = ''")
    first_row = F.get(
        F.regexp_extract_all("text", _build_delimiter_pattern(rf"\A{_ROW}")), 0
    )
    return first_blocks_df.withColumn("line", first_row).select(
        "file_name", _split_cells(F.col("line")).alias("headers")
    )


def get_rejected_lines(blocks_df: DataFrame) -> DataFrame:
    """Return the non-empty lines of rejected files as (file_name, raw_text)."""
    return (
        blocks_df.filter("delimiter IS NULL")
        .select("file_name", F.explode(F.split("text", _LINE_END)).alias("raw_text"))
        .filter("raw_text != ''")
    )


def _detect_grammar(head: str) -> Grammar | None:
    first_line, line_end, _ = head.partition("\n")
    if not line_end:
        return None
    delimiter = sniff_delimiter(first_line)
    if delimiter is None:
        return Grammar(r"[^\n]*+", "\n")
    return Grammar(_CELLS.replace("~", delimiter), _LINE_END, openers=('"',))


def _build_delimiter_pattern(template: str) -> Column:
    return F.replace(F.lit(template), F.lit("~"), "delimiter")


def _split_rows(text: Column) -> Column:
    """Split text into rows. Text without quotes uses a plain split, several times faster."""
    can_split_on_newlines = F.isnotnull("delimiter") & ~text.contains('"')
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.when(can_split_on_newlines, lines).otherwise(
        F.regexp_extract_all(text, _build_delimiter_pattern(_ROW))
    )


def _split_cells(line: Column) -> Column:
    raw_cells = F.regexp_extract_all(
        F.concat(line, "delimiter"), _build_delimiter_pattern(_CELL)
    )
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, F.col("delimiter"))
    )


def _unquote(cell: Column) -> Column:
    quoted_text = F.regexp_extract(cell, r'\A"((?:[^"]++|"")*+)', 1)
    trailing_text = F.regexp_replace(cell, rf"\A{_QUOTED}", "")
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text)
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)
