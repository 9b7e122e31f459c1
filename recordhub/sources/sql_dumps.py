"""Parse rows from ``INSERT`` statements in SQL dumps. Dump contents are never executed.

Statements, tuples and values are extracted with Spark expressions, one ``explode`` per level. These
cannot match nested brackets, so the task that decodes a block first wraps each bracketed part of a
value in sentinels. That part is then opaque, like a quoted string, regardless of nesting depth.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordhub.functions import text
from recordhub.sources.blocks import Grammar, read_block, plan_text_blocks
from recordhub.sources.folder import RawFolder
from recordhub.sources.tasks import flat_map

# Randomized to avoid collisions with dump contents.
_SENTINEL = f"/{uuid.uuid4().hex}"

# Delimiters in quotes and comments are ignored. _MINUS_OR_SLASH excludes comment openers.
_SINGLE_QUOTED = r"'[^'\\]*+(?:(?:\\(?s:.)|'')[^'\\]*+)*+'"
_DOUBLE_QUOTED = r'"[^"\\]*+(?:(?:\\(?s:.)|"")[^"\\]*+)*+"'
_QUOTED = rf"{_SINGLE_QUOTED}|{_DOUBLE_QUOTED}|`(?:[^`]++|``)*+`"
_COMMENT = r"--[^\n]*+|/\*(?:[^*]++|\*(?!/))*+\*/"
_WHITESPACE_OR_COMMENTS = rf"(?:\s++|{_COMMENT})*+"
_MINUS_OR_SLASH = r"-(?!-)|/(?!\*)"

# A statement ends at its semicolon, or at the end of the text if it is unterminated.
_BODY = rf"""(?:[^;'"`/-]++|{_QUOTED}|{_COMMENT}|{_MINUS_OR_SLASH})*+"""
_STATEMENT = rf"{_WHITESPACE_OR_COMMENTS}({_BODY}(?:;|(?s:.*)))"
_GRAMMAR = Grammar(_BODY, ";", openers=("'", '"', "`", "/*"))

# A parenthesized list, and a single item without its surrounding whitespace and comments.
_SENTINEL_DELIMITED = rf"{_SENTINEL}(?s:.*?){_SENTINEL}"
_LIST = rf"""\((?:[^()'"`/-]++|{_SENTINEL_DELIMITED}|{_QUOTED}|{_COMMENT}|{_MINUS_OR_SLASH})*+\)"""
_PIECE = rf"""(?:[^\s,()'"`/-]++|{_SENTINEL_DELIMITED}|{_QUOTED}|{_MINUS_OR_SLASH})"""
_ITEM = rf"\G[(,]{_WHITESPACE_OR_COMMENTS}((?:{_PIECE}(?:{_WHITESPACE_OR_COMMENTS}{_PIECE})*+)?+){_WHITESPACE_OR_COMMENTS}"
_IDENTIFIER = rf"""(?:{_QUOTED}|(?:[^\s.,;()'"`/-]++|{_MINUS_OR_SLASH})++)"""

# _TARGET captures the table name and column list. The tuples after it must be contiguous.
_INSERT = rf"(?i)\AINSERT\b{_WHITESPACE_OR_COMMENTS}INTO\b{_WHITESPACE_OR_COMMENTS}"
_TARGET = rf"{_INSERT}(?:{_IDENTIFIER}{_WHITESPACE_OR_COMMENTS}\.{_WHITESPACE_OR_COMMENTS})*+({_IDENTIFIER}){_WHITESPACE_OR_COMMENTS}({_LIST}){_WHITESPACE_OR_COMMENTS}"
_TUPLE = rf"(?:{_TARGET}VALUES\b|\G,){_WHITESPACE_OR_COMMENTS}({_LIST}){_WHITESPACE_OR_COMMENTS}"
_COMPLETE_INSERT = rf"{_TARGET}VALUES\b{_WHITESPACE_OR_COMMENTS}{_LIST}{_WHITESPACE_OR_COMMENTS}(?:,{_WHITESPACE_OR_COMMENTS}{_LIST}{_WHITESPACE_OR_COMMENTS})*+(?![,(]){_BODY};\z"
_INSERT_SELECT = rf"{_TARGET}(?:SELECT|WITH)\b{_BODY};\z"

# Text up to the next list with nested brackets, and the tokens needed to scan that list.
_FLAT_LIST = rf"""\((?:[^()\[;'"`/-]++|{_QUOTED}|{_COMMENT}|{_MINUS_OR_SLASH})*+\)"""
_FLAT_TEXT = re.compile(
    rf"""(?:[^('"`/-]++|{_QUOTED}|{_COMMENT}|{_MINUS_OR_SLASH}|{_FLAT_LIST})*+"""
)
_TOKEN = re.compile(rf"""{_QUOTED}|{_COMMENT}|[][()]|(?P<stop>[;'"`]|/\*|\Z)""")


def read_units(raw_folder: RawFolder) -> DataFrame:
    """Return a record per tuple, padded or truncated to its column list, plus corrupt inserts."""
    location = raw_folder.location

    def read_marked_block(
        file_name: str, encoding: str | None, span: dict | None
    ) -> Iterator[tuple]:
        block = read_block(location, file_name, encoding, span).text
        segment_bounds = pairwise([0, *_nested_bracket_offsets(block), len(block)])
        yield file_name, _SENTINEL.join(
            block[start:end] for start, end in segment_bounds
        )

    spans_df = plan_text_blocks(raw_folder, "sql", lambda head: _GRAMMAR)
    blocks_df = flat_map(
        spans_df, read_marked_block, "file_name STRING, text STRING", batch_rows=4
    )

    statement = F.col("statement")
    reason = F.when(~statement.rlike(_TARGET), "no_column_list").when(
        ~statement.rlike(_COMPLETE_INSERT), "unfinished_statement"
    )
    table_name, column_list = (
        F.regexp_extract(statement, _TARGET, group) for group in (1, 2)
    )
    inserts_df = (
        blocks_df.select(
            "file_name",
            F.explode(_extract_all(F.col("text"), _STATEMENT)).alias("statement"),
        )
        .filter(statement.rlike(_INSERT) & ~statement.rlike(_INSERT_SELECT))
        .select(
            "*",
            reason.alias("reason"),
            _name(table_name).alias("section"),
            F.transform(_extract_all(column_list, _ITEM), _name).alias("headers"),
        )
        .withColumn(
            "raw_text",
            F.when(F.isnotnull("reason"), _remove_boundary_markers(statement)),
        )
    )
    tuples = F.when(F.isnull("reason"), _extract_all(statement, _TUPLE, group=3))
    return (
        inserts_df.withColumn("tuple", F.explode_outer(tuples))
        .withColumn(
            "cells", F.transform(_extract_all(F.col("tuple"), _ITEM), _parse_value)
        )
        .selectExpr(
            "file_name",
            "if(reason IS NULL, 'record', 'corrupt') AS kind",
            "section",
            "headers",
            "slice(concat(cells, array_repeat('', size(headers))), 1, size(headers)) AS cells",
            "reason",
            "raw_text",
        )
    )


def _nested_bracket_offsets(block: str) -> Iterator[int]:
    """Yield the start and end offsets of each outermost ``()`` or ``[]`` pair inside a list."""
    pos = 0
    while block.startswith("(", pos := _FLAT_TEXT.match(block, pos).end()):
        stack, offsets = [], []
        for token in _TOKEN.finditer(block, pos):
            if token[0] in ("(", "["):
                stack.append(token)
            elif token[0] == ")" or token[0] == "]" and stack[-1][0] == "[":
                # Treat an unclosed square bracket as a literal character.
                while (opener := stack.pop())[0] + token[0] == "[)":
                    pass
                while stack and offsets and offsets[-1] > opener.start():
                    offsets.pop()
                offsets += [opener.start(), token.end()] if stack else []
            if not stack or token["stop"] is not None:
                pos = token.start()
                break
        yield from offsets


def _remove_boundary_markers(sql_text: Column) -> Column:
    return F.replace(sql_text, F.lit(_SENTINEL))


def _extract_all(value: Column, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), group)


def _strip_quotes(quoted: Column) -> Column:
    return F.substr(quoted, F.lit(2), F.length(quoted) - 2)


def _name(identifier: Column) -> Column:
    quote = F.left(identifier, F.lit(1))
    unquoted = F.replace(_strip_quotes(identifier), F.repeat(quote, 2), quote)
    return F.when(quote.isin("`", '"', "'"), unquoted).otherwise(
        _remove_boundary_markers(identifier)
    )


def _parse_value(raw_value: Column) -> Column:
    value = (
        F.when(
            raw_value.rlike(rf"\A(?:{_SINGLE_QUOTED}|{_DOUBLE_QUOTED})\z"),
            _parse_string_literal(raw_value),
        )
        .when(raw_value.rlike(r"(?i)\ANULL\z"), "")
        .otherwise(_remove_boundary_markers(raw_value))
    )
    return text.strip(text.cut(value))


def _parse_string_literal(literal: Column) -> Column:
    """Unquote a string literal, resolving doubled quotes and backslash escapes."""
    quote = F.left(literal, F.lit(1))
    content = _strip_quotes(literal)

    def unescape_quotes(segment: Column) -> Column:
        return F.replace(segment, F.repeat(quote, 2), quote)

    def unescape_segment(segment: Column) -> Column:
        decoded_char = F.translate(F.substr(segment, F.lit(2)), "nrt", "\n\r\t")
        return F.when(segment.startswith("\\"), decoded_char).otherwise(
            unescape_quotes(segment)
        )

    segments = _extract_all(content, r"(?s)\\.|[^\\]++", group=0)
    unescaped = F.array_join(F.transform(segments, unescape_segment), "")
    return F.when(literal.contains("\\"), unescaped).otherwise(unescape_quotes(content))
