"""Read JSON Lines files and JSON documents, flattening records to string fields.

Spark's JSON source requires one schema for all files, reformats numbers and accepts invalid JSON.
Each block is therefore parsed with a strict standard library decoder instead.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from recordhub.sources import blocks, json_arrays, units
from recordhub.sources.blocks import Block, Grammar
from recordhub.sources.folder import RawFolder
from recordhub.sources.parts import fall_back_to_whole_files
from recordhub.sources.tasks import flat_map

REJECTED = "corrupt_json"
WHY_REJECTED = "the first line starts with neither { nor ["

# Values on separate lines with no comma between them cannot occur in a single JSON document.
_JSON_LINES_BOUNDARY = re.compile(r"[}\]][ \t\r]*\n\s*[{\[]")
_SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")
_SURROGATE = re.compile(r"[\ud800-\udfff]")
_LINE_END = re.compile(r"\r?\n")


class _RawNumber(str):
    """A JSON number preserved as its original text."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _strict_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(
        parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=_reject_constant
    )


def is_strict_json(text: str) -> bool:
    """Return whether ``text`` is exactly one valid JSON value."""
    try:
        _strict_decoder().decode(text)
    except (ValueError, RecursionError):
        return False
    return True


def starts_like_json(first_line: str) -> bool:
    return first_line.lstrip()[:1] in ("", "{", "[")


def read_units(raw: RawFolder) -> DataFrame:
    """Read all JSON files into units. Files that are not a single value are parsed line by line.

    Null and empty fields are kept as ``''`` because they are still part of the file's schema.
    """
    location = raw.location

    def read_json_block(
        file_name: str, encoding: str | None, span: dict | None = None
    ) -> Iterator[tuple]:
        return _parse_block(
            file_name, blocks.read_block(location, file_name, encoding, span)
        )

    def read_array_part(file_name: str, **part) -> list[tuple]:
        text = json_arrays.read_part_text(location, file_name, **part)
        parsed_units = text and _parse_value(file_name, text, _strict_decoder())
        if not parsed_units or units.get_unit_kind(parsed_units[0]) != "record":
            return [
                units.skipped(file_name, REJECTED, "the part is no array of objects")
            ]
        return parsed_units

    small_files_df = blocks.get_single_block_files(raw, "json")
    if not (large_bytes := raw.bytes_in_large_files("json")):
        return flat_map(small_files_df, read_json_block, units.SCHEMA)

    def select_files(names_df: DataFrame) -> DataFrame:
        return raw.deal(
            raw.files("json").join(names_df, "file_name", "left_semi"), large_bytes
        )

    def read_whole_files(names_df: DataFrame) -> DataFrame:
        return flat_map(
            select_files(names_df).select("file_name", "encoding"),
            read_json_block,
            units.SCHEMA,
        )

    large_file_blocks_df = blocks.plan_large_file_blocks(raw, "json", _detect_grammar)
    block_units_df = flat_map(
        small_files_df.union(large_file_blocks_df.filter("span IS NOT NULL")),
        read_json_block,
        units.SCHEMA,
    )
    parts_df = json_arrays.plan_array_parts(
        raw, select_files(large_file_blocks_df.filter("span IS NULL"))
    )
    part_units_df = flat_map(parts_df, read_array_part, units.SCHEMA)
    return block_units_df.unionByName(
        fall_back_to_whole_files(part_units_df, read_whole_files)
    )


def parse_texts(texts_df: DataFrame) -> DataFrame:
    """Parse (file_name, text) rows, each holding one JSON value, into units."""

    def parse_row(file_name: str, text: str) -> list[tuple]:
        return _parse_line(file_name, text, _strict_decoder())

    return flat_map(texts_df.select("file_name", "text"), parse_row, units.SCHEMA)


def _detect_grammar(head: str) -> Grammar | None:
    return Grammar(r"[^\n]*+", "\n") if _JSON_LINES_BOUNDARY.search(head) else None


def _parse_block(file_name: str, block: Block) -> Iterator[tuple]:
    if not starts_like_json(block.first_line):
        if not block.lead:
            yield units.skipped(file_name, REJECTED, WHY_REJECTED)
        return
    decoder = _strict_decoder()
    if block.is_whole_file:
        line_end = "\r\n" if block.text.endswith("\r\n") else "\n"
        document_units = _parse_value(
            file_name, block.text.removesuffix(line_end), decoder
        )
        if document_units is not None:
            yield from document_units
            return
    for line in _LINE_END.split(block.text):
        if line.strip():
            yield from _parse_line(file_name, line, decoder)


def _parse_line(file_name: str, line: str, decoder: json.JSONDecoder) -> list[tuple]:
    parsed_units = _parse_value(file_name, line, decoder)
    return (
        [units.corrupt(file_name, "malformed_json", line)]
        if parsed_units is None
        else parsed_units
    )


def _parse_value(
    file_name: str, text: str, decoder: json.JSONDecoder
) -> list[tuple] | None:
    """Parse ``text`` into units, or return ``None`` if it is not a single valid JSON value."""
    try:
        value = decoder.decode(text)
        objects = value if isinstance(value, list) else [value]
        if not all(isinstance(item, dict) for item in objects):
            return [units.corrupt(file_name, "not_a_record", text)]
        flat_records = [dict(_fields(item)) for item in objects]
    except (ValueError, RecursionError):
        return None
    if _SURROGATE_ESCAPE.search(text):
        flat_records = [
            {
                _sanitize_surrogates(name): _sanitize_surrogates(cell)
                for name, cell in record.items()
            }
            for record in flat_records
        ]
    return [
        units.build_record_from_fields(file_name, fields) for fields in flat_records
    ]


def _fields(members: dict, prefix: str = "") -> Iterator[tuple[str, str]]:
    for name, value in members.items():
        match value:
            case str():
                yield prefix + name, value
            case None | []:
                yield prefix + name, ""
            case (dict() as nested) | [dict() as nested, *_]:
                yield from _fields(nested, f"{prefix}{name}_")
            case _:
                yield prefix + name, _serialize_value(value)


def _serialize_value(value: object) -> str:
    match value:
        case _RawNumber():
            return value
        case list():
            return "[" + ",".join(map(_serialize_value, value)) + "]"
        case dict():
            members = (
                f"{units.to_compact_json(name)}:{_serialize_value(v)}"
                for name, v in value.items()
            )
            return "{" + ",".join(members) + "}"
    return units.to_compact_json(value)


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON escapes can produce but UTF-8 cannot encode."""
    return _SURROGATE.sub("\ufffd", text)
