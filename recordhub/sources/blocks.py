"""Split large text files into blocks of complete rows or statements without a sequential scan.

A line break is not always a record boundary: it may be inside a quoted cell or a comment that
opened gigabytes earlier. Each byte range is therefore probed in parallel for every possible initial
parser state. A short sequential pass over the results then resolves the actual state of each range
(Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics", SIGMOD 2019). The
same probes determine the file's encoding, which also depends on all of its bytes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from recordhub.scratch import checkpoint
from recordhub.sources import encoding as encodings
from recordhub.sources.folder import RawFolder
from recordhub.sources.outline import CodeUnitView
from recordhub.sources.tasks import flat_map
from recordhub.storage import Folder

# An unclosed quote consumes the rest of the file. Above this size, the resulting corrupt row is
# split into several blocks, because it could be too large for a single task or string.
LONGEST_OPEN_BYTES = 64 << 20

_PROBE_SCHEMA = (
    "file_name STRING, start BIGINT, end BIGINT, encodings ARRAY<STRING>, openers ARRAY<STRING>, "
    "first_boundary ARRAY<BIGINT>, open_at_end ARRAY<INT>"
)
_SPAN = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "lead_end": pa.int64(),
        "opener": pa.string(),
    }
)
_BLOCK_SCHEMA = pa.schema(
    {"file_name": pa.string(), "encoding": pa.string(), "span": _SPAN}
)


@dataclass(frozen=True)
class Grammar:
    """Patterns that define the row or statement boundaries of a text format.

    ``body`` matches up to the next ``terminator``, or up to one of the ``openers`` if it starts
    an unclosed quote or comment.
    """

    body: str
    terminator: str
    openers: tuple[str, ...] = ()


@dataclass(frozen=True)
class Block:
    """A decoded text block. In later blocks, ``lead`` holds the file's first row or statement."""

    lead: str
    text: str
    is_whole_file: bool

    @property
    def first_line(self) -> str:
        return re.match(r"[^\n]*", self.lead or self.text).group()


def plan_text_blocks(
    raw: RawFolder, format_name: str, detect_grammar: Callable[[str], Grammar | None]
) -> DataFrame:
    """Return one (file_name, encoding, span) row per block; ``span`` is null for a whole file."""
    blocks_df = get_single_block_files(raw, format_name)
    if raw.bytes_in_large_files(format_name):
        blocks_df = blocks_df.union(
            plan_large_file_blocks(raw, format_name, detect_grammar)
        )
    return blocks_df


def get_single_block_files(raw: RawFolder, format_name: str) -> DataFrame:
    """Return the files that are small enough to read as a single block."""
    null_span = F.lit(None).cast(from_arrow_schema(_BLOCK_SCHEMA)["span"].dataType)
    small_files_df = raw.files(format_name).where(
        F.col("size_bytes") <= raw.split_bytes
    )
    return small_files_df.select("file_name", "encoding", null_span.alias("span"))


def plan_large_file_blocks(
    raw: RawFolder, format_name: str, detect_grammar: Callable[[str], Grammar | None]
) -> DataFrame:
    """Plan the blocks for files larger than ``raw.split_bytes``.

    ``detect_grammar`` receives the beginning of a file and returns ``None`` to leave it unsplit.
    """
    large_files_df = raw.files(format_name).where(F.col("size_bytes") > raw.split_bytes)
    large_bytes = raw.bytes_in_large_files(format_name)
    location = raw.location
    range_bytes = raw.range_bytes

    def probe_range(
        file_name: str, encoding: str | None, offset: int
    ) -> Iterator[tuple]:
        byte_range = range(offset, offset + range_bytes)
        with location.open(file_name) as stream:
            for probe in _probe_byte_range(
                CodeUnitView(stream), byte_range, encoding, detect_grammar
            ):
                yield file_name, *probe

    spans_df = (
        flat_map(raw.ranges(large_files_df, large_bytes), probe_range, _PROBE_SCHEMA)
        .groupBy("file_name")
        .applyInArrow(_spans, from_arrow_schema(_BLOCK_SCHEMA))
    )
    return checkpoint(raw.deal(spans_df, large_bytes))


def read_block(
    location: Folder, file_name: str, encoding: str | None, span: dict | None
) -> Block:
    """Read and decode the block described by one row of ``plan_text_blocks``."""
    if span is None:
        return Block(
            "", encodings.decode(location.read(file_name), encoding), is_whole_file=True
        )

    def read_text(start: int, end: int) -> str:
        return location.read(file_name, start, end).decode(
            encodings.get_codec(encoding), "replace"
        )

    bom_length = encodings.get_bom_length(encoding)
    lead = read_text(bom_length, span["lead_end"]) if span["start"] > bom_length else ""
    return Block(
        lead,
        span["opener"] + read_text(span["start"], span["end"]),
        is_whole_file=False,
    )


def _probe_byte_range(
    file: CodeUnitView,
    byte_range: range,
    encoding_override: str | None,
    detect_grammar: Callable[[str], Grammar | None],
) -> Iterator[tuple]:
    """Yield a probe result for the lines that start in a byte range, if there are any."""
    start = file.line_start(byte_range.start, byte_range.stop)
    if start is None:
        return
    grammar = detect_grammar(file.of(file.head(), encoding_override))
    if grammar is None:
        yield start, None, [encoding_override], None, None, None
        return

    content = file.read(start, file.line_start(byte_range.stop, file.size) or file.size)
    code_units = file.of(content, encoding_override)
    record_pattern = re.compile(f"(?:{grammar.body}){grammar.terminator}")
    all_records_pattern = re.compile(
        f"(?:{record_pattern.pattern})*+(?:{grammar.body})"
    )
    openers = ("", *grammar.openers)
    has_opener_chars = any(character in code_units for character in "".join(openers))
    first_boundary, open_at_end = [], []
    for state, opener in enumerate(openers):
        text = opener + code_units
        first_match = (
            record_pattern.match(text) if has_opener_chars or not opener else None
        )
        first_boundary.append(
            first_match and start + (first_match.end() - len(opener)) * file.width
        )
        if has_opener_chars:
            match_end = all_records_pattern.match(text).end()
            state = max(
                i
                for i, token in enumerate(openers)
                if text.startswith(token, match_end)
            )
        open_at_end.append(state)
    candidate_encodings = encodings.get_candidate_encodings(
        content, file.marked or encoding_override
    )
    yield start, start + len(
        content
    ), candidate_encodings, openers, first_boundary, open_at_end


def _spans(probes: pa.Table) -> pa.Table:
    """Build a file's spans by tracking parser state across its probes (one small row per range)."""
    sorted_probes = probes.sort_by("start").to_pylist()
    first_probe = sorted_probes[0]
    last_probe = sorted_probes[-1]
    splits, forced_splits, state, last_split_offset = [], [], 0, first_probe["start"]
    for probe in sorted_probes if first_probe["openers"] else ():
        if (boundary := probe["first_boundary"][state]) is not None:
            forced_splits, last_split_offset = [], boundary
            splits += [(boundary, "")] if boundary < last_probe["end"] else []
        elif state and probe["start"] - last_split_offset > LONGEST_OPEN_BYTES:
            last_split_offset = probe["start"]
            forced_splits.append((last_split_offset, probe["openers"][state]))
        state = probe["open_at_end"][state]

    spans = [None]
    if splits:
        starts = [
            (first_probe["start"], ""),
            *splits,
            *(forced_splits if state else ()),
        ]
        spans = [
            {"start": start, "end": end, "lead_end": splits[0][0], "opener": opener}
            for (start, opener), (end, _) in pairwise(
                [*starts, (last_probe["end"], "")]
            )
        ]
    encoding = encodings.select_common_encoding(
        [probe["encodings"] for probe in sorted_probes]
    )
    return pa.table(
        [[first_probe["file_name"]] * len(spans), [encoding] * len(spans), spans],
        schema=_BLOCK_SCHEMA,
    )
