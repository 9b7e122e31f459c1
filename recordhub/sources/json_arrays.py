"""Split a large JSON array at element boundaries by tracking nesting depth.

Each byte range is probed in parallel for both initial states: outside a string and inside one.
A sequential pass over the results then resolves the actual depth of each range, which determines
whether its least nested comma separates two top-level array elements.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from recordhub.sources import encoding as encodings
from recordhub.sources.folder import RawFolder
from recordhub.sources.outline import CodeUnitView
from recordhub.sources.tasks import flat_map
from recordhub.storage import Folder

_PROBE_SCHEMA = (
    "file_name STRING, start BIGINT, encodings ARRAY<STRING>, n_quotes BIGINT, "
    "cases ARRAY<STRUCT<deeper: BIGINT, comma_depth: BIGINT, comma: BIGINT>>"
)
_PART_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "encoding": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_ESCAPE = re.compile(r"\\.", re.DOTALL)
_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b'"[]{},'))


def plan_array_parts(raw: RawFolder, files_df: DataFrame) -> DataFrame:
    """Return one (file_name, encoding, start, end) row per part.

    ``start`` and ``end`` are comma offsets, or null at the beginning and end of the file.
    """
    location = raw.location
    range_bytes = raw.range_bytes
    work_bytes = raw.bytes_in_large_files("json")

    def probe_range(
        file_name: str, encoding: str | None, offset: int
    ) -> Iterator[tuple]:
        # Align ranges to commas to avoid splitting a character or an escape sequence.
        with location.open(file_name) as stream:
            view = CodeUnitView(stream)
            start = (
                view.find(",", offset, offset + range_bytes) if offset else view.origin
            )
            if start is None:
                return
            content = view.read(
                start, view.find(",", offset + range_bytes, view.size) or view.size
            )
        candidate_encodings = encodings.get_candidate_encodings(
            content, view.marked or encoding
        )
        yield file_name, start, candidate_encodings, *_scan_quote_states(
            view.of(content, encoding), start, view.width
        )

    probes_df = flat_map(raw.ranges(files_df, work_bytes), probe_range, _PROBE_SCHEMA)
    parts_df = probes_df.groupBy("file_name").applyInArrow(
        _build_parts, from_arrow_schema(_PART_SCHEMA)
    )
    return raw.deal(parts_df, work_bytes)


def read_part_text(
    location: Folder, file_name: str, encoding: str, start: int | None, end: int | None
) -> str | None:
    """Read a ``plan_array_parts`` row as a standalone array; ``None`` if the file is unsplit."""
    if start is None and end is None:
        return None
    content = location.read(file_name, start or encodings.get_bom_length(encoding), end)
    text = content.decode(encodings.get_codec(encoding), "replace")
    return (text if start is None else "[" + text[1:]) + ("" if end is None else "]")


def _scan_quote_states(
    code_units: str, start: int, width: int
) -> tuple[int, list[tuple]]:
    characters = np.frombuffer(
        _ESCAPE.sub("__", code_units).encode("latin-1"), np.uint8
    )
    positions = np.flatnonzero(_IS_STRUCTURAL_BYTE[characters])
    tokens = characters[positions]
    is_quote = tokens == ord('"')
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int32) - np.isin(
        tokens, list(b"]}")
    )
    quote_parity = np.logical_xor.accumulate(is_quote)
    cases = []
    for outside_string in (~quote_parity, quote_parity):
        depths = np.cumsum(depth_deltas * outside_string)
        comma_indices = np.flatnonzero(outside_string & (tokens == ord(",")))
        min_depth_comma = (None, None)
        if len(comma_indices):
            comma_index = comma_indices[depths[comma_indices].argmin()]
            min_depth_comma = (
                int(depths[comma_index]),
                start + int(positions[comma_index]) * width,
            )
        cases.append((int(depth_deltas[outside_string].sum()), *min_depth_comma))
    return int(is_quote.sum()), cases


def _build_parts(probes: pa.Table) -> pa.Table:
    sorted_probes = probes.sort_by("start").to_pylist()
    split_offsets, depth, n_quotes = [], 0, 0
    for probe in sorted_probes:
        case = probe["cases"][n_quotes % 2]
        if case["comma"] is not None and depth + case["comma_depth"] == 1:
            split_offsets.append(case["comma"])
        depth = depth + case["deeper"]
        n_quotes = n_quotes + probe["n_quotes"]
    file_metadata = {
        "file_name": sorted_probes[0]["file_name"],
        "encoding": encodings.select_common_encoding(
            [probe["encodings"] for probe in sorted_probes]
        ),
    }
    parts = [
        file_metadata | {"start": start, "end": end}
        for start, end in pairwise([None, *split_offsets, None])
    ]
    return pa.Table.from_pylist(parts, _PART_SCHEMA)
