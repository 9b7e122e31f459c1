"""Locate ASCII syntax in a text file by byte offset, before its encoding is known."""

from __future__ import annotations

import io
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from recordhub.sources import encoding
from recordhub.storage import Folder

_HEAD_BYTES = 1 << 20
_SEARCH_BYTES = 1 << 16

# Maximum distance a document part may extend past its byte range to complete its last record.
_MAX_RECORD_BYTES = 64 << 20

# Double-byte character patterns for encodings whose trail byte can be mistaken for ASCII.
_DOUBLE_BYTE_PATTERNS = {
    "shift_jis": rb"[\x81-\x9f\xe0-\xfc].",
    "gbk": rb"[\x81-\xfe].",
    "big5": rb"[\x81-\xfe].",
}


@dataclass(frozen=True)
class ListDocument:
    """The layout of a document holding a single list of records, inferred from its beginning.

    The first record starts at character offset ``body_start``, and subsequent records start at
    occurrences of ``marker``. ``closing`` terminates the list.
    """

    body_start: int
    marker: str
    closing: str


class CodeUnitView:
    """A view of a text file that maps each code unit to one character, preserving ASCII."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.size = stream.seek(0, io.SEEK_END)
        self.marked = encoding.detect_from_bom(self.read(0, encoding.MAX_BOM_BYTES))
        self.origin = encoding.get_bom_length(self.marked)
        self._unit = np.dtype(
            {"utf-16-le": "<u2", "utf-16-be": ">u2"}.get(self.marked, "u1")
        )
        self.width = self._unit.itemsize

    def read(self, start: int, end: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(end - start)

    def of(self, content: bytes, encoding_override: str | None = None) -> str:
        if not self.marked and encoding_override in _DOUBLE_BYTE_PATTERNS:
            content = re.sub(
                _DOUBLE_BYTE_PATTERNS[encoding_override], b"\xff\xff", content
            )
        code_units = np.frombuffer(content, self._unit, len(content) // self.width)
        return np.minimum(code_units, 0xFF).astype("u1").tobytes().decode("latin-1")

    def head(self) -> bytes:
        return self.read(self.origin, min(self.size, _HEAD_BYTES))

    def find(self, marker: str, start: int, end: int) -> int | None:
        """Return the byte offset of the first ``marker`` starting in [start, end), or ``None``."""
        for chunk_start in range(start, min(end, self.size), _SEARCH_BYTES):
            chunk_end = (
                min(chunk_start + _SEARCH_BYTES, end) + (len(marker) - 1) * self.width
            )
            if (
                match_index := self.of(self.read(chunk_start, chunk_end)).find(marker)
            ) >= 0:
                return chunk_start + match_index * self.width
        return None

    def line_start(self, start: int, end: int) -> int | None:
        """Return the byte offset of the first line starting in [start, end), or ``None``."""
        if start <= self.origin:
            return self.origin if self.origin < end else None
        line_end = self.find("\n", start - self.width, min(end, self.size) - self.width)
        return None if line_end is None else line_end + self.width

    def document_part(
        self, infer_layout: Callable[[str], ListDocument], byte_range: range
    ) -> bytes | None:
        """Return the records starting in a byte range as a standalone document, or ``None``.

        A marker can also be nested in a record or appear inside a string or comment. A part that
        ends there fails to parse, so if all parts parse, every split is on a record boundary.
        """
        layout = infer_layout(self.of(self.head()))
        body_offset = self.origin + layout.body_start * self.width
        start = body_offset
        if body_offset not in byte_range:
            start = self.find(
                layout.marker, max(byte_range.start, body_offset), byte_range.stop
            )
            if start is None:
                return None

        search_limit = byte_range.stop + _MAX_RECORD_BYTES
        end = self.find(layout.marker, byte_range.stop, search_limit)
        if end is None and (start == body_offset or search_limit < self.size):
            raise ValueError("the document cannot be cut between records")
        closing = np.array(
            list(map(ord, "" if end is None else layout.closing)), self._unit
        )
        return (
            self.read(0, body_offset)
            + self.read(start, end or self.size)
            + closing.tobytes()
        )


def byte_cuts(location: Folder, file_name: str, split_bytes: int) -> range:
    with location.open(file_name) as stream:
        return range(0, CodeUnitView(stream).size + split_bytes, split_bytes)
