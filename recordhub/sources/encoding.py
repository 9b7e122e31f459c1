"""Detect a file's encoding from its byte order mark (BOM), or use the first valid fallback."""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from recordhub.storage import Folder

BOMS = {
    "utf-8-sig": codecs.BOM_UTF8,
    "utf-16-le": codecs.BOM_UTF16_LE,
    "utf-16-be": codecs.BOM_UTF16_BE,
}
MAX_BOM_BYTES = 3

# Encodings to try for files without a BOM, in order of preference. The last decodes any bytes.
FALLBACK_ENCODINGS = ("utf-8", "windows-1252", "latin-1")

_CHUNK_BYTES = 1 << 20


def detect_from_bom(head: bytes) -> str | None:
    """Return the encoding indicated by the BOM, or ``None`` if there is no BOM."""
    return next((name for name, bom in BOMS.items() if head.startswith(bom)), None)


def get_bom_length(encoding: str | None) -> int:
    return len(BOMS.get(encoding, b""))


def get_codec(encoding: str) -> str:
    """Return the Python codec for the bytes after the BOM."""
    return encoding.removesuffix("-sig")


def fits(chunks: Iterable[bytes], encoding: str) -> bool:
    try:
        for _ in codecs.iterdecode(chunks, encoding):
            pass
    except UnicodeDecodeError:
        return False
    return True


def detect_from_content(content: bytes) -> str:
    return next(name for name in FALLBACK_ENCODINGS if fits([content], name))


def get_candidate_encodings(content: bytes, known_encoding: str | None) -> list[str]:
    """Return the encodings that can decode this part of a file, or only the known one if set."""
    if known_encoding:
        return [known_encoding]
    return [
        name
        for name in FALLBACK_ENCODINGS
        if content.isascii() or fits([content], name)
    ]


def select_common_encoding(candidates_by_part: Sequence[Sequence[str]]) -> str:
    return next(
        e
        for e in candidates_by_part[0]
        if all(e in part for part in candidates_by_part)
    )


def decode(content: bytes, encoding_override: str | None = None) -> str:
    """Decode a whole file, stripping its BOM and replacing invalid bytes with U+FFFD."""
    encoding = (
        detect_from_bom(content) or encoding_override or detect_from_content(content)
    )
    return content[get_bom_length(encoding) :].decode(get_codec(encoding), "replace")


@dataclass(frozen=True)
class TextFile:
    """A text file of any size, streamed in 1 MiB chunks."""

    location: Folder
    name: str

    def marked(self) -> str | None:
        return detect_from_bom(self.location.read(self.name, 0, MAX_BOM_BYTES))

    def fits(self, encoding: str) -> bool:
        return fits(self._chunks(), encoding)

    def detect(self) -> str:
        return self.marked() or next(filter(self.fits, FALLBACK_ENCODINGS))

    def texts(self, encoding: str) -> Iterator[str]:
        return codecs.iterdecode(
            self._chunks(get_bom_length(encoding)), get_codec(encoding), "replace"
        )

    def first_line(self, encoding: str | None = None) -> str:
        """Return the first line. Full-file encoding detection is only needed if it is non-ASCII."""
        known_encoding = encoding or self.marked()
        line = ""
        for text in self.texts(known_encoding or FALLBACK_ENCODINGS[-1]):
            fragment, line_end, _ = text.partition("\n")
            line += fragment
            if line_end:
                break
        return (
            line if known_encoding or line.isascii() else self.first_line(self.detect())
        )

    def _chunks(self, start: int = 0) -> Iterator[bytes]:
        with self.location.open(self.name) as stream:
            stream.seek(start)
            yield from iter(lambda: stream.read(_CHUNK_BYTES), b"")
