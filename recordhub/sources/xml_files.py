"""Read XML files without a known row tag, which Spark's XML data source requires."""

from __future__ import annotations

import io
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from xml.etree.ElementTree import Element, iterparse

from pyspark.sql import DataFrame

from recordhub.sources import units
from recordhub.sources.folder import RawFolder
from recordhub.sources.outline import ListDocument, CodeUnitView, byte_cuts
from recordhub.sources.parts import SplittableFormat
from recordhub.storage import Folder

REJECT_REASON = "corrupt_xml"

_DECLARED_ENCODING = re.compile(rb"""<\?xml\s[^>]*encoding\s*=\s*["']([\w.-]+)""")
_TAG = re.compile(
    r"<!--.*?-->|<!\[CDATA\[.*?]]>|(?P<end></)"
    r"""|(?P<start><(?P<name>[^\s!?/>]+))(?:[^>"']|"[^"]*"|'[^']*')*+>""",
    re.DOTALL | re.ASCII,
)


def read_units(raw_folder: RawFolder) -> DataFrame:
    """Read units from all XML files. Large files are split on their most frequent record tag."""
    return SplittableFormat("xml", REJECT_REASON, read_records, byte_cuts).read_units(
        raw_folder
    )


def read_records(
    location: Folder, file_name: str, part: range | None = None
) -> Iterator[tuple]:
    """Yield records with one field per tag that has text. Repeated tags become a JSON array."""
    with location.open(file_name) as stream:
        if part is not None:
            content = CodeUnitView(stream).document_part(_detect_list_document, part)
            if content is None:
                return
            stream = io.BufferedReader(io.BytesIO(content))
        encoding_match = _DECLARED_ENCODING.match(stream.peek())
        source = (
            io.TextIOWrapper(stream, encoding_match[1].decode(), newline="")
            if encoding_match
            else stream
        )
        for element in _iter_record_elements(source, may_be_flat=part is None):
            values_by_tag = defaultdict(list)
            for node in element.iter():
                if text := (node.text or "").strip():
                    values_by_tag[local_name(node)].append(text)
            if values_by_tag:
                fields = {
                    tag: units.to_compact_json(v) if v[1:] else v[0]
                    for tag, v in values_by_tag.items()
                }
                yield units.build_record_from_fields(file_name, fields)


def local_name(element: Element) -> str:
    """Return an element's tag without its namespace."""
    return element.tag.rpartition("}")[2]


def _detect_list_document(head: str) -> ListDocument:
    outer_tags, depth = [], 0
    for tag in _TAG.finditer(head):
        if tag["start"] and depth < 2:
            outer_tags.append(tag)
        depth += bool(tag["start"] and not tag[0].endswith("/>")) - bool(tag["end"])
    root, *record_tags = outer_tags
    prefix_counts = Counter(
        head[tag.start() : tag.end("start") + 1] for tag in record_tags
    )
    return ListDocument(
        record_tags[0].start(), prefix_counts.most_common(1)[0][0], f"</{root['name']}>"
    )


def _iter_record_elements(source: io.IOBase, may_be_flat: bool) -> Iterator[Element]:
    """Yield the root's children, or the root itself if ``may_be_flat`` and the document is flat.

    A document is flat if the root's children are all leaves with distinct tags. The input is
    streamed, and each child is released from memory after it is yielded.
    """
    events = iterparse(source, events=("start", "end"))
    _, root = next(events)
    depth, leaves = 0, {} if may_be_flat else None
    for event, element in events:
        depth += 1 if event == "start" else -1
        if depth != 0:
            continue
        if leaves is not None and len(element) == 0 and element.tag not in leaves:
            leaves[element.tag] = element
            continue
        yield from (leaves or {}).values()
        yield element
        leaves = None
        root.clear()
    if leaves is not None:
        yield root
