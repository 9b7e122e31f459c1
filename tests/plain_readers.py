"""Slow, single-machine, character-by-character reference readers for verifying the Spark jobs.

They share no code with the library.
"""

import hashlib
import io
import json
import re
import zipfile
from dataclasses import dataclass, field
from datetime import date, timedelta
from decimal import Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow as pa
import pyarrow.parquet as pq

WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
PERSON_COLUMNS = ("name", "first_name", "last_name", "email", "phone", "dob")
ALIASES_BY_TARGET = {
    "first_name": ["fname"],
    "last_name": ["lname"],
    "name": ["full_name"],
    "email": ["email_address", "e_mail"],
    "phone": ["phone_number", "mobile"],
    "dob": ["date_of_birth", "birth_date"],
}


@dataclass
class ParsedFile:
    """Parse result: ``records`` holds (section, headers, cells), ``corrupt`` (reason, raw_text)."""

    name: str
    content: bytes
    format: str | None = None
    status: str = "accepted"
    header: list | None = None
    records: list = field(default_factory=list)
    corrupt: list = field(default_factory=list)

    @property
    def text(self):
        return decode(self.content)[1]

    def column_names(self, headers):
        """Return the resolved names for ``headers`` and the set of all columns in the file."""
        header_rows = {tuple(headers) for _, headers, _ in self.records} | {
            tuple(self.header or ())
        }
        names = normalize(headers)
        if self.format in ("json", "xml"):
            all_headers = sorted(
                {header for headers in header_rows for header in headers}
            )
            header_rows, name_by_header = [all_headers], dict(
                zip(all_headers, normalize(all_headers))
            )
            names = [name_by_header.get(header) for header in headers]
        columns = {name for headers in header_rows for name in normalize(headers)}
        renames = {
            next((alias for alias in aliases if alias in columns), target): target
            for target, aliases in ALIASES_BY_TARGET.items()
            if target not in columns
        }
        return [renames.get(n, n) for n in names], {renames.get(n, n) for n in columns}

    def named(self, records=None):
        """Yield each record as a dict, filling missing columns with empty strings."""
        resolved = {}
        for _, headers, cells in self.records if records is None else records:
            if tuple(headers) not in resolved:
                resolved[tuple(headers)] = self.column_names(headers)
            names, columns = resolved[tuple(headers)]
            yield dict.fromkeys(columns, "") | dict(zip(names, cells))

    def keyed(self, records=None):
        for row in self.named(records):
            row |= {
                name: row[name].lower().strip(" ")
                for name in PERSON_COLUMNS[:5]
                if name in row
            }
            key_parts = [
                row[name] for name in ("name", "email", "phone", "dob") if name in row
            ]
            yield row | {"canonical_key": sha256("||".join(key_parts or ["no_key"]))}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def clean_text(text):
    return " ".join(
        "".join(c for c in text if c in "\t\n\r" or c >= " " and c != "\x7f").split()
    )


def normalize(headers):
    words = [
        "".join(c if c.isalnum() else " " for c in h.lower()).split() for h in headers
    ]
    names = ["_".join(parts) or f"col_{index}" for index, parts in enumerate(words)]
    occurrences = [names[: index + 1].count(name) for index, name in enumerate(names)]
    return [
        name if count == 1 else f"{name}_{count}"
        for name, count in zip(names, occurrences)
    ]


def decode(content):
    if content.startswith(b"\xef\xbb\xbf"):
        return "utf-8-sig", content[3:].decode("utf-8", "replace")
    if content[:2] in (b"\xff\xfe", b"\xfe\xff"):
        encoding = "utf-16-le" if content[0] == 0xFF else "utf-16-be"
        return encoding, content.decode("utf-16", "replace")
    if content.decode("utf-8", "ignore").encode() == content:
        return "utf-8", content.decode()
    encoding = (
        "latin-1" if set(content) & {0x81, 0x8D, 0x8F, 0x90, 0x9D} else "windows-1252"
    )
    return encoding, content.decode(encoding)


def lines(text):
    return text.replace("\r\n", "\n").split("\n")


def compact_json(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def read(name, content):
    readers = {
        (".csv",): ("csv", _read_csv),
        (".json", ".jsonl"): ("json", _read_json),
        (".parquet",): ("parquet", _read_parquet),
        (".xml",): ("xml", _read_xml),
        (".xlsx", ".xls"): ("excel", _read_workbook),
        (".sql", ".dump"): ("sql", _read_dump),
    }
    for extensions, (format_name, reader) in readers.items():
        if name.lower().endswith(extensions):
            file = ParsedFile(name, content, format_name)
            file.status = reader(file) or "accepted"
            return file
    return ParsedFile(name, content, status="unsupported")


def _parse_csv_rows(text, delimiters):
    """Yield (cells, delimiters seen, raw text) per row; cells is ``None`` for an unclosed quote."""
    pos = 0
    while pos < len(text):
        start = pos
        cells = [""]
        seen_delimiters = ""
        in_quotes = False
        at_cell_start = True
        while pos < len(text) and (
            in_quotes or not text.startswith(("\n", "\r\n"), pos)
        ):
            c, pos = text[pos], pos + 1
            if in_quotes and text.startswith('""', pos - 1):
                cells[-1], pos = cells[-1] + c, pos + 1
            elif c == '"' and (in_quotes or at_cell_start):
                in_quotes = not in_quotes
            elif c in delimiters and not in_quotes:
                cells = [*cells, ""]
                seen_delimiters = seen_delimiters + c
            else:
                cells[-1] += c
            at_cell_start = c in delimiters and not in_quotes
        raw = re.sub(r"\r?\n\Z", "", text[start:pos]) if in_quotes else text[start:pos]
        yield None if in_quotes else cells, seen_delimiters, raw
        pos += 2 if text.startswith("\r\n", pos) else 1


def _read_csv(file):
    first_line = file.text.split("\n")[0]
    if not set(first_line) & set(",;\t"):
        return "corrupt_csv"
    seen_delimiters = next(_parse_csv_rows(first_line, ",;\t"))[1]
    delimiter = sorted(",;\t", key=lambda candidate: -seen_delimiters.count(candidate))[
        0
    ]
    for row_index, (cells, _, raw) in enumerate(_parse_csv_rows(file.text, delimiter)):
        if cells is None:
            file.corrupt.append(("unclosed_quote", raw))
        elif row_index == 0:
            file.header = cells
        elif len(cells) > len(file.header):
            file.corrupt.append(("too_many_cells", raw))
        elif raw:
            padding = [""] * (len(file.header) - len(cells))
            file.records.append((delimiter, file.header, cells + padding))


def parse_json(text):
    """Return ``[value]`` with numbers wrapped in private-use characters, or ``[]`` if invalid."""
    tag_number = "\ue000{}\ue001".format
    try:
        return [
            json.loads(
                text, parse_int=tag_number, parse_float=tag_number, parse_constant=int
            )
        ]
    except ValueError:
        return []


def json_records(value):
    def flatten(item, name, fields):
        if isinstance(item, list) and item and isinstance(item[0], dict):
            item = item[0]
        if isinstance(item, dict):
            for key, member in item.items():
                flatten(member, key if name is None else f"{name}_{key}", fields)
        else:
            text = item if isinstance(item, str) else compact_json(item)
            fields[name] = (
                "" if item in (None, []) else re.sub('"?\ue000|\ue001"?', "", text)
            )
        return fields

    items = value if isinstance(value, list) else [value]
    if any(not isinstance(item, dict) for item in items):
        return None
    flat = [sorted(flatten(item, None, {}).items()) for item in items]
    return [
        (None, [name for name, _ in fields], [cell for _, cell in fields])
        for fields in flat
    ]


def _read_json(file):
    text = file.text
    first_line = text.split("\n")[0].strip()
    if first_line and first_line[0] not in "{[":
        return "corrupt_json"
    single_document = [re.sub(r"\r?\n\Z", "", text)]
    for document in (
        single_document if parse_json(text) else filter(str.strip, lines(text))
    ):
        if not (parsed := parse_json(document)):
            file.corrupt.append(("malformed_json", document))
        elif (records := json_records(*parsed)) is None:
            file.corrupt.append(("not_a_record", document))
        else:
            file.records += records


def _read_parquet(file):
    def flatten(name, dtype, value):
        if pa.types.is_list(dtype) and pa.types.is_struct(dtype.value_type):
            dtype, value = dtype.value_type, (value or [None])[0]
        if pa.types.is_struct(dtype):
            members = (
                (f"{name}_{f.name}", f.type, (value or {}).get(f.name)) for f in dtype
            )
            return [pair for member in members for pair in flatten(*member)]
        if value in (None, []) or value != value:
            return [(name, "")]
        if isinstance(value, float):
            digits = format(Decimal(repr(value)), "f")
            return [(name, digits if "." in digits else digits + ".0")]
        return [
            (
                name,
                compact_json(value) if isinstance(value, (bool, list)) else str(value),
            )
        ]

    try:
        table = pq.read_table(io.BytesIO(file.content))
    except (pa.ArrowException, OSError):
        return "unreadable"
    for row in table.to_pylist():
        pairs = [
            pair for f in table.schema for pair in flatten(f.name, f.type, row[f.name])
        ]
        file.records.append((None, *map(list, zip(*pairs))))


def _children(node):
    return [child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE]


def _leading_text(node):
    text = ""
    for child in node.childNodes:
        if child.nodeType == child.ELEMENT_NODE:
            break
        if child.nodeType in (child.TEXT_NODE, child.CDATA_SECTION_NODE):
            text += child.data
    return text


def _read_xml(file):
    try:
        root = minidom.parseString(file.content).documentElement
    except ExpatError:
        return "corrupt_xml"
    children = _children(root)
    is_flat = len({c.tagName for c in children if not _children(c)}) == len(children)
    for element in [root] if is_flat else children:
        fields = {}
        for node in [element, *element.getElementsByTagName("*")]:
            if text := _leading_text(node).strip(WHITE_SPACE):
                fields.setdefault(node.localName, []).append(text)
        cells = [
            v[0] if len(v) == 1 else compact_json(v) for _, v in sorted(fields.items())
        ]
        if fields:
            file.records.append((None, sorted(fields), cells))


def _read_workbook(file):
    try:
        archive = zipfile.ZipFile(io.BytesIO(file.content))
    except zipfile.BadZipFile:
        return "unreadable"

    def read_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_tag_text(node, tag):
        return "".join(map(_leading_text, node.getElementsByTagName(tag)))

    shared_strings = [
        get_tag_text(item, "t") for item in read_elements("sharedStrings.xml", "si")
    ]
    format_ids = [
        xf.getAttribute("numFmtId")
        for xf in _children(read_elements("styles.xml", "cellXfs")[0])
    ]

    def format_cell(cell):
        cell_type = cell.getAttribute("t")
        value = get_tag_text(cell, "v")
        if cell_type in ("s", "b"):
            return (shared_strings if cell_type == "s" else ["false", "true"])[
                int(value)
            ]
        if cell_type or not value:
            return value or get_tag_text(cell, "t")
        if format_ids[int(cell.getAttribute("s") or 0)] == "14":
            return str(date(1899, 12, 30) + timedelta(int(value) + (int(value) < 60)))
        return format(Decimal(repr(float(value))).normalize(), "f")

    for sheet_number, sheet in enumerate(read_elements("workbook.xml", "sheet"), 1):
        rows = [
            {
                ord(cell.getAttribute("r")[0]) - ord("A"): format_cell(cell)
                for cell in _children(row)
            }
            for row in read_elements(f"worksheets/sheet{sheet_number}.xml", "row")
        ]
        for row in rows[1:]:
            headers, cells = (
                [r.get(n, "") for n in range(max(rows[0]) + 1)] for r in (rows[0], row)
            )
            if any(row.values()):
                file.records.append((sheet.getAttribute("name"), headers, cells))


def _tokenize_sql(text):
    """Yield (kind, value, start, end) tokens; kind is a quote, a punctuation mark or ``word``."""
    pos = 0
    while pos < len(text):
        start, c, pos = pos, text[pos], pos + 1
        if text.startswith(("--", "/*"), start):
            terminator = "\n" if c == "-" else "*/"
            pos = (text + terminator).index(terminator, start + 2) + len(terminator)
        elif c in "'\"`":
            value = ""
            while pos < len(text) and (text[pos] != c or text.startswith(c + c, pos)):
                escaped = text[pos] == "\\" and c != "`"
                pos += 2 if escaped or text[pos] == c else 1
                char = text[pos - 1 : pos]
                value += (
                    {"n": "\n", "r": "\r", "t": "\t"}.get(char, char)
                    if escaped
                    else char
                )
            pos += 1
            yield c, value, start, pos
        elif c in "(),;.":
            yield c, c, start, pos
        elif not c.isspace():
            while (c.isalnum() or c == "_") and re.match(r"\w", text[pos : pos + 1]):
                pos += 1
            yield "word", text[start:pos], start, pos


def _parse_sql_lists(tokens, text):
    """Yield the values of each top-level parenthesized list."""
    depth, items = 0, []
    for token in tokens:
        depth -= token[0] == ")"
        if depth == 0 and token[0] == "(":
            items = [[]]
        elif depth == 0 and token[0] == ")":
            yield [_parse_sql_value(item, text) for item in items]
        elif depth == 1 and token[0] == ",":
            items.append([])
        elif depth > 0:
            items[-1].append(token)
        depth += token[0] == "("


def _parse_sql_value(tokens, text):
    if len(tokens) == 1 and tokens[0][0] in "'\"`":
        return tokens[0][1]
    raw = text[tokens[0][2] : tokens[-1][3]] if tokens else ""
    return "" if raw.upper() == "NULL" else raw


def _read_dump(file):
    text, statements = file.text, [[]]
    for token in _tokenize_sql(text):
        statements[-1].append(token)
        if token[0] == ";":
            statements.append([])
    for tokens in statements:
        words = [
            value.upper() if kind == "word" else kind for kind, value, _, _ in tokens
        ]
        if words[:2] != ["INSERT", "INTO"]:
            continue
        raw = text[tokens[0][2] : tokens[-1][3] if words[-1] == ";" else None]
        if ")" not in words[: [*words, "VALUES"].index("VALUES")]:
            file.corrupt.append(("no_column_list", raw))
        elif words[-1] != ";":
            file.corrupt.append(("unfinished_statement", raw))
        else:
            headers, *tuples = _parse_sql_lists(tokens, text)
            for values in tuples:
                padded = (values + [""] * len(headers))[: len(headers)]
                cells = [value[:10_000].strip(WHITE_SPACE) for value in padded]
                file.records.append((tokens[words.index("(") - 1][1], headers, cells))
