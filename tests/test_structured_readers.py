"""Tests for the Parquet, XML and workbook readers and folder access. All data is synthetic."""

import io
import random
import zipfile
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recordhub.sources import folder, parquet_files, units, workbooks, xml_files
from recordhub.sources.folder import RawFolder, unpack_files
from recordhub.storage import Folder, StorageError
from tests import plain_readers
from tests.support import (
    assert_rows,
    bag,
    to_dicts,
    create_drop_folder,
    create_df,
    measure_peak_memory,
)


def parquet_bytes(columns, **options):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, **options)
    return buffer.getvalue()


def encode_xml_with_declaration(encoding, body):
    return f'<?xml version="1.0" encoding="{encoding}"?>{body}'.encode(encoding)


def workbook_bytes(sheets, properties=""):
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    targets = [("worksheet", f"/xl/tabs/{i}.xml") for i in range(len(sheets))]
    targets += [("sharedStrings", "texts.xml"), ("styles", "styles.xml")]
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="r{i}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(targets)
    )
    parts = {
        "workbook.xml": f'<workbook {xmlns} xmlns:r="{rels_ns}">{properties}'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "texts.xml": f"<sst {xmlns}><si><t>name</t></si>"
        "<si><r><t> An</t></r><r><t>n_x000D_</t></r><rPh><t>sound</t></rPh></si></sst>",
        "styles.xml": f"<styleSheet {xmlns}><numFmts>"
        '<numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs>'
        '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>'
        "</cellXfs></styleSheet>",
    }
    for i, rows in enumerate(sheets.values()):
        body = "".join(f"<row>{row}</row>" for row in rows)
        parts[f"tabs/{i}.xml"] = (
            f"<worksheet {xmlns}><sheetData>{body}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def test_manifest_lists_every_file_by_exact_name(spark, tmp_path):
    formats = {
        "A b.CSV": "csv",
        "_hidden.jsonl": "json",
        ".xml": "xml",
        "12:00 [50%20]*.dump": "sql",
        "größe.XlS": "excel",
        "a.csv.gz": None,
        "csv": None,
    }
    archive = [(name, b"x" * size) for size, name in enumerate(formats)]
    unpack_files(
        create_df(spark, archive, "file_name STRING, content BINARY"),
        f"file:{tmp_path}",
    )
    (tmp_path / "nested.csv").mkdir()
    expected = [(name, formats[name], len(content)) for name, content in archive]
    assert_rows(RawFolder.list(spark, str(tmp_path)).manifest, expected)


def test_file_listing_uses_bounded_memory(spark, tmp_path, monkeypatch):
    for i in range(5_000):
        (tmp_path / f"{i}.csv").write_bytes(b"x")
    monkeypatch.setattr(folder, "flat_map", lambda df, produce, schema: produce)
    monkeypatch.setattr(folder, "checkpoint", lambda produce: produce)
    iter_files = folder.list_files(spark, Folder.at(spark, str(tmp_path)))
    totals = []
    assert (
        measure_peak_memory(
            lambda: totals.append(sum(size for _, size in iter_files()))
        )
        < 50_000
    )
    assert totals == [5_000]


@pytest.mark.parametrize("name", ["../escape.csv", "a/b.csv", "..", ""])
def test_write_rejects_path_traversal_and_invalid_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        Folder.at(spark, str(tmp_path)).write(name, [b""])


def test_interrupted_write_is_not_listed(spark, tmp_path):
    def interrupted_chunks():
        yield b"half"
        raise InterruptedError

    location = Folder.at(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        location.write("a.csv", interrupted_chunks())
    location.write("a.csv", [b"the whole"])
    assert location.sizes() == {"a.csv": 9}


def test_storage_error_is_not_treated_as_corrupt_file(spark, tmp_path):
    location = Folder.at(spark, str(tmp_path))
    with pytest.raises(StorageError):
        list(
            units.all_or_nothing(
                "gone", lambda: xml_files.read_records(location, "gone"), "bad"
            )
        )


@pytest.mark.parametrize("buffered", [1, 2, 10])
def test_file_read_is_all_or_nothing(buffered):
    records = [units.record("f", ["n"], [cell]) for cell in ("first", "second")]

    def read_then_fail():
        yield from records
        raise ValueError("cut off")

    assert (
        list(units.all_or_nothing("f", lambda: iter(records), "bad", buffered))
        == records
    )
    failed_read = units.all_or_nothing("f", read_then_fail, "bad", buffered)
    assert list(failed_read) == [units.skipped("f", "bad", "ValueError: cut off")]


def test_parquet_values_are_converted_to_strings(spark, tmp_path):
    columns = {
        "f": [1e21, 1e-7, float("nan")],
        "f32": pa.array([0.1, 2.0, None], pa.float32()),
        "n": [2**62, None, -1],
        "ok": [True, False, None],
        "day": [date(2001, 2, 3), None, None],
        "at": pa.array([datetime(2001, 2, 3, 4, 5, 6), None, None], pa.timestamp("ms")),
        "price": [Decimal("0.00000010"), None, None],
        "blob": [b"\xff", None, b""],
        "tier": pa.array(["gold", None, "gold"]).dictionary_encode(),
        "tags": [["é", None], [], None],
        "home": [{"geo": {"zone": 1}}, {"geo": None}, None],
        "jobs": [[], [{"at": "x"}, {"at": "y"}], [None, {"at": "z"}]],
        "prefs": pa.array([[("a", 1)], [], None], pa.map_(pa.string(), pa.int64())),
    }
    raw_folder = create_drop_folder(
        spark, tmp_path, {"a.parquet": parquet_bytes(columns)}
    )
    records = to_dicts(units.records(parquet_files.read_units(raw_folder)))
    assert dict(
        zip(records[0]["headers"], zip(*(record["cells"] for record in records)))
    ) == {
        "f": ("1000000000000000000000.0", "0.0000001", ""),
        "f32": ("0.1", "2.0", ""),
        "n": (str(2**62), "", "-1"),
        "ok": ("true", "false", ""),
        "day": ("2001-02-03", "", ""),
        "at": ("2001-02-03 04:05:06.000", "", ""),
        "price": ("0.00000010", "", ""),
        "blob": ("/w==", "", ""),
        "tier": ("gold", "", "gold"),
        "tags": ('["é",null]', "", ""),
        "home_geo_zone": ("1", "", ""),
        "jobs_at": ("", "x", ""),
        "prefs": ('{"a":1}', "", ""),
    }


@pytest.mark.parametrize("split_bytes", [1 << 20, 500])
def test_corrupt_row_group_skips_entire_parquet_file(spark, tmp_path, split_bytes):
    valid_bytes = parquet_bytes({"n": range(1_000)}, row_group_size=100)
    offset = (
        pq.read_metadata(io.BytesIO(valid_bytes))
        .row_group(7)
        .column(0)
        .data_page_offset
    )
    contents = {
        "sound.parquet": valid_bytes,
        "damaged.parquet": valid_bytes[:offset]
        + b"\xff" * 20
        + valid_bytes[offset + 20 :],
        "cut.parquet": valid_bytes[:-100],
        "empty.parquet": b"",
    }
    parsed_df = parquet_files.read_units(
        create_drop_folder(spark, tmp_path, contents, split_bytes)
    )
    expected = [("sound.parquet", [str(i)]) for i in range(1_000)]
    assert_rows(units.records(parsed_df).select("file_name", "cells"), expected)
    skipped = [(name, "unreadable") for name in list(contents)[1:]]
    assert_rows(units.skipped_files(parsed_df).drop("explanation"), skipped)


@pytest.mark.parametrize("split_bytes", [1 << 20, 30])
def test_xml_record_tags_are_inferred(spark, tmp_path, split_bytes):
    contents = {
        "list.xml": '<r xmlns="urn:x"><title>T</title><a id="1">own<n> A &amp;<!-- c --> B </n>'
        "<d><t>é</t><t><![CDATA[<2>]]></t></d>tail</a><a/></r>",
        "flat.xml": "<r>top<n>A</n><e>a@x</e></r>",
        "repeated.xml": "<r>" + "<n>A</n>" * 5_000 + "</r>",
        "sjis.xml": encode_xml_with_declaration("Shift_JIS", "<r><n>山田</n></r>"),
        "wide.xml": encode_xml_with_declaration("UTF-16", "<r><n>Zoë</n></r>"),
        "cut.xml": "<r><a><n>A</n></a><a>",
        "external.xml": '<!DOCTYPE r [<!ENTITY x SYSTEM "file:///etc/hostname">]><r><n>&x;</n></r>',
        "empty.xml": "",
    }
    parsed_df = xml_files.read_units(
        create_drop_folder(spark, tmp_path, contents, split_bytes)
    )
    assert bag(units.records(parsed_df).drop("section")) == {
        ("list.xml", ("title",), ("T",)): 1,
        ("list.xml", ("a", "n", "t"), ("own", "A & B", '["é","<2>"]')): 1,
        ("flat.xml", ("e", "n", "r"), ("a@x", "A", "top")): 1,
        ("repeated.xml", ("n",), ("A",)): 5_000,
        ("sjis.xml", ("n",), ("山田",)): 1,
        ("wide.xml", ("n",), ("Zoë",)): 1,
    }
    skipped = [
        (name, "corrupt_xml") for name in ("cut.xml", "external.xml", "empty.xml")
    ]
    assert_rows(units.skipped_files(parsed_df).drop("explanation"), skipped)


@pytest.mark.parametrize("split_bytes", [2, 50])
def test_random_xml_matches_reference_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    simple_cases = ["<p><n>é</n></p>", "<p>1</p>\n", "<q>2</q>", '<p id="3"/>']
    edge_cases = [
        "<p><p>inner</p></p>",
        "<!-- <p> -->",
        "<p><![CDATA[<p>]]></p>",
        "<p>",
    ]
    contents = {}
    for i in range(150):
        children = rng.choices(simple_cases * 8 + edge_cases, k=rng.choice([1, 2, 9]))
        body = f"<!-- <x> --><r>{''.join(children)}</r>"
        contents[f"{i}.xml"] = encode_xml_with_declaration(
            rng.choice(["UTF-8", "UTF-16", "ISO-8859-1"]), body
        )
    expected = [plain_readers.read(name, content) for name, content in contents.items()]
    parsed_df = xml_files.read_units(
        create_drop_folder(spark, tmp_path, contents, split_bytes)
    )
    assert_rows(
        units.records(parsed_df),
        [(f.name, *row) for f in expected for row in f.records],
    )
    skipped = [(f.name, f.status) for f in expected if f.status != "accepted"]
    assert_rows(units.skipped_files(parsed_df).drop("explanation"), skipped)


def test_large_xml_file_is_split_across_partitions(spark, tmp_path):
    records_xml = "".join(
        f"<p><id>{n}</id><text>{'é' * 600}</text></p>" for n in range(9_000)
    )
    raw_folder = create_drop_folder(
        spark, tmp_path, {"big.xml": f"<r>{records_xml}</r>"}, split_bytes=100_000
    )
    records_df = units.records(xml_files.read_units(raw_folder))
    assert_rows(records_df.selectExpr("int(cells[0])"), zip(range(9_000)))
    assert max(bag(records_df.selectExpr("spark_partition_id()")).values()) < 3_000


@pytest.mark.parametrize("split_bytes", [1 << 20, 30])
def test_workbook_cells_are_aligned_by_column_and_converted_to_strings(
    spark, tmp_path, split_bytes
):
    header_cell = '<c t="s"><v>0</v></c>'
    data_cell = '<c t="s"><v>1</v></c>'
    expected_by_cell = {
        "<c><v>12.0</v></c>": "12",
        "<c><v>1.1000000000000001</v></c>": "1.1",
        "<c><v>1.1E-5</v></c>": "0.000011",
        '<c t="b"><v>0</v></c>': "false",
        '<c s="1"><v>1</v></c>': "1900-01-01",
        '<c s="2"><v>36526.75</v></c>': "2000-01-01",
        '<c s="3"><v>14</v></c>': "14",
        '<c s="1"><v>5551234567</v></c>': "5551234567",
        '<c t="str"><f>A1</f><v>result</v></c>': "result",
    }
    sheets = {
        "sparse": [
            header_cell + '<c r="C1" t="inlineStr"><is><t>third</t></is></c>',
            data_cell + '<c r="AA2"><v>9</v></c>',
            '<c r="B3" s="1"/>',
            '<c r="C4"><v>3</v></c>',
        ],
        "values": [header_cell, *expected_by_cell],
        "blank": [],
    }
    date1904_xml = '<workbookPr date1904="1"/>'
    contents = {
        "a.xlsx": workbook_bytes(sheets),
        "renamed.xls": workbook_bytes(
            {"mac": [header_cell, '<c s="1"><v>1</v></c>']}, date1904_xml
        ),
        "broken_sheet.xlsx": workbook_bytes(
            {"good": [header_cell, data_cell], "bad": ["<c>"]}
        ),
        "legacy.xls": b"\xd0\xcf\x11\xe0" + bytes(100),
    }
    parsed_df = workbooks.read_units(
        create_drop_folder(spark, tmp_path, contents, split_bytes)
    )
    assert_rows(
        units.records(parsed_df).drop("file_name"),
        [
            ("sparse", ["name", "", "third"], [" Ann\r", "", ""]),
            ("sparse", ["name", "", "third"], ["", "", "3"]),
            *(("values", ["name"], [text]) for text in expected_by_cell.values()),
            ("mac", ["name"], ["1904-01-02"]),
        ],
    )
    explanations = {
        row["file_name"]: row["explanation"]
        for row in to_dicts(units.skipped_files(parsed_df))
    }
    assert explanations.keys() == {"broken_sheet.xlsx", "legacy.xls"}
    assert "legacy .xls" in explanations["legacy.xls"]
