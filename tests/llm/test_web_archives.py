"""Tests for ARC and WARC handling. All archives and corrupt records are synthetic."""

import gzip
import hashlib
import uuid

import pytest

from recordhub.llm import web_archives
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, to_dicts, create_df

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"
MINIMAL_HTTP_HEADER = b"HTTP/1.0 200 OK\n\n"
PAGE_BODY = (
    b"\r\n\r\nhttp://inner.example/ 192.0.2.9 19990101000000 text/html 3\nWARC/1.1\n\xff"
    * 3
)
LARGE_BODY = bytes(range(256)) * 20_000


def arc(url, date, content, extra_fields=""):
    return (
        f"{url} 192.0.2.1 {date} text/html{extra_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def digest(content):
    return "sha256:" + hashlib.sha256(content).hexdigest()


def read_warc_strict(folder):
    """Yield (headers, block) for each record, strictly following the WARC 1.1 grammar."""
    for path in folder.glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            raw_headers, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = raw_headers.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            length = int(headers["Content-Length"])
            assert (
                version == "WARC/1.1" and remaining[length : length + 4] == b"\r\n\r\n"
            )
            yield headers, remaining[:length]
            remaining = remaining[length + 4 :]


@pytest.fixture
def legacy(tmp_path):
    folder = tmp_path / "legacy"
    folder.mkdir()
    v1_records = [
        arc(
            "filedesc://old crawl.arc",
            "19960923142103",
            b"1 0 Made Up\nURL IP-address\n",
        ),
        arc("http://a.example/a b", "19970101000000", HTTP_HEADER + PAGE_BODY),
        b"no header\nnor this\n",
        arc("http://a.example/small", "199701011230", HTTP_HEADER + b"x" * 99),
        arc("ftp://a.example/file", "19970231000000", LARGE_BODY),
        arc("dns:a.example", "19970406023000", b""),
        arc("http://a.example/cut", "19970101000000", HTTP_HEADER + PAGE_BODY)[:-50],
    ]
    v2_fields = " 200 - - 0 two.arc"
    v2_records = [
        arc(
            "filedesc://two.arc",
            "19960923142103",
            b"2 0 Made Up\nURL IP-address\n",
            v2_fields,
        ),
        arc(
            "http://b.example/",
            "19961104142103",
            MINIMAL_HTTP_HEADER + PAGE_BODY,
            v2_fields,
        ),
        arc(
            "http://b.example/small",
            "19961104142103",
            HTTP_HEADER + b"x" * 99,
            v2_fields,
        ),
    ]
    (folder / "old crawl.arc").write_bytes(b"".join(v1_records))
    (folder / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records)) + b"junk"
    )
    (folder / "notes.txt").write_text("not an archive")
    return str(folder)


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, legacy, tmp_path):
    written_df, corrupt_df = web_archives.convert_arc_to_warc(
        spark, legacy, str(tmp_path / "new")
    )
    assert sum(row.records for row in written_df.collect()) == 8
    errors = [("old crawl.arc", "bad_header"), ("old crawl.arc", "truncated")]
    assert_rows(
        corrupt_df.drop("position"), [*errors, ("two.arc.gz", "bad_compression")]
    )

    records = list(read_warc_strict(tmp_path / "new"))
    assert_rows(
        [
            (h["WARC-Type"], h.get("WARC-Target-URI"), h["WARC-Date"], block)
            for h, block in records
        ],
        [
            (
                "warcinfo",
                None,
                "1996-09-23T14:21:03Z",
                b"1 0 Made Up\nURL IP-address\n",
            ),
            (
                "warcinfo",
                None,
                "1996-09-23T14:21:03Z",
                b"2 0 Made Up\nURL IP-address\n",
            ),
            ("revisit", "http://a.example/a%20b", "1997-01-01T00:00:00Z", HTTP_HEADER),
            (
                "response",
                "http://a.example/small",
                "1997-01-01T12:30:00Z",
                HTTP_HEADER + b"x" * 99,
            ),
            ("resource", "ftp://a.example/file", "1970-01-01T00:00:00Z", LARGE_BODY),
            ("response", "dns:a.example", "1997-04-06T02:30:00Z", b""),
            (
                "response",
                "http://b.example/",
                "1996-11-04T14:21:03Z",
                MINIMAL_HTTP_HEADER + PAGE_BODY,
            ),
            (
                "response",
                "http://b.example/small",
                "1996-11-04T14:21:03Z",
                HTTP_HEADER + b"x" * 99,
            ),
        ],
    )
    assert all(
        headers["WARC-Block-Digest"] == digest(block) for headers, block in records
    )
    by_url = {headers.get("WARC-Target-URI"): headers for headers, _ in records}
    revisit = by_url["http://a.example/a%20b"]
    original = by_url["http://b.example/"]
    assert revisit["WARC-Refers-To"] == original["WARC-Record-ID"]
    assert (
        revisit["WARC-Payload-Digest"]
        == original["WARC-Payload-Digest"]
        == digest(PAGE_BODY)
    )
    record_ids = {headers["WARC-Record-ID"] for headers, _ in records}
    expected_id = uuid.uuid5(
        uuid.NAMESPACE_URL, "two.arc.gz 0 19960923142103 filedesc://two.arc"
    )
    assert len(record_ids) == 8 and f"<{expected_id.urn}>" in record_ids

    rows = to_dicts(web_archives.read_warc(spark, str(tmp_path / "new")))
    assert_rows(
        [
            (row["record_id"], row["error"], row["http_head"] + row["payload"])
            for row in rows
        ],
        [(headers["WARC-Record-ID"], None, block) for headers, block in records],
    )


def test_writes_null_and_duplicate_rows(spark, tmp_path):
    page = {
        "url": "http://a.example/\r\nX: y",
        "http_head": HTTP_HEADER,
        "payload": PAGE_BODY,
    }
    arc_df = with_conflicting_columns(
        create_df(spark, [{}, page, page], web_archives.ARC_SCHEMA)
    )
    warc_df = web_archives.mark_revisits(
        with_conflicting_columns(web_archives.to_warc(arc_df))
    )
    web_archives.write_warc(warc_df, str(tmp_path / "new"))
    written = [
        (h["WARC-Type"], "X" in h, block)
        for h, block in read_warc_strict(tmp_path / "new")
    ]
    assert_rows(
        written,
        [("resource", False, b""), *[("response", False, HTTP_HEADER + PAGE_BODY)] * 2],
    )


def test_reports_corrupt_warc_records(spark, tmp_path):
    valid_record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    corrupt_record = b"WARC/1.0\r\nContent-Length: x\r\n\r\n?\n"
    (tmp_path / "a.warc").write_bytes(corrupt_record + valid_record + valid_record[:-5])
    warc_df = web_archives.read_warc(spark, str(tmp_path)).select(
        "error", "record_type", "payload"
    )
    expected_errors = [("bad_header", None, None), ("truncated", "resource", b"h")]
    assert_rows(warc_df, [(None, "resource", b"hi"), *expected_errors])


def test_converts_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    web_archives.convert_arc_to_warc(spark, str(tmp_path), str(tmp_path / "new"))
    assert web_archives.read_warc(spark, str(tmp_path / "new")).count() == 0
    with pytest.raises(FileExistsError):
        web_archives.write_gzip_members(spark.range(1), str(tmp_path / "new"), "warc")
