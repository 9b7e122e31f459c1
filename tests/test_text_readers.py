"""Tests for the CSV, JSON and SQL dump readers. All records and corrupt inputs are synthetic."""

import codecs
import json
import random

import pytest

from recordhub.sources import blocks, csv_files, json_files, scan, sql_dumps, units
from tests import plain_readers
from tests.support import assert_rows, bag, to_dicts, create_drop_folder, settings

ENCODERS = {
    "utf-8": str.encode,
    "utf-8-sig": lambda text: text.encode("utf-8-sig"),
    "utf-16-le": lambda text: codecs.BOM_UTF16_LE + text.encode("utf-16-le"),
    "utf-16-be": lambda text: codecs.BOM_UTF16_BE + text.encode("utf-16-be"),
    "windows-1252": lambda text: text.encode("windows-1252", "replace"),
}


def test_csv_parses_cells_and_reports_corrupt_rows(spark, tmp_path):
    contents = {
        "a.csv": 'id,"note, long"\r\n007," a ""b""\r\nc "\r\n\r\n'
        'x\\y,5" disk\nshort\n1,2,3\n9,"open\nrest\n',
        "b.CSV": '"a,b,c";d\n1;2',
        "c.csv": 'a,"never closed\n1,2\n',
    }
    parsed_df = csv_files.read_units(create_drop_folder(spark, tmp_path, contents))
    headers = ["id", "note, long"]
    assert_rows(
        units.records(parsed_df),
        [
            ("a.csv", ",", headers, ["007", ' a "b"\r\nc ']),
            ("a.csv", ",", headers, ["x\\y", '5" disk']),
            ("a.csv", ",", headers, ["short", ""]),
            ("b.CSV", ";", ["a,b,c", "d"], ["1", "2"]),
        ],
    )
    assert_rows(
        units.corrupt_rows(parsed_df),
        [
            ("a.csv", "too_many_cells", "1,2,3"),
            ("a.csv", "unclosed_quote", '9,"open\nrest'),
            ("c.csv", "unclosed_quote", 'a,"never closed\n1,2'),
        ],
    )


def test_json_parses_strictly_and_preserves_numeric_literals(spark, tmp_path):
    contents = {
        "lines.jsonl": "\n".join(
            [
                '{"n": 1.50, "big": 1e400, "tags": [1.0, "\\u00e9", null, {"k": 02e0}]}',
                '{"n": 1.50, "big": 1e400, "tags": [1.0, "\\u00e9", null, {"k": true}]}',
                '{"a_b": "lost", "a": {"b": "kept"}, "jobs": [{"at": "x"}, {"at": "y"}], "no": []}',
                '{"half": "\\ud83d"}',
                '{"n": NaN}',
                '[{"a": 1}, 2]',
                "  ",
            ]
        ),
        "document.json": '[\n {"a": null},\n {}\n]\n',
        "deep.json": "[" * 100_000,
    }
    parsed_df = json_files.read_units(create_drop_folder(spark, tmp_path, contents))
    assert_rows(
        units.records(parsed_df).select("headers", "cells"),
        [
            (["big", "n", "tags"], ["1e400", "1.50", '[1.0,"é",null,{"k":true}]']),
            (["a_b", "jobs_at", "no"], ["kept", "x", ""]),
            (["half"], ["\ufffd"]),
            (["a"], [""]),
            ([], []),
        ],
    )
    reason_counts = bag(units.corrupt_rows(parsed_df).select("reason"))
    assert reason_counts == {("malformed_json",): 3, ("not_a_record",): 1}


def test_sql_dump_parses_values_and_reports_corrupt_statements(spark, tmp_path):
    dump = r"""
        -- don't run; this
        /* INSERT INTO old (a) VALUES (1); */ CREATE TABLE t (a TEXT DEFAULT ';');
        insert into `crm`."my.table" (a, `b ``c`) values
            ('it''s), (', "say \"hi\"\n\\n"), /* two */ (NULL, CONCAT('a', LEFT('b,', 1)), 3),
            (-1.5e-3), ('  NULL ', 'x') ON DUPLICATE KEY UPDATE a = VALUES(a), b = (1);
        INSERT INTO t (a) SELECT a FROM other;
        INSERT INTO t VALUES (1);
        INSERT INTO t (a) VALUES (1), (2;
        INSERT INTO t (a) VALUES ('cut;"""
    parsed_df = sql_dumps.read_units(
        create_drop_folder(spark, tmp_path, {"a.dump": dump})
    )
    rows = [
        ["it's), (", 'say "hi"\n\\n'],
        ["", "CONCAT('a', LEFT('b,', 1))"],
        ["-1.5e-3", ""],
        ["NULL", "x"],
    ]
    assert_rows(
        units.records(parsed_df),
        [("a.dump", "my.table", ["a", "b `c"], row) for row in rows],
    )
    assert_rows(
        units.corrupt_rows(parsed_df).drop("file_name"),
        [
            ("no_column_list", "INSERT INTO t VALUES (1);"),
            ("unfinished_statement", "INSERT INTO t (a) VALUES (1), (2;"),
            ("unfinished_statement", "INSERT INTO t (a) VALUES ('cut;"),
        ],
    )


def test_sql_dump_preserves_nested_expressions_at_any_depth(spark, tmp_path):
    values = [
        "f(" * 50 + "1, ')'" + ")" * 50,
        "ARRAY[1,2]",
        "g(ARRAY[[1],[2]]) + (3)",
        "a[",
        "1",
    ]
    tuples = ", ".join(f"({value}, 'next')" for value in values)
    malformed_sql = "INSERT INTO t (a) VALUES (f(1), (2;"
    dump = f"{malformed_sql} INSERT INTO t (a, b) VALUES {tuples};"
    parsed_df = sql_dumps.read_units(
        create_drop_folder(spark, tmp_path, {"a.sql": dump})
    )
    assert_rows(
        units.records(parsed_df).select("cells"),
        [([value, "next"],) for value in values],
    )
    assert_rows(
        units.corrupt_rows(parsed_df),
        [("a.sql", "unfinished_statement", malformed_sql)],
    )


def test_long_row_with_unclosed_quote_is_quarantined_in_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "LONGEST_OPEN_BYTES", 2_000)
    content = 'a,b\n1,2\n3,"open\n' + "4,5\n" * 5_000
    parsed_df = csv_files.read_units(
        create_drop_folder(spark, tmp_path, {"a.csv": content}, 1_000)
    )
    assert_rows(units.records(parsed_df).select("cells"), [(["1", "2"],)])
    chunks = [
        row["raw_text"]
        for row in to_dicts(parsed_df.filter("reason = 'unclosed_quote'"))
    ]
    assert (
        max(map(len, chunks)) < 4_000 and sum(c.count("4,5") for c in chunks) == 5_000
    )


def test_long_cells_and_statements_are_not_truncated(spark, tmp_path):
    tuples = ",".join(f"({i},'it''s')" for i in range(30_000))
    contents = {
        "a.csv": 'a,b\n1,"' + 'x""\n' * 100_000 + '"\n',
        "b.sql": f"INSERT INTO t (a, b) VALUES {tuples};",
    }
    records_df = units.records(
        scan.read_units(create_drop_folder(spark, tmp_path, contents), ["csv", "sql"])
    )
    lengths_df = records_df.selectExpr("file_name", "length(cells[1])")
    assert bag(lengths_df) == {("a.csv", 300_000): 1, ("b.sql", 4): 30_000}


def random_csv(rng):
    tokens = [
        "a",
        "é",
        "ਊ",
        "📇",
        " ",
        "\\",
        ",",
        ",",
        ";",
        "\t",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
    ]
    return rng.choice(["", "x,y,z\n", 'x;"y\n;";z\r\n']) + "".join(
        rng.choices(tokens, k=80)
    )


def random_json(rng):
    lines = [
        '{"a": "é"}',
        '{"a": {"b": [1, 2]}}',
        '[{"c": 1}]',
        '{"a": "cut',
        "[",
        "]",
        "7",
        "",
    ]
    return rng.choice(["\n", "\r\n"]).join(rng.choices(lines, k=rng.choice([1, 3, 20])))


def random_document(rng):
    # The last two values introduce false record boundaries.
    values = ['"x"', '"é"', "1.0", '[{"b": 1}, {"b": 2}]'] * 9 + [
        '[{"a": 1}, {"a": 2}]',
        '1}, 7, {"a": 1',
    ]
    records = ", ".join(f'{{"a": {value}}}' for value in rng.choices(values, k=9))
    text = f"[{records}]".replace(" ", rng.choice(["", " ", "\n  "]))
    return text[: rng.choice([None, None, None, -1])]


def random_dump(rng):
    def random_literal():
        quote = rng.choice("'\"")
        tokens = [
            "é",
            ";\n",
            "\n",
            quote * 2,
            "\\" + quote,
            "\\\\",
            "--",
            "/*",
            "*/",
            "),(",
            "`",
        ]
        return quote + "".join(rng.choices(tokens, k=rng.randrange(8))) + quote

    def random_statement():
        values = [
            [rng.choice([random_literal(), "NULL", "-1"]) for _ in range(n)]
            for n in (1, 2, 3)
        ]
        tuples = ",\n".join(f"({', '.join(row)})" for row in rng.sample(values, 2))
        insert = f"INSERT INTO t (a, `b;\n'`) VALUES {tuples};"
        return rng.choice(
            [
                insert,
                insert,
                f"INSERT INTO t VALUES {tuples};",
                "-- it's;",
                "/* ';\n\n\"; */",
            ]
        )

    text = "\n".join(random_statement() for _ in range(6))
    return text[: rng.choice([None, rng.randrange(len(text))])]


@pytest.mark.parametrize("split_bytes", [1 << 20, 64, 7, 2])
def test_random_files_match_reference_readers_for_any_split_size(
    spark, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    generators = {
        "csv": random_csv,
        "jsonl": random_json,
        "json": random_document,
        "sql": random_dump,
    }
    contents = {
        f"{i}.{extension}": rng.choice(list(ENCODERS.values()))(generate(rng))
        for i in range(120)
        for extension, generate in generators.items()
    }
    expected = [plain_readers.read(name, content) for name, content in contents.items()]
    drop_folder = create_drop_folder(spark, tmp_path, contents, split_bytes)
    parsed_df = scan.read_units(drop_folder, scan.TEXT_FORMATS).checkpoint()

    assert_rows(
        units.records(parsed_df),
        [(f.name, *row) for f in expected for row in f.records],
    )
    assert_rows(
        units.corrupt_rows(parsed_df),
        [(f.name, *row) for f in expected for row in f.corrupt],
    )
    skipped = [(f.name, f.status) for f in expected if f.status != "accepted"]
    assert_rows(units.skipped_files(parsed_df).drop("explanation"), skipped)
    assert_rows(scan.find_skipped_files(drop_folder).drop("explanation"), skipped)
    rejected = (file for file in expected if file.status == "corrupt_csv")
    lines = [
        (f.name, line) for f in rejected for line in plain_readers.lines(f.text) if line
    ]
    assert_rows(csv_files.get_rejected_lines(csv_files.csv_blocks(drop_folder)), lines)


def test_large_file_splits_into_balanced_blocks_with_consistent_encoding(
    spark, tmp_path
):
    # Only the last byte is invalid UTF-8.
    content = b"a,b\n" + "é,x\n".encode() * 2_000 + b"\x80"
    drop_folder = create_drop_folder(
        spark, tmp_path, {"big.csv": content}, split_bytes=1_000
    )
    grammar = blocks.Grammar(r"[^\n]*+", "\n")
    spans = to_dicts(
        blocks.plan_text_blocks(drop_folder, "csv", lambda head: grammar).select(
            "encoding", "span.*"
        )
    )
    assert sum(span["end"] - span["start"] for span in spans) == len(content)
    assert max(span["end"] - span["start"] for span in spans) < 1_020
    assert {span["encoding"] for span in spans} == {"windows-1252"}


def test_large_irregular_documents_are_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("recordhub.sources.folder._SMALLEST_TASK_BYTES", 250_000)
    base_records = [{"id": i, "text": "x" * 200} for i in range(9_000)]
    xml_records = "".join(
        f"<p><id>{i}</id><text>{'x' * 200}</text></p>" for i in range(9_000)
    )
    contents = {
        "late_accent.json": json.dumps(
            [*base_records, {"z": "é"}], ensure_ascii=False
        ).encode("cp1252"),
        "other_first.json": json.dumps([{"z": '],\\"'}, *base_records]),
        "nested.json": json.dumps(
            [{"z": 1}, *(r | {"to": [{"id": 1}, {"id": 2}]} for r in base_records)]
        ),
        "preamble.xml": f"<all><meta><z>1</z></meta>{xml_records}</all>",
    }
    drop_folder = create_drop_folder(spark, tmp_path, contents, split_bytes=100_000)
    records_df = units.records(scan.read_units(drop_folder)).filter("headers[0] = 'id'")
    # Raise the file open cost so each reader task's output is read back as its own partition.
    with settings(spark, {"spark.sql.files.openCostInBytes": "128m"}):
        rows = records_df.selectExpr(
            "file_name", "int(cells[0])", "spark_partition_id()"
        ).collect()
    assert_rows(
        [row[:2] for row in rows],
        [(name, n) for name in contents for n in range(9_000)],
    )
    assert max(bag(row[::2] for row in rows).values()) < 3_000


def test_transcode_normalizes_all_encodings_to_utf8(spark, tmp_path):
    text = "name;city\r\nZoë;Köln €\n" * 60_000
    contents = {f"{name}.csv": encode(text) for name, encode in ENCODERS.items()}
    contents |= {
        "latin-1.sql": b"\xe9\x81",
        "damaged.json": b"\xff\xfea\x00b",
        "other.txt": b"x",
    }
    report_df = scan.transcode(
        create_drop_folder(spark, tmp_path / "in", contents), str(tmp_path / "out")
    )

    expected = {f"{name}.csv": (name, text) for name in ENCODERS}
    expected |= {
        "latin-1.sql": ("latin-1", "é\x81"),
        "damaged.json": ("utf-16-le", "a\ufffd"),
    }
    assert_rows(
        report_df,
        [(n, e, len(t), plain_readers.sha256(t)) for n, (e, t) in expected.items()],
    )
    written = {
        path.name: path.read_bytes().decode() for path in (tmp_path / "out").iterdir()
    }
    assert written == {name: text for name, (_, text) in expected.items()}


def test_transcode_rejects_existing_output_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        scan.transcode(
            create_drop_folder(spark, tmp_path, {"a.csv": b"\xe9"}), str(tmp_path)
        )
