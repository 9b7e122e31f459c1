"""Test queries over the sample drop folder against single-machine reference readers."""

from collections import Counter, defaultdict

import pytest

from recordhub.queries import files, master, streams
from tests import plain_readers
from tests.plain_readers import PERSON_COLUMNS
from tests.support import assert_rows, bag, to_dicts, read_table_rows

IDENTITY_COLUMNS = ("canonical_key", "name", "email", "phone", "dob")


@pytest.fixture(scope="module")
def folder(data_dir):
    raw_files = read_table_rows(data_dir, "raw_files")
    return [plain_readers.read(row["file_name"], row["content"]) for row in raw_files]


@pytest.fixture(scope="module")
def people(folder):
    """Return the distinct key and person column values, formatted as in the master dataset."""
    rows = (row for file in folder for row in file.keyed())
    return {
        tuple(row.get(name, "") for name in ("canonical_key", *PERSON_COLUMNS))
        for row in rows
    }


def expected_repairs(file):
    for reason, raw_text in file.corrupt:
        if reason == "malformed_json":
            text = plain_readers.clean_text(raw_text)
            text += "".join(
                closing * (text.count(opening) - text.count(closing))
                for opening, closing in ("{}", "[]")
            )
            yield raw_text, text if plain_readers.parse_json(text) else None


def assert_one_source_record_per_key(result_df, source_records):
    rows = list(bag(result_df).elements())
    assert set(rows) <= source_records
    assert sorted(row[0] for row in rows) == sorted({row[0] for row in source_records})


def test_file_screen(spark, data_dir, folder):
    assert_rows(
        files.file_screen(spark, data_dir),
        [(f.name, f.format, f.status) for f in folder],
    )


def test_text_transcode(spark, data_dir, folder):
    expected = [
        (
            f.name,
            plain_readers.decode(f.content)[0],
            len(f.text),
            plain_readers.sha256(f.text),
        )
        for f in folder
        if f.format in ("csv", "json", "sql")
    ]
    assert_rows(files.text_transcode(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "format_name", "has_section"),
    [
        (files.read_csv_files, "csv", True),
        (files.read_parquet_files, "parquet", False),
        (files.read_xml_files, "xml", False),
        (files.read_excel_files, "excel", True),
        (files.read_sql_dumps, "sql", True),
    ],
)
def test_readers(spark, data_dir, folder, query, format_name, has_section):
    matching_files = (file for file in folder if file.format == format_name)
    expected = [
        (f.name, *(r if has_section else r[1:]))
        for f in matching_files
        for r in f.records
    ]
    assert expected
    assert_rows(query(spark, data_dir), expected)


def test_read_json_files(spark, data_dir, folder):
    expected = [
        (
            file.name,
            [h for h, cell in zip(headers, cells) if cell],
            list(filter(None, cells)),
        )
        for file in folder
        if file.format == "json"
        for _, headers, cells in file.records
    ]
    assert_rows(files.read_json_files(spark, data_dir), expected)


def test_resolve_headers(spark, data_dir, folder):
    expected = [
        (f.name, position, *header_names)
        for f in folder
        if f.header
        for position, header_names in enumerate(
            zip(
                f.header, plain_readers.normalize(f.header), f.column_names(f.header)[0]
            )
        )
    ]
    assert_rows(files.resolve_headers(spark, data_dir), expected)


def test_file_record_keys(spark, data_dir, folder):
    expected = [
        (file.name, row["canonical_key"], *map(row.get, PERSON_COLUMNS))
        for file in folder
        for row in file.keyed()
    ]
    assert_rows(files.file_record_keys(spark, data_dir), expected)


def test_consolidate_raw_folder(spark, data_dir, people):
    assert_one_source_record_per_key(
        files.consolidate_raw_folder(spark, data_dir), people
    )


def test_ingest_and_load(spark, data_dir, people):
    columns = (*IDENTITY_COLUMNS, "ingest_timestamp")
    before = bag(
        [row[name] for name in columns]
        for row in read_table_rows(data_dir, "master_records")
    )
    after = bag(master.ingest_and_load(spark, data_dir))
    inserted_rows = list((after - before).elements())
    assert not before - after
    assert_rows(
        [row[:-1] for row in inserted_rows],
        {(row[0], row[1], *row[4:]) for row in people},
    )
    [ingest_timestamp] = {row[-1] for row in inserted_rows}
    assert ingest_timestamp.microsecond == 0


def test_stream_folder_load(spark, data_dir, people):
    existing_keys = {
        row["canonical_key"] for row in read_table_rows(data_dir, "master_records")
    }
    new_people = {row for row in people if row[0] not in existing_keys}
    assert_one_source_record_per_key(
        streams.stream_folder_load(spark, data_dir), new_people
    )


def test_ingest_report(spark, data_dir, folder):
    def count_records(source_files):
        keys = [row["canonical_key"] for file in source_files for row in file.keyed()]
        n_corrupt = sum(len(file.corrupt) for file in source_files)
        return len(keys), n_corrupt, len(set(keys)), len(keys) - len(set(keys))

    expected = [
        ("file", file.name, file.status, *count_records([file])) for file in folder
    ]
    total = ("total", "", None, *count_records(folder))
    assert_rows(files.ingest_report(spark, data_dir), [*expected, total])


def test_quarantine_corrupt_rows(spark, data_dir, folder):
    expected = [(file.name, *row) for file in folder for row in file.corrupt]
    assert_rows(files.quarantine_corrupt_rows(spark, data_dir), expected)


def test_repair_json_lines(spark, data_dir, folder):
    expected = [
        (file.name, raw_text, repaired is not None, repaired)
        for file in folder
        for raw_text, repaired in expected_repairs(file)
    ]
    assert_rows(files.repair_json_lines(spark, data_dir), expected)


def test_reingest_repaired_records(spark, data_dir, folder, people):
    existing_keys = {row[0] for row in people}
    recovered_counts = Counter()
    for file in folder:
        for _, repaired in expected_repairs(file):
            if repaired and file.records:
                records = (
                    plain_readers.json_records(*plain_readers.parse_json(repaired))
                    or []
                )
                recovered_counts.update(
                    tuple(r.get(n, "") for n in IDENTITY_COLUMNS)
                    for r in file.keyed(records)
                )
    expected = [
        (*row, count)
        for row, count in recovered_counts.items()
        if row[0] not in existing_keys
    ]
    assert_rows(files.reingest_repaired_records(spark, data_dir), expected)


def test_salvage_delimited_lines(spark, data_dir, folder):
    expected = []
    for file in folder:
        lines = [
            raw_text for reason, raw_text in file.corrupt if reason == "too_many_cells"
        ]
        if file.status == "corrupt_csv":
            lines = filter(None, plain_readers.lines(file.text))
        for line in lines:
            delimiter = next((sep for sep in ",;\t|" if sep in line), None)
            cells = delimiter and [
                plain_readers.clean_text(part) for part in line.split(delimiter)
            ]
            expected.append((file.name, line, delimiter, cells))
    assert_rows(files.salvage_delimited_lines(spark, data_dir), expected)


def test_source_column_catalog(spark, data_dir, folder):
    arrival_times = {
        row["file_name"]: row["arrived_at"]
        for row in read_table_rows(data_dir, "raw_files")
    }
    lengths_by_column = defaultdict(lambda: defaultdict(list))
    for file in folder:
        for row in file.named():
            for name in filter(row.get, row):
                lengths_by_column[name][file.name].append(len(row[name]))
    master_record = read_table_rows(data_dir, "master_records")[0]
    expected = [
        {
            "column_name": name,
            "n_values": sum(map(len, lengths_by_file.values())),
            "n_files": len(lengths_by_file),
            "first_arrived_at": min(map(arrival_times.get, lengths_by_file)),
            "max_length": max(map(max, lengths_by_file.values())),
            "is_new": name not in master_record,
        }
        for name, lengths_by_file in sorted(lengths_by_column.items())
    ]
    assert (
        to_dicts(files.source_column_catalog(spark, data_dir).orderBy("column_name"))
        == expected
    )
