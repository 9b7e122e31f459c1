"""Jobs over all files in a landing folder: reading, validation and transcoding to UTF-8."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame

from recordhub.scratch import checkpoint
from recordhub.sources import (
    csv_files,
    json_files,
    parquet_files,
    sql_dumps,
    units,
    workbooks,
    xml_files,
)
from recordhub.sources.encoding import TextFile
from recordhub.sources.folder import RawFolder
from recordhub.sources.tasks import flat_map
from recordhub.storage import Folder

TEXT_FORMATS = ("csv", "json", "sql")

_READERS = {
    "csv": csv_files.read_units,
    "json": json_files.read_units,
    "parquet": parquet_files.read_units,
    "xml": xml_files.read_units,
    "excel": workbooks.read_units,
    "sql": sql_dumps.read_units,
}


def read_units(
    raw_folder: RawFolder, formats: Iterable[str] = tuple(_READERS)
) -> DataFrame:
    """Return records, corrupt rows and skipped files for ``formats``, plus unsupported files."""
    format_dfs = (
        _READERS[name](raw_folder) for name in formats if name in raw_folder.work_bytes
    )
    return reduce(
        DataFrame.unionByName, format_dfs, _get_unsupported_file_units(raw_folder)
    )


def find_skipped_files(raw_folder: RawFolder) -> DataFrame:
    """Return the files that ``read_units`` would skip, as (file_name, status, explanation).

    CSV and JSON files are validated by their first line and SQL dumps are always accepted, so
    those formats do not need a full scan.
    """
    location = raw_folder.location

    def validate_first_line(
        file_name: str, format: str, encoding: str | None
    ) -> Iterator[tuple]:
        line = TextFile(location, file_name).first_line(encoding)
        if format == "csv" and csv_files.sniff_delimiter(line) is None:
            yield units.skipped(
                file_name, csv_files.REJECTED_STATUS, csv_files.REJECTION_REASON
            )
        if format == "json" and not json_files.starts_like_json(line):
            yield units.skipped(file_name, json_files.REJECTED, json_files.WHY_REJECTED)

    rejected_df = flat_map(
        raw_folder.files("csv", "json").drop("size_bytes"),
        validate_first_line,
        units.SCHEMA,
    )
    parsed_df = read_units(
        raw_folder, [name for name in _READERS if name not in TEXT_FORMATS]
    )
    return units.skipped_files(rejected_df.unionByName(parsed_df))


def get_file_statuses(raw_folder: RawFolder, skipped_df: DataFrame) -> DataFrame:
    """Return (file_name, format, status) per file; status is ``accepted`` or the skip reason."""
    return raw_folder.manifest.join(skipped_df, "file_name", "left").selectExpr(
        "file_name", "format", "coalesce(status, 'accepted') AS status"
    )


def transcode(raw_folder: RawFolder, target_path: str) -> DataFrame:
    """Copy each text file to a new folder as UTF-8 without a byte order mark (BOM).

    Returns (file_name, encoding, n_chars, text_sha256). A SHA-256 digest must be computed
    sequentially, so each file is streamed through a single task.
    """
    source = raw_folder.location
    target = Folder.at(raw_folder.manifest.sparkSession, target_path)
    if target.exists():
        raise FileExistsError(f"{target_path} exists already")
    target.create()

    def transcode_file(file_name: str, encoding: str | None) -> Iterator[tuple]:
        file = TextFile(source, file_name)
        encoding = encoding or file.detect()
        digest, char_counts = hashlib.sha256(), []

        def iter_utf8_chunks() -> Iterator[bytes]:
            for text in file.texts(encoding):
                char_counts.append(len(text))
                digest.update(chunk := text.encode())
                yield chunk

        target.write(file_name, iter_utf8_chunks())
        yield file_name, encoding, sum(char_counts), digest.hexdigest()

    files_df = raw_folder.files(*TEXT_FORMATS)
    schema = "file_name STRING, encoding STRING, n_chars BIGINT, text_sha256 STRING"
    return checkpoint(
        flat_map(files_df.drop("format", "size_bytes"), transcode_file, schema)
    )


def _get_unsupported_file_units(raw_folder: RawFolder) -> DataFrame:
    return raw_folder.manifest.filter("format IS NULL").selectExpr(
        "file_name",
        "'skipped' AS kind",
        "CAST(NULL AS STRING) AS section",
        "CAST(NULL AS ARRAY<STRING>) AS headers",
        "CAST(NULL AS ARRAY<STRING>) AS cells",
        "'unsupported' AS reason",
        "'the extension belongs to no supported format' AS raw_text",
    )
