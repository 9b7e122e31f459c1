"""Read large files in parallel when validity can only be determined for the whole file.

Parts are read optimistically, assuming all are valid. If any part fails, the output of the other
parts is discarded and the file is reread in a single pass, which determines the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordhub.operators.joins import lookup_join
from recordhub.scratch import stage
from recordhub.sources import units
from recordhub.sources.folder import RawFolder
from recordhub.sources.tasks import flat_map
from recordhub.storage import Folder, StorageError


def fall_back_to_whole_files(
    part_units_df: DataFrame, read_whole_files: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the units, using ``read_whole_files`` instead for any file with a skipped part."""
    part_units_df = stage(part_units_df)
    failed_df = units.skipped_files(part_units_df).select("file_name").distinct()
    return lookup_join(part_units_df, failed_df, "file_name", "left_anti").unionByName(
        read_whole_files(failed_df)
    )


@dataclass(frozen=True)
class SplittableFormat:
    """A reader for a file format that can be split into parts.

    ``read(location, file_name, part)`` yields units or raises. A part is a range of row groups,
    sheets or bytes, or ``None`` for the whole file. ``cuts(location, file_name, split_bytes)``
    returns the part boundaries. ``rejected`` is the status assigned to invalid files.
    """

    name: str
    rejected: str
    read: Callable[[Folder, str, range | None], Iterator]
    cuts: Callable[[Folder, str, int], Iterable[int]]

    def read_units(self, raw: RawFolder) -> DataFrame:
        """Read all files of this format into units."""
        files_df = raw.files(self.name)
        is_large = F.col("size_bytes") > raw.split_bytes
        small_file_units_df = self._read(
            raw, files_df.filter(~is_large).select("file_name")
        )
        if not raw.bytes_in_large_files(self.name):
            return small_file_units_df
        return small_file_units_df.unionByName(
            self._read_large(raw, files_df.filter(is_large))
        )

    def _read_large(self, raw: RawFolder, files_df: DataFrame) -> DataFrame:
        location = raw.location
        split_bytes = raw.range_bytes
        work_bytes = raw.bytes_in_large_files(self.name)

        def list_parts(file_name: str) -> list[tuple]:
            try:
                parts = list(pairwise(self.cuts(location, file_name, split_bytes)))
            except StorageError:
                raise
            except Exception:
                # The file is corrupt. Fall back to a whole-file read to report the error.
                parts = [None]
            return [(file_name, part) for part in parts]

        parts_df = flat_map(
            files_df.select("file_name"),
            list_parts,
            "file_name STRING, part ARRAY<LONG>",
        )
        part_units_df = self._read(raw, raw.deal(parts_df, work_bytes))
        return fall_back_to_whole_files(
            part_units_df,
            lambda failed_df: self._read(raw, raw.deal(failed_df, work_bytes)),
        )

    def _read(self, raw: RawFolder, work_df: DataFrame) -> DataFrame:
        location = raw.location

        def read_part(file_name: str, part: list[int] | None = None) -> Iterator:
            read_fn = partial(self.read, location, file_name, part and range(*part))
            error_handler = (
                units.all_or_nothing if part is None else units.until_failure
            )
            return error_handler(file_name, read_fn, self.rejected)

        return flat_map(work_df, read_part, units.SCHEMA)
