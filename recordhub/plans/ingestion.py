"""Ingest a drop folder or tabular feeds into one deduplicated master dataset.

Each job publishes its tables to a ``TableStore`` atomically, so a reader sees either the previous
run's dataset or this run's, together with the corresponding rejected records.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from recordhub.functions.headers import ALIASES
from recordhub.functions.identity import KEY, KEY_COLUMNS, PERSON_COLUMNS
from recordhub.models import charsets
from recordhub.operators import file_columns, linking, quality, repair, shaping
from recordhub.operators.dedup import deduplicate
from recordhub.operators.joins import filter_new_rows
from recordhub.scratch import checkpoint, stage
from recordhub.sinks.store import TableStore
from recordhub.sources import json_files, scan, units
from recordhub.sources.folder import RawFolder

MASTER = "master"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IdentityRules:
    """Header aliases for the standard columns, and the key columns that identify a person."""

    aliases: Mapping[str, str] = field(default_factory=ALIASES.copy)
    key_columns: Sequence[str] = KEY_COLUMNS


STANDARD_RULES = IdentityRules()


@dataclass(frozen=True)
class ConsolidationResult:
    """A published ``dataset`` with its input (``loaded``) and output (``final``) record counts.

    ``counted`` holds each row as a ``record`` struct, with its source row count in ``n_rows``.
    """

    dataset: DataFrame
    counted: DataFrame
    loaded: int
    final: int

    @property
    def removed(self) -> int:
        return self.loaded - self.final

    def __str__(self) -> str:
        return f"{self.loaded} records loaded, {self.removed} duplicates removed, {self.final} kept"


class FolderContents:
    """The parsed contents of a drop folder. Files are parsed once, on construction."""

    def __init__(
        self, raw_folder: RawFolder, rules: IdentityRules = STANDARD_RULES
    ) -> None:
        self.raw, self.rules = raw_folder, rules
        parsed = stage(scan.read_units(raw_folder))
        self.records = units.records(parsed)
        self.corrupt_rows = units.corrupt_rows(parsed)
        self.skipped_files = units.skipped_files(parsed)

    @cached_property
    def layouts(self) -> DataFrame:
        return stage(file_columns.record_layouts(self.records, self.rules.aliases))

    def named(self) -> DataFrame:
        """Return the records with their resolved column names."""
        return file_columns.name_cells(self.records, self.layouts)

    def keyed(self, extra_records: DataFrame | None = None) -> DataFrame:
        """Add keys to the folder's records, or to ``extra_records`` using their files' layouts."""
        if extra_records is None:
            return file_columns.key_records(
                self.records, self.layouts, self.rules.key_columns
            )
        layouts = file_columns.record_layouts(
            extra_records, self.rules.aliases, basis=self.layouts
        )
        return file_columns.key_records(extra_records, layouts, self.rules.key_columns)

    def distinct(
        self, extra_records: DataFrame | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        """Deduplicate the output of ``keyed`` into one timestamped master ``record`` per key.

        The row from the first file by name is kept, with ``file_name`` and ``n_rows``. Rows are
        deduplicated as compact cell arrays, and only then expanded to the folder's full schema.
        """
        record = file_columns.master_row(
            file_columns.extra_columns(self.layouts), as_of
        )
        return deduplicate(self.keyed(extra_records)).select(
            KEY, record, "file_name", "n_rows"
        )

    def report(self) -> DataFrame:
        """Count records, corrupt rows, distinct keys and duplicates per file and for the run."""
        keys = self.keyed().selectExpr(
            "file_name", KEY, "1L AS loaded", "0L AS corrupt"
        )
        rejects = self.corrupt_rows.selectExpr("file_name", "NULL", "0L", "1L")
        counts = (
            keys.union(rejects)
            .rollup("file_name")
            .agg(
                F.expr("if(grouping(file_name) = 0, 'file', 'total') AS row_kind"),
                F.expr("sum(loaded) AS rows_loaded"),
                F.expr("sum(corrupt) AS corrupt_rows"),
                F.count_distinct(KEY).alias("distinct_keys"),
            )
            .fillna({"file_name": ""})
        )
        files = scan.get_file_statuses(self.raw, self.skipped_files)
        total_row = files.sparkSession.sql("SELECT 'total', '', NULL")
        return (
            files.selectExpr("'file' AS row_kind", "file_name", "status")
            .union(total_row)
            .join(counts, ["row_kind", "file_name"], "left")
            .fillna(0)
            .withColumn("duplicates_removed", F.expr("rows_loaded - distinct_keys"))
        )


def extract(raw_folder: RawFolder, format_name: str, output: TableStore) -> DataFrame:
    """Parse the files of one format and return their records.

    All parsed output is published as ``extracted``, with corrupt rows and skipped files in
    separate partitions.
    """
    parsed = scan.read_units(raw_folder, [format_name])
    output.commit(replace={"extracted": parsed}, partition_by={"extracted": ["kind"]})
    return units.records(output.read("extracted"))


def consolidate_folder(
    raw_folder: RawFolder,
    output: TableStore,
    rules: IdentityRules = STANDARD_RULES,
    as_of: datetime | None = None,
    also: Mapping[str, DataFrame] | None = None,
) -> ConsolidationResult:
    """Publish ``master``, one record per identity, with ``skipped_files`` and ``quarantine``.

    Records from files with no key columns share one key and collapse into a single row. To avoid
    silent data loss, they are all published as ``keyless_records`` too. If the folder has no
    readable records, the previous ``master`` is kept. Tables in ``also`` go in the same commit.
    """
    contents = FolderContents(raw_folder, rules)
    has_key_column = F.arrays_overlap("file_columns", F.lit(list(rules.key_columns)))
    tables = {
        **(also or {}),
        "skipped_files": contents.skipped_files,
        "quarantine": contents.corrupt_rows,
        "keyless_records": contents.named()
        .filter(~has_key_column)
        .drop("file_columns"),
    }
    deduplicated = contents.distinct(as_of=as_of)
    dataset = deduplicated.select("record.*")
    if loaded_count := contents.records.count():
        tables[MASTER] = dataset
    output.commit(replace=tables)
    dataset = output.read(MASTER) if loaded_count else dataset
    result = ConsolidationResult(dataset, deduplicated, loaded_count, dataset.count())
    log.info("%s: %s", MASTER, result)
    return result


def consolidate_legacy_folder(
    raw_folder: RawFolder,
    output: TableStore,
    overrides: DataFrame | None = None,
    rules: IdentityRules = STANDARD_RULES,
    as_of: datetime | None = None,
) -> ConsolidationResult:
    """Run ``consolidate_folder`` on text files in mixed legacy encodings.

    ``overrides`` (file_name, encoding) takes precedence over a guessed encoding, if it is valid
    for the file. Also publishes ``file_encodings``: each file's encoding and why it was chosen.
    """
    configured_folder = (
        raw_folder if overrides is None else raw_folder.with_encodings(overrides)
    )
    encodings = checkpoint(charsets.choose_encodings(configured_folder))
    extra_tables = {"file_encodings": encodings}
    return consolidate_folder(
        raw_folder.with_encodings(encodings), output, rules, as_of, also=extra_tables
    )


def reingest_repaired(
    raw_folder: RawFolder,
    output: TableStore,
    rules: IdentityRules = STANDARD_RULES,
    as_of: datetime | None = None,
) -> ConsolidationResult:
    """Repair corrupt JSON records and publish those with new keys as ``gained``.

    Keys are derived from each file's original columns, so existing keys do not change.
    """
    contents = FolderContents(raw_folder, rules)
    repaired = repair.repair_json(contents.corrupt_rows).filter("recovered")
    parsed = json_files.parse_texts(repaired.withColumnRenamed("repaired_text", "text"))
    candidates = stage(contents.distinct(stage(units.records(parsed)), as_of))
    new_records = checkpoint(filter_new_rows(candidates, contents.keyed(), KEY))
    return _publish(new_records, new_records.isEmpty(), output, name="gained")


def consolidate_feeds(
    feeds: Iterable[DataFrame],
    output: TableStore,
    rules: IdentityRules = STANDARD_RULES,
    as_of: datetime | None = None,
) -> ConsolidationResult:
    """Publish ``master`` from feeds with any schema, each keyed by its own identity columns."""
    keyed = shaping.union_by_name(
        shaping.add_canonical_key(
            shaping.standardize(feed, rules.aliases), rules.key_columns
        )
        for feed in feeds
    )
    return _publish(_deduplicate_records(keyed, as_of), keyed.isEmpty(), output)


def consolidate_validated(
    feed: DataFrame,
    output: TableStore,
    required_columns: Sequence[str] = ("name", "email"),
    rules: IdentityRules = STANDARD_RULES,
    as_of: datetime | None = None,
) -> ConsolidationResult:
    """Publish ``master`` from a cleaned feed, and its incomplete rows as ``rejected``.

    Values are cleaned before hashing, so stray tabs and repeated spaces do not change the key.
    """
    cleaned = quality.sanitize_columns(
        shaping.resolve_names(shaping.flatten(feed), rules.aliases)
    )
    valid, rejected = quality.split_valid(
        shaping.normalize_identity(cleaned), required_columns
    )
    keyed = shaping.add_canonical_key(shaping.fill_missing(valid), rules.key_columns)
    return _publish(
        _deduplicate_records(keyed, as_of),
        keyed.isEmpty(),
        output,
        {"rejected": rejected},
    )


def merge_identities(feed: DataFrame, output: TableStore) -> DataFrame:
    """Publish and return one ``merged`` record per cluster; ``members`` maps rows to clusters."""
    columns = ("row_id", "source_name", *linking.MERGED_COLUMNS)
    linked = checkpoint(linking.link_rows(feed.select(*columns)))
    members = linking.assign_cluster_ids(linked).drop("cluster_size")
    output.commit(
        replace={"merged": linking.merge_clusters(linked), "members": members}
    )
    return output.read("merged")


def _deduplicate_records(keyed: DataFrame, as_of: datetime | None) -> DataFrame:
    columns = list(dict.fromkeys([KEY, *PERSON_COLUMNS, *keyed.columns]))
    records = shaping.add_ingest_timestamp(
        shaping.align_columns(shaping.fill_missing(keyed), columns), as_of
    )
    return deduplicate(records.selectExpr(KEY, "struct(*) AS record"))


def _publish(
    deduplicated: DataFrame,
    is_empty: bool,
    output: TableStore,
    rejects: Mapping[str, DataFrame] | None = None,
    name: str = MASTER,
) -> ConsolidationResult:
    """Write the records and collect counts in one pass. If empty, write only ``rejects``."""
    if is_empty:
        output.commit(replace=rejects)
        return ConsolidationResult(deduplicated.select("record.*"), deduplicated, 0, 0)
    metrics = Observation()
    observed = deduplicated.observe(
        metrics, F.expr("sum(n_rows) loaded"), F.expr("count(*) final")
    )
    output.commit(replace={name: observed.select("record.*"), **(rejects or {})})
    dataset = output.read(name)
    key_counts = deduplicated.select(KEY, "n_rows")
    records_with_counts = dataset.selectExpr(KEY, "struct(*) AS record").join(
        key_counts, KEY
    )
    result = ConsolidationResult(dataset, records_with_counts, **metrics.get)
    log.info("%s: %s", name, result)
    return result
