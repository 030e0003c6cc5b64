"""Jobs that export packages as downloadable files under the store's ``temp`` folder.

Each run writes a new set of files and then replaces the index, so reruns never append to a file.
Use :func:`tallyhub.sinks.files.stream_file` to read a single file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.functions import keys
from tallyhub.model import (
    FLAT_VALUE_TYPES,
    PACKAGE_KEYS,
    SITE_PACKAGE_KEYS,
    STUDY_VERSION_KEYS,
    NotFoundError,
)
from tallyhub.operators import downloads, exports, flat, packages
from tallyhub.operators.cubes import partition_by_package, canonical_order, merge_cubes
from tallyhub.operators.exports import ROWS_PER_PART
from tallyhub.operators.grouping import (
    PartitionedGroups,
    assign_row_numbers,
    sort_into_runs,
)
from tallyhub.operators.registry import filter_by_values, filter_latest_version
from tallyhub.publishing.intake import ingest, read_uploaded
from tallyhub.session import materialize
from tallyhub.sinks.files import (
    partition_by_file,
    partition_by_part,
    new_folder_path,
    read_records,
    write_text_files,
)
from tallyhub.sinks.package_tables import write_aggregate_tables
from tallyhub.sinks.store import Store
from tallyhub.sinks.zips import write_bundles
from tallyhub.sources.json_exports import read_flat_documents
from tallyhub.sources.published import load_accepted_files, load_accepted_rows
from tallyhub.sources.tables import has_table, load_files, load_table

__all__ = [
    "export_aggregates_csv",
    "export_flat_pipe_separated",
    "export_flat_json",
    "export_aggregates_parquet",
    "bulk_download_studies",
    "download_package",
    "download_uploaded_packages",
]


def _load_flat_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_files(spark, data_dir, "flat"), load_table(spark, data_dir, "flat_rows")


def _partition_csv_lines(lines: PartitionedGroups, rows_per_part: int) -> DataFrame:
    """Partition and sort CSV lines. File names are added afterwards to keep sorted rows small."""
    partitioned = partition_by_file(
        lines, [*PACKAGE_KEYS, *exports.csv_line_order()], rows_per_part
    )
    return partitioned.withColumn(
        "file_name", keys.format_template(exports.CSV_FILE_NAME)
    )


def export_aggregates_csv(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Export every aggregate as CSV with a header and only the columns it uses; return the records.

    The records are read back from the files, so the cubes are shuffled and merged only once.
    """
    index = Store(spark, store_dir)["temp/aggregate_csv"]
    rows = load_accepted_rows(spark, data_dir)
    lines = exports.aggregate_csv_lines(partition_by_package(rows, rows_per_part))
    parts = index.overwrite(
        write_text_files(
            _partition_csv_lines(lines, rows_per_part),
            new_folder_path(index),
            PACKAGE_KEYS,
        )
    )
    return read_records(parts, PACKAGE_KEYS).select(
        *PACKAGE_KEYS,
        exports.is_csv_header().alias("is_header"),
        F.col("text").alias("csv_record"),
    )


def export_flat_pipe_separated(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Export every published flat table in the pipe-delimited "tsv" format; return the records."""
    index = Store(spark, store_dir)["temp/flat_tsv"]
    lines = materialize(
        exports.flat_piped_lines(*_load_flat_inputs(spark, data_dir), rows_per_part)
    )
    partitioned = partition_by_part(lines, ["file_id"], ["row_no"])
    index.overwrite(write_text_files(partitioned, new_folder_path(index), ["file_id"]))
    return lines.select("file_id", "row_no", F.col("text").alias("text_record"))


def export_flat_json(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Export every published flat table as a JSON document of schema and rows, and read it back."""
    index = Store(spark, store_dir)["temp/flat_json"]
    lines = exports.flat_json_lines(*_load_flat_inputs(spark, data_dir), rows_per_part)
    partitioned = partition_by_part(lines, ["file_id"], ["section", "row_no"])
    written = index.overwrite(
        write_text_files(partitioned, new_folder_path(index), ["file_id"])
    )
    return read_flat_documents(written)


def export_aggregates_parquet(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Write each aggregate as a separate Parquet table at its published key; list the tables.

    The key is a folder of part files in canonical row order, the layout that table catalogs and
    other engines read. ``table_folder`` is the table's physical location, including any escaping
    of its name.
    """
    index = Store(spark, store_dir)["aggregate_files"]
    aggregates = exports.shaped_aggregates(
        partition_by_package(load_accepted_rows(spark, data_dir), rows_per_part)
    )
    partitioned = partition_by_file(
        aggregates, [*PACKAGE_KEYS, *canonical_order()], rows_per_part
    )
    written = index.upsert(write_aggregate_tables(partitioned, new_folder_path(index)))
    return written.groupBy(
        *PACKAGE_KEYS, keys.key_folder("location").alias("table_folder")
    ).agg(F.sum("n_rows").alias("n_rows"))


def bulk_download_studies(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    study: str | None = None,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Export the aggregates of each study's latest version as a ZIP of CSVs; list the members."""
    index = Store(spark, store_dir)["temp/study_zips"]
    rows = filter_latest_version(
        filter_by_values(load_accepted_rows(spark, data_dir), study=study)
    )
    lines = exports.aggregate_csv_lines(partition_by_package(rows, rows_per_part))
    bundle_lines = _partition_csv_lines(lines, rows_per_part).withColumns(
        {
            "bundle_name": keys.format_template("{study}.zip"),
            "member_name": keys.format_template(exports.CSV_MEMBER_NAME),
        }
    )
    members = index.upsert(
        write_bundles(
            bundle_lines, new_folder_path(index), [*STUDY_VERSION_KEYS, "n_fields"]
        )
    )
    n_records = (F.col("n_lines") - 1).alias("n_records")
    return members.select(
        "study", "member_name", "study_version", n_records, "n_fields"
    )


def _write_downloads(
    numbered_rows: DataFrame, formats: Sequence[str], store: Store
) -> DataFrame:
    index = store["temp/downloads"]
    records = materialize(downloads.records(numbered_rows, formats))
    partitioned = partition_by_part(
        downloads.file_lines(records), ["file_name"], ["row_no"]
    )
    index.upsert(write_text_files(partitioned, new_folder_path(index), ["table_id"]))
    return records.select("table_id", "export_format", "row_no", "text_record")


def _load_uploaded_table(key: str, store: Store) -> DataFrame | None:
    if not store["intake/packages"].exists():
        return None
    table = (
        store["intake/packages"]
        .read()
        .filter(keys.published_key(F.isnotnull("site")) == key)
    )
    if (package_row := table.select(*SITE_PACKAGE_KEYS).first()) is None:
        return None
    aggregate_rows = store["intake/aggregates"].lookup(*package_row[:-1])
    flat_rows = store["intake/flat_rows"].lookup(*package_row)
    return downloads.numbered_rows(downloads.shapes(table), aggregate_rows, flat_rows)


def _load_aggregate(key: str, store: Store) -> DataFrame | None:
    files = load_accepted_files(store.spark, store.root).filter(
        keys.published_aggregate_key() == key
    )
    if (package_row := files.select(*PACKAGE_KEYS).first()) is None:
        return None
    rows = filter_by_values(
        load_accepted_rows(store.spark, store.root), **package_row.asDict()
    )
    table_schema = downloads.shapes(packages.get_unified_tables(files, "cube"))
    return downloads.numbered_rows(
        table_schema, packages.from_unified_rows(merge_cubes(rows)), None
    )


def _load_flat_table(key: str, store: Store) -> DataFrame | None:
    if store["flat_tables"].exists():
        files = store["flat_tables"].read()
        rows = store["flat_table_rows"].read()
    elif has_table(store.spark, store.root, "flat_rows"):
        files, rows = _load_flat_inputs(store.spark, store.root)
        files = flat.select_current_files(files)
        rows = flat.get_current_rows(files, rows)
    else:
        return None
    files = files.filter(keys.published_flat_key() == key)
    if (matched_file := files.first()) is None:
        return None
    file_rows = sort_into_runs(
        rows.filter(F.col("file_id") == matched_file.file_id), ["file_id"], ["row_no"]
    )
    file_rows = packages.from_unified_rows(
        assign_row_numbers(materialize(file_rows), ["file_id"], "row_no"),
        FLAT_VALUE_TYPES,
    )
    return downloads.numbered_rows(
        downloads.shapes(packages.get_unified_tables(files, "flat")), None, file_rows
    )


def download_package(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: str,
    download_format: str = "json",
) -> DataFrame:
    """Export the aggregate or flat table at a published key as csv, tsv or json; return the records.

    The file is indexed in ``temp/downloads`` as ``KEY.FORMAT``. Raises ``NotFoundError`` for an
    unknown key.
    """
    for loader in (_load_uploaded_table, _load_aggregate, _load_flat_table):
        if (numbered_rows := loader(key, Store(spark, data_dir))) is not None:
            return _write_downloads(
                numbered_rows, [download_format], Store(spark, store_dir)
            )
    raise NotFoundError(f"no table is published at {key!r}")


def download_uploaded_packages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Ingest the uploaded archives, then export each of their tables in all three formats."""
    store = Store(spark, store_dir)
    ingest(load_table(spark, data_dir, "upload_archives"), store)
    tables, *rows = read_uploaded(store)
    numbered_rows = downloads.numbered_rows(
        downloads.shapes(tables), *rows, rows_per_part
    )
    return _write_downloads(numbered_rows, downloads.FORMATS, store)
