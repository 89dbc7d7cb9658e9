"""CSV exports of a table: comma-separated UTF-8 with a header, ISO dates and an empty field for null.

Folder exports are published to ``<export_root>/current``, with single-file output named ``current/export.csv``. A new
export is staged and renamed into place only once complete. The previous export may contain manual edits, so it is
backed up under names that CSV readers ignore. Nothing else in the export root is modified.

Exporting to a named file overwrites it without keeping a backup.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.folders import File, Folder
from tallyhouse.schemas import TableSpec
from tallyhouse.scratch import temporary_folder

CURRENT = "current"
SINGLE_FILE = "export.csv"

_COMPLETION_MARKER = "_COMPLETE"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, export_root: str) -> str:
    """Publish a DataFrame as the current export under ``export_root`` and return the output folder."""
    folder = Folder(df.sparkSession, export_root)
    if folder.has(CURRENT) and not folder.has(f"{CURRENT}/{_COMPLETION_MARKER}"):
        raise FileExistsError(f"{folder.path(CURRENT)} is not an export")
    with folder.draft() as staging_dir:
        _write_csv(df, folder.path(staging_dir))
        if len(part_files := folder.find(f"{staging_dir}/*.csv")) == 1:
            folder.rename(part_files[0], f"{staging_dir}/{SINGLE_FILE}", editable=True)
        folder.publish_text(f"{staging_dir}/{_COMPLETION_MARKER}", "")
        backup_dir = f"_replaced-{uuid.uuid4().hex}"
        if folder.has(CURRENT):
            folder.rename(CURRENT, backup_dir)
        folder.rename(staging_dir, CURRENT)
    for name in folder.find(f"{backup_dir}/*.csv"):
        folder.rename(name, f"{name}.replaced")
    return folder.path(CURRENT)


def write_export_file(df: DataFrame, file: File) -> None:
    """Write a DataFrame to a single file, which is not modified until all rows are computed.

    The write runs in one task, so it suits tables small enough to edit by hand. :func:`write_export` handles any size.
    """
    with temporary_folder(df.sparkSession, "export") as staging_dir:
        _write_csv(df.repartition(1), staging_dir.location)
        (part_file,) = staging_dir.find("*.csv")
        file.fill_from(staging_dir, part_file)


def current_export_folder(spark: SparkSession, export_root: str) -> str:
    """Return the folder of the current export under ``export_root``."""
    folder = Folder(spark, export_root)
    if not folder.has(f"{CURRENT}/{_COMPLETION_MARKER}"):
        raise FileNotFoundError(f"no complete export in {folder.location}")
    return folder.path(CURRENT)


def read_export(spark: SparkSession, export_root: str, spec: TableSpec) -> DataFrame:
    """Read the current export under ``export_root``."""
    return read_exported_rows(spark, current_export_folder(spark, export_root), spec)


def read_exported_rows(
    spark: SparkSession, location: str, spec: TableSpec
) -> DataFrame:
    """Read an exported file or folder, failing on any header or value that does not match the table schema."""
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return (
        spark.read.schema(spec.ddl)
        .options(**_CSV_OPTIONS, **strict_options)
        .csv(location)
    )


def _write_csv(df: DataFrame, location: str) -> None:
    df.write.options(**_CSV_OPTIONS, emptyValue="").csv(location)
