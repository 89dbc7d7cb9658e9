"""Read feed files into a DataFrame of numbered lines: ``feed``, ``delivery``, ``file_id``, ``line_no``, ``line``.

Spark's CSV reader applies one header to all files, does not track line numbers and hides malformed quotes, so
loads work on raw lines. These come from text files or from Parquet archives with one row per line. Lines that
are not valid UTF-8 keep their original bytes so they can be reported.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallyhouse.folders import FileInfo, Folder
from tallyhouse.operators.lookup import lookup
from tallyhouse.scratch import materialize
from tallyhouse.sources.feeds import (
    DICTIONARY_FEEDS,
    EDITED_REPORTS,
    Feed,
    RejectedDelivery,
)

# Sort key that defines the order in which lines are applied.
LINE_ORDER = ("delivery", "file_id", "line_no")

TEXT_ARCHIVE = "feed_lines.parquet"
BINARY_ARCHIVE = "dict_feed_lines.parquet"
EDITED_REPORT_ARCHIVE = "f101_file_lines.parquet"

_POSITION_SCHEMA = "feed string, delivery int, file_id bigint, line_no bigint"
_FEED_FILE_PATTERN = re.compile(r"(?:([0-9]{1,9})/)?[^/]+\.(?i:csv)(?:\.gz|\.bz2)?")


def read_feed_folder(
    spark: SparkSession, location: str, feeds: Sequence[Feed]
) -> DataFrame:
    """Read the lines of the given feeds from a folder with one of three layouts:

    * ``<delivery number>/<feed>*.csv``, any number of files per feed and delivery;
    * ``<feed>*.csv``, treated as delivery 1;
    * the line archives ``feed_lines.parquet`` and, for reference data feeds, ``dict_feed_lines.parquet``.

    CSV file names are case-insensitive, and files may be compressed as ``.csv.gz`` or ``.csv.bz2``.
    """
    folder = Folder(spark, location)
    return read_listed_files(spark, folder, feeds, list_feed_files(folder, feeds))


def list_feed_files(
    folder: Folder, feeds: Sequence[Feed]
) -> dict[tuple[Feed, int], list[FileInfo]]:
    """List the text files in a folder, grouped by feed and delivery.

    Raises :class:`RejectedDelivery` if a file is named after a feed but has an unsupported path, since skipping it
    would lose rows. Only Parquet tables and hidden names (starting with a dot or an underscore) are exempt.
    """
    if not folder.has(""):
        raise FileNotFoundError(folder.location)
    feed_files: dict[tuple[Feed, int], list[FileInfo]] = {}
    for file in sorted(
        folder.files(
            lambda name: name.startswith((".", "_")) or name.endswith(".parquet")
        )
    ):
        for feed in feeds:
            if f"/{feed.name}" in f"/{file.name.lower()}":
                if not (path_match := _FEED_FILE_PATTERN.fullmatch(file.name)):
                    raise RejectedDelivery(
                        f"{folder.path(file.name)} is not [<delivery number>/]{feed.name}*.csv"
                    )
                feed_files.setdefault((feed, int(path_match[1] or 1)), []).append(file)
    if feed_files and _has_archives(folder):
        raise RejectedDelivery(
            f"{folder.location} holds both line archives and CSV files, which have no common order"
        )
    return feed_files


def read_listed_files(
    spark: SparkSession,
    folder: Folder,
    feeds: Sequence[Feed],
    feed_files: dict[tuple[Feed, int], list[FileInfo]],
) -> DataFrame:
    """Read lines from some or all files returned by :func:`list_feed_files`, or from the folder's archives."""
    if _has_archives(folder):
        return _read_archives(spark, folder, feeds)
    return read_text_files(
        spark,
        {
            key: [folder.path(f.name) for f in files]
            for key, files in feed_files.items()
        },
    )


def read_text_files(
    spark: SparkSession, files: dict[tuple[Feed, int], list[str]]
) -> DataFrame:
    """Read numbered lines from files grouped by feed and delivery, using each file's path as its ``file_id``.

    Large files are read in parallel splits. Lines are materialized with their position in the split, so
    their order is stable across task retries and if a file changes during the load.
    """
    if not files:
        return spark.createDataFrame([], f"{_POSITION_SCHEMA}, line string").limit(0)
    raw_dfs = [
        spark.read.text(paths).selectExpr(
            f"'{feed.name}' AS feed",
            f"{delivery} AS delivery",
            "_metadata.file_path AS file_id",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
            f"{_decode_sql('CAST(value AS binary)', feed)} AS line",
        )
        for (feed, delivery), paths in files.items()
    ]
    lines_df = materialize(reduce(DataFrame.union, raw_dfs))
    split_keys = ["feed", "delivery", "file_id", "split"]
    running_count_sql = (
        "sum(lines) OVER (PARTITION BY feed, delivery, file_id ORDER BY split)"
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .selectExpr(*split_keys, f"{running_count_sql} - last_serial AS shift")
    )
    joined_df = lookup(
        lines_df, materialize(offsets_df), split_keys, how="inner", skewed=False
    )
    return joined_df.selectExpr(
        "feed", "delivery", "file_id", "serial + shift AS line_no", "line"
    )


def read_archived_reports(spark: SparkSession, location: str) -> DataFrame:
    """Read the lines of the edited reports archived in a folder, treating each file as a separate delivery."""
    archive_path = f"{location}/{EDITED_REPORT_ARCHIVE}"
    lines_df = spark.read.schema("file_id bigint, line_no bigint, line string").parquet(
        archive_path
    )
    return lines_df.selectExpr(
        f"'{EDITED_REPORTS.name}' AS feed", "file_id AS delivery", "*"
    )


def _read_archives(
    spark: SparkSession, folder: Folder, feeds: Sequence[Feed]
) -> DataFrame:
    archive_dfs = []
    if text_feeds := [feed for feed in feeds if feed not in DICTIONARY_FEEDS]:
        lines_df = spark.read.schema(f"{_POSITION_SCHEMA}, line string").parquet(
            folder.path(TEXT_ARCHIVE)
        )
        archive_dfs.append(
            lines_df.filter(col("feed").isin([feed.name for feed in text_feeds]))
        )
    if dictionary_feeds := [feed for feed in feeds if feed in DICTIONARY_FEEDS]:
        lines_df = spark.read.schema(f"{_POSITION_SCHEMA}, line binary").parquet(
            folder.path(BINARY_ARCHIVE)
        )
        when_clauses = " ".join(
            f"WHEN '{feed.name}' THEN {_decode_sql('line', feed)}"
            for feed in dictionary_feeds
        )
        lines_df = lines_df.filter(
            col("feed").isin([feed.name for feed in dictionary_feeds])
        )
        archive_dfs.append(
            lines_df.withColumn("line", expr(f"CASE feed {when_clauses} END"))
        )
    return reduce(DataFrame.unionByName, archive_dfs)


def _has_archives(folder: Folder) -> bool:
    return folder.has(TEXT_ARCHIVE) or folder.has(BINARY_ARCHIVE)


def _decode_sql(bytes_sql: str, feed: Feed) -> str:
    return (
        f"CAST({bytes_sql} AS string)"
        if feed.encoding == "UTF-8"
        else f"decode({bytes_sql}, '{feed.encoding}')"
    )
