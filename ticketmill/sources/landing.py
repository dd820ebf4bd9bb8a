"""The landing folder: gzipped JSON lines under ``ingest_date=<day>``, exactly as they were fetched.

Each page of an extraction run is one file, named ``run_<run id>_page_<number>.json.gz``.
Its content is handled as *lines*: rows of ``file_path`` (below the landing folder) and ``line_text``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.json_text import parse_record
from ticketmill.functions.text import is_blank
from ticketmill.schema import SERVICE_FIELDS
from ticketmill.session import configure
from ticketmill.storage.files import HadoopDirectory
from ticketmill.storage.scratch import make_scratch_path

# A restored file that is too large for one reader continues in files named <path><CONTINUATION_MARKER><number>.gz.
CONTINUATION_MARKER = ".continued-"

_DATE_PARTITION_PREFIX = "ingest_date="
_PAGE_FILE_PATTERN = r"/run_(\w+)_page_(\d+)\.json\.gz$"
_TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


class LandingZone:
    """A landing directory. Records are read only from date partitions; the cursor and other files are ignored."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.folder = HadoopDirectory(spark, path)

    @classmethod
    def scratch(cls, spark: SparkSession) -> LandingZone:
        """Return a new, empty landing zone in the session's shared scratch directory."""
        return cls(spark, make_scratch_path(spark, "landing"))

    def files(self, day: date | None = None) -> list[str]:
        """List the relative paths of the files that landed on ``day``, or on any day if it is omitted."""
        partitions = [f"{_DATE_PARTITION_PREFIX}{day}"] if day else self._days()
        entries = (
            (partition, name)
            for partition in partitions
            for name in self.folder.entries(partition)
        )
        return [
            f"{partition}/{name}"
            for partition, name in entries
            if not name.startswith(("_", "."))
        ]

    def run_files(self, run_time: datetime, first_page: int = 0) -> list[str]:
        """List the files written by the run at ``run_time``, starting from ``first_page``."""
        return [
            path
            for page_no, path in self._pages(run_time).items()
            if page_no >= first_page
        ]

    def next_page(self, run_time: datetime) -> int:
        """Return the run's next page number, so that a rerun with the same ``run_time`` never overwrites files."""
        return max(self._pages(run_time), default=-1) + 1

    def lines(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the lines of the given files, or of all landed files by default."""
        paths = [
            self.folder.child(name)
            for name in (self._days() if files is None else files)
        ]
        return _as_lines(self.spark.read.options(**_TEXT_OPTIONS).text(paths))

    def line_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the lines as a stream that processes each file once per checkpoint location."""
        # By default, Spark skips new files whose modification time is more than a week old.
        reader = self.spark.readStream.options(**_TEXT_OPTIONS, maxFileAge="36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return _as_lines(reader.text(self.folder.child(f"{_DATE_PARTITION_PREFIX}*")))

    def _days(self) -> list[str]:
        return [
            name
            for name in self.folder.entries()
            if name.startswith(_DATE_PARTITION_PREFIX)
        ]

    def _pages(self, run_time: datetime) -> dict[int, str]:
        matches = filter(
            None,
            (
                re.search(_PAGE_FILE_PATTERN, path)
                for path in self.files(run_time.date())
            ),
        )
        return {
            int(match[2]): match.string
            for match in matches
            if match[1] == run_id(run_time)
        }


def run_id(run_time: datetime) -> str:
    """Return the id of the extraction run at ``run_time``."""
    return f"{run_time:%Y%m%dT%H%M%SZ}"


def page_path(run_time: datetime, page_no: Column) -> Column:
    """Build the ``file_path`` for a page of the run at ``run_time``."""
    return F.format_string(
        f"{_DATE_PARTITION_PREFIX}{run_time.date()}/run_{run_id(run_time)}_page_%04d.json.gz",
        page_no,
    ).alias("file_path")


def parse_run_and_page() -> list[Column]:
    """Extract ``run_id`` and ``page_no`` from ``file_path``."""
    run, page = (
        F.regexp_extract("file_path", _PAGE_FILE_PATTERN, group) for group in (1, 2)
    )
    return [run.alias("run_id"), page.try_cast("int").alias("page_no")]


def is_in_date_partition() -> Column:
    """Return whether ``file_path`` is inside a date partition."""
    return F.col("file_path").startswith(_DATE_PARTITION_PREFIX)


def ingest_date() -> Column:
    """Extract the ``ingest_date`` partition value from ``file_path``."""
    return (
        F.regexp_extract("file_path", f"^{_DATE_PARTITION_PREFIX}([^/]*)", 1)
        .try_cast("date")
        .alias("ingest_date")
    )


def parse_raw_rows(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into the 44 string fields (all null if it is not a JSON object) and ``file_path``."""
    return lines.filter(~is_blank("line_text")).select(
        F.inline(F.array(parse_record("line_text", SERVICE_FIELDS))), "file_path"
    )


def add_lineage_columns(raw_df: DataFrame) -> DataFrame:
    """Convert raw rows to bronze rows by adding the ingestion timestamp and source file."""
    return raw_df.withColumns(
        {"_ingested_at": F.current_timestamp(), "_source_file": F.col("file_path")}
    ).drop("file_path")


def parse_landed_records(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace ``line_text`` with the given string ``fields``, keeping only JSON objects from date partitions."""
    record = parse_record("line_text", fields)
    return (
        lines.filter(is_in_date_partition())
        .select("*", F.inline(F.array_compact(F.array(record))))
        .drop("line_text")
    )


def _as_lines(text_df: DataFrame) -> DataFrame:
    # Spark reports URL-encoded paths in which a plus sign is literal, so escape it before decoding.
    path_suffix = (
        f"substring_index(_metadata.file_path, '/{_DATE_PARTITION_PREFIX}', -1)"
    )
    path = rf"regexp_replace({path_suffix}, r'{re.escape(CONTINUATION_MARKER)}[1-9]\d*\.gz\z', '')"
    return text_df.selectExpr(
        f"'{_DATE_PARTITION_PREFIX}' || url_decode(replace({path}, '+', '%2B')) AS file_path",
        "value AS line_text",
    )
