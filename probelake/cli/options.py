"""Shared CLI options and the library objects built from them."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from probelake.plans.compaction import TARGET_FILE_BYTES
from probelake.plans.daily import RETRY_DELAY
from probelake.runtime import new_scratch_path
from probelake.schema import LISTING_SCHEMA, to_ddl
from probelake.sources.archive import Bucket, GzipFileReader
from probelake.sources.catalog import CATALOG_TESTS, CATALOG_YEARS, Catalog
from probelake.sources.gzip_lines import MISSING
from probelake.sources.index import BulkFiles, IndexFolder, IndexTarget, elasticsearch
from probelake.sources.lake import LAYOUTS, Lake
from probelake.sources.paths import ANY_FILE_AGE
from probelake.sources.quarantine import Quarantine
from probelake.sources.register import CopyRegister
from probelake.sources.specs import (
    APPS,
    SOURCES,
    SourceSpec,
    declare_source,
    extra_columns,
)

# Exit code for a job that completed but could not fully read some input files.
EXIT_INVALID_INPUT = 3

_CLUSTER_SCHEME = "es://"
_BULK_SCHEME = "bulk:"


def _parse_year_range(text: str) -> range:
    first, _, last = text.partition("-")
    return range(int(first), int(last or first) + 1)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_source(text: str) -> SourceSpec:
    try:
        return SOURCES.get(text) or declare_source(**json.loads(Path(text).read_text()))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"no known test and no declaration: {error}"
        ) from error


_OPTIONS = {
    "bucket": {"help": "URI of the bucket or folder that holds raw/"},
    "listing": {
        "help": "folder of Parquet listings of the bucket, which streams follow"
    },
    "catalog": {"help": "folder of the catalogue"},
    "lake": {"help": "folder of the lake"},
    "layout": {"choices": LAYOUTS, "help": "the folders of a new lake (default: day)"},
    "quarantine": {"help": "folder for what is rejected"},
    "index": {
        "help": f"a folder or, for loads, {_CLUSTER_SCHEME}HOSTS or {_BULK_SCHEME}FOLDER"
    },
    "index-option": {
        "type": _parse_key_value,
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "option for the Elasticsearch connector",
    },
    "state": {"help": "folder for the job's own records and tables"},
    "output": {"help": "new folder for the result"},
    "data-dir": {
        "help": "folder of Parquet exports, for inputs that no other option gives"
    },
    "sources": {
        "type": _parse_source,
        "nargs": "+",
        "default": APPS,
        "help": "test folders, or JSON files that declare one (default: the four apps)",
    },
    "tests": {
        "nargs": "+",
        "default": CATALOG_TESTS,
        "help": "test folders to catalogue",
    },
    "years": {
        "type": _parse_year_range,
        "default": CATALOG_YEARS,
        "help": "such as 2024 or 2020-2025",
    },
    "first-day": {"type": date.fromisoformat, "help": "first day, as yyyy-MM-dd"},
    "last-day": {"type": date.fromisoformat, "help": "last day, as yyyy-MM-dd"},
    "run-date": {"type": date.fromisoformat, "help": "default: today in UTC"},
    "application": {"help": "the app as its measurements name it"},
    "ignore-missing-files": {
        "action": "store_true",
        "help": "exit with 0 despite missing files",
    },
    "register": {"help": "folder that records which files hold each line, for purges"},
    "withdrawn": {"help": "Parquet table with the object_key of each withdrawn file"},
    "legacy": {"help": "Parquet folder of the lake that earlier jobs wrote"},
    "retry-delay": {
        "type": _parse_seconds,
        "default": RETRY_DELAY,
        "metavar": "SECONDS",
    },
    "target-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "file size to aim at",
    },
    "every": {
        "type": _parse_seconds,
        "metavar": "SECONDS",
        "help": "keep running at this interval",
    },
    "word": {"help": "the word to search for"},
    "size": {"type": int, "default": 500, "help": "the number of hits to return"},
}


@dataclass(frozen=True)
class Context:
    """The Spark session and parsed options for a command."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def archive(self) -> GzipFileReader:
        """The raw file reader. Records read errors beside the job's tables or in scratch space."""
        base_path = getattr(self.options, "lake", None) or getattr(
            self.options, "state", None
        )
        is_report = "name" in self.options
        return GzipFileReader().salvaging(
            new_scratch_path(self.spark, "faults")
            if is_report
            else f"{base_path}/_faults"
        )

    def reading_status(self) -> int:
        """Return the exit code based on the file read errors recorded so far."""
        if "archive" not in vars(self):
            return 0
        read_errors = self.archive.report_faults(self.spark)
        if getattr(self.options, "ignore_missing_files", False):
            del read_errors[MISSING]
        return EXIT_INVALID_INPUT if read_errors else 0

    def bucket(self) -> Bucket:
        """Return the upload bucket."""
        return Bucket(self.spark, self.options.bucket)

    def listing(self) -> DataFrame:
        """Read the object listing if provided, otherwise list the bucket for the selected years."""
        if self.options.listing:
            return self.spark.read.schema(to_ddl(LISTING_SCHEMA)).parquet(
                self.options.listing
            )
        years = self.options.years
        return self.bucket().list_objects(date(years[0], 1, 1), date(years[-1], 12, 31))

    def catalog(self) -> Catalog:
        """Return the stored file catalog."""
        return Catalog(self.spark, self.options.catalog)

    def register(self) -> CopyRegister | None:
        """Return the register that tracks each line's source files, if configured."""
        return (
            CopyRegister(self.spark, self.options.register)
            if self.options.register
            else None
        )

    def lake(self, *additional_columns: str) -> Lake:
        """Return the lake, with the extra columns of all built-in and user-defined sources."""
        source_columns = extra_columns(
            [*SOURCES.values(), *getattr(self.options, "sources", ())]
        )
        layout = LAYOUTS.get(self.options.layout)
        return Lake(
            self.spark,
            self.options.lake,
            layout,
            [*source_columns, *additional_columns],
        )

    def quarantine(self) -> Quarantine:
        """Return the quarantine table for rejected lines."""
        return Quarantine(self.spark, self.options.quarantine)

    def index_folder(self) -> IndexFolder:
        """Return the directory-backed index, for commands that need to read it."""
        if self.options.index.startswith((_CLUSTER_SCHEME, _BULK_SCHEME)):
            raise SystemExit(
                "this command reads the index, so --index has to be a plain folder"
            )
        return IndexFolder(self.spark, self.options.index)

    def index(self) -> IndexTarget:
        """Return the index sink: an Elasticsearch cluster, bulk request files or a directory."""
        target = self.options.index
        if target.startswith(_CLUSTER_SCHEME):
            options = dict(self.options.index_option or ())
            source_columns = extra_columns(getattr(self.options, "sources", ()))
            return elasticsearch(
                target.removeprefix(_CLUSTER_SCHEME), options, source_columns
            )
        if target.startswith(_BULK_SCHEME):
            return BulkFiles(target.removeprefix(_BULK_SCHEME))
        return self.index_folder()

    def arriving_lines(self) -> DataFrame:
        """Return a stream of raw lines from the uploads referenced by new listing files."""
        folders = [source.folder for source in self.options.sources]
        return self.archive.stream_lines(
            self.bucket().uploads_in(self.arriving_listing(), folders)
        )

    def arriving_listing(self) -> DataFrame:
        """Return a stream of entries from new listing files."""
        reader = self.spark.readStream.schema(to_ddl(LISTING_SCHEMA)).options(
            **ANY_FILE_AGE
        )
        return reader.parquet(self.options.listing)

    def deliver(self, result: DataFrame) -> None:
        """Write the result as Parquet if ``--output`` is set, otherwise print its first rows."""
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(truncate=60)


@dataclass(frozen=True)
class Command:
    """A command handler with its required and optional options."""

    run: Callable[[Context], int | None]
    required: Sequence[str]
    optional: Sequence[str]
    names: Sequence[str] = ()


def command(
    required: str, optional: str = "", names: Sequence[str] = ()
) -> Callable[..., Command]:
    """Return a decorator that defines a command with its options and any NAME argument choices."""
    return lambda handler: Command(handler, required.split(), optional.split(), names)


def add_options(parser: argparse.ArgumentParser, subcommand: Command) -> None:
    """Register a command's handler and arguments on its subparser."""
    parser.set_defaults(run=subcommand.run)
    if subcommand.names:
        parser.add_argument(
            "name", choices=subcommand.names, metavar="NAME", help="%(choices)s"
        )
    for name in (*subcommand.required, *subcommand.optional):
        parser.add_argument(
            f"--{name}", required=name in subcommand.required, **_OPTIONS[name]
        )
