"""Executor-side object store access through Arrow: directory listing and gzip file reads.

Spark's file sources need every path on the driver before a scan starts, and skip files whose names
begin with ``_`` or ``.``. This module takes paths from DataFrame rows instead, so it can list or
read any number of files, regardless of name.
"""

import json
import re
import sys
import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from probelake.sources import gzip_lines, s3_settings
from probelake.sources.gzip_lines import MISSING, CorruptFileError, read_line_chunks
from probelake.sources.s3_settings import arrow_options

# Pickle these modules by value so executors do not need the package installed.
for module in (sys.modules[__name__], gzip_lines, s3_settings):
    cloudpickle.register_pickle_by_value(module)

_MOUNT_TABLES = "fs.viewfs.mounttable."
SETTING_PREFIXES = (s3_settings.PREFIX, _MOUNT_TABLES)

CHUNK_BYTES = 8 << 20

Batches = Iterator[pa.RecordBatch]


class ObjectStore:
    """A client for any Arrow-supported file system, using Hadoop settings for S3 and ViewFS."""

    def __init__(self, hadoop_settings: Mapping[str, str] | None = None) -> None:
        self._settings = dict(hadoop_settings or {})
        self._connections: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}

    def _connect(self, scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
        if scheme not in ("s3", "s3a", "s3n"):
            return fs.FileSystem.from_uri(f"{scheme}://{authority}/")
        options = arrow_options(self._settings, authority)
        if not options.keys() & {"region", "endpoint_override"}:
            options["region"] = fs.resolve_s3_region(authority)
        return fs.S3FileSystem(**options), authority

    def _behind_mount(self, mount_table: str, path: str) -> str:
        """Resolve a ViewFS path to its target URI using the mount table."""
        link_prefix = f"{_MOUNT_TABLES}{mount_table or 'default'}.link"
        mount = path
        while mount and f"{link_prefix}.{mount}" not in self._settings:
            mount = mount.rpartition("/")[0]
        target = self._settings.get(
            f"{link_prefix}.{mount}" if mount else f"{link_prefix}Fallback"
        )
        if target is None:
            raise ValueError(f"the mount table {mount_table!r} has no link for {path}")
        return target.rstrip("/") + path.removeprefix(mount)

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a fully qualified URI to a file system and path, without percent-decoding."""
        scheme, authority, path = re.fullmatch(
            r"(?s)(\w+):(?://([^/]*))?(.*)", uri
        ).groups("")
        if scheme == "viewfs":
            return self.locate(self._behind_mount(authority, path))
        if (scheme, authority) not in self._connections:
            self._connections[scheme, authority] = self._connect(scheme, authority)
        file_system, base = self._connections[scheme, authority]
        return file_system, base.rstrip("/") + path

    def list_folders(
        self, listings: Batches, bucket_uri: str, recursive: bool
    ) -> Batches:
        """Expand each directory in a listing (a row with a null size) into its contents."""
        file_system, root = self.locate(f"{bucket_uri}/")
        for batch in listings:
            yield batch.filter(batch["size"].is_valid())
            for folder in batch.filter(batch["size"].is_null())[
                "object_key"
            ].to_pylist():
                selector = fs.FileSelector(
                    root + folder, allow_not_found=True, recursive=recursive
                )
                entries = [
                    info
                    for info in file_system.get_file_info(selector)
                    if info.is_file or not recursive
                ]
                if entries:
                    keys = [info.path.removeprefix(root) for info in entries]
                    sizes = [info.size if info.is_file else None for info in entries]
                    mtimes = [info.mtime for info in entries]
                    yield pa.record_batch([keys, sizes, mtimes], batch.schema)

    def read_lines(
        self, file_batches: Batches, fault_dir: str | None = None
    ) -> Batches:
        """Explode each row into one row per line of the file at ``path``, adding line_no and line.

        Missing and corrupt files are logged to ``fault_dir`` if it is set; otherwise the task fails.
        """
        for files in file_batches:
            file_indices = []
            line_numbers = []
            lines = []
            buffered_bytes = 0
            faults = []
            for file_index, uri in enumerate(files["path"].to_pylist()):
                lines_read = 0
                try:
                    for chunk in self._line_chunks(uri):
                        file_indices += [file_index] * len(chunk)
                        line_numbers += range(
                            lines_read + 1, lines_read + len(chunk) + 1
                        )
                        lines += chunk
                        lines_read += len(chunk)
                        buffered_bytes += sum(map(len, chunk)) + len(uri) * len(chunk)
                        if buffered_bytes >= CHUNK_BYTES:
                            yield _build_line_batch(
                                files, file_indices, line_numbers, lines
                            )
                            file_indices, line_numbers, lines, buffered_bytes = (
                                [],
                                [],
                                [],
                                0,
                            )
                except CorruptFileError as error:
                    fault, reason = error.args
                    if fault_dir is None:
                        raise OSError(f"{uri} is {fault}: {reason}") from error
                    folder = files["test_folder"][file_index].as_py()
                    faults.append(
                        dict(path=uri, test_folder=folder, fault=fault, reason=reason)
                    )
            if faults:
                self._write_records(fault_dir, faults)
            yield _build_line_batch(files, file_indices, line_numbers, lines)

    def _line_chunks(self, uri: str) -> Iterator[list[bytes]]:
        file_system, path = self.locate(uri)
        try:
            stream = file_system.open_input_stream(path, compression=None)
        except (FileNotFoundError, NotADirectoryError) as error:
            raise CorruptFileError(MISSING, "the bucket has no such object") from error
        with stream:
            yield from read_line_chunks(stream, CHUNK_BYTES)

    def _write_records(self, folder_uri: str, records: list[dict]) -> None:
        """Write records to a new JSON Lines file, hidden from readers until it is complete."""
        file_system, folder = self.locate(folder_uri)
        name = f"{uuid.uuid4().hex}.json"
        file_system.create_dir(folder)
        with file_system.open_output_stream(f"{folder}/_{name}") as stream:
            stream.write(
                "".join(json.dumps(record) + "\n" for record in records).encode()
            )
        file_system.move(f"{folder}/_{name}", f"{folder}/{name}")


def _build_line_batch(
    files: pa.RecordBatch,
    file_indices: list[int],
    line_numbers: list[int],
    lines: list[bytes],
) -> pa.RecordBatch:
    return (
        files.drop_columns("path")
        .take(pa.array(file_indices, pa.int32()))
        .append_column("line_no", pa.array(line_numbers, pa.int64()))
        .append_column("line", pa.array(lines, pa.binary()))
    )
