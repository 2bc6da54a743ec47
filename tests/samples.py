"""Builders for small test inputs. All measurements, operators and failures are synthetic."""

import gzip
import json
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from probelake.sources.datasets import TABLE_SCHEMAS, with_object_key

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(name: str, records: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(records), schema)


def make_dataframe(
    spark: SparkSession, name: str, records: Sequence[Mapping]
) -> DataFrame:
    """Build a DataFrame from records using the named table's schema."""
    return spark.createDataFrame(arrow_table(name, records))


def write_dataset(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write a dataset as Parquet files. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def measurement(day: str | None = "2024-03-01", **values) -> dict:
    """Build a lake row for a successful measurement. ``values`` overrides the defaults."""
    defaults = {
        "country": "XA",
        "application": "signal",
        "autonomous_system_number": "AS1",
    }
    return {**defaults, "date": day and date.fromisoformat(day), **values}


def blocked(day: str | None = "2024-03-01", **values) -> dict:
    """Build a lake row for a measurement that failed with a connection reset."""
    return measurement(day, **{"failure": "connection_reset", **values})


def line(time: str | None = "2024-03-01 10:00:00", **fields) -> str:
    """Build a raw JSON line for a Signal test. ``fields`` overrides the defaults."""
    defaults = {"probe_cc": "XA", "probe_asn": "AS1", "test_name": "signal"}
    return json.dumps({"measurement_start_time": time, **defaults, **fields})


def failed_line(time: str, **fields) -> str:
    """Build a raw JSON line for a Signal test that failed with a connection reset."""
    return line(
        time, test_keys={"signal_backend_failure": "connection_reset"}, **fields
    )


def make_upload(
    day: str,
    lines: Sequence[str],
    folder: str = "signal",
    name: str = "a.jsonl.gz",
    **path_overrides: str,
) -> list[dict]:
    """Build the raw_lines rows for one uploaded file."""
    file_metadata = {
        "upload_day": date.fromisoformat(day),
        "hour_folder": "00",
        "country_folder": "XA",
        "test_folder": folder,
        "file_name": name,
        **path_overrides,
    }
    return [
        {**file_metadata, "line_no": line_no, "line": text}
        for line_no, text in enumerate(lines, 1)
    ]


def key_of(row: Mapping) -> str:
    """Return the object key of the file containing a raw_lines row."""
    path_parts = (
        row[name]
        for name in ("hour_folder", "country_folder", "test_folder", "file_name")
    )
    return "/".join(["raw", f"{row['upload_day']:%Y%m%d}", *path_parts])


def lines_frame(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    """Convert raw_lines rows to the DataFrame of numbered lines that load jobs expect."""
    return with_object_key(make_dataframe(spark, "raw_lines", rows))


def listed(key: str, size: int = 10, modified: str = "2025-01-01T00:00:00") -> dict:
    """Build one row of a bucket listing."""
    last_modified = datetime.fromisoformat(modified).replace(tzinfo=UTC)
    return {"object_key": key, "size": size, "last_modified": last_modified}


def make_document(entry_id: int, row: Mapping, index_name: str | None = None) -> dict:
    """Build an index export row from a lake row, defaulting to the index for that row's year."""
    body = json.dumps(
        {name: str(value) for name, value in row.items() if value is not None}
    )
    name = f"measurements-{row['date'].year:04}" if index_name is None else index_name
    return {"entry_id": entry_id, "index_name": name, "body": body}


def write_files(bucket_dir: Path, rows: Sequence[Mapping]) -> str:
    """Write raw_lines rows as gzip files under ``bucket_dir``."""
    lines_by_key: dict[str, list[str]] = {}
    for row in rows:
        lines_by_key.setdefault(key_of(row), []).append(row["line"] + "\n")
    for key, lines in lines_by_key.items():
        (bucket_dir / key).parent.mkdir(parents=True, exist_ok=True)
        (bucket_dir / key).write_bytes(gzip.compress("".join(lines).encode()))
    return str(bucket_dir)
