"""Tests for listing and reading objects in the archive bucket."""

import gzip
import io
import os
import zlib
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from probelake.runtime import overriding, parallelism
from probelake.sources.archive import Bucket, GzipFileReader, object_store
from probelake.sources.catalog import catalog_entries
from probelake.sources.gzip_lines import CorruptFileError, read_line_chunks
from probelake.sources.object_store import ObjectStore
from probelake.sources.s3_settings import UnsupportedSettingError, arrow_options
from tests.comparing import to_multiset, collect_rows
from tests.samples import make_dataframe, key_of, listed, make_upload, write_files

DAY = date(2024, 2, 29)


def put_object(bucket_dir, key, content: bytes):
    (bucket_dir / key).parent.mkdir(parents=True, exist_ok=True)
    (bucket_dir / key).write_bytes(content)
    os.utime(bucket_dir / key, (86_400, 86_400))


def read_listed(bucket: Bucket):
    entries_df = catalog_entries(bucket.list_objects(DAY, DAY), bucket_uri=bucket.uri)
    return GzipFileReader().lines_of(entries_df)


def read_day(bucket: Bucket, day: date, folders: list[str], reader=GzipFileReader()):
    return reader.lines_of(bucket.uploads_of_day(day, folders))


def test_lists_objects_recursively_within_date_range(spark, tmp_path):
    expected_objects = {
        "raw/20240229/note.txt": b"abc",
        "raw/20240229/00/empty.jsonl.gz": b"",
        'raw/20240229/00/XA/signal/é "x", 100%25.jsonl.gz': b"not even gzip",
        "raw/20241231/00/XA/signal/deep/er/_x": b"a",
    }
    for key, content in {
        **expected_objects,
        "raw/20250101/00/x": b"",
        "staging/20240229/x": b"",
    }.items():
        put_object(tmp_path, key, content)
    listing_df = Bucket(spark, str(tmp_path)).list_objects(
        date(2024, 1, 1), date(2024, 12, 31)
    )
    assert to_multiset(listing_df) == to_multiset(
        (key, len(content), datetime(1970, 1, 2))
        for key, content in expected_objects.items()
    )


def test_reads_all_lines_with_source_metadata(spark, tmp_path):
    rows = make_upload(
        "2024-02-29", ["one", "", "ü\u2028ö", "x" * 200_000], name='a "b", [c].jsonl.gz'
    )
    rows += make_upload("2024-02-29", ["two"], "telegram")
    lines_df = read_listed(Bucket(spark, write_files(tmp_path / "a b%20{c}", rows)))
    assert to_multiset(lines_df) == to_multiset(
        (key_of(row), DAY, row["test_folder"], row["line_no"], row["line"])
        for row in rows
    )


def test_both_read_paths_handle_line_endings_bom_and_multi_member_gzip(spark, tmp_path):
    prefix = "raw/20240229/00/XA/signal"
    put_object(
        tmp_path,
        f"{prefix}/windows.jsonl.gz",
        gzip.compress(b"\xef\xbb\xbfa\r\nb\rc\r\n\r\nd"),
    )
    put_object(
        tmp_path,
        f"{prefix}/joined.jsonl.gz",
        gzip.compress(b"e\nf") + gzip.compress(b"g\n"),
    )
    put_object(tmp_path, f"{prefix}/short.jsonl.gz", gzip.compress(b"h\n"))
    put_object(tmp_path, f"{prefix}/nothing.jsonl.gz", b"")
    bucket = Bucket(spark, str(tmp_path))
    expected = to_multiset((text,) for text in ["a", "b\rc", "", "d", "e", "fg", "h"])
    assert to_multiset(read_listed(bucket).select("line")) == expected
    assert to_multiset(read_day(bucket, DAY, ["signal"]).select("line")) == expected


def test_streams_large_file_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr("probelake.sources.object_store.CHUNK_BYTES", 64)
    texts = [b"x" * (i * 7 % 150) for i in range(300)]
    put_object(tmp_path, "big.jsonl.gz", gzip.compress(b"\n".join(texts) + b"\n"))
    files = pa.record_batch(
        {"path": [f"file:{tmp_path}/big.jsonl.gz"], "test_folder": ["signal"]}
    )
    batches = list(ObjectStore().read_lines(iter([files])))
    lines = pa.Table.from_batches(batches)
    assert lines["line"].to_pylist() == texts
    assert lines["line_no"].to_pylist() == list(range(1, 301))
    assert max(batch.num_rows for batch in batches) < 10


def test_missing_file_fails_read_unless_in_salvage_mode(spark, tmp_path):
    bucket = Bucket(spark, str(tmp_path))
    key = "raw/20240229/00/XA/signal/gone.jsonl.gz"
    entries_df = catalog_entries(
        make_dataframe(spark, "object_listing", [listed(key)]), bucket_uri=bucket.uri
    )
    reader = GzipFileReader().salvaging(f"{tmp_path}/_faults")
    assert [reader.lines_of(entries_df).count() for _ in range(2)] == [0, 0]
    assert reader.report_faults(spark) == {"missing": 1}
    assert collect_rows(reader.faults(spark).select("path")) == [
        (f"{bucket.uri}/{key}",)
    ]
    with pytest.raises(PythonException, match="gone.jsonl.gz"):
        GzipFileReader().lines_of(entries_df).count()


@pytest.mark.parametrize("chunk_bytes", [5, 1 << 20])
def test_truncated_file_yields_all_complete_lines_before_raising(chunk_bytes):
    compressed = gzip.compress(b"".join(b"line %d\n" % i**3 for i in range(40)))
    for length in range(1, len(compressed)):
        *expected, _ = (
            zlib.decompressobj(31).decompress(compressed[:length]).split(b"\n")
        )
        lines = []
        with pytest.raises(CorruptFileError, match="truncated"):
            for chunk in read_line_chunks(io.BytesIO(compressed[:length]), chunk_bytes):
                lines += chunk
        assert lines == expected


def test_daily_listing_includes_hidden_files_and_prunes_other_test_folders(
    spark, tmp_path
):
    names = ["a.jsonl.gz", "_b.jsonl.gz", ".c.jsonl.gz"]
    rows = [
        row
        for name in names
        for row in make_upload("2024-02-29", ["x"], name=name, hour_folder="_1")
    ]
    bucket = Bucket(spark, write_files(tmp_path, rows))
    # A symlink loop makes any attempt to list this directory fail.
    excluded_dir = tmp_path / "raw/20240229/_1/XA/webconnectivity"
    excluded_dir.mkdir()
    (excluded_dir / "loop").symlink_to(excluded_dir / "loop")
    keys_df = bucket.uploads_of_day(DAY, ["signal"]).select("object_key")
    assert to_multiset(keys_df) == to_multiset((key_of(row),) for row in rows)


def test_daily_read_returns_only_completed_uploads_for_requested_tests(spark, tmp_path):
    rows = make_upload("2024-02-29", ["wanted"]) + make_upload(
        "2024-03-01", ["next day"]
    )
    rows += make_upload("2024-02-29", ["unfinished"], name="a.jsonl.gz.tmp")
    rows += make_upload("2024-02-29", ["look-alike"], "signalproxy")
    rows += make_upload("2024-02-29", ["too deep"], "signal/signal")
    bucket = Bucket(spark, write_files(tmp_path, rows))
    put_object(
        tmp_path,
        "raw/20240229/00/XA/whatsapp/a.jsonl.gz",
        b"made-up damage that is never read",
    )
    assert collect_rows(read_day(bucket, DAY, ["signal"]).select("line")) == [
        ("wanted",)
    ]
    assert read_day(bucket, DAY, ["telegram"]).isEmpty()
    assert read_day(bucket, date(2024, 1, 1), ["signal"]).isEmpty()


def test_repartitions_only_lines_from_large_files(spark, tmp_path):
    rows = make_upload("2024-02-29", [f"large {i}" for i in range(2000)])
    rows += make_upload("2024-02-29", ["small"] * 50, "telegram")
    bucket = Bucket(spark, write_files(tmp_path, rows))
    entries_df = catalog_entries(bucket.list_objects(DAY, DAY), bucket_uri=bucket.uri)
    for lines_df in (
        GzipFileReader(large_file_bytes=1000).lines_of(entries_df),
        read_day(
            bucket, DAY, ["signal", "telegram"], GzipFileReader(large_file_bytes=1000)
        ),
    ):
        assert to_multiset(lines_df.select("line")) == to_multiset(
            (row["line"],) for row in rows
        )
        partitions_df = lines_df.select("test_folder", spark_partition_id()).distinct()
        partition_counts = dict(
            collect_rows(partitions_df.groupBy("test_folder").count())
        )
        assert partition_counts == {"signal": parallelism(spark), "telegram": 1}


def test_executor_s3_client_uses_session_settings(spark):
    # The credentials and endpoint are fake, and no connection is made.
    settings = {
        "fs.s3a.access.key": "made-up-key",
        "fs.s3a.secret.key": "made-up-secret",
        "fs.s3a.endpoint": "storage.example",
        "fs.s3a.endpoint.region": "eu-central-1",
    }
    with overriding(spark, settings):
        file_system, path = object_store(spark).locate(
            "s3a://archive/raw/a b%20.jsonl.gz"
        )
    assert path == "archive/raw/a b%20.jsonl.gz"
    assert file_system == fs.S3FileSystem(
        access_key="made-up-key",
        secret_key="made-up-secret",
        endpoint_override="storage.example",
        region="eu-central-1",
        scheme="https",
        force_virtual_addressing=True,
    )


PROVIDER = "aws.credentials.provider"


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({"connection.ssl.enabled": "false"}, {"scheme": "http"}),
        (
            {"endpoint": "http://s.example:9000"},
            {"scheme": "http", "endpoint_override": "s.example:9000"},
        ),
        (
            {"endpoint": "s.example", "path.style.access": "true"},
            {"force_virtual_addressing": False},
        ),
        (
            {"path.style.access": "true"},
            {"endpoint_override": "s3.us-east-1.amazonaws.com"},
        ),
        (
            {"endpoint.region": "a", "bucket.archive.endpoint.region": "b"},
            {"region": "b"},
        ),
        (
            {"endpoint.region": "a", "bucket.other.endpoint.region": "b"},
            {"region": "a"},
        ),
        ({PROVIDER: "a.AnonymousAWSCredentialsProvider"}, {"anonymous": True}),
        ({PROVIDER: "a.DefaultAWSCredentialsProviderChain"}, {"scheme": "https"}),
        (
            {PROVIDER: "a.AssumedRoleCredentialProvider", "assumed.role.arn": "r"},
            {"role_arn": "r"},
        ),
    ],
)
def test_maps_s3a_settings_to_arrow_options(settings, expected):
    options = arrow_options(
        {f"fs.s3a.{name}": value for name, value in settings.items()}, "archive"
    )
    assert options.items() >= expected.items()


def test_maps_s3a_proxy_to_arrow_options():
    proxy = arrow_options({"fs.s3a.proxy.host": "proxy.example"}, "archive")[
        "proxy_options"
    ]
    assert (proxy["scheme"], proxy["host"], proxy["port"]) == (
        "http",
        "proxy.example",
        80,
    )


@pytest.mark.parametrize(
    ("name", "value"),
    [
        (PROVIDER, "example.OwnProvider"),
        ("encryption.algorithm", "SSE-C"),
        ("requester.pays.enabled", "true"),
        ("signing-algorithm", "S3SignerType"),
    ],
)
def test_rejects_unsupported_s3a_settings(spark, name, value):
    with overriding(spark, {f"fs.s3a.{name}": value}):
        store = object_store(spark)
    with pytest.raises(UnsupportedSettingError, match=name):
        store.locate("s3a://archive/raw")
