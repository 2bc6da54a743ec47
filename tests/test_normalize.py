"""Tests for parsing and normalizing raw lines. The corrupt lines below are synthetic."""

import hashlib
import json
import random
from contextlib import suppress
from datetime import date, datetime

import pytest

from probelake.operators.normalize import (
    validate_lines,
    distinct_measurements,
    normalize,
)
from probelake.runtime import overriding
from probelake.sources.specs import declare_source
from tests.comparing import to_multiset, collect_rows
from tests.samples import line, lines_frame, make_upload

RESULT_COLUMNS = ("dns_blocking", "tcp_blocking", "failure", "status")


def read(spark, lines, *columns, folder="signal"):
    lines_df = lines_frame(spark, make_upload("2024-03-02", lines, folder))
    return collect_rows(normalize(lines_df).orderBy("line_no").select(*columns))


@pytest.mark.parametrize(
    ("folder", "expected"),
    [
        ("whatsapp", ["dns_blocking", "tcp_blocking", "whatsapp_web_failure"]),
        (
            "telegram",
            ["telegram_http_blocking", "telegram_tcp_blocking", "telegram_web_failure"],
        ),
        ("signal", ["dns_blocking", "tcp_blocking", "signal_backend_failure"]),
        (
            "facebookmessenger",
            ["facebook_dns_blocking", "facebook_tcp_blocking", "failure"],
        ),
    ],
)
def test_folder_determines_result_field_mapping(spark, folder, expected):
    nested_fields = [
        *("whatsapp_web_failure", "whatsapp_web_status", "facebook_dns_blocking"),
        *("signal_backend_failure", "signal_backend_status", "facebook_tcp_blocking"),
        *("telegram_http_blocking", "telegram_tcp_blocking"),
        *("telegram_web_failure", "telegram_web_status"),
    ]
    text = line(
        test_keys={name: name for name in nested_fields},
        **{name: name for name in RESULT_COLUMNS},
    )
    status = expected[-1].replace("failure", "status")
    http_flag = "telegram_http_blocking" if folder == "telegram" else None
    assert read(spark, [text], *RESULT_COLUMNS, "http_blocking", folder=folder) == [
        (*expected, status, http_flag)
    ]


def test_non_string_values_are_serialized_as_json(spark):
    values = [True, 1, {"code": 104}, ["eof"], "é\n", "", None]
    expected = ["true", "1", '{"code":104}', '["eof"]', "é\n", "", None]
    lines = [line(dns_blocking=value) for value in values]
    assert read(spark, lines, "dns_blocking") == [(text,) for text in expected]


def test_struct_type_mismatch_nulls_only_its_nested_fields(spark):
    invalid_values = ["oops", "", 3, [{"platform": "ios"}], '{"platform":"ios"}', None]
    lines = [
        line(annotations=value, test_keys=value, dns_blocking=True)
        for value in invalid_values
    ]
    rows = read(spark, lines, "platform", "failure", "dns_blocking", "date", "reason")
    assert rows == [(None, None, "true", date(2024, 3, 1), None)] * len(invalid_values)


def test_duplicate_json_key_uses_last_correctly_typed_value(spark):
    prefix = line(annotations={"platform": "ios"})[:-1]
    lines = [
        f'{prefix},"annotations":{value}}}'
        for value in ('{"platform":"linux"}', "null", "7")
    ]
    assert read(spark, lines, "platform") == [("linux",), (None,), ("ios",)]


def test_line_that_is_not_a_single_json_object_is_malformed_with_null_fields(spark):
    valid = line()
    lines = [
        valid[:-1],
        valid + valid,
        f"{valid},{valid}",
        f"{valid} x",
        f"[{valid}]",
        "null",
    ]
    lines += [
        valid.replace('"', "'"),
        valid.replace('"XA"', "NaN"),
        valid + "]}",
        "\u00a0",
    ]
    assert (
        read(spark, lines, "reason", "country", "date")
        == [("malformed", None, None)] * 10
    )


def test_blank_lines_are_dropped_without_rejection_reason(spark):
    assert read(spark, ["", " \t"], "reason") == []
    validated_df = validate_lines(
        lines_frame(spark, make_upload("2024-03-02", ["", " \t"]))
    )
    assert (
        collect_rows(validated_df.select("reason", "start_time")) == [(None, None)] * 2
    )


def test_date_requires_valid_timestamp_in_exact_format(spark):
    invalid_timestamps = [
        "",
        17,
        "2024-3-1 10:00:00",
        "2024-03-01T10:00:00Z",
        "2023-02-29 10:00:00",
    ]
    invalid_timestamps += [
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:00.1",
        "2024-03-01 10:00:00\n",
    ]
    lines = [line(None), "{}", *map(line, invalid_timestamps)]
    expected = ["missing_time"] * 2 + ["bad_time"] * len(invalid_timestamps)
    assert read(spark, lines, "reason", "date") == [
        (reason, None) for reason in expected
    ]


def test_timestamps_are_utc_regardless_of_session_time_zone(spark):
    with overriding(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        rows = read(spark, [line("2024-03-10 02:30:00")], "start_time", "date")
    assert rows == [(datetime(2024, 3, 10, 2, 30), date(2024, 3, 10))]


def test_only_empty_country_and_application_become_null(spark):
    text = line(probe_cc="", test_name="", probe_asn="")
    assert read(
        spark, [text], "country", "application", "autonomous_system_number"
    ) == [(None, None, "")]


def test_deduplicates_only_byte_identical_lines(spark):
    text = line(probe_network_name="Béta")
    padded_text = text + " "
    rows = make_upload("2024-03-05", [text, text, padded_text]) + make_upload(
        "2024-03-02", [text]
    )
    deduplicated_df = distinct_measurements(normalize(lines_frame(spark, rows)))
    assert to_multiset(
        deduplicated_df.select("doc_id", "first_upload_day")
    ) == to_multiset(
        [
            (hashlib.sha256(text.encode()).hexdigest(), date(2024, 3, 2)),
            (hashlib.sha256(padded_text.encode()).hexdigest(), date(2024, 3, 5)),
        ]
    )


@pytest.mark.parametrize(
    ("schema", "extra", "complaint"),
    [
        (["result"], {"url": "input"}, "outside the schema"),
        (["result"], {"date": "result"}, "cannot be a mapped column"),
        (["result", "result.code"], {}, "as text and as an object"),
        (["result", "a..b"], {}, "not a field path"),
    ],
)
def test_invalid_source_declaration_is_rejected(schema, extra, complaint):
    with pytest.raises(ValueError, match=complaint):
        declare_source(
            "vpn", schema, {**dict.fromkeys(RESULT_COLUMNS, "result"), **extra}
        )


def test_source_declaration_must_map_every_lake_column():
    with pytest.raises(ValueError, match="without a field"):
        declare_source("vpn", ["result"], {"status": "result"})


def parse_with_json_module(text: str) -> tuple:
    """Parse a Signal line and return its rejection reason, country, platform and failure."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def get_field(path: str) -> str | None:
        value = record
        for name in path.split("."):
            value = value.get(name) if isinstance(value, dict) else None
        compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        return value if isinstance(value, str | None) else compact_json

    try:
        record = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        record = None
    start_time = get_field("measurement_start_time")
    reason = "missing_time" if isinstance(record, dict) else "malformed"
    if start_time is not None:
        reason = "bad_time"
        with suppress(ValueError):
            if str(datetime.strptime(start_time, "%Y-%m-%d %H:%M:%S")) == start_time:
                reason = None
    nested_values = get_field("annotations.platform"), get_field(
        "test_keys.signal_backend_failure"
    )
    return reason, get_field("probe_cc") or None, *nested_values


def test_parsing_matches_json_module_on_fuzzed_lines(spark):
    rng = random.Random(5)
    fragments = [*'{}[]",:\\ \t\r0-é', "null", "true", "NaN", "//", "],"]
    fragments += ['],"items":[', ',null],"closed":true}']
    values = [
        "null",
        '""',
        '"x"',
        "7",
        "[]",
        "[{}]",
        "{}",
        '{"platform":[1,{"a":null}]}',
    ]
    field_names = ["probe_cc", "measurement_start_time", "fault", "items"]

    def make_fuzzed_line() -> str:
        annotations, failure = (json.loads(rng.choice(values)) for _ in range(2))
        text = line(
            annotations=annotations, test_keys={"signal_backend_failure": failure}
        )
        for _ in range(rng.randrange(3)):
            extra_field = f'"{rng.choice(field_names)}":{rng.choice(values)}'
            text = rng.choice(
                [f"{{{extra_field},{text[1:]}", f"{text[:-1]},{extra_field}}}"]
            )
        for _ in range(rng.randrange(3)):
            offset = rng.choice([0, len(text), len(text), rng.randrange(len(text))])
            text = (
                text[:offset]
                + rng.choice(fragments + values)
                + text[offset + rng.randrange(2) :]
            )
        return text

    lines = [make_fuzzed_line() for _ in range(30_000)]
    rows = read(spark, lines, "reason", "country", "platform", "failure")
    mismatches = [
        (text, row)
        for text, row in zip(lines, rows)
        if row != parse_with_json_module(text)
    ]
    assert (len(rows), mismatches) == (len(lines), [])
