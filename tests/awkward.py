"""Seeded synthetic edge-case dataset with many ties, nulls and deliberately malformed text."""

import json
import random
from datetime import date, timedelta

from tests.samples import make_document, key_of, line, listed, make_upload

COUNTRIES = [
    *["XA"] * 8,
    *("NA", "NO", "007", "xa", "ZZ", "QF", "", None),
    *(
        "a/b=c%20 ",
        "Ünï",
        "X" * 300,
        "__HIVE_DEFAULT_PARTITION__",
        "__OTHER__",
        "{*}",
        "\x00",
    ),
]
APPLICATIONS = [
    *["signal", "telegram", "whatsapp"] * 4,
    "facebook_messenger",
    "Сигнал",
    "",
    None,
]
NETWORKS = ["AS1", "AS1", "AS1", "AS2", "AS3", "AS10", "AS0", "", None]
NAMES = [
    "Alpha Net",
    "ALPHA NET ",
    "Béta",
    "Béta",
    "Гамма",
    "😀 Tel",
    "～",
    " ",
    "",
    None,
]
FLAGS = [
    None,
    None,
    "false",
    "false",
    "False",
    "true",
    "TRUE",
    "tRuE",
    "1",
    "true ",
    "",
]
STATUSES = [None, "ok", "ok", "ok", "blocked", "BLOCKED", ""]
FAILURES = [
    *[None] * 14,
    *(
        "dns_nxdomain_error",
        "connection_reset",
        "ssl_unknown_authority",
        "connection_refused",
    ),
    *(
        "generic_timeout_error",
        "Timeout after 12 ms",
        "timeouts",
        "peer 10.0.0.7\nleft ٣",
        "",
    ),
]
FOLDERS = [
    "whatsapp",
    "telegram",
    "signal",
    "facebookmessenger",
    "webconnectivity",
    "WhatsApp",
]
UPLOAD_DAYS = [
    *(
        "2019-12-31",
        "2020-01-01",
        "2023-06-01",
        "2024-02-29",
        "2024-12-31",
        "2025-01-01",
    ),
    *("2025-04-09", "2025-04-10", "2025-04-10", "2025-04-11"),
]
BAD_TIMES = [
    *(
        None,
        "",
        1709287200,
        ["2024-03-01 10:00:00"],
        "2024-3-1 10:00:00",
        "2024-03-01T10:00:00",
    ),
    *(
        "2023-02-29 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        "0000-01-01 00:00:00",
    ),
    *(
        "2024-03-01 10:00:00.5",
        "2024-03-01 10:00:00\n",
        " 2024-03-01 10:00:00",
        "2024-03-01",
    ),
]
MALFORMED_LINES = [
    *("", " \t ", "null", "42", '"text"', "{bad json", "<html>busy</html>", " ", "{}"),
    *(
        f"[{line()}]",
        line() + line(),
        line() + " trailing",
        line() + "," + line(),
        line()[:-9],
    ),
    *(line() + "]}", line().replace('"', "'"), f"  {line()}\t", line() + "\r"),
    '{"probe_cc":"QF","url":"ends with:",'
    '"test_keys":{"a:":"b","a\\"b":1,"n":1,"n":"x"},"k":1,"k":[]}',
]


def _random_raw_line(rng: random.Random, folder: str) -> str:
    day = rng.choice(
        ["2024-12-31", "2025-01-01"] * 4 + ["1969-12-31", "2036-02-29", "0987-06-05"]
    )
    start_time = (
        f"{day} {rng.choice([0, 0, 5, 6, 12, 18, 23]):02}:00:{rng.choice([0, 0, 1]):02}"
    )

    def random_flag():
        return rng.choice([True, False, False, False, "TRUE", 1, None])

    def random_failure():
        return rng.choice([*FAILURES, 104, {"code": 104}, ["eof_error"]])

    def random_attempt():
        status = rng.choice(
            [{"failure": None}, {"failure": "connection_reset"}, "lost", None]
        )
        address = rng.choice(["192.0.2.1", "192.0.2.2", None])
        port = rng.choice([443, "443", None])
        return rng.choice(
            [{"ip": address, "port": port, "status": status}] * 8 + [7, None, []]
        )

    test_keys = {
        "tcp_connect": rng.choice(
            [[random_attempt() for _ in range(3)]] * 4 + [[], random_attempt(), "none"]
        ),
        **{
            f"{app}_failure": random_failure()
            for app in ("whatsapp_web", "telegram_web", "page")
        },
        **{
            f"{app}_status": rng.choice(STATUSES)
            for app in ("whatsapp_web", "signal_backend")
        },
        **{
            f"{app}_blocking": random_flag()
            for app in ("telegram_http", "telegram_tcp", "facebook_dns")
        },
        "signal_backend_failure": random_failure(),
        "verdict": rng.choice(
            [{"dns": random_flag(), "tcp": random_flag()}, "none", None]
        ),
    }
    record = {
        "measurement_start_time": (
            rng.choice(BAD_TIMES) if rng.random() < 0.12 else start_time
        ),
        "measurement_uid": rng.choice(
            [None, "", 7, "7", *[f"m{n}" for n in range(30)]]
        ),
        "annotations": rng.choice(
            [{"platform": "ios"}, {}, "", '{"platform":"ios"}', [{}], 3]
        ),
        "test_keys": rng.choice([test_keys] * 6 + ["oops", [test_keys], None]),
        "probe_cc": rng.choice([*COUNTRIES, *["XA"] * 20, 7]),
        "probe_asn": rng.choice(NETWORKS),
        "probe_network_name": rng.choice(NAMES),
        "resolver_network_name": rng.choice(NAMES),
        "test_name": rng.choice([*[folder] * 25, *APPLICATIONS]),
        "input": rng.choice([None, "https://site.example/?q= "]),
        "dns_blocking": random_flag(),
        "failure": random_failure(),
        "software_name": rng.choice(["probe", "probe", None]),
        "software_version": rng.choice(["1.0", "1.1", 2]),
        "Probe_CC": "ignored",
    }
    fields = rng.sample(list(record.items()), len(record) - rng.choice([0, 0, 1]))
    separators = rng.choice([(",", ":"), (", ", ": "), (" ,", " :\t")])
    return json.dumps(
        dict(fields), separators=separators, ensure_ascii=rng.random() < 0.5
    )


def _random_raw_lines(rng: random.Random) -> list[dict]:
    rows = []
    uploaded_lines = [line("2025-01-01 00:00:00")]
    for i, day in enumerate(UPLOAD_DAYS):
        for folder in FOLDERS:
            new_lines = [_random_raw_line(rng, folder) for _ in range(12)]
            uploaded_lines += new_lines
            lines = [
                *new_lines,
                *rng.choices(uploaded_lines, k=3),
                *[uploaded_lines[0]] * 6,
                *rng.sample(MALFORMED_LINES, 3),
            ]
            filename = (
                rng.choice(["a", 'copy "1", [x] {y} 100%25', "b+c=d"]) + f"{i}.jsonl.gz"
            )
            rows += make_upload(
                day, lines, folder, filename, hour_folder=rng.choice(["1", "1-b", "23"])
            )
            rows += make_upload(
                day, rng.sample(new_lines, 2), folder, f"again{i}.jsonl.gz"
            )
            rows += make_upload(day, [""], folder, f"blank{i}.jsonl.gz")
            rows += make_upload(
                day, [_random_raw_line(rng, folder)], folder, f"{i}.jsonl.gz.tmp"
            )
    return rows


def _random_listing(rng: random.Random, keys: list[str]) -> list[dict]:
    edge_case_keys = [
        "raw/20240229/00/XA/whatsapp/telegram/both.jsonl.gz",
        "raw/20240301/signal/signal/twice.jsonl.gz",
        'raw/20240302/00/XA/signal/ é, "quoted" \\" #\tand\nbroken\r\nlines\r.jsonl.gz',
        "raw/20240303////.jsonl.gz",
        "raw/20240303/00/XA/signal/",
        "raw/20240304/00/XA/signalproxy/x.tar.gz",
        "raw/20240305/00/XA/signal/x.JSONL.GZ",
        "raw/20240305/00/XA/signal/x.jsonl.gz ",
        "raw/20230229/00/XA/signal/x.jsonl.gz",
        "raw/2024031/00/XA/signal/x.jsonl.gz",
        "raw/202403011/00/XA/signal/x.jsonl.gz",
        "raw/20250601/00/XA/telegram/last.jsonl.gz",
        "raw/20260101/00/XA/signal/x.jsonl.gz",
        "staging/raw/20240301/00/XA/signal/x.jsonl.gz",
        "",
    ]
    sizes = [0, 1, 1, 65_535, 65_536, 1 << 20, 128 << 20, (128 << 20) + 1, 1 << 40]
    times = ["2025-01-01T00:00:00", "2025-01-01T00:00:00", "2030-06-30T23:59:59.250000"]
    sampled_keys = [key for key in keys if rng.random() < 0.85]
    return [
        listed(key, rng.choice(sizes), rng.choice(times))
        for key in sampled_keys + edge_case_keys
    ]


def _random_lake_row(rng: random.Random) -> dict:
    dense_day = date(2023, 12, 20) + timedelta(
        rng.choice([*range(20), 24, 25, 28, 33, 48, 49])
    )
    sparse_day = date(2024, 9, 1) + timedelta(rng.randrange(200))
    day = rng.choice(
        [*[dense_day] * 10, *[sparse_day] * 6, None, date(1970, 1, 1), date(987, 6, 5)]
    )
    is_outage = day == date(2023, 12, 25) and rng.random() < 0.9
    return {
        "platform": rng.choice(
            ["android", "Android ", "ios", "", " ", "unknown", None]
        ),
        "date": day,
        "autonomous_system_number": rng.choice(NETWORKS),
        "country": rng.choice(COUNTRIES),
        "telecommunication_company": rng.choice(NAMES),
        "resolver_network": rng.choice([*NAMES, "Public DNS"]),
        "application": rng.choice(APPLICATIONS),
        "dns_blocking": rng.choice([*FLAGS, *[None] * 8]),
        "tcp_blocking": rng.choice([*FLAGS, *[None] * 20]),
        "failure": (
            "generic_timeout_error"
            if is_outage
            else rng.choice([*FAILURES, *[None] * 15])
        ),
        "status": rng.choice([*STATUSES, *[None] * 10]),
    }


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build the edge-case tables deterministically, keyed by table name."""
    rng = random.Random(7)
    raw_lines = _random_raw_lines(rng)
    keys = list(dict.fromkeys(map(key_of, raw_lines)))
    base_rows = [_random_lake_row(rng) for _ in range(2500)]
    hot_key_row = {
        **base_rows[0],
        "date": date(2025, 2, 3),
        "application": "whatsapp",
        "country": "XA",
    }
    lake_rows = [
        *base_rows,
        *rng.choices(base_rows, k=300),
        *[hot_key_row] * 1400,
        {},
        {},
    ]

    indexed_rows = [*rng.choices(base_rows[:600], k=900), *[hot_key_row] * 1450]
    entry_ids = rng.sample(range(-(10**15), 10**15), len(indexed_rows))
    index_docs = [
        make_document(
            entry_id, row, None if row["date"] and rng.random() < 0.99 else index_name
        )
        for entry_id, row in zip(entry_ids, indexed_rows)
        for index_name in [
            rng.choice(["measurements-2021", "Measurements-2024", "a b/c=*", ""])
        ]
    ]
    edge_case_bodies = [
        *MALFORMED_LINES,
        '{"date":"2024-02-30"}',
        '{"date":"2024-2-3"}',
        '{"date":"2024-02-03"} trailing',
        '{"date":"2024-02-03","country":7,"application":"sign\\u0061l","failure":"(TIMEOUT)"}',
    ]
    index_docs += [
        {"entry_id": entry_id, "index_name": "measurements-2024", "body": body}
        for entry_id, body in enumerate(edge_case_bodies)
    ]
    return {
        "raw_lines": raw_lines,
        "object_listing": _random_listing(rng, keys),
        "earlier_listing": [
            *_random_listing(rng, keys),
            listed("raw/20210101/0/XA/signal/gone.jsonl.gz"),
        ],
        "lake_rows": lake_rows,
        "index_docs": index_docs,
        "countries": [
            {"country": "XA", "country_name": "Exa", "map_region": "North"},
            {"country": "NA", "country_name": "Enna", "map_region": None},
            {"country": "UN", "country_name": "Unmeasured", "map_region": "South"},
        ],
    }
