"""Synthetic edge-case rows for every rule, added to the sample datasets for testing."""

from __future__ import annotations

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from logcells.sources.datasets import SCHEMAS, dataset_path
from tests.builders import EVENT_TIME_MS, log_line
from tests.plain_model import salted_key

_NOON = datetime(2025, 3, 3, 12)
_HALF_HOUR_MS = 1_800_000
_FIRST_ID = 10**12


def write(sample_dir: str, output_dir: str) -> None:
    edge_cases = {
        "json_log_lines": _assign_ids("line_id", _json_lines()),
        "pipe_log_lines": _assign_ids("line_id", _pipe_lines()),
        "log_files": [
            {
                "file_path": "json/odd [1]/a+b 100%.log",
                "modified_at": datetime(2025, 3, 9, 2, 30),
            },
            {
                "file_path": "json/odd [1]/empty.log",
                "modified_at": datetime(2025, 3, 20),
            },
        ],
        "cell_records": _assign_ids("record_id", _records()),
        "stored_cells": _versions(),
        "scan_requests": _assign_ids("request_id", _requests()),
        "ad_records": 2 * _assign_ids("ad_event_id", _ad_records()),
    }
    for name in SCHEMAS:
        sample = pq.read_table(dataset_path(sample_dir, name))
        extra = pa.Table.from_pylist(edge_cases.get(name, []), sample.schema)
        pq.write_table(
            pa.concat_tables([extra, sample]), dataset_path(output_dir, name)
        )


def write_empty_datasets(sample_dir: str, output_dir: str) -> None:
    for name in SCHEMAS:
        sample = pq.read_table(dataset_path(sample_dir, name))
        output_table = sample if name == "store_regions" else sample.slice(0, 0)
        pq.write_table(output_table, dataset_path(output_dir, name))


def _assign_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, _FIRST_ID)]


def _json_lines() -> list[dict]:
    lines = [
        *(
            log_line(EVENT_TIME_MS + i * _HALF_HOUR_MS + (i > 2), uid="walker")
            for i in range(5)
        ),
        *(
            log_line(EVENT_TIME_MS + i * 400_000, uid="hot", type=f"t{i % 3}")
            for i in range(200)
        ),
        *(log_line(uid=f"c{i // 2}", tid=f"c{(i + 1) // 2}") for i in range(60)),
        *[log_line(uid="copied")] * 50,
        log_line(uid="甲甲甲甲", type="one"),
        log_line(uid="甲甲甲甲", type="two"),
        log_line(-1, uid=" ", tid2=7),
        log_line(0, list=[]),
        log_line(
            time="own",
            ip=" ",
            list_pos="ext",
            list=[{"pos": 2}, {}, "{}", [{"pos": 3}]],
        ),
        log_line(
            data={"v": "1", "v2": " ", "device": {"pos": None, "": "x"}},
            **{"": "nameless"},
        ),
        log_line(
            data={"device": {}},
            list=[{"n": None, "o": {"a": [1]}, "b": False, "s": "\t"}],
        ),
        log_line(data={"device": None}),
        "",
        '{"ti":1,"ti":2}',
    ]
    paths = [
        "json/odd [1]/a+b 100%.log",
        "json/odd [1]/a+b 100%.log",
        "json/k=v/{unlisted}.log",
    ]
    return [
        {"file_path": paths[i % 3], "raw_line": line} for i, line in enumerate(lines)
    ]


def _pipe_lines() -> list[dict]:
    hot_cell_lines = [f"hot|n|{n}" for n in range(150)]
    files = {
        "pipe/z/a b.log": [
            "\ufeffk|q|marked",
            "k|q|1",
            "k||v",
            "k|e||x",
            "ｒ|q|v",
            "🌱|q|v",
        ],
        "pipe/z/a!.log": ["k|q|9", "k|q|2", "a|a|1", "a|a b|1", *hot_cell_lines],
        "pipe/z/b.log": ["k|q|refused", "", "k|q|", "|q|v"],
    }
    return [
        {"file_path": path, "raw_line": line} for path in files for line in files[path]
    ]


def _records() -> list[dict]:
    def make_record(row_key, family, qualifier, value) -> dict:
        cell = {"col_family": family, "qualifier": qualifier, "cell_value": value}
        return {"row_key": row_key, "cell": cell}

    return [
        make_record("future", "ext", "q", "z"),
        make_record("future", "ext", "q", ""),
        make_record("future", "ext", "q", None),
        make_record(" ", "ext", "", "two\nlines"),
        make_record("", "ext", "q", "v"),
        make_record(None, None, None, None),
        make_record("k", "EXT", "q", "v"),
        {"row_key": "k", "cell": None},
    ]


def _versions() -> list[dict]:
    def make_event_versions(time: datetime) -> list[tuple]:
        key = salted_key("hot||||show", time)
        cells = {
            "uid": "hot",
            "type": "show",
            "time": time.isoformat(timespec="seconds"),
        }
        return [(key, qualifier, value, _NOON) for qualifier, value in cells.items()]

    millisecond = timedelta(milliseconds=1)
    microsecond = timedelta(microseconds=1)
    boundaries = [
        datetime(2025, 3, 3, 6),
        datetime(2025, 3, 4),
        datetime(2025, 3, 4, 18),
    ]
    event_times = [
        *(
            boundary + offset * millisecond
            for boundary in boundaries
            for offset in (-1, 0)
        ),
        *(_NOON + offset * millisecond for offset in range(60)),
        datetime(2025, 3, 9, 2, 30),
        datetime(9999, 12, 31, 8),
        datetime(9999, 12, 31, 16),
    ]
    malformed_keys = [
        "ab|2025-02-30 00:00:00:000|abcdef",
        "ab|2025-03-03 12:00:00:000|abcdef\n",
    ]
    versions = [
        *(version for time in event_times for version in make_event_versions(time)),
        *((key, "time", "2025-03-03T12:00:00", _NOON) for key in malformed_keys),
        *(
            ("hot", "n", str(n // 3 % 2), _NOON + n // 2 * microsecond)
            for n in range(500)
        ),
        ("future", "q", "ahead of any load", datetime(2999, 1, 1)),
        ("edge", "q", "kept", datetime(2025, 3, 5)),
        ("edge", "q", "", datetime(2025, 3, 5, microsecond=1)),
        ("🌱", "", "", _NOON),
    ]
    columns = ("row_key", "qualifier", "cell_value", "written_at")
    return [
        {"col_family": "ext", **dict(zip(columns, version))} for version in versions
    ]


def _requests() -> list[dict]:
    bounds = [
        None,
        _NOON,
        _NOON + timedelta(microseconds=20_500),
        datetime(9999, 12, 31, 16),
    ]
    return [
        {"uid": "hot", "event_type": event_type, "from_time": start, "to_time": end}
        for start in bounds
        for end in bounds
        for event_type in ("show", "show", None)
    ]


def _ad_records() -> list[dict]:
    def make_event(
        uid: str | None, event_type: str | None, seconds: int, flag: str | None = "1"
    ):
        time = datetime(2025, 3, 9, 2) + timedelta(seconds=seconds)
        ad_fields = {"advertiser": "odd", "creative": "cr", "redirect_app_id": "app"}
        event_fields = {"event_type": event_type, "valid_flag": flag}
        return {"uid": uid, "time_text": time.isoformat(), **ad_fields, **event_fields}

    stages = ("show", "click", "install", "pay")
    return [
        *(
            make_event(uid, stage, 0)
            for uid in ("same-second", "", None, " ")
            for stage in stages
        ),
        *(make_event("backwards", stage, -4_000 * i) for i, stage in enumerate(stages)),
        *(
            make_event("hot", stages[n * 7 % 11 % 4], n * 97 % 9_000, "01"[n % 5 > 0])
            for n in range(200)
        ),
        make_event("edge", "show", 0),
        make_event("edge", "show", 0),
        make_event("edge", "click", 1_800),
        make_event("edge", "click", 1_801, None),
        make_event("edge", "install", 1_801 + 86_400),
        make_event("edge", "install", 1_802 + 86_400),
        make_event("untyped", None, 0),
        {**make_event("leap", "show", 0), "time_text": "2025-02-29T00:00:00"},
        {**make_event("padded", "show", 0), "time_text": "2025-03-01T00:00:00 "},
    ]
