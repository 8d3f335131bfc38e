"""Tests that compare reports on small synthetic datasets with hand-computed results."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logcells.cli import QUERIES
from logcells.sources.datasets import SCHEMAS, dataset_path
from tests.builders import EVENT_TIME_MS, log_line
from tests.compare import assert_rows
from tests.plain_model import row_key, salted_key

DAY = date(2025, 3, 9)
DAY_MILLIS = 86_400_000
START = datetime(2025, 3, 9, 2, 30, 0, 120_000)
KEY = row_key(log_line())


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the given datasets to Parquet and runs a named query on them."""

    def run_query(name: str, **datasets: list[dict]):
        for dataset, rows in datasets.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[dataset]))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), dataset_path(str(tmp_path), dataset)
            )
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def at(offset_seconds: float) -> datetime:
    return START + timedelta(seconds=offset_seconds)


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def lines(*raw_lines: str, path: str = "a.log") -> list[dict]:
    return [
        {"line_id": i, "file_path": path, "raw_line": line}
        for i, line in enumerate(raw_lines)
    ]


def make_cell_version(
    key: str, qualifier: str, value: str, offset_seconds: int = 0
) -> dict:
    cell = {
        "row_key": key,
        "col_family": "ext",
        "qualifier": qualifier,
        "cell_value": value,
    }
    return {**cell, "written_at": at(offset_seconds)}


def make_record(key: str, family: str, value: str | None) -> dict:
    cell = {"col_family": family, "qualifier": "q", "cell_value": value}
    return {"record_id": 0, "row_key": key, "cell": cell}


def make_ad_event(
    uid: str, event_type: str, offset_seconds: int = 0, **fields: str | None
) -> dict:
    time_text = at(offset_seconds).isoformat(timespec="seconds")
    return {
        "uid": uid,
        "event_type": event_type,
        "time_text": time_text,
        "advertiser": "A",
    } | fields


def duplicate_events(*events: dict) -> list[dict]:
    return 2 * [{"ad_event_id": i, **event} for i, event in enumerate(events)]


def regions(**hosts: str | None) -> list[dict]:
    hosts_by_start_key = {"": "first", **hosts}
    return [
        {"start_key": start_key, "host_name": host}
        for start_key, host in hosts_by_start_key.items()
    ]


def test_ad_delivery_rollup(run):
    events = duplicate_events(
        make_ad_event("u", "show", creative="c"),
        make_ad_event("", "show", creative="c", valid_flag="1"),
        make_ad_event("u", "click", creative="c"),
        make_ad_event("bot", "click", creative="c", valid_flag="0"),
        make_ad_event("v", "install"),
        make_ad_event("w", "show", time_text="2025-02-30T00:00:00"),
    )
    totals = (None, None, None, 1, 2, 1, 1, 2, 0.5)
    assert_rows(
        run("ad_delivery_rollup", ad_records=events),
        [
            (DAY, 0, None, *totals),
            *((DAY, depth, "A", *totals) for depth in (1, 2, 3)),
            (DAY, 4, "A", None, None, "c", 1, 2, 1, 0, 1, 0.5),
            (DAY, 4, "A", None, None, None, 0, 0, 0, 1, 1, None),
        ],
    )


def test_ad_conversion_funnel(run):
    events = duplicate_events(
        *(
            make_ad_event("at once", stage)
            for stage in ("pay", "install", "click", "show")
        ),
        *(
            make_ad_event("too early", stage, offset)
            for stage, offset in (("show", 5), ("click", 4))
        ),
        *(
            make_ad_event("skips", stage, offset)
            for offset, stage in enumerate(("show", "install", "click", "pay"))
        ),
        make_ad_event("", "show"),
        make_ad_event("unshown", "click", advertiser="B"),
    )
    expected = [("A", 3, 2, 1, 1), ("B", 0, 0, 0, 0)]
    assert_rows(run("ad_conversion_funnel", ad_records=events), expected)


def test_ad_event_enrichment(run):
    timestamps = [at(offset).replace(microsecond=0) for offset in (1, 1, 3)]
    cells = [("level", "a"), ("level", "b"), ("", "")]
    stored_cells = [
        make_cell_version("u", *cell) | {"written_at": ts}
        for cell, ts in zip(cells, timestamps)
    ]
    events = duplicate_events(
        *(make_ad_event("u", "show", offset) for offset in (0, 1, 9)),
        make_ad_event("U", "pay", 9),
    )
    assert_rows(
        run("ad_event_enrichment", ad_records=events, stored_cells=stored_cells),
        [
            (0, {}, None),
            (1, {"level": "b"}, timestamps[0]),
            (2, {"level": "b", "": ""}, timestamps[2]),
            (3, {}, None),
        ],
    )


def test_log_user_sessions(run):
    raw_lines = [
        *[log_line()] * 2,
        log_line(EVENT_TIME_MS + 1_800_000, type="click", list=[{}, 7, {}]),
        log_line(EVENT_TIME_MS + 3_600_001, uid=" ", tid="u1", list=[]),
    ]
    assert_rows(
        run("log_user_sessions", json_log_lines=lines(*raw_lines)),
        [("u1", START, at(1800), 2, 3, 2), ("u1", at(3600.001), at(3600.001), 1, 0, 1)],
    )


def test_sdk_version_adoption(run):
    raw_lines = [
        *[log_line(data={"v": "1", "v2": "2 "}, tid="d")] * 2,
        log_line(data={"v": "1", "v2": " "}, tid="d"),
        log_line(data={"v": 1}, tid=" ", list=[]),
        log_line(),
    ]
    assert_rows(
        run("sdk_version_adoption", json_log_lines=lines(*raw_lines)),
        [(DAY, "2 ", 1, 1, 0.25), (DAY, "1", 2, 1, 0.5), (DAY, "", 1, 0, 0.25)],
    )


def test_cell_value_history(run):
    writes = [("a", 0), ("a", 1), ("a", 2), ("b", 2), ("", 3), ("", 3), ("a", 4)]
    periods = [(1, "a", at(0), at(2)), (2, "b", at(2), at(3)), (3, "", at(3), at(4))]
    assert_rows(
        run(
            "cell_value_history",
            stored_cells=[make_cell_version("k", "q", *write) for write in writes],
        ),
        [("k", "q", *period) for period in [*periods, (4, "a", at(4), None)]],
    )


def test_table_identity_scans(run):
    keys = [salted_key("u||||show", at(offset)) for offset in range(3)]
    stored_cells = [
        make_cell_version(key, "q", "")
        for key in [*keys, *keys, salted_key("v||||show", at(1))]
    ]
    scan_params = [
        ("show", None, None),
        ("show", at(1), at(2)),
        ("show", at(2), at(0)),
        (None, None, None),
    ]
    requests = [
        {
            "request_id": i,
            "uid": "u",
            "event_type": event_type,
            "from_time": start,
            "to_time": end,
        }
        for i, (event_type, start, end) in enumerate(scan_params)
    ]
    assert_rows(
        run("table_identity_scans", stored_cells=stored_cells, scan_requests=requests),
        [
            (0, 3, keys[0], keys[2]),
            (1, 1, keys[1], keys[1]),
            (2, 0, None, None),
            (3, 0, None, None),
        ],
    )


def test_region_split_plan(run):
    stored_cells = [
        make_cell_version(key, "q", "v")
        for key in ("aa1", "ab1", "ac1", "mm1", "mm1", "mm2")
    ]
    assert_rows(
        run(
            "region_split_plan",
            stored_cells=stored_cells,
            store_regions=regions(m="h", x="h"),
        ),
        [
            ("", 15, 3, b"ab".hex(), 5),
            ("m", 15, 1, None, None),
            ("x", 0, 0, None, None),
        ],
    )


def test_row_key_audit(run):
    keys = [salted_key("u||||show", at(i / 1000)) for i in range(4)]
    valid_cells = {"uid": "u", "type": "show", "time": "2025-03-09T02:30:00"}
    stored_cells = [
        *(
            make_cell_version(key, *cell)
            for key in [*keys[:3], "guest"]
            for cell in valid_cells.items()
        ),
        make_cell_version(keys[1], "uid", "edited", 1),
        make_cell_version(keys[2], "time", "2025-03-09T02:30:01", 1),
        make_cell_version(keys[3], "uid", "u"),
    ]
    original_hash = md5("u||||show")[:8]
    edited_hash = md5("edited||||show")[:8]
    verdicts = [
        ("ok", original_hash),
        ("hash_mismatch", edited_hash),
        ("time_mismatch", original_hash),
        ("incomplete", None),
    ]
    assert_rows(
        run("row_key_audit", stored_cells=stored_cells),
        [
            ("guest", "unsalted", None),
            *((key, *verdict) for key, verdict in zip(keys, verdicts)),
        ],
    )


def test_table_copy_checksums(run):
    latest_cells = [("é1a", "q", "new"), ("é1a", "r", ""), ("é", "q", "v")]
    hash_a, hash_b, hash_c = (
        int(md5("\0".join(cell))[:15], 16) for cell in latest_cells
    )
    stored_cells = [
        make_cell_version("é1a", "q", "old", -1),
        *(make_cell_version(*cell) for cell in latest_cells * 2),
    ]
    expected = [("é1", 1, 2, hash_a ^ hash_b), ("é", 1, 1, hash_c)]
    assert_rows(run("table_copy_checksums", stored_cells=stored_cells), expected)


def test_json_key_catalog(run):
    first_line = log_line(
        data={"device": {"": None}}, list=[{"k": 1}, {"k": "1"}, {"k": {"deep": 1}}]
    )
    second_line = log_line(EVENT_TIME_MS + DAY_MILLIS, list=[{"k": " ", "K": True}])
    next_day = date(2025, 3, 10)
    assert_rows(
        run(
            "json_key_catalog",
            json_log_lines=lines(first_line, second_line, log_line(type="")),
        ),
        [
            *(("ext", key, "string", 2, 0, DAY, next_day) for key in ("uid", "type")),
            ("ext", "list", "array", 2, 0, DAY, next_day),
            ("device", "", "null", 1, 1, DAY, DAY),
            *(
                ("item", "k", json_type, 1, 0, DAY, DAY)
                for json_type in ("number", "object")
            ),
            ("item", "k", "string", 2, 1, DAY, next_day),
            ("item", "K", "boolean", 1, 0, next_day, next_day),
        ],
    )


def test_late_arrival_report(run):
    rows = lines(log_line(), log_line(), log_line(EVENT_TIME_MS + 2 * DAY_MILLIS))
    rows += lines(log_line(uid="u2"), path="b.txt") + lines(
        log_line(), path="unlisted.log"
    )
    arrival_date = date(2025, 3, 10)
    file_listing = [
        {"file_path": path, "modified_at": at(86_400)} for path in ("a.log", "b.txt")
    ]
    assert_rows(
        run("late_arrival_report", json_log_lines=rows, log_files=file_listing),
        [
            (arrival_date, DAY, 1, 3, 2, 2),
            (arrival_date, date(2025, 3, 11), -1, 1, 1, 1),
        ],
    )


def test_row_key_collisions(run):
    first_uid_by_hash = {}
    uid_pairs = (
        (uid, first_uid_by_hash.setdefault(md5(f"{uid}||||show")[:8], uid))
        for uid in count()
    )
    hash_collisions = [
        log_line(uid=uid)
        for uid in next(pair for pair in uid_pairs if pair[0] != pair[1])
    ]
    truncation_collisions = [
        log_line(uid="甲甲甲甲", type=event_type) for event_type in ("one", "two")
    ]
    raw_lines = [
        log_line(),
        log_line(),
        log_line(n=1),
        *truncation_collisions,
        *hash_collisions,
        *[log_line(uid="copied")] * 2,
    ]
    assert_rows(
        run("row_key_collisions", json_log_lines=lines(*raw_lines)),
        [
            (KEY, 3, 2, 1, "same_identity", 0),
            (row_key(truncation_collisions[0]), 2, 2, 2, "cut_identity", 3),
            (row_key(hash_collisions[0]), 2, 2, 2, "short_hash", 5),
        ],
    )


def test_overwritten_value_report(run):
    raw_lines = [
        log_line(list=[{"pos": 1}, {"pos": 2}]),
        log_line(list=[{"pos": 3}]),
        log_line(uid="u2"),
    ]
    assert_rows(
        run("overwritten_value_report", json_log_lines=lines(*raw_lines * 2)),
        [
            ("list_pos", 2, 1, 2, 3),
            *((qualifier, 2, 0, 0, 1) for qualifier in ("uid", "type", "time", "ip")),
        ],
    )


def test_load_reconciliation(run):
    result_df = run(
        "load_reconciliation",
        json_log_lines=lines(log_line(list=[{"pos": 1}, {}]), "")
        + lines(log_line(), path="backlog"),
        pipe_log_lines=lines("k|q|v", "k|q|v", "|q|v", "k|q|", path="backlog"),
        cell_records=[
            make_record("", "x", None),
            make_record("k", "x", None),
            make_record("k", "ext", None),
            make_record("k", "ext", ""),
        ],
    )
    assert_rows(
        result_df,
        [
            ("json", "a.log", "accepted", 1, 9),
            ("json", "a.log", "blank_line", 1, 0),
            ("json", "backlog", "not_scanned", 1, 0),
            ("pipe", "backlog", "accepted", 2, 2),
            *(
                ("pipe", "backlog", reason, 1, 0)
                for reason in ("empty_key", "too_few_fields")
            ),
            ("records", "", "accepted", 1, 1),
            *(
                ("records", "", reason, 1, 0)
                for reason in ("empty_key", "bad_family", "null_field")
            ),
        ],
    )


def test_load_change_preview(run):
    stored_cells = [
        make_cell_version(KEY, "uid", "old", -1),
        make_cell_version(KEY, "uid", "u1"),
        make_cell_version(KEY, "ip", " "),
    ]
    rows = lines(log_line(), log_line(uid="new")) + lines(log_line(n=1), path="backlog")
    assert_rows(
        run("load_change_preview", json_log_lines=rows, stored_cells=stored_cells),
        [
            ("uid", 1, 0, 0, 1),
            ("ip", 1, 0, 1, 0),
            *((qualifier, 1, 1, 0, 0) for qualifier in ("type", "time", "list_pos")),
        ],
    )


def test_host_load_forecast(run):
    result_df = run(
        "host_load_forecast",
        json_log_lines=lines(log_line(), log_line()),
        pipe_log_lines=lines("a|q|longer", "a|q|v", "m|q|v", "x|q|four"),
        cell_records=[make_record("n", "ext", "v"), make_record("n", "other", "v")],
        store_regions=regions(m="first", x=None),
    )
    event_bytes = 5 * len(KEY) + len("uidu1typeshowlist_pos1iptime2025-03-09T02:30:00")
    assert_rows(
        result_df,
        [
            ("json", "first", 1, 5, event_bytes, 1.0),
            ("pipe", "first", 2, 2, 6, 0.5),
            ("pipe", None, 1, 1, 6, 0.5),
            ("records", "first", 1, 1, 3, 1.0),
        ],
    )


def test_log_device_cells(run):
    device = {"net": "4g", "os": None, "blank": " "}
    line = log_line(
        data={"device": device}, list=[7, {"os": " x", "NET": "no"}, {"net": "wifi"}]
    )
    cells = [
        (0, "device_net", None, "4g"),
        (0, "device_os", " x", None),
        (1, "device_net", "wifi", "4g"),
    ]
    assert_rows(
        run("log_device_cells", json_log_lines=lines(line, log_line())),
        [(0, item_index, KEY, *cell) for item_index, *cell in cells],
    )


def test_table_ad_record_export(run):
    cells = [
        ("time", "any"),
        ("adGroup", "a"),
        ("adGroup", "b"),
        ("valid", ""),
        ("UID", "no"),
    ]
    stored_cells = [
        make_cell_version("timeless", "uid", "u"),
        *(make_cell_version("k", *cell) for cell in cells),
    ]
    [row] = run("table_ad_record_export", stored_cells=stored_cells).collect()
    non_null_fields = {
        name: value for name, value in row.asDict().items() if value is not None
    }
    assert non_null_fields == {
        "row_key": "k",
        "time_text": "any",
        "ad_group": "b",
        "valid_flag": "",
    }
