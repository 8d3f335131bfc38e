"""Tests for parsing JSON lines into cells. The malformed and edge-case lines are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

import pytest

from logcells.operators import json_logs, log_cells
from logcells.reports import log_quality
from tests import plain_model as model
from tests.builders import EVENT_TIME_MS, make_lines_df, log_line, values
from tests.compare import assert_rows

LINE_VALIDATION_CASES = [
    ("", "blank_line"),
    (" \t\u2003\x1c", "blank_line"),
    ("\xa0", "malformed"),
    ("not json", "malformed"),
    ("[1]", "malformed"),
    ("null", "malformed"),
    (log_line()[:-1], "malformed"),
    (log_line().replace('"', "'"), "malformed"),
    (log_line(n=float("nan")), "malformed"),
    (log_line().replace('"pos":1', '"pos":01'), "malformed"),
    (log_line().replace('"pos":1', '"pos":{"a":[{"b":1,"\\u0062":2}]}'), "malformed"),
    (log_line().replace("u1", "u\t1"), "malformed"),
    ("{}", "no_data"),
    (json.dumps({"ti": EVENT_TIME_MS, "data": "{}"}), "no_data"),
    (log_line().replace('"data"', '"Data"'), "no_data"),
    *(
        (log_line(ti), "no_time")
        for ti in (None, True, "1.5", " 1", "", [1], "1e3", 1e300, 2**70)
    ),
    (log_line(253_402_300_800_000), "no_time"),
    (log_line(-62_135_596_800_001), "no_time"),
    (log_line(data={"ext": "{}", "device": {"os": "x"}}), "no_ext"),
    (log_line(data={"ext": {"uid": "u"}, "device": '{"os":"x"}'}), "no_list"),
    (log_line(uid=" ", tid="\u3000", uid2=None), "no_identity"),
    (log_line(type="\n", list=None), "no_type"),
    *((log_line(list=value), "bad_list") for value in (None, {}, "[{}]", 1)),
    *(
        (log_line(data={"device": value}), "bad_device")
        for value in (None, "{}", [], "")
    ),
    *((log_line(ti), "accepted") for ti in (0, -1, "-12", 1.75, -1.75, 1.7e12)),
    (log_line(253_402_300_799_999), "accepted"),
    (log_line(-62_135_596_800_000), "accepted"),
    (log_line(-12_219_724_800_000), "accepted"),
    (log_line(uid=None, tid2=0), "accepted"),
    (log_line(uid={}, type=[]), "accepted"),
    (log_line(uid="\xa0", list=[]), "accepted"),
    (log_line(uid="甲🌱é"), "accepted"),
    (f"\t {log_line()} trailing }} text", "accepted"),
    (
        log_line().replace('"data"', '"d\\u0061ta"').replace('"list"', '"l\\u0069st"'),
        "accepted",
    ),
    (log_line(note="é\\" * 20_000).replace('"pos":1', '"pos":1.10'), "accepted"),
]

_LONG_NUMBERS = ["1" * 25, "0.1" + "23" * 12]
_NUMBERS = [
    "1",
    "-0",
    "2.0",
    "1.50",
    "1E3",
    "1e-7",
    "0.0001",
    "12345678.5",
    *_LONG_NUMBERS,
]
_STRINGS = [
    *(
        json.dumps(text, ensure_ascii=False)
        for text in ("", " ", "a b", "🌱", "{}", '"1.50\\#"')
    ),
    *(
        json.dumps(text)
        for text in ("\n", "é🌱", "\\", "1.50\\#", "\x1c", "null", "%s")
    ),
    r'"a\/b"',
]
_KEYS = [
    "a",
    "A",
    "",
    "pos",
    "time",
    "ip",
    "list_a",
    "device_a",
    "sdkVersion",
    "é🌱",
    'q"\\',
]


def _generate_random_lines(count: int) -> list[str]:
    rng = random.Random(7)

    def generate_value(depth: int) -> str:
        kind = rng.randrange(8 if depth else 6)
        if kind < 6:
            return rng.choice(
                [_NUMBERS, _STRINGS, ["true", "null", "7", '"x"']][kind // 2]
            )
        if kind == 6:
            return (
                "["
                + ", ".join(generate_value(depth - 1) for _ in range(rng.randrange(3)))
                + "]"
            )
        return generate_object(depth - 1)

    def generate_object(depth: int, *fixed_pairs: str) -> str:
        keys = rng.sample(_KEYS, rng.randrange(4))
        pairs = [
            f"{json.dumps(key, ensure_ascii=rng.random() < 0.5)}:{generate_value(depth)}"
            for key in keys
        ]
        return "{" + rng.choice([",", " ,\t"]).join([*pairs, *fixed_pairs]) + "}"

    def generate_line() -> str:
        items = ",".join(
            rng.choice([generate_object, generate_object, generate_value])(2)
            for _ in range(rng.randrange(4))
        )
        ext = generate_object(
            2, f'"uid":{generate_value(0)}', '"type":"t"', f'"list":[{items}]'
        )
        data = f'"v":{generate_value(1)},"v2":{generate_value(0)},"device":{generate_object(1)},"ext":{ext}'
        return f'{{"ti":{EVENT_TIME_MS + rng.randrange(3)},"data":{{{data}}}}}'

    return [generate_line() for _ in range(count)]


LINES = [line for line, _ in LINE_VALIDATION_CASES] + _generate_random_lines(600)
EXPECTED_CELLS = [
    (line_id, *cell)
    for line_id, line in enumerate(LINES)
    for cell in model.item_cells(line)
]


@pytest.fixture(scope="module")
def events(spark):
    return json_logs.parse_events(make_lines_df(spark, LINES))


def test_verdict_is_first_failed_validation_rule(spark):
    validated_df = json_logs.validate(make_lines_df(spark, LINES)).select(
        "raw_line", "verdict"
    )
    assert_rows(validated_df, [(line, model.validate_line(line)) for line in LINES])
    assert [
        (line, model.validate_line(line)) for line, _ in LINE_VALIDATION_CASES
    ] == LINE_VALIDATION_CASES


def test_parse_envelopes_preserves_raw_values(spark):
    expected = []
    for line_id, line in enumerate(LINES):
        if model.validate_line(line) not in json_logs.NO_ENVELOPE_VERDICTS:
            root = model.parse_json(line)
            data = root["data"]
            maps = data["device"].texts(), data["ext"].texts("list")
            expected.append(
                (
                    line_id,
                    model.event_time(root),
                    data["v"].text,
                    data["v2"].text,
                    *maps,
                )
            )
    envelopes_df = json_logs.parse_envelopes(make_lines_df(spark, LINES))
    actual_df = envelopes_df.select("line_id", "event_time", "v", "v2", "device", "ext")
    assert_rows(actual_df, expected)


def test_sample_line_produces_expected_cells(spark):
    line = log_line(
        1_546_300_800_120,
        {"v": "1.0", "v2": "2.0", "device": {"net": "4g", "os": "x"}},
        list=[{"net": "wifi", "price": 2.0}, 5, {"net": " "}],
    )
    cells = values(
        log_cells.latest_cells(json_logs.parse_events(make_lines_df(spark, [line])))
    )
    # The row key's hex digits come from the start of the MD5 hash of "u1||||show".
    assert {key for key, _ in cells} == {"88|2019-01-01 00:00:00:120|0fc4ee"}
    assert {qualifier: value for (_, qualifier), value in cells.items()} == {
        "uid": "u1",
        "type": "show",
        "list_net": "wifi",
        "list_price": "2.0",
        "time": "2019-01-01T00:00:00",
        "ip": "",
        "sdkVersion": "2.0",
        "device_net": "wifi",
    }


@pytest.mark.parametrize("escape", ["\\ud83c", "\\uD83C"])
def test_unpaired_surrogate_is_replaced_with_question_mark(spark, escape):
    line = log_line(**{"note": "cut @", "?": "first", "@": "second"}).replace(
        "@", escape
    )
    ext = (
        json_logs.parse_envelopes(make_lines_df(spark, [line]))
        .select("ext")
        .first()
        .ext
    )
    assert ext == {"uid": "u1", "type": "show", "note": "cut ?", "?": "second"}


def test_row_keys(events):
    accepted = [
        (line_id, line)
        for line_id, line in enumerate(LINES)
        if model.validate_line(line) == "accepted"
    ]
    expected = [(line_id, model.row_key(line)) for line_id, line in accepted]
    assert_rows(events.select("line_id", "row_key"), expected)
    assert {len(key) for _, key in expected} == {33}


def test_row_keys_and_time_cells_use_loader_time_zone(spark):
    events_df = json_logs.parse_events(
        make_lines_df(spark, [log_line()]), "Asia/Shanghai"
    )
    cell = log_cells.item_cells(events_df).filter("qualifier = 'time'").first()
    assert cell.row_key[3:26] == "2025-03-09 10:30:00:120"
    assert cell.cell_value == "2025-03-09T10:30:00"


@pytest.mark.parametrize("device_values", ["item", "device"])
def test_item_cells(events, device_values):
    cells_df = log_cells.item_cells(events, device_values)
    assert_rows(
        cells_df.select(
            "line_id", "item_no", "group_no", "row_key", "qualifier", "cell_value"
        ),
        [
            (line_id, *cell)
            for line_id, line in enumerate(LINES)
            for cell in model.item_cells(line, device_values)
        ],
    )


def test_latest_cells(events):
    assert values(log_cells.latest_cells(events)) == model.latest_cells(LINES)


def test_row_mutations_keep_last_group_per_qualifier(events):
    cells_by_item = defaultdict(dict)
    for line_id, item_no, _, _, qualifier, value in EXPECTED_CELLS:
        cells_by_item[line_id, item_no][qualifier] = value
    mutations_df = log_cells.row_mutations(events).select("line_id", "item_no", "cells")
    assert_rows(
        mutations_df, [(*item_key, cells) for item_key, cells in cells_by_item.items()]
    )


def test_keyed_columns_are_cumulative_and_duplicates_are_counted(events):
    def get_cumulative_columns(last_item_no: int, cells: list[tuple]) -> list[dict]:
        return [
            {"qualifier": q, "cell_value": v}
            for q, i, _, v in sorted(cells)
            if i <= last_item_no
        ]

    cells_by_line = defaultdict(list)
    for line_id, item_no, group_no, key, qualifier, value in EXPECTED_CELLS:
        cells_by_line[line_id, key].append((qualifier, item_no, group_no, value))
    expected = [
        (line_id, last_item_no, key, get_cumulative_columns(last_item_no, cells))
        for (line_id, key), cells in cells_by_line.items()
        for last_item_no in {cell[1] for cell in cells}
    ]
    keyed_df = log_cells.keyed_columns(events).select(
        "line_id", "item_no", "row_key", "cols"
    )
    assert_rows(keyed_df, expected)

    cell_counts = Counter(
        (key, *column.values()) for _, _, key, cols in expected for column in cols
    )
    distinct_df = log_cells.distinct_cells(events).drop("seq")
    assert_rows(distinct_df, [(*cell, count) for cell, count in cell_counts.items()])


def test_cell_count_matches_cells_per_line(events):
    expected_counts = Counter(line_id for line_id, *_ in EXPECTED_CELLS)
    for line_id, count in events.select("line_id", log_cells.cell_count()).collect():
        assert count == expected_counts[line_id]


def test_salt_balance_counts_accepted_lines_and_distinct_cells(spark):
    accepted = [line for line in LINES if model.validate_line(line) == "accepted"]
    line_counts = Counter(model.row_key(line)[:2] for line in accepted)
    cell_counts = Counter(key[:2] for key, _ in model.latest_cells(accepted))
    used_salts_df = log_quality.salt_balance(make_lines_df(spark, LINES)).filter(
        "line_count > 0"
    )
    assert_rows(
        used_salts_df.select("salt", "line_count", "cell_count"),
        [(salt, line_counts[salt], cell_counts[salt]) for salt in line_counts],
    )
