"""Edge-case tests for column expressions. The malformed input is synthetic."""

from __future__ import annotations

import hashlib
import random
from bisect import bisect_right
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from logcells.functions import json_text, keys, text, times
from logcells.operators import pipe_logs, regions
from tests import plain_model as model
from tests.builders import make_lines_df
from tests.compare import assert_rows

MANY_SPLIT_POINTS = tuple(f"{i:04x}" for i in range(0, 1 << 16, 3))


def apply(spark, column_fn, inputs) -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], "x string")
    return dict(df.select("x", column_fn(F.col("x"))).collect())


def test_not_blank_matches_documented_whitespace_set(spark):
    characters = [chr(code) for code in (*range(0x3100), 0xFEFF, 0x1F331)]
    actual = apply(spark, text.not_blank, [None, "", " x ", *characters])
    assert actual == {value: not model.is_blank(value) for value in actual}


def test_identity_hash_truncates_non_ascii_input(spark):
    actual = apply(
        spark, keys.identity_hash, ["u||||show", "é||||a", "é||||b", "甲🌱||||x", "🌱"]
    )
    assert actual == {value: model.identity_hash(value) for value in actual}
    assert actual["u||||show"] == hashlib.md5(b"u||||show").hexdigest()
    assert actual["é||||a"] == actual["é||||b"]


def test_md5_of_byte_slice(spark):
    actual = apply(spark, lambda x: text.md5_of_slice(x, 1, 3), ["aé甲"])
    assert actual == {"aé甲": hashlib.md5("aé甲".encode()[1:4]).hexdigest()}


def test_round_trip_safe_json_preserves_number_literals(spark):
    rng = random.Random(11)

    def random_digits(max_length: int) -> str:
        return "".join(rng.choices("00123456789", k=rng.randint(1, max_length)))

    numbers = {
        f"{rng.choice(['', '-'])}{int(random_digits(9))}.{random_digits(5)}"
        for _ in range(20_000)
    }
    documents = {f"[ {number}]": number for number in [*numbers, "-0", "1e2", "9" * 30]}

    def parse_first_element(document):
        return F.when(
            json_text.is_round_trip_safe(document),
            F.from_json(document, "array<string>")[0],
        )

    parsed = {
        key: text
        for key, text in apply(spark, parse_first_element, documents).items()
        if text
    }
    assert len(parsed) > len(documents) / 2
    assert parsed.items() <= documents.items()


def test_parses_only_valid_timestamps_in_exact_format(spark):
    valid = ["2024-02-29T23:59:59", "2025-03-09T02:30:00", "1582-10-10T00:00:00"]
    invalid = [
        None,
        "2025-02-29T00:00:00",
        "2025-03-01T24:00:00",
        "2025-03-01T00:00:60",
        "2025-03-01 00:00:00",
        "2025-3-01T00:00:00",
        "2025-03-01T00:00:00\n",
        "2025-03-01T00:00:00Z",
        "0000-01-01T00:00:00",
    ]
    actual = apply(
        spark, lambda x: times.to_time_text(times.from_time_text(x)), valid + invalid
    )
    assert actual == {**{value: value for value in valid}, **dict.fromkeys(invalid)}


def test_key_time_is_null_for_malformed_salted_keys(spark):
    key = "0a|2025-03-09 02:30:00:007|bcdef1"
    malformed_keys = [
        key.upper(),
        key + "\n",
        key[:-1],
        key.replace("03-09", "02-30"),
        "guest",
    ]
    assert apply(spark, keys.key_time, [key, *malformed_keys]) == {
        key: datetime(2025, 3, 9, 2, 30, 0, 7000),
        **dict.fromkeys(malformed_keys),
    }


@pytest.mark.parametrize(
    "points", [(), ("m",), ("a", "a b", "ｒ", "🌱"), keys.SALTS, MANY_SPLIT_POINTS]
)
def test_key_maps_to_last_region_starting_at_or_before_it(spark, points):
    row_keys = [
        " ",
        "0",
        "00",
        "00|x",
        "9g",
        "A",
        "a",
        "a!",
        "ff",
        "fe\uffff",
        "m",
        "ｒｒ",
        "🌱",
    ]
    region_starts = ["", *points]
    encoded_starts = [start.encode() for start in region_starts]
    cells_df = spark.createDataFrame([(key,) for key in row_keys], "row_key string")
    assert_rows(
        regions.with_region_start(cells_df, points),
        [
            (key, region_starts[bisect_right(encoded_starts, key.encode()) - 1])
            for key in row_keys
        ],
    )


def test_rejects_too_many_split_points():
    with pytest.raises(ValueError, match="at most"):
        regions.normalize_split_points(map(str, range(regions.MAX_SPLIT_POINTS + 1)))


def test_parses_pipe_delimited_lines(spark):
    expected = [
        ("k|q|v|extra", "accepted", "k", "q", "v"),
        ("k||v", "accepted", "k", "", "v"),
        ("k|q||x", "accepted", "k", "q", ""),
        (' |"q\\| ', "accepted", " ", '"q\\', " "),
        ("|q|v", "empty_key", None, None, None),
        *(
            (line, "too_few_fields", None, None, None)
            for line in ("", "k", "k|q|", "k|q|||", "||")
        ),
    ]
    parsed_df = pipe_logs.parse(make_lines_df(spark, [row[0] for row in expected]))
    result_df = parsed_df.select(
        "raw_line", "verdict", "row_key", "qualifier", "cell_value"
    )
    assert_rows(result_df, expected)
