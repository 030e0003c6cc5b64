"""Tests for column expressions on edge-case values."""

import json
import random
from datetime import UTC, date, datetime

import numpy as np
from pyspark.sql import functions as F

from tallyhub.functions import keys, text, times
from tallyhub.functions.column_types import legacy_type, semantic_type
from tests.support import records


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    results = records(df.select(column_fn(F.col("value")).alias("result")))
    return [row["result"] for row in results]


def assert_evaluates_to(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_format_decimal_returns_shortest_form_without_exponent(spark):
    rng = random.Random(2)
    numbers = [
        40.0,
        7.25,
        0.0,
        -0.5,
        1e7,
        1e-4,
        -1.25e-9,
        2e23,
        0.1 + 0.2,
        123456789.125,
        1 / 3,
    ]
    numbers += [
        round(rng.uniform(-9, 9), 6) * 10.0 ** rng.randint(-12, 12) for _ in range(300)
    ]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert evaluate(spark, text.format_decimal, numbers, "double") == expected


def test_json_text_round_trips(spark):
    values = [
        "",
        "plain",
        '"',
        "[x]",
        'a "b" \\ c',
        "line\nbreak\x01",
        "µ😀",
        "null",
        "{}",
        " a ",
    ]
    assert [
        json.loads(encoded) for encoded in evaluate(spark, text.to_json_text, values)
    ] == values
    assert evaluate(spark, text.from_json_text, map(json.dumps, values)) == values


def test_json_pointer_escapes_keys(spark):
    paths = [["a", "b"], ["a/b", "~1"], [""], ["", ""]]
    pointers = evaluate(spark, text.json_pointer, paths, "array<string>")
    assert pointers == ["/a/b", "/a~1b/~01", "/", "//"]


def test_parse_instant_applies_offsets_and_rejects_invalid_input(spark):
    noon = datetime(2025, 3, 9, 12, tzinfo=UTC)
    cases = {
        "2025-03-09T12:00:00+00:00": noon,
        "2025-03-09T07:00:00.000000-05:00": noon,
        "2025-03-09T14:00+0200": noon,
        "2025-03-09T12:00:00": noon,
        "2025-03-09T12:00:00Z": noon,
        "2025-02-30T12:00:00Z": None,
        "2025-03-09T12:00:00 UTC": None,
        "2025": None,
        "now": None,
        "": None,
        None: None,
    }
    assert_evaluates_to(spark, times.parse_instant, cases)
    assert_evaluates_to(
        spark,
        times.format_iso_timestamp,
        {noon: "2025-03-09T12:00:00+00:00", None: None},
        "timestamp",
    )


def test_parse_date_prefix(spark):
    cases = {
        "2020-02-29T01": date(2020, 2, 29),
        "2021-02-29": None,
        "2020-2-9": None,
        "": None,
    }
    assert_evaluates_to(spark, times.parse_date_prefix, cases)


def test_names_split_from_the_left(spark):
    assert_evaluates_to(
        spark, lambda name: keys.piece(name, -1), {"a___b": "_b", "a__": "", "a": "a"}
    )
    cases = {
        "s__p__x.cube.parquet": "p",
        "manifest.toml": "manifest",
        "a.b__c": "a",
        ".x": "",
    }
    assert_evaluates_to(spark, keys.parse_member_package, cases)


def test_key_helpers(spark):
    assert_evaluates_to(
        spark, keys.uri_to_key, {"s3://bucket/a/b": "a/b", "a/s3://b/c": "a/s3://b/c"}
    )
    assert_evaluates_to(
        spark, keys.key_folder, {"a/b/c": "a/b", "a/b/": "a/b", "a//c": "a/", "c": ""}
    )
    assert_evaluates_to(spark, keys.key_filename, {"a/b/c": "c", "a/": ""})
    assert_evaluates_to(
        spark,
        keys.pad_version,
        {None: "000", "7": "007", "00012": "012", "1234": "1234"},
    )


def test_versions_rank_numerically_with_lexicographic_tiebreak(spark):
    versions = ["0", "000", "1", "001", "999", "1000", "01000", "9" * 30]
    sort_keys = [
        tuple(sort_key.values())
        for sort_key in evaluate(spark, keys.version_sort_key, versions)
    ]
    newest_first = [
        version for _, version in sorted(zip(sort_keys, versions), reverse=True)
    ]
    assert newest_first == sorted(
        versions, key=lambda version: (-int(version), version)
    )


def test_semantic_and_legacy_column_type_inference(spark):
    cases = {
        ("birth_year", "int32"): ("year", "year"),
        ("cnt_week", "string"): ("week", "week"),
        ("seen", "timestamp"): ("day", "day"),
        ("cnt_x", None): ("integer", "integer"),
        ("row_cnt", "string"): ("string", "integer"),
        ("age", "uint8"): ("integer", "integer"),
        ("average", "float32"): ("float", "float"),
        ("median", "decimal"): ("double", "string"),
        ("dead", "boolean"): ("boolean", "float"),
        ("birth_Year", None): ("string", "string"),
    }
    df = spark.createDataFrame(list(cases), "name string, kind string")
    types_df = df.select(
        *[infer_type(df.name, df.kind) for infer_type in (semantic_type, legacy_type)]
    )
    assert types_df.collect() == list(cases.values())
