"""Tests for chart request results against a brute-force reference evaluator, and for response formats."""

import itertools
import json
import operator
import random
import re
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhub.functions.filters import FILTER_TYPES
from tallyhub.model import DIMENSION_TYPES, NONE_LABEL
from tallyhub.operators import chart_requests, charts
from tallyhub.operators.cubes import build_cube, merge_cubes
from tallyhub.plans import requests
from tallyhub.sources.tables import load_table
from tests.support import at, columns, records, has_same_rows, collect_sorted_tuples

COLUMN_VALUES = {
    "gender": [
        "woman",
        "WOMAN",
        "Émile",
        "a\\b",
        "5%\nx",
        "",
        "😀",
        NONE_LABEL,
        "SOURCE__NONE",
    ],
    "age": [2, 10, -3],
    "onset_day": [
        "2023-01-01",
        "2023-01-02",
        "2023-01-02T02:30:00",
        "2023-02-30",
        NONE_LABEL,
    ],
    "dose_mg": ["5", "5.0", "-0", "12.5", "n/a", "1e1", NONE_LABEL],
    "deceased": [True, False],
}
FILTER_BOUNDS = {
    "wildcard": [
        "woman",
        "_",
        "w%a_",
        "%o%a%",
        "a\\b",
        "5%x",
        "",
        "NONE",
        "2023-01-02T02:30",
        ".",
    ],
    "pattern": ["man", "^w|e$", "émile", r"\d+", "none", "tr", ""],
    "date": ["2023-01-01", "2023-01-02", "2023-01-02T23:00:00", "2022-12-26"],
    "number": ["5", "0", "-3.0", "10"],
    "boolean": [None, "ignored"],
    "presence": [None],
}
COMPARISONS = {
    "eq|same(Day|Week|Month|Year)": operator.eq,
    "ne": operator.ne,
    "gt|after.*": operator.gt,
    "gte|.*OrAfter": operator.ge,
    "lt|before.*": operator.lt,
    "lte|.*OrBefore": operator.le,
}


def truncate_time(value, unit, is_bound):
    try:
        timestamp = datetime.strptime(
            value, "%Y-%m-%dT%H:%M:%S" if "T" in value else "%Y-%m-%d"
        )
    except ValueError:
        return None
    day = timestamp.replace(hour=0, minute=0, second=0)
    return {
        "Day": day if is_bound else timestamp,
        "Week": day - timedelta(days=day.weekday()),
        "Month": day.replace(day=1),
        "Year": day.replace(month=1, day=1),
    }[unit]


def matches_filter(value, filter_type, bound=None):
    if value is None:
        return filter_type == "isNull"
    value = str(value).lower() if isinstance(value, bool) else str(value)
    negated = "not" in filter_type.lower()
    if filter_type.startswith("is"):
        expected_values = {
            "True": "true",
            "False": "false",
            "None": NONE_LABEL,
            "Null": None,
        }
        return (
            value.lower() == expected_values[re.sub("is(Not)?", "", filter_type)]
        ) != negated
    for type_pattern, compare in COMPARISONS.items():
        if re.fullmatch(type_pattern, filter_type) and (
            unit := re.search("Day|Week|Month|Year", filter_type)
        ):
            timestamp = truncate_time(value, unit[0], False)
            return timestamp is not None and compare(
                timestamp, truncate_time(bound, unit[0], True)
            )
        if re.fullmatch(type_pattern, filter_type):
            is_number = re.fullmatch(r"-?\d+(\.\d+)?", value) is not None
            return is_number and compare(Decimal(value), Decimal(bound))
    bound = NONE_LABEL if bound.lower() == "none" else bound
    flags = re.IGNORECASE if filter_type.endswith("CI") else 0
    if filter_type.startswith("str") and not flags:
        bound = re.escape(bound).replace("%", ".*").replace("_", ".")
        flags = re.DOTALL
    start = "^" if re.search("Eq|Starts", filter_type) else ""
    end = "$" if re.search("Eq|Ends", filter_type) else ""
    return bool(re.search(start + bound + end, value, flags)) != negated


def passes(row, column, filters):
    groups = [[text.split(":", 2) for text in group.split(",")] for group in filters]
    column_filter_types = {
        predicate[1]
        for group in groups
        for predicate in group
        if predicate[0] == column
    }
    if (
        "isNotNone" if row.get(column) == NONE_LABEL else "isNone"
    ) in column_filter_types:
        return False
    if row.get(column) == NONE_LABEL:
        applies_to_text = re.compile("str.*|.*atches.*|is.*Null").fullmatch
        groups = [
            [p for p in group if p[0] != column or applies_to_text(p[1])]
            for group in groups
        ]
    group_matches = [
        all(matches_filter(row.get(p[0]), *p[1:]) for p in group)
        for group in groups
        if group
    ]
    return not group_matches or any(group_matches)


def compute_expected_bars(rows, request):
    column, stratifier, filters = (
        request[k] for k in ("chart_column", "stratifier", "filters")
    )
    chart_columns = {column, stratifier} - {None}
    referenced_columns = chart_columns | set(charts.get_filter_columns(filters))
    bars = Counter()
    for row in rows + [{**row, "site": None} for row in rows]:
        non_null_columns = {
            name for name, value in row.items() if value is not None
        } - {"cnt"}
        if chart_columns <= non_null_columns <= referenced_columns and passes(
            row, column, filters
        ):
            stratum = stratifier and str(row[stratifier])
            bars[request["request_id"], stratum, str(row[column])] += row["cnt"]
    return bars


def cube_rows(rng):
    rows = [
        {**dict(zip(dimensions, values)), "site": site, "cnt": rng.randint(10, 99)}
        for size in range(4)
        for dimensions in itertools.combinations(COLUMN_VALUES, size)
        for values in itertools.product(*(COLUMN_VALUES[name] for name in dimensions))
        for site in ["north", "south"]
        if rng.random() < (0.9 if size < 3 else 0.2)
    ]
    return rows + rows[::7]


def random_filter(rng, filter_type):
    family = FILTER_TYPES[filter_type].family
    weighted_columns = {
        "date": ["onset_day"] * 8,
        "number": ["age", "dose_mg"] * 4,
    }.get(family, [])
    column = (
        "deceased"
        if family == "boolean"
        else rng.choice([*weighted_columns, *COLUMN_VALUES, "site"])
    )
    return ":".join(
        part
        for part in (column, filter_type, rng.choice(FILTER_BOUNDS[family]))
        if part is not None
    )


def random_requests(rng):
    filter_types = list(FILTER_TYPES) + ["isNull", "isNone", "isNotNone"] * 3
    filter_lists = [
        [random_filter(rng, filter_type)]
        for filter_type in FILTER_TYPES
        for _ in range(20)
    ]
    for _ in range(900):
        groups = [
            rng.choices(filter_types, k=rng.randint(1, 2))
            for _ in range(rng.randint(0, 3))
        ]
        filter_lists.append(
            [
                ",".join(random_filter(rng, filter_type) for filter_type in group)
                for group in groups
            ]
        )
    for request_id, filters in enumerate(filter_lists):
        column, other_column = rng.sample([*COLUMN_VALUES, "site"], 2)
        stratifier = other_column if rng.random() < 0.3 else None
        yield dict(
            request_id=request_id,
            chart_column=column,
            stratifier=stratifier,
            filters=filters,
        )


FILES = [{"file_id": 1, "file_columns": columns("cnt", *COLUMN_VALUES)}]


def test_there_are_54_filter_types():
    family_counts = Counter(spec.family for spec in FILTER_TYPES.values())
    assert family_counts == dict(
        wildcard=8, pattern=12, date=20, number=6, boolean=4, presence=4
    )


@pytest.mark.parametrize("small_blocks", [False, True])
def test_all_filter_types_match_reference_evaluator(
    spark, tables, monkeypatch, small_blocks
):
    if small_blocks:
        monkeypatch.setattr(chart_requests, "CHARTS_PER_BLOCK", 16)
        monkeypatch.setattr(chart_requests, "CELLS_PER_BLOCK", 8)
    rng = random.Random(3)
    rows = cube_rows(rng)
    request_rows = list(random_requests(rng))
    data_dir = tables(cube_rows=rows, upload_files=FILES, chart_requests=request_rows)
    expected = Counter()
    for request in request_rows:
        expected.update(compute_expected_bars(rows, request))

    actual = requests.serve_chart_requests(spark, data_dir).collect()
    assert len(actual) == len(expected) > 5000
    assert {tuple(bar[:3]): bar.cnt for bar in actual} == expected


@pytest.mark.parametrize(
    "column, filters",
    [
        ("gender", ["gender:strContains:o_a,age:gte:2.0", "deceased:isNotTrue"]),
        ("onset_day", ["onset_day:afterDay:2023-01-02", "gender:strNotEqCI:ÉMILE"]),
        ("onset_day", ["onset_day:sameWeek:2022-12-26"]),
        ("dose_mg", ["dose_mg:ne:5,dose_mg:isNotNone"]),
        ("gender", ["gender:isNone", "age:isNull"]),
    ],
)
def test_static_filters_match_reference_evaluator(spark, tables, column, filters):
    cube_df = load_table(
        spark, tables(cube_rows=cube_rows(random.Random(4))), "cube_rows"
    )
    condition = charts.build_filter_condition(filters, column, DIMENSION_TYPES)
    for row in records(cube_df.dropna(subset=column).withColumn("verdict", condition)):
        assert row["verdict"] == passes(row, column, filters), row


def test_invalid_requests_are_rejected_with_first_failure_reason(spark, tables, store):
    cases = [
        ({"package_id": "flu__visits__00", "chart_column": None}, "unknown_package"),
        ({"chart_column": None}, "bad_column"),
        ({"chart_column": "cnt"}, "bad_column"),
        ({"chart_column": "dx_code"}, "bad_column"),
        ({"stratifier": "gender", "filters": ["?"]}, "bad_stratifier"),
        ({"stratifier": "site", "filters": [None]}, "ok"),
        ({"filters": [""]}, "bad_filter"),
        ({"filters": ["age:eq:1,"]}, "bad_filter"),
        ({"filters": ["gender:strEq"]}, "bad_filter"),
        ({"filters": ["gender:strEq:"]}, "ok"),
        ({"filters": ["gender:streq:x"]}, "bad_filter"),
        ({"filters": ["gender:isTrue"]}, "bad_filter"),
        ({"filters": ["gender:strEqCI:*a"]}, "bad_filter"),
        ({"filters": [r"gender:matches:(?<=w)\p{Lower}++"]}, "ok"),
        ({"filters": ["age:eq:1e3"]}, "bad_filter"),
        ({"filters": ["age:eq:1\n"]}, "bad_filter"),
        ({"filters": ["onset_day:sameDay:2023-02-30"]}, "bad_filter"),
        ({"filters": ["gender:strEq:x' OR 1=1 --"]}, "ok"),
    ]
    request_rows = [
        {"request_id": i, "chart_column": "gender", **overrides}
        for i, (overrides, _) in enumerate(cases)
    ]
    data_dir = tables(
        upload_files=FILES,
        chart_requests=request_rows,
        cube_rows=[{"gender": "x", "cnt": 10}],
    )
    expected_statuses = list(enumerate(status for _, status in cases))

    assert (
        collect_sorted_tuples(requests.validate_chart_requests(spark, data_dir))
        == expected_statuses
    )
    assert collect_sorted_tuples(
        requests.serve_chart_requests(spark, data_dir, store.root)
    ) == [(5, "north", "x", 10)]
    rejected = collect_sorted_tuples(
        store["refused_chart_requests"].read(), "request_id", "reason"
    )
    assert rejected == [case for case in expected_statuses if case[1] != "ok"]


@pytest.fixture
def small_package(tables):
    counts = [
        (10, None, 30),
        (2, None, 20),
        (10, True, 25),
        (10, False, 15),
        (2, True, 11),
    ]
    request_params = [
        (None, None),
        ("deceased", []),
        (None, ["age:gt:50"]),
        ("deceased", ["age:gt:50"]),
    ]
    return tables(
        upload_files=FILES,
        cube_rows=[
            {"age": age, "deceased": deceased, "cnt": cnt}
            for age, deceased, cnt in counts
        ],
        chart_requests=[
            {
                "request_id": i,
                "chart_column": "age",
                "stratifier": stratifier,
                "filters": filters,
            }
            for i, (stratifier, filters) in enumerate(request_params)
        ],
    )


def test_serve_chart_returns_bars_and_rejects_unknown_stratifier(spark, small_package):
    request = {"package_id": "flu__visits__001", "column": "deceased"}
    bars_df = requests.serve_chart(
        spark, small_package, **request, filters=["age:gte:2"]
    )
    assert bars_df.collect() == [(None, "False", 15), (None, "True", 36)]
    with pytest.raises(ValueError, match="bad_stratifier"):
        requests.serve_chart(spark, small_package, **request, stratifier="height")


def test_payloads_are_written_in_dashboard_format(spark, small_package, store):
    requests.chart_payloads_plain(spark, small_package, store.root)
    requests.chart_payloads_stratified(spark, small_package, store.root)
    folders = (
        store["cache/plain_charts"].folders()
        + store["cache/stratified_charts"].folders()
    )
    payloads = [
        json.loads(line)
        for path in folders
        for (line,) in collect_sorted_tuples(spark.read.text(path))
    ]
    payloads_by_id = {payload.pop("request_id"): payload for payload in payloads}

    rows = [["2", 20], ["10", 30]]
    common_fields = {"column": "age", "filters": [], "totalCount": 50}
    assert payloads_by_id[0] == {
        **common_fields,
        "rowCount": 2,
        "data": [{"rows": rows}],
    }
    assert payloads_by_id[1] == {
        **common_fields,
        "stratifier": "deceased",
        "rowCount": 3,
        "counts": dict(rows),
        "data": [
            {"stratifier": "False", "rows": [["10", 15]]},
            {"stratifier": "True", "rows": [["2", 11], ["10", 25]]},
        ],
    }
    assert (payloads_by_id[2]["data"], payloads_by_id[2]["totalCount"]) == (
        [{"rows": []}],
        0,
    )
    assert (
        payloads_by_id[3]["data"],
        payloads_by_id[3]["counts"],
        payloads_by_id[3]["rowCount"],
    ) == ([], {}, 0)


def test_only_subsequent_duplicate_requests_are_cache_hits(spark, tables):
    filter_lists = [
        ["a", "b"],
        ["b", "a"],
        ["a", "b"],
        [None, "a"],
        ["", "a"],
        None,
        [],
    ]
    request_rows = [
        {"request_id": i, "filters": filters, "requested_at": at(-1 if i == 2 else 0)}
        for i, filters in enumerate(filter_lists)
    ]
    data_dir = tables(
        chart_requests=request_rows, catalog_tables=[{"table_id": "flu__visits__001"}]
    )
    cache_hits_df = requests.chart_cache_keys(spark, data_dir).filter("is_repeat")
    assert collect_sorted_tuples(cache_hits_df, "request_id") == [(0,), (4,), (6,)]


def test_cube_with_custom_dimensions_can_be_built_merged_and_charted(spark):
    source_df = spark.range(200).selectExpr(
        "concat('site', id % 3) AS site",
        "nullif(id % 4, 0) AS ward",
        "id % 5 < 2 AS smoker",
    )
    merged_df = merge_cubes(
        build_cube(source_df, ["ward", "smoker"]), ["ward", "smoker"], package=[]
    )
    assert has_same_rows(
        merged_df, build_cube(source_df, ["ward", "smoker", "site"], per=[])
    )

    bars_df = charts.build_chart(
        merged_df.withColumnRenamed("cnt", "cnt_stays"), "ward", None, ["ward:gt:2"]
    )
    assert bars_df.collect() == [("3", 50), (NONE_LABEL, 50)]
    with pytest.raises(ValueError, match="unknown column or type"):
        charts.build_chart(merged_df, "ward", filters=["ward:like:1"])


def test_timestamp_dimensions_are_filtered_as_dates(spark):
    rows = [(10, datetime(2022, 2, 2, 8, 30)), (20, datetime(2021, 1, 1))]
    cube_df = spark.createDataFrame(rows, "cnt bigint, seen timestamp_ntz")
    bars_df = charts.build_chart(cube_df, "seen", filters=["seen:sameMonth:2022-02-21"])
    label = charts.label_text("seen", "timestamp_ntz")
    assert bars_df.select(label, F.col("cnt")).collect() == [("2022-02-02", 10)]


def test_regex_stack_overflow_fails_only_the_affected_request(spark, tables, store):
    label = "long label " * 20_000
    filter_lists = [
        [r"gender:matches:^(\w|\s)*$"],
        ["gender:matches:label $"],
        ["gender:strContains:g l"],
    ]
    request_rows = [
        {"request_id": i, "chart_column": "gender", "filters": f}
        for i, f in enumerate(filter_lists)
    ]
    rows = [{"gender": label, "cnt": 10}, {"gender": "short", "cnt": 11}]
    data_dir = tables(upload_files=FILES, cube_rows=rows, chart_requests=request_rows)

    bars_df = requests.serve_chart_requests(spark, data_dir, store.root)
    assert collect_sorted_tuples(bars_df) == [
        (1, None, label, 10),
        (2, None, label, 10),
    ]
    assert collect_sorted_tuples(
        store["refused_chart_requests"].read(), "request_id", "reason"
    ) == [(0, "pattern_failed")]
    failing_request = {
        "package_id": "flu__visits__001",
        "column": "gender",
        "filters": filter_lists[0],
    }
    with pytest.raises(Exception, match="pattern_failed"):
        requests.serve_chart(spark, data_dir, **failing_request).collect()
