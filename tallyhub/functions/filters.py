"""The dashboard's 54 filter types as column expressions.

A filter is ``column:type`` or ``column:type:bound``, and a group is a comma-separated filter list.
Filters are treated as data: the same expressions handle both a table of requests and, after
constant folding by the optimizer, a single request. Bounds are never interpolated into SQL.
"""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhub.functions.arrays import bind_once
from tallyhub.functions.times import parse_local_time
from tallyhub.model import NONE_LABEL

# A filter's fields: a struct column if they vary by row, otherwise a dict.
FilterFields = Column | dict[str, Any]

_COMPARISONS = {
    "=": operator.eq,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}

# Placeholder for the missing-value label in a presence filter's regex.
_LABEL_PLACEHOLDER = "<label>"


class FilterType(NamedTuple):
    """Specification of how a filter type is evaluated.

    Dates and numbers are compared with the bound using the operator in ``accepts``; for dates, both
    sides are first truncated to ``unit``. All other types run a regex search for the bound wrapped
    in ``prefix`` and ``suffix``, or for the prefix alone if the type takes no bound.
    """

    family: str
    prefix: str = ""
    suffix: str = ""
    negated: bool = False
    accepts: str = ""
    unit: str | None = None
    passes_null: bool = False

    def fields(self) -> dict[str, Any]:
        method = (
            self.family if self.family in ("date", "number", "pattern") else "search"
        )
        return {**self._asdict(), "method": method}


def _build_filter_types() -> dict[str, FilterType]:
    types = {}
    anchors = {
        "Eq": ("^", "$"),
        "Contains": ("", ""),
        "StartsWith": ("^", ""),
        "EndsWith": ("", "$"),
    }
    for name_prefix, regex_type, negated in [
        ("str", "matches", False),
        ("strNot", "notMatches", True),
    ]:
        types[regex_type] = FilterType("pattern", negated=negated)
        types[f"{regex_type}CI"] = FilterType("pattern", "(?iu)", negated=negated)
        for operation, (start, end) in anchors.items():
            prefix, suffix = ("" if anchor else "%" for anchor in (start, end))
            types[f"{name_prefix}{operation}"] = FilterType(
                "wildcard", prefix, suffix, negated
            )
            types[f"{name_prefix}{operation}CI"] = FilterType(
                "pattern", f"(?iu){start}", end, negated
            )

    date_operators = {
        "same{}": "=",
        "same{}OrBefore": "<=",
        "same{}OrAfter": ">=",
        "before{}": "<",
        "after{}": ">",
    }
    for unit_name, unit in {
        "Day": None,
        "Week": "week",
        "Month": "month",
        "Year": "year",
    }.items():
        for name, symbol in date_operators.items():
            types[name.format(unit_name)] = FilterType(
                "date", accepts=symbol, unit=unit
            )

    number_operators = {
        "eq": "=",
        "ne": "<>",
        "gt": ">",
        "gte": ">=",
        "lt": "<",
        "lte": "<=",
    }
    for name, symbol in number_operators.items():
        types[name] = FilterType("number", accepts=symbol)

    for name_prefix, negated in [("is", False), ("isNot", True)]:
        types[f"{name_prefix}True"] = FilterType(
            "boolean", r"\Atrue\z", negated=negated
        )
        types[f"{name_prefix}False"] = FilterType(
            "boolean", r"\Afalse\z", negated=negated
        )
        types[f"{name_prefix}None"] = FilterType(
            "presence", rf"(?i)\A{_LABEL_PLACEHOLDER}\z", "", negated
        )
    # An empty regex matches every non-null value.
    types["isNotNull"] = FilterType("presence")
    types["isNull"] = FilterType("presence", negated=True, passes_null=True)
    return types


FILTER_TYPES = _build_filter_types()
NONE_FILTER_TYPES = ["isNone", "isNotNone"]

_TYPES_JSON = json.dumps({name: spec.fields() for name, spec in FILTER_TYPES.items()})
_TYPES_SCHEMA = (
    "map<string, struct<family string, prefix string, suffix string, negated boolean,"
    " accepts string, unit string, passes_null boolean, method string>>"
)


def _get_filter_spec(filter_type: Column) -> Column:
    return F.try_element_at(F.from_json(F.lit(_TYPES_JSON), _TYPES_SCHEMA), filter_type)


def _resolve_bound(family: Column, bound: Column, none_label: str) -> Column:
    is_none_bound = family.isin("wildcard", "pattern") & bound.rlike(r"(?i)\Anone\z")
    return F.when(is_none_bound, none_label).otherwise(bound)


def split_filter_group(group: Column) -> Column:
    return F.split(group, ",")


def parse_filter(text: Column, none_label: str = NONE_LABEL) -> Column:
    """Parse a filter into a struct of ``column``, ``type``, ``bound``, ``family`` and ``spec``.

    Missing parts are null. In string filters, the bound ``none`` maps to the missing-value label.
    """

    def build_struct(parts: Column, spec: Column) -> Column:
        return F.struct(
            F.get(parts, 0).alias("column"),
            F.get(parts, 1).alias("type"),
            _resolve_bound(spec["family"], F.get(parts, 2), none_label).alias("bound"),
            F.coalesce(spec["family"], F.lit("unknown")).alias("family"),
            spec.alias("spec"),
        )

    def parse_parts(parts: Column) -> Column:
        return bind_once(
            _get_filter_spec(F.get(parts, 1)), lambda spec: build_struct(parts, spec)
        )

    return bind_once(F.split(text, ":", 3), parse_parts)


def _wildcard_to_regex(pattern: Column) -> Column:
    """Convert ``%`` and ``_`` to a regex, using atomic groups to avoid catastrophic backtracking."""
    regex = F.regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    regex = F.regexp_replace(
        F.translate(regex, "_", "."), r"%([^%]*)(?=%)", r"(?>.*?$1)"
    )
    return F.concat(
        F.lit(r"(?s)\A"), F.replace(regex, F.lit("%"), F.lit(".*")), F.lit(r"\z")
    )


def _parse_number(text: Column) -> Column:
    """Parse a number into a comparable struct, or null. The decimal breaks ties between doubles."""
    value = F.struct(
        (text.try_cast("double") + 0.0).alias("rough"),
        text.try_cast("decimal(38,18)").alias("exact"),
    )
    return F.when(text.rlike(r"\A-?\d+(\.\d+)?\z"), value)


def _is_valid_regex(text: Column) -> Column:
    compile_regex = [F.lit("java.util.regex.Pattern"), F.lit("compile")]
    return text.isNotNull() & F.try_reflect(*compile_regex, text).isNotNull()


def _try_regex_search(value: Column, regex: Column) -> Column:
    """Return whether a user-supplied regex matches anywhere in a value, or null on a matcher error.

    Java's matcher is recursive, and some patterns overflow the stack on long values. With ``rlike``
    this kills the executor, but inside a reflective call the error can be caught.
    """
    replace_first = [
        F.lit("org.apache.commons.lang3.RegExUtils"),
        F.lit("replaceFirst"),
    ]
    return F.try_reflect(*replace_first, value, regex, F.lit("$0.")) != value


def _select_case(
    selector: Column | str, cases: Mapping[str, Callable[[], Column]]
) -> Column:
    """Return the case matching ``selector``, or null. A constant selector builds only that case."""
    if isinstance(selector, str):
        return cases[selector]() if selector in cases else F.lit(None)
    case_expr = F.when(F.lit(False), None)
    for name, build in cases.items():
        case_expr = case_expr.when(selector == name, build())
    return case_expr


def _build_filter_fields(
    spec: FilterFields, bound: Column, none_label: str
) -> dict[str, Column]:
    """Precompute the filter fields that :func:`evaluate_filter` needs."""

    def add_affixes(pattern: Column) -> Column:
        return F.concat(F.lit(spec["prefix"]), pattern, F.lit(spec["suffix"]))

    def truncate_bound() -> Column:
        return _truncate_time(
            parse_local_time(bound).cast("date").cast("timestamp_ntz"), spec["unit"]
        )

    regex_builders = {
        "wildcard": lambda: _wildcard_to_regex(add_affixes(bound)),
        "pattern": lambda: add_affixes(bound),
        "boolean": lambda: F.lit(spec["prefix"]),
        "presence": lambda: F.replace(
            F.lit(spec["prefix"]),
            F.lit(_LABEL_PLACEHOLDER),
            F.lit(re.escape(none_label)),
        ),
    }
    return {
        **{
            name: spec[name]
            for name in ("method", "negated", "accepts", "unit", "passes_null")
        },
        "regex": _select_case(spec["family"], regex_builders),
        "time": _select_case(spec["family"], {"date": truncate_bound}),
        "number": _select_case(
            spec["family"], {"number": lambda: _parse_number(bound)}
        ),
    }


def compile_filter(parsed: Column, none_label: str = NONE_LABEL) -> Column:
    """Compile a parsed filter into a struct for :func:`evaluate_filter`."""
    fields = _build_filter_fields(parsed["spec"], parsed["bound"], none_label)
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def compile_constant_filter(
    filter_type: str, bound: str | None, none_label: str = NONE_LABEL
) -> FilterFields:
    """Compile a constant filter so that :func:`evaluate_filter` folds to a plain predicate."""
    spec = FILTER_TYPES[filter_type].fields()
    resolved_bound = _resolve_bound(
        F.lit(spec["family"]), F.lit(bound).cast("string"), none_label
    )
    return _build_filter_fields(spec, resolved_bound, none_label)


def is_valid_filter(parsed: Column) -> Column:
    """Return whether a filter has a known type and a valid bound for its family."""
    family, bound = parsed["family"], parsed["bound"]
    return (
        F.when(family == "wildcard", bound.isNotNull())
        .when(family == "pattern", _is_valid_regex(bound))
        .when(family == "date", parse_local_time(bound).isNotNull())
        .when(family == "number", _parse_number(bound).isNotNull())
        .otherwise(family != "unknown")
    )


def _truncate_time(timestamp: Column, unit: Column | str | None) -> Column:
    """Truncate a timestamp to its week, month or year. Return it unchanged if ``unit`` is null."""
    truncated = F.call_function("trunc", timestamp.cast("date"), F.lit(unit)).cast(
        "timestamp_ntz"
    )
    return F.when(F.lit(unit).isNull(), timestamp).otherwise(truncated)


def evaluate_filter(compiled: FilterFields, value: Column) -> Column:
    """Return whether a string value passes a compiled filter. Null passes only ``isNull``.

    The result is null only if a regular expression could not be evaluated on the value.
    """

    def compare(left: Column, right: Column) -> Column:
        comparisons = {
            symbol: partial(op, left, right) for symbol, op in _COMPARISONS.items()
        }
        return F.coalesce(_select_case(compiled["accepts"], comparisons), F.lit(False))

    methods = {
        "search": lambda: F.coalesce(
            F.rlike(value, compiled["regex"]) != compiled["negated"], F.lit(False)
        ),
        "pattern": lambda: _try_regex_search(value, compiled["regex"])
        != compiled["negated"],
        "date": lambda: compare(
            _truncate_time(parse_local_time(value), compiled["unit"]), compiled["time"]
        ),
        "number": lambda: compare(_parse_number(value), compiled["number"]),
    }
    return F.when(value.isNull(), compiled["passes_null"]).otherwise(
        _select_case(compiled["method"], methods)
    )


def is_skipped_for_none_label(filter_type: str) -> bool:
    """Return whether the missing-value bar ignores this filter type on the charted column."""
    return filter_type in NONE_FILTER_TYPES or FILTER_TYPES[filter_type].family in (
        "date",
        "number",
    )
