"""Tests for line parsing and validation, using synthetic malformed lines."""

import re
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from scoreloom.functions.clock import parse_datetime_ms
from scoreloom.functions.text import WHITE_SPACE
from scoreloom.operators.feeds import validate_feed_lines
from scoreloom.operators.parsing import (
    Layout,
    validate_lines,
    error_counts,
    explode_parse_errors,
    parse_events,
)
from scoreloom.operators.tally import LineAggregates
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.tables import EVENT_COLUMNS
from scoreloom.sources.text import lines_from_list
from tests.compare import as_multiset
from tests.samples import INT64_MAX, INT64_MIN, make_input_df

VALID_LINES = {
    '"a",t,1,2,r': ('"a"', "t", 1, 2),
    "u,t,1,2,": ("u", "t", 1, 2),
    ",,1,2,r": ("", "", 1, 2),
    " u\t,\xa0t\N{IDEOGRAPHIC SPACE}, 1 ,\t2,r": ("u", "t", 1, 2),
    "~u v~,\x1ft\N{ZERO WIDTH SPACE},1,2,r": (
        "~u v~",
        "\x1ft\N{ZERO WIDTH SPACE}",
        1,
        2,
    ),
    "u,t,+007,-0,r": ("u", "t", 7, 0),
    f"u,t,{'0' * 40}5,-2,r": ("u", "t", 5, -2),
    f"u,t,{INT64_MAX},{INT64_MIN},r": ("u", "t", INT64_MAX, INT64_MIN),
}
INVALID_LINES = {
    "": ["field_count"],
    "u,t,1,2": ["field_count"],
    "u,t,x,y,r,x": ["field_count"],
    '"a,b",t,1,2,r': ["field_count"],
    f"u,t,{INT64_MAX + 1},2,r": ["bad_score"],
    "u,t,1.5,2,r": ["bad_score"],
    "u,t,1e3,2,r": ["bad_score"],
    "u,t,1_000,2,r": ["bad_score"],
    "u,t,0x10,2,r": ["bad_score"],
    "u,t,5\x01,2,r": ["bad_score"],
    "u,t,\N{FULLWIDTH DIGIT ONE},2,r": ["bad_score"],
    f"u,t,1,{INT64_MIN - 1},r": ["bad_timestamp"],
    "u,t,,,r": ["bad_score", "bad_timestamp"],
    "user,team,score,ts,time": ["bad_score", "bad_timestamp"],
}


def reference_parse(line: str, layout: Layout) -> tuple | None:
    fields = [field.strip(WHITE_SPACE) for field in line.split(layout.sep)]
    numbers = [int(text) for text in fields[2:4] if re.fullmatch("[+-]?[0-9]+", text)]
    if (
        len(fields) == layout.num_fields
        and sum(INT64_MIN <= number <= INT64_MAX for number in numbers) == 2
    ):
        return *fields[:2], *numbers
    return None


def test_invalid_lines_do_not_affect_valid_lines(spark):
    lines = lines_from_list(spark, [*INVALID_LINES, *VALID_LINES]).coalesce(1)
    assert as_multiset(parse_events(lines).select(*EVENT_COLUMNS)) == as_multiset(
        VALID_LINES.values()
    )


def test_each_parse_error_is_listed_with_its_reason(spark):
    errors = explode_parse_errors(
        validate_lines(lines_from_list(spark, [*VALID_LINES, *INVALID_LINES, None]))
    )
    expected = [
        (line, reason) for line, reasons in INVALID_LINES.items() for reason in reasons
    ] + [("", "field_count")]
    assert as_multiset(errors.select("line", "reason")) == as_multiset(expected)


def test_error_counts_include_multiple_errors_per_line(spark):
    validated_df = validate_lines(
        lines_from_list(spark, ["u,t,1,2,", "u,t,x,y,", "u,t,x,y,", "junk"])
    )
    assert tuple(validated_df.agg(*error_counts()).first()) == (4, 3, 1, 2, 2, 5)


def test_white_space_matches_unicode_property():
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()} - set(
        "\x1c\x1d\x1e\x1f"
    )
    assert sorted(WHITE_SPACE) == sorted(spaces)


@pytest.mark.parametrize("sep, num_fields", [("", 5), (",", 3)])
def test_invalid_layouts_are_rejected(sep, num_fields):
    with pytest.raises(ValueError):
        Layout(sep, num_fields)


NOISE = st.text("a1+-.|\\E \t\n\xa0\x1f\xe9\N{GRINNING FACE}", max_size=3)
PADDING = st.text(WHITE_SPACE, max_size=1)
NUMBER = st.builds(
    "{}{}{}".format, PADDING, st.integers(INT64_MIN - 2, INT64_MAX + 2), PADDING
)


@settings(max_examples=12, deadline=None, database=None)
@given(
    rows=st.lists(
        st.lists(NUMBER | NOISE, min_size=3, max_size=6), min_size=30, max_size=60
    ),
    sep=st.sampled_from(
        [",", "|", "||", ".", "\t", "\\E", "$", "[", "\N{GRINNING FACE}"]
    ),
    num_fields=st.integers(4, 5),
)
def test_fixed_and_per_feed_layouts_match_reference_parser(
    spark, rows, sep, num_fields
):
    layout = Layout(sep, num_fields)
    lines = [sep.join(row) for row in rows]
    expected = as_multiset(
        filter(None, (reference_parse(line, layout) for line in lines))
    )
    assert (
        as_multiset(
            parse_events(lines_from_list(spark, lines), layout).select(*EVENT_COLUMNS)
        )
        == expected
    )

    feed_df = make_input_df(spark, "feed_lines", [(1, line) for line in lines])
    validated_df = validate_feed_lines(
        feed_df, make_input_df(spark, "feed_layouts", [(1, None, sep, num_fields)])
    )
    assert (
        as_multiset(validated_df.filter("outcome = 'ok'").select(*EVENT_COLUMNS))
        == expected
    )


def test_line_aggregates_preserve_duplicate_rejected_lines(spark):
    line = when(col("id") < 9000, "junk").otherwise("u,t,2,2,")
    lines = spark.range(9003, numPartitions=1).select(
        line.alias("line"), lit("f").alias("source_file")
    )
    with Scratch(spark) as scratch:
        aggregates = LineAggregates(validate_lines(lines), ["user_name"], scratch)
        assert as_multiset(aggregates.rejects().select("source_file", "line")) == {
            ("f", "junk"): 9000
        }
        assert as_multiset(aggregates.scores()) == as_multiset([("u", 3, 6)])
        assert tuple(aggregates.counts().first()) == (9003, 9000, 9000, 0, 0, 9000)


def test_parse_datetime_requires_valid_datetime_in_exact_format(spark):
    expected = {
        "1970-01-01 00:00:00.001": 1,
        "0001-01-01 00:00:00.000": -62135596800000,
        "1582-10-10 00:00:00.000": -12219724800000,
        "2024-02-29 23:59:59.999": 1709251199999,
        "2023-02-29 00:00:00.000": None,
        "0000-01-01 00:00:00.000": None,
        "2024-13-01 00:00:00.000": None,
        "2024-01-01 24:00:00.000": None,
        "2016-12-31 23:59:60.000": None,
        "2024-01-01T00:00:00.000": None,
        "2024-01-01 00:00:00.0000": None,
        "2024-01-01 00:00:00": None,
    }
    assert (
        dict(
            lines_from_list(spark, expected)
            .select("line", parse_datetime_ms(col("line")))
            .collect()
        )
        == expected
    )
