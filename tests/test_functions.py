import math
import sys
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelmill.functions.codes import (
    WHITESPACE,
    normalize_code,
    normalize_country,
    priority_by_map,
    priority_by_position,
)
from panelmill.functions.columns import all_of, any_of
from panelmill.functions.numbers import coerce_value, coerce_year
from panelmill.functions.year_sets import era, year_bit, decode_year_mask
from panelmill.workspace import create_local_table


def apply(spark, function, texts):
    df = create_local_table(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(function(F.col("text"))).collect()]


def test_coerce_value_accepts_only_decimals_and_infinities(spark):
    valid = {
        "-5": -5.0,
        "+.5": 0.5,
        "5.": 5.0,
        " 5E-3\t\r\n": 0.005,
        "1.110223e-13": 1.110223e-13,
        "INF": math.inf,
        " -infinity\x0b": -math.inf,
        "1e999": math.inf,
    }
    # Synthetic malformed values.
    invalid = [
        None,
        "",
        ".",
        "..",
        "NaN",
        "1,5",
        "1.5d",
        "2F",
        "1_250",
        "0x10",
        "−2",
        "1e",
        "١",
    ]
    invalid += [
        "\xa01",
        "1\x00",
        "1 2",
        "ınf",
        "infinit",
        "1\n2",
        "+-1",
        "1" * 50_000 + "x",
    ]
    assert apply(spark, coerce_value, valid) == list(valid.values())
    assert set(apply(spark, coerce_value, invalid)) == {None}


def test_coerce_year_accepts_only_64_bit_integers(spark):
    valid = {"2020": 2020, "2020.0": 2020, "2.020e3": 2020, " 202": 202, "0202": 202}
    valid |= {"1e03": 1000, "-9223372036854775808": -(2**63)}
    invalid = [
        "2020.5",
        "2020-Q1",
        "FY20",
        "inf",
        "9223372036854775808",
        "-1e19",
        "\x01202",
    ]
    assert apply(spark, coerce_year, valid) == list(valid.values())
    assert set(apply(spark, coerce_year, invalid)) == {None}


@settings(max_examples=10)
@given(
    st.lists(
        st.text("0123456789+-.eE infINFdx\t", max_size=6), min_size=100, max_size=100
    )
)
def test_coerce_value_matches_python_float(spark, texts):
    def parse_float(text):
        try:
            return float(text)
        except ValueError:
            return None

    assert apply(spark, coerce_value, texts) == [parse_float(text) for text in texts]


def test_numeric_columns_are_coerced_like_strings(spark):
    df = create_local_table(
        spark, [(2020, math.nan), (2021, -math.inf)], "period int, figure double"
    )
    rows = df.select(
        coerce_year(F.col("period")), coerce_value(F.col("figure"))
    ).collect()
    assert rows == [(2020, None), (2021, -math.inf)]


def test_whitespace_matches_unicode_property():
    all_chars = map(chr, range(sys.maxunicode + 1))
    separators = {
        char for char in all_chars if unicodedata.category(char).startswith("Z")
    }
    assert set(WHITESPACE) == separators | set("\t\n\x0b\x0c\r\x85")


@settings(max_examples=10)
@given(
    st.lists(
        st.text(WHITESPACE + "aZ~!é\x1f\u200b", max_size=5), min_size=100, max_size=100
    )
)
def test_normalize_code_only_trims_whitespace(spark, codes):
    assert apply(spark, normalize_code, codes) == [
        code.strip(WHITESPACE) for code in codes
    ]


def test_normalize_country_uppercases_and_keeps_blanks(spark):
    codes = ["\tdnk", " øww\xa0", "NA", "  ", None]
    assert apply(spark, normalize_country, codes) == ["DNK", "ØWW", "NA", "", None]


@pytest.mark.parametrize(
    ("allow_list", "expected"),
    [(["B", None, "A", "B"], [2, 0, None, None]), ([], [None] * 4), (None, [0] * 4)],
)
def test_priority_by_position_uses_first_occurrence(spark, allow_list, expected):
    allow_list_col = F.lit(allow_list).cast("array<string>")
    codes = ["A", "B", "a", None]
    assert (
        apply(spark, lambda code: priority_by_position(code, allow_list_col), codes)
        == expected
    )


@pytest.mark.parametrize(
    ("ranks", "expected"), [({"A": 3}, [3, 9, 9]), ({}, [9, 9, 9])]
)
def test_priority_by_map_falls_back_to_default(spark, ranks, expected):
    codes = ["A", "a", None]
    assert apply(spark, lambda code: priority_by_map(code, ranks, 9), codes) == expected


def test_year_bitmasks_round_trip(spark):
    years = [-(2**63), -65, -64, -1, 0, 63, 64, 1983, 1984, 2047, 2**63 - 1]
    df = create_local_table(spark, [(year,) for year in years * 2], "year bigint")
    masks_df = df.groupBy(era()).agg(F.bit_or(year_bit()).alias("years"))
    assert (
        sorted(
            row[0]
            for row in masks_df.select(F.explode(decode_year_mask("years"))).collect()
        )
        == years
    )


def test_empty_all_of_is_true_and_empty_any_of_is_false(spark):
    assert spark.range(1).select(all_of([]), any_of([])).first() == (True, False)
