import random
from decimal import Decimal

import pandas as pd
import pytest

from hourlake.functions.coercion import (
    MISSING_MARKERS,
    has_fraction,
    has_sub_millisecond,
    null_if_missing,
    parse_int,
    parse_time,
)
from hourlake.operators.normalize import normalize
from hourlake.schemas import (
    BAD_TIME_MS,
    INT_FIELDS,
    RAW_SCHEMA,
    TEXT_FIELDS,
    WIRE_SCHEMA,
    require_schema,
)
from hourlake.session import using_settings
from tests.support.compare import evaluate
from tests.support.rows import make_df

VALID_INTEGERS = {
    "0": 0,
    "-3": -3,
    "+5": 5,
    "005": 5,
    " 5\t": 5,
    "12.7": 12,
    "-12.7": -12,
    ".5": 0,
    "5.": 5,
    "1e3": 1000,
    "1.5E+1": 15,
    "120e-1": 12,
    "0e999": 0,
    "1e-999": 0,
    "0.99999999999999999999": 0,
    "2147483647.9": 2**31 - 1,
    "-2147483648": -(2**31),
    "0" * 50 + "7": 7,
}
INVALID_INTEGERS = [
    None,
    "",
    " ",
    "x",
    "1d",
    "1f",
    "0x10",
    "inf",
    "NaN",
    "1,204",
    "1 2",
    "１２",
    ".",
    "-",
    "e3",
    "1e",
    "--1",
    "2147483648",
    "-2147483649",
    "1e10",
    "1e" + "9" * 400,
    " 5",
]
VALID_TIMESTAMPS = {
    "2019-07-17": 1563321600000,
    "2019/07/17": 1563321600000,
    "2019-07-17 00:00:02": 1563321602000,
    "2019-07-17 00:00:02.5": 1563321602500,
    "2019-07-17 00:00:02.123": 1563321602123,
    "2019-07-17T00:00:02.123999999Z": 1563321602123,
    " 2019-07-17T08:30:02+08:30\t": 1563321602000,
    "2019-07-16 23:30:02-00:30": 1563321602000,
    "1969-12-31 23:59:59.9995": -1,
    "2024-02-29": 1709164800000,
    # This time falls in a daylight saving gap in the session time zone.
    "2024-03-10 02:30:00": 1710037800000,
    "2262-04-11 23:47:16.854": 9223372036854,
    "1677-09-21 00:12:43.146": -9223372036854,
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "today",
    "2019",
    "2019-7-17",
    "2019-07/17",
    "2019-07-17Z",
    "2019-07-17 00:00",
    "2023-02-29",
    "2019-13-01",
    "2019-07-17 24:00:00",
    "2019-07-17 00:00:60",
    "1601-01-01",
    "9999-12-31",
    "2262-04-11 23:47:16.855",
    "2019-07-17 00:00:02.",
    "1563321602000",
    "2019-07-17 00:00:02.1234567890",
    "2019-07-17 00:00:02+0800",
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_cast_mode(spark, request):
    with using_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_int_truncates_toward_zero_or_returns_null(spark, any_cast_mode):
    expected = VALID_INTEGERS | dict.fromkeys(INVALID_INTEGERS)
    assert evaluate(spark, parse_int, expected) == expected


def test_parse_time_floors_to_milliseconds_or_returns_null(spark, any_cast_mode):
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    assert evaluate(spark, parse_time, expected) == expected


def test_valid_timestamps_match_pandas():
    assert {
        text: pd.Timestamp(text.strip()).value // 10**6 for text in VALID_TIMESTAMPS
    } == VALID_TIMESTAMPS


def test_number_parsing_matches_exact_decimal_arithmetic(spark):
    rng = random.Random(1)

    def random_digits() -> str:
        return "".join(rng.choices("00199", k=rng.randint(1, 11)))

    texts = [
        f"{sign}{random_digits()}.{random_digits()}e{rng.randint(-12, 12)}"
        for sign in "+-" * 450
    ]
    in_range = {
        text: Decimal(text) for text in texts if -(2**31) <= int(Decimal(text)) < 2**31
    }
    expected = dict.fromkeys(texts) | {
        text: int(number) for text, number in in_range.items()
    }

    assert evaluate(spark, parse_int, texts) == expected
    assert evaluate(spark, has_fraction, in_range) == {
        text: number != int(number) for text, number in in_range.items()
    }


def test_has_sub_millisecond_flags_only_precision_loss(spark):
    expected = {
        "2019-07-17": False,
        "2019-07-17 00:00:02.123000Z": False,
        "2019-07-17 00:00:02.123000001": True,
    }
    assert evaluate(spark, has_sub_millisecond, expected) == expected


def test_missing_markers_must_match_exactly(spark):
    non_markers = ["\\N", "None", "Null", " NA", "na", " "]
    expected = dict.fromkeys([None, *MISSING_MARKERS]) | {
        text: text for text in non_markers
    }
    assert evaluate(spark, null_if_missing, expected) == expected


def test_normalize_fills_missing_numeric_fields_with_sentinels(spark):
    normalized_df = normalize(make_df(spark, RAW_SCHEMA, [{"search_keyword": "null"}]))

    require_schema(normalized_df, WIRE_SCHEMA)
    assert normalized_df.first().asDict() == {
        "date": BAD_TIME_MS,
        "action_time": BAD_TIME_MS,
        **dict.fromkeys(INT_FIELDS, -1),
        **dict.fromkeys(TEXT_FIELDS),
    }


def test_normalize_leaves_id_lists_unparsed(spark):
    normalized_df = normalize(
        make_df(
            spark,
            RAW_SCHEMA,
            [{"order_product_ids": "15", "pay_product_ids": " 01,,x"}],
        )
    )
    assert normalized_df.select("order_product_ids", "pay_product_ids").first() == (
        "15",
        " 01,,x",
    )
