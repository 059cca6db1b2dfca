"""Tests for message encoding and decoding. All corrupted messages are synthetic."""

import json
import random
from collections import Counter

import pytest

from hourlake.audits.topic import detect_schema_drift
from hourlake.operators.wire import (
    decode,
    encode,
    repair_messages,
    decode_valid_actions,
)
from hourlake.schemas import (
    ACTION_FIELDS,
    BAD_TIME_MS,
    NUMBER_FIELDS,
    TIME_FIELDS,
    WIRE_SCHEMA,
)
from tests.support.compare import row_multiset
from tests.support.rows import NOON_MS, action, make_df, make_messages_df

VALID_MESSAGES = {
    "{}": {},
    ' \r\n{\n"user_id" :\t1 }\n': {"user_id": 1},
    '{"user_id": null, "USER_ID": 4, "other": {"user_id": "x"}}': {},
    '{"user_id": -2147483648, "date": 9223372036854775807}': {
        "user_id": -(2**31),
        "date": 2**63 - 1,
    },
    '{"user_id": 1, "user_id": 2}': {"user_id": 2},
    '{"user_id": "x", "session_id": "s", "user_id": 2}': {
        "user_id": 2,
        "session_id": "s",
    },
    '{"user_id": 1.5, "user_id": null}': {},
    '{"session_id": "}{\\"\\u00e9\\ud83d\\ude00"}': {"session_id": '}{"é\U0001f600'},
    '{"session_id": "", "search_keyword": 15}': {
        "session_id": "",
        "search_keyword": "15",
    },
    '{"search_keyword": [1, {"a": true}]}': {"search_keyword": '[1,{"a":true}]'},
    '{"_error": "a sender\'s own field", "page_id": 3}': {"page_id": 3},
    '{"user_id": {"a": 1, "a": 2}, "user_id": 3}': {"user_id": 3},
    '{"search_keyword": 1e400, "session_id": -0}': {
        "search_keyword": "1e400",
        "session_id": "-0",
    },
    '{"session_id": 0.12345678901234567890123}': {
        "session_id": "0.12345678901234567890123"
    },
    '{"session_id": [1.50, "2.0", {"3": 1E3}]}': {
        "session_id": '[1.50,"2.0",{"3":1E3}]'
    },
    '{"session_id": "\\": 1.50 $1", "page_id": 4}': {
        "session_id": '": 1.50 $1',
        "page_id": 4,
    },
}
MALFORMED_MESSAGES = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    "{",
    '{"user_id": 1',
    "{'user_id': 1}",
    "{user_id: 1}",
    '{"user_id": 1,}',
    "{} {}",
    "{}}",
    '{"a": {}} x',
    '{"a": {}} "}',
    "{} // }",
    '{"other": NaN}',
    '{"other": -Infinity}',
    '{"other": "\t"}',
    '{"other": "\\x"}',
    '{"user_id": 01}',
    '{"user_id": +1}',
    '{"user_id": "12"}',
    '{"user_id": ""}',
    '{"user_id": 12.0}',
    '{"user_id": 1e2}',
    '{"user_id": true}',
    '{"user_id": [1]}',
    '{"user_id": {}, "page_id": 1}',
    '{"user_id": 2147483648}',
    '{"date": 9223372036854775808}',
    '{"user_id": 1, "user_id": "x"}',
    '{"user_id": "x", 1: 2, "user_id": 1}',
]
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "decimal",
    str: "string",
    list: "array",
    dict: "object",
}


def filled_fields(row) -> dict:
    return {name: row[name] for name in ACTION_FIELDS if row[name] is not None}


def standard_object(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def is_valid(text: str) -> bool:
    def matches_field_type(name: str, value) -> bool:
        limit = 2**63 if name in TIME_FIELDS else 2**31
        return value is None or (type(value) is int and -limit <= value < limit)

    parsed = standard_object(text)
    return parsed is not None and all(
        matches_field_type(name, parsed.get(name)) for name in NUMBER_FIELDS
    )


@pytest.fixture(scope="module")
def mutated_messages() -> list[str]:
    """Fuzz valid messages by deleting, inserting or replacing up to two characters."""
    rng = random.Random(3)
    seed_messages = [
        '{"date":1709596800000,"user_id":12,"session_id":"a\\"b","x":null,"page_id":-3}',
        '{"user_id": 7, "x": {"y": [1, "}"], "z": 2.5}, "search_keyword": "k: 1,", "user_id": 0}',
    ]
    messages = []
    for _ in range(3000):
        message = rng.choice(seed_messages)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(message) + 1)
            inserted = rng.choice(["", *'{}[]",:\\ .e-01'])
            message = (
                message[:position] + inserted + message[position + rng.randint(0, 1) :]
            )
        messages.append(message)
    return messages


def test_valid_messages_decode_to_expected_fields(spark):
    decoded = decode(make_messages_df(spark, VALID_MESSAGES)).collect()

    assert {row.value: row.status for row in decoded} == dict.fromkeys(
        VALID_MESSAGES, "valid"
    )
    assert {row.value: filled_fields(row) for row in decoded} == VALID_MESSAGES


def test_tombstones_and_malformed_messages_decode_to_null_fields(spark):
    decoded = decode(make_messages_df(spark, [None, *MALFORMED_MESSAGES])).collect()

    statuses = {row.value: row.status for row in decoded}
    assert statuses == {None: "tombstone"} | dict.fromkeys(
        MALFORMED_MESSAGES, "malformed"
    )
    assert not any(map(filled_fields, decoded))


@pytest.mark.parametrize("numbers_only", [False, True])
def test_validation_matches_standard_json_parser(spark, mutated_messages, numbers_only):
    decoded = decode(make_messages_df(spark, mutated_messages), numbers_only).collect()

    assert 300 < sum(map(is_valid, mutated_messages)) < 2700
    assert [
        row.value for row in decoded if (row.status == "valid") != is_valid(row.value)
    ] == []


def test_schema_drift_matches_standard_json_parser(spark, mutated_messages):
    messages = [
        *mutated_messages,
        *VALID_MESSAGES,
        *MALFORMED_MESSAGES,
        '{"big": 1' + "0" * 40 + ', "huge": 1e999}',
    ]
    objects = filter(None, map(standard_object, messages))
    expected = Counter(
        (name, JSON_TYPES[type(value)])
        for obj in objects
        for name, value in obj.items()
    )

    drift = detect_schema_drift(make_messages_df(spark, messages)).collect()

    assert {
        (row.field_name, row.json_type): row.message_count for row in drift
    } == expected


def test_encode_decode_round_trip_preserves_actions(spark):
    keywords = [
        None,
        "",
        "null",
        'q"\\',
        "\t\r\n\x00\x1f",
        "É́ \U0001f600",
        "}" * 50_000,
    ]
    actions_df = make_df(
        spark,
        WIRE_SCHEMA,
        [{}, *(action(-(2**63), search_keyword=keyword) for keyword in keywords)],
    )
    values = [row.value for row in encode(actions_df).collect()]

    assert all(
        "\n" not in value and tuple(json.loads(value)) == ACTION_FIELDS
        for value in values
    )
    assert row_multiset(
        decode_valid_actions(make_messages_df(spark, values)), *ACTION_FIELDS
    ) == row_multiset(actions_df)


def test_repair_coerces_only_invalid_fields(spark):
    expected = {
        '{"user_id": 5, "session_id": "s"}': ([], {"user_id": 5, "session_id": "s"}),
        '{"user_id": " 12.7", "page_id": 2}': (
            ["user_id"],
            {"user_id": 12, "page_id": 2},
        ),
        '{"user_id": -12.7, "city_id": 1e2}': (
            ["user_id", "city_id"],
            {"user_id": -12, "city_id": 100},
        ),
        '{"user_id": true, "page_id": null}': (["user_id"], {"user_id": -1}),
        '{"user_id": {"a": 1, "a": 2}}': (["user_id"], {"user_id": -1}),
        '{"user_id": 0.99999999999999999e0}': (["user_id"], {"user_id": 0}),
        '{"user_id": [3]}': (["user_id"], {"user_id": -1}),
        '{"user_id": 3000000000}': (["user_id"], {"user_id": -1}),
        '{"action_time": "-15"}': (["action_time"], {"action_time": -15}),
        '{"action_time": "2024-03-05T12:00:00Z"}': (
            ["action_time"],
            {"action_time": NOON_MS},
        ),
        '{"date": 1709640000000.0}': (["date"], {"date": BAD_TIME_MS}),
    }
    repaired = repair_messages(make_messages_df(spark, expected)).collect()

    assert {
        row.value: (row.misfits, filled_fields(row)) for row in repaired
    } == expected


def test_repair_requires_well_formed_json_object(spark):
    unrepairable = [
        "",
        "[]",
        '{"user_id": "1"',
        '{"user_id": NaN}',
        '{"user_id": "1"} {}',
    ]
    assert [
        row.misfits
        for row in repair_messages(make_messages_df(spark, unrepairable)).collect()
    ] == [None] * 5
