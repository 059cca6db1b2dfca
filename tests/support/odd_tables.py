"""Small test tables in which nearly every row is an edge case.

All data, including the corrupted lines and messages, is synthetic.
"""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hourlake.functions.clock import HOUR_MS, MINUTE_MS, SECOND_MS, epoch_ms
from hourlake.schemas import ACTION_FIELDS, BAD_TIME_MS, INT_FIELDS, TIME_FIELDS
from hourlake.sources.tables import TABLES, table_path
from tests.support.rows import NOON_MS, action, lake_row

# Timestamps on the boundary of a query period, a day or daylight saving time.
_BOUNDARY_TIMES = [
    "2024-03-04T00",
    "2024-03-06T10",
    "2024-03-08T00",
    "2024-03-10T07",
    "2024-03-10T12",
]
_BOUNDARY_OFFSETS_MS = [
    -30 * MINUTE_MS,
    -MINUTE_MS,
    -1,
    0,
    0,
    1,
    MINUTE_MS,
    30 * MINUTE_MS,
    30 * MINUTE_MS + 1,
]
_INVALID_TIMESTAMPS = [None, BAD_TIME_MS, -1500, -1, 0, 1709640000]

_ID_LISTS = [None] * 12 + [
    "",
    "1",
    "1,2",
    "2,1",
    "1,2,3",
    " 3 ,003,,x",
    "12.0,-1",
    "9,1234567890",
]
_VALUES_BY_COLUMN = {
    "user_id": [None, -1, 0, 1, 2, 3, 2**31 - 1],
    "session_id": [None, "", "a", "A", "b", "c", "d", "é", "\U0001f600", "￮"],
    "page_id": [None, -1, 0, 1, 2, 2**31 - 1],
    "search_keyword": [None] * 9
    + ["", " ", "Tea", " tea\t", "t  EA", "ÉÉ", '"q"\\', "\U0001f600"],
    "click_category_id": [None, -1, 0, 1, 2],
    "click_product_id": [None, -1, -2, 0, 1, 2, 3, 9],
    "order_category_ids": _ID_LISTS,
    "order_product_ids": _ID_LISTS,
    "pay_category_ids": _ID_LISTS,
    "pay_product_ids": _ID_LISTS,
    "city_id": [None, -1, 0, 1, 2, 3, 9],
}

_NUMBER_TEXTS = [
    None,
    "",
    "NA",
    "1",
    "-1",
    " 2 ",
    "2.9",
    "1e0",
    "120e-1",
    "1d",
    "3000000000",
]
_TIME_TEXTS = [
    None,
    "null",
    "soon",
    "2024-02-30",
    "9999-01-01",
    "2024-03-04",
    "2024/03/10 12:00:00",
    "2024-03-10 02:30:00",
    "2024-03-10T20:00:00.0009+08:00",
    " 1969-12-31 23:59:59.9995Z ",
]
_PLAIN_TEXTS = [None, "", "N/A", "None", "\\N", " x ", 'a"b', "é"]
_EDGE_CASE_LINES = [
    "",
    "  ",
    "\t",
    '"open\t1',
    '"a"b\t1',
    "\t" * 13,
    '"2024-03-04"\t"1"\t"a\t""b"""',
]
_EDGE_CASE_MESSAGES = [
    None,
    "",
    " ",
    "{}",
    "[]",
    "null",
    "7",
    '{"user_id": 1',
    "{'user_id': 1}",
    '{"x": NaN}',
    '{"user_id": 1} {}',
    '{"user_id": "12"}',
    '{"page_id": 12.9, "city_id": true}',
    '{"user_id": 3000000000}',
    '{"action_time": "1709640000000", "date": "2024-03-05"}',
    '{"action_time": 1.5}',
    '{"user_id": "x", "user_id": 2}',
    '{"USER_ID": {"user_id": []}}',
    ' {\n"search_keyword": [1, "a"],\n"session_id": 5} ',
    '{"device": ["tv"], "build": 7}',
    '{"build": "7"}',
]


def write_edge_case_tables(folder: Path) -> str:
    """Write all tables to ``folder`` with deterministic edge-case data."""
    rng = random.Random(7)
    ingested = _random_actions(rng, 300) + [
        action(NOON_MS + n * SECOND_MS, user_id=7) for n in range(31)
    ]
    incoming = _random_actions(rng, 200) + ingested[:60]
    records = [_random_raw_record(rng) for _ in range(120)]
    lines = [
        "\t".join(record[name] or "" for name in ACTION_FIELDS)
        for record in records[:60]
    ]
    values = [json.dumps(event) for event in incoming] + _EDGE_CASE_MESSAGES * 2
    lake_rows = [_make_lake_row(rng, event) for event in ingested]
    lake_rows += [lake_row(NOON_MS - HOUR_MS, user_id=user) for user in (None, -1, 3)]
    missing_row = lake_row(NOON_MS + 999 * HOUR_MS)
    return write_tables(
        folder,
        {
            "user_actions": lake_rows,
            "lake_commits": [
                row | {"row_count": 1} for row in [*lake_rows[3:], missing_row]
            ],
            "lake_markers": lake_rows[::9],
            "wire_events": incoming,
            "raw_actions": records + records[:9],
            "log_lines": _make_log_lines(rng, lines + lines[:9] + _EDGE_CASE_LINES * 2),
            "topic_messages": _make_messages(rng, values),
            "city_info": [
                {"city_id": 1, "city_name": "Twin", "area": "north"},
                {"city_id": 2, "city_name": "Twin", "area": "north"},
                {"city_id": 3, "city_name": "Öst", "area": "North"},
            ],
            "product_info": [
                {
                    "product_id": n,
                    "product_name": f"thing {n // 2}",
                    "seller_type": f"type {n % 2}",
                }
                for n in range(5)
            ],
        },
    )


def write_tables(folder: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLES.items():
        arrow_schema = to_arrow_schema(schema, timestamp_utc=False)
        table = pa.Table.from_pylist(rows_by_table.get(name, []), arrow_schema)
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


def _random_timestamp(rng: random.Random) -> int | None:
    if rng.random() < 0.15:
        return rng.choice(_INVALID_TIMESTAMPS)
    return epoch_ms(rng.choice(_BOUNDARY_TIMES)) + rng.choice(_BOUNDARY_OFFSETS_MS)


def _random_actions(rng: random.Random, count: int) -> list[dict]:
    actions = [
        {name: rng.choice(values) for name, values in _VALUES_BY_COLUMN.items()}
        | {name: _random_timestamp(rng) for name in TIME_FIELDS}
        for _ in range(count)
    ]
    return actions + actions[:20] + [dict.fromkeys(ACTION_FIELDS)] * 2


def _make_lake_row(rng: random.Random, event: dict) -> dict:
    """Build an action's lake row, occasionally with wrong or partially null partition values."""
    time = event["action_time"]
    shifted_row = lake_row(None if time is None else time + 8 * HOUR_MS)
    bad_partitions = [
        {"dt": None},
        {"hr": None},
        {"dt": shifted_row["dt"], "hr": shifted_row["hr"]},
    ]
    return lake_row(time, **event) | (
        rng.choice(bad_partitions) if rng.random() < 0.05 else {}
    )


def _random_raw_record(rng: random.Random) -> dict:
    choices_by_field = dict.fromkeys(TIME_FIELDS, _TIME_TEXTS) | dict.fromkeys(
        INT_FIELDS, _NUMBER_TEXTS
    )
    return {
        name: rng.choice(choices_by_field.get(name, _PLAIN_TEXTS))
        for name in ACTION_FIELDS
    }


def _make_log_lines(rng: random.Random, lines: list[str]) -> list[dict]:
    files = ["a.txt", "_b +%[1].txt"]
    numbered_lines = [
        {"file_name": files[i % 2], "line_no": i // 2 + 1, "line": line}
        for i, line in enumerate(rng.sample(lines, len(lines)))
    ]
    return [
        *reversed(numbered_lines),
        {"file_name": "blank.txt", "line_no": 1, "line": ""},
    ]


def _make_messages(rng: random.Random, values: Iterable[str | None]) -> list[dict]:
    """Build messages for three topic partitions with offset gaps and a fourth with a single tombstone."""
    first_sent_at = datetime(2024, 3, 10, 12)
    offsets = [0, 49_950, 2**40]
    rows = []
    values = list(values)
    for i, value in enumerate(rng.sample(values, len(values))):
        partition = rng.randrange(len(offsets))
        sent_at = first_sent_at + timedelta(
            hours=i // 8 + rng.choice([0, 1]), microseconds=i % 2
        )
        rows.append((partition, offsets[partition], sent_at, value))
        offsets[partition] += rng.choice([1, 1, 1, 2, 64])
    rows.append((9, 5, first_sent_at, None))
    return [dict(zip(TABLES["topic_messages"].names, row, strict=True)) for row in rows]
