"""Tests for strict JSON parsing. The malformed inputs are synthetic."""

import json
import random
import re
from datetime import date

from candlemill.functions.json_records import only, with_object_fields
from candlemill.operators.messages import (
    check_bar_messages,
    parse_bar_messages,
    parse_commands,
    decode_payload,
)
from candlemill.schemas import DAILY_RECORD
from tests.building import (
    collect_column,
    merge_command,
    messages,
    record,
    table,
    collect_sorted_tuples,
)

UNPARSEABLE_ROW = (False, None, None, None)


def make_history_files(spark, *texts):
    rows = (
        {"file_id": file_id, "file_name": "A_stock_data.json", "file_text": text}
        for file_id, text in enumerate(texts)
    )
    return table(spark, "history_files", rows)


def test_malformed_json_is_rejected_with_null_bar_date(spark):
    valid_json = json.dumps(record("A", "2024-08-09", 1.0))
    malformed_texts = [
        valid_json[:-1] + ', "Dividends": -INF}',
        valid_json[:-1] + ', "Time": "09:30\n}',
        valid_json + ',null],"closed":true} junk',
        valid_json + ',"closed":true} junk',
        valid_json + ',null],"more":[1',
        valid_json.replace('"A"', '"A\\q'),
    ]
    validated_df = check_bar_messages(
        messages(spark, *(text.encode() for text in malformed_texts))
    )
    assert collect_sorted_tuples(validated_df, "reason", "bar_date") == [
        ("unreadable", None)
    ] * len(malformed_texts)


def test_json_objects_are_parsed_strictly(spark):
    expected = {
        b'{"Ticker": "A", "Close": 1.5, "Volume": 5}': (True, "A", 1.5, 5.0),
        b' {"Volume": 1.5E7, "Extra": {"Ticker": "B"}}\n': (True, None, None, 15e6),
        b'{"Ticker": 5, "Close": "1.5", "Volume": 5.0}': (True, None, None, 5.0),
        b'{"Ticker": "5", "Close": [1], "Volume": true}': (True, "5", None, None),
        b'{"Ticker": NaN, "Close": NaN, "Volume": -Infinity}': (True, None, None, None),
        b'{"Ticker": "", "Close": "NaN", "Volume": 1e999}': (True, "", None, None),
        b'{"ticker": "A", "CLOSE": 1}': (True, None, None, None),
        b'{"Ticker": "\\uff21 \\""}': (True, 'Ａ "', None, None),
        b'{"Ticker": "A", "Close": 1': UNPARSEABLE_ROW,
        b'{"Ticker": "A"} trailing': UNPARSEABLE_ROW,
        b'{"Ticker": "A"}, {"Ticker": "B"}': UNPARSEABLE_ROW,
        b'{"Ticker": "A"}]': UNPARSEABLE_ROW,
        b'{"Ticker": "A",}': UNPARSEABLE_ROW,
        b"{'Ticker': 'A'}": UNPARSEABLE_ROW,
        b'[{"Ticker": "A"}]': UNPARSEABLE_ROW,
        b'{"Ticker": "\xff"}': UNPARSEABLE_ROW,
        b"null": UNPARSEABLE_ROW,
        b"": UNPARSEABLE_ROW,
        None: UNPARSEABLE_ROW,
    }
    fields = only(DAILY_RECORD, "ticker", "close_price", "volume")
    parsed_df = with_object_fields(messages(spark, *expected), decode_payload(), fields)
    assert {
        row[0]: row[1:]
        for row in collect_sorted_tuples(parsed_df, "payload", "readable", *fields)
    } == expected


def test_filters_do_not_duplicate_payload_validation_or_parsing(spark):
    parsed_df = parse_bar_messages(messages(spark, {})).where(
        "ticker = 'A' and bar_date is not null and volume > 0"
    )
    plan = parsed_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"from_json\(StructField\((\w+)", plan) == ["items", "closed"]


def test_only_valid_iso_dates_are_parsed(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-29",
        "2024/02/29",
        "2024-02-29\n",
        "2024-02-29T00",
        "0000-01-01",
    ]
    parsed_df = parse_bar_messages(
        messages(spark, *({"Date": text} for text in date_strings))
    )
    assert (
        collect_column(parsed_df, "bar_date", "message_id")
        == [date(2024, 2, 29)] + [None] * 6
    )


def test_commands_accept_two_date_formats_and_report_skip_reasons(spark):
    date_strings = [
        "2024-8-9",
        "2024/08/09",
        "2024-08/09",
        "2024-13-01",
        " 2024-08-09",
        "soon",
        None,
    ]
    commands_df = parse_commands(
        messages(
            spark,
            *map(merge_command, date_strings),
            {"command": "MERGE"},
            {},
            b"[",
            None
        )
    )
    expected_statuses = (
        ["ok"] * 2 + ["bad_date"] * 5 + ["not_merge"] * 2 + ["unreadable"] * 2
    )
    assert collect_column(commands_df, "status", "message_id") == expected_statuses
    assert (
        collect_column(commands_df, "folder", "message_id")
        == ["2024/08/09"] * 2 + [None] * 9
    )


def test_rejection_reason_is_first_failed_validation(spark):
    valid_record = record("A", "2024-08-09", 1.0)
    cases = [
        (valid_record, None),
        ({**valid_record, "Time": None}, None),
        ({**valid_record, "Time": "23:59"}, None),
        (None, "empty"),
        (b" ", "unreadable"),
        ({**valid_record, "Ticker": "  ", "Date": "x"}, "no_ticker"),
        ({**valid_record, "Date": "x", "Time": "x"}, "bad_date"),
        ({**valid_record, "Time": "24:00", "Close": None}, "bad_time"),
        ({**valid_record, "Time": 930}, "bad_time"),
        ({**valid_record, "Volume": "5"}, "bad_number"),
    ]
    validated_df = check_bar_messages(
        messages(spark, *(payload for payload, _ in cases))
    )
    assert collect_column(validated_df, "reason", "message_id") == [
        reason for _, reason in cases
    ]
