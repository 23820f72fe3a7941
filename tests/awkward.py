"""A small synthetic market dataset dominated by edge cases. Malformed strings are intentional test inputs."""

import json
import math
import random
from datetime import date, datetime, time, timedelta
from itertools import cycle

TICKERS = [
    "ZQVORX",
    "ZQVORX",
    "ZQVORX",
    "AAA",
    "aaa",
    "AAA ",
    "ＡＡＡ",
    "B.B",
    "_C",
    "D/..%2F+*",
    "",
    " ",
    "😀",
]

# 02:00 on March 10 falls in New York's DST gap, and one burst of polls and trades crosses midnight.
_BURST_START_TIMES = [
    datetime(2024, 3, 10, 1, 55),
    datetime(2024, 11, 29, 9, 30),
    datetime(2024, 12, 24, 23, 50),
]
_MESSAGE_DAYS = [
    "2024-08-18",
    "2024-08-19",
    "2024-09-30",
    "2024-10-18",
    "2024-10-19",
    "2024-10-20",
    "1999-12-31",
]
_BAD_DAYS = [
    "2024-02-30",
    "2024/10/18",
    "2024-8-19",
    " 2024-10-18",
    "2024-10-18\n",
    "0000-01-01",
    20241018,
    None,
]
_BAD_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    "12.5",
    "NaN",
    True,
    [1],
    {"Close": 1},
    0,
    -3.5,
    1.5e7,
]
_INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    "42",
    '"text"',
    "[]",
    "{",
    "ping",
    "{'Ticker': 'AAA'}",
    "{} {}",
    '{"Close": 1} x',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "daily_bars": _generate_daily_bars(rng),
        "minute_polls": _generate_minute_polls(rng),
        "trade_ticks": _generate_trade_ticks(rng),
        "bar_messages": _generate_bar_messages(rng),
        "command_messages": _generate_command_messages(rng),
        "history_files": _generate_history_files(rng),
        "archive_lines": _generate_archive_lines(rng),
        "quote_pages": _generate_quote_pages(rng),
        "trading_calendar": _generate_calendar(),
    }


def _assign_ids_and_duplicate(
    rng: random.Random, rows: list[dict], id_col: str, copies: int = 0
) -> list[dict]:
    """Assign unique random IDs to the rows, then append exact duplicates of some of them."""
    ids = rng.sample(range(2**62, 2**62 + 5 * len(rows)), len(rows))
    rows_with_ids = [{**row, id_col: row_id} for row, row_id in zip(rows, ids)]
    return (
        rows_with_ids
        + rng.choices(rows_with_ids, k=copies)
        + rows_with_ids[:1] * copies
    )


def _maybe_replace(rng: random.Random, value, *replacements, rate: float = 0.06):
    return rng.choice(replacements) if rng.random() < rate else value


def _generate_candle(rng: random.Random, price: float) -> dict:
    prices = {
        "open_price": price - 0.25,
        "high_price": price + 1,
        "low_price": price - 1,
        "close_price": price,
    }
    dirty_prices = {
        name: _maybe_replace(rng, value, None, math.nan, math.inf, 0.0, -1.0)
        for name, value in prices.items()
    }
    return {
        **dirty_prices,
        "volume": _maybe_replace(
            rng, rng.randrange(1000), None, -5, 0, 2**40, rate=0.15
        ),
    }


def _generate_daily_bars(rng: random.Random) -> list[dict]:
    rows = []
    market_returns = [rng.gauss(0, 0.03) for _ in range(130)]
    history_lengths = [130, 130, 100, 60, 35, 21, 15, 2, 1, 45, 45]
    for ticker_idx, (ticker, num_days) in enumerate(
        zip(dict.fromkeys(TICKERS), history_lengths)
    ):
        price = 50.0
        for days_ago in reversed(range(num_days)):
            daily_return = {9: 0, 10: 0.01}.get(
                ticker_idx, market_returns[days_ago] + rng.gauss(0, 0.004 * ticker_idx)
            )
            price = round(price * (1 + daily_return), 2)
            bar = {
                "ticker": _maybe_replace(rng, ticker, None, rate=0.02),
                "bar_date": _maybe_replace(
                    rng, date(2024, 12, 28) - timedelta(days=days_ago), None
                ),
                "dividends": _maybe_replace(rng, 0.0, 0.5, None, math.nan, -1.0),
                "stock_splits": _maybe_replace(
                    rng, 0.0, 2.0, 0.1, None, math.inf, -2.0
                ),
            }
            for _ in range(
                40 if (ticker_idx, days_ago) == (0, 50) else rng.choice([1, 1, 2, 3])
            ):
                fetched_at = datetime(2024, 12, 1) + timedelta(
                    days=rng.randrange(-60 - 20 * days_ago, 9)
                )
                rows.append(
                    {**bar, **_generate_candle(rng, price), "fetched_at": fetched_at}
                )
    pre_epoch_row = {
        **rows[0],
        "ticker": "AAA",
        "bar_date": date(1969, 12, 31),
        "close_price": 7.0,
    }
    row_by_date = {row["bar_date"]: row for row in rows if row["ticker"] == "aaa"}
    cloned_rows = [
        {**row, "ticker": ticker}
        for ticker in ("TWIN-1", "TWIN-2")
        for row in row_by_date.values()
    ]
    return _assign_ids_and_duplicate(
        rng, [*rows, pre_epoch_row, *cloned_rows], "record_id", copies=40
    )


def _generate_minute_polls(rng: random.Random) -> list[dict]:
    rows = []
    for poll_idx in range(150):
        burst_start = rng.choice(_BURST_START_TIMES)
        ticker = rng.choice(TICKERS[:6])
        polled_at = burst_start + timedelta(
            seconds=rng.randrange(12) * 180, microseconds=rng.choice([0, 0, 1])
        )
        for minute in rng.sample(range(30), 5):
            bar_start = burst_start + timedelta(
                minutes=minute, seconds=_maybe_replace(rng, 0, 30, 59.999999)
            )
            keys = {
                "ticker": _maybe_replace(rng, ticker, None, "B.B"),
                "bar_start": _maybe_replace(rng, bar_start, None),
            }
            rows.append(
                {
                    "poll_id": poll_idx % 110,
                    "polled_at": polled_at,
                    **keys,
                    **_generate_candle(rng, rng.randint(48, 52)),
                }
            )
    return _assign_ids_and_duplicate(rng, rows + rows[:30], "record_id", copies=40)


def _generate_trade_ticks(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(900):
        offset_seconds = rng.choice([600, 60 * rng.randrange(70), rng.uniform(0, 4200)])
        traded_at = rng.choice(_BURST_START_TIMES) + timedelta(seconds=offset_seconds)
        rows.append(
            {
                "ticker": _maybe_replace(rng, rng.choice(TICKERS), None),
                "traded_at": _maybe_replace(
                    rng, traded_at, None, datetime(1969, 12, 31, 23, 59, 59)
                ),
                "price": _maybe_replace(
                    rng,
                    rng.choice([20.1, 50.1, 50.1, 99.99]),
                    None,
                    math.nan,
                    math.inf,
                    0.0,
                    -1.0,
                ),
                "shares": _maybe_replace(rng, rng.randint(1, 500), None, 0, -1, 2**40),
                "received_at": datetime(2024, 12, 25)
                + timedelta(hours=rng.randrange(48)),
            }
        )
    return _assign_ids_and_duplicate(rng, rows, "trade_id", copies=60)


def _record(rng: random.Random, days: list[str], with_time: bool = False) -> dict:
    numeric_fields = [
        "Open",
        "High",
        "Low",
        "Close",
        "Volume",
        "Dividends",
        "Stock Splits",
        "Current Price",
    ]
    record = {
        "Ticker": _maybe_replace(rng, rng.choice(TICKERS), None, 5, True, ["AAA"], "5"),
        "Date": _maybe_replace(rng, rng.choice(days), *_BAD_DAYS, rate=0.1),
        **{
            name: _maybe_replace(rng, rng.randrange(100, 9000) / 100, *_BAD_NUMBERS)
            for name in numeric_fields
        },
        "Note": {"Date": "2024-10-18", "text": 'a "quoted" } brace'},
    }
    if with_time:
        record["Time"] = _maybe_replace(
            rng, f"09:3{rng.randrange(4)}", "24:00", "9:30", "", 930, None, rate=0.2
        )
    record.pop(_maybe_replace(rng, "Note", *record, rate=0.3), None)
    return _maybe_replace(
        rng,
        record,
        {name.lower(): value for name, value in record.items()},
        {},
        rate=0.03,
    )


def _maybe_corrupt(rng: random.Random, text: str) -> str:
    return _maybe_replace(
        rng,
        text,
        text[: rng.randrange(len(text))],
        f"[{text}]",
        f" {text} ",
        *_INVALID_JSON_OBJECTS,
        rate=0.15,
    )


def _generate_topic_messages(
    rng: random.Random, payloads: list[bytes | None]
) -> list[dict]:
    timestamps = [
        datetime.combine(date.fromisoformat(day), time(16)) for day in _MESSAGE_DAYS
    ] + [datetime(2024, 10, 1)]
    rows = [
        {
            "topic_partition": offset % 3,
            "topic_offset": offset,
            "sent_at": rng.choice(timestamps + _BURST_START_TIMES)
            + timedelta(minutes=rng.choice([0, 15, 37])),
            "payload": payload,
        }
        for offset, payload in enumerate(payloads)
    ]
    return _assign_ids_and_duplicate(
        rng, rows + rng.choices(rows, k=len(rows) // 10), "message_id"
    )


def _generate_bar_messages(rng: random.Random) -> list[dict]:
    records = (_record(rng, _MESSAGE_DAYS, with_time=i % 4 > 0) for i in range(600))
    payloads = [
        _maybe_corrupt(
            rng, json.dumps(record, ensure_ascii=rng.random() < 0.5)
        ).encode()
        for record in records
    ]
    return _generate_topic_messages(
        rng, [*payloads, None, b"", b'{"Ticker": "\xff", "Date": "2024-10-18"}']
    )


def _generate_command_messages(rng: random.Random) -> list[dict]:
    days = [
        "2024-8-19",
        "2024/09/30",
        "2024/10/18",
        "2024-10-18",
        "2024-12-25",
        "2024-10/20",
        "２０２４-10-20",
    ]
    commands = [{"command": "merge", "date": day} for day in days + _BAD_DAYS]
    commands += [
        {"command": name, "date": "2024-10-19"} for name in ["MERGE", "merge ", None, 1]
    ]
    return _generate_topic_messages(
        rng,
        [text.encode() for text in [*map(json.dumps, commands), *_INVALID_JSON_OBJECTS]]
        + [None],
    )


def _generate_history_files(rng: random.Random) -> list[dict]:
    days = [str(date(2024, 8, 15) + timedelta(days=2 * i)) for i in range(36)]
    file_contents = [None, "", "[]", "[1, 2]", "{}", "[{}", "[{}] x", "no file"]
    for i in range(14):
        records = [_record(rng, days) for _ in range(45)]
        invalid_records = (
            [7, None, [records[0]], json.dumps(records[1])] if i % 4 == 0 else []
        )
        file_contents.append(
            json.dumps(
                records[:9] + invalid_records + records[9:],
                indent=rng.choice([None, 4]),
            )
        )
    file_names = [
        "ZQVORX_stock_data.json",
        "zqvorx_stock_data.json",
        "AAA_stock_data.json",
        "../odd name",
    ]
    files = [
        {"file_name": name, "file_text": text}
        for name, text in zip(cycle(file_names), file_contents)
    ]
    return _assign_ids_and_duplicate(rng, files, "file_id")


def _generate_archive_lines(rng: random.Random) -> list[dict]:
    days = [str(date(2024, 3, 15) + timedelta(days=offset)) for offset in range(30)]
    lines = [_maybe_corrupt(rng, json.dumps(_record(rng, days))) for _ in range(500)]
    lines += [
        '{"Ticker": "NEW",\n "Date": "2024-03-15"}\r',
        '{"Ticker": "$1", "Date": "2024-03-15", "Sequence": "x"}',
    ]
    folders = ["2024/03/15", "2024/03/16", "2024/04/01", "2024/02/30", "../unsorted"]
    return _assign_ids_and_duplicate(
        rng,
        [{"folder": rng.choice(folders), "line_text": line} for line in lines],
        "line_id",
    )


def _generate_quote_pages(rng: random.Random) -> list[dict]:
    page = "<p><!-- x --><![odd]>" + "".join(
        f"<div class=stock-class>{ticker}&nbsp;50.0</div>" for ticker in TICKERS
    )
    html_variants = [None, page, *(page[:length] for length in range(70))]
    rows = [
        {
            "url": "https://quotes.example/",
            "fetched_at": _BURST_START_TIMES[1],
            "html": html,
        }
        for html in html_variants
    ]
    return _assign_ids_and_duplicate(rng, rows, "page_id")


def _generate_calendar() -> list[dict]:
    days = (date(2024, 9, 1) + timedelta(days=offset) for offset in range(115))
    short_sessions = {_BURST_START_TIMES[1].date(): 10}
    return [
        {
            "calendar_date": day,
            "is_session": day.weekday() < 5,
            "session_minutes": short_sessions.get(day),
        }
        for day in days
    ]
