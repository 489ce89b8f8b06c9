"""Small edge-case tables: nulls, duplicates, ties, boundary values and one skewed key with a third of the rows.

All data, including the corrupted payloads and the log messages, is synthetic.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

INT_MAX = 2**31 - 1
NAN, INF = math.nan, math.inf
MICROSECOND = timedelta(microseconds=1)

# Daylight saving time starts in New York on this day: clocks skip from 02:00 to 03:00.
START = datetime(2025, 3, 9)

STATES = ["CA"] * 6 + [
    "TX",
    "NV",
    "ca",
    " CA",
    "CA ",
    "",
    None,
    "null",
    "Ñu",
    "ß",
    "😀",
    "\uffee",
    "a/b=c%",
    "x" * 300,
]
COLORS = [
    "Red",
    "Red",
    "red",
    "RED",
    "Blue",
    "",
    None,
    'a "b", c',
    "back\\slash",
    "CA",
    "weiß",
    "WEISS",
    "%s",
]
COUNT_STRINGS = [
    "1",
    "7",
    "7",
    " 8 ",
    "+3",
    "-4",
    "007",
    "",
    "  ",
    "7.0",
    "1e3",
    "1_000",
    "abc",
    "\t5",
    "٣",
    "-",
    "5f",
]
COUNT_STRINGS += [
    str(number)
    for number in (INT_MAX, INT_MAX + 1, -INT_MAX - 1, -INT_MAX - 2, 2**63 - 1, 2**63)
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return deterministic rows for every table, keyed by table name."""
    generators = [
        tally_lines,
        tallies,
        state_codes,
        raw_docs,
        documents,
        readings,
        devices,
        topic_messages,
        purchases,
        products,
        payments,
        app_logs,
        load_log,
    ]
    return {
        generate.__name__: generate(Random(generate.__name__))
        for generate in generators
    }


def tally_lines(random: Random) -> list[tuple]:
    def format_cell(text: str | None) -> str:
        needs_quotes = text is not None and (
            set(text) & set('",') or random.random() < 0.1
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text or ""

    def generate_lines(pools: list[list], count: int) -> list[str]:
        return [
            ",".join(format_cell(random.choice(pool)) for pool in pools)
            for _ in range(count)
        ]

    malformed_lines = [
        "",
        "   ",
        "\t",
        ",,",
        "# note",
        "CA",
        "CA,Red",
        "CA,Red,1,x,y,z,w",
        "State,Color,Count",
    ]
    weights = ["1.5", ".5", "2.", "1E5", ""]
    files = {
        -5: [
            "",
            "  ",
            "State,Color,Count",
            *generate_lines([STATES, COLORS, COUNT_STRINGS], 150),
            *malformed_lines,
        ],
        1: [
            '"Count",Weight,State,"Color"',
            *generate_lines([COUNT_STRINGS, weights, STATES, COLORS], 60),
        ],
        2: [
            "State,Color,Count",
            *generate_lines([STATES, COLORS, ["1", "2", str(INT_MAX)]], 40),
        ],
        3: ["State,Color,Count"],
        4: ["", " "],
        5: ["state, Color,Qty", "CA,Red,3000000000", "TX,Blue,1"],
        6: ["Count,State,,Count,State", "x,y,,4,CA", "x,y,,5,TX"],
    }
    files[2**40] = files[2]
    rows = [
        (file_id, 3 * index - 4, line)
        for file_id, lines in files.items()
        for index, line in enumerate(lines)
    ]
    return random.sample(rows, len(rows))


def tallies(random: Random) -> list[tuple]:
    counts = [None, 0, 1, 1, 9, 10, -1, -10, -11, INT_MAX, -INT_MAX - 1]
    rows = [
        (random.choice(STATES), random.choice(COLORS), random.choice(counts))
        for _ in range(400)
    ]
    rows += [("only null", "only null", None), ("tie a", "Red", 5), ("tie b", "Red", 5)]
    return [(7 * index - 100, *row) for index, row in enumerate(rows)]


def state_codes(random: Random) -> list[tuple]:
    return [("CA", "West"), ("NV", "West"), ("TX", "Sûd"), ("ZZ", "Nowhere")]


def _random_text(random: Random) -> str | None:
    words = [
        "Frozen",
        "crate",
        "CAFÉ",
        "cafe\u0301",
        "damaged",
        "refund",
        "refunds",
        "urgent",
        "transfer",
        "倉庫",
        "x²",
    ]
    separators = [
        " ",
        " ",
        "_",
        "-",
        ", ",
        "\n",
        "\r\n",
        "\r",
        "\t",
        ' "',
        "\\",
        "😀",
        "'",
    ]
    text = "".join(
        random.choice(words) + random.choice(separators)
        for _ in range(random.choice([1, 2, 5, 40]))
    )
    return random.choice(
        [text] * 8
        + [None, "", " ", "null", '""', "...", "\\N", "#x", "\ufeffx", "a\x00b"]
    )


def raw_docs(random: Random) -> list[tuple]:
    numbers = [None, "", "1.5", " -2 ", ".5", "5.", "1e2", "1E-50", "3.4e38", "4e39"]
    numbers += ["NaN", "Infinity", "2.5f", "1,5", "."]
    times = [
        None,
        "",
        " 2024 ",
        "2024-11",
        "2024-02-29",
        "2023-02-29",
        "2024-13",
        "2024-2-3",
    ]
    times += ["20241105", "0", "-1", "+1"]
    times += [
        "2025-03-09T02",
        "2025-03-09T02:30Z",
        "2024-12-31T23:59:59.999999999-03:00",
        "2024-01-01T00:10+05:30",
    ]
    times += [
        "2024-01-01T24:00",
        "2024-01-01T10:00:60",
        "2024-01-01 10:00",
        "2024-01-01Z",
        "2024-01-01T",
        "2024\n",
    ]
    times += [
        "1582-10-10",
        "2024-05-09T10-01:00",
        "1741487400000",
        "9" * 13,
        "9" * 14,
        "2024-01-01T10:00:00.5",
    ]
    flags = ["true", "true", " true ", "false", "TRUE", "1", "", None]
    pools = [[*COUNT_STRINGS, None], numbers, times, flags]
    return [
        (
            doc_id,
            random.choice(STATES),
            _random_text(random),
            *map(random.choice, pools),
        )
        for doc_id in range(300)
    ]


def documents(random: Random) -> list[tuple]:
    return [(doc_id, _random_text(random), None, None, None) for doc_id in range(60)]


def _with_duplicates(random: Random, rows: list[tuple]) -> list[tuple]:
    all_rows = (
        rows + random.choices(rows, k=len(rows) // 5) + [rows[1]] * (len(rows) // 2)
    )
    return random.sample(all_rows, len(all_rows))


def readings(random: Random) -> list[tuple]:
    names = ["hot"] * 5 + [
        "Hot",
        "swapped",
        "open",
        "nan",
        "câmara 😀",
        'q"\\\n',
        "",
        "unregistered",
        None,
    ]
    temperatures = [
        5.0,
        9.5,
        10.0,
        15.25,
        20.0,
        20.1,
        25.0,
        1 / 3,
        -0.0,
        1e5,
        None,
        NAN,
        INF,
        -INF,
    ]
    hour, week = timedelta(hours=1), timedelta(days=7)
    delays = [timedelta(0)] * 8
    delays += [
        sign * span + extra * MICROSECOND
        for sign in (1, -1)
        for span in (hour, week)
        for extra in (0, sign)
    ]
    locations = [
        (12.4, 34.6),
        (12.6, 34.4),
        (13.1, 35.2),
        (12.9, 34.9),
        (0.0, 0.0),
        (-0.1, -0.1),
        (90.0, 180.0),
    ]
    locations += [
        (90.0, -180.0),
        (-12.4, -145.4),
        (90.1, 0.0),
        (NAN, 1.0),
        (None, 1.0),
        (None, None),
        None,
    ]
    rows, received_at = [], START
    for reading_id in range(700):
        received_at += random.choice(
            [timedelta(0)] * 6 + [timedelta(minutes=15)] * 12 + [6 * hour]
        )
        ts = random.choice(
            [received_at - random.choice(delays)] * 20 + [None, datetime(2000, 1, 1)]
        )
        name, temperature, location = map(
            random.choice, (names, temperatures, locations)
        )
        rows.append((2**62 - reading_id, name, temperature, ts, received_at, location))
    rows += [
        (1, "single", 1.0, START, START, None),
        (2, "flat", 0.1, START, START, None),
    ]
    rows += [(3, "flat", 0.1, START + 6 * hour, START + 6 * hour, None)]
    rows += [(4, None, None, None, received_at + 6 * hour, None)]
    return _with_duplicates(random, rows)


def devices(random: Random) -> list[tuple]:
    return [
        ("hot", "room", 10.0, 20.0),
        ("swapped", None, 20.0, 10.0),
        ("open", "room", None, 20.0),
        ("nan", "room", NAN, -INF),
        ("câmara 😀", "cold", 10.0, None),
        ("", "blank", 0.0, 0.0),
        ("never reports", "room", 0.0, 1.0),
    ]


def topic_messages(random: Random) -> list[tuple]:
    payloads = [
        None,
        b"",
        b" ",
        b"ping",
        b"\xff\xfe",
        b'{"id": 1, "name": "\xe3"}',
        b"17",
        b"null",
        b"{}",
        b'[{"id": 1, "name": "a"}]',
        b'{"id": 1, "name": "a"',
        b'{"id": 1, "name": "a"} x',
        b'{"id": 1, "name": "a"},{"end": ""}]',
        b'{"id": 1, "name": "a",}',
        b'{"id": 1, "name": "a", "extra": [NaN]}',
        b'{"id": 1, "name": "a", "temperature": 20.5}',
        b' {\n"temperature": -3, "name": "", "id": -9223372036854775808}\r\n',
        b'{"id": 2, "name": "c\\u00e2 \\"q\\" \\\\", "temperature": null, "radio": {"id": 3, "id": 4}}',
        b'{"id": "1", "name": "a"}',
        b'{"id": 1.0, "name": "a"}',
        b'{"id": 9223372036854775808, "name": "a"}',
        b'{"id": 1, "name": 7}',
        b'{"ID": 1, "name": "a", "": true}',
        b'{"id": "x", "name": "a", "id": 5, "temperature": 1e2}',
        b'{"id": 5, "name": "a", "name": null, "gone": null}',
        b'{"id": 1, "name": "a", "temperature": "20"}',
        b'{"id": 1, "name": "a", "temperature": [1]}',
    ]
    rows = []
    start_offsets = [
        ("t", 0, -70),
        ("t", 1, 2**40),
        ("T", 0, 0),
        ("a/b é", 7, 60),
        ("", 0, 5),
        ("12", 0, 1),
    ]
    for topic, partition, offset in start_offsets:
        for _ in range(300 if (topic, partition) == ("t", 0) else 60):
            offset += random.choice([1] * 20 + [2, 64, 65])
            appended_at = START + timedelta(hours=random.randrange(50))
            rows.append(
                (topic, partition, offset, appended_at, random.choice(payloads))
            )
    return [*rows, ("silent", 0, 0, START, None)]


def purchases(random: Random) -> list[tuple]:
    times = [
        None,
        datetime(2023, 11, 30, 23, 59, 59, 999999),
        datetime(2024, 3, 1),
        START + timedelta(hours=2.5),
    ]
    log_times = [
        datetime(2024, 3, 1),
        datetime(2025, 3, 10) - MICROSECOND,
        datetime(2025, 3, 10),
        datetime(2025, 5, 1),
    ]
    prices = [
        None,
        Decimal("0.00"),
        Decimal("0.01"),
        Decimal("19.99"),
        Decimal("-5.00"),
        Decimal("9999999999.99"),
    ]
    buyers = [None, 1, 1, 2, 3]
    product_ids = [None, 1, 1, 1, *range(2, 16)]
    units = [None, 0, 1, 2, -1, INT_MAX]
    pools = [times, log_times, buyers, STATES, product_ids, units, prices]
    rows = [
        (order, line, *map(random.choice, pools))
        for order in range(100)
        for line in range(random.choice([1, 3]))
    ]
    return _with_duplicates(random, rows)


def products(random: Random) -> list[tuple]:
    return [
        (
            product_id,
            random.choice(["Lamp", None]),
            random.choice(["toys", "Toys", "", None]),
        )
        for product_id in range(12)
    ]


def payments(random: Random) -> list[tuple]:
    minute = timedelta(minutes=1)
    intervals = (
        [0 * minute] * 30 + [minute] * 12 + [5 * minute] * 4 + [timedelta(days=1)]
    )
    amounts = [
        Decimal(text)
        for text in ("10.00", "10.01", "12.50", "0.00", "-3.00") * 8
        + ("9999999999.99",)
    ] + [None]
    baseline = [0.5, -1.0, 0.25, 0.0, 1.0, 2.0]
    feature_vectors = [
        baseline,
        [3.0, 0, 0, 0, 0, 0],
        [3.5, 0, 0, 0, 0, 0],
        [3e38] * 6,
        [-3e38] * 6,
    ]
    feature_vectors += [None, [], baseline[:5], [*baseline, 1.0]]
    feature_vectors += [
        [invalid_value, *baseline[1:]] for invalid_value in (None, NAN, INF)
    ]
    rows, ts = [], START
    for tx_id in random.sample(range(900), 900):
        ts += random.choice(intervals)
        user_id = random.choice([1, 1, 1, 2, 3, -4, None, random.randrange(100, 140)])
        device_id = random.choice([None, "", f"h{user_id}", f"h{(user_id or 0) + 1}"])
        memo = random.choice(
            [
                _random_text(random),
                "URGENT, transfer; urgent urgent_transfer",
                "transfer urgent",
            ]
        )
        label = random.choice([None, True, False, False])
        channel, amount, features = map(
            random.choice, (["web", None], amounts, feature_vectors)
        )
        rows.append(
            (
                tx_id,
                user_id,
                ts,
                amount,
                "CA",
                channel,
                device_id,
                memo,
                features,
                label,
            )
        )
    periodic_times = [
        START + index * 5 * minute + index // 6 * MICROSECOND for index in range(12)
    ]
    rows += [
        (1000 + index, 7, ts, Decimal("0.10"), *[None] * 6)
        for index, ts in enumerate(periodic_times)
    ]
    return _with_duplicates(random, rows)


def app_logs(random: Random) -> list[tuple]:
    severities = ["INFO"] * 6 + [
        "ERROR",
        " error ",
        "Fatal",
        "warning",
        "WARN",
        "",
        " ",
        None,
        "ERRORS",
        "\tERROR",
    ]
    messages = [
        "GET /v1/basket/42?page=2 200",
        "GET /1/2/2fa/3/ 503",
        "PUT / 599",
        "GET /a?b?/7 600",
        "GET //7 404",
    ]
    messages += [
        "get /a 200",
        "GET /a 200\n",
        " GET /a 200",
        "GET /a b 200",
        "GET /a 2000",
        "GET /٣ 200",
        "",
        None,
    ]
    messages += [
        "read_timeout after 30 ms",
        " TIMEOUT 7 \n\tat a.b(line 3)",
        "timeouts 12",
    ]
    messages += ["\nfirst line empty", "é\r\n1"]
    pools = [
        ["h1", "h1", "h2", "H1", "", None],
        ["api", "api", "db", "", None],
        severities,
        messages,
    ]
    pools += [
        [None, 0.0, 1.5, 1.5, 20.0, 999.9, -1.0, NAN, INF],
        ["t1"] * 6 + [*"abcdefghij", "", None],
    ]
    rows, ts = [], START + timedelta(hours=1.9)
    for _ in range(600):
        ts += random.choice(
            [timedelta(0)] * 40
            + [timedelta(seconds=10)] * 40
            + [MICROSECOND, timedelta(hours=9)]
        )
        rows.append((random.choice([ts] * 20 + [None]), *map(random.choice, pools)))
    return [(log_id, *row) for log_id, row in enumerate(_with_duplicates(random, rows))]


def load_log(random: Random) -> list[tuple]:
    rows = []
    for run_id in range(60):
        job = random.choice(["a", "a", "b", "c"])
        for attempt in range(1, random.choice([2, 2, 4])):
            for chunk in range(random.choice([1, 1, 3])):
                start_ts = START + timedelta(hours=2, seconds=chunk)
                end_ts = random.choice(
                    [
                        None,
                        start_ts,
                        start_ts - MICROSECOND,
                        start_ts + timedelta(seconds=0.95),
                    ]
                )
                counts = random.choice(
                    [(950, 50), (949, 51), (0, 0), (None, None), (INT_MAX, INT_MAX)]
                )
                rows.append(
                    (
                        run_id,
                        attempt,
                        chunk,
                        job,
                        start_ts,
                        end_ts,
                        *counts,
                        random.random() < 0.15,
                    )
                )
    return _with_duplicates(random, rows)
