"""A small synthetic network dataset covering data quality issues and edge cases."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.builders import (
    TERMINATOR,
    Row,
    add_table_file,
    alarm,
    make_arrow_table,
    at,
    make_delivery,
    export_text,
    record,
    alarm_series,
    spaced_buckets,
)

# Elements that share a fault, keyed by equipment ID. Includes numerically equal, non-numeric and overflowing IDs.
FAULT_GROUPS = {
    "1": ["12_706", "9_10011", "1_23", "12_3"],
    "2/7": ["-5_706", " 6_706", "t7_10011", "8e1_10011"],
    "": ["_706", "21_", "22_706 "],
    "007": ["31_706", "31_10011", "99999999999999999999_706", "ü3_706"],
    None: ["41_706", "42_10011"],
}
CODES = ["500", "501", "502", "1000", "77", "", None]
TEXTS = [
    None,
    "",
    "two\nlines",
    "tab\tand | pipe",
    "a \\ | b",
    '"quoted" 告警 🔥',
    "x" * 3000,
]
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "2014-11-03",
    "2014-11-03 00:17",
    "2014-11-03 00:00:01.0",
    "2014/11/03 00:00:01",
    "2014-11-03T00:00:01",
    "2014-11-03 00:00:01\n",
    " 2014-11-03 00:00:1",
    "2014-11-31 00:00:00",
    "2014-11-03 24:00:00",
    "2014-11-03 23:59:60",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
]
OUTLIER_TIMESTAMPS = [
    "2000-02-29 23:59:59",
    "2014-03-09 02:30:00",
    "2014-11-02 01:30:00",
    "2014-12-31 23:59:59",
    "2015-01-01 00:00:00",
]


def write_edge_case_network(output_dir: Path, sample_dir: str) -> str:
    """Write each table as two files: one with the sample rows and one with the edge-case rows."""
    messages = _generate_messages(Random(11))
    tables = {
        "alarms": messages,
        "alarm_files": _make_deliveries(messages),
        "network_elements": [
            *(
                (ne, ne.split("_")[1], eqp_id, None)
                for eqp_id, group in FAULT_GROUPS.items()
                for ne in group[2:]
            ),
            ("12_706", "706", "loop_b", "port"),
            ("9_10011", "10011", "leaf", "cell"),
            ("-5_706", "706", "gone", None),
            ("silent_706", "706", "1", None),
            ("50_150111", "150111", "1", None),
        ],
        "equipment": [
            ("1", "300", "loop_a", "site", None, None),
            ("leaf", "300", "1", None, None, None),
            ("loop_a", "300", "loop_b", None, None, None),
            ("loop_b", "300", "loop_a", "site", None, None),
            ("2/7", "300", "gone", None, None, None),
            ("007", None, "007", None, None, None),
        ],
        "work_windows": [
            (1, "1", at(0), at(200, 0.5)),
            (2, "1", at(100), at(300)),
            (3, "1", at(100), at(300)),
            (4, "2/7", datetime(1999, 1, 1), at(150)),
            (5, "007", at(900), at(0)),
            (6, "007", at(0), None),
            (7, None, at(0), at(2000)),
            (8, "", at(0), at(250)),
        ],
        "pair_requests": [
            (1, "12_706", "9_10011", at(0)),
            (2, "12_706", "9_10011", at(300, 17.5)),
            (3, "9_10011", "12_706", at(-10)),
            (4, "60_706", "60_706", at(399, 299)),
            (5, "60_706", None, at(390, 1)),
            (6, "unknown", "50_150111", at(-1)),
            (7, "t7_10011", " 6_706", None),
        ],
        "pair_reviews": [
            (1, "12_706", "9_10011", True),
            (2, "9_10011", "12_706", False),
            (3, "12_706", "12_706", True),
            (4, "unknown", "12_706", False),
            (5, "1_23", "12_3", None),
        ],
        "alarm_codes": [("77", "made-up fault", None, None)],
    }
    for name, rows in tables.items():
        add_table_file(output_dir, name, pq.read_table(f"{sample_dir}/{name}.parquet"))
        add_table_file(output_dir, name, make_arrow_table(rows, name))
    return str(output_dir)


def _generate_messages(rng: Random) -> list[Row]:
    messages = []
    for eqp_id, group in FAULT_GROUPS.items():
        fault_buckets = rng.sample(range(0, 2016, 3), 24)
        for ne in group:
            for bucket in rng.sample(fault_buckets, rng.randint(19, 22)):
                offsets = (0, 0, 1)[: rng.randint(1, 3)]
                messages += [
                    _generate_noisy_alarm(rng, ne, bucket + offset, eqp_id)
                    for offset in offsets
                ]

    # Sizes 16 and 13 pass the size check in one direction only; two sets of 14 sharing 8 are exactly at the threshold.
    messages += alarm_series("51_706", spaced_buckets(0, 16)) + alarm_series(
        "52_10011", spaced_buckets(0, 13)
    )
    messages += alarm_series("53_706", spaced_buckets(501, 14)) + alarm_series(
        "54_706", spaced_buckets(531, 14)
    )
    # One element lags another by two buckets, on different equipment.
    messages += alarm_series("55_201", spaced_buckets(1000, 12)) + alarm_series(
        "56_201", spaced_buckets(1002, 12), eqp_id="leaf"
    )
    # A chattering element whose alarms switch between two equipment IDs and span midnight.
    messages += [
        _generate_noisy_alarm(rng, "60_706", rng.randrange(400, 440), rng.choice("12"))
        for _ in range(600)
    ]

    messages += alarm_series("1.23457E+09_706", spaced_buckets(0, 13)) + alarm_series(
        "50_150111", spaced_buckets(0, 13)
    )
    messages += [
        alarm("61_706", 0, event_time=ts)
        for ts in MALFORMED_TIMESTAMPS + OUTLIER_TIMESTAMPS
    ]
    messages += [alarm("62_706", 0, int_id=None), alarm("62_706", 0, object_class=None)]
    messages += [
        alarm(ne, 0, event_time="2000-01-01 00:00:00", clear_time=str(at(9)))
        for ne in ("1_23", "12_3")
    ]
    messages += [alarm("63_706", 7, received_at=at(7, -0.25), eqp_object_class=None)]
    resent = [
        alarm(
            "0_0", 0, alarm_id=original["alarm_id"], received_at=original["received_at"]
        )
        for original in messages[:9]
    ]
    return messages + resent + rng.sample(messages, 40)


def _generate_noisy_alarm(rng: Random, ne: str, bucket: int, eqp_id: str | None) -> Row:
    offset_seconds = rng.choice([0, 0, 1, 30, 599])
    return alarm(
        ne,
        bucket,
        offset_seconds,
        eqp_id=eqp_id,
        received_at=at(bucket + rng.choice([0, 1, 400]), offset_seconds + 0.75),
        clear_time=rng.choice(
            [*[str(at(bucket + 2))] * 8, str(at(bucket - 1)), "soon", None]
        ),
        standard_alarm_id=rng.choice(CODES),
        alarm_text=rng.choice(TEXTS),
        district=rng.choice(["north", "north", "", None]),
    )


def _make_deliveries(messages: list[Row]) -> list[Row]:
    sample = messages[0]
    truncated_records = TERMINATOR.join(
        record(sample, n) for n in (1, 14, 134, 135, 153, 154, 155, 174, 175)
    )
    shifted_record = record(sample | {"alarm_text": "mode=auto_|manual"})
    return [
        make_delivery(1, export_text(messages[0::2]), "even.txt"),
        make_delivery(
            2, export_text(messages[1::2]).removesuffix(TERMINATOR), "odd.txt"
        ),
        make_delivery(3, export_text(messages[0:40:2])[:-300], "even.txt", day=13),
        make_delivery(4, TERMINATOR * 2, "odd.txt", day=7),
        make_delivery(5, "", "odd.txt", day=8),
        make_delivery(6, None, "odd.txt", day=13),
        make_delivery(
            7,
            f"{TERMINATOR}{truncated_records}{TERMINATOR * 2}{shifted_record}\\{TERMINATOR}",
            "tie.txt",
            day=6,
        ),
        make_delivery(8, f"{shifted_record}\\ |", "tie.txt", day=6),
    ]
