"""Small test tables of edge-case values. All data, including the corrupted text, is synthetic.

The tables guarantee only the invariants that jobs may rely on: dimension and hit file IDs are
unique and non-null, and raw hits or notices with the same key columns are exact duplicates.
"""

import csv
import io
import random
from datetime import timedelta

from tests.support import at

VIDEOS = [
    "Harbour live channel",
    "harbour  live channel",
    "Harbour live channels",
    "Harbour live chaznels",
    "Riesling harvest",
    "A series finale",
    'Say "cheese", twice',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "Café opening night",
    "Cafe\u0301 opening night",
    "\uff5e wave",
    "\U0001f3ac clapper",
    "\u200bzero width",
    "NULL",
    "#1 hit",
    "\U0001f3ac" * 255,
]
PREFIXES = ["iPhone", "Android", "iPad", "news", "Web", "iPhone ", "ipad", "TV", ""]
PADDING = ["", "", " ", "\u00a0", "\u3000 ", "\t\x1f"]
EVENTS = [
    "206",
    "101,206,207",
    "118, 206 ,206",
    "1206",
    "2060,,7",
    "118",
    "101,118",
    "",
    " , ",
]
EDGE_CASE_TIME_STRINGS = [
    "2024-03-05T",
    "2024-03-05T04:35",
    "2024-03-05T4:35:11.123Z",
    "2024-03-05T24:00:00",
    "2024-03-05T23:59:60",
    "2024-02-30T10:00:00",
    "2024-13-05T10:00:00",
    " 2024-03-05T10:00:00",
    "2024-03-05 10:00:00.5",
    "2024-02-30 10:00:00",
    "05/03/2024T10:00:00Z",
    "03/25/2024T10:00:00",
    "1969-12-31T23:59:59.999Z",
    "1970-01-01T00:00:00",
    "2099-01-01T00:00:00 and more",
    "1709613311",
    "",
]

# The first timestamp falls in New York's DST gap, the second in its DST overlap.
BASE_TIMESTAMPS = [
    at("2024-03-10 02:30:00"),
    at("2023-11-05 01:30:00"),
    at("2023-12-31 23:59:59"),
    at("2024-02-29 23:45:00"),
    at("2023-09-01 00:00:00"),
    at("2023-08-31 23:59:59"),
]
OFFSETS_SECONDS = [
    0,
    0,
    1,
    900,
    901,
    1800,
    3601,
    86400,
    -86400,
    -7 * 86400,
    -28 * 86400,
]


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    video_ids = [-70, 0, 63, 64, 2**40, *range(100, 160, 3)]
    titles = [
        *VIDEOS[:-3],
        VIDEOS[0],
        VIDEOS[0],
        VIDEOS[4],
        None,
        None,
        "",
        "Never played",
    ]
    played_ids = [*video_ids[: len(titles) - 1], *[video_ids[0]] * 10, 999]

    def pick_or_null(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def with_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 4), len(rows) + len(rows) // 4
        )

    times = [_random_timestamp(rng) for _ in range(60)]
    staged_times = [time for time in times if time.year == 2024] + [
        at("1969-12-31 23:59:59")
    ]
    platforms = ["iPhone", "iPad", "windows", "iphone", ""]
    sites = ["unk", "news", "Web"]
    hits = [
        (file_id, line_no, *_random_hit(rng))
        for file_id in range(12)
        for line_no in range(1, 2 + file_id**2)
    ]
    hits += [(20, *hit[1:]) for hit in hits if hit[0] == 5]
    hits += [(21, *hit[1:]) for hit in hits if hit[0] == 5][:-1]
    return {
        "raw_hits": with_duplicates(hits),
        "hit_files": _random_hit_files(rng),
        "file_notices": with_duplicates(
            [
                (
                    notice_id,
                    pick_or_null(range(2, 15)),
                    _random_timestamp(rng) + timedelta(milliseconds=750),
                    "a.csv",
                )
                for notice_id in range(20)
            ]
        ),
        "staged_hits": with_duplicates(
            [
                (
                    pick_or_null(staged_times),
                    pick_or_null(EVENTS),
                    pick_or_null(platforms),
                    pick_or_null(sites),
                    pick_or_null([*VIDEOS, ""]),
                )
                for _ in range(300)
            ]
        ),
        "dim_date": with_duplicates([(time,) for time in times[:40]]),
        "dim_platform": [
            (1, "windows"),
            (2, "iPhone"),
            (5, "iPhone"),
            (6, None),
            (8, "Android"),
        ],
        "dim_site": [(1, "unk"), (3, "news"), (4, "news")],
        "dim_video": list(zip(video_ids, titles, strict=False)),
        "fact_plays": with_duplicates(
            [
                (
                    pick_or_null(times),
                    pick_or_null([1, 2, 5, 6, 8, 9]),
                    pick_or_null([1, 2, 3, 4]),
                    pick_or_null(played_ids),
                )
                for _ in range(900)
            ]
        ),
    }


def to_csv_text(records, line_end="\n"):
    def format_record(record):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\r\n").writerow(record)
        return buffer.getvalue().removesuffix("\r\n") + line_end

    return "".join(map(format_record, records))


def _random_timestamp(rng):
    return rng.choice(BASE_TIMESTAMPS) + timedelta(seconds=rng.choice(OFFSETS_SECONDS))


def _random_hit(rng):
    timestamp = _random_timestamp(rng).isoformat() + rng.choice(
        [".999Z", "Z", "+10:00", ""]
    )
    video = (
        rng.choice(PADDING) + rng.choice([*VIDEOS, "", "x" * 256]) + rng.choice(PADDING)
    )
    prefix = rng.choice(PREFIXES)
    title = rng.choice(
        [video, f"{prefix}|{video}", f"{prefix}|{'long section ' * 20}|{video}"]
    )
    fields = (
        rng.choice(EDGE_CASE_TIME_STRINGS) if rng.random() < 0.2 else timestamp,
        title,
        rng.choice([*EVENTS, "206," + "1" * 251, "206," + "1" * 252]),
    )
    return [None if rng.random() < 0.03 else field for field in fields]


def _random_hit_files(rng):
    header = ["date_time", "title", "events"]

    def make_csv(line_end):
        records = [_random_hit(rng) for _ in range(40)] + [
            [],
            ["short", "206"],
            [*_random_hit(rng), "x"],
            header,
        ]
        return to_csv_text([header, *rng.sample(records, len(records))], line_end)

    lf_csv = make_csv("\n")
    contents = [
        lf_csv,
        lf_csv,
        "",
        "",
        "date_time,title,events",
        "\n\n" + make_csv("\n").rstrip("\n"),
    ]
    contents += ["\ufeff" + make_csv("\r\n"), make_csv("\r\n") + make_csv("\n")]
    return [
        (50 - n, f"inbox/{n}.csv", BASE_TIMESTAMPS[n % 3], text)
        for n, text in enumerate(contents)
    ]
