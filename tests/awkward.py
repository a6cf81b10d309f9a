"""Generate a small random course dataset covering the edge cases its schemas allow.

All names, addresses and chat messages are synthetic, and much of the text is deliberately
malformed. Values are drawn from short lists, so ties, duplicates and orphaned foreign keys are
common.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from cohortflow.sources.schemas import SCHEMAS, to_ddl
from tests.support import make_arrow_table

TEXTS = [
    "",
    " ",
    "---",
    "None",
    "null",
    "\\N",
    "aNA-lu vAN",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "back\r\nslash\\",
    "ÉLODIE",
    "ярослав",
    "🦉 owl",
    "～wave",
    "{name}: 50% #1",
    "0730",
]
PROJECTS = [
    "Maze",
    "Beacon",
    "Harbour",
    "Lantern",
    "Beacon",
    "capstone",
    "Équinoxe",
    "",
    None,
]

# Timestamps around the jobs' time boundaries, plus one in a daylight-saving gap.
TIMESTAMPS = [
    datetime(2022, 12, 31, 23),
    datetime(2023, 2, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 7, 1),
    datetime(2023, 12, 1),
    datetime(2023, 12, 15),
    datetime(2024, 1, 1),
    datetime(2024, 1, 2),
    datetime(2024, 1, 9),
    datetime(2024, 1, 10),
    datetime(2024, 1, 15),
    datetime(2024, 1, 16),
    datetime(2024, 1, 18),
]
TIME_OFFSETS = [timedelta(microseconds=n) for n in (0, 0, -1, 1)] + [
    timedelta(minutes=n) for n in (30, 60, 120, 400)
]


def write_course(folder: Path, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(to_ddl(SCHEMAS[name]), rows), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    pick = rng.choice

    def pick_or_null(values):
        return None if rng.random() < 0.12 else pick(values)

    def random_timestamp():
        return pick(TIMESTAMPS) + pick(TIME_OFFSETS)

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    user_ids = [2**62 + n for n in range(90)] + [-1, 0]
    skewed_user_ids = user_ids + [user_ids[0]] * 45
    flags, indices = [True, True, False], [0, 0, 1, 2]
    emails = [f"p{n}@x.example" for n in range(70)] + [
        " P1@X.example ",
        "É@x",
        "é@x",
        "",
        "---",
    ]
    chat_ids = [f"U{n}" for n in range(80)] + ["u1", " U1", "", "none"]
    scores = [0.0, 3.0, 7.5, 10.0, 10.0, 11.0, -1.0, math.inf, math.nan]
    times = [
        "1830",
        "1900",
        "930",
        "0930",
        "2130",
        "1830 (moved)",
        "2460",
        "18300",
        " 1830",
        "",
    ]
    dates = [
        "2024-01-16",
        " 1/16/2024 ",
        "2024-01-16 18:30:00",
        "01/18/2024",
        str(TIMESTAMPS[2]),
    ]
    invalid_dates = [
        "2023-02-30",
        "2024-1-16",
        "2024-01-16\n",
        "16/1/2024",
        "tbc",
        " ",
        "",
    ]
    session_dates = [
        date(2023, 12, 31),
        *(date(2024, 1, day) for day in (2, 8, 9, 15, 17)),
    ]
    tabs = ["Demos", "Presentations", "Q&A"] * 5 + ["Recurring", "Workshops", "demos "]

    messages_by_key = {
        (channel, ts): (
            channel,
            ts,
            pick_or_null(chat_ids[:8]),
            pick_or_null(["B_SUPPORT", "B_SUPPORT", "B_OTHER", "b_support", None]),
            pick_or_null(
                [f"\N{NO-BREAK SPACE}\t{name}\N{EM SPACE}(x): (y)" for name in TEXTS]
                + TEXTS
            ),
            pick_or_null([ts - offset for offset in TIME_OFFSETS]),
            pick([None, None, None, [], [{"name": "eyes", "count": None}]]),
            pick([None, None, None, "", "1705312345.000200"]),
        )
        for channel, ts in (
            (pick(["C1", "C1", "c1", ""]), random_timestamp()) for _ in range(400)
        )
    }
    return {
        "users": [
            (
                user_id,
                pick_or_null(TEXTS),
                pick_or_null([*TEXTS, "Student", "student"]),
                pick_or_null(TEXTS),
                pick_or_null(emails),
                pick_or_null(chat_ids),
                pick_or_null([True, False, False]),
            )
            for user_id in user_ids[:-1]
        ],
        "students": [
            (
                user_id,
                pick(["enrolled"] * 20 + ["Enrolled", "withdrawn", None]),
                pick_or_null(TEXTS),
                pick_or_null(
                    [
                        "June 23",
                        "June 23",
                        "Amber",
                        "July 23",
                        "None",
                        "---",
                        "",
                        "a/b é",
                    ]
                ),
                pick_or_null([random_timestamp()]),
            )
            for user_id in user_ids[:40] + user_ids[43:]
        ],
        "projects": list(enumerate(PROJECTS)),
        "project_milestones": [
            (
                n,
                pick_or_null(range(10)),
                pick_or_null(TEXTS),
                pick_or_null(indices),
                pick_or_null([0, 14, 400]),
            )
            for n in range(22)
        ],
        "project_tasks": [
            (n, pick_or_null(range(23)), pick_or_null(TEXTS[:8]), pick_or_null(indices))
            for n in range(45)
        ],
        "lessons": [
            (n, pick_or_null(range(8)), pick_or_null(TEXTS), pick_or_null(range(4)))
            for n in range(14)
        ],
        "user_projects": with_duplicates(
            [
                (pick(user_ids), pick([0, 1, 1, 2, *range(10)]), pick_or_null(flags))
                for _ in range(260)
            ]
        ),
        "project_tasks_complete": with_duplicates(
            [
                (
                    pick(skewed_user_ids),
                    pick(range(47)),
                    pick_or_null([random_timestamp()]),
                    pick_or_null(flags),
                )
                for _ in range(450)
            ]
        ),
        "quiz_scores": with_duplicates(
            [
                (
                    pick_or_null(skewed_user_ids),
                    pick(range(10)),
                    pick_or_null(indices),
                    pick_or_null(scores),
                    pick_or_null(scores),
                    pick_or_null([random_timestamp()]),
                    pick_or_null([random_timestamp()]),
                )
                for _ in range(700)
            ]
        ),
        "chat_messages": with_duplicates(
            [*messages_by_key.values(), ("quiet", random_timestamp())]
        ),
        "filled_checklists": with_duplicates(
            [
                (
                    session_date,
                    row,
                    pick_or_null([*PROJECTS, "---"]),
                    pick_or_null([4] * 14 + list(range(5, 12))),
                    *(pick_or_null(TEXTS) for _ in range(5)),
                    pick_or_null(emails),
                    *(pick_or_null(flags) for _ in range(3)),
                    pick_or_null(TEXTS),
                )
                for session_date in session_dates
                for row in rng.sample(range(2, 400), pick([30, 200]))
            ]
        ),
        "agenda_rows": [
            (
                tab,
                row,
                pick_or_null(dates * 4 + invalid_dates),
                pick_or_null(times),
                pick_or_null([*times, "2130", "2130"]),
                pick_or_null(TEXTS),
                pick_or_null(TEXTS[:3]),
                pick_or_null(TEXTS),
                pick_or_null(TEXTS),
                pick_or_null(["Any", "any", "Maze"]),
            )
            for tab, row in sorted({(pick(tabs), pick(range(80))) for _ in range(160)})
        ],
    }
