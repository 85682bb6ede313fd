"""Synthetic school datasets for tests. All names, addresses and events are fictional."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rollcall.sources.schemas import SCHEMAS

Tables = Mapping[str, Sequence[tuple]]

LONG_MAX, INT_MAX = 2**63 - 1, 2**31 - 1
_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def to_epoch(iso_datetime: str) -> int:
    """Convert an ISO date or datetime, interpreted as UTC, to epoch seconds."""
    return int(datetime.fromisoformat(iso_datetime).replace(tzinfo=UTC).timestamp())


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type])
        for column, data_type in map(str.split, SCHEMAS[table_name].split(", "))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_school(output_dir: Path, tables: Tables) -> str:
    """Write every source table as Parquet. Omitted tables are written empty, and short rows are padded with nulls."""
    for table_name in SCHEMAS:
        write_table(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


# Small enough to verify by hand. Designed for a run on Wednesday 2020-08-19 with a three-week lookback.
TINY_SCHOOL = {
    "members": [
        (1, "ada", "o'neil", "ada@example.org", to_epoch("2020-01-15"), 10),
        (2, "BEA", "ben-ami", "bea@example.org", to_epoch("2019-11-03"), 10),
        (3, "cy", "levi", None, to_epoch("2020-03-01"), 10),
        (4, "dee", "katz", "dee@example.org", to_epoch("2020-05-10"), 11),
        (5, "eve", "mor", "eve__m@example.org", to_epoch("2020-05-10"), 12),
        (6, "fay", "tal", "fay@example.org", to_epoch("2020-05-10"), 13),
        (7, "gil", "paz", "gil@example.org", to_epoch("2020-05-10"), 14),
        (8, "hen", "raz", "hen@example.org", to_epoch("2020-05-10"), 15),
    ],
    "lessons": [
        *((100 + lesson_no, lesson_no) for lesson_no in range(1, 10)),
        (199, None),
    ],
    "branches": [
        (10, "North", 2, 1),
        (11, "South", 2, 0),
        (12, "Offline", 7, 1),
        (13, "Excluded", 9, 1),
        (14, "Closed", 2, None),
        (15, "Orphan", 99, 1),
        (16, "Empty", 2, 1),
    ],
    "branch_types": [(1,), (2,), (7,), (9,)],
    "tracks": [
        (1, 1, 1, 1),
        (2, 2, 1, 1),
        (3, 1, 8, 1),
        (4, 1, 1, 3),
        (5, 99, 1, 1),
        (14, 1, 1, 1),
    ],
    "track_names": [(1, "Python"), (2, "Web")],
    "role_assignments": [
        (1, 5),
        (1, 28),
        (2, 5),
        (2, 12),
        (3, 24),
        (4, 3),
        (4, 5),
        (None, 12),
    ],
    "role_names": [(3, "teacher"), (5, "student"), (12, "mentor")],
    "branch_directory": [
        (10, "North", "n@example.org", 2),
        (11, "South", "s@example.org", None),
        (12, "Offline", "o@example.org", 7),
        (13, "Excluded", "x@example.org", 9),
        (14, "Closed", None, 2),
        (16, "Empty", "e@example.org", 2),
    ],
    "activity": [
        (1, 1, to_epoch("2020-07-28 23:59:59"), 101),  # one second before the period
        (
            1,
            1,
            to_epoch("2020-07-29 00:00:00"),
            101,
        ),  # first second of the period, in the lead-in before week 0
        (
            1,
            1,
            to_epoch("2020-08-02 00:00:00"),
            102,
        ),  # superseded by the next row as the daily top lesson
        (1, 1, to_epoch("2020-08-02 18:00:00"), 103),
        (1, 2, to_epoch("2020-08-02 19:00:00"), 101),  # second track on the same day
        (1, 2, to_epoch("2020-08-08 23:59:59"), 102),  # last second of week 0
        (1, 1, to_epoch("2020-08-19 23:59:59"), 105),  # last second of the period
        (1, 1, to_epoch("2020-08-20 00:00:00"), 106),  # after the period
        (
            2,
            2,
            to_epoch("2020-08-03 10:00:00"),
            104,
        ),  # ties with the next row and loses the track ID tiebreak
        (2, 1, to_epoch("2020-08-03 11:00:00"), 104),
        (3, 2, to_epoch("2020-08-04 10:00:00"), 107),  # member with a null email
        (2, 3, to_epoch("2020-08-10 10:00:00"), 109),  # excluded category
        (2, 4, to_epoch("2020-08-11 10:00:00"), 109),  # excluded track type
        (2, 14, to_epoch("2020-08-12 10:00:00"), 109),  # excluded track
        (2, 1, to_epoch("2020-08-13 10:00:00"), 199),  # page with a null lesson number
        (4, 2, to_epoch("2020-08-09 10:00:00"), 101),  # inactive branch, still counted
        (4, 5, to_epoch("2020-08-17 10:00:00"), 102),  # track without a name
        (
            5,
            1,
            to_epoch("2020-08-10 10:00:00"),
            101,
        ),  # branch that is counted but not emailed
        (6, 1, to_epoch("2020-08-10 10:00:00"), 101),  # excluded branch type
        (7, 1, to_epoch("2020-08-10 10:00:00"), 101),  # branch with a null active flag
        (8, 1, to_epoch("2020-08-10 10:00:00"), 101),  # unknown branch type
        (99, 1, to_epoch("2020-08-10 10:00:00"), 101),  # unknown member
    ],
}

_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "plain",
    "MIXED case ",
    "d'aru-BEL",
    'say "hi", ok',
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\nend",
    "\ufeffmark",
    "a__b",
    "Žofia",
    "ελένη",
    "אורה",
    "e\u0301a 3rd 🌱x",
    "{branch} %s",
    "x" * 1500,
]
_EDGE_CASE_EPOCHS = [
    None,
    0,
    -1,
    1,
    86399,
    INT_MAX,
    INT_MAX + 1,
    1_715_000_000_000,
    LONG_MAX,
    -LONG_MAX - 1,
]
_BOUNDARY_DATES = [
    "2023-09-03",
    "2024-02-28",
    "2024-03-03",
    "2024-03-06",
    "2024-03-10",
    "2024-03-31",
    "2024-04-07",
    "2024-05-01",
    "2024-05-19",
    "2024-05-23",
    "2024-05-26",
    "2024-05-30",
    "2024-06-13",
    "2024-06-16",
    "2024-06-20",
]
SKEWED_USER_ID = 2


def generate_edge_case_school(seed: int = 1) -> Tables:
    """Generate a dataset for the default run date with edge-case rows, extreme IDs and boundary timestamps.

    The activity log is skewed: a third of the rows come from one user, and another third are duplicates of one event.
    """
    rng = random.Random(seed)
    user_ids = [SKEWED_USER_ID, 0, -5, LONG_MAX, -LONG_MAX - 1, *range(10, 160)]
    track_ids = [-LONG_MAX - 1, 1, 2, 3, 4, 5, 6, LONG_MAX]
    lessons = [(-7, -1), (LONG_MAX, INT_MAX), (9, -INT_MAX - 1), (8, 0), (99, None)]
    lessons += [(lesson_id, lesson_id // 2) for lesson_id in range(100, 116)]
    branch_ids = [1, 1, 1, 2, 3, 12, -4, LONG_MAX]

    def random_epoch() -> int | None:
        draw = rng.random()
        if draw < 0.05:
            return rng.choice(_EDGE_CASE_EPOCHS)
        if draw < 0.25:
            return to_epoch(rng.choice(_BOUNDARY_DATES)) + rng.choice(
                [-10801, -10800, -7200, -900, -1, 0, 1]
            )
        return rng.randrange(to_epoch("2023-12-01"), to_epoch("2024-06-23"))

    def sample_value(typical_values: Sequence, *edge_cases: object) -> object:
        return (
            rng.choice([None, *edge_cases])
            if rng.random() < 0.15
            else rng.choice(typical_values)
        )

    def generate_events(
        user_id: int | None, epoch: int | None, event_count: int
    ) -> list[tuple]:
        rows = []
        for _ in range(event_count):
            track_id = sample_value(
                track_ids[: 3 + (user_id or 0) % 6], 14, 20, 21, 22, 23, 404
            )
            lesson_id = sample_value([lesson_id for lesson_id, _ in lessons], 404)
            is_valid_epoch = epoch is not None and 1 <= epoch < INT_MAX
            logged_epoch = (
                epoch + rng.choice([0, 2, -5, 3600, 3601, 90_000, 3_000_000])
                if is_valid_epoch
                else random_epoch()
            )
            rows.append(
                (
                    user_id,
                    track_id,
                    epoch,
                    lesson_id,
                    sample_value([logged_epoch], 0, LONG_MAX),
                )
            )
            if is_valid_epoch:
                long_gaps = [1801, 604_799, 604_800] if event_count < 9 else [1801]
                epoch += rng.choice([0, 1, 60, 899, 900, 901, 1800] * 3 + long_gaps)
        return rows

    members = [
        (
            user_id,
            rng.choice(_EDGE_CASE_TEXTS),
            rng.choice(_EDGE_CASE_TEXTS),
            sample_value(
                [f"m{rng.randrange(200)}@example.org"],
                "",
                " M1@Example.org ",
                "no-at",
                "x@signup.invalid",
            ),
            random_epoch(),
            (
                1
                if user_id == SKEWED_USER_ID
                else sample_value(branch_ids, 5, 6, 7, 8, 404)
            ),
        )
        for user_id in user_ids
    ]
    members.append((500, None, None, None, None, 9))
    role_ids = [3, 5, 12, 17, 19, 21, 24]
    roles = [
        (sample_value(user_ids, 404), sample_value(role_ids, 404, -1), random_epoch())
        for _ in range(400)
    ]
    roles += [
        (SKEWED_USER_ID, rng.choice([3, 5, 12]), random_epoch()) for _ in range(200)
    ] + roles[:20]

    activity = [(500, 1, to_epoch("2024-03-07"), 100, None)]
    for _ in range(2500):
        activity += generate_events(
            sample_value(user_ids, 404), random_epoch(), rng.randint(1, 8)
        )
    for user_id, epoch in [(row[0], row[4]) for row in members[:80]] + [
        (row[0], row[2]) for row in roles[:150]
    ]:
        activity += generate_events(
            user_id, epoch and max(epoch, -1) - rng.randint(0, 1), 4
        )
    activity += [(*row[:4], random_epoch()) for row in activity[:300]]
    for _ in range(150):
        activity += generate_events(SKEWED_USER_ID, random_epoch(), 100)
    activity += [
        (10, 1, to_epoch("2024-05-06 10:00"), 104, to_epoch("2024-05-06 10:00"))
    ] * 15_000
    rng.shuffle(activity)

    return {
        "activity": activity,
        "members": members,
        "role_assignments": roles,
        "lessons": lessons,
        "tracks": [
            *zip(track_ids, [1, 1, 2, 3, 4, 5, None, 6], [1] * 8, [2] * 8),
            (14, 7, 1, 1),
            (20, 2, 8, 1),
            (21, 404, 1, 3),
            (22, 1, None, 1),
            (23, 1, 1, None),
            (30, 7, 1, 1),
        ],
        "track_names": [
            (1, 'Web, "basics"'),
            (2, "Total participants+staff"),
            (3, ""),
            (4, None),
            (5, "🎲 dice\r\n"),
            (6, "ｗide "),
            (7, "Evenings"),
        ],
        "branches": [
            (1, "Same/Name", 2, 1),
            (2, "Same/Name", 3, 0),
            (3, None, 2, 1),
            (12, "Offline", 7, 1),
            (-4, "", 2, 1),
            (LONG_MAX, "two\nlines {branch}", 3, 1),
            (5, "Pilot", 9, 1),
            (6, "Unset", 2, None),
            (7, "Lost", 404, 1),
            (8, "Untyped", None, 1),
            (9, "Lead-in only", 2, 1),
            (10, "Idle", 2, 1),
            (11, "Unlisted", 2, 1),
        ],
        "branch_types": [
            (1, "partner"),
            (2, "city"),
            (3, None),
            (7, "offline"),
            (9, "pilot"),
        ],
        "role_names": [
            (3, "teacher"),
            (5, "student"),
            (12, "mentor"),
            (17, "manager"),
            (19, "Mentor"),
            (21, None),
        ],
        "branch_directory": [
            *[(1, "Same/Name", "b1@example.org", 2)] * 2,
            (1, "Deputy", " D@example.org", None),
            (2, "", "", 3),
            (3, "Annex", "b3@example.org", 2),
            (12, "Offline", "b12@example.org", 7),
            (-4, "x", None, 2),
            (LONG_MAX, "two\nlines", "big@example.org", 404),
            (9, "Lead-in only", "b9@example.org", 2),
            (10, "Idle", "b10@example.org", 2),
            (404, "Soon", "soon@example.org", 2),
            (None, "No id", "none@example.org", 2),
        ],
    }
