"""Small season datasets for tests. All people, addresses and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Container
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_NUMBER = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_RATING = {"seq": _NUMBER, "rater_id": _TEXT, "subject_id": _NUMBER, "score": _NUMBER}
_ENTRIES = pa.list_(
    pa.struct(dict.fromkeys(("subject_text", "score_text", "remark"), _TEXT))
)
_SUBJECT_TEXTS = dict.fromkeys(("subject_name", "cohort", "affiliation", "bio"), _TEXT)
_DISCUSSION = dict.fromkeys(("seq", "subject_id", "discussion_score"), _NUMBER)

SCHEMAS = {
    "ratings": _RATING | {"submitted_at": _TIME},
    "prior_ratings": _RATING | {"cohort": _TEXT},
    "raters": {
        "seq": _NUMBER,
        "rater_id": _TEXT,
        "rater_name": _TEXT,
        "affiliation": _TEXT,
    },
    "subjects": {"seq": _NUMBER, "subject_id": _NUMBER} | _SUBJECT_TEXTS,
    "discussions": _DISCUSSION | {"discussed_at": _TIME},
    "rating_forms": {
        "form_id": _NUMBER,
        "rater_id": _TEXT,
        "submitted_at": _TIME,
        "entries": _ENTRIES,
    },
    "rating_file_lines": {"file_name": _TEXT, "line_no": _NUMBER, "line_text": _TEXT},
    "weight_tiers": {"scheme": _TEXT, "cutoff": pa.float64(), "weight_pct": pa.int32()},
}

START = datetime(2025, 2, 3, 22, tzinfo=timezone.utc)

_BOM = "\N{BYTE ORDER MARK}"
_DESK, _STAR = "desk@club.example", 7
# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
_RATERS = [
    _DESK,
    "",
    "NA",
    *(f"r{number}@club.example" for number in range(24)),
    "ｚ@x",
    "😀@x",
]
_UNMATCHED_RATER_IDS = [
    None,
    " R1@Club.example ",
    "r2@club.exampl",
    "r@club.example",
    "x" * 300,
    " ",
]
_SUBJECTS = [*range(-1, 40), 2**40, 2**63 - 1]
_NAMES = [
    *(
        "Kim",
        "Kim",
        "",
        " pad ",
        "\t",
        "NA",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "#1",
        "a\\",
    ),
    *(
        'say "hi", then',
        '"',
        '""',
        "two\r\nlines",
        "\r",
        "end\n",
        "nul\0",
        f"{_BOM}marked",
    ),
]
_NUMBER_TEXTS = [
    "4.0",
    " 3 ",
    "05",
    "-1",
    "4.5",
    "four",
    "NA",
    "",
    "４",
    "1" * 19,
    "#7",
    "2.",
]

# Synthetic panel: each rater's scores for subjects 1 to 6, and the subjects' cohorts.
PANEL_SCORES = {
    "p": "123445",
    "q": "214454",
    "r": "5555..",
    "s": "33..4.",
    "t": "...1.2",
}
PANEL_COHORTS = "000011"


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def write_season(folder: Path, **tables: list[tuple]) -> str:
    """Write a season's tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row, strict=True)) for row in tables.get(name, ())]
        table = pa.Table.from_pylist(rows, pa.schema(schema))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=200)
    return str(folder)


def add_seq(rows: list[tuple]) -> list[tuple]:
    """Prepend an increasing, non-contiguous ``seq`` value to each row."""
    return [(3 * index - 20, *row) for index, row in enumerate(rows)]


def make_panel_tables(
    scores: dict[str, str], cohorts: str, affiliated_ids: Container = ()
) -> dict[str, list]:
    """Build the ratings, raters and subjects tables from strings of one digit per subject.

    Raters and subjects in ``affiliated_ids`` share an affiliation.
    """

    def get_affiliation(key: str | int) -> str | None:
        return "club" if key in affiliated_ids else None

    ratings = [
        (rater, subject, int(score), START)
        for rater, row in scores.items()
        for subject, score in enumerate(row, start=1)
        if score != "."
    ]
    raters = [(rater, rater.upper(), get_affiliation(rater)) for rater in scores]
    subjects = [
        (key, "", cohort, get_affiliation(key), None)
        for key, cohort in enumerate(cohorts, 1)
    ]
    tables = {"ratings": ratings, "raters": raters, "subjects": subjects}
    return {name: add_seq(rows) for name, rows in tables.items()}


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build shuffled season tables with nulls, duplicates, hot keys and malformed values."""
    rng = random.Random(1)
    tables = {
        "ratings": _with_duplicates(rng, add_seq(_generate_ratings(rng))),
        "prior_ratings": add_seq(_generate_prior_ratings(rng)),
        "raters": add_seq(_generate_raters(rng)),
        "subjects": add_seq(_generate_subjects(rng)),
        "discussions": _with_duplicates(rng, add_seq(_generate_discussions(rng))),
        "rating_forms": _with_duplicates(rng, add_seq(_generate_forms(rng))),
        "rating_file_lines": _generate_file_lines(rng),
        "weight_tiers": [
            ("flat", 2.0, 100),
            ("", 0.9, 0),
            ("", 0.6, 57),
            ("nobody", 0.1, 0),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _with_nulls(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return [
        tuple(None if rng.random() < 0.03 else value for value in row) for row in rows
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp within four calendar days.

    Many values are exactly 30 minutes or one day apart, or a microsecond off those boundaries.
    """
    days = rng.randrange(3)
    minutes = 30 * rng.randrange(8)
    return at(days=days, minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, -1]))


def _random_rating(rng: random.Random) -> tuple:
    rater = rng.choice([_DESK] * 14 + _RATERS + [rng.choice(_UNMATCHED_RATER_IDS)] * 3)
    subject = rng.choice([_STAR] * 12 + _SUBJECTS + [999])
    return rater, subject, rng.choice([1, 2, 3, 3, 4, 4, 5] * 6 + [-1, 0, 33])


def _generate_ratings(rng: random.Random) -> list[tuple]:
    random_ratings = _with_nulls(
        rng, [(*_random_rating(rng), _random_timestamp(rng)) for _ in range(800)]
    )
    # Three raters form a chain of copied scores, and one is the only rater of its subject.
    copied_ratings = [
        (f"copy{step}", subject, 1 + subject % 5, at(minutes=subject))
        for step in range(3)
        for subject in range(3 * step, 3 * step + 13)
    ]
    biased_ratings = [
        (name, subject, scores[subject % len(scores)], at(days=1))
        for name, scores in {
            "flat": [3],
            "kind": [4, 5],
            "harsh": [1, 2],
            "polar": [1, 5],
        }.items()
        for subject in range(10, 21)
    ]
    isolated_rating = (
        "loner",
        500,
        2,
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=timezone.utc),
    )
    return [
        (_DESK, _STAR, 5, START),
        *random_ratings,
        *copied_ratings,
        *biased_ratings,
        isolated_rating,
    ]


def _generate_prior_ratings(rng: random.Random) -> list[tuple]:
    rows = [
        (*_random_rating(rng), rng.choice(["0", "0", "1", "1", "old"]))
        for _ in range(400)
    ]
    return _with_nulls(rng, rows)


def _random_affiliation(rng: random.Random) -> str | None:
    return rng.choice(["rowing", "rowing", "choir", "", None])


def _generate_raters(rng: random.Random) -> list[tuple]:
    def make_row(rater_id: str) -> tuple:
        return rater_id, rng.choice(_NAMES), _random_affiliation(rng)

    special_ids = [
        "copy0",
        "copy1",
        "copy2",
        "flat",
        "kind",
        "harsh",
        "loner",
        "R1@club.example",
    ]
    duplicate_ids = [_DESK] * 15 + rng.sample(_RATERS, 8)
    rows = [make_row(rater_id) for rater_id in [*_RATERS, *special_ids, *duplicate_ids]]
    return [*rows, (None, "No key", None), ("polar", None, None), (_DESK, None, None)]


def _generate_subjects(rng: random.Random) -> list[tuple]:
    def make_row(subject_id: int) -> tuple:
        cohort = rng.choice(["0"] * 6 + ["1"] * 6 + ["2", "2", "1 ", ""])
        bio = rng.choice([None, None, "", 'a "long",\nstory ' * 40])
        return subject_id, rng.choice(_NAMES), cohort, _random_affiliation(rng), bio

    duplicate_ids = [_STAR] * 20 + rng.sample(_SUBJECTS, 10)
    rows = _with_nulls(
        rng, [make_row(subject_id) for subject_id in [*_SUBJECTS, *duplicate_ids, 501]]
    )
    return [
        *rows,
        (500, "Alone", "solo", None, None),
        (None, "No key", "0", None, None),
    ]


def _generate_discussions(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice([_STAR] * 9 + _SUBJECTS),
            rng.choice([-1, 0, 1, 1, 4]),
            _random_timestamp(rng),
        )
        for _ in range(70)
    ]
    return [(_STAR, 1, START), *_with_nulls(rng, rows)]


def _random_number_text(rng: random.Random, number: int) -> str:
    return rng.choice(_NUMBER_TEXTS) if rng.random() < 0.2 else str(number)


def _generate_forms(rng: random.Random) -> list[tuple]:
    def make_entry() -> tuple | None:
        _, subject, score = _random_rating(rng)
        [entry] = _with_nulls(
            rng,
            [
                (
                    _random_number_text(rng, subject),
                    _random_number_text(rng, score),
                    "remark",
                )
            ],
        )
        return None if rng.random() < 0.05 else entry

    rows = [
        (
            _random_rating(rng)[0],
            _random_timestamp(rng),
            [make_entry() for _ in range(rng.randrange(7))],
        )
        for _ in range(120)
    ]
    duplicate_subject_form = (
        _DESK,
        START,
        [("7", "1", None), ("7", "2", None), ("7", "4\n", None)],
    )
    return [
        duplicate_subject_form,
        *_with_nulls(rng, rows),
        (None, START, None),
        ("r1@club.example", None, []),
    ]


def _generate_file_lines(rng: random.Random) -> list[tuple]:
    def make_lines(template: str, count: int) -> list[str]:
        rows = (_random_rating(rng) for _ in range(count))
        return [
            template.format(
                rater or "",
                _random_number_text(rng, subject),
                _random_number_text(rng, score),
            )
            for rater, subject, score in rows
        ]

    header = "rater_id,subject_id,score"
    edge_case_lines = [
        "",
        "\r",
        header,
        "a,1",
        "a,1,2,3",
        '"a,1,2',
        'a"b,1,2',
        '"a""b,",1,"2"',
        ",,",
    ]
    files = {
        "plain.csv": [
            header,
            *make_lines("{},{},{}", 150),
            *edge_case_lines,
            f"{_BOM}a,1,2",
            "a\rb,1,2",
        ],
        "März 3%20+:1/b.csv": [f"{_BOM}score,room,rater_id,subject_id\r"]
        + make_lines('{2},hall,"{0}",{1}\r', 90)
        + [f"1,NA,{_DESK},7\r"],
        "_late.csv": ["", f'"seq",{header}', *make_lines("1,{},{},{}", 60)],
        "no_score.csv": ["rater_id,subject_id", "a,1"],
        "twice.csv": [f"{header},score", "a,1,2,3"],
        "broken.csv": [f'"{header}', "a,1,2"],
        "": [header],
        "blank.csv": ["", "\r"],
    }
    return [
        (name, 2 * index + 1, text)
        for name, texts in files.items()
        for index, text in enumerate(texts)
    ]
