"""Generate a small random catalogue covering the edge cases the schemas allow.

All data is synthetic, including the deliberately malformed lines and JSON. Keys are skewed: one title and one person
each account for about a third of all rows. IDs are duplicated with conflicting values, and any field may be missing.
"""

import random
from datetime import date, datetime, timedelta

from cinelake.sources.datasets import DATASETS

MISSING_VALUES = [None, "", "\\N"]
INT_MAX = 2**31 - 1
TEXTS = [
    "Alpha",
    "alpha",
    " Alpha",
    "Alpha ",
    '"Open',
    '"Both"',
    'Twelve"',
    "back\\slash\\",
    "\\Null",
    "#1",
    "NA",
    "null",
    "é",
    "é",
    "～",
    "\U0001f3ac",
    "a,b",
    "'x'",
    " ",
]
TYPES = ["movie"] * 6 + [
    "tvSeries",
    "tvMiniSeries",
    "tvMovie",
    "video",
    "short",
    "tvEpisode",
    "Movie",
    "movie ",
]
GENRES = ["Drama", "Drama", "Comedy", "Crime", "drama", " Drama", "", "\\N", "Sci-Fi"]
YEARS = [
    1869,
    1870,
    1989,
    1990,
    1991,
    1999,
    2000,
    2001,
    2024,
    2025,
    2026,
    2040,
    2041,
    14,
    -5,
    INT_MAX,
]
CATEGORIES = (
    ["actor"] * 5
    + ["actress"] * 3
    + ["director", "director", "Actor", " actor", "action_coordinator"]
)
CHARACTERS = [
    '["Self"]',
    '["Self","Self"]',
    '["A, B", "C"]',
    '["say \\"hi\\""]',
    '["\\u00e9"]',
    '["é",""]',
    ' [ "Self" ] ',
    "[]",
    '["Cut',
    "Self",
    '"Self"',
    "['Self']",
    '["Self"] junk',
    '["Self",]',
    '{"a":"Self"}',
]
FIELDS = [
    "",
    "\\N",
    "7",
    "007",
    "+7",
    "-7",
    " 7",
    "7 ",
    "12.5",
    "1e3",
    ".5",
    "n/a",
    "2147483648",
    'mid"dle',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def random_text(choices):
        return rng.choice(MISSING_VALUES if rng.random() < 0.08 else choices)

    def random_number(choices):
        return None if rng.random() < 0.1 else rng.choice(choices)

    def random_id(prefix, max_id):
        return random_text(
            [
                (
                    f"{prefix}1"
                    if rng.random() < 1 / 3
                    else f"{prefix}{rng.randint(2, max_id)}"
                )
            ]
        )

    def random_title_id():
        return random_id("tt", 90)

    def random_person_id():
        return random_id("nm", 120)

    def random_csv_list(make_item):
        return random_text(
            [
                ",".join(
                    rng.choice(["", "", "", " "]) + (make_item() or "")
                    for _ in range(rng.randint(1, 3))
                )
            ]
        )

    def make_rating_row():
        average_rating = random_number(
            [1.0, 5.5, 5.5, 6.1, 7.3, 8.8, 10.0, 10.0, 0.0, -0.0, 84.0, float("nan")]
        )
        return (
            random_title_id(),
            average_rating,
            random_number([5, 5, 15, 50, 59, 60, 1000, 1200, INT_MAX, 0, -1]),
        )

    def make_title_row():
        genres = random_csv_list(lambda: rng.choice(GENRES))
        numeric_fields = (
            random_number([0, 0, 1, 1999]),
            random_number(YEARS),
            random_number(YEARS),
            random_number([0, 1, 45, 90, 91, 1440, 1441, INT_MAX]),
        )
        return (
            random_title_id(),
            random_text(TYPES),
            random_text(TEXTS),
            random_text(TEXTS),
            *numeric_fields,
            genres,
        )

    def make_person_row():
        professions = random_csv_list(
            lambda: rng.choice(["actor", "writer", "Writer", ""])
        )
        return (
            random_person_id(),
            random_text(TEXTS),
            random_number(YEARS),
            random_number([None, 2000]),
            professions,
            random_csv_list(random_title_id),
        )

    def make_aka_row():
        codes = (
            random_text(["US", "us", "NA", "DE"]),
            random_text(["en", "de"]),
            random_text(["display", "Display", "working"]),
        )
        return (
            random_title_id(),
            random_number([1, 2, 3, INT_MAX]),
            random_text(TEXTS),
            *codes,
            random_text(TEXTS),
            random_number([0, 1]),
        )

    def make_episode_row():
        return (
            random_title_id(),
            random_id("tt", 5),
            random_number([1, 1, 2, 4, 2020, -1]),
            random_number([-3, 0, 1, 2, 2, 5, 9, INT_MAX]),
        )

    def make_credit_row():
        return (
            random_title_id(),
            random_number([1, 1, 2, 3, INT_MAX]),
            random_person_id(),
            random_text(CATEGORIES),
            random_text(TEXTS),
            random_text(CHARACTERS),
        )

    def make_history_row():
        snapshot_date = date(2025, 3, 1) + timedelta(
            days=rng.choice([0, 1, 2, 3, 5, 6, 7, 8, 10, 11, 11])
        )
        delay = timedelta(
            hours=rng.choice([2.5, 13, 13, 13.5, 14, 24, 61]),
            microseconds=rng.choice([0, 0, -1]),
        )
        return (
            *make_rating_row(),
            snapshot_date,
            datetime.combine(snapshot_date, datetime.min.time()) + delay,
        )

    def generate_rows(make_row, count):
        rows = [make_row() for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    tables = {
        "name_basics": generate_rows(make_person_row, 150),
        "title_akas": generate_rows(make_aka_row, 300),
        "title_basics": generate_rows(make_title_row, 200),
        "title_crew": generate_rows(
            lambda: (
                random_title_id(),
                random_csv_list(random_person_id),
                random_csv_list(random_person_id),
            ),
            150,
        ),
        "title_episode": generate_rows(make_episode_row, 250),
        "title_principals": generate_rows(make_credit_row, 1200),
        "title_ratings": generate_rows(make_rating_row, 200),
    }
    dump_lines = []
    for file_id, dataset in enumerate(DATASETS * 4):
        source = "title.prizes" if file_id == 9 else dataset.source_name
        file_lines = [
            rng.choice([dataset.header] * 4 + [dataset.header.upper(), "", None])
        ]
        for row in rng.sample(tables[dataset.name], rng.choice([0, 30, 30, 30])):
            fields = [
                "\\N" if value is None else str(value).replace('"', "") for value in row
            ]
            fields[rng.randrange(len(fields))] = rng.choice(
                FIELDS + ['"Open', '"Both\\"']
            )
            fields = rng.choice(
                [fields] * 6
                + [fields[:2], fields + ["extra"], [""], dataset.schema.names]
            )
            file_lines.append(None if rng.random() < 0.02 else "\t".join(fields))
        first_line_number = 2 if file_id == 16 else 1
        dump_lines += [
            (file_id * 100 + line_number, file_id, source, line_number, line)
            for line_number, line in enumerate(file_lines, first_line_number)
        ]
    for table in tables.values():
        table.append(())
    return {
        **tables,
        "title_basics_prior": rng.sample(tables["title_basics"], 170)
        + generate_rows(make_title_row, 40),
        "rating_history": generate_rows(make_history_row, 1500),
        "dump_lines": dump_lines,
    }
