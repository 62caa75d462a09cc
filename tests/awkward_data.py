"""Small input tables covering the edge cases that the sources allow.

All data is synthetic, including the malformed text. Row ids have gaps and exceed 32 bits, rows
are stored out of order, and one hot key accounts for about a third of each table.
"""

import csv
import datetime
import json
import random

from reelforge.catalog.pages import FIELD_KEYS
from reelforge.sources.tables import METADATA_COLUMNS
from tests.support import make_csv_text, film_page, make_metadata_cells

FILM_COUNT = 40
# Film ids start above the 32-bit range.
FIRST_ID = 2**33
JANUARY = datetime.datetime(2025, 1, 1)

MONEY = [
    "$21.4 million",
    "$1.2 Billion",
    "$4.5 millon",
    "$20 million",
    "$123,456,789",
    "$1.234",
    "$1.234.567",
    "$5–7 million",
    "$10 million (1990–91)",
    "$1,234,567 million",
    "$1.234 million",
    "$500",
    "£3 million",
    "$20[1] million",
    "$3 million\n1990-91",
    "$٣ million",
    "",
    None,
    [],
    ["$20", "million", "[2]"],
    "$0 million",
]
DATES = [
    "July 11, 1990",
    "July 11, 1991",
    "1990/07/11",
    "July 4, 1989",
    "11 July 1990",
    "February 30, 1990",
    "0000",
    "1990-19-11",
    "TBA",
    "",
    None,
    ["1991", "(", "1990-07-11", ")"],
]
DURATIONS = [
    "102 minutes",
    "1h 42m",
    "1.5 hours",
    "102 Minutes",
    "0 min",
    "",
    [],
    None,
    ["2 h"],
]
NAMES = [
    "Ann Lee",
    " Ann Lee ",
    "ANN LEE",
    "A. Lee",
    "Bo Sá",
    "bo sa",
    "Cy Oh",
    "Di Wu",
    "Ed Yi",
    " Ed Yi",
    "\U00020000 Ng",
    "Ａ Ng",
    "[2]",
    "(uncredited)",
    "",
    " ",
    None,
]
TITLES = [
    "Red Sky",
    "RED SKY (film)",
    "Red Skys",
    "Red Sk",
    "Rod Sky",
    "Réd Sky",
    "Der Sky",
    "A",
    "B",
    "\U00020000x",
    "\U00020001x",
    "!!!",
    " (film)",
    None,
    "Long " * 20,
    "Long " * 20 + "x",
]
EDGE_CASE_KEYS = [
    "Title",
    "budget",
    "Starring ",
    "Prod. code",
    "Aspect `ratio`",
    "ord",
    "record",
    "",
    "imdb_id",
    "\U00020000",
    "Ａ",
    'it\'s "so"\\',
]
LISTS = [
    "[{'id': 1, 'name': 'Drama'}]",
    "[{'id': 2, 'name': 'Comedy'}, {'id': 1, 'name': 'Drama'}, {'id': 3, 'name': 'Comedy'}]",
    "[{'id': 4}, {'name': \"Côte d'Or, {Ltd}\", 'id': 5}, {'name': 7}, {'name': ''}]",
    "[{'id': 6, 'name': 'Horror'}, {'id': 1, 'name': 'Drama'}]",
    "[{'id': 1, 'name': 'Drama'}, {'id': 2",
    "[]",
    "",
    None,
]
OVERVIEWS = ['A "quoted",\r\ntwo-line plot\\', "Ghost house", "N/A", " ", "?", None]
INTEGERS = [
    "0",
    "0",
    "1000",
    "25000000",
    " 70 ",
    "+8",
    "-5",
    "7.5",
    "1,500",
    "9" * 19,
    "",
    None,
]
NUMBERS = [
    "0",
    "0.0",
    "-0.0",
    "102",
    "21400000",
    "1e3",
    ".5",
    "5.",
    "1e400",
    "NaN",
    "1d",
    "7\n",
    None,
]
ISO_DATES = [
    "1990-07-11",
    "1990-07-11",
    " 1991-01-01",
    "1989-12-31",
    "2019-05-05",
    "0001-01-01",
    "0000-01-01",
    "1990-02-30",
    "1990",
    "1990-7-1",
    None,
]
MALFORMED_PAGES = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    '{"url": "cut',
    "{'url': 'single quotes'}",
    json.dumps(film_page(1)) + " trailing",
    json.dumps(film_page(1)) * 2,
    json.dumps([film_page(1)]),
    json.dumps(film_page(1)) + ",{}",
]
EDGE_CASE_PAGES = [
    "{}",
    ' {"url": "first", "\\u0075rl": "last", "Director": 1, "Director": null, "imdb_link": null}\n',
    '{"url": ["listed"], "Directed by": "[\\"looks\\", \\"listed\\"]", "imdb_link": ["tt0000009"]}',
]
BAD_LINES = [
    None,
    "",
    "\r",
    "userId,movieId,rating,timestamp",
    "userId,movieId,rating,timestamp\r",
    ",,,",
    '"","","",""',
    "1;2;3.0;4",
    "1,2,3.0",
    "1,2,3.0,4,5",
    " 1,2,3.0,4",
    "1,2,good,4",
    "1,2,3.,4",
    "1,2,3.0,1735689702000",
    "1,2,3.0,4\r\r",
    "1,2,3.0,4\n",
    "1,2,3.0,4\n5,6,1.0,7",
    '"1,2,3.0,4',
    "-1,2,3.0,4",
    "1" * 19 + ",2,3.0,4",
    "١,2,3.0,4",
    "1,2,-1,9999999999",
]
EDGE_CASE_RATINGS = [0.0, -1.0, 3.7, float("nan"), None]
EDGE_CASE_EPOCHS = [
    None,
    0,
    -1,
    -62135596800,
    -62135596801,
    253402300799,
    253402300800,
    1735689702000,
]


def generate_tables():
    """Generate the rows of all six input tables, keyed by table name."""
    rng = random.Random(7)
    pages = (
        [json.dumps(_generate_page(rng)) for _ in range(150)]
        + MALFORMED_PAGES
        + EDGE_CASE_PAGES
    )
    ratings = [_generate_rating(rng) for _ in range(700)]
    return {
        "wiki_records": _assign_row_ids(rng, [(page,) for page in pages + pages[:10]]),
        "film_metadata": _assign_row_ids(rng, [_metadata(rng) for _ in range(130)]),
        "film_ratings": _assign_row_ids(
            rng, ratings + ratings[:30] + _generate_rating_spike(rng)
        ),
        "wiki_files": _generate_deliveries(rng, _generate_page_files(rng)),
        "metadata_files": _generate_deliveries(rng, _generate_metadata_files(rng)),
        "rating_lines": _generate_feed(rng, ratings),
    }


def _assign_row_ids(rng, rows):
    row_ids = rng.sample(range(-1_000, 5_000), len(rows))
    return [
        (row_id * 2**31 if row_id % 2 else row_id, *row)
        for row_id, row in zip(row_ids, rows)
    ]


def _sample_skewed_film_number(rng, film_count=FILM_COUNT):
    return 1 if rng.random() < 1 / 3 else rng.randint(2, film_count)


def _generate_page(rng, film_count=FILM_COUNT):
    film_no = _sample_skewed_film_number(rng, film_count)
    page = film_page(film_no, title=rng.choice(TITLES), year=1990)
    samples = {
        "box_office": MONEY,
        "budget": MONEY,
        "release_date": DATES,
        "running_time": DURATIONS,
    }
    for field, keys in list(FIELD_KEYS.items())[3:]:
        for key in rng.sample(keys, rng.randint(len(keys) == 1, min(2, len(keys)))):
            names = [rng.sample(NAMES, rng.randint(0, 3)), rng.choice(NAMES)]
            page[key] = rng.choice(samples.get(field, names))
    if film_no % 4 == 0:
        # These casts form a path in the co-star graph; only the first connects to other actors.
        page["Starring"] = [
            f"Link {film_no}",
            f"Link {film_no + 4}",
            *["Ann Lee"] * (film_no == 4),
        ]
    if film_no % 4 == 1:
        page["Starring"] = rng.sample(NAMES, 6)
    for key in rng.sample(
        [*EDGE_CASE_KEYS, "Arabic", "Arabic", "Hangul", "McCune–Reischauer"], 2
    ):
        page[key] = rng.choice(["فيلم", ["a", "b"], [], "", None])
    overrides = [
        {"imdb_link": f"tt{film_no:07d}{rng.randint(0, 2)}"},
        {"imdb_link": "/name/nm0000001/ TT0000002 tt123"},
        {"imdb_link": None},
        {"No. of episodes": rng.choice([8, None])},
        {"url": rng.choice([None, f"pages/{film_no + 1}"])},
    ]
    if rng.random() < 0.35:
        page.update(rng.choice(overrides))
    if rng.random() < 0.25:
        del page[rng.choice(["imdb_link", "imdb_link", "Director", "url"])]
    return page


def _metadata(rng, film_count=FILM_COUNT + 4):
    film_no = _sample_skewed_film_number(rng, film_count)
    film_id = FIRST_ID + film_no
    imdb_id = f"tt{film_no:07d}"
    return make_metadata_cells(
        film_no,
        adult=rng.choice(["False"] * 20 + ["True", "false", "False ", None]),
        id=rng.choice(
            [str(film_id)] * 15 + [f" {film_id}", str(film_id + 1), "1997-08-20", None]
        ),
        imdb_id=rng.choice([imdb_id] * 15 + [f"{imdb_id} ", f"{imdb_id}0", None]),
        title=rng.choice(TITLES),
        video=rng.choice(["True", "False", "true", None]),
        release_date=rng.choice(ISO_DATES + ISO_DATES[:5] * 3),
        overview=rng.choice(OVERVIEWS),
        original_language="en",
        belongs_to_collection=rng.choice(
            ["{'id': 1, 'name': 'Set'}", "{'id': 1, 'na", None]
        ),
        **{
            name: _generate_numeric_text(rng, INTEGERS)
            for name in ("budget", "vote_count")
        },
        **{
            name: _generate_numeric_text(rng, NUMBERS)
            for name in ("revenue", "runtime", "popularity")
        },
        **{name: rng.choice(LISTS) for name in ("genres", "production_companies")},
    )


def _generate_numeric_text(rng, edge_cases):
    return rng.choice([str(rng.randint(1, 5) * 1_000), rng.choice(edge_cases)])


def _generate_rating(rng):
    user_id = rng.choice([2**40] * 12 + [None, *range(1, 25)])
    movie_id = (
        None
        if rng.random() < 0.02
        else FIRST_ID + _sample_skewed_film_number(rng, FILM_COUNT + 8)
    )
    rating = rng.choice([0.5, 1.5, 3.0, 4.0, 4.0, 4.5, 5.0] * 6 + EDGE_CASE_RATINGS)
    epoch = 1_500_000_000 + rng.choice([1_800, 1_801, 86_400, 1_000_000]) * rng.randint(
        0, 9
    )
    return (
        user_id,
        movie_id,
        rating,
        rng.choice(EDGE_CASE_EPOCHS) if rng.random() < 0.05 else epoch,
    )


def _generate_rating_spike(rng):
    """Generate a one-day spike of high ratings for four films, and again for one 28 days later."""
    film_ids = range(FIRST_ID + 2, FIRST_ID + 6)
    spike = [
        (user, film, 5.0, 1_600_000_000) for user in range(12) for film in film_ids
    ]
    later_epoch = 1_600_000_000 + 28 * 86_400
    return spike + [
        (user, FIRST_ID + 2, rng.choice([4.0, 5.0]), later_epoch) for user in range(11)
    ]


def _generate_deliveries(rng, contents):
    delays = [datetime.timedelta(hours=rng.randint(0, 4)) for _ in contents]
    files = [(JANUARY + delay, text) for delay, text in zip(delays, contents)]
    return _assign_row_ids(rng, files + files[:1])


def _generate_page_files(rng):
    valid = [
        json.dumps(
            [_generate_page(rng, FILM_COUNT + 8) for _ in range(8)],
            indent=indent,
            ensure_ascii=bool(indent),
        )
        for indent in (None, 1) * 3
    ]
    edge_cases = ["[]", f"[{','.join(EDGE_CASE_PAGES)}]"]
    malformed = [
        None,
        "",
        valid[0][:-1],
        valid[0] + "]",
        valid[0] * 2,
        '{"error": "later"}',
    ]
    return (
        valid
        + edge_cases
        + malformed
        + [f"{valid[0][:-1]}, {item}]" for item in ("3", "null", '"{}"')]
    )


def _generate_metadata_files(rng):
    def generate_records():
        return [_metadata(rng, FILM_COUNT + 8) for _ in range(10)]

    base_csv = make_csv_text(generate_records(), lineterminator="\n")
    reordered = [("extra", *reversed(cells)) for cells in generate_records()]
    short_rows = f'\n\r\nFalse,{FIRST_ID + 2},tt0000002,6" reel\n""\n \nFalse,{FIRST_ID + 3},,"a"b""c\r'
    valid = [
        base_csv,
        make_csv_text(generate_records()).rstrip("\r\n"),
        make_csv_text(generate_records(), quoting=csv.QUOTE_ALL),
        make_csv_text(reordered, ("homepage", *reversed(METADATA_COLUMNS))),
        make_csv_text([(*cells, "surplus") for cells in generate_records()])
        + short_rows,
        make_csv_text([]),
    ]
    semicolon_csv = make_csv_text(generate_records(), delimiter=";")
    malformed = [
        None,
        "",
        base_csv + 'False,7,"cut',
        base_csv.replace("imdb_id", "IMDB_ID"),
        semicolon_csv,
    ]
    return valid + malformed


def _generate_feed(rng, ratings):
    def format_line(rating):
        cells = ["" if value is None else str(value) for value in rating]
        return rng.choice(
            [",".join(cells), ",".join(cells) + "\r", '"' + '","'.join(cells) + '"']
        )

    rerated = [(user, movie, 2.5, epoch) for user, movie, _, epoch in ratings[:60]]
    lines = [
        format_line(rating)
        for rating in rerated + [_generate_rating(rng) for _ in range(100)]
    ] + BAD_LINES
    feed = _assign_row_ids(rng, [(JANUARY, text) for text in lines + lines[:5]])
    return feed + feed[:1] * 60 + feed[-30:]
