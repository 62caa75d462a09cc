"""Tests for parsing free text and casting string fields, using hand-computed expected values."""

from datetime import date, datetime

import pytest

from reelforge.catalog.pages import TEXT_PARSERS
from reelforge.functions import casts
from reelforge.functions.careful_readings import (
    careful_date,
    careful_dollars,
    careful_minutes,
)
from reelforge.functions.dates import epoch_to_date, epoch_to_timestamp
from reelforge.functions.identifiers import full_title_id, title_id
from reelforge.functions.json_values import from_python_literal
from reelforge.functions.text import title_key
from tests.support import evaluate

MONEY_CASES = {
    "$21.4 million": 21_400_000,
    "$1.2 billion": 1_200_000_000,
    "$ 3 Million": 3_000_000,
    "$4.5 millon": 4_500_000,
    "$4.1 million": 4.1 * 10**6,
    "$20 million": 20_000_000,
    "HK$20 million": 20_000_000,
    "$123,456,789": 123_456_789,
    "$1,234.56": 1_234,
    "$1.234": 1.234,
    "$1.234.567": None,
    "$5–7 million": 7_000_000,
    "$5 million–$7 million": 7_000_000,
    "$10 million (re-release)": 10_000_000,
    "$10 million (1990–91)": None,
    "$10 million\r(1990–91)": None,
    "$10 million\n(1990–91)": 10_000_000,
    "$1,000 (US) $9 million (world)": 1_000,
    "$1,234 million": None,
    "$1,234,567 million": 1_234,
    "$500": None,
    "£3 million": None,
    "$٣ million": None,
    "word " * 20_000 + "$2 million": 2_000_000,
    "": None,
}
CASES = {
    "box_office": (TEXT_PARSERS["box_office"], {**MONEY_CASES, "$20[1] million": None}),
    "budget": (TEXT_PARSERS["budget"], {**MONEY_CASES, "$20[1] million": 20_000_000}),
    "release_date": (
        TEXT_PARSERS["release_date"],
        {
            "July 11, 1990": date(1990, 7, 11),
            "December 31,\n1990": date(1990, 12, 31),
            "1990-07-11": date(1990, 7, 11),
            "1990/07/11": date(1990, 7, 11),
            "1990007011": date(1990, 7, 11),
            "May 1990": date(1990, 5, 1),
            "11 July 1990": date(1990, 7, 1),
            "july 11, 1990": date(1990, 1, 1),
            "July 4, 1990": date(1990, 1, 1),
            "1990-07-04": date(1990, 1, 1),
            "1989 (festival) July 11, 1990": date(1989, 1, 1),
            "1066": date(1066, 1, 1),
            "February 30, 1990 or 1991": None,
            "May 0000": None,
            "TBA": None,
        },
    ),
    "running_time": (
        TEXT_PARSERS["running_time"],
        {
            "102 minutes": 102,
            "1 hour 42 minutes": 102,
            "1h 42m": 102,
            "2 hours": 120,
            "1 hour, 42 minutes": 60,
            "1.5 hours": 300,
            "90–100 minutes": 100,
            "95 min 110 min (extended)": 95,
            "9" * 30 + " min": 1e30,
            "102 Minutes": 0,
            "": 0,
        },
    ),
    "careful_dollars": (
        careful_dollars,
        {
            "$500 budget": 500,
            "$10.5M": 10_500_000,
            "$2bn": 2_000_000_000,
            "$1,234.56": 1_234.56,
            "$1.250.000": 1_250_000,
            "$1,200 Million": 1_200_000_000,
            "$1.250[2] billion": 1_250_000_000,
            "$5 million – $7 million": 7_000_000,
            "$10 million (1990–91)": 10_000_000,
            "£3 million": None,
        },
    ),
    "careful_date": (
        careful_date,
        {
            **dict.fromkeys(
                ["July 4, 1990", "4 July 1990", "1990.07.04"], date(1990, 7, 4)
            ),
            "31 June 1990": None,
        },
    ),
    "careful_minutes": (
        careful_minutes,
        {
            "1 hour, 42 minutes": 102,
            "1.5 hours": 90,
            "102 Minutes": 102,
            "unknown": None,
        },
    ),
    "integer": (
        casts.to_integer,
        {
            " 12 ": 12,
            "+8": 8,
            str(-(2**63)): -(2**63),
            str(2**63): None,
            "7.0": None,
            "\t1": None,
        },
    ),
    "number": (
        casts.to_number,
        {
            "1.5e+3": 1500,
            ".5": 0.5,
            "-5.": -5,
            "1e400": None,
            "NaN": None,
            "1d": None,
            "1,5": None,
        },
    ),
    "date": (
        casts.to_date,
        {
            " 2024-02-29": date(2024, 2, 29),
            "2023-02-29": None,
            "0000-01-01": None,
            "1990": None,
        },
    ),
    "title_id": (
        title_id,
        {"/tt12345678/": "tt1234567", "tt12 tt7654321": "tt7654321", "nm1": None},
    ),
    "full_title_id": (full_title_id, {"/tt12345678/": "tt12345678", "TT1234567": None}),
    "title_key": (
        title_key,
        {"Réd Sky-2 (film) (1990)": "rédsky2", "(500) Days": "500days"},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_parser_returns_expected_values_and_propagates_null(spark, name):
    parser, expected = CASES[name]
    texts = [*expected, None]
    assert dict(zip(texts, evaluate(spark, parser, texts))) == {**expected, None: None}


def test_parses_python_list_literals(spark):
    names = ["None", 'd\'Or, "Ltd"', "no\xa0break", "back\\xa0", "語", None]
    literal = repr([{"poster": None, "name": name} for name in names])
    parsed = evaluate(
        spark,
        lambda text: from_python_literal(text, "array<struct<name:string>>")["name"],
        [literal, literal[:-1], ""],
    )
    assert parsed == [names, None, None]


def test_to_flag_is_true_only_for_exact_match(spark):
    flags = evaluate(spark, casts.to_flag, ["True", "False", "true", "yes", None])
    assert flags == [True, False, False, False, False]


def test_epoch_seconds_convert_to_utc_or_null_when_out_of_range(spark):
    epoch_seconds = [
        1425941529,
        -1,
        -62135596800,
        253402300799,
        253402300800,
        2**63 - 1,
        None,
    ]
    expected_timestamps = [
        datetime(2015, 3, 9, 22, 52, 9),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59),
    ]
    assert (
        evaluate(spark, epoch_to_timestamp, epoch_seconds, "bigint")
        == expected_timestamps + [None] * 3
    )
    expected_dates = [timestamp.date() for timestamp in expected_timestamps]
    assert (
        evaluate(spark, epoch_to_date, epoch_seconds, "bigint")
        == expected_dates + [None] * 3
    )
