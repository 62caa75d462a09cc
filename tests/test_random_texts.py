"""Fuzz tests comparing the parsers with Python's re, json and csv modules.

The inputs are randomly generated for these tests and are mostly malformed.
"""

import csv
import io
import json
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from reelforge.catalog.pages import TEXT_PARSERS
from reelforge.functions import dates, durations, money
from reelforge.functions.json_values import parse_object, parse_object_array
from tests.support import evaluate

SPACES = [" ", " ", " ", " ", " ", "\n", "\r", " ", "\x85"]


def generate_texts(tokens, max_tokens, count=20_000):
    rng = random.Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def assert_matches_reference(spark, spark_parser, reference_parser, texts):
    expected = {text: reference_parser(text) for text in texts}
    assert len({repr(value) for value in expected.values()}) > 20
    assert dict(zip(expected, evaluate(spark, spark_parser, expected))) == expected


def test_budget_parser_matches_reference(spark):
    def parse_dollars(text):
        text = re.sub(
            money.CITATION_PATTERN, "", re.sub(money.RANGE_START_PATTERN, "$", text)
        )
        match = re.search(
            f"{money.WORD_AMOUNT_PATTERN}|{money.NUMERIC_AMOUNT_PATTERN}", text.lower()
        )
        if not match or match[0].count(".") > 1:
            return None
        scale = 1e6 if "m" in match[0] else 1e9 if "b" in match[0] else 1
        return float("".join(filter("0123456789.".__contains__, match[0]))) * scale

    tokens = "$ $1 $20 $3.5 7 ,000 .250 , . million BILLION millon - – — a Z [2] (1990–91)".split()
    assert_matches_reference(
        spark, TEXT_PARSERS["budget"], parse_dollars, generate_texts(tokens + SPACES, 9)
    )


def test_release_date_parser_matches_reference(spark):
    def parse_date(text):
        match = re.search("|".join(dates.DATE_PATTERNS), text)
        if not match:
            return None
        date_text = match[0]
        if date_text[0].isdigit():
            year = date_text[:4]
            month = date_text[5:7]
            day = date_text[8:]
        else:
            month_name, *day_parts, year = date_text.replace(",", "").split()
            month = dates.MONTHS.split("|").index(month_name) + 1
            day = "".join(day_parts)
        try:
            return date(int(year), int(month or 1), int(day or 1))
        except ValueError:
            return None

    tokens = "1990 2024 0000 -02 /12 02 29 31, 4, -29 .11 - x \U00020000 may".split()
    tokens += ["February ", "May ", "29, "]
    assert_matches_reference(
        spark,
        TEXT_PARSERS["release_date"],
        parse_date,
        generate_texts(tokens + SPACES, 7),
    )


def test_running_time_parser_matches_reference(spark):
    def parse_minutes(text):
        match = re.search(durations.DURATION_PATTERN, text)
        hours, minutes, minutes_only = (
            float(part or 0) for part in (match.groups() if match else [0] * 3)
        )
        return minutes_only or 60 * hours + minutes

    tokens = "0 1 42 h hr hours H m min Minutes , . –".split()
    assert_matches_reference(
        spark,
        TEXT_PARSERS["running_time"],
        parse_minutes,
        generate_texts(tokens + SPACES, 7),
    )


@pytest.mark.parametrize("as_array", [False, True])
def test_json_parser_matches_reference_on_malformed_input(spark, as_array):
    def parse_json(text):
        try:
            value = json.loads(text)
        except ValueError:
            return None
        objects = value if as_array else [value]
        is_valid = isinstance(objects, list) and all(
            isinstance(item, dict) for item in objects
        )
        return value if is_valid else None

    page = '{"a": ["x", "\\u00e9"], "b": null, "a": 12, "": "q\\"\\\\"}'
    valid_json = f"[{page}, {{}}]" if as_array else page
    rng = random.Random(0)
    texts = []
    for fragment in generate_texts([*'[]{}",:\\ 0\t', "null", page], 2):
        start = rng.randint(0, len(valid_json))
        texts.append(
            valid_json[:start]
            + fragment
            + valid_json[start + rng.choice([0, 0, 1, 2, 99]) :]
        )
    spark_parser = parse_object_array if as_array else parse_object
    parsed = evaluate(spark, lambda text: F.to_json(spark_parser(text)), texts)
    actual = {
        text: json_text and json.loads(json_text)
        for text, json_text in zip(texts, parsed)
    }
    assert actual == {text: parse_json(text) for text in texts}
