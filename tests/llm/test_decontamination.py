"""Decontamination detects altered benchmark items without false positives. Texts are synthetic."""

import random

import pytest

from reelforge.llm.decontamination import find_leaks, flag_contaminated
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
    texts_by_id,
    generate_vocabulary,
)
from tests.support import create_df

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {} on the way. If {} then carries the basket "
    "for another {} {}, how much farther than {} has {} gone by the end?"
)
ITEM = QUESTION_TEMPLATE.format(
    "Alice", 12, "miles", "Bob", "Alice", 3, "miles", "Bob", "Alice"
)
SHORT_ITEM = "Which river runs through the große old town of Brimley?"
CASES = {
    "copied": f"Homework for today: {ITEM} Show your work.",
    "other values": QUESTION_TEMPLATE.format(
        "Mary Ann",
        "4.5",
        "km",
        "Zoë",
        "Mary Ann",
        "twenty five",
        "km",
        "Zoë",
        "Mary Ann",
    ),
    "capitals": f"{ITEM.upper()}!!",
    "other layout": ITEM.lower().replace(" ", " \n").replace(",", " —"),
    "short item": f"Quiz. {SHORT_ITEM.upper()}",
    "inconsistent": QUESTION_TEMPLATE.format(
        "Ann", 12, "miles", "Ben", "Cat", 3, "hours", "Dan", "Eve"
    ),
    "wrong types": QUESTION_TEMPLATE.format(1, "Ann", 2, 3, 1, "Ben", 2, 3, 1),
    "fragment": "She carries the basket for another 3 miles, how much longer though?",
    "numbers": "1 kg 2 kg 3 kg 4 kg 5 kg 6 kg 7 kg 8 kg 9 kg",
    "other numbers": "9 km 8 km 7 km 6 km 5 km 4 km 3 km 2 km 1 km",
}
ROWS = [*enumerate(CASES.values()), *EDGE_CASE_ROWS]


@pytest.fixture
def benchmark(spark):
    items = [
        (1, ITEM),
        (1, ITEM),
        (2, SHORT_ITEM),
        (3, None),
        (4, ""),
        (5, "the greater text"),
    ]
    items += [(6, CASES["numbers"]), (None, CASES["fragment"])]
    return create_df(spark, items, "item_id long, text string")


def test_detects_only_copies_and_consistent_reparameterisations(
    spark, benchmark, as_if_large
):
    leaks = find_leaks(create_documents_df(spark, ROWS), benchmark).collect()
    assert {list(CASES)[leak.doc_id]: leak[1:] for leak in leaks} == {
        "copied": (1, 1.0, False),
        "other values": (1, 1.0, True),
        "capitals": (1, 1.0, False),
        "other layout": (1, 1.0, False),
        "short item": (2, 1.0, False),
        "numbers": (6, 1.0, False),
    }


def test_detects_reparameterised_questions_with_many_slots(spark, as_if_large):
    race_template = "{} ran {} {} in {} {} and {} ran {} {} in {} {}. Who was faster?"
    original_values = "Tom 5 km, Ann 3 km, Bob 4 km, Joe 9 km, Kim 7 km"
    substituted_values = (
        "Sam 8 miles, Eve 6 miles, Max 2 miles, Ida 1 miles, Lee 10 miles"
    )
    relay_template = "{} ran {} km, {} swam {} km, {} rode {} km, {} rowed {} km"
    items = [
        race_template.format(
            "Tom", 5, "km", 20, "minutes", "Ann", 3, "km", 15, "minutes"
        ),
        f"{original_values}. Who won?",
        f"the judges wrote down these distances: {original_values}",
        relay_template.format("Tom", 1, "Ann", 2, "Bob", 3, "Joe", 4)
        + " so who went farthest",
    ]
    texts = [
        race_template.format(
            "Sam", 8, "miles", 50, "seconds", "Eve", 6, "miles", 40, "seconds"
        ),
        f"{substituted_values}. Who won?",
        f"the judges wrote down these distances: {substituted_values}",
        relay_template.format("Sam", 5, "Eve", 6, "Max", 7, "Ida", 8),
        race_template.format(
            "Sam", 8, "miles", 8, "seconds", "Sam", 8, "yards", 8, "hours"
        ),
        f"an unrelated list has {substituted_values}. Who cares?",
    ]
    benchmark = create_df(spark, list(enumerate(items)), "item_id long, text string")
    leaks = find_leaks(create_documents_df(spark, list(enumerate(texts))), benchmark)
    expected = [
        (0, 0, 1.0, True),
        (1, 1, 1.0, True),
        (2, 2, 1.0, True),
        (3, 3, 0.8, True),
    ]
    assert sorted(leaks.collect()) == expected


def test_detects_injected_passages_of_at_least_13_words(spark):
    rng = random.Random(0)
    words = generate_vocabulary(2_000)
    items = [(item_id, generate_text(rng, 40, words[:1_000])) for item_id in range(20)]
    rows = list(EDGE_CASE_ROWS)
    for length in range(40):
        passage = rng.choice(items)[1].split()[:length]
        padding = generate_text(rng, 30_000 if length == 20 else 50, words[1_000:])
        rows.append((length, " ".join([padding, *passage, padding])))
    benchmark = create_df(spark, items, "item_id long, text string")
    flags = collect_by_id(
        flag_contaminated(create_documents_df(spark, rows), benchmark)
    )
    assert flags.keys() == texts_by_id(rows).keys()
    overlaps = {
        doc_id: row.overlap for doc_id, row in flags.items() if row.contaminated
    }
    assert overlaps == {length: length / 40 for length in range(13, 40)}
    assert flags[-7] == (-7, False, 0, 0.0, False)


def test_empty_benchmark_yields_no_leaks(spark, benchmark):
    assert find_leaks(create_documents_df(spark, ROWS), benchmark.limit(0)).isEmpty()
