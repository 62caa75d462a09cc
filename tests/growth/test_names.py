"""Names at edit distance 1 are matched without shuffling their variants. Names are synthetic."""

import itertools
import random

from pyspark.sql import functions as F

from reelforge.operators import near_match
from reelforge.plans.people.names import resolve_names
from tests.support import assert_rows, create_df, measure_shuffled_rows


def test_shuffled_rows_per_name_stay_below_name_length(spark):
    rng, name_length = random.Random(0), 60
    rows = [
        (str(n), "director", "".join(rng.choices("abcdef", k=name_length)))
        for n in range(200)
    ]
    credits = create_df(spark, rows, "imdb_id string, role string, person string")
    resolved, shuffled_rows = measure_shuffled_rows(
        spark, lambda: resolve_names(credits).collect()
    )
    assert len(resolved) == len(rows)
    assert 0 < shuffled_rows < name_length * len(rows)


def test_one_edit_pairs_match_brute_force_levenshtein(spark):
    texts = [
        ("".join(t),)
        for n in range(6)
        for t in itertools.product("a?\U00020000", repeat=n)
    ]
    df = create_df(spark, texts, "text string")
    expected = df.toDF("a").crossJoin(df.toDF("b")).filter(F.levenshtein("a", "b") == 1)
    actual = near_match.find_one_edit_pairs(df, "text")
    actual = actual.selectExpr("least(a.text, b.text)", "greatest(a.text, b.text)")
    assert_rows(actual, expected.filter("a < b").collect())
