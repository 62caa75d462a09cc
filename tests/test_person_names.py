"""Tests for entity resolution of person names. All names are fictional."""

import random

from reelforge.plans.people.names import resolve_names, resolve_person_names
from tests.support import create_df, fetch_sql_rows

FILMS = {
    "one": {
        "director": ["Dee Ray"],
        "starring": ["Carl Réed", "Mia Stone"],
        "editors": ["Jo Park"],
    },
    "two": {"director": ["Dee Ray"], "starring": ["C. Reed", "MIA STONE"]},
    "three": {"director": ["Al Fox"], "starring": ["Cora Reed", "Mia  Stone (voice)"]},
    "four": {"starring": ["Jan Park", "Tom Hill", "Tim Hill"]},
    "five": {
        "editors": ["J. Park"],
        "starring": ["???", "T. Hill"],
        "composers": ["A. Fox", "!!!"],
    },
}


def resolve_aliases(spark, films):
    """Return a mapping from each alias to its canonical name and match evidence."""
    rows = [
        (film_id, role, person, billing)
        for film_id, roles in films.items()
        for role, people in roles.items()
        for billing, person in enumerate(people, start=1)
    ]
    credits_df = create_df(
        spark, rows, "imdb_id string, role string, person string, billing long"
    )
    resolved = resolve_names(credits_df).collect()
    assert sorted(row.name for row in resolved) == sorted({row[2] for row in rows})
    return {
        row.name: (row.person, row.evidence)
        for row in resolved
        if row.name != row.person
    }


def test_names_are_merged_only_with_match_evidence(spark, as_if_large):
    assert resolve_aliases(spark, FILMS) == {
        "MIA STONE": ("Mia Stone", "spelling"),
        "Mia  Stone (voice)": ("Mia Stone", "spelling"),
        "C. Reed": ("Carl Réed", "coworkers"),
        "J. Park": ("Jo Park", "role"),
    }


def test_uses_all_coworkers_to_resolve_initials_typos_and_word_order(spark):
    coworkers = ["Ida Moss", "Max Vale", "Una Frey"]
    films = {
        "one": {
            "director": ["Dee Ray"],
            "starring": ["Top Star", "C. Reed", *coworkers],
        },
        "two": {"director": ["Dee Ray"], "starring": ["Cora Reed"]},
        "three": {"starring": ["Big Name", "Carl Reed", "Earl Reed", *coworkers]},
        "four": {"starring": ["Carl Reeed", *coworkers]},
        "five": {"starring": ["Reed, Carl", *coworkers], "editors": ["Top Star"]},
        "six": {"starring": ["Karl Reed", "Cora Reed"]},
    }
    assert resolve_aliases(spark, films) == {
        "C. Reed": ("Carl Reed", "coworkers"),
        "Carl Reeed": ("Carl Reed", "typo"),
        "Reed, Carl": ("Carl Reed", "word_order"),
    }


def test_resolves_injected_variants_without_merging_similarly_named_people(spark):
    rng = random.Random(0)

    def random_name():
        return "".join(rng.choices("bdfgklmnprstaeiou", k=6)).title()

    # Hard negatives: each name has a near-duplicate in another group (one extra letter, same initials).
    actor_groups = [
        [f"{random_name()} {random_name()}" for _ in range(10)] for _ in range(15)
    ]
    actor_groups += [
        [name.replace(" ", "y ") for name in group] for group in actor_groups
    ]
    films, expected = {}, set()
    for group_idx, group in enumerate(actor_groups):
        casts = [rng.sample(group, 6) for _ in range(12)]
        for cast, template in zip(
            casts, ["{0} {1}x", "{1}, {0}", "{0[0]}. {1}"][: 2 + (group_idx < 15)]
        ):
            variant = template.format(*cast[0].split())
            expected.add((variant, cast[0]))
            cast[0] = variant
        for cast_idx, cast in enumerate(casts):
            films[f"{group_idx}-{cast_idx}"] = {"starring": ["Seen Everywhere", *cast]}
    actual = {
        (name, person) for name, (person, _) in resolve_aliases(spark, films).items()
    }
    precision, recall = (
        len(actual & expected) / len(pairs) for pairs in (actual, expected)
    )
    assert precision >= 0.98 and recall >= 0.95


def test_name_resolution_is_complete_and_idempotent(spark, sample_dir):
    canonical_names = {
        row.name: row.person
        for row in resolve_person_names(spark, sample_dir).collect()
    }
    assert set(canonical_names) == {
        name for (name,) in fetch_sql_rows("film_credits", sample_dir, "person")
    }
    assert all(canonical_names[person] == person for person in canonical_names.values())
