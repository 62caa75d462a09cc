"""Helpers for building small synthetic test corpora."""

import random
import re

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Synthetic edge cases: null id, null or blank text, duplicate rows and a duplicate id.
EDGE_CASE_ROWS = [
    (None, "a text without an id"),
    (-7, None),
    (9_001, ""),
    (9_002, " \t\r\n\x0b\x0c "),
    (9_003, "twice the same row"),
    (9_003, "twice the same row"),
    (9_004, "a lesser text"),
    (9_004, "the greater text"),
    (9_004, None),
    (9_005, "Ünï cödé   İ ΟΔΟΣ 東京 😀\x00 é ́x it's <|endoftext|> 1,5. ok.\n\n"),
    (2**40, "x" * 3_000),
]


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame of (doc_id, text) rows with the given number of partitions."""
    return create_df(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


def labels(spark, rows):
    """Create a DataFrame of (doc_id, label) rows."""
    return create_df(spark, rows, "doc_id long, label int")


def texts_by_id(rows):
    """Return the maximum text per non-null id, sorted by id, treating null text as empty."""
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return dict(sorted(texts.items()))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_vocabulary(size, seed=0):
    """Generate `size` distinct synthetic words."""
    rng, words = random.Random(seed), {}
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstñ" for vowel in "aeioué"
    ]
    while len(words) < size:
        words["".join(rng.choices(syllables, k=rng.randint(2, 4)))] = None
    return list(words)


def generate_text(rng, word_count, words):
    """Generate a text of `word_count` words, sampled from `words` with Zipf-like weights."""
    return " ".join(
        rng.choices(words, [1 / (rank + 5) for rank in range(len(words))], k=word_count)
    )


def generate_overlapping_documents(seed, doc_count, words, length=120):
    """Generate rows with duplicate spans within and across documents, plus `EDGE_CASE_ROWS`."""
    rng, texts = random.Random(seed), []
    boilerplate = generate_text(rng, length // 2, words)
    for _ in range(doc_count):
        parts = [generate_text(rng, rng.randint(0, length), words)]
        for _ in range(rng.randint(0, 3)):
            source = rng.choice(texts + parts)
            start = rng.randint(0, len(source))
            parts += [
                source[start : start + rng.randint(1, 6 * length)],
                generate_text(rng, 3, words),
            ]
        if rng.random() < 1 / 3:
            parts.insert(rng.randint(0, len(parts)), boilerplate)
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += [texts[3], texts[3], "la " * 300, "one two three " * 40]
    ids = rng.sample(range(5_000), len(texts))
    return [*zip(ids, texts), *EDGE_CASE_ROWS]


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict indexed by the `key` column, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def find_true_runs(flags):
    """Return the (start, stop) indices of each maximal run of true flags."""
    return [
        run.span() for run in re.finditer("1+", "".join("01"[flag] for flag in flags))
    ]
