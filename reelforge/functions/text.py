"""Normalization of titles, names and other short strings for comparison and grouping."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps accented lowercase Latin letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def to_lower_alphanumeric(text: Column) -> Column:
    """Lowercase the text and keep only letters and digits. Accents are preserved."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", "")


def title_key(title: Column) -> Column:
    """Build a lowercase alphanumeric key from a title, dropping qualifiers like ' (1990 film)'."""
    return to_lower_alphanumeric(F.substring_index(title, " (", 1))


def words(text: Column) -> Column:
    """Tokenize the text into lowercase alphanumeric words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def strip_accents(lower_case_text: Column) -> Column:
    """Replace accented Latin letters with their base letters. Other scripts are unchanged."""
    unaccented = F.translate(
        lower_case_text,
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    return F.regexp_replace(unaccented, r"(?<=[a-z])\p{M}+", "")


def mask_digit_runs(text: Column) -> Column:
    """Replace each run of ASCII digits with a single 9."""
    return F.regexp_replace(text, r"\d+", "9")
