"""Dollar amounts in free text such as '$21.4 million' or 'US$1,234,567 (worldwide)'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelforge.functions.columns import unicode_pattern

# Patterns for the two amount formats, the lower bound of a range, and a citation marker.
WORD_AMOUNT_PATTERN = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
NUMERIC_AMOUNT_PATTERN = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"
RANGE_START_PATTERN = r"\$.*[-—–](?![a-z])"
CITATION_PATTERN = r"\[\d+\]\s*"


def collapse_range(text: Column) -> Column:
    """Keep the upper bound of a range: '$5–7 million' becomes '$7 million'.

    The match is greedy up to the last dash, so the amount is lost if a year range follows it.
    """
    return F.regexp_replace(text, unicode_pattern(RANGE_START_PATTERN), r"\$")


def strip_citations(text: Column) -> Column:
    """Remove citation markers such as '[3]', which can appear in the middle of an amount."""
    return F.regexp_replace(text, unicode_pattern(CITATION_PATTERN), "")


def contains_amount_pattern(text: Column, pattern: str) -> Column:
    """Check whether the text contains an amount matching `pattern`, ignoring case.

    `pattern` is `WORD_AMOUNT_PATTERN` or `NUMERIC_AMOUNT_PATTERN`.
    """
    return text.rlike(unicode_pattern(f"(?i){pattern}"))


def extract_amount_token(text: Column) -> Column:
    """Extract the first amount substring, or an empty string if there is no match."""
    return F.regexp_extract(
        text, unicode_pattern(f"(?i){WORD_AMOUNT_PATTERN}|{NUMERIC_AMOUNT_PATTERN}"), 0
    )


def to_dollars(text: Column) -> Column:
    """Parse the first amount as a double, or null if it is absent or has several decimal points."""
    token = extract_amount_token(text)
    number = F.regexp_replace(token, "[^0-9.]", "").try_cast("double")
    scale = (
        F.when(token.rlike("[mM]"), 1e6).when(token.rlike("[bB]"), 1e9).otherwise(1.0)
    )
    return number * scale
