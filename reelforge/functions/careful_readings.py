"""Reference parsers for money, dates and running times, used to cross-check the load's parsers.

The load's parsers determine the warehouse contents, so they are deliberately left unchanged.
These parsers also handle the formats that the load is known to parse incorrectly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelforge.functions.columns import unicode_pattern
from reelforge.functions.dates import MONTHS, token_to_date
from reelforge.functions.money import strip_citations

_NUMBER = r"\d++(?:[,.]\d++)*+"
# An amount, optionally preceded by a range's lower bound. Groups: 1 = number, 2 = scale.
_AMOUNT = (
    rf"(?i)\$\s*(?:{_NUMBER}\s*(?:[mb]illi?on\s*)?[-—–]\s*\$?\s*)?"
    rf"({_NUMBER})\s*(?:([mb])(?:illi?on|n?\b))?"
)
_DATE = (
    rf"(?:{MONTHS})\s\d\d?,\s\d{{4}}|(?:\d\d?\s)?(?:{MONTHS})\s\d{{4}}"
    r"|\d{4}(?:[-/.]\d\d[-/.]\d\d)?"
)
_DURATION = (
    r"(?i)(\d++(?:\.\d++)?)\s*h[a-z]*[\s,.]*(?:and\s)?(\d*)|(\d++(?:\.\d++)?)\s*m"
)


def careful_dollars(text: Column) -> Column:
    """Also reads '$500', '$10.2M', '$1,200 million', '$1.250.000' and '$10 million (1990–91)'."""
    number, scale = (
        F.regexp_extract(strip_citations(text), unicode_pattern(_AMOUNT), group)
        for group in (1, 2)
    )
    coefficient = F.replace(number, F.lit(",")).try_cast("double")
    plain_amount = F.regexp_replace(number, r"[,.](\d{3})\b", "$1").try_cast("double")
    return (
        F.when(scale.isin("m", "M"), coefficient * 1e6)
        .when(scale.isin("b", "B"), coefficient * 1e9)
        .otherwise(plain_amount)
    )


def careful_date(text: Column) -> Column:
    """Parse a date, including days before the 10th and day-first formats."""
    token = F.regexp_extract(text, unicode_pattern(_DATE), 0)
    return token_to_date(
        F.regexp_replace(token, unicode_pattern(r"^(\d\d?)\s(\w+)"), "$2 $1,")
    )


def careful_minutes(text: Column) -> Column:
    """Also reads '1 hour, 42 minutes', '1.5 hours' and '102 Minutes'. Null without a duration."""
    hours, minutes, standalone_minutes = (
        F.regexp_extract(text, unicode_pattern(_DURATION), group).try_cast("double")
        for group in (1, 2, 3)
    )
    return F.coalesce(hours * 60 + F.zeroifnull(minutes), standalone_minutes)
