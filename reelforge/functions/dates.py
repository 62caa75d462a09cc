"""Parse free-text dates and convert epoch seconds, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelforge.functions.columns import unicode_pattern

# English month names, and the four supported date formats, most precise first.
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
DATE_PATTERNS = (
    rf"(?:{MONTHS})\s[123]\d,\s\d{{4}}",
    r"\d{4}.[01]\d.[123]\d",
    rf"(?:{MONTHS})\s\d{{4}}",
    r"\d{4}",
)

SECONDS_PER_DAY = 86_400
# The first second of year 1 and the last second of year 9999.
MIN_EPOCH = -62_135_596_800
MAX_EPOCH = 253_402_300_799
# Spark's date range in days either side of 1970, less a month so month truncation stays in range.
_MAX_DAYS = 2**31 - 32


def extract_date_token(text: Column) -> Column:
    """Extract the first date substring, or an empty string if there is no match."""
    return F.regexp_extract(text, unicode_pattern("|".join(DATE_PATTERNS)), 0)


def text_to_date(text: Column) -> Column:
    """Parse the first date, defaulting month and day to 1. Return null if absent or invalid.

    The patterns only match days from the 10th on, so 'July 4, 1990' is parsed as the year 1990.
    """
    return token_to_date(extract_date_token(text))


def token_to_date(token: Column) -> Column:
    """Parse a date token such as 'July 11, 1990', '1990/07/11', 'July 1990' or '1990'."""
    # Normalise each format to year[-month[-day]], which Spark can cast to a date.
    token = F.regexp_replace(token, unicode_pattern(r"^(\d{4}).(..).(..)"), "$1-$2-$3")
    token = F.regexp_replace(
        token, unicode_pattern(r"^(\D+)\s(\d+),\s(\d+)"), "$3-$1-$2"
    )
    token = F.regexp_replace(token, unicode_pattern(r"^(\D+)\s(\d+)"), "$2-$1")
    for month_number, month_name in enumerate(MONTHS.split("|"), start=1):
        token = F.replace(token, F.lit(month_name), F.lit(str(month_number)))
    return F.regexp_extract(token, "^(?!0000).*", 0).try_cast("date")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC, or null outside years 1 to 9999."""
    elapsed = _null_if_out_of_range(seconds).cast("interval second")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed


def epoch_to_day_number(seconds: Column) -> Column:
    """Convert epoch seconds to whole UTC days since the epoch, negative before 1970."""
    return F.floor(seconds / SECONDS_PER_DAY)


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside years 1 to 9999."""
    return F.date_from_unix_date(
        epoch_to_day_number(_null_if_out_of_range(seconds)).cast("int")
    )


def epoch_to_extended_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null beyond Spark's range (+/-5.8 million years)."""
    days = epoch_to_day_number(seconds)
    return F.date_from_unix_date(F.when(F.abs(days) <= _MAX_DAYS, days).cast("int"))


def _null_if_out_of_range(seconds: Column) -> Column:
    return F.when(seconds.between(MIN_EPOCH, MAX_EPOCH), seconds)
