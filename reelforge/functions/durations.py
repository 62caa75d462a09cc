"""Parse running times from free text such as '102 minutes' or '1h 42m'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelforge.functions.columns import unicode_pattern

# Hours followed by optional minutes, or minutes alone.
DURATION_PATTERN = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"


def extract_duration_parts(text: Column) -> list[Column]:
    """Extract hours, minutes and standalone minutes from the first duration, defaulting to 0."""
    parts = [
        F.regexp_extract(text, unicode_pattern(DURATION_PATTERN), group)
        for group in (1, 2, 3)
    ]
    return [F.coalesce(part.try_cast("double"), F.lit(0.0)) for part in parts]


def to_minutes(text: Column) -> Column:
    """Parse the first duration in minutes. Return 0 if there is no match, null for null input."""
    hours, minutes, standalone_minutes = extract_duration_parts(text)
    return F.when(text.isNotNull(), hours * 60 + minutes + standalone_minutes)
