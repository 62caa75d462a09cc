"""Extract and validate IMDb title ids ('tt' followed by digits), as found in page links."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the join key between pages and metadata.
TITLE_ID_PATTERN = r"tt\d{7}"


def title_id(link: Column) -> Column:
    """Extract the first title id, truncated to seven digits, or null if there is no match."""
    return F.regexp_substr(link, F.lit(TITLE_ID_PATTERN))


def full_title_id(link: Column) -> Column:
    """Extract the first title id with all its digits, or null if there is no match."""
    return F.regexp_substr(link, F.lit(rf"{TITLE_ID_PATTERN}\d*"))


def is_title_id(text: Column) -> Column:
    """Check whether the entire string is a seven-digit title id."""
    return text.rlike(rf"\A{TITLE_ID_PATTERN}\z")
