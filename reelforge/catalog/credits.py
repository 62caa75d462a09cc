"""Extract cast and crew credits from the name lists on film pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.catalog.pages import clean_pages

ROLES = (
    "director",
    "producers",
    "writers",
    "starring",
    "cinematography",
    "editors",
    "composers",
)


def extract_credits(pages: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """Return one row per `imdb_id`, `role` and `person`, with a 1-based `billing` order.

    Items such as '[2]' or '(uncredited)' annotate the preceding name, so they are filtered out.
    """
    names = F.transform("listed", lambda item: F.trim(item))
    people = F.array_distinct(F.filter(names, lambda name: name.rlike(r"\A[^\[(]")))
    return (
        clean_pages(pages, roles)
        .filter(F.col("imdb_id").isNotNull())
        .unpivot("imdb_id", list(roles), "role", "listed")
        .select("imdb_id", "role", F.posexplode(people).alias("position", "person"))
        .selectExpr("imdb_id", "role", "person", "position + 1L AS billing")
    )
