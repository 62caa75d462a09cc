"""Parse and deduplicate scraped pages into one typed row per film.

Input pages have a `record` column and an `ord` column, of any sortable type, giving file order.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions import json_values as values
from reelforge.functions.dates import text_to_date
from reelforge.functions.durations import to_minutes
from reelforge.functions.identifiers import title_id
from reelforge.functions.money import collapse_range, strip_citations, to_dollars
from reelforge.operators.dedup import deduplicate_keep_first, keep_last
from reelforge.sources.tables import EXPORT_ORDER

# A page is classified as a film if it has a director and an IMDb link but no episode count.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"

# Keys that hold an alternate title, and the key they are nested under.
TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune-Reischauer",
    "McCune–Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)
ALT_TITLES = "alt_titles"

# Source keys for each field, in order of precedence. The last one is the canonical key.
FIELD_KEYS = {
    "url": ("url",),
    "title": ("title",),
    "imdb_link": (LINK_KEY,),
    "box_office": ("Box office",),
    "budget": ("Budget",),
    "release_date": ("Released", "Release Date", "Original release", "Release date"),
    "running_time": ("Length", "Running time"),
    "country": ("Country of origin", "Country"),
    "distributor": ("Distributed by", "Distributor"),
    "producers": ("Producer", "Produced by", "Producer(s)"),
    "director": ("Directed by", "Director"),
    "editors": ("Edited by", "Editor(s)"),
    "writers": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
        "Writer(s)",
    ),
    "composers": ("Theme music composer", "Music by", "Composer(s)"),
    "production_companies": (
        "Productioncompany ",
        "Productioncompanies ",
        "Production company(s)",
    ),
    "starring": ("Starring",),
    "cinematography": ("Cinematography",),
    "language": ("Language",),
    "based_on": ("Based on",),
}
PAGE_COLUMNS = ("imdb_id", *FIELD_KEYS)

# Scalar string fields, and parsers for free-text fields. All other fields are arrays.
STRING_FIELDS = ("url", "title", "imdb_link")
TEXT_PARSERS = {
    "box_office": lambda text: to_dollars(collapse_range(text)),
    "budget": lambda text: to_dollars(strip_citations(collapse_range(text))),
    "release_date": text_to_date,
    "running_time": to_minutes,
}


def field_value(field: str) -> Column:
    """Return a field's raw JSON value."""
    return values.get_first_present_value(F.col("record"), FIELD_KEYS[field])


def get_field_text(field: str) -> Column:
    """Return a field as a string, joining array elements with spaces."""
    return values.as_text(field_value(field))


@cache
def page_column(name: str) -> Column:
    """Build the expression that parses one of `PAGE_COLUMNS` from `record`."""
    if name == "imdb_id":
        return title_id(page_column("imdb_link"))
    if name in STRING_FIELDS:
        return values.as_string(field_value(name))
    if name in TEXT_PARSERS:
        return TEXT_PARSERS[name](get_field_text(name))
    return values.as_items(field_value(name))


def with_page_columns(
    pages: DataFrame, columns: Sequence[str] = PAGE_COLUMNS
) -> DataFrame:
    """Add the given typed `columns`, keeping `record`."""
    return pages.withColumns({name: page_column(name) for name in columns})


@cache
def verdict() -> Column:
    """Return 'film' or a rejection reason: 'broken', 'no_director', 'no_link' or 'series'."""
    record = F.col("record")
    return (
        F.when(record.isNull(), "broken")
        .when(~values.has_any_key(record, DIRECTOR_KEYS), "no_director")
        .when(~values.has_any_key(record, [LINK_KEY]), "no_link")
        .when(values.has_any_key(record, [SERIES_KEY]), "series")
        .otherwise("film")
    )


def filter_film_pages(pages: DataFrame) -> DataFrame:
    """Keep pages classified as films, including duplicates."""
    return pages.filter(verdict() == "film")


def nest_alt_titles(pages: DataFrame) -> DataFrame:
    """Nest each record's alternate titles in one object under the `alt_titles` key."""
    return pages.withColumn(
        "record", values.nest_keys(F.col("record"), TITLE_KEYS, ALT_TITLES)
    )


def merge_aliases(pages: DataFrame) -> DataFrame:
    """Replace the alias keys in each record with their canonical keys."""
    aliases = {keys[-1]: keys for keys in FIELD_KEYS.values() if len(keys) > 1}
    return pages.withColumn(
        "record", values.merge_key_aliases(F.col("record"), aliases)
    )


def clean_pages(pages: DataFrame, columns: Sequence[str] = PAGE_COLUMNS) -> DataFrame:
    """Return the first film page per title id, with `ord`, `imdb_id`, `columns` and `copies`.

    Film pages with a null id are deduplicated as a single group. Pages are parsed before the
    shuffle so that only the columns a job reads are shuffled.
    """
    parsed = with_page_columns(filter_film_pages(pages), ["imdb_id", *columns])
    return deduplicate_by_imdb_id(parsed.drop("record"))


def harmonise_pages(pages: DataFrame) -> DataFrame:
    """Return the pages `clean_pages` keeps as records, with titles nested and aliases merged."""
    deduplicated = deduplicate_by_imdb_id(
        with_page_columns(filter_film_pages(pages), ["imdb_id"])
    )
    return merge_aliases(nest_alt_titles(deduplicated))


def deduplicate_by_imdb_id(film_pages: DataFrame) -> DataFrame:
    """Keep the first page per `imdb_id` in file order, with the group's row count as `copies`."""
    return deduplicate_keep_first(film_pages, ["imdb_id"], ["ord"], copies=F.count("*"))


def with_url(pages: DataFrame) -> DataFrame:
    """Add the `url` column and drop pages where it is null."""
    return with_page_columns(pages, ["url"]).filter(F.col("url").isNotNull())


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest page for each `url` by export order, regardless of arrival order."""
    return keep_last(with_url(pages), ["url"], EXPORT_ORDER)
