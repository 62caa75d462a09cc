"""Parse free-text monetary amounts, dates and running times, and report parse failures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog import pages
from reelforge.functions.money import (
    NUMERIC_AMOUNT_PATTERN,
    WORD_AMOUNT_PATTERN,
    collapse_range,
    contains_amount_pattern,
)
from reelforge.functions.text import mask_digit_runs
from reelforge.operators.dedup import deduplicate_keep_first
from reelforge.operators.pivot import build_aggregate_report
from reelforge.sources.page_files import read_scraped_pages

MONEY_FIELDS = ("box_office", "budget")


def parse_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's box office as dollars, using the upper bound of a range."""
    return _read_page_field(spark, data_dir, "box_office")


def parse_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's budget as dollars, handling ranges and citation markers."""
    return _read_page_field(spark, data_dir, "budget")


def parse_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's release date from the first date in the field's text."""
    return _read_page_field(spark, data_dir, "release_date")


def parse_running_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's running time as minutes, or 0 if the text contains no duration."""
    return _read_page_field(spark, data_dir, "running_time")


def _read_page_field(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    return read_scraped_pages(spark, data_dir).select(
        "ord", pages.page_column(field).alias(field)
    )


def money_form_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count box office and budget values matching each amount pattern in the deduplicated pages."""

    def match_amount_patterns(field: str) -> Column:
        text = collapse_range(pages.get_field_text(field))
        has_word_amount = contains_amount_pattern(text, WORD_AMOUNT_PATTERN)
        has_numeric_amount = contains_amount_pattern(text, NUMERIC_AMOUNT_PATTERN)
        return F.struct(
            has_word_amount.alias("words"), has_numeric_amount.alias("digits")
        ).alias(field)

    def count_matches(field: str) -> dict[str, Column]:
        has_word_amount = F.col(f"{field}.words")
        has_numeric_amount = F.col(f"{field}.digits")
        return {
            "texts": F.count(has_word_amount),
            "in_words": F.count_if(has_word_amount),
            "in_digits": F.count_if(has_numeric_amount),
            "in_both": F.count_if(has_word_amount & has_numeric_amount),
            "in_neither": F.count_if(~has_word_amount & ~has_numeric_amount),
        }

    films = pages.with_page_columns(
        pages.filter_film_pages(read_scraped_pages(spark, data_dir)), ["imdb_id"]
    )
    deduplicated_pages = pages.deduplicate_by_imdb_id(
        films.select("ord", "imdb_id", *map(match_amount_patterns, MONEY_FIELDS))
    )
    return build_aggregate_report(
        deduplicated_pages,
        "field",
        {field: count_matches(field) for field in MONEY_FIELDS},
    )


def unparsed_text_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parse failures by digit-masked pattern to show which formats need a new rule."""

    def get_unparsed_text(field: str) -> Column:
        parsed_value = pages.page_column(field)
        parse_failed = (
            parsed_value == 0 if field == "running_time" else parsed_value.isNull()
        )
        return F.when(parse_failed, pages.get_field_text(field)).alias(field)

    failures = (
        read_scraped_pages(spark, data_dir)
        .select(
            F.col("ord").alias("first_ord"), *map(get_unparsed_text, pages.TEXT_PARSERS)
        )
        .unpivot("first_ord", list(pages.TEXT_PARSERS), "field", "example")
        .filter(F.col("example").isNotNull())
        .withColumn("shape", mask_digit_runs(F.col("example")))
    )
    patterns = deduplicate_keep_first(
        failures, ["field", "shape"], ["first_ord"], records=F.count("*")
    )
    return patterns.select("field", "shape", "records", "first_ord", "example")
