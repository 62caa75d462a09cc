"""Incremental refresh of stored ratings and histograms from the ratings feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog.ratings import (
    HISTOGRAM_COLUMNS,
    compute_rating_histogram,
    filter_valid_ratings,
)
from reelforge.plans.ratings.summaries import current_ratings, rating_histogram
from reelforge.plans.refresh.upserts import upsert_latest
from reelforge.sinks.commits import KeyedTable, open_feed_table
from reelforge.sinks.targets import folder_target
from reelforge.sources.rating_lines import (
    RATING_COLUMNS,
    get_accepted_lines,
    parse_rating_lines,
)
from reelforge.sources.tables import RATING_LINES


def upsert_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed into table `current_ratings`, keeping the latest rating per user and film.

    On equal timestamps, feed rows take precedence over stored rows, and later lines over earlier.
    """
    merged = upsert_latest(
        folder_target(spark, target).table_path("current_ratings"),
        starting=current_ratings(spark, data_dir).drop("versions"),
        delivered=filter_valid_ratings(_read_valid_feed_lines(spark, data_dir)),
        keys=["user_id", "movie_id"],
        order=["rated_epoch", "line_no"],
    )
    return merged.select(*RATING_COLUMNS, "action")


def refresh_rating_histogram(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add the feed's ratings to table `rating_histogram` without recounting existing ratings.

    Table `counted_lines` tracks processed lines. It shares the histogram's commit numbers and is
    written first, so if a run fails between the two writes, the next run counts those lines.
    `added` is the number of ratings added to a film since the initial load.
    """
    sink = folder_target(spark, target)
    initial = rating_histogram(spark, data_dir).withColumn(
        "added", F.lit(0).cast("bigint")
    )
    histogram = KeyedTable.started(
        sink.table_path("rating_histogram"), initial, ["movie_id"]
    )

    feed = _read_valid_feed_lines(spark, data_dir)
    counted_lines = open_feed_table(
        spark, sink.table_path("counted_lines"), feed.schema
    )
    commit = histogram.next_commit()
    increments = compute_rating_histogram(counted_lines.insert_new(feed, commit))
    histogram.add(
        increments.withColumn("added", F.expr(" + ".join(HISTOGRAM_COLUMNS))), commit
    )
    return histogram.read()


def _read_valid_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed feed lines, including duplicates."""
    lines = RATING_LINES.read(spark, data_dir).drop("received_at")
    return get_accepted_lines(parse_rating_lines(lines))
