"""Streaming jobs for the ratings feed, whose lines may be redelivered at any later time.

Lines are deduplicated against the stored tables. No watermark bounds how late a duplicate can
arrive, so Spark's state store would have to retain every line number indefinitely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog.metadata import films
from reelforge.catalog.ratings import filter_valid_ratings, with_rated_at
from reelforge.functions.dates import epoch_to_date
from reelforge.session import cached
from reelforge.sinks.commits import open_feed_table
from reelforge.sources.rating_lines import (
    get_accepted_lines,
    get_malformed_lines,
    parse_rating_lines,
)
from reelforge.sources.tables import FILM_METADATA, RATING_LINES
from reelforge.streaming.job import StreamJob


class RatingsIngest(StreamJob):
    """Appends deduplicated lines to `feed_ratings`, routing malformed ones to `malformed_lines`."""

    name = "feed_ratings"

    def __init__(self, spark: SparkSession, target: str | None = None):
        super().__init__(spark, target)
        self.ratings = open_feed_table(
            spark,
            self.store.table_path(self.name),
            "line_no bigint, user_id bigint, movie_id bigint, rating double, "
            "rated_at timestamp_ntz, received_at timestamp_ntz",
        )
        self.malformed = open_feed_table(
            spark,
            self.store.table_path("malformed_lines"),
            "line_no bigint, received_at timestamp_ntz, raw_line string",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_rating_lines(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.malformed.insert_new(get_malformed_lines(batch_df), batch_id)
            self.ratings.insert_new(
                with_rated_at(get_accepted_lines(batch_df)), batch_id
            )

    def result(self) -> DataFrame:
        return self.ratings.read()


class DailyFilmRatings(StreamJob):
    """Aggregates ratings by film and UTC day into `daily_ratings`, including late arrivals."""

    name = "daily_ratings"

    def __init__(self, spark: SparkSession, target: str | None = None):
        super().__init__(spark, target)
        self.counted_lines = open_feed_table(
            spark,
            self.store.table_path("daily_counted_lines"),
            "line_no bigint, movie_id bigint, rating_day date, rating double",
        )
        self.days = self._keyed_table(
            self.name,
            "movie_id bigint, rating_day date, ratings bigint, stars double",
            ["movie_id", "rating_day"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        ratings = filter_valid_ratings(
            get_accepted_lines(parse_rating_lines(stream_df))
        )
        return ratings.withColumn("rating_day", epoch_to_date(F.col("rated_epoch")))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lines = self.counted_lines.insert_new(batch_df, batch_id)
        self.days.add(
            new_lines.selectExpr("*", "1L AS ratings", "rating AS stars"), batch_id
        )

    def result(self) -> DataFrame:
        mean_rating = F.col("stars") / F.col("ratings")
        return self.days.read().withColumn("mean_rating", mean_rating).drop("stars")


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest each line of the ratings feed exactly once, quarantining malformed lines."""
    return RatingsIngest(spark, target).catch_up(RATING_LINES.stream(spark, data_dir))


def stream_daily_film_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate the feed into daily rating counts and means per film, with film titles.

    Titles are joined at read time, so historical rows show the current title.
    """
    daily_ratings = DailyFilmRatings(spark, target).catch_up(
        RATING_LINES.stream(spark, data_dir)
    )
    titles = films(FILM_METADATA.read(spark, data_dir), "title").withColumnRenamed(
        "id", "movie_id"
    )
    enriched = daily_ratings.join(titles, "movie_id", "left")
    return enriched.select("movie_id", "rating_day", "title", "ratings", "mean_rating")
