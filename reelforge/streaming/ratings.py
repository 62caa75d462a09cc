"""Streaming jobs for typed ratings: histograms, current scores and sessionisation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog.ratings import (
    HISTOGRAM_COLUMNS,
    compute_rating_histogram,
    get_latest_ratings,
)
from reelforge.operators.sessions import merge_sessions
from reelforge.session import cached
from reelforge.sources.tables import FILM_RATINGS
from reelforge.streaming.job import StreamJob

SESSION_GAP_SECONDS = 1_800


class RatingHistogram(StreamJob):
    """Counts ratings per film in Spark's state store and upserts changes into `live_histogram`."""

    name = "live_histogram"
    output_mode = "update"

    def __init__(self, spark: SparkSession, target: str | None = None):
        super().__init__(spark, target)
        schema = ", ".join(
            f"{column} bigint" for column in ("movie_id", *HISTOGRAM_COLUMNS)
        )
        self.counts = self._keyed_table(self.name, schema, ["movie_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return compute_rating_histogram(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class CurrentFilmScores(StreamJob):
    """Maintains `film_scores` from `standing_ratings`, the latest rating per user and film.

    A newer rating retracts the one it replaces, so a film's totals are updated incrementally
    by the delta, without re-aggregating its other ratings.
    """

    name = "film_scores"

    def __init__(self, spark: SparkSession, target: str | None = None):
        super().__init__(spark, target)
        self.standing = self._keyed_table(
            "standing_ratings",
            "user_id bigint, movie_id bigint, rating double, rated_epoch bigint, ord bigint",
            ["user_id", "movie_id"],
        )
        self.scores = self._keyed_table(
            self.name,
            "movie_id bigint, raters bigint, stars double, last_epoch bigint",
            ["movie_id"],
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = get_latest_ratings(batch_df).drop("versions")
        if batch_id == 0:
            # With no stored ratings to look up, the batch is read once and needs no cache.
            self._take_in(incoming, batch_id)
            return
        with cached(incoming):
            self._take_in(incoming, batch_id)

    def _take_in(self, incoming: DataFrame, batch_id: int) -> None:
        keys = self.standing.keys
        version = F.struct("rated_epoch", "ord", "rating")
        existing = self.standing.matching(incoming, keys, batch_id).select(
            *keys, version.alias("old")
        )
        old = F.col("old")
        upserts = incoming.join(existing, keys, "left").filter(
            old.isNull() | (version > old)
        )
        upserts = upserts.withColumn("withdrawn", old["rating"]).drop("old")
        deltas = upserts.selectExpr(
            "movie_id",
            "IF(withdrawn IS NULL, 1L, 0L) AS raters",
            "rating - coalesce(withdrawn, 0) AS stars",
            "rated_epoch AS last_epoch",
        )
        with cached(upserts):
            self.standing.upsert(upserts, batch_id)
            self.scores.merge(deltas, self._combine, batch_id)

    @staticmethod
    def _combine(deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("movie_id").agg(
            F.sum("raters").alias("raters"),
            F.sum("stars").alias("stars"),
            F.max("last_epoch").alias("last_epoch"),
        )

    def result(self) -> DataFrame:
        scores = self.scores.read()
        mean_rating = (F.col("stars") / F.col("raters")).alias("mean_rating")
        return scores.select("movie_id", "raters", mean_rating, "last_epoch")


class RatingSessions(StreamJob):
    """Maintains `rating_sessions` by merging each batch with its users' existing sessions.

    Spark's session windows are unsuitable here: they either require a watermark or rewrite
    every session in every batch.
    """

    name = "rating_sessions"

    def __init__(self, spark: SparkSession, target: str | None = None):
        super().__init__(spark, target)
        self.sessions = self._keyed_table(
            self.name,
            "user_id bigint, start bigint, end bigint, events bigint",
            ["user_id", "start"],
            bucket_by=["user_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("user_id IS NOT NULL AND rated_epoch > 0").selectExpr(
            "user_id", "rated_epoch AS start", "rated_epoch AS end", "1L AS events"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = merge_sessions(batch_df, "user_id", SESSION_GAP_SECONDS)
        if batch_id == 0:
            self.sessions.upsert(incoming, batch_id)
            return
        with (
            cached(incoming),
            cached(self.sessions.matching(incoming, ["user_id"], batch_id)) as existing,
        ):
            merged = merge_sessions(
                existing.unionByName(incoming), "user_id", SESSION_GAP_SECONDS
            )
            self.sessions.exchange(existing, merged, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read().toDF(
            "user_id", "start_epoch", "end_epoch", "ratings"
        )


def stream_rating_histogram(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Keep every film's rating histogram up to date as ratings arrive."""
    return RatingHistogram(spark, target).catch_up(FILM_RATINGS.stream(spark, data_dir))


def stream_current_film_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Keep each film's mean rating up to date, counting only each user's latest rating."""
    return CurrentFilmScores(spark, target).catch_up(
        FILM_RATINGS.stream(spark, data_dir)
    )


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Group each user's ratings into sessions with a 30-minute inactivity gap."""
    return RatingSessions(spark, target).catch_up(FILM_RATINGS.stream(spark, data_dir))
