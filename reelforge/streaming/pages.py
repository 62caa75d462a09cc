"""Streaming ingestion of page files."""

from pyspark.sql import DataFrame, SparkSession

from reelforge.catalog.pages import TEXT_PARSERS, filter_film_pages, with_page_columns
from reelforge.operators.dedup import deduplicate_keep_first
from reelforge.session import cached
from reelforge.sources.page_files import explode_page_records, parse_page_files
from reelforge.sources.tables import WIKI_FILES
from reelforge.sources.text_files import rejected_files
from reelforge.streaming.job import StreamJob


class FirstFilmPages(StreamJob):
    """Keeps the first film page per IMDb id in `first_film_pages`.

    Pages are ordered by file number and position, so a late-arriving file can still replace a
    stored page. Rejected files are recorded in `damaged_page_files`.
    """

    name = "first_film_pages"

    def __init__(self, spark: SparkSession, target: str | None = None):
        super().__init__(spark, target)
        self.pages = self._keyed_table(
            self.name,
            "file_no bigint, position bigint, imdb_id string, url string, "
            "box_office double, budget double, release_date date, running_time double",
            ["imdb_id"],
        )
        self.rejected = self._append_table(
            "damaged_page_files",
            "file_no bigint, exported_at timestamp_ntz, rejection string",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_page_files(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.rejected.append(rejected_files(batch_df), batch_id)
            film_pages = filter_film_pages(explode_page_records(batch_df))
            parsed_pages = with_page_columns(
                film_pages, ["imdb_id", "url", *TEXT_PARSERS]
            )
            self.pages.merge(parsed_pages, self._first_pages, batch_id)

    @staticmethod
    def _first_pages(pages: DataFrame) -> DataFrame:
        return deduplicate_keep_first(pages, ["imdb_id"], ["file_no", "position"])

    def result(self) -> DataFrame:
        return self.pages.read()


def stream_first_film_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse page files as they arrive and keep the first film page per IMDb id."""
    return FirstFilmPages(spark, target).catch_up(WIKI_FILES.stream(spark, data_dir))
