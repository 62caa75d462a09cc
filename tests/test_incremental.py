"""Test that refresh and streaming results are unaffected by batching, failures and replays."""

import pytest
from pyspark.errors import StreamingQueryException

from reelforge.jobs import JOBS
from reelforge.sources.tables import RATING_LINES, WIKI_FILES
from reelforge.streaming.job import StreamJob
from reelforge.streaming.pages import FirstFilmPages
from tests import awkward_data
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows,
    fetch_sql_rows,
    write_tables,
)

REFRESHES = (
    "upsert_metadata",
    "upsert_ratings",
    "refresh_rating_histogram",
    "refresh_movies",
)
DELIVERIES = ("wiki_files", "metadata_files", "rating_lines")

# Maps each streaming job to its source table.
STREAMS = {
    "stream_ingest_ratings": "rating_lines",
    "stream_daily_film_ratings": "rating_lines",
    "stream_first_film_pages": "wiki_files",
    "stream_rating_histogram": "film_ratings",
    "stream_current_film_scores": "film_ratings",
    "stream_rating_sessions": "film_ratings",
}


@pytest.fixture(scope="module")
def instalments(tmp_path_factory):
    """Create three data directories, each with the full load and a third of the incremental data."""
    tables = awkward_data.generate_tables()
    return [
        write_tables(
            tmp_path_factory.mktemp("instalment"),
            **tables | {name: tables[name][offset::3] for name in DELIVERIES},
        )
        for offset in range(3)
    ]


@pytest.mark.parametrize("name", REFRESHES)
def test_interrupted_incremental_refresh_matches_full_refresh(
    spark, tmp_path, instalments, awkward_tables, name
):
    first_dir, second_dir, third_dir = instalments
    JOBS[name](spark, first_dir, str(tmp_path))
    JOBS[name](spark, second_dir, str(tmp_path))
    # Remove the latest commit's _SUCCESS marker to simulate an interrupted write.
    max(
        tmp_path.rglob("_SUCCESS"), key=lambda marker: marker.stat().st_mtime_ns
    ).unlink()
    JOBS[name](spark, second_dir, str(tmp_path))
    assert_matches_sql(
        JOBS[name](spark, third_dir, str(tmp_path)), name, awkward_tables
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_batch_replay_is_idempotent(spark, tmp_path, monkeypatch, name):
    tables = awkward_data.generate_tables()
    first_batch, second_batch, third_batch = (
        tables[STREAMS[name]][offset::3] for offset in range(3)
    )
    data_dir = write_tables(tmp_path / "data", **tables | {STREAMS[name]: first_batch})
    target_dir = str(tmp_path / "target")
    JOBS[name](spark, data_dir, target_dir)

    add_rows(data_dir, STREAMS[name], second_batch)
    with monkeypatch.context() as patch:
        for job_class in StreamJob.__subclasses__():
            patch.setattr(
                job_class, "write_batch", stop_after_write(job_class.write_batch)
            )
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            JOBS[name](spark, data_dir, target_dir)

    add_rows(data_dir, STREAMS[name], third_batch)
    assert_matches_sql(JOBS[name](spark, data_dir, target_dir), name, data_dir)


def stop_after_write(write_batch):
    def write_then_fail(job, batch_df, batch_id):
        write_batch(job, batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    return write_then_fail


def test_page_stream_records_malformed_files_as_rejected(spark, awkward_tables):
    job = FirstFilmPages(spark)
    job.catch_up(WIKI_FILES.stream(spark, awkward_tables))
    files_with_pages = set(
        fetch_sql_rows("delivered_page_records", awkward_tables, "file_no")
    )
    candidate_files = {
        (file_no,)
        for file_no, _, text in awkward_data.generate_tables()["wiki_files"]
        if text != "[]"
    }
    assert_rows(
        job.rejected.read().select("file_no"), candidate_files - files_with_pages
    )
