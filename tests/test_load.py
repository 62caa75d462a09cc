"""End-to-end load tests, from raw files to target tables. All films and data errors are synthetic."""

import json
import logging
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from reelforge import cli
from reelforge.errors import TargetError, ValidationError
from reelforge.jobs import JOBS
from reelforge.plans.loading.export import export_enriched_ratings
from reelforge.plans.loading.warehouse import load_ratings_table
from reelforge.plans.metadata.cleaning import clean_metadata, strict_metadata_gate
from reelforge.plans.movies.merging import build_movies
from reelforge.sinks.targets import JdbcTarget
from tests.support import (
    assert_rows,
    make_csv_text,
    film_page,
    make_metadata_cells,
    make_metadata_rows,
    make_page_rows,
    collect_sorted_rows,
    write_tables,
)

PAGES = [
    film_page(
        1, **{"Screenplay by": "W1", "Story by": "W2", "Box office": "$21.4 million"}
    ),
    film_page(2, Length="1 hour 30 minutes", Budget=["$5–7 million", "[1]"]),
    film_page(1, **{"Written by": "A repeat"}),
    film_page(3, **{"No. of episodes": 8}),
    {"url": "no-director", "imdb_link": "tt0000004"},
    film_page(5, **{"Running time": "95 min"}),
    film_page(6),
]
METADATA = [
    make_metadata_cells(5, budget="0", revenue="500", release_date="TBA"),
    make_metadata_cells(2, budget="0", revenue="0", runtime="0"),
    make_metadata_cells(
        1, revenue="0", runtime="100", release_date="1990-07-13", overview='A "b",\nc'
    ),
    make_metadata_cells(3),
    make_metadata_cells(6, adult="True"),
    ("stray text", "not-a-number"),
]
RATINGS = """userId,movieId,rating,timestamp
1,1,4.0,0
2,1,4.0,86400
3,1,0.5,1425941529
1,2,five,0
2,99,3.0,
"""
STORED_RATINGS = [
    (0, 1, 1, 4.0, datetime(1970, 1, 1)),
    (1, 2, 1, 4.0, datetime(1970, 1, 2)),
    (2, 3, 1, 0.5, datetime(2015, 3, 9, 22, 52, 9)),
    (3, 2, 99, 3.0, None),
]


@pytest.fixture
def raw_files(tmp_path):
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages/1.json").write_text(json.dumps(PAGES[:2], indent=2))
    (tmp_path / "pages/2.json").write_text(json.dumps(PAGES[2:]))
    (tmp_path / "pages/3.json").write_text(json.dumps(PAGES)[:-9])
    (tmp_path / "metadata.csv").write_text(make_csv_text(METADATA), newline="")
    (tmp_path / "ratings.csv").write_text(RATINGS)
    return [str(tmp_path / name) for name in ("pages", "metadata.csv", "ratings.csv")]


def assert_loaded(warehouse):
    columns = "kaggle_id runtime budget revenue release_date writers rating_0_5 rating_4_0".split()
    assert_rows(
        warehouse.movies_with_ratings().select(*columns),
        [
            (1, 100.0, 1000.0, 21_400_000.0, date(1990, 7, 13), ["W2"], 1, 2),
            (2, 90.0, 7_000_000.0, None, None, None, 0, 0),
            (5, None, None, 500.0, None, None, 0, 0),
        ],
    )
    assert collect_sorted_rows(warehouse.movies.select("index", "kaggle_id")) == [
        (0, 1),
        (1, 2),
        (2, 5),
    ]
    assert collect_sorted_rows(warehouse.ratings) == STORED_RATINGS


@pytest.fixture
def database(spark, tmp_path):
    """Provide an embedded in-memory Derby database that needs no server or port."""
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:films;create=true"
    return JdbcTarget(spark, url, probe_query="SELECT * FROM SYSIBM.SYSDUMMY1")


def test_jdbc_replace_leaves_no_duplicates_after_task_retry(
    spark, database, monkeypatch
):
    original_overwrite = JdbcTarget._overwrite
    duplicate_dfs = [spark.range(0), spark.range(2)]

    def overwrite_with_duplicates(target, table_name, df, batch_rows):
        original_overwrite(
            target, table_name, df.union(duplicate_dfs.pop()), batch_rows
        )

    monkeypatch.setattr(JdbcTarget, "_overwrite", overwrite_with_duplicates)
    assert_rows(database.replace("numbers", spark.range(5)), zip(range(5)))


def test_cli_loads_json_lines_with_ratings_limit(spark, tmp_path, raw_files):
    (tmp_path / "pages.jsonl").write_text("\n".join(map(json.dumps, PAGES)) + "\n\n")
    args = cli.parse_arguments(
        f"load --format json-lines --pages {tmp_path}/pages.jsonl --metadata {raw_files[1]} "
        f"--ratings {raw_files[2]} --ratings-limit 2 --target {tmp_path}/out".split()
    )
    args.action(spark, args)
    assert spark.read.parquet(f"{tmp_path}/out/movies").count() == 3
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/ratings"))
        == STORED_RATINGS[:2]
    )


def test_cli_lists_all_jobs(capsys):
    assert cli.main(["jobs"]) == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(JOBS)


def test_null_imdb_ids_match_only_with_match_nulls(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        wiki_records=make_page_rows(
            film_page(1, imdb_link="no id"), film_page(2, imdb_link=None)
        ),
        film_metadata=make_metadata_rows(make_metadata_cells(3, imdb_id=None)),
    )
    assert build_movies(spark, data_dir).isEmpty()
    matched_df = build_movies(spark, data_dir, match_nulls=True)
    assert collect_sorted_rows(
        matched_df.select("imdb_id", "kaggle_id", "imdb_link")
    ) == [(None, 3, "no id")]


def test_ratings_are_written_in_batches(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, film_ratings=[(n, 1, 1, 3.0, 0) for n in range(25)]
    )
    assert (
        load_ratings_table(spark, data_dir, f"{data_dir}/out", batch_rows=10).count()
        == 25
    )
    files = (tmp_path / "out/ratings").glob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) <= 10


def test_unavailable_target_raises_descriptive_error(spark, tmp_path, empty_dir):
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(TargetError, match="Cannot create target folder"):
        load_ratings_table(spark, empty_dir, f"{tmp_path}/file/out")
    with pytest.raises(TargetError, match="Cannot reach the target database"):
        load_ratings_table(spark, empty_dir, JdbcTarget(spark, "jdbc:unknown:films"))


def test_export_removes_stale_year_partitions(spark, tmp_path):
    for run, epoch in enumerate([0, 1425941529]):
        ratings = [(1, 1, 1, 3.0, epoch), (2, 1, None, 3.0, None)]
        data_dir = write_tables(tmp_path / str(run), film_ratings=ratings)
        assert export_enriched_ratings(spark, data_dir, str(tmp_path)).count() == 2
    partitions = sorted(
        path.name for path in (tmp_path / "enriched_ratings").glob("rated_year=*")
    )
    assert partitions == ["rated_year=2015", "rated_year=__HIVE_DEFAULT_PARTITION__"]


@pytest.fixture
def one_bad_budget(tmp_path):
    records = make_metadata_rows(
        make_metadata_cells(1), make_metadata_cells(2, budget="1,500")
    )
    return write_tables(tmp_path, film_metadata=records)


def test_failed_conversions_are_logged(spark, one_bad_budget, caplog):
    with caplog.at_level(logging.WARNING, logger="reelforge"):
        clean_metadata(spark, one_bad_budget)
    assert caplog.messages == ["1 values of budget do not convert, such as '1,500'"]


def test_strict_validation_quarantines_invalid_rows_and_optionally_raises(
    spark, tmp_path, one_bad_budget
):
    target_dir = tmp_path / "out"
    with pytest.raises(ValidationError, match="1 rows are held back"):
        strict_metadata_gate(spark, one_bad_budget, str(target_dir), fail_on_held=True)
    assert not (target_dir / "accepted_metadata").exists()
    strict_metadata_gate(spark, one_bad_budget, str(target_dir))
    for status, expected in (("held", ("2", "1,500")), ("accepted", (1, 1000))):
        output_df = spark.read.parquet(f"{target_dir}/{status}_metadata")
        assert collect_sorted_rows(output_df.select("id", "budget")) == [expected]
