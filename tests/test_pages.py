"""Tests for semi-structured page records and the tables written by the page jobs."""

import json

import pytest
from pyspark.sql import functions as F

from reelforge.catalog import pages
from reelforge.errors import ValidationError
from reelforge.functions.json_values import parse_object
from reelforge.operators.records import normalize_column_names, parse_records
from reelforge.plans.pages.aliases import suggest_canonical_keys, suggest_key_aliases
from reelforge.plans.pages.cleaning import (
    clean_wiki_films,
    fold_alt_titles,
    prune_sparse_columns,
)
from reelforge.plans.pages.exploration import peek_wiki_records, tabulate_wiki_records
from tests.awkward_data import MALFORMED_PAGES
from tests.support import (
    evaluate,
    film_page,
    create_df,
    make_page_rows,
    collect_sorted_rows,
    write_tables,
)


def create_records_df(spark, *records):
    return parse_records(
        create_df(spark, make_page_rows(*records), "ord long, text string"), "text"
    )


def test_parse_object_returns_null_unless_input_is_single_valid_object(spark):
    texts = [*MALFORMED_PAGES, '{"a": 1,}', '{"a": NaN}', '{"a": 1}, {"b": 2}] rest']
    assert evaluate(spark, lambda text: F.to_json(parse_object(text)), texts) == [
        None
    ] * len(texts)


def test_duplicate_json_key_keeps_last_value(spark):
    text = '{"a": 1, "A": "[2]", "\\u0061": ["x"], "a ": null}'
    [parsed] = evaluate(spark, lambda column: F.to_json(parse_object(column)), [text])
    assert parsed == '{"A":"[2]","a":["x"],"a ":null}'


def test_id_column_is_pruned_when_all_null(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, wiki_records=make_page_rows(film_page(1, imdb_link="no id"))
    )
    prune_sparse_columns(spark, data_dir, f"{data_dir}/out")
    output_df = spark.read.parquet(f"{data_dir}/out/pruned_pages")
    assert output_df.columns == ["ord", "director", "imdb_link", "url"]


def test_merge_aliases_uses_highest_priority_alias_even_if_json_null(spark):
    page = {
        "Writer(s)": "a",
        "Screenplay by": "b",
        "Story by": "c",
        "Released": None,
        "Release date": "1990",
        "Directed By": "not an alias",
    }
    [(merged,)] = (
        pages.merge_aliases(create_records_df(spark, page))
        .select(F.to_json("record"))
        .collect()
    )
    assert json.loads(merged) == {
        "Writer(s)": "c",
        "Release date": None,
        "Directed By": "not an alias",
    }


def test_fold_alt_titles_preserves_other_keys(spark, tmp_path):
    titles = {"French": "Bêta", "Hangul": ["b"], "McCune–Reischauer": None}
    page_rows = make_page_rows(
        film_page(1, year=1990, **titles), film_page(2, french="other key")
    )
    fold_alt_titles(
        spark, write_tables(tmp_path, wiki_records=page_rows), str(tmp_path / "out")
    )
    output_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/folded_pages"))
    )
    assert [json.loads(page) for _, page, _ in output_rows] == [
        film_page(1, year=1990, alt_titles=titles),
        film_page(2, french="other key"),
    ]


@pytest.fixture
def ten_pages(tmp_path):
    first_page = film_page(
        1, Twice="a", Once="b", Never=None, French="Un", Budget="$1 million"
    )
    other_pages = [film_page(number) for number in range(3, 11)]
    return write_tables(
        tmp_path,
        wiki_records=make_page_rows(first_page, film_page(2, Twice=[]), *other_pages),
    )


def test_column_with_exactly_90_percent_nulls_is_pruned(spark, ten_pages):
    report_df = prune_sparse_columns(spark, ten_pages, f"{ten_pages}/out")
    actual = {
        name: (null_count, is_kept)
        for name, _, null_count, is_kept in report_df.collect()
    }
    expected = {"Twice": (8, True), "Once": (9, False), "Never": (10, False)}
    assert expected.items() <= actual.items()
    output_df = spark.read.parquet(f"{ten_pages}/out/pruned_pages")
    assert output_df.columns == [
        "ord",
        "imdb_id",
        "director",
        "twice",
        "imdb_link",
        "url",
    ]
    assert output_df.count() == 10


def test_clean_wiki_films_keeps_alt_titles_and_dense_columns(spark, ten_pages):
    clean_wiki_films(spark, ten_pages, f"{ten_pages}/out")
    output_df = spark.read.parquet(f"{ten_pages}/out/film_pages")
    assert output_df.columns == ["ord", *pages.PAGE_COLUMNS, "alt_titles", "twice"]
    first_row = output_df.filter("ord = 0").first()
    assert (first_row.alt_titles, first_row.twice, first_row.budget) == (
        {"French": ["Un"]},
        ["a"],
        1e6,
    )


def test_colliding_keys_get_unique_column_names():
    name_mapping = normalize_column_names(
        ["Title", "title", "title 2", "Prod. `code`", "ORD", "", "片"], ["ord"]
    )
    expected = ["title", "title_2", "title_2_2", "prod_code", "ord_2", "key", "key_2"]
    assert list(name_mapping.values()) == expected


def test_tabulate_writes_one_row_per_record_and_column_mapping(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, wiki_records=make_page_rows({"A.b": 1}, {"a b": ["x"]}, None)
    )
    tabulate_wiki_records(spark, data_dir, f"{data_dir}/out")
    wide_df = spark.read.parquet(f"{data_dir}/out/wide_pages")
    mapping_df = spark.read.parquet(f"{data_dir}/out/wide_pages_columns")
    assert collect_sorted_rows(wide_df) == [
        (0, ["1"], None),
        (1, None, ["x"]),
        (2, None, None),
    ]
    assert collect_sorted_rows(mapping_df) == list(
        zip(["A.b", "a b"], wide_df.columns[1:])
    )


def test_tabulate_raises_when_keys_exceed_pivot_limit(spark, configure, ten_pages):
    configure({"spark.sql.pivotMaxValues": "3"})
    with pytest.raises(ValidationError, match="pivotMaxValues"):
        tabulate_wiki_records(spark, ten_pages)


def test_slice_is_truncated_at_end_of_table(spark, ten_pages):
    preview_df = peek_wiki_records(spark, ten_pages, count=2, slice_start=9)
    positions_df = preview_df.select("section", "position")
    assert collect_sorted_rows(positions_df) == [
        ("head", 0),
        ("head", 1),
        ("slice", 9),
        ("tail", 8),
        ("tail", 9),
    ]


def test_suggests_aliases_for_similar_keys_that_do_not_cooccur(spark):
    canonical_record = {
        "Country": "Norland",
        "Release date": "May 12, 1990",
        "Box office": "$1 million",
    }
    records_df = create_records_df(
        spark,
        canonical_record,
        {**canonical_record, "Box Office": "Someone", "Filmed in": "Norland"},
        {
            "Release dates": ["May 30, 2024"],
            "Pays": "Norland",
            "Streaming service": "Flix",
        },
    )
    suggestions_df = suggest_canonical_keys(
        records_df.withColumn("is_new", F.col("ord") == 2), min_score=0.4
    )
    assert collect_sorted_rows(
        suggestions_df.select("key_name", "canonical_key", "is_new")
    ) == [
        ("Pays", "Country", True),
        ("Release dates", "Release date", True),
    ]


def test_suggests_aliases_for_new_keys_in_incoming_batches(spark, data_root):
    suggestions_df = suggest_key_aliases(spark, str(data_root / "sf0.01")).filter(
        "is_new"
    )
    assert collect_sorted_rows(suggestions_df.select("key_name", "canonical_key")) == [
        ("Countries", "Country"),
        ("Release dates", "Release date"),
    ]
