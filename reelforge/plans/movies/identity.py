"""Entity resolution for pages and metadata rows that cannot be matched on IMDb ID alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog.metadata import films, cast_metadata
from reelforge.catalog.pages import filter_film_pages, verdict, with_page_columns
from reelforge.functions.identifiers import is_title_id
from reelforge.functions.text import title_key
from reelforge.operators.components import group_by_shared_keys
from reelforge.operators.dedup import deduplicate_keep_first
from reelforge.operators.joins import join_spread
from reelforge.operators.near_match import (
    explode_index_keys,
    filter_match_candidates,
    explode_probe_keys,
)
from reelforge.sinks.scratch import stage
from reelforge.sources.page_files import read_scraped_pages
from reelforge.sources.tables import FILM_METADATA


def match_unlinked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match film pages without a valid IMDb ID to the metadata by title and year.

    Titles may differ by one edit and years by one. The best match has the lowest edit distance,
    with ties broken by the smallest `year_gap`, then the lowest ID.
    """
    pages = with_page_columns(
        read_scraped_pages(spark, data_dir), ["imdb_id", "title", "release_date"]
    )
    is_unlinked = (verdict() == "no_link") | (
        (verdict() == "film") & F.col("imdb_id").isNull()
    )
    unlinked_pages = stage(
        _build_title_year_keys(pages.filter(is_unlinked), "ord"), "unlinked-pages"
    )
    metadata = films(FILM_METADATA.read(spark, data_dir), "title", "release_date")
    metadata_keys = _build_title_year_keys(metadata, "id")

    # Keep one probe per (title, year) and one film per join key to avoid fan-out on repeated titles.
    probe_titles = stage(
        unlinked_pages.groupBy("title", "year").agg(F.min("ord").alias("probe")),
        "titles",
    )
    index = (
        explode_index_keys(
            filter_match_candidates(metadata_keys, probe_titles, "title"), "title"
        )
        .groupBy("edit_key", "year")
        .agg(F.min("id").alias("id"))
    )
    probes = explode_probe_keys(
        probe_titles.withColumnRenamed("year", "page_year"), "title"
    ).selectExpr("*", "explode(sequence(page_year - 1, page_year + 1)) AS year")
    candidates = probes.join(index.hint("merge"), ["edit_key", "year"]).selectExpr(
        "probe", "id", "edits", "bigint(abs(year - page_year)) AS year_gap"
    )
    best_matches = deduplicate_keep_first(
        candidates, ["probe"], ["edits", "year_gap", "id"]
    ).join(probe_titles, "probe")
    matched_pages = join_spread(
        unlinked_pages, best_matches, ["title", "year"], spread_by=["ord"]
    )
    return matched_pages.select("ord", "id", "edits", "year_gap")


def _build_title_year_keys(df: DataFrame, id_column: str) -> DataFrame:
    title = title_key(F.col("title"))
    year = F.year("release_date")
    match_keys = df.select(id_column, title.alias("title"), year.alias("year"))
    return match_keys.filter((F.col("title") != "") & F.col("year").isNotNull())


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster film pages and metadata rows into connected components by shared IDs and URLs.

    Each cluster is identified by its minimum (`source`, `ord`), so metadata sorts before pages.
    """
    pages = with_page_columns(
        filter_film_pages(read_scraped_pages(spark, data_dir)), ["imdb_id", "url"]
    )
    metadata = cast_metadata(FILM_METADATA.read(spark, data_dir)).withColumn(
        "imdb_id", F.when(is_title_id(F.col("imdb_id")), F.col("imdb_id"))
    )
    members = pages.selectExpr(
        "'page' AS source", "ord", "imdb_id", "url AS own_id"
    ).union(metadata.selectExpr("'metadata'", "ord", "imdb_id", "string(id)"))
    # Rows with neither a URL nor a film ID get a unique surrogate key.
    source_key = F.expr("concat(source, coalesce(':' || own_id, '#' || string(ord)))")
    keyed_members = members.select(
        "source", "ord", "imdb_id", source_key.alias("own_key")
    )
    clustered_members = stage(
        group_by_shared_keys(keyed_members, "imdb_id", "own_key", ["ord"]), "clustered"
    )
    clusters = clustered_members.groupBy("component").agg(
        F.min(F.struct("source", "ord")).alias("least"),
        F.count("*").alias("cluster_size"),
    )
    return join_spread(
        clustered_members, clusters, ["component"], spread_by=["ord"]
    ).selectExpr(
        "source",
        "ord",
        "least.source AS cluster_source",
        "least.ord AS cluster_ord",
        "cluster_size",
    )
