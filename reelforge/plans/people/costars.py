"""Co-star graph metrics. Two actors share an edge if they star in the same film."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog.credits import extract_credits
from reelforge.operators.network import compute_hop_distances, compute_page_rank
from reelforge.sinks.scratch import stage
from reelforge.sources.page_files import read_scraped_pages


def costar_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Compute each actor's PageRank centrality over distinct `costars`. Scores sum to 1."""
    return compute_page_rank(
        _stage_cast_memberships(spark, data_dir), damping, steps
    ).toDF("person", "costars", "score")


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's `hops` from the actor with the most films, or null if unreachable."""
    memberships = _stage_cast_memberships(spark, data_dir)
    film_counts = memberships.groupBy("member").count()
    source_actor = film_counts.orderBy(F.desc("count"), "member").limit(1)
    distances = compute_hop_distances(memberships, source_actor)
    centre = distances.filter(F.col("hops") == 0).select("member").scalar()
    return film_counts.join(distances, "member", "left").select(
        F.col("member").alias("person"), centre.alias("centre"), "hops"
    )


def _stage_cast_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    starring = extract_credits(read_scraped_pages(spark, data_dir), ["starring"])
    return stage(starring.selectExpr("person AS member", "imdb_id AS `group`"), "casts")
