"""Incremental refresh of the film catalogue from metadata deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog.metadata import deduplicate_metadata, cast_metadata
from reelforge.operators.dedup import keep_last
from reelforge.operators.history import build_scd2_history
from reelforge.plans.refresh.upserts import upsert_latest
from reelforge.sinks.targets import folder_target
from reelforge.sources.metadata_files import delivered_metadata
from reelforge.sources.tables import EXPORT_ORDER, FILM_METADATA

TRACKED_COLUMNS = ("budget", "revenue", "runtime", "release_date")


def read_initial_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the initial catalogue snapshot, keeping the first typed row per film id."""
    return deduplicate_metadata(cast_metadata(FILM_METADATA.read(spark, data_dir)))


def read_delivered_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed delivery rows with a non-null film id, including the `EXPORT_ORDER` columns."""
    return cast_metadata(delivered_metadata(spark, data_dir)).filter(
        F.col("id").isNotNull()
    )


def upsert_metadata(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert deliveries into `film_catalogue`, keeping the full row from each film's latest export.

    A late-arriving older export never overwrites a newer one, and no rows are deleted.
    """
    catalogue = upsert_latest(
        folder_target(spark, target).table_path("film_catalogue"),
        starting=read_initial_films(spark, data_dir),
        delivered=read_delivered_films(spark, data_dir),
        keys=["id"],
        order=EXPORT_ORDER,
    )
    value_cols = [*TRACKED_COLUMNS, "popularity", "vote_average", "vote_count"]
    return catalogue.select(
        "id", "imdb_id", "title", *value_cols, "exported_at", "action"
    )


def metadata_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write `film_history`, an SCD Type 2 table of budget, revenue, runtime and release date.

    Versions are ordered by export time, regardless of arrival order. `valid_from` is null for a
    film's initial version, and `valid_to` is null for its current version.
    """
    initial = read_initial_films(spark, data_dir)
    delivered = read_delivered_films(spark, data_dir)
    snapshots = initial.unionByName(delivered, allowMissingColumns=True)
    deduplicated = keep_last(snapshots, ["id", "exported_at"], EXPORT_ORDER)
    history = build_scd2_history(deduplicated, "id", "exported_at", TRACKED_COLUMNS)
    return folder_target(spark, target).replace("film_history", history)
