"""Cast, validate and flatten the metadata export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog import metadata
from reelforge.errors import ValidationError
from reelforge.sinks.reports import report_conversions
from reelforge.sinks.targets import folder_target
from reelforge.sources.tables import FILM_METADATA


def clean_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop adult and corrupt rows, then cast the boolean, numeric and date columns.

    Values that fail to convert become null, and the failures are logged per column.
    """
    raw_df = FILM_METADATA.read(spark, data_dir)
    report_conversions(metadata.build_conversion_report(raw_df))
    return metadata.cast_metadata(raw_df)


def conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, failed and converted counts and the first failure for each cast column."""
    return metadata.build_conversion_report(FILM_METADATA.read(spark, data_dir))


def strict_metadata_gate(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    fail_on_held: bool = False,
) -> DataFrame:
    """Quarantine rows whose budget, ID, popularity or release date fails strict validation.

    Invalid rows are written to `held_metadata` with their raw values and returned in summary form.
    Valid rows are cast and written to `accepted_metadata`. With `fail_on_held`, any invalid row
    raises `ValidationError` after the quarantine table is written and before any valid rows are.
    """
    sink = folder_target(spark, target)
    flagged = metadata.with_failed_columns(FILM_METADATA.read(spark, data_dir))
    has_failed = F.size("failed_columns") > 0
    invalid_df = sink.replace("held_metadata", flagged.filter(has_failed))
    if fail_on_held and (count := invalid_df.count()):
        raise ValidationError(
            f"{count} rows are held back in {sink.table_path('held_metadata')}"
        )
    valid_df = flagged.filter(~has_failed).drop("failed_columns")
    sink.replace("accepted_metadata", metadata.cast_metadata(valid_df))
    return invalid_df.selectExpr("ord", "id AS raw_id", "failed_columns")


def unpack_metadata_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each film's genres, languages, companies, countries and collection into one table."""
    raw_df = FILM_METADATA.read(spark, data_dir)
    return metadata.explode_list_fields(metadata.films(raw_df, *metadata.LIST_FIELDS))
