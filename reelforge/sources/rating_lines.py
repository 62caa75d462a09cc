"""Parse ratings CSV lines and validate them against the declared schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.errors import SourceError
from reelforge.functions.columns import with_pushdown_barrier
from reelforge.functions.csv_text import split_cells
from reelforge.operators.joins import join_spread
from reelforge.sinks.scratch import stage
from reelforge.sources import text_files
from reelforge.sources.tables import RATING_LINES

HEADER = "userId,movieId,rating,timestamp"

# CSV fields in order, as (column name, data type, validation regex).
FIELDS = (
    ("user_id", "bigint", r"\d{1,18}"),
    ("movie_id", "bigint", r"\d{1,18}"),
    ("rating", "double", r"-?\d++(?:\.\d++)?"),
    ("rated_epoch", "bigint", r"\d{1,10}"),
)
RATING_COLUMNS = tuple(name for name, _, _ in FIELDS)

# Any field may be empty or wrapped in double quotes.
_VALID_LINE_PATTERN = ",".join(
    f'(?:{pattern}|"(?:{pattern})?")?' for _, _, pattern in FIELDS
)


def parse_rating_lines(lines_df: DataFrame, column: str = "raw_line") -> DataFrame:
    """Add a `status` for each line in `column`, and typed fields where the status is 'ok'.

    Other statuses are 'blank', 'header' and 'malformed'. A trailing carriage return is allowed.
    """
    line = F.col(column)
    status = (
        F.when(line.rlike(rf"\A{_VALID_LINE_PATTERN}\r?\z"), "ok")
        .when(line.isNull() | line.isin("", "\r"), "blank")
        .when(line.isin(HEADER, f"{HEADER}\r"), "header")
        .otherwise("malformed")
    )
    cells = F.when(F.col("status") == "ok", _cells(line))
    fields = {
        name: cells[index].try_cast(dtype)
        for index, (name, dtype, _) in enumerate(FIELDS)
    }
    return with_pushdown_barrier(lines_df, "status", status).withColumns(fields)


def _cells(line: Column) -> Column:
    return F.split(F.regexp_replace(line, '["\r]', ""), ",")


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed fields."""
    return parsed_df.filter(F.col("status") == "ok").drop("status", "raw_line")


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their raw text, for quarantine."""
    return parsed_df.filter(F.col("status") == "malformed").drop(
        "status", *RATING_COLUMNS
    )


def parse_headed_lines(lines_df: DataFrame) -> DataFrame:
    """Apply `parse_rating_lines`, resolving columns by name from each file's header.

    Extra columns are ignored. A file with a missing or incomplete header is parsed by position.
    """
    expected_header = F.lit(HEADER.split(","))
    cells = split_cells(_strip_carriage_return())
    lines_df = lines_df.withColumn("file_path", F.col("ord.file_path"))
    custom_headers_df = _find_header_lines(lines_df).filter(
        _has_all_header_fields() & (cells != expected_header)
    )
    custom_headers_df = stage(
        custom_headers_df.select("file_path", cells.alias("header")), "rating-headers"
    )
    if custom_headers_df.isEmpty():
        return parse_rating_lines(lines_df.drop("file_path"))

    joined_df = join_spread(
        lines_df, custom_headers_df, ["file_path"], spread_by=["ord"], how="left"
    )
    split_df = with_pushdown_barrier(
        joined_df, "cells", F.when(F.isnotnull("header"), cells)
    )
    positions = F.transform(
        expected_header, lambda name: F.array_position("header", name).cast("int")
    )
    fields = F.array_join(
        F.transform(positions, lambda pos: F.get("cells", pos - 1)), ","
    )
    reordered_line = (
        F.when(F.isnull("header") | F.col("raw_line").isin("", "\r"), F.col("raw_line"))
        .when(F.size("cells") == F.size("header"), fields)
        .otherwise("wrong number of fields")
    )
    parsed_df = parse_rating_lines(
        with_pushdown_barrier(split_df, "arranged", reordered_line), "arranged"
    )
    return parsed_df.drop("file_path", "header", "cells", "arranged")


def read_rating_folder(spark: SparkSession, path: str) -> text_files.ScreenedFiles:
    """Read CSV files in splits, one record per line, resolving columns from each file's `header`.

    Empty files and files with an incomplete header are rejected. Empty lines and repeated headers
    are skipped. Numbers are not range-checked, and non-numeric values become null. Records with a
    non-numeric value or the wrong field count keep their raw text in `damaged_line`.
    """
    lines_df = text_files.read_lines(spark, path)
    lines_df = lines_df.select(
        "ord", "ord.file_path", _strip_carriage_return().alias("raw_line")
    )
    lines_df = lines_df.filter(F.col("raw_line") != "")
    expected_header = F.lit(HEADER.split(","))
    header = split_cells(F.col("raw_line"))
    missing_fields = F.array_join(F.array_except(expected_header, header), ", ")
    rejection = F.when(header.isNull(), "header names neither userId nor movieId").when(
        missing_fields != "", F.concat(F.lit("header lacks "), missing_fields)
    )
    validated_df = _find_header_lines(lines_df).select(
        "file_path",
        F.lit(0).alias("place"),
        F.col("raw_line").alias("header_line"),
        header.alias("header"),
        F.transform(
            expected_header, lambda name: F.array_position(header, name).cast("int")
        ).alias("places"),
        rejection.alias("rejection"),
    )
    headers_df, rejected_df = text_files.screen_files(
        validated_df, text_files.list_files(lines_df)
    )

    records_df = join_spread(lines_df, headers_df, ["file_path"], spread_by=["ord"])
    records_df = records_df.filter(F.col("raw_line") != F.col("header_line"))
    records_df = with_pushdown_barrier(
        records_df, "cells", split_cells(F.col("raw_line"))
    )
    fields = []
    is_malformed = F.size("cells") != F.size("header")
    for index, (name, dtype, _) in enumerate(FIELDS):
        cell = F.get("cells", F.col("places")[index] - 1)
        fields.append(cell.try_cast(dtype).alias(name))
        is_malformed |= (cell != "") & cell.try_cast(dtype).isNull()
    malformed_line = F.when(is_malformed, F.col("raw_line")).alias("damaged_line")
    typed_df = records_df.select(
        "file_no", "file_path", "header", *fields, malformed_line
    )
    return text_files.ScreenedFiles(typed_df, rejected_df)


def _strip_carriage_return() -> Column:
    return F.rtrim("raw_line", F.lit("\r"))


def _find_header_lines(lines_df: DataFrame) -> DataFrame:
    """Return the first `raw_line` per `file_path`, or null if it has neither userId nor movieId.

    Lines with neither name collapse into one hash aggregate group, which avoids sorting them.
    """
    line = F.col("raw_line")
    header_candidate = F.when(
        line.contains("userId") | line.contains("movieId"), line
    ).alias("raw_line")
    first_split_groups = lines_df.filter("ord.file_block_start = 0").groupBy(
        "file_path", header_candidate
    )
    candidates_df = first_split_groups.agg(F.min("ord.sequence").alias("sequence"))
    return candidates_df.groupBy("file_path").agg(
        F.min_by("raw_line", "sequence").alias("raw_line")
    )


def validate_headers(parsed_df: DataFrame) -> None:
    """Raise `SourceError` if a file has a second header with a different column order.

    Lines after such a header would otherwise be silently misparsed instead of rejected.
    """
    if (
        header_row := get_malformed_lines(parsed_df)
        .filter(_has_all_header_fields())
        .first()
    ):
        raise SourceError(
            f"A ratings file changes to the header {header_row.raw_line!r} part-way"
        )


def _has_all_header_fields() -> Column:
    return (
        F.size(F.array_except(F.lit(HEADER.split(",")), _cells(F.col("raw_line")))) == 0
    )


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the ratings feed, deduplicating redelivered lines."""
    return parse_rating_lines(RATING_LINES.read(spark, data_dir).distinct())
