"""Readers for scraped pages stored as JSON arrays of objects or as JSON Lines."""

import codecs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.columns import with_pushdown_barrier
from reelforge.functions.json_values import allow_duplicate_keys, parse_object_array
from reelforge.operators.records import parse_records
from reelforge.sources import text_files
from reelforge.sources.file_order import join_lines, sum_earlier
from reelforge.sources.tables import WIKI_FILES, WIKI_RECORDS, repartition_for_parsing

_NOT_ARRAY_REASON = "not a JSON array"
_MALFORMED_REASON = "cut, malformed or not all objects"


def parse_page_files(files_df: DataFrame) -> DataFrame:
    """Replace `file_text` with parsed `records`, or a `rejection` reason for invalid files."""
    allow_duplicate_keys(files_df.sparkSession)
    text = F.col("file_text")
    rejection = (
        F.when(F.col("records").isNotNull(), None)
        .when(text.isNull() | ~text.rlike(r"\S"), text_files.EMPTY_FILE)
        .when(~text.rlike(r"\A\s*+\["), _NOT_ARRAY_REASON)
        .otherwise(_MALFORMED_REASON)
    )
    parsed_df = with_pushdown_barrier(files_df, "records", parse_object_array(text))
    return parsed_df.withColumn("rejection", rejection).drop("file_text")


def explode_page_records(parsed_files_df: DataFrame) -> DataFrame:
    """Explode accepted files into one row per `record`, with its 0-based `position` in the file."""
    exploded_df = parsed_files_df.select(
        "*", F.posexplode("records").alias("position", "record")
    )
    position = F.col("position").cast("bigint")
    pages_df = exploded_df.withColumn("position", position).drop("records", "rejection")
    return repartition_for_parsing(pages_df, "file_no", "position")


def read_page_folder(spark: SparkSession, path: str) -> text_files.ScreenedFiles:
    """Read JSON arrays of any size or formatting into rows of `record` and 0-based `position`.

    Files are split on every closing brace, and fragments of the same object are rejoined. This
    yields one segment per object, with its leading bracket or comma, plus one for the array's end.
    """
    fragments_df, listing = text_files.read_by_file(spark, path, separator="}")
    segments_df = join_lines(_with_object_starts(fragments_df), "}")
    text = F.col("text")
    is_first = F.col("place") == 0
    is_last = F.col("is_last")
    whitespace = r"[ \t\r\n]*+"
    prefix = F.regexp_extract(text, rf"\A{whitespace}[\[,]?", 0)
    body = F.substring(text, F.length(prefix) + 1, F.length(text))
    segments_df = segments_df.withColumn(
        "page_json", F.when(~is_last, F.concat(body, F.lit("}")))
    )

    # The reader drops a trailing brace or byte-order mark, so detect them from the file size.
    segments_df = sum_earlier(segments_df, "bytes_before", F.octet_length(text) + 1)
    bytes_read = F.col("bytes_before") + F.octet_length(text)
    bom_size = len(codecs.BOM_UTF8)
    has_extra_bytes = (F.col("file_size") - bytes_read).isin(1, bom_size, bom_size + 1)
    is_array_end = body.rlike(rf"\A{whitespace}\]{whitespace}\z") & (
        is_first | ~prefix.rlike(r"\S")
    )
    is_object = F.col("record").isNotNull() & (is_first | prefix.endswith(","))
    rejection = (
        F.when(is_first & is_last & ~text.rlike(r"\S"), text_files.EMPTY_FILE)
        .when(is_first & ~prefix.endswith("["), _NOT_ARRAY_REASON)
        .when(
            ~F.when(is_last, is_array_end & ~has_extra_bytes).otherwise(is_object),
            _MALFORMED_REASON,
        )
    )
    parsed_df = parse_records(segments_df, "page_json")
    validated_df = parsed_df.select(
        "file_path", "place", "record", rejection.alias("rejection")
    )
    accepted_df, rejected_df = text_files.screen_files(validated_df, listing)
    pages_df = accepted_df.filter(F.col("record").isNotNull()).withColumnRenamed(
        "place", "position"
    )
    return text_files.ScreenedFiles(
        repartition_for_parsing(pages_df, "file_no", "position"), rejected_df
    )


def _with_object_starts(df: DataFrame) -> DataFrame:
    """Add an `opens` flag for fragments that start a segment (all earlier objects are closed)."""
    structural_chars = F.regexp_replace("raw_line", r'(?s)\\.?|[^"{\\]++', "")
    quote_count = F.length(F.replace("marks", F.lit("{")))
    df = df.withColumn("marks", structural_chars).withColumn("quotes", quote_count)
    df = sum_earlier(df, "quotes_before", F.col("quotes"))
    df = df.withColumn("in_string", F.col("quotes_before") % 2)
    prefixed_chars = F.concat(
        F.repeat(F.lit('"'), F.col("in_string").cast("int")), "marks"
    )
    open_count = F.length(F.regexp_replace(prefixed_chars, r'"\{*+"?', ""))
    close_count = 1 - (F.col("in_string") + F.col("quotes")) % 2
    return sum_earlier(df, "depth", open_count - close_count).withColumn(
        "opens", F.col("depth") <= 0
    )


def read_page_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `ord` and `page_json` from JSON Lines files, which are splittable, unlike arrays."""
    lines_df = text_files.read_lines(spark, path).toDF("ord", "page_json")
    return lines_df.filter(F.col("page_json").rlike(r"\S"))


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Replace `page_json` with the parsed `record`."""
    return parse_records(repartition_for_parsing(pages_df, "ord"), "page_json")


def read_scraped_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full scrape as `ord` and `record`, which is null for malformed pages."""
    return parse_pages(WIKI_RECORDS.read(spark, data_dir))


def read_delivered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pages from accepted deliveries as `file_no`, `exported_at`, `position` and `record`."""
    return explode_page_records(parse_page_files(WIKI_FILES.read(spark, data_dir)))
