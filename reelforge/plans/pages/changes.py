"""Detect page changes and schema drift between the full scrape and later deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog.pages import get_latest_pages, with_url
from reelforge.functions.json_values import as_items
from reelforge.operators.dedup import deduplicate_keep_first
from reelforge.operators.records import count_keys
from reelforge.sinks.scratch import stage
from reelforge.sources.page_files import read_delivered_pages, read_scraped_pages

# A key is 'shifted' if its relative frequency rises or falls by more than this factor.
DRIFT_FACTOR = 2


def wiki_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that were added, removed or changed between a page and its latest re-scrape."""
    old_pages = deduplicate_keep_first(
        with_url(read_scraped_pages(spark, data_dir)), ["url"], ["ord"]
    )
    new_pages = get_latest_pages(read_delivered_pages(spark, data_dir))
    versions = old_pages.selectExpr("url", "record AS old").join(
        new_pages.selectExpr("url", "record AS new"), "url"
    )
    value_pairs = F.map_zip_with(
        "old",
        "new",
        lambda _, before, after: F.struct(
            as_items(before).alias("old_items"), as_items(after).alias("new_items")
        ),
    )
    old_items = F.col("old_items")
    new_items = F.col("new_items")
    change_type = F.when(old_items.isNull(), "added").when(
        new_items.isNull(), "removed"
    )
    return (
        versions.select("url", F.explode(value_pairs).alias("key_name", "both"))
        .select("url", "key_name", "both.*")
        .filter(~old_items.eqNullSafe(new_items))
        .withColumn("change_kind", change_type.otherwise("changed"))
        .select("url", "key_name", "change_kind", "old_items", "new_items")
    )


def wiki_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag keys that are new, missing or have drifted in frequency in the delivered pages."""
    old_pages = read_scraped_pages(spark, data_dir).selectExpr(
        "record", "'old' AS side"
    )
    new_pages = read_delivered_pages(spark, data_dir).selectExpr(
        "record", "'new' AS side"
    )
    counts_by_side = count_keys(
        old_pages.union(new_pages).filter(F.col("record").isNotNull()), "side"
    )
    counts = stage(
        counts_by_side.groupBy("key_name").agg(
            F.expr("sum(IF(side = 'old', records, 0)) AS old_records"),
            F.expr("sum(IF(side = 'new', records, 0)) AS new_records"),
        ),
        "key-counts",
    )
    totals = counts.filter(F.col("key_name").isNull())
    share_columns = {
        f"{side}_share": F.try_divide(
            f"{side}_records", totals.select(f"{side}_records").scalar()
        )
        for side in ("old", "new")
    }
    status = (
        F.when(F.col("old_records") == 0, "new")
        .when(F.col("new_records") == 0, "gone")
        .when(
            F.greatest(*share_columns) > DRIFT_FACTOR * F.least(*share_columns),
            "shifted",
        )
        .otherwise("steady")
    )
    key_counts = counts.filter(F.col("key_name").isNotNull())
    return key_counts.withColumns(share_columns).withColumn("status", status)
