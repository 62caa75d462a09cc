"""Corpus source tables and helpers for cleaning and deduplicating documents and labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.columns import quoted
from reelforge.operators.ordering import get_top_k_rows
from reelforge.session import estimate_size_bytes, is_single_scan
from reelforge.sources.tables import SourceTable, repartition_for_parsing

DOCUMENTS = SourceTable(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = SourceTable(
    "labels", {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"}
)
BENCHMARK = SourceTable("benchmark", {"item_id": "bigint", "text": "string"})
EMBEDDINGS = SourceTable(
    "embeddings", {"vec_id": "bigint", "embedding": "array<double>"}
)

N_FOLDS = 5


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop null keys and keep the row with the greatest `order_by` value for each `key`.

    Ties are broken by the remaining columns. Key uniqueness is checked first to avoid shuffling
    full rows when there are no duplicates.
    """
    keyed_df = df.filter(F.col(key).isNotNull())
    n_rows, n_keys = keyed_df.agg(F.count("*"), F.count_distinct(key)).first()
    if n_rows == n_keys:
        return keyed_df
    row = F.struct(*map(quoted, df.columns))
    max_row = F.max_by(row, F.struct(order_by, F.to_json(row)))
    return keyed_df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document with a non-null `doc_id` and `text`."""
    text = F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))
    texts_df = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))
    return repartition_for_parsing(deduplicate_by_key(texts_df), "doc_id")


def estimate_corpus_bytes(docs: DataFrame) -> int:
    """Estimate the corpus size in bytes from file sizes, falling back to scanning the text."""
    if is_single_scan(docs):
        return estimate_size_bytes(docs)
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_fold(fold: int) -> Column:
    """Return a predicate for one of five folds, assigned by the CRC-32 of `doc_id` as a string."""
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == fold


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read `doc_id` and the given column, aliased as `label`, from the labels table."""
    return LABELS.read(spark, data_dir).select("doc_id", F.col(column).alias("label"))


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping other values and conflicting labels."""
    valid_df = labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    mean_labels_df = valid_df.groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id")
    ).agg(F.avg("label").alias("label"))
    return mean_labels_df.filter(F.col("label").isin(0, 1)).withColumn(
        "label", F.col("label").cast("int")
    )


def sample_by_hash(df: DataFrame, max_rows: int, *key_columns: str) -> DataFrame:
    """Deterministically sample up to `max_rows` rows by hashing the unique key in `key_columns`."""
    return get_top_k_rows(
        df.withColumn("lot", F.xxhash64(*key_columns)), "lot", max_rows
    ).drop("lot")
