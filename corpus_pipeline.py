"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Rows with a null `doc_id` are dropped, documents are
deduplicated by `doc_id`, null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.columns import quoted
from reelforge.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    in_fold,
    deduplicate_by_key,
    read_labels,
)
from reelforge.llm.decontamination import find_leaks
from reelforge.llm.packing import pack_by_retrieval
from reelforge.llm.quality import score_quality
from reelforge.llm.simhash import near_duplicate_classes
from reelforge.llm.substring_dedup import remove_repeated_words
from reelforge.llm.tasks import store
from reelforge.llm.tokens import get_tokenizer_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Fold 0 is held out for evaluation."""
    labels = read_labels(spark, sf_dir, "quality").filter(~in_fold(0))
    scored = score_quality(docs, labels, threshold=0.3)
    return _exclude_documents(docs, scored.filter(F.col("predicted") == 0))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate cluster."""
    clusters = near_duplicate_classes(docs, shingle_words=4, max_distance=4)
    return _exclude_documents(
        docs, clusters.filter(F.col("doc_id") != F.col("component_id"))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans that occurred earlier, and drop any documents this leaves empty.

    Documents with no removed spans are unchanged. `n_chars` is recomputed for the rest.
    """
    cleaned = remove_repeated_words(docs, window=20).filter(F.col("n_removed") > 0)
    is_emptied = (F.col("n_removed") == F.col("n_words")).alias("emptied")
    updates = store(cleaned.select("doc_id", "text", is_emptied), "shortened-texts")
    docs = deduplicate_by_key(docs)
    columns = {name: docs[quoted(name)] for name in docs.columns}
    for name, value in (
        ("text", updates["text"]),
        ("n_chars", F.length(updates["text"])),
    ):
        if name in columns:
            columns[name] = F.coalesce(value, columns[name]).alias(name)
    joined = docs.join(updates, docs["doc_id"] == updates["doc_id"], "left")
    return joined.filter(~updates["emptied"].eqNullSafe(True)).select(*columns.values())


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _exclude_documents(docs, find_leaks(docs, BENCHMARK.read(spark, sf_dir)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 2,048-token sequences and return the segments with token ids."""
    return pack_by_retrieval(
        docs, get_tokenizer_path("word_bpe_49k.json"), end_id=1, window=2048
    )


PIPELINE_STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each output for the next stage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate `docs` and anti-join with `excluded` on `doc_id`.

    The ids are materialised first so Spark can tell whether they are small enough to broadcast.
    """
    docs = deduplicate_by_key(docs)
    excluded_ids = store(excluded.select("doc_id"), "dropped-ids")
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
