"""Queries that run each operator on a full table in a data directory, hashing large outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.corpus import BENCHMARK, DOCUMENTS, EMBEDDINGS, in_fold, read_labels
from reelforge.llm.decontamination import flag_contaminated
from reelforge.llm.language_model import score_texts
from reelforge.llm.neighbours import PermutationIndex
from reelforge.llm.packing import pack_by_retrieval
from reelforge.llm.quality import score_quality
from reelforge.llm.simhash import near_duplicate_classes
from reelforge.llm.substring_dedup import remove_repeated_words
from reelforge.llm.suffix_dedup import remove_repeated_bytes
from reelforge.llm.token_files import read_token_files, write_token_files
from reelforge.llm.tokens import get_tokenizer_path
from reelforge.llm.toxicity import score_toxicity
from reelforge.sinks.scratch import new_scratch_path


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and return per-document removal statistics."""
    return remove_repeated_bytes(
        DOCUMENTS.read(spark, data_dir), min_length=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold a benchmark item, as it is or with other numbers, names and units."""
    return flag_contaminated(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all token ids to the `target` directory and read them back for verification."""
    target = target or new_scratch_path(spark, "token-files")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    write_token_files(DOCUMENTS.read(spark, data_dir), target, tokenizer_path, end_id=0)
    tokens_df = read_token_files(spark, target)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word sequences and return per-document removal statistics."""
    deduped_df = remove_repeated_words(
        DOCUMENTS.read(spark, data_dir), window=20, keep_layout=False
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on the labels outside fold 0."""
    labels_df = read_labels(spark, data_dir, "quality").filter(~in_fold(0))
    scored_df = score_quality(DOCUMENTS.read(spark, data_dir), labels_df, threshold=0.3)
    return scored_df.select(
        "doc_id", in_fold(0).alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of 4-word shingles, with a maximum Hamming distance of 4."""
    docs = DOCUMENTS.read(spark, data_dir)
    clusters_df = near_duplicate_classes(docs, shingle_words=4, max_distance=4)
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 inner products for each vector whose id is divisible by 20."""
    vectors_df = EMBEDDINGS.read(spark, data_dir)
    return PermutationIndex.build(vectors_df).search(
        vectors_df.filter(F.col("vec_id") % 20 == 0), k=20
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained with fold 1 held out."""
    scored_df = score_texts(DOCUMENTS.read(spark, data_dir), learn_from=~in_fold(1))
    return scored_df.select(
        "doc_id", in_fold(1).alias("held_out"), *scored_df.columns[1:]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity, with the contributing examples from outside fold 0 as evidence."""
    labels_df = read_labels(spark, data_dir, "toxic").filter(~in_fold(0))
    scored_df = score_toxicity(DOCUMENTS.read(spark, data_dir), labels_df)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    evidence = F.to_json("evidence").alias("evidence")
    return scored_df.select(
        "doc_id", in_fold(0).alias("held_out"), "score", predicted, evidence
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into 2,048-token sequences and return each chunk's position."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    chunks_df = pack_by_retrieval(
        DOCUMENTS.read(spark, data_dir), tokenizer_path, end_id=1, window=2048
    )
    return chunks_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
