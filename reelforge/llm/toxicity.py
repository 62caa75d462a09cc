"""Score toxicity by k-nearest-neighbour voting, returning the labelled neighbours as evidence.

Neighbours are ranked by exact cosine similarity of TF-IDF vectors. Over all words, topic and
language would dominate the few abusive words. The vectors therefore use only discriminative terms:
words and prefixes associated with either label in the examples. Document frequencies are computed
over the full corpus. A text with no discriminative term falls back to all terms of the examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.llm import arrays, tasks, words
from reelforge.llm.block_max import BlockMaxIndex
from reelforge.llm.corpus import get_consistent_labels, sample_by_hash, select_texts
from reelforge.llm.logistic import minimise_logistic_loss, sigmoid
from reelforge.llm.scan_index import ScanIndex
from reelforge.sources.tables import repartition_for_parsing

# Prefix lengths in bytes. A word longer than one of these also yields that prefix as a term.
STEM_BYTES = (4, 6)
_TERM_BITS = 50
_SHINGLE_WORDS = 5
_N_BAG_FILES = 12

# Weight of the vote for neither label, which dominates when neighbours are few or distant.
_ABSTENTION = 0.5
# Vectors with at least this cosine similarity are equal up to rounding error.
_DUPLICATE_COSINE_THRESHOLD = 0.9999
_EVIDENCE_TYPE = "array<struct<example_id: bigint, label: int, cosine: double>>"


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 15,
    max_examples: int = 10_000,
    min_evidence: float = 20.0,
    min_odds_ratio: float = 30.0,
) -> DataFrame:
    """Return each document's `doc_id`, `score` (probability of label 1) and neighbour `evidence`.

    `labels` (doc_id, label) marks toxic documents 1 and others 0. At most `max_examples` per label
    are sampled as examples. A term is discriminative if its G statistic with the label is at least
    `min_evidence` and its odds ratio, in either direction, is at least `min_odds_ratio`; thresholds
    of 0 and 1 select all terms. Votes are weighted by cosine similarity and calibrated on the
    examples' leave-one-out votes. A text with no discriminative term falls back to a search over
    all terms, which is calibrated separately. If such a text duplicates examples, its score is the
    mean of the calibrated probability and their labels.

    Scores depend only on the text. A text without neighbours, including a null or empty one, gets
    the same score as examples without neighbours. Null and conflicting labels are ignored; with no
    labels, all scores are 0. Rows with a null `doc_id` are dropped, and the rest are deduplicated
    by `doc_id`.
    """
    sc = docs.sparkSession.sparkContext
    texts = select_texts(docs)
    valid_labels = get_consistent_labels(labels).join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = tasks.store(valid_labels, "toxicity-labels")
    examples = _sample_examples(texts, valid_labels, max_examples)
    vocabulary = sc.broadcast(_build_vocabulary(examples, min_evidence, min_odds_ratio))
    idf = _compute_idf(texts, vocabulary)
    label_counts = _count_labels(valid_labels)

    discriminative_bags = _build_labelled_bags(
        examples.orderBy("doc_id"), vocabulary, telling_only=True
    ).toArrow()
    primary = sc.broadcast(
        Voters.by_telling_terms(discriminative_bags, idf, neighbours)
    )
    fallback = sc.broadcast(
        ExampleFiles(_distribute_bags(examples, vocabulary), idf, neighbours)
    )
    votes = primary.value.votes(*primary.value.search(discriminative_bags, own=True))
    calibrate = partial(primary.value.calibration, label_counts=label_counts)
    calibrations = (
        calibrate(votes, discriminative_bags["label"].to_numpy()),
        calibrate(
            *_compute_fallback_calibration_votes(
                examples, discriminative_bags, vocabulary, fallback
            )
        ),
    )
    score = partial(
        _score_batch,
        vocabulary=vocabulary,
        voters=(primary, fallback),
        calibrations=calibrations,
    )
    return tasks.map_batches(
        texts, score, f"doc_id long, score double, evidence {_EVIDENCE_TYPE}"
    )


@dataclass(frozen=True)
class Vocabulary:
    """The examples' `terms` in ascending order. `telling` flags the discriminative ones."""

    terms: np.ndarray
    telling: np.ndarray

    def bags(self, batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Return bags of words (term ids and counts) for discriminative terms and for all terms."""
        hashes, counts, offsets = words.count_terms(
            *_hash_terms(batch["text"]), _TERM_BITS
        )
        encoded = pa.array(hashes).dictionary_encode()
        # The lookup is faster when the terms are sorted.
        distinct = encoded.dictionary.to_numpy()
        order, term_ids = np.argsort(distinct), np.empty_like(distinct)
        term_ids[order] = arrays.find_sorted(self.terms, distinct[order])
        term_ids = term_ids[encoded.indices]

        def build_bags(indices: np.ndarray) -> pa.RecordBatch:
            bounds = np.searchsorted(indices, offsets)
            lists = (
                arrays.pack_lists(values[indices], bounds)
                for values in (term_ids, counts)
            )
            return pa.record_batch(
                [batch["doc_id"], *lists], names=["doc_id", "terms", "counts"]
            )

        known_indices = np.flatnonzero(term_ids >= 0)
        return build_bags(
            known_indices[self.telling[term_ids[known_indices]]]
        ), build_bags(known_indices)

    def holders(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's distinct in-vocabulary term ids and their document frequencies."""
        hashes, _, _ = words.count_terms(*_hash_terms(batch["text"]), _TERM_BITS)
        distinct, doc_freqs = np.unique(hashes, return_counts=True)
        term_ids = arrays.find_sorted(self.terms, distinct)
        return term_ids[term_ids >= 0], doc_freqs[term_ids >= 0]


@dataclass(frozen=True)
class Voters:
    """A k-NN classifier over the examples. `ids` and `labels` follow the row order of `index`."""

    ids: np.ndarray
    labels: np.ndarray
    index: BlockMaxIndex | ScanIndex
    idf: np.ndarray
    neighbours: int

    @classmethod
    def by_telling_terms(
        cls, examples: pa.Table, idf: np.ndarray, neighbours: int
    ) -> "Voters":
        """Index examples sorted by top-weighted term, then id, to keep block bounds tight."""
        terms, weights, offsets = compute_tfidf_vectors(examples, idf)
        top_terms = [
            terms[start + weights[start:stop].argmax()] if stop > start else -1
            for start, stop in pairwise(offsets)
        ]
        examples = examples.take(np.lexsort((examples["doc_id"].to_numpy(), top_terms)))
        ids = examples["doc_id"].to_numpy()
        labels = examples["label"].to_numpy()
        return cls(
            ids,
            labels,
            BlockMaxIndex(*compute_tfidf_vectors(examples, idf)),
            idf,
            neighbours,
        )

    def search(
        self, bags: pa.Table | pa.RecordBatch, *, own: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return neighbour rows, cosines and per-bag offsets. `own` excludes self-matches."""
        rows = [np.empty(0, np.int64)]
        cosines = [np.empty(0)]
        results = self.index.nearest_each(
            *compute_tfidf_vectors(bags, self.idf), self.neighbours + own
        )
        for doc_id, (nearest, scores) in zip(bags["doc_id"].to_numpy(), results):
            selected = np.flatnonzero((self.ids[nearest] != doc_id) | (not own))[
                : self.neighbours
            ]
            rows.append(nearest[selected])
            cosines.append(scores[selected])
        offsets = np.cumsum([len(nearest) for nearest in rows])
        return np.concatenate(rows), np.concatenate(cosines), offsets

    def votes(
        self, rows: np.ndarray, cosines: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each query's vote shares for label 0, label 1 and abstention."""
        labels = self.labels[rows]
        label_votes = [
            arrays.row_sums(cosines * (labels == label), offsets) for label in (0, 1)
        ]
        votes = np.column_stack([*label_votes, np.full(len(offsets) - 1, _ABSTENTION)])
        return votes / votes.sum(axis=1, keepdims=True)

    def calibration(
        self, votes: np.ndarray, labels: np.ndarray, label_counts: np.ndarray
    ) -> np.ndarray:
        """Fit logistic coefficients for the vote shares, weighting samples to `label_counts`."""
        if not len(labels):
            return np.array([0, 0, -np.inf])
        sample_weights = label_counts[labels] / np.bincount(self.labels)[labels]
        signs = 2.0 * labels[:, None] - 1
        return minimise_logistic_loss(signs * votes, 0.1 / len(votes), sample_weights)


@dataclass(frozen=True)
class ExampleFiles:
    """The `names` of the executor-local files holding the examples' full bags, sorted by id.

    These bags are about as large as the examples' texts, so only workers read and index them.
    """

    names: list[str]
    idf: np.ndarray
    neighbours: int

    @cached_property
    def voters(self) -> Voters:
        """Index examples in file order. Block bounds over all terms would prune few blocks."""
        ids = []
        labels = []
        doc_freqs = np.zeros(len(self.idf), np.int64)
        for batch in self._parts("doc_id", "label", "terms"):
            ids += batch["doc_id"].to_pylist()
            labels += batch["label"].to_pylist()
            np.add.at(doc_freqs, batch["terms"].flatten().to_numpy(), 1)
        vectors = (
            compute_tfidf_vectors(batch, self.idf)
            for batch in self._parts("terms", "counts")
        )
        ids = np.array(ids, np.int64)
        labels = np.array(labels, np.int32)
        return Voters(
            ids, labels, ScanIndex(vectors, doc_freqs), self.idf, self.neighbours
        )

    def _parts(self, *columns: str) -> Iterator[pa.RecordBatch]:
        for name in self.names:
            with pq.ParquetFile(SparkFiles.get(name)) as file:
                yield from file.iter_batches(500, columns=columns, use_threads=False)


def compute_tfidf_vectors(
    bags: pa.Table | pa.RecordBatch, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the terms, weights and offsets of L2-normalised TF-IDF vectors with sublinear TF."""
    (terms, offsets), (counts, _) = (
        arrays.unpack_lists(pa.chunked_array(bags[name]).combine_chunks())
        for name in ("terms", "counts")
    )
    weights = (1 + np.log(counts)) * idf[terms]
    norms = np.sqrt(arrays.row_sums(weights**2, offsets))
    return terms, weights / np.repeat(norms, np.diff(offsets)), offsets


def _split_lowercase_words(texts: pa.Array) -> words.Words:
    return words.split_at_punctuation(pc.utf8_lower(texts))


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their prefixes, with per-text offsets."""
    tokens = _split_lowercase_words(texts)
    prefixes = arrays.read_uint64_windows(tokens.data)[tokens.starts]
    lengths = tokens.stops - tokens.starts
    stems = [arrays.mix(prefixes & arrays.BYTE_MASKS[size]) for size in STEM_BYTES]
    valid_indices = np.flatnonzero(
        np.column_stack([lengths > size for size in (0, *STEM_BYTES)])
    )
    hashes = np.column_stack([tokens.hashes(), *stems])
    return hashes.take(valid_indices), np.searchsorted(
        valid_indices, tokens.offsets * hashes.shape[1]
    )


def _count_labels(labelled: DataFrame) -> np.ndarray:
    counts = [F.count_if(F.col("label") == label) for label in (0, 1)]
    return np.array(labelled.agg(*counts).first())


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, deduplicate them by label and shingle MinHash, and store the result.

    Without deduplication, every word of a heavily duplicated text would appear discriminative.
    """
    clean, toxic = (
        sample_by_hash(labels.filter(F.col("label") == label), max_examples, "doc_id")
        for label in (0, 1)
    )
    sample = texts.join(F.broadcast(clean.union(toxic)), "doc_id")
    with_minhash = tasks.map_batches(
        sample, _append_minhash, "doc_id long, text string, label int, signature long"
    )
    deduplicated = with_minhash.groupBy("label", "signature").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("text", "doc_id").alias("text")
    )
    return tasks.store(deduplicated.drop("signature"), "toxicity-examples")


def _append_minhash(batch: pa.RecordBatch) -> tasks.Columns:
    tokens = _split_lowercase_words(batch["text"])
    shingles = [
        arrays.hash_windows(word_hashes, _SHINGLE_WORDS)[
            : max(1, len(word_hashes) - _SHINGLE_WORDS + 1)
        ]
        for word_hashes in np.split(tokens.hashes(), tokens.offsets[1:-1])
    ]
    return *batch.columns, [
        hashes.view(np.int64).min(initial=2**63 - 1) for hashes in shingles
    ]


def _build_vocabulary(
    examples: DataFrame, min_evidence: float, min_odds_ratio: float
) -> Vocabulary:
    """Collect the examples' terms and flag those associated with a label as discriminative."""
    n_clean, n_toxic = _count_labels(examples).tolist()
    doc_freqs = tasks.map_batches(
        examples, _count_document_frequencies, "term long, clean long, toxic long"
    )
    totals = doc_freqs.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )

    clean = F.col("clean")
    toxic = F.col("toxic")
    total = n_clean + n_toxic
    cells = [clean, toxic, n_clean - clean, n_toxic - toxic]
    margins = [clean + toxic, total - clean - toxic, F.lit(n_clean), F.lit(n_toxic)]
    g_statistic = 2 * F.abs(
        _sum_n_log_n([*cells, F.lit(total)]) - _sum_n_log_n(margins)
    )
    # Smooth with one pseudo-count, split between the labels by frequency, to avoid zero odds.
    priors = [(count + 1) / (total + 2) for count in (n_clean, n_toxic)]
    log_counts = [F.log(cell + prior) for cell, prior in zip(cells, 2 * priors)]
    odds_ratio = F.exp(
        F.abs(log_counts[1] - log_counts[3] - log_counts[0] + log_counts[2])
    )
    is_discriminative = (g_statistic >= min_evidence) & (odds_ratio >= min_odds_ratio)
    terms = (
        totals.select("term", is_discriminative.alias("telling"))
        .toArrow()
        .sort_by("term")
    )
    return Vocabulary(terms["term"].to_numpy(), terms["telling"].to_numpy())


def _sum_n_log_n(counts: list[Column]) -> Column:
    return sum(count * F.log(F.greatest(count, F.lit(1))) for count in counts)


def _count_document_frequencies(batch: pa.RecordBatch) -> tasks.Columns:
    terms, _, offsets = words.count_terms(*_hash_terms(batch["text"]), _TERM_BITS)
    distinct, inverse, doc_freqs = np.unique(
        terms, return_inverse=True, return_counts=True
    )
    toxic_freqs = np.bincount(
        inverse, np.repeat(batch["label"].to_numpy(), np.diff(offsets))
    )
    return distinct, doc_freqs - toxic_freqs, toxic_freqs


def _build_labelled_bags(
    examples: DataFrame, vocabulary: Broadcast, *, telling_only: bool = False
) -> DataFrame:
    def build_bags(batch: pa.RecordBatch) -> tasks.Columns:
        discriminative_bags, full_bags = vocabulary.value.bags(batch)
        return (
            *(discriminative_bags if telling_only else full_bags).columns,
            batch["label"],
        )

    schema = "doc_id long, terms array<int>, counts array<int>, label int"
    return tasks.map_batches(examples, build_bags, schema)


def _distribute_bags(examples: DataFrame, vocabulary: Broadcast) -> list[str]:
    """Store the examples' full bags, distribute the files to executors, and return their names."""
    sc = examples.sparkSession.sparkContext
    sorted_examples = examples.repartitionByRange(
        _N_BAG_FILES, "doc_id"
    ).sortWithinPartitions("doc_id")
    paths = sorted(
        tasks.store(
            _build_labelled_bags(sorted_examples, vocabulary), "toxicity-bags"
        ).inputFiles()
    )
    for path in paths:
        sc.addFile(path)
    return [path.rpartition("/")[2] for path in paths]


def _is_empty_bag(bags: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_value_length(bags["terms"])) == 0


def _compute_idf(texts: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        counts = np.zeros(len(vocabulary.value.terms), np.int64)
        for batch in tasks.split_batches(batches):
            np.add.at(counts, *vocabulary.value.holders(batch))
        yield np.flatnonzero(counts), counts[counts > 0]

    term_counts = tasks.map_partitions(texts, count_partition, "term int, count long")
    term_counts = (
        term_counts.groupBy("term").agg(F.sum("count").alias("count")).toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary.value.terms))
    doc_freqs[term_counts["term"].to_numpy()] = term_counts["count"].to_numpy()
    return 1 + np.log((1 + texts.count()) / (1 + doc_freqs))


def _compute_fallback_calibration_votes(
    examples: DataFrame, example_bags: pa.Table, vocabulary: Broadcast, files: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return leave-one-out fallback votes and labels for examples with no discriminative term.

    These examples resemble the texts that the fallback scores. If there are none, use all examples.
    """
    use_all = not _is_empty_bag(example_bags).any()

    def compute_votes(batch: pa.RecordBatch) -> tasks.Columns:
        discriminative_bags, full_bags = vocabulary.value.bags(batch)
        mask = _is_empty_bag(discriminative_bags) | use_all
        voters = files.value.voters
        votes = voters.votes(*voters.search(full_bags.filter(mask), own=True))
        return *batch.select(["doc_id", "label"]).filter(mask).columns, *votes.T

    schema = "doc_id long, label int, clean double, toxic double, neither double"
    vote_table = tasks.map_batches(
        repartition_for_parsing(examples, "doc_id"), compute_votes, schema
    ).toArrow()
    _, labels, *shares = (
        column.to_numpy() for column in vote_table.sort_by("doc_id").columns
    )
    return np.column_stack(shares), labels


def _score_batch(
    batch: pa.RecordBatch,
    vocabulary: Broadcast,
    voters: tuple[Broadcast, Broadcast],
    calibrations: tuple[np.ndarray, np.ndarray],
) -> tasks.Columns:
    """Score a batch. `voters` and `calibrations` are (discriminative terms, all terms) pairs."""
    discriminative_bags, full_bags = vocabulary.value.bags(batch)
    use_fallback = _is_empty_bag(discriminative_bags) & ~_is_empty_bag(full_bags)
    primary = _score_by_neighbours(
        discriminative_bags.filter(~use_fallback), voters[0].value, calibrations[0]
    )
    fallback = _score_by_neighbours(
        full_bags.filter(use_fallback),
        voters[1].value.voters,
        calibrations[1],
        whole=True,
    )
    return [pa.concat_arrays(columns) for columns in zip(primary, fallback)]


def _score_by_neighbours(
    bags: pa.RecordBatch,
    examples: Voters,
    calibration: np.ndarray,
    *,
    whole: bool = False,
) -> list[pa.Array]:
    """Return the id, calibrated score and evidence of each bag.

    Only full bags (`whole`) can identify duplicates of examples. Their labels are averaged into
    the score, because a calibration fitted on distinct examples cannot account for them.
    """
    rows, cosines, offsets = examples.search(bags)
    scores = sigmoid((examples.votes(rows, cosines, offsets) * calibration).sum(axis=1))
    if whole:
        is_duplicate = cosines >= _DUPLICATE_COSINE_THRESHOLD
        n_toxic = arrays.row_sums(is_duplicate * examples.labels[rows], offsets)
        scores = (scores + n_toxic) / (1 + arrays.row_sums(is_duplicate, offsets))
    evidence = pa.StructArray.from_arrays(
        [examples.ids[rows], examples.labels[rows], cosines],
        ["example_id", "label", "cosine"],
    )
    return [bags["doc_id"], pa.array(scores), arrays.pack_lists(evidence, offsets)]
