"""Approximate maximum inner product search with a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranking of its nearest pivots and added to their posting lists. A
query reads the posting lists of its own nearest pivots, ranks vectors by the Spearman footrule
distance between the two pivot rankings, and reranks the top candidates by exact inner product.

The index is range-partitioned into equal-sized partitions regardless of data skew: first by norm,
since pivot rankings only capture direction, and then by nearest pivot. A query probes only the
partitions that hold vectors assigned to nearby pivots, and the queries for a hot partition are
spread across several tasks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelforge.llm import arrays, tasks
from reelforge.llm.corpus import sample_by_hash, deduplicate_by_key
from reelforge.operators.joins import join_spread

MAX_PIVOTS = 16_384
# Number of queries checked against brute force to tune the probe count and the rerank depth.
_TUNING_QUERIES = 64
_MIN_DEPTH_PER_NEIGHBOUR = 5
_PRODUCTS_PER_STEP = 2**20

_EMPTY_POSTING_LIST = np.empty(0, np.int64), np.empty(0, np.int16)
_ENTRIES_SCHEMA = "vec_id long, embedding array<double>, pivots array<smallint>"


@dataclass(frozen=True)
class PermutationIndex:
    """A materialised table of all valid vectors with their `part` and nearest `pivots`."""

    entries: DataFrame
    parts: int
    pivots: Broadcast
    prefix: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        n_pivots: int | None = None,
        prefix: int = 48,
        part_rows: int = 10_000,
    ) -> "PermutationIndex":
        """Index every row of `vectors` (vec_id, embedding) by its `prefix` nearest pivots.

        The pivots are the distinct unit vectors from a sample of `n_pivots` rows. `n_pivots`
        defaults to the square root of the row count (at least 1,024) and is capped at `MAX_PIVOTS`.
        A row is dropped if its id is null or its vector is null, empty, all zeros, or contains a
        null or non-finite value. Rows are deduplicated by id, and short vectors are zero-padded.
        """
        valid_vectors = _clean_vectors(vectors)
        n_rows = valid_vectors.count()
        n_pivots = min(n_pivots or max(math.isqrt(n_rows), 1_024), MAX_PIVOTS)
        sample = (
            sample_by_hash(valid_vectors, n_pivots, "vec_id")
            .toArrow()["embedding"]
            .combine_chunks()
        )
        directions = _to_matrix(sample, pc.max(sample.value_lengths()).as_py() or 1)
        directions /= np.abs(directions).max(axis=1, keepdims=True)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        pivots = vectors.sparkSession.sparkContext.broadcast(
            np.unique(directions, axis=0)
        )

        n_partitions = tasks.compute_partition_count(n_rows, part_rows)
        prefix = min(prefix, len(pivots.value))
        squared_norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x)
        range_keys = {
            "band": F.round(5 * F.log(squared_norm)),
            "home": F.col("pivots")[0],
        }
        entries = tasks.store(
            _with_pivots(valid_vectors, pivots, prefix).withColumns(range_keys),
            "orders",
        )
        partitioned = entries.repartitionByRange(
            n_partitions, *range_keys, "vec_id"
        ).drop(*range_keys)
        partitioned = partitioned.withColumn(
            "part", F.spark_partition_id() % n_partitions
        )
        return cls(
            tasks.store(partitioned, "permutation-index"), n_partitions, pivots, prefix
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        *,
        recall: float = 0.96,
        block_rows: int = 10_000,
    ) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id`, `score`.

        `queries` has the same schema and validation rules as the indexed table, and a query never
        matches its own id. Scores are exact inner products, with ties broken by ascending id. The
        partitions probed and the rerank depth are tuned to reach `recall` on a query sample.
        """
        shortlister = partial(_build_candidate_selector, k=k, recall=math.sqrt(recall))
        return self._top(
            self.route(queries, k, math.sqrt(recall)), k, block_rows, shortlister
        )

    def search_exactly(
        self, queries: DataFrame, k: int = 20, block_rows: int = 2_000
    ) -> DataFrame:
        """Return each query's exact top `k` by brute force, with the same schema as `search`."""
        all_partitions = F.explode(F.sequence(F.lit(0), F.lit(self.parts - 1)))
        query_entries = _with_pivots(_clean_vectors(queries), self.pivots, self.prefix)
        routed_queries = tasks.store(query_entries, "queries").withColumn(
            "part", all_partitions
        )
        return self._top(routed_queries, k, block_rows, _build_exhaustive_selector)

    def measure_recall(
        self, queries: DataFrame, k: int = 20, **options: float
    ) -> float:
        """Return the recall@k of `search` against exact search, or 1 if there are no neighbours."""
        results = self.search(queries, k, **options).selectExpr(
            "query_id", "vec_id", "1 AS hit"
        )
        ground_truth = self.search_exactly(queries, k).join(
            results, ["query_id", "vec_id"], "left"
        )
        n_hits, n_expected = ground_truth.agg(F.count("hit"), F.count("*")).first()
        return n_hits / n_expected if n_expected else 1.0

    def route(self, queries: DataFrame, k: int, recall: float) -> DataFrame:
        """Return one row per query and partition (`part`) it must probe to reach `recall`.

        A partition is probed if it holds a vector whose nearest pivot is among the query's top
        pivots. `_reach` determines how many pivots are considered.
        """
        valid_queries = _clean_vectors(queries)
        n_probes = (
            self.prefix if self.parts == 1 else self._reach(valid_queries, k, recall)
        )
        query_entries = _with_pivots(
            valid_queries, self.pivots, max(n_probes, self.prefix)
        )
        pivot_partitions = self.entries.select(
            F.col("pivots")[0].alias("home"), "part"
        ).distinct()
        query_entries = tasks.store(query_entries, "queries")
        pivot_partitions = tasks.store(pivot_partitions, "pivot-homes")
        query_pivots = query_entries.select(
            "vec_id", F.explode(F.slice("pivots", 1, n_probes)).alias("home")
        )
        routes = (
            join_spread(query_pivots, pivot_partitions, ["home"], spread_by=["vec_id"])
            .drop("home")
            .distinct()
        )
        truncated_entries = query_entries.withColumn(
            "pivots", F.slice("pivots", 1, self.prefix)
        )
        return truncated_entries.join(tasks.store(routes, "visits"), "vec_id")

    def _reach(self, queries: DataFrame, k: int, recall: float) -> int:
        """Estimate how many of a query's nearest pivots must be probed to reach `recall`."""
        sample = tasks.store(
            sample_by_hash(queries, _TUNING_QUERIES, "vec_id"), "tuning-queries"
        )
        pivot_orders = _with_pivots(sample, self.pivots, len(self.pivots.value))
        ground_truth = self.search_exactly(sample, k)
        pivot_ranks = (
            self.entries.join(F.broadcast(ground_truth), "vec_id")
            .join(
                F.broadcast(pivot_orders.toDF("query_id", "query", "order")), "query_id"
            )
            .select(F.array_position("order", F.col("pivots")[0]))
        )
        return int(
            np.quantile(
                [1, *pivot_ranks.toArrow()[0].to_pylist()], recall, method="higher"
            )
        )

    def _top(
        self, routed_queries: DataFrame, k: int, block_rows: int, shortlister: Callable
    ) -> DataFrame:
        """Search each partition once per block of queries and merge into a top `k` per query."""
        n_blocks = F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")
        first_shard = F.sum("blocks").over(Window.orderBy("part")).cast("int") - F.col(
            "blocks"
        )
        plan = tasks.store(
            routed_queries.groupBy("part")
            .agg(n_blocks)
            .withColumn("first", first_shard),
            "blocks",
        )
        index_rows = join_spread(
            self.entries, plan, ["part"], spread_by=["vec_id"]
        ).withColumns(
            {
                "block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
                "asks": F.lit(False),
            }
        )
        query_rows = join_spread(
            routed_queries, plan, ["part"], spread_by=["vec_id"]
        ).withColumns(
            {"block": F.pmod(F.hash("vec_id"), "blocks"), "asks": F.lit(True)}
        )
        shard = (F.col("first") + F.col("block")).alias("shard")
        results = tasks.map_shards(
            index_rows.unionByName(query_rows).select(
                shard, "vec_id", "embedding", "pivots", "asks"
            ),
            plan.agg(F.sum("blocks")).first()[0] or 1,
            partial(_search_shard, k=k, shortlister=shortlister),
            "query_id long, vec_id long, score double",
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return results.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= k
        )


@dataclass(frozen=True)
class _Vectors:
    """A batch of index or query vectors, sorted by ascending id."""

    ids: np.ndarray
    matrix: np.ndarray
    orders: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, dim: int) -> "_Vectors":
        rows = rows.sort_by("vec_id")
        pivot_orders = arrays.unpack_lists(rows["pivots"])[0].reshape(len(rows), -1)
        return cls(
            rows["vec_id"].to_numpy(), _to_matrix(rows["embedding"], dim), pivot_orders
        )

    def best(
        self, rows: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` of `rows` (ascending indices) and their scores.

        Identical vectors get exactly equal scores.
        """
        rows = rows[self.ids[rows] != query_id]
        scores = np.einsum("ij,j->i", self.matrix.take(rows, axis=0), query)
        top_indices = np.flatnonzero(scores >= np.sort(scores)[-k:].min(initial=np.inf))
        top_indices = top_indices[np.argsort(-scores[top_indices], kind="stable")[:k]]
        return rows[top_indices], scores[top_indices]


class PivotInvertedIndex:
    """Inverted index from each pivot to the vectors whose prefix contains it, with its rank."""

    def __init__(self, pivot_orders: np.ndarray):
        self._size, self._prefix = pivot_orders.shape
        sort_indices = np.argsort(pivot_orders.ravel(), kind="stable")
        pivots, (rows, ranks) = pivot_orders.ravel()[sort_indices], np.divmod(
            sort_indices, self._prefix
        )
        self._files = {
            int(pivots[start]): (rows[start:stop], ranks[start:stop].astype(np.int16))
            for start, stop in pairwise(arrays.run_offsets(pivots))
        }

    def footrules(self, order: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance to `order`; pivots beyond the prefix rank last."""
        rows, ranks = zip(
            *(self._files.get(pivot, _EMPTY_POSTING_LIST) for pivot in order.tolist())
        )
        query_ranks = np.repeat(
            np.arange(self._prefix, dtype=np.int16), list(map(len, rows))
        )
        similarities = self._prefix - np.maximum(query_ranks, np.concatenate(ranks))
        max_distance = self._prefix * (self._prefix + 1)
        return max_distance - 2 * np.bincount(
            np.concatenate(rows), similarities, self._size
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    valid_vectors = typed.filter(is_finite & F.exists("embedding", lambda x: x != 0))
    return deduplicate_by_key(valid_vectors, "vec_id", "embedding")


def _to_matrix(embeddings: pa.ListArray, dim: int) -> np.ndarray:
    """Convert embeddings to matrix rows, zero-padded or truncated to `dim` columns."""
    values, offsets = arrays.unpack_lists(pc.list_slice(embeddings, 0, dim))
    matrix = np.zeros((len(embeddings), dim))
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix


def _with_pivots(vectors: DataFrame, pivots: Broadcast, prefix: int) -> DataFrame:
    def find_nearest_pivots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.Columns]:
        chunk_size = _PRODUCTS_PER_STEP // max(len(pivots.value), 1)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                similarities = (
                    _to_matrix(chunk["embedding"], pivots.value.shape[1])
                    @ pivots.value.T
                )
                yield *chunk.columns, arrays.pack_matrix(
                    np.argsort(-similarities)[:, :prefix]
                )

    return tasks.map_partitions(vectors, find_nearest_pivots, _ENTRIES_SCHEMA)


def _build_exhaustive_selector(
    indexed: _Vectors, _: _Vectors
) -> Callable[[int], np.ndarray]:
    return lambda _: np.arange(len(indexed.ids))


def _build_candidate_selector(
    indexed: _Vectors, queries: _Vectors, k: int, recall: float
) -> Callable[[int], np.ndarray]:
    """Build a function that selects a query's candidates by footrule distance, including ties."""
    inverted_index = PivotInvertedIndex(indexed.orders)
    all_rows = np.arange(len(indexed.ids))
    depths = [0]
    for query_idx in np.argsort(arrays.mix(queries.ids.view(np.uint64)))[
        :_TUNING_QUERIES
    ]:
        neighbours, _ = indexed.best(
            all_rows, queries.ids[query_idx], queries.matrix[query_idx], k
        )
        distances = inverted_index.footrules(queries.orders[query_idx])
        depths.extend(np.searchsorted(np.sort(distances), distances[neighbours]))
    rerank_depth = max(
        np.quantile(depths, recall, method="higher"), _MIN_DEPTH_PER_NEIGHBOUR * k
    )
    rerank_depth = min(rerank_depth, len(all_rows) - 1)

    def select_candidates(query_idx: int) -> np.ndarray:
        distances = inverted_index.footrules(queries.orders[query_idx])
        return np.flatnonzero(
            distances <= np.partition(distances, rerank_depth)[rerank_depth]
        )

    return select_candidates


def _search_shard(rows: pa.RecordBatch, k: int, shortlister: Callable) -> tasks.Columns:
    batches = rows.filter(pc.invert(rows["asks"])), rows.filter(rows["asks"])
    if not all(map(len, batches)):
        return [], [], []
    dim = pc.max(rows["embedding"].value_lengths()).as_py()
    indexed, queries = (_Vectors.of(batch, dim) for batch in batches)
    select_candidates = shortlister(indexed, queries)
    neighbours, scores = zip(
        *(
            indexed.best(
                select_candidates(query_idx), query_id, queries.matrix[query_idx], k
            )
            for query_idx, query_id in enumerate(queries.ids)
        )
    )
    query_ids = np.repeat(queries.ids, [len(matches) for matches in neighbours])
    return query_ids, indexed.ids[np.concatenate(neighbours)], np.concatenate(scores)
