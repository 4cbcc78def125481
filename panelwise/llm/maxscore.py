"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood 1995).

A vector is a map from terms to weights, or an array whose dimensions are the terms. A term's
posting list holds the candidates with a nonzero weight for it. Terms whose upper bounds sum to less
than the score threshold are non-essential: no candidate can reach the top k on them alone. Only the
essential terms' posting lists are traversed, and fewer terms remain essential as the threshold
rises. The resulting candidates are then probed for the remaining terms, and pruned once they can
no longer reach the threshold. Weights may be negative.

Candidates are partitioned into shards and queries into blocks, both of bounded size. Every block is
searched against every shard, and the per-shard top-k results are merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from panelwise.llm.arrays import lengths_to_offsets, concat_ranges

# Target number of vector components per candidate shard and per query block.
COMPONENTS_PER_SHARD = 1 << 19
COMPONENTS_PER_BLOCK = 1 << 18

_LONG = np.iinfo(np.int64)
_MATCH = "query_id long, id long, score long"


def quantise(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x). Return null for a null or non-finite vector."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "vector",
    skip_own: bool = True,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, the key and `score`.

    Vectors must be arrays on both sides or maps on both. Keys and components are integers. Ties
    go to the smaller key. If there are fewer than `k` candidates, all are returned, including those
    that share no term with the query. `skip_own` excludes candidates with the query's key.

    Rows with a null key, vector or component are dropped. Shorter vectors are treated as
    zero-padded. Duplicate candidates are ranked separately, and queries with the same key share one
    ranking. Scores are clamped to the range of a long. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, n_blocks = _assign_partitions(
        queries, key, vector, "block", COMPONENTS_PER_BLOCK, 1
    )
    candidates, n_shards = _assign_partitions(
        candidates, key, vector, "shard", COMPONENTS_PER_SHARD, k
    )
    if ("terms" in queries.columns) != ("terms" in candidates.columns):
        raise ValueError("queries and candidates must both hold arrays, or both maps")

    def explode_range(n_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_partitions - 1)))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [
            np.zeros((3, 0), np.int64),
            *_search_shard(block, shard, k, skip_own),
        ]
        return pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])

    blocks = queries.withColumn("shard", explode_range(n_shards)).groupBy(
        "block", "shard"
    )
    shards = candidates.withColumn("block", explode_range(n_blocks)).groupBy(
        "block", "shard"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    matches_df = blocks.cogroup(shards).applyInArrow(search, _MATCH)
    ranked_df = matches_df.select(
        "query_id", rank.alias("rank"), F.col("id").alias(key), "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


class InvertedIndex:
    """Posting lists for a shard of `size` candidates, with weight bounds for each term.

    Built from one entry per vector component. Memory use is proportional to the number of entries.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        size: int,
        n_terms: int,
    ):
        cells = terms * size + rows
        order = np.argsort(cells)
        self._size, self._members = size, rows[order]
        self._offsets = lengths_to_offsets(np.bincount(terms, minlength=n_terms))
        # Append a sentinel larger than any cell index to keep binary searches in bounds.
        self._cells = np.append(cells[order], n_terms * size)
        self._weights = np.append(weights[order], 0)
        self._lowest, self._highest = np.zeros((2, n_terms), weights.dtype)
        np.minimum.at(self._lowest, terms, weights)
        np.maximum.at(self._highest, terms, weights)
        self._by_cell = None
        if n_terms * size <= 2 * len(cells):
            self._by_cell = np.zeros(n_terms * size, weights.dtype)
            self._by_cell[cells] = weights

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and weights in a term's posting list."""
        entries = slice(self._offsets[term], self._offsets[term + 1])
        return self._members[entries], self._weights[entries]

    def probe(self, terms: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Look up weights by term and row index, using binary search unless the shard is dense."""
        cells = terms * self._size + rows
        if self._by_cell is not None:
            return self._by_cell[cells]
        indices = np.searchsorted(self._cells, cells)
        return np.where(self._cells[indices] == cells, self._weights[indices], 0)

    def contenders(
        self,
        terms: np.ndarray,
        query_weights: np.ndarray,
        k: int,
        is_allowed: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and scores of allowed rows: a superset of the top `k`, including ties."""
        bounds = query_weights * np.where(
            query_weights > 0, self._highest[terms], self._lowest[terms]
        )
        order = np.argsort(bounds)
        terms = terms[order]
        query_weights = query_weights[order]
        # Upper bound on the score contribution of the first n terms.
        cum_bounds = np.append(0, np.cumsum(bounds[order]))

        active = np.flatnonzero(is_allowed)
        scores = np.zeros(self._size, self._weights.dtype)
        n_left = len(terms)
        threshold = -np.inf
        last_bound = cum_bounds[-1]
        while n_left and cum_bounds[n_left] >= threshold:
            n_left -= 1
            rows, weights = self.postings(terms[n_left])
            scores[rows] += query_weights[n_left] * weights
            # When the remaining bound halves, fully score the current top k to raise the threshold.
            if 2 * cum_bounds[n_left] < last_bound and len(active) >= k:
                top_k = active[np.argpartition(scores[active], -k)[-k:]]
                last_bound = cum_bounds[n_left]
                remaining = query_weights[:n_left, None] * self.probe(
                    terms[:n_left, None], top_k
                )
                threshold = max(
                    threshold, _score_threshold(scores[top_k] + remaining.sum(axis=0))
                )

        scores = scores[active]
        for i in reversed(range(n_left)):
            is_competitive = scores + cum_bounds[i + 1] >= threshold
            active = active[is_competitive]
            scores = scores[is_competitive] + query_weights[i] * self.probe(
                terms[i], active
            )
        return active[scores >= threshold], scores[scores >= threshold]


def _assign_partitions(
    df: DataFrame,
    key: str,
    vector: str,
    partition_col: str,
    target_size: int,
    max_copies: int,
) -> tuple[DataFrame, int]:
    """Return the valid rows with a partition ID column, and the number of partitions.

    Identical rows can occupy at most `max_copies` ranks, so they are counted before the shuffle and
    capped at that number. This keeps duplicate keys or rows from skewing a partition.
    """
    columns = [F.col(vector).alias("weights")]
    if isinstance(df.select(vector).schema[0].dataType, MapType):
        terms = F.map_keys(vector).cast("array<string>")
        columns = [F.map_values(vector).alias("weights"), terms.alias("terms")]
    df = df.select(F.col(key).cast("long").alias("id"), *columns)
    df = df.filter(
        F.col("id").isNotNull() & F.forall("weights", lambda x: x.isNotNull())
    )
    n_parts = (df.agg(F.sum(F.size("weights") + 1)).first()[0] or 0) // target_size + 1
    copy_index = F.explode(
        F.sequence(F.lit(1).cast("long"), F.least("count", F.lit(max_copies)))
    )
    capped_df = (
        df.groupBy(df.columns).count().withColumn("copy", copy_index).select(df.columns)
    )
    return (
        capped_df.withColumn(
            partition_col, F.pmod(F.xxhash64(*df.columns), F.lit(n_parts))
        ),
        n_parts,
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own: bool
) -> Iterator[np.ndarray]:
    """Yield each query's top matches as a three-row array: query ID, candidate IDs and scores."""
    if not (len(block) and len(shard)):
        return
    rows, terms, weights = _flatten_vectors(shard, block)
    offsets = np.searchsorted(rows, len(shard) + np.arange(len(block) + 1))
    shard_arrays = (array[: offsets[0]] for array in (rows, terms, weights))
    index = InvertedIndex(*shard_arrays, len(shard), terms.max(initial=0) + 1)
    ids = shard["id"].to_numpy()
    for query_id, query_slice in zip(
        block["id"].to_pylist(), map(slice, offsets, offsets[1:])
    ):
        is_allowed = (ids != query_id) | (not skip_own)
        matches, scores = index.contenders(
            terms[query_slice], weights[query_slice], k, is_allowed
        )
        scores = scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        top_k = np.lexsort([ids[matches], ~scores])[:k]
        yield np.array(
            [np.full(len(top_k), query_id), ids[matches[top_k]], scores[top_k]]
        )


def _flatten_vectors(*tables: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term ID and weight of every nonzero component across all tables.

    Weights are converted to Python integers if a score could overflow a long.
    """

    def concat_lists(name: str, dtype: pa.DataType) -> pa.Array:
        return pa.concat_arrays(
            [t[name].cast(pa.list_(dtype)).combine_chunks() for t in tables]
        )

    vectors = concat_lists("weights", pa.int64())
    lengths = vectors.value_lengths().to_numpy()
    weights = vectors.flatten().to_numpy()
    if "terms" in tables[0].column_names:
        terms = (
            concat_lists("terms", pa.string())
            .flatten()
            .dictionary_encode()
            .indices.to_numpy()
        )
    else:
        terms = concat_ranges(np.zeros_like(lengths), lengths)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    is_nonzero = weights != 0
    if (
        lengths.max() * np.abs(weights.astype(np.float64)).max(initial=0) ** 2
        >= 2.0**62
    ):
        weights = weights.astype(object)
    return rows[is_nonzero], terms[is_nonzero].astype(np.int64), weights[is_nonzero]


def _score_threshold(scores: np.ndarray):
    """Return a lower bound on `scores` that still holds after clamping to the range of a long."""
    return min(scores.min(), _LONG.max) if scores.min() > _LONG.min else -np.inf
