"""Out-of-fold nearest neighbour search, shared across all cross-validation folds.

The folds' training splits share most of their rows, so each query fetches a small multiple of `k`
candidates once, and every fold keeps the nearest out-of-fold ones. If too few candidates remain,
the query falls back to searching each of the other folds, which keeps the result exact.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.functions.names import named, quoted
from panelwise.operators.neighbours import NeighbourIndex
from panelwise.operators.space import DistanceMetric
from panelwise.operators.splitting import explode_fold_splits
from panelwise.sources.storage import checkpoint

CANDIDATES_PER_NEIGHBOUR = 3


class FoldIndex:
    """A neighbour index of donors with a `fold`, built once for all `n_folds` training splits."""

    def __init__(
        self, donors: DataFrame, key: str, metric: DistanceMetric, k: int, n_folds: int
    ):
        self._donors = donors
        self._key = key
        self._space = metric
        self._k = k
        self._n_candidates = CANDIDATES_PER_NEIGHBOUR * k
        self._n_folds = n_folds
        keyed_donors = donors.withColumn(
            "_donor", F.struct(named(key).alias("id"), "fold")
        )
        self._index = NeighbourIndex(keyed_donors, "_donor", metric, self._n_candidates)

    def search(self, queries: DataFrame, target_column: str) -> DataFrame:
        """Return the `k` nearest out-of-fold donors for each query and `fold`, one per row.

        Queries must have the key, their own `fold`, and a coordinate name in `target_column`.
        The result adds the query's `side`, and `place`, `donor_id` and `donor_value`.
        """
        k = self._k
        query_keys = [quoted(self._key), target_column]
        donor = F.struct("place", "donor_id.id", "donor_id.fold", "donor_value")
        candidates = checkpoint(
            self._index.search(queries, [self._key], target_column, carry=["fold"])
            .groupBy(*query_keys, "fold")
            .agg(F.sort_array(F.collect_list(donor)).alias("_candidates"))
        )
        out_of_fold = F.expr(
            f"slice(filter(_candidates, donor -> donor.fold != fold), 1, {k})"
        )
        splits = explode_fold_splits(candidates, self._n_folds).withColumn(
            "_outside", out_of_fold
        )
        needs_fallback = (F.size("_outside") < k) & (
            F.size("_candidates") == self._n_candidates
        )
        query_columns = [*query_keys, "fold", "side"]
        neighbours = (
            splits.filter(~needs_fallback)
            .select(*query_columns, F.posexplode("_outside").alias("_before", "_donor"))
            .selectExpr(
                *query_columns,
                "_before + 1 AS place",
                "_donor.id AS donor_id",
                "_donor.donor_value",
            )
        )
        unresolved = checkpoint(splits.filter(needs_fallback).select(query_columns))
        if unresolved.isEmpty():
            return neighbours
        fallback_queries = unresolved.join(
            queries.drop("fold", "side"), [self._key, target_column]
        )
        return neighbours.union(
            self._search_other_folds(fallback_queries, target_column).select(
                neighbours.columns
            )
        )

    def _search_other_folds(self, queries: DataFrame, target_column: str) -> DataFrame:
        """Replicate each query to every other fold, sharing keys so the overall top `k` is kept."""
        donors = self._donors.withColumnRenamed("fold", "_searched")
        index = NeighbourIndex(
            donors, self._key, replace(self._space, by=["_searched"]), self._k
        )
        other_folds = F.array_remove(F.lit(list(range(self._n_folds))), F.col("fold"))
        replicated_queries = checkpoint(
            queries.withColumn("_searched", F.explode(other_folds))
        )
        return index.search(
            replicated_queries, [self._key, "fold", "side"], target_column
        )
