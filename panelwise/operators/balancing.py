"""Binary class balancing with class weights or SMOTE oversampling (Chawla et al. 2002)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.draws import DEFAULT_SEED, uniform, uniform_index
from panelwise.functions.metrics import class_counts
from panelwise.functions.names import named, quoted
from panelwise.operators.lookup import broadcast_if_small
from panelwise.operators.neighbours import EXACT, NEIGHBOURS, NeighbourIndex
from panelwise.operators.ranking import random_order_running_totals
from panelwise.operators.space import DistanceMetric
from panelwise.schema import KEY
from panelwise.sources.storage import checkpoint


@dataclass(frozen=True)
class ClassSizes:
    """Row counts of the positive (label 1) and negative (label 0) classes."""

    n_pos: int
    n_neg: int

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        """Count the rows in each class of a labelled DataFrame."""
        return cls(*rows.agg(*class_counts()).first())

    @property
    def positive_weight(self) -> float:
        """The positive class weight that balances the classes, or 1 if there are no positives."""
        return self.n_neg / self.n_pos if self.n_pos else 1.0

    @property
    def minority_label(self) -> int:
        """The minority class label, or 1 on a tie."""
        return int(self.n_pos <= self.n_neg)

    @property
    def n_minority(self) -> int:
        """The number of rows in the minority class."""
        return min(self.n_pos, self.n_neg)

    @property
    def n_synthetic(self) -> int:
        """The number of synthetic rows needed to balance the classes.

        This is 0 if there are fewer than two minority rows to interpolate between.
        """
        return abs(self.n_pos - self.n_neg) if self.n_minority >= 2 else 0


def class_weight(positive_weight: float) -> Column:
    """Return a sample weight column: `positive_weight` for label 1, otherwise 1."""
    return F.when(F.col("label") == 1, float(positive_weight)).otherwise(1.0)


def minority_neighbours(
    rows: DataFrame, features: Sequence[str], k: int = NEIGHBOURS, key: str = KEY
) -> DataFrame:
    """Find each minority row's `k` nearest minority neighbours by unscaled Euclidean distance."""
    minority_df = rows.filter(F.col("label") == ClassSizes.of(rows).minority_label)
    return _self_join_neighbours(minority_df, features, k, key, EXACT).select(
        key,
        "place",
        F.col("donor_id").alias("neighbour_id"),
        F.sqrt("squared_sum").alias("distance"),
    )


def synthetic_rows(
    rows: DataFrame,
    features: Sequence[str],
    seed: int = DEFAULT_SEED,
    k: int = NEIGHBOURS,
    key: str = KEY,
    reach: float = EXACT,
) -> DataFrame:
    """Generate enough synthetic minority rows to balance the classes, indexed by `synthetic_no`.

    Each row interpolates between a minority row (`base_id`), sampled with replacement, and one of
    its `k` nearest minority neighbours (`neighbour_id`) by a uniform random fraction (`share`).
    """
    sizes = ClassSizes.of(rows)
    minority_df = rows.filter(F.col("label") == sizes.minority_label).select(
        key, *map(quoted, features), F.lit(1).alias("_rows")
    )
    indexed_df = checkpoint(
        random_order_running_totals(minority_df, ["_rows"], key, seed, "minority")
    )
    indexed_df = indexed_df.selectExpr(
        "*", "_rows_before AS base_no", "_rows_before AS donor_no"
    )
    pairs_df = _self_join_neighbours(
        indexed_df, features, k, key, reach, carry=["base_no"], tags=["donor_no"]
    )
    samples_df = rows.sparkSession.range(sizes.n_synthetic).select(
        F.col("id").alias("synthetic_no"),
        uniform_index("id", seed, "base", sizes.n_minority).alias("base_no"),
        (
            uniform_index("id", seed, "neighbour", min(k, sizes.n_minority - 1)) + 1
        ).alias("place"),
    )
    # Samples are uniform over the pairs, so the join is skewed only when there are few pairs.
    n_pairs = sizes.n_minority * k
    pair_width = 5
    sample_width = 3
    if sizes.n_synthetic * sample_width < n_pairs * pair_width:
        samples_df = broadcast_if_small(samples_df, sizes.n_synthetic, sample_width)
    else:
        pairs_df = broadcast_if_small(pairs_df, n_pairs, pair_width)
    # Most candidate pairs are never sampled, so join the feature vectors after sampling.
    # The vector table grows with the input, so it is never broadcast.
    feature_array = F.array(*(named(name).cast("double") for name in features))
    vectors_df = indexed_df.select("_rows_before", feature_array).hint("merge")
    sampled_pairs_df = (
        samples_df.join(pairs_df, ["base_no", "place"])
        .join(vectors_df.toDF("base_no", "base"), "base_no")
        .join(vectors_df.toDF("donor_no", "donor_values"), "donor_no")
    )
    return sampled_pairs_df.withColumn(
        "share", uniform("synthetic_no", seed, "share")
    ).selectExpr(
        "synthetic_no",
        f"{key} AS base_id",
        "donor_id AS neighbour_id",
        "share",
        *(
            f"base[{i}] + share * (donor_values[{i}] - base[{i}]) AS {quoted(name)}"
            for i, name in enumerate(features)
        ),
        f"{sizes.minority_label} AS label",
    )


def with_synthetic(
    rows: DataFrame, synthetic_df: DataFrame, key: str = KEY
) -> DataFrame:
    """Union the original rows with the output of `synthetic_rows`, adding an `is_synthetic` flag.

    Synthetic rows are assigned negative keys lower than any existing key.
    """
    min_key = min(rows.agg(F.min(key)).first()[0] or 0, 0)
    keyed_df = synthetic_df.withColumn(
        key, F.lit(min_key - 1) - F.col("synthetic_no")
    ).drop("synthetic_no", "base_id", "neighbour_id", "share")
    return rows.withColumn("is_synthetic", F.lit(False)).unionByName(
        keyed_df.withColumn("is_synthetic", F.lit(True)), allowMissingColumns=True
    )


def oversample(
    rows: DataFrame, features: Sequence[str], seed: int = DEFAULT_SEED, key: str = KEY
) -> DataFrame:
    """Balance the classes with SMOTE. Apply this to training data only."""
    return with_synthetic(rows, synthetic_rows(rows, features, seed, key=key), key)


def _self_join_neighbours(
    rows: DataFrame,
    features: Sequence[str],
    k: int,
    key: str,
    reach: float,
    carry: Sequence[str] = (),
    tags: Sequence[str] = (),
) -> DataFrame:
    """Run a k-NN self-join, fetching one extra neighbour so that self-matches can be dropped."""
    # Features include ratios, which can reach the millions when the denominator is near zero.
    metric = DistanceMetric(features, averaged=False, by_bulk=reach == EXACT)
    index = NeighbourIndex(rows, key, metric, k + 1, tags=tags)
    return (
        index.search(rows, [key], carry=carry, reach=reach, with_values=False)
        .filter(F.col("donor_id") != F.col(key))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy(key).orderBy("place"))
        )
        .filter(F.col("place") <= k)
    )
