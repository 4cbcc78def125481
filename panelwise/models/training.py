"""Gradient boosting on binned rows cached on the executors, with jobs shared by concurrent fits.

Each tree level runs one Spark job that returns only histograms. Concurrent fits combine their
blocks into one RDD, so a single job serves them all. Binning, sampling and splitting follow the
rules and seeds of MLlib's `GBTClassifier`, which would run one job per level for each fit.
"""

import itertools
import math
import pickle
import threading
from dataclasses import dataclass, field
from functools import lru_cache, partial
from typing import Self

import numpy as np
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.models.histograms import (
    TREES_PER_WORD,
    Tree,
    bin_edges,
    sum_blocks,
    to_blocks,
    update_margins,
    drop_used_sample_bits,
)
from panelwise.models.trees import Ensemble, GrowingTree, to_ensemble

N_BINS = 64
# Approximate sample size for computing bin edges. Binning and training still use all rows.
EDGE_SAMPLE_ROWS = 10_000
# Trees per scheduling round ("stretch"). Between rounds, margins are cached and fits join or leave.
STRETCH_TREES = 5
# Every level re-evaluates the round's completed trees, so deep trees use shorter rounds.
DEEP_STRETCH_TREES = 2
MAX_SHALLOW_DEPTH = 4
STRETCHES_PER_CHECKPOINT = 50
MIN_TASK_ROWS = 100_000
MAX_TASK_ROWS = 2_000_000
# Above this task count, histograms are reduced with a shuffle before being collected.
MAX_COLLECTED_TASKS = 128

_fit_ids = itertools.count()


@dataclass(frozen=True)
class Binning:
    """Training set totals and bin `edges`, shared by all fits with the same seed."""

    n_rows: int
    weight: float
    positive_weight: float
    edges: list[np.ndarray]

    @classmethod
    def of(cls, examples: DataFrame, seed: int) -> Self:
        """Validate the labels and compute totals and bin edges in two passes."""
        n_rows, n_valid_labels, weight, positive_weight = examples.selectExpr(
            "count(*)",
            "count_if(label IN (0, 1))",
            "sum(weight)",
            "max(IF(label = 1, weight, 0))",
        ).first()
        if n_valid_labels < n_rows:
            raise ValueError("every label must be 0 or 1")
        return cls(
            n_rows, weight, positive_weight, _edges(examples, n_rows, weight, seed)
        )


def boost(
    examples: DataFrame,
    binning: Binning,
    seed: int,
    *,
    trees: int,
    depth: int,
    rate: float,
    row_share: float,
    feature_share: float,
) -> Ensemble:
    """Train an ensemble on `features` arrays, `label` and `weight` (which must be 1 for label 0)."""
    if (
        trees < 1
        or depth < 0
        or not all(0 < x <= 1 for x in (rate, row_share, feature_share))
    ):
        raise ValueError(
            "a fit needs trees, a depth from 0, and a rate and shares in (0, 1]"
        )
    n_rows = binning.n_rows
    positive_weight = binning.positive_weight
    edges = binning.edges
    blocks_df = examples.select(
        "features",
        "label",
        "weight",
        _row_sample_mask(trees, row_share, seed).alias("offered"),
        F.spark_partition_id().alias("partition"),
    ).mapInArrow(partial(to_blocks, edges=edges), "block binary")
    fit_id = next(_fit_ids)
    keyed_rdd = blocks_df.select(F.lit(fit_id).alias("fit"), "block").rdd
    # Squared residuals are at most 16, so fixed-point sums in this unit cannot overflow int64.
    unit = 2.0 ** (math.ceil(math.log2(16 * binning.weight)) - 62)
    weights = [1.0] + [float(rate)] * (trees - 1)
    sampler = partial(
        _sample_features, len(edges), math.ceil(feature_share * len(edges))
    )
    fit = _FitState(
        fit_id, keyed_rdd, n_rows, depth, weights, positive_weight, unit, seed, sampler
    )
    _get_scheduler(keyed_rdd.context).finish(fit)
    return to_ensemble(examples.sparkSession, fit.trees, weights, edges)


def _edges(
    examples: DataFrame, n_rows: int, weight: float, seed: int
) -> list[np.ndarray]:
    spark = examples.sparkSession
    fraction = min(EDGE_SAMPLE_ROWS / n_rows, 1.0)
    if fraction < 1:
        # Use the JVM sampler because PySpark's samplers select different rows for the same seed.
        java_rdd = examples._jdf.javaRDD().sample(
            False, fraction, _create_rng(seed).nextInt()
        )
        sampled_jdf = spark._jsparkSession.createDataFrame(
            java_rdd, examples._jdf.schema()
        )
        examples = DataFrame(sampled_jdf, spark)
    sample = examples.select("features", "weight").toArrow()
    values = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    weights = sample["weight"].to_numpy()
    return [
        bin_edges(col, weights, fraction * weight, min(N_BINS, n_rows))
        for col in values.T
    ]


def _row_sample_mask(n_trees: int, share: float, seed: int) -> Column:
    """Build a row-sampling bitmask with one bit per tree, or an empty one if all rows are used."""
    bits = [
        f"IF(rand({seed + n + 1}) < {share}D, {1 << n % TREES_PER_WORD}, 0)"
        for n in range(n_trees if share < 1 else 0)
    ]
    words = (" | ".join(word) for word in itertools.batched(bits, TREES_PER_WORD))
    mask = F.expr(f"CAST(array({', '.join(words)}) AS array<int>)")
    # Whole-stage codegen would put every rand() call in one method, too large for the JVM to
    # compile. A lambda makes Spark split the projection into small methods, so append a no-op one.
    return (
        F.concat(mask, F.expr("filter(array(int(label)), x -> false)"))
        if bits
        else mask
    )


@lru_cache(maxsize=500_000)
def _sample_features(
    n_features: int, n_offered: int, seed: int, turn: int
) -> list[int]:
    """Reservoir-sample `n_offered` features for the split at index `turn` within a tree."""
    reservoir = list(range(n_offered))
    if n_offered < n_features:
        seed_rng = SparkContext._jvm.java.util.Random(seed)
        # Skip the seeds of earlier splits, eight bytes each.
        seed_rng.nextBytes(bytes(8 * turn))
        rng = _create_rng(seed_rng.nextLong())
        for feature in range(n_offered, n_features):
            if (slot := int(rng.nextDouble() * (feature + 1))) < n_offered:
                reservoir[slot] = feature
    return reservoir


def _create_rng(seed: int):
    return getattr(SparkContext._jvm, "org.apache.spark.util.random.XORShiftRandom")(
        seed
    )


@dataclass(eq=False)
class _FitState:
    """State of a running fit: pickled `blocks` keyed by fit ID (`number`) and completed `trees`."""

    number: int
    blocks: RDD
    n_rows: int
    depth: int
    weights: list[float]
    positive_weight: float
    unit: float
    seed: int
    offer: partial
    trees: list[GrowingTree] = field(default_factory=list)

    @property
    def n_missing(self) -> int:
        return len(self.weights) - len(self.trees)

    def seedling(self, n: int) -> GrowingTree:
        feature_sampler = partial(self.offer, self.seed + n)
        return GrowingTree(self.depth, self.positive_weight, self.unit, feature_sampler)

    def weighted(self, n: int, tree: GrowingTree) -> Tree:
        return tree.splits, self.weights[n] * np.array(
            [node.value for node in tree.nodes]
        )


class _FitScheduler:
    """Manages the blocks of all running fits. One thread at a time runs a round for all of them."""

    def __init__(self, context: SparkContext):
        self._context = context
        self._changed = threading.Condition()
        self._running, self._is_busy = [], False
        self._blocks = None
        self._held = []
        self._cached = []
        self._n_stretches = 0

    def finish(self, fit: _FitState) -> None:
        """Block until all of the fit's trees are built. A failed round affects no other fit."""
        with self._changed:
            self._running.append(fit)
        try:
            while fits := self._wait_for_turn(fit):
                try:
                    self._grow_stretch(fits)
                finally:
                    with self._changed:
                        self._is_busy = False
                        self._changed.notify_all()
        finally:
            with self._changed:
                self._running.remove(fit)
                if not self._running:
                    self._release(keep=0)
                    self._blocks, self._held, self._n_stretches = None, [], 0

    def _wait_for_turn(self, fit: _FitState) -> list[_FitState]:
        with self._changed:
            self._changed.wait_for(lambda: not (self._is_busy and fit.n_missing))
            if not fit.n_missing:
                return []
            self._is_busy = True
            return [
                running_fit for running_fit in self._running if running_fit.n_missing
            ]

    def _grow_stretch(self, fits: list[_FitState]) -> None:
        if fits != self._held:
            self._blocks, self._held = self._dealt(fits), fits
        # Blocks are already bytes. Serialized storage would decompress them again at every level.
        self._cached.append(self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self._n_stretches += 1
        if self._n_stretches % STRETCHES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()
        new_trees = {fit: [] for fit in fits}
        weighted_trees = {fit: [] for fit in fits}
        is_deep = any(fit.depth > MAX_SHALLOW_DEPTH for fit in fits)
        for step in range(DEEP_STRETCH_TREES if is_deep else STRETCH_TREES):
            current_trees = {
                f: f.seedling(len(f.trees) + step) for f in fits if step < f.n_missing
            }
            while pending_trees := {
                fit: tree for fit, tree in current_trees.items() if tree.asked
            }:
                histograms = self._sum(
                    {
                        f.number: (
                            weighted_trees[f],
                            len(f.trees) + step,
                            tree.splits,
                            tree.asked,
                            f.unit,
                        )
                        for f, tree in pending_trees.items()
                    }
                )
                self._release(keep=1)
                for fit, tree in pending_trees.items():
                    tree.grow(histograms[fit.number])
            for fit, tree in current_trees.items():
                new_trees[fit].append(tree)
                weighted_trees[fit].append(fit.weighted(len(fit.trees) + step, tree))
        updates = {
            fit.number: (weighted_trees[fit], len(fit.trees) + len(new_trees[fit]))
            for fit in fits
        }
        self._blocks = self._blocks.map(partial(_update_block, updates))
        for fit in fits:
            fit.trees += new_trees[fit]

    def _sum(self, asked: dict) -> dict[int, np.ndarray]:
        partial_sums = self._blocks.mapPartitions(partial(sum_blocks, asked=asked))
        if partial_sums.getNumPartitions() > MAX_COLLECTED_TASKS:
            partial_sums = partial_sums.reduceByKey(np.add, len(asked))
        histograms = {}
        for fit_id, partial_sum in partial_sums.collect():
            histograms[fit_id] = histograms.get(fit_id, 0) + partial_sum
        return histograms

    def _dealt(self, fits: list[_FitState]) -> RDD:
        """Union the fits' blocks and range-partition them into roughly equal row counts."""
        *offsets, total_rows = itertools.accumulate(
            (fit.n_rows for fit in fits), initial=0
        )
        # Schedule full waves of tasks, since a partial wave takes as long as a full one.
        n_cores = self._context.defaultParallelism
        n_waves = math.ceil(total_rows / (n_cores * MAX_TASK_ROWS))
        n_tasks = min(math.ceil(total_rows / MIN_TASK_ROWS), n_cores * n_waves)
        layouts = {
            fit.number: (offset, fit.n_rows / fit.blocks.getNumPartitions())
            for fit, offset in zip(fits, offsets)
        }

        def assign_partition(record: tuple[int, dict]) -> list[tuple]:
            if record[0] not in layouts:
                return []
            (offset, partition_rows), (partition, row) = (
                layouts[record[0]],
                record[1]["origin"],
            )
            task_index = int(
                (offset + partition * partition_rows + row) * n_tasks / total_rows
            )
            return [(min(task_index, n_tasks - 1), record)]

        new_rdds = [fit.blocks for fit in fits if fit not in self._held]
        blocks = self._blocks
        if new_rdds:
            # Unpickling before this union would require an extra Python worker per core.
            new_blocks = self._context.union(new_rdds).map(
                lambda row: (row.fit, pickle.loads(row.block))
            )
            blocks = (
                new_blocks if len(new_rdds) == len(fits) else new_blocks.union(blocks)
            )
        return blocks.flatMap(assign_partition).partitionBy(n_tasks, int).values()

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            if (stale_rdd := self._cached.pop(0)) not in self._cached:
                stale_rdd.unpersist()


def _update_block(added: dict, keyed: tuple[int, dict]) -> tuple[int, dict]:
    fit_id, block = keyed
    return fit_id, drop_used_sample_bits(update_margins(block, *added[fit_id]))


_passes = lru_cache(maxsize=1)(_FitScheduler)
_passes_lock = threading.Lock()


def _get_scheduler(context: SparkContext) -> _FitScheduler:
    with _passes_lock:
        return _passes(context)
