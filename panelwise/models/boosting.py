"""Gradient-boosted trees for binary classification, with distributed training and MLlib scoring."""

import math
import threading
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.draws import DEFAULT_SEED
from panelwise.functions.names import quoted
from panelwise.models.training import Binning, boost
from panelwise.models.trees import Ensemble
from panelwise.operators.balancing import ClassSizes, class_weight, oversample
from panelwise.operators.columns import feature_columns, require_columns
from panelwise.schema import KEY
from panelwise.sources.storage import checkpoint
from panelwise.sources.tables import create_local_df

SETTINGS_SCHEMA = (
    "trees int, depth int, rate double, row_share double, feature_share double"
)

# Avoid tiny tasks: as the input grows, add partitions up to the target count, then increase their
# size, and exceed the target only once they reach the maximum size.
MIN_PARTITION_ROWS = 25_000
MAX_PARTITION_ROWS = 2_000_000
TARGET_PARTITIONS = 32
# MLlib requires finite features. Nulls map to the lower bound, so one split can isolate them.
FEATURE_LIMIT = 1e300


@dataclass(frozen=True, order=True, kw_only=True)
class Settings:
    """Tunable hyperparameters. Field order defines the sort order of search candidates.

    `row_share` is the fraction of rows sampled per tree, and `feature_share` is the fraction of
    features sampled per split.
    """

    feature_share: float = 1.0
    rate: float = 0.1
    depth: int = 3
    trees: int = 100
    row_share: float = 1.0


DEFAULT_HYPERPARAMETERS = Settings()


@dataclass(frozen=True)
class Balancing:
    """Class balancing strategy: positive-class weighting, synthetic oversampling or none."""

    positive_weight: float = 1.0
    oversampled: bool = False

    @classmethod
    def by_weight(cls, df: DataFrame) -> Self:
        """Weight the positive class so both classes have equal total weight, if both are present."""
        return cls(positive_weight=ClassSizes.of(df).positive_weight or 1.0)


UNBALANCED = Balancing()
OVERSAMPLED = Balancing(oversampled=True)


@dataclass(frozen=True)
class TrainingSet:
    """Balanced, labelled feature vectors, checkpointed for reuse across fits.

    Sampling is per partition. Partitioning depends only on the keys and the row count, so the
    same data and seed produce the same model regardless of cluster or input order.
    """

    arrays: DataFrame
    features: Sequence[str]
    n_rows: int
    _binnings: dict[int, Binning] = field(
        default_factory=dict, init=False, compare=False
    )
    _measuring: threading.Lock = field(
        default_factory=threading.Lock, init=False, compare=False
    )

    def binning(self, seed: int) -> Binning:
        """Return the dataset totals and bin edges, computed once per seed and cached."""
        with self._measuring:
            if seed not in self._binnings:
                self._binnings[seed] = Binning.of(self.arrays, seed)
            return self._binnings[seed]

    @property
    def frame(self) -> DataFrame:
        """`arrays` as MLlib vectors, converted on demand as it is too expensive to do per fit."""
        return self.arrays.withColumn("features", array_to_vector("features"))

    @classmethod
    def of(
        cls,
        df: DataFrame,
        balancing: Balancing,
        seed: int = DEFAULT_SEED,
        features: Sequence[str] | None = None,
        key: str = KEY,
    ) -> Self:
        """Build a training set from `label` and `features` (default: all `feature_columns`)."""
        require_columns(df, ["label"], "training")
        features = list(features or feature_columns(df, key))
        if balancing.oversampled:
            class_sizes = ClassSizes.of(df)
            n_rows = class_sizes.n_pos + class_sizes.n_neg + class_sizes.n_synthetic
            df = oversample(df, features, seed, key)
        else:
            n_rows = df.count()
        preferred_partitions = min(n_rows / MIN_PARTITION_ROWS, TARGET_PARTITIONS)
        n_partitions = max(preferred_partitions, n_rows / MAX_PARTITION_ROWS, 1)
        training_df = (
            df.repartition(math.ceil(n_partitions), key)
            .sortWithinPartitions(key)
            .select(
                _feature_array(features).alias("features"),
                "label",
                class_weight(balancing.positive_weight).alias("weight"),
            )
        )
        return cls(checkpoint(training_df), features, n_rows)


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted classifier with its hyperparameters and feature columns."""

    ensemble: Ensemble
    settings: Settings
    features: Sequence[str]

    @classmethod
    def fit(
        cls, dataset: TrainingSet, settings: Settings, seed: int = DEFAULT_SEED
    ) -> Self:
        """Fit the ensemble by minimizing weighted log loss."""
        if not dataset.n_rows:
            raise ValueError("there are no labelled rows to train on")
        ensemble = boost(
            dataset.arrays, dataset.binning(seed), seed, **asdict(settings)
        )
        return cls(ensemble, settings, dataset.features)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `score` column with the positive-class probability, without a shuffle."""
        assembled_df = df.select(
            F.struct("*").alias("row"), _feature_vector(self.features).alias("features")
        )
        score = vector_to_array("probability")[1].alias("score")
        return self.ensemble.transform(assembled_df).select("row.*", score)

    def first_trees(self, n: int) -> Self:
        """Return the model truncated to its first `n` trees, equivalent to fitting only `n`."""
        if n == self.settings.trees:
            return self
        # PySpark does not expose this public constructor of the JVM model.
        java_model = self.ensemble._java_obj
        jvm_package = SparkSession.active()._jvm.org.apache.spark.ml.classification
        truncated_model = jvm_package.GBTClassificationModel(
            java_model.uid(),
            java_model.trees()[:n],
            java_model.treeWeights()[:n],
            len(self.features),
            2,
        )
        settings = replace(self.settings, trees=n)
        return replace(self, ensemble=Ensemble(truncated_model), settings=settings)

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of total split gain, or all 0 if there are no splits."""
        importances = self.ensemble.featureImportances.toArray().tolist()
        return dict(zip(self.features, importances, strict=True))

    def log_losses(self, dataset: TrainingSet) -> list[float]:
        """Compute the weighted mean log loss after each boosting iteration in a single pass."""
        # MLlib reports the deviance, which is twice the log loss.
        return [
            deviance / 2
            for deviance in self.ensemble.evaluateEachIteration(dataset.frame)
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees, hyperparameters and feature names to a new directory."""
        self.ensemble.save(f"{path}/trees")
        metadata = {**asdict(self.settings), "features": list(self.features)}
        schema = f"{SETTINGS_SCHEMA}, features array<string>"
        create_local_df(spark, [metadata], schema).write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        metadata = spark.read.parquet(f"{path}/settings").first().asDict()
        features = metadata.pop("features")
        return cls(Ensemble.load(f"{path}/trees"), Settings(**metadata), features)


def _feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(_feature_array(features))


def _feature_array(features: Sequence[str]) -> Column:
    names = map(quoted, features)
    clipped = (
        f"least(greatest({name}, -{FEATURE_LIMIT}), {FEATURE_LIMIT})" for name in names
    )
    return F.expr(f"array({', '.join(clipped)})")
