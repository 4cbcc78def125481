"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled windows. At inference it scores every window
of every text, and a text's probabilities are the mean over its windows, weighted by byte length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.llm.arrays import get_binary_buffers, concat_ranges
from panelwise.llm.byte_cnn import WINDOWS_PER_BATCH, ByteCnn, extract_windows
from panelwise.llm.frames import add_batch_columns, repartition_small_input, text_bytes
from panelwise.operators.lookup import attach

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its language labels. About 200 KB, serialized with each task."""

    languages: Sequence[str]
    network: ByteCnn
    window: int

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        text: str = "text",
        label: str = "lang",
        max_windows: int = 40_000,
        window: int = 128,
        widths: Sequence[int] = (2, 3, 5),
        n_filters: int = 16,
        steps: int = 500,
        seed: int = 42,
    ) -> Self:
        """Train on at most `max_windows` windows, with an equal quota for each language.

        Windows are sampled from any position in texts that have a label and at least one letter.
        Sampling uses a seeded hash of the text, so the model does not depend on row order.
        """
        sample = _sample_windows(labelled_df, text, label, max_windows, window, seed)
        languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
        rng = np.random.default_rng(seed)
        network = ByteCnn.random(widths, n_filters, len(languages), rng)
        if len(languages) > 1:
            data, offsets = get_binary_buffers(sample["window"].combine_chunks())
            windows = extract_windows(data, offsets[:-1], np.diff(offsets), window)
            network.train(windows, labels, steps, rng)
        return cls(languages.tolist(), network, window)

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the predicted language `lang_pred` and its probability `score`, without a shuffle.

        Null texts and texts without letters get `und` and 0, as do all texts if the model had no
        training data. Ties go to the first language in sort order. Duplicate rows are preserved.
        Existing columns with the output names are overwritten.
        """
        predict = partial(_predict_batch, self.network, self.languages, self.window)
        fields = "lang_pred string, score double"
        return add_batch_columns(
            repartition_small_input(docs), text_bytes(text), fields, lambda: predict
        )


def _predict_batch(
    network: ByteCnn, languages: Sequence[str], window: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    # Column 0 is "undetermined", so argmax selects it when all other columns are zero.
    probabilities = np.zeros((len(texts), 1 + len(languages)))
    if languages:
        has_letter = np.array([_has_letter(raw) for raw in texts.to_pylist()])
        probabilities[has_letter, 1:] = _mean_probabilities(network, window, texts)[
            has_letter
        ]
    labels = np.array([UNDETERMINED, *languages], object)
    return labels[probabilities.argmax(axis=1)], probabilities.max(axis=1).clip(0, 1)


def _mean_probabilities(network: ByteCnn, window: int, texts: pa.Array) -> np.ndarray:
    data, offsets = get_binary_buffers(texts)
    sizes = np.diff(offsets)
    n_windows = -(-sizes // window)
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    starts = offsets[text_indices] + window * concat_ranges(
        np.zeros_like(sizes), n_windows
    )
    lengths = np.minimum(offsets[text_indices + 1] - starts, window)
    probabilities = np.empty((len(starts), len(network.biases)))
    for batch_start in range(0, len(starts), WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
        windows = extract_windows(data, starts[batch], lengths[batch], window)
        probabilities[batch] = network.probabilities(windows)
    means = np.zeros((len(texts), len(network.biases)))
    np.add.at(
        means, text_indices, probabilities * (lengths / sizes[text_indices])[:, None]
    )
    return means


def _has_letter(raw: bytes) -> bool:
    return any(map(str.isalpha, raw.decode(errors="replace")))


def _sample_windows(
    labelled_df: DataFrame,
    text: str,
    label: str,
    max_windows: int,
    window: int,
    seed: int,
) -> pa.Table:
    valid_df = labelled_df.filter(
        F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}")
    ).select(
        F.col(label).cast("string").alias("label"),
        text_bytes(text).alias("bytes"),
        F.xxhash64(text, F.lit(seed)).alias("hash"),
        F.ceil(F.octet_length(text) / window).cast("int").alias("n_windows"),
    )
    totals_df = valid_df.groupBy("label").agg(F.sum("n_windows").alias("total"))
    quota = max_windows / max(1, labelled_df.select(label).dropna().distinct().count())

    def sample_rank(index: Column) -> Column:
        """Return a window's approximate rank in a random ordering of its language's windows."""
        return (
            F.pmod(F.xxhash64("hash", index), F.lit(1 << 52))
            / (1 << 52)
            * F.col("total")
        )

    sampled = F.filter(
        F.sequence(F.lit(0), F.col("n_windows") - 1), lambda i: sample_rank(i) < quota
    )
    return (
        attach(valid_df, totals_df, ["label"])
        .withColumn("index", F.explode(sampled))
        .select(
            sample_rank(F.col("index")).alias("place"),
            "label",
            F.substring("bytes", F.col("index") * window + 1, F.lit(window)).alias(
                "window"
            ),
        )
        # Deduplicate so that a heavily repeated text cannot dominate the sample.
        .distinct()
        .orderBy("place", "label", "window")
        .limit(max_windows)
        .toArrow()
    )
