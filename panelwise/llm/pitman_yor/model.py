"""Fit the Pitman-Yor model on a corpus and use it to score texts.

The model stores every n-gram in the corpus, and the shard count grows with the corpus size. N-grams
are deduplicated within each block of text, so very frequent words or contexts do not cause skew.
Only byte, token and word counts are collected to the driver, and nothing is broadcast.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwise.llm.arrays import bounded_slices, get_binary_buffers, run_offsets
from panelwise.llm.frames import repartition_small_input, text_batches, text_bytes
from panelwise.llm.pitman_yor import parcels, seating
from panelwise.llm.pitman_yor.ngrams import TokenBlock
from panelwise.llm.pitman_yor.parcels import (
    EMPTY_KEYS,
    MESSAGE_SCHEMA,
    PARQUET_OPTIONS,
    ShardMessage,
)
from panelwise.llm.pitman_yor.seating import (
    CHAIN,
    REPORT,
    SEATED,
    SINGLES,
    Inbox,
    Settings,
)
from panelwise.llm.twins import salt_duplicates
from panelwise.sources.storage import Workspace, materialise, staged

# Target bytes of text per scoring block and per n-gram shard.
BYTES_PER_PART = 12 << 20
# Blocks are processed in chunks of this size, since each token needs many intermediate values.
BYTES_PER_PIECE = 1 << 19
# Number of sampler steps between checkpoints of its messages to shared storage.
STEPS_PER_TABLE = 2

_ADDRESS = ("length", "shard")
_QUESTION = "question"
_ANSWER = "answer"
_SCORES = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class PitmanYorModel:
    """Sharded seating samples for a corpus of `n_tokens` tokens and `n_words` distinct words."""

    shards: DataFrame
    settings: Settings
    n_shards: int
    n_tokens: int
    n_words: int

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: Settings = Settings(), text: str = "text"
    ) -> Self:
        """Count all n-grams in the corpus and sample their seating arrangements.

        A null text is treated as empty and contributes only an end-of-text token. Duplicate rows
        are counted each time they occur.
        """
        n_shards = _count_partitions(docs, text)
        count_fn = partial(_count_ngrams, order=settings.order, n_shards=n_shards)
        counts_df = repartition_small_input(docs.select(text_bytes(text))).mapInArrow(
            count_fn, MESSAGE_SCHEMA
        )
        is_singleton = F.col("kind") == SINGLES
        with Workspace(docs.sparkSession, PARQUET_OPTIONS) as workspace:
            initial_df = _shuffle_to_shards(
                counts_df, partial(seating.open_shard, n_shards=n_shards)
            )
            initial_df = workspace.store(initial_df)
            unigrams_df = initial_df.filter("length = 1").filter(
                F.col("kind").isin(SINGLES, CHAIN)
            )
            n_words = unigrams_df.agg(F.sum("n_keys")).first()[0] or 0
            resample = partial(
                seating.reseat_shard,
                settings=settings,
                n_shards=n_shards,
                n_words=n_words,
            )
            static_df = workspace.store_grouped(
                _select_static_state(initial_df, settings.order), n_shards, _ADDRESS
            )
            messages_df = initial_df.filter(F.col("kind") == REPORT)
            for steps in batched(range(settings.n_steps), STEPS_PER_TABLE):
                previous_df = messages_df
                for step in steps:
                    messages_df = _shuffle_to_stored_shards(
                        static_df, messages_df, partial(resample, step=step)
                    )
                messages_df = workspace.store(messages_df)
                workspace.release(previous_df)
            shards = materialise(
                messages_df.union(initial_df.filter(is_singleton)), PARQUET_OPTIONS
            )
        root = parcels.group_by_kind(shards.filter("length = 0").toArrow())
        n_tokens = int(_ShardReader(root, settings).read(np.zeros(1, np.uint64))[0][0])
        return cls(shards, settings, n_shards, n_tokens, n_words)

    def score(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text"
    ) -> DataFrame:
        """Score every row, including duplicates, and return the `keep` columns plus:

        - `n_tokens`: word count plus the end-of-text token; `n_known`: in-vocabulary token count;
        - `score`: log10 probability, with each token's probability averaged over the samples;
        - `perplexity`: `10 ** (-score / n_tokens)`;
        - `base_score`: baseline log10 probability from unigram counts with add-one smoothing.

        These overwrite `keep` columns of the same names. Null texts are treated as empty. All
        out-of-vocabulary words count as one extra word, so a model fitted on an empty corpus
        assigns probability 1 to everything.
        """
        score_schema = StructType.fromDDL(_SCORES)
        keep = [name for name in keep if name not in score_schema.names]
        passthrough_cols = (
            F.col(name).alias(f"kept_{i}") for i, name in enumerate(keep)
        )
        row_hash = F.xxhash64(text, *keep).alias("lot")
        texts_df = docs.select(
            row_hash, text_bytes(text).alias("bytes"), *passthrough_cols
        )
        texts_df = salt_duplicates(texts_df, _weight("bytes"), BYTES_PER_PART)
        block_id = F.pmod("lot", F.lit(_count_partitions(docs, text)))

        def assign_blocks() -> DataFrame:
            """Add block IDs. Both consumers plan the same shuffle, so Spark reuses the exchange."""
            return texts_df.select(block_id.alias("block"), "*").drop("lot")

        scorer = _Scorer(self.settings, self.n_shards, self.n_tokens, self.n_words)
        requests_df = (
            assign_blocks()
            .groupBy("block")
            .applyInArrow(lambda rows: scorer.ask(rows), MESSAGE_SCHEMA)
        )
        responses_df = _shuffle_to_shards(requests_df.union(self.shards), scorer.answer)
        schema = StructType(
            [*assign_blocks().drop("block", "bytes").schema, *score_schema]
        )
        cogrouped = (
            assign_blocks().groupBy("block").cogroup(responses_df.groupBy("shard"))
        )
        scored_df = cogrouped.applyInArrow(
            lambda rows, responses: scorer.score(rows, responses), schema
        )
        return scored_df.toDF(*keep, *score_schema.names)

    def save(self, path: str) -> None:
        """Write the model to a new directory so it can score other corpora later."""
        spark = self.shards.sparkSession
        sizes = dict(
            n_shards=self.n_shards, n_tokens=self.n_tokens, n_words=self.n_words
        )
        with staged(spark, path) as staging:
            self.shards.write.options(**PARQUET_OPTIONS).parquet(f"{staging}/shards")
            spark.createDataFrame([asdict(self.settings) | sizes]).write.parquet(
                f"{staging}/about"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = spark.read.parquet(f"{path}/about").first().asDict()
        sizes = {
            name: metadata.pop(name) for name in ("n_shards", "n_tokens", "n_words")
        }
        shards = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{path}/shards")
        return cls(shards, Settings(**metadata), **sizes)


def _weight(text: str) -> Column:
    """Estimate row size as text bytes plus overhead, so empty texts also spread across blocks."""
    return F.length(text_bytes(text)) + 64


def _count_partitions(docs: DataFrame, text: str) -> int:
    return (docs.agg(F.sum(_weight(text))).first()[0] or 0) // BYTES_PER_PART + 1


def _shuffle_to_shards(
    sent: DataFrame, handler: Callable[[Inbox], Iterable[ShardMessage]]
) -> DataFrame:
    """Group messages by destination shard, apply `handler`, and return the outgoing messages."""

    def process_shard(table: pa.Table) -> pa.Table:
        return parcels.to_table(handler(parcels.group_by_kind(table)))

    return sent.groupBy(*_ADDRESS).applyInArrow(process_shard, MESSAGE_SCHEMA)


def _shuffle_to_stored_shards(
    shards: DataFrame,
    sent: DataFrame,
    handler: Callable[[Inbox], Iterable[ShardMessage]],
) -> DataFrame:
    """Like `_shuffle_to_shards`, but cogroup with state stored by shard key, which is not shuffled."""

    def process_shard(stored: pa.Table, incoming: pa.Table) -> pa.Table:
        return parcels.to_table(
            handler(parcels.group_by_kind(stored) | parcels.group_by_kind(incoming))
        )

    cogrouped = shards.groupBy(*_ADDRESS).cogroup(sent.groupBy(*_ADDRESS))
    return cogrouped.applyInArrow(process_shard, MESSAGE_SCHEMA)


def _select_static_state(initial_df: DataFrame, order: int) -> DataFrame:
    """Select the state that no sampler step changes. Highest-order n-grams receive no reports."""
    static_df = initial_df.filter(~F.col("kind").isin(SINGLES, REPORT))
    is_longest = F.col("length") == order
    return _shuffle_to_shards(
        static_df.filter(~is_longest), seating.settle_shard
    ).union(static_df.filter(is_longest))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_batches(batch.column(0)):
            messages = seating.count_block_ngrams(TokenBlock(texts), order, n_shards)
            yield from parcels.to_table(messages).to_batches()


def _pieces(rows: pa.Table) -> Iterator[TokenBlock]:
    """Yield texts in order, in chunks of at most `BYTES_PER_PIECE` bytes or one oversized text."""
    for texts in filter(len, rows["bytes"].chunks):
        for chunk_slice in bounded_slices(
            get_binary_buffers(texts)[1], BYTES_PER_PIECE
        ):
            yield TokenBlock(texts[chunk_slice])


class _ShardReader:
    """Looks up n-gram counts and seating samples: all 1 for singletons, all 0 for unseen n-grams."""

    def __init__(self, inbox: Inbox, settings: Settings):
        self._singles = inbox[SINGLES][0].keys if inbox[SINGLES] else EMPTY_KEYS
        self._keys = EMPTY_KEYS
        self._values = [np.zeros(0, np.uint8)] * (1 + 4 * settings.samples)
        for message in inbox[SEATED]:
            self._keys = message.keys
            self._values = message.values
        self._values = [np.append(array, np.uint8([0, 1])) for array in self._values]

    def read(self, keys: np.ndarray) -> list[np.ndarray]:
        indices = parcels.find_key_indices(self._keys, keys)
        missing = np.flatnonzero(indices == len(self._keys))
        indices[missing] += parcels.find_key_indices(
            self._singles, keys[missing]
        ) < len(self._singles)
        return [array[indices] for array in self._values]


@dataclass(frozen=True)
class _Scorer:
    """Scores a block in three stages: request its distinct n-grams, look them up, then score."""

    settings: Settings
    n_shards: int
    n_tokens: int
    n_words: int

    def ask(self, rows: pa.Table) -> pa.Table:
        sender, requests = rows["block"][0].as_py(), []
        for length, keys in self._distinct_keys(_pieces(rows)).items():
            requests += parcels.address(
                length, _QUESTION, sender, keys, [], self.n_shards
            )
        return parcels.to_table(requests)

    def answer(self, inbox: Inbox) -> Iterator[ShardMessage]:
        reader = _ShardReader(inbox, self.settings)
        for request in inbox[_QUESTION]:
            values = reader.read(request.keys)
            yield ShardMessage(
                request.length,
                request.sender,
                _ANSWER,
                request.shard,
                EMPTY_KEYS,
                values,
            )

    def score(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        chunks = list(_pieces(rows))
        messages = parcels.group_by_kind(responses)[_ANSWER]
        lookup = {
            length: (
                keys,
                parcels.concat_values(msg for msg in messages if msg.length == length),
            )
            for length, keys in self._distinct_keys(chunks).items()
        }
        scores = pa.concat_tables(self._score_piece(chunk, lookup) for chunk in chunks)
        passthrough = rows.drop_columns(["block", "bytes"])
        return pa.table(
            passthrough.columns + scores.columns,
            passthrough.column_names + scores.column_names,
        )

    def _distinct_keys(self, chunks: Iterable[TokenBlock]) -> dict[int, np.ndarray]:
        """Return the sorted distinct keys across all chunks, grouped by n-gram length."""
        keys_by_length = {}
        for chunk in chunks:
            for level in chunk.levels(self.settings.order, self.n_shards):
                keys_by_length.setdefault(level.length, []).append(
                    level.distinct_keys()
                )
        for length in keys_by_length:
            keys = keys_by_length[length] = np.concatenate(keys_by_length[length])
            keys.sort()
            keys_by_length[length] = keys[run_offsets(keys)[:-1]]
        return keys_by_length

    def _score_piece(self, block: TokenBlock, lookup: dict[int, tuple]) -> pa.Table:
        counts, probabilities = self._predict(block, lookup)
        baseline_probabilities = (counts + 1.0) / (self.n_tokens + self.n_words + 1)
        score = block.sum_by_text(np.log10(probabilities))
        scores = {
            "n_tokens": block.n_tokens,
            "n_known": block.sum_by_text((counts > 0).astype(np.int64)),
            "base_score": block.sum_by_text(np.log10(baseline_probabilities)),
            "score": score,
            "perplexity": 10 ** (-score / block.n_tokens),
        }
        return pa.table(scores)

    def _predict(
        self, block: TokenBlock, lookup: dict[int, tuple]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's corpus count and its probability averaged over the samples."""
        discount = self.settings.discount
        strength = float(self.settings.strength)
        shape = self.settings.samples, block.n_tokens.sum()
        probabilities = np.full(shape, 1 / (self.n_words + 1))
        context_stats = []
        contexts = None
        for level in block.levels(self.settings.order, self.n_shards):
            keys, values = lookup[level.length]
            key_indices = np.searchsorted(keys, level.distinct_keys())
            counts, *samples = (array[key_indices] for array in values)
            indices = level.places()
            if level.length == 1:
                word_counts = counts[indices]
            ngram_stats = zip(samples[0::4], samples[1::4])
            for backoff, (customers, tables), (total_customers, total_tables) in zip(
                probabilities, ngram_stats, context_stats
            ):
                mass = (strength + discount * total_tables)[contexts]
                mass *= backoff
                mass += (customers - discount * tables)[indices]
                np.divide(
                    mass,
                    (strength + total_customers)[contexts],
                    out=backoff,
                    where=level.exists,
                )
            context_stats = list(zip(samples[2::4], samples[3::4]))
            contexts = np.roll(indices, 1)
        return word_counts, probabilities.mean(axis=0)
