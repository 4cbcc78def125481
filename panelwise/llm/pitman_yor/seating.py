"""Blocked Gibbs sampling of Chinese restaurant process (CRP) seatings over n-gram shards.

In CRP terms, every n-gram has two roles. As a *dish*, it has customers at tables in the restaurant
of its prefix, and each table contributes one customer to its suffix's dish in the parent
restaurant. As a *restaurant*, it is the context of the n-grams that extend it. The empty n-gram is
the root context.

Given samples of its context's new-table weight and its parent dish's probability, a dish's table
count is independent of all other dishes. In each step, every shard therefore resamples all its
dishes at once, reports partial sums to the shards that own their prefixes and suffixes, and replies
to incoming reports with new draws. A context or word costs one sum per shard, however frequent.

A singleton (an n-gram that occurs once) has one customer at one table and is never resampled. A
shard's remaining n-grams form its Markov chain state. Neither they nor the n-grams they report to
change, so keys are sent once and each step sends only sums, draws and the samples recorded so far.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np

from panelwise.llm.arrays import distinct_hashes, argsort_hashes
from panelwise.llm.pitman_yor.ngrams import TokenBlock, combine_keys
from panelwise.llm.pitman_yor.parcels import (
    EMPTY_KEYS,
    ShardMessage,
    address,
    find_key_indices,
    concat_values,
)

# Message kinds.
COUNTS = "counts"
SINGLES = "singles"
SINGLES_REPORT = "singles report"
CHAIN = "chain"
LINKS = "links"
PLACES = "places"
REPORT = "report"
REPLY = "reply"
SAMPLES = "samples"
SEATED = "seated"

# Table counts are sampled from the exact distribution for dishes with up to this many customers.
MAX_EXACT_CUSTOMERS = 128

Inbox = Mapping[str, list[ShardMessage]]


@dataclass(frozen=True)
class Settings:
    """Model and sampler hyperparameters.

    The context length is `order - 1` tokens. The sampler records `samples` seatings after
    `burn_in` steps.
    """

    order: int = 2
    discount: float = 0.9
    strength: float = 100.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 42

    def __post_init__(self):
        if self.order < 1 or self.samples < 1 or self.burn_in < 0:
            raise ValueError(
                "order and samples must be positive, and burn_in not negative"
            )
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "discount must lie between 0 and 1, and strength be positive"
            )

    def sampled_steps(self, length: int) -> range:
        """Return the steps at which n-grams of the given length record a sample.

        The first draws take `order` steps to propagate down from the root. Counts then propagate
        up one level per step, so each level records one step after the level below it.
        """
        first_step = self.order + self.burn_in + (self.order - length)
        return range(first_step, first_step + self.samples)

    @property
    def n_steps(self) -> int:
        return self.sampled_steps(0).stop


def count_block_ngrams(
    block: TokenBlock, order: int, n_shards: int
) -> Iterator[ShardMessage]:
    """Count each distinct n-gram in a block and partition the counts by shard.

    A multi-token n-gram's key can be derived from its prefix and suffix, so it is not sent. The
    message keys hold the prefixes instead, sorted so that they compress well.
    """
    for level in block.levels(order, n_shards):
        keys, *values = level.distinct()
        for msg in address(level.length, COUNTS, 0, keys, values, n_shards):
            indices, counts = msg.values
            if level.length > 1:
                prefix_order = argsort_hashes(level.prefixes[indices])
                indices = indices[prefix_order]
                counts = counts[prefix_order]
                msg = replace(msg, keys=level.prefixes[indices])
            yield replace(
                msg, values=[counts, level.is_longest[indices], level.suffixes[indices]]
            )


def open_shard(inbox: Inbox, n_shards: int) -> Iterator[ShardMessage]:
    """Aggregate a shard's counts, split off singletons and initialize each dish with one table."""
    length = inbox[COUNTS][0].length
    shard = inbox[COUNTS][0].shard
    all_keys = np.concatenate([msg.keys for msg in inbox[COUNTS]])
    counts, is_longest, suffixes = concat_values(inbox[COUNTS])
    prefixes = np.zeros_like(suffixes)
    if length > 1:
        prefixes = all_keys
        all_keys = combine_keys(all_keys, suffixes, n_shards)
    indices, inverse = distinct_hashes(all_keys)
    keys = all_keys[indices]
    counts = _sum_by(inverse, counts, len(indices))
    is_longest = is_longest[indices]
    prefixes = prefixes[indices]
    suffixes = suffixes[indices]

    is_singleton = counts == 1
    yield ShardMessage(length, shard, SINGLES, shard, keys[is_singleton])
    links = _Links.between(prefixes[is_singleton], suffixes[is_singleton])
    ones = counts[is_singleton]
    yield from links.send(
        length, SINGLES_REPORT, shard, links.sums(ones, ones), n_shards
    )

    links = _Links.between(prefixes[~is_singleton], suffixes[~is_singleton])
    counts = counts[~is_singleton]
    direct_customers = counts * is_longest[~is_singleton]
    ones = np.ones_like(counts)
    state = [counts, direct_customers, np.zeros_like(counts), *links.arrays]
    yield ShardMessage(length, shard, CHAIN, shard, keys[~is_singleton], state)
    yield from links.send(length, LINKS, shard, [], n_shards)
    yield from links.report(
        length, shard, np.maximum(direct_customers, 1), ones, n_shards
    )


def settle_shard(inbox: Inbox) -> Iterator[ShardMessage]:
    """Merge longer singletons' counts into the chain and resolve each sender's keys to indices."""
    (chain,) = inbox[CHAIN]
    counts, customers, context_customers, *links = chain.values
    indices = [
        find_key_indices(chain.keys, report.keys) for report in inbox[SINGLES_REPORT]
    ]
    dish_singletons, context_singletons, _ = _aggregate_reports(
        inbox[SINGLES_REPORT], indices, len(chain.keys)
    )
    yield replace(
        chain,
        values=[
            counts,
            customers + dish_singletons,
            context_customers + context_singletons,
            *links,
        ],
    )
    for msg in inbox[LINKS]:
        yield replace(
            msg,
            kind=PLACES,
            keys=find_key_indices(chain.keys, msg.keys).astype(np.uint64),
        )


def reseat_shard(
    inbox: Inbox, step: int, settings: Settings, n_shards: int, n_words: int
) -> Iterator[ShardMessage]:
    """Run one Gibbs step on a shard prepared by `settle_shard`.

    The output is deterministic for a given inbox, so task retries are safe. On the last step, the
    shard yields its n-gram counts followed, for each sample, by the customer and table counts per
    dish and then per context.
    """
    (chain,) = inbox[CHAIN]
    length = chain.length
    shard = chain.shard
    keys = chain.keys
    discount = settings.discount
    counts, fixed_customers, context_singletons, link_keys, prefixes, suffixes = (
        chain.values
    )
    links, samples = _Links(link_keys, prefixes, suffixes), concat_values(
        inbox[SAMPLES]
    )
    rng = np.random.default_rng([settings.seed, step, length, shard])

    def emit_samples() -> Iterator[ShardMessage]:
        if step == settings.n_steps - 1:
            yield ShardMessage(length, shard, SEATED, shard, keys, [counts, *samples])
        elif samples:
            yield ShardMessage(length, shard, SAMPLES, shard, EMPTY_KEYS, samples)

    if step >= settings.sampled_steps(length).stop:
        yield from emit_samples()
        return

    indices = [msg.keys.astype(np.int64) for msg in inbox[PLACES]]
    customers, context_customers, context_tables = _aggregate_reports(
        inbox[REPORT], indices, len(keys)
    )
    customers = np.maximum(customers + fixed_customers, 1)
    context_customers = context_customers + context_singletons
    context_tables = context_tables + context_singletons

    tables = np.ones_like(customers)
    probabilities = np.zeros(len(keys))
    if length == 0:
        probabilities += 1 / (n_words + 1)
    elif inbox[REPLY]:
        parent_probs, new_table_weights, *context_totals = concat_values(inbox[REPLY])
        context_indices = _dense_ranks(prefixes)
        dish_indices = _dense_ranks(suffixes)
        rates = (
            new_table_weights[context_indices].astype(np.float64)
            * parent_probs[dish_indices]
        )
        tables = sample_tables(customers, rates, discount, rng)
        if length < settings.order:
            masses = rng.gamma(customers - discount * tables + rates)
            probabilities = masses / (
                float(settings.strength) + context_totals[0][context_indices]
            )

    if step in settings.sampled_steps(length):
        samples += [customers, tables, context_customers, context_tables]
    yield from emit_samples()
    yield from links.report(length, shard, customers, tables, n_shards)
    if inbox[REPORT] and step + 1 < settings.sampled_steps(length + 1).stop:
        new_table_weights = discount * rng.gamma(
            settings.strength / discount + context_tables
        )
        # Highest-order n-grams do not sample probabilities, so they need no context totals.
        context_totals = [context_customers] if length + 1 < settings.order else []
        yield from _build_replies(
            inbox[REPORT], indices, [probabilities, new_table_weights, *context_totals]
        )


def sample_tables(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each dish's table count t with probability proportional to S(c, t) * rate ** t.

    The generalized Stirling number S(c, t) sums over all seatings of c customers at t tables.
    Above `MAX_EXACT_CUSTOMERS`, t is approximated by a binomial around its saddle-point mean.
    """
    tables = np.ones(len(customers), np.int64)
    rates = np.maximum(rates, 1e-300)
    sizes = np.minimum(customers, MAX_EXACT_CUSTOMERS + 1).astype(np.uint16)
    ends = np.cumsum(np.bincount(sizes, minlength=MAX_EXACT_CUSTOMERS + 2))
    _, _, *indices_by_size, large_indices = np.split(
        np.argsort(sizes, kind="stable"), ends[:-1]
    )

    log_stirling = np.zeros(1)
    for size, indices in enumerate(indices_by_size, start=2):
        log_existing_table = log_stirling + np.log(
            size - 1 - discount * np.arange(1, size)
        )
        log_stirling = np.logaddexp(
            np.append(log_existing_table, -np.inf), np.append(-np.inf, log_stirling)
        )
        if len(indices):
            log_weights = log_stirling[:, None] + np.arange(size)[:, None] * np.log(
                rates[indices]
            )
            cum_weights = np.exp(
                np.maximum(log_weights - log_weights.max(axis=0), -700)
            ).cumsum(axis=0)
            tables[indices] += (
                cum_weights < rng.random(len(indices)) * cum_weights[-1]
            ).sum(axis=0)

    new_table_probs = (
        _mean_tables(customers[large_indices], rates[large_indices], discount)
        / customers[large_indices]
    )
    tables[large_indices] += rng.binomial(
        customers[large_indices] - 1, new_table_probs.clip(0, 1)
    )
    return tables


def _mean_tables(
    customers: np.ndarray, rates: np.ndarray, discount: float
) -> np.ndarray:
    """Return the saddle-point approximation of the mean table count.

    Solves rate * (1 - y) * y ** (discount - 1) = customers for log y by bisection.
    """
    low = np.full(len(rates), -700.0)
    high = np.zeros(len(rates))
    for _ in range(50):
        mid = (low + high) / 2
        exceeds_target = -rates * np.expm1(mid) > customers * np.exp(
            (1 - discount) * mid
        )
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    return -rates / discount * np.expm1(discount * low)


@dataclass(frozen=True)
class _Links:
    """Dictionary-encoded n-gram prefixes and suffixes, stored as indices into distinct `keys`."""

    keys: np.ndarray
    prefixes: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def between(cls, prefix_keys: np.ndarray, suffix_keys: np.ndarray) -> "_Links":
        keys = np.append(prefix_keys, suffix_keys)
        indices, inverse = distinct_hashes(keys)
        return cls(keys[indices], *np.split(inverse, 2))

    @property
    def arrays(self) -> list[np.ndarray]:
        return [self.keys, self.prefixes, self.suffixes]

    def sums(self, customers: np.ndarray, tables: np.ndarray) -> list[np.ndarray]:
        """Return the dish customer, context customer and context table counts for each key."""
        parts = (
            (self.suffixes, tables),
            (self.prefixes, customers),
            (self.prefixes, tables),
        )
        return [_sum_by(indices, values, len(self.keys)) for indices, values in parts]

    def send(
        self,
        length: int,
        kind: str,
        sender: int,
        values: list[np.ndarray],
        n_shards: int,
    ) -> Iterator[ShardMessage]:
        """Send the keys and any per-key values to the parent level."""
        if length > 0:
            yield from address(length - 1, kind, sender, self.keys, values, n_shards)

    def report(
        self,
        length: int,
        sender: int,
        customers: np.ndarray,
        tables: np.ndarray,
        n_shards: int,
    ) -> Iterator[ShardMessage]:
        """Send `sums` to the parent level in key order, omitting the keys it already has."""
        for msg in self.send(
            length, REPORT, sender, self.sums(customers, tables), n_shards
        ):
            yield replace(msg, keys=EMPTY_KEYS)


def _aggregate_reports(
    reports: list[ShardMessage], indices: list[np.ndarray], size: int
) -> list[np.ndarray]:
    if not reports:
        return list(np.zeros((3, size), np.int64))
    all_indices = np.concatenate(indices)
    return [
        _sum_by(all_indices, values, size + 1)[:-1] for values in concat_values(reports)
    ]


def _build_replies(
    reports: list[ShardMessage], indices: list[np.ndarray], draws: list[np.ndarray]
) -> Iterator[ShardMessage]:
    """Reply to each report with `draws[0]` for its dishes and `draws[1:]` for its contexts."""
    dish_draws, *context_draws = (np.append(array, 0) for array in draws)
    for report, key_indices in zip(reports, indices, strict=True):
        customers, _, context_tables = report.values
        dish_indices, context_indices = (
            key_indices[customers > 0],
            key_indices[context_tables > 0],
        )
        values = [
            dish_draws[dish_indices],
            *(array[context_indices] for array in context_draws),
        ]
        yield ShardMessage(
            report.length + 1, report.sender, REPLY, report.shard, EMPTY_KEYS, values
        )


def _dense_ranks(indices: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each index."""
    return (np.cumsum(np.bincount(indices) > 0) - 1)[indices]


def _sum_by(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)
