"""Text quality filters, run as a cascade that short-circuits on the first rejection.

Rule order affects only the runtime, never which texts are kept. It is chosen by profiling each
rule's cost and rejections on a sample. The thresholds are the usual ones for web text (Rae et al.
2021), excluding the English-specific rules.
"""

import string
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.frames import add_batch_columns, repartition_small_input, text_bytes

# ASCII character classes used by the metrics.
WHITESPACE = string.whitespace.encode()
SYMBOLS = b"#*$%&|<>"
CAPITALS = string.ascii_uppercase.encode()
DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


class TextMetrics:
    """Lazily computed quality metrics for one text.

    Words are split on ASCII whitespace, and lines on line feeds.
    """

    def __init__(self, raw: bytes):
        self.raw = raw

    def count_of(self, characters: bytes) -> int:
        """Count occurrences of any of the given ASCII characters."""
        return len(self.raw) - len(self.raw.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines."""
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.raw.decode(errors="replace")) - self.count_of(WHITESPACE)

    @cached_property
    def n_symbols(self) -> int:
        return self.count_of(SYMBOLS)

    @property
    def n_lettered_words(self) -> int:
        """Number of words containing a character other than ASCII digits and punctuation."""
        return len(self.raw.translate(None, DIGITS_AND_PUNCTUATION).split())

    @property
    def top_word_count(self) -> int:
        return max(Counter(self.words).values(), default=0)

    @property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @property
    def dup_line_bytes(self) -> int:
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by any occurrence of a repeated trigram."""
        trigrams = zip(self.words, self.words[1:], self.words[2:])
        first_seen = np.fromiter(map({}.setdefault, trigrams, count()), np.int64)
        is_repeated = np.bincount(first_seen)[first_seen] > 1
        return (
            np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
            if is_repeated.any()
            else 0
        )


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate. It must handle any text, since rules can run in any order."""

    name: str
    rejects: Callable[[TextMetrics], bool]


WEB_TEXT_RULES = (
    Rule("too_few_words", lambda m: m.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda m: 100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words,
    ),
    Rule("repeated_lines", lambda m: m.dup_line_bytes > 0.3 * len(m.raw)),
    Rule("dominant_word", lambda m: m.top_word_count > 0.3 * m.n_words),
    Rule(
        "odd_word_length", lambda m: not 3 * m.n_words <= m.word_chars <= 10 * m.n_words
    ),
    Rule("many_symbols", lambda m: m.n_symbols > 0.1 * m.n_words),
    Rule("few_lettered_words", lambda m: m.n_lettered_words < 0.8 * m.n_words),
    Rule("mostly_capitals", lambda m: m.count_of(CAPITALS) > 0.4 * m.word_chars),
)


@dataclass(frozen=True)
class RuleProfile:
    """Rule timings and rejection counts measured on a sample.

    `seconds` is each rule's total runtime in isolation. `outcomes` counts texts by the set of
    rules that reject them, which shows where rules overlap.
    """

    seconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def best_order(self, rules: Sequence[Rule]) -> list[Rule]:
        """Order rules greedily by rejections per second among the texts not yet rejected.

        Ties go to the cheapest rule.
        """
        pending_rules = sorted(rules, key=lambda rule: self.seconds[rule.name])
        remaining_outcomes, ordered_rules = dict(self.outcomes), []

        def rejections_per_second(rule: Rule) -> float:
            n_rejected = sum(
                n for names, n in remaining_outcomes.items() if rule.name in names
            )
            return n_rejected / max(self.seconds[rule.name], 1e-9)

        while pending_rules:
            best = max(pending_rules, key=rejections_per_second)
            pending_rules.remove(best)
            ordered_rules.append(best)
            remaining_outcomes = {
                names: n
                for names, n in remaining_outcomes.items()
                if best.name not in names
            }
        return ordered_rules


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    text_col: str = "text",
    sample_size: int = 2_000,
) -> RuleProfile:
    """Profile each rule on the executors, sampling about `sample_size` texts across the table."""

    def profile_text(raw: bytes) -> tuple[list[str], list[float]]:
        rejected_by, seconds = [], []
        for rule in rules:
            start_time = time.perf_counter()
            if rule.rejects(TextMetrics(raw)):
                rejected_by.append(rule.name)
            seconds.append(time.perf_counter() - start_time)
        return rejected_by, seconds

    def profile_batch(texts: pa.Array):
        return zip(*map(profile_text, texts.to_pylist()))

    sample_df = docs.select(text_col).sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    schema = "rejected_by array<string>, seconds array<double>"
    total_seconds = F.array(*(F.sum(F.col("seconds")[i]) for i in range(len(rules))))
    groups = (
        add_batch_columns(
            repartition_small_input(sample_df),
            text_bytes(text_col),
            schema,
            lambda: profile_batch,
        )
        .groupBy("rejected_by")
        .agg(F.count("*").alias("n_texts"), total_seconds.alias("seconds"))
        .collect()
    )
    return RuleProfile(
        {
            rule.name: sum(group.seconds[i] for group in groups)
            for i, rule in enumerate(rules)
        },
        {frozenset(group.rejected_by): group.n_texts for group in groups},
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = WEB_TEXT_RULES,
    measures: Sequence[str] = (),
    text_col: str = "text",
    sample_size: int = 2_000,
) -> DataFrame:
    """Add `kept`, `rejected_by` and the integer `TextMetrics` attributes named in `measures`.

    `rejected_by` is the first rule that rejected the text. If several rules would reject it, the
    value can vary between runs because rule order depends on timings. `kept` is deterministic.

    Null text is treated as empty and so has too few words. Every row, including duplicates, is
    evaluated independently on its full text, so evaluation needs no shuffle. Existing columns with
    the output names are overwritten and all others are preserved.
    """
    ordered_rules = profile_rules(docs, rules, text_col, sample_size).best_order(rules)

    def evaluate_text(raw: bytes) -> tuple:
        metrics = TextMetrics(raw)
        reason = next(
            (rule.name for rule in ordered_rules if rule.rejects(metrics)), None
        )
        return reason is None, reason, *(getattr(metrics, name) for name in measures)

    def evaluate_batch(texts: pa.Array):
        return zip(*map(evaluate_text, texts.to_pylist()))

    schema = ", ".join(
        ["kept boolean", "rejected_by string", *(f"{m} long" for m in measures)]
    )
    return add_batch_columns(
        repartition_small_input(docs),
        text_bytes(text_col),
        schema,
        lambda: evaluate_batch,
    )
