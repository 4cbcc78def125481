import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelwise.llm import queries
from panelwise.llm.pitman_yor import model, ngrams, parcels, seating
from panelwise.llm.pitman_yor.model import PitmanYorModel
from panelwise.llm.pitman_yor.seating import Settings
from panelwise.sources.storage import ADAPTIVE_SETTING, Workspace
from tests.llm.corpus import read_documents, collect_sorted, create_documents_df
from tests.support import assert_same_rows, get_executed_plan

TRIGRAMS = Settings(order=3, discount=0.6, strength=2.0, burn_in=1, samples=2)
END_TOKEN = ""


def tokenize_text(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END_TOKEN]


def chain_text(seed: int) -> str:
    """Generate synthetic text from a mostly deterministic second-order Markov chain."""
    rng = random.Random(seed)
    words = [rng.randrange(7), rng.randrange(7)]
    for _ in range(40):
        words.append(rng.randrange(30) if rng.random() < 0.05 else sum(words[-2:]) % 7)
    return " ".join(f"w{word}" for word in words)


TRAINING_TEXTS = [None, "", "Once", *map(chain_text, range(60)), chain_text(0)]


def extract_ngrams(text: str | None) -> list[tuple[str, ...]]:
    """Return each token with up to two preceding tokens, including the start-of-text marker."""
    tokens = [END_TOKEN, *tokenize_text(text)]
    return [tuple(tokens[max(0, i - 2) : i + 1]) for i in range(1, len(tokens))]


@pytest.fixture(scope="module")
def fitted(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(model, "BYTES_PER_PART", 5_000)
        yield PitmanYorModel.fit(create_documents_df(spark, TRAINING_TEXTS), TRIGRAMS)


@pytest.fixture(scope="module")
def seatings(fitted) -> list[dict]:
    """Return per-sample customer and table counts for each n-gram, then its totals as a context."""
    counts_by_key, messages_by_kind = {}, parcels.group_by_kind(fitted.shards.toArrow())
    for message in messages_by_kind[seating.SEATED] + messages_by_kind[seating.SINGLES]:
        values = np.array(message.values[1:] or np.ones((8, len(message.keys))), int)
        counts_by_key |= dict(
            zip(message.keys.tolist(), values.T.reshape(-1, 2, 4).tolist())
        )

    def hash_ngram(ngram: tuple) -> np.ndarray:
        if len(ngram) > 1:
            return ngrams.combine_keys(
                hash_ngram(ngram[:-1]), hash_ngram(ngram[1:]), fitted.n_shards
            )
        word = "".join(ngram).encode()
        return len(ngram) * ngrams.hash_words(
            word, np.array([0]), np.array([len(word)])
        )

    seen_ngrams = {
        g[start:]
        for text in TRAINING_TEXTS
        for g in extract_ngrams(text)
        for start in range(len(g) + 1)
    }
    assert len(seen_ngrams) == len(counts_by_key) and fitted.n_shards > 1
    return [
        {g: counts_by_key[int(hash_ngram(g)[0])][sample] for g in seen_ngrams}
        for sample in range(2)
    ]


def test_samples_have_consistent_customer_and_table_counts(seatings):
    for sample in seatings:
        expected_customers = Counter(
            ngram for text in TRAINING_TEXTS for ngram in extract_ngrams(text)
        )
        context_customers = Counter()
        context_tables = Counter()
        for ngram, (customers, tables, _, _) in sample.items():
            assert 1 <= tables <= customers
            if ngram:
                expected_customers[ngram[1:]] += tables
                context_customers[ngram[:-1]] += customers
                context_tables[ngram[:-1]] += tables
        assert {g: sample[g][0] for g in sample} == expected_customers
        for context in context_customers:
            assert sample[context][2:] == [
                context_customers[context],
                context_tables[context],
            ]
    assert seatings[0] != seatings[1]


def test_scores_average_predictive_probabilities_across_samples(
    spark, fitted, seatings
):
    def compute_probability(ngram: tuple, sample: dict) -> float:
        if not ngram:
            return 1 / (fitted.n_words + 1)
        customers, tables = sample.get(ngram, [0] * 4)[:2]
        context_customers, context_tables = sample.get(ngram[:-1], [0] * 4)[2:]
        backoff_mass = (2.0 + 0.6 * context_tables) * compute_probability(
            ngram[1:], sample
        )
        return (customers - 0.6 * tables + backoff_mass) / (2.0 + context_customers)

    texts = [None, "ONCE w1 never w1 w1", *map(chain_text, range(50, 110))]
    for row, text in zip(
        collect_sorted(fitted.score(create_documents_df(spark, texts))),
        texts,
        strict=True,
    ):
        mean_probs = [
            np.mean([compute_probability(g, sample) for sample in seatings])
            for g in extract_ngrams(text)
        ]
        assert row.score == pytest.approx(np.log10(mean_probs).sum(), rel=1e-9)
        assert row.perplexity == pytest.approx(10 ** (-row.score / len(mean_probs)))


def test_held_out_scores_beat_unigram_baseline_and_shuffled_texts(spark, fitted):
    held_out_texts = [chain_text(seed) for seed in range(500, 520)]
    shuffled_texts = [
        " ".join(random.Random(0).sample(text.split(), 42)) for text in held_out_texts
    ]
    rows = collect_sorted(
        fitted.score(create_documents_df(spark, held_out_texts + shuffled_texts))
    )
    assert sum(row.score for row in rows[:20]) > 0.6 * sum(
        row.base_score for row in rows[:20]
    )
    perplexities = [row.perplexity for row in rows]
    assert 3 * np.median(perplexities[:20]) < np.median(perplexities[20:])


def test_save_and_load_preserves_scores_with_duplicate_rows_and_conflicting_columns(
    spark, fitted, tmp_path
):
    fitted.save(str(tmp_path / "model"))
    docs = create_documents_df(spark, ["w1 w2 w3"] * 2).selectExpr(
        "int(NULL) AS block", "text", "1 AS score"
    )
    loaded = PitmanYorModel.load(spark, str(tmp_path / "model"))
    scores = loaded.score(docs, ["block", "score"]).toArrow()
    assert scores["n_known"].to_pylist() == [4, 4]
    assert_same_rows(scores, fitted.score(docs, ["block"]))


def test_model_fitted_on_empty_corpus_has_no_known_tokens(spark):
    empty_model = PitmanYorModel.fit(
        create_documents_df(spark, []), Settings(order=1, burn_in=0, samples=1)
    )
    assert empty_model.score(create_documents_df(spark, ["two words"])).collect() == [
        (0, 3, 0, 0, 0, 1)
    ]


def test_sampled_table_counts_match_exact_distribution():
    discount = 0.7
    rate = 1.3
    weights = Counter({(1,): 1.0})
    for _ in range(5):
        previous_weights, weights = weights, Counter()
        for sizes, weight in previous_weights.items():
            weights[(*sizes, 1)] += weight * rate
            for i, size in enumerate(sizes):
                weights[(*sizes[:i], size + 1, *sizes[i + 1 :])] += weight * (
                    size - discount
                )
    expected = np.bincount([*map(len, weights)], [*weights.values()]) / weights.total()
    customers = np.full(100_000, 6)
    rates = np.full(100_000, rate)
    tables = seating.sample_tables(customers, rates, discount, np.random.default_rng(0))
    assert np.bincount(tables) / len(tables) == pytest.approx(expected, abs=0.005)


@pytest.mark.parametrize("rate", [0.0, 0.01, 3.0, 40.0, 1e3, 1e9])
def test_approximate_table_sampling_is_close_to_exact_for_large_counts(
    monkeypatch, rate
):
    def estimate_mean_tables() -> float:
        customers = np.full(2_000, 400)
        rates = np.full(2_000, rate)
        return seating.sample_tables(
            customers, rates, 0.8, np.random.default_rng(0)
        ).mean()

    approximate_mean = estimate_mean_tables()
    monkeypatch.setattr(seating, "MAX_EXACT_CUSTOMERS", 400)
    assert approximate_mean == pytest.approx(estimate_mean_tables(), rel=0.06)


@pytest.mark.parametrize("tables", ["tiny", "odd_corpus"])
def test_counts_and_base_scores_match_brute_force(spark, request, monkeypatch, tables):
    monkeypatch.setattr(model, "BYTES_PER_PART", 100_000)
    data_dir = request.getfixturevalue(tables)
    tokens_by_doc = {
        doc["doc_id"]: tokenize_text(doc["text"]) for doc in read_documents(data_dir)
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    rows = collect_sorted(queries.language_model_scores(spark, data_dir))
    for row, (doc_id, tokens) in zip(rows, tokens_by_doc.items(), strict=True):
        base_score = sum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert row[:6] == (
            doc_id,
            doc_id in held_out_ids,
            len(tokens),
            n_known,
            total,
            pytest.approx(base_score),
        )
        assert -math.inf < row.score < 0


def test_chunked_scoring_bounds_memory_per_token_and_preserves_scores(monkeypatch):
    rng = random.Random(0)
    texts = [
        " ".join(map(str, rng.choices(range(40), k=200))).encode() for _ in range(2_000)
    ]
    rows = pa.table({"block": [0] * len(texts), "bytes": texts})
    scorer = model._Scorer(Settings(), n_shards=1, n_tokens=1_000, n_words=40)
    responses = []
    for lookup in parcels.group_by_kind(scorer.ask(rows))["question"]:
        counts = [(lookup.keys % 251 + 1).astype(np.uint8)] * (
            1 + 4 * Settings().samples
        )
        responses.append(
            parcels.ShardMessage(
                lookup.length, 0, "answer", 0, parcels.EMPTY_KEYS, counts
            )
        )
    expected = scorer.score(rows, parcels.to_table(responses))
    monkeypatch.setattr(model, "BYTES_PER_PIECE", 20_000, raising=False)
    tracemalloc.start()
    try:
        chunked_scores = scorer.score(rows, parcels.to_table(responses))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert chunked_scores.equals(expected) and peak_bytes < 32 * 200 * len(texts)


def test_bigram_counts_are_emitted_without_per_bigram_keys():
    rng = random.Random(0)
    texts = [" ".join(map(str, rng.choices(range(300), k=200))) for _ in range(500)]
    n_bigrams = len({ngram[-2:] for text in texts for ngram in extract_ngrams(text)})
    input_batch = pa.record_batch({"bytes": [text.encode() for text in texts]})
    output_batches = model._count_ngrams(iter([input_batch]), order=2, n_shards=2)
    assert sum(batch.nbytes for batch in output_batches) < 5 * n_bigrams


def test_sampler_step_does_not_shuffle_chain_state_or_keys(spark, monkeypatch):
    original_store = Workspace.store
    plans = []
    kinds_with_keys = []

    def store_spy(workspace, df):
        stored_df = original_store(workspace, df)
        plans.append(get_executed_plan(df))
        kinds_with_keys.append(
            {
                row.kind
                for row in stored_df.filter("n_keys > 0").select("kind").collect()
            }
        )
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_spy)
    monkeypatch.setattr(model, "BYTES_PER_PART", 5_000)
    PitmanYorModel.fit(
        create_documents_df(spark, TRAINING_TEXTS), Settings(burn_in=0, samples=2)
    )
    assert kinds_with_keys[1:-1] == [set(), set(), {seating.SEATED}]
    assert {plan.count("Exchange") for plan in plans[1:-1]} == {model.STEPS_PER_TABLE}
    assert spark.conf.get(ADAPTIVE_SETTING) == "true"


def test_seeded_scores_are_reproducible_for_null_empty_and_duplicate_rows(
    spark, fitted
):
    rows = [(None, None), (1, ""), (None, "ONCE never"), *[(2, chain_text(0))] * 2]
    scored_rows = fitted.score(
        spark.createDataFrame(rows, "doc_id long, text string")
    ).collect()
    expected = (
        [-8.127788665208904] * 2 + [-5.791516205272682] + [-1.4378508991127246] * 2
    )
    assert sorted(row.score for row in scored_rows) == pytest.approx(
        expected, rel=1e-12
    )
