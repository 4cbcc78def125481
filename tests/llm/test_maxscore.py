import math
import operator

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelwise.llm import maxscore, queries, queries_sql
from panelwise.sources.tables import create_local_df
from tests.llm.corpus import run_sql
from tests.support import assert_same_rows


def reference_matches(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    matches = []
    for query_id, query in sorted(vectors.items()):
        dot_products = {
            key: sum(map(operator.mul, query, vector))
            for key, vector in vectors.items()
        }
        scores = {
            key: max(-(2**63), min(2**63 - 1, score))
            for key, score in dot_products.items()
        }
        top_k_ids = sorted(
            vectors.keys() - {query_id}, key=lambda key: (-scores[key], key)
        )[:k]
        matches += [
            (query_id, rank, key, scores[key])
            for rank, key in enumerate(top_k_ids, start=1)
        ]
    return matches


def create_vectors_df(spark, vectors, element_type="long"):
    rows = [
        {"vec_id": key, "vector": vector, "score": 1, "id": 2}
        for key, vector in vectors
    ]
    return create_local_df(
        spark, rows, f"vec_id long, vector array<{element_type}>, score int, id int"
    )


def contenders(weights: np.ndarray, query: np.ndarray, k: int, is_allowed: np.ndarray):
    """Return top-k candidates and their scores from a weight matrix with one row per term."""
    terms, vector_ids = np.nonzero(weights)
    index = maxscore.InvertedIndex(
        vector_ids, terms, weights[terms, vector_ids], *weights.T.shape
    )
    return index.contenders(np.flatnonzero(query), query[query != 0], k, is_allowed)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 10**6), st.sampled_from([0.1, 1.0]), st.sampled_from([-9, -1, 0]))
def test_pruning_preserves_top_k_including_ties(seed, density, min_weight):
    rng = np.random.default_rng(seed)
    n_vectors = rng.integers(1, 80)
    k = rng.integers(1, 6)
    weights = rng.integers(min_weight, 4, (12, n_vectors)) * (
        rng.random((12, n_vectors)) < density
    )
    query = rng.integers(min_weight, 6, 12)
    is_allowed = rng.random(n_vectors) < 0.9
    candidates, scores = contenders(weights, query, k, is_allowed)
    exact_scores = query @ weights
    assert (
        scores.tolist() == exact_scores[candidates].tolist()
        and is_allowed[candidates].all()
    )
    if is_allowed.any():
        kth_best = np.sort(exact_scores[is_allowed])[-k:][0]
        assert set(np.flatnonzero(is_allowed & (exact_scores >= kth_best))) <= set(
            candidates
        )


def test_most_candidates_are_pruned():
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 100, (30, 5_000)) * (rng.random((30, 5_000)) < 0.02)
    candidates, _ = contenders(weights, np.arange(30), 5, np.ones(5_000, bool))
    assert 5 <= len(candidates) < 250


def test_skips_postings_of_frequent_low_weight_terms(monkeypatch):
    rng = np.random.default_rng(0)
    traversed_terms = []
    original_postings = maxscore.InvertedIndex.postings
    rare_weights = rng.integers(50, 100, (3, 5_000)) * (rng.random((3, 5_000)) < 0.01)
    weights = np.vstack([rare_weights, rng.integers(0, 3, (20, 5_000))])

    def postings_spy(index, term):
        traversed_terms.append(term)
        return original_postings(index, term)

    monkeypatch.setattr(maxscore.InvertedIndex, "postings", postings_spy)
    _, scores = contenders(weights, np.ones(23, np.int64), 5, np.ones(5_000, bool))
    assert sorted(traversed_terms) == [0, 1, 2]
    assert sorted(scores)[-5:] == sorted(weights.sum(axis=0))[-5:]


def test_sparse_map_vectors_match_dense_array_results(spark, monkeypatch):
    monkeypatch.setattr(maxscore, "COMPONENTS_PER_SHARD", 150)
    monkeypatch.setattr(maxscore, "COMPONENTS_PER_BLOCK", 250)
    rng = np.random.default_rng(2)
    dense = rng.integers(-3, 9, (80, 200)) * (
        rng.random((80, 200)) < 1 / np.arange(2, 202)
    )
    vectors = dict(enumerate(dense.tolist())) | {80: []}
    sparse_rows = [
        (key, {f"é{n}": x for n, x in enumerate(vector) if x})
        for key, vector in vectors.items()
    ]
    sparse_rows += [(81, None), (82, {"é1": None})]
    df = spark.createDataFrame(sparse_rows, "vec_id long, vector map<string, int>")
    assert sorted(maxscore.top_matches(df, df, k=3).collect()) == reference_matches(
        vectors, 3
    )
    with pytest.raises(ValueError, match="both maps"):
        maxscore.top_matches(df, create_vectors_df(spark, []))


def test_duplicate_rows_and_keys_do_not_skew_shards(spark):
    df = spark.range(3_000).selectExpr(
        "0 AS vec_id", "array(IF(id % 3 = 0, 0, id)) AS vector"
    )
    sharded_df, _ = maxscore._assign_partitions(
        df, "vec_id", "vector", "shard", 600, 10
    )
    shard_sizes = [size for _, size in sharded_df.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == 2_010 and max(shard_sizes) < 300


def test_top_matches_across_shards_and_blocks_with_ties_and_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(maxscore, "COMPONENTS_PER_SHARD", 300)
    monkeypatch.setattr(maxscore, "COMPONENTS_PER_BLOCK", 500)
    rng = np.random.default_rng(1)
    vectors = {
        n: [2] * 8 if n % 3 == 0 else rng.integers(-3, 4, 8).tolist()
        for n in range(150)
    }
    df = create_vectors_df(spark, vectors.items())
    assert sorted(maxscore.top_matches(df, df, k=4).collect()) == reference_matches(
        vectors, 4
    )


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_vectors = {
        0: [0.5, -0.3],
        1: [],
        2: [0.0, 0.0],
        3: [1.0],
        4: [-(2.0**40), 2.0**40],
        5: [2.0**40],
    }
    invalid_vectors = {
        6: None,
        7: [None, 1.0],
        8: [math.nan],
        9: [-math.inf],
        None: [1.0],
    }
    df = create_vectors_df(spark, (valid_vectors | invalid_vectors).items(), "float")
    df = df.withColumn("vector", maxscore.quantise(F.col("vector"), 1_024))
    quantised = {
        key: [math.floor(1_024 * x) for x in vector]
        for key, vector in valid_vectors.items()
    }
    for k in (1, 10):
        assert sorted(maxscore.top_matches(df, df, k).collect()) == reference_matches(
            quantised, k
        )


def test_duplicate_rows_with_self_matches_enabled(spark):
    df = create_vectors_df(spark, [(1, [3]), (1, [3]), (2, [1])])
    matches = maxscore.top_matches(df.filter("vec_id = 1"), df, skip_own=False)
    assert sorted(matches.collect()) == [(1, 1, 1, 9), (1, 2, 1, 9), (1, 3, 2, 3)]


def test_nearest_embeddings_match_sql(spark, small):
    expected = run_sql(queries_sql.NEAREST_EMBEDDINGS, small, "embeddings")
    assert_same_rows(queries.nearest_embeddings(spark, small), expected)


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        maxscore.top_matches(
            create_vectors_df(spark, []), create_vectors_df(spark, []), k=0
        )
