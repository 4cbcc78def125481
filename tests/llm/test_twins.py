"""Tests for skewed tables, where many rows share the same key or the same key and text."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelwise.llm import packing, repeats
from panelwise.llm.pitman_yor import model
from panelwise.llm.twins import salt_duplicates, split_duplicates
from panelwise.operators import lookup
from tests.llm.corpus import generate_text
from tests.llm.test_repeats import reference_remove_repeats
from tests.support import get_executed_plan

SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("broadcast_numbers", [lookup.BROADCAST_NUMBERS, 0])
def test_split_duplicates_is_null_safe_on_key_and_text(
    spark, monkeypatch, broadcast_numbers
):
    monkeypatch.setattr(lookup, "BROADCAST_NUMBERS", broadcast_numbers)
    unique = [(1, "b"), (2, "a"), (None, "b"), (None, ""), (0, "a")]
    duplicates = [(1, "a"), (None, "a"), (None, None)]
    split = split_duplicates(
        spark.createDataFrame(unique + duplicates * 3, SCHEMA), "doc_id", "text"
    )
    actual = [Counter(map(tuple, df.collect())) for df in split]
    assert actual == [
        Counter(unique),
        Counter(duplicates * 3),
        Counter(unique + duplicates),
    ]


def test_plan_has_no_union_when_keys_are_unique(spark, odd_corpus):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    unique, duplicates, distinct = split_duplicates(docs, "doc_id", "text")
    assert distinct is docs and "Union" not in get_executed_plan(
        unique.union(duplicates)
    )


def test_salts_duplicates_only_when_their_weight_exceeds_limit(spark):
    df = spark.range(30).selectExpr("id", "greatest(id, 9) AS lot")
    assert salt_duplicates(df, F.lit(1), 10) is df
    salted = salt_duplicates(df, F.lit(1), 9).collect()
    assert len({row.id for row in salted}) == len({row.lot for row in salted}) == 30


def test_duplicates_do_not_skew_shard_shared_with_near_duplicate(spark, monkeypatch):
    original_search = repeats._search_shard

    def bounded_search(shard, width):
        assert max(Counter(shard["anchor"].to_pylist()).values()) <= 4
        return original_search(shard, width)

    monkeypatch.setattr(repeats, "_search_shard", bounded_search)
    texts = [generate_text(1, 150)] * 200 + [
        f"{generate_text(2, 80)} {generate_text(1, 150)} {generate_text(3, 80)}",
        generate_text(4, 99),
    ]
    docs = spark.createDataFrame([(None, text) for text in texts], SCHEMA)
    actual = (
        repeats.remove_duplicate_substrings(docs)
        .select("removed_spans", "kept_bytes")
        .collect()
    )
    assert sorted(actual) == sorted(reference_remove_repeats(texts, 400))


def test_null_key_texts_keep_their_own_spans_on_32_bit_hash_collision(spark):
    passage = generate_text(1, 100)
    prefix = F.when(F.col("id") % 2 == 0, passage).otherwise(generate_text(2, 100))
    texts = spark.range(400_000).select(
        F.concat(prefix, F.col("id").cast("string")).alias("text")
    )
    hash_groups = texts.groupBy(F.hash("text")).agg(
        F.min("text").alias("a"), F.max("text").alias("b")
    )
    texts = [
        *hash_groups.filter("left(a, 50) != left(b, 50)").select("a", "b").first(),
        passage,
    ]
    docs = spark.createDataFrame([(None, text) for text in texts], SCHEMA)
    actual = (
        repeats.remove_duplicate_substrings(docs)
        .select("removed_spans", "kept_bytes")
        .collect()
    )
    assert sorted(actual) == sorted(reference_remove_repeats(texts, 400))


def test_pieces_with_same_key_are_ranked_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 50)
    df = spark.range(600).selectExpr("id AS piece", "7L AS length", "0L AS lot")
    ranked = packing._rank_by_length(df, {7: 600}).collect()
    assert sorted(row.rank for row in ranked) == list(range(600))
    assert max(Counter(row.group for row in ranked).values()) < 100


def test_duplicates_are_split_across_blocks_and_get_equal_scores(spark, monkeypatch):
    monkeypatch.setattr(model, "BYTES_PER_PART", 10_000)
    original_ask = model._Scorer.ask

    def bounded_ask(scorer, rows):
        assert len(rows) < 100
        return original_ask(scorer, rows)

    monkeypatch.setattr(model._Scorer, "ask", bounded_ask)
    fitted = model.PitmanYorModel.fit(
        spark.createDataFrame([(1, generate_text(1, 200))], SCHEMA)
    )
    scores = fitted.score(
        spark.createDataFrame([(None, generate_text(2, 30))] * 300, SCHEMA)
    ).collect()
    assert [row.score for row in scores] == pytest.approx([scores[0].score] * 300)
