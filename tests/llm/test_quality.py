import pytest
from pyspark.sql import functions as F

from panelwise.llm import queries, queries_sql
from panelwise.llm.quality import (
    WEB_TEXT_RULES,
    Rule,
    RuleProfile,
    TextMetrics,
    apply_quality_rules,
    profile_rules,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted,
    generate_text,
    run_sql,
    create_documents_df,
)
from tests.support import assert_same_rows

CLEAN_TEXT = generate_text(0, 120)
# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(0, 49),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": "\n".join([generate_text(1, 50), *[generate_text(2, 20)] * 4]),
    "dominant_word": CLEAN_TEXT.replace(" ", " buy "),
    "odd_word_length": " ".join(word * 3 for word in CLEAN_TEXT.split()),
    "many_symbols": CLEAN_TEXT.replace(" ", "$ "),
    "few_lettered_words": " ".join(
        f"{word} {n:04}" for n, word in enumerate(CLEAN_TEXT.split())
    ),
    "mostly_capitals": CLEAN_TEXT.upper(),
}


@pytest.mark.parametrize("rule", WEB_TEXT_RULES, ids=lambda rule: rule.name)
def test_rule_rejects_low_quality_text_and_accepts_clean_text(rule):
    assert rule.rejects(TextMetrics(LOW_QUALITY_TEXTS[rule.name].encode()))
    for language in SYLLABLES:
        for n_words in (50, 20_000):
            assert not rule.rejects(
                TextMetrics(generate_text(3, n_words, language).encode())
            )


@pytest.mark.parametrize(
    ("text", "expected"),
    [("a b", 0), ("a a a", 0), ("a a a a", 4), ("a b c x a b c d", 6)],
)
def test_words_in_repeated_phrases_are_counted_once(text, expected):
    assert TextMetrics(text.encode()).n_repeat_words == expected


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    seconds_by_rule = {"slow": 50.0, "quick": 1.0, "redundant": 2.0, "rare": 1.0}
    outcomes = {
        frozenset({"quick", "redundant", "slow"}): 40,
        frozenset({"slow"}): 20,
        frozenset({"rare"}): 1,
    }
    ordered_rules = RuleProfile(seconds_by_rule, outcomes).best_order(
        [Rule(name, bool) for name in seconds_by_rule]
    )
    assert [rule.name for rule in ordered_rules] == [
        "quick",
        "rare",
        "slow",
        "redundant",
    ]


def test_expensive_rule_runs_only_on_rows_passing_cheap_rule(spark):
    call_count = spark.sparkContext.accumulator(0)

    def expensive_predicate(metrics) -> bool:
        call_count.add(1)
        return sum(range(300_000)) > 0 and metrics.n_words != 2

    rules = [
        Rule("costly", expensive_predicate),
        Rule("cheap", lambda metrics: metrics.n_words < 2),
    ]
    docs = create_documents_df(spark, ["a"] * 30 + ["a b"] * 8 + ["a b c"] * 2)
    assert sorted(profile_rules(docs, rules).outcomes.values()) == [2, 8, 30]
    result_df = apply_quality_rules(docs, rules)
    profiling_calls = call_count.value
    reasons = [row.rejected_by for row in collect_sorted(result_df)]
    assert reasons == ["cheap"] * 30 + [None] * 8 + ["costly"] * 2
    assert call_count.value - profiling_calls == 10


def test_overwrites_conflicting_columns_and_preserves_duplicate_rows(spark):
    docs = create_documents_df(spark, [None, CLEAN_TEXT]).withColumns(
        {"kept": F.lit("x"), "a.b": F.lit(1)}
    )
    result_df = apply_quality_rules(docs.union(docs), measures=["n_words"]).drop(
        "text", "rejected_by"
    )
    assert collect_sorted(result_df) == [(0, False, 1, 0)] * 2 + [(1, True, 1, 120)] * 2


@pytest.mark.parametrize("tables", ["tiny", "odd_corpus"])
def test_quality_verdicts_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(queries_sql.QUALITY_VERDICTS, data_dir, "documents")
    assert_same_rows(queries.quality_verdicts(spark, data_dir), expected)


def test_quality_verdicts_agree_with_labels(spark, small):
    labels_df = spark.read.parquet(f"{small}/labels.parquet")
    result_df = (
        queries.quality_verdicts(spark, small)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        result_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
