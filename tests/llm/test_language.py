import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwise.llm import queries
from panelwise.llm.byte_cnn import ByteCnn
from panelwise.llm.language import LanguageIdentifier
from tests.llm.corpus import (
    SYLLABLES,
    read_documents,
    collect_sorted,
    generate_text,
    create_documents_df,
)


@pytest.fixture(scope="module")
def labelled(spark):
    doc_counts = {"north": 200, "south": 20, "east": 5}
    rows = [
        (generate_text(n, 60, lang), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [(None, "north"), ("123", "digits"), (generate_text(0, 60), None)]
    return spark.createDataFrame(rows, "text string, lang string").coalesce(2)


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.fit(labelled, max_windows=300, steps=100)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = ByteCnn.random((1, 3), 2, 3, rng)
    *filter_banks, weights, biases = (
        param.astype(np.float64) for param in initial_network.parameters
    )
    network = ByteCnn(filter_banks, weights, biases)
    windows = rng.integers(97, 103, (5, 9))
    labels = rng.integers(3, size=5)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for param, gradient in zip(network.parameters, network.gradients(windows, labels)):
        direction = rng.normal(size=param.shape)
        base_loss = compute_loss()
        param += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_classifies_unseen_texts_including_minority_languages(spark, identifier):
    expected = [language for language in SYLLABLES for _ in range(10)]
    docs = create_documents_df(
        spark,
        (
            generate_text(900 + n, 5 + n, language)
            for n, language in enumerate(expected)
        ),
    )
    rows = collect_sorted(identifier.predict(docs))
    assert [row.lang_pred for row in rows] == expected
    assert all(0.5 < row.score <= 1 for row in rows)
    assert identifier.languages == sorted(SYLLABLES)


def test_prediction_uses_full_text(spark, identifier):
    mixed_text = (
        f"{generate_text(1, 8_000, 'north')} {generate_text(2, 20_000, 'south')}"
    )
    (row,) = identifier.predict(create_documents_df(spark, [mixed_text])).collect()
    assert row.lang_pred == "south" and 0.6 < row.score < 0.85


def test_predicts_undetermined_without_letters_and_overwrites_conflicting_columns(
    spark, identifier
):
    docs = create_documents_df(spark, [None, "", "12 + 3 🙂"]).withColumn(
        "score", F.lit("mine")
    )
    rows = identifier.predict(docs.union(docs)).select("lang_pred", "score").collect()
    assert rows == [("und", 0.0)] * 6


def test_fit_is_independent_of_row_order(labelled, identifier):
    refitted = LanguageIdentifier.fit(
        labelled.repartition(3), max_windows=300, steps=100
    )
    assert all(
        map(np.array_equal, refitted.network.parameters, identifier.network.parameters)
    )


@pytest.mark.parametrize(
    ("language", "expected"), [("east", ("east", 1.0)), ("?", ("und", 0.0))]
)
def test_fit_handles_single_language_or_empty_training_set(
    spark, labelled, language, expected
):
    identifier = LanguageIdentifier.fit(labelled.filter(F.col("lang") == language))
    assert (
        identifier.predict(create_documents_df(spark, ["word"])).first()[2:] == expected
    )


def test_accuracy_on_held_out_documents(spark, small):
    pairs = zip(
        collect_sorted(queries.predicted_languages(spark, small)), read_documents(small)
    )
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out])
        > 0.98
    )
