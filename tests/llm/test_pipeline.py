import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import get_executed_plan

PASSAGE = generate_text(99, 51)
CLEAN_TEXTS = {
    n: generate_text(n, 300, ["north", "south", "east"][n % 3]) for n in range(12)
}
LONG_TEXT = generate_text(50, 6_000)
EXTRA_COLUMNS = {
    "kept": "a",
    "score": "b",
    "fingerprint": "c",
    "doc": "d",
    "length": "e",
    "a.b": "f",
}


def row(doc_id: int | None, text: str | None, lang: str | None = None) -> dict:
    return dict(
        doc_id=doc_id,
        text=text,
        lang=lang,
        n_chars=text and len(text) or None,
        **EXTRA_COLUMNS,
    )


# Synthetic corpus with one type of data quality issue per pipeline stage.
MIXED_LANGUAGE_TEXT = " ".join(
    [
        generate_text(70, 330, "north"),
        generate_text(71, 230, "south"),
        generate_text(72, 180, "east"),
    ]
)
ROWS = [
    *(
        row(n, text, ["north", "south", "east"][n % 3])
        for n, text in CLEAN_TEXTS.items()
    ),
    row(3, CLEAN_TEXTS[3], "north"),
    row(None, generate_text(40, 100)),
    row(None, CLEAN_TEXTS[0]),
    *(
        row(100 + n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, CLEAN_TEXTS[1].upper()])
    ),
    row(200, MIXED_LANGUAGE_TEXT),
    row(300, LONG_TEXT),
    row(301, f"{LONG_TEXT} more"),
    row(400, f"{generate_text(60, 200)}:{PASSAGE}"),
    row(401, f"{PASSAGE};{generate_text(61, 200)}"),
    row(402, PASSAGE),
]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, pa.Table]:
    data_dir = tmp_path_factory.mktemp("pipeline")
    pq.write_table(pa.Table.from_pylist(ROWS), data_dir / "documents.parquet")
    corpus_pipeline.run_with_checkpoints(spark, str(data_dir), str(data_dir / "out"))
    return {
        name: pq.read_table(data_dir / "out" / name)
        for name, _ in corpus_pipeline.STAGES
    }


def get_sorted_doc_ids(table: pa.Table) -> list[int]:
    return sorted(table["doc_id"].fill_null(-1).to_pylist())


def test_each_stage_removes_only_its_targeted_quality_issue(stages):
    valid_ids = sorted([-1, -1, 3, *CLEAN_TEXTS, 300, 301, 400, 401, 402])
    assert get_sorted_doc_ids(stages["quality_rules"]) == sorted([*valid_ids, 200])
    assert get_sorted_doc_ids(stages["language_id"]) == valid_ids
    assert get_sorted_doc_ids(stages["simhash_near_dedup"]) == [
        -1,
        *CLEAN_TEXTS,
        300,
        400,
        401,
        402,
    ]
    deduplicated_docs = {
        doc["doc_id"]: doc for doc in stages["suffix_array_dedup"].to_pylist()
    }
    trimmed_texts = {
        400: f"{generate_text(60, 200)}:",
        401: f";{generate_text(61, 200)}",
    }
    expected = (
        CLEAN_TEXTS | {None: generate_text(40, 100), 300: LONG_TEXT} | trimmed_texts
    )
    assert {
        doc_id: doc["text"] for doc_id, doc in deduplicated_docs.items()
    } == expected
    assert all(doc["n_chars"] == len(doc["text"]) for doc in deduplicated_docs.values())
    assert set(stages["packing"]["doc_id"].to_pylist()) == set(expected)


def test_extra_columns_pass_through_unchanged(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].schema == pa.Table.from_pylist(ROWS).schema
        assert all(
            EXTRA_COLUMNS.items() <= doc.items() for doc in stages[name].to_pylist()
        )


def test_drop_near_duplicates_does_not_shuffle_after_join(spark, odd_corpus):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet").hint("merge")
    plan = get_executed_plan(
        corpus_pipeline.drop_near_duplicates(spark, docs, odd_corpus)
    )
    after_join, join, _ = plan.partition("SortMergeJoin")
    assert join and "Exchange" not in after_join


def test_language_filter_without_labels_keeps_texts_with_letters(spark):
    docs = spark.createDataFrame(
        [("word", None), ("12", None)], "text string, lang string"
    )
    assert corpus_pipeline.drop_unclear_language(spark, docs, "").collect() == [
        ("word", None)
    ]


def test_empty_corpus_produces_no_chunks(spark, no_corpus):
    assert corpus_pipeline.run(spark, no_corpus).collect() == []
