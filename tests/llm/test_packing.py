import itertools
import math
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelwise.llm import packing, queries
from panelwise.llm.byte_bpe import ByteBpe
from panelwise.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    read_documents,
    generate_text,
    create_documents_df,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
COUNTS = st.dictionaries(st.integers(1, 40), st.integers(1, 4), max_size=5)


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.from_file(vocabulary_path(queries.BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library_ids():
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(queries.BYTE_BPE_FILE))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def assert_contiguous(chunks, capacity: int) -> int:
    """Assert that chunks are contiguous from offset 0 in each sequence; return the sequence count."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text(" \n\txy'sé1.  \u0085€") | st.text(), max_size=6))
def test_token_ids_match_tokenizers_library(tokenizer, library_ids, texts):
    ids, offsets = tokenizer.encode(to_binary_array(texts))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        *map(library_ids, texts)
    ]


def test_tokenization_matches_library_across_unicode_range(tokenizer, library_ids):
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 61)]
    text = "".join(
        f"a{chr(code_point)}'s  {chr(code_point)}1 " for code_point in code_points
    )
    assert tokenizer.encode(to_binary_array([text]))[0].tolist() == library_ids(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(vocabulary_path("word_bpe_49k.json"))


@HYPOTHESIS_SETTINGS
@given(COUNTS, st.integers(0, 70))
def test_subset_sum_solution_is_optimal(counts, capacity):
    subset = packing.solve_subset_sum(counts, capacity)
    choices = [range(0, length * n + 1, length) for length, n in counts.items()]
    sums = map(sum, itertools.product(*choices))
    assert subset <= Counter(counts)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)


def test_packing_plan_stays_small_for_billions_of_chunks():
    rng = np.random.default_rng(0)
    counts = {
        n: int(rng.integers(10**8, 2 * 10**8) * (3 - n / 512)) for n in range(1, 1_025)
    }
    plan = list(packing.plan_sequences(counts, 1_024))
    packed_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 1_024
        packed_counts.update(
            {length: copies * repeats for length, copies in pattern.items()}
        )
    assert packed_counts == counts and len(plan) < 3_000
    n_tokens = sum(length * n for length, n in counts.items())
    assert n_tokens / (1_024 * sum(repeats for _, repeats in plan)) > 0.999


@pytest.mark.parametrize(
    ("tables", "least_fill"), [("small", 0.98), ("odd_corpus", 0.95)]
)
def test_each_token_belongs_to_exactly_one_chunk(
    spark, request, library_ids, tables, least_fill
):
    data_dir = request.getfixturevalue(tables)
    chunks = sorted(queries.packed_pieces(spark, data_dir).collect())
    ids_by_doc = {
        doc["doc_id"]: [*library_ids(doc["text"]), 0]
        for doc in read_documents(data_dir)
    }
    token_counts = Counter()
    for chunk in chunks:
        token_ids = np.array(ids_by_doc[chunk.doc_id], "<u4")
        assert (chunk.start, chunk.doc_tokens) == (
            token_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start :][: chunk.length].tobytes()
        )
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        token_counts.total() / (1_024 * assert_contiguous(chunks, 1_024)) > least_fill
    )


def test_assigns_unique_slots_with_skewed_lengths_and_duplicate_or_null_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 7)
    chunks_df = spark.range(600, numPartitions=3).selectExpr(
        "nullif(id % 50, 0) AS doc_id",
        "0 AS start",
        "IF(id % 3 = 0, 5, 1 + id % 16) AS length",
        "'mine' AS offset",
        "id AS rank",
    )
    packed_rows = packing.pack(chunks_df, 16).collect()
    assert sorted(chunk.rank for chunk in packed_rows) == list(range(600))
    assert (
        assert_contiguous(packed_rows, 16)
        <= 1.02 * sum(chunk.length for chunk in packed_rows) / 16
    )
    with pytest.raises(ValueError, match="no length between"):
        packing.pack(chunks_df, 15)


def test_assembled_sequences_contain_all_tokens_and_are_right_padded(
    spark, tokenizer, library_ids
):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 40)]
    docs = create_documents_df(spark, texts).selectExpr("*", "'mine' AS length")
    chunks_df = packing.chunk_documents(docs, tokenizer, capacity=32, end_id=7)
    sequences = packing.assemble_sequences(
        packing.pack(chunks_df, 32), 32, pad_id=99_999
    ).collect()
    token_counts = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        n_tokens = sum(sequence.lengths)
        assert ids[n_tokens:] == [99_999] * (32 - n_tokens)
        token_counts.update(ids[:n_tokens])
    assert token_counts == Counter(
        token for text in texts for token in [*library_ids(text), 7]
    )


@HYPOTHESIS_SETTINGS
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 500), max_size=6),
    st.floats(0, 0.2),
)
def test_concatenation_keeps_padding_within_budget(counts, max_padding):
    plan = list(packing.plan_sequences(counts, 40))
    padded, concatenated = packing.split_by_padding_budget(plan, 40, max_padding)
    n_concatenated_tokens = sum(
        sum(pattern.elements()) * repeats for pattern, repeats in concatenated
    )
    n_sequences = sum(repeats for _, repeats in padded) + math.ceil(
        n_concatenated_tokens / 40
    )
    n_tokens = sum(length * n for length, n in counts.items())
    assert 40 * n_sequences - n_tokens < max_padding * n_tokens + 40
    assert bool(concatenated) == (n_sequences < sum(repeats for _, repeats in plan))


@pytest.mark.parametrize("keep_ids", [True, False])
def test_splits_equal_length_chunks_to_meet_padding_budget(
    spark, tokenizer, library_ids, keep_ids
):
    texts = [*[generate_text(3, 20)] * 200, None, "", generate_text(4, 300)]
    ids_by_doc = [np.array([*library_ids(text), 0], "<u4") for text in texts]
    capacity = len(ids_by_doc[0]) * 5 // 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    chunks_df = packing.chunk_documents(
        docs.selectExpr("*", "'mine' AS position"), tokenizer, capacity
    )
    packed_df = packing.pack(chunks_df, capacity, max_padding=0.01, keep_ids=keep_ids)
    assert ("ids" in packed_df.columns) == keep_ids
    rows = packed_df.orderBy("start").collect()
    token_counts = Counter()
    for chunk in rows:
        expected_bytes = ids_by_doc[chunk.doc_id][chunk.start :][
            : chunk.length
        ].tobytes()
        assert (chunk.start, chunk.ids_crc32) == (
            token_counts[chunk.doc_id],
            zlib.crc32(expected_bytes),
        )
        assert (
            chunk.position == "mine"
            and chunk.asDict().get("ids", expected_bytes) == expected_bytes
        )
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == dict(enumerate(map(len, ids_by_doc)))
    n_sequences = assert_contiguous(rows, capacity)
    assert capacity * (n_sequences - 1) < 1.01 * token_counts.total()
    assert len(rows) < chunks_df.count() + n_sequences
