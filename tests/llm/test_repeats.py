import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from panelwise.llm import queries, repeats
from panelwise.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_documents,
    collect_sorted,
    generate_text,
    create_documents_df,
)

PASSAGE = generate_text(1, 120, "east")
TEXTS_WITH_DUPLICATES = [
    *(
        f"{generate_text(n, 90)} {PASSAGE} {generate_text(50 + n, n)}"
        for n in range(2, 14)
    ),
    *(
        f"<{n}>{generate_text(20, 200)[:size]}<{n}>"
        for n, size in enumerate((398, 398))
    ),
    *(f"{n}{generate_text(21, 200)[:399]}{n}" for n in range(2)),
    f"{generate_text(22, 80)} once {generate_text(22, 80)}",
    generate_text(23, 200)[:300],
    generate_text(23, 200)[300:600],
    generate_text(23, 200),
    "b" * 400,
    "c" * 401,
    f"{generate_text(24, 100)} {'xyz' * 500} {generate_text(25, 100)}",
    f"é{generate_text(26, 100)}é",
    f"©{generate_text(26, 100)}è",
]


def reference_remove_repeats(
    texts: list[str | None], width: int
) -> list[tuple[list, bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        raw[i : i + width] for raw in encoded_texts for i in range(len(raw) - width + 1)
    )
    results = []
    for raw in encoded_texts:
        duplicate_mask = bytearray(len(raw))
        for i in range(len(raw) - width + 1):
            if counts[raw[i : i + width]] > 1:
                duplicate_mask[i : i + width] = b"x" * width
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(raw, duplicate_mask) if not is_duplicate
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", duplicate_mask)], kept_bytes)
        )
    return results


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 12),
    st.lists(st.integers(0, 300)),
)
@example([], 1, [])
@example([0], 700, [])
@example(list(generate_text(0, 300).encode()), 2, [5])
def test_suffix_array_and_lcp_match_brute_force(pattern, n_repeats, tail):
    text = pattern * n_repeats + tail
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = suffix_array(np.array(text, int))
    assert suffixes.tolist() == expected_order
    predecessors, lcp_lengths = permuted_lcp(np.array(text, int), suffixes)
    for previous_start, start in zip([len(text), *expected_order], expected_order):
        common_prefix = os.path.commonprefix(
            [tuple(text[previous_start:]), tuple(text[start:])]
        )
        assert (predecessors[start], lcp_lengths[start]) == (
            previous_start,
            len(common_prefix),
        )


@pytest.mark.parametrize(
    ("width", "limits"),
    [
        (400, {}),
        (
            400,
            {
                "MAX_SEGMENTS_PER_ANCHOR": 3,
                "SHARD_BYTES": 2_000,
                "WINDOWS_PER_STRETCH": 150,
            },
        ),
        (13, {}),
        (1, {}),
    ],
)
def test_substring_deduplication_matches_brute_force(spark, monkeypatch, width, limits):
    for name, value in limits.items():
        monkeypatch.setattr(repeats, name, value)
    texts = [*TEXTS_WITH_DUPLICATES, *EDGE_CASE_TEXTS]
    rows = collect_sorted(
        repeats.remove_duplicate_substrings(create_documents_df(spark, texts), width)
    )
    for row, (spans, kept_bytes) in zip(
        rows, reference_remove_repeats(texts, width), strict=True
    ):
        assert (row.removed_spans, row.kept_bytes) == (spans, kept_bytes)
        boundaries = [0, *(offset for span in spans for offset in span), None]
        parts = [
            (row.text or "").encode()[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        assert row.kept_text == "".join(part.decode(errors="ignore") for part in parts)


@pytest.mark.parametrize("tables", ["tiny", "odd_corpus"])
def test_query_returns_removal_stats_and_hash_of_deduplicated_bytes(
    spark, request, tables
):
    docs = read_documents(request.getfixturevalue(tables))
    expected = []
    for doc, (spans, kept_bytes) in zip(
        docs, reference_remove_repeats([doc["text"] for doc in docs], 400)
    ):
        n_bytes = len((doc["text"] or "").encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc["doc_id"], n_bytes, n_bytes - len(kept_bytes), len(spans), digest)
        )
    assert (
        collect_sorted(
            queries.repeated_passages(spark, request.getfixturevalue(tables))
        )
        == expected
    )


def test_handles_null_and_duplicate_keys_and_conflicting_columns(spark):
    duplicate_text, *unique_texts = (generate_text(n, 100) for n in range(4))
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_texts[0]),
        (None, unique_texts[1]),
        (None, unique_texts[2]),
        (None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    docs = docs.selectExpr("*", "1 AS kept_text", "2 AS id", "3 AS start", "4 AS bytes")
    actual = (
        repeats.remove_duplicate_substrings(docs)
        .select("kept_text", "id", "start", "bytes")
        .collect()
    )
    assert sorted(actual) == sorted(
        (text, 2, 3, 4) for text in ["", "", "", *unique_texts]
    )
